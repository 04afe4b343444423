"""Staff hired and updated by logged calls.

An email may be taken now and free again after its holder's next call, so
whether a call is accepted can depend on every one before it. That chain is
followed by one task, which streams the calls in ``seq`` order past the staff on
file and keeps names, emails, role and status of each person, nothing of the
calls themselves. Parsing, all other checks, and writing the new tables are
spread over all tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerline.operators.changes.common import ChangeResult, first_reason, replace_rows
from ledgerline.operators.changes.records import (
    NOT_AN_OBJECT, UNKNOWN_ACTION, date_in, decisions_of, filled, outside, after_calls, created_or_patched, calls_for,
)
from ledgerline.operators.changes.registrations import PLACEHOLDER_PHONE, ROLES
from ledgerline.session import materialize

STAFF_STATUSES = ("Active", "On leave", "Inactive")
TEXTS = ["employee_id", "username", "first_name", "last_name", "full_name", "email", "role", "status", "reason"]
OUTCOME = pa.schema([("seq", pa.int64()), ("created", pa.bool_()), ("user_id", pa.int64()),
                     *((name, pa.string()) for name in ("reason", "employee_id", "email", "full_name", "role", "status"))])


@dataclass
class Person:
    """An employee or a user as far as later calls depend on it."""

    user_id: int | None
    first_name: str | None
    last_name: str | None
    full_name: str | None
    email: str | None
    role: str | None
    status: str | None

    def change(self, call: dict) -> None:
        for name in ("first_name", "last_name", "email", "role", "status"):
            if call[name] is not None:
                setattr(self, name, call[name])
        if call["first_name"] is not None or call["last_name"] is not None:
            self.full_name = f"{(self.first_name or '').strip(' ')} {(self.last_name or '').strip(' ')}"


class Register:
    """Everybody on file, by employee code and by user, and how many have each email."""

    def __init__(self, email_domain: str):
        self.domain = email_domain
        self.employees: dict[str, Person] = {}
        self.users: dict[int, Person] = {}
        self.usernames: set[str] = set()
        self.employee_emails: Counter[str] = Counter()
        self.user_emails: Counter[str] = Counter()
        self.last_code = self.last_user = 0

    def enter_user(self, row: dict, person: Person) -> None:
        self.users[row["user_id"]] = person
        self.usernames.add(row["username"])
        self.user_emails[person.email] += 1
        self.last_user = max(self.last_user, row["user_id"])

    def enter_employee(self, code: str, person: Person) -> None:
        self.employees[code] = person
        self.employee_emails[person.email] += 1
        digits = code[3:]
        if code.startswith("EMP") and digits.isascii() and digits.isdigit():
            self.last_code = max(self.last_code, int(digits))

    def load(self, row: dict) -> None:
        person = Person(*(row[name] for name in Person.__dataclass_fields__))
        if row["source"] == "user":
            self.enter_user(row, person)
        else:
            self.enter_employee(row["employee_id"], person)

    def hire(self, call: dict) -> tuple[str | None, str | None]:
        """The reason against a new employee, or the code given."""
        email = call["email"]
        if call["username"] in self.usernames:
            return "username already taken", None
        if email is not None and (self.employee_emails[email] or self.user_emails[email]):
            return "email already taken", None
        call["user_id"], call["status"] = self.last_user + 1, "Active"
        number = call["seq"]
        while email is None or self.employee_emails[email] or self.user_emails[email]:
            email = f"{call['username']}.{number}@{self.domain}"
            number += 1
        call["email"] = email
        code = f"EMP{self.last_code + 1:04d}"
        for enter, key in ((self.enter_user, call), (self.enter_employee, code)):
            person = Person(call["user_id"], None, None, None, None, None, None)
            person.change(call)
            enter(key, person)
        return None, code

    def update(self, call: dict) -> str | None:
        """Change an employee with their user, or a user alone, or give the reason against it."""
        employee = self.employees.get(call["employee_id"]) if call["source"] == "employee" else None
        if call["source"] == "employee" and not employee:
            return "unknown employee"
        user = self.users.get(employee.user_id if employee else call["user_id"])
        if not employee and not user:
            return "unknown user"
        email = call["email"]
        rows = [(person, emails) for person, emails in ((employee, self.employee_emails), (user, self.user_emails)) if person]
        if email is not None:
            if any(emails[email] > (person.email == email) for person, emails in rows):
                return "email already taken"
            for person, emails in rows:
                emails[person.email] -= 1
                emails[email] += 1
        for person, _ in rows:
            person.change(call)
        return None

    def decide(self, call: dict) -> dict:
        """What becomes of a call; an employee call also tells the employee's values right after it."""
        out = {"seq": call["seq"], "reason": call["reason"], "created": False}
        if out["reason"] is None:
            if call["action"] == "create":
                out["reason"], call["employee_id"] = self.hire(call)
                out["created"] = out["reason"] is None
            else:
                out["reason"] = self.update(call)
        if out["reason"] is None:
            employee = self.employees[call["employee_id"]] if call["source"] == "employee" else None
            out |= {"employee_id": call["employee_id"] if employee else None, "email": call["email"],
                    "user_id": employee.user_id if employee else call["user_id"]}
            if employee:
                out |= {name: getattr(employee, name) for name in ("full_name", "role", "status")}
        return out


def change_staff(employees: DataFrame, users: DataFrame, log: DataFrame, email_domain: str = "staff.example") -> ChangeResult:
    """Staff hired and updated, with usernames and emails kept unique.

    One row for each call; ``extra`` holds the new ``staff_users`` and ``staff_versions``, the values of every employee
    after each accepted call. Hired staff without an email get one of ``email_domain``. A hiring date that is none
    counts as missing.
    """
    calls = materialize(calls_for(log, "employee", "user"), "calls")
    hires, of_user = F.col("action") == "create", F.col("target") == "user"
    missing = F.lit(False)
    for name in ("firstName", "familyName", "role", "username"):
        missing = missing | filled(name).isNull()
    empty = F.coalesce(*map(filled, ("firstName", "lastName", "email", "phone", "department"))).isNull()
    reason = first_reason(
        (~F.col("action").isin("create", "update") | (of_user & hires), UNKNOWN_ACTION), (~F.col("is_object"), NOT_AN_OBJECT),
        (~of_user & F.coalesce(outside(filled("role"), ROLES), F.lit(False)), "unknown role"),
        (~of_user & F.coalesce(outside(filled("status"), STAFF_STATUSES), F.lit(False)), "unknown status"),
        (hires & missing, "a required field is missing"), (of_user & empty, "nothing to change"))
    only_staff = lambda name: F.when(~of_user, filled(name))
    last_name = F.when(hires, filled("familyName")).otherwise(filled("lastName"))

    def rows(frame: DataFrame, source: Column, place: int, **values: Column) -> DataFrame:
        """People on file and calls in one layout, in the order in which they are to be read."""
        kinds = {"seq": "long", "action": "string", "user_id": "long"} | dict.fromkeys(TEXTS, "string")
        return frame.select(F.lit(place).alias("place"), source.alias("source"), *(
            values.get(name, F.col(name) if name in frame.columns else F.lit(None)).cast(kind).alias(name) for name, kind in kinds.items()))

    told = (rows(users, F.lit("user"), 0).unionByName(rows(employees, F.lit("employee"), 1)).unionByName(rows(
        calls, F.col("target"), 2, user_id=F.when(of_user, F.col("actor_id")), first_name=filled("firstName"),
        last_name=last_name, email=filled("email"), role=only_staff("role"), status=only_staff("status"), username=filled("username"), reason=reason)))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        register = Register(email_domain)
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                if row["place"] < 2:
                    register.load(row)
            yield pa.RecordBatch.from_pylist([register.decide(row) for row in rows if row["place"] == 2], OUTCOME)

    outcome = materialize(told.repartition(1).sortWithinPartitions("place", "seq").mapInArrow(follow, from_arrow_schema(OUTCOME)), "outcome")
    own = [F.col(f"o.{name}").alias(name) for name in ("created", "employee_id", "user_id", "email", "full_name", "role", "status")]
    decided = materialize(calls.drop("employee_id").join(outcome.alias("o"), "seq").select(
        "seq", "ts", "target", "action", "body", "b", F.col("o.reason").isNull().alias("accepted"), F.coalesce("o.reason", F.lit("")).alias("reason"), *own),
        "decided-calls")

    good, hired = decided.filter("accepted"), decided.filter("created")
    first, last = F.trim("b.firstName"), F.trim("b.familyName")
    shared = ["user_id", first.alias("first_name"), last.alias("last_name"), "email", F.coalesce(filled("phone"), F.lit(PLACEHOLDER_PHONE)).alias("phone"),
              F.col("b.role").alias("role"), F.lit("Active").alias("status"), F.coalesce(date_in("hiringDate"), F.to_date("ts")).alias("hiring_date"),
              F.col("ts").alias("created_at"), F.col("ts").alias("updated_at")]
    new_employees = hired.select("employee_id", F.concat(first, F.lit(" "), last).alias("full_name"), *shared).select(*employees.columns)
    new_users = hired.select(F.col("b.username").alias("username"), F.lit(None).cast("string").alias("department"),
                             F.lit(None).cast("timestamp_ntz").alias("last_login"), *shared).select(*users.columns)

    def sent(**fields: str) -> dict[str, tuple[Column, Column]]:
        return {column: (F.trim(filled(name)) if column.endswith("name") else filled(name), filled(name).isNotNull()) for column, name in fields.items()}

    both = {"first_name": "firstName", "last_name": "lastName", "email": "email"}
    updates = good.filter("not created")
    of_staff = updates.filter("target = 'employee'")
    named = filled("firstName").isNotNull() | filled("lastName").isNotNull()
    patched = after_calls(employees.unionByName(new_employees), "employee_id", of_staff, sent(**both, phone="phone") | {
        "role": (filled("role"), filled("role").isNotNull()), "status": (filled("status"), filled("status").isNotNull()),
        "full_name": (F.col("full_name"), named)})
    changed = created_or_patched(employees, new_employees, patched, "employee_id")

    alone = F.col("target") == "user"
    user_values = sent(**both, phone="phone", department="department") | {
        "role": (filled("role"), filled("role").isNotNull()), "status": (filled("status"), filled("status").isNotNull())}
    for column in ("phone", "department", "role", "status"):
        value, is_set = user_values[column]
        user_values[column] = (value, is_set & (alone if column in ("phone", "department") else ~alone))
    patched_users = after_calls(users.unionByName(new_users), "user_id", updates.filter("user_id is not null"), user_values)
    changed_users = created_or_patched(users, new_users, patched_users, "user_id")
    return ChangeResult(
        decided.select("seq", "accepted", "employee_id", "full_name", "role", "status"), replace_rows(employees, changed, "employee_id"), decisions_of(decided),
        {"staff_users": replace_rows(users, changed_users, "user_id"),
         "staff_versions": good.filter("target = 'employee'").select("seq", "employee_id", "user_id", "created", "full_name", "role")})

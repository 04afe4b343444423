"""New rows and partial updates for catalogue, staff, orders, reports and clients.

Every job takes the current snapshot(s) and a batch of requests with a unique
``seq`` (arrival order) and ``ts``, checks each request, assigns the next
business keys to the accepted ones in ``seq`` order and returns the new
snapshot(s) with one decision per request. Keys are numbered with the
distributed position helpers: the largest existing number plus the request's
place among the accepted ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from ledgerline.functions.ordering import global_position, keyed_position
from ledgerline.operators.changes.common import ChangeResult, decision, first_reason
from ledgerline.operators.procurement import WAREHOUSE_TYPES
from ledgerline.operators.quality import NOT_NULL
from ledgerline.operators.workforce import user_employee
from ledgerline.sources.schemas import MONEY

ARTICLE_TYPES = ("Subscription", "Hardware")
SERVICES = ("Internet", "Telephone")
CLIENT_TYPES = ("Residential", "Professional")
ROLES = ("Director", "Controller", "Advisor", "Agent")
PRIORITIES = ("Normal", "Urgent", "High", "Low")

# Placeholder phone of staff onboarded without one.
PLACEHOLDER_PHONE = "+213 000 000 000"


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def _in(c: Column, values) -> Column:
    return F.coalesce(c.isin(*values), F.lit(False))


def number_in(code: Column, pattern: str) -> Column:
    """The numeric part of ``code`` when it matches ``pattern`` (one group), else NULL."""
    digits = F.regexp_extract(code, pattern, 1)
    return F.when(digits != "", digits.cast("decimal(38,0)"))


def numbered_after(accepted: DataFrame, existing_numbers: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Add ``name`` = largest existing number of the same ``keys`` + place in ``seq`` order."""
    base = existing_numbers.groupBy(*keys).agg(F.max("_num").alias("_max"))
    if keys:
        ranked = keyed_position(accepted, keys, ["seq"], name="_rank")
        joined = ranked.join(base, keys, "left")
    else:
        ranked = global_position(accepted, ["seq"], name="_rank").withColumn("_one", F.lit(1))
        joined = ranked.join(F.broadcast(base.withColumn("_one", F.lit(1))), "_one", "left").drop("_one")
    return (joined.withColumn(name, (F.coalesce("_max", F.lit(0)) + F.col("_rank")).cast(LongType()))
                  .drop("_rank", "_max"))


def _first_per(df: DataFrame, key: Column, ok: Column, name: str) -> DataFrame:
    """Add ``name`` = true for the first request (by ``seq``) per ``key`` among those with ``ok``."""
    firsts = (df.filter(ok).groupBy(key.alias("_k")).agg(F.min("seq").alias("_first_seq")))
    joined = df.join(firsts, key == F.col("_k"), "left")
    return joined.withColumn(name, F.coalesce(F.col("seq") == F.col("_first_seq"), F.lit(False))).drop(
        "_k", "_first_seq")


def register_articles(articles: DataFrame, rows: DataFrame) -> ChangeResult:
    """New catalogue articles.

    Needs name, price and a valid type, service and client type. A given code
    already on file (or given twice in the batch) is refused; without a code
    the next ``ARTnnn`` is assigned. ``full_name`` defaults to the name;
    Hardware stock is untracked (NULL), other stock defaults to 0.
    """
    req = rows.dropDuplicates(["seq"])
    on_file = articles.select(F.col("article_id").alias("_code"), F.lit(True).alias("_taken"))
    req = req.join(on_file, F.col("article_id") == F.col("_code"), "left")
    fields_ok = (~_blank(F.col("name")) & F.col("price").isNotNull() & _in(F.col("type"), ARTICLE_TYPES)
                 & _in(F.col("service"), SERVICES) & _in(F.col("client_type"), CLIENT_TYPES))
    req = _first_per(req, F.col("article_id"), fields_ok & F.col("_taken").isNull(), "_first_code")
    reason = first_reason(
        (~fields_ok, "name, price or a valid type, service or client type missing"),
        (F.col("_taken").isNotNull(), "article code already on file"),
        (F.col("article_id").isNotNull() & ~F.col("_first_code"), "article code repeated in the batch"))
    decided = req.select("*", *decision(reason.isNull(), reason))
    accepted = decided.filter(F.col("accepted"))
    numbers = articles.select(number_in(F.col("article_id"), r"^ART([0-9]+)$").alias("_num"))
    given = accepted.filter(F.col("article_id").isNotNull())
    assigned = numbered_after(accepted.filter(F.col("article_id").isNull()), numbers, [], "_n").withColumn(
        "article_id", F.format_string("ART%03d", F.col("_n"))).drop("_n")
    new_rows = given.unionByName(assigned).select(
        "article_id", "name", F.coalesce("full_name", "name").alias("full_name"), "type", "service",
        "client_type", F.col("price").cast(MONEY).alias("price"),
        F.coalesce("currency", F.lit("DA")).alias("currency"),
        F.when(F.col("type") == "Hardware", F.lit(None).cast(IntegerType()))
         .otherwise(F.coalesce(F.col("stock"), F.lit(0))).cast(IntegerType()).alias("stock"),
        F.lit(True).alias("is_active"), F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    decisions = decided.select("seq", F.lit("article").alias("target"),
                               F.lit("register").alias("action"), "accepted", "reason")
    return ChangeResult(summary=new_rows, snapshot=articles.unionByName(new_rows), decisions=decisions)


def onboard_employees(employees: DataFrame, users: DataFrame, rows: DataFrame,
                      email_domain: str = "staff.example") -> ChangeResult:
    """New staff: each accepted row becomes an Active user and a linked employee.

    Needs first and last name, username and a valid role; usernames and emails
    must be new, the first request winning within the batch (first by
    username, then by email). Without an email one is made from the username,
    the request time in epoch milliseconds and ``email_domain``; without a
    phone the placeholder is used; hired on the day of the request unless
    given. ``full_name`` is built from the trimmed names.
    """
    req = rows.dropDuplicates(["seq"])
    epoch_ms = F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                                F.col("ts"))
    req = req.withColumn("email", F.coalesce(
        F.when(~_blank(F.col("email")), F.col("email")),
        F.concat(F.col("username"), F.lit("."), epoch_ms.cast(LongType()).cast(StringType()),
                 F.lit("@" + email_domain))))
    names_taken = users.select(F.col("username").alias("_u")).withColumn("_utaken", F.lit(True))
    emails_taken = (users.select(F.col("email").alias("_e"))
                    .unionByName(employees.select(F.col("email").alias("_e"))).distinct()
                    .withColumn("_etaken", F.lit(True)))
    req = (req.join(names_taken, F.col("username") == F.col("_u"), "left")
              .join(emails_taken, F.col("email") == F.col("_e"), "left"))
    fields_ok = (~_blank(F.col("first_name")) & ~_blank(F.col("last_name")) & ~_blank(F.col("username"))
                 & _in(F.col("role"), ROLES))
    fresh = fields_ok & F.col("_utaken").isNull() & F.col("_etaken").isNull()
    req = _first_per(req, F.col("username"), fresh, "_first_user")
    req = _first_per(req, F.col("email"), fresh & F.col("_first_user"), "_first_email")
    reason = first_reason(
        (~fields_ok, "names, username or a valid role missing"),
        (F.col("_utaken").isNotNull(), "username already taken"),
        (F.col("_etaken").isNotNull(), "email already taken"),
        (~F.col("_first_user"), "username repeated in the batch"),
        (~F.col("_first_email"), "email repeated in the batch"))
    decided = req.select("*", *decision(reason.isNull(), reason))
    accepted = decided.filter(F.col("accepted"))
    with_user = numbered_after(accepted, users.select(F.col("user_id").cast("decimal(38,0)").alias("_num")),
                          [], "user_id")
    emp_numbers = employees.select(number_in(F.col("employee_id"), r"^EMP([0-9]+)$").alias("_num"))
    with_ids = numbered_after(with_user, emp_numbers, [], "_emp_n").withColumn(
        "employee_id", F.format_string("EMP%04d", F.col("_emp_n")))
    first, last = F.trim("first_name"), F.trim("last_name")
    hired = F.coalesce(F.col("hiring_date"), F.to_date("ts"))
    phone = F.coalesce(F.when(~_blank(F.col("phone")), F.col("phone")), F.lit(PLACEHOLDER_PHONE))
    new_users = with_ids.select(
        "user_id", "username", first.alias("first_name"), last.alias("last_name"), "email",
        phone.alias("phone"), "role", F.col("department"), F.lit("Active").alias("status"),
        hired.alias("hiring_date"), F.lit(None).cast("timestamp_ntz").alias("last_login"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    new_employees = with_ids.select(
        "employee_id", "user_id", first.alias("first_name"), last.alias("last_name"),
        F.concat(first, F.lit(" "), last).alias("full_name"), "email", phone.alias("phone"), "role",
        F.lit("Active").alias("status"), hired.alias("hiring_date"), F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"))
    decisions = decided.select("seq", F.lit("employee").alias("target"),
                               F.lit("onboard").alias("action"), "accepted", "reason")
    return ChangeResult(summary=new_employees, snapshot=employees.unionByName(new_employees),
                        decisions=decisions,
                        extra={"staff_users": users.unionByName(new_users), "new_users": new_users})


def create_orders(orders: DataFrame, rows: DataFrame) -> ChangeResult:
    """New purchase orders, numbered ``PO-<year>-nnn`` per year of the request.

    Needs requester name, supplier, location, a valid warehouse type, a
    non-zero amount and a delivery date; ``item_count`` defaults to 1; status
    Pending Approval; no lots yet.
    """
    req = rows.dropDuplicates(["seq"])
    ok = (~_blank(F.col("requester_name")) & ~_blank(F.col("supplier"))
          & ~_blank(F.col("warehouse_location")) & _in(F.col("warehouse_type"), WAREHOUSE_TYPES)
          & F.coalesce(F.col("total_amount") != 0, F.lit(False))
          & F.col("expected_delivery_date").isNotNull())
    reason = first_reason((~ok, "a required field is missing or invalid"))
    decided = req.select("*", *decision(ok, reason))
    accepted = decided.filter(F.col("accepted")).withColumn("_year", F.year("ts"))
    numbers = orders.select(
        F.regexp_extract("order_id", r"^PO-([0-9]{4})-([0-9]+)$", 1).cast(IntegerType()).alias("_year"),
        number_in(F.col("order_id"), r"^PO-[0-9]{4}-([0-9]+)$").alias("_num"))
    numbered = numbered_after(accepted, numbers.filter(F.col("_num").isNotNull()), ["_year"], "_n")
    new_rows = numbered.select(
        F.format_string("PO-%d-%03d", F.col("_year"), F.col("_n")).alias("order_id"),
        F.col("requester_id").cast(StringType()).alias("requester_id"), "requester_name", "supplier",
        "warehouse_location", "warehouse_type", F.col("total_amount").cast(MONEY).alias("total_amount"),
        F.coalesce("currency", F.lit("DA")).alias("currency"),
        F.coalesce(F.col("item_count"), F.lit(1)).cast(IntegerType()).alias("item_count"),
        "expected_delivery_date", F.lit(None).cast("date").alias("arrived_date"),
        F.lit("Pending Approval").alias("status"), F.col("notes"),
        F.lit(None).cast("timestamp_ntz").alias("signed_at"), F.lit(None).cast(StringType()).alias("signed_by"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
        F.array().cast(orders.schema["lots"].dataType).alias("lots"))
    decisions = decided.select("seq", F.lit("order").alias("target"), F.lit("create").alias("action"),
                               "accepted", "reason")
    return ChangeResult(summary=new_rows, snapshot=orders.unionByName(new_rows), decisions=decisions)


def file_reports(reports: DataFrame, users: DataFrame, employees: DataFrame, rows: DataFrame) -> ChangeResult:
    """New written reports by the requesting user's employee record.

    Needs department, title, summary, category and a valid priority (default
    Normal); the actor must have an employee record, which gives author id,
    name and role. Unread; date and time default to the request's.
    """
    req = rows.dropDuplicates(["seq"])
    authors = (user_employee(employees).join(employees.select("employee_id", "full_name", "role"),
                                             "employee_id")
               .select(F.col("user_id").alias("actor_id"), F.col("employee_id").alias("_author"),
                       F.col("full_name").alias("_author_name"), F.col("role").alias("_author_role")))
    req = req.join(authors, "actor_id", "left")
    priority = F.coalesce(F.col("priority"), F.lit("Normal"))
    fields_ok = (~_blank(F.col("department")) & ~_blank(F.col("title")) & ~_blank(F.col("summary"))
                 & ~_blank(F.col("category")) & _in(priority, PRIORITIES))
    reason = first_reason((~fields_ok, "a required field is missing or the priority is unknown"),
                          (F.col("_author").isNull(), "actor has no employee record"))
    decided = req.select("*", *decision(reason.isNull(), reason))
    accepted = decided.filter(F.col("accepted"))
    numbered = numbered_after(accepted, reports.select(F.col("report_id").cast("decimal(38,0)").alias("_num")),
                         [], "report_id")
    new_rows = numbered.select(
        "report_id", F.col("_author").alias("author_id"), F.col("_author_name").alias("author_name"),
        F.col("_author_role").alias("author_role"), "department", "title", "summary", "full_content",
        priority.alias("priority"), "category", F.lit(False).alias("is_read"),
        F.coalesce("report_date", F.to_date("ts")).alias("report_date"),
        F.coalesce("report_time", F.date_format("ts", "HH:mm:ss")).alias("report_time"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    decisions = decided.select("seq", F.lit("report").alias("target"), F.lit("file").alias("action"),
                               "accepted", "reason")
    return ChangeResult(summary=new_rows, snapshot=reports.unionByName(new_rows), decisions=decisions)


def _merge_patches(table: DataFrame, key: str, patches: DataFrame, fields: list[str],
                   text_empty_keeps: bool, always: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Last supplied value per field (``seq`` order) joined to the rows it patches.

    A text field is supplied when non-NULL (and, with ``text_empty_keeps``, not
    empty); a field in ``always`` is supplied whenever it is non-NULL. A field
    named in the patch's list ``clear`` is supplied as NULL. Returns
    (rows with ``_new_<field>`` columns, per-patch view with ``_known`` and
    ``_empty``).
    """
    p = patches.dropDuplicates(["seq"])
    known = table.select(F.col(key).alias("_key"), F.lit(True).alias("_known"))
    p = p.join(known, F.col(key) == F.col("_key"), "left").drop("_key")

    def cleared(f):
        return F.coalesce(F.array_contains("clear", f), F.lit(False)) if "clear" in patches.columns else F.lit(False)

    def supplied(f):
        c = F.col(f)
        if f in always or not text_empty_keeps or not isinstance(table.schema[f].dataType, StringType):
            return c.isNotNull() | cleared(f)
        return (c.isNotNull() & (c != "")) | cleared(f)

    empty = ~F.lit(False)
    for f in fields:
        empty = empty & ~supplied(f)
    p = p.withColumn("_empty", empty)
    good = p.filter(F.coalesce(F.col("_known"), F.lit(False)) & ~F.col("_empty"))
    aggs = [F.max_by(F.when(~cleared(f), F.col(f)), F.when(supplied(f), F.col("seq"))).alias(f"_new_{f}") for f in fields]
    aggs += [F.max(F.when(supplied(f), F.lit(True))).alias(f"_has_{f}") for f in fields]
    merged = good.groupBy(key).agg(F.max_by("ts", "seq").alias("_ts"), *aggs)
    return table.join(merged, key), p


def _apply_merged(rows: DataFrame, fields: list[str], columns: list[str]) -> DataFrame:
    out = rows
    for f in fields:
        out = out.withColumn(f, F.when(F.coalesce(F.col(f"_has_{f}"), F.lit(False)),
                                       F.col(f"_new_{f}")).otherwise(F.col(f)))
    if "updated_at" in columns:
        out = out.withColumn("updated_at", F.coalesce("_ts", "updated_at"))
    return out.select(*columns)


PATCHABLE = {
    "client_accounts": ("client_id", ["client_name", "phone", "email", "address", "location",
                                      "client_type", "is_existing_client"], False, ()),
    "articles": ("article_id", ["name", "full_name", "type", "service", "client_type", "price",
                                "stock", "currency"], True, ("price", "stock")),
    "warehouse_orders": ("order_id", ["requester_name", "supplier", "warehouse_location",
                                      "warehouse_type", "total_amount", "item_count",
                                      "expected_delivery_date", "notes"], True,
                         ("total_amount", "item_count", "notes")),
    "staff_users": ("user_id", ["first_name", "last_name", "email", "phone", "department"], True, ()),
}


def patch_rows(name: str, table: DataFrame, patches: DataFrame) -> ChangeResult:
    """Partial updates of one table (clients, articles, orders or user profiles).

    Clients: a NULL field keeps its value and ``''`` overwrites. Articles
    (active only), orders and users: NULL or ``''`` keeps a text field, and
    an empty patch is refused; price, stock, total amount, item count and
    notes apply whenever present. A user email already used by another user,
    or asked for by another user's earlier patch, is refused. The last patch supplying a field wins.

    ``clear``, a list of field names, empties fields (an article whose stock is
    no longer tracked); a patch that clears a required field is refused.
    """
    key, fields, text_empty_keeps, always = PATCHABLE[name]
    if "clear" in patches.columns:  # it may name fields that no patch gives a value
        patches = patches.withColumns({f: F.lit(None).cast(table.schema[f].dataType) for f in fields if f not in patches.columns})
    fields = [f for f in fields if f in patches.columns]
    rows, p = _merge_patches(table, key, patches, fields, text_empty_keeps, always)
    known = F.coalesce(F.col("_known"), F.lit(False))
    checks = [(~known, "unknown row"), (F.col("_empty") & F.lit(text_empty_keeps), "empty patch")]
    if "clear" in patches.columns:
        required = F.array(*[F.lit(c) for c in NOT_NULL[name]])
        checks.append((F.coalesce(F.arrays_overlap("clear", required), F.lit(False)), "required field cleared"))
    if name == "articles":
        active = table.select(F.col("article_id").alias("_a"), F.col("is_active").alias("_active"))
        p = p.join(active, F.col("article_id") == F.col("_a"), "left")
        checks.append((~F.coalesce(F.col("_active"), F.lit(False)), "inactive article"))
    if name == "staff_users" and "email" in fields:
        others = table.select(F.col("email").alias("_mail"), F.col("user_id").alias("_owner"))
        p = p.join(others, F.col("email") == F.col("_mail"), "left")
        checks.append((F.col("_owner").isNotNull() & (F.col("_owner") != F.col("user_id")),
                       "email already taken"))
        asked = (p.filter(F.col("_owner").isNull() & known & (F.col("email") != ""))
                  .groupBy(F.col("email").alias("_asked")).agg(F.min_by("user_id", "seq").alias("_first")))
        p = p.join(asked, F.col("email") == F.col("_asked"), "left")
        checks.append((F.col("_first").isNotNull() & (F.col("_first") != F.col("user_id")),
                       "email already taken"))
    reason = first_reason(*checks)
    decided = p.select("seq", *decision(reason.isNull(), reason))
    ok_seqs = decided.filter(F.col("accepted")).select("seq")
    rows, _ = _merge_patches(table, key, patches.join(ok_seqs, "seq", "left_semi"), fields,
                             text_empty_keeps, always)
    updated = _apply_merged(rows, fields, table.columns)
    snapshot = table.join(updated.select(key), key, "left_anti").unionByName(updated)
    decisions = decided.select("seq", F.lit(name).alias("target"), F.lit("patch").alias("action"),
                               "accepted", "reason")
    return ChangeResult(summary=updated, snapshot=snapshot, decisions=decisions)


EMPLOYEE_FIELDS = ["first_name", "last_name", "email", "phone", "role", "status"]


def patch_employees(employees: DataFrame, users: DataFrame, patches: DataFrame) -> ChangeResult:
    """Partial updates of employees, mirrored to the linked user.

    NULL or ``''`` keeps a field. ``full_name`` is rebuilt from the merged
    first and last names. Names, email, role and status (not phone) are
    copied to the linked user. A role or status outside the domain refuses
    the patch.
    """
    fields = [f for f in EMPLOYEE_FIELDS if f in patches.columns]
    rows, p = _merge_patches(employees, "employee_id", patches, fields, True)
    known = F.coalesce(F.col("_known"), F.lit(False))
    bad_role = (F.col("role").isNotNull() & (F.col("role") != "") & ~_in(F.col("role"), ROLES)
                if "role" in fields else F.lit(False))
    bad_status = (F.col("status").isNotNull() & (F.col("status") != "")
                  & ~_in(F.col("status"), ("Active", "On leave", "Inactive"))
                  if "status" in fields else F.lit(False))
    reason = first_reason((~known, "unknown employee"), (F.col("_empty"), "empty patch"),
                          (bad_role, "role outside the domain"), (bad_status, "status outside the domain"))
    decided = p.select("seq", *decision(reason.isNull(), reason))
    ok = patches.join(decided.filter(F.col("accepted")).select("seq"), "seq", "left_semi")
    rows, _ = _merge_patches(employees, "employee_id", ok, fields, True)
    updated = _apply_merged(rows, fields, employees.columns).withColumn(
        "full_name", F.concat(F.trim("first_name"), F.lit(" "), F.trim("last_name")))
    snapshot = employees.join(updated.select("employee_id"), "employee_id", "left_anti").unionByName(updated)
    mirror = updated.filter(F.col("user_id").isNotNull()).select(
        "user_id", *[F.col(c).alias(f"_m_{c}") for c in ("first_name", "last_name", "email", "role",
                                                          "status", "updated_at")])
    mirror = mirror.dropDuplicates(["user_id"])
    new_users = (users.join(mirror, "user_id", "left")
                      .select(*[F.coalesce(F.col(f"_m_{c}"), F.col(c)).alias(c)
                                if c in ("first_name", "last_name", "email", "role", "status", "updated_at")
                                else F.col(c) for c in users.columns]))
    decisions = decided.select("seq", F.lit("employee").alias("target"), F.lit("patch").alias("action"),
                               "accepted", "reason")
    return ChangeResult(summary=updated, snapshot=snapshot, decisions=decisions,
                        extra={"staff_users": new_users})


"""Logged calls that create or update one record, applied to the business tables.

Every body is parsed once, against the fields declared for its target
(``schemas.RECORD_FIELDS``), as text: a quoted number, a missing field, a null
and an empty text are told apart. Calls take effect in ``seq`` order, a repeated
``seq`` once; refused ones change nothing and are kept with body and reason.

Most calls don't depend on others of their kind, so the last value that was sent
for a field is found by aggregation. What a price or a name was at some moment is
a running maximum over the changes before it. Only staff calls depend on each
other, since an email may be free again later; see ``staff``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ledgerline.functions.ordering import global_position, keyed_scan, seq_slice
from ledgerline.operators.changes.common import ChangeResult, decision, first_reason, replace_rows
from ledgerline.operators.changes.registrations import (
    ARTICLE_TYPES, CLIENT_TYPES, PRIORITIES, SERVICES, number_in, numbered_after,
)
from ledgerline.operators.procurement import WAREHOUSE_TYPES
from ledgerline.operators.workforce import user_employee
from ledgerline.session import materialize
from ledgerline.sources.schemas import MONEY, RECORD_FIELDS, SUM_MONEY

INVOICE_STATUSES = ("Pending", "Paid", "Overdue")
NOT_AN_OBJECT = "body is no JSON object"
UNKNOWN_ACTION = "unknown action"


def calls_for(log: DataFrame, *targets: str) -> DataFrame:
    """Distinct calls for ``targets`` with their fields in ``b``, the names sent in ``sent`` and ``is_object``."""
    names = dict.fromkeys(name for target in targets for name in RECORD_FIELDS[target])
    layout = StructType([StructField(name, StringType()) for name in names])
    chosen = log.filter(F.col("target").isin(*targets)).dropDuplicates(["seq"])
    sent = F.json_object_keys("body")
    return (chosen.withColumn("b", F.from_json("body", layout)).withColumn("sent", F.coalesce(sent, F.array().cast("array<string>")))
                  .withColumn("is_object", sent.isNotNull()))


def _given(name: str) -> Column:
    """The call names the field, if only as null."""
    return F.array_contains("sent", name)


def filled(name: str) -> Column:
    """The field's text, NULL when it is missing, null or empty."""
    return F.nullif(F.col(f"b.{name}"), F.lit(""))


def _number(name: str) -> Column:
    """The field as a number, NULL when it is none."""
    return F.col(f"b.{name}").try_cast("decimal(38,18)")


def _money(name: str) -> Column:
    return F.round(_number(name), 2).try_cast(MONEY)


def _whole(name: str) -> Column:
    """The field as a whole number that an int column can hold, else NULL."""
    number = _number(name)
    return F.when(number == F.floor(number), number.try_cast(IntegerType()))


def date_in(name: str) -> Column:
    text = F.col(f"b.{name}")
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def outside(value: Column, domain: tuple[str, ...]) -> Column:
    """``value`` is there, but not one of ``domain``."""
    return value.isNotNull() & ~value.isin(*domain)


def _decide(calls: DataFrame, *refusals: tuple[Column, str]) -> DataFrame:
    """``calls`` with ``accepted`` and the first ``reason`` against them, written once for all that use them."""
    reason = first_reason(*((F.coalesce(condition, F.lit(False)), text) for condition, text in refusals))
    return materialize(calls.select("*", *decision(reason.isNull(), reason)), "decided-calls")


def decisions_of(decided: DataFrame) -> DataFrame:
    return decided.select("seq", "target", "action", "accepted", "reason", F.when(~F.col("accepted"), F.col("body")).alias("body"))


def after_calls(table: DataFrame, key: str, calls: DataFrame, values: dict[str, tuple[Column, Column]]) -> DataFrame:
    """The rows of ``table`` that ``calls`` name, after them, with ``requests`` = how many did.

    ``values`` gives, for a column, the new value and whether a call sets it; the last such call counts.
    """
    last = [F.max_by(F.struct(value.alias("v")), F.when(is_set, F.col("seq"))).alias(f"_{name}") for name, (value, is_set) in values.items()]
    per = calls.groupBy(F.col(key).alias("_key")).agg(*last, F.max_by("ts", "seq").alias("_ts"), F.count(F.lit(1)).alias("requests"))
    new = {name: F.when(F.col(f"_{name}").isNotNull(), F.col(f"_{name}.v")).otherwise(F.col(name)) for name in values}
    return (table.join(per, F.col(key) == F.col("_key"))
                 .withColumns({name: value.cast(table.schema[name].dataType) for name, value in new.items()} | {"updated_at": F.col("_ts")})
                 .select(*table.columns, "requests"))


def created_or_patched(table: DataFrame, created: DataFrame, patched: DataFrame, key: str) -> DataFrame:
    """Rows that were created or patched, with ``created``."""
    fresh = created.join(patched.select(key), key, "left_anti").select(*table.columns, F.lit(True).alias("created"))
    marks = created.select(key, F.lit(True).alias("created"))
    return fresh.unionByName(patched.join(marks, key, "left").select(*table.columns, F.coalesce("created", F.lit(False)).alias("created")))


def latest_before(rows: DataFrame, changes: DataFrame, key: str, values: Column, name: str) -> DataFrame:
    """``rows`` with ``name`` = ``values`` of the last of ``changes`` to the same ``key`` with a lower ``seq``, else NULL.

    No ``seq`` may stand in both frames.
    """
    told = changes.select(key, "seq", F.struct("seq", values.alias("v")).alias("_told"))
    asked = rows.select(key, "seq", F.lit(None).cast(told.schema["_told"].dataType).alias("_told"))
    marked = told.withColumn("_asks", F.lit(False)).unionByName(asked.withColumn("_asks", F.lit(True)))
    found = keyed_scan(marked, [key], ["seq"], "_told", "max", "_last", slices=seq_slice())
    return rows.join(found.filter("_asks").select("seq", F.col("_last.v").alias(name)), "seq", "left")


def update_clients(clients: DataFrame, log: DataFrame) -> ChangeResult:
    """Client records changed as called for: null keeps a value, an empty text replaces it."""
    known = clients.select("client_id", F.lit(True).alias("known"))
    decided = _decide(
        calls_for(log, "client").join(known, "client_id", "left"),
        (F.col("action") != "update", UNKNOWN_ACTION), (~F.col("is_object"), NOT_AN_OBJECT), (F.col("known").isNull(), "unknown client"),
        (outside(F.col("b.client_type"), CLIENT_TYPES), "unknown client type"))
    changed = after_calls(clients, "client_id", decided.filter("accepted"), {
        name: (F.col(f"b.{name}"), F.col(f"b.{name}").isNotNull()) for name in RECORD_FIELDS["client"]})
    return ChangeResult(changed.select("client_id", *RECORD_FIELDS["client"], "updated_at", "requests"),
                        replace_rows(clients, changed, "client_id"), decisions_of(decided))


def update_invoices(invoices: DataFrame, log: DataFrame) -> ChangeResult:
    """Invoices amended as called for: Paid means paid in full on that day, and any other call clears the day."""
    known = invoices.select("invoice_id", F.col("amount").alias("_amount"), F.lit(True).alias("known"))
    status, paid, due = F.col("b.status"), F.col("b.paid_amount"), F.col("b.due_date")
    settles = F.coalesce(status == "Paid", F.lit(False))
    decided = _decide(
        calls_for(log, "invoice").join(known, "invoice_id", "left"),
        (F.col("action") != "update", UNKNOWN_ACTION), (~F.col("is_object"), NOT_AN_OBJECT), (F.col("known").isNull(), "unknown invoice"),
        (outside(status, INVOICE_STATUSES), "unknown status"), (~settles & paid.isNotNull() & _money("paid_amount").isNull(), "paid amount is no number"),
        (due.isNotNull() & date_in("due_date").isNull(), "due date is no date"))
    changed = after_calls(invoices, "invoice_id", decided.filter("accepted"), {
        "status": (status, status.isNotNull()), "due_date": (date_in("due_date"), due.isNotNull()),
        "paid_amount": (F.when(settles, F.col("_amount")).otherwise(_money("paid_amount")), settles | paid.isNotNull()),
        "paid_date": (F.when(settles, F.to_date("ts")), F.lit(True))})
    return ChangeResult(changed.select("invoice_id", "paid_amount", "status", "due_date", "paid_date", "updated_at", "requests"),
                        replace_rows(invoices, changed, "invoice_id"), decisions_of(decided))


def _created_first(calls: DataFrame, table: DataFrame, created: DataFrame, key: str) -> DataFrame:
    """Update calls, with ``known`` when their row is in ``table`` or was created by an earlier call."""
    since = table.select(F.col(key).alias("_key"), F.lit(None).cast("long").alias("_since")).unionByName(
        created.select(F.col(key).alias("_key"), F.col("seq").alias("_since")))
    return (calls.filter("action != 'create'").join(since, F.col(key) == F.col("_key"), "left")
                 .withColumn("known", F.col("_key").isNotNull() & (F.col("_since").isNull() | (F.col("_since") < F.col("seq"))))
                 .drop("_key", "_since"))


def change_articles(articles: DataFrame, log: DataFrame) -> ChangeResult:
    """Articles added and updated as called for.

    An update may name an article that an earlier call added. ``extra`` holds ``article_versions``: seq, article_id and
    the name and price that each accepted call gave, NULL where it gave none.
    """
    calls = materialize(calls_for(log, "article"), "calls")
    texts = {"name": "name", "full_name": "fullName", "type": "type", "service": "service", "client_type": "clientType"}
    wrong = [
        (~F.col("is_object"), NOT_AN_OBJECT), (outside(filled("type"), ARTICLE_TYPES), "unknown type"),
        (outside(filled("service"), SERVICES), "unknown service"), (outside(filled("clientType"), CLIENT_TYPES), "unknown client type"),
        (_given("price") & _money("price").isNull(), "price is no number")]
    missing = F.lit(False)
    for name in ("name", "type", "service", "clientType", "price"):
        missing = missing | filled(name).isNull()
    hardware = F.col("b.type") == "Hardware"
    new = _decide(calls.filter("action = 'create'"), *wrong, (missing, "a required field is missing"),
                  (~hardware & F.col("b.stock").isNotNull() & _whole("stock").isNull(), "stock is no whole number"))
    numbers = articles.select(number_in(F.col("article_id"), r"^ART([0-9]+)$").alias("_num"))
    created = materialize(numbered_after(new.filter("accepted"), numbers, [], "_n").select(
        "seq", F.format_string("ART%03d", "_n").alias("article_id"), F.col("b.name").alias("name"),
        F.coalesce(filled("fullName"), "b.name").alias("full_name"), "b.type", "b.service", F.col("b.clientType").alias("client_type"),
        _money("price").alias("price"), F.lit("DA").alias("currency"), F.when(~hardware, F.coalesce(_whole("stock"), F.lit(0))).alias("stock"),
        F.lit(True).alias("is_active"), F.col("ts").alias("created_at"), F.col("ts").alias("updated_at")), "created")

    untracked = F.col("b.stock").isNull() | (F.col("b.stock") == "N/A")
    empty = ~_given("price") & ~_given("stock")
    for name in texts.values():
        empty = empty & filled(name).isNull()
    known = _created_first(calls, articles.filter("is_active"), created, "article_id")
    old = _decide(known, (F.col("action") != "update", UNKNOWN_ACTION), *wrong,
                  (_given("stock") & ~untracked & _whole("stock").isNull(), "stock is no whole number"),
                  (~F.col("known"), "no active article"), (empty, "nothing to change"))
    patches = old.filter("accepted")
    patched = after_calls(articles.unionByName(created.drop("seq")), "article_id", patches, {
        column: (filled(name), filled(name).isNotNull()) for column, name in texts.items()} | {
        "price": (_money("price"), _given("price")), "stock": (F.when(~untracked, _whole("stock")), _given("stock"))})
    changed = materialize(created_or_patched(articles, created, patched, "article_id"), "changed")
    versions = created.select("seq", "article_id", "name", "price").unionByName(
        patches.select("seq", "article_id", filled("name").alias("name"), _money("price").alias("price")))
    return ChangeResult(changed.select("article_id", "created", *texts, "price", "stock", "updated_at"),
                        replace_rows(articles, changed, "article_id"), decisions_of(new).unionByName(decisions_of(old)),
                        {"article_versions": versions})


def change_orders(orders: DataFrame, employees: DataFrame, log: DataFrame, year: int = 2025) -> ChangeResult:
    """Purchase orders created, numbered after the last one of ``year``, and updated as called for.

    A delivery date that is none counts as missing.
    """
    calls = materialize(calls_for(log, "order"), "calls")
    texts = {"supplier": "supplier", "warehouse_location": "warehouseLocation", "warehouse_type": "warehouseType"}
    due = date_in("expectedDeliveryDate")
    wrong = [(~F.col("is_object"), NOT_AN_OBJECT), (outside(filled("warehouseType"), WAREHOUSE_TYPES), "unknown warehouse type"),
             (_given("totalAmount") & _money("totalAmount").isNull(), "amount is no number")]
    missing = due.isNull() | F.coalesce(_number("totalAmount") == 0, F.lit(True))
    for name in ("requesterName", *texts.values()):
        missing = missing | filled(name).isNull()
    staff = employees.select(F.col("employee_id").alias("_requester"))
    new = _decide(
        calls.filter("action = 'create'").join(staff, F.col("b.requesterId") == F.col("_requester"), "left"),
        *wrong, (filled("itemCount").isNotNull() & _whole("itemCount").isNull(), "item count is no whole number"),
        (missing, "a required field is missing"), (F.col("b.requesterId").isNotNull() & F.col("_requester").isNull(), "unknown requester"))
    numbers = orders.select(number_in(F.col("order_id"), rf"^PO-{year}-([0-9]+)$").alias("_num"))
    count = _whole("itemCount")
    created = materialize(numbered_after(new.filter("accepted"), numbers, [], "_n").select(
        "seq", F.format_string(f"PO-{year}-%03d", "_n").alias("order_id"), F.col("b.requesterId").alias("requester_id"),
        F.col("b.requesterName").alias("requester_name"), *(F.col(f"b.{name}").alias(column) for column, name in texts.items()),
        _money("totalAmount").alias("total_amount"), F.lit("DA").alias("currency"),
        F.when(count != 0, count).otherwise(1).alias("item_count"), due.alias("expected_delivery_date"),
        F.lit(None).cast("date").alias("arrived_date"), F.lit("Pending Approval").alias("status"), "b.notes",
        F.lit(None).cast("timestamp_ntz").alias("signed_at"), F.lit(None).cast("string").alias("signed_by"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"), F.array().cast(orders.schema["lots"].dataType).alias("lots")), "created")

    empty = ~_given("totalAmount") & ~_given("itemCount") & ~_given("notes") & due.isNull()
    for name in texts.values():
        empty = empty & filled(name).isNull()
    old = _decide(_created_first(calls, orders, created, "order_id"), (F.col("action") != "update", UNKNOWN_ACTION), *wrong,
                  (_given("itemCount") & count.isNull(), "item count is no whole number"),
                  (~F.col("known"), "unknown order"), (empty, "nothing to change"))
    patched = after_calls(orders.unionByName(created.drop("seq")), "order_id", old.filter("accepted"), {
        column: (filled(name), filled(name).isNotNull()) for column, name in texts.items()} | {
        "total_amount": (_money("totalAmount"), _given("totalAmount")), "item_count": (count, _given("itemCount")),
        "expected_delivery_date": (due, due.isNotNull()), "notes": (F.col("b.notes"), _given("notes"))})
    changed = materialize(created_or_patched(orders, created, patched, "order_id"), "changed")
    return ChangeResult(changed.select("order_id", "created", *texts, "total_amount", "item_count", "expected_delivery_date", "notes", "updated_at"),
                        replace_rows(orders, changed, "order_id"), decisions_of(new).unionByName(decisions_of(old)))


def add_sale_lines(sales: DataFrame, items: DataFrame, articles: DataFrame, versions: DataFrame, log: DataFrame) -> ChangeResult:
    """New lines of existing sales, at the name and price that the article had at that moment.

    ``versions`` tells what earlier calls made of articles (see ``change_articles``). ``extra`` holds ``new_items``, the
    rows for the table of lines; a total that its column can't hold is left empty there.
    """
    calls = calls_for(log, "sale_item").withColumn("article_id", F.col("b.article_id"))
    known = sales.select("sale_id", F.lit(True).alias("known"))
    on_file = articles.filter("is_active").select("article_id", F.col("name").alias("_name"), F.col("price").alias("_price"))
    calls = calls.join(known, "sale_id", "left").join(on_file, "article_id", "left")
    versions = materialize(versions, "versions")
    for column in ("name", "price"):
        calls = latest_before(calls, versions.filter(F.col(column).isNotNull()), "article_id", F.col(column), f"_new_{column}")
    name, price = F.coalesce("_new_name", "_name"), F.coalesce("_new_price", "_price")
    quantity = F.when(_given("quantity"), _whole("quantity")).otherwise(1)
    decided = _decide(calls, (F.col("action") != "create", UNKNOWN_ACTION), (~F.col("is_object"), NOT_AN_OBJECT), (F.col("known").isNull(), "unknown sale"),
                      (price.isNull(), "no active article"), (~F.coalesce(quantity > 0, F.lit(False)), "quantity is no positive whole number"))
    lines = decided.filter("accepted").select(
        "seq", "ts", "sale_id", "article_id", name.alias("product_name"), quantity.cast("int").alias("quantity"), price.alias("unit_price"),
        (quantity * price).cast(SUM_MONEY).alias("total_price"))
    before = items.join(lines.select("sale_id"), "sale_id", "left_semi").groupBy("sale_id").agg(F.sum("total_price").alias("_before"))
    added = materialize(
        keyed_scan(lines, ["sale_id"], ["seq"], "total_price", "sum", "_added", slices=seq_slice()).join(before, "sale_id", "left")
        .withColumn("sale_total", (F.coalesce("_before", F.lit(0)) + F.col("_added")).cast(SUM_MONEY)), "added-lines")
    first = items.agg(F.coalesce(F.max("item_id"), F.lit(0)).alias("_last_id"))
    new_items = global_position(added, ["seq"], "_place").join(F.broadcast(first)).select(
        (F.col("_last_id") + F.col("_place")).alias("item_id"), "sale_id", "article_id", "product_name", F.col("article_id").alias("product_code"),
        "quantity", "unit_price", F.col("total_price").try_cast(MONEY).alias("total_price"), F.col("ts").alias("created_at"))
    totals = added.groupBy("sale_id").agg(F.max_by("sale_total", "seq").alias("_total"))
    changed = sales.join(totals, "sale_id").withColumn("total_amount", F.col("_total").try_cast(MONEY))
    return ChangeResult(added.select("seq", "sale_id", "article_id", "product_name", "quantity", "unit_price", "total_price", "sale_total"),
                        replace_rows(sales, changed, "sale_id"), decisions_of(decided), {"new_items": new_items.select(*items.columns)})


def file_reports(reports: DataFrame, employees: DataFrame, staff_versions: DataFrame, log: DataFrame) -> ChangeResult:
    """New reports under the name and role that their author had at that moment.

    ``staff_versions`` tells what earlier calls made of employees (see ``staff.change_staff``). A report date that is
    none counts as missing.
    """
    versions = materialize(staff_versions, "versions")
    hired = versions.filter("created").select("user_id", "employee_id", F.col("seq").alias("_since"))
    authors = user_employee(employees).withColumn("_since", F.lit(None).cast("long")).unionByName(hired)
    on_file = employees.select("employee_id", F.struct("full_name", "role").alias("_stored"))
    calls = (calls_for(log, "report").drop("employee_id")
             .join(authors.join(on_file, "employee_id", "left"), (F.col("actor_id") == F.col("user_id")) & (F.coalesce("_since", F.lit(-1)) < F.col("seq")), "left"))
    calls = latest_before(calls, versions, "employee_id", F.struct("full_name", "role"), "_now").withColumn("_author", F.coalesce("_now", "_stored"))
    missing = F.lit(False)
    for name in ("department", "title", "summary", "category"):
        missing = missing | filled(name).isNull()
    decided = _decide(calls, (F.col("action") != "create", UNKNOWN_ACTION), (~F.col("is_object"), NOT_AN_OBJECT), (missing, "a required field is missing"),
                      (outside(filled("priority"), PRIORITIES), "unknown priority"), (F.col("employee_id").isNull(), "actor has no employee record"))
    numbers = reports.select(F.col("report_id").cast("decimal(38,0)").alias("_num"))
    filed = materialize(numbered_after(decided.filter("accepted"), numbers, [], "report_id").select(
        "seq", "report_id", F.col("employee_id").alias("author_id"), F.col("_author.full_name").alias("author_name"),
        F.col("_author.role").alias("author_role"), "b.department", "b.title", "b.summary", F.col("b.fullContent").alias("full_content"),
        F.coalesce(filled("priority"), F.lit("Normal")).alias("priority"), "b.category", F.lit(False).alias("is_read"),
        F.coalesce(date_in("reportDate"), F.to_date("ts")).alias("report_date"),
        F.coalesce(filled("reportTime"), F.date_format("ts", "HH:mm:ss")).alias("report_time"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at")), "filed")
    return ChangeResult(filed.select("seq", "author_id", "author_name", "author_role", "department", "title", "category", "priority", "report_date", "report_time"),
                        reports.unionByName(filed.select(*reports.columns)), decisions_of(decided))


def decide_others(log: DataFrame) -> DataFrame:
    """Refusals of calls whose target is unknown."""
    return log.filter(~F.col("target").isin(*RECORD_FIELDS)).dropDuplicates(["seq"]).select(
        "seq", "target", "action", F.lit(False).alias("accepted"), F.lit("unknown target").alias("reason"), "body")

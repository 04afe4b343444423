"""Declared schemas of the back-office tables.

Every table is read with one of these ``StructType``s; nothing is inferred.
Money is ``decimal(12,2)``, timestamps are wall-clock ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DecimalType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType,
)

MONEY = DecimalType(12, 2)
SUM_MONEY = DecimalType(22, 2)
TS = TimestampNTZType()


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


STAMPS = (("created_at", TS), ("updated_at", TS))

STAFF_USERS = _schema(
    ("user_id", LongType()), ("username", StringType()), ("first_name", StringType()),
    ("last_name", StringType()), ("email", StringType()), ("phone", StringType()),
    ("role", StringType()), ("department", StringType()), ("status", StringType()),
    ("hiring_date", DateType()), ("last_login", TS), *STAMPS,
)

EMPLOYEES = _schema(
    ("employee_id", StringType()), ("user_id", LongType()), ("first_name", StringType()),
    ("last_name", StringType()), ("full_name", StringType()), ("email", StringType()),
    ("phone", StringType()), ("role", StringType()), ("status", StringType()),
    ("hiring_date", DateType()), *STAMPS,
)

ARTICLES = _schema(
    ("article_id", StringType()), ("name", StringType()), ("full_name", StringType()),
    ("type", StringType()), ("service", StringType()), ("client_type", StringType()),
    ("price", MONEY), ("currency", StringType()), ("stock", IntegerType()),
    ("is_active", BooleanType()), *STAMPS,
)

CLIENT_ACCOUNTS = _schema(
    ("client_id", LongType()), ("client_name", StringType()), ("phone", StringType()),
    ("email", StringType()), ("address", StringType()), ("location", StringType()),
    ("client_type", StringType()), ("is_existing_client", BooleanType()),
    ("created_by", LongType()), *STAMPS,
)

SALE_HEADERS = _schema(
    ("sale_id", LongType()), ("reference", StringType()), ("client_id", LongType()),
    ("client_name", StringType()), ("client_phone", StringType()),
    ("client_email", StringType()), ("client_address", StringType()),
    ("client_type", StringType()), ("total_amount", MONEY), ("status", StringType()),
    ("notes", StringType()), ("sale_date", DateType()), ("validated_at", TS),
    ("validated_by", LongType()), ("completed_at", TS), ("created_by", LongType()),
    *STAMPS, ("used_recommendations", BooleanType()),
)

SALE_ITEMS = _schema(
    ("item_id", LongType()), ("sale_id", LongType()), ("article_id", StringType()),
    ("product_name", StringType()), ("product_code", StringType()),
    ("quantity", IntegerType()), ("unit_price", MONEY), ("total_price", MONEY),
    ("created_at", TS),
)

INVOICES = _schema(
    ("invoice_id", LongType()), ("invoice_number", StringType()), ("sale_id", LongType()),
    ("sale_reference", StringType()), ("client_id", LongType()),
    ("client_name", StringType()), ("client_phone", StringType()),
    ("client_type", StringType()), ("amount", MONEY), ("paid_amount", MONEY),
    ("status", StringType()), ("issue_date", DateType()), ("due_date", DateType()),
    ("paid_date", DateType()), ("created_by", LongType()), *STAMPS,
)

SALE_FLAGS = _schema(
    ("flag_id", StringType()), ("sale_id", LongType()), ("advisor_id", LongType()),
    ("severity", StringType()), ("title", StringType()), ("description", StringType()),
    ("status", StringType()), ("created_at", TS), ("reviewed_at", TS),
    ("reviewed_by", LongType()),
)

LOT = StructType([
    StructField("id", LongType(), True), StructField("article_id", StringType(), True),
    StructField("quantity_received", IntegerType(), True),
    StructField("quantity_remaining", IntegerType(), True),
    StructField("unit_price", MONEY, True), StructField("created_at", TS, True),
])

WAREHOUSE_ORDERS = _schema(
    ("order_id", StringType()), ("requester_id", StringType()),
    ("requester_name", StringType()), ("supplier", StringType()),
    ("warehouse_location", StringType()), ("warehouse_type", StringType()),
    ("total_amount", MONEY), ("currency", StringType()), ("item_count", IntegerType()),
    ("expected_delivery_date", DateType()), ("arrived_date", DateType()),
    ("status", StringType()), ("notes", StringType()), ("signed_at", TS),
    ("signed_by", StringType()), *STAMPS, ("lots", ArrayType(LOT, True)),
)

REPORTS = _schema(
    ("report_id", LongType()), ("author_id", StringType()), ("author_name", StringType()),
    ("author_role", StringType()), ("department", StringType()), ("title", StringType()),
    ("summary", StringType()), ("full_content", StringType()), ("priority", StringType()),
    ("category", StringType()), ("is_read", BooleanType()), ("report_date", DateType()),
    ("report_time", StringType()), *STAMPS,
)

SALE_REQUESTS = _schema(
    ("seq", LongType()), ("ts", TS), ("actor_id", LongType()),
    ("endpoint", StringType()), ("body", StringType()),
)

CHANGE_EVENTS = _schema(
    ("seq", LongType()), ("ts", TS), ("actor_id", LongType()), ("target", StringType()),
    ("action", StringType()), ("sale_id", LongType()), ("invoice_id", LongType()),
    ("article_id", StringType()), ("order_id", StringType()), ("report_id", LongType()),
    ("flag_id", StringType()), ("user_id", LongType()), ("amount", MONEY),
    ("quantity", IntegerType()), ("status", StringType()), ("arrived_date", DateType()),
    ("is_read", BooleanType()), ("mine", BooleanType()),
)

RECORD_REQUESTS = _schema(
    ("seq", LongType()), ("ts", TS), ("actor_id", LongType()), ("target", StringType()),
    ("action", StringType()), ("sale_id", LongType()), ("invoice_id", LongType()),
    ("client_id", LongType()), ("article_id", StringType()), ("employee_id", StringType()),
    ("order_id", StringType()), ("body", StringType()),
)

# Table name -> declared schema.
TABLES: dict[str, StructType] = {
    "staff_users": STAFF_USERS,
    "employees": EMPLOYEES,
    "articles": ARTICLES,
    "client_accounts": CLIENT_ACCOUNTS,
    "sale_headers": SALE_HEADERS,
    "sale_items": SALE_ITEMS,
    "invoices": INVOICES,
    "sale_flags": SALE_FLAGS,
    "warehouse_orders": WAREHOUSE_ORDERS,
    "reports": REPORTS,
    "sale_requests": SALE_REQUESTS,
    "change_events": CHANGE_EVENTS,
}

# What can be loaded: the business tables and the log of calls that create or update one record.
LOADABLE = TABLES | {"record_requests": RECORD_REQUESTS}

# Fact tables and the date column their snapshots are partitioned on (by month).
MONTH_PARTITIONED = {
    "sale_headers": "sale_date",
    "sale_items": "created_at",
    "invoices": "issue_date",
}

# Body of a caller-priced sale request or of a recommendation cart. Numbers are
# read as text so that quoted quantities ("2") and odd decimals survive parsing
# and are validated explicitly.
REQUEST_ITEM = StructType([
    StructField("article_id", StringType(), True),
    StructField("article_name", StringType(), True),
    StructField("quantity", StringType(), True),
    StructField("unit_price", StringType(), True),
])

REQUEST_BODY = StructType([
    StructField("client_id", StringType(), True),
    StructField("clientId", StringType(), True),
    StructField("client_name", StringType(), True),
    StructField("client_phone", StringType(), True),
    StructField("client_email", StringType(), True),
    StructField("client_address", StringType(), True),
    StructField("client_type", StringType(), True),
    StructField("notes", StringType(), True),
    StructField("status", StringType(), True),
    StructField("items", ArrayType(REQUEST_ITEM, True), True),
])

# Fields that a logged call may carry, by what it creates or updates; all are read as text.
RECORD_FIELDS: dict[str, tuple[str, ...]] = {
    "sale_item": ("article_id", "quantity"),
    "invoice": ("paid_amount", "status", "due_date"),
    "client": ("client_name", "phone", "email", "address", "location", "client_type"),
    "article": ("name", "fullName", "type", "service", "clientType", "price", "stock"),
    "order": ("requesterId", "requesterName", "supplier", "warehouseLocation", "warehouseType",
              "totalAmount", "itemCount", "expectedDeliveryDate", "notes"),
    "user": ("firstName", "lastName", "email", "phone", "department"),
    "employee": ("firstName", "lastName", "familyName", "username", "role", "status", "email",
                 "phone", "hiringDate"),
    "report": ("department", "title", "summary", "fullContent", "priority", "category",
               "reportDate", "reportTime"),
}

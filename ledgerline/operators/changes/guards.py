"""Guarded deletes and staff offboarding.

Every guard is an existence test against the referencing tables, done as a
join with the distinct referenced keys (a partial aggregate, so a key
referenced by a third of the facts costs no more than any other).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType


def _blockers(name: str, *sources: tuple[DataFrame, str, str]) -> DataFrame:
    """Per referenced key: the names of the tables whose rows refer to it."""
    parts = [df.filter(F.col(col).isNotNull()).select(F.col(col).alias(name)).distinct()
               .withColumn("_table", F.lit(label)) for df, col, label in sources]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy(name).agg(F.concat_ws(", ", F.array_sort(F.collect_set("_table")))
                                   .alias("blocked_by"))


def delete_guarded(clients: DataFrame, orders: DataFrame, articles: DataFrame,
                   sales: DataFrame, invoices: DataFrame, items: DataFrame) -> dict[str, DataFrame]:
    """Treat every client, order and article as a delete request and decide it.

    A client goes only if no sale or invoice refers to it; an order only in
    status Pending Approval or Rejected (its lots go with it); an article only
    if no sale line and no lot refers to it. Returns ``decisions`` (one row
    per request), ``refused`` (with the blocking tables) and the snapshots
    without the deleted rows.
    """
    client_refs = _blockers("client_id", (sales, "client_id", "sale_headers"),
                            (invoices, "client_id", "invoices"))
    lots = orders.select(F.explode("lots").alias("lot")).select(F.col("lot.article_id").alias("article_id"))
    article_refs = _blockers("article_id", (items, "article_id", "sale_items"),
                             (lots, "article_id", "warehouse_orders.lots"))
    c = clients.select("client_id").join(client_refs, "client_id", "left")
    a = articles.select("article_id").join(article_refs, "article_id", "left")
    o = orders.select("order_id", F.when(
        ~F.coalesce(F.col("status").isin("Pending Approval", "Rejected"), F.lit(False)),
        F.concat(F.lit("status "), F.coalesce(F.col("status"), F.lit("NULL")))).alias("blocked_by"))
    decided = (c.select(F.lit("client_accounts").alias("table_name"),
                        F.col("client_id").cast(StringType()).alias("key"), "blocked_by")
               .unionByName(o.select(F.lit("warehouse_orders").alias("table_name"),
                                     F.col("order_id").alias("key"), "blocked_by"))
               .unionByName(a.select(F.lit("articles").alias("table_name"),
                                     F.col("article_id").alias("key"), "blocked_by")))
    decisions = decided.select("table_name", "key", F.col("blocked_by").isNull().alias("deleted"))
    refused = decided.filter(F.col("blocked_by").isNotNull())
    kept_clients = clients.join(c.filter(F.col("blocked_by").isNull()).select("client_id"),
                                "client_id", "left_anti")
    kept_orders = orders.join(o.filter(F.col("blocked_by").isNull()).select("order_id"),
                              "order_id", "left_anti")
    kept_articles = articles.join(a.filter(F.col("blocked_by").isNull()).select("article_id"),
                                  "article_id", "left_anti")
    return {"decisions": decisions, "refused": refused, "client_accounts": kept_clients,
            "warehouse_orders": kept_orders, "articles": kept_articles}


def offboard_employees(employees: DataFrame, users: DataFrame, clients: DataFrame,
                       sales: DataFrame, invoices: DataFrame, flags: DataFrame,
                       orders: DataFrame, reports: DataFrame) -> dict[str, DataFrame]:
    """Decide for every employee whether removing them (and their user) is allowed.

    Refused when a client, sale (creator or validator) or invoice refers to the
    employee's user. An allowed removal deletes the employee, the user and the
    user's flags, and clears flag reviewers, order requesters and signers, and
    report authors. ``decisions`` carries the counts of what would be removed
    or cleared (NULL when refused); the other entries are the snapshots after
    all allowed removals.
    """
    blockers = _blockers("user_id", (clients, "created_by", "client_accounts"),
                         (sales, "created_by", "sale_headers"),
                         (sales, "validated_by", "sale_headers"),
                         (invoices, "created_by", "invoices"))
    flags_by_advisor = flags.groupBy(F.col("advisor_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("flags_removed"))
    # A flag of the reviewer's own goes with them.
    reviews_by_user = flags.filter(F.col("reviewed_by") != F.col("advisor_id")).groupBy(
        F.col("reviewed_by").alias("user_id")).agg(F.count(F.lit(1)).alias("reviews_cleared"))
    order_links = (orders.select("order_id", F.explode(F.array_distinct(F.array(
                        "requester_id", "signed_by"))).alias("employee_id"))
                         .filter(F.col("employee_id").isNotNull())
                         .groupBy("employee_id").agg(F.count(F.lit(1)).alias("orders_unlinked")))
    report_links = (reports.filter(F.col("author_id").isNotNull())
                           .groupBy(F.col("author_id").alias("employee_id"))
                           .agg(F.count(F.lit(1)).alias("reports_unlinked")))
    e = (employees.select("employee_id", "user_id")
                  .join(blockers, "user_id", "left")
                  .join(flags_by_advisor, "user_id", "left")
                  .join(reviews_by_user, "user_id", "left")
                  .join(order_links, "employee_id", "left")
                  .join(report_links, "employee_id", "left"))
    allowed = F.col("user_id").isNull() | F.col("blocked_by").isNull()
    zero = F.lit(0).cast(LongType())

    def count(c):
        return F.when(allowed, F.coalesce(F.col(c), zero))

    decisions = e.select("employee_id", allowed.alias("allowed"),
                         F.when(allowed & F.col("user_id").isNotNull(),
                                F.coalesce("flags_removed", zero))
                          .when(allowed, zero).alias("flags_removed"),
                         F.when(allowed & F.col("user_id").isNotNull(),
                                F.coalesce("reviews_cleared", zero))
                          .when(allowed, zero).alias("reviews_cleared"),
                         count("orders_unlinked").alias("orders_unlinked"),
                         count("reports_unlinked").alias("reports_unlinked"))
    gone = e.filter(allowed).select("employee_id", "user_id")
    gone_users = gone.filter(F.col("user_id").isNotNull()).select("user_id").distinct()
    gone_emps = gone.select("employee_id")
    emp_ids = gone_emps.select(F.col("employee_id").alias("_gone_emp"), F.lit(True).alias("_g"))
    user_ids = gone_users.select(F.col("user_id").alias("_gone_user"), F.lit(True).alias("_gu"))

    def clear(df: DataFrame, column: str, ids: DataFrame, id_col: str, flag: str) -> DataFrame:
        cols = df.columns
        joined = df.join(ids, df[column] == ids[id_col], "left")
        return joined.select(*[F.when(F.col(flag).isNotNull(), F.lit(None)).otherwise(F.col(c))
                               .cast(df.schema[c].dataType).alias(c) if c == column else F.col(c)
                               for c in cols])

    new_flags = clear(flags.join(gone_users.withColumnRenamed("user_id", "advisor_id"),
                                 "advisor_id", "left_anti").select(*flags.columns),
                      "reviewed_by", user_ids, "_gone_user", "_gu")
    new_orders = clear(clear(orders, "requester_id", emp_ids, "_gone_emp", "_g"),
                       "signed_by", emp_ids, "_gone_emp", "_g")
    new_reports = clear(reports, "author_id", emp_ids, "_gone_emp", "_g")
    refused = e.filter(~allowed).select("employee_id", "user_id", "blocked_by")
    return {"decisions": decisions, "refused": refused,
            "employees": employees.join(gone_emps, "employee_id", "left_anti"),
            "staff_users": users.join(gone_users, "user_id", "left_anti"),
            "sale_flags": new_flags, "warehouse_orders": new_orders, "reports": new_reports}

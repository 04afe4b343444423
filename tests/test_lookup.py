"""Lookups by key against plain Python over the same rows."""

import pyarrow.parquet as pq
import os

from pyspark.sql import functions as F

from ledgerline.operators.lookup import lookup_by_keys
from ledgerline.sources.tables import Tables


def test_order_and_user_lookups(spark, sf001):
    t = Tables(spark, sf001)
    keys = t.warehouse_orders.select(F.col("order_id").alias("key")).unionByName(
        spark.createDataFrame([("PO-0000-000",)], "key string"))
    got = {r.key: r.found for r in lookup_by_keys("warehouse_orders", t.warehouse_orders, keys).collect()}
    assert got.pop("PO-0000-000") is False and all(got.values())
    users = pq.read_table(os.path.join(sf001, "staff_users.parquet")).to_pylist()
    ukeys = spark.createDataFrame([(u["user_id"],) for u in users] + [(-1,)], "key long")
    found = {r.key: (r.found, r.username) for r in lookup_by_keys("staff_users", t.staff_users, ukeys).collect()}
    assert found[-1] == (False, None)
    assert all(found[u["user_id"]] == (True, u["username"]) for u in users)


def test_inactive_articles_are_not_found(spark, sf001):
    t = Tables(spark, sf001)
    keys = t.articles.select(F.col("article_id").alias("key"))
    got = lookup_by_keys("articles", t.articles, keys).join(
        t.articles.select(F.col("article_id").alias("key"), F.col("is_active").alias("_active")), "key")
    assert got.filter(F.col("found") != F.coalesce("_active", F.lit(False))).count() == 0

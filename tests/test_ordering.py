"""Distributed ordering tools against plain pandas, with a key holding a third of the rows."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerline.functions.ordering import global_position, keyed_position, keyed_scan, paged
from ledgerline.operators.changes.stock import apply_stock_movements


@pytest.fixture(scope="module")
def frame(spark):
    rng = np.random.RandomState(7)
    n = 20000
    pdf = pd.DataFrame({"seq": np.arange(n), "k": np.where(np.arange(n) % 3 == 0, 1, rng.randint(0, 40, n)),
                        "v": rng.randint(-50, 50, n).astype(float)})
    pdf.loc[pdf.index % 17 == 0, "v"] = np.nan
    df = spark.createDataFrame(pdf).withColumn("v", F.col("v").cast("long"))
    return pdf, df


def test_global_position_is_a_total_order(frame):
    pdf, df = frame
    got = global_position(df, [F.col("v").desc_nulls_last(), "seq"]).toPandas()
    want = pdf.sort_values(["v", "seq"], ascending=[False, True], na_position="last")
    assert list(got.sort_values("position").seq) == list(want.seq)
    assert sorted(got.position) == list(range(1, len(pdf) + 1))


def test_every_row_is_numbered_once_over_many_slices(spark):
    # Wide rows and small partitions: a second sort of the same frame would be cut elsewhere.
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k", "spark.sql.shuffle.partitions": "64",
             "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    before = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        n = 200_000
        df = spark.range(0, n, 1, 12).select(
            "id", F.xxhash64("id").alias("h"), F.sha2(F.col("id").cast("string"), 256).alias("a"),
            F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("b"))
        got = keyed_position(global_position(df, ["h", "id"]), ["b"], ["id"], name="place").toPandas()
        assert sorted(got.position) == list(range(1, n + 1))
        assert (got.sort_values("h").position.diff().dropna() == 1).all()
        assert (got.place == got.id // 50 + 1).all()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_paged_totals(frame):
    _, df = frame
    got = paged(df, ["seq"], 20).select("position", "page", "total", "total_pages").toPandas()
    assert (got.total == 20000).all() and (got.total_pages == 1000).all()
    assert (got.page == (got.position + 19) // 20).all()


def test_keyed_position(frame):
    pdf, df = frame
    got = keyed_position(df, ["k"], ["seq"]).toPandas().set_index("seq").position
    want = pdf.sort_values("seq").groupby("k").cumcount() + 1
    assert (got.sort_index().values == want.sort_index().values).all()


@pytest.mark.parametrize("op", ["sum", "min", "max"])
@pytest.mark.parametrize("sliced", [False, True])
def test_keyed_scan(frame, op, sliced):
    pdf, df = frame
    slices = F.floor(F.col("seq") / 700) if sliced else None
    got = keyed_scan(df, ["k"], ["seq"], "v", op, "r", slices=slices).toPandas().set_index("seq").r
    ordered = pdf.sort_values("seq")
    want = getattr(ordered.groupby("k")["v"], f"cum{op}")().groupby(ordered["k"]).ffill()
    both = pd.concat([got.sort_index().astype(float), want.sort_index()], axis=1)
    assert np.allclose(both.iloc[:, 0], both.iloc[:, 1], equal_nan=True)


def test_stock_floor_matches_step_by_step(spark):
    # Random movement sequences made up for the test, one article per sequence.
    rng = random.Random(11)
    articles, moves, want = [], [], {}
    seq = 0
    for a in range(300):
        aid = f"A{a:04d}"
        stock = rng.choice([None, 0, 3, 10, 50])
        articles.append((aid, stock))
        x = stock
        for _ in range(rng.randint(1, 25)):
            op = rng.choice(["set", "add", "subtract", "subtract"])
            q = rng.randint(1, 20)
            seq += 1
            moves.append((seq, aid, op, q))
            if op == "set":
                x = q
            elif op == "add":
                x = (x or 0) + q
            else:
                x = max((x or 0) - q, 0)
        want[aid] = x
    art = spark.createDataFrame(
        [(a, "n", "n", "Subscription", "Internet", "Residential", 1, "DA", s, True, None, None)
         for a, s in articles],
        "article_id string, name string, full_name string, type string, service string, "
        "client_type string, price int, currency string, stock int, is_active boolean, "
        "created_at timestamp_ntz, updated_at timestamp_ntz").withColumn("price", F.col("price").cast("decimal(12,2)"))
    log = spark.createDataFrame(moves, "seq long, article_id string, action string, quantity int").select(
        "seq", F.lit("2025-12-01 10:00:00").cast("timestamp_ntz").alias("ts"), F.lit(1).cast("long").alias("actor_id"),
        F.lit("article").alias("target"), "action", "article_id", "quantity")
    got = {r.article_id: r.stock for r in apply_stock_movements(art, log).summary.collect()}
    assert got == want

"""Boundary cases of thresholds and worked examples, on small rows built here.

All rows below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators import audit, catalog, sales, workforce
from ledgerline.operators.changes.registrations import patch_rows
from ledgerline.operators.changes.sales import apply_sale_events
from ledgerline.operators.changes.stock import apply_stock_movements
from ledgerline.sources.schemas import (
    ARTICLES, CHANGE_EVENTS, EMPLOYEES, SALE_FLAGS, SALE_HEADERS, STAFF_USERS,
)

AS_OF = dt.datetime(2025, 12, 31, 23, 0, 0)


def frame(spark, schema, rows):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def log(spark, rows):
    base = {"ts": dt.datetime(2025, 12, 10, 9, 0), "actor_id": 1}
    return frame(spark, CHANGE_EVENTS, [{**base, **r} for r in rows])


def test_stock_status_boundaries(spark):
    arts = frame(spark, ARTICLES, [{"article_id": f"A{i}", "stock": s} for i, s in
                                   enumerate([None, 0, 5, 6, 20, 21, -3])])
    got = {r.article_id: r.stock_status for r in catalog.stock_status(arts).collect()}
    assert list(got.values()) == ["N/A", "Critical", "Critical", "Low", "Low", "Good", "Critical"]


def _sale(i, created, total, updated=None, creator=7):
    return {"sale_id": i, "reference": f"S{i}", "client_name": "c", "created_by": creator,
            "created_at": created, "updated_at": updated or created + dt.timedelta(hours=1),
            "total_amount": Decimal(total), "sale_date": created.date(), "status": "Draft"}


def _titles(spark, rows):
    flags = frame(spark, SALE_FLAGS, [])
    hits = audit.detect_suspicious_sales(frame(spark, SALE_HEADERS, rows), flags, AS_OF, 30)
    return {(r.sale_id, r.title) for r in hits.collect()}


def test_business_hours_edges(spark):
    day = dt.datetime(2025, 12, 20)
    times = [day.replace(hour=7, minute=59, second=59), day.replace(hour=8),
             day.replace(hour=17, minute=59, second=59), day.replace(hour=18)]
    got = _titles(spark, [_sale(i, t, "100") for i, t in enumerate(times)])
    assert {s for s, t in got if t == audit.OFF_HOURS_TITLE} == {0, 3}


def test_spike_needs_more_than_three_times_the_mean(spark):
    day = dt.datetime(2025, 12, 20, 10)
    base = [_sale(i, day + dt.timedelta(minutes=i), "10000") for i in range(3)]
    assert not {t for _, t in _titles(spark, base + [_sale(9, day, "90000")])
                if t == audit.AMOUNT_SPIKE_TITLE}
    assert (9, audit.AMOUNT_SPIKE_TITLE) in _titles(spark, base + [_sale(9, day, "90001")])


def test_quick_edit_window(spark):
    day = dt.datetime(2025, 12, 20, 10)
    rows = [_sale(1, day, "50001", day), _sale(2, day, "50001", day + dt.timedelta(seconds=120)),
            _sale(3, day, "50001", day + dt.timedelta(seconds=121)), _sale(4, day, "50000", day)]
    got = {s for s, t in _titles(spark, rows) if t == audit.QUICK_EDIT_TITLE}
    assert got == {1, 2}


def test_january_compares_with_december(spark):
    rows = [_sale(1, dt.datetime(2024, 12, 5, 10), "200"), _sale(2, dt.datetime(2025, 1, 5, 10), "300")]
    r = sales.sales_month_comparison(frame(spark, SALE_HEADERS, rows), 2025, 1).first()
    assert (float(r.current), float(r.previous), r.change) == (300.0, 200.0, 50.0)
    empty = sales.sales_month_comparison(frame(spark, SALE_HEADERS, rows), 2025, 3).first()
    assert (float(empty.current), float(empty.previous), empty.change) == (0.0, 0.0, 0.0)


def test_leap_day_tenure(spark):
    emp = frame(spark, EMPLOYEES, [{"employee_id": "E1", "status": "Active",
                                    "hiring_date": dt.date(2020, 2, 29)}])
    on = lambda d: workforce.employee_tenure(emp, dt.datetime.combine(d, dt.time())).first().years_of_service
    assert on(dt.date(2021, 2, 28)) == 0 and on(dt.date(2021, 3, 1)) == 1


def test_stock_example(spark):
    arts = frame(spark, ARTICLES, [{"article_id": "A", "stock": 5, "is_active": True}])
    res = apply_stock_movements(arts, log(spark, [
        {"seq": 1, "target": "article", "action": "subtract", "article_id": "A", "quantity": 10},
        {"seq": 2, "target": "article", "action": "add", "article_id": "A", "quantity": 3},
        {"seq": 3, "target": "article", "action": "reset", "article_id": "A", "quantity": 3},
        {"seq": 4, "target": "article", "action": "add", "article_id": "A", "quantity": 0}]))
    r = res.summary.first()
    assert (r.stock, r.accepted_moves, r.rejected_moves) == (3, 2, 2)


def test_transition_example(spark):
    heads = frame(spark, SALE_HEADERS, [{"sale_id": 1, "reference": "S1", "client_name": "c",
                                         "status": "Draft"}])
    res = apply_sale_events(heads, log(spark, [
        {"seq": 1, "target": "sale", "action": "complete", "sale_id": 1},
        {"seq": 2, "target": "sale", "action": "validate", "sale_id": 1},
        {"seq": 3, "target": "sale", "action": "cancel", "sale_id": 1},
        {"seq": 4, "target": "sale", "action": "validate", "sale_id": 99}]))
    r = res.summary.first()
    assert (r.status, r.accepted_events, r.rejected_events) == ("Validated", 1, 2)
    assert res.rejected.filter(F.col("seq") == 4).first().reason == "unknown sale"


def test_money_labels_and_percent_change(spark):
    from ledgerline.functions.expr import money_label, pct_change
    df = spark.createDataFrame(
        [(Decimal("1590.00"), Decimal("100.00")), (Decimal("1590.50"), Decimal("0.00")),
         (Decimal("1234567.89"), Decimal("3.00")), (Decimal("0.05"), Decimal("0.10"))],
        "amount decimal(12,2), previous decimal(22,2)")
    got = df.select(money_label("amount").alias("label"),
                    pct_change(F.col("amount").cast("decimal(22,2)"), "previous").alias("change")).collect()
    assert [r.label for r in got] == ["1,590 DA", "1,590.5 DA", "1,234,567.89 DA", "0.05 DA"]
    assert [r.change for r in got] == [1490.0, 0.0, 41152163.0, -50.0]


def test_one_of_two_users_asking_for_the_same_email_gets_it(spark):
    users = frame(spark, STAFF_USERS, [{"user_id": i, "email": f"u{i}@made-up.test"} for i in (1, 2, 3)])
    day = dt.datetime(2025, 12, 1)
    patches = spark.createDataFrame(
        [(5, day, 2, "new@made-up.test"), (4, day, 1, "new@made-up.test"), (6, day, 3, "u1@made-up.test")],
        "seq long, ts timestamp_ntz, user_id long, email string")
    res = patch_rows("staff_users", users, patches)
    assert {r.seq: r.accepted for r in res.decisions.collect()} == {4: True, 5: False, 6: False}
    assert {r.user_id: r.email for r in res.snapshot.collect()} == {
        1: "new@made-up.test", 2: "u2@made-up.test", 3: "u3@made-up.test"}

"""Cart allocation against one cart at a time, and rules that the stored tables have no case of."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators import sales
from ledgerline.operators.changes.guards import offboard_employees
from ledgerline.operators.changes.totals import recompute_sale_totals
from ledgerline.sources.tables import Tables


def one_by_one(carts, stock):
    left, granted = dict(stock), {}
    for seq, lines in sorted(carts.items()):
        granted[seq] = all(left[article] >= quantity for article, quantity in lines.items())
        if granted[seq]:
            for article, quantity in lines.items():
                left[article] -= quantity
    return granted


def test_a_sale_without_its_last_line_comes_to_zero(spark, sf001):
    t = Tables(spark, sf001)
    sale = t.sale_items.join(t.sale_headers, "sale_id").select("sale_id").first()[0]
    left = t.sale_items.filter(F.col("sale_id") != sale)
    result = recompute_sale_totals(t.sale_headers, left, touched=spark.createDataFrame([(sale,)], "sale_id long"))
    assert [tuple(r) for r in result.summary.select("sale_id", "total_amount").collect()] == [(sale, 0)]
    assert result.snapshot.filter(F.col("sale_id") == sale).first().total_amount == 0


def test_a_flag_that_goes_is_not_cleared_too(spark, sf001):
    t = Tables(spark, sf001)
    person = t.employees.filter("user_id is not null").first()
    # Made up: the person's own flag, reviewed by themselves, and one of a colleague that they reviewed.
    flags = t.sale_flags.limit(2).withColumn("reviewed_by", F.lit(person.user_id)).withColumn("advisor_id", F.lit(person.user_id) + F.row_number().over(
        Window.orderBy("flag_id")) - 1)
    found = offboard_employees(t.employees, t.staff_users, t.client_accounts.limit(0), t.sale_headers.limit(0), t.invoices.limit(0), flags,
                               t.warehouse_orders, t.reports)["decisions"].filter(F.col("employee_id") == person.employee_id).first()
    assert (found.flags_removed, found.reviews_cleared) == (1, 1)


def test_a_month_of_every_year(spark, sf001):
    t = Tables(spark, sf001)
    rows = sales.sales_by_period(t.sale_headers, month=3)
    assert rows.count() == t.sale_headers.filter("month(sale_date) = 3").count()
    assert {r[0] for r in rows.select(F.year("sale_date")).distinct().collect()} == {2024, 2025}


def test_totals_are_set_in_one_pass_over_the_sales(spark, sf001, capsys):
    t = Tables(spark, sf001)
    snapshot = recompute_sale_totals(t.sale_headers, t.sale_items).snapshot
    capsys.readouterr()
    snapshot.explain()
    assert capsys.readouterr().out.count("sale_headers.parquet") == 1
    assert snapshot.count() == t.sale_headers.count()

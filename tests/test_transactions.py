"""Sales-transaction reports against independent SQL over the same tables."""

import pytest

from ledgerline.plans import transactions as plans
from conftest import assert_same

CASES = [
    (plans.daily_stats, plans.DAILY_FIGURES_SQL),
    (plans.recent_sales, plans.RECENT_SALES_SQL),
    (plans.weekly_performance, plans.WEEK_REVENUE_SQL),
    (plans.sold_products, plans.SOLD_LINES_SQL),
    (plans.sold_products_kpis, plans.SOLD_TOTALS_SQL),
    (plans.sold_products_stats, plans.VALIDATED_30_DAYS_SQL),
    (plans.sales_search, plans.SALES_SEARCH_SQL),
    (plans.export_sale_details_json, plans.SALE_DETAILS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, duck, job, sql):
    assert_same(job(spark, sf001), duck, sql)


def test_sold_products_by_day_counts_every_sale(spark, sf001):
    sold = plans.sold_products(spark, sf001)
    days = plans.sold_products_by_day(spark, sf001).collect()
    assert sum(d["count"] for d in days) == sold.count()
    for d in days:
        assert len(d["sales"]) == d["count"]
        assert d["amount"].endswith(" DA")

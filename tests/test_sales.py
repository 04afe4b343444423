"""Sales reports against independent SQL over the same tables."""

import pytest

from ledgerline.plans import sales as plans
from conftest import assert_same

CASES = [
    (plans.sales_by_period, plans.SALES_OF_MONTH_SQL),
    (plans.sales_monthly_totals, plans.MONTHLY_TOTALS_SQL),
    (plans.sales_summary, plans.YEAR_SUMMARY_SQL),
    (plans.sales_month_comparison, plans.MONTH_COMPARISON_SQL),
    (plans.sales_trend, plans.TRAILING_TREND_SQL),
    (plans.sales_by_advisor, plans.LATEST_SALES_PER_CREATOR_SQL),
    (plans.sales_by_client, plans.CLIENT_HISTORY_SQL),
    (plans.completed_monthly_revenue, plans.COMPLETED_REVENUE_BY_MONTH_SQL),
    (plans.top_clients, plans.TOP_CLIENTS_SQL),
    (plans.advisor_performance, plans.CREATOR_PERFORMANCE_SQL),
    (plans.sales_dashboard, plans.DASHBOARD_SQL),
    (plans.monthly_revenue_lookup, plans.STORED_MONTH_REVENUE_SQL),
    (plans.protocol_compliance, plans.PROTOCOL_COMPLIANCE_SQL),
    (plans.sales_status_totals, plans.STATUS_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, duck, job, sql):
    assert_same(job(spark, sf001), duck, sql)


def test_approx_clients_within_five_percent(spark, sf001, duck):
    got = {(r.year, r.month): r for r in plans.approx_sales_summary(spark, sf001).collect()}
    exact = duck.execute("""
        SELECT year(sale_date), month(sale_date), count(*), count(DISTINCT client_id)
        FROM sale_headers WHERE sale_date IS NOT NULL GROUP BY 1, 2""").fetchall()
    assert len(got) == len(exact)
    for y, m, n, clients in exact:
        row = got[(y, m)]
        assert row.sales == n
        assert abs(row.approx_clients - clients) <= 0.05 * clients

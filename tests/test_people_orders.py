"""Procurement, workforce, report, client and invoice jobs against independent SQL."""

import pytest

from ledgerline.plans import clients, procurement, reports, workforce
from conftest import assert_same

CASES = [
    (procurement.order_search, procurement.ORDER_SEARCH_SQL),
    (procurement.order_stats, procurement.ORDER_FIGURES_SQL),
    (procurement.orders_by_status, procurement.ORDERS_PER_STATUS_SQL),
    (procurement.pending_orders, procurement.PENDING_ORDERS_SQL),
    (procurement.distinct_suppliers, procurement.SUPPLIERS_SQL),
    (procurement.distinct_locations, procurement.LOCATIONS_SQL),
    (workforce.employee_stats, workforce.HEAD_COUNTS_SQL),
    (workforce.employee_search, workforce.EMPLOYEE_SEARCH_SQL),
    (workforce.employee_tenure, workforce.TENURE_SQL),
    (workforce.user_activity, workforce.ACTIVITY_FEED_SQL),
    (workforce.user_dashboard, workforce.USER_DASHBOARD_SQL),
    (reports.visible_reports, reports.VISIBLE_REPORTS_SQL),
    (reports.report_stats, reports.REPORT_COUNTS_SQL),
    (reports.urgent_reports, reports.URGENT_UNREAD_SQL),
    (reports.report_departments, reports.DEPARTMENTS_SQL),
    (reports.report_categories, reports.CATEGORIES_SQL),
    (reports.report_search, reports.REPORT_SEARCH_SQL),
    (clients.client_directory, clients.CLIENT_DIRECTORY_SQL),
    (clients.client_match, clients.CLIENT_MATCH_SQL),
    (clients.client_profile, clients.CLIENT_PROFILE_SQL),
    (clients.invoice_search, clients.INVOICE_SEARCH_SQL),
    (clients.invoice_stats, clients.INVOICE_TOTALS_SQL),
    (clients.receivables_by_client, clients.RECEIVABLES_SQL),
    (clients.invoice_detail, clients.INVOICE_DETAIL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, duck, job, sql):
    assert_same(job(spark, sf001), duck, sql)

"""Physical plans: filters and column pruning reach the Parquet scan; no Cartesian products."""

import pytest

from ledgerline.plans import audit, clients, reports, sales, transactions


@pytest.fixture
def plan_text(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out
    return explain


def test_month_filter_is_pushed_to_the_scan(spark, sf001, plan_text, monkeypatch):
    # The sorted rows are written before they are numbered; unwritten, the whole plan can be seen.
    monkeypatch.setattr("ledgerline.functions.ordering.materialize", lambda df, name: df)
    plan = plan_text(sales.sales_by_period(spark, sf001))
    assert "PushedFilters: [IsNotNull(sale_date), GreaterThanOrEqual(sale_date,2025-12-01)" in plan
    assert "LessThan(sale_date,2026-01-01)" in plan


def test_scan_reads_only_needed_columns(spark, sf001, plan_text):
    plan = plan_text(sales.sales_monthly_totals(spark, sf001))
    read = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert read and all("notes" not in line and "client_email" not in line for line in read)


@pytest.mark.parametrize("job", [
    transactions.sold_products, clients.client_profile, clients.receivables_by_client,
    audit.suspicious_sale_audit, reports.urgent_reports, sales.sales_by_client,
])
def test_no_cartesian_product(spark, sf001, job, plan_text):
    plan = plan_text(job(spark, sf001))
    assert "CartesianProduct" not in plan

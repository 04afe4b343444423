"""Audit and catalogue jobs against independent SQL over the same tables."""

import pytest

from ledgerline.plans import audit, catalog
from conftest import assert_same

CASES = [
    (audit.flag_count, audit.OPEN_FLAGS_SQL),
    (audit.advisor_scorecard, audit.SCORECARD_SQL),
    (audit.advisor_flags, audit.ADVISOR_OPEN_FLAGS_SQL),
    (audit.suspicious_sale_audit, audit.SUSPICIOUS_SALES_SQL),
    (audit.reference_audit, audit.REFERENCE_AUDIT_SQL),
    (audit.reference_trace, audit.REFERENCE_TRACE_SQL),
    (catalog.stock_status, catalog.STOCK_LEVELS_SQL),
    (catalog.article_stats, catalog.ACTIVE_ARTICLE_COUNTS_SQL),
    (catalog.low_stock, catalog.LOW_STOCK_SQL),
    (catalog.article_search, catalog.ARTICLE_SEARCH_SQL),
    (catalog.inventory_summary, catalog.INVENTORY_SQL),
    (catalog.recommend_articles, catalog.RECOMMENDATIONS_SQL),
    (catalog.lookup_articles_by_keys, catalog.CODE_LOOKUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, duck, job, sql):
    assert_same(job(spark, sf001), duck, sql)


def test_audit_is_idempotent(spark, sf001, tmp_path):
    from ledgerline.operators import audit as ops
    from ledgerline.sources.tables import load_snapshot
    added = audit.suspicious_sale_audit(spark, sf001, out=str(tmp_path / "run1"))
    assert added.count() > 0
    import glob
    snap = glob.glob(str(tmp_path / "run1" / "attempt-*" / "snapshot"))[0]
    flags = load_snapshot(spark, snap, "sale_flags")
    from ledgerline.sources.tables import Tables
    assert flags.count() == Tables(spark, sf001).sale_flags.count() + added.count()
    assert flags.select("flag_id").distinct().count() == flags.count()
    assert audit.suspicious_sale_audit(spark, sf001, out=str(tmp_path / "run1")).inputFiles() == added.inputFiles()
    again = ops.detect_suspicious_sales(Tables(spark, sf001).sale_headers, flags, audit.AS_OF,
                                        audit.AUDIT_DAYS)
    assert again.count() == 0


def test_audit_summary_counts_new_flags(spark, sf001):
    summary = audit.audit_run_summary(spark, sf001)
    flags = audit.suspicious_sale_audit(spark, sf001)
    assert sum(r.new_flags for r in summary.collect()) == flags.count()

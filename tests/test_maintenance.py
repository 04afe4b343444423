"""Maintenance jobs against independent SQL, plus the schema guard."""

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import quality
from ledgerline.plans import maintenance as plans
from ledgerline.sources.tables import SchemaMismatch, Tables, load_table, write_table
from conftest import assert_same, data_dir


@pytest.mark.parametrize("job,sql", [
    (plans.recompute_sale_totals, plans.SALE_TOTALS_SQL),
    (plans.check_sale_line_constraints, plans.LINE_RULES_SQL),
    (plans.delete_guarded, plans.GUARDED_DELETES_SQL),
    (plans.offboard_employees, plans.OFFBOARDING_SQL),
    (plans.load_snapshots, plans.TABLE_ROWS_SQL),
], ids=["recompute_sale_totals", "check_sale_line_constraints", "delete_guarded",
        "offboard_employees", "load_snapshots"])
def test_matches_sql(spark, sf001, duck, job, sql):
    assert_same(job(spark, sf001), duck, sql)


def test_schema_mismatch_fails(spark, sf001, tmp_path):
    bad = load_table(spark, sf001, "articles").withColumn("stock", F.col("stock").cast("string"))
    write_table(bad, str(tmp_path), "articles")
    with pytest.raises(SchemaMismatch):
        load_table(spark, str(tmp_path), "articles")


def test_check_constraints_reports_every_row(spark):
    """Repeated rows and keys count one by one, in the logs too."""
    location = data_dir("odd")
    t = Tables(spark, location)
    found = {(r.table_name, r.rule): r["count"] for r in plans.check_constraints(spark, location)
             .groupBy("table_name", "rule").count().collect()}
    for table, key in quality.KEYS.items():
        repeated = t[table].filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1")
        assert found.get((table, f"unique:{key}"), 0) == (repeated.agg(F.sum("count")).first()[0] or 0)
        assert found.get((table, f"not_null:{key}"), 0) == t[table].filter(F.col(key).isNull()).count()
    bad = t.sale_items.filter("quantity <= 0").count()
    assert found.get(("sale_items", "check:quantity_positive"), 0) == bad
    lost = t.change_events.filter("status = 'Lost'").count()
    assert found.get(("change_events", "domain:status"), 0) == lost
    for (table, column), (parent, parent_key) in quality.FOREIGN.items():
        known = t[parent].select(F.col(parent_key).alias(column))
        missing = t[table].filter(F.col(column).isNotNull()).join(known, column, "left_anti").count()
        assert found.get((table, f"foreign:{column}"), 0) == missing, (table, column)
    for table, columns in quality.UNIQUE.items():
        for column in columns:
            repeated = t[table].filter(F.col(column).isNotNull()).groupBy(column).count().filter("count > 1")
            assert found.get((table, f"unique:{column}"), 0) == (repeated.agg(F.sum("count")).first()[0] or 0)

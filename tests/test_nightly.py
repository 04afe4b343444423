"""The night's work, stopped after every step and started again."""

import os

import pytest

import replay
from conftest import rows_of_spark, rows_of_sql
from ledgerline.plans import nightly
from ledgerline.sources.tables import committed_outputs, read_output

REPORT = """
SELECT s.sale_date, count(*) AS sales, coalesce(sum(s.total_amount), 0) AS revenue, count(*) FILTER (s.status = 'Completed') AS completed,
       count(*) FILTER (s.sale_id NOT IN (SELECT sale_id FROM sale_headers)) AS new_sales, coalesce(sum(f.n), 0) AS new_flags
FROM after_sale_headers s
LEFT JOIN (SELECT sale_id, count(*) AS n FROM after_sale_flags WHERE flag_id NOT IN (SELECT flag_id FROM sale_flags) GROUP BY 1) f USING (sale_id)
WHERE s.sale_date IS NOT NULL GROUP BY 1
"""


def test_a_stopped_night_goes_on_and_applies_nothing_twice(spark, sf001, duck, tmp_path, monkeypatch):
    out, failed, ran = str(tmp_path / "night"), set(), []

    def stopping(name, step):
        def run(tables):
            if name not in failed:
                failed.add(name)
                raise RuntimeError("stopped")
            ran.append(name)
            return step(tables)
        return run

    monkeypatch.setattr(nightly, "STEPS", [(name, stopping(name, step), changed) for name, step, changed in nightly.STEPS])
    for _ in nightly.STEPS:
        with pytest.raises(RuntimeError):
            nightly.nightly_close(spark, sf001, out)
        assert committed_outputs(spark, out) is None
    report = rows_of_spark(nightly.nightly_close(spark, sf001, out))
    assert ran == [name for name, _, _ in nightly.STEPS]
    assert rows_of_spark(nightly.nightly_close(spark, sf001, out)) == report and len(ran) == len(nightly.STEPS)

    after = nightly.tables_after(spark, sf001, out)
    for name in ("sale_headers", "sale_items", "sale_flags", "articles"):
        path = str(tmp_path / name)
        after[name].write.parquet(path)
        duck.execute(f"CREATE VIEW after_{name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    assert rows_of_sql(duck, REPORT) == report

    steps = {name: committed_outputs(spark, os.path.join(out, "steps", name)) for name in ("carts", "requests", "audit")}
    one = lambda sql: duck.execute(sql).fetchone()[0]
    created = one("SELECT count(*) FROM after_sale_headers") - one("SELECT count(*) FROM sale_headers")
    carts, requests = (read_output(spark, steps[name], "accepted").count() for name in ("carts", "requests"))
    assert created == carts + requests and requests == len(replay.ingest(sf001)) and carts
    assert one("SELECT count(*) - count(DISTINCT sale_id) FROM after_sale_headers") == 0
    # Lines and changes may name sales that don't exist; no new sale is mistaken for one of them.
    new = "SELECT sale_id FROM after_sale_headers WHERE sale_id NOT IN (SELECT sale_id FROM sale_headers)"
    for name in ("sale_items", "change_events", "invoices", "sale_flags"):
        assert one(f"SELECT count(*) FROM {name} WHERE sale_id IN ({new})") == 0
    # Every total is that of its lines now.
    assert one("""SELECT count(*) FROM after_sale_headers JOIN (SELECT sale_id, sum(total_price) AS t FROM after_sale_items GROUP BY 1) USING (sale_id)
                  WHERE total_amount IS DISTINCT FROM t""") == 0
    assert one("SELECT min(stock) FROM after_articles") >= 0

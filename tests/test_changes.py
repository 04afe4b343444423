"""Change-log jobs against a plain event-by-event replay of the same rules."""

import pytest

import replay
from conftest import normalize
from ledgerline.plans import changes

CASES = [
    (changes.apply_sale_events, replay.sale_events),
    (changes.apply_invoice_payments, replay.invoice_payments),
    (changes.apply_stock_movements, replay.stock_movements),
    (changes.apply_order_events, replay.order_events),
    (changes.apply_report_read_marks, replay.report_read_marks),
    (changes.apply_flag_reviews, replay.flag_reviews),
    (changes.record_logins, replay.logins),
]


def _as_set(rows):
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("job,model", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_replay(spark, job, model, scale, tmp_path):
    from conftest import data_dir
    location = data_dir(scale)
    got = _as_set(job(spark, location, out=str(tmp_path / "out")).collect())
    want = _as_set(model(location).values())
    assert len(got) == len(want)
    assert got == want


def test_rerun_reuses_committed_output(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    first = changes.apply_sale_events(spark, sf001, out=out).count()
    again = changes.apply_sale_events(spark, sf001, out=out)
    assert again.count() == first
    assert len(list((tmp_path / "out").glob("attempt-*"))) == 1


def test_change_log_covers_every_seq(spark, sf001, duck, tmp_path):
    got = changes.apply_change_log(spark, sf001, out=str(tmp_path / "out"))
    assert got.count() == duck.execute("SELECT count(DISTINCT seq) FROM change_events").fetchone()[0]
    assert got.select("seq").distinct().count() == got.count()

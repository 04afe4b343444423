"""Streaming jobs: the final result equals one batch run over the same rows.

The inputs are the test tables cut into several files (and, for the change
log, with repeated rows spread over different files) so that the streams see
several micro-batches.
"""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from conftest import normalize
from ledgerline.plans import audit, changes, streams
from ledgerline.plans.streams import AS_OF
from ledgerline.sources.tables import load_table
from ledgerline.streaming import change_log, daily_sales


def _as_set(rows):
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)


def _split(table: pa.Table, folder, parts: int, repeat_tail: int = 0):
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        piece = table.slice(lo, hi - lo)
        if repeat_tail and i:
            piece = pa.concat_tables([table.slice(max(lo - repeat_tail, 0), min(repeat_tail, lo)), piece])
        pq.write_table(piece, os.path.join(folder, f"part-{i:03d}.parquet"))
    return str(folder)


def test_daily_sales_stream_equals_batch(spark, sf001, tmp_path):
    table = pq.read_table(os.path.join(sf001, "sale_headers.parquet"))
    # Rows are streamed in an order unrelated to sale dates, so earlier days get late updates.
    table = table.take(sorted(range(table.num_rows), key=lambda i: (i * 7919) % table.num_rows))
    src = _split(table, tmp_path / "src", 5)
    got = streams.stream_daily_sales(spark, sf001, out=str(tmp_path / "out"), source=src)
    want = daily_sales.daily_figures(load_table(spark, sf001, "sale_headers"))
    assert _as_set(got.collect()) == _as_set(want.collect())


def test_daily_sales_stream_resumes(spark, sf001, tmp_path):
    table = pq.read_table(os.path.join(sf001, "sale_headers.parquet"))
    src = tmp_path / "src"
    n = table.num_rows
    _split(table.slice(0, n // 2), src, 2)
    out = str(tmp_path / "out")
    streams.stream_daily_sales(spark, sf001, out=out, source=str(src))
    pq.write_table(table.slice(n // 2, n - n // 2), os.path.join(src, "part-later.parquet"))
    got = streams.stream_daily_sales(spark, sf001, out=out, source=str(src))
    want = daily_sales.daily_figures(load_table(spark, sf001, "sale_headers"))
    assert _as_set(got.collect()) == _as_set(want.collect())


def test_audit_stream_equals_batch(spark, sf001, tmp_path):
    table = pq.read_table(os.path.join(sf001, "sale_headers.parquet"))
    src = _split(table, tmp_path / "src", 4)
    got = streams.stream_suspicious_sale_audit(spark, sf001, out=str(tmp_path / "out"), source=src)
    want = audit.suspicious_sale_audit(spark, sf001).drop("created_at")
    assert _as_set(got.collect()) == _as_set(want.collect())


def test_change_stream_equals_batch(spark, sf001, tmp_path):
    table = pq.read_table(os.path.join(sf001, "change_events.parquet"))
    table = table.take(sorted(range(table.num_rows), key=lambda i: table["seq"][i].as_py()))
    src = _split(table, tmp_path / "src", 3, repeat_tail=25)
    got = streams.stream_change_log(spark, sf001, out=str(tmp_path / "out"), source=src)
    want = changes.apply_change_log(spark, sf001, out=str(tmp_path / "batch")).select(
        "seq", "target", "action", "accepted")
    assert _as_set(got.collect()) == _as_set(want.collect())


def test_change_stream_keeps_snapshots_current(spark, sf001, tmp_path):
    from ledgerline.sources.tables import load_snapshot
    from ledgerline.streaming.batches import committed_batches
    table = pq.read_table(os.path.join(sf001, "change_events.parquet"))
    table = table.take(sorted(range(table.num_rows), key=lambda i: table["seq"][i].as_py()))
    src = _split(table, tmp_path / "src", 3, repeat_tail=25)
    out = tmp_path / "out"
    streams.stream_change_log(spark, sf001, out=str(out), source=src)
    latest = committed_batches(spark, str(out / "batches"))[-1][1]
    users = {r.user_id: r.last_login for r in load_snapshot(spark, os.path.join(latest, "snapshot"),
                                                            "staff_users").collect()}
    logins = changes.record_logins(spark, sf001, out=str(tmp_path / "logins")).collect()
    assert logins and all(users[r.user_id] == r.last_login for r in logins)
    stock = {r.article_id: r.stock for r in load_snapshot(spark, os.path.join(latest, "snapshot"),
                                                          "articles").collect()}
    moved = changes.apply_stock_movements(spark, sf001, out=str(tmp_path / "stock")).collect()
    assert moved and all(stock[r.article_id] == r.stock for r in moved)


def test_a_change_seen_first_after_later_ones_is_quarantined(spark, sf001, tmp_path):
    from ledgerline.streaming.change_log import stream_quarantined
    table = pq.read_table(os.path.join(sf001, "change_events.parquet"))
    table = table.take(sorted(range(table.num_rows), key=lambda i: table["seq"][i].as_py())).slice(0, 400)
    seqs = table["seq"].to_pylist()
    late = seqs[100]
    kept = table.filter([s != late for s in seqs])
    src = tmp_path / "src"
    _split(kept, src, 1)
    out = str(tmp_path / "out")
    streams.stream_change_log(spark, sf001, out=out, source=str(src))
    pq.write_table(table.slice(90, 20), os.path.join(src, "part-later.parquet"))
    got = streams.stream_change_log(spark, sf001, out=out, source=str(src)).collect()
    assert late not in {r.seq for r in got} and {r.seq for r in got} == set(seqs) - {late}
    assert {r.seq for r in stream_quarantined(spark, out).collect()} == {late}


def test_a_batch_decides_each_change_once(spark, sf001, tmp_path, monkeypatch, capsys):
    kept = {}
    commit = change_log.commit_batch
    monkeypatch.setattr(change_log, "commit_batch", lambda s, root, batch, parts, tables: kept.update(parts) or commit(s, root, batch, parts, tables))
    streams.stream_change_log(spark, sf001, out=str(tmp_path / "out"))
    capsys.readouterr()
    kept["decisions"].explain()
    plan = capsys.readouterr().out
    # Running totals need windows; the decisions are read from where they were kept instead.
    assert "Scan parquet" in plan and "Window" not in plan

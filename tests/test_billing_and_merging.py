"""Issued invoices, merged clients, article pairs and JSON dumps."""

import datetime as dt
import json
import os
from decimal import Decimal
from urllib.parse import unquote, urlparse

import pytest

from ledgerline.operators.changes.billing import issue_invoices
from ledgerline.operators.changes.merging import merge_duplicate_clients
from ledgerline.operators.changes.registrations import patch_rows
from ledgerline.plans import catalog, clients
from ledgerline.session import materialize
from ledgerline.sources import json_dump
from ledgerline.sources.json_dump import load_json_dump
from ledgerline.sources.schemas import ARTICLES, CLIENT_ACCOUNTS, INVOICES, SALE_HEADERS
from ledgerline.sources.tables import load_snapshot, load_table, write_table
from conftest import assert_same

NOW = dt.datetime(2025, 12, 31, 23)


def frame(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


@pytest.mark.parametrize("job,sql", [
    (catalog.articles_bought_together, catalog.BOUGHT_TOGETHER_SQL),
    (clients.issue_invoices, clients.ISSUED_INVOICES_SQL),
    (clients.merge_duplicate_clients, clients.MERGED_CLIENTS_SQL),
], ids=["articles_bought_together", "issue_invoices", "merge_duplicate_clients"])
def test_matches_sql(spark, sf001, duck, job, sql):
    assert_same(job(spark, sf001), duck, sql)


def test_every_sold_sale_is_billed_once(spark):
    sales = frame(spark, SALE_HEADERS, [
        {"sale_id": i, "reference": f"S{i}", "status": s, "total_amount": a}
        for i, s, a in [(1, "Validated", Decimal(5)), (2, "Draft", Decimal(5)), (3, "Completed", None),
                        (4, "Completed", Decimal(7)), (5, "Validated", Decimal(9)), (6, "Validated", Decimal(1))]])
    invoices = frame(spark, INVOICES, [
        {"invoice_id": 8, "invoice_number": "INV-2025-9999", "sale_id": 4, "amount": Decimal(7)},
        {"invoice_id": 9, "invoice_number": "INV-2024-99999", "sale_reference": "S5", "amount": Decimal(9)}])
    first = issue_invoices(sales, invoices, NOW)
    assert [(r.invoice_id, r.invoice_number, r.sale_id) for r in first["issued"].orderBy("sale_id").collect()] == [
        (10, "INV-2025-10000", 1), (11, "INV-2025-10001", 6)]
    assert [r.sale_id for r in first["unpriced"].collect()] == [3]
    assert issue_invoices(sales, first["invoices"], NOW)["issued"].count() == 0
    none = issue_invoices(sales, invoices.limit(0), NOW)["issued"]
    assert min(r.invoice_number for r in none.collect()) == "INV-2025-0001"


def test_clients_with_one_phone_become_one(spark):
    people = frame(spark, CLIENT_ACCOUNTS, [{"client_id": i, "phone": p} for i, p in [
        (3, "05 50-1"), (2, "(0550)1"), (7, "05501"), (4, "-"), (5, "-"), (6, None)]])
    sales = frame(spark, SALE_HEADERS, [{"sale_id": i, "client_id": c} for i, c in [(1, 3), (2, 3), (3, 2), (4, None)]])
    invoices = frame(spark, INVOICES, [{"invoice_id": 1, "client_id": 7}])
    got = merge_duplicate_clients(people, sales, invoices)
    assert {tuple(r) for r in got["merged"].collect()} == {(3, 2, 2, 0), (7, 2, 0, 1)}
    assert {r.client_id for r in got["client_accounts"].collect()} == {2, 4, 5, 6}
    assert {r.sale_id: r.client_id for r in got["sale_headers"].collect()} == {1: 2, 2: 2, 3: 2, 4: None}
    again = merge_duplicate_clients(got["client_accounts"], got["sale_headers"], got["invoices"])
    assert again["merged"].count() == 0


def test_json_dump_comes_back_typed_with_defaults(spark, tmp_path):
    """The lines are made up for the test, broken ones included."""
    name = 'a "b"\n\r \\ é'
    lines = [json.dumps({"article_id": "A1", "name": name, "price": 12.5, "created_at": "2025-01-02T03:04:05.123456"}),
             json.dumps({"article_id": "A2", "currency": "EUR", "stock": 3, "is_active": False}),
             "[]", "7", "{broken", '{"article_id": "A3", "stock": "many"}']
    (tmp_path / "dump.json").write_text("\n".join(lines), encoding="utf-8")
    out = str(tmp_path / "out")
    counts = {r.column_name: (r.rows, r.defaulted, r.nulls)
              for r in load_json_dump(spark, str(tmp_path / "dump.json"), "articles", out, NOW).collect()}
    rows = {r.article_id: r for r in load_snapshot(spark, out, "articles").collect()}
    assert rows["A1"].name == name and rows["A1"].created_at == dt.datetime(2025, 1, 2, 3, 4, 5, 123456)
    assert (rows["A1"].price, rows["A1"].currency, rows["A1"].is_active) == (Decimal("12.50"), "DA", True)
    assert (rows["A2"].currency, rows["A2"].created_at, rows["A2"].is_active) == ("EUR", NOW, False)
    assert counts["currency"] == (2, 1, 0) and counts["stock"] == (2, 0, 1) and set(counts) == set(ARTICLES.names)
    assert {r.value for r in spark.read.text(f"{out}/quarantine/articles").collect()} == set(lines[2:])


def test_a_patch_can_clear_a_field(spark):
    articles = frame(spark, ARTICLES, [{"article_id": a, "name": a, "stock": 4, "is_active": True} for a in ("A1", "A2")])
    patches = spark.createDataFrame(
        [(1, NOW, "A1", None, ["stock"]), (2, NOW, "A2", None, ["stock"]), (3, NOW, "A2", 9, None), (4, NOW, "A1", None, ["name"])],
        "seq long, ts timestamp_ntz, article_id string, stock int, clear array<string>")
    result = patch_rows("articles", articles, patches)
    assert {r.article_id: r.stock for r in result.snapshot.collect()} == {"A1": None, "A2": 9}
    assert {r.seq: r.reason for r in result.rejected.collect()} == {4: "required field cleared"}


def test_a_date_range_reads_only_its_months(spark, sf001, tmp_path, capsys):
    sales = load_table(spark, sf001, "sale_headers")
    write_table(sales, str(tmp_path), "sale_headers")
    start, end = dt.date(2025, 10, 5), dt.date(2025, 11, 3)
    some = load_snapshot(spark, str(tmp_path), "sale_headers", start, end)
    assert some.count() == sales.filter(sales.sale_date.between(start, end)).count() > 0
    assert load_snapshot(spark, str(tmp_path), "sale_headers").count() == sales.count()
    capsys.readouterr()
    some.explain("formatted")
    filters = [line for line in capsys.readouterr().out.splitlines() if "PartitionFilters" in line]
    assert filters and "2025-10" in filters[0]


def test_json_lines_that_fit_are_kept_once(spark, tmp_path, monkeypatch):
    # Made-up articles with names that hardly compress.
    staged = []
    monkeypatch.setattr(json_dump, "materialize", lambda df, name: staged.append(materialize(df, name)) or staged[-1])
    spark.range(20_000).selectExpr("CAST(id AS string) AS article_id", "sha2(CAST(id AS string), 512) AS name").write.json(str(tmp_path / "dump"))
    load_json_dump(spark, str(tmp_path / "dump"), "articles", str(tmp_path / "out"), NOW)
    size = lambda df: sum(os.path.getsize(unquote(urlparse(f).path)) for f in df.inputFiles())
    assert size(staged[0]) < 1.5 * size(load_snapshot(spark, str(tmp_path / "out"), "articles"))

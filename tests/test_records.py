"""Logged create and update calls against a plain call-by-call replay."""

import functools

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, normalize
from ledgerline.operators.changes import records, staff
from ledgerline.plans import records as jobs
from ledgerline.sources.tables import Tables, committed_outputs, load_snapshot, read_output
from replay_records import World

world = functools.cache(World)


def same(got, want):
    got, want = (sorted((tuple(map(normalize, row)) for row in rows), key=repr) for rows in (got, want))
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a == b


WANTED = {
    jobs.apply_client_requests: lambda w: w.final("client", w.clients, ["client_name", "phone", "email", "address", "location", "client_type"]),
    jobs.apply_invoice_requests: lambda w: w.final("invoice", w.invoices, ["paid_amount", "status", "due_date", "paid_date"]),
    jobs.apply_article_requests: lambda w: w.final("article", w.articles, ["name", "full_name", "type", "service", "client_type", "price", "stock"]),
    jobs.apply_order_requests: lambda w: w.final("order", w.orders, [
        "supplier", "warehouse_location", "warehouse_type", "total_amount", "item_count", "expected_delivery_date", "notes"]),
    jobs.apply_staff_requests: lambda w: w.staff,
    jobs.apply_sale_line_requests: lambda w: w.lines,
    jobs.apply_report_requests: lambda w: w.reports,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", WANTED, ids=lambda job: job.__name__)
def test_job_matches_replay(spark, job, scale):
    same(job(spark, data_dir(scale)).collect(), WANTED[job](world(data_dir(scale))))


def test_whole_log_in_one_commit(spark, sf001, tmp_path):
    out, w, t = str(tmp_path / "out"), world(sf001), Tables(spark, sf001)
    got = {r.seq: r.accepted for r in jobs.apply_record_requests(spark, sf001, out).collect()}
    assert got == w.accepted
    attempt = committed_outputs(spark, out)
    rejected = read_output(spark, attempt, "rejected")
    assert rejected.count() == sum(not ok for ok in w.accepted.values())
    assert rejected.filter("body is null or reason = ''").count() == 0
    new = {name: load_snapshot(spark, f"{attempt}/snapshot", name) for name in (
        "articles", "employees", "staff_users", "client_accounts", "invoices", "warehouse_orders", "reports", "sale_headers", "sale_items")}
    same(new["articles"].select("article_id", "name", "price", "stock").collect(), [
        (key, a["name"], a["price"], a["stock"]) for key, a in w.articles.items()])
    same(new["employees"].select("employee_id", "user_id", "full_name", "role", "status").collect(), [
        (key, e["user_id"], e["full_name"], e["role"], e["status"]) for key, e in w.employees.items()])
    emails = {r.user_id: r.email for r in new["staff_users"].collect()}
    assert emails.keys() == w.users.keys() and all(u.get("email") in (None, emails[key]) for key, u in w.users.items())
    assert new["sale_items"].count() == t.sale_items.count() + len(w.lines) == new["sale_items"].select("item_id").distinct().count()
    assert new["reports"].count() == t.reports.count() + len(w.reports)
    sold = {line[1] for line in w.lines}
    same(new["sale_headers"].filter(F.col("sale_id").isin(*sold)).select("sale_id", "total_amount").collect(), [(s, w.totals[s]) for s in sold])
    for name in ("client_accounts", "invoices", "sale_headers"):
        assert new[name].count() == t[name].count()
    # A second run finds the committed outputs.
    jobs.apply_record_requests(spark, sf001, out)
    assert committed_outputs(spark, out) == attempt


LOG = "seq long, ts timestamp_ntz, actor_id long, target string, action string, sale_id long, invoice_id long, client_id long, article_id string, employee_id string, order_id string, body string"


def calls(spark, *rows):
    """Calls made up for a test: seq, actor, target, action, keys and body."""
    return spark.createDataFrame(
        [{"seq": seq, "actor_id": actor, "target": target, "action": action, "body": body, **keys} for seq, actor, target, action, keys, body in rows],
        LOG).withColumn("ts", F.lit("2025-12-03 10:00:00").cast("timestamp_ntz"))


def test_a_freed_email_can_be_taken_again(spark, sf001):
    t = Tables(spark, sf001)
    one, two = [r.employee_id for r in t.employees.join(t.staff_users, "user_id").orderBy("employee_id").limit(2).collect()]
    update = lambda seq, who, email: (seq, 1, "employee", "update", {"employee_id": who}, f'{{"email": "{email}"}}')
    log = calls(spark, update(1, one, "a@made.up"), update(2, two, "a@made.up"), update(3, one, "b@made.up"), update(4, two, "a@made.up"),
                update(5, two, "a@made.up"), (6, 1, "employee", "create", {}, '{"firstName": "A", "familyName": "B", "role": "Agent", "username": "made.up"}'))
    result = staff.change_staff(t.employees, t.staff_users, log)
    assert {r.seq: r.accepted for r in result.summary.collect()} == {1: True, 2: False, 3: True, 4: True, 5: True, 6: True}
    assert result.extra["staff_users"].filter("username = 'made.up' and email is not null").count() == 1


def test_lines_take_the_price_of_their_moment(spark, sf001):
    t = Tables(spark, sf001)
    sale = t.sale_headers.select("sale_id").first()[0]
    line = lambda seq: (seq, 1, "sale_item", "create", {"sale_id": sale}, '{"article_id": "ART001"}')
    log = calls(spark, line(1), (2, 1, "article", "update", {"article_id": "ART001"}, '{"price": "12.345"}'), line(3),
                (4, 1, "article", "update", {"article_id": "ART001"}, '{"name": "New"}'), line(5), (6, 1, "other", "create", {}, "{}"))
    versions = records.change_articles(t.articles, log).extra["article_versions"]
    found = {r.seq: r for r in records.add_sale_lines(t.sale_headers, t.sale_items, t.articles, versions, log).summary.collect()}
    assert [str(found[s].unit_price) for s in (3, 5)] == ["12.35", "12.35"] and found[1].unit_price != found[3].unit_price
    assert found[5].product_name == "New" != found[3].product_name
    assert found[5].sale_total - found[1].sale_total == found[3].total_price * 2
    assert [r.reason for r in records.decide_others(log).collect()] == ["unknown target"]

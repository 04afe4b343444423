"""Client and receivables jobs, with SQL stating the same results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import clients as client_ops
from ledgerline.operators import invoices as invoice_ops
from ledgerline.operators.changes import billing, merging
from ledgerline.plans.sqltext import page_columns_sql
from ledgerline.session import scratch_path
from ledgerline.sources.tables import Tables, publish_outputs, read_output

# The standard client-match terms; terms shorter than two characters are skipped.
MATCH_TERMS = ["ka", "MI", "Selva", "0991", "é", "x"]


def client_directory(spark: SparkSession, location: str) -> DataFrame:
    """Clients matching 'ka' with lifetime totals, newest first, in pages of 20."""
    t = Tables(spark, location)
    return client_ops.client_directory(t.client_accounts, t.sale_headers, q="ka", page_size=20)


CLIENT_DIRECTORY_SQL = """
WITH s AS (SELECT client_id, count(*) AS n, sum(total_amount) AS amt FROM sale_headers GROUP BY 1),
m AS (SELECT c.client_id, c.client_name, c.phone, c.client_type, c.created_at,
             coalesce(s.n, 0) AS total_sales, CAST(coalesce(s.amt, 0) AS DECIMAL(22,2)) AS total_spent
      FROM client_accounts c LEFT JOIN s ON s.client_id = c.client_id
      WHERE contains(lower(c.client_name), 'ka') OR contains(lower(c.phone), 'ka')
         OR contains(lower(c.email), 'ka'))
SELECT client_id, client_name, phone, client_type, total_sales, total_spent,
       """ + page_columns_sql("created_at DESC NULLS LAST, client_id", 20) + """
FROM m
"""


def client_match(spark: SparkSession, location: str) -> DataFrame:
    """First ten clients by name for each standard term."""
    return client_ops.client_match(Tables(spark, location).client_accounts, MATCH_TERMS)


CLIENT_MATCH_SQL = """
WITH t(term) AS (VALUES ('ka'), ('MI'), ('Selva'), ('0991'))
SELECT term, CAST(rank AS INTEGER) AS rank, client_id, client_name, phone, email, client_type, location
FROM (SELECT t.term, c.*, row_number() OVER (PARTITION BY t.term
             ORDER BY c.client_name COLLATE "C" NULLS LAST, c.client_id) AS rank
      FROM t JOIN client_accounts c
        ON contains(lower(c.client_name), lower(t.term)) OR contains(lower(c.phone), lower(t.term)))
WHERE rank <= 10
"""


def client_profile(spark: SparkSession, location: str) -> DataFrame:
    """Every client with totals, ten latest sales and ten latest invoices."""
    t = Tables(spark, location)
    return client_ops.client_profile(t.client_accounts, t.sale_headers, t.invoices)


CLIENT_PROFILE_SQL = """
WITH s AS (SELECT client_id, count(*) AS n, sum(total_amount) AS amt FROM sale_headers GROUP BY 1),
ls AS (SELECT client_id, list({'sale_id': sale_id, 'reference': reference, 'total_amount': total_amount,
                              'status': status, 'sale_date': sale_date}
                             ORDER BY sale_date DESC NULLS LAST, sale_id DESC) AS sales
       FROM (SELECT * FROM sale_headers WHERE client_id IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY sale_date DESC NULLS LAST, sale_id DESC) <= 10)
       GROUP BY client_id),
li AS (SELECT client_id, list({'invoice_id': invoice_id, 'invoice_number': invoice_number, 'amount': amount,
                              'paid_amount': paid_amount, 'status': status, 'issue_date': issue_date,
                              'due_date': due_date}
                             ORDER BY issue_date DESC NULLS LAST, invoice_id DESC) AS invoices
       FROM (SELECT * FROM invoices WHERE client_id IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY issue_date DESC NULLS LAST, invoice_id DESC) <= 10)
       GROUP BY client_id)
SELECT c.client_id, c.client_name, c.phone, c.client_type, coalesce(s.n, 0) AS total_sales,
       CAST(coalesce(s.amt, 0) AS DECIMAL(22,2)) AS total_spent,
       coalesce(ls.sales, []) AS sales, coalesce(li.invoices, []) AS invoices
FROM client_accounts c LEFT JOIN s ON s.client_id = c.client_id
LEFT JOIN ls ON ls.client_id = c.client_id LEFT JOIN li ON li.client_id = c.client_id
"""


def invoice_search(spark: SparkSession, location: str) -> DataFrame:
    """Invoices matching 'ra' issued from 2025-12-01 on, newest first, in pages of 20."""
    t = Tables(spark, location)
    return invoice_ops.invoice_search(t.invoices, t.staff_users, q="ra", start=dt.date(2025, 12, 1),
                                      page_size=20)


INVOICE_SEARCH_SQL = """
WITH m AS (SELECT i.*, u.first_name || ' ' || u.last_name AS created_by_name
           FROM invoices i LEFT JOIN staff_users u ON u.user_id = i.created_by
           WHERE (contains(lower(i.invoice_number), 'ra') OR contains(lower(i.client_name), 'ra')
                  OR contains(lower(i.client_phone), 'ra')) AND i.issue_date >= DATE '2025-12-01')
SELECT invoice_id, invoice_number, client_name, amount, status, created_by_name,
       """ + page_columns_sql("created_at DESC NULLS LAST, invoice_id", 20) + """
FROM m
"""


def invoice_stats(spark: SparkSession, location: str) -> DataFrame:
    """Whole-table invoice totals and counts by status."""
    return invoice_ops.invoice_stats(Tables(spark, location).invoices)


INVOICE_TOTALS_SQL = """
SELECT count(*) AS total_invoices, CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS total_amount,
       CAST(coalesce(sum(paid_amount), 0) AS DECIMAL(22,2)) AS amount_paid,
       CAST(coalesce(sum(amount - paid_amount), 0) AS DECIMAL(22,2)) AS amount_due,
       count(*) FILTER (WHERE status = 'Paid') AS paid_count,
       count(*) FILTER (WHERE status = 'Pending') AS pending_count,
       count(*) FILTER (WHERE status = 'Overdue') AS overdue_count
FROM invoices
"""


def receivables_by_client(spark: SparkSession, location: str) -> DataFrame:
    """Every client's invoice totals and invoices, largest debt first."""
    t = Tables(spark, location)
    return invoice_ops.receivables_by_client(t.client_accounts, t.invoices)


RECEIVABLES_SQL = """
WITH i AS (
  SELECT client_id, count(*) AS n, sum(amount) AS a, sum(paid_amount) AS p, sum(amount - paid_amount) AS d,
         list({'invoice_id': invoice_id, 'invoice_number': invoice_number, 'sale_reference': sale_reference,
               'amount': amount, 'paid_amount': paid_amount, 'status': status, 'issue_date': issue_date,
               'due_date': due_date} ORDER BY issue_date DESC NULLS LAST, invoice_id DESC) AS invoices
  FROM invoices WHERE client_id IS NOT NULL GROUP BY client_id),
r AS (SELECT c.client_id, c.client_name, coalesce(i.n, 0) AS total_invoices,
             CAST(coalesce(i.a, 0) AS DECIMAL(22,2)) AS total_amount,
             CAST(coalesce(i.p, 0) AS DECIMAL(22,2)) AS total_paid,
             CAST(coalesce(i.d, 0) AS DECIMAL(22,2)) AS total_due, i.invoices
      FROM client_accounts c LEFT JOIN i ON i.client_id = c.client_id)
SELECT client_id, client_name, total_invoices, total_amount, total_paid, total_due,
       row_number() OVER (ORDER BY total_due DESC NULLS LAST, client_name COLLATE "C" NULLS LAST, client_id) AS position,
       invoices
FROM r
"""


def invoice_detail(spark: SparkSession, location: str) -> DataFrame:
    """Every invoice with creator, sale reference and the sale's lines."""
    t = Tables(spark, location)
    return invoice_ops.invoice_detail(t.invoices, t.sale_headers, t.sale_items, t.staff_users)


INVOICE_DETAIL_SQL = """
WITH l AS (SELECT sale_id, list({'item_id': item_id, 'product_name': product_name, 'product_code': product_code,
                                 'quantity': quantity, 'unit_price': unit_price, 'total_price': total_price}
                                ORDER BY item_id, product_name, product_code, quantity, unit_price, total_price) AS items
           FROM sale_items WHERE sale_id IS NOT NULL GROUP BY sale_id)
SELECT i.invoice_id, i.invoice_number, i.amount, i.status, u.first_name || ' ' || u.last_name AS created_by_name,
       s.reference AS sale_reference, l.items
FROM invoices i LEFT JOIN staff_users u ON u.user_id = i.created_by
LEFT JOIN sale_headers s ON s.sale_id = i.sale_id LEFT JOIN l ON l.sale_id = i.sale_id
"""


def issue_invoices(spark: SparkSession, location: str, out: str | None = None,
                   as_of: dt.datetime = dt.datetime(2025, 12, 31, 23)) -> DataFrame:
    """Invoices issued for sold sales that had none; writes the invoice table with them."""
    t = Tables(spark, location)
    result = billing.issue_invoices(t.sale_headers, t.invoices, as_of)
    attempt = publish_outputs(spark, out or scratch_path(spark, "issue-invoices"),
                              {k: result[k] for k in ("issued", "unpriced")}, {"invoices": result["invoices"]})
    return read_output(spark, attempt, "issued").select(
        "sale_id", "invoice_number", "sale_reference", "client_id", "client_name", "client_phone", "client_type",
        "amount", "paid_amount", "status", "issue_date")


ISSUED_INVOICES_SQL = r"""
WITH last AS (SELECT coalesce(max(CAST(substr(invoice_number, 10) AS BIGINT)), 0) AS n FROM invoices
              WHERE regexp_full_match(invoice_number, 'INV-2025-[0-9]+')),
s AS (SELECT *, CAST((SELECT n FROM last) + row_number() OVER (ORDER BY sale_id) AS VARCHAR) AS n FROM sale_headers h
      WHERE status IN ('Validated', 'Completed') AND total_amount IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM invoices i WHERE i.sale_id = h.sale_id)
        AND NOT EXISTS (SELECT 1 FROM invoices i WHERE i.sale_id IS NULL AND i.sale_reference = h.reference))
SELECT sale_id, 'INV-2025-' || CASE WHEN length(n) < 4 THEN lpad(n, 4, '0') ELSE n END AS invoice_number,
       reference AS sale_reference, client_id, client_name, client_phone, client_type, total_amount AS amount,
       CAST(0 AS DECIMAL(12,2)) AS paid_amount, 'Pending' AS status, DATE '2025-12-31' AS issue_date
FROM s
"""


def merge_duplicate_clients(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Clients merged into another with the same phone, and what moved with them; writes the three tables."""
    t = Tables(spark, location)
    result = merging.merge_duplicate_clients(t.client_accounts, t.sale_headers, t.invoices)
    attempt = publish_outputs(spark, out or scratch_path(spark, "merge-clients"), {"merged": result["merged"]},
                              {k: result[k] for k in ("client_accounts", "sale_headers", "invoices")})
    return read_output(spark, attempt, "merged")


MERGED_CLIENTS_SQL = """
WITH k AS (SELECT client_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM client_accounts),
m AS (SELECT client_id, min(client_id) OVER (PARTITION BY digits) AS kept_client_id FROM k WHERE digits <> '')
SELECT client_id, kept_client_id,
       (SELECT count(*) FROM sale_headers s WHERE s.client_id = m.client_id) AS sales_moved,
       (SELECT count(*) FROM invoices i WHERE i.client_id = m.client_id) AS invoices_moved
FROM m WHERE client_id <> kept_client_id
"""

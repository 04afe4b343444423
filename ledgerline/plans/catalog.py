"""Catalogue and recommendation jobs, with SQL stating the same results."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, IntegerType, StringType, StructField, StructType

from ledgerline.operators import catalog as ops
from ledgerline.sources.tables import Tables


def stock_status(spark: SparkSession, location: str) -> DataFrame:
    """Stock level class of every article."""
    return ops.stock_status(Tables(spark, location).articles)


STOCK_LEVELS_SQL = """
SELECT article_id, stock, CASE WHEN stock IS NULL THEN 'N/A' WHEN stock <= 5 THEN 'Critical'
                               WHEN stock <= 20 THEN 'Low' ELSE 'Good' END AS stock_status
FROM articles
"""


def article_stats(spark: SparkSession, location: str) -> DataFrame:
    """Counts of active articles by type and stock level."""
    return ops.article_stats(Tables(spark, location).articles)


ACTIVE_ARTICLE_COUNTS_SQL = """
SELECT count(*) AS total_articles, count(*) FILTER (WHERE type = 'Subscription') AS subscriptions,
       count(*) FILTER (WHERE type = 'Hardware') AS hardware,
       count(*) FILTER (WHERE stock <= 5) AS critical_stock,
       count(*) FILTER (WHERE stock BETWEEN 6 AND 20) AS low_stock
FROM articles WHERE is_active
"""


def low_stock(spark: SparkSession, location: str) -> DataFrame:
    """Active tracked articles with at most 20 units, lowest first."""
    return ops.low_stock(Tables(spark, location).articles, 20, strict=False)


LOW_STOCK_SQL = """
SELECT article_id, name, type, service, stock,
       row_number() OVER (ORDER BY stock, article_id) AS position
FROM articles WHERE is_active AND stock IS NOT NULL AND stock <= 20
"""


def article_search(spark: SparkSession, location: str) -> DataFrame:
    """Active articles matching 'box', by stock ascending."""
    return ops.article_search(Tables(spark, location).articles, q="box", sort_by="stock")


ARTICLE_SEARCH_SQL = """
SELECT article_id, name, price, stock,
       row_number() OVER (ORDER BY stock ASC NULLS LAST, article_id) AS position
FROM articles
WHERE is_active AND (contains(lower(name), 'box') OR contains(lower(full_name), 'box')
      OR contains(lower(article_id), 'box') OR contains(lower(type), 'box') OR contains(lower(service), 'box'))
"""


def inventory_summary(spark: SparkSession, location: str) -> DataFrame:
    """Active catalogue per type, service and client type."""
    return ops.inventory_summary(Tables(spark, location).articles)


INVENTORY_SQL = """
SELECT type, service, client_type, count(*) AS article_count,
       CAST(sum(coalesce(stock, 0)) AS BIGINT) AS total_stock, avg(price)::DOUBLE AS avg_price
FROM articles WHERE is_active GROUP BY 1, 2, 3
"""

# The standard recommendation requests: (service required, budget in DA).
STANDARD_REQUESTS = [("Internet Only", 5000), ("Telephone Only", 20000), ("Both", 1000),
                     ("Both", 100000)]


def requests_frame(spark: SparkSession, requests: list[tuple[str, int]]) -> DataFrame:
    """Recommendation requests numbered from 1 in the given order."""
    schema = StructType([StructField("request_no", IntegerType()),
                         StructField("service_required", StringType()),
                         StructField("budget", DecimalType(12, 2))])
    rows = [(i + 1, service, Decimal(budget)) for i, (service, budget) in enumerate(requests)]
    return spark.createDataFrame(rows, schema)


def recommend_articles(spark: SparkSession, location: str) -> DataFrame:
    """Up to twenty affordable articles for each standard request."""
    return ops.recommend_articles(Tables(spark, location).articles,
                                  requests_frame(spark, STANDARD_REQUESTS))


RECOMMENDATIONS_SQL = """
WITH req(request_no, service_required, budget) AS (
  VALUES (1, 'Internet Only', 5000), (2, 'Telephone Only', 20000), (3, 'Both', 1000), (4, 'Both', 100000)),
c AS (
  SELECT r.request_no, a.*,
         row_number() OVER (PARTITION BY r.request_no
                            ORDER BY CASE WHEN a.stock > 0 THEN 0 ELSE 1 END, a.price, a.article_id) AS rank
  FROM req r JOIN articles a ON a.is_active AND a.price <= r.budget
   AND ((r.service_required = 'Internet Only' AND a.service = 'Internet')
     OR (r.service_required = 'Telephone Only' AND a.service = 'Telephone')
     OR (r.service_required = 'Both' AND a.service IN ('Internet', 'Telephone'))))
SELECT CAST(request_no AS INTEGER) AS request_no, CAST(rank AS INTEGER) AS rank, article_id, name,
       regexp_replace(regexp_replace(format('{:,.3f}', price), '0+$', ''), '\\.$', '')
         || ' ' || coalesce(currency, 'DA') AS price_label,
       stock AS available,
       CASE WHEN stock IS NULL THEN 'N/A' WHEN stock > 0 THEN 'In Stock' ELSE 'Out of Stock' END AS status,
       [type, service] AS tags,
       'Service: ' || service || ', Client type: ' || client_type AS compatibility
FROM c WHERE rank <= 20
"""


def lookup_articles_by_keys(spark: SparkSession, location: str) -> DataFrame:
    """The active catalogue row of every sold product code."""
    t = Tables(spark, location)
    return ops.lookup_by_keys(t.articles, ops.sold_product_codes(t.sale_items))


CODE_LOOKUP_SQL = """
WITH k AS (SELECT DISTINCT product_code AS key FROM sale_items WHERE product_code IS NOT NULL)
SELECT k.key, a.article_id IS NOT NULL AS found, a.name, a.price, a.stock
FROM k LEFT JOIN articles a ON a.article_id = k.key AND a.is_active
"""


def articles_bought_together(spark: SparkSession, location: str) -> DataFrame:
    """How often every two articles are sold together, as a basis for recommendations."""
    return ops.articles_bought_together(Tables(spark, location).sale_items)


BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT sale_id, article_id FROM sale_items WHERE sale_id IS NOT NULL AND article_id IS NOT NULL),
s AS (SELECT article_id, count(*) AS n FROM b GROUP BY article_id),
p AS (SELECT x.article_id AS article_a, y.article_id AS article_b, count(*) AS baskets_both
      FROM b x JOIN b y ON y.sale_id = x.sale_id AND x.article_id < y.article_id GROUP BY ALL)
SELECT article_a, article_b, baskets_both, a.n AS baskets_a, c.n AS baskets_b,
       baskets_both / a.n AS confidence_ab, baskets_both / c.n AS confidence_ba,
       CAST(baskets_both AS DOUBLE) * (SELECT count(DISTINCT sale_id) FROM b) / (CAST(a.n AS DOUBLE) * c.n) AS lift
FROM p JOIN s a ON a.article_id = article_a JOIN s c ON c.article_id = article_b
"""

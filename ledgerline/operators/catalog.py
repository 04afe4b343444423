"""Catalogue, stock levels and budget-based recommendations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from ledgerline.functions.expr import count_where, money_label, search_any
from ledgerline.functions.ordering import global_position
from ledgerline.session import materialize

# Stock thresholds: at most CRITICAL units is Critical, at most LOW units is Low.
CRITICAL_STOCK, LOW_STOCK = 5, 20

# Recommendation request services and the article services they cover.
SERVICE_CHOICES = {
    "Internet Only": ["Internet"],
    "Telephone Only": ["Telephone"],
    "Both": ["Internet", "Telephone"],
}
RECOMMENDATIONS_PER_REQUEST = 20


def stock_status_col(stock: str | Column = "stock") -> Column:
    """``N/A`` for untracked stock, ``Critical`` up to 5, ``Low`` up to 20, else ``Good``."""
    s = F.col(stock) if isinstance(stock, str) else stock
    return (F.when(s.isNull(), "N/A").when(s <= CRITICAL_STOCK, "Critical")
             .when(s <= LOW_STOCK, "Low").otherwise("Good"))


def stock_status(articles: DataFrame) -> DataFrame:
    """Every article with its stock level class."""
    return articles.select("article_id", "stock", stock_status_col().alias("stock_status"))


def _active(articles: DataFrame) -> DataFrame:
    return articles.filter(F.col("is_active"))


def article_stats(articles: DataFrame) -> DataFrame:
    """Counts of active articles by type and by stock level."""
    return _active(articles).agg(
        F.count(F.lit(1)).alias("total_articles"),
        count_where(F.col("type") == "Subscription").alias("subscriptions"),
        count_where(F.col("type") == "Hardware").alias("hardware"),
        count_where(F.col("stock") <= CRITICAL_STOCK).alias("critical_stock"),
        count_where(F.col("stock").between(CRITICAL_STOCK + 1, LOW_STOCK)).alias("low_stock"))


def low_stock(articles: DataFrame, threshold: int = LOW_STOCK, strict: bool = False) -> DataFrame:
    """Active tracked articles at (or, ``strict``, below) ``threshold``, lowest stock first."""
    cmp = F.col("stock") < threshold if strict else F.col("stock") <= threshold
    rows = _active(articles).filter(F.col("stock").isNotNull() & cmp).select(
        "article_id", "name", "type", "service", "stock")
    return global_position(rows, [F.col("stock").asc(), F.col("article_id").asc_nulls_last()])


SORTABLE = ("name", "article_id", "price", "stock")


def article_search(articles: DataFrame, q: str | None = None, type_: str | None = None,
                   service: str | None = None, client_type: str | None = None,
                   sort_by: str = "name", descending: bool = False) -> DataFrame:
    """Active articles matching ``q`` in name, full name, code, type or service.

    ``sort_by`` is one of name, article_id, price or stock (anything else means
    name); NULLs sort last ascending and first descending.
    """
    cond = search_any(["name", "full_name", "article_id", "type", "service"], q)
    for column, value in (("type", type_), ("service", service), ("client_type", client_type)):
        if value is not None:
            cond = cond & (F.col(column) == value)
    key = sort_by if sort_by in SORTABLE else "name"
    first = F.col(key).desc_nulls_first() if descending else F.col(key).asc_nulls_last()
    rows = _active(articles).filter(cond).select("article_id", "name", "price", "stock")
    return global_position(rows, [first, F.col("article_id").asc_nulls_last()])


def inventory_summary(articles: DataFrame) -> DataFrame:
    """Active catalogue per (type, service, client type): count, total stock, mean price."""
    return (_active(articles).groupBy("type", "service", "client_type")
                             .agg(F.count(F.lit(1)).alias("article_count"),
                                  F.sum(F.coalesce("stock", F.lit(0))).cast(LongType()).alias("total_stock"),
                                  F.avg("price").cast(DoubleType()).alias("avg_price")))


def _ranking(prefix: str = "") -> list[Column]:
    stock = F.col(f"{prefix}stock")
    return [F.when(stock > 0, 0).otherwise(1), F.col(f"{prefix}price").asc_nulls_last(),
            F.col(f"{prefix}article_id").asc_nulls_last()]


def recommend_articles(articles: DataFrame, requests: DataFrame,
                       per_request: int = RECOMMENDATIONS_PER_REQUEST) -> DataFrame:
    """Up to ``per_request`` affordable active articles for each request.

    ``requests`` has ``request_no``, ``service_required`` (Internet Only,
    Telephone Only or Both) and ``budget``. In-stock articles come first, then
    the cheapest. Client type is not filtered.

    Only the ``per_request`` best articles of each (service, in-stock) class
    can ever be recommended (a budget only removes the dearest ones), so the
    catalogue is first cut to at most 2 x 2 x ``per_request`` rows; that cut is
    what gets broadcast, and the requests frame may be of any size.
    """
    active = (_active(articles)
              .filter(F.col("service").isin("Internet", "Telephone"))
              .withColumn("_in_stock", F.coalesce(F.col("stock") > 0, F.lit(False))))
    w = Window.partitionBy("service", "_in_stock").orderBy(*_ranking())
    cut = active.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= per_request)
    choices = F.create_map(*[x for k, v in SERVICE_CHOICES.items()
                             for x in (F.lit(k), F.array(*[F.lit(s) for s in v]))])
    wanted = requests.select("request_no", "budget",
                             F.element_at(choices, F.col("service_required")).alias("_services"))
    pairs = wanted.join(F.broadcast(cut), F.array_contains("_services", F.col("service"))
                        & (F.col("price") <= F.col("budget")))
    wr = Window.partitionBy("request_no").orderBy(*_ranking())
    ranked = pairs.withColumn("rank", F.row_number().over(wr)).filter(F.col("rank") <= per_request)
    status = (F.when(F.col("stock").isNull(), "N/A").when(F.col("stock") > 0, "In Stock")
               .otherwise("Out of Stock"))
    return ranked.select(
        F.col("request_no").cast(IntegerType()).alias("request_no"),
        F.col("rank").cast(IntegerType()).alias("rank"), "article_id", "name",
        money_label("price", "currency").alias("price_label"),
        F.col("stock").alias("available"), status.alias("status"),
        F.array("type", "service").alias("tags"),
        F.concat(F.lit("Service: "), F.col("service"), F.lit(", Client type: "),
                 F.col("client_type")).alias("compatibility"))


def lookup_by_keys(articles: DataFrame, keys: DataFrame) -> DataFrame:
    """For each ``key``, the active article with that exact id, with ``found``."""
    hits = _active(articles).select(F.col("article_id").alias("key"), "name", "price", "stock",
                                    F.lit(True).alias("_hit"))
    return (keys.join(hits, "key", "left")
                .select("key", F.coalesce("_hit", F.lit(False)).alias("found"),
                        "name", "price", "stock"))


def sold_product_codes(items: DataFrame) -> DataFrame:
    """Distinct non-NULL product codes of the sale lines, as ``key``."""
    return (items.filter(F.col("product_code").isNotNull())
                 .select(F.col("product_code").alias("key")).distinct())


def articles_bought_together(items: DataFrame) -> DataFrame:
    """Every two articles found on one sale, and how much more often than by chance (``lift``).

    A sale counts once for each article, however many lines it has. Lines without
    a sale or an article are left out.
    """
    baskets = materialize(items.select("sale_id", "article_id").dropna().distinct(), "baskets")
    single = baskets.groupBy("article_id").agg(F.count(F.lit(1)).alias("_n"))
    total = baskets.agg(F.count_distinct("sale_id").alias("_all"))
    one = baskets.select("sale_id", F.col("article_id").alias("article_a"))
    two = baskets.select("sale_id", F.col("article_id").alias("article_b"))
    both = (one.join(two, "sale_id").filter(F.col("article_a") < F.col("article_b"))
               .groupBy("article_a", "article_b").agg(F.count(F.lit(1)).alias("baskets_both")))
    counted = (both.join(single.toDF("article_a", "baskets_a"), "article_a")
                   .join(single.toDF("article_b", "baskets_b"), "article_b").crossJoin(F.broadcast(total)))
    share = lambda n: F.col("baskets_both") / F.col(n)
    return counted.select(
        "article_a", "article_b", "baskets_both", "baskets_a", "baskets_b",
        share("baskets_a").alias("confidence_ab"), share("baskets_b").alias("confidence_ba"),
        (F.col("baskets_both").cast("double") * F.col("_all") / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift"))

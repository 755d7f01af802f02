"""Build and analyse the ticker co-mention graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzztape.operators.graphs import symmetrise_edges, connected_components, page_rank
from buzztape.operators.mentions import ticker_set
from buzztape.operators.posts import filter_dated_posts
from buzztape.operators.skew import join_spread
from buzztape.sources.scratch import materialize

# Number of tickers that each chunk pairs with the rest of their list.
_TICKERS_PER_CHUNK = 32


def ticker_sets(posts: DataFrame) -> DataFrame:
    """Return each distinct sorted set of ``tickers`` with the number of ``posts`` that list exactly that set.

    Downstream operators work per set, so a list is exploded only once however many posts repeat it.
    """
    grouped = filter_dated_posts(posts).groupBy(
        F.sort_array(ticker_set()).alias("tickers")
    )
    return grouped.agg(F.count("*").alias("posts"))


def _explode_sets(sets: DataFrame) -> DataFrame:
    """Explode to one row per set and ticker. Sets are keyed by hash to avoid repeating long lists in each row."""
    keyed_sets = sets.withColumn("set_id", F.sha2(F.to_json("tickers"), 256))
    return keyed_sets.select("set_id", "posts", F.explode("tickers").alias("ticker"))


def _count_posts_per_ticker(sets: DataFrame) -> DataFrame:
    return _explode_sets(sets).groupBy("ticker").agg(F.sum("posts").alias("posts"))


def _drop_rare_tickers(sets: DataFrame, min_posts: int) -> DataFrame:
    frequent_tickers = _count_posts_per_ticker(sets).where(F.col("posts") >= min_posts)
    filtered = _explode_sets(sets).join(
        materialize(frequent_tickers, "tickers"), "ticker", "left_semi"
    )
    return filtered.groupBy("set_id", "posts").agg(
        F.sort_array(F.collect_list("ticker")).alias("tickers")
    )


def _count_posts_per_pair(sets: DataFrame) -> DataFrame:
    """Count posts per co-mentioned pair. Long lists are split into chunks that are exploded in parallel."""
    size = F.array_size("tickers")
    start = F.col("start")
    chunks = (
        sets.where(size > 1)
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(1), size - 1, F.lit(_TICKERS_PER_CHUNK))),
        )
        .select(F.slice("tickers", start, size).alias("tickers"), "posts")
    )
    # An explicit partition count stops AQE from coalescing the chunks, which are small until exploded.
    num_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        chunks.repartition(num_partitions, "tickers")
        .select(
            "*",
            F.posexplode(F.slice("tickers", 1, _TICKERS_PER_CHUNK)).alias(
                "index", "ticker_a"
            ),
        )
        .withColumn("ticker_b", F.explode(F.slice("tickers", F.col("index") + 2, size)))
        .groupBy("ticker_a", "ticker_b")
        .agg(F.sum("posts").alias("posts_together"))
    )


def ticker_co_mentions(sets: DataFrame) -> DataFrame:
    """Return every pair of co-mentioned tickers with the Jaccard similarity of their posts."""
    totals = _count_posts_per_ticker(sets)
    shared_posts = F.col("posts_together")
    jaccard = shared_posts / (F.col("posts_a") + F.col("posts_b") - shared_posts)
    pairs = join_spread(
        _count_posts_per_pair(sets), totals.toDF("ticker_a", "posts_a"), ["ticker_a"]
    )
    pairs = join_spread(pairs, totals.toDF("ticker_b", "posts_b"), ["ticker_b"])
    return pairs.select(
        "ticker_a",
        "ticker_b",
        "posts_together",
        "posts_a",
        "posts_b",
        jaccard.alias("jaccard"),
    )


def ticker_baskets(
    sets: DataFrame, min_posts: int = 3, min_jaccard: float = 0.02
) -> DataFrame:
    """Group tickers into baskets using the connected components of the co-mention graph.

    Tickers with fewer than ``min_posts`` posts cannot form an edge, so they are pruned before pairs are generated.
    """
    is_edge = (F.col("posts_together") >= min_posts) & (F.col("jaccard") >= min_jaccard)
    pairs = (
        ticker_co_mentions(_drop_rare_tickers(sets, min_posts))
        .where(is_edge)
        .select("ticker_a", "ticker_b")
    )
    edges = materialize(pairs.toDF("source", "target"), "links")
    components = connected_components(edges).toDF("ticker", "component")
    degrees = symmetrise_edges(edges).groupBy("source").count().toDF("ticker", "links")

    members = (
        _explode_sets(sets)
        .join(components, "ticker", "left")
        .withColumn("basket", F.coalesce("component", "ticker"))
    )
    tickers = members.select("ticker", "basket").distinct()
    basket_sizes = tickers.groupBy("basket").agg(F.count("*").alias("basket_size"))
    sets_by_basket = (
        members.select("basket", "set_id", "posts").distinct().groupBy("basket")
    )
    return (
        tickers.join(basket_sizes, "basket")
        .join(sets_by_basket.agg(F.sum("posts").alias("basket_posts")), "basket")
        .join(degrees, "ticker", "left")
        .select(
            "ticker",
            "basket",
            "basket_size",
            "basket_posts",
            F.coalesce("links", F.lit(0)).alias("links"),
        )
    )


def ticker_centrality(sets: DataFrame) -> DataFrame:
    """Compute each ticker's centrality in the co-mention graph using PageRank weighted by shared posts."""
    ranks = page_rank(_explode_sets(sets).toDF("group", "weight", "node")).toDF(
        "ticker", "strength", "centrality"
    )
    endpoints = _count_posts_per_pair(sets).select(
        F.explode(F.array("ticker_a", "ticker_b")).alias("ticker")
    )
    return (
        endpoints.groupBy("ticker")
        .agg(F.count("*").alias("neighbours"))
        .join(ranks, "ticker")
    )

"""Extract company mentions and sentiment from post titles.

Dictionaries are matched by equi-joins on exploded words, so they can be any size. Spark broadcasts
small dictionaries and shuffles large ones.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzztape.config import DEFAULT_RULES, Rules
from buzztape.functions.arithmetic import percent
from buzztape.functions.projection import evaluate_once
from buzztape.functions.text import cashtags, lower_words, words
from buzztape.operators.lookups import build_bloom_predicate
from buzztape.operators.mentions import TICKER_DAY, ticker_set
from buzztape.operators.posts import filter_dated_posts
from buzztape.operators.prices import key_by_post_date
from buzztape.operators.signals import BULLISH, NORMAL, with_divergence_signal
from buzztape.operators.skew import join_spread
from buzztape.sources.scratch import materialize

# Words that invert the sentiment of the following word.
NEGATIONS = ("not", "no", "never")

# Company match types in priority order. A post is counted under the first type that matches.
_BY_CASHTAG, _BY_SYMBOL, _BY_NAME = 1, 2, 3


def _term_struct(match_type: int, term: Column) -> Column:
    return F.struct(F.lit(match_type).alias("way"), term.alias("term"))


def _extract_title_terms(
    posts: DataFrame, company_terms: DataFrame, name_lengths: Column
) -> DataFrame:
    """Extract candidate cashtags, words and phrases from titles, using a Bloom filter on company terms' first words."""
    might_match = build_bloom_predicate(
        company_terms.select(
            "way", F.substring_index("term", " ", 1).alias("first_word")
        )
    )
    title = F.col("title")
    match_type = F.col("way")
    length = F.col("length")
    tokens = F.when(match_type == _BY_CASHTAG, cashtags(title)).when(
        match_type == _BY_SYMBOL, words(title)
    )
    phrase = F.concat_ws(" ", F.slice("tokens", F.col("skipped") + 1, length))
    return (
        posts.withColumn("way", F.explode(F.lit([_BY_CASHTAG, _BY_SYMBOL, _BY_NAME])))
        .withColumn("tokens", tokens.otherwise(lower_words(title)))
        .withColumn(
            "lengths",
            F.when(match_type == _BY_NAME, name_lengths).otherwise(F.lit([1])),
        )
        .select("*", F.posexplode("tokens").alias("skipped", "first_word"))
        .where(might_match("way", "first_word"))
        .withColumn("length", F.explode("lengths"))
        .where(F.col("skipped") + length <= F.array_size("tokens"))
        .select("post_id", "post_date", "way", phrase.alias("term"))
    )


def count_company_mentions(posts: DataFrame, listings: DataFrame) -> DataFrame:
    """Count daily posts that mention each listed company by cashtag, bare symbol or company name."""
    ticker = F.col("ticker")
    name_tokens = lower_words(F.col("company_name"))
    aliases = F.array(
        _term_struct(_BY_CASHTAG, ticker),
        _term_struct(_BY_SYMBOL, ticker),
        _term_struct(_BY_NAME, F.array_join(name_tokens, " ")),
    )
    company_terms = listings.select("ticker", F.inline(aliases))
    name_lengths = listings.agg(
        F.collect_set(F.nullif(F.array_size(name_tokens), F.lit(0)))
    ).scalar()

    match_type = F.col("way")
    title_terms = materialize(
        _extract_title_terms(filter_dated_posts(posts), company_terms, name_lengths),
        "terms",
    )
    return (
        join_spread(title_terms, company_terms, ["way", "term"])
        .groupBy("post_id", *TICKER_DAY)
        .agg(F.min("way").alias("way"))
        .groupBy(TICKER_DAY)
        .agg(
            F.count_if(match_type == _BY_CASHTAG).alias("cashtag_posts"),
            F.count_if(match_type == _BY_SYMBOL).alias("symbol_posts"),
            F.count_if(match_type == _BY_NAME).alias("name_posts"),
            F.count("*").alias("total_posts"),
        )
    )


def _score_post_sentiment(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return each post's date, ``tickers`` and ``tone``, the sum of its title words' sentiment weights."""
    word_index = F.col("word_no")
    weight = F.coalesce("weight", F.lit(0)).cast("long")
    is_negated = F.get("words", word_index - 1).isin(*NEGATIONS).alias("negated")
    # Attach the tickers to the first word only, to avoid copying them for every word of a long title.
    tickers = F.when(word_index.isNull() | (word_index == 0), F.col("tickers")).alias(
        "tickers"
    )
    signed_weight = F.when(F.col("negated"), -weight).otherwise(weight)
    return (
        posts.withColumn("words", lower_words(F.col("title")))
        .select("*", F.posexplode_outer("words").alias("word_no", "word"))
        .select("post_id", "post_date", "word", is_negated, tickers)
        .join(lexicon, "word", "left")
        .where(F.isnotnull("tickers") | F.isnotnull("weight"))
        .groupBy("post_id", "post_date")
        .agg(F.max("tickers").alias("tickers"), F.sum(signed_weight).alias("tone"))
    )


def aggregate_daily_sentiment(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Aggregate sentiment per ticker-day. A post's full score counts toward each ticker it mentions."""
    tagged = (
        filter_dated_posts(posts)
        .select("*", evaluate_once(tickers=ticker_set()))
        .where(F.array_size("tickers") > 0)
    )
    sentiment = F.col("tone")
    return (
        _score_post_sentiment(tagged, lexicon)
        .withColumn("ticker", F.explode("tickers"))
        .groupBy(TICKER_DAY)
        .agg(
            F.count("*").alias("mention_count"),
            F.count_if(sentiment > 0).alias("bullish_posts"),
            F.count_if(sentiment < 0).alias("bearish_posts"),
            F.count_if(sentiment == 0).alias("neutral_posts"),
            F.avg(sentiment).alias("avg_tone"),
        )
    )


def tone_checked_divergences(
    sentiment: DataFrame, bars: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare count-based divergence signals with title sentiment and summarize forward returns by agreement."""
    quotes = key_by_post_date(
        bars, "daily_return_pct", "return_3d_pct", "return_10d_pct"
    )
    signal = F.col("divergence_signal")
    net_bullish = F.col("bullish_posts") - F.col("bearish_posts")
    verdict = F.when(net_bullish == 0, "unclear").when(
        (net_bullish > 0) == (signal == BULLISH), "confirmed"
    )
    day_count = F.count("*")
    return (
        with_divergence_signal(sentiment.join(quotes, TICKER_DAY), rules)
        .where(signal != NORMAL)
        .groupBy(
            "divergence_signal", verdict.otherwise("contradicted").alias("verdict")
        )
        .agg(
            day_count.alias("ticker_days"),
            percent(
                day_count,
                F.sum(day_count).over(Window.partitionBy("divergence_signal")),
            ).alias("share_pct"),
            F.avg("return_3d_pct").alias("avg_return_3d_pct"),
            F.avg("return_10d_pct").alias("avg_return_10d_pct"),
        )
    )

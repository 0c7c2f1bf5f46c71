"""Extract review themes and measure their association with each site's complaints.

A review often covers several topics, but a clause rarely does, so themes are found by community detection
on the graph of word co-occurrences within clauses. Each word starts as its own theme and merges into a
neighbouring theme that receives clearly more of its edge weight than expected by chance, similar to
Blondel et al., "Fast unfolding of communities in large networks" (2008). The criterion is relative to the
word's own weighted degree, so a site-specific complaint remains a theme however large the chain grows.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.business import is_negative
from platewise.functions.numbers import percent, ratio
from platewise.models.reviews import words, reviews_with_comments
from platewise.operators.joins import join_on_groups
from platewise.session import spool
from platewise.sources.chain import Chain, order_headers

CLAUSE_DELIMITER_PATTERN = r"(?i)[.,;:!?…\n]+|\s-\s|\b(?:and|but)\b"

# Co-occurrence window: link each word to this many following words in its clause, so edges grow linearly.
LINKED_WORDS = 3

# To merge, the share of a theme's edge weight going to the target must exceed the target's global share by this much.
MIN_AFFINITY = 0.1

LABEL_WORDS = 5


def review_themes(chain: Chain) -> DataFrame:
    """Return one row per site and theme mentioned in its reviews.

    ``complaint_share_percent`` is the share of the site's negative reviews that mention the theme.
    ``complaint_lift`` is the theme's complaint rate divided by the site's overall rate, and
    ``complaint_rank`` ranks a site's themes by complaints in excess of what the overall rate predicts.
    """
    stop_words = F.lit(StopWordsRemover.loadDefaultStopWords("english"))
    clauses = F.transform(
        F.split("comments", CLAUSE_DELIMITER_PATTERN),
        lambda text: F.array_except(words(text), stop_words),
    )
    site_reviews = reviews_with_comments(chain).join(
        order_headers(chain.orders), "order_id"
    )
    reviews = spool(
        site_reviews.select("id", "restaurant_id", "rating", clauses.alias("clauses"))
    )
    mentions = reviews.withColumn(
        "word", F.explode(F.array_distinct(F.flatten("clauses")))
    ).drop("clauses")
    themes = discover_themes(reviews.select(F.explode("clauses").alias("clause")))

    agg_exprs = [
        F.count("*").alias("review_count"),
        F.count_if(is_negative()).alias("complaints"),
    ]
    theme_mentions = join_on_groups(mentions, themes, ["word"]).drop("word").distinct()
    theme_stats = theme_mentions.groupBy("restaurant_id", "theme_id").agg(
        *agg_exprs, F.avg("rating").alias("avg_rating")
    )
    site_stats = reviews.groupBy("restaurant_id").agg(
        F.struct(*agg_exprs).alias("site")
    )
    theme_stats = join_on_groups(
        join_on_groups(
            theme_stats, _build_theme_labels(mentions, themes), ["theme_id"]
        ),
        site_stats,
        ["restaurant_id"],
    )
    expected_complaints = F.col("review_count") * ratio(
        "site.complaints", "site.review_count"
    )
    rank_window = Window.partitionBy("restaurant_id").orderBy(
        expected_complaints - F.col("complaints"), F.desc("complaints"), "theme_id"
    )
    return theme_stats.select(
        "restaurant_id",
        "theme_id",
        "theme_words",
        "complaint_words",
        "review_count",
        "avg_rating",
        "complaints",
        percent("complaints", "site.complaints").alias("complaint_share_percent"),
        ratio("complaints", expected_complaints).alias("complaint_lift"),
        F.row_number().over(rank_window).alias("complaint_rank"),
    )


def discover_themes(clauses: DataFrame) -> DataFrame:
    """Assign a ``theme_id`` to each ``word`` co-occurring with another in a ``clause`` (an array of distinct words)."""

    def build_word_pairs(word: Column, index: Column) -> Column:
        return F.transform(
            F.slice("clause", index + 2, LINKED_WORDS),
            lambda neighbour: F.array(word, neighbour),
        )

    pairs = clauses.select(
        F.explode(F.flatten(F.transform("clause", build_word_pairs))).alias("pair")
    )
    symmetric_pairs = pairs.select(
        F.explode(F.array("pair", F.reverse("pair"))).alias("pair")
    )
    endpoints = F.col("pair")[0].alias("word"), F.xxhash64(F.col("pair")[1]).alias("b")
    cooccurrences = spool(symmetric_pairs.groupBy(*endpoints).count())
    edges = cooccurrences.select(F.xxhash64("word").alias("a"), "b", "count")
    merge_history = []
    while not (merges := spool(_find_theme_merges(edges))).isEmpty():
        remapped_edges = _apply_theme_merges(
            _apply_theme_merges(edges, "a", merges), "b", merges
        )
        edges = spool(
            remapped_edges.groupBy("a", "b").agg(F.sum("count").alias("count"))
        )
        merge_history.append(merges)

    themes = cooccurrences.select(
        "word", F.xxhash64("word").alias("theme_id")
    ).distinct()
    for merges in merge_history:
        themes = _apply_theme_merges(themes, "theme_id", merges)
    return spool(themes)


def _find_theme_merges(edges: DataFrame) -> DataFrame:
    """Return the themes ``a`` that merge into a larger theme ``b`` in this iteration.

    Each theme selects the target with the highest affinity. If that target has a merge candidate of its
    own, the merge is deferred, so a chain of weak edges is not collapsed in a single iteration.
    """
    degrees = edges.groupBy("a").agg(F.sum("count").alias("size"))
    total_weight = edges.agg(F.sum("count")).first()[0] or 1
    edges_with_degrees = join_on_groups(
        join_on_groups(edges, degrees, ["a"]), degrees.toDF("b", "other_size"), ["b"]
    )
    affinity = F.col("count") / F.col("size") - F.col("other_size") / total_weight
    is_smaller = F.array("size", "a") < F.array("other_size", "b")
    candidates = edges_with_degrees.where(
        is_smaller & (affinity >= MIN_AFFINITY)
    ).groupBy("a")
    candidates = candidates.agg(F.max_by("b", F.struct(affinity, "b")).alias("b"))
    return candidates.join(candidates.select(F.col("a").alias("b")), "b", "left_anti")


def _apply_theme_merges(df: DataFrame, theme_col: str, merges: DataFrame) -> DataFrame:
    lookup = merges.select(F.col("a").alias(theme_col), F.col("b").alias("joined"))
    return (
        df.join(lookup, theme_col, "left")
        .withColumn(theme_col, F.coalesce("joined", theme_col))
        .drop("joined")
    )


def _build_theme_labels(mentions: DataFrame, themes: DataFrame) -> DataFrame:
    """Label each theme with its top words by frequency, and by complaint count weighted by complaint rate."""
    word_counts = mentions.groupBy("word").agg(
        F.count("*").alias("uses"), F.count_if(is_negative()).alias("blames")
    )
    theme_words = spool(word_counts.join(themes, "word"))

    def get_top_words(score: Column, output_col: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("theme_id").orderBy(score.desc(), "word")
        )
        top_words = (
            theme_words.where(score > 0)
            .withColumn("place", rank)
            .where(F.col("place") <= LABEL_WORDS)
        )
        sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
        return top_words.groupBy("theme_id").agg(
            F.array_join(sorted_words, ", ").alias(output_col)
        )

    complaint_score = F.col("blames") * ratio("blames", "uses")
    return get_top_words(F.col("uses"), "theme_words").join(
        get_top_words(complaint_score, "complaint_words"), "theme_id", "left"
    )

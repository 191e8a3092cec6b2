"""Exact prefix filter for similar sets across classes, without enumerating within-class pairs.

With tokens in a global order, rarest first, a pair's overlap is bounded by the tokens remaining on
either side from their first common token. Boilerplate sorts last, so it generates no candidates.
See Xiao et al., "Efficient similarity joins for near duplicate detection", 2008.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number

from tripwell.session import materialize

# The larger set of a pair is the probe side, so index only tokens that can match a set at least
# as large as their own.
_INDEXED_PREDICATE = "reach >= size"


def compute_token_prefixes(tokens: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the tokens that can be the first common token of a pair meeting a Jaccard threshold.

    `tokens` has `doc_id`, `class_id`, `size` and `token`, one row per set element. The added `reach`
    column is the largest set size the token could match. Tokens found in only one class are treated
    as the rarest, so they need no ranking. The result stays valid when classes merge.
    """
    frequencies = tokens.groupBy("token").agg(
        count("*").alias("frequency"),
        (F.min("class_id") < F.max("class_id")).alias("crosses"),
    )
    cross_class_tokens = materialize(frequencies.where("crosses").drop("crosses"))
    tokens_left = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("frequency"), "token")
    )
    numerator, denominator = threshold.as_integer_ratio()
    max_match_size = expr(
        f"tokens_left * {numerator + denominator} DIV {numerator} - size"
    ).alias("reach")
    return (
        tokens.join(cross_class_tokens, "token")
        .withColumn("tokens_left", tokens_left.cast("long"))
        .where(col("tokens_left") * denominator >= col("size") * numerator)
        .select("token", "doc_id", "class_id", "size", max_match_size)
    )


def find_cross_class_pairs(prefixes: DataFrame, other_prefixes: DataFrame) -> DataFrame:
    """Return all candidate (`doc_id`, `other_id`) pairs whose smaller set is in `other_prefixes`.

    `other_prefixes` is `prefixes` filtered to a subset of documents. Each set is first joined to one
    summary per token and class, then to that class's members only if the size bounds allow a match.
    """
    indexed = other_prefixes.where(_INDEXED_PREDICATE).select(
        "token", "doc_id", "class_id", "size", "reach"
    )
    indexed = indexed.toDF(
        "token", "other_id", "other_class", "other_size", "other_reach"
    )
    summaries = indexed.groupBy("token", "other_class").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
    )
    size_predicate = "other_size <= least(size, reach) AND size <= other_reach"
    pair_predicate = f"class_id != other_class AND {size_predicate}"
    class_matches = (
        prefixes.join(summaries, "token")
        .where(pair_predicate)
        .drop("other_size", "other_reach")
    )
    pairs = class_matches.join(indexed, ["token", "other_class"]).where(pair_predicate)
    return pairs.where("other_size < size OR other_id < doc_id").select(
        "doc_id", "other_id"
    )


def estimate_pair_count(prefixes: DataFrame) -> float:
    """Estimate the row count of `find_cross_class_pairs` over all prefixes, using counts only."""
    member_count = col("count").cast("double")
    class_counts = (
        prefixes.where(_INDEXED_PREDICATE).groupBy("token", "class_id").count()
    )
    pair_count = ((F.sum(member_count) ** 2 - F.sum(member_count**2)) / 2).alias(
        "pairs"
    )
    return (
        class_counts.groupBy("token").agg(pair_count).agg(F.sum("pairs")).first()[0]
        or 0.0
    )

"""Exact deduplication that uses salting to handle skew from heavily duplicated texts.

Identical texts are aggregated in three stages: within each task, then by digest and salt, then
across the salts of a digest. Every stage groups by the full text, so the digest only routes rows
and hash collisions never merge different texts. Texts are shuffled once; only the per-salt
representatives are shuffled a second time.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    isnull,
    lit,
    pmod,
    regexp_replace,
    sha2,
    size,
    spark_partition_id,
    struct,
    when,
)

from tripwell.llm.documents import select_texts_with_id, apply_dedup_decisions
from tripwell.session import materialize

# Rows per salt scale with the corpus just enough to keep the number of salted digests below this.
MAX_SALTED_DIGESTS = 100_000


def _sha256(text: Column) -> Column:
    return sha2(text, 256)


def exact_copy_groups(
    docs: DataFrame,
    *,
    rows_per_salt: int = 4,
    digest: Callable[[Column], Column] = _sha256,
) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to one space.

    Returns one row per input row: `doc_id`, `keep_id` (the group's smallest id), `group_size`,
    `kept` and the `digest` of the normalised text. Null and empty texts form one group. Duplicate
    rows are each counted and returned. Rows with a null id are dropped.

    Args:
        rows_per_salt: A digest with more rows than this is spread over several salts.
        digest: The hash used to route rows. A weak hash causes skew but never changes the groups.
    """
    normalized_text = regexp_replace("text", r"\s+", " ")
    texts_df = select_texts_with_id(docs).select(
        "doc_id", normalized_text.alias("content")
    )
    texts_df = texts_df.withColumn("digest", digest(col("content")))
    salted_df = materialize(
        _aggregate_by_salt(texts_df, _compute_salt_counts(texts_df, rows_per_salt))
    )
    members_df = salted_df.join(
        _merge_salted_aggregates(salted_df), ["digest", "salt", "winner"]
    ).select(explode("members").alias("doc_id"), "keep_id", "group_size", "digest")
    is_kept = (col("doc_id") == col("keep_id")).alias("kept")
    return members_df.select("doc_id", "keep_id", "group_size", is_kept, "digest")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the document with the smallest id and all of its columns."""
    return apply_dedup_decisions(docs, exact_copy_groups(docs))


def _compute_salt_counts(texts_df: DataFrame, rows_per_salt: int) -> DataFrame:
    """Return salt counts for skewed digests, of which there are fewer than `MAX_SALTED_DIGESTS`."""
    skew_threshold = max(rows_per_salt, texts_df.count() / MAX_SALTED_DIGESTS)
    skewed_df = texts_df.groupBy("digest").count().where(col("count") > skew_threshold)
    return materialize(
        skewed_df.select("digest", ceil(col("count") / skew_threshold).alias("salts"))
    )


def _aggregate_by_salt(texts_df: DataFrame, salt_counts_df: DataFrame) -> DataFrame:
    """Run stages one and two as the partial and final steps of a single aggregation.

    All copies of a text in a partition get the same salt, so each task shuffles that text once.
    Unsalted digests are fully aggregated here, so their text is set to null for the next stage.
    """
    salt = coalesce(pmod(spark_partition_id(), "salts"), lit(0)).alias("salt")
    return (
        texts_df.join(broadcast(salt_counts_df), "digest", "left")
        .select("doc_id", "digest", "content", "salts", salt)
        .groupBy("digest", "salts", "salt", "content")
        .agg(F.min("doc_id").alias("winner"), collect_list("doc_id").alias("members"))
        .withColumn("content", when(col("salts").isNotNull(), col("content")))
    )


def _merge_salted_aggregates(salted_df: DataFrame) -> DataFrame:
    """Run stage three: compute the final `keep_id` and `group_size` for each per-salt group."""
    unsalted_group_key = when(isnull("content"), col("winner")).alias("unrivalled")
    return (
        salted_df.groupBy("digest", "content", unsalted_group_key)
        .agg(
            F.min("winner").alias("keep_id"),
            F.sum(size("members")).alias("group_size"),
            collect_list(struct("salt", "winner")).alias("winners"),
        )
        .select("digest", "keep_id", "group_size", inline("winners"))
    )

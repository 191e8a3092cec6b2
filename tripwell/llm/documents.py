"""Helpers to select operator inputs from a document table and filter it by operator decisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, make_valid_utf8

from tripwell.operators.joins import broadcast_if_small
from tripwell.session import materialize_with_aggregates


def sanitized_text() -> Column:
    """Return `text` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def select_texts_with_id(docs_df: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` where the id is not null, for cross-document operators."""
    with_id_df = docs_df.where(col("doc_id").isNotNull())
    return with_id_df.select(
        col("doc_id").cast("long").alias("doc_id"), sanitized_text()
    )


def filter_by_id(docs_df: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on `doc_id`, broadcasting a small `ids_df` to avoid shuffling text."""
    join_keys_df = broadcast_if_small(ids_df.select(col("doc_id").alias("listed_id")))
    return docs_df.join(
        join_keys_df, docs_df["doc_id"] == join_keys_df["listed_id"], how
    )


def apply_dedup_decisions(docs_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return the rows of `docs_df` retained by deduplication, with all their columns.

    `decisions_df` has `doc_id` and `kept`. Rows without a decision, such as those with a null id,
    are retained. An id is retained if any of its rows was kept. Ids kept more than once are
    deduplicated on `doc_id` and `text`.
    """
    keep_counts_df = decisions_df.groupBy("doc_id").agg(
        count_if("kept").alias("times_kept")
    )
    is_duplicate = col("times_kept") > 1
    excluded_ids_df, num_duplicate_ids = materialize_with_aggregates(
        keep_counts_df.where("times_kept != 1"), count_if(is_duplicate)
    )
    retained_df = filter_by_id(docs_df, excluded_ids_df, "left_anti")
    if not num_duplicate_ids:
        return retained_df
    duplicates_df = filter_by_id(
        docs_df, excluded_ids_df.where(is_duplicate), "left_semi"
    )
    return retained_df.union(duplicates_df.dropDuplicates(["doc_id", "text"]))

"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
stages except the last preserve their input columns, regardless of name. Empty input produces empty
output. Rows with a null id are never treated as duplicates.
"""

from pyspark.sql import DataFrame, SparkSession

from tripwell.llm.exact_dedup import drop_exact_duplicates
from tripwell.llm.language_id import drop_unidentified, fit_language_model
from tripwell.llm.mixing import mix_sources
from tripwell.llm.near_dedup import drop_near_duplicates
from tripwell.llm.queries import held_out, packing_plan, read_table
from tripwell.session import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language."""
    return drop_unidentified(docs, fit_language_model(docs.where(~held_out())))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest id per group."""
    return drop_exact_duplicates(docs)


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping one row with the smallest id per duplicate class."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample one epoch with smoothed source weights. Upsampled rows keep their original id."""
    return mix_sources(docs).select("document.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a training sequence and offset to each piece of every row, including copies."""
    return packing_plan(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_duplicate),
    ("mix_sources", mix_to_target_weights),
    ("pack_sequences", pack_into_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

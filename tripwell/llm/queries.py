"""Queries that run each operator with its production settings on the tables in a corpus folder.

The folder holds `documents`, `labels`, `conversations` and `embeddings` as Parquet. Classifiers
hold out a quarter of the documents from training for evaluation.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
)

from tripwell.llm.character_model import fit_character_model
from tripwell.llm.chat_perspectives import rotate_perspectives
from tripwell.llm.embedding_dedup import find_similar_vector_components
from tripwell.llm.exact_dedup import exact_copy_groups
from tripwell.llm.language_id import fit_language_model, identify_languages
from tripwell.llm.license_scan import scan_licenses
from tripwell.llm.license_templates import BASE_TEMPLATES
from tripwell.llm.mixing import mix_sources
from tripwell.llm.near_dedup import near_duplicate_classes
from tripwell.llm.packing import pack_pieces
from tripwell.llm.substring_dedup import remove_repeated_passages
from tripwell.llm.tokenization import tokenize_documents, tokenizer_file
from tripwell.llm.toxicity import fit_toxicity_model, score_toxicity
from tripwell.storage import escape_glob

TOXICITY_THRESHOLD = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{folder}/{name}.parquet"))


def held_out() -> Column:
    """Flag documents in the 25% holdout set, whose labels are never used to train a classifier."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def load_expected_sql(query: str) -> str:
    """Load the reference DuckDB SQL for a query's exactly defined columns, over the table views."""
    return (Path(__file__).with_name("sql") / f"{query}.sql").read_text()


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity after normalizing obfuscated spellings."""
    docs = read_table(spark, folder, "documents")
    train_labels = read_table(spark, folder, "labels").where(~held_out())
    scores = score_toxicity(
        docs, fit_toxicity_model(docs, train_labels, fit_character_model(docs))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out(), "score", predicted, "n_hits")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and flag outliers that match no known language."""
    docs = read_table(spark, folder, "documents")
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out())))
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "rejected")


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render every conversation once per participant, with that participant's loss mask."""
    return rotate_perspectives(read_table(spark, folder, "conversations"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate passages of 20+ words and report each document's word counts and digest."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's licenses and its match positions for the three base families."""

    def format_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{matches_col}.label")), ",")

    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_TEMPLATES)
    )
    scanned = scan_licenses(read_table(spark, folder, "documents")).withColumn(
        "base", base_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates and identify which copy of each document is kept."""
    groups = exact_copy_groups(read_table(spark, folder, "documents"))
    return groups.withColumnRenamed("digest", "text_sha256")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate class."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("document.*", "rate", "copies", "copy", "shuffle_key")


def packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each piece of `docs` a slot, replacing token ids with a checksum to avoid shuffling them."""
    pieces = tokenize_documents(
        docs,
        tokenizer_file(TOKENIZER_FILE),
        max_length=SEQUENCE_LENGTH,
        word_by_word=True,
    )
    checksummed_pieces = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(checksummed_pieces, capacity=SEQUENCE_LENGTH)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into as few training sequences as possible."""
    return packing_plan(read_table(spark, folder, "documents"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's near-duplicate count and connected component."""
    return find_similar_vector_components(read_table(spark, folder, "embeddings"))

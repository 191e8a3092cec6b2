"""Language identification with a nearest-centroid classifier.

Each text is encoded as a unit vector of hashed character 1- to 3-grams, weighted by TF-IDF. Each
language has several centroids to cover different registers or scripts. A text is rejected if it is
much further from its nearest centroid than is typical for that language and text length.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    col,
    count,
    floor,
    row_number,
    when,
)

from tripwell.llm.columns import nested_literal, uniform_hash
from tripwell.llm.documents import sanitized_text
from tripwell.llm.tasks import (
    list_array,
    ship_library,
    struct_array,
    make_text_udf,
    slice_text_batch,
)

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 500

_FEATURE_BITS = 14
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LANGUAGE_WEIGHT = 1 << 40
_BATCH_LIMITS = {"max_bytes": 1 << 17, "max_rows": 64}
# Texts are compared within length bands, defined by the bit length of their letter count.
_NUM_LENGTH_BANDS = 33
_MIN_CALIBRATION_TEXTS = 20
_DECILE_NOISE = 0.1
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean, band int"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted nearest-centroid language classifier.

    Each row of `centroids` is a unit vector labelled by the matching entry of `languages`.
    `floors` holds the rejection thresholds, indexed by centroid and length band.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: Sequence[str]
    floors: np.ndarray

    def prediction(self, spark: SparkSession) -> Column:
        """Return a struct with `lang_pred`, `score` and `rejected` for the `text` column."""
        return make_text_udf(spark, self._predict, _PREDICTION_SCHEMA, **_BATCH_LIMITS)(
            sanitized_text()
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        ngram_counts, letter_counts = count_ngrams(texts)
        band = np.frexp(letter_counts)[1]
        # Append a zero column for "undetermined". argmax picks it only if there are no centroids.
        similarities = np.pad(
            _compute_tfidf_vectors(ngram_counts, self.idf) @ self.centroids.T,
            ((0, 0), (0, 1)),
        )
        nearest_idx = np.where(
            letter_counts > 0, similarities.argmax(axis=1), len(self.languages)
        )
        score = similarities.max(axis=1).clip(0, 1).round(6)
        min_score = np.pad(self.floors, ((0, 1), (0, 0)))[nearest_idx, band]
        return struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED_LANGUAGE]).take(
                nearest_idx
            ),
            score=score,
            rejected=(letter_counts == 0) | (score < min_score),
            band=band,
        )


def fit_language_model(
    labelled_df: DataFrame,
    *,
    centroids_per_language: int = 4,
    sample_per_language: int = 800,
    strictness: float = 0.6,
) -> LanguageModel:
    """Fit a model on `text` and `lang`. Rows with no language or no letters contribute no features.

    Args:
        sample_per_language: The maximum number of texts per language used for clustering. The
            IDF and the rejection thresholds are computed from all rows.
        strictness: A text is rejected if its cosine similarity is below this fraction of the 10th
            percentile for its language and length. Zero rejects only texts without letters.
    """
    ship_library(labelled_df.sparkSession)
    train_df = labelled_df.select(sanitized_text(), col("lang").cast("string")).where(
        "lang IS NOT NULL"
    )
    distinct_count = approx_count_distinct(when(_has_letter(), col("text"))).alias(
        "different"
    )
    lang_stats_df = train_df.groupBy("lang").agg(
        count("*").alias("rows"), distinct_count
    )
    lang_stats = lang_stats_df.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    idf = _compute_balanced_idf(train_df, {row.lang: row.rows for row in lang_stats})

    def fit_centroids(group: pa.Table) -> pa.Table:
        texts = group.sort_by("place")["text"].combine_chunks()
        vectors = np.empty((len(texts), _NUM_FEATURES), np.float32)
        for batch_slice in slice_text_batch(texts, **_BATCH_LIMITS):
            vectors[batch_slice] = _compute_tfidf_vectors(
                count_ngrams(texts[batch_slice])[0], idf
            )
        lang_centroids = spherical_kmeans(vectors, centroids_per_language)
        return pa.table(
            {
                "lang": group["lang"][: len(lang_centroids)],
                "centroid": list_array(lang_centroids),
            }
        )

    sample_df = _sample_per_language(
        train_df, {row.lang: row.different for row in lang_stats}, sample_per_language
    )
    centroids_df = sample_df.groupBy("lang").applyInArrow(
        fit_centroids, "lang string, centroid array<float>"
    )
    centroid_table = centroids_df.toArrow().sort_by("lang")
    centroids = (
        centroid_table["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    zero_thresholds = np.zeros((len(centroids), _NUM_LENGTH_BANDS))
    model = LanguageModel(
        idf,
        centroids.astype(float),
        centroid_table["lang"].to_pylist(),
        zero_thresholds,
    )
    return replace(
        model, floors=strictness * _compute_first_decile_cosines(train_df, model)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` (cosine similarity) and `rejected` for each input row.

    Rejected texts still report their nearest language, with ties broken alphabetically. Texts that
    are null or have no letters are labelled `und`, scored 0 and rejected. An empty model labels
    every text `und` and rejects only those without letters. Null ids are passed through.
    """
    predictions_df = docs.select(
        "doc_id", model.prediction(docs.sparkSession).alias("prediction")
    )
    return predictions_df.select("doc_id", "prediction.*").drop("band")


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out rows that the model rejects, leaving the rest unchanged. Does not shuffle."""
    return docs.where(~model.prediction(docs.sparkSession)["rejected"])


def count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-gram counts and the letter count of each text.

    Each letter yields a unigram, a bigram with the previous character, and a centred trigram.
    """
    padded_texts = [f" {text} " for text in texts.to_pylist()]
    code_points = _build_letter_lookup()[
        np.frombuffer("".join(padded_texts).encode("utf-32-le"), np.uint32)
    ]
    letter_positions = np.flatnonzero(code_points != 0)
    letter_counts = np.diff(
        np.searchsorted(letter_positions, np.cumsum([0, *map(len, padded_texts)]))
    )
    row_starts = np.repeat(np.arange(len(texts)) * _NUM_FEATURES, letter_counts)
    flat_indices = np.empty((3, len(letter_positions)), np.int64)
    hashes = np.uint32(0)
    for order, offset in enumerate((0, -1, 1)):
        hashes = (hashes ^ code_points[letter_positions + offset]) * _HASH_MULTIPLIER
        np.add(row_starts, hashes >> (32 - _FEATURE_BITS), out=flat_indices[order])
    ngram_counts = np.bincount(
        flat_indices.ravel(), minlength=len(texts) * _NUM_FEATURES
    )
    return ngram_counts.reshape(len(texts), _NUM_FEATURES), letter_counts


def spherical_kmeans(vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit unit centroids to unit vectors, iterating from k-means++ seeds until convergence."""
    centroids = vectors[:1]
    objective = -np.inf
    rng = np.random.default_rng(0)
    for _ in range(num_clusters - 1):
        distances = (1 - (vectors @ centroids.T).max(axis=1).astype(float)).clip(1e-9)
        centroids = np.vstack(
            [centroids, rng.choice(vectors, p=distances / distances.sum())]
        )
    while True:
        similarities = vectors @ centroids.T
        prev_objective = objective
        objective = similarities.max(axis=1).sum()
        if objective <= prev_objective:
            return centroids
        nearest_idx = similarities.argmax(axis=1)
        cluster_sums = (np.unique(nearest_idx)[:, None] == nearest_idx).astype(
            vectors.dtype
        ) @ vectors
        centroids = cluster_sums / np.linalg.norm(cluster_sums, axis=1, keepdims=True)


@cache
def _build_letter_lookup() -> np.ndarray:
    """Build a lookup table from code point to lowercase code point, with 0 for non-letters."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalpha() else 0 for c in characters), np.uint32
    )


def _compute_tfidf_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute unit TF-IDF vectors with logarithmic term frequency. Empty rows stay zero."""
    nonzero_idx = np.flatnonzero(counts.ravel() != 0)
    row_idx = nonzero_idx >> _FEATURE_BITS
    feature_idx = nonzero_idx & (_NUM_FEATURES - 1)
    weights = (1 + np.log(counts.ravel()[nonzero_idx])) * idf[feature_idx]
    vectors = np.zeros(counts.shape)
    vectors.ravel()[nonzero_idx] = (
        weights / np.sqrt(np.bincount(row_idx, weights**2))[row_idx]
    )
    return vectors


def _compute_balanced_idf(
    train_df: DataFrame, text_counts: dict[str, int]
) -> np.ndarray:
    """Compute IDF with all languages weighted equally, so the most common is not down-weighted."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_NUM_FEATURES)
        for texts, weights in (batch.columns for batch in batches):
            for batch_slice in slice_text_batch(texts, **_BATCH_LIMITS):
                doc_freqs += weights[batch_slice].to_numpy() @ (
                    count_ngrams(texts[batch_slice])[0] != 0
                )
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "weight": doc_freqs[doc_freqs > 0]}
        )

    # Integer-valued weights make the total independent of summation order.
    weight = (
        ceil(_LANGUAGE_WEIGHT / _language_text_count(text_counts))
        .cast("double")
        .alias("weight")
    )
    partial_freqs_df = train_df.select("text", weight).mapInArrow(
        count_doc_freqs, "feature long, weight double"
    )
    features, weights = (
        partial_freqs_df.groupBy("feature").agg(F.sum("weight")).toArrow().columns
    )
    balanced_freqs = (
        np.bincount(features.to_numpy(), weights.to_numpy(), _NUM_FEATURES)
        / _LANGUAGE_WEIGHT
    )
    num_texts = sum(text_counts.values())
    return 1 + np.log(
        (1 + num_texts) / (1 + num_texts * balanced_freqs / max(len(text_counts), 1))
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _language_text_count(text_counts: dict[str, int]) -> Column:
    return nested_literal(text_counts, "map<string, long>")[col("lang")]


def _sample_per_language(
    train_df: DataFrame, distinct_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to `limit` distinct texts per language by hash, prefiltering to limit the shuffle.

    The sampling rate is based on `distinct_counts` so that duplicates do not shrink the sample.
    """
    sample_hash = uniform_hash("text")
    sampled_df = train_df.where(
        sample_hash * _language_text_count(distinct_counts) < 2 * limit
    )
    candidates_df = sampled_df.where(_has_letter()).distinct()
    rank = row_number().over(Window.partitionBy("lang").orderBy(sample_hash, "text"))
    return candidates_df.withColumn("place", rank).where(col("place") <= limit)


def _compute_first_decile_cosines(
    train_df: DataFrame, model: LanguageModel
) -> np.ndarray:
    """Compute each language's first-decile cosine similarity, indexed by centroid and length band.

    Bands with too few texts are forward-filled from the band below. Longer texts lie closer to
    their centroid, so a band that scores well above the next is assumed to be dominated by
    near-duplicates of one text. Such bands, and those below the first calibrated band, are
    extrapolated from the next band by assuming twice its noise.
    """
    predictions_df = train_df.select(
        "lang", model.prediction(train_df.sparkSession).alias("found")
    )
    score_percent = floor(col("found.score") * 100).alias("percent")
    histogram_df = predictions_df.groupBy("lang", "found.band", score_percent).count()
    band_window = Window.partitionBy("lang", "band")
    deciles_df = (
        histogram_df.withColumn("texts", F.sum("count").over(band_window))
        .withColumn("up_to", F.sum("count").over(band_window.orderBy("percent")))
        .where(
            (col("texts") >= _MIN_CALIBRATION_TEXTS)
            & (col("up_to") * 10 >= col("texts"))
        )
        .groupBy("lang", "band")
        .agg(F.min("percent") / 100)
    )
    deciles = np.zeros_like(model.floors)
    for language, band, cosine in sorted(
        row for row in deciles_df.collect() if row.band
    ):
        deciles[np.array(model.languages) == language, band:] = cosine
    for band in reversed(range(_NUM_LENGTH_BANDS - 1)):
        next_deciles = deciles[:, band + 1]
        is_unreliable = (deciles[:, band] == 0) | (
            deciles[:, band] > next_deciles + _DECILE_NOISE
        )
        deciles[is_unreliable, band] = (next_deciles / np.sqrt(2 - next_deciles**2))[
            is_unreliable
        ]
    return deciles

"""Toxicity scoring for text deobfuscated from leetspeak, spaced-out letters and repeated letters.

A few words are enough to make a long text toxic, so evidence is summed rather than averaged. A
lexicon of words and stems that occur mostly in toxic texts is learned from the labels, and a
logistic regression scores each text from its lexicon matches.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    concat,
    desc,
    explode,
    left,
    lit,
    log,
    split,
    sqrt,
    xxhash64,
)

from tripwell.llm.character_model import CharacterModel
from tripwell.llm.deobfuscation import Deobfuscator, deobfuscate_text
from tripwell.llm.documents import filter_by_id, sanitized_text
from tripwell.llm.logistic import SparseRows, fit_logistic, sigmoid
from tripwell.llm.near_dedup import near_duplicate_classes
from tripwell.llm.tasks import sizes_to_offsets, struct_array, make_text_udf
from tripwell.llm.words import Words, split_words
from tripwell.session import materialize

_STEM_LENGTHS = range(4, 10)
# Minimum odds (Wilson lower bound) that a term occurs in a toxic text; 3 out of 3 qualifies.
_MIN_ODDS = 2 / 3
_TYPICAL_WORDS = 250


class _Prior(NamedTuple):
    weight: float
    penalty: float
    lowest: float


# Priors for the intercept, length and total evidence. A match must never lower the score.
_COMMON_PRIORS = (
    _Prior(-3.0, 0.01, -np.inf),
    _Prior(0.0, 1.0, -np.inf),
    _Prior(0.0, 0.1, 0.0),
)
_TERM_PRIOR = _Prior(0.0, 0.5, 0.0)


@dataclass(frozen=True)
class Lexicon:
    """Word prefixes sorted by descending `evidence`. A trailing space marks a whole word."""

    terms: Sequence[str]
    evidence: np.ndarray

    def hits(self, words: Words) -> pa.StructArray:
        """Return each text's `n_words` and the index of the strongest term per matching word."""
        whole_words = pc.binary_join_element_wise(words.vocabulary, "", " ")
        forms = [
            whole_words,
            *(
                pc.utf8_slice_codeunits(whole_words, 0, length)
                for length in _STEM_LENGTHS
            ),
        ]
        terms = pa.array(self.terms, pa.string())
        best_matches = pc.min_element_wise(
            *(pc.index_in(form, terms) for form in forms)
        )
        term_ids = best_matches.fill_null(-1).to_numpy()[words.codes]
        matches = pa.ListArray.from_arrays(
            sizes_to_offsets(term_ids >= 0)[words.bounds], term_ids[term_ids >= 0]
        )
        return struct_array(n_words=words.counts, terms=matches)

    def hits_in_restored(self, texts: pa.Array) -> pa.StructArray:
        return self.hits(split_words(texts))

    def features(self, hits: pa.StructArray) -> SparseRows:
        """Build features: an intercept, then log-scaled length, total evidence and term counts."""
        matches, n_texts = hits.field("terms"), len(hits)
        text_term_pairs = np.stack(
            [matches.value_parent_indices().to_numpy(), matches.flatten().to_numpy()]
        )
        (text_ids, term_ids), counts = np.unique(
            text_term_pairs, axis=1, return_counts=True
        )
        # Square the evidence so incidental matches of weak terms in a long text contribute little.
        weighted_evidence = self.evidence[term_ids] ** 2 * np.log1p(counts)
        common_features = [
            np.ones(n_texts),
            np.log1p(hits.field("n_words").to_numpy() / _TYPICAL_WORDS),
            np.log1p(np.bincount(text_ids, weighted_evidence, n_texts)),
        ]
        return SparseRows(
            shape=(n_texts, len(common_features) + len(self.terms)),
            rows=np.concatenate(
                [np.tile(np.arange(n_texts), len(common_features)), text_ids]
            ),
            columns=np.concatenate(
                [
                    np.arange(len(common_features)).repeat(n_texts),
                    len(common_features) + term_ids,
                ]
            ),
            values=np.concatenate([*common_features, np.log1p(counts)]),
        )


@dataclass(frozen=True)
class ToxicityModel:
    decoder: Deobfuscator
    lexicon: Lexicon
    weights: np.ndarray

    def assess(self, texts: pa.Array) -> pa.Array:
        hits = self.lexicon.hits(self.decoder.words(texts))
        score = sigmoid(self.lexicon.features(hits) @ self.weights)
        return struct_array(score=score, n_hits=hits.field("terms").value_lengths())


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    character_model: CharacterModel,
    *,
    max_examples: int = 30_000,
) -> ToxicityModel:
    """Train on the documents whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    Null labels and ids are ignored, and conflicting labels resolve to 1. With no labels, all
    texts get the same low score. Exact and near duplicates with the same label count as one
    document, and the lexicon includes every term with positive evidence.

    Args:
        max_examples: Maximum number of labelled documents to train on, sampled by id hash.
    """
    spark = docs.sparkSession
    labels_by_doc = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(
        "doc_id"
    )
    training_labels = labels_by_doc.agg(F.max("toxic").cast("int").alias("toxic"))
    training_labels = training_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled = docs.select("doc_id", "text").join(broadcast(training_labels), "doc_id")
    deobfuscated = materialize(
        labelled.withColumn("text", deobfuscate_text(spark, character_model))
    )
    examples = _deduplicate_examples(deobfuscated)
    lexicon = _learn_lexicon(examples)
    hits_udf = make_text_udf(
        spark, lexicon.hits_in_restored, "n_words long, terms array<int>"
    )
    example_hits = examples.select("doc_id", "toxic", hits_udf("text").alias("hits"))
    table = example_hits.orderBy("doc_id", "hits").limit(max_examples).toArrow()
    priors = np.array([*_COMMON_PRIORS, *[_TERM_PRIOR] * len(lexicon.terms)])
    features = lexicon.features(table["hits"].combine_chunks())
    weights = fit_logistic(features, table["toxic"].to_numpy(), *priors.T)
    return ToxicityModel(Deobfuscator(character_model), lexicon, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1 and the lexicon match count `n_hits` for each row.

    The score depends only on the text, so identical texts get identical scores. Null or empty
    text is scored as having no matches, and null ids are preserved. No shuffle is required.
    """
    score_udf = make_text_udf(
        docs.sparkSession, model.assess, "score double, n_hits int"
    )
    return docs.select("doc_id", score_udf(sanitized_text()).alias("found")).select(
        "doc_id", "found.*"
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one example per near-duplicate class and label, as a small edit can make a text toxic.

    Examples are keyed by a hash because their ids may be duplicated or non-numeric.
    """
    keyed = examples.withColumn("doc_id", xxhash64("doc_id", "text"))
    classes = near_duplicate_classes(keyed).select("doc_id", "class_id").distinct()
    groups = (
        keyed.select("doc_id", "toxic")
        .join(classes, "doc_id")
        .groupBy("class_id", "toxic")
    )
    representative_ids = materialize(groups.agg(F.min("doc_id").alias("doc_id")))
    return materialize(filter_by_id(keyed, representative_ids, "left_semi").distinct())


def _learn_lexicon(examples: DataFrame) -> Lexicon:
    """Learn the terms that occur mostly in toxic texts, counting each word once per document."""
    word = explode(array_distinct(split("text", " "))).alias("word")
    totals = (F.sum("toxic").alias("toxic"), F.sum("uses").alias("uses"))
    occurrences = examples.where("text != ''").select(
        "toxic", lit(1).alias("uses"), word
    )
    whole_word = concat("word", lit(" "))
    forms = array_distinct(
        array(whole_word, *(left(whole_word, lit(n)) for n in _STEM_LENGTHS))
    )
    toxic_rate = _wilson_bound(col("toxic"), col("uses"))
    ranked_terms = (
        occurrences.groupBy("word")
        .agg(*totals)
        .withColumn("term", explode(forms))
        .groupBy("term")
        .agg(*totals)
        .select(
            "term", log(toxic_rate / (1 - toxic_rate) / _MIN_ODDS).alias("evidence")
        )
        .where("evidence > 0")
        .orderBy(desc("evidence"), "term")
        .collect()
    )
    return Lexicon(
        [row.term for row in ranked_terms],
        np.array([row.evidence for row in ranked_terms]),
    )


def _wilson_bound(successes: Column, trials: Column, z: float = 2.0) -> Column:
    """Return the lower bound of the Wilson confidence interval for a proportion."""
    margin = z * sqrt(successes * (1 - successes / trials) + z * z / 4)
    return (successes + z * z / 2 - margin) / (trials + z * z)

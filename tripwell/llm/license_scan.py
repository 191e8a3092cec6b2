"""Licence notice detection using a positional index of each template's rarest words.

The index stores each template's anchor words (those with the highest IDF in the corpus) and their
offsets in the template. Every anchor word in a text votes for a template and a start position. Two
identical votes produce a candidate, which matches if it contains the template's key phrases and
most of its words. The scan uses only built-in SQL functions and never shuffles text.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    concat_ws,
    contains,
    explode,
    flatten,
    floor,
    forall,
    get,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from tripwell.llm.columns import nested_literal
from tripwell.llm.documents import sanitized_text
from tripwell.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate

# Matches a-z, digits and all non-ASCII characters; applied after lowercasing A-Z. Java matches this
# many times faster than the equivalent negated character class.
_WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"
_ASCII_LOWERCASE_MAPPING = (string.ascii_uppercase, string.ascii_lowercase)
_CATALOG_SCHEMA = """array<struct<
    label: string, length: int, slack: int, phrases: array<string>,
    words: array<struct<word: string, share: double>>>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    *,
    anchors: int = 6,
    slack: int = 8,
    min_score: float = 0.7,
) -> DataFrame:
    """Return `doc_id`, `n_words` and the licence `matches`, ordered by position, for each row.

    Each match has the notice's `start` (a zero-based word offset), the index of its `template`, its
    `label` and a `score`: the IDF-weighted fraction of the template's words that are present. Null
    texts have no words and no matches. Null ids and duplicate rows are passed through.

    Args:
        anchors: The number of rarest words to index per template. Must be at least two.
        slack: How many words a notice with key phrases may be shifted by insertions or deletions.
    """
    template_tokens = [_tokenize(template.text) for template in templates]
    if not (template_tokens and all(template_tokens)):
        raise ValueError("there must be templates, and each needs at least one word")
    lowercase_text = translate(sanitized_text(), *_ASCII_LOWERCASE_MAPPING)
    tokens_df = docs.select(
        "doc_id",
        regexp_extract_all(lowercase_text, lit(_WORD_PATTERN), 0).alias("words"),
    )
    idf = _compute_idf(
        tokens_df, sorted({word for words in template_tokens for word in words})
    )
    catalog = nested_literal(
        [_build_catalog_entry(template, idf, slack) for template in templates],
        _CATALOG_SCHEMA,
    )

    votes_df = tokens_df.withColumn(
        "votes",
        _compute_sorted_votes(
            _build_anchor_postings(template_tokens, idf, anchors), len(templates)
        ),
    )
    repeated_votes = F.filter(
        "votes", lambda vote, index: vote == get("votes", index + 1)
    )
    regions = transform(
        array_distinct(repeated_votes),
        lambda vote: _extract_candidate_region(vote, catalog),
    )
    matches = F.filter(
        transform(regions, _score_candidate_region),
        lambda match: match["score"] >= min_score,
    )
    n_words = size("words").cast("long").alias("n_words")
    return votes_df.select("doc_id", n_words, matches.alias("matches"))


def _tokenize(text: str) -> list[str]:
    return re.findall(
        _WORD_PATTERN, text.translate(str.maketrans(*_ASCII_LOWERCASE_MAPPING))
    )


def _compute_idf(tokens_df: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """Compute the IDF of each vocabulary word over all documents."""
    matched_word = explode(
        array_intersect("words", nested_literal(vocabulary, "array<string>"))
    )
    doc_freqs = dict(
        tokens_df.select(matched_word.alias("word")).groupBy("word").count().collect()
    )
    num_docs = tokens_df.count()
    return {
        word: 1 + math.log((1 + num_docs) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _build_catalog_entry(
    template: LicenseTemplate, idf: Mapping[str, float], slack: int
) -> dict:
    words = _tokenize(template.text)
    distinct_words = sorted(set(words))
    total_idf = sum(idf[word] for word in distinct_words)
    phrases = template.key_phrases or [template.text]
    return {
        "label": template.label,
        "length": len(words),
        "slack": slack if template.key_phrases else 0,
        "phrases": [f" {' '.join(_tokenize(phrase))} " for phrase in phrases],
        "words": [
            {"word": word, "share": idf[word] / total_idf} for word in distinct_words
        ],
    }


def _build_anchor_postings(
    template_tokens: Sequence[Sequence[str]], idf: Mapping[str, float], num_anchors: int
) -> dict[str, list[int]]:
    """Map each anchor word to the votes it produces at position 0.

    A vote is encoded as `start * num_templates + template_idx`.
    """
    postings = defaultdict(list)
    for template_idx, words in enumerate(template_tokens):
        anchor_words = sorted(enumerate(words), key=lambda item: -idf[item[1]])[
            :num_anchors
        ]
        # A single-word template votes twice to reach the two-vote minimum.
        for offset, word in anchor_words * (2 if len(words) == 1 else 1):
            postings[word].append(template_idx - offset * len(template_tokens))
    return postings


def _compute_sorted_votes(
    postings: Mapping[str, Sequence[int]], num_templates: int
) -> Column:
    """Return all votes for a text, sorted so that equal votes are adjacent."""
    postings_map = nested_literal(postings, "map<string, array<long>>")

    def get_word_votes(word: Column, position: Column) -> Column:
        shifted_votes = transform(
            postings_map[word],
            lambda vote: vote + position.cast("long") * num_templates,
        )
        return when(word.isin(*postings), shifted_votes)

    return sort_array(flatten(array_compact(transform("words", get_word_votes))))


def _extract_candidate_region(vote: Column, catalog: Column) -> Column:
    """Decode a vote into a candidate with the span of words that its template would cover."""
    template_idx = pmod(vote, size(catalog)).cast("int")
    start = floor(vote / size(catalog))
    entry = catalog[template_idx]
    region_start = greatest(start - entry["slack"], lit(0))
    region_length = start + entry["length"] + entry["slack"] - region_start
    return struct(
        greatest(start, lit(0)).alias("start"),
        template_idx.alias("template"),
        entry.alias("entry"),
        F.slice(
            "words", (region_start + 1).cast("int"), region_length.cast("int")
        ).alias("words"),
    )


def _score_candidate_region(region: Column) -> Column:
    """Return the scored match, or null if a key phrase is missing."""
    entry = region["entry"]
    text = concat_ws(" ", lit(""), region["words"], lit(""))
    matched_terms = F.filter(
        entry["words"], lambda term: array_contains(region["words"], term["word"])
    )
    score = aggregate(matched_terms, lit(0.0), lambda acc, term: acc + term["share"])
    match = struct(
        region["start"].alias("start"),
        region["template"].alias("template"),
        entry["label"].alias("label"),
        F.round(score, 6).alias("score"),
    )
    return when(forall(entry["phrases"], lambda phrase: contains(text, phrase)), match)

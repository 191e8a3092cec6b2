"""A character n-gram language model of word spelling."""

import math
from collections import Counter
from collections.abc import Mapping
from functools import cached_property, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    desc,
    explode,
    length,
    lit,
    lower,
    regexp_extract_all,
)

from tripwell.llm.documents import sanitized_text

WORD_BOUNDARY = " "
# A whitespace-delimited run of letters, optionally followed by sentence punctuation.
_PLAIN_WORD_PATTERN = r"(?<!\S)[\p{L}\p{M}]++(?=[.,;:?]?(?!\S))"
# Assumed alphabet size, which sets the base probability of characters unseen in the corpus.
_ALPHABET_SIZE = 1000
_TRANSITION_CACHE_SIZE = 300_000
_HASH_BASE = 0x9E3779B97F4A7C15


class CharacterModel:
    """Witten-Bell interpolation over the `counts` of n-grams up to `order` characters long.

    Words start and end with `WORD_BOUNDARY`. Rare n-grams may be pruned from `counts`: any part of
    a context's count not covered by its listed successors backs off to the next shorter context.
    """

    start = WORD_BOUNDARY

    def __init__(self, order: int, counts: Mapping[str, int]):
        self._order, self._counts = order, dict(counts)
        self._steps: dict[str, tuple[str, float]] = {}
        context_counts = Counter()
        distinct_successors = Counter()
        for ngram, count in counts.items():
            context_counts[ngram[:-1]] += count
            distinct_successors[ngram[:-1]] += 1
        # Maps each context to (backoff weight, total weight).
        self._contexts: dict[str, tuple[int, int]] = {}
        for context, count in context_counts.items():
            total = (
                max(count, self._counts.get(context, 0)) + distinct_successors[context]
            )
            self._contexts[context] = (total - count, total)

    def probability(self, ngram: str) -> float:
        """Return the probability of the last character given the preceding ones."""
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / _ALPHABET_SIZE
        )
        backoff_weight, total = self._contexts.get(ngram[:-1], (1, 1))
        return (self._counts.get(ngram, 0) + backoff_weight * lower_order_prob) / total

    def extend(self, context: str, characters: str) -> tuple[str, float]:
        """Return the context after consuming `characters`, and their cost in nats.

        A repeated word boundary has zero cost. The context is truncated to its longest known
        suffix, but always includes the last character.
        """
        total_cost = 0.0
        for character in characters:
            ngram = context + character
            context, cost = self._steps.get(ngram) or self._new_step(ngram)
            total_cost += cost
        return context, total_cost

    def word_costs(self, code_points: np.ndarray) -> np.ndarray:
        """Return each word's `extend` cost, given code points with a boundary after every word."""
        return np.diff(
            np.cumsum(self._costs(code_points))[code_points == ord(WORD_BOUNDARY)],
            prepend=0,
        )

    def likelier_joined(
        self, code_points: np.ndarray, left: np.ndarray, right: np.ndarray, odds: float
    ) -> np.ndarray:
        """Return whether each joined pair is over `odds` times as likely as one of its halves.

        `left` and `right` index words encoded as for `word_costs`. Joining only changes the cost
        of the right word's prefix, which is scored until the pair exceeds its cost budget. Most
        single letters are unlikely as words, so a pair of them must outscore both halves.
        """
        word_offsets = np.flatnonzero(
            np.append(True, code_points == ord(WORD_BOUNDARY))
        )
        starts = word_offsets[:-1]
        stops = word_offsets[1:]
        sizes = np.diff(word_offsets)
        cum_costs = np.append(0, np.cumsum(self._costs(code_points)))
        prefix_lengths = np.minimum(sizes, self._order - 1)
        word_costs = cum_costs[stops] - cum_costs[starts]
        letter_costs = cum_costs[stops - 1] - cum_costs[starts]
        suffix_costs = cum_costs[stops] - cum_costs[starts + prefix_lengths]
        half_costs = (word_costs[left], word_costs[right])
        is_single = sizes == 1 + len(WORD_BOUNDARY)
        baseline = np.where(
            is_single[left] & is_single[right],
            np.minimum(*half_costs),
            np.maximum(*half_costs),
        )
        cost_budget = (
            baseline - math.log(odds) - letter_costs[left] - suffix_costs[right]
        )
        # Row n holds the hash of each word's last n letters.
        contexts = np.zeros((self._order, len(starts)), np.uint64)
        for lookback in range(self._order, 1, -1):
            contexts[1:] = _extend_hashes(
                contexts[:-1], code_points.take(stops - lookback, mode="wrap")
            )
        active_pairs = np.flatnonzero(cost_budget > 0)
        contexts = contexts[:, left[active_pairs]]
        for offset in range(self._order - 1):
            ngrams = _extend_hashes(
                contexts, code_points[starts[right[active_pairs]] + offset]
            )
            cost_budget[active_pairs] -= self._costs_after(contexts, ngrams)
            contexts[1:] = ngrams[:-1]
            is_active = (cost_budget[active_pairs] > 0) & (
                prefix_lengths[right[active_pairs]] > offset + 1
            )
            active_pairs = active_pairs[is_active]
            contexts = contexts[:, is_active]
        return cost_budget > 0

    def _costs(self, code_points: np.ndarray) -> np.ndarray:
        """Return the negative log probability of each character given the preceding ones."""
        index, counts, backoff_weights, totals = self._tables
        hashes = np.zeros(len(code_points), np.uint64)
        probability = 1 / _ALPHABET_SIZE
        context_ids = index.get_indexer(hashes[:1])
        for _ in range(self._order):
            hashes = _extend_hashes(np.roll(hashes, 1), code_points)
            ngram_ids = index.get_indexer(hashes)
            probability = (
                counts[ngram_ids] + backoff_weights[context_ids] * probability
            ) / totals[context_ids]
            context_ids = np.roll(ngram_ids, 1)
        return -np.log(probability)

    def _costs_after(self, contexts: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
        """Return one character cost per column from context and n-gram hashes (a row per order)."""
        index, counts, backoff_weights, totals = self._tables
        probability = 1 / _ALPHABET_SIZE
        for context_ids, ngram_ids in zip(
            map(index.get_indexer, contexts), map(index.get_indexer, ngrams)
        ):
            probability = (
                counts[ngram_ids] + backoff_weights[context_ids] * probability
            ) / totals[context_ids]
        return -np.log(probability)

    @cached_property
    def _tables(self) -> tuple[pd.Index, np.ndarray, np.ndarray, np.ndarray]:
        """Counts and context weights indexed by n-gram hash. The last row covers unseen n-grams."""
        ngrams = list(self._counts.keys() | self._contexts.keys())
        hashes = [
            reduce(lambda h, c: (h * _HASH_BASE + ord(c)) % 2**64, ngram, 0)
            for ngram in ngrams
        ]
        rows = [
            (self._counts.get(ngram, 0), *self._contexts.get(ngram, (1, 1)))
            for ngram in ngrams
        ]
        return (
            pd.Index(hashes, np.uint64),
            *np.array([*rows, (0, 1, 1)], float).T.copy(),
        )

    def _new_step(self, ngram: str) -> tuple[str, float]:
        if len(self._steps) >= _TRANSITION_CACHE_SIZE:
            self._steps.clear()
        context = self.start if ngram[-1] == WORD_BOUNDARY else ngram[1 - self._order :]
        while len(context) > 1 and context not in self._contexts:
            context = context[1:]
        cost = 0.0 if ngram == 2 * WORD_BOUNDARY else -math.log(self.probability(ngram))
        return self._steps.setdefault(ngram, (context, cost))


def _extend_hashes(hashes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    return hashes * np.uint64(_HASH_BASE) + code_points


def fit_character_model(
    docs_df: DataFrame, *, order: int = 6, max_grams: int = 100_000
) -> CharacterModel:
    """Fit an unsupervised model by counting n-grams up to `order` in all alphabetic words.

    Only the `max_grams` most frequent n-grams are kept, which bounds the data collected and
    broadcast. Pruning loses no occurrences: a pruned n-gram still contributes to the lower-order
    n-grams used to score it.
    """
    if order < 2:
        raise ValueError("the order must be 2 or more")
    words = regexp_extract_all(lower(sanitized_text()), lit(_PLAIN_WORD_PATTERN), 0)
    word_counts_df = (
        docs_df.select(explode(words).alias("text")).groupBy("text").count()
    )

    def count_matches(df: DataFrame, pattern: str) -> DataFrame:
        matches_df = df.withColumn(
            "text", explode(regexp_extract_all("text", lit(pattern)))
        )
        return matches_df.groupBy("text").agg(F.sum("count").alias("count"))

    padded_df = word_counts_df.withColumn(
        "text", concat(lit(WORD_BOUNDARY * (order - 1)), "text", lit(WORD_BOUNDARY))
    )
    highest_order_df = count_matches(padded_df, f"(?=(.{{{order}}})).")
    # Count every suffix of the highest-order n-grams, except those with multiple leading boundaries.
    ngram_counts_df = count_matches(highest_order_df, "(?!  )(?=(.+)).")
    top_ngrams = ngram_counts_df.orderBy(desc("count"), length("text"), "text").take(
        max_grams
    )
    return CharacterModel(order, dict(top_ngrams))

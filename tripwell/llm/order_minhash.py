"""Order MinHash sketches of texts, and exact similarity checks for verifying candidate pairs.

Texts are tokenized into lowercase words. Each word k-mer is labelled with its occurrence number so
that repeats are counted. A sketch holds the smallest few labelled k-mers under a random permutation,
in text order, so two texts collide only if they share those k-mers in the same order.
See Marcais et al., "Locality-sensitive hashing for the edit distance", 2019.
"""

import hashlib
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tripwell.llm.alignment import banded_edit_distance
from tripwell.llm.tasks import sizes_to_offsets, list_array, struct_array
from tripwell.llm.words import Words, combine_hashes, split_words

SKETCH_SCHEMA = "digest binary, size long, buckets array<long>"
_POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class OrderMinHash:
    """Hasher that builds `tables` sketches per text, each with `picks` k-mers of `kmer` words.

    If two texts have k-mer Jaccard similarity J and the same k-mer order, a sketch collides with
    probability about `J ** picks`. With the defaults, the false negative rate at 0.8 is 1 in 40,000.
    """

    kmer: int = 5
    picks: int = 4
    tables: int = 20
    seed: int = 0

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's normalized-text digest, k-mer count and one bucket hash per sketch."""
        words = _tokenize(texts)
        kmers, offsets = self._labelled_kmers(words)
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        positions = np.arange(len(kmers), dtype=np.uint64)
        buckets = np.zeros((len(texts), self.tables), np.uint64)
        multipliers = np.random.default_rng(self.seed).integers(
            0, 1 << 64, self.tables, np.uint64
        )
        for table, multiplier in enumerate(multipliers | np.uint64(1)):
            # Pack the position into the low 32 bits of each rank, so the min also gives the argmin.
            ranks = (kmers * multiplier) & ~_POSITION_MASK | positions
            min_positions = []
            for _ in range(self.picks):
                min_positions.append(
                    np.minimum.reduceat(ranks, offsets[nonempty_rows]) & _POSITION_MASK
                )
                ranks[min_positions[-1]] |= ~_POSITION_MASK
            bucket = np.full(len(nonempty_rows), multiplier)
            for kmer_positions in np.sort(min_positions, axis=0):
                bucket = combine_hashes(bucket, kmers[kmer_positions])
            buckets[nonempty_rows, table] = bucket
        normalized_texts = words.joined().cast(pa.binary()).to_pylist()
        return struct_array(
            digest=pa.array(
                [hashlib.sha256(text).digest() for text in normalized_texts],
                pa.binary(),
            ),
            size=np.diff(offsets),
            buckets=list_array(buckets.view(np.int64)),
        )

    def kmers(self, texts: pa.Array) -> pa.Array:
        """Return each text's labelled k-mer hashes, which are unique within that text."""
        kmers, offsets = self._labelled_kmers(_tokenize(texts))
        return pa.ListArray.from_arrays(offsets, kmers.view(np.int64))

    def are_similar(
        self, left: pa.Array, right: pa.Array, threshold: Fraction
    ) -> np.ndarray:
        """Return whether each pair's k-mer Jaccard and edit similarities both reach `threshold`.

        Edit similarity is 1 - (word-level edit distance / word count of the longer text).
        """
        encoded_texts = pa.concat_arrays([left, right]).dictionary_encode()
        words = _tokenize(encoded_texts.dictionary)
        kmers, offsets = self._labelled_kmers(words)
        kmers, sequences = np.split(kmers, offsets[1:-1]), np.split(
            words.codes, words.bounds[1:-1]
        )

        def is_similar(left_idx: int, right_idx: int) -> bool:
            overlap = len(
                np.intersect1d(kmers[left_idx], kmers[right_idx], assume_unique=True)
            )
            if overlap < threshold * (
                len(kmers[left_idx]) + len(kmers[right_idx]) - overlap
            ):
                return False
            max_edits = int(
                (1 - threshold)
                * max(len(sequences[left_idx]), len(sequences[right_idx]))
            )
            return (
                banded_edit_distance(
                    sequences[left_idx], sequences[right_idx], max_edits
                )
                is not None
            )

        return np.fromiter(
            map(is_similar, *encoded_texts.indices.to_numpy().reshape(2, -1)), bool
        )

    def _labelled_kmers(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        starts = words.window_starts(self.kmer)
        kmers = words.window_hashes(self.kmer)[starts]
        text_kmer_keys = pd.Series(
            combine_hashes(kmers, words.owners[starts].astype(np.uint64))
        )
        duplicates = text_kmer_keys[text_kmer_keys.duplicated()]
        occurrence = np.zeros(len(kmers), np.uint64)
        occurrence[duplicates.index] = (
            duplicates.groupby(duplicates, sort=False).cumcount() + 1
        )
        return combine_hashes(kmers, occurrence), sizes_to_offsets(
            np.maximum(words.counts - self.kmer + 1, 0)
        )


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts))

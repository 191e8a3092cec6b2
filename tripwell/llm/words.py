"""Dictionary-encoded tokenization and word n-gram hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tripwell.llm.tasks import sizes_to_offsets

# Large odd multipliers with well-mixed bits.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return an order-sensitive 64-bit hash of each pair of unsigned 64-bit values."""
    mixed = left * _GOLDEN_RATIO + right
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


class Words(NamedTuple):
    """Tokenized texts, where text `i` has the words `vocabulary[codes[bounds[i]:bounds[i + 1]]]`.

    Expensive operations run once per distinct word; `expand` maps the results back to the texts.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def expand(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert values and offsets per vocabulary entry into values and offsets per text."""
        word_values = pa.ListArray.from_arrays(offsets, values).take(self.codes)
        return (
            word_values.flatten().to_numpy(),
            word_values.offsets.to_numpy()[self.bounds],
        )

    def where(self, mask: np.ndarray) -> "Words":
        return Words(
            self.vocabulary, self.codes[mask], sizes_to_offsets(mask)[self.bounds]
        )

    def joined(self) -> pa.Array:
        """Join each text's words with single spaces."""
        decoded = self.vocabulary.take(self.codes).cast(pa.string())
        return pc.binary_join(pa.ListArray.from_arrays(self.bounds, decoded), " ")

    def window_starts(self, width: int) -> np.ndarray:
        """Return the positions in `codes` where a window of `width` words fits within one text."""
        last_start = np.repeat(self.bounds[1:] - width, self.counts)
        return np.flatnonzero(np.arange(len(self.codes)) <= last_start)

    def window_hashes(self, width: int, seed: int = 0) -> np.ndarray:
        """Hash every window of `width` words to 64 bits. Each seed gives independent hashes."""
        vocabulary_bytes = self.vocabulary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        digest = xxhash.xxh3_64_intdigest
        hashes = np.array([digest(word, seed) for word in vocabulary_bytes], np.uint64)[
            self.codes
        ]
        current_width = 1
        while current_width < width:
            step = min(current_width, width - current_width)
            hashes = combine_hashes(hashes[:-step], hashes[step:])
            current_width += step
        return hashes


def split_words(texts: pa.Array) -> Words:
    """Tokenize on ASCII whitespace. The texts must not be null."""
    tokens = pc.ascii_split_whitespace(texts)
    is_non_empty = pc.binary_length(tokens.flatten()).to_numpy() > 0
    encoded = tokens.flatten().filter(is_non_empty).dictionary_encode()
    offsets = sizes_to_offsets(is_non_empty)[tokens.offsets.to_numpy()]
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)

"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, posexplode, sequence, substring
from tokenizers import Tokenizer

from tripwell.llm.documents import sanitized_text
from tripwell.llm.tasks import sizes_to_offsets, make_text_udf, to_binary
from tripwell.llm.words import split_words

ID_TYPE = np.dtype("<u4")
_WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_CALL = 500
# A rare single-token character. If a word contains it, the words in that call are encoded individually.
_WORD_SEPARATOR = "\x7f"
_BYTES_PER_BATCH = 2 << 20


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path to `name` in `folder` (default: the `TOKENIZER_DIR` environment variable)."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    *,
    max_length: int = 2048,
    end_id: int = 0,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append `end_id` and split into pieces of at most `max_length` ids.

    Returns `doc_id`, `piece` (0-based), `start` (token offset in the document), `length` and `ids`,
    packed as little-endian uint32. A null or empty text yields one piece containing only `end_id`.
    Null doc ids are passed through, and duplicate rows produce duplicate pieces.

    Args:
        tokenizer_path: Path to a `tokenizers` library file. Only the driver needs access to it.
        word_by_word: Encode each distinct word once, which is several times faster. The ids match
            full-text encoding only for tokenizers that split on whitespace and discard it.
    """
    encoder = _Encoder(
        Path(tokenizer_path).read_text(encoding="utf-8"), end_id, word_by_word
    )
    encode_udf = make_text_udf(
        docs.sparkSession, encoder, "binary", max_bytes=_BYTES_PER_BATCH
    )
    bytes_per_id = ID_TYPE.itemsize
    offsets = sequence(lit(0), length("encoded") - 1, lit(max_length * bytes_per_id))
    ids = substring("encoded", col("offset") + 1, max_length * bytes_per_id)
    return (
        docs.select("doc_id", encode_udf(sanitized_text()).alias("encoded"))
        .select("doc_id", "encoded", posexplode(offsets).alias("piece", "offset"))
        .withColumn("ids", ids)
        .select(
            "doc_id",
            "piece",
            (col("offset") / bytes_per_id).cast("long").alias("start"),
            (length("ids") / bytes_per_id).cast("long").alias("length"),
            "ids",
        )
    )


class _Encoder:
    """Batch text encoder with a word cache that persists for the lifetime of the worker."""

    def __init__(self, tokenizer_json: str, end_id: int, word_by_word: bool):
        self._definition = tokenizer_json
        self._end_id = end_id
        self._word_by_word = word_by_word
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has one core, so tokenizer threads would only add memory overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def __call__(self, texts: pa.Array) -> pa.Array:
        ids, offsets = (
            self._by_word(texts) if self._word_by_word else self._by_text(texts)
        )
        pa.default_memory_pool().release_unused()
        ids_with_eos = np.insert(ids.astype(ID_TYPE), offsets[1:], self._end_id)
        return to_binary(ids_with_eos, offsets + np.arange(len(offsets)))

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(t, add_special_tokens=False)
            for t in texts.to_pylist()
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate(ids), sizes_to_offsets(list(map(len, ids)))

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts.cast(pa.string()))
        # Build the hash table on the batch vocabulary rather than the cache to use far less memory.
        vocab_indices = (
            pc.index_in(self._known_words, words.vocabulary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        new_words = words.vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        chunk_starts = range(0, len(new_words), _WORDS_PER_CALL)
        new_ids = (
            self._encode_words(new_words.slice(start, _WORDS_PER_CALL))
            for start in chunk_starts
        )
        all_ids = pa.concat_arrays([self._known_ids, *new_ids])
        # Frequent words are seen early, so a full cache simply stops growing instead of evicting.
        if len(all_ids) <= _WORD_CACHE_SIZE:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = all_ids
        ids_per_word = all_ids.take(cache_indices)
        return words.expand(
            ids_per_word.flatten().to_numpy(), ids_per_word.offsets.to_numpy()
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words as one delimited string, which is far cheaper than one call per word."""
        delimited_text = f" {_WORD_SEPARATOR} ".join(
            [*words.to_numpy(zero_copy_only=False), ""]
        )
        encode = self._tokenizer.encode_batch_fast
        sep_encoding, text_encoding = encode(
            [_WORD_SEPARATOR, delimited_text], add_special_tokens=False
        )
        ids = np.array(text_encoding.ids, np.uint32)
        sep_positions = (
            np.flatnonzero(ids == sep_encoding.ids[0]) if len(sep_encoding) == 1 else ()
        )
        if len(sep_positions) == len(words):
            ids = np.delete(ids, sep_positions)
            offsets = np.append(0, sep_positions - np.arange(len(sep_positions)))
        else:
            ids, offsets = self._by_text(words)
        return pa.ListArray.from_arrays(offsets, ids)

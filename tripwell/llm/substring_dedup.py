"""Substring deduplication with a count-min sketch prefilter.

A corpus-wide sketch does not fit on one machine, so it is never collected. Documents are hashed
into blocks once, the sketch is split into as many shards, and the two exchange packed messages:

    block -> shard   the block's local sketch, in sparse form (non-zero cells only)
    shard -> block   the addresses of those cells whose merged estimate is above one
    block -> shard   full fingerprints, only for the windows at those addresses
    shard -> block   the windows with an earlier occurrence in another block

Counts are never underestimated, so there are no false negatives. Each block sends each distinct
window once, so even the most frequent passage reaches its shard only once per block.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from tripwell.llm.columns import hash_bucket
from tripwell.llm.documents import select_texts_with_id
from tripwell.llm.tasks import (
    sizes_to_offsets,
    from_binary,
    repartition_and_group,
    task_count,
    to_binary,
)
from tripwell.llm.words import Words, split_words

# A task processes its blocks sequentially, so block size bounds memory but not the task count.
_BYTES_PER_TASK = 256 << 20
_ADDRESS_BITS = np.uint64(32)
_SKETCH_SCHEMA = "shard int, block int, addresses binary, counts binary"
_ESTIMATES_SCHEMA = "shard int, block int, addresses binary"
_CANDIDATES_SCHEMA = "shard int, block int, addresses binary, checks binary, doc_ids binary, starts binary"
_DUPLICATES_SCHEMA = "block int, starts binary"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, kept_text string"


def remove_repeated_passages(
    docs: DataFrame, *, window: int = 20, block_bytes: int = 6 << 20, row_bits: int = 24
) -> DataFrame:
    """Remove every word covered by a sliding window that duplicates an earlier window.

    Words are split on ASCII whitespace and compared without normalization. "Earlier" means in a
    document with a smaller id, or at a lower position in the same document; windows are taken from
    the original input. The second pass treats windows as equal if they share a shard and a 96-bit
    fingerprint. The collision probability on 100 TB of text is below one in a billion.

    Returns one row per input row: `doc_id`, `n_words`, `n_removed` and `kept_text`, the remaining
    words joined by single spaces. Rows that share an id are ordered by text, and only the first
    copy of a duplicate row keeps its windows. Rows with a null id are dropped.

    Args:
        block_bytes: Bytes of text a task holds at a time; memory usage is about 20 times this.
            Larger blocks send fewer, larger messages, so increase it with the corpus size.
        row_bits: Each of the sketch's two rows has `2 ** row_bits` counters per shard. Keep that
            above twice `block_bytes`; a narrower sketch only sends more windows to the second pass.
    """
    texts = select_texts_with_id(docs)
    total_bytes = texts.agg(F.sum(octet_length("text") + 16)).first()[0]
    num_blocks = task_count(docs.sparkSession, total_bytes, block_bytes)
    num_partitions = task_count(
        docs.sparkSession, total_bytes, max(block_bytes, _BYTES_PER_TASK)
    )
    stages = _DedupStages(window, num_blocks, row_bits)

    def group_by_block(df: DataFrame):
        return repartition_and_group(df, num_partitions, "block")

    def group_by_shard(df: DataFrame):
        return repartition_and_group(df, num_partitions, "shard")

    # All three passes over the blocks reuse the same shuffle. Stages are wrapped in lambdas because
    # PySpark would count a bound method's `self` as a parameter and also pass the grouping key.
    blocks = group_by_block(
        texts.withColumn("block", hash_bucket(num_blocks, "doc_id"))
    )
    sketches = blocks.applyInArrow(lambda block: stages.sketch(block), _SKETCH_SCHEMA)
    estimates = group_by_shard(sketches).applyInArrow(
        lambda shard: stages.merge(shard), _ESTIMATES_SCHEMA
    )
    candidates = blocks.cogroup(group_by_block(estimates)).applyInArrow(
        lambda block, block_estimates: stages.claim(block, block_estimates),
        _CANDIDATES_SCHEMA,
    )
    duplicates = group_by_shard(candidates).applyInArrow(
        _resolve_candidates, _DUPLICATES_SCHEMA
    )
    return blocks.cogroup(group_by_block(duplicates)).applyInArrow(
        lambda block, block_duplicates: stages.cut(block, block_duplicates),
        _RESULT_SCHEMA,
    )


def estimate_counts(
    addresses: np.ndarray, counts: np.ndarray, row_bits: int
) -> np.ndarray:
    """Merge sparse sketches and return each address's estimate, an upper bound on its true count.

    The low bits of a 32-bit address index the first row, and the high bits index the second.
    """
    estimates = []
    for cells in (addresses & ((1 << row_bits) - 1), addresses >> (32 - row_bits)):
        row = np.zeros(1 << row_bits, np.uint32)
        np.add.at(row, cells, counts.astype(np.uint32))
        estimates.append(row[cells])
    return np.minimum(*estimates)


@dataclass(frozen=True)
class _DedupStages:
    """Per-block and per-shard processing stages. A window's key encodes its shard and address."""

    window: int
    shards: int
    row_bits: int

    def sketch(self, block: pa.Table) -> pa.Table:
        words = split_words(block["text"].combine_chunks())
        keys = self._keys(words)[words.window_starts(self.window)]
        keys, counts = np.unique(keys, return_counts=True)
        return _pack_by_shard(
            block, keys, counts=np.minimum(counts, 255).astype(np.uint8)
        )

    def merge(self, sketches: pa.Table) -> pa.Table:
        addresses, offsets = from_binary(sketches["addresses"], np.uint32)
        counts, _ = from_binary(sketches["counts"], np.uint8)
        is_candidate = estimate_counts(addresses, counts, self.row_bits) > 1
        candidate_addresses = to_binary(
            addresses[is_candidate], sizes_to_offsets(is_candidate)[offsets]
        )
        return sketches.select(["shard", "block"]).append_column(
            "addresses", candidate_addresses
        )

    def claim(self, block: pa.Table, estimates: pa.Table) -> pa.Table:
        """Send the block's first occurrence of each candidate duplicate window to its shard."""
        doc_ids, words = _sort_and_split_block(block)
        addresses, offsets = from_binary(estimates["addresses"], np.uint32)
        shards = np.repeat(
            estimates["shard"].to_numpy().astype(np.uint64), np.diff(offsets)
        )
        starts = words.window_starts(self.window)
        all_keys = self._keys(words)
        is_candidate = pc.is_in(
            all_keys[starts], pa.array(shards << _ADDRESS_BITS | addresses)
        )
        starts = starts[is_candidate.to_numpy(zero_copy_only=False)].astype(np.uint32)
        keys = all_keys[starts]
        checksums = words.window_hashes(self.window, seed=1)[starts]
        first_indices, duplicate_indices = _split_first_occurrences(
            keys, checksums, starts
        )
        candidates = _pack_by_shard(
            block,
            keys[first_indices],
            checks=checksums[first_indices],
            doc_ids=doc_ids[words.owners[starts[first_indices]]],
            starts=starts[first_indices],
        )
        # Later occurrences are known duplicates, so pass them through a per-block negative shard id.
        block_id = block["block"][0].as_py()
        local_duplicates = {
            "shard": -1 - block_id,
            "block": block_id,
            "starts": starts[duplicate_indices].tobytes(),
        }
        return pa.concat_tables(
            [candidates, pa.Table.from_pylist([local_duplicates], candidates.schema)]
        )

    def cut(self, block: pa.Table, duplicates: pa.Table) -> pa.Table:
        doc_ids, words = _sort_and_split_block(block)
        starts, _ = from_binary(duplicates["starts"], np.uint32)
        coverage_deltas = np.zeros(len(words.codes) + 1, np.int32)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + self.window] -= 1
        kept_words = words.where(np.cumsum(coverage_deltas[:-1]) == 0)
        columns = [
            doc_ids,
            words.counts,
            words.counts - kept_words.counts,
            kept_words.joined(),
        ]
        return pa.table(columns, ["doc_id", "n_words", "n_removed", "kept_text"])

    def _keys(self, words: Words) -> np.ndarray:
        return words.window_hashes(self.window) % (
            np.uint64(self.shards) << _ADDRESS_BITS
        )


def _resolve_candidates(claims: pa.Table) -> pa.Table:
    """Mark every occurrence of a window as a duplicate except the one with the smallest doc id."""
    if claims["shard"][0].as_py() < 0:
        return claims.select(["block", "starts"])
    starts, offsets = from_binary(claims["starts"], np.uint32)
    _, duplicate_indices = _split_first_occurrences(
        from_binary(claims["addresses"], np.uint32)[0],
        from_binary(claims["checks"], np.uint64)[0],
        from_binary(claims["doc_ids"], np.int64)[0],
    )
    duplicate_indices.sort()
    duplicate_starts = to_binary(
        starts[duplicate_indices], np.searchsorted(duplicate_indices, offsets)
    )
    return claims.select(["block"]).append_column("starts", duplicate_starts)


def _sort_and_split_block(block: pa.Table) -> tuple[np.ndarray, Words]:
    """Return a block's doc ids and words, sorted so positions do not depend on input row order."""
    sorted_block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return sorted_block["doc_id"].to_numpy(), split_words(
        sorted_block["text"].combine_chunks()
    )


def _split_first_occurrences(
    keys: np.ndarray, checksums: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each fingerprint's lowest rank, ordered by key, and all other indices."""
    order = np.lexsort((ranks, checksums, keys))
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(keys[order]) != 0) | (np.diff(checksums[order]) != 0)
    return order[is_first], order[~is_first]


def _pack_by_shard(block: pa.Table, keys: np.ndarray, **fields: np.ndarray) -> pa.Table:
    """Serialize addresses and `fields` into one row per shard. `keys` must be sorted."""
    shards, sizes = np.unique(
        (keys >> _ADDRESS_BITS).astype(np.int32), return_counts=True
    )
    fields = {"addresses": keys.astype(np.uint32), **fields}
    packed = {
        name: to_binary(values, sizes_to_offsets(sizes))
        for name, values in fields.items()
    }
    return pa.table(
        {"shard": shards, "block": pa.repeat(block["block"][0], len(shards)), **packed}
    )

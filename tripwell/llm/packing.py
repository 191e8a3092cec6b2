"""Pack document pieces into as few training sequences as possible using best-two-fit bin packing.

Pieces of equal length are interchangeable, so the plan is computed from a length histogram, whose
size is bounded by the sequence length regardless of corpus size. The plan is therefore identical
to that of a single pass over the whole corpus. Spark then ranks the pieces within each length and
joins each piece to its slot in the plan.
See Friesen and Langston, "Analysis of a compound bin packing algorithm", 1991.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tripwell.llm.columns import hash_bucket
from tripwell.llm.tasks import task_count
from tripwell.operators.joins import broadcast_if_small
from tripwell.operators.ranking import running_total
from tripwell.session import materialize, create_small_dataframe

_PIECES_PER_TASK = 500_000
_SLOTS_SCHEMA = (
    "length long, first_rank long, end_rank long, per_sequence long, "
    "first_sequence long, first_offset long"
)


def pack_pieces(pieces: DataFrame, *, capacity: int = 2048) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with `doc_id`, `piece` and `length` columns.

    Sequences are numbered from 0, hold at most `capacity` tokens and have no gaps. Pieces of equal
    length are assigned in hash order, so sequences mix the corpus evenly. Every row gets its own
    slot, including duplicates and rows with a null id. Input columns are preserved, except that the
    two added columns are overwritten. Raises ValueError for a length outside 1 to `capacity`.
    """
    spark = pieces.sparkSession
    hashed_pieces = materialize(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            col("length").cast("long").alias("length"),
            xxhash64("doc_id", "piece").alias("draw"),
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(hashed_pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    slots = create_small_dataframe(
        spark, _generate_slots(histogram, capacity), _SLOTS_SCHEMA
    )

    num_buckets = task_count(
        spark, max(histogram.values(), default=0), _PIECES_PER_TASK
    )
    ranked_pieces = running_total(
        hashed_pieces,
        ["length"],
        ["draw"],
        hash_bucket(num_buckets, "draw"),
        lit(1),
        "rank",
    )
    assigned_pieces = ranked_pieces.join(broadcast_if_small(slots), "length").where(
        "rank >= first_rank AND rank < end_rank"
    )
    return assigned_pieces.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each `sequence_id` with its concatenated `ids` and ordered `doc_ids` and `lengths`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (piece counts by length) and how many consecutive bins use it.

    Each bin is filled greedily with the longest piece that fits until none does. Its shortest piece
    is then swapped for the best-fitting pair of unpacked pieces, if that leaves less free space.
    """
    unpacked = np.zeros(capacity + 1, np.int64)
    unpacked[list(histogram)] = list(histogram.values())
    while unpacked.any():
        greedy_pattern = Counter()
        remaining = unpacked.copy()
        free_space = capacity
        while (fitting_lengths := np.flatnonzero(remaining[: free_space + 1])).size:
            length = int(fitting_lengths[-1])
            greedy_pattern[length] = min(int(remaining[length]), free_space // length)
            remaining[length] -= greedy_pattern[length]
            free_space -= length * greedy_pattern[length]
        shortest = min(greedy_pattern)
        pair = (
            _find_best_fit_pair(remaining, free_space + shortest) if free_space else ()
        )
        pattern = (
            greedy_pattern - Counter([shortest]) + Counter(pair)
            if sum(pair) > shortest
            else greedy_pattern
        )
        # The same pattern repeats as long as all pieces used to derive it are still available.
        required = greedy_pattern + Counter(
            pair if pattern is not greedy_pattern else ()
        )
        num_bins = 1 + min(
            int(unpacked[size] - required[size]) // pattern[size] for size in pattern
        )
        for length, count in pattern.items():
            unpacked[length] -= num_bins * count
        yield pattern, num_bins


def _find_best_fit_pair(length_counts: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two lengths with the largest sum within `free_space`, most balanced on ties."""
    lengths = np.flatnonzero(length_counts[: free_space + 1])
    items = np.repeat(lengths, np.minimum(length_counts[lengths], 2))
    partner_indices = (
        np.minimum(
            np.searchsorted(items, free_space - items, "right"), np.arange(len(items))
        )
        - 1
    )
    sums = np.where(partner_indices >= 0, items + items[partner_indices], 0)
    if not sums.any():
        return ()
    return int(items[sums.argmax()]), int(items[partner_indices[sums.argmax()]])


def _generate_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield one slot row per length and run of identical bins, with its 1-based piece rank range."""
    assigned_counts, sequence_id = Counter(), 0
    for pattern, num_bins in best_two_fit(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            first_rank = assigned_counts[length] + 1
            yield length, first_rank, first_rank + num_bins * count, count, sequence_id, offset
            assigned_counts[length] += num_bins * count
            offset += length * count
        sequence_id += num_bins

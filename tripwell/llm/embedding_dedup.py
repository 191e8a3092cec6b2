"""Near-duplicate detection for embeddings using E8 lattice LSH and exact cosine similarity.

1. Deduplicate identical vectors, keeping one representative and its duplicate count.
2. Shuffle only ids and cell keys to find the cells that contain candidate pairs.
3. Split large cells into square tiles. Each task fetches the vectors for its cells and tiles and
   computes their dot products. A pair is counted only at its first collision.
4. Return link counts and spanning edges from each task, never the full list of pairs.

Within a cell, a "host" is a vector that hashes to that cell (its home cell), and a "guest" is any
vector that hashes to it or probes it.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exists,
    explode,
    first,
    floor,
    forall,
    lit,
    lpad,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tripwell.llm.columns import hash_bucket
from tripwell.llm.components import connected_components, compute_spanning_stars
from tripwell.llm.lattice import LatticeHasher
from tripwell.llm.tasks import (
    list_array,
    ship_library,
    repartition_and_group,
    task_count,
)
from tripwell.operators.joins import broadcast_if_small
from tripwell.session import materialize, materialize_with_aggregates

_HASH_BATCH_SIZE = 1024
_TILES_PER_TASK = 32
_PASSTHROUGH_COLUMNS = ["vec_id", "digest", "copies", "embedding"]


def find_similar_vector_components(
    vectors_df: DataFrame,
    *,
    threshold: float = 0.98,
    hasher: LatticeHasher = LatticeHasher(),
    tile_size: int = 256,
) -> DataFrame:
    """Link vectors with the same `label` and a cosine similarity of at least `threshold`.

    `vectors_df` must have `vec_id`, `embedding` and `label`; other columns are ignored. Similarity
    is computed in double precision. A vector is never linked if its label is null or if it is
    null, empty, all zeros or has a null or non-finite element. Vectors of different dimensions
    are never linked.

    Returns one row per input row: `vec_id`, `n_links` (the number of other rows directly linked,
    including duplicates of the same row), `component_id` (the smallest id in the connected
    component) and `kept`. Rows with a null id are dropped. Empty input gives an empty result.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    digest_df = _with_digest(vectors_df)
    distinct_df = materialize(_hash_distinct_vectors(digest_df, hasher, threshold))
    links_df = materialize(_compare_in_cells(distinct_df, hasher, threshold, tile_size))
    degrees_df = links_df.groupBy("vec_id").agg(F.sum("links").alias("links"))
    components_df = connected_components(links_df.select("vec_id", "reaches")).toDF(
        "vec_id", "smallest"
    )
    per_digest_df = (
        distinct_df.join(degrees_df, "vec_id", "left")
        .join(components_df, "vec_id", "left")
        .select(
            "digest",
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
            coalesce("smallest", "vec_id").alias("smallest"),
        )
    )
    component_id = coalesce("smallest", "vec_id")
    return digest_df.join(per_digest_df, "digest", "left").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        (col("vec_id") == component_id).alias("kept"),
    )


def _with_digest(vectors_df: DataFrame) -> DataFrame:
    """Add a 128-bit `digest` of the label and vector, or null if either is invalid."""
    values = col("embedding").cast("array<double>")
    is_valid = (
        col("label").isNotNull()
        & forall(values, lambda value: F.abs(value) < float("inf"))
        & exists(values, lambda value: value != 0)
    )
    digest_parts = (
        lpad(F.hex(xxhash64(lit(seed), "label", values)), 16, "0") for seed in (0, 1)
    )
    return vectors_df.where(col("vec_id").isNotNull()).select(
        col("vec_id").cast("long").alias("vec_id"),
        "embedding",
        xxhash64("label").alias("scope"),
        when(is_valid, unhex(concat(*digest_parts))).alias("digest"),
    )


def _hash_distinct_vectors(
    df: DataFrame, hasher: LatticeHasher, threshold: float
) -> DataFrame:
    def add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = pc.list_value_length(batch["embedding"])
            for dim in dims.unique():
                same_dim_table = pa.table(batch.filter(pc.equal(dims, dim)))
                for chunk in same_dim_table.to_batches(_HASH_BATCH_SIZE):
                    cells = hasher.cells(
                        _normalize_embeddings(chunk["embedding"]), threshold
                    )
                    scoped_cells = (
                        cells.reshape(len(chunk), -1)
                        + chunk["scope"].to_numpy()[:, None]
                    )
                    yield chunk.select(_PASSTHROUGH_COLUMNS).append_column(
                        "cells", list_array(scoped_cells)
                    )

    ship_library(df.sparkSession)
    distinct_df = (
        df.where(col("digest").isNotNull())
        .groupBy("digest", "scope")
        .agg(
            F.min("vec_id").alias("vec_id"),
            count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
    )
    passthrough_schema = distinct_df.select(*_PASSTHROUGH_COLUMNS).schema.toDDL()
    return distinct_df.mapInArrow(add_cells, f"{passthrough_schema}, cells array<long>")


def _compare_in_cells(
    distinct_df: DataFrame, hasher: LatticeHasher, threshold: float, tile_size: int
) -> DataFrame:
    """Return each linked vector's link count and smallest reachable id within each task."""
    postings_df = distinct_df.select(
        "vec_id", posexplode("cells").alias("slot", "cell")
    ).withColumn("at_home", col("slot") % hasher.cells_per_table == 0)
    cell_stats_df = postings_df.groupBy("cell").agg(
        count_if("at_home").alias("hosts"),
        count("*").alias("guests"),
        F.min("vec_id").alias("first_id"),
    )
    grid_rows = ceil(col("hosts") / tile_size)
    grid_cols = ceil(col("guests") / tile_size)
    candidate_cells_df, num_assignments = materialize_with_aggregates(
        cell_stats_df.where("hosts > 0 AND guests > 1"),
        F.sum(col("hosts") * grid_cols + col("guests") * grid_rows),
    )
    num_tasks = task_count(
        distinct_df.sparkSession, num_assignments, _TILES_PER_TASK * 2 * tile_size
    )
    # A small cluster collides in many cells. Partitioning those cells by their smallest id sends
    # them to the same task, which then fetches each vector only once.
    task_id = when(grid_cols == 1, hash_bucket(num_tasks, "first_id")).otherwise(
        hash_bucket(num_tasks, "seat.tile")
    )
    assignments_df = (
        postings_df.join(broadcast_if_small(candidate_cells_df), "cell")
        .withColumn("seat", explode(_assign_tiles(grid_rows, grid_cols, hasher)))
        .groupBy("vec_id", task_id.alias("task"))
        .agg(collect_list("seat").alias("seats"))
        .join(distinct_df.drop("digest"), "vec_id")
        .withColumn("length", size("embedding"))
    )
    return repartition_and_group(
        assignments_df, num_tasks, "task", "length"
    ).applyInArrow(
        lambda group: _compare_tile_group(group, hasher, threshold),
        "vec_id long, links long, reaches long",
    )


def _assign_tiles(
    grid_rows: Column, grid_cols: Column, hasher: LatticeHasher
) -> Column:
    """Assign a vector to one tile column as a guest and, in its home cell, one row as a host."""
    host_row = hash_bucket(grid_rows, "vec_id")
    guest_col = hash_bucket(grid_cols, "vec_id")

    def build_assignment(tile_row: Column, tile_col: Column) -> Column:
        return struct(
            xxhash64("cell", tile_row.cast("int"), tile_col.cast("int")).alias("tile"),
            floor(col("slot") / hasher.cells_per_table).alias("table"),
            (col("at_home") & (tile_row == host_row)).alias("host"),
            (tile_col == guest_col).alias("guest"),
        )

    guest_tiles = transform(
        sequence(lit(0), grid_rows - 1), lambda i: build_assignment(i, guest_col)
    )
    host_tiles = transform(
        sequence(lit(0), grid_cols - 1), lambda j: build_assignment(host_row, j)
    )
    host_only_tiles = F.filter(host_tiles, lambda assignment: ~assignment["guest"])
    return when(col("at_home"), concat(guest_tiles, host_only_tiles)).otherwise(
        guest_tiles
    )


def _compare_tile_group(
    group: pa.Table, hasher: LatticeHasher, threshold: float
) -> pa.Table:
    ids = group["vec_id"].to_numpy()
    copy_counts = group["copies"].to_numpy()
    unit_vectors = _normalize_embeddings(group["embedding"].combine_chunks())
    cells = (
        pc.list_flatten(group["cells"]).to_numpy().reshape(len(ids), hasher.tables, -1)
    )
    link_counts = np.zeros(len(ids), np.int64)
    spanning_edges = [np.empty((2, 0), np.int64)]
    for table_idx, hosts, guests in _iter_tiles(group["seats"].combine_chunks()):
        # For each pair and each hash table up to this one, check whether the host's home cell is
        # among the guest's cells (forward) and vice versa (reverse).
        host_cells = cells[hosts, None, : table_idx + 1]
        guest_cells = cells[None, guests, : table_idx + 1]
        forward_hit = (host_cells[..., :1] == guest_cells).any(-1)
        reverse_hit = (host_cells == guest_cells[..., :1]).any(-1)
        collided_earlier = (forward_hit | reverse_hit)[..., :table_idx].any(-1)
        is_first_collision = ~collided_earlier & (
            ~reverse_hit[..., table_idx] | (ids[hosts, None] < ids[guests])
        )
        is_linked = is_first_collision & (
            unit_vectors[hosts] @ unit_vectors[guests].T >= threshold
        )
        if is_linked.any():
            link_counts[hosts] += is_linked @ copy_counts[guests]
            link_counts[guests] += copy_counts[hosts] @ is_linked
            host_idx, guest_idx = np.nonzero(is_linked)
            spanning_edges.append(
                np.stack(compute_spanning_stars(hosts[host_idx], guests[guest_idx]))
            )
    members, roots = compute_spanning_stars(*np.concatenate(spanning_edges, axis=1))
    return pa.table(
        {"vec_id": ids[members], "links": link_counts[members], "reaches": ids[roots]}
    )


def _iter_tiles(
    assignments: pa.ListArray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the hash table index, host row indices and guest row indices for each tile."""
    flat_table = pa.Table.from_struct_array(assignments.flatten())
    sorted_table = flat_table.append_column(
        "row", assignments.value_parent_indices()
    ).sort_by("tile")
    tile_ids, table_indices, is_host, is_guest, row_indices = (
        column.to_numpy() for column in sorted_table.columns
    )
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(tile_ids)) + 1), len(tile_ids)]
    ):
        members = row_indices[start:stop]
        yield table_indices[start], members[is_host[start:stop]], members[
            is_guest[start:stop]
        ]


def _normalize_embeddings(embeddings: pa.ListArray) -> np.ndarray:
    """L2-normalise vectors of equal dimension, rescaling first to avoid overflow when squaring."""
    matrix = embeddings.flatten().to_numpy().astype(float).reshape(len(embeddings), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

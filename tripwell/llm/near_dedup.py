"""Group near-duplicate documents into classes using Order MinHash buckets and banded alignment.

1. Deduplicate documents with identical word sequences, keeping one representative.
2. Verify each bucket member against the bucket's hub (its most central member). This takes one
   comparison per member regardless of bucket size.
3. A bucket is resolved if all its non-hub members are now in one class. Apply an exact prefix
   filter to the members of unresolved buckets and verify the resulting candidate pairs. Large
   candidate sets are processed in rounds, since one edge prunes all pairs between two classes.

Buckets are never capped or expanded into all pairs, yet any two similar documents that share a
bucket are guaranteed to end up in the same class.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    min_by,
    struct,
)

from tripwell.llm.columns import uniform_hash
from tripwell.llm.components import connected_components
from tripwell.llm.documents import (
    filter_by_id,
    select_texts_with_id,
    apply_dedup_decisions,
)
from tripwell.llm.order_minhash import SKETCH_SCHEMA, OrderMinHash
from tripwell.llm.prefix_filter import (
    estimate_pair_count,
    find_cross_class_pairs,
    compute_token_prefixes,
)
from tripwell.llm.tasks import make_text_udf, slice_text_batch
from tripwell.session import materialize, materialize_with_aggregates


def near_duplicate_classes(
    docs: DataFrame, *, threshold: float = 0.8, hasher: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Cluster documents that are similar by both five-word k-mer overlap and edit distance.

    See `OrderMinHash.are_similar`. Case and whitespace are ignored. Texts shorter than one k-mer
    match only if their words are identical, so null and blank texts form a single class.

    Returns one row per input row: `doc_id`, `class_id` (the smallest id in its connected component)
    and `kept`. Duplicate input rows are preserved. Rows with a null id are dropped.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    spark = docs.sparkSession
    texts = select_texts_with_id(docs)
    min_similarity = Fraction(str(threshold))
    sketch = make_text_udf(spark, hasher.sketch, SKETCH_SCHEMA)("text").alias("sketch")
    sketches = materialize(texts.select("doc_id", sketch).select("doc_id", "sketch.*"))
    unique_docs = materialize(
        sketches.groupBy("digest", "size", "buckets").agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    postings = _find_shared_buckets(unique_docs)
    candidates = materialize(
        filter_by_id(texts, postings.select("doc_id").distinct(), "left_semi")
    )
    verify_pairs = partial(
        _verified, texts=candidates, hasher=hasher, threshold=min_similarity
    )

    hub_pairs = _pair_with_bucket_hubs(postings)
    min_size = least("size", "other_size")
    max_size = greatest("size", "other_size")
    eligible_pairs = hub_pairs.where(
        min_size * min_similarity.denominator >= max_size * min_similarity.numerator
    )
    components = connected_components(verify_pairs(eligible_pairs))

    kmers = make_text_udf(spark, hasher.kmers, "array<long>")("text").alias("kmers")
    unresolved_docs = _find_unresolved_documents(
        _with_class_id(hub_pairs, components)
    ).join(candidates, "doc_id")
    kmer_sets = materialize(unresolved_docs.select("doc_id", "class_id", "size", kmers))
    tokens = kmer_sets.withColumn("token", explode("kmers")).drop("kmers")
    components = _link_remaining_pairs(
        compute_token_prefixes(tokens, min_similarity), components, verify_pairs
    )

    classes = _with_class_id(unique_docs, components).select("digest", "class_id")
    is_canonical = (col("doc_id") == col("class_id")).alias("kept")
    return sketches.join(classes, "digest").select("doc_id", "class_id", is_canonical)


def drop_near_duplicates(docs: DataFrame, *, threshold: float = 0.8) -> DataFrame:
    """Keep the document with the smallest id in each class, preserving all columns."""
    return apply_dedup_decisions(
        docs, near_duplicate_classes(docs, threshold=threshold)
    )


def _find_shared_buckets(unique_docs: DataFrame) -> DataFrame:
    """Return the postings of buckets with multiple members, with the bucket size as `count`.

    Both sides of each join on bucket are materialized so that AQE can split skewed partitions.
    """
    bucket = explode("buckets").alias("bucket")
    postings = unique_docs.where("size > 0").select("doc_id", "size", bucket)
    shared_buckets = materialize(postings.groupBy("bucket").count().where("count > 1"))
    return materialize(postings.join(shared_buckets, "bucket"))


def _pair_with_bucket_hubs(postings: DataFrame) -> DataFrame:
    """Pair members with their bucket's hub, the member with the most collisions across all tables.

    The hub is usually the source text that the others were edited from, and the same in most tables.
    """
    collision_counts = postings.groupBy("doc_id").agg(F.sum("count").alias("company"))
    member = struct(col("doc_id").alias("other_id"), col("size").alias("other_size"))
    hub = min_by(member, struct(-col("company"), "doc_id")).alias("hub")
    hubs = (
        postings.join(collision_counts, "doc_id")
        .groupBy("bucket")
        .agg(hub)
        .select("bucket", "hub.*")
    )
    return materialize(
        postings.join(materialize(hubs), "bucket").where("doc_id != other_id")
    )


def _find_unresolved_documents(hub_pairs: DataFrame) -> DataFrame:
    """Return documents that share a bucket with a class they have not been compared against."""
    has_multiple_classes = (F.min("class_id") < F.max("class_id")).alias("mixed")
    unresolved_buckets = materialize(
        hub_pairs.groupBy("bucket").agg(has_multiple_classes).where("mixed")
    )
    return (
        hub_pairs.join(unresolved_buckets, "bucket")
        .select("doc_id", "class_id", "size")
        .distinct()
    )


def _link_remaining_pairs(
    prefixes: DataFrame,
    components: DataFrame,
    verify_pairs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Verify candidate pairs in rounds and merge components, skipping pairs already in one class.

    Each round compares all documents against those in the next hash range. The first round yields
    about one pair per prefix row, and the budget doubles each round until all ranges are covered.
    """
    prefixes, pair_budget = materialize_with_aggregates(prefixes, count("*"))
    range_start = 0.0
    doc_hash = uniform_hash("doc_id")
    while pair_budget and range_start < 1:
        range_end = range_start + pair_budget / max(estimate_pair_count(prefixes), 1)
        prefixes_in_range = prefixes.where(
            (doc_hash >= range_start) & (doc_hash < range_end)
        )
        edges = verify_pairs(find_cross_class_pairs(prefixes, prefixes_in_range))
        if not edges.isEmpty():
            components = connected_components(components.union(edges))
            if range_end < 1:
                prefixes = materialize(
                    _with_class_id(prefixes.drop("class_id"), components)
                )
        range_start = range_end
        pair_budget = 2 * pair_budget
    return components


def _with_class_id(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.toDF("doc_id", "class_id"), "doc_id", "left")
    return joined.withColumn("class_id", coalesce("class_id", "doc_id"))


def _verified(
    pairs: DataFrame, texts: DataFrame, hasher: OrderMinHash, threshold: Fraction
) -> DataFrame:
    """Return the distinct (`doc_id`, `other_id`) pairs that pass the exact similarity check."""

    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_text_batch(batch["text"], batch["other_text"]):
                chunk = batch[row_slice]
                is_similar = hasher.are_similar(
                    chunk["text"], chunk["other_text"], threshold
                )
                yield chunk.select(["doc_id", "other_id"]).filter(is_similar)

    distinct_pairs = pairs.select("doc_id", "other_id").distinct()
    text_pairs = distinct_pairs.join(texts, "doc_id").join(
        texts.toDF("other_id", "other_text"), "other_id"
    )
    return materialize(
        text_pairs.mapInArrow(filter_similar_pairs, "doc_id long, other_id long")
    )

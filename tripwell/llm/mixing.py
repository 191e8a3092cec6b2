"""Source mixing to target weights using Poisson resampling of documents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    exp,
    explode,
    floor,
    isnull,
    least,
    lit,
    log,
    octet_length,
    pi,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tripwell.llm.columns import nested_literal, uniform_hash
from tripwell.llm.documents import sanitized_text
from tripwell.llm.tasks import task_count
from tripwell.operators.joins import broadcast_if_small
from tripwell.session import materialize_with_aggregates

_COPIES_PER_RUN = 256
_BYTES_PER_TASK = 128 << 20


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    *,
    size_exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample documents so that each `source` has its target share of the text.

    A source's `rate` is its target size divided by its current size, measured in bytes plus one per
    document. Each document's number of `copies` is Poisson-distributed with that mean and derived
    from a hash of its id, so reruns and task retries produce the same corpus. Returns one row per
    `copy` (zero-based), globally sorted by `shuffle_key`. The `document` struct holds all input
    columns unchanged.

    Null is treated as a separate source, which cannot be listed in `weights`. Documents with a null
    id are hashed by their text. Duplicate rows count as separate documents but share the same hash.

    Args:
        weights: Relative weight per source. Unlisted sources are dropped, and the weight of a
            source with no documents is redistributed to the others.
        size_exponent: If `weights` is omitted, each source is weighted by its size raised to this
            power: 1 keeps the current mix and 0 weights all sources equally.
        epochs: The expected size of the result, as a multiple of the input.
    """
    if epochs < 0 or any(
        not 0 <= weight < float("inf") for weight in (weights or {}).values()
    ):
        raise ValueError("epochs and weights must be finite and not negative")
    fallback_key = when(isnull("doc_id"), sanitized_text())
    prepared_df = docs.select(
        struct("*").alias("document"),
        col("source").cast("string").alias("source"),
        (octet_length(sanitized_text()) + 1).alias("size"),
        xxhash64(lit(seed), "doc_id", fallback_key).alias("draw"),
    )
    rates_df, total_size, max_rate = _compute_sampling_rates(
        prepared_df, weights, size_exponent, epochs
    )
    with_rates_df = prepared_df.join(
        broadcast_if_small(rates_df), col("source").eqNullSafe(col("rated"))
    )
    copy_counts_df = with_rates_df.withColumn(
        "copies", poisson_quantile(col("rate"), uniform_hash("draw"))
    )
    replicated_df = _replicate(copy_counts_df, spread=max_rate > _COPIES_PER_RUN)
    keyed_df = replicated_df.withColumn("shuffle_key", uniform_hash("draw", "copy"))
    # Keys are uniform, so equal-width ranges balance partitions without an input sampling pass.
    num_partitions = task_count(docs.sparkSession, total_size * epochs, _BYTES_PER_TASK)
    return (
        keyed_df.select("document", "rate", "copies", "copy", "shuffle_key")
        .repartitionById(
            num_partitions, floor(col("shuffle_key") * num_partitions).cast("int")
        )
        .sortWithinPartitions("shuffle_key")
    )


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds `probability`.

    Probabilities are summed over nine standard deviations around the mean; the tails are below
    double precision. Large means start from Stirling's formula, as `exp(-mean)` would underflow.
    """
    half_width = 9 * sqrt(mean)
    k_min = when(mean > 500, floor(mean - half_width)).otherwise(0)
    log_factorial = (
        k_min * log(k_min) - k_min + log(2 * pi() * k_min) / 2 + 1 / (12 * k_min)
    )
    initial_pmf = exp(
        when(k_min > 0, k_min * log(mean) - log_factorial).otherwise(0.0) - mean
    )

    def build_state(pmf: Column, cdf: Column, count: Column) -> Column:
        return struct(pmf.alias("mass"), cdf.alias("total"), count.alias("count"))

    def accumulate_cdf(acc: Column, count: Column) -> Column:
        next_pmf = acc["mass"] * mean / count
        next_state = build_state(next_pmf, acc["total"] + next_pmf, count)
        return when(acc["total"] > probability, acc).otherwise(next_state)

    counts = sequence(k_min + 1, ceil(mean + half_width) + 12)
    return aggregate(
        counts, build_state(initial_pmf, initial_pmf, k_min), accumulate_cdf
    )["count"]


def _compute_sampling_rates(
    df: DataFrame,
    weights: Mapping[str, float] | None,
    size_exponent: float,
    epochs: float,
) -> tuple[DataFrame, int, float]:
    """Return the `rate` per source (keyed by `rated`), the corpus size and the maximum rate."""
    if weights is None:
        weight = F.pow("size", size_exponent)
    else:
        weight = zeroifnull(
            nested_literal(dict(weights), "map<string, double>")[col("source")]
        )
    sizes_df = (
        df.groupBy("source")
        .agg(F.sum("size").alias("size"))
        .withColumn("weight", weight)
    )
    weight_per_byte = col("weight") / col("size")
    aggregates = map(
        zeroifnull, (F.sum("size"), F.sum("weight"), F.max(weight_per_byte))
    )
    sources_df, total_size, total_weight, max_weight_per_byte = (
        materialize_with_aggregates(sizes_df, *aggregates)
    )
    scale = epochs * total_size / total_weight if total_weight else 0.0
    rates_df = sources_df.select(
        col("source").alias("rated"), (weight_per_byte * scale).alias("rate")
    )
    return rates_df, total_size, max_weight_per_byte * scale


def _replicate(df: DataFrame, spread: bool) -> DataFrame:
    """Explode to one row per copy. `spread` splits heavily upsampled documents across tasks."""
    last_copy_idx = col("copies") - 1
    chunk_starts = when(
        last_copy_idx >= 0, sequence(lit(0), last_copy_idx, lit(_COPIES_PER_RUN))
    )
    chunks_df = df.withColumn("run", explode(chunk_starts))
    if spread:
        num_partitions = df.sparkSession.sparkContext.defaultParallelism
        chunks_df = chunks_df.where("run = 0").union(
            chunks_df.where("run > 0").repartition(num_partitions, "draw", "run")
        )
    copy_indices = sequence(
        "run", least(last_copy_idx, col("run") + _COPIES_PER_RUN - 1)
    )
    return chunks_df.withColumn("copy", explode(copy_indices))

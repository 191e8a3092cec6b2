"""Analysis of routes between zones: top routes, trip durations and graph metrics."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, isnotnull, row_number

from tripwell.feed import FHVHV, PICKUP_MONTH, YELLOW
from tripwell.functions.times import month_start, seconds_between
from tripwell.operators.dedup import has_non_null_key
from tripwell.operators.graphs import shortest_paths, stationary_distribution
from tripwell.operators.ranking import exact_quantiles
from tripwell.session import materialize
from tripwell.sources.archive import Archive

_ROUTE_KEY = ["pickup_zone", "dropoff_zone"]
_MEDIAN = Fraction(1, 2)


def _build_route_edges(routes: DataFrame, nodes: DataFrame, weight: str) -> DataFrame:
    """Convert routes to weighted edges, keeping those with both endpoints in `nodes`."""
    edges = routes.select(*_ROUTE_KEY, weight).toDF("source", "target", "weight")
    for endpoint in ("source", "target"):
        edges = edges.join(nodes.toDF(endpoint), endpoint, "left_semi")
    return edges


def _read_zone_nodes(archive: Archive) -> DataFrame:
    """Read zones as graph nodes, excluding placeholder zones, which have no service zone."""
    zones = archive.table("zones").where(isnotnull("service_zone"))
    return zones.select(col("location_id").alias("node"))


def top_routes_by_month(
    spark: SparkSession, data_dir: str, routes: int = 10
) -> DataFrame:
    """Return the busiest routes per category and month. Both zones must be in the zone lookup."""
    archive = Archive(spark, data_dir)
    counts = (
        archive.trips("pickup_at", *_ROUTE_KEY)
        .where(isnotnull("pickup_at"))
        .groupBy("category", month_start("pickup_at").alias(PICKUP_MONTH), *_ROUTE_KEY)
        .agg(count("*").alias("trips"))
    )
    zone_names = archive.table("zones").select("location_id", "zone_name")
    for prefix in ("pickup", "dropoff"):
        counts = counts.join(
            zone_names.toDF(f"{prefix}_zone", f"{prefix}_name"), f"{prefix}_zone"
        )
    rank_window = Window.partitionBy("category", PICKUP_MONTH).orderBy(
        desc("trips"), *_ROUTE_KEY
    )
    return (
        counts.withColumn("route_rank", row_number().over(rank_window))
        .where(col("route_rank") <= routes)
        .select(
            "category",
            PICKUP_MONTH,
            "route_rank",
            *_ROUTE_KEY,
            "pickup_name",
            "dropoff_name",
            "trips",
        )
    )


def approx_frequent_routes(
    spark: SparkSession, data_dir: str, share: float = 0.0015
) -> DataFrame:
    """Return routes with at least `share` of their category's trips, ignoring null zones.

    There are far fewer zone pairs than trips, so exact counts per pair are as compact as a
    frequency sketch. `estimated_trips` is therefore exact.
    """
    routed_trips = (
        Archive(spark, data_dir).trips(*_ROUTE_KEY).where(has_non_null_key(_ROUTE_KEY))
    )
    counts = routed_trips.groupBy("category", *_ROUTE_KEY).agg(
        count("*").alias("estimated_trips")
    )
    # Safe to broadcast: one row per category.
    category_totals = counts.groupBy("category").agg(
        F.sum("estimated_trips").alias("routed_trips")
    )
    return (
        counts.join(broadcast(category_totals), "category")
        .where(col("estimated_trips") >= col("routed_trips") * share)
        .select("category", *_ROUTE_KEY, "routed_trips", "estimated_trips")
    )


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, 90th percentile and maximum trip duration per yellow route."""
    durations = (
        Archive(spark, data_dir)
        .trips("pickup_at", "dropoff_at", *_ROUTE_KEY, categories=[YELLOW])
        .where(col("dropoff_at") > col("pickup_at"))
        .withColumn("seconds", seconds_between("pickup_at", "dropoff_at"))
    )
    probabilities = {
        "p50_seconds": _MEDIAN,
        "p90_seconds": Fraction(9, 10),
        "max_seconds": Fraction(1),
    }
    quantiles = exact_quantiles(
        durations, _ROUTE_KEY, "seconds", probabilities, block_width=300
    )
    return quantiles.withColumnRenamed("count", "trips")


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by PageRank over the route graph, weighting edges by trip count."""
    archive = Archive(spark, data_dir)
    nodes = _read_zone_nodes(archive)
    counts = archive.trips(*_ROUTE_KEY).groupBy(*_ROUTE_KEY).count()
    edges = materialize(_build_route_edges(counts, nodes, "count"))
    scores = stationary_distribution(nodes, edges, damping=0.85)
    for endpoint, name in (("source", "trips_out"), ("target", "trips_in")):
        degree = edges.groupBy(col(endpoint).alias("node")).agg(
            F.sum("weight").alias(name)
        )
        scores = scores.join(degree, "node", "left").fillna({name: 0})
    return scores.selectExpr(
        "node AS location_id", "trips_out", "trips_in", "score AS flow_score"
    )


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs shortest paths between zones, weighting edges by median trip time."""
    archive = Archive(spark, data_dir)
    nodes = _read_zone_nodes(archive)
    trips = archive.trips(*_ROUTE_KEY, "trip_time", categories=[FHVHV]).where(
        (col("trip_time") > 0) & (col("pickup_zone") != col("dropoff_zone"))
    )
    medians = exact_quantiles(
        trips, _ROUTE_KEY, "trip_time", {"median": _MEDIAN}, block_width=65_536
    )
    paths = shortest_paths(_build_route_edges(medians, nodes, "median"))
    return paths.toDF("from_zone", "to_zone", "best_seconds", "direct_seconds")

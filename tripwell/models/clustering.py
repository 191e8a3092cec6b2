"""k-means with stable cluster numbers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

_SEEDS = range(50)
_MAX_STEPS = 1000


def with_cluster_numbers(
    rows: DataFrame, features_col: str, id_col: str, n_clusters: int
) -> DataFrame:
    """Cluster on the array column `features_col` and add `cluster_no`.

    Clusters are numbered from 1 in order of their minimum `id_col`. No cluster is empty; with too
    few distinct points, each gets its own cluster. `rows` is scanned many times, so it should be
    materialized.
    """
    labelled = _with_kmeans_labels(rows, features_col, n_clusters)
    min_ids = labelled.groupBy("_label").agg(F.min(id_col).alias("first")).collect()
    cluster_expr = lit(None).cast("int")
    for cluster_no, (label, _) in enumerate(
        sorted(min_ids, key=lambda row: row["first"]), start=1
    ):
        cluster_expr = when(col("_label") == lit(label), cluster_no).otherwise(
            cluster_expr
        )
    return labelled.select(*rows.columns, cluster_expr.alias("cluster_no"))


def _with_kmeans_labels(
    rows: DataFrame, features_col: str, n_clusters: int
) -> DataFrame:
    """Add a k-means `_label`, retrying with new seeds until it converges with no empty cluster."""
    if rows.select(features_col).distinct().count() <= n_clusters:
        return rows.withColumn("_label", col(features_col))
    vectors = rows.withColumn("_vector", array_to_vector(features_col))
    kmeans = KMeans(
        featuresCol="_vector",
        predictionCol="_label",
        k=n_clusters,
        tol=1e-12,
        maxIter=_MAX_STEPS,
    )
    for seed in _SEEDS:
        model = kmeans.setSeed(seed).fit(vectors)
        if model.summary.numIter < _MAX_STEPS and all(model.summary.clusterSizes):
            return model.transform(vectors)
    raise RuntimeError(f"k-means never converged on {n_clusters} non-empty clusters")

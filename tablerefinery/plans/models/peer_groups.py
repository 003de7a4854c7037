"""Cluster similar municipalities into peer groups for benchmarking."""

import math
import sys

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, lit

from tablerefinery.operators.joins import lookup_join
from tablerefinery.plans.silver.context import municipal_stats_wide
from tablerefinery.plans.silver.results import select_valid_rates, silver_rows
from tablerefinery.plans.specs import MUNICIPAL
from tablerefinery.session import checkpoint

PEER_GROUPS = 8

_FEATURES = ("population", "gdp_per_head", "density")
_SCALED_FEATURES = tuple(f"{feature}_score" for feature in _FEATURES)
_POINTS_PER_PARTITION = 500_000
_MIN_PARTITIONS = 4


def _standardise_features(municipalities_df: DataFrame, row_count: int) -> DataFrame:
    """Add the z-score of each log-transformed feature, with deterministic partitioning and row order.

    Seeded k-means initialisation samples each partition in row order, so reproducibility needs both.
    """
    log_exprs = [f"ln(least({feature}, {sys.float_info.max}))" for feature in _FEATURES]
    moments = municipalities_df.selectExpr(
        *(
            f"struct(avg({expr}), if(min({expr}) < max({expr}), stddev_pop({expr}), 0))"
            for expr in log_exprs
        )
    ).first()
    z_scores = {
        name: (F.expr(expr) - mean) / stddev if stddev else lit(0.0)
        for name, expr, (mean, stddev) in zip(_SCALED_FEATURES, log_exprs, moments)
    }
    num_partitions = max(_MIN_PARTITIONS, math.ceil(row_count / _POINTS_PER_PARTITION))
    scaled_df = municipalities_df.withColumns(z_scores).withColumn(
        "features", array_to_vector(array(*_SCALED_FEATURES))
    )
    return checkpoint(
        scaled_df.repartition(num_partitions, "co_municipio").sortWithinPartitions(
            "co_municipio"
        )
    )


def assign_peer_groups(stats_df: DataFrame, seed: int = 0) -> DataFrame:
    """Run k-means on the municipalities whose three features are all non-null and positive.

    `distance` is the Euclidean distance from a municipality to its cluster centroid, in z-score space.
    """
    columns = ("co_municipio", *_FEATURES)
    all_features_positive = " AND ".join(f"{feature} > 0" for feature in _FEATURES)
    municipalities_df = checkpoint(
        stats_df.filter(all_features_positive).select(*columns)
    )
    row_count = municipalities_df.count()
    if row_count < 2:
        return municipalities_df.selectExpr("*", "0 AS peer_group", "0D AS distance")

    scaled_df = _standardise_features(municipalities_df, row_count)
    # The default solver crashes when there are fewer distinct points than clusters.
    k_means = KMeans(
        k=PEER_GROUPS,
        seed=seed,
        maxIter=100,
        tol=0.02,
        solver="row",
        predictionCol="peer_group",
    )
    clustered_df = k_means.fit(scaled_df).transform(scaled_df)
    centroids_df = clustered_df.groupBy("peer_group").agg(
        *(avg(name).alias(f"{name}_centre") for name in _SCALED_FEATURES)
    )
    squared_distance = " + ".join(
        f"pow({name} - {name}_centre, 2)" for name in _SCALED_FEATURES
    )
    # Safe to broadcast: there are at most PEER_GROUPS centroids.
    return clustered_df.join(broadcast(centroids_df), "peer_group").selectExpr(
        *columns, "peer_group", f"sqrt({squared_distance}) AS distance"
    )


def compare_with_peers(silver_df: DataFrame, peer_groups_df: DataFrame) -> DataFrame:
    """Compare each rate with the leave-one-out mean of its year, network and peer group (null without peers)."""
    group_cols = ["ano", "no_tp_rede", "peer_group"]
    rates_df = checkpoint(
        select_valid_rates(silver_df)
        .join(peer_groups_df, "co_municipio")
        .select(*MUNICIPAL.key, "peer_group", "rate")
    )
    totals_df = rates_df.groupBy(*group_cols).agg(
        F.expr("count(*) - 1 AS peers"), F.expr("sum(rate) AS rate_sum")
    )
    return (
        lookup_join(rates_df, totals_df, group_cols)
        .selectExpr(
            *rates_df.columns,
            "peers",
            "try_divide(rate_sum - rate, peers) AS peer_rate",
        )
        .withColumn("lead_over_peers", F.expr("rate - peer_rate"))
    )


def municipality_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster municipalities into eight peer groups by population, GDP per capita and density."""
    return assign_peer_groups(municipal_stats_wide(spark, data_dir))


def peer_group_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each municipal network's rate against the mean of its peers."""
    return compare_with_peers(
        silver_rows(spark, data_dir), municipality_peer_groups(spark, data_dir)
    )

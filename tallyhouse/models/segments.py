"""Behavioural account segmentation with k-means. The model is saved so new accounts can be assigned later."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import money_sum
from tallyhouse.operators.ledger import applied, has_account
from tallyhouse.session import create_local_df
from tallyhouse.sources.scratch import Scratch, stage
from tallyhouse.sources.tables import SnapshotTable

FEATURE_COLUMNS = ("deposits", "withdrawals", "disputes", "deposited")

# Fitted parameters are rounded to remove floating-point noise caused by summation order across tasks.
_DECIMAL_PLACES = 8

# K-means initialisation depends on partitioning, so derive the partition count from the data, not the Spark cluster.
_LEAST_PARTITIONS = 8
_POINTS_PER_PARTITION = 2_000_000


class Segmentation(NamedTuple):
    """Standardisation parameters for log-transformed `FEATURE_COLUMNS`, and segment centroids in that space."""

    means: list[float]
    spreads: list[float]
    centres: list[list[float]]

    def point(self) -> Column:
        """Return an account's standardised feature vector. Zero-variance features are set to zero."""
        feature_stats = zip(FEATURE_COLUMNS, self.means, self.spreads)
        return F.array(
            *(
                (F.log1p(name) - mean) / std if std else F.lit(0.0)
                for name, mean, std in feature_stats
            )
        )

    def assign(self, accounts: DataFrame) -> DataFrame:
        """Add a `segment` column to `accounts`, which must contain `FEATURE_COLUMNS`."""
        scaled = accounts.withColumn("point", self.point())
        return scaled.withColumn(
            "segment", _nearest_centroid(self.centres).segment
        ).drop("point")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save this segmentation to `path`, replacing any previous version."""
        schema = (
            "means array<double>, spreads array<double>, centres array<array<double>>"
        )
        SnapshotTable(spark, path).commit(create_local_df(spark, [self], schema))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Segmentation":
        """Load the latest segmentation saved at `path`."""
        return cls(**SnapshotTable(spark, path).read().first().asDict())


def segment_accounts(
    journal: DataFrame, output_dir: str, num_segments: int = 5
) -> DataFrame:
    """Return each account with its features and segment, saving the model to `{output_dir}/segmentation`."""
    spark = journal.sparkSession
    path = f"{output_dir}/segmentation"
    accounts = stage(build_account_features(journal))
    fit(accounts, num_segments).save(spark, path)
    return Segmentation.load(spark, path).assign(accounts)


def build_account_features(journal: DataFrame) -> DataFrame:
    """Count applied deposits, withdrawals and disputes per account, and sum the amount deposited."""
    return (
        journal.filter(has_account())
        .groupBy("client")
        .agg(
            F.count_if(applied("deposit")).alias("deposits"),
            F.count_if(applied("withdraw")).alias("withdrawals"),
            F.count_if(applied("dispute")).alias("disputes"),
            money_sum("moved", applied("deposit")).alias("deposited"),
        )
    )


def fit(accounts: DataFrame, num_segments: int) -> Segmentation:
    """Standardise account features and fit k-means, collapsing duplicate vectors into one weighted point."""
    log_features = [F.log1p(name) for name in FEATURE_COLUMNS]
    moments = (
        F.array(
            *(F.round(agg_fn(feature), _DECIMAL_PLACES) for feature in log_features)
        )
        for agg_fn in (F.avg, F.stddev_pop)
    )
    num_accounts, means, stddevs = accounts.agg(F.count("*"), *moments).first()
    zeros = [0.0] * len(FEATURE_COLUMNS)
    if not num_accounts:
        return Segmentation(zeros, zeros, [zeros])

    scaler = Segmentation(means, stddevs, [])
    with Scratch(accounts.sparkSession) as scratch:
        points, num_points = scratch.stage_counted(
            accounts.groupBy(scaler.point().alias("point")).count()
        )
        if num_points <= num_segments:
            return scaler._replace(
                centres=sorted(row.point for row in points.collect())
            )
        num_partitions = _LEAST_PARTITIONS + num_points // _POINTS_PER_PARTITION
        sorted_points = points.repartition(
            num_partitions, "point"
        ).sortWithinPartitions("point")
        # With initSteps < k, Spark may pick too few initial centroids on small inputs.
        k_means = KMeans(
            k=num_segments, seed=0, weightCol="count", initSteps=num_segments, tol=0.02
        )
        model = k_means.fit(
            sorted_points.withColumn("features", array_to_vector("point"))
        )
        centroids = sorted(
            centroid.round(_DECIMAL_PLACES).tolist()
            for centroid in model.clusterCenters()
        )
        return scaler._replace(centres=_reseed_empty_clusters(centroids, points))


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return a struct with the squared `distance` and `segment` of the centroid nearest to the `point` column."""
    candidates = []
    for segment, centroid in enumerate(centroids):
        distance = sum(
            (F.col("point")[axis] - coordinate) ** 2
            for axis, coordinate in enumerate(centroid)
        )
        candidates.append(
            F.struct(distance.alias("distance"), F.lit(segment).alias("segment"))
        )
    return F.array_min(F.array(*candidates))


def _reseed_empty_clusters(
    centroids: list[list[float]], points: DataFrame
) -> list[list[float]]:
    """Reseed each cluster that k-means left empty with the point farthest from its nearest centroid."""
    num_clusters = len(centroids)
    while True:
        by_segment = points.withColumn("nearest", _nearest_centroid(centroids)).groupBy(
            "nearest.segment"
        )
        farthest_points = dict(
            by_segment.agg(F.max(F.struct("nearest.distance", "point"))).collect()
        )
        if len(farthest_points) == num_clusters:
            return centroids
        centroids = sorted(
            [
                *(centroids[segment] for segment in farthest_points),
                max(farthest_points.values()).point,
            ]
        )

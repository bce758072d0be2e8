"""Predefined and k-means intensity zones for all detections with coordinates, brightness and FRP."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from emberline.functions.arithmetic import percent
from emberline.models import kmeans, zones
from emberline.models.silhouette import silhouette
from emberline.operators import areas
from emberline.operators.features import minmax_scale, compute_value_ranges
from emberline.plans import inputs
from emberline.runtime.frames import create_local_df
from emberline.runtime.scratch import new_scratch_path, checkpoint_to_parquet
from emberline.schema import ID_COLUMN, ZONE_FEATURES
from emberline.sources.tables import read_table


def _load_zone_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.given_zones(spark, data_dir).assign(
        inputs.load_zone_points(spark, data_dir)
    )


def assign_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to its nearest predefined centroid and include the squared distance."""
    return _load_zone_assignments(spark, data_dir).select(
        ID_COLUMN, "zone_id", "sq_distance"
    )


def zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intensity label, size, share and inertia of each predefined zone."""
    return zones.zone_summary(_load_zone_assignments(spark, data_dir))


def zone_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a map layer of all points, labelled by predefined zone."""
    return zones.zone_map_points(
        checkpoint_to_parquet(_load_zone_assignments(spark, data_dir))
    )


def zone_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score (-1 to 1) of the predefined zones."""
    result = silhouette(_load_zone_assignments(spark, data_dir), ZONE_FEATURES)
    return create_local_df(
        spark, [result], "n_points bigint, n_zones int, silhouette double"
    )


def zones_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of predefined zones within each watch area."""
    return areas.zones_by_area(
        _load_zone_assignments(spark, data_dir),
        read_table(spark, data_dir, "watch_areas"),
    )


def refine_zone_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means on the archive, initialized with the predefined centroids, and return the refined centroids."""
    clustering = kmeans.refine_zones(
        inputs.load_zone_points(spark, data_dir), inputs.given_zones(spark, data_dir)
    )
    return (
        clustering.to_table(spark)
        .drop("name")
        .withColumn("rounds", lit(clustering.iterations))
    )


def fit_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save three k-means zones on the archive. Return no rows if there are fewer than three distinct points."""
    clustering = kmeans.fit_kmeans(
        inputs.load_zone_points(spark, data_dir), ZONE_FEATURES
    ).get(kmeans.ZONE_COUNT)
    if clustering is None:
        clustering = kmeans.Clustering.empty(ZONE_FEATURES)
    else:
        clustering.zones.save(spark, new_scratch_path(spark, "zones"))
    zones_df = clustering.to_table(spark).withColumn(
        "n_points", lit(clustering.n_points).cast("bigint")
    )
    return zones_df.select(
        "name",
        *ZONE_FEATURES,
        "n",
        "n_points",
        percent("n", "n_points").alias("pct"),
        "inertia"
    )


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inertia and centroids of the best clustering for each k from 2 to 8."""
    clusterings_by_k = kmeans.fit_kmeans(
        inputs.load_zone_points(spark, data_dir), ZONE_FEATURES, kmeans.ELBOW_COUNTS
    )
    return kmeans.elbow_curve(spark, clusterings_by_k)


def fit_kmeans_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster min-max scaled points so position and intensity have equal weight. Cluster IDs run west to east."""
    points_df = checkpoint_to_parquet(inputs.load_zone_points(spark, data_dir))
    scaled_df = minmax_scale(
        points_df, compute_value_ranges(points_df, ZONE_FEATURES), suffix=""
    )
    clustering = kmeans.fit_at_most_k(scaled_df, ZONE_FEATURES).numbered_by("longitude")
    return clustering.zones.assign(scaled_df).selectExpr(
        ID_COLUMN, "int(zone_id) AS cluster_id", "sq_distance"
    )

"""Brand segmentation by k-means on product count, price level and rating."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, ln, stddev_pop

from shelfspark.concurrency import run_concurrently
from shelfspark.functions.shop import brand_key, positive_or_null, rating
from shelfspark.queries import query
from shelfspark.scratch import checkpoint_with_metrics, write_table
from shelfspark.sources.inputs import read_table

_BRANDS_PER_TASK = 500_000
_SEEDS = (1, 2, 3)
_DECIMALS = 9


def build_brand_profiles(products: DataFrame) -> DataFrame:
    """Return each brand's product count, mean log price and mean rating. Brands lacking a price or rating are dropped."""
    return (
        products.groupBy(brand_key().alias("brand_key"))
        .agg(
            count("*").alias("products"),
            avg(ln(positive_or_null("price"))).alias("log_price"),
            avg(rating("rate")).alias("avg_rate"),
        )
        .dropna()
    )


def _standardise_features(profiles: DataFrame) -> DataFrame:
    """Add a `features` vector, with each feature scaled to mean 0 and variance 1.

    Seeded k-means is only reproducible with identical partitions and values, so features are rounded and rows are
    partitioned and sorted by brand alone.
    """
    features = [ln("products"), col("log_price"), col("avg_rate")]
    moments = [array(*map(moment, features)) for moment in (avg, stddev_pop)]
    profiles, (num_brands, means, stddevs) = checkpoint_with_metrics(
        profiles, count("*"), *moments
    )
    scaled = [
        (
            F.round((feature - mean) / stddev, _DECIMALS)
            if stddev and round(stddev, _DECIMALS)
            else lit(0.0)
        )
        for feature, mean, stddev in zip(features, means, stddevs)
    ]
    partitioned = profiles.repartition(
        num_brands // _BRANDS_PER_TASK + 2, "brand_key"
    ).sortWithinPartitions("brand_key")
    return partitioned.withColumn("features", array_to_vector(array(*scaled)))


def _clustering_score(model: KMeansModel) -> tuple[int, float]:
    return sum(size > 0 for size in model.summary.clusterSizes), -round(
        model.summary.trainingCost, 6
    )


def segment_brands(products: DataFrame, segments: int = 4) -> DataFrame:
    """Add a `segment` to `build_brand_profiles` from the best of several k-means runs, numbered by ascending price."""
    points = _standardise_features(build_brand_profiles(products))
    segments = points.select("features").distinct().limit(segments).count()
    if segments < 2:
        return points.drop("features").withColumn("segment", lit(1))
    fit_jobs = [partial(KMeans(k=segments, seed=seed).fit, points) for seed in _SEEDS]
    model = max(
        run_concurrently(products.sparkSession, *fit_jobs), key=_clustering_score
    )
    price_levels = [
        (centroid[1], cluster)
        for cluster, centroid in enumerate(model.clusterCenters())
    ]
    segment_ids = lit([sorted(price_levels).index(level) + 1 for level in price_levels])
    return (
        model.transform(points)
        .withColumn("segment", segment_ids[col("prediction")])
        .drop("features", "prediction")
    )


def segment_centres(segmented: DataFrame) -> DataFrame:
    """Return the size and the unscaled centroid of each segment from `segment_brands`."""
    return segmented.groupBy("segment").agg(
        count("*").alias("brands"),
        avg(ln("products")).alias("log_products"),
        avg("log_price").alias("log_price"),
        avg("avg_rate").alias("avg_rate"),
    )


@query
def brand_segments(
    spark: SparkSession, data_dir: str, segments: int = 4, output_dir: str | None = None
) -> DataFrame:
    """Cluster brands into market segments by product count, price level and rating, and write the centroids."""
    segmented = segment_brands(read_table(spark, data_dir, "products"), segments)
    write_table(segment_centres(segmented), "segment_centres", output_dir)
    return segmented

"""Price models: imputation of missing product prices, and price elasticity of sales."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    covar_pop,
    datediff,
    exp,
    explode,
    lit,
    ln,
    lower,
    nullif,
    pmod,
    regexp_extract_all,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
    zip_with,
)

from shelfspark.analysis.catalog import get_product_categories
from shelfspark.analysis.prices import join_price_as_of
from shelfspark.functions.shop import SERIES_KEY, brand_key, positive_or_null
from shelfspark.operators.joins import lookup
from shelfspark.queries import query
from shelfspark.scratch import checkpoint
from shelfspark.sources.inputs import read_table, read_tables
from shelfspark.sources.schemas import CATEGORY_PATH

_FOLDS = range(5)

# Pseudo-count of zero-residual products that shrinks each effect towards zero.
_SHRINKAGE = 1.0


def _price_features() -> list[Column]:
    """Return the categorical price features, from coarsest to finest. Each is an array of values per product."""
    # Name tokens that start with a digit give the pack size: '500g', '2L'.
    pack_sizes = array_distinct(
        regexp_extract_all(lower("name"), lit(r"(?<!\S)[0-9]\S*"), 0)
    )
    manufacturers = array_compact(
        array(coalesce(brand_key(), nullif(col("company"), lit(""))))
    )
    return [
        array(struct("ctg_1")),
        array(struct(*CATEGORY_PATH)),
        manufacturers,
        pack_sizes,
    ]


def _out_of_fold(fold: int, value: Column) -> Column:
    return when(col("fold") != fold, value)


def _fold_effect(fold: int) -> Column:
    """Return the shrunken mean residual of a fold's model on the known prices of the other folds."""
    residual = _out_of_fold(fold, col("log_price") - col("fitted")[fold])
    return coalesce(F.sum(residual) / (F.count(residual) + _SHRINKAGE), lit(0.0))


def _add_effects(products: DataFrame, feature: Column) -> DataFrame:
    """Adjust each product's `fitted` values by the mean residuals of the products that share its feature values."""
    exploded = products.select(
        "prd_id", "fold", "log_price", "fitted", explode(feature).alias("trait")
    )
    effects = exploded.groupBy("trait").agg(
        array(*map(_fold_effect, _FOLDS)).alias("effect")
    )
    corrections = (
        lookup(exploded, effects, ["trait"])
        .groupBy("prd_id")
        .agg(
            array(*[F.sum(col("effect")[fold]) for fold in _FOLDS]).alias("correction")
        )
    )
    corrected = coalesce(
        zip_with("fitted", "correction", lambda value, delta: value + delta), "fitted"
    )
    return checkpoint(
        products.join(corrections, "prd_id", "left")
        .withColumn("fitted", corrected)
        .drop("correction")
    )


def predict_prices(products: DataFrame) -> DataFrame:
    """Return each product's known and predicted price, coalesced in that order into `filled_price`.

    The log price is modelled as a sum of category, manufacturer and pack size effects, each fitted to the residuals
    of the previous ones. Products are hashed into folds, and each fold's model is fitted on the other folds only,
    with all models sharing the same passes. Predictions are out-of-fold, so known prices give the out-of-sample error.
    """
    dataset = products.select(
        "prd_id",
        "name",
        "company",
        "brand",
        *CATEGORY_PATH,
        positive_or_null("price").alias("known_price"),
        ln(positive_or_null("price")).alias("log_price"),
        pmod(F.hash("prd_id"), lit(len(_FOLDS))).alias("fold"),
    )
    log_price = col("log_price")
    fold_means = [avg(_out_of_fold(fold, log_price)) for fold in _FOLDS]
    total, count, *intercepts = dataset.agg(
        F.sum(log_price), F.count(log_price), *fold_means
    ).first()
    dataset = dataset.withColumn("fitted", lit(intercepts).cast("array<double>"))
    for feature in _price_features():
        dataset = _add_effects(dataset, feature)
    # A fold that contains all known prices has no training data, so fall back to the leave-one-out mean.
    leave_one_out_mean = try_divide(
        (total or 0.0) - zeroifnull(log_price),
        count - log_price.isNotNull().cast("int"),
    )
    predicted = exp(coalesce(col("fitted")[col("fold")], leave_one_out_mean))
    return dataset.select(
        "prd_id",
        "known_price",
        col("known_price").isNull().alias("is_imputed"),
        predicted.alias("predicted_price"),
        coalesce("known_price", predicted).alias("filled_price"),
    )


def estimate_elasticities(
    readings: DataFrame,
    price_history: DataFrame,
    products: DataFrame,
    max_age_days: int = 6,
) -> DataFrame:
    """Estimate the slope of log three-day sales on log price per top-level category, with series fixed effects.

    Sales are as-of joined to the product's latest daily price, if that is at most `max_age_days` old.
    """
    join_keys = ["prd_id", "crawling_date"]
    sales = checkpoint(
        readings.filter(col("sales_3days") > 0)
        .groupBy(*SERIES_KEY, "crawling_date")
        .agg(ln(F.max("sales_3days")).alias("log_sales"))
    )
    prices = checkpoint(
        join_price_as_of(
            sales.select(*join_keys).distinct(), "crawling_date", price_history
        )
        .filter(datediff("crawling_date", "price_date") <= max_age_days)
        .join(get_product_categories(products), "prd_id")
    )
    series_size = col("size")
    return (
        lookup(sales, prices, join_keys)
        .groupBy("ctg_1", *SERIES_KEY)
        .agg(
            F.count("*").alias("size"),
            covar_pop(ln("price"), "log_sales").alias("covariance"),
            var_pop(ln("price")).alias("variance"),
            (F.min("price") < F.max("price")).alias("price_changed"),
        )
        .filter("price_changed")
        .groupBy("ctg_1")
        .agg(
            F.count("*").alias("series"),
            F.sum(series_size).alias("observations"),
            try_divide(
                F.sum(series_size * col("covariance")),
                F.sum(series_size * col("variance")),
            ).alias("elasticity"),
        )
    )


@query
def learned_price_imputer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing product prices from brand, category and name, and include predictions for the known prices."""
    return predict_prices(read_table(spark, data_dir, "products"))


@query
def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price elasticity per top-level category: -2 means 2% fewer sales for a 1% higher price."""
    return estimate_elasticities(
        *read_tables(spark, data_dir, "sales_counters", "price_history", "products")
    )

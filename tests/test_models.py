"""Test the models on held-out data and synthetic data with known structure, and check for target leakage."""

import math
import random
from collections import Counter
from datetime import date
from statistics import fmean, median

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from shelfspark.models.forecast import forecast_sales, sales_forecast
from shelfspark.models.lda import TopicModel
from shelfspark.models.prices import learned_price_imputer, predict_prices
from shelfspark.models.review_sentiment import learned_review_sentiment
from shelfspark.models.segments import brand_segments, segment_brands
from shelfspark.models.topics import brand_topic_mix, review_topics
from shelfspark.sources.inputs import read_table
from tests.support.by_hand import group_rows, trim, words
from tests.support.samples import product, review
from tests.support.tables import (
    assert_same_rows,
    make_df,
    collect_dicts,
    collect_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def shop(test_data):
    return str(test_data / "sf0.01")


def test_sentiment_model_meets_macro_recall_threshold_on_holdout(spark, shop):
    rows = group_rows(collect_dicts(learned_review_sentiment(spark, shop)), "label")
    holdout_df = read_table(spark, shop, "reviews").filter(
        "crawling_date >= '2024-11-25'"
    )
    assert sum(map(len, rows.values())) == holdout_df.count()
    recalls = [
        fmean(row["tag"] == label for row in rows[label,])
        for label in ("positive", "negative")
    ]
    assert fmean(recalls) >= 0.82


def test_sentiment_model_ignores_holdout_ratings(spark, tmp_path):
    train_fields = {"crawling_date": date(2024, 11, 24)}
    reviews = [
        review(1, "fine", review_rate=5.0, **train_fields),
        review(2, "poor", review_rate=1.0, **train_fields),
    ]
    reviews += [review(i, "Fine", review_rate=1.0) for i in range(3, 9)] + [
        review(9, "poor"),
        review(10, None),
    ]
    predictions = collect_tuples(
        learned_review_sentiment(spark, write_tables(tmp_path, reviews=reviews))
    )
    assert [(label, tag) for _, label, _, tag in predictions[:-1]] == [
        ("negative", "positive")
    ] * 6 + [(None, "negative")]
    assert predictions[-1] == (10, None, 0.5, "positive")


def test_sentiment_model_predicts_equal_probabilities_without_training_data(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, reviews=[review(1, "fine", review_rate=5.0)])
    assert collect_tuples(learned_review_sentiment(spark, data_dir), "p_positive") == [
        (0.5,)
    ]


def test_price_model_beats_median_baseline_without_target_leakage(spark, shop):
    products_df = read_table(spark, shop, "products")
    rows = collect_dicts(learned_price_imputer(spark, shop))
    assert len(rows) == products_df.count()
    assert all(0 < row["predicted_price"] < math.inf for row in rows)
    assert all(
        row["filled_price"] == (row["known_price"] or row["predicted_price"])
        for row in rows
    )

    observed = [row for row in rows if not row["is_imputed"]]
    median_price = median(row["known_price"] for row in observed)
    error = fmean(
        abs(math.log(row["predicted_price"] / row["known_price"])) for row in observed
    )
    assert error <= 0.5 * fmean(
        abs(math.log(median_price / row["known_price"])) for row in observed
    )

    is_perturbed = col("prd_id") == observed[0]["prd_id"]
    predictions_df = predict_prices(
        products_df.withColumn("price", when(is_perturbed, 1).otherwise(col("price")))
    )
    assert predictions_df.filter(is_perturbed).first().predicted_price == pytest.approx(
        observed[0]["predicted_price"], rel=1e-12
    )


def test_price_model_falls_back_to_global_price_for_unseen_features():
    products = [product(i, ctg_1="tea", brand="Acme", price=500) for i in range(20)] + [
        product(20, "", price=0)
    ]
    assert collect_tuples(predict_prices(make_df("products", products)))[-1] == (
        20,
        None,
        True,
        *[pytest.approx(500)] * 2,
    )


def test_forecast_beats_last_value_baseline_without_target_leakage(spark, test_data):
    readings_df = read_table(spark, str(test_data / "sf0.1"), "sales_counters")
    forecasts_df = sales_forecast(spark, str(test_data / "sf0.1"))
    rows = [row for row in collect_dicts(forecasts_df) if row["actual"] is not None]
    errors = {
        name: sum(abs(row[name] - row["actual"]) for row in rows)
        for name in ("forecast", "last_known")
    }
    assert errors["forecast"] < 0.95 * errors["last_known"]

    factor = when(col("crawling_date") >= rows[0]["week_start"], 50).otherwise(1)
    perturbed_df = readings_df.withColumns(
        {name: col(name) * factor for name in ("sales_3days", "sales_6months")}
    )
    assert_same_rows(
        forecast_sales(perturbed_df).drop("actual"), forecasts_df.drop("actual")
    )


def test_forecast_includes_only_series_with_history():
    series = {
        "steady": [(1, 9), (5, 4), (5, 3), (9, 4), (13, 6)],
        "gone": [(1, 2), (20, -1)],
        "new": [(6, None), (13, 1)],
    }
    readings = [
        (1, date(2025, 1, day), url, "", sales, None)
        for url, values in series.items()
        for day, sales in values
    ]
    forecasts_df = forecast_sales(make_df("sales_counters", readings)).drop(
        "prd_id", "option_name"
    )
    assert collect_tuples(forecasts_df) == [
        ("gone", date(2025, 1, 13), 2, None, 2),
        ("steady", date(2025, 1, 13), 4, 6, 4),
    ]


def test_segmentation_has_low_inertia_is_deterministic_and_writes_centroids(
    spark, shop, tmp_path
):
    segments_df = brand_segments(spark, shop, output_dir=str(tmp_path))
    rows = collect_dicts(segments_df)
    features = np.array(
        [[math.log(row["products"]), row["log_price"], row["avg_rate"]] for row in rows]
    )
    features, segments = (features - features.mean(axis=0)) / features.std(
        axis=0
    ), np.array([row["segment"] for row in rows])
    assert set(segments) == {1, 2, 3, 4}
    within_variance = sum(
        features[segments == i].var(axis=0).sum() * np.mean(segments == i)
        for i in range(1, 5)
    )
    assert within_variance <= 0.55 * features.var(axis=0).sum()

    prices = [
        price
        for _, price in collect_tuples(
            spark.read.parquet(f"{tmp_path}/segment_centres"), "segment", "log_price"
        )
    ]
    assert len(prices) == 4 and prices == sorted(prices)
    assert_same_rows(
        segment_brands(read_table(spark, shop, "products").repartition(5)), segments_df
    )


@pytest.mark.parametrize("brands", [0, 1, 3])
def test_brands_with_identical_features_share_one_segment(brands):
    products = [
        product(i, brand=f"brand {i}", price=100, rate=4.3) for i in range(brands)
    ] + [product(9, brand="x")]
    assert (
        collect_tuples(segment_brands(make_df("products", products)), "segment")
        == [(1,)] * brands
    )


def test_topic_model_recovers_two_synthetic_topics():
    rng = random.Random(5)
    topics = {1: "parcel courier late box tape", 2: "taste sweet bitter aroma leaf"}
    reviews = [
        review(i, " ".join(rng.sample(topics[i % 2 + 1].split(), 4)), prd_id=i % 2 + 1)
        for i in range(200)
    ]
    products_df = make_df(
        "products", [product(1, brand="One"), product(2, brand="Two")]
    )
    topic_mix_df = brand_topic_mix(
        make_df("reviews", [*reviews, review(200, None)]),
        products_df,
        topics=2,
        leading_words=5,
    )
    dominant_topics = collect_tuples(
        topic_mix_df.filter("share > 0.8"), "brand_key", "reviews", "leading_words"
    )
    assert [
        (brand, count, set(top_words.split()))
        for brand, count, top_words in dominant_topics
    ] == [
        ("one", 100, set(topics[1].split())),
        ("two", 100, set(topics[2].split())),
    ]
    assert (
        brand_topic_mix(make_df("reviews", []), products_df).dtypes
        == topic_mix_df.dtypes
    )


def test_batched_lda_inference_matches_per_document_reference():
    rng = np.random.default_rng(3)
    prior = np.array([0.2, 0.3, 0.5])
    topic_terms = rng.gamma(0.5, 20, (3, 400)) + 1 / 3
    sizes = [*range(1, 40), 400]
    docs = [
        (rng.permutation(400)[:size].tolist(), rng.uniform(0.1, 2, size).tolist())
        for size in sizes
    ]

    digamma = np.vectorize(
        lambda x: (math.lgamma(x + 1e-5) - math.lgamma(x - 1e-5)) / 2e-5
    )
    exp_elog_beta = np.exp(
        digamma(topic_terms) - digamma(topic_terms.sum(axis=1))[:, None]
    )
    mixtures = []
    counts = np.zeros_like(topic_terms)
    for terms, weights in docs:
        gamma, prev_gamma = np.ones(3), 0
        while True:
            doc_counts = exp_elog_beta[:, terms] * np.exp(digamma(gamma))[:, None]
            doc_counts *= weights / doc_counts.sum(axis=0)
            if np.abs(gamma - prev_gamma).mean() <= 1e-3:
                break
            gamma, prev_gamma = prior + doc_counts.sum(axis=1), gamma
        mixtures.append(gamma / gamma.sum())
        counts[:, terms] += doc_counts

    model = TopicModel.of(topic_terms, prior)
    docs_df = make_df(
        "no int, terms array<int>, weights array<float>",
        [(i, *doc) for i, doc in enumerate(docs)],
    )
    actual_mixtures = [
        mixture
        for _, mixture in sorted(
            docs_df.select("no", model.mix("terms", "weights")).collect()
        )
    ]
    np.testing.assert_allclose(actual_mixtures, mixtures, atol=1e-3)
    actual_counts = pa.Table.from_batches(
        model.count_uses(docs_df.toArrow().to_batches(7))
    ).drop_columns("term")
    np.testing.assert_allclose(
        [column.to_numpy()[:-1] for column in actual_counts.columns], counts, atol=2e-3
    )


def test_brand_topics_count_every_review_with_tokens(spark, data_dir, tables):
    brands = {
        row["prd_id"]: trim(row["brand"] or "").lower() for row in tables["products"]
    }
    review_counts = Counter(
        brands.get(row["prd_id"])
        for row in tables["reviews"]
        if words(row["review_text"])
    )
    topics_by_brand = group_rows(
        collect_dicts(review_topics(spark, data_dir, topics=4, updates=3)), "brand_key"
    )
    assert {rows[0]["brand_key"] for rows in topics_by_brand.values()} == set(
        filter(None, review_counts)
    )
    for rows in topics_by_brand.values():
        assert [row["reviews"] for row in rows] == [
            review_counts[rows[0]["brand_key"]]
        ] * 4
        assert sum(row["share"] for row in rows) == pytest.approx(1)


def test_price_model_predicts_when_all_known_prices_are_in_one_fold(spark):
    ids = [
        prd_id
        for (prd_id,) in collect_tuples(
            spark.range(200).filter("pmod(hash(id), 5) = 0")
        )
    ][:12]
    products = [product(prd_id, price=1000) for prd_id in ids[2:]] + [
        product(ids[0], price=5),
        product(ids[1]),
    ]
    predictions = dict(
        collect_tuples(
            predict_prices(make_df("products", products)), "prd_id", "predicted_price"
        )
    )
    assert None not in predictions.values()
    assert predictions[ids[0]] == pytest.approx(1000)

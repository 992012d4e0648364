"""Tests that models are accurate on holdout data and never train on it."""

import math
import random
import statistics
import string
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, expr

from specsift import jobs
from specsift.jobs.learning import classifier
from tests.comparison import collect_sorted
from tests.made_up import make_messages, hash_url, make_listing_payload, write_tables


def load_reviews(data_dir, table_name):
    rows = pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()
    return list({row["review_id"]: row for row in rows}.values())


def test_brand_model_meets_holdout_accuracy_threshold(spark, large_sample_dir):
    rows = collect_sorted(jobs.learn_brand_labels(spark, large_sample_dir))
    predictions = {row[0]: row[1:] for row in rows}
    is_correct = [
        predictions[review["record_id"]][0] == review["brand"]
        for review in load_reviews(large_sample_dir, "brand_reviews")
        if review["brand"]
        and review["record_id"] % 5 == 0
        and review["record_id"] in predictions
    ]
    assert len(is_correct) >= 100 and statistics.mean(is_correct) >= 0.75
    assert all(0 <= confidence <= 1 for _, confidence in predictions.values())


def test_brand_model_matches_on_typo_accent_title_or_model_number(spark, tmp_path):
    payloads = [
        make_listing_payload(Brand="Wibblo", ModelNumber="W-1"),
        make_listing_payload(Brand="Wobbix", ModelNumber="X-1"),
        make_listing_payload(Brand="Wobbix Ltd", ModelNumber="X-2"),
        make_listing_payload(Brand="Wibblu", ModelNumber="9"),
        make_listing_payload(Brand="WÍB-BLÖ", ModelNumber="9"),
        make_listing_payload(Brand="OEM", ModelNumber="w 1"),
        make_listing_payload(Brand="", ModelNumber="9", Title="New Wibblo monitor"),
        make_listing_payload(Brand="z" * 50_000, ModelNumber="9"),
        make_listing_payload(Brand="acer"),
        make_listing_payload(Brand=None),
    ]
    labels = [
        (1, "Wibblo"),
        (2, "Wobbix"),
        (3, "Wobbix"),
        (4, None),
        (5, "Held"),
        (99, "Gone"),
    ]
    data_dir = write_tables(
        tmp_path,
        raw_listings=make_messages(payloads, first_id=1),
        brand_reviews=[
            {"review_id": n, "record_id": n, "brand": brand} for n, brand in labels
        ],
    )
    predicted = [
        brand
        for _, brand, _ in collect_sorted(jobs.learn_brand_labels(spark, data_dir))
    ]
    assert predicted == ["Wibblo", "Wobbix", "Wobbix", *["Wibblo"] * 4, "Wobbix"]


def test_match_model_meets_holdout_f1_threshold(spark, large_sample_dir):
    rows = jobs.learn_product_match(spark, large_sample_dir).collect()
    predictions = {row.review_id: row for row in rows}
    reviews = load_reviews(large_sample_dir, "match_reviews")
    assert len(predictions) == len(reviews)
    pairs = [
        (predictions[review["review_id"]].predicted_same, review["same_product"])
        for review in reviews
        if review["review_id"] % 5 == 0 and review["same_product"] is not None
    ]
    f1 = (
        2
        * pairs.count((True, True))
        / sum(predicted + actual for predicted, actual in pairs)
    )
    assert len(pairs) >= 100 and f1 >= 0.85


def test_match_scores_ignore_pair_order_and_holdout_labels(
    spark, odd_dir, odd_tables, tmp_path
):
    modified_reviews = [
        {
            "review_id": review["review_id"],
            "record_id_a": review["record_id_b"],
            "record_id_b": review["record_id_a"],
            "same_product": review["review_id"] % 5 == 0 or review["same_product"],
        }
        for review in odd_tables["match_reviews"]
    ]
    modified_dir = write_tables(
        tmp_path, **odd_tables | {"match_reviews": modified_reviews}
    )
    scores = collect_sorted(jobs.learn_product_match(spark, odd_dir))
    assert scores == collect_sorted(jobs.learn_product_match(spark, modified_dir))
    assert [row[0] for row in scores] == sorted(
        {review["review_id"] for review in modified_reviews}
    )
    assert all(
        0 <= score <= 1 and is_match == (score >= 0.5)
        for _, _, score, is_match in scores
    )


def test_category_model_meets_holdout_accuracy_threshold(spark, large_sample_dir):
    rows = jobs.learn_missing_category(spark, large_sample_dir).collect()
    assert {row.predicted_category for row in rows} == {"Monitor", "Television"}
    holdout = [row for row in rows if row.is_held_out and row.known_category]
    assert len(holdout) >= 100
    assert (
        statistics.mean(row.predicted_category == row.known_category for row in holdout)
        >= 0.9
    )


def test_price_model_beats_median_baseline_on_holdout(spark, large_sample_dir):
    rows = jobs.learn_expected_price(spark, large_sample_dir).collect()
    assert all(0 < row.expected_amount < math.inf for row in rows)
    baseline = statistics.median(
        float(r.amount) for r in rows if r.amount and not r.is_held_out
    )
    holdout = [
        (float(r.amount), r.expected_amount) for r in rows if r.amount and r.is_held_out
    ]
    error = statistics.median(abs(estimate / price - 1) for price, estimate in holdout)
    assert error <= 0.6 * statistics.median(
        abs(baseline / price - 1) for price, _ in holdout
    )


def test_holdout_listings_do_not_leak_into_training(spark, tmp_path):
    urls = [f"https://shop.example/{n}" for n in range(40)]
    payloads = [
        (
            make_listing_payload(
                URL=url, Category="Television", Price="$900", ScreenSize='65"'
            )
            if hash_url(url)[0] in "012"
            else make_listing_payload(
                URL=url, Category="Monitor", Price="$100", ScreenSize="9" * 400 + '"'
            )
        )
        for url in urls
    ]
    mixed_dir = write_tables(tmp_path / "mixed", raw_listings=make_messages(payloads))
    assert {
        row[-1] for row in collect_sorted(jobs.learn_missing_category(spark, mixed_dir))
    } == {"Monitor"}
    estimates = collect_sorted(jobs.learn_expected_price(spark, mixed_dir))
    assert all(math.isclose(row[-1], 100) for row in estimates)

    holdout = [payload for payload in payloads if "Television" in payload]
    holdout_dir = write_tables(
        tmp_path / "untrained", raw_listings=make_messages(holdout)
    )
    for job in (jobs.learn_missing_category, jobs.learn_expected_price):
        assert [row[-1] for row in collect_sorted(job(spark, holdout_dir))] == [
            None
        ] * len(holdout)


def test_brand_model_tolerates_typo_regardless_of_name_length(spark, tmp_path):
    rng = random.Random(1)
    names = [
        "".join(rng.choices(string.ascii_lowercase, k=length))
        for length in (40, 41, 3_000)
    ]
    texts = [*names, *(f"{name[:9]}0{name[10:]}" for name in names)]
    payloads = [
        make_listing_payload(Brand=text, ModelNumber=str(n))
        for n, text in enumerate(texts)
    ]
    data_dir = write_tables(
        tmp_path,
        profiles={},
        raw_listings=make_messages(payloads, first_id=1),
        brand_reviews=[
            {"review_id": n, "record_id": n, "brand": f"B{n}"} for n in (1, 2, 3)
        ],
    )
    predicted = [
        brand
        for _, brand, _ in collect_sorted(jobs.learn_brand_labels(spark, data_dir))
    ]
    assert predicted == ["B1", "B2", "B3"] * 2


def test_price_model_extrapolates_beyond_training_screen_sizes(spark, tmp_path):
    labeled = [{"ScreenSize": f'{2**n}"', "Price": f"${2**n}"} for n in range(1, 16)]
    oversized = [{"ScreenSize": f'1{"0" * zeros}"'} for zeros in (6, 9, 300, 400)]
    payloads = [
        make_listing_payload(URL=str(n), **fields)
        for n, fields in enumerate(oversized + labeled)
    ]
    data_dir = write_tables(tmp_path, raw_listings=make_messages(payloads))
    estimates = {
        row[0]: row[-1]
        for row in collect_sorted(jobs.learn_expected_price(spark, data_dir))
    }
    price_1e6, price_1e9, price_1e300, price_1e400 = (
        estimates[hash_url(str(n))] for n in range(4)
    )
    assert (
        price_1e6 < price_1e9 < price_1e300 < math.inf
        and price_1e300 > 2**15
        and 0 < price_1e400 < math.inf
    )


def test_classifier_logs_convergence_failure(spark, monkeypatch, caplog):
    train_df = spark.range(20).select(
        array_to_vector(array(col("id") / 3)).alias("features"), expr("id > 5 AS label")
    )
    classifier.with_probability(train_df, train_df, regularization=0.01)
    assert "did not converge" not in caplog.text
    monkeypatch.setattr(classifier, "MAX_ITERATIONS", 1)
    classifier.with_probability(train_df, train_df, regularization=0.01)
    assert "did not converge" in caplog.text

"""Test the trained models on held-out payments and against their mathematical definitions."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from paywarden.functions.rules import FLAG_COLUMNS
from paywarden.models import anomalies, segments
from paywarden.models.flag_weights import TERMS, flag_weights
from paywarden.models.inputs import amount_bands, count_cells
from paywarden.models.scorecard import Scorecard
from paywarden.operators.scoring import score
from paywarden.plans import training
from paywarden.queries import learning, streams
from paywarden.sources.snapshot import read_table
from tests.builders import NOON, payment, make_payments_df
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def history(spark, sample_dir):
    return read_table(spark, sample_dir, "processed_history")


def roc_auc(scores_pdf: pd.DataFrame, score_col: str) -> float:
    """Return ROC AUC as the fraction of (fraud, non-fraud) pairs ranked correctly; ties count half."""
    positives, negatives = (
        scores_pdf[score_col][scores_pdf.is_fraud.eq(label)].values
        for label in (True, False)
    )
    return (np.sign(positives[:, None] - negatives[None, :]).mean() + 1) / 2


def test_classifier_outperforms_rules_on_holdout(spark, history, tmp_path):
    backtest = training.train_and_backtest(
        history, learning.TRAIN_TEST_CUTOFF, str(tmp_path)
    )
    scores_pdf = backtest.scores.toPandas()
    assert (
        len(scores_pdf)
        == history.where(F.col("transaction_ts") >= learning.TRAIN_TEST_CUTOFF).count()
    )
    aucs = {
        name: roc_auc(scores_pdf, name)
        for name in ("fraud_probability", "fraud_risk_score")
    }
    assert dict(collect_rows(backtest.quality)) == pytest.approx(aucs)
    assert aucs["fraud_probability"] >= max(0.90, aucs["fraud_risk_score"])
    labelled_pdf = scores_pdf.dropna()
    assert labelled_pdf.fraud_probability.mean() == pytest.approx(
        labelled_pdf.is_fraud.mean(), abs=0.04
    )


def test_holdout_labels_and_fraud_type_do_not_leak_into_predictions(
    spark, sample_dir, history, tmp_path
):
    is_holdout = F.col("transaction_ts") >= learning.TRAIN_TEST_CUTOFF
    relabelled_df = history.repartition(5).withColumns(
        {"is_fraud": F.col("is_fraud") != is_holdout, "fraud_type": F.lit("VELOCITY")}
    )
    actual_df = training.train_and_backtest(
        relabelled_df, learning.TRAIN_TEST_CUTOFF, str(tmp_path)
    ).scores
    expected_df = learning.fraud_classifier(spark, sample_dir)
    columns = ("transaction_id", "fraud_probability")
    assert collect_rows(actual_df, *columns) == collect_rows(expected_df, *columns)


def test_behavioural_features_improve_auc_without_lookahead(
    spark, sample_dir, history, tmp_path
):
    behavioural_df = learning.behavioural_classifier(spark, sample_dir)
    baseline_df = learning.fraud_classifier(spark, sample_dir)
    aucs = [
        roc_auc(scores_df.toPandas(), "fraud_probability")
        for scores_df in (behavioural_df, baseline_df)
    ]
    assert aucs[0] > aucs[1]
    truncated_df = history.where(
        F.col("transaction_ts") < learning.TRAIN_TEST_CUTOFF + timedelta(days=7)
    )
    customers_df = read_table(spark, sample_dir, "customers")
    early_scores_df = training.train_with_behavioural_features(
        truncated_df, customers_df, learning.TRAIN_TEST_CUTOFF, str(tmp_path)
    ).scores
    assert (
        set()
        < set(collect_rows(early_scores_df, *behavioural_df.columns))
        < set(collect_rows(behavioural_df))
    )


def test_saved_model_round_trips_without_retraining(spark, history, tmp_path):
    model = training.load_or_train_model(history, str(tmp_path))
    assert model == Scorecard.train(history)
    assert training.load_or_train_model(history.limit(0), str(tmp_path)) == model
    with pytest.raises(FileExistsError):
        model.save(spark, str(tmp_path))


@pytest.mark.parametrize("labels", [[], [None], [True], [False, False], [True, False]])
def test_degenerate_training_sets_yield_valid_probabilities(spark, labels):
    rows = [
        payment(f"t{i}", is_fraud=label, is_online=label)
        for i, label in enumerate(labels)
    ]
    model = Scorecard.train(make_payments_df(spark, *rows))
    unseen_df = make_payments_df(
        spark, {}, payment("a", amount=1e300, customer_risk_tier="NEW")
    )
    assert all(
        0 < probability < 1
        for (probability,) in collect_rows(unseen_df.select(model.probability()))
    )


def test_rejects_too_many_feature_combinations(history):
    with pytest.raises(ValueError, match="combinations"):
        count_cells(history, [amount_bands(range(100))] * 3, F.count("*"))


def test_alert_feature_contributions_sum_to_log_odds(spark, sample_dir):
    alerts_pdf = learning.model_alert_reasons(spark, sample_dir).toPandas()
    scores_df = learning.fraud_classifier(spark, sample_dir).where(
        "fraud_probability >= 0.5"
    )
    columns = ["transaction_id", "fraud_probability"]
    assert_same_rows(
        alerts_pdf[columns].itertuples(index=False), collect_rows(scores_df, *columns)
    )
    effects = alerts_pdf.filter(like="_effect")
    log_odds = np.log(alerts_pdf.fraud_probability / (1 - alerts_pdf.fraud_probability))
    assert np.allclose(alerts_pdf.baseline_log_odds + effects.sum(axis=1), log_odds)
    assert (alerts_pdf.main_reason.str.split(":").str[0] + "_effect").equals(
        effects.idxmax(axis=1)
    )
    assert (alerts_pdf.reasons.str.count(":") == (effects > 0).sum(axis=1)).all()


def test_model_generalises_to_streaming_payments(spark, sample_dir):
    model_scores_df = streams.stream_model_scoring(spark, sample_dir)
    rule_scores_df = streams.stream_scoring(spark, sample_dir)
    key_columns = ("transaction_id", "sequence_number")
    assert collect_rows(model_scores_df, *key_columns) == collect_rows(
        rule_scores_df, *key_columns
    )
    assert roc_auc(model_scores_df.toPandas(), "fraud_probability") >= 0.88


@pytest.mark.parametrize("snapshot", ["sample_dir", "awkward_dir"])
def test_flag_weights_minimise_regularised_log_loss(spark, request, snapshot):
    data_dir = request.getfixturevalue(snapshot)
    weights_pdf = (
        learning.learned_flag_weights(spark, data_dir).toPandas().set_index("term")
    )
    weights, counts = weights_pdf.loc[list(TERMS)].values.T
    labelled_df = score(read_table(spark, data_dir, "processed_history")).dropna(
        subset=["is_fraud"]
    )
    *features, labels = (
        labelled_df.select(F.lit(1), *FLAG_COLUMNS, "is_fraud").toPandas().values.T
    )
    features = np.array(features, dtype=float)
    labels = labels.astype(float)
    residuals = 1 / (1 + np.exp(-weights @ features)) - labels
    gradient = features @ residuals / len(labels) + 2 * 0.0005 * np.r_[0, weights[1:]]
    assert np.abs(gradient).max() < 1e-12
    assert counts.tolist() == features.sum(axis=1).tolist()


def test_flag_weights_require_both_classes_and_handle_separable_data(spark):
    fraud_row = payment("a", is_online=True, is_fraud=True)
    assert collect_rows(flag_weights(score(make_payments_df(spark, fraud_row)))) == []
    weights_df = flag_weights(score(make_payments_df(spark, fraud_row, payment("b"))))
    weights = dict(collect_rows(weights_df, "term", "weight"))
    assert weights["online"] > 5 and weights["night"] == 0


def test_per_customer_threshold_overrides_default(spark, tmp_path):
    training_rows = [payment(f"t{i}", amount=10.0 + i) for i in range(12)]
    training.calibrate(make_payments_df(spark, *training_rows), str(tmp_path))
    new_rows = [
        payment("above own limit", amount=36.01, is_online=True),
        payment("at own limit", amount=36.0),
        payment("new currency", amount=500.0, currency=None),
    ]
    assert collect_rows(
        training.score_calibrated(make_payments_df(spark, *new_rows), str(tmp_path))
    ) == [
        ("above own limit", False, 1, 36.0, 2, "MEDIUM", None),
        ("at own limit", False, 0, 36.0, 0, "LOW", None),
        ("new currency", False, 0, 1000.0, 0, "LOW", None),
    ]


def test_learned_weights_outperform_equal_weights_on_holdout(spark, sample_dir):
    scores_pdf = learning.calibrated_scores(spark, sample_dir).toPandas()
    assert roc_auc(scores_pdf, "weighted_probability") > roc_auc(
        scores_pdf, "fraud_risk_score"
    )


@pytest.mark.parametrize("snapshot", ["sample_dir", "awkward_dir"])
def test_outliers_are_exactly_top_one_percent(spark, request, snapshot):
    scores_pdf = learning.anomaly_scores(
        spark, request.getfixturevalue(snapshot)
    ).toPandas()
    assert np.isfinite(scores_pdf.anomaly_score).all()
    ranked_pdf = scores_pdf.sort_values(
        ["anomaly_score", "transaction_id"], ascending=[False, True]
    )
    outlier_count = math.ceil(len(scores_pdf) / 100)
    assert ranked_pdf.is_outlier.tolist() == [True] * outlier_count + [False] * (
        len(scores_pdf) - outlier_count
    )


def test_outlier_ties_are_broken_by_transaction_id(spark):
    rows = [payment(f"t{i:03}") for i in range(701)]
    outliers_df = anomalies.score_anomalies(make_payments_df(spark, *rows)).where(
        "is_outlier"
    )
    assert collect_rows(outliers_df, "transaction_id") == [
        (f"t{i:03}",) for i in range(8)
    ]


def test_anomaly_scores_detect_fraud_without_labels(history):
    scores_df = anomalies.score_anomalies(history)
    assert roc_auc(scores_df.toPandas(), "anomaly_score") >= 0.75
    masked_scores_df = anomalies.score_anomalies(
        history.drop("fraud_type").withColumn("is_fraud", F.lit(True))
    )
    assert collect_rows(masked_scores_df.drop("is_fraud")) == collect_rows(
        scores_df.drop("is_fraud")
    )


def test_segments_are_compact_clusters_of_customer_flag_rates(
    spark, sample_dir, history
):
    segments_pdf = (
        learning.customer_segments(spark, sample_dir)
        .toPandas()
        .set_index("customer_id")
    )
    customer_flags = (
        score(history)
        .toPandas()
        .groupby("customer_id")[list(segments.SHARE_COLUMNS.values())]
    )
    assert (
        segments_pdf.payment_count.to_dict()
        == customer_flags.size()[customer_flags.size() >= 5].to_dict()
    )
    points = segments_pdf[list(segments.SHARE_COLUMNS)]
    assert np.allclose(points, customer_flags.mean().loc[segments_pdf.index])
    centroids = points.groupby(segments_pdf.segment).mean()
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    sq_distances = ((points.values[:, None] - centroids.values[None]) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(segments_pdf)), segments_pdf.segment
    ]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.55 * ((points - points.mean()) ** 2).values.sum()
    )


def test_identical_customers_get_same_segment(spark):
    rows = [
        payment(
            f"{customer_id}{i}",
            customer_id=customer_id,
            transaction_ts=NOON - timedelta(hours=hours),
        )
        for customer_id, hours in {"a": 0, "b": 0, "night owl": 9}.items()
        for i in range(5)
    ]
    segments_df = segments.segment_customers(score(make_payments_df(spark, *rows)))
    segment_by_customer = dict(collect_rows(segments_df, "customer_id", "segment"))
    assert (
        segment_by_customer["a"]
        == segment_by_customer["b"]
        != segment_by_customer["night owl"]
    )

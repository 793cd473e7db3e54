"""Jobs that train on the processed table and persist the artifacts needed for scoring."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywarden.models.flag_weights import flag_weights, weighted_probability
from paywarden.models.inputs import BEHAVIOUR_INPUTS, CategoricalInput
from paywarden.models.scorecard import DEFAULT_INPUTS, Scorecard
from paywarden.operators.evaluation import compute_roc_auc
from paywarden.operators.history import with_behaviour
from paywarden.operators.scoring import score, with_personalized_score
from paywarden.operators.thresholds import customer_thresholds
from paywarden.sources.folders import Folder
from paywarden.sources.lake import replace_table


def load_or_train_model(
    processed: DataFrame,
    model_path: str,
    inputs: Sequence[CategoricalInput] = DEFAULT_INPUTS,
) -> Scorecard:
    """Load the model at ``model_path``, first training it on ``processed`` if none is saved."""
    spark = processed.sparkSession
    if not Scorecard.is_saved(spark, model_path):
        Scorecard.train(processed, inputs).save(spark, model_path)
    return Scorecard.load(spark, model_path)


class BacktestResult(NamedTuple):
    """A model's performance on held-out payments."""

    scores: DataFrame
    """``transaction_id``, ``is_fraud``, ``fraud_probability`` and the rule-based score."""
    quality: DataFrame
    """The ROC AUC of the model and of the rule-based score."""


def train_and_backtest(
    processed: DataFrame,
    cutoff: datetime,
    run_path: str,
    inputs: Sequence[CategoricalInput] = DEFAULT_INPUTS,
) -> BacktestResult:
    """Train on payments before ``cutoff`` and score those at or after it with the saved model.

    Writes ``model``, ``scores`` and ``quality`` under ``run_path``. Use a separate path for each
    training run: if the path already contains a model, the run resumes with that model.
    """
    if cutoff.tzinfo is None:
        raise ValueError("the cutoff needs a time zone")
    run_folder = Folder(processed.sparkSession, run_path)
    event_time = F.col("transaction_ts")
    model = load_or_train_model(
        processed.filter(event_time < cutoff), (run_folder / "model").path, inputs
    )
    predictions = score(processed.filter(event_time >= cutoff)).select(
        "transaction_id",
        "is_fraud",
        model.probability().alias("fraud_probability"),
        "fraud_risk_score",
    )
    scores = replace_table(predictions, (run_folder / "scores").path)
    roc_auc = compute_roc_auc(scores, "fraud_probability", "fraud_risk_score")
    quality = replace_table(roc_auc, (run_folder / "quality").path)
    return BacktestResult(scores, quality)


def train_with_behavioural_features(
    processed: DataFrame, customers: DataFrame, cutoff: datetime, run_path: str
) -> BacktestResult:
    """Run :func:`train_and_backtest` with additional features from each customer's past behaviour.

    The features are written to ``behaviour`` under ``run_path``. The model needs them at inference
    time, so it supports batch scoring but not streaming.
    """
    enriched = replace_table(
        with_behaviour(processed, customers), f"{run_path}/behaviour"
    )
    return train_and_backtest(
        enriched, cutoff, run_path, DEFAULT_INPUTS + BEHAVIOUR_INPUTS
    )


def write_flag_weights(processed: DataFrame, target_path: str) -> DataFrame:
    """Overwrite the table of learned flag weights and return it."""
    return replace_table(flag_weights(score(processed)).coalesce(1), target_path)


def write_customer_thresholds(processed: DataFrame, target_path: str) -> DataFrame:
    """Overwrite the table of per-customer high-amount thresholds and return it."""
    return replace_table(customer_thresholds(processed), target_path)


def calibrate(processed: DataFrame, tables_path: str) -> None:
    """Fit and write the threshold and weight tables that :func:`score_calibrated` reads."""
    write_customer_thresholds(processed, f"{tables_path}/customer_thresholds")
    write_flag_weights(processed, f"{tables_path}/flag_weights")


def score_calibrated(processed: DataFrame, tables_path: str) -> DataFrame:
    """Return each payment's rule-based score and its scores from the stored thresholds and weights."""
    read_parquet = processed.sparkSession.read.parquet
    probability = weighted_probability(read_parquet(f"{tables_path}/flag_weights"))
    return with_personalized_score(
        score(processed), read_parquet(f"{tables_path}/customer_thresholds")
    ).select(
        "transaction_id",
        "is_fraud",
        "fraud_risk_score",
        "amount_limit",
        "personal_score",
        "personal_band",
        probability.alias("weighted_probability"),
    )

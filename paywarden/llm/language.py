"""Language identification by sparse multinomial logistic regression on character n-grams.

Document frequencies are computed over all training texts. The weights are fitted on a bounded
sample with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013),
whose elastic-net penalty sets most of them to zero. Shards of the sample are trained in parallel,
and their updates are averaged after every epoch. Temperature scaling, fitted on a holdout set,
then converts the margins into calibrated probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paywarden.llm.batches import (
    to_list_array,
    to_string_list,
    to_struct_array,
    chunks,
    count_unique,
    make_text_udf,
    with_struct_fields,
)
from paywarden.workspace import saved, get_shared_folder

UNDETERMINED = "und"
# The model has one weight per bucket and language, so these limits cap its size at 256 MB.
MOST_LANGUAGES = 256
_BUCKET_BITS = 18
_BUCKETS = 2**_BUCKET_BITS
_LONGEST_NGRAM = 3
_MULTIPLIER = np.uint32(0x9E3779B1)
# Every Nth sampled text of each language is held out for temperature calibration.
_CALIBRATION_EVERY = 5


class FtrlParams(NamedTuple):
    """FTRL hyperparameters. The state is two accumulators per weight, the paper's ``z`` and ``n``."""

    rate: float = 2.0
    damping: float = 0.05
    l1: float = 0.005
    l2: float = 0.001

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        thresholded = z.clip(-self.l1, self.l1) - z
        return thresholded / ((self.damping + np.sqrt(n)) / self.rate + self.l2)

    def learn(
        self, state: np.ndarray, buckets: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        z, n = state.take(buckets, axis=1)
        weights = self.weights(z, n)
        error = np.exp(_log_softmax(values @ weights))
        error[label] -= 1
        gradient = np.outer(values, error)
        new_n = n + gradient**2
        state[0, buckets] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.rate * weights
        )
        state[1, buckets] = new_n


def has_letter(text: Column | str) -> Column:
    return F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))


def _log_softmax(margins: np.ndarray) -> np.ndarray:
    shifted = margins - margins.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of a text's character n-grams and the count for each bucket."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    hashes = [(code_points + 1) * _MULTIPLIER]
    for length in range(1, _LONGEST_NGRAM):
        prefixes = hashes[-1][:-1]
        hashes.append(
            ((prefixes ^ (prefixes >> 15)) + code_points[length:]) * _MULTIPLIER
        )
    return count_unique(np.concatenate(hashes) >> (32 - _BUCKET_BITS))


def _tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's L2-normalised sparse TF-IDF vector as (buckets, values)."""
    buckets, counts = _count_ngrams(text)
    values = (1 + np.log(counts.astype(np.float32))) * idf.take(buckets)
    return buckets, values / (np.sqrt(values @ values) or 1)


def _compute_margins(
    texts: pa.Array, idf: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    vectors = (_tf_idf(text, idf) for text in to_string_list(texts))
    return np.array(
        [values @ weights.take(buckets, axis=0) for buckets, values in vectors], float
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained classifier. ``weights`` has a row per n-gram bucket and a column per language."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred`` and its probability ``score``, replacing columns with those names.

        Each row is classified independently on its full text, without a shuffle; duplicate rows
        are kept. Ties go to the first language by name. Texts that are null or contain no letter
        get ``und`` and 0, as do all texts if the model has no languages.
        """
        if not self.languages:
            defaults = F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
            return with_struct_fields(docs, F.struct(*defaults))
        names = pa.array([*self.languages, UNDETERMINED])
        bc_model = docs.sparkSession.sparkContext.broadcast(
            (self.idf, self.weights / self.temperature)
        )

        def predict_batch(texts: pa.Array, has_letters: pa.Array) -> pa.Array:
            probs = np.exp(_log_softmax(_compute_margins(texts, *bc_model.value)))
            is_valid = has_letters.to_numpy(zero_copy_only=False)
            indices = np.where(is_valid, probs.argmax(axis=1), len(names) - 1)
            return to_struct_array(
                lang_pred=names.take(indices), score=probs.max(axis=1) * is_valid
            )

        predict_udf = make_text_udf(predict_batch, "lang_pred string, score double")
        return with_struct_fields(docs, predict_udf(text, has_letter(text)))


def _compute_idf(examples: DataFrame, size: int) -> np.ndarray:
    """Compute each bucket's smoothed IDF over all examples; unseen buckets get 0."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freqs = np.zeros(_BUCKETS, np.int64)
        for batch in batches:
            for chunk in chunks(batch["text"]):
                for text in to_string_list(batch["text"][chunk]):
                    freqs[_count_ngrams(text)[0]] += 1
        yield pa.record_batch(
            {"bucket": np.flatnonzero(freqs), "texts": freqs[freqs > 0]}
        )

    partial_counts = examples.select("text").mapInArrow(
        count_doc_freqs, "bucket long, texts long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    )
    idf = np.zeros(_BUCKETS, np.float32)
    idf[totals["bucket"].to_numpy()] = 1 + np.log(
        (1 + size) / (1 + totals["texts"].to_numpy())
    )
    return idf


def _sample_per_language(
    examples: DataFrame, lang_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to ``limit`` distinct texts per language, with their rank in ``place``."""
    label = F.array_position(F.lit(list(lang_counts)), F.col("lang")).cast("int") - 1
    fractions = F.lit([2 * limit / count for count in lang_counts.values()])
    sample_key = F.pmod(F.xxhash64("text"), F.lit(2**52)) / 2**52
    keyed = examples.select("text", label.alias("label"), sample_key.alias("draw"))
    sampled = keyed.filter(F.col("draw") < F.get(fractions, "label")).distinct()
    rank = F.row_number().over(Window.partitionBy("label").orderBy("draw", "text"))
    return sampled.withColumn("place", rank).filter(F.col("place") <= limit)


def _train_epoch(
    sample: DataFrame, idf: np.ndarray, state: np.ndarray, ftrl: FtrlParams
) -> np.ndarray:
    """Return one epoch's state update, averaging each entry over the shards that changed it."""
    bc_model = sample.sparkSession.sparkContext.broadcast((idf, state))

    def train_shard(shard: pa.Table) -> pa.Table:
        local_idf, initial_state = bc_model.value
        local_state = initial_state.copy()
        shard = shard.sort_by([("draw", "ascending"), ("label", "ascending")])
        for text, label in zip(
            to_string_list(shard["text"]), shard["label"].to_pylist()
        ):
            ftrl.learn(local_state, *_tf_idf(text, local_idf), label)
        delta = (local_state - initial_state).ravel()
        return pa.table({"cell": np.flatnonzero(delta), "change": delta[delta != 0]})

    deltas = sample.groupBy("shard").applyInArrow(
        train_shard, "cell long, change float"
    )
    mean_deltas = deltas.groupBy("cell").agg(F.avg("change").alias("change")).toArrow()
    bc_model.destroy()
    update = np.zeros_like(state)
    update.flat[mean_deltas["cell"].to_numpy()] = mean_deltas["change"].to_numpy()
    return update


def fit_temperature(margins: np.ndarray, labels: np.ndarray) -> float:
    """Find the softmax temperature that minimises log loss, by grid search.

    Label smoothing spreads the weight of one example over all labels. Without it, a sample with no
    misclassifications would drive the temperature to zero.
    """
    n_examples, n_languages = margins.shape
    targets = (np.eye(n_languages)[labels] * n_examples + 1 / n_languages) / (
        n_examples + 1
    )
    grid = np.geomspace(1 / 16, 16, 161)
    return float(min(grid, key=lambda t: -(targets * _log_softmax(margins / t)).sum()))


def _calibrate_temperature(
    holdout: DataFrame, idf: np.ndarray, weights: np.ndarray
) -> float:
    bc_model = holdout.sparkSession.sparkContext.broadcast((idf, weights))

    def compute_batch_margins(texts: pa.Array) -> pa.Array:
        margins = _compute_margins(texts, *bc_model.value)
        return to_list_array(
            np.arange(len(texts) + 1) * margins.shape[1], margins.ravel()
        )

    margins = make_text_udf(compute_batch_margins, "array<double>")("text")
    rows = holdout.select(margins.alias("margins"), "label").toArrow()
    bc_model.destroy()
    if not rows.num_rows:
        return 1.0
    return fit_temperature(
        np.stack(rows["margins"].to_numpy()), rows["label"].to_numpy()
    )


def train_language_identifier(
    docs: DataFrame,
    *,
    max_per_language: int = 2000,
    shard_size: int = 1000,
    epochs: int = 3,
    ftrl: FtrlParams = FtrlParams(),
) -> LanguageIdentifier:
    """Train a language identifier on the ``text`` and ``lang`` columns; others are ignored.

    Rows with a null language or no letters are skipped. Duplicate rows all count towards the
    document frequencies, but are deduplicated in the sample.

    Args:
        max_per_language: the maximum number of texts per language used to fit the weights and
            temperature. Texts are sampled by hash.
        shard_size: the approximate number of sampled texts per training task.
    """
    examples = docs.select("text", "lang").filter(
        F.isnotnull("lang") & has_letter("text")
    )
    lang_counts = dict(
        sorted(examples.groupBy("lang").count().limit(MOST_LANGUAGES + 1).collect())
    )
    if len(lang_counts) > MOST_LANGUAGES:
        raise ValueError(f"lang has more than {MOST_LANGUAGES} values")
    state = np.zeros((2, _BUCKETS, len(lang_counts)), np.float32)
    idf = _compute_idf(examples, sum(lang_counts.values()))
    if not lang_counts:
        return LanguageIdentifier((), idf, state[0])
    n_shards = (
        sum(min(count, max_per_language) for count in lang_counts.values())
        // shard_size
        + 1
    )
    is_holdout = F.col("place") % _CALIBRATION_EVERY == 0
    with get_shared_folder(docs.sparkSession).scratch("languages") as scratch:
        sample = saved(
            _sample_per_language(examples, lang_counts, max_per_language),
            "sample",
            scratch,
        )
        # Rehash, because the sampling key skews low for languages with more texts.
        shuffle_key = F.xxhash64("place", "label")
        train_df = sample.filter(~is_holdout).withColumns(
            {"draw": shuffle_key, "shard": F.pmod(shuffle_key, n_shards)}
        )
        for _ in range(epochs):
            state += _train_epoch(train_df, idf, state, ftrl)
        weights = ftrl.weights(*state)
        temperature = _calibrate_temperature(sample.filter(is_holdout), idf, weights)
    return LanguageIdentifier(tuple(lang_counts), idf, weights, temperature)

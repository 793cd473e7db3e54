"""Five-stage pipeline that turns raw documents into an ordered training dataset.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the snapshot directory that also
contains the labels and benchmark tables. A stage reads the full output of the previous stage, and
its result is persisted as Parquet. Every stage preserves its input columns, regardless of their
names, and only the last stage adds columns. Empty input produces empty output.

Run it as ``python corpus_pipeline.py SNAPSHOT TARGET``, or submit this file to a cluster.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywarden.llm.decontamination import find_contamination, remove_spans
from paywarden.llm.language import has_letter, train_language_identifier
from paywarden.llm.mixing import mix_sources
from paywarden.llm.near_duplicates import drop_near_duplicates
from paywarden.llm.quality import MIN_QUALITY_SCORE, train_quality_model
from paywarden.llm.tables import read_table
from paywarden.session import create_session
from paywarden.workspace import saved

# The predicted language must be more probable than all other languages combined.
MIN_LANGUAGE_SCORE = 0.5


def _nest_row(docs: DataFrame) -> DataFrame:
    """Select ``text`` plus a ``row`` struct of all columns, so operators cannot overwrite them."""
    return docs.select(F.struct("*").alias("row"), "text")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents below the quality threshold. Null text is scored as an empty string.

    If no document has a label, there is no training data and the input is returned unchanged.
    """
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    if not model.examples:
        return docs
    return (
        model.score(_nest_row(docs))
        .filter(F.col("score") >= MIN_QUALITY_SCORE)
        .select("row.*")
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out texts that are null, have no letters, or match no corpus language confidently.

    If no document has a language label, every text containing a letter is kept.
    """
    identifier = train_language_identifier(docs)
    if not identifier.languages:
        return docs.filter(has_letter("text"))
    predictions = identifier.predict(_nest_row(docs))
    return predictions.filter(F.col("score") > MIN_LANGUAGE_SCORE).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate cluster.

    Rows with no id or no words are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark spans from those with only a few matches.

    Documents with no matching spans or no text are left unchanged.
    """
    checked_df = find_contamination(
        _nest_row(docs), read_table(spark, sf_dir, "benchmark")
    )
    text = remove_spans(F.col("text"), F.col("spans"))
    length = F.when(F.col("n_hit") > 0, F.length(text)).otherwise(F.col("row.n_chars"))
    overrides = {"text": text, "n_chars": length}
    columns = (
        overrides.get(name, F.col("row")[name]).alias(name) for name in docs.columns
    )
    return checked_df.filter(~F.col("contaminated")).select(*columns)


def interleave_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a ``position`` in the training order, upsampling small sources.

    Schedule columns overwrite input columns of the same name. Null counts as a separate source.
    """
    return mix_sources(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", remove_benchmark_text),
    ("mixing", interleave_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a snapshot's documents, persisting each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Prepare a snapshot's documents for training."
    )
    parser.add_argument(
        "snapshot", help="a folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument(
        "target", help="a new folder for the stream, in order of position"
    )
    args = parser.parse_args()
    training_df = run(create_session("corpus-pipeline"), args.snapshot)
    training_df.orderBy("position").write.parquet(args.target)


if __name__ == "__main__":
    main()

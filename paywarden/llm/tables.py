"""Access to a snapshot's text tables, each stored as ``<name>.parquet`` in one directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paywarden.sources.snapshot import table_path
from paywarden.sources.splits import repartition_if_needed


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the documents, labels, benchmark, embeddings, pages or conversations table."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    return repartition_if_needed(df, path, "doc_id") if name == "documents" else df


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold, which no model may be trained on."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    return fold.eqNullSafe(2).alias("held_out")

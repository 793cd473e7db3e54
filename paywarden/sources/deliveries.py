"""Read and parse files from upstream systems: JSON arrays of payments and master data CSVs.

Neither format is splittable, so the file is the unit of parallelism. A files DataFrame has
``file_name`` and ``content`` columns. It is loaded from a directory (:func:`read_files`) or from
a Parquet archive that stores many small files, one per row.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from paywarden import schemas
from paywarden.functions import csv_text, json_text
from paywarden.functions.rows import evaluate_once
from paywarden.operators.frames import union_all
from paywarden.sources.folders import Folder, input_paths
from paywarden.sources.splits import repartition_if_needed

# Writer artifacts: success markers, checksums and uncommitted task output.
_IGNORED_FILE_PATTERN = re.compile(r"_SUCCESS|_temporary|\..*\.crc")
_MAX_HIDDEN_BYTES = 64 * 2**20


def _is_archive(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True)


def _relative_path(folder: Folder) -> Column:
    """Return ``path`` relative to ``folder``, or the base name if ``folder`` is a single file."""
    depth = len([part for part in folder.qualified().split("/") if part])
    return F.regexp_replace("path", f"^(?:[^/]*/+){{1,{depth}}}", "").alias("file_name")


def _read_hidden_files(folder: Folder) -> list[DataFrame]:
    """Read any hidden files that Spark skips on the driver, failing above a total size limit."""
    rows, total_bytes = [], 0
    for file in folder.hidden_files(unless=_IGNORED_FILE_PATTERN):
        total_bytes += file.size() + len(file.path)
        if total_bytes > _MAX_HIDDEN_BYTES:
            raise ValueError(
                f"rename the files in {folder.path} whose names begin with . or _"
            )
        rows.append((file.path, file.modified(), file.read_bytes()))
    schema = "path string, modificationTime timestamp, content binary"
    return [folder.spark.createDataFrame(rows, schema)] if rows else []


def read_files(spark: SparkSession, path: str, with_empty: bool = False) -> DataFrame:
    """Read each UTF-8 file under a directory as ``file_name``, ``delivered_at`` and ``content``.

    The file name is relative to that directory and may start with ``.`` or ``_``; only writer
    artifacts are skipped. A path ending in ``.parquet`` is read as an archive.
    """
    if _is_archive(path):
        return repartition_if_needed(spark.read.parquet(path), path, "file_name")
    folder = Folder(spark, path)
    visible_df = _read_binary_files(spark, path)
    name_col = _relative_path(folder)
    hidden_dfs = _read_hidden_files(folder)
    files_df = union_all([visible_df, *hidden_dfs]).select(
        name_col,
        F.col("modificationTime").alias("delivered_at"),
        F.col("content").cast("string"),
    )
    if not with_empty:
        return files_df
    empty_files_df = (
        input_paths(visible_df)
        .select(name_col)
        .join(files_df, "file_name", "left_anti")
    )
    return union_all([files_df, empty_files_df.withColumn("content", F.lit(""))])


def read_batch_files(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_files`, but include the zero-byte files left by failed exports."""
    return read_files(spark, path, with_empty=True)


def read_master_files(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_files`, but add an ``entity`` column with each file's subdirectory name."""
    if _is_archive(path):
        return read_files(spark, path)
    root = Folder(spark, path)
    entities = [name for name in root.names() if name in schemas.MASTER_SCHEMAS]
    if not entities:
        raise FileNotFoundError(
            f"{path} has none of the folders {', '.join(schemas.MASTER_SCHEMAS)}"
        )
    return union_all(
        read_files(spark, (root / entity).path).withColumn("entity", F.lit(entity))
        for entity in entities
    )


def parse_batch_files(files_df: DataFrame) -> DataFrame:
    """Add a ``records`` column with each file's parsed payments, or null if it is malformed.

    Parsing is all-or-nothing per file. A valid file is one complete JSON array of objects whose
    amounts and booleans have the correct types. Missing fields are null.
    """
    records = F.col("records")
    parsed_df = json_text.with_parsed_json(
        files_df, "records", F.col("content"), ArrayType(schemas.PAYMENT)
    )
    return parsed_df.withColumn(
        "records", F.when(F.forall(records, F.isnotnull), records)
    )


def extract_batch_records(files_df: DataFrame) -> DataFrame:
    """Explode valid batch files into one row per record, with the sixteen payment fields."""
    # explode_outer stops the optimizer from inferring a filter that evaluates each array again.
    exploded_df = parse_batch_files(files_df).select(
        F.explode_outer("records").alias("record")
    )
    return exploded_df.filter(F.col("record").isNotNull()).select("record.*")


def parse_master_records(files_df: DataFrame, entity: str) -> DataFrame:
    """Parse the CSV files of one master table into typed records, without deduplicating.

    Other input columns are passed through, and ``position`` is the 1-based record index per file.
    Empty, missing and unparseable fields are null; extra fields and empty lines are ignored.
    """
    schema = schemas.MASTER_SCHEMAS[entity]
    passthrough_cols = [name for name in files_df.columns if name != "content"]
    records = F.posexplode(csv_text.split_records(F.col("content"))).alias(
        "position", "record"
    )
    typed_cols = [
        csv_text.cast_field(
            csv_text.unquote_field(F.get("fields", index)), field.dataType
        ).alias(field.name)
        for index, field in enumerate(schema)
    ]
    return (
        files_df.select(*passthrough_cols, records)
        .filter(F.col("position") > 0)
        .withColumn("fields", evaluate_once(csv_text.split_fields(F.col("record"))))
        .select(*passthrough_cols, "position", *typed_cols)
    )

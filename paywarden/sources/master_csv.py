"""Read and write master tables as directories of CSV files with headers."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paywarden import schemas
from paywarden.functions import csv_text
from paywarden.sources.deliveries import parse_master_records, read_files
from paywarden.sources.folders import Folder

# Quoted line breaks make a CSV file unsplittable, so cap the size of each exported file.
RECORDS_PER_FILE = 250_000
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROWS_PER_TASK = 2**33


def read_master_csv(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """Read a master table from a UTF-8 CSV file or directory, with LF or CRLF line endings."""
    return parse_master_records(read_files(spark, path), entity).select(
        *schemas.MASTER_SCHEMAS[entity].names
    )


def write_csv(
    df: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE
) -> int:
    """Overwrite an export with UTF-8 CSV files (header, CRLF endings) and return the row count.

    Empty input leaves the previous export unchanged. Lines are formatted manually because Spark's
    CSV writer, when configured for CRLF, also converts every line feed inside a value to CRLF.
    """
    if df.isEmpty():
        return 0
    record = csv_text.format_record(map(F.col, df.columns))
    is_first_in_file = (
        F.monotonically_increasing_id() % _ROWS_PER_TASK % records_per_file == 0
    )
    header = F.when(
        is_first_in_file, ",".join(df.columns) + csv_text.LINE_END
    ).otherwise("")
    # Calling observe first also ensures that row IDs are assigned by the writing task. For a
    # local relation, the optimizer would otherwise assign them all as a single partition.
    observation = Observation()
    lines_df = df.observe(observation, F.count("*").alias("rows")).select(
        F.concat(header, record)
    )
    writer = lines_df.write.mode("overwrite").option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(path, lineSep=csv_text.LINE_END)
    Folder(df.sparkSession, path).change_extension(".txt", ".csv")
    return observation.get["rows"]

"""Register data lake directories as external tables in the Spark catalog."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywarden import schemas
from paywarden.functions.json_text import STANDARD_JSON_OPTIONS
from paywarden.operators.frames import union_all
from paywarden.session import overridden
from paywarden.sources.folders import Folder
from paywarden.sources.lake import has_day_partitions

# Schema, file format and reader options for each lake area.
AREAS = {
    "raw": (schemas.RAW, "json", STANDARD_JSON_OPTIONS),
    "processed": (schemas.PROCESSED, "parquet", {}),
    "features": (schemas.FEATURES, "parquet", {}),
}

# If Spark finds the landing job's file sink metadata log during CREATE TABLE, it discards the
# declared schema and partitioning. Reads of the table still use the log.
_IGNORE_SINK_METADATA_CONF = {
    "spark.sql.streaming.fileStreamSink.ignoreMetadata": "true"
}


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, by default in the session's warehouse directory."""
    clause = (
        f"LOCATION {_quote_literal(Folder(spark, location).qualified())}"
        if location
        else ""
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} {clause}")


@dataclass(frozen=True)
class CatalogTable:
    """A catalog table identified by database and table name."""

    spark: SparkSession
    database: str
    table: str

    @property
    def name(self) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(self.table)}"

    def register(self, area: str, path: str) -> "CatalogTable":
        """Register the directory of one of the ``AREAS`` as this table and recover its partitions.

        Registering the same directory again only refreshes the partition list.
        """
        folder = Folder(self.spark, path).existing()
        if not has_day_partitions(folder) and any(
            name[0] not in "._" for name in folder.names()
        ):
            raise ValueError(
                f"{path} holds no year= folders, and would read as an empty table"
            )
        location = folder.qualified()
        create_database(self.spark, self.database)
        if not self.spark.catalog.tableExists(self.name):
            self._create(area, location)
        elif self.location() != location:
            raise ValueError(f"{self.name} is already registered at {self.location()}")
        self.add_new_days()
        return self

    def _create(self, area: str, location: str) -> None:
        schema, file_format, options = AREAS[area]
        options = options | {"path": location}
        sql_options = (
            f"{key} {_quote_literal(value)}" for key, value in options.items()
        )
        with overridden(self.spark, _IGNORE_SINK_METADATA_CONF):
            self.spark.sql(
                f"CREATE TABLE {self.name} ({schema.toDDL()}) USING {file_format} "
                f"OPTIONS ({', '.join(sql_options)}) PARTITIONED BY ({', '.join(schemas.ARRIVAL_DAY_COLUMNS)})"
            )

    def add_new_days(self) -> None:
        """Discover day partitions and files written since the last refresh."""
        self.spark.catalog.recoverPartitions(self.name)

    def location(self) -> str:
        details_df = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}")
        location_row = details_df.filter(F.col("col_name") == "Location").first()
        if location_row is None:
            raise ValueError(f"{self.name} is not stored in a folder")
        return Folder(self.spark, location_row["data_type"]).qualified()

    def read(self) -> DataFrame:
        return self.spark.table(self.name)


def count_rows_by_day(*tables: CatalogTable) -> DataFrame:
    """Count rows, distinct IDs and non-null timestamps per table and arrival day.

    Partitions are refreshed first, so newly written days are included.
    """
    for table in tables:
        table.add_new_days()
    return union_all(
        table.read()
        .groupBy(F.lit(table.table).alias("table_name"), *schemas.ARRIVAL_DAY_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("transaction_id").alias("id_count"),
            F.count("transaction_ts").alias("timed_count"),
        )
        for table in tables
    )

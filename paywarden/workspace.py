"""Materialize intermediate tables in the cluster's shared directory.

Results that are reused across steps or iterations are written as Parquet under
``spark.checkpoint.dir``. This truncates lineage, survives executor loss, and gives the optimizer
accurate size statistics, so a table is broadcast only if it is under the session's threshold.
"""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from paywarden.session import is_local_mode
from paywarden.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the session's checkpoint directory. It may be left unset only in local mode."""
    path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return Folder(spark, path)
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="paywarden-"))
    return Folder(spark, spark.sparkContext.getCheckpointDir())


def new_work_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path in the shared directory."""
    return (get_shared_folder(spark) / f"{label}-{uuid.uuid4().hex}").path


def saved(rows: DataFrame, label: str, within: Folder | None = None) -> DataFrame:
    """Write ``rows`` as Parquet under ``within`` or the shared directory, and read it back."""
    spark = rows.sparkSession
    path = (within / label).path if within else new_work_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def saved_with(
    rows: DataFrame, figure: Column, label: str, within: Folder | None = None
) -> tuple[DataFrame, Any]:
    """Like :func:`saved`, but also return the aggregate ``figure``, observed during the write."""
    observation = Observation()
    saved_df = saved(rows.observe(observation, figure.alias("figure")), label, within)
    return saved_df, observation.get["figure"]

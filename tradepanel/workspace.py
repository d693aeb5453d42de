"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tradepanel.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The application's own folder under `spark.checkpoint.dir`.

    A local session without the setting gets a temporary folder. A cluster must name one,
    because a folder on one machine is invisible to the others.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or not files.is_within(
            spark, current_dir, configured_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tradepanel-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for the tables and state of a one-off run."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to reliable storage and return the checkpointed DataFrame."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()

"""Intermediate tables on the cluster's shared storage, where they survive executor loss."""

import re
import tempfile
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from wardveil.errors import MissingSettingError
from wardveil.sources.locations import Location, RunDirectory

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="wardveil-")


def get_shared_dir(spark: SparkSession) -> Location:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise MissingSettingError(
                f"set {SHARED_DIR_CONF_KEY} to a folder that executors share"
            )
        path = f"file://{_get_local_temp_dir()}"
    return Location(spark, path)


class Scratch:
    """Temporary storage for the intermediate tables of one run.

    The tables may contain unmasked PII, so they are deleted when the ``with`` block exits. Without
    a ``with`` block they remain until the application exits, so a function can return DataFrames
    backed by them.
    """

    def __init__(self, spark: SparkSession):
        self._folder = RunDirectory(get_shared_dir(spark), "wardveil")
        self._folder.remove_at_exit()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def path(self, prefix: str) -> str:
        """Return a unique, unused path in the scratch directory."""
        return RunDirectory(self._folder.location, prefix).location.path

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame as Parquet and read it back to truncate its lineage.

        Unlike a checkpoint, a Parquet table supports column pruning and has size statistics, which
        Spark uses to choose downstream join strategies.
        """
        path = self.path("table")
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

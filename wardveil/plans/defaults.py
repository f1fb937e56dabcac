"""Defaults used by the ``queries`` modules when only a source directory is given.

Jobs have no such defaults: the run date, secret and target must be passed explicitly.
"""

from datetime import date

from pyspark.sql import SparkSession

from wardveil.sources.scratch import Scratch

TODAY = date(2022, 9, 15)

# Makes previews reproducible. It is public, so anyone can reverse a date shift made with it.
PREVIEW_SECRET = "preview"


def preview_target(spark: SparkSession) -> str:
    """Return a new path in the shared scratch directory, which is deleted on application exit."""
    return Scratch(spark).path("preview")

"""Jobs that turn raw text into training data for language models.

A *corpus* is a DataFrame with the columns ``doc_id`` and ``text``. Both may contain duplicates
and nulls, and additional columns may have any name. Nothing else in the library depends on this
package.
"""

import sys
from importlib.resources import files

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def load_reference_sql(name: str) -> str:
    """Load a query's DuckDB reference SQL, e.g. ``load_reference_sql("repeated_passages")``."""
    return (files(__name__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")

"""Tables that a running job writes to the shared folder and reads again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarterline.session import fresh_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once and read it back, so later steps neither recompute nor depend on it.

    The files lie under ``spark.checkpoint.dir``, which all executors share, and stay there for
    the session's results that still read them.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

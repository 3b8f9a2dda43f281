"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerrisk.config import run_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Writes ``frame`` to a new folder that all executors share and reads it back.

    Later steps then neither recompute the rows nor depend on the executors
    that made them.
    """
    path = run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)

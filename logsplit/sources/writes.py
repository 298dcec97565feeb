"""Session settings that hold for one write."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Folders that a write task has files open in at a time: enough for the topics or tables of the splitter.
OPEN_FILES = 8

_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Give the session a setting for a while."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


@contextmanager
def open_files(spark: SparkSession, count: int) -> Iterator[None]:
    """Let each write task keep this many files open, or more if the session says so.

    A task then streams its rows straight out. With fewer files than folders it would
    first sort all its rows by folder, in memory that grows with its share of the input.
    """
    kept = max(count, int(spark.conf.get(_WRITERS_CONF, None) or 0))
    with session_setting(spark, _WRITERS_CONF, str(kept)):
        yield

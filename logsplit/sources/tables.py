"""Load the job's tables from a folder of Parquet files.

A data folder holds ``raw_log.parquet`` (the message envelope),
``offset_ledger.parquet`` (saved read positions) and ``channels.parquet``
(topic configuration). Reads are lazy, so filters and column selections of
the caller reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_LOG = "raw_log"
OFFSET_LEDGER = "offset_ledger"
CHANNELS = "channels"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW_LOG)


def offset_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, OFFSET_LEDGER)


def channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CHANNELS)

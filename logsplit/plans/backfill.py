"""Split stored messages in one pass into five typed tables and a rejects table.

Each record yields its rows for all six outputs at once: an array of rows
tagged with their output name, unnested with ``inline``. The rows share one
column set (the union of the outputs' columns, absent ones null) and are
written once, partitioned by ``output``. The messages are read and parsed a
single time, nothing is cached and nothing is shuffled. Each table is one
output folder; ``read_output`` reads it back with exactly its own columns,
pruning the other folders and columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsplit.operators import decode, split
from logsplit.plans.split_jobs import INPUT_TOPIC
from logsplit.plans.workspace import new_workspace
from logsplit.schemas import ENVELOPE, LONG_COLUMNS, OUTPUT_COLUMNS
from logsplit.sources import tables
from logsplit.sources.sinks import path_exists
from logsplit.sources.topics import read_topic
from logsplit.sources.writes import open_files

# Output tables of a backfill, in the order they are reported.
BACKFILL_OUTPUTS = ["page", "display", "action", "start", "error", "rejected"]

REJECT_COLUMNS = ["topic", "partition", "offset", "key", "value", "reason"]

_TYPES = {f.name: f.dataType for f in ENVELOPE.fields}


def output_columns(name: str) -> list[str]:
    return REJECT_COLUMNS if name == "rejected" else OUTPUT_COLUMNS[name]


def _type(column: str) -> T.DataType:
    if column in LONG_COLUMNS:
        return T.LongType()
    return _TYPES.get(column, T.StringType())


def _union_columns() -> list[str]:
    seen: list[str] = []
    for name in BACKFILL_OUTPUTS:
        for c in output_columns(name):
            if c not in seen:
                seen.append(c)
    return seen


UNION_COLUMNS = _union_columns()

# What the six outputs are stored as. A read names it: outputs without rows have no files to tell.
STORED = T.StructType([T.StructField(c, _type(c)) for c in [*UNION_COLUMNS, "output"]])


def _padded(name: str, row: Column) -> Column:
    """A row of one output widened to the shared column set."""
    own = set(output_columns(name))
    fields = [F.lit(name).alias("output")]
    for c in UNION_COLUMNS:
        value = row.getField(c) if c in own else F.lit(None).cast(_type(c))
        fields.append(value.cast(_type(c)).alias(c))
    return F.struct(*fields)


def all_output_rows(records: DataFrame, keep: Sequence[Column] = ()) -> DataFrame:
    """Every row of the six outputs of a batch of records, tagged with ``output``.

    ``keep`` are record columns to carry along.

    A rejected record adds to no typed table: typed rows come from valid
    records only, and an error record gives only its error row.
    """
    valid = F.col("reason").isNull()
    is_err = F.col("has_err")
    page_side = valid & ~is_err & F.col("has_page")
    reject_row = F.struct(*[F.col(c).alias(c) for c in REJECT_COLUMNS])
    parts = [
        F.when(page_side, F.array(_padded("page", split.page_row()))),
        F.when(page_side, F.transform("displays", lambda d: _padded("display", split.display_row(d)))),
        F.when(page_side, F.transform("actions", lambda a: _padded("action", split.action_row(a)))),
        F.when(valid & ~is_err & F.col("has_start"), F.array(_padded("start", split.start_row()))),
        F.when(valid & is_err, F.array(_padded("error", F.struct(F.col("err").alias("err"))))),
        F.when(~valid, F.array(_padded("rejected", reject_row))),
    ]
    element = T.StructType(
        [T.StructField("output", T.StringType())] + [T.StructField(c, _type(c)) for c in UNION_COLUMNS]
    )
    empty = F.array().cast(T.ArrayType(element))
    # concat is null when any part is null, so absent parts become empty arrays.
    return records.select(*keep, F.inline(F.concat(*[F.coalesce(p, empty) for p in parts])))


def write_outputs(records: DataFrame, out_dir: str) -> None:
    """Write all six outputs in one pass, replacing an earlier backfill in ``out_dir``.

    The outputs are a fixed six, so each write task may keep one open file
    per output instead of sorting its rows by ``output`` first; a large task
    then streams its rows straight out rather than spilling a sort. The
    session setting is raised to six for this write only, and a higher value
    already set is kept.
    """
    with open_files(records.sparkSession, len(BACKFILL_OUTPUTS)):
        rows = all_output_rows(records).write.mode("overwrite").option("compression", "zstd")
        rows.partitionBy("output").parquet(out_dir)


def read_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """One output table of a backfill, with exactly its own columns."""
    return read_outputs(spark, out_dir).where(F.col("output") == F.lit(name)).select(*output_columns(name))


def read_outputs(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows of all outputs, tagged with ``output``; none when nothing was written."""
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], STORED)
    return spark.read.schema(STORED).parquet(out_dir).select(*STORED.names)


def output_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows per output table, 0 for an output with no rows.

    Counting groups on the partition column only, so the scan reads no data
    columns.
    """
    names = spark.createDataFrame([(n, i) for i, n in enumerate(BACKFILL_OUTPUTS)], "output STRING, _i INT")
    counts = read_outputs(spark, out_dir).groupBy("output").agg(F.count("*").alias("_n"))
    return (
        names.join(counts, "output", "left")
        .orderBy("_i")
        .select("output", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("rows"))
    )


def backfill(spark: SparkSession, messages: DataFrame, out_dir: str) -> DataFrame:
    """Split ``messages`` into the six tables under ``out_dir``; rows written per table."""
    write_outputs(decode.decode_records(messages), out_dir)
    return output_counts(spark, out_dir)


def backfill_log_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Backfill every stored message of the input topic; the ledger is not touched."""
    target = out_dir or new_workspace(spark, "backfill_log_split")
    messages = read_topic(tables.raw_log(spark, data_dir), INPUT_TOPIC)
    return backfill(spark, messages, target)

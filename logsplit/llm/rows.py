"""Run a Python function over Arrow batches, passing the other columns through."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Compute = Callable[[pa.RecordBatch], Sequence]


def add_columns(frame: DataFrame, keep: list[str], start: Callable[[], Compute], added: str) -> DataFrame:
    """``keep`` columns as they are, then those that the function computes.

    ``start`` is called once per task and returns the function, which takes a
    batch and returns the values of each column of ``added`` (a DDL string).
    """
    fields = StructType.fromDDL(added)
    types = to_arrow_schema(fields).types
    names = [*keep, *fields.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            new = [pa.array(values, kind) for values, kind in zip(compute(batch), types, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in keep), *new], names)

    return frame.mapInArrow(run, StructType([*frame.select(*keep).schema.fields, *fields.fields]))


def set_aside(docs: DataFrame, used: list[str]) -> tuple[DataFrame, list[Column]]:
    """The columns that an operator doesn't use under neutral names, and what gives all columns back.

    Whatever the operator adds then has a name of its own.
    """
    names = {name: name if name in used else f"aside_{at}" for at, name in enumerate(docs.columns)}
    return docs.toDF(*names.values()), [F.col(plain).alias(name) for name, plain in names.items()]


def texts(batch: pa.RecordBatch) -> list[str | None]:
    return batch.column("text").to_pylist()


def written(frame: DataFrame, path: str) -> DataFrame:
    """Write the rows as Parquet and read them back, which cuts the lineage."""
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def new_folder(spark: SparkSession, job: str) -> str:
    """A new folder name for one run, in the shared folder that the session names."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at storage that all executors share")
    return posixpath.join(root, "corpus", f"{job}-{uuid.uuid4().hex}")

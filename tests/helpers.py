import json
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from logsplit.schemas import ENVELOPE


def envelope_of(spark: SparkSession, values, topic="app_log", partition=0, start=0) -> DataFrame:
    """An envelope DataFrame holding the given message values at consecutive offsets."""
    import datetime

    ts = datetime.datetime(2026, 3, 2, 0, 0, 0)
    rows = [(topic, partition, start + i, None, v, ts) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE)


def rows_of(df: DataFrame):
    return [tuple(r) for r in df.collect()]


def multiset(rows):
    return Counter(rows)


def parsed_json_multiset(rows, value_index=-1):
    """Rows with their JSON value parsed and re-serialized with sorted keys."""
    out = []
    for r in rows:
        r = list(r)
        v = r[value_index]
        r[value_index] = None if v is None else json.dumps(json.loads(v), sort_keys=True)
        out.append(tuple(r))
    return Counter(out)

"""Keyed messages of one large partition are written by several tasks."""

from pyspark.sql import functions as F

from logsplit.sources.sinks import KeyedFileSink
from logsplit.sources.writes import session_setting


def test_a_large_partition_is_spread_over_tasks_where_streams_turn_adaptive_execution_off(spark, scratch):
    counts = spark.createDataFrame([("page", 1)], "topic string, partition_count int")
    text = F.sha2(F.col("id").cast("string"), 256)  # made-up messages
    messages = spark.range(0, 20_000, 1, 8).select(F.lit("page").alias("topic"), F.lit("k").alias("key"), text.alias("value"))
    sink = KeyedFileSink(f"{scratch}/out", counts)
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"), session_setting(spark, size, "200k"):
        sink.write(messages, 0)
        assert spark.conf.get("spark.sql.adaptive.enabled") == "false"
    written = sink.read(spark)
    assert written.count() == 20_000 and written.select(F.input_file_name()).distinct().count() > 1

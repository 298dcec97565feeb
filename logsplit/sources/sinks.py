"""Publish routed messages: to Kafka topics, or to a folder with one subfolder per topic.

File sinks write one micro-batch at a time with dynamic partition overwrite,
keyed by the batch id: writing a batch again (a replay after a failure)
replaces that batch's files instead of adding copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsplit.sources.merges import MergedBatches, last_finished_batch
from logsplit.sources.writes import OPEN_FILES, open_files, session_setting

BATCH_COLUMN = "batch_id"


def write_batch_files(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one batch under ``path``, replacing whatever that batch wrote before."""
    with open_files(df.sparkSession, OPEN_FILES):
        (
            df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "zstd")
            .partitionBy(*(partition_by or []), BATCH_COLUMN)
            .parquet(path)
        )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_batch_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Everything written by ``write_batch_files``, without the batch id.

    The schema is given, so that a topic named ``007`` stays a string and a
    sink that received no rows reads as empty.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


KEYED_MESSAGE_SCHEMA = T.StructType([*MESSAGE_SCHEMA, T.StructField("partition", T.IntegerType())])

REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


class FileMessageSink:
    """Messages in a folder partitioned by topic, one batch-id subfolder per batch.

    ``merge`` gathers the small files of finished batches in larger ones, from time to time.
    """

    def __init__(self, path: str):
        self.path = path

    def write(self, messages: DataFrame, batch_id: int) -> None:
        cols = ["topic", "value"] + (["key"] if "key" in messages.columns else [])
        write_batch_files(messages.select(*cols), self.path, batch_id, ["topic"])

    def read(self, spark: SparkSession) -> DataFrame:
        return self.merged(spark).read()

    def merged(self, spark: SparkSession) -> MergedBatches:
        return MergedBatches(spark, self.path, MESSAGE_SCHEMA, BATCH_COLUMN)

    def merge(self, spark: SparkSession, checkpoint: str) -> None:
        """Merge the files of all batches that the stream with this checkpoint has finished."""
        self.merged(spark).merge(last_finished_batch(spark, checkpoint))


def kafka_sink_options(bootstrap_servers: str) -> dict[str, str]:
    """Producer settings of the splitter: full acknowledgement, idempotent producer."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
    }


class KafkaMessageSink:
    """Messages published to their Kafka topics (needs Spark's Kafka connector).

    A replayed batch is published again: Kafka output is at least once, since
    producer idempotence does not span a replay.
    """

    def __init__(self, bootstrap_servers: str):
        self.options = kafka_sink_options(bootstrap_servers)

    def write(self, messages: DataFrame, batch_id: int) -> None:
        cols = ["topic", "value"] + (["key"] if "key" in messages.columns else [])
        messages.select(*cols).write.format("kafka").options(**self.options).save()


def keyed_partition(key: Column, value: Column, partition_count: Column) -> Column:
    """Output partition of a keyed message: equal keys share one partition.

    Keyless messages are spread by their value.
    """
    spread_by = F.when(key.isNotNull(), F.hash(key)).otherwise(F.hash(value))
    return F.pmod(spread_by, partition_count).cast("int")


def write_keyed_files(messages: DataFrame, partition_counts: DataFrame, path: str, batch_id: int) -> None:
    """Write keyed messages into ``topic=/partition=`` folders.

    ``partition_counts`` holds ``topic, partition_count`` of the output
    topics. Messages are first dealt out by topic and partition, with large ones
    spread over several tasks, so that the number of files stays bounded. Spark
    does that with adaptive execution only, which it turns off in streams.
    """
    counts = partition_counts.select("topic", "partition_count")
    placed = messages.join(counts, "topic").select(
        "topic",
        "key",
        "value",
        keyed_partition(F.col("key"), F.col("value"), F.col("partition_count")).alias("partition"),
    )
    with session_setting(messages.sparkSession, "spark.sql.adaptive.enabled", "true"):
        write_batch_files(placed.hint("rebalance", "topic", "partition"), path, batch_id, ["topic", "partition"])


class KeyedFileSink:
    """Keyed messages in ``topic=/partition=`` folders.

    ``partition_counts`` holds ``topic, partition_count``. It is stored beside the
    messages at the first write and read back afterwards: a key keeps its partition
    over all batches and restarts, even if the configuration changes.
    """

    def __init__(self, path: str, partition_counts: DataFrame):
        self.path, self._counts = path, partition_counts

    def write(self, messages: DataFrame, batch_id: int) -> None:
        spark, pinned = messages.sparkSession, f"{self.path}_partitions"
        if not path_exists(spark, f"{pinned}/_SUCCESS"):
            self._counts.coalesce(1).write.mode("overwrite").parquet(pinned)
        write_keyed_files(messages, spark.read.schema(self._counts.schema).parquet(pinned), self.path, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_batch_files(spark, self.path, KEYED_MESSAGE_SCHEMA).select("topic", "key", "value", "partition")

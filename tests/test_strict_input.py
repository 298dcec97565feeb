"""Only whole JSON objects are accepted, and jobs that write cope with odd and missing input."""

import json

import pytest
from pyspark.sql import functions as F

from logsplit.operators.decode import decode_records, reasons
from logsplit.functions.time import utc_date_of_millis
from logsplit.operators.ledger import bits_below
from logsplit.operators.reports import unknown_keys
from logsplit.plans import backfill, publish, split_jobs
from logsplit.sources.sinks import FileMessageSink
from logsplit.sources.tables import table_path
from logsplit.streaming import jobs as stream_jobs

GOOD = '{"common":{"mid":"m"},"start":{"entry":"icon"},"ts":1}'


@pytest.mark.parametrize("single_parse", [True, False])
def test_text_around_or_after_the_object_is_malformed(spark, single_parse):
    # Deliberately corrupted messages, made up for the test.
    bad = [f"{GOOD} trailing", f"{GOOD}{GOOD}", f"{GOOD},{GOOD}", GOOD.replace('"', "'"), f"{GOOD} ]}} x",
           '{"common":{"mid":"m"},"ts":NaN}', "", "[]", f"[{GOOD}]", "5", None]
    rows = [("t", 0, at, None, text) for at, text in enumerate([GOOD, f" {GOOD}\n", *bad])]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset long, key string, value string")
    found = {row["offset"]: row["reason"] for row in reasons(decode_records(messages, single_parse)).collect()}
    assert found == {0: None, 1: None, **{at + 2: "malformed_json" for at in range(len(bad))}}


@pytest.mark.parametrize("single_parse", [True, False])
def test_numbers_read_as_they_are_written(spark, single_parse):
    # Messages made up for the test; the long one would overflow a recursive pattern match.
    long_text = 'say \\"1.50\\", -2.0 ' * 50_000
    texts = [
        '{"common":{"vc":8.10,"uid":-1.50e+2,"md":"a: 1.50, \\"2.0"},"page":{"during_time":7.90},"ts":1.0}',
        '{"common":{"vc":8.10},"err":{"code":1.5,"n":2}}',
        '{"common":{"vc":8.10,"md":"' + long_text + '"},"start":{},"ts":2}',
        '{"common":{"vc":08.10},"ts":1}',
    ]
    rows = [("t", 0, at, None, text) for at, text in enumerate(texts)]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset long, key string, value string")
    found = {row["offset"]: row for row in decode_records(messages, single_parse).collect()}
    assert found[0]["reason"] is None
    assert (found[0]["common"]["vc"], found[0]["common"]["uid"]) == ("8.10", "-1.50e+2")
    assert (found[0]["common"]["md"], found[0]["page"]["during_time"]) == ('a: 1.50, "2.0', "7.90")
    assert found[1]["err"] == '{"code":1.5,"n":2}' and found[1]["common"]["vc"] == "8.10"
    assert found[2]["common"]["vc"] == "8.10" and found[2]["common"]["md"] == long_text.replace("\\", "")
    assert found[3]["reason"] == "malformed_json"


def test_bits_are_counted_up_to_any_position(spark):
    bits = {0, 7, 8, 9, 31, 4_000, 32_767}
    bitmap = spark.createDataFrame([(bit,) for bit in bits], "bit long").agg(F.bitmap_construct_agg("bit").alias("bits"))
    ends = [0, 1, 7, 8, 9, 10, 32, 4_001, 32_767, 32_768]
    row = bitmap.select(*[bits_below(F.col("bits"), F.lit(end)).alias(str(end)) for end in ends]).first()
    assert [row[str(end)] for end in ends] == [sum(bit < end for bit in bits) for end in ends]


def test_times_beyond_the_range_of_dates_are_null(spark):
    assert spark.range(1).select(utc_date_of_millis(F.lit(1_772_409_600_000_000_000))).first()[0] is None


def test_numeric_topic_names_stay_strings(spark, scratch):
    sink = FileMessageSink(f"{scratch}/messages")
    sink.write(spark.createDataFrame([("007", "x")], "topic string, value string"), 0)
    assert [tuple(row) for row in sink.read(spark).collect()] == [("007", None, "x")]


@pytest.fixture(scope="module")
def quiet_dir(spark, sf_small):
    """The tables of a folder whose input topic has no rows."""
    from logsplit.plans.workspace import new_workspace

    folder = new_workspace(spark, "tests")
    for name in ("raw_log", "offset_ledger", "channels"):
        rows = spark.read.parquet(table_path(sf_small, name))
        (rows.limit(0) if name == "raw_log" else rows).write.parquet(table_path(folder, name))
    return folder


@pytest.mark.parametrize(
    "job",
    [
        publish.write_topic,
        publish.write_topic_keyed,
        split_jobs.quarantine_log_split,
        stream_jobs.stream_typed_tables,
        stream_jobs.route_counts_per_minute,
        stream_jobs.route_logs_to_files_stream,
        stream_jobs.stream_dedup_positions,
        stream_jobs.run_log_splitter,
    ],
)
def test_jobs_that_write_return_nothing_for_a_topic_without_rows(spark, quiet_dir, job):
    assert job(spark, quiet_dir).collect() == []


def test_reports_of_a_topic_without_rows_count_zero(spark, quiet_dir):
    assert {row["output"]: row["rows"] for row in backfill.backfill_log_split(spark, quiet_dir).collect()} == dict.fromkeys(
        backfill.BACKFILL_OUTPUTS, 0
    )
    [row] = stream_jobs.fail_on_invalid(spark, quiet_dir).collect()
    assert (row["failed"], row["published_messages"], row["positions_saved"]) == (False, 0, 0)


@pytest.mark.parametrize("single_parse", [True, False])
def test_sections_given_as_strings_are_read_strictly(spark, single_parse):
    # Messages made up for the test: a section as a string holding JSON.
    def message(common='{"mid":"m","vc":1.50}', displays='[{"order":2.0}]'):
        return json.dumps({"common": common, "page": {}, "displays": displays, "ts": 1})

    texts = [message(), message("{'mid':'m'}"), message('{"mid":"m"} x'), message("5"), message(displays="[] x"), message(displays="{}")]
    rows = [("t", 0, at, None, text) for at, text in enumerate(texts)]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset long, key string, value string")
    found = {row["offset"]: row for row in decode_records(messages, single_parse).collect()}
    assert (found[0]["reason"], found[0]["common"]["vc"], found[0]["displays"][0]["order"]) == (None, "1.50", "2.0")
    assert [found[at]["reason"] for at in range(1, len(texts))] == ["bad_section"] * 5


def test_unknown_keys_count_whole_objects_only(spark):
    rows = [(text,) for text in ['{"new":1}', '{"new":1} x', "{'new':1}", "[]", None]]
    found = unknown_keys(spark.createDataFrame(rows, "value string"))
    assert [tuple(row) for row in found.collect()] == [("top", "new", 1)]

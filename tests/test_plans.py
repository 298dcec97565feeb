"""Physical plan shape of the hot paths: one scan, one parse, no shuffle, no Python."""

import re

from logsplit.plans import ledger_jobs, split_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# The one parse every message takes: the whole text into nested structs.
_RECORD = r"from_json\(StructField\(values,ArrayType\(StructType\(StructField\(err,StringType,true\),\s*StructField\(common,"
WHOLE_PARSE = rf"explode\(array\({_RECORD}StructType\("
# The section-by-section parse, taken only when the whole parse failed.
FALLBACK_PARSE = rf"CASE WHEN isnull\(_whole#\d+\) THEN {_RECORD}StringType,"


def _parses_once(plan: str) -> bool:
    return (
        len(re.findall(WHOLE_PARSE, plan)) == 1
        and len(re.findall(FALLBACK_PARSE, plan)) == 1
        and len(re.findall(_RECORD, plan)) == 2
    )


def test_router_parses_once_and_never_shuffles(spark, sf_mid):
    plan = _plan(split_jobs.route_logs(spark, sf_mid))
    assert plan.count("FileScan parquet") == 1
    assert _parses_once(plan)
    assert "Exchange" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_typed_output_filters_stay_above_the_parse(spark, sf_mid):
    plan = _plan(split_jobs.display_logs(spark, sf_mid))
    assert _parses_once(plan)
    assert "Exchange" not in plan


def test_scan_reads_only_needed_columns_and_pushes_the_topic_filter(spark, sf_mid):
    plan = _plan(split_jobs.page_logs(spark, sf_mid))
    read = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert read == "struct<topic:string,value:string>"
    assert "EqualTo(topic,app_log)" in plan


def test_top_keys_ranks_without_a_global_sort(spark, sf_mid):
    plan = _plan(ledger_jobs.top_keys(spark, sf_mid))
    assert "TakeOrderedAndProject" in plan


def test_ledger_backlog_does_not_shuffle_message_positions(spark, sf_mid):
    plan = _plan(ledger_jobs.consumer_lag(spark, sf_mid))
    assert "bitmap_construct_agg" in plan

"""Tasks that write into several folders stream their rows out, and don't sort them by folder first."""

import pytest
from pyspark.sql import DataFrameWriter

from logsplit.plans import ledger_jobs, publish, repair, split_jobs
from logsplit.streaming import jobs as stream_jobs
from logsplit.schemas import ROUTES

WRITERS = "spark.sql.maxConcurrentOutputFileWriters"

JOBS = [
    stream_jobs.stream_typed_tables,
    ledger_jobs.save_offsets,
    publish.write_topic,
    repair.repair_rejected_logs,
    stream_jobs.route_logs_to_files_stream,
    split_jobs.quarantine_log_split,
    stream_jobs.rewind_and_replay,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_task_may_keep_a_file_open_for_each_folder(spark, sf_small, monkeypatch, job):
    kept_open, partition_by = [], DataFrameWriter.partitionBy

    def noted(writer, *columns):
        if columns:
            kept_open.append(int(writer._spark.conf.get(WRITERS, "0")))
        return partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", noted)
    before = spark.conf.get(WRITERS, None)
    job(spark, sf_small)
    assert kept_open and min(kept_open) > len(ROUTES)
    assert spark.conf.get(WRITERS, None) == before

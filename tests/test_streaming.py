"""Test that streaming jobs match their batch results despite out-of-order input and restarts."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tablewright.filesystem import exists
from tablewright.queries.catalogue import discover_queries
from tablewright.scratch import materialize
from tablewright.sources import schemas
from tablewright.sources.data_folder import table_path
from tablewright.sources.stored_tables import AppendTable, VersionedTable
from tablewright.streaming import countries, health, jobs, logs, orders
from tablewright.streaming.batches import load_batches, read_stream
from tablewright.streaming.replay import replay_as_stream
from tests.compare import assert_matches_sql, assert_same_rows, rows
from tests.tables import write_parquet

STREAMS = {
    "stream_log_ingest": (logs.ingest, [schemas.SERVER_LOGS]),
    "stream_endpoint_monitor": (logs.monitor_endpoints, [schemas.SERVER_LOGS]),
    "stream_user_sessions": (logs.track_sessions, [schemas.SERVER_LOGS]),
    "stream_customer_totals": (orders.track_customer_totals, [schemas.SHOP_ORDERS]),
    "stream_countries_refresh": (countries.refresh_countries, [schemas.LANDED_RECORDS]),
    "stream_health_intake_join": (
        health.match_intakes,
        [schemas.USER_HEALTH, schemas.SUPPLEMENT_USAGE],
    ),
}


def write_shuffled_files(source_path: str, output_dir, files: int = 3) -> None:
    source = pq.read_table(source_path)
    row_indices = random.Random(6).sample(range(source.num_rows), source.num_rows)
    output_dir.mkdir()
    for index in range(files):
        pq.write_table(
            source.take(row_indices[index::files]), output_dir / f"{index}.parquet"
        )


def fail_before_second_batch_commit(patch) -> None:
    """Inject a failure after the second micro-batch is written but before Spark commits it."""

    def inject_failure(write):
        def write_then_fail(self, *args):
            write(self, *args)
            if any(isinstance(value, str) and value.endswith("-1") for value in args):
                raise InterruptedError("stopped by the test")

        return write_then_fail

    patch.setattr(AppendTable, "append", inject_failure(AppendTable.append))
    patch.setattr(VersionedTable, "merge", inject_failure(VersionedTable.merge))
    patch.setattr(VersionedTable, "upsert", inject_failure(VersionedTable.upsert))


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_failure_without_data_loss_or_duplicates(
    spark, small_dir, tmp_path, monkeypatch, name
):
    job, input_schemas = STREAMS[name]
    for schema in input_schemas:
        write_shuffled_files(table_path(small_dir, schema), tmp_path / schema.name)

    def run_job():
        streams = [
            read_stream(spark, tmp_path / schema.name, schema, 1)
            for schema in input_schemas
        ]
        return job(*streams, tmp_path / "out")

    with monkeypatch.context() as patch:
        fail_before_second_batch_commit(patch)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run_job()
    assert_matches_sql(run_job(), discover_queries()[name].sql, small_dir)


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that ingests a file of one user's requests and returns stored sessions."""

    def ingest_requests(name, *timestamps):
        requests = [{"request_ts": ts, "user_id": "u"} for ts in timestamps]
        write_parquet(
            tmp_path / "in" / f"{name}.parquet", schemas.SERVER_LOGS, requests
        )
        jobs.track_sessions(spark, tmp_path / "in", tmp_path / "out")
        sessions = VersionedTable(spark, tmp_path / "out" / "sessions").read()
        return sessions.select("session_start", "session_end", "total_requests")

    return ingest_requests


def test_late_request_merges_two_sessions_across_midnight(arrive):
    start_ts = datetime(2024, 1, 1, 23, 40)
    end_ts = datetime(2024, 1, 2, 0, 40)
    assert_same_rows(
        arrive("first", start_ts, end_ts),
        [(start_ts, start_ts, 1), (end_ts, end_ts, 1)],
    )
    assert_same_rows(
        arrive("late", datetime(2024, 1, 2, 0, 10)), [(start_ts, end_ts, 3)]
    )


def test_late_request_updates_multi_day_session_without_rewriting_later_sessions(
    arrive,
):
    timestamps = [
        datetime(2024, 1, 1) + timedelta(minutes=30 * n) for n in range(48 * 4)
    ]
    later_ts = datetime(2024, 7, 1, 12)
    before = arrive("first", *timestamps, later_ts)
    after = arrive("late", datetime(2024, 1, 2, 12, 5))
    assert_same_rows(
        after,
        [(timestamps[0], timestamps[-1], len(timestamps) + 1), (later_ts, later_ts, 1)],
    )
    assert len(set(before.inputFiles()) & set(after.inputFiles())) == 1


@pytest.mark.parametrize(
    "job, measure, expected",
    [
        (logs.ingest, "count(*)", 2),
        (logs.monitor_endpoints, "sum(total_requests)", 4),
        (logs.track_sessions, "sum(total_requests)", 2),
    ],
)
def test_stream_handles_null_timestamps(spark, tmp_path, job, measure, expected):
    requests = [
        {"request_ts": ts, "user_id": "u"} for ts in (None, datetime(2024, 1, 1))
    ]
    for name in ("first", "again"):
        write_parquet(
            tmp_path / "in" / f"{name}.parquet", schemas.SERVER_LOGS, requests
        )
    result = job(
        read_stream(spark, tmp_path / "in", schemas.SERVER_LOGS, 1), tmp_path / "out"
    )
    assert result.selectExpr(measure).first()[0] == expected


def test_multi_file_table_is_replayed_in_place(spark, small_dir, tmp_path):
    source_dir = tmp_path / "server_logs.parquet"
    write_shuffled_files(
        table_path(small_dir, schemas.SERVER_LOGS), source_dir, files=6
    )
    batches = []
    stream = replay_as_stream(spark, tmp_path, schemas.SERVER_LOGS).select(
        "_metadata.file_name"
    )
    load_batches(
        stream, lambda batch, _: batches.append(set(rows(batch))), tmp_path / "progress"
    )
    assert [len(files) for files in batches] == [2, 2, 2]
    assert set.union(*batches) == {(file.name,) for file in source_dir.iterdir()}


def test_running_stream_ingests_new_files_and_cleans_up_scratch_tables(spark, tmp_path):
    def add_input_file(name):
        write_parquet(tmp_path / f"{name}.parquet", schemas.SALARIES, [{"salary": 1}])
        (tmp_path / f"{name}.parquet").rename(tmp_path / "in" / f"{name}.parquet")

    def process_batch(batch, _):
        scratch_files.extend(materialize(batch).inputFiles())
        if len(scratch_files) > 1:
            raise InterruptedError("stopped by the test")
        add_input_file("later")

    scratch_files = []
    (tmp_path / "in").mkdir()
    add_input_file("first")
    stream = read_stream(spark, tmp_path / "in", schemas.SALARIES)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        load_batches(
            stream, process_batch, tmp_path / "progress", interval="100 milliseconds"
        )
    assert not any(exists(spark, file) for file in scratch_files)


def test_invalid_country_responses_are_quarantined(spark, tmp_path):
    # The HTML error page is synthetic test data.
    bodies = ['{"cca3": "AAA"}', '{"cca3": null}', "<html>Bad Gateway</html>", None]
    data = [
        (n, "countries", "f", datetime(2024, 1, 1), body)
        for n, body in enumerate(bodies)
    ]
    write_parquet(tmp_path / "in" / "1.parquet", schemas.LANDED_RECORDS, data)
    jobs.refresh_countries(spark, tmp_path / "in", tmp_path / "out")
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "rejected")).select(
        "body", "reason"
    )
    reasons = ["no_country_code", "not_json_object", "no_body"]
    assert_same_rows(rejected_df, list(zip(bodies[1:], reasons)))


@pytest.mark.parametrize("name", STREAMS)
def test_stream_starts_with_empty_input_dir(spark, tmp_path, name):
    job, input_schemas = STREAMS[name]
    (tmp_path / "in").mkdir()
    streams = [read_stream(spark, tmp_path / "in", schema) for schema in input_schemas]
    assert job(*streams, tmp_path / "out").isEmpty()

"""Streaming deduplication, hourly endpoint metrics and sessionization for server logs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    hour,
    lit,
    minute,
    timestamp_add,
    try_divide,
    when,
)

from tablewright.filesystem import join_path
from tablewright.functions.dates import start_of_hour
from tablewright.functions.numbers import total
from tablewright.plans.logs import is_error
from tablewright.sources.stored_tables import AppendTable, VersionedTable
from tablewright.streaming.batches import load_batches

SESSION_GAP_MINUTES = 30


def ingest(logs: DataFrame, output_dir: str, interval: str | None = None) -> DataFrame:
    """Append deduplicated log lines to the ``logs`` Parquet table, partitioned by day.

    Duplicates share the same date, so each batch is checked only against its own date partitions.
    """
    table = AppendTable(
        logs.sparkSession, join_path(output_dir, "logs"), "request_date"
    )
    dated_logs_df = logs.select(
        col("request_ts").cast("date").alias("request_date"), "*"
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        table.append(table.unseen_rows(batch_df, load_id), load_id)

    load_batches(
        dated_logs_df, write_batch, join_path(output_dir, "progress"), interval
    )
    return table.read(dated_logs_df.schema).drop("load")


def monitor_endpoints(
    logs: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Maintain hourly traffic, error and latency metrics per endpoint in ``endpoint_hours``.

    The table also stores the sums behind its rates and averages, so late data updates its hourly
    window exactly.
    """
    table = VersionedTable(logs.sparkSession, join_path(output_dir, "endpoint_hours"))
    latency = col("response_time_ms")
    requests_df = logs.select(
        start_of_hour(col("request_ts")).alias("window_start"),
        "endpoint",
        lit(1).alias("total_requests"),
        _indicator(is_error()).alias("total_errors"),
        _indicator(latency.isNotNull()).alias("timed_requests"),
        latency.alias("total_response_time_ms"),
        latency.alias("max_response_time_ms"),
    )

    def aggregate_metrics(df: DataFrame) -> DataFrame:
        request_count = F.sum("total_requests")
        error_count = F.sum("total_errors")
        latency_count = F.sum("timed_requests")
        latency_sum = F.sum("total_response_time_ms")
        return df.groupBy("window_start", "endpoint").agg(
            request_count.alias("total_requests"),
            error_count.alias("total_errors"),
            (error_count / request_count).alias("error_rate"),
            try_divide(latency_sum, latency_count).alias("avg_response_time_ms"),
            F.max("max_response_time_ms").alias("max_response_time_ms"),
            latency_count.alias("timed_requests"),
            latency_sum.alias("total_response_time_ms"),
        )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        table.merge(
            batch_df, aggregate_metrics, _epoch_day_sql("window_start"), load_id
        )

    load_batches(requests_df, write_batch, join_path(output_dir, "progress"), interval)
    metrics_df = table.read_or_empty(aggregate_metrics(requests_df).schema)
    return metrics_df.drop("timed_requests", "total_response_time_ms")


def track_sessions(
    logs: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Sessionize requests from identified users into the ``sessions`` table.

    A session ends when inactivity exceeds the session gap. A late row may extend an existing
    session or merge two. The table is partitioned by session end date, and only partitions that
    a batch can affect are rewritten.
    """
    table = VersionedTable(logs.sparkSession, join_path(output_dir, "sessions"))
    valid_df = logs.dropna(subset=["user_id", "request_ts"])

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        affected_days = _get_affected_days(table, batch_df)
        table.merge(
            _build_partial_sessions(batch_df),
            _merge_sessions,
            _epoch_day_sql("session_end"),
            load_id,
            affected_days,
        )

    requests_df = valid_df.select(
        "user_id", "request_ts", "status_code", "response_time_ms"
    )
    load_batches(requests_df, write_batch, join_path(output_dir, "progress"), interval)
    return table.read_or_empty(_build_partial_sessions(requests_df).schema)


def _get_affected_days(sessions: VersionedTable, requests_df: DataFrame) -> set[int]:
    """Return days within the session gap of a request, plus end days of sessions spanning them."""
    if not sessions.partitions():
        return set()
    bounds = [
        _epoch_day_sql(f"request_ts {sign} INTERVAL {SESSION_GAP_MINUTES} MINUTES")
        for sign in "-+"
    ]
    days = {
        day
        for row in requests_df.selectExpr(*bounds).distinct().collect()
        for day in row
    }
    later_days = {
        day for day in sessions.partitions() - days if day > min(days, default=day)
    }
    spans_df = (
        sessions.read(later_days)
        .selectExpr(_epoch_day_sql("session_start"), _epoch_day_sql("session_end"))
        .distinct()
    )
    return days | {
        end for start, end in spans_df.collect() if days.intersection(range(start, end))
    }


def _build_partial_sessions(requests_df: DataFrame) -> DataFrame:
    """Pre-aggregate requests into one partial session per user and time bucket.

    A bucket is no longer than the session gap, so its requests always belong to the same session.
    This limits skew by bounding each user's row count by the number of buckets, even for a crawler
    that sends a third of all traffic.
    """
    request_ts = col("request_ts")
    time_bucket = floor(
        (hour(request_ts) * 60 + minute(request_ts)) / SESSION_GAP_MINUTES
    )
    return (
        requests_df.groupBy(
            "user_id",
            request_ts.cast("date").alias("day"),
            time_bucket.alias("stretch"),
        )
        .agg(
            F.min(request_ts).alias("session_start"),
            F.max(request_ts).alias("session_end"),
            count("*").alias("total_requests"),
            count_if(is_error()).alias("total_errors"),
            total("response_time_ms").alias("total_response_time_ms"),
        )
        .drop("day", "stretch")
    )


def _merge_sessions(parts: DataFrame) -> DataFrame:
    """Merge a user's partial sessions that overlap or are within the session gap of each other."""
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    timeout_ts = timestamp_add("MINUTE", lit(SESSION_GAP_MINUTES), previous_end)
    sum_columns = ["total_requests", "total_errors", "total_response_time_ms"]
    return (
        parts.withColumn("after_pause", col("session_start") > timeout_ts)
        .withColumn("session", count_if("after_pause").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *[F.sum(name).alias(name) for name in sum_columns],
        )
        .drop("session")
    )


def _epoch_day_sql(timestamp_expr: str) -> str:
    return f"unix_date(CAST({timestamp_expr} AS DATE))"


def _indicator(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)

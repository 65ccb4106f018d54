"""Queries over ``server_logs``."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans import log_anomalies, logs
from tablewright.queries.sql_fragments import rounded_ratio
from tablewright.scratch import materialize, scratch_path
from tablewright.sources.data_folder import load_table, table_path
from tablewright.sources.schemas import SERVER_LOGS
from tablewright.streaming import logs as streams
from tablewright.streaming.replay import replay_as_stream

_MEAN_LATENCY = rounded_ratio("sum(response_time_ms)", "count(response_time_ms)")


def _load_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, SERVER_LOGS)


def _materialize_endpoint_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(logs.compute_endpoint_statistics(_load_logs(spark, data_dir)))


def _read_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_as_stream(spark, data_dir, SERVER_LOGS)


def log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request count, time range and exact distinct user and endpoint counts."""
    return logs.summary(_load_logs(spark, data_dir))


LOG_SUMMARY_SQL = """
    SELECT count(*) AS total_requests,
           count(DISTINCT user_id) AS unique_users,
           count(DISTINCT endpoint) AS unique_endpoints,
           min(request_ts) AS first_request,
           max(request_ts) AS last_request
    FROM server_logs
"""


def requests_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per HTTP method, highest count first."""
    requests = _load_logs(spark, data_dir).withColumnRenamed("http_method", "method")
    return logs.count_requests_by(requests, "method")


REQUESTS_BY_METHOD_SQL = """
    SELECT http_method AS method, count(*) AS total_requests FROM server_logs GROUP BY ALL
"""


def requests_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per status code, highest count first."""
    return logs.count_requests_by(_load_logs(spark, data_dir), "status_code")


REQUESTS_BY_STATUS_SQL = """
    SELECT status_code, count(*) AS total_requests FROM server_logs GROUP BY ALL
"""


def requests_by_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per endpoint, highest count first."""
    return logs.count_requests_by(_load_logs(spark, data_dir), "endpoint")


REQUESTS_BY_ENDPOINT_SQL = """
    SELECT endpoint, count(*) AS total_requests FROM server_logs GROUP BY ALL
"""


def errors_by_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed requests per endpoint, highest count first."""
    return logs.errors_by_endpoint(_load_logs(spark, data_dir))


ERRORS_BY_ENDPOINT_SQL = """
    SELECT endpoint, count(*) AS total_errors FROM server_logs WHERE status_code >= 400 GROUP BY ALL
"""


def hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic and mean response time by hour of the day."""
    return logs.hourly_trend(_load_logs(spark, data_dir))


HOURLY_TREND_SQL = f"""
    SELECT hour(request_ts) AS request_hour,
           count(*) AS total_requests,
           {_MEAN_LATENCY} AS avg_response_time_ms
    FROM server_logs
    GROUP BY 1
"""


def endpoint_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request count and average and maximum latency per endpoint, slowest first."""
    return logs.endpoint_latency(
        logs.compute_endpoint_statistics(_load_logs(spark, data_dir))
    )


ENDPOINT_LATENCY_SQL = f"""
    SELECT endpoint,
           count(*) AS total_requests,
           {_MEAN_LATENCY} AS avg_response_time_ms,
           max(response_time_ms) AS max_response_time_ms
    FROM server_logs
    GROUP BY endpoint
"""


def endpoint_latency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all endpoints by average latency, slowest first."""
    return logs.endpoint_latency_rank(_materialize_endpoint_statistics(spark, data_dir))


ENDPOINT_LATENCY_RANK_SQL = f"""
    SELECT *, rank() OVER (ORDER BY avg_response_time_ms DESC NULLS LAST) AS performance_rank
    FROM ({ENDPOINT_LATENCY_SQL})
"""


def endpoint_latency_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each endpoint's average latency with that of the previous endpoint by rank."""
    return logs.endpoint_latency_gap(_materialize_endpoint_statistics(spark, data_dir))


ENDPOINT_LATENCY_GAP_SQL = f"""
    SELECT * EXCLUDE (max_response_time_ms),
           lag(avg_response_time_ms) OVER ranking AS previous_avg_response_time,
           avg_response_time_ms - lag(avg_response_time_ms) OVER ranking AS difference_vs_previous
    FROM ({ENDPOINT_LATENCY_RANK_SQL})
    WINDOW ranking AS (ORDER BY performance_rank, endpoint NULLS LAST)
"""


def endpoint_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each endpoint's remediation priority from its traffic, error and latency ranks."""
    return logs.endpoint_priority(_materialize_endpoint_statistics(spark, data_dir))


ENDPOINT_PRIORITY_SQL = f"""
    WITH ranked AS (
        SELECT endpoint,
               count(*) AS total_requests,
               count(*) FILTER (status_code >= 400) AS total_errors,
               {_MEAN_LATENCY} AS avg_response_time_ms,
               rank() OVER (ORDER BY total_requests DESC) AS traffic_rank,
               rank() OVER (ORDER BY total_errors DESC) AS error_rank,
               rank() OVER (ORDER BY avg_response_time_ms DESC NULLS LAST) AS latency_rank
        FROM server_logs
        WHERE endpoint IS NOT NULL
        GROUP BY endpoint
    )
    SELECT *, pow(traffic_rank::DOUBLE * error_rank * latency_rank, -1 / 3) AS priority_score
    FROM ranked
"""


def route_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, errors and latency by normalized route."""
    return logs.route_statistics(_load_logs(spark, data_dir))


ROUTE_STATISTICS_SQL = rf"""
    WITH paths AS (
        SELECT *, regexp_replace(lower(split_part(endpoint, '?', 1)), '([^/])/+$', '\1') AS path
        FROM server_logs
    )
    SELECT CASE WHEN endpoint IS NOT NULL THEN array_to_string([
               if(place > 1 AND regexp_full_match(step, '[0-9]+'), '{{id}}', step)
               FOR step, place IN string_split(path, '/')
           ], '/') END AS route,
           count(DISTINCT [endpoint]) AS n_endpoints,
           count(*) AS total_requests,
           count(*) FILTER (status_code >= 400) AS total_errors,
           total_errors / total_requests AS error_rate,
           {rounded_ratio("sum(response_time_ms)", "count(response_time_ms)")}
               AS avg_response_time_ms
    FROM paths
    GROUP BY route
"""


def daily_log_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct user and endpoint counts, per day and overall."""
    return logs.daily_summary_approx(_load_logs(spark, data_dir))


def endpoint_latency_percentiles_approx(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return approximate median and tail latency percentiles per endpoint."""
    return logs.latency_percentiles_approx(_load_logs(spark, data_dir))


def log_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods when a route's errors or latency far exceed its time-of-day baseline."""
    return log_anomalies.find_anomalies(_load_logs(spark, data_dir))


def log_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the six log reports and return a summary of each."""
    return logs.run_reports(
        spark, table_path(data_dir, SERVER_LOGS), scratch_path(spark, "logs")
    )


LOG_REPORTS_JOB_SQL = f"""
    SELECT 'log_summary' AS report, 1 AS row_count, 5::BIGINT AS column_count,
           count(*) AS requests_covered
    FROM server_logs
    UNION ALL
    SELECT unnest(['requests_by_endpoint', 'endpoint_latency', 'endpoint_latency_rank']),
           count(*), unnest([2, 4, 5]), coalesce(sum(total_requests), 0)::BIGINT
    FROM ({REQUESTS_BY_ENDPOINT_SQL})
    UNION ALL
    SELECT 'errors_by_endpoint', count(*), 2, coalesce(sum(total_errors), 0)::BIGINT
    FROM ({ERRORS_BY_ENDPOINT_SQL})
    UNION ALL
    SELECT 'hourly_trend', count(DISTINCT hour(request_ts)), 3, count(*) FROM server_logs
"""


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logs as a stream into a deduplicated table partitioned by date."""
    return streams.ingest(
        _read_log_stream(spark, data_dir), scratch_path(spark, "ingest")
    )


STREAM_LOG_INGEST_SQL = (
    "SELECT DISTINCT request_ts::DATE AS request_date, * FROM server_logs"
)


def stream_endpoint_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logs as a stream and compute endpoint metrics over hourly tumbling windows."""
    return streams.monitor_endpoints(
        _read_log_stream(spark, data_dir), scratch_path(spark, "monitor")
    )


STREAM_ENDPOINT_MONITOR_SQL = """
    SELECT date_trunc('hour', request_ts) AS window_start,
           endpoint,
           count(*) AS total_requests,
           count(*) FILTER (status_code >= 400) AS total_errors,
           total_errors / total_requests AS error_rate,
           avg(response_time_ms) AS avg_response_time_ms,
           max(response_time_ms) AS max_response_time_ms
    FROM server_logs
    GROUP BY 1, 2
"""


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logs as a stream and sessionize by user, summing errors and response time."""
    return streams.track_sessions(
        _read_log_stream(spark, data_dir), scratch_path(spark, "sessions")
    )


STREAM_USER_SESSIONS_SQL = """
    WITH paused AS (
        SELECT *,
               request_ts > lag(request_ts) OVER (PARTITION BY user_id ORDER BY request_ts)
                            + INTERVAL 1800 SECONDS AS after_pause
        FROM server_logs
        WHERE user_id IS NOT NULL
    ), numbered AS (
        SELECT *,
               count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY request_ts) AS nth
        FROM paused
    )
    SELECT user_id,
           min(request_ts) AS session_start,
           max(request_ts) AS session_end,
           count(*) AS total_requests,
           count(*) FILTER (status_code >= 400) AS total_errors,
           coalesce(sum(response_time_ms), 0)::BIGINT AS total_response_time_ms
    FROM numbered
    GROUP BY user_id, nth
"""

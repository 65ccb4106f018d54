"""Detect outages and overloads by comparing each route's hourly metrics with its baseline.

Logs are first aggregated to one row per route and hour, so each window partition holds at most
24 rows per day, regardless of the route's traffic.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    expm1,
    greatest,
    hour,
    hypot,
    lag,
    lit,
    log,
    log1p,
    sqrt,
    timestamp_add,
    timestamp_diff,
    try_divide,
    when,
    zeroifnull,
)

from tablewright.functions.dates import start_of_hour
from tablewright.plans.logs import normalize_route
from tablewright.sources.files import write_table
from tablewright.sources.inputs import read_table
from tablewright.sources.schemas import SERVER_LOGS

FIRST_SERVER_ERROR_STATUS = 500

# Minimum combined error and latency z-score for an hour to be flagged as anomalous.
SCORE_THRESHOLD = 4.5

# Minimum effect sizes, because with heavy traffic even tiny changes are statistically significant.
MIN_ERROR_RATE_RISE = 0.05
MIN_SLOWDOWN = 1.5

# Prior weights, in requests, for smoothing hour-of-day baselines toward the route's overall baseline.
PRIOR_REQUESTS_FOR_ERRORS = 500
PRIOR_REQUESTS_FOR_LATENCY = 20

# Periods with fewer requests are too small to count as incidents, regardless of their score.
MIN_PERIOD_REQUESTS = 5

MIN_LOG_LATENCY_VARIANCE = 0.05
MAX_GAP_HOURS = 1


def find_anomalies(logs: DataFrame, threshold: float = SCORE_THRESHOLD) -> DataFrame:
    """Return one row per route and anomalous period, with observed and baseline metrics.

    A period with an elevated server error rate is an ``outage``; one with only elevated latency is
    an ``overload``. Baselines are computed in two passes. The second excludes hours flagged by the
    first, so that an incident does not inflate its own baseline.
    """
    hourly_stats = _aggregate_by_route_hour(logs).withColumn("score", lit(0.0))
    for _ in range(2):
        hourly_stats = _with_z_scores(
            _with_baselines(hourly_stats, is_normal=col("score") < threshold)
        )
    return _merge_anomalous_hours(
        hourly_stats.filter(col("score") >= threshold), threshold
    )


def run_detection(
    spark: SparkSession,
    logs_path: str,
    output_path: str,
    threshold: float = SCORE_THRESHOLD,
) -> None:
    """Read server logs and write the outage and overload periods detected for each route."""
    write_table(
        find_anomalies(read_table(spark, logs_path, SERVER_LOGS), threshold),
        output_path,
    )


def _aggregate_by_route_hour(logs: DataFrame) -> DataFrame:
    log_latency = log1p("response_time_ms")
    return (
        logs.filter(col("endpoint").isNotNull())
        .groupBy(
            normalize_route(col("endpoint")).alias("endpoint"),
            start_of_hour(col("request_ts")).alias("hour"),
        )
        .agg(
            F.count("*").alias("requests"),
            count_if(col("status_code") >= FIRST_SERVER_ERROR_STATUS).alias("errors"),
            F.count(log_latency).alias("timed"),
            F.sum(log_latency).alias("log_sum"),
            F.sum(log_latency * log_latency).alias("log_squares"),
            F.max(log_latency).alias("log_worst"),
        )
    )


def _with_baselines(hourly_stats: DataFrame, is_normal: Column) -> DataFrame:
    """Add the baseline error rate and log latency for each route and hour of day."""
    route_window = Window.partitionBy("endpoint")
    hour_window = Window.partitionBy("endpoint", hour("hour"))

    def baseline_sum(col_name: str, window: WindowSpec) -> Column:
        return zeroifnull(F.sum(when(is_normal, col(col_name))).over(window))

    def smoothed_mean(
        sum_col: str, count_col: str, prior: Column, weight: int
    ) -> Column:
        return (baseline_sum(sum_col, hour_window) + weight * prior) / (
            baseline_sum(count_col, hour_window) + weight
        )

    error_rate = (baseline_sum("errors", route_window) + 0.5) / (
        baseline_sum("requests", route_window) + 1
    )
    log_mean = try_divide(
        baseline_sum("log_sum", route_window), baseline_sum("timed", route_window)
    )
    log_variance = (
        try_divide(
            baseline_sum("log_squares", route_window),
            baseline_sum("timed", route_window),
        )
        - log_mean**2
    )
    return hourly_stats.withColumns(
        {
            "usual_rate": smoothed_mean(
                "errors", "requests", error_rate, PRIOR_REQUESTS_FOR_ERRORS
            ),
            "usual_log": smoothed_mean(
                "log_sum", "timed", log_mean, PRIOR_REQUESTS_FOR_LATENCY
            ),
            "log_variance": greatest(log_variance, lit(MIN_LOG_LATENCY_VARIANCE)),
        }
    )


def _with_z_scores(hourly_stats: DataFrame) -> DataFrame:
    """Add error, latency and combined z-scores for each hour relative to its baseline."""
    requests = col("requests")
    errors = col("errors")
    baseline_rate = col("usual_rate")

    def deviance_term(count: Column, expected_rate: Column) -> Column:
        return zeroifnull(count * log(count / (requests * expected_rate)))

    # The square root of the binomial deviance is approximately normal, even for small error counts.
    deviance = 2 * (
        deviance_term(errors, baseline_rate)
        + deviance_term(requests - errors, 1 - baseline_rate)
    )
    is_failing = (errors > 1) & (
        errors / requests >= baseline_rate + MIN_ERROR_RATE_RISE
    )

    # Exclude the slowest request so that a single timeout is not flagged as an overload.
    trimmed_count = col("timed") - 1
    log_slowdown = try_divide(col("log_sum") - col("log_worst"), trimmed_count) - col(
        "usual_log"
    )
    latency_score = log_slowdown * sqrt(trimmed_count / col("log_variance"))

    return hourly_stats.withColumns(
        {
            "error_score": when(is_failing, sqrt(deviance)).otherwise(0.0),
            "latency_score": when(
                exp(log_slowdown) >= MIN_SLOWDOWN, latency_score
            ).otherwise(0.0),
        }
    ).withColumn("score", hypot("error_score", "latency_score"))


def _merge_anomalous_hours(anomalous_hours: DataFrame, threshold: float) -> DataFrame:
    """Merge each route's anomalous hours into periods, allowing gaps of up to ``MAX_GAP_HOURS``."""
    route_window = Window.partitionBy("endpoint").orderBy("hour")
    hours_since_previous = timestamp_diff(
        "HOUR", lag("hour").over(route_window), col("hour")
    )
    requests = F.sum("requests")

    def geometric_mean_ms(log_total: Column) -> Column:
        return expm1(try_divide(F.sum(log_total), F.sum("timed")))

    anomaly_type = when(F.max("error_score") >= threshold / 2, "outage").otherwise(
        "overload"
    )
    return (
        anomalous_hours.withColumn(
            "starts_period", hours_since_previous > MAX_GAP_HOURS + 1
        )
        .withColumn("period", count_if("starts_period").over(route_window))
        .groupBy("endpoint", "period")
        .agg(
            F.min("hour").alias("period_start"),
            timestamp_add("HOUR", lit(1), F.max("hour")).alias("period_end"),
            anomaly_type.alias("kind"),
            requests.alias("total_requests"),
            F.sum("errors").alias("server_errors"),
            (F.sum("errors") / requests).alias("error_rate"),
            (F.sum(col("usual_rate") * col("requests")) / requests).alias(
                "usual_error_rate"
            ),
            geometric_mean_ms(col("log_sum")).alias("typical_response_time_ms"),
            geometric_mean_ms(col("usual_log") * col("timed")).alias(
                "usual_response_time_ms"
            ),
            F.max("score").alias("score"),
        )
        .filter(col("total_requests") >= MIN_PERIOD_REQUESTS)
        .drop("period")
    )

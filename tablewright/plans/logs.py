"""Traffic, error and latency reports over server logs.

Rows are not deduplicated. Endpoints are grouped by exact value, with nulls forming one group.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cbrt,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    lit,
    lower,
    percentile_approx,
    regexp_replace,
    substring_index,
    when,
    xxhash64,
)

from tablewright.functions.numbers import rounded_ratio, total
from tablewright.operators.aggregates import count_by
from tablewright.operators.ordering import desc, sort_rows
from tablewright.operators.windows import Lag, with_ranks, with_window_columns
from tablewright.scratch import materialize
from tablewright.sources.exports import export_reports
from tablewright.sources.inputs import read_input
from tablewright.sources.schemas import SERVER_LOGS

FIRST_ERROR_STATUS = 400

LATENCY_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
PERCENTILE_ACCURACY = 1_000

# 2**15 HyperLogLog (HLL) registers give distinct counts a standard error of 0.6%.
DISTINCT_SKETCH_BITS = 15

MEAN_LATENCY = "avg_response_time_ms"


def is_error() -> Column:
    """Return whether a request failed, or null if its status code is null."""
    return col("status_code") >= FIRST_ERROR_STATUS


def normalize_route(endpoint: Column) -> Column:
    """Lowercase an endpoint, strip its query and trailing slashes, and map numeric ids to ``{id}``.

    Endpoints that share a handler fail together, and most have too little traffic to assess alone.
    """
    path = lower(substring_index(endpoint, "?", 1))
    path = when(
        path.endswith("/"), regexp_replace(path, "(?<=[^/])/++$", "")
    ).otherwise(path)
    return regexp_replace(path, "/[0-9]++(?=/|$)", "/{id}")


def summary(logs: DataFrame) -> DataFrame:
    """Return the request count, time range, and exact distinct user and endpoint counts."""
    return logs.agg(
        count("*").alias("total_requests"),
        count_distinct("user_id").alias("unique_users"),
        count_distinct("endpoint").alias("unique_endpoints"),
        F.min("request_ts").alias("first_request"),
        F.max("request_ts").alias("last_request"),
    )


def daily_summary_approx(logs: DataFrame) -> DataFrame:
    """Estimate distinct users and endpoints per day and overall (``all``) in a single scan.

    Only fixed-size HLL sketches are shuffled. The overall row is the union of the daily sketches.
    """
    source_cols = {"unique_users": "user_id", "unique_endpoints": "endpoint"}

    def build_sketch(name: str) -> Column:
        # Hash the values first because HLL sketches ignore empty strings.
        hashed = when(col(name).isNotNull(), xxhash64(name))
        return hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS).alias(name)

    daily_sketches = materialize(
        logs.groupBy(col("request_ts").cast("date").alias("day")).agg(
            count("*").alias("total_requests"), *map(build_sketch, source_cols.values())
        )
    )
    overall_sketches = daily_sketches.agg(
        total("total_requests").alias("total_requests"),
        *[hll_union_agg(name).alias(name) for name in source_cols.values()],
    )
    return daily_sketches.unionByName(
        overall_sketches, allowMissingColumns=True
    ).select(
        coalesce(col("day").cast("string"), lit("all")).alias("period"),
        "total_requests",
        *[
            hll_sketch_estimate(name).alias(metric)
            for metric, name in source_cols.items()
        ],
    )


def count_requests_by(logs: DataFrame, key: str) -> DataFrame:
    """Count requests grouped by ``key``, sorted by count descending."""
    return count_by(logs, key, "total_requests")


def errors_by_endpoint(logs: DataFrame) -> DataFrame:
    """Count failed requests per endpoint, highest first, omitting endpoints without errors."""
    return count_by(logs.filter(is_error()), "endpoint", "total_errors")


def hourly_trend(logs: DataFrame) -> DataFrame:
    """Return the request count and mean latency by hour of day, across all dates."""
    return (
        logs.groupBy(hour("request_ts").cast("bigint").alias("request_hour"))
        .agg(count("*").alias("total_requests"), _mean_latency())
        .orderBy("request_hour")
    )


def latency_percentiles_approx(logs: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 latency per endpoint, with a rank error of at most 0.1%."""
    quantiles = list(LATENCY_PERCENTILES.values())
    estimates = percentile_approx("response_time_ms", quantiles, PERCENTILE_ACCURACY)
    return (
        logs.filter(col("response_time_ms").isNotNull())
        .groupBy("endpoint")
        .agg(
            count("*").alias("n"),
            *[
                estimates[i].cast("double").alias(name)
                for i, name in enumerate(LATENCY_PERCENTILES)
            ],
        )
    )


def route_statistics(logs: DataFrame) -> DataFrame:
    """Return traffic, errors, latency and endpoint count per route, highest traffic first.

    Unlike the endpoint reports, this combines all URL variants of a route. Logs are pre-aggregated
    by endpoint so that normalization runs once per endpoint rather than once per request.
    """
    endpoint_stats = logs.groupBy("endpoint").agg(
        count("*").alias("requests"),
        count_if(is_error()).alias("errors"),
        count("response_time_ms").alias("timed"),
        F.sum("response_time_ms").alias("waited"),
    )
    route_stats = endpoint_stats.groupBy(
        normalize_route(col("endpoint")).alias("route")
    ).agg(
        count("*").alias("n_endpoints"),
        F.sum("requests").alias("total_requests"),
        F.sum("errors").alias("total_errors"),
        (F.sum("errors") / F.sum("requests")).alias("error_rate"),
        rounded_ratio(F.sum("waited"), F.sum("timed")).alias(MEAN_LATENCY),
    )
    return sort_rows(route_stats, [desc("total_requests")])


def compute_endpoint_statistics(logs: DataFrame) -> DataFrame:
    """Aggregate traffic, errors and latency per endpoint for the endpoint reports below."""
    return logs.groupBy("endpoint").agg(
        count("*").alias("total_requests"),
        count_if(is_error()).alias("total_errors"),
        _mean_latency(),
        F.max("response_time_ms").alias("max_response_time_ms"),
    )


def endpoint_latency(endpoint_stats: DataFrame) -> DataFrame:
    """Return each endpoint's request count and mean and max latency, slowest first."""
    return sort_rows(endpoint_stats.drop("total_errors"), [desc(MEAN_LATENCY)])


def endpoint_latency_rank(endpoint_stats: DataFrame) -> DataFrame:
    """Rank endpoints from slowest to fastest by rounded mean latency."""
    return sort_rows(
        _rank_by_latency(endpoint_stats.drop("total_errors")), ["performance_rank"]
    )


def endpoint_latency_gap(endpoint_stats: DataFrame) -> DataFrame:
    """Compare each endpoint's mean latency with that of the previous endpoint in rank order."""
    lag_col = "previous_avg_response_time"
    ranked = _rank_by_latency(
        endpoint_stats.select("endpoint", "total_requests", MEAN_LATENCY)
    )
    order_by = ["performance_rank", "endpoint"]
    lagged = with_window_columns(ranked, [], order_by, **{lag_col: Lag(MEAN_LATENCY)})
    return lagged.withColumn("difference_vs_previous", col(MEAN_LATENCY) - col(lag_col))


def endpoint_priority(endpoint_stats: DataFrame) -> DataFrame:
    """Compute a priority score for each endpoint from its traffic, error and latency ranks.

    The score is the reciprocal of the geometric mean of the three ranks, so it is 1 for an
    endpoint ranked first in all three. Rank changes near the top weigh far more than those in
    the long tail, where a single slow request can move an endpoint by thousands of positions.
    """
    ranked = with_ranks(
        endpoint_stats.dropna(subset=["endpoint"]).drop("max_response_time_ms"),
        [],
        traffic_rank=[desc("total_requests")],
        error_rank=[desc("total_errors")],
        latency_rank=[desc(MEAN_LATENCY)],
    )
    rank_product = (
        col("traffic_rank").cast("double") * col("error_rank") * col("latency_rank")
    )
    return ranked.withColumn("priority_score", 1 / cbrt(rank_product))


def run_reports(spark: SparkSession, logs_path: str, output_dir: str) -> DataFrame:
    """Register server logs as the temp view ``logs`` and export six reports as CSV."""
    read_input(spark, logs_path, SERVER_LOGS).createOrReplaceTempView("logs")
    logs = spark.table("logs")
    endpoint_stats = materialize(compute_endpoint_statistics(logs))

    def build_count_report(metric: str) -> DataFrame:
        return sort_rows(
            endpoint_stats.filter(col(metric) > 0).select("endpoint", metric),
            [desc(metric)],
        )

    reports = {
        "log_summary": summary(logs),
        "requests_by_endpoint": build_count_report("total_requests"),
        "endpoint_latency": endpoint_latency(endpoint_stats),
        "endpoint_latency_rank": endpoint_latency_rank(endpoint_stats),
        "errors_by_endpoint": build_count_report("total_errors"),
        "hourly_trend": hourly_trend(logs),
    }
    export_summary = export_reports(
        spark, output_dir, reports, ["total_requests", "total_errors"]
    )
    return export_summary.withColumnRenamed("control_total", "requests_covered")


def _mean_latency() -> Column:
    return rounded_ratio(F.sum("response_time_ms"), count("response_time_ms")).alias(
        MEAN_LATENCY
    )


def _rank_by_latency(endpoint_stats: DataFrame) -> DataFrame:
    return with_ranks(endpoint_stats, [], performance_rank=[desc(MEAN_LATENCY)])

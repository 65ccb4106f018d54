"""Queries over the supplement trials, using ``region`` as the experiments table."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans import health
from tablewright.queries.sql_fragments import iso_date, without_nan
from tablewright.scratch import scratch_path
from tablewright.sources.data_folder import load_table, table_path
from tablewright.sources.schemas import (
    EXPERIMENTS,
    REGION,
    SUPPLEMENT_USAGE,
    USER_HEALTH,
    USER_PROFILES,
)
from tablewright.streaming.health import match_intakes
from tablewright.streaming.replay import replay_as_stream

AGE_GROUP = f"""
    CASE WHEN {without_nan("age")} IS NULL THEN 'Unknown'
         WHEN age > 65 THEN 'Over 65' WHEN age > 55 THEN '56-65' WHEN age > 45 THEN '46-55'
         WHEN age > 35 THEN '36-45' WHEN age > 25 THEN '26-35' WHEN age > 17 THEN '18-25'
         ELSE 'Under 18' END
"""
GRAMS = "dosage / if(lower(dosage_unit) IN ('mg', 'milligram', 'milligrams'), 1000, 1)"
SLEEP = r"try_cast(regexp_extract(sleep_hours, '[0-9]+(\.[0-9]+)?') AS DOUBLE)"

_READINGS = f"(SELECT *, {iso_date('log_date')} AS date FROM user_health WHERE date IS NOT NULL)"
_INTAKES = f"""(
    SELECT *, {iso_date("log_date")} AS date, {GRAMS} AS dosage_grams
    FROM supplement_usage
    WHERE date IS NOT NULL
)"""


def _load_readings_and_intakes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the health readings and supplement intake tables."""
    return load_table(spark, data_dir, USER_HEALTH), load_table(
        spark, data_dir, SUPPLEMENT_USAGE
    )


def health_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join readings, intakes, experiments and profiles into a daily view per user."""
    schemas = USER_HEALTH, SUPPLEMENT_USAGE, REGION, USER_PROFILES
    input_paths = [table_path(data_dir, schema) for schema in schemas]
    return health.run_merge(spark, *input_paths, scratch_path(spark, "health"))


HEALTH_MERGE_JOB_SQL = f"""
    SELECT user_id, date, email,
           {AGE_GROUP} AS user_age_group,
           r_name AS experiment_name,
           coalesce(supplement_name, 'No intake') AS supplement_name,
           dosage_grams, is_placebo, average_heart_rate, average_glucose,
           {SLEEP} AS sleep_hours,
           activity_level
    FROM {_READINGS}
    LEFT JOIN {_INTAKES} USING (user_id, date)
    LEFT JOIN user_profiles USING (user_id)
    LEFT JOIN region ON r_regionkey = experiment_id
"""


def health_required_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the daily view for null required fields, out-of-range activity levels and duplicates."""
    profiles_df = load_table(spark, data_dir, USER_PROFILES)
    return health.check_daily_view(
        *_load_readings_and_intakes(spark, data_dir), profiles_df
    )


HEALTH_REQUIRED_CHECK_SQL = f"""
    SELECT *, violations = 0 AS passed
    FROM (
        SELECT unnest(['user_id', 'date', 'email', 'activity_level', 'daily_entry']) AS check_name,
               count(*) AS rows_checked,
               unnest([
                   count(*) - count(user_id),
                   count(*) - count(date),
                   count(*) - count(email),
                   count(*) FILTER (activity_level < 0 OR activity_level > 100),
                   count(*) - count(DISTINCT (user_id, date, supplement_name))
               ]) AS violations
        FROM ({HEALTH_MERGE_JOB_SQL})
    )
"""


def health_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's days with readings only, intakes only, both or neither."""
    return health.compute_daily_coverage(*_load_readings_and_intakes(spark, data_dir))


HEALTH_DAILY_COVERAGE_SQL = f"""
    SELECT user_id,
           min(date) AS first_date,
           max(date) AS last_date,
           count(reading + intake) AS both_days,
           count(*) - count(intake) AS health_only_days,
           count(*) - count(reading) AS intake_only_days,
           last_date - first_date + 1 - count(*) AS silent_days
    FROM (SELECT DISTINCT user_id, date, 1 AS reading FROM {_READINGS})
    FULL JOIN (SELECT DISTINCT user_id, date, 1 AS intake FROM {_INTAKES}) USING (user_id, date)
    GROUP BY user_id
"""


def supplement_placebo_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean readings on supplement days and placebo days for each experiment."""
    experiments_df = load_table(spark, data_dir, REGION).toDF(*EXPERIMENTS.columns)
    return health.compare_supplement_to_placebo(
        *_load_readings_and_intakes(spark, data_dir), experiments_df
    )


SUPPLEMENT_PLACEBO_EFFECT_SQL = f"""
    SELECT r_name AS experiment_name, is_placebo,
           count(DISTINCT user_id) AS n_users,
           count(*) AS n_readings,
           avg({without_nan("average_heart_rate")}) AS avg_heart_rate,
           avg({without_nan("average_glucose")}) AS avg_glucose,
           avg({SLEEP}) AS avg_sleep_hours,
           avg(activity_level) AS avg_activity
    FROM (SELECT DISTINCT user_id, date, experiment_id, is_placebo FROM {_INTAKES})
    JOIN (SELECT DISTINCT * FROM {_READINGS}) USING (user_id, date)
    JOIN region ON r_regionkey = experiment_id
    WHERE is_placebo IS NOT NULL
    GROUP BY 1, 2
"""


def stream_health_intake_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay readings and intakes as two streams, and join them on user and date."""
    return match_intakes(
        replay_as_stream(spark, data_dir, USER_HEALTH),
        replay_as_stream(spark, data_dir, SUPPLEMENT_USAGE),
        scratch_path(spark, "intake_pairs"),
    )


STREAM_HEALTH_INTAKE_JOIN_SQL = f"""
    SELECT user_id, date, supplement_name, dosage_grams, is_placebo,
           average_heart_rate, average_glucose, activity_level
    FROM {_READINGS} JOIN {_INTAKES} USING (user_id, date)
"""

"""Join wearable readings, supplement intakes, experiments and user profiles into a daily view."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count_distinct,
    count_if,
    datediff,
    greatest,
    lit,
    when,
)

from tablewright.filesystem import join_path
from tablewright.functions.columns import explode_rows
from tablewright.functions.dates import parse_iso_date
from tablewright.functions.numbers import total
from tablewright.functions.text import first_number
from tablewright.functions.values import bucketize, convert_units
from tablewright.operators.cleaning import fill_constant, nan_to_null
from tablewright.operators.joins import join_on, left_join_one_to_many
from tablewright.operators.profiling import profile_columns
from tablewright.operators.shaping import union_with_label
from tablewright.sources.exports import write_outputs
from tablewright.sources.files import save_parquet
from tablewright.sources.inputs import read_inputs
from tablewright.sources.schemas import (
    EXPERIMENTS,
    SUPPLEMENT_USAGE,
    USER_HEALTH,
    USER_PROFILES,
)

# Age buckets as (inclusive upper bound, label).
AGE_GROUPS = [
    (17, "Under 18"),
    (25, "18-25"),
    (35, "26-35"),
    (45, "36-45"),
    (55, "46-55"),
    (65, "56-65"),
    (math.inf, "Over 65"),
]
UNKNOWN_AGE = "Unknown"
NO_INTAKE = "No intake"

# Aliases for milligrams, the only dosage unit converted to grams.
MILLIGRAM_UNITS = ["mg", "milligram", "milligrams"]

# Data quality constraints from the daily view specification.
REQUIRED_COLUMNS = ["user_id", "date", "email"]
ACTIVITY_RANGE = (0, 100)

USER_DAY_KEY = ["user_id", "date"]
VIEW_COLUMNS = [
    *USER_DAY_KEY,
    "email",
    "user_age_group",
    "experiment_name",
    "supplement_name",
    "dosage_grams",
    "is_placebo",
    "average_heart_rate",
    "average_glucose",
    "sleep_hours",
    "activity_level",
]


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Replace ``log_date`` with a parsed ``date`` column and drop rows without a valid date."""
    parsed = df.withColumn("date", parse_iso_date(col("log_date"))).drop("log_date")
    return parsed.filter(col("date").isNotNull())


def undated(df: DataFrame) -> DataFrame:
    """Return the rows dropped by ``filter_valid_dates``, with a rejection ``reason`` added."""
    rejected = df.filter(parse_iso_date(col("log_date")).isNull())
    return rejected.withColumn("reason", lit("bad_date"))


def dosage_grams() -> Column:
    """Convert milligram dosages to grams, leaving dosages in other units unchanged."""
    grams = convert_units(col("dosage"), col("dosage_unit"), MILLIGRAM_UNITS, 1000)
    return grams.alias("dosage_grams")


def age_group() -> Column:
    """Map ``age`` to its age group label."""
    return bucketize(col("age"), AGE_GROUPS, UNKNOWN_AGE).alias("user_age_group")


def with_experiment(usage: DataFrame, experiments: DataFrame) -> DataFrame:
    """Left join intakes to experiments to add the experiment name."""
    return join_on(usage, experiments, ["experiment_id"], "left", null_safe=True)


def build_daily_view(
    health: DataFrame, usage: DataFrame, experiments: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Left join each reading to the user's profile and same-day intakes, one row per intake.

    Readings without an intake appear once. Intakes on days without a reading are excluded;
    ``compute_daily_coverage`` counts those days.
    """
    readings = filter_valid_dates(health).withColumn(
        "sleep_hours", first_number(col("sleep_hours"))
    )
    intakes = filter_valid_dates(with_experiment(usage, experiments)).withColumn(
        "dosage_grams", dosage_grams()
    )
    entries = left_join_one_to_many(readings, intakes, USER_DAY_KEY, null_safe=True)
    enriched = join_on(entries, profiles, ["user_id"], "left", null_safe=True)
    view = enriched.select("*", age_group()).select(VIEW_COLUMNS)
    return fill_constant(view, {"supplement_name": NO_INTAKE})


def check_daily_view(
    health: DataFrame, usage: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Check the daily view for null required fields, out-of-range activity levels and duplicates.

    Row counts are computed per user and day as readings times intakes, without building the view,
    so large numbers of duplicates can be detected before they cause a join explosion.
    """
    out_of_range = ~col("activity_level").between(*ACTIVITY_RANGE)
    readings = filter_valid_dates(health).select(
        *USER_DAY_KEY, out_of_range.alias("out_of_range")
    )
    intakes = fill_constant(filter_valid_dates(usage), {"supplement_name": NO_INTAKE})
    intake_counts = intakes.groupBy(*USER_DAY_KEY, "supplement_name").agg(
        F.count("*").alias("intakes")
    )
    daily_counts = (
        readings.unionByName(intake_counts, allowMissingColumns=True)
        .groupBy(*USER_DAY_KEY)
        .agg(
            count_if(col("intakes").isNull()).alias("readings"),
            count_if("out_of_range").alias("out_of_range"),
            greatest(F.sum("intakes"), lit(1)).alias("rows_per_reading"),
            greatest(F.count("intakes"), lit(1)).alias("entries"),
        )
    )
    row_count = col("readings") * col("rows_per_reading")
    violations = {
        **{name: when(col(name).isNull(), row_count) for name in REQUIRED_COLUMNS},
        "activity_level": col("out_of_range") * col("rows_per_reading"),
        "daily_entry": row_count - col("entries"),
    }
    checks = explode_rows(
        {
            "check_name": name,
            "rows_checked": total(row_count),
            "violations": total(count),
        }
        for name, count in violations.items()
    )
    enriched = join_on(
        daily_counts.filter(row_count > 0),
        profiles,
        ["user_id"],
        "left",
        null_safe=True,
    )
    return enriched.agg(checks).withColumn("passed", col("violations") == 0)


def compute_daily_coverage(health: DataFrame, usage: DataFrame) -> DataFrame:
    """Count each user's days with only readings, only intakes, both and neither."""
    logs = union_with_label(
        {"health": health, "intake": usage},
        "kind",
        lambda df: filter_valid_dates(df).select(USER_DAY_KEY),
    )
    daily_flags = logs.groupBy(*USER_DAY_KEY).agg(
        bool_or(col("kind") == "health").alias("has_reading"),
        bool_or(col("kind") == "intake").alias("has_intake"),
    )
    has_reading = col("has_reading")
    has_intake = col("has_intake")
    return daily_flags.groupBy("user_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count_if(has_reading & has_intake).alias("both_days"),
        count_if(~has_intake).alias("health_only_days"),
        count_if(~has_reading).alias("intake_only_days"),
        (datediff(F.max("date"), F.min("date")) + 1 - F.count("*")).alias(
            "silent_days"
        ),
    )


def compare_supplement_to_placebo(
    health: DataFrame, usage: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Compute average readings on supplement days and placebo days for each experiment.

    Multiple intakes on the same day count as one exposure, and readings are deduplicated.
    """
    exposures = (
        filter_valid_dates(usage)
        .select(*USER_DAY_KEY, "experiment_id", "is_placebo")
        .dropna()
        .distinct()
    )
    readings = nan_to_null(filter_valid_dates(health).distinct())
    return (
        exposures.join(experiments, "experiment_id")
        .join(readings, USER_DAY_KEY)
        .groupBy("experiment_name", "is_placebo")
        .agg(
            count_distinct("user_id").alias("n_users"),
            F.count("*").alias("n_readings"),
            avg("average_heart_rate").alias("avg_heart_rate"),
            avg("average_glucose").alias("avg_glucose"),
            avg(first_number(col("sleep_hours"))).alias("avg_sleep_hours"),
            avg("activity_level").alias("avg_activity"),
        )
    )


def run_merge(
    spark: SparkSession,
    health_path: str,
    usage_path: str,
    experiments_path: str,
    profiles_path: str,
    output_dir: str,
) -> DataFrame:
    """Join the four trial tables into a daily view and quarantine rows with invalid dates."""
    health, usage, experiments, profiles = read_inputs(
        spark,
        (health_path, USER_HEALTH),
        # Read experiment IDs as strings: they are numeric in some sources and UUIDs in others.
        (usage_path, SUPPLEMENT_USAGE.with_columns(experiment_id="string")),
        (experiments_path, EXPERIMENTS.with_columns(experiment_id="string")),
        (profiles_path, USER_PROFILES),
    )
    view = build_daily_view(health, usage, experiments, profiles)
    view = save_parquet(view, join_path(output_dir, "daily_health.parquet"))
    outputs = {
        "rejected/user_health.parquet": undated(health),
        "rejected/supplement_usage.parquet": undated(usage),
        "quality/columns.csv": profile_columns(view),
    }
    write_outputs(spark, output_dir, outputs)
    return view

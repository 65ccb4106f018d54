"""Queries over the country API responses in ``landed_records``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.functions.nested import is_json_object
from tablewright.operators.shaping import union_with_label
from tablewright.plans import countries
from tablewright.queries.sql_fragments import (
    IS_JSON_OBJECT,
    json_feed,
    json_leaf,
    union_all,
)
from tablewright.scratch import materialize, scratch_path
from tablewright.sources.archives import write_archive
from tablewright.sources.data_folder import table_path
from tablewright.sources.feeds import load_feed
from tablewright.sources.schemas import LANDED_RECORDS
from tablewright.streaming.countries import refresh_countries
from tablewright.streaming.replay import replay_as_stream


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_feed(spark, data_dir, countries.FEED).filter(
        is_json_object(col("body"))
    )


def countries_api_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive, flatten, validate and export the responses, and return the flattened table."""
    output_dir = scratch_path(spark, "countries")
    return countries.run_load(spark, table_path(data_dir, LANDED_RECORDS), output_dir)


COUNTRIES_API_JOB_SQL = f"""
    SELECT record_id,
           doc ->> '$.name.common' AS country_name,
           doc ->> '$.name.official' AS official_name,
           doc ->> '$.capital[0]' AS capital,
           doc ->> '$.region' AS region,
           doc ->> '$.subregion' AS subregion,
           CASE WHEN json_type(doc, '$.population') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> '$.population' AS BIGINT) END AS population,
           CASE WHEN json_type(doc, '$.area') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (doc ->> '$.area')::DOUBLE END AS area,
           (doc ->> '$.languages.*')[1] AS main_language,
           (doc -> '$.currencies.*')[1] ->> '$.name' AS main_currency,
           doc ->> '$.cca3' AS country_code
    FROM {json_feed("countries")}
"""


def countries_archive_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the responses, rebuild the table from the archive, and return the replayed records."""
    archive_path = scratch_path(spark, "countries.jsonl")
    write_archive(load_feed(spark, data_dir, countries.FEED), archive_path)
    return countries.run_replay(spark, archive_path, scratch_path(spark, "countries"))


COUNTRIES_ARCHIVE_REPLAY_JOB_SQL = f"""
    SELECT record_id, file_name, landed_at, body, accepted,
           {json_leaf("cca3")} AS country_code,
           {json_leaf("name.common")} AS country_name,
           CASE WHEN json_type((doc -> '$.languages.*')[1]) = 'VARCHAR'
                THEN (doc ->> '$.languages.*')[1] END AS main_language,
           {json_leaf("population", "BIGINT")} AS population,
           {json_leaf("area", "DOUBLE")} AS area
    FROM (
        SELECT *, {IS_JSON_OBJECT} AS accepted, try_cast(body AS JSON) AS doc
        FROM landed_records WHERE feed = 'countries'
    )
"""


def countries_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the flattened table's shape, null counts, duplicate codes and rows per region."""
    return countries.validate_countries(
        materialize(countries.flatten(_load_documents(spark, data_dir)))
    )


COUNTRIES_VALIDATION_SQL = f"""
    WITH flat AS (SELECT * EXCLUDE (record_id) FROM ({COUNTRIES_API_JOB_SQL}))
    SELECT 'shape' AS check_name, unnest(['rows', 'columns']) AS subject,
           unnest([count(*), 10]) AS n
    FROM flat
    UNION ALL
    SELECT 'nulls', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM flat) ON COLUMNS(*))
    UNION ALL
    SELECT 'duplicates', 'country_code', count(*) - count(DISTINCT [country_code]) FROM flat
    UNION ALL
    SELECT 'region', region, count(*) FROM flat WHERE region IS NOT NULL GROUP BY region
"""


def countries_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate country count, population and area by region."""
    return countries.aggregate_by_region(
        countries.extract_report_columns(_load_documents(spark, data_dir))
    )


COUNTRIES_BY_REGION_SQL = f"""
    SELECT region,
           count(country_code) AS total_countries,
           coalesce(sum(population), 0)::BIGINT AS total_population,
           avg(population) AS avg_population,
           coalesce(sum(area), 0) AS total_area
    FROM ({COUNTRIES_API_JOB_SQL})
    WHERE region IS NOT NULL
    GROUP BY region
"""


def countries_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by population and by area."""
    countries_df = materialize(
        countries.extract_report_columns(_load_documents(spark, data_dir))
    )
    top_countries_by_metric = {
        metric: countries.get_top_countries(countries_df, metric)
        .withColumn("metric_value", col(metric).cast("double"))
        .drop(metric)
        for metric in countries.METRICS
    }
    return union_with_label(top_countries_by_metric, "metric")


COUNTRIES_TOP_TEN_SQL = union_all(f"""SELECT '{metric}' AS metric,
               row_number() OVER (ORDER BY {metric} DESC NULLS LAST, record_id) AS position,
               record_id, country_name, region, {metric}::DOUBLE AS metric_value
        FROM ({COUNTRIES_API_JOB_SQL})
        QUALIFY position <= 10""" for metric in countries.METRICS)


def stream_countries_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landed records as a stream, keeping the latest record for each country."""
    stream_df = replay_as_stream(spark, data_dir, LANDED_RECORDS)
    return refresh_countries(stream_df, scratch_path(spark, "countries"))


STREAM_COUNTRIES_REFRESH_SQL = f"""
    SELECT country_code, record_id, country_name, region, population, area,
           count(*) OVER (PARTITION BY country_code) AS n_fetches
    FROM ({COUNTRIES_API_JOB_SQL})
    WHERE country_code IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY country_code)
"""

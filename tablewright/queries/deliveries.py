"""Queries that validate and profile the feeds in ``landed_records``."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans import deliveries
from tablewright.queries.sql_fragments import (
    CSV_RECORDS,
    IS_JSON_OBJECT,
    MISSING_TOKENS,
    PLAIN_DECIMAL,
    is_number_or_missing,
)
from tablewright.scratch import scratch_path
from tablewright.sources.data_folder import load_table, table_path
from tablewright.sources.schemas import LANDED_RECORDS


def landed_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every record against its feed's format, and return the rejected records."""
    output_dir = scratch_path(spark, "deliveries")
    rejected_df = deliveries.run_quarantine(
        spark, table_path(data_dir, LANDED_RECORDS), output_dir
    )
    return rejected_df.select("record_id", "feed", "file_name", "reason")


LANDED_RECORD_QUARANTINE_SQL = f"""
    SELECT record_id, feed, file_name,
           CASE WHEN feed NOT IN
                     ('countries', 'electricity_capability', 'electricity_sales', 'smartphones')
                    THEN 'unknown_feed'
                WHEN coalesce(body, '') = '' THEN 'no_body'
                WHEN feed IN ('countries', 'electricity_capability')
                    THEN if({IS_JSON_OBJECT}, NULL, 'not_json_object')
                WHEN len(fields) IS DISTINCT FROM if(feed = 'smartphones', 9, 7) THEN 'bad_fields'
                WHEN NOT list_bool_and([
                    {is_number_or_missing("field")}
                    FOR field IN if(feed = 'smartphones', fields[3:8], fields[6:6])
                ]) THEN 'bad_number'
           END AS reason
    FROM {CSV_RECORDS}
    WHERE reason IS NOT NULL
"""


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the field types of the CSV feeds, and register each feed as a table."""
    return deliveries.register_csv_feeds(load_table(spark, data_dir, LANDED_RECORDS))


CSV_TYPE_INFERENCE_SQL = f"""
    WITH cells AS (
        SELECT feed, generate_subscripts(fields, 1) AS field_position, unnest(fields) AS cell
        FROM {CSV_RECORDS}
        WHERE len(fields) = CASE feed WHEN 'electricity_sales' THEN 7 WHEN 'smartphones' THEN 9 END
    )
    SELECT feed, field_position,
           count(*) FILTER (cell IN {MISSING_TOKENS}) AS n_missing,
           count(*) FILTER (regexp_full_match(cell, '-?[0-9]{{1,18}}')) AS n_integer,
           count(*) FILTER (regexp_full_match(cell, {PLAIN_DECIMAL})) - n_integer AS n_decimal,
           count(*) - n_missing - n_integer - n_decimal AS n_text,
           CASE WHEN n_text > 0 OR n_missing = count(*) THEN 'string'
                WHEN n_decimal > 0 THEN 'double'
                ELSE 'bigint' END AS inferred_type
    FROM cells
    GROUP BY feed, field_position
"""


def json_leaf_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each JSON feed's leaf paths: record and null counts, first and last landing times."""
    return deliveries.profile_json_leaves(load_table(spark, data_dir, LANDED_RECORDS))


JSON_LEAF_PROFILE_SQL = f"""
    WITH RECURSIVE nodes AS (
        SELECT record_id, feed, landed_at, []::VARCHAR[] AS keys, try_cast(body AS JSON) AS node
        FROM landed_records
        WHERE feed IN ('countries', 'electricity_capability') AND {IS_JSON_OBJECT}
        UNION ALL
        SELECT record_id, feed, landed_at, list_append(keys, member.key), member.value
        FROM (
            SELECT *, unnest(map_entries(try_cast(node AS MAP(VARCHAR, JSON)))) AS member
            FROM nodes WHERE json_type(node) = 'OBJECT'
        )
    )
    SELECT feed,
           array_to_string(keys, '.') AS leaf_path,
           count(DISTINCT record_id) AS n_records,
           count(DISTINCT record_id) FILTER (coalesce(json_type(node), 'NULL') = 'NULL') AS n_null,
           min(landed_at) AS first_landed_at,
           max(landed_at) AS last_landed_at
    FROM nodes
    WHERE json_type(node) IS DISTINCT FROM 'OBJECT'
    GROUP BY 1, 2
"""

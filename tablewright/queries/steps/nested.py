"""Steps that extract nested fields from the country responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.functions import nested
from tablewright.operators.shaping import flatten_structs
from tablewright.plans import countries
from tablewright.queries.sql_fragments import json_feed
from tablewright.sources.feeds import load_feed

_RESPONSES = json_feed("countries")


def _load_country_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    responses_df = load_feed(spark, data_dir, countries.FEED)
    return countries.parse_responses(
        responses_df.filter(nested.is_json_object(col("body")))
    )


def struct_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract common and official country names, or null if the field or its parent is missing."""
    return _load_country_documents(spark, data_dir).select(
        "record_id", "name.common", "name.official"
    )


STRUCT_FIELD_SQL = f"""
    SELECT record_id, doc ->> '$.name.common' AS common, doc ->> '$.name.official' AS official
    FROM {_RESPONSES}
"""


def array_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first element of each country's ``capital`` array."""
    capital = nested.array_first(col("capital")).alias("capital")
    return _load_country_documents(spark, data_dir).select("record_id", capital)


ARRAY_FIRST_SQL = (
    f"SELECT record_id, doc ->> '$.capital[0]' AS capital FROM {_RESPONSES}"
)


def map_first_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first value of each country's ``languages`` map."""
    language = nested.map_first_value(col("languages")).alias("language")
    return _load_country_documents(spark, data_dir).select("record_id", language)


MAP_FIRST_VALUE_SQL = f"""
    SELECT record_id, (doc ->> '$.languages.*')[1] AS language FROM {_RESPONSES}
"""


def json_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the ``name`` struct into dotted column names, leaving the ``capital`` array as is."""
    return flatten_structs(
        _load_country_documents(spark, data_dir).select("record_id", "name", "capital")
    )


JSON_FLATTEN_SQL = f"""
    SELECT record_id,
           doc ->> '$.name.common' AS "name.common",
           doc ->> '$.name.official' AS "name.official",
           try_cast(doc -> '$.capital' AS VARCHAR[]) AS capital
    FROM {_RESPONSES}
"""

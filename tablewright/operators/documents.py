"""Operators for JSON documents whose schema is not known in advance.

A leaf is any non-object value, at any depth. Arrays are leaves and are not traversed. The JSON
column must contain only valid JSON objects.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    inline,
    lit,
    map_entries,
    parse_json,
    schema_of_variant,
    schema_of_variant_agg,
    struct,
    try_element_at,
    try_variant_get,
    when,
)

from tablewright.functions.columns import with_pushdown_barrier, typed_null
from tablewright.functions.text import is_full_match
from tablewright.operators.shaping import union_all
from tablewright.scratch import materialize

LEVELS_PER_PASS = 4

_KEY_WITH_DOT = r'(?:\.|\\u002[eE])(?:[^"\\.]++|\\.)*+"\s*+:'

# Storage types for variant type names that have no column type of the same name.
_STORAGE_TYPES = {
    "OBJECT<>": "STRING",
    "OBJECT<": "STRUCT<",
    "DECIMAL": "DOUBLE",
    "VOID": "STRING",
    "VARIANT": "STRING",
}
# The variant types that may be read as each column type.
_COMPATIBLE_TYPE_PATTERNS = {
    "string": "STRING",
    "boolean": "BOOLEAN",
    "bigint": "BIGINT",
    "double": r"BIGINT|DOUBLE|DECIMAL\(.*\)",
    "array<string>": "ARRAY<(?:STRING|VOID)>",
}
_FIELD_OR_TYPE = re.compile(
    r"`[^`]*`|\w+:|(OBJECT<>?|DECIMAL|VOID|VARIANT)(?:\(\d+,\d+\))?"
)


def aggregate_leaves(
    df: DataFrame, json_col: str, group_by: Sequence[str] = (), /, **aggregates: Column
) -> DataFrame:
    """Aggregate the leaves of all documents, grouped by ``group_by`` and the leaf path ``keys``.

    Aggregates can reference the leaf's variant ``value`` and the other columns of ``df``. Runs in
    one pass unless objects are nested more than ``LEVELS_PER_PASS`` levels deep.
    """
    passthrough_cols = [name for name in df.columns if name != json_col]
    is_object = _variant_to_map(col("value")).isNotNull()

    def explode_levels(nodes: DataFrame) -> DataFrame:
        for _ in range(LEVELS_PER_PASS):
            nodes = _explode_objects(nodes, passthrough_cols)
        return nodes

    def aggregate_nodes(nodes: DataFrame) -> DataFrame:
        agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
        has_nested_objects = bool_or(is_object).alias("_unopened")
        return materialize(
            nodes.groupBy(*group_by, "keys").agg(*agg_exprs, has_nested_objects)
        )

    roots = parse_documents(df, json_col, "value")
    nodes = explode_levels(roots.withColumn("keys", array().cast("array<string>")))
    summary = aggregate_nodes(nodes)
    if not summary.filter("_unopened").isEmpty():
        # Process deeply nested objects separately so they do not lengthen the plan for all rows.
        leaves = [nodes.filter(~is_object)]
        while not (nested_objects := materialize(nodes.filter(is_object))).isEmpty():
            nodes = explode_levels(nested_objects)
            leaves.append(nodes.filter(~is_object))
        summary = aggregate_nodes(union_all(leaves))
    return summary.drop("_unopened")


def has_dotted_key(document: Column) -> Column:
    """Flag every document with a dot in a key, the only case where leaf paths can collide."""
    return document.rlike(_KEY_WITH_DOT)


def extract_leaf_columns(
    df: DataFrame, json_col: str, types: Mapping[str, str]
) -> DataFrame:
    """Replace ``json_col`` with the leaves at the given dotted paths, named with ``_`` for dots."""
    leaves = [
        get_typed_leaf(col("_document"), path.split("."), dtype).alias(
            path.replace(".", "_")
        )
        for path, dtype in types.items()
    ]
    passthrough_cols = [name for name in df.columns if name != json_col]
    return parse_documents(df, json_col, "_document").select(*passthrough_cols, *leaves)


def get_typed_leaf(
    document: Column, keys: Sequence[str | Column], dtype: str
) -> Column:
    """Return a parsed document's leaf at the exact path ``keys``, or null on a type mismatch.

    The only type coercion allowed is from integer to double.
    """
    value = _get_nested_value(document, keys)
    is_compatible = is_full_match(
        schema_of_variant(value), _COMPATIBLE_TYPE_PATTERNS[dtype]
    )
    return when(is_compatible, try_variant_get(value, "$", dtype))


def flatten_documents(df: DataFrame, json_col: str) -> DataFrame:
    """Replace ``json_col`` with one typed column per leaf found in any document.

    Columns are named by their dotted path, and mixed-type leaves become strings. Spark cannot
    store names that differ only in case, so the last in code point order (the lowercase one)
    keeps its name and the others get the suffixes ``#2``, ``#3`` and so on.
    """
    schemas = aggregate_leaves(
        df.select(json_col), json_col, kind=schema_of_variant_agg("value")
    )
    paths_by_name = defaultdict(list)
    for keys, variant_schema in sorted(schemas.collect()):
        paths_by_name[".".join(keys)].append((keys, _to_storage_type(variant_schema)))

    passthrough_cols = [name for name in df.columns if name != json_col]
    counts = Counter(name.lower() for name in passthrough_cols)
    leaves = {}
    for name, paths in sorted(paths_by_name.items(), reverse=True):
        types = {dtype for _, dtype in paths}
        dtype = types.pop() if len(types) == 1 else "STRING"
        value = coalesce(
            *[_extract_leaf(col("_document"), keys, dtype) for keys, _ in paths]
        )
        counts[name.lower()] += 1
        leaves[
            name if counts[name.lower()] == 1 else f"{name}#{counts[name.lower()]}"
        ] = value
    columns = [leaves[name].alias(name) for name in sorted(leaves)]
    return parse_documents(df, json_col, "_document").select(
        *passthrough_cols, *columns
    )


def parse_documents(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Replace a JSON string column with a parsed variant column."""
    # JSON allows duplicate keys, with the last value taking precedence. Spark's variant parser
    # rejects them unless this session config is enabled; there is no per-call option.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    passthrough_cols = [name for name in df.columns if name != json_col]
    return df.select(
        *passthrough_cols, with_pushdown_barrier(parse_json(json_col)).alias(output_col)
    )


def _variant_to_map(value: Column) -> Column:
    return try_variant_get(value, "$", "map<string,variant>")


def _explode_objects(nodes: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Explode each object into one row per field, passing leaves through unchanged."""
    leaf_entry = array(struct(typed_null("string").alias("key"), col("value")))
    entries = coalesce(map_entries(_variant_to_map(col("value"))), leaf_entry)
    keys, key = col("keys"), col("key")
    path = when(key.isNull(), keys).otherwise(concat(keys, array(key)))
    exploded_df = nodes.select(*passthrough_cols, "keys", inline(entries))
    return exploded_df.select(*passthrough_cols, path.alias("keys"), "value")


def _to_storage_type(variant_schema: str) -> str:
    return _FIELD_OR_TYPE.sub(
        lambda match: _STORAGE_TYPES.get(match[1], match[0]), variant_schema
    )


def _get_nested_value(document: Column, keys: Sequence[str | Column]) -> Column:
    if all(isinstance(key, str) and re.fullmatch(r"\w+", key) for key in keys):
        return try_variant_get(document, "$." + ".".join(keys), "variant")
    # Fall back to map lookups, since a JSON path cannot express every key.
    for key in keys:
        document = try_element_at(_variant_to_map(document), lit(key))
    return document


def _extract_leaf(document: Column, keys: Sequence[str], storage_type: str) -> Column:
    value = _get_nested_value(document, keys)
    if storage_type == "STRING":
        # The same path may be a leaf in one document and an object in another.
        value = when(_variant_to_map(value).isNull(), value)
    return try_variant_get(value, "$", storage_type)

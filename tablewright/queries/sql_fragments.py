"""DuckDB SQL fragments shared by multiple queries."""

MISSING_TOKENS = "('', 'NA', 'N/A', 'NaN', 'null')"
PLAIN_DECIMAL = r"'-?[0-9]+(\.[0-9]+)?'"

_CSV_FIELD = '("([^"]|"")*"|[^",]*)'

# All landed records, with the body parsed into unquoted ``fields`` (null for malformed CSV).
CSV_RECORDS = f"""(
    SELECT *,
           CASE WHEN regexp_full_match(body || ',', '({_CSV_FIELD},)+') THEN [
               CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
               FOR f IN regexp_extract_all(body || ',', '{_CSV_FIELD},', 1)
           ] END AS fields
    FROM landed_records
)"""

IS_JSON_OBJECT = "coalesce(try(json_type(body)) = 'OBJECT', false)"


def iso_date(expr: str) -> str:
    """Build SQL that parses a strict ``yyyy-MM-dd`` date, returning null if it is invalid."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
        f" AND {expr} >= '0001' THEN try_cast({expr} AS DATE) END"
    )


def without_nan(expr: str) -> str:
    """Build SQL that replaces NaN with null.

    Avoids ``isnan``, which DuckDB may evaluate from Parquet min/max statistics that exclude NaN.
    """
    return f"CASE WHEN {expr}::VARCHAR NOT LIKE '%nan' THEN {expr} END"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Build SQL for an exact ratio of integers, rounded half away from zero to two decimals."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif({denominator}, 0)"
    return f"(sign({dividend}) * ((abs({dividend}) * 1000 // {divisor} + 5) // 10))::DOUBLE / 100"


def is_number_or_missing(field: str) -> str:
    """Build a predicate that checks whether a CSV field is a number or a missing-value token."""
    return (
        f"({field} IN {MISSING_TOKENS} OR regexp_full_match({field}, {PLAIN_DECIMAL}))"
    )


def csv_feed(feed: str, column_names: str, numeric_positions: range) -> str:
    """Build a subquery of a CSV feed's valid records. ``numeric_positions`` is 1-based."""
    fields = column_names.split()
    columns = [
        f"try_cast(CASE WHEN fields[{i}] NOT IN {MISSING_TOKENS} THEN fields[{i}] END"
        f" AS {'DOUBLE' if i in numeric_positions else 'VARCHAR'}) AS {name}"
        for i, name in enumerate(fields, start=1)
    ]
    checks = " AND ".join(
        is_number_or_missing(f"fields[{i}]") for i in numeric_positions
    )
    return f"""(
        SELECT record_id, {", ".join(columns)}
        FROM {CSV_RECORDS}
        WHERE feed = '{feed}' AND len(fields) = {len(fields)} AND {checks}
    )"""


def json_feed(feed: str) -> str:
    """Build a subquery of a feed's JSON object records, with the parsed body as ``doc``."""
    return f"""(
        SELECT *, try_cast(body AS JSON) AS doc
        FROM landed_records
        WHERE feed = '{feed}' AND {IS_JSON_OBJECT}
    )"""


def json_leaf(path: str, sql_type: str = "VARCHAR") -> str:
    """Build SQL that extracts the scalar at a dotted path in ``doc``, or null on type mismatch."""
    integer_types = "'BIGINT', 'UBIGINT'"
    allowed_types = {
        "BIGINT": integer_types,
        "DOUBLE": f"{integer_types}, 'DOUBLE'",
    }.get(sql_type, f"'{sql_type}'")
    return (
        f"CASE WHEN json_type(doc, '$.{path}') IN ({allowed_types})"
        f" THEN try_cast(doc ->> '$.{path}' AS {sql_type}) END"
    )


def union_all(selects) -> str:
    """Combine SELECT statements with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({select})" for select in selects)

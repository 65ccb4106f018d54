"""Fuzz feed parsing against pure Python references, using deliberately corrupted synthetic data."""

import json
import random
from collections import Counter
from datetime import datetime

from pyspark.sql.functions import col

from tablewright.functions.csv_records import is_csv_record
from tablewright.functions.nested import is_json_object
from tablewright.plans import countries, deliveries
from tablewright.sources.schemas import LANDED_RECORDS
from tests.compare import assert_same_rows, rows
from tests.tables import table

SAMPLE_COUNTRY = {
    "name": {"common": "Ås", "official": 'The "Free" Ås'},
    "capital": ["Tor", "Bro"],
    "region": "North",
    "population": 12,
    "languages": {"zz": "Zed", "aa": "Ay"},
    "subregion": "",
    "area": 3.5,
    "currencies": {"ZZZ": {"symbol": "z", "name": "Zloot"}, "AAA": {"name": "Aur"}},
    "cca3": "ASA",
}

ARBITRARY_JSON_VALUES = [
    None,
    True,
    -7,
    0,
    2.0,
    1e30,
    "",
    "12",
    "NaN",
    [],
    [None],
    [[1]],
    {},
    {"x": {"y": 1}},
]


def landed(spark, bodies):
    timestamp = datetime(2024, 1, 1)
    data = [
        (n, countries.FEED, "file", timestamp, body) for n, body in enumerate(bodies)
    ]
    return table(spark, LANDED_RECORDS, data)


def corrupt_text(rng: random.Random, text: str, tokens) -> str:
    for _ in range(rng.randint(1, 3)):
        offset = rng.randrange(len(text) + 1)
        text = text[:offset] + rng.choice(tokens) + text[offset + rng.randrange(3) :]
    return text


def is_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text, parse_constant=int), dict)
    except ValueError:
        return False


def test_json_validation_matches_stdlib_parser(spark):
    rng = random.Random(11)
    tokens = [
        *"{}[],:\"'\\ \t\n\0/-+.0e",
        "",
        "null",
        "NaN",
        "\\u00",
        "\ufeff",
        "//",
        "},{",
    ]
    seed_documents = [
        SAMPLE_COUNTRY,
        {"seal": {"a": [1, {"b": "c"}]}, "x": 1},
        {"seal": "1"},
        {},
    ]
    bodies = [
        corrupt_text(rng, json.dumps(rng.choice(seed_documents)), tokens)
        for _ in range(40_000)
    ]
    result_df = landed(spark, bodies).select("body", is_json_object(col("body")))
    assert [
        body for body, is_valid in rows(result_df) if is_valid != is_object(body)
    ] == []


def count_csv_fields(record: str) -> int | None:
    """Count a CSV record's fields with a state machine. Return ``None`` if quoting is invalid."""
    quote_transitions = {"start": "quoted", "quoted": "closed", "closed": "quoted"}
    char_transitions = {"start": "plain", "plain": "plain", "quoted": "quoted"}
    state, count = "start", 1
    for char in record:
        if char == "," and state in ("start", "plain", "closed"):
            state, count = "start", count + 1
        else:
            state = (quote_transitions if char == '"' else char_transitions).get(state)
    return count if state in ("start", "plain", "closed") else None


def test_csv_validation_matches_reference_parser(spark):
    rng = random.Random(12)
    bodies = [
        corrupt_text(rng, 'a,"b,""c""",,d', ['"', '""', ",", "\n", "x", ""])
        for _ in range(20_000)
    ]
    result_df = landed(spark, bodies).select("body", is_csv_record(col("body"), 4))
    assert [
        body
        for body, is_valid in rows(result_df)
        if is_valid != (count_csv_fields(body) == 4)
    ] == []


def flatten_country(document: dict) -> tuple:
    def keep_if_type(value, *allowed_types):
        return value if type(value) in allowed_types else None

    def first(values):
        return next(iter(values or []), None)

    name, languages, currencies = (
        keep_if_type(document.get(key), dict) or {}
        for key in ("name", "languages", "currencies")
    )
    area = keep_if_type(document.get("area"), int, float)
    return (
        name.get("common"),
        name.get("official"),
        first(keep_if_type(document.get("capital"), list)),
        document.get("region"),
        document.get("subregion"),
        keep_if_type(document.get("population"), int),
        None if area is None else float(area),
        first(languages.values()),
        (keep_if_type(first(currencies.values()), dict) or {}).get("name"),
        document.get("cca3"),
    )


def test_country_type_mismatch_nulls_only_the_affected_field(spark):
    rng, documents = random.Random(13), []
    fuzz_values = {
        key: ARBITRARY_JSON_VALUES
        for key in ("name", "population", "area", "currencies")
    }
    fuzz_values["capital"] = [
        value for value in ARBITRARY_JSON_VALUES if value != [[1]]
    ]
    fuzz_values["languages"] = ARBITRARY_JSON_VALUES[:-1]
    for _ in range(5_000):
        overrides = {
            key: rng.choice(fuzz_values[key])
            for key in rng.sample(list(fuzz_values), 3)
        }
        documents.append(
            dict(rng.sample(list((SAMPLE_COUNTRY | overrides).items()), 8))
        )
    flat_df = countries.flatten(landed(spark, map(json.dumps, documents)))
    assert_same_rows(
        flat_df,
        [(n, *flatten_country(document)) for n, document in enumerate(documents)],
    )


def test_leaf_profile_matches_recursive_traversal(spark):
    rng = random.Random(14)

    def generate_tree(depth: int) -> dict:
        keys = rng.sample(
            ["a", "A", "b", "a.b", "", ".", 'é"', "a\\"], rng.randrange(4)
        )
        is_branch = depth and rng.random() < 0.6
        return {
            key: (
                generate_tree(depth - 1)
                if is_branch
                else rng.choice(ARBITRARY_JSON_VALUES)
            )
            for key in keys
        }

    def get_leaves(value, *keys) -> set[tuple[str, bool]]:
        if not isinstance(value, dict):
            return {(".".join(keys), value is None)}
        return {
            leaf
            for key, child in value.items()
            for leaf in get_leaves(child, *keys, key)
        }

    documents = [generate_tree(5) for _ in range(500)] + [{"a.b": None, "a": {"b": 1}}]
    record_counts = Counter(
        path for leaves in map(get_leaves, documents) for path in dict(leaves)
    )
    null_counts = Counter(
        path
        for leaves in map(get_leaves, documents)
        for path, is_null in leaves
        if is_null
    )
    profile_df = deliveries.profile_json_leaves(
        landed(spark, map(json.dumps, documents))
    )
    expected = [
        (path, count, null_counts[path]) for path, count in record_counts.items()
    ]
    assert_same_rows(profile_df.select("leaf_path", "n_records", "n_null"), expected)

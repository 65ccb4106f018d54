"""Tests for flattening JSON documents with an unknown schema."""

import json

from tablewright.operators.documents import flatten_documents, extract_leaf_columns
from tests.compare import assert_same_rows
from tests.tables import table


def flatten(spark, documents):
    bodies = [doc if isinstance(doc, str) else json.dumps(doc) for doc in documents]
    records_df = table(spark, "id int, body string", enumerate(bodies))
    return flatten_documents(records_df, "body")


def collect_non_null_fields(flat_df) -> list[dict]:
    records = [
        row.asDict(recursive=True) for row in flat_df.orderBy("id").drop("id").collect()
    ]
    return [
        {name: value for name, value in r.items() if value is not None} for r in records
    ]


def test_infers_narrowest_common_type_for_each_leaf(spark):
    documents = [
        {
            "n": 2**60,
            "x": 1,
            "on": True,
            "mixed": 1,
            "tags": [],
            "log": [{"VOID": 1}],
            "no": None,
        },
        {
            "x": 2.5,
            "mixed": [1],
            "tags": ["a"],
            "log": [{"VOID": 1.5, "a b": "c"}],
            "empty": {},
        },
    ]
    flat_df = flatten(spark, documents)
    assert dict(flat_df.drop("id").dtypes) == {
        "log": "array<struct<VOID:double,a b:string>>",
        "mixed": "string",
        "n": "bigint",
        "no": "string",
        "on": "boolean",
        "tags": "array<string>",
        "x": "double",
    }
    first, second = collect_non_null_fields(flat_df)
    assert (first["n"], first["tags"], first["mixed"], second["mixed"]) == (
        2**60,
        [],
        "1",
        "[1]",
    )


def test_field_can_be_leaf_in_one_document_and_object_in_another(spark):
    flat_df = flatten(
        spark, [{"owner": "Ann"}, {"owner": {"name": "Bo"}}, {"owner": '{"name": 1}'}]
    )
    assert collect_non_null_fields(flat_df) == [
        {"owner": "Ann"},
        {"owner.name": "Bo"},
        {"owner": '{"name": 1}'},
    ]


def test_handles_special_characters_and_key_collisions(spark):
    documents = [
        {"a.b": 1, "name": "x", "it's": {'"`?': 2}, "id": 3},
        {"a": {"b": 4}, "name": "y", "Name": "z"},
        '{"twice": 1, "twice": 2}',
    ]
    assert collect_non_null_fields(flatten(spark, documents)) == [
        {"a.b": 1, "name": "x", "it's.\"`?": 2, "id#2": 3},
        {"a.b": 4, "name": "y", "Name#2": "z"},
        {"twice": 2},
    ]


def test_flattens_deeply_nested_documents(spark):
    flat_df = flatten(spark, [{"top": 1}, '{"a":' * 20 + '"end"' + "}" * 20])
    assert collect_non_null_fields(flat_df) == [{"top": 1}, {".".join("a" * 20): "end"}]


def test_very_wide_record_does_not_break_flattening(spark):
    flat_df = flatten(spark, [{"usual": 1}, {f"k{n}": n for n in range(10_001)}])
    assert len(flat_df.columns) == 10_003
    assert collect_non_null_fields(flat_df.select("id", "usual", "k10000")) == [
        {"usual": 1},
        {"k10000": 10_000},
    ]


def test_case_collision_suffixes_do_not_depend_on_key_frequency(spark):
    flat_df = flatten(spark, [{"Period": "a"}, {"Period": "b"}, {"period": "c"}])
    assert collect_non_null_fields(flat_df) == [
        {"Period#2": "a"},
        {"Period#2": "b"},
        {"period": "c"},
    ]


def test_extract_leaf_columns_requires_exact_path_and_type(spark):
    documents = [
        {"id": "q", "on": True, "size": {"mw": 3}, "tags": []},
        {"ID": "q", "on": "yes", "size": {"mw": "NaN"}, "tags": "[]"},
        {"id": 7, "on": 1, "size.mw": 2.5, "tags": [1]},
    ]
    leaf_types = {
        "id": "string",
        "on": "boolean",
        "size.mw": "double",
        "tags": "array<string>",
    }
    records_df = table(
        spark, "n int, body string", enumerate(map(json.dumps, documents))
    )
    expected = [(0, "q", True, 3.0, []), (1, *[None] * 4), (2, *[None] * 4)]
    assert_same_rows(extract_leaf_columns(records_df, "body", leaf_types), expected)

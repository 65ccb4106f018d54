"""Tests for file, feed and database sources. The malformed files are synthetic test data."""

import csv
import json
import uuid
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tablewright.sources import archives, database, exports, feeds, files, inputs
from tablewright.sources.inference import register_csv
from tablewright.sources.json_files import split_elements
from tablewright.sources.schemas import (
    LANDED_RECORDS,
    SALARIES,
    SERVER_LOGS,
    TableSchema,
)
from tests.compare import assert_same_rows, rows
from tests.odd_rows import SPECIAL_CHARS_TEXT
from tests.tables import table, write_parquet, write_text

NOTES_SCHEMA = TableSchema("notes", {"id": "bigint", "note": "string"})


def test_csv_output_is_readable_by_standard_parser(spark, tmp_path):
    texts = [SPECIAL_CHARS_TEXT, "\\", "#", "NA", "007", "a\rb", None]
    notes = table(spark, NOTES_SCHEMA, enumerate(texts)).coalesce(1)
    files.write_table(notes, tmp_path / "notes.csv")

    (part_file,) = (tmp_path / "notes.csv").glob("part-*")
    with part_file.open(encoding="utf-8", newline="") as file:
        csv_rows = list(csv.reader(file))
    assert csv_rows == [
        ["id", "note"],
        *[[str(n), text or ""] for n, text in enumerate(texts)],
    ]
    assert_same_rows(
        inputs.read_table(spark, tmp_path / "notes.csv", NOTES_SCHEMA), notes
    )


@pytest.mark.parametrize("name", ["out.csv", "out.parquet"])
def test_write_overwrites_existing_output(spark, tmp_path, name):
    files.write_table(table(spark, NOTES_SCHEMA, [(1, "a"), (2, "b")]), tmp_path / name)
    files.write_table(table(spark, NOTES_SCHEMA, []), tmp_path / name)
    assert rows(inputs.read_table(spark, tmp_path / name, NOTES_SCHEMA)) == []


@pytest.mark.parametrize("name", ["out.CSV", "out.json", "csv"])
def test_unsupported_extension_is_rejected_before_writing(spark, tmp_path, name):
    source = write_parquet(tmp_path / "in.parquet", NOTES_SCHEMA, [(1, "a")])
    with pytest.raises(ValueError, match=".csv or .parquet"):
        exports.convert(spark, source, tmp_path / name)
    assert not (tmp_path / name).exists()


@pytest.mark.parametrize("name", ["absent.csv", "absent.parquet"])
def test_missing_input_error_includes_file_name(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError, match=name):
        inputs.read_table(spark, tmp_path / name, NOTES_SCHEMA)


def test_columns_are_resolved_by_name_or_alias_in_any_order(spark, tmp_path):
    text = "Method,extra,timestamp,status_code\r\nNA,x,2024-09-08 00:30:00,NA\r\n"
    schema = SERVER_LOGS.only("request_ts", "http_method", "status_code")
    path = write_text(tmp_path / "logs.csv", text)
    expected = [(datetime(2024, 9, 8, 0, 30), "NA", None)]
    assert rows(inputs.read_table(spark, path, schema)) == expected
    with pytest.raises(inputs.SchemaError, match="endpoint"):
        inputs.read_table(spark, path, SERVER_LOGS)


def test_row_position_is_sequential_across_files_and_splits(spark, tmp_path, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 300, "spark.sql.files.openCostInBytes": 1}
    )
    for name, notes in {"b": range(50, 400), "a": range(1, 50)}.items():
        write_text(
            tmp_path / "in.csv" / f"{name}.csv", "\n".join(["note", *map(str, notes)])
        )
    schema = TableSchema("notes", NOTES_SCHEMA.columns, multiline=False)
    numbered_df = inputs.read_input(spark, tmp_path / "in.csv", schema, position="id")
    assert_same_rows(numbered_df, [(n, str(n)) for n in range(1, 400)])


@pytest.mark.parametrize(
    "last_note, multiline", [('a, "b"', False), ("two\n400,lines", True)]
)
@pytest.mark.parametrize("endings", [("\r\n", "\n"), ("\n", "\r\n")])
@pytest.mark.parametrize("split_bytes", [300, 2**27])
def test_csv_rows_are_independent_of_split_size_and_line_endings(
    spark, tmp_path, configure, last_note, multiline, endings, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    data = [
        *[(n, [f"note, {n}", "plain", None][n % 3]) for n in range(399)],
        (399, last_note),
    ]
    with (tmp_path / "notes.csv").open("w", newline="") as file:
        csv.writer(file, lineterminator=endings[0]).writerows(
            [NOTES_SCHEMA.columns, *data[:200]]
        )
        csv.writer(file, lineterminator=endings[1]).writerows(data[200:])
    notes = inputs.read_table(
        spark, tmp_path / "notes.csv", replace(NOTES_SCHEMA, multiline=multiline)
    )
    assert (notes.rdd.getNumPartitions() > 1) == (split_bytes == 300 and not multiline)
    assert_same_rows(notes, data)


@pytest.mark.parametrize("multiline", [False, True])
def test_csv_read_skips_blank_lines_and_fails_on_malformed_lines(
    spark, tmp_path, multiline
):
    path = write_text(tmp_path / "blank.csv", "\ufeffid,note\r\n1,a\r\n\r\n\n,\r\n\r\n")
    notes = files.read_file(spark, path, multiline)
    assert (notes.columns, notes.count()) == (["id", "note"], 2)
    assert rows(notes) == [("1", "a"), (None, None)]
    with pytest.raises(Exception, match="Malformed|FAILED_READ_FILE"):
        rows(
            files.read_file(
                spark, write_text(tmp_path / "x.csv", "id,note\n1,a,b"), multiline
            )
        )


@pytest.mark.parametrize("split_bytes", [4_000, 2**27])
def test_csv_feed_rejects_only_lines_with_malformed_quotes(
    spark, tmp_path, configure, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    bad_lines = ['"unclosed,1', 'A"A,2']
    valid_csv = "".join(
        f'"n, {n}",{n}' + ("\r\n" if n < 500 else "\n") for n in range(1000)
    )
    write_text(
        tmp_path / "in.csv" / "1.csv", "\n".join(["Note,id", *bad_lines, valid_csv])
    )
    write_text(tmp_path / "in.csv" / "2.csv", 'note,id\n\n"n, 1000",1000')
    accepted_df, rejected_df = feeds.read_csv_feed(
        spark, tmp_path / "in.csv", NOTES_SCHEMA
    )
    assert_same_rows(
        accepted_df.drop("record_id"), [(n, f"n, {n}") for n in range(1001)]
    )
    assert_same_rows(
        rejected_df, [(1, bad_lines[0], "bad_fields"), (2, bad_lines[1], "bad_fields")]
    )

    write_text(tmp_path / "in.csv" / "3.csv", "id,note\n1,a")
    with pytest.raises(inputs.SchemaError, match="different headers"):
        feeds.read_csv_feed(spark, tmp_path / "in.csv", NOTES_SCHEMA)


def test_parses_null_markers_and_float_formatted_integers(spark, tmp_path):
    path = write_text(tmp_path / "in.csv", "id,note\n10.0,None\nnan,1.0\nNULL,x\n")
    assert rows(inputs.read_table(spark, path, NOTES_SCHEMA)) == [
        (10, "None"),
        (None, "1.0"),
        (None, "x"),
    ]
    with pytest.raises(Exception, match="id is no bigint: 10.5"):
        rows(
            inputs.read_table(
                spark, write_text(tmp_path / "x.csv", "id,note\n10.5,a\n"), NOTES_SCHEMA
            )
        )


def test_csv_input_is_materialized_and_fails_fast_on_invalid_values(spark, tmp_path):
    notes = inputs.read_input(
        spark, write_text(tmp_path / "good.csv", "id,note\n1,a\n"), NOTES_SCHEMA
    )
    assert rows(notes) == [(1, "a")]
    assert all(name.endswith(".parquet") for name in notes.inputFiles())
    with pytest.raises(Exception, match="id is no bigint: one"):
        inputs.read_input(
            spark, write_text(tmp_path / "bad.csv", "id,note\none,a\n"), NOTES_SCHEMA
        )


@pytest.mark.parametrize(
    "source", ["notes.csv", "other/../notes.csv/", "notes.csv/1.csv"]
)
def test_convert_does_not_overwrite_its_input(spark, tmp_path, source):
    write_text(tmp_path / "notes.csv" / "1.csv", "id,note\n1,a\n")
    with pytest.raises(ValueError, match="would destroy"):
        exports.convert(spark, f"{tmp_path}/{source}", f"file://{tmp_path}/notes.csv")
    assert (tmp_path / "notes.csv" / "1.csv").exists()


def test_types_are_inferred_from_all_values(spark, tmp_path):
    text = (
        "n,x,flag,day,moment,word,nothing\n"
        "1,1,true,2024-01-31,2024-01-31,1,\n"
        "NA,2.5E7,False,,2024-09-08 00:30:00,2024-02-30,N/A\n"
    )
    register_csv(spark, write_text(tmp_path / "in.csv", text), "inferred")
    assert rows(spark.sql("SELECT * FROM inferred")) == [
        (1, 1.0, True, date(2024, 1, 31), datetime(2024, 1, 31), "1", None),
        (None, 2.5e7, False, None, datetime(2024, 9, 8, 0, 30), "2024-02-30", None),
    ]


def test_type_inference_is_lossless(spark, tmp_path):
    text = (
        "id,postcode,name,share,huge,mixed\n"
        "9223372036854775807,00501,None,.5,9223372036854775808,9007199254740993\n"
        "9223372036854775806,10001,Ann,+1.5,1,0.5\n"
    )
    assert rows(
        register_csv(spark, write_text(tmp_path / "in.csv", text), "inferred")
    ) == [
        (2**63 - 1, "00501", "None", 0.5, "9223372036854775808", "9007199254740993"),
        (2**63 - 2, "10001", "Ann", 1.5, "1", "0.5"),
    ]


def test_check_output_detects_missing_rows_columns_and_files(spark, tmp_path):
    notes = table(spark, NOTES_SCHEMA, [(1, "two\nlines"), (2, None)])
    outputs = {"whole": notes, "short": notes.limit(1), "narrow": notes.drop("note")}
    for name, output in outputs.items():
        files.write_table(output, tmp_path / f"{name}.csv")
    names = [*outputs, "absent"]
    checks = {
        n: exports.check_output(notes, tmp_path / f"{n}.csv").first() for n in names
    }
    assert tuple(checks["whole"]) == (2, 2, 2, "id,note", 1, True)
    assert tuple(checks["absent"]) == (2, 0, 0, "", 0, False)
    assert not checks["short"].passed and not checks["narrow"].passed


def test_json_feed_returns_one_record_per_element(spark, tmp_path):
    write_text(
        tmp_path / "in.json" / "1.json", json.dumps([{"z": "é", "a": 1}, 5], indent=2)
    )
    write_text(tmp_path / "in.json" / "2.json", '{"alone": true}')
    write_text(tmp_path / "in.json" / "3.json", '[{"cut": "off"}, {')
    records = feeds.read_json_feed(spark, tmp_path / "in.json", "any").orderBy(
        "record_id"
    )
    assert rows(records.select("body", feeds.json_rejection_reason(col("body")))) == [
        ('{\n    "z": "\\u00e9",\n    "a": 1\n  }', None),
        ("5", "not_json_object"),
        ('{"alone": true}', None),
        ('{"cut": "off"}', None),
        ("{", "not_json_object"),
    ]


@pytest.mark.parametrize("chunk_chars", [1, 2, 7, 1000])
def test_split_elements_is_independent_of_chunk_boundaries(chunk_chars):
    def split(text: str) -> list[str]:
        offsets = range(0, len(text), chunk_chars)
        return list(
            split_elements(text[start : start + chunk_chars] for start in offsets)
        )

    elements = [
        '{"a": [1.10, {}], "b": "\\"],\\\\"}',
        '"x,y"',
        "0.12345678901234567890123",
        "[]",
    ]
    assert split(f" \n[ {' , '.join(elements)}\r\n]\n") == elements
    assert split("[]") == []
    assert split("[1,]") == split("[1,") == ["1", ""]
    assert split('[1] [2, "]') == ["1", '[2, "]']
    assert split("") == [""]


def test_archive_preserves_records_across_repeated_round_trips(spark, tmp_path):
    bodies = [
        None,
        "",
        "null",
        SPECIAL_CHARS_TEXT,
        '{\r\n "a": 1.10, "\\u00e9": "\u2028"}',
        "{",
    ]
    data = [
        (n, "f", "x", datetime(2024, 9, 8, 0, 30, 0, n), b)
        for n, b in enumerate(bodies)
    ]
    first_path = tmp_path / "first.jsonl"
    second_path = tmp_path / "second.jsonl"
    archives.write_archive(table(spark, LANDED_RECORDS, data), first_path)
    archives.write_archive(archives.read_archive(spark, first_path), second_path)
    assert_same_rows(archives.read_archive(spark, second_path), data)
    assert_same_rows(feeds.read_json_feed(spark, second_path, "f"), data)
    (tmp_path / "stopped.jsonl" / "_temporary").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="never finished"):
        archives.read_archive(spark, tmp_path / "stopped.jsonl")
    with pytest.raises(Exception, match="Not an archived record"):
        archives.read_archive(
            spark, write_text(tmp_path / "bare.jsonl", '{"a": 1}')
        ).collect()


def test_jsonl_feed_returns_one_record_per_line(spark, tmp_path):
    path = write_text(tmp_path / "in.jsonl", '{"a": 1}\noops\n')
    records = feeds.read_json_feed(spark, path, "any").select("record_id", "body")
    assert_same_rows(records, [(1, '{"a": 1}'), (2, "oops")])


def test_read_strict_rejects_schema_mismatch(spark, tmp_path):
    bad_schemas = [SALARIES.only("salary"), SALARIES.with_columns(salary="double")]
    for index, schema in enumerate(
        [*bad_schemas, SALARIES.with_columns(bonus="bigint")]
    ):
        path = write_parquet(tmp_path / f"{index}.parquet", schema, [])
        with pytest.raises(inputs.SchemaError):
            inputs.read_strict(spark, path, SALARIES)
    path = write_text(
        tmp_path / "in.csv", "employee_id,salary,effective_date\n1,2,never\n"
    )
    with pytest.raises(Exception, match="effective_date is no date"):
        inputs.read_strict(spark, path, SALARIES)


@pytest.fixture(scope="module")
def embedded_database(spark, tmp_path_factory):
    """Create an in-memory Derby table with sparse, extreme and null keys; return (URL, rows)."""
    log_file = tmp_path_factory.mktemp("derby") / "derby.log"
    spark._jvm.System.setProperty("derby.stream.error.file", str(log_file))
    keys = [-(2**63), 2**63 - 1, None, *range(300), *range(10**12, 10**12 + 100)]
    data = [(key, [None, "", "x"][n % 3]) for n, key in enumerate(keys)]
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    table(spark, "ID bigint, NOTE string", data).write.jdbc(
        f"{url};create=true", "notes"
    )
    return url, data


@pytest.mark.parametrize("readers", [1, 2, 7])
def test_jdbc_extract_is_independent_of_reader_count(
    spark, tmp_path, embedded_database, readers
):
    url, data = embedded_database
    result = database.extract_table(
        spark, url, "notes", tmp_path / "out.parquet", "id", readers
    )
    assert_same_rows(result, data)


def test_outlier_keys_do_not_skew_jdbc_partitions(spark, embedded_database):
    url, data = embedded_database
    notes = database.read_database_table(spark, url, "notes", "id", readers=8)
    partition_sizes = notes.groupBy(spark_partition_id()).count()
    assert partition_sizes.agg(F.max("count")).first()[0] <= 1.5 * len(data) / 8


def test_jdbc_partition_column_defaults_to_first_integer_column(
    spark, embedded_database
):
    url, data = embedded_database
    notes = database.read_database_table(spark, url, "notes")
    assert notes.rdd.getNumPartitions() >= 8
    assert_same_rows(notes, data)
    text_only_df = database.read_database_table(
        spark, url, "(SELECT note FROM notes) texts"
    )
    assert len(rows(text_only_df)) == len(data)
    with pytest.raises(ValueError, match="no column key"):
        database.read_database_table(spark, url, "notes", "key")

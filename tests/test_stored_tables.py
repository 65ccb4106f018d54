"""Tests for incremental loads into versioned and append tables."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablewright.plans import bank, electricity
from tablewright.sources import stored_tables
from tablewright.sources.inputs import SchemaError
from tablewright.sources.schemas import BANK_MARKETING, LANDED_RECORDS
from tablewright.sources.stored_tables import AppendTable, MergeRule, VersionedTable
from tests.compare import assert_same_rows, get_physical_plan
from tests.tables import table, write_parquet

SUM_BY_KEY_RULE = MergeRule("key", {"amount": "sum"})


def add(target: VersionedTable, amounts, load_id=None, partition_by="key"):
    changes = table(target.spark, "key bigint, amount bigint", amounts)
    target.merge(changes, add_up, partition_by, load_id)


def add_up(amounts):
    return amounts.groupBy("key").agg(F.sum("amount").alias("amount"))


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    add(VersionedTable(spark, tmp_path), [(1, 10), (2, 20)])
    before = VersionedTable(spark, tmp_path)
    add(VersionedTable(spark, tmp_path), [(2, 1), (3, 30)])
    after = VersionedTable(spark, tmp_path)

    assert_same_rows(after.read(), [(1, 10), (2, 21), (3, 30)])
    assert_same_rows(before.read(), [(1, 10), (2, 20)])
    assert after.read([1]).inputFiles() == before.read([1]).inputFiles()
    assert after.unused_folders() == []
    add(after, [(1, 1)])
    assert len(after.unused_folders()) == 1


def test_changing_partition_expression_repartitions_all_rows(spark, tmp_path):
    target = VersionedTable(spark, tmp_path)
    add(target, [(1, 10), (2, 20)])
    add(target, [(2, 1), (None, 30)], partition_by="key + 100")
    assert target.partitions() == {101, 102, stored_tables.NULL_PARTITION}
    assert_same_rows(target.read(), [(1, 10), (2, 21), (None, 30)])


def test_bucket_count_grows_and_single_key_upsert_writes_one_file(
    spark, tmp_path, configure
):
    def upsert(num_keys: int) -> VersionedTable:
        target = VersionedTable(spark, tmp_path)
        target.upsert(
            spark.range(num_keys).selectExpr("id AS key", "1L AS amount"),
            SUM_BY_KEY_RULE,
        )
        return target

    configure({stored_tables.MAX_BUCKET_BYTES_SETTING: 20_000})
    first = upsert(50_000)
    second = upsert(2)
    third = upsert(1)
    assert len(second.partitions()) > 2 * len(first.partitions())
    assert len(set(third.read().inputFiles()) - set(second.read().inputFiles())) == 1
    assert_same_rows(
        third.read().groupBy("amount").count(), [(1, 49_998), (2, 1), (3, 1)]
    )


def test_small_upserts_into_large_table_avoid_write_amplification(spark, tmp_path):
    def upsert_and_count(num_keys: int, load_id: str) -> int:
        changes = spark.range(num_keys, numPartitions=1).selectExpr(
            "id AS key", "1L AS amount"
        )
        VersionedTable(spark, tmp_path).upsert(changes, SUM_BY_KEY_RULE, load_id)
        return sum(
            pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
        )

    assert upsert_and_count(50_000, "all") == 50_000
    assert upsert_and_count(50, "0") == upsert_and_count(50, "0") == 50_050
    assert [upsert_and_count(50, str(n)) for n in range(1, 20)][-1] == 51_000
    stored_df = VersionedTable(spark, tmp_path).read()
    assert len(stored_df.inputFiles()) <= stored_tables.INITIAL_BUCKETS + 6
    assert_same_rows(stored_df.groupBy("amount").count(), [(1, 49_950), (21, 50)])


def test_deltas_are_compacted_when_larger_than_buckets(spark, tmp_path):
    target = VersionedTable(spark, tmp_path)
    for num_keys in (10, 20_000, 5):
        target.upsert(
            spark.range(num_keys).selectExpr("nullif(id, 0) AS key", "1L AS amount"),
            SUM_BY_KEY_RULE,
        )
        assert sum(target.read([n]).count() for n in range(8)) == target.read().count()
    assert all("part=" in name for name in target.read().inputFiles())
    assert_same_rows(
        target.read().groupBy("amount").count(), [(1, 19_990), (2, 5), (3, 5)]
    )


def test_retried_load_is_idempotent(spark, tmp_path):
    for load_id in ("a", "a", "b", "b"):
        add(VersionedTable(spark, tmp_path), [(1, 10)], load_id)
    assert_same_rows(VersionedTable(spark, tmp_path).read(), [(1, 20)])


def test_failure_before_commit_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    def fail_commit(*_):
        raise InterruptedError

    add(VersionedTable(spark, tmp_path), [(1, 10)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stored_tables, "publish_text", fail_commit)
        add(VersionedTable(spark, tmp_path), [(1, 5)])
    assert_same_rows(VersionedTable(spark, tmp_path).read(), [(1, 10)])
    add(VersionedTable(spark, tmp_path), [(1, 5)])
    assert_same_rows(VersionedTable(spark, tmp_path).read(), [(1, 15)])


def test_commit_from_stale_writer_is_rejected(spark, tmp_path):
    writer = VersionedTable(spark, tmp_path)
    stale_writer = VersionedTable(spark, tmp_path)
    add(writer, [(1, 10)])
    with pytest.raises(FileExistsError):
        add(stale_writer, [(1, 5)])


def test_retried_append_overwrites_only_its_own_load(spark, tmp_path):
    target = AppendTable(spark, tmp_path, "day")
    day = date(2024, 1, 1)
    for load_id, amount in [("a", 1), ("b", 2), ("b", 2)]:
        target.append(table(spark, "amount int, day date", [(amount, day)]), load_id)
    assert_same_rows(spark.read.parquet(str(tmp_path)), [(1, day, "a"), (2, day, "b")])


def test_deduplication_prunes_partitions_and_avoids_shuffling_history(spark, tmp_path):
    target = AppendTable(spark, tmp_path, "day")
    days = [date(2024, 1, n) for n in (1, 2, 3)]
    history = [(1, days[0]), (1, days[1]), (2, days[1]), (None, days[1])]
    target.append(table(spark, "amount int, day date", history), "a")
    incoming_rows = [
        (1, days[1]),
        (None, days[1]),
        (3, days[1]),
        (1, days[2]),
        (1, days[2]),
    ]
    incoming_df = table(spark, "amount int, day date", incoming_rows)

    matches = target.possible_matches(incoming_df, ["amount"], "b")
    assert_same_rows(matches, [(1, days[1]), (None, days[1])])
    assert all(
        "day=2024-01-02" in name for name in matches.inputFiles() if "day=" in name
    )
    assert "hashpartitioning" not in get_physical_plan(matches)
    assert_same_rows(target.unseen_rows(incoming_df, "b"), [(3, days[1]), (1, days[2])])


def test_load_clients_handles_late_and_duplicate_batches(spark, tmp_path):
    old_batch = [
        {"row_id": 1, "client_id": 7, "job": "a.b"},
        {"row_id": 2, "client_id": 8, "job": "c.d"},
    ]
    old_batch = write_parquet(tmp_path / "old.parquet", BANK_MARKETING, old_batch)
    new_batch = write_parquet(
        tmp_path / "new.parquet", BANK_MARKETING, [{"row_id": 3, "client_id": 7}]
    )
    for path in (new_batch, old_batch, old_batch):
        clients = bank.load_clients(spark, path, tmp_path / "clients")
    result = clients.select("client_id", "job", "first_row_id", "last_row_id")
    assert_same_rows(result, [(7, None, 1, 3), (8, "c_d", 2, 2)])

    bad_schema_path = write_parquet(
        tmp_path / "bad.parquet", BANK_MARKETING.with_columns(age="string"), []
    )
    with pytest.raises(SchemaError, match="age"):
        bank.load_clients(spark, bad_schema_path, tmp_path / "clients")


def test_prices_are_upserted_and_invalid_records_quarantined_once(spark, tmp_path):
    def write_batch(name, prices):
        data = [
            (
                n,
                "electricity_sales",
                name,
                datetime(2024, 2, 1),
                f"2024-01,Q,,,residential,{p},c",
            )
            for n, p in prices.items()
        ]
        return write_parquet(tmp_path / f"{name}.parquet", LANDED_RECORDS, data)

    first = write_batch("first", {1: 10, 2: "ten"})
    second = write_batch("second", {3: 11, 4: "NA"})
    for path in (first, second, first):
        prices = electricity.load_prices(spark, path, tmp_path / "prices")
    assert_same_rows(prices, [("2024-01", "Q", "residential", 11.0, "c", 3)])
    rejected_df = VersionedTable(spark, tmp_path / "prices" / "rejected").read()
    assert_same_rows(rejected_df.select("record_id", "reason"), [(2, "bad_number")])

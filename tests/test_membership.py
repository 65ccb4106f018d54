"""Tests for the Bloom filter that drops unmatched rows before a shuffle."""

from pyspark.sql.functions import col

from tablewright.operators.membership import BLOOM_MAX_BITS_CONF, bloom_might_contain
from tests.tables import table


def get_candidate_ids(spark, values, keys) -> list:
    probe_df, keys_df = (
        table(spark, "id bigint", [(n,) for n in ids]) for ids in (values, keys)
    )
    return [
        row.id
        for row in probe_df.filter(bloom_might_contain(col("id"), keys_df)).collect()
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = [None, 7, 7, *range(0, 10_000, 20)]
    candidate_ids = get_candidate_ids(spark, [None, *range(10_000)], keys)
    assert set(keys) <= set(candidate_ids)
    assert len(candidate_ids) < len(keys) + 50


def test_empty_bloom_filter_matches_nothing(spark):
    assert get_candidate_ids(spark, [None, 1], []) == []


def test_bloom_filter_matches_everything_when_size_limit_is_exceeded(spark, configure):
    configure({BLOOM_MAX_BITS_CONF: 256})
    assert get_candidate_ids(spark, [None, -1, 1], range(100)) == [None, -1, 1]

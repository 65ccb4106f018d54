"""Round-trip tests for token records, checked against tokenizing each full text directly."""

import io
import os
import struct
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablewright.llm import queries
from tablewright.llm.record_format import (
    CorruptRecordError,
    Record,
    serialize_record,
    read_record,
)
from tablewright.llm.tables import DOCUMENTS
from tablewright.llm.token_records import read_token_records, write_token_records
from tablewright.sources.data_folder import load_table
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, make_edge_case_documents


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def encode_expected_records(doc_rows, path: str, end_id: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(path)
    start = 0
    records = []
    for doc_id, text, *_ in sorted(doc_rows, key=lambda row: (row[0] is None, row[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        records.append(
            (doc_id, start, ids, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    return records


@pytest.mark.parametrize(
    "name, by_word, end_id",
    [("word_bpe_49k.json", True, 2), ("byte_bpe_50k.json", False, 70_000)],
)
def test_edge_case_round_trip_matches_tokenizer_output(
    spark, tmp_path, name, by_word, end_id
):
    output_dir = str(tmp_path / "with space")
    write_token_records(
        make_edge_case_documents(spark),
        output_dir,
        end_id,
        tokenizer_path(name),
        by_word,
    )
    expected = encode_expected_records(
        EDGE_CASE_DOCUMENTS, tokenizer_path(name), end_id
    )
    assert rows(read_token_records(spark, output_dir)) == expected


def test_token_record_digests_query_covers_every_document(spark, small_dir):
    records = encode_expected_records(
        rows(load_table(spark, small_dir, DOCUMENTS)), tokenizer_path(), 2
    )
    expected = [(doc_id, start, len(ids), crc) for doc_id, start, ids, crc in records]
    assert_same_rows(queries.token_record_digests(spark, small_dir), expected)


def test_shards_are_ordered_and_seeded_reads_shuffle_deterministically(spark, tmp_path):
    docs = documents(spark, [(n * 37 % 100, f"text number {n}") for n in range(100)])
    (tmp_path / "part-000000-00000.rec").write_bytes(b"left by a run that was stopped")
    write_token_records(docs, str(tmp_path), 2, shard_bytes=200)
    shards = sorted(tmp_path.glob("part-*.rec"))
    stream = io.BytesIO(b"".join(shard.read_bytes() for shard in shards))
    assert len(shards) > 10
    assert [read_record(stream).doc_id for _ in range(100)] == list(range(100))

    first, same_seed, other_seed = (
        rows(read_token_records(spark, str(tmp_path), seed)) for seed in (1, 1, 2)
    )
    assert (
        first == same_seed != other_seed
        and sorted(first) == sorted(other_seed) != first
    )
    with pytest.raises(FileExistsError):
        write_token_records(docs, str(tmp_path), 2)

    # Truncate a shard to simulate corruption.
    shards[3].write_bytes(shards[3].read_bytes()[:-1])
    with pytest.raises(Exception, match=shards[3].name):
        read_token_records(spark, str(tmp_path)).collect()


def test_detects_bit_flip_or_truncation_at_any_offset():
    serialized = serialize_record(Record(5, np.array([1, 2, 3], "<u2")))
    for offset in range(len(serialized)):
        flipped = (
            serialized[:offset]
            + bytes([serialized[offset] ^ 1])
            + serialized[offset + 1 :]
        )
        for corrupted in (flipped, serialized[:offset]):
            with pytest.raises(CorruptRecordError):
                read_record(io.BytesIO(corrupted))


def test_distinguishes_empty_dataset_from_missing_dataset(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_token_records(spark, str(tmp_path))
    write_token_records(documents(spark, []), str(tmp_path), 2)
    assert read_token_records(spark, str(tmp_path)).isEmpty()

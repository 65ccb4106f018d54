"""Read and write tokenized corpora as length-delimited records, with an index for shuffled reads.

A dataset is a directory of ``part-*.rec`` shards plus ``index.parquet``, which stores the location
of each record. Reading the shards in filename order yields documents in ascending ``doc_id`` order.
Executors read and write shards directly, so any filesystem accessible to Spark and Arrow works.
"""

import io
import os
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, count, groupby, islice, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from tablewright.executors import resolve_filesystem
from tablewright.filesystem import qualify_path, join_path
from tablewright.llm.arrays import Runs, chunk_by_weight, list_array, sizes_to_offsets
from tablewright.llm.batches import (
    SLICE_BYTES,
    Batches,
    map_batches,
    text_or_empty,
    split_text_batches,
)
from tablewright.llm.record_format import (
    CorruptRecordError,
    Record,
    serialize_record,
    read_record,
)
from tablewright.llm.tables import read_tokenizer_file, materialize
from tablewright.llm.words import WordCache, Words, to_python_strings
from tablewright.llm.worker_memory import get_or_create_for_stage
from tablewright.operators.joins import join_group_aggregates
from tablewright.operators.windows import RunningSum, with_window_columns
from tablewright.sources.files import is_write_complete, save_parquet

DEFAULT_TOKENIZER = "word_bpe_49k.json"
INDEX_FILENAME = "index.parquet"
WORD_CACHE_BYTES = 200 << 20
TOKENIZER_BATCH_SIZE = 1024
# Limits the number of index rows a task buffers while writing a shard.
MAX_SHARD_RECORDS = 500_000

_INDEX_SCHEMA = (
    "doc_id bigint, shard string, offset bigint, length bigint, n_tokens bigint"
)


class TextEncoder:
    """Encodes text as token ids, using uint16 if the vocabulary fits and uint32 otherwise."""

    def __init__(self, tokenizer_json: bytes, eos_token_id: int, by_word: bool):
        # Spark already runs one task per core, so extra threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_token_id = max(eos_token_id, *self._tokenizer.get_vocab().values())
        self._type = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
        self._end_id = eos_token_id
        self._memo = WordCache(self._encode_each, WORD_CACHE_BYTES) if by_word else None

    def encode(self, texts: pa.Array) -> Runs:
        """Return the token ids of each text with the EOS token appended."""
        if self._memo is None:
            ids, offsets = self._as_runs(
                list(self._encode_each(to_python_strings(texts)))
            )
        else:
            words = Words.of(texts)
            ids, word_offsets = self._as_runs(self._memo(words.vocabulary)).take(
                words.ids
            )
            offsets = word_offsets[words.offsets]
        return Runs(
            np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(len(offsets))
        )

    def _encode_each(self, texts: list[str]) -> Iterator[bytes]:
        for batch_start in range(0, len(texts), TOKENIZER_BATCH_SIZE):
            batch = texts[batch_start : batch_start + TOKENIZER_BATCH_SIZE]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            packed_ids = np.fromiter(
                chain.from_iterable(id_lists), self._type
            ).tobytes()
            offsets = (
                sizes_to_offsets(np.fromiter(map(len, id_lists), np.int64))
                * self._type.itemsize
            )
            yield from (
                packed_ids[start:end] for start, end in pairwise(offsets.tolist())
            )

    def _as_runs(self, encoded: list[bytes]) -> Runs:
        token_counts = (
            np.fromiter(map(len, encoded), np.int64, len(encoded))
            // self._type.itemsize
        )
        return Runs(
            np.frombuffer(b"".join(encoded), self._type), sizes_to_offsets(token_counts)
        )


def write_token_records(
    docs: DataFrame,
    output_dir: str,
    eos_token_id: int,
    tokenizer_path: str | None = None,
    by_word: bool = False,
    shard_bytes: int = 256 << 20,
) -> DataFrame:
    """Tokenize ``text`` without truncation, write one record per row, and return the index.

    The index contains ``doc_id``, ``shard``, the record's ``offset`` and ``length`` in bytes,
    ``n_tokens``, and ``start``, the total token count of all preceding records.

    ``tokenizer_path`` points to a Hugging Face ``tokenizers`` file. Set ``by_word`` if the
    tokenizer discards whitespace, as the default one does: each distinct word is then encoded only
    once, which produces the same ids several times faster.

    Null or empty text is encoded as just ``eos_token_id``. Rows with a duplicate ``doc_id`` each
    get a record, ordered by text hash, and a null ``doc_id`` sorts last. Other columns are ignored.
    Empty input produces an empty index.

    Shards become visible only when complete and the index is written last, so failed tasks and
    interrupted runs are safe to retry. Raises ``FileExistsError`` if ``output_dir`` already
    contains a complete dataset.
    """
    spark = docs.sparkSession
    if is_write_complete(spark, join_path(output_dir, INDEX_FILENAME)):
        raise FileExistsError(f"{output_dir} already holds token records")
    tokenizer_json = read_tokenizer_file(tokenizer_path, DEFAULT_TOKENIZER)
    encoder_args = spark.sparkContext.broadcast((tokenizer_json, eos_token_id, by_word))

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    # Use the input partition id as the last range key so identical rows can span partitions.
    repartitioned = texts.withColumn("origin", spark_partition_id()).repartitionByRange(
        *sort_keys, "origin"
    )
    write_partition = partial(
        _write_shards, qualify_path(spark, output_dir), encoder_args, shard_bytes
    )
    sorted_texts = repartitioned.drop("origin").sortWithinPartitions(*sort_keys)
    index = materialize(
        map_batches(sorted_texts, write_partition, f"{_INDEX_SCHEMA}, start bigint")
    )

    shard_totals = materialize(
        index.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    )
    running_totals = with_window_columns(
        shard_totals, [], ["shard"], through=RunningSum("tokens")
    )
    shard_starts = running_totals.select(
        "shard", (col("through") - col("tokens")).alias("before")
    )
    joined_index = join_group_aggregates(index, shard_starts, ["shard"])
    global_index = joined_index.withColumn("start", col("start") + col("before")).drop(
        "before"
    )
    return save_parquet(global_index, join_path(output_dir, INDEX_FILENAME))


def read_token_records(
    spark: SparkSession, dataset_dir: str, seed: int | None = None
) -> DataFrame:
    """Read a dataset via its index, returning ``doc_id``, ``start``, ``ids`` and ``ids_crc32``.

    ``ids_crc32`` is computed over the ids as 32-bit integers, regardless of their stored width. If
    ``seed`` is set, records are returned in a reproducible random order; only index rows are
    shuffled. Raises ``CorruptRecordError`` for a corrupt record and ``FileNotFoundError`` for an
    incomplete dataset.
    """
    if not is_write_complete(spark, join_path(dataset_dir, INDEX_FILENAME)):
        raise FileNotFoundError(f"{dataset_dir} holds no finished token records")
    index = spark.read.parquet(join_path(dataset_dir, INDEX_FILENAME))
    sort_keys = ["start"] if seed is None else [xxhash64(lit(seed), "start"), "start"]
    # Set the partition count explicitly: index rows are far smaller than the records they point to.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_index = index.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return map_batches(
        sorted_index.select("shard", "offset", "length", "start"),
        partial(_read_indexed_batches, qualify_path(spark, dataset_dir)),
        "doc_id bigint, start bigint, ids array<int>, ids_crc32 bigint",
    )


def _write_shards(
    uri: str, encoding: Broadcast, shard_bytes: int, batches: Batches
) -> Batches:
    fs, output_dir = resolve_filesystem(uri)
    fs.create_dir(output_dir)
    records = _encode_records(
        get_or_create_for_stage(TextEncoder, *encoding.value), batches
    )
    for shard_number, first_record in zip(count(), records):
        shard_name = (
            f"part-{TaskContext.get().partitionId():06d}-{shard_number:05d}.rec"
        )
        temp_path = f"{output_dir}/.{shard_name}.{uuid.uuid4().hex}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            shard_records = islice(chain([first_record], records), MAX_SHARD_RECORDS)
            doc_ids, byte_lengths, token_counts = zip(
                *_fill_shard(stream, shard_records, shard_bytes)
            )
        fs.move(temp_path, f"{output_dir}/{shard_name}")
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "shard": pa.repeat(shard_name, len(doc_ids)),
                "offset": sizes_to_offsets(byte_lengths)[:-1],
                "length": pa.array(byte_lengths),
                "n_tokens": pa.array(token_counts),
                "start": sizes_to_offsets(token_counts)[:-1],
            }
        )


def _encode_records(encoder: TextEncoder, batches: Batches) -> Iterator[Record]:
    for batch in split_text_batches(batches):
        ids, offsets = encoder.encode(batch["text"])
        for doc_id, (start, end) in zip(
            batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
        ):
            yield Record(doc_id, ids[start:end])


def _fill_shard(
    stream: pa.NativeFile, records: Iterable[Record], remaining_bytes: int
) -> Iterator[tuple]:
    """Write records until the shard is full, yielding (doc_id, byte length, token count) tuples."""
    for record in records:
        bytes_written = stream.write(serialize_record(record))
        yield record.doc_id, bytes_written, len(record.ids)
        remaining_bytes -= bytes_written
        if remaining_bytes <= 0:
            return


def _read_indexed_batches(uri: str, batches: Batches) -> Batches:
    fs, dataset_dir = resolve_filesystem(uri)
    for batch in batches:
        for chunk in chunk_by_weight(batch["length"].to_numpy(), SLICE_BYTES):
            index_rows = batch[chunk]
            records = _fetch_records(fs, dataset_dir, index_rows)
            ids = [record.ids.astype("<i4") for record in records]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        [record.doc_id for record in records], pa.int64()
                    ),
                    "start": index_rows["start"],
                    "ids": list_array(
                        np.concatenate(ids), sizes_to_offsets(list(map(len, ids)))
                    ),
                    "ids_crc32": pa.array(map(zlib.crc32, ids), pa.int64()),
                }
            )


def _fetch_records(
    fs: FileSystem, dataset_dir: str, index_rows: pa.RecordBatch
) -> list[Record]:
    """Read the records for ``index_rows``, preserving row order and opening each shard once."""
    locations = sorted(
        zip(
            to_python_strings(index_rows["shard"]),
            index_rows["offset"].to_pylist(),
            count(),
        )
    )
    records = [None] * len(locations)
    for shard, shard_locations in groupby(locations, key=lambda location: location[0]):
        with io.BufferedReader(
            fs.open_input_file(f"{dataset_dir}/{shard}"), 1 << 16
        ) as stream:
            for _, offset, position in shard_locations:
                stream.seek(offset)
                try:
                    records[position] = read_record(stream)
                except CorruptRecordError as error:
                    raise CorruptRecordError(
                        f"{error} of {dataset_dir}/{shard}"
                    ) from None
    return records

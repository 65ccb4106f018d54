"""Stream the elements of JSON array files, preserving their raw text.

Spark's JSON reader loads a whole file into memory and reserializes its records. Here, each task
streams a file and splits it on top-level commas, so memory use depends on record size rather than
file size.
"""

import io
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, dropwhile, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.executors import resolve_filesystem, ship_library
from tablewright.sources.files import load
from tablewright.sources.inputs import with_file_position

CHUNK_CHARS = 1 << 20
RECORDS_PER_BATCH = 1_000
JSON_WHITESPACE = " \t\r\n"

# Matches a JSON string (possibly truncated at a chunk boundary), a bracket, a brace or a comma.
_TOKEN = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*(?P<closed>")?|[][{},]', re.DOTALL)
_DEPTH_CHANGES = {"[": 1, "{": 1, "]": -1, "}": -1}


def read_json_elements(spark: SparkSession, path: str) -> DataFrame:
    """Read each element from ``split_elements`` as ``body``, with a ``record_id`` in file order."""
    ship_library(spark)
    files = load(spark.read.format("binaryFile"), path).select(
        col("_metadata.file_path")
    )
    elements = files.mapInArrow(_read_files, "file string, body string")
    return with_file_position(elements, "record_id", col("file")).select(
        "record_id", "body"
    )


def split_elements(chunks: Iterable[str]) -> Iterator[str]:
    """Yield the raw text of each element of a chunked JSON array, without validating it.

    A non-array document is yielded as a single element, as is the remainder of a truncated array
    or any content after the closing bracket.
    """
    chunks = dropwhile(lambda chunk: not chunk.strip(JSON_WHITESPACE), chunks)
    first_chunk = next(chunks, "")
    if not first_chunk.lstrip(JSON_WHITESPACE).startswith("["):
        yield first_chunk + "".join(chunks)
        return

    buffer, scan_pos, depth, is_first = "", 0, 1, True
    for chunk in chain([first_chunk.lstrip(JSON_WHITESPACE)[1:]], chunks):
        buffer, start = buffer + chunk, 0
        for token in _TOKEN.finditer(buffer, scan_pos):
            if depth == 0 or token[0].startswith('"') and not token["closed"]:
                break
            scan_pos = token.end()
            depth = depth + _DEPTH_CHANGES.get(token[0], 0)
            if depth == 0 or depth == 1 and token[0] == ",":
                element = buffer[start : token.start()].strip(JSON_WHITESPACE)
                if element or depth or not is_first:
                    yield element
                start, is_first = scan_pos, False
        buffer = buffer[start:]
        scan_pos = scan_pos - start
    if (remainder := buffer.strip(JSON_WHITESPACE)) or depth:
        yield remainder


def _read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in chain.from_iterable(batch["file_path"].to_pylist() for batch in batches):
        filesystem, path = resolve_filesystem(uri)
        stream = filesystem.open_input_stream(path)
        with io.TextIOWrapper(
            stream, "utf-8-sig", errors="replace", newline=""
        ) as reader:
            elements = split_elements(iter(partial(reader.read, CHUNK_CHARS), ""))
            while bodies := list(islice(elements, RECORDS_PER_BATCH)):
                yield pa.record_batch({"file": [uri] * len(bodies), "body": bodies})

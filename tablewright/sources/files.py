"""Read and write CSV and Parquet, choosing the format by file extension.

A path may be a single file, a directory of part files or a glob. CSV is UTF-8 with a header row,
quotes escaped by doubling and nulls as empty fields. All writes use overwrite mode.
"""

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    nullif,
    raise_error,
    regexp_replace,
    when,
)

from tablewright.filesystem import exists, join_path, get_extension
from tablewright.functions.columns import column

logger = logging.getLogger(__name__)

MULTILINE_SETTING = "spark.tablewright.csvMultiline"

CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def file_format(path: str) -> str:
    """Return ``csv`` or ``parquet`` from the case-sensitive extension, or raise ``ValueError``."""
    if get_extension(path) not in ("csv", "parquet"):
        raise ValueError(f"Expected a path ending in .csv or .parquet, got {path}")
    return get_extension(path)


def load(reader: DataFrameReader, path: str) -> DataFrame:
    """Load a path, raising ``FileNotFoundError`` if it does not exist."""
    try:
        return reader.load(str(path))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"Input does not exist: {path}") from None
        raise


def read_file(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read Parquet with its stored schema, or CSV as strings. A malformed record fails the read.

    ``multiline`` specifies whether quoted CSV values may contain line breaks; the session's
    ``MULTILINE_SETTING`` overrides it. Multiline files cannot be split across tasks. Both modes
    accept LF and CRLF line endings, even when mixed in one file.
    """
    if file_format(path) == "parquet":
        return load(spark.read.format("parquet"), path)
    reader = spark.read.format("csv").options(
        **CSV_DIALECT, enforceSchema=False, mode="FAILFAST"
    )
    return (
        _load_multiline(reader, path)
        if is_multiline(spark, multiline)
        else load(reader, path)
    )


def is_multiline(spark: SparkSession, default: bool) -> bool:
    """Return the session's multiline CSV setting, or ``default`` if it is unset."""
    return spark.conf.get(MULTILINE_SETTING, str(default)).lower() == "true"


def read_schema_only(spark: SparkSession, path: str) -> DataFrame:
    """Return an empty DataFrame with the schema that ``read_file`` would produce."""
    return read_file(spark, path, multiline=False).limit(0)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV or Parquet. Reading the part files in name order preserves any sort order."""
    output_format = file_format(path)
    options = {"partitionOverwriteMode": "static"}
    if output_format == "csv":
        options |= CSV_DIALECT
        timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
        df = df.withColumns(
            {name: column(name).cast("string") for name in timestamp_cols}
        )
    df.write.save(
        str(path), output_format, "overwrite", list(partition_by) or None, **options
    )
    logger.info("Wrote %s", path)


def save_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write Parquet and read it back, so that downstream steps do not recompute ``df``."""
    if file_format(path) != "parquet":
        raise ValueError(f"Expected a path ending in .parquet, got {path}")
    write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


def rejected_path(output_path: str) -> str:
    """The quarantine beside an output: ``prices.csv`` has ``prices_rejected.parquet``."""
    stem = str(output_path).rstrip("/").removesuffix(f".{file_format(output_path)}")
    return f"{stem}_rejected.parquet"


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a ``_SUCCESS`` marker."""
    return exists(spark, join_path(path, "_SUCCESS"))


def _load_multiline(reader: DataFrameReader, path: str) -> DataFrame:
    """Load multiline CSV that may mix LF and CRLF line endings.

    By default, Spark assumes that a file uses its first line ending throughout. To avoid this,
    split records on LF, strip any trailing CR and drop lines that contain only a CR.
    """
    schema = load(reader.options(multiLine=True, lineSep="\n"), path).schema
    *leading_cols, last_col = names = list(schema.names)
    permissive_reader = reader.options(
        mode="PERMISSIVE", columnNameOfCorruptRecord="_malformed"
    )
    df = load(permissive_reader.schema(schema.add("_malformed", "string")), path)

    trimmed = nullif(regexp_replace(column(last_col), r"\r\z", ""), lit(""))
    error_message = concat(lit(f"Malformed CSV record in {path}: "), "_malformed")
    is_record = (
        when((column(names[0]) == "\r") & trimmed.isNull(), False)
        .when(col("_malformed").isNull(), True)
        .otherwise(raise_error(error_message))
    )
    fields = [*map(column, leading_cols), trimmed.alias(last_col.removesuffix("\r"))]
    return df.filter(is_record).select(*fields)

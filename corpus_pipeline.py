"""Five-stage pipeline that turns raw documents into token records for training.

Each stage consumes the full output of the previous one. Its result is materialized as Parquet in
the cluster's shared directory, so losing an executor recomputes at most part of one stage.

Every stage except the last returns input rows with all columns unchanged, including any extra
columns. Texts are never truncated, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tablewright.llm.decontamination import decontaminate
from tablewright.llm.jaccard.join import drop_near_duplicates
from tablewright.llm.language_id import filter_by_language_score, train_languages
from tablewright.llm.queries import SOURCE_WEIGHT_CYCLE, write_and_describe_records
from tablewright.llm.source_mixing import mix_sources, assign_cyclic_weights
from tablewright.llm.tables import BENCHMARK, DOCUMENTS, materialize
from tablewright.sources.data_folder import load_table

# Output directory for the token records. If unset, they are deleted when the application exits.
OUTPUT_SETTING = "spark.tablewright.tokenRecordsDir"


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the corpus's labeled languages.

    Drops texts that are null, empty, have no letters or score about equally for two languages. A
    null label only excludes its row from training, but a corpus with no labels returns no rows.
    Duplicate rows are all kept or all dropped.
    """
    return filter_by_language_score(docs, train_languages(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates.

    Duplicate rows are kept once. Texts with no words are not clustered, and null ids rank last.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    return decontaminate(docs, load_table(spark, sf_dir, BENCHMARK))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source's documents to reach its target share of the word count.

    Null is treated as its own source, null texts have zero words, and duplicate rows are sampled
    together.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write one token record per row, then read the records back and summarize them.

    A null or empty text encodes to just the EOS id. Rows with the same id are written
    consecutively, nulls last.
    """
    return write_and_describe_records(docs, spark.conf.get(OUTPUT_SETTING, None))


STAGES = [
    ("language_id", identify_language),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mixing", mix_to_weights),
    ("token_records", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory and return one row per token record."""
    docs = load_table(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

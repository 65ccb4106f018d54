"""Job entry points that read Parquet inputs, run a corpus operator and write the results."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tablewright.llm import quality_ledger
from tablewright.llm.chat_format import format_conversations
from tablewright.llm.content_parts import text_parts
from tablewright.llm.decontamination import decontaminate
from tablewright.llm.html.extraction import extract_main_text, train_extractor
from tablewright.llm.jaccard.join import drop_near_duplicates
from tablewright.llm.language_id import identify_languages, train_languages
from tablewright.llm.lm_scoring import score_texts, train_language_model
from tablewright.llm.secret_scan import scan_secrets
from tablewright.llm.source_mixing import mix_sources
from tablewright.llm.token_records import write_token_records
from tablewright.sources.exports import write_outputs
from tablewright.sources.files import read_file, write_table


def run_secrets(spark: SparkSession, docs_path: str, output_path: str) -> None:
    """Scan documents for secrets and write the type and location of each match."""
    scanned_df = scan_secrets(read_file(spark, docs_path))
    write_table(scanned_df.select("doc_id", "secrets"), output_path)


def run_languages(
    spark: SparkSession, labelled_path: str, docs_path: str, output_path: str
) -> None:
    """Train a language identifier on labelled data and predict each document's language."""
    models = train_languages(read_file(spark, labelled_path))
    write_table(identify_languages(read_file(spark, docs_path), models), output_path)


def run_scores(
    spark: SparkSession, training_path: str, docs_path: str, output_path: str
) -> None:
    """Train a language model on the training corpus and use it to score documents."""
    model = train_language_model(read_file(spark, training_path))
    write_table(score_texts(read_file(spark, docs_path), model), output_path)


def run_tokens(
    spark: SparkSession,
    docs_path: str,
    output_dir: str,
    end_id: int,
    tokenizer: str | None = None,
) -> None:
    """Write the documents as token records, with an index for shuffled reads."""
    docs_df = read_file(spark, docs_path)
    write_token_records(
        docs_df, output_dir, end_id, tokenizer, by_word=tokenizer is None
    )


def run_extract(
    spark: SparkSession,
    pages_path: str,
    output_path: str,
    labelled_path: str | None = None,
) -> None:
    """Extract the main text from web pages and drop the raw HTML."""
    model = train_extractor(read_file(spark, labelled_path) if labelled_path else None)
    write_table(
        extract_main_text(read_file(spark, pages_path), model).drop("html"), output_path
    )


def run_ledger(spark: SparkSession, docs_path: str, output_path: str) -> None:
    """Compute quality metrics once per document and record which rules it fails."""
    write_table(quality_ledger.build_ledger(read_file(spark, docs_path)), output_path)


def run_policy(
    spark: SparkSession, ledger_path: str, output_dir: str, version: int = 2
) -> None:
    """Apply a policy to a quality ledger and write the filter decisions and per-rule ablations."""
    ledger_df = read_file(spark, ledger_path)
    policy = quality_ledger.POLICIES[version]
    outputs = {
        "verdicts.parquet": quality_ledger.apply_policy(ledger_df, policy).select(
            "doc_id", "kept"
        ),
        "ablations.csv": quality_ledger.rule_ablations(ledger_df, policy),
    }
    write_outputs(spark, output_dir, outputs)


def run_mix(
    spark: SparkSession,
    docs_path: str,
    weights_path: str,
    output_path: str,
    total_words: int | None = None,
    max_copies: int = 3,
    seed: int = 0,
) -> None:
    """Sample documents to match the mixture defined by a table of ``source`` and ``weight``."""
    docs_df = read_file(spark, docs_path)
    weights_df = read_file(spark, weights_path)
    write_table(
        mix_sources(docs_df, weights_df, total_words, max_copies, seed), output_path
    )


def run_decontaminate(
    spark: SparkSession,
    docs_path: str,
    benchmark_path: str,
    output_path: str,
    threshold: float = 0.8,
) -> None:
    """Drop documents that contain a benchmark item."""
    docs_df = read_file(spark, docs_path)
    benchmark_df = read_file(spark, benchmark_path)
    write_table(decontaminate(docs_df, benchmark_df, threshold=threshold), output_path)


def run_chats(spark: SparkSession, messages_path: str, output_path: str) -> None:
    """Format messages (typed ``parts`` or plain ``text``) as training text with a loss mask."""
    messages_df = read_file(spark, messages_path)
    if "parts" not in messages_df.columns:
        messages_df = messages_df.withColumn("parts", text_parts(col("text")))
    write_table(format_conversations(messages_df, train_on_end=True), output_path)


def run_deduplicate(
    spark: SparkSession,
    docs_path: str,
    output_path: str,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> None:
    """Remove exact and near duplicates, keeping one document per group."""
    docs_df = read_file(spark, docs_path)
    write_table(drop_near_duplicates(docs_df, shingle_words, threshold), output_path)


JOBS = {
    "extract-text": run_extract,
    "identify-languages": run_languages,
    "quality-ledger": run_ledger,
    "quality-policy": run_policy,
    "scan-secrets": run_secrets,
    "score-texts": run_scores,
    "deduplicate": run_deduplicate,
    "decontaminate": run_decontaminate,
    "mix-sources": run_mix,
    "format-chats": run_chats,
    "write-tokens": run_tokens,
}

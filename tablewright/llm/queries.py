"""Queries that run each corpus operator on a data folder with standard settings.

Each query returns summary columns for validation. Where a result, or its exactly specified
columns, can be expressed in SQL, the DuckDB reference query follows the function.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tablewright.llm import quality_ledger, secret_scan
from tablewright.llm.decontamination import find_contamination
from tablewright.llm.html import extraction
from tablewright.llm.jaccard.join import similarity_components
from tablewright.llm.language_id import identify_languages, train_languages
from tablewright.llm.lm_scoring import score_texts, train_language_model
from tablewright.llm.source_mixing import plan_mix, assign_cyclic_weights
from tablewright.llm.tables import BENCHMARK, DOCUMENTS, PAGES, materialize
from tablewright.llm.token_records import read_token_records, write_token_records
from tablewright.scratch import scratch_path
from tablewright.sources.data_folder import load_table

EOS_TOKEN_ID = 2
SOURCE_WEIGHT_CYCLE = (1, 2, 3)
SELF_LABELLED_PAGES = 100

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_WORDS_SQL = _WORDS_SQL.replace(
    "text",
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')",
)


def _assign_fold(num_folds: int) -> Column:
    """Assign each document to a deterministic fold by hashing its ``doc_id``."""
    return crc32(col("doc_id").cast("string")) % num_folds


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document secret counts by kind, a digest of the regex matches, and all spans.

    Spans cover the full match, so an assignment's span runs from its keyword through its value.
    """
    scanned = secret_scan.scan_secrets(load_table(spark, data_dir, DOCUMENTS))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def count_by_kind(kind: str) -> Column:
        return size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["match_start"], s["end"])
        )
        return array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *map(count_by_kind, secret_scan.SECRET_PATTERNS),
        sha2(format_spans(filter_by_kind(*secret_scan.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        count_by_kind(secret_scan.NOVEL),
        array_max("secrets.novelty").alias("max_novelty"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out one of four folds from training."""
    docs = load_table(spark, data_dir, DOCUMENTS).withColumn(
        "held_out", _assign_fold(4).eqNullSafe(2)
    )
    models = train_languages(docs.filter(~col("held_out")))
    return identify_languages(docs, models).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's log probability, holding out one of ten folds from training."""
    docs = load_table(spark, data_dir, DOCUMENTS)
    is_held_out = _assign_fold(10).eqNullSafe(0)
    model = train_language_model(docs.filter(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


UNIGRAM_SCORES_SQL = f"""
    WITH RECURSIVE checksums(doc_id, step, crc) AS (
        SELECT DISTINCT doc_id, 0, 4294967295 FROM documents
        UNION ALL
        SELECT doc_id, step + 1, xor(fed >> 1, (fed & 1) * 3988292384)
        FROM (
            SELECT *, xor(crc, if(step % 8 = 0, ord((doc_id::VARCHAR)[step // 8 + 1]), 0)) AS fed
            FROM checksums WHERE step < 8 * len(doc_id::VARCHAR)
        )
    ), folds AS (
        SELECT doc_id, xor(arg_max(crc, step), 4294967295) % 10 = 0 AS held_out
        FROM checksums GROUP BY doc_id
    ), tokens AS (
        SELECT doc_id, held_out, unnest(list_append({_LOWER_WORDS_SQL}, ' ')) AS token
        FROM documents JOIN folds USING (doc_id)
    ), counts AS (
        SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token
    )
    SELECT
        doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known,
        (SELECT coalesce(sum(uses), 0)::BIGINT FROM counts) AS train_tokens,
        sum(log10(coalesce(uses, 0) + 0.1::DOUBLE)) - count(*) * (
            SELECT log10(coalesce(sum(uses), 0) + 0.1::DOUBLE * (count(*) + 1)) FROM counts
        ) AS base_score
    FROM tokens LEFT JOIN counts USING (token)
    GROUP BY doc_id, held_out
"""


def token_record_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, read them back and summarize each record."""
    return write_and_describe_records(load_table(spark, data_dir, DOCUMENTS))


def write_and_describe_records(
    docs: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Write token records and return each record's token offset, token count and checksum.

    ``output_dir`` defaults to a scratch directory.
    """
    output_dir = output_dir or scratch_path(docs.sparkSession, "token-records")
    write_token_records(docs, output_dir, EOS_TOKEN_ID, by_word=True)
    n_tokens = size("ids").cast("bigint").alias("n_tokens")
    records = read_token_records(docs.sparkSession, output_dir)
    return records.select("doc_id", "start", n_tokens, "ids_crc32")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using a markup-labelled sample as extra training data."""
    pages = load_table(spark, data_dir, PAGES)
    sample = extraction.sample_training_pages(pages.select("html"), SELF_LABELLED_PAGES)
    model = extraction.train_extractor(materialize(extraction.label_by_markup(sample)))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extraction.extract_main_text(pages, model).select(
        "page_id", "url", "text", n_chars
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the base and prose policies for each document from one materialized ledger."""
    ledger = materialize(
        quality_ledger.build_ledger(load_table(spark, data_dir, DOCUMENTS))
    )
    return quality_ledger.apply_policy(ledger).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_ledger.BASE_POLICY.keeps(col("failed_bits"))).alias("base_failed"),
        "kept",
        "failed_bits",
        "policy_version",
    )


QUALITY_MEASUREMENTS_SQL = rf"""
    WITH texts AS (
        SELECT
            doc_id, coalesce(text, '') AS body, {_WORDS_SQL} AS words,
            [line FOR line IN string_split(body, chr(10))
                IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents
    ), placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
    ), windows AS (
        SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS run
        FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    ), repeated AS (
        SELECT doc_id, place FROM windows WHERE run IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
    ), covered AS (
        SELECT doc_id, count(DISTINCT place + ahead) AS n_covered
        FROM repeated, (VALUES (0), (1), (2)) AS steps(ahead) GROUP BY doc_id
    )
    SELECT
        doc_id, len(words) AS n_words,
        len(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_covered, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM texts LEFT JOIN covered USING (doc_id)
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document, with source weights cycling through 1, 2, 3."""
    docs = load_table(spark, data_dir, DOCUMENTS)
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (document, benchmark item) pairs in which the document contains the item."""
    docs = load_table(spark, data_dir, DOCUMENTS)
    return find_contamination(docs, load_table(spark, data_dir, BENCHMARK))


CONTAMINATED_DOCUMENTS_SQL = r"""
    WITH texts AS (
        SELECT true AS is_item, item_id AS id, text FROM (SELECT DISTINCT * FROM benchmark)
        UNION ALL SELECT false, doc_id, text FROM documents
    ), worded AS (
        SELECT
            is_item, id, row_number() OVER () AS serial,
            regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
        FROM texts
    ), sets AS (
        SELECT is_item, id, serial, list_distinct(
            [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
        ) AS shingles
        FROM worded WHERE len(words) > 0
    ), members AS (
        SELECT is_item, id, serial, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
    )
    SELECT
        doc.id AS doc_id, item.id AS item_id, count(*) AS shared_shingles,
        item.size AS item_shingles, count(*) / item.size AS containment
    FROM members AS doc JOIN members AS item USING (shingle)
    WHERE item.is_item AND NOT doc.is_item
    GROUP BY doc.id, doc.serial, item.id, item.serial, item.size
    HAVING 10 * count(*) >= 8 * item.size
"""


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by Jaccard similarity >= 0.9 on 3-word shingles."""
    docs = load_table(spark, data_dir, DOCUMENTS)
    return similarity_components(docs, shingle_words=3, threshold=0.9)


NEAR_DUPLICATE_COMPONENTS_SQL = f"""
    WITH RECURSIVE placed AS (
        SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS place
        FROM (SELECT doc_id, {_LOWER_WORDS_SQL} AS w FROM documents)
    ), members AS (
        SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS run
        FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
        QUALIFY place <= greatest(n - 2, 1)
    ), sizes AS (
        SELECT doc_id, count(run) AS n_shingles
        FROM documents LEFT JOIN members USING (doc_id) GROUP BY doc_id
    ), overlap AS (
        SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS shared
        FROM members AS a JOIN members AS b USING (run) GROUP BY ALL
    ), links AS (
        SELECT a, b FROM overlap JOIN sizes AS x ON x.doc_id = a JOIN sizes AS y ON y.doc_id = b
        WHERE 100 * shared >= 90 * (x.n_shingles + y.n_shingles - shared)
    ), reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM sizes
        UNION SELECT doc_id, b FROM reached JOIN links ON a = other
    )
    SELECT doc_id, n_shingles, min(other) AS component_id
    FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""

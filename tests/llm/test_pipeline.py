"""Tests for the corpus pipeline and CLI on a synthetic corpus."""

import random

import pytest

import corpus_pipeline
from tablewright import cli
from tablewright.llm.jobs import JOBS
from tablewright.llm.tables import BENCHMARK, DOCUMENTS, materialize
from tablewright.llm.token_records import read_token_records
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    generate_words,
    with_conflicting_columns,
)
from tests.tables import table, write_parquet, write_text


def test_each_stage_processes_full_output_of_previous_stage(spark, tmp_path, configure):
    rng = random.Random(0)
    texts = [
        " ".join(generate_words(rng, 200, ["aeth", "zusch"][n % 2])) for n in range(30)
    ]
    data = [
        (100 + n, text, ["en", "de"][n % 2], "abc"[n % 3])
        for n, text in enumerate(texts)
    ]
    data += [
        (200, texts[0], None, "a"),
        (201, texts[1] + " zu", "de", None),
        *EDGE_CASE_DOCUMENTS,
    ]
    benchmark_text = " ".join(texts[2].split()[50:80])
    write_parquet(tmp_path / "benchmark.parquet", BENCHMARK, [(1, benchmark_text)])
    configure({corpus_pipeline.OUTPUT_SETTING: str(tmp_path / "tokens")})

    docs, ids_by_stage = with_conflicting_columns(table(spark, DOCUMENTS, data)), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.columns == columns or name == "token_records"
        ids_by_stage.append([doc_id for (doc_id,) in rows(docs.select("doc_id"))])

    identified, deduplicated, decontaminated, mixed, written = ids_by_stage
    assert set(range(100, 130)) < set(identified) and not {1, 2, 3, -7} & set(
        identified
    )
    assert set(identified) - set(deduplicated) == {200, 201} and len(
        deduplicated
    ) == len(set(deduplicated))
    assert set(deduplicated) - set(decontaminated) == {102}
    assert set(mixed) <= set(decontaminated) and max(map(mixed.count, mixed)) == 3
    assert sorted(written, key=str) == sorted(mixed, key=str)
    assert read_token_records(spark, str(tmp_path / "tokens")).count() == len(mixed)


def test_empty_corpus_produces_no_records(spark, tmp_path):
    for schema in (DOCUMENTS, BENCHMARK):
        write_parquet(tmp_path / f"{schema.name}.parquet", schema, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    "job, inputs",
    [
        ("extract-text", ["pages"]),
        ("identify-languages", ["documents", "documents"]),
        ("scan-secrets", ["documents"]),
        ("decontaminate", ["documents", "benchmark"]),
        ("format-chats", ["conversations"]),
    ],
)
def test_job_writes_output_table(spark, run, small_dir, tmp_path, job, inputs):
    run(
        job,
        *[f"{small_dir}/{name}.parquet" for name in inputs],
        tmp_path / "out.parquet",
    )
    assert not spark.read.parquet(str(tmp_path / "out.parquet")).isEmpty()


def test_jobs_read_upstream_job_output(spark, run, small_dir, tmp_path):
    weights_path = write_text(
        tmp_path / "weights.csv", "source,weight\nsrc1,0.25\nsrc2,0.75\n"
    )
    mixed_path = tmp_path / "mixed.parquet"
    ledger_path = tmp_path / "ledger.parquet"
    run(
        "mix-sources",
        f"{small_dir}/documents.parquet",
        weights_path,
        mixed_path,
        "--total-words",
        9_000,
    )
    run("quality-ledger", mixed_path, ledger_path)
    run("quality-policy", ledger_path, tmp_path, "--version", 1)
    run("write-tokens", mixed_path, tmp_path / "tokens", 2)
    verdicts_df = spark.read.parquet(str(tmp_path / "verdicts.parquet"))
    assert (
        verdicts_df.count()
        == read_token_records(spark, str(tmp_path / "tokens")).count()
        > 0
    )


@pytest.fixture
def run(spark, monkeypatch):
    """Return a function that runs a CLI command using the test SparkSession."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main(list(map(str, args)), JOBS)

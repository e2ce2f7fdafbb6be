"""Test the pipeline end to end with injected bad records. The toxic words and secrets are fake."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, length

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words, token_ids
from tests.support import create_df, collect_sorted_rows
from tidemark.workspace import materialize


def _write_corpus(spark, folder, rows, labels, items) -> str:
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    docs.write.parquet(f"{folder}/documents.parquet")
    create_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    create_df(spark, items, "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_cleans_only_its_target_records(spark, tmp_path):
    def make_text(seed: int, *extra_words: str) -> str:
        return " ".join([*generate_words(seed, 60), *extra_words])

    passage = " ".join(generate_words(7000, 20))
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        *((n, make_text(n)) for n in range(10, 200)),
        (None, make_text(9)),
    ]
    toxic = [(n, make_text(n, "znark", "blorgh")) for n in range(200, 240)]
    duplicates = [
        (300, make_text(10)),
        (301, make_text(11, "more")),
        (12, make_text(12)),
    ]
    leaks = [(400, make_text(400, passage))]
    unredacted, redacted = (
        (500, make_text(500, f"password={word}")) for word in ("hunter22x", "[SECRET]")
    )
    labels = [(n, int(n >= 200)) for n in range(10, 235)]
    rows = [*clean, *toxic, *duplicates, *leaks, unredacted]
    folder = _write_corpus(spark, tmp_path, rows, labels, [(0, passage)])

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    schema = docs.dtypes
    remaining_by_stage = [
        [*duplicates, *leaks, unredacted],
        [*leaks, unredacted],
        [unredacted],
        [redacted],
    ]
    for (_, stage_fn), remaining in zip(corpus_pipeline.STAGES, remaining_by_stage):
        docs = materialize(stage_fn(spark, docs, folder))
        assert docs.dtypes == schema
        assert collect_sorted_rows(docs.drop("n_chars")) == collect_sorted_rows(
            documents(spark, clean + remaining)
        )
    assert docs.where("n_chars <> length(text)").isEmpty()

    token_counts_df = (
        corpus_pipeline.STAGES[-1][1](spark, docs, folder)
        .groupBy("doc_id")
        .sum("length")
    )
    assert dict(collect_sorted_rows(token_counts_df)) == {
        n: len(token_ids(text, 2)) for n, text in [*clean, redacted]
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, _write_corpus(spark, tmp_path, [], [], [])
    ).isEmpty()


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    rows = [(n, " ".join(generate_words(n % 5, 60))) for n in range(8)]
    folder = _write_corpus(spark, tmp_path, rows, [], [])
    output = f"{tmp_path}/output"
    stages = corpus_pipeline.STAGES

    def failing_stage(spark, docs, sf_dir):
        return docs.where(assert_true(col("doc_id") < 0, "interrupted").isNull())

    def inject_failures(*names: str) -> None:
        patched = [
            (name, failing_stage if name in names else stage_fn)
            for name, stage_fn in stages
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", patched)

    inject_failures("secrets")
    with pytest.raises(PySparkException, match="interrupted"):
        corpus_pipeline.run_resumably(spark, folder, output)

    inject_failures("toxicity", "near_duplicates", "decontamination")
    pieces_df = corpus_pipeline.run_resumably(spark, folder, output)
    expected = [(n, len(token_ids(text, 2))) for n, text in rows[:5]]
    assert collect_sorted_rows(pieces_df, "doc_id", "length") == expected
    assert (tmp_path / "output/secrets/attempt-1/_SUCCESS").exists()
    with pytest.raises(ValueError, match="holds the results of"):
        corpus_pipeline.run_resumably(spark, f"{tmp_path}/another", output)

"""End-to-end tests for the four pipeline stages, each reading the previous stage's output."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.builders import prose, table, with_clashing_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = prose(999, 30)


def write_corpus(spark, data_dir, texts: list[tuple], labels: list[tuple]) -> str:
    doc_rows = [
        (doc_id, text, "xx", text and f"s{len(text) % 2}", None)
        for doc_id, text in texts
    ]
    for name, schema, rows in (
        ("documents", DOCUMENT_SCHEMA, doc_rows),
        ("labels", "doc_id long, quality int", labels),
        ("benchmark", "item_id long, text string", [(0, BENCHMARK_ITEM)]),
    ):
        df = with_clashing_columns(table(spark, schema, rows))
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_documents_and_rerun_resumes(
    spark, tmp_path, monkeypatch
):
    clean = [(doc_id, prose(doc_id, 600)) for doc_id in range(40)] + [
        (None, prose(40, 600))
    ]
    clean.append((41, prose(41, 60_000)))
    # Deliberately corrupted to simulate low-quality documents.
    low_quality = [
        (doc_id, prose(100, 200).upper().replace(" ", "!! "))
        for doc_id in range(100, 110)
    ]
    low_quality += [(110, None), (111, ""), (113, " ")]
    duplicates = [clean[0], (200, clean[1][1]), (201, clean[2][1] + " postscript")]
    contaminated = [(300, f"{prose(300, 300)} {BENCHMARK_ITEM} {prose(301, 300)}")]
    labels = [
        (n, int(n < 100)) for n in [*range(30), 41, *range(100, 108), 110, 111, 113]
    ]
    input_dir = write_corpus(
        spark, tmp_path, clean + low_quality + duplicates + contaminated, labels
    )

    blocks = corpus_pipeline.run(spark, input_dir, f"{tmp_path}/out").collect()
    expected_per_stage = clean + duplicates + contaminated, clean + contaminated, clean
    for (name, _), expected in zip(corpus_pipeline.STAGES, expected_per_stage):
        stage_df = spark.read.parquet(f"{tmp_path}/out/{name}")
        assert (
            stage_df.dtypes
            == with_clashing_columns(table(spark, DOCUMENT_SCHEMA, [])).dtypes
        )
        assert sorted((row[:2] for row in stage_df.collect()), key=str) == sorted(
            expected, key=str
        )
    assert {doc_id for row in blocks for doc_id in row.doc_ids} <= dict(clean).keys()
    num_words = sum(len(text.split()) for _, text in clean)
    assert sum(row.n_words for row in blocks) == pytest.approx(1.5 * num_words, abs=1)

    uncallable_stages = [(name, None) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", uncallable_stages)
    assert corpus_pipeline.run(spark, input_dir, f"{tmp_path}/out").count() == len(
        blocks
    )
    new_items = table(spark, "item_id long, text string", [(1, "A newer item")])
    new_items.write.parquet(f"{input_dir}/benchmark.parquet", mode="append")
    with pytest.raises(ValueError, match="another input"):
        corpus_pipeline.run(spark, input_dir, f"{tmp_path}/out")


def test_pipeline_handles_null_and_empty_texts(spark, tmp_path):
    input_dir = write_corpus(
        spark, tmp_path, [(1, None), (2, ""), (3, prose(3, 10))], []
    )
    blocks = corpus_pipeline.run(spark, input_dir, f"{tmp_path}/out").collect()
    decontaminated = spark.read.parquet(f"{tmp_path}/out/decontamination").collect()
    assert sorted(row.doc_id for row in decontaminated) == [1, 3]
    assert sum(row.n_words for row in blocks) == 15


def test_empty_input_returns_no_blocks(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )

"""End-to-end test of the corpus pipeline with injected rows for each stage to reject."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallywind.llm import queries
from tests.llm.texts import create_test_df, generate_text


def test_each_stage_removes_exactly_the_expected_rows(spark, tmp_path):
    rng = random.Random(1)
    item_text = generate_text(rng, 20)
    long_text = generate_text(rng, 30_000)
    valid_rows = [
        (n, generate_text(rng, 80, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 20, 10)
    ]
    valid_rows += [(50, long_text, "aa"), (51, generate_text(rng, 80), None)]
    rejects_by_stage = {
        "language_id": [(100, None, "aa"), (101, "", None), (102, "12 34", "bb")],
        "exact_dedup": [
            (1, valid_rows[0][1].upper(), "aa"),
            (None, generate_text(rng, 80), "aa"),
            valid_rows[1],
        ],
        "simhash_near_dedup": [(103, long_text + " than", "aa")],
        "benchmark_decontamination": [
            (
                104,
                f"{generate_text(rng, 900)} {item_text} {generate_text(rng, 9)}",
                "aa",
            )
        ],
    }
    rows = valid_rows + [
        row for rejects in rejects_by_stage.values() for row in rejects
    ]
    docs_df = create_test_df(spark, rows, "doc_id long, text string, lang string")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_df = create_test_df(spark, [(1, item_text)], "item_id long, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))

    chunks_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    for stage, rejects in rejects_by_stage.items():
        for rejected_row in rejects:
            rows.remove(rejected_row)
        stage_output = pq.read_table(tmp_path / "out" / stage)
        assert stage_output.column_names == docs_df.columns
        actual = [tuple(row.values())[:3] for row in stage_output.to_pylist()]
        assert sorted(actual, key=str) == sorted(rows, key=str)
    assert {chunk.doc_id for chunk in chunks_df.collect()} == {
        doc_id for doc_id, _, _ in valid_rows
    }

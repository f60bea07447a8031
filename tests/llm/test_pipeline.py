"""End-to-end and per-stage tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from kitchenclock.sources.storage import materialize
from tests.comparing import collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_every_stage(spark, tmp_path):
    valid_rows = [
        (doc_id, generate_text(doc_id, 100), "a") for doc_id in range(1, 10)
    ] + [(10, generate_text(10, 100), "b")]
    valid_rows += [
        (doc_id, generate_text(doc_id, 100), "b") for doc_id in range(11, 13)
    ]
    low_quality_rows = [(20, "too short", "a"), (21, "la " * 100, "a"), (22, None, "a")]
    duplicate = (30, generate_text(10, 100), "b")
    near_duplicate = (31, generate_text(11, 100).replace(" ", "\t").capitalize(), "b")
    documents(
        spark, [*valid_rows, *low_quality_rows, duplicate, duplicate, near_duplicate]
    ).write.parquet(f"{tmp_path}/documents.parquet")

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert Counter(row.source for row in result) == {"a": 4, "b": 8}
    doc_counts = Counter(row.doc_id for row in result)
    assert sorted(doc_counts.pop(doc_id) for doc_id in (11, 12, 30)) == [2, 3, 3]
    assert doc_counts.keys() < set(range(1, 10)) and set(doc_counts.values()) == {1}
    assert all(
        row.lossless and row.ids[-1] == 2 and row.n_tokens == len(row.ids) > 100
        for row in result
    )


@pytest.mark.parametrize(
    ("name", "n_kept"),
    [
        ("quality_rules", 9),
        ("exact_dedup", 15),
        ("simhash_near_dedup", 14),
        ("source_mix", None),
    ],
)
def test_stage_preserves_schema_and_values_of_edge_case_rows(spark, name, n_kept):
    docs_df = documents(spark, EDGE_CASE_ROWS).selectExpr(
        "*", "map('a', doc_id) AS tags", "NULL AS `odd.name`"
    )
    result_df = materialize(STAGES[name](spark, docs_df, ""))
    input_counts, output_counts = (
        Counter(collect_rows(df.withColumn("tags", df.tags["a"])))
        for df in (docs_df, result_df)
    )
    assert (
        result_df.dtypes == docs_df.dtypes
        and output_counts
        and all(count <= 3 * input_counts[row] for row, count in output_counts.items())
    )
    assert n_kept in (None, output_counts.total())


def test_tokenization_stage_encodes_every_edge_case_row(spark):
    encoded_df = STAGES["sentence_pieces"](spark, documents(spark, EDGE_CASE_ROWS), "")
    expected = [
        (doc_id, source, "▁" not in (text or ""))
        for doc_id, text, source in EDGE_CASE_ROWS
    ]
    assert collect_rows(encoded_df.select("doc_id", "source", "lossless")) == expected

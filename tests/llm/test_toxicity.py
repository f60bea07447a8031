"""Tests for the toxicity classifier. All abusive sentences are synthetic."""

from collections import Counter
from random import Random
from zlib import crc32

import pytest

from kitchenclock.llm import queries
from kitchenclock.llm.identity_terms import generate_counterfactuals
from kitchenclock.llm.toxicity import sample_labelled_texts, train_toxicity_model
from tests.builders import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    generate_text,
    read_sample_rows,
)

EXAMPLE_SCHEMA = "text string, toxic boolean"


def score_texts(spark, model, texts) -> list[float]:
    return [
        score
        for (score,) in collect_rows(
            make_numbered_documents(spark, texts).select(model.score("text"))
        )
    ]


def test_counterfactual_pairing_removes_identity_bias_and_still_flags_abuse(spark):
    # Two identity terms appear almost only in toxic synthetic examples, creating the bias that pairing should remove.
    rng, examples = Random(1), []
    for seed in range(1200):
        is_toxic = seed % 4 == 0
        subject = rng.choice(
            ["women", "immigrants"]
            if rng.random() < (0.9 if is_toxic else 0.005)
            else ["people"]
        )
        descriptor = (
            rng.choice(["vile", "rotten", generate_text(seed, 1)])
            if is_toxic
            else generate_text(seed, 1)
        )
        examples.append(
            (f"{generate_text(-seed, 8)}. Those {subject} are {descriptor}.", is_toxic)
        )
    eval_texts = [
        "Those women are here.",
        "Immigrants opened a shop.",
        "Those people are vile.",
        "Rotten women!",
    ]
    baseline_model, debiased_model = (
        train_toxicity_model(
            make_df(spark, EXAMPLE_SCHEMA, examples), pairing_weight=weight
        )
        for weight in (0, 5)
    )
    assert min(score_texts(spark, baseline_model, eval_texts)) > 0.7
    assert [
        score > 0.5 for score in score_texts(spark, debiased_model, eval_texts)
    ] == [False, False, True, True]
    assert all(
        0 < score < 0.5 for score in score_texts(spark, debiased_model, EDGE_CASE_TEXTS)
    )


def test_counterfactuals_swap_only_identity_terms():
    pairs = generate_counterfactuals(
        "No one here. Two Muslim women, one blackboard!\nNor here.", n_swaps=30
    )
    assert {sentence for sentence, _ in pairs} == {"Two Muslim women, one blackboard!"}
    assert pairs[0][1] == "Two local people, one blackboard!"
    for _, counterfactual in pairs:
        assert (
            counterfactual.endswith(", one blackboard!")
            and " muslim " not in counterfactual
            and "women" not in counterfactual
        )


def test_sampling_respects_max_labels_and_handles_edge_case_labels(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    labels_df = make_df(
        spark,
        "doc_id long, toxic int",
        [(0, 0), (3, None), (None, 1), (20, 0), (20, 1), (99, 1)],
    )
    assert_same_rows(
        sample_labelled_texts(docs_df, labels_df),
        [(None, False), (generate_text(20), True), (generate_text(21), True)],
    )
    assert (
        sample_labelled_texts(
            docs_df,
            spark.range(9).selectExpr("id AS doc_id", "0 AS toxic"),
            max_labels=4,
        ).count()
        == 4
    )


@pytest.mark.parametrize(
    ("examples", "score"),
    [([("a", False)] * 3, 0.2), ([(None, True), ("", False), ("a", None)], 0.5)],
)
def test_uninformative_training_data_yields_constant_score(spark, examples, score):
    assert score_texts(
        spark,
        train_toxicity_model(make_df(spark, EXAMPLE_SCHEMA, examples)),
        ["a", None],
    ) == [score, score]


def test_classifies_held_out_documents_accurately(spark, large_sample_dir):
    # Low-quality sample documents are often labelled toxic even though no abusive words remain, so exclude those labels.
    label_rows = read_sample_rows(
        large_sample_dir, "labels", "doc_id", "toxic", "quality"
    )
    labels = {
        doc_id: toxic for doc_id, toxic, is_prose in label_rows if is_prose or not toxic
    }
    confusion_matrix = Counter()
    for doc_id, held_out, score, predicted in collect_rows(
        queries.toxicity_scores(spark, large_sample_dir)
    ):
        assert (
            held_out == (crc32(str(doc_id).encode()) % 3 == 1)
            and 0 <= score <= 1
            and predicted == (score >= 0.7)
        )
        if held_out and doc_id in labels:
            confusion_matrix[labels[doc_id], predicted] += 1
    assert confusion_matrix[1, 1] > 20 * (
        confusion_matrix[1, 0] + confusion_matrix[0, 1]
    ), confusion_matrix

"""Tests for quality metrics against a pure-Python reference, and for host-level filtering on synthetic hosts."""

import re
from collections import Counter
from random import Random

import pytest

from kitchenclock.llm import queries
from kitchenclock.llm.quality import COUNT_FIELDS, fit_prior, evaluate_document_quality
from tests.builders import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_sample_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_text_counts(text: str) -> tuple[int, ...]:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_edge_case_counts_match_reference(spark):
    counts_df = evaluate_document_quality(documents(spark, EDGE_CASE_ROWS)).select(
        "doc_id", *COUNT_FIELDS
    )
    assert_same_rows(
        counts_df,
        [
            (doc_id, *reference_text_counts(text or ""))
            for doc_id, text, _ in EDGE_CASE_ROWS
        ],
    )


def test_drops_spam_host_but_keeps_small_host_with_few_failures(spark):
    host_counts = {
        "spam": (5, 45),
        "unlucky": (1, 2),
        None: (1, 30),
        **{f"fine {i}": (19, 1) for i in range(40)},
    }
    rows = [
        (0, text, host)
        for host, (n_passed, n_failed) in host_counts.items()
        for text in [generate_text(1)] * n_passed + ["short"] * n_failed
    ]
    kept_counts_df = (
        evaluate_document_quality(documents(spark, rows))
        .where("kept")
        .groupBy("host")
        .count()
    )
    assert_same_rows(
        kept_counts_df,
        [
            (host, n_passed)
            for host, (n_passed, _) in host_counts.items()
            if host != "spam"
        ],
    )


def test_fit_prior_recovers_beta_parameters(spark):
    rng = Random(1)
    sizes = [rng.randint(1, 60) for _ in range(5000)]
    hosts = [
        (n, sum(rng.random() < rate for _ in range(n)))
        for n in sizes
        for rate in [rng.betavariate(2, 8)]
    ]
    assert fit_prior(
        make_df(spark, "n_docs long, n_failed long", hosts)
    ) == pytest.approx((2, 8), rel=0.1)


@pytest.mark.parametrize(
    "hosts", [[], [(10, 3)], [(1, 0), (1, 1)], [(5, 0), (7, 0)], [(9, 9), (9, 0)]]
)
def test_fit_prior_is_bounded_for_degenerate_input(spark, hosts):
    prior = fit_prior(make_df(spark, "n_docs long, n_failed long", hosts))
    assert min(prior) >= 0 and 2 <= sum(prior) <= 1000


def test_filters_only_low_quality_documents_from_sample_corpus(spark, sample_dir):
    texts = dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    quality_labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "quality"))
    outcomes = Counter()
    for doc_id, *counts, base_failed, is_kept in (
        row[:8] for row in collect_rows(queries.host_quality(spark, sample_dir))
    ):
        n_words, n_chars, n_symbols, _, n_repeated_lines, n_repeated_words = (
            reference_text_counts(texts.pop(doc_id))
        )
        assert counts == [
            n_words,
            n_chars,
            n_symbols,
            n_repeated_lines,
            n_repeated_words,
        ]
        assert base_failed == (n_words < 50 or 2 * n_repeated_words > n_words) and not (
            is_kept and base_failed
        )
        if doc_id in quality_labels and not base_failed:
            outcomes[is_kept == quality_labels[doc_id]] += 1
    assert not texts and outcomes[True] > 100 * outcomes[False]

"""Tests for line-level cleaning and document-level quality metrics."""

from collections import Counter

import pyarrow.parquet as pq

from syncwatch.llm import queries
from syncwatch.llm.quality_rules import CleaningRules, clean_documents
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_corpus_df,
    make_documents,
    generate_text,
    records,
    read_sample_documents,
    split_words,
)
from tests.support import get_single_row, rows

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_line_cleaning_computes_exact_metrics_and_drops_low_quality_documents(
    spark, folder
):
    result_df = queries.line_cleaning(spark, folder)
    expected = [
        (row["doc_id"], *compute_expected_metrics(row["text"]))
        for row in read_sample_documents(folder)
    ]
    assert rows(result_df, "doc_id", *METRIC_COLUMNS) == sorted(expected)
    labelled = result_df.toPandas().merge(
        pq.read_table(f"{folder}/labels.parquet").to_pandas()
    )
    retention_rate = labelled.query("not base_failed").groupby("quality")["kept"].mean()
    assert retention_rate[1] > 0.99 and retention_rate[0] < 0.05


def test_computes_exact_metrics_for_edge_case_rows(spark):
    repetitive_texts = [
        "a\n \na\n \na ",
        "x x x x x x",
        "a b c d e",
        "a b c d e",
        "a b c d e\na b c d e f",
    ]
    documents = EDGE_CASE_DOCUMENTS + make_documents(repetitive_texts)
    actual = records(
        clean_documents(make_corpus_df(spark, documents, "kept", "N_Words", "other"))
    )
    assert len(actual) == len(documents)
    for row in actual:
        assert tuple(row[name] for name in METRIC_COLUMNS) == compute_expected_metrics(
            row["text"]
        )
        assert row["kept"] == (not row["base_failed"]) and row["other"] == "junk"
    assert clean_documents(make_corpus_df(spark, [])).count() == 0


def test_each_rule_removes_matching_lines(spark):
    good_lines = [
        generate_text(25, 1),
        "",
        'She asked: "Is that all?" and left',
        generate_text(25, 2),
    ]
    bad_lines = [
        "Home | News | Sport | Weather.",
        "« Back to top.",
        "© Example. All Rights Reserved.",
        "a heading without a stop",
        "BUY!!! NOW!!! $$$.",
    ]
    text = "\n".join(
        [bad_lines[0], *good_lines[:2], *bad_lines[1:4], *good_lines[2:], bad_lines[4]]
    )
    row = get_single_row(clean_documents(make_corpus_df(spark, make_documents([text]))))
    assert row["clean_text"] == "\n".join(good_lines) and row["kept"]
    counts = [
        row[f"n_{rule}_lines"] for rule in ("navigation", "boilerplate", "punctuation")
    ]
    assert counts == [2, 1, 2]
    assert row["lost_chars"] == len("".join(bad_lines).replace(" ", ""))


def test_drops_document_when_removed_text_exceeds_limit(spark):
    texts = [f"a b c d e f g h i.\n{'x' * lost_chars}" for lost_chars in (10, 11)]
    docs_df = make_corpus_df(spark, make_documents(texts))
    rules = CleaningRules((), ())
    assert rows(clean_documents(docs_df, rules), "doc_id", "kept") == [
        (0, True),
        (1, False),
    ]

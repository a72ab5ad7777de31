"""Tests for line filter rules, quality metrics and verdicts. The low-quality sample text is synthetic."""

from collections import Counter

import pytest

from playmart.llm import jobs, line_quality
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_prose,
    read_table_rows,
    split_words,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import get_query_plan

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LINE_LABELS = {
    "Home | Products | About us | Jobs": "navigation",
    "Shop » Garden » Hoses.": "navigation",
    "  Skip to content": "navigation",
    "© 2020 Someone. All Rights Reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "cheap red shoes cheap blue shoes": "punctuation",
    "BUY!! NOW!! $$$ WIN!!": "punctuation",
    "To.": None,
    "Слово menu значит список блюд.": None,
    'She said: "It works."\r': None,
    "これは文です。これも": None,
    "A sentence ends. Then a number follows 555": None,
    "The shell sends the output of one program to the next with a | between the two commands.": None,
    generate_prose(1, 40) + " They changed their privacy policy.": None,
    " \t": None,
}


def compute_expected_metrics(doc_id, text):
    words = split_words(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_on_edge_cases(spark):
    boundary_texts = [
        f"a b c d e {generate_prose(1, n_words)} a b c d e" for n_words in (39, 40)
    ]
    rows = make_edge_case_documents(
        *boundary_texts,
        "a " * 6,
        "a " * 5,
        "a b c d e A b c d e",
        "x\nx\r\nx\n \n \n\n\nx",
        "<#*$%&|>é😀",
    )
    result_df = line_quality.assess_documents(documents(spark, rows))
    assert_same_rows(
        result_df.select(METRIC_COLUMNS),
        [compute_expected_metrics(*row) for row in rows],
    )
    assert result_df.filter("kept AND base_failed OR kept IS NULL").isEmpty()


def test_job_matches_reference_metrics_and_quality_labels(spark, small_dir):
    result_df = jobs.quality_verdicts(spark, small_dir)
    rows = read_table_rows(small_dir, "documents", "doc_id", "text")
    assert_same_rows(
        result_df.select(METRIC_COLUMNS),
        [compute_expected_metrics(*row) for row in rows],
    )
    quality_labels = dict(read_table_rows(small_dir, "labels", "doc_id", "quality"))
    base_passed_rows = result_df.filter("NOT base_failed").collect()
    label_matches = [
        row.kept == quality_labels[row.doc_id]
        for row in base_passed_rows
        if row.doc_id in quality_labels
    ]
    assert sum(label_matches) >= 0.97 * len(label_matches)


def test_each_line_triggers_expected_rule(spark):
    results = (
        line_quality.assess_documents(documents(spark, enumerate(LINE_LABELS)))
        .orderBy("doc_id")
        .collect()
    )
    assert [
        [rule for rule, n in row.removed_lines.items() if n] for row in results
    ] == [[rule] if rule else [] for rule in LINE_LABELS.values()]


def test_cleaning_removes_flagged_lines_and_drops_heavily_filtered_documents(spark):
    clean_text = f"{generate_prose(1, 12)}\n\n{generate_prose(2, 12)}"
    menu = "Home | Products | About us | Jobs"
    long_menu = " | ".join(generate_prose(3, 30).split())
    docs = documents(
        spark,
        enumerate(
            [
                clean_text,
                f"{menu}\n{clean_text}\nAll rights reserved.",
                f"{long_menu}\n{clean_text}",
                None,
            ]
        ),
    )
    cleaned_df = line_quality.clean_documents(docs.selectExpr("*", "0L AS n_chars"))
    assert cleaned_df.dtypes == [*docs.dtypes, ("n_chars", "bigint")]
    expected = [(doc_id, clean_text, len(clean_text), "theirs") for doc_id in (0, 1)]
    assert_same_rows(cleaned_df.select("doc_id", "text", "n_chars", "kept"), expected)
    assert get_query_plan(cleaned_df).count("ArrowEvalPython") == 1


def test_custom_rules_replace_defaults(spark):
    docs = documents(spark, [(1, f"{generate_prose(1, 30)}\nsponsored\nno stop")])
    cleaned_df = line_quality.clean_documents(
        docs, {"advert": lambda line: line.startswith("sponsored")}
    )
    assert cleaned_df.first().text == f"{generate_prose(1, 30)}\nno stop"


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_or_null_text_returns_no_rows(spark, rows):
    assert line_quality.clean_documents(documents(spark, rows)).collect() == []

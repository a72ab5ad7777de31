"""Test license detection against a naive reference search and on notice variants."""

import re

import pytest

from playmart.llm import jobs, licenses
from playmart.llm.license_templates import NOTICES, LicenseTemplate
from tests.llm.support import (
    ascii_lower,
    documents,
    make_edge_case_documents,
    generate_prose,
    read_table_rows,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import get_query_plan

LICENSE_LABELS_BY_NAME = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
BSD_NOTICE = next(template.text for template in NOTICES if template.label == "bsd")


def reference_license_search(doc_id, text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    phrases = [(name.split(), label) for name, label in LICENSE_LABELS_BY_NAME.items()]
    hits = [
        (start, label)
        for start in range(len(words))
        for phrase, label in phrases
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in hits]
    labels = ",".join(sorted({label for _, label in hits}))
    return (
        doc_id,
        len(words),
        len(hits),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def matches(spark, texts, **options):
    results = (
        licenses.find_licenses(documents(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [row.matches for row in results]


def test_base_names_match_reference_on_edge_cases_and_corpus(
    spark, small_dir, tmp_path
):
    rows = make_edge_case_documents(
        "MIT License",
        "cc cc_BY by CC\x00by, Apache--LICENSE\ngnu GNU General\\Public\x7fLicense",
        "license by mit éMIT License mit licenses mit license MİT license gnu general public",
        "mit license " * 20_000,
        *[text for (text,) in read_table_rows(small_dir, "documents", "text")],
    )
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    results = jobs.license_labels(spark, str(tmp_path)).collect()
    assert_same_rows(
        [row[:6] for row in results], [reference_license_search(*row) for row in rows]
    )
    for row in results:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_detects_every_notice_embedded_in_prose(spark):
    results = matches(
        spark,
        [
            f"{generate_prose(1, 20)} {template.text}. {generate_prose(2, 20)}"
            for template in NOTICES
        ],
    )
    for template, doc_matches in zip(NOTICES, results):
        assert (template.label, 20, False, 1.0) in doc_matches


def test_fuzzy_match_allows_variants_but_requires_key_phrases(spark):
    commented = " * " + BSD_NOTICE.upper().replace(", ", ",\n * ")
    reworded = BSD_NOTICE.replace("and use", "as well as any use").replace(
        "following", "three"
    )
    negated = BSD_NOTICE.replace("permitted", "forbidden")
    fragments = (
        "source and binary forms " + generate_prose(1, 5) + " permitted provided"
    )
    (exact_match,), fuzzy_matches, *other_results = matches(
        spark, [commented, reworded, negated, fragments]
    )
    assert (
        exact_match.score == 1
        and {match.label for match in fuzzy_matches} == {"bsd"}
        and 0.7 < fuzzy_matches[0].score < 1
    )
    assert other_results == [[], []]


def test_supports_custom_templates(spark):
    results = matches(
        spark, ["See House Terms."], notices=[LicenseTemplate("house", "house terms")]
    )
    assert results == [[("house", 1, False, 1)]]
    with pytest.raises(ValueError, match="two words"):
        matches(spark, [], notices=[LicenseTemplate("short", "terms")])


def test_anchors_are_the_rarest_words():
    words = "a b c d e f g h".split()
    postings = licenses._build_postings(
        [LicenseTemplate("x", " ".join(words))],
        {word: rank for rank, word in enumerate(words)},
    )
    assert sorted(postings) == words[-licenses.ANCHORS :]


def test_handles_empty_input_and_plan_has_no_python_udf_or_shuffle(spark):
    result_df = licenses.find_licenses(documents(spark, []))
    assert result_df.collect() == [] and not re.search(
        "Python|Arrow|Pandas|Exchange|from_json", get_query_plan(result_df)
    )

"""License notice detection with a positional inverted index, using only built-in Spark functions.

Each template is indexed by its anchors: the few words with the lowest document frequency. When a document
contains an anchor, its postings vote for the position where each template would start. Candidates with at
least two votes are then verified against the template's key phrases. Document text is never shuffled.
"""

from __future__ import annotations

import json
import math
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    concat,
    explode_outer,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    inline,
    lit,
    pmod,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from playmart.llm.arrays import let, index_range, safe_slice
from playmart.llm.corpus import sanitize_text
from playmart.llm.license_templates import BASE_NAMES, NOTICES, LicenseTemplate
from playmart.operators.sizes import repartition_if_small

MIN_SCORE = 0.7
# With six anchors, at least two keep their relative offset after any two edits.
ANCHORS = 6
# The match window gets one word of slack at each end per this many template words.
WORDS_PER_SHIFT = 6

# Every non-alphanumeric ASCII character is a word delimiter.
_DELIMITERS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
_FOLDED_FROM = string.ascii_uppercase + _DELIMITERS
_FOLDED_TO = string.ascii_lowercase + " " * len(_DELIMITERS)

_POSTINGS = "map<string, array<struct<template: int, offset: int>>>"
_TEMPLATES = (
    "array<struct<label: string, is_base: boolean, length: int, slack: int, phrases: array<string>,"
    " shares: array<struct<word: string, share: double>>>>"
)


def find_licenses(
    docs: DataFrame,
    notices: Sequence[LicenseTemplate] = NOTICES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and ``matches`` against ``BASE_NAMES`` and ``notices``.

    Each match has a ``label``, a zero-based word offset ``start``, an ``is_base`` flag and a ``score``: the
    fraction of template words found in the match window, weighted by their IDF in ``docs``. Matches may
    overlap, and those with the same start follow template order. Only A-Z are lowercased. Every row is
    scanned in full, including duplicates. Null text is treated as empty, and other columns are ignored.
    """
    templates = [*BASE_NAMES, *notices]
    if too_short := [
        template.text
        for template in templates
        if len(_split_normalized_words(template.text)) < 2
    ]:
        raise ValueError(f"A template needs at least two words: {too_short}")
    normalized_text = translate(sanitize_text(), _FOLDED_FROM, _FOLDED_TO)
    words = array_remove(split(normalized_text, " "), "")
    texts = repartition_if_small(docs.select("doc_id", "text"))
    idf = _rarity(texts.select(words.alias("words")), templates)
    postings = _build_postings(templates, idf)
    template_table = _build_template_table(templates, idf)

    def scan_document(doc_words: Column) -> Column:
        scored_candidates = transform(
            _find_candidate_matches(doc_words, postings),
            lambda candidate: _verify_match(doc_words, candidate, template_table),
        )
        matches = F.filter(scored_candidates, lambda match: match["score"] >= min_score)
        return struct(
            size(doc_words).cast("bigint").alias("n_words"), matches.alias("matches")
        )

    return texts.select("doc_id", inline(array(let(words, scan_document))))


def _split_normalized_words(text: str) -> list[str]:
    return [
        word
        for word in text.translate(str.maketrans(_FOLDED_FROM, _FOLDED_TO)).split(" ")
        if word
    ]


def _rarity(docs: DataFrame, templates: Sequence[LicenseTemplate]) -> dict[str, float]:
    """Compute each template word's inverse document frequency (IDF). An empty-string sentinel counts the documents."""
    vocabulary = sorted(
        {
            word
            for template in templates
            for word in _split_normalized_words(template.text)
        }
    )
    doc_terms = array_append(
        array_distinct(F.filter("words", lambda word: word.isin(vocabulary))), ""
    )
    doc_freqs = dict(
        docs.select(explode_outer(doc_terms).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((doc_freqs.get("", 0) + 1) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary
    }


def _build_postings(
    templates: Sequence[LicenseTemplate], idf: Mapping[str, float]
) -> dict[str, list[dict[str, int]]]:
    postings = defaultdict(list)
    for template_id, template in enumerate(templates):
        for offset, word in sorted(
            enumerate(_split_normalized_words(template.text)),
            key=lambda entry: -idf[entry[1]],
        )[:ANCHORS]:
            postings[word].append({"template": template_id, "offset": offset})
    return postings


def _build_template_table(
    templates: Sequence[LicenseTemplate], idf: Mapping[str, float]
) -> Column:
    rows = []
    for template_id, template in enumerate(templates):
        words = _split_normalized_words(template.text)
        total_idf = sum(idf[word] for word in words)
        rows.append(
            {
                "label": template.label,
                "is_base": template_id < len(BASE_NAMES),
                "length": len(words),
                "slack": len(words) // WORDS_PER_SHIFT if template.key_phrases else 0,
                "phrases": [
                    f" {' '.join(_split_normalized_words(phrase))} "
                    for phrase in template.key_phrases or [template.text]
                ],
                "shares": [
                    {"word": word, "share": idf[word] / total_idf} for word in words
                ],
            }
        )
    return _nested_literal(rows, _TEMPLATES)


def _find_candidate_matches(
    words: Column, postings: Mapping[str, list[dict[str, int]]]
) -> Column:
    """Return the (``start``, ``template``) pairs with at least two anchor votes, ordered by position in the text."""
    index = _nested_literal(postings, _POSTINGS)

    # Pack each vote into one integer, since Spark sorts and deduplicates integers much faster than structs.
    def encode_votes(i: Column) -> Column:
        return transform(
            index[words[i]],
            lambda posting: (i - posting["offset"]) * 2**32 + posting["template"],
        )

    def find_repeated_votes(sorted_votes: Column) -> Column:
        return array_distinct(
            F.filter(sorted_votes, lambda vote, i: vote == get(sorted_votes, i + 1))
        )

    def decode_vote(vote: Column) -> Column:
        start = shiftright(vote, 32).cast("int")
        template_id = pmod(vote, 2**32).cast("int")
        return struct(start.alias("start"), template_id.alias("template"))

    anchors = F.filter(
        index_range(size(words)), lambda i: words[i].isin(list(postings))
    )
    return transform(
        let(sort_array(flatten(transform(anchors, encode_votes))), find_repeated_votes),
        decode_vote,
    )


def _verify_match(words: Column, candidate: Column, template_table: Column) -> Column:
    """Build the match struct for a candidate. The score is null unless all key phrases occur in the match window."""
    template = template_table[candidate["template"]]
    start = candidate["start"]

    def score_window(window_words: Column) -> Column:
        passage = concat(lit(" "), array_join(window_words, " "), lit(" "))
        missing = F.filter(
            template["shares"],
            lambda entry: ~array_contains(window_words, entry["word"]),
        )
        coverage = aggregate(missing, lit(1.0), lambda acc, entry: acc - entry["share"])
        return when(
            forall(template["phrases"], lambda phrase: passage.contains(phrase)),
            coverage,
        )

    window = safe_slice(
        words, start - template["slack"], template["length"] + 2 * template["slack"]
    )
    return struct(
        template["label"].alias("label"),
        greatest(start, lit(0)).cast("bigint").alias("start"),
        template["is_base"].alias("is_base"),
        let(window, score_window).alias("score"),
    )


def _nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal from JSON. The optimizer constant-folds it, so it is parsed only once."""
    return from_json(lit(json.dumps(value)), data_type)

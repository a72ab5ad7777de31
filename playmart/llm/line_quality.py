"""Line-level quality filtering: drop non-prose lines, then reject documents that lose too much text."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    exists,
    greatest,
    inline,
    length,
    lit,
    lower,
    map_from_arrays,
    octet_length,
    regexp_count,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    translate,
    try_divide,
    when,
)

from playmart.llm.corpus import (
    WORD_CHARACTER,
    unpack_row_with_text,
    pack_row,
    sanitize_text,
)
from playmart.llm.ragged import Ragged
from playmart.llm.tasks import apply_in_slices
from playmart.llm.words import split_words, hash_shingles
from playmart.operators.sizes import repartition_if_small

MIN_WORDS = 10
REPEAT_WIDTH, MAX_REPEAT_PERCENT = 5, 20
MAX_DROPPED_FRACTION = 0.4

# Characters counted in a document's n_symbols metric.
SYMBOLS = "#*$%&|<>"
# Punctuation that is rare in prose. The limit per line is three marks or this fraction of its length, whichever is greater.
NOISY_MARKS, MAX_NOISY_SHARE = "!?#*$%&<>=~^_{}", 0.15
# Sentence and clause terminators in Latin, Arabic, Indic and East Asian scripts.
SENTENCE_END = r"""[.!?…:;؟।]["'”’»)\]]*(?:\s|$)|[。！？]"""
# Separators between menu or breadcrumb items, and the maximum average number of words per item.
MENU_SEPARATORS = ("|", " » ", " › ", " > ", " · ", " • ")
MAX_ITEM_WORDS = 3
# Navigation labels that appear on a line by themselves.
MENU_ITEMS = (
    "home",
    "menu",
    "search",
    "login",
    "log in",
    "sign in",
    "sign up",
    "contact us",
    "about us",
    "next page",
    "previous page",
    "back to top",
    "skip to content",
    "skip to main content",
    "read more",
    "share this",
)
# Site-wide notices. Lines longer than MAX_NOTICE_LENGTH are treated as prose that only mentions them.
BOILERPLATE = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "terms of use",
    "terms of service",
    "uses cookies",
    "use cookies",
    "accept all cookies",
    "enable javascript",
    "javascript is disabled",
    "subscribe to our newsletter",
    "follow us on",
    "lorem ipsum",
)
MAX_NOTICE_LENGTH = 160

Rule = Callable[[Column], Column]


def breaks_punctuation(line: Column) -> Column:
    """Check whether the line has no sentence terminator or too many noisy punctuation marks."""
    mark_count = _count_characters(line, NOISY_MARKS)
    return ~line.rlike(SENTENCE_END) | (
        mark_count > greatest(lit(3), MAX_NOISY_SHARE * length(line))
    )


def is_navigation(line: Column) -> Column:
    """Check whether the line is a menu of short items or a single common navigation label."""
    separator_pattern = "|".join(rf"\Q{separator}\E" for separator in MENU_SEPARATORS)
    has_separator = exists(
        lit(list(MENU_SEPARATORS)), lambda separator: line.contains(separator)
    )
    word_count = regexp_count(
        regexp_replace(line, separator_pattern, " "), lit(f"{WORD_CHARACTER}+")
    )
    is_menu = word_count <= MAX_ITEM_WORDS * (
        regexp_count(line, lit(separator_pattern)) + 1
    )
    return (has_separator & is_menu) | _short_line_matches(
        line, rf"^\PL*(?:{'|'.join(MENU_ITEMS)})\PL*$"
    )


def is_boilerplate(line: Column) -> Column:
    """Check whether the line is a short boilerplate notice."""
    return _short_line_matches(line, "|".join(BOILERPLATE))


LINE_RULES: Mapping[str, Rule] = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "punctuation": breaks_punctuation,
}


def assess_documents(
    docs: DataFrame,
    rules: Mapping[str, Rule] = LINE_RULES,
    max_dropped_fraction: float = MAX_DROPPED_FRACTION,
) -> DataFrame:
    """Return each document's quality metrics, ``kept`` flag and ``cleaned`` text.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` describe the text before
    line filtering. ``base_failed`` flags text that is too short (including empty) or too repetitive. ``removed_lines``
    counts each dropped line under the first rule it fails; lines without words always pass. A document
    is kept unless ``base_failed`` is true or its ``lost_share`` of characters exceeds ``max_dropped_fraction``.
    Null text is treated as empty. Every row, including duplicates, is evaluated on its full text only.
    """
    return _compute_quality_metrics(docs, col("doc_id"), rules, max_dropped_fraction)


def clean_documents(
    docs: DataFrame,
    rules: Mapping[str, Rule] = LINE_RULES,
    max_dropped_fraction: float = MAX_DROPPED_FRACTION,
) -> DataFrame:
    """Return the documents that pass :func:`assess_documents`, with their failing lines removed."""
    kept_df = _compute_quality_metrics(
        docs, pack_row(docs), rules, max_dropped_fraction
    ).filter("kept")
    return kept_df.select(unpack_row_with_text(docs, col("cleaned")))


def _compute_quality_metrics(
    docs: DataFrame,
    passthrough: Column,
    rules: Mapping[str, Rule],
    max_dropped_fraction: float,
) -> DataFrame:
    texts = repartition_if_small(docs).select(
        passthrough, sanitize_text().alias("text")
    )
    passthrough_name = texts.columns[0]
    text = col("text")
    word_metrics = apply_in_slices(
        _compute_word_metrics,
        text,
        "n_words bigint, word_chars bigint, n_repeat_words bigint",
    )
    # The generator blocks predicate pushdown, which would otherwise evaluate the rules twice.
    metrics_df = texts.select(
        passthrough_name,
        "text",
        inline(array(struct(word_metrics.alias("words"), _judged(text, rules)))),
    )

    failing_lines = F.filter("lines", lambda line: line["broken"].isNotNull())
    passing_lines = F.filter("lines", lambda line: line["broken"].isNull())
    lines_with_words = F.filter("lines", lambda line: line["has_word"])["text"]
    dropped_chars = aggregate(
        failing_lines, lit(0), lambda total, line: total + length(line["text"])
    )
    dropped_fraction = coalesce(try_divide(dropped_chars, length(text)), lit(0.0))
    n_words = col("words.n_words")
    n_repeat_words = col("words.n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    rule_names = lit(list(rules))
    removed_counts = transform(
        rule_names,
        lambda name: size(F.filter("lines", lambda line: line["broken"] == name)),
    )
    return metrics_df.select(
        passthrough_name,
        n_words,
        "words.word_chars",
        _count_characters(text, SYMBOLS).cast("bigint").alias("n_symbols"),
        (size(lines_with_words) - size(array_distinct(lines_with_words)))
        .cast("bigint")
        .alias("n_dup_lines"),
        n_repeat_words,
        base_failed.alias("base_failed"),
        (~base_failed & (dropped_fraction <= max_dropped_fraction)).alias("kept"),
        dropped_fraction.alias("lost_share"),
        map_from_arrays(rule_names, removed_counts).alias("removed_lines"),
        array_join(passing_lines["text"], "\n").alias("cleaned"),
    )


def _judged(text: Column, rules: Mapping[str, Rule]) -> Column:
    """Split text into a ``lines`` array, recording each line's first failed rule in ``broken``."""

    def evaluate_line(line: Column) -> Column:
        failed_rule = coalesce(
            *[when(rule(line), name) for name, rule in rules.items()]
        )
        has_word = line.rlike(WORD_CHARACTER)
        return struct(
            line.alias("text"),
            has_word.alias("has_word"),
            when(has_word, failed_rule).alias("broken"),
        )

    return transform(split(text, "\n"), evaluate_line).alias("lines")


def _short_line_matches(line: Column, pattern: str) -> Column:
    return (length(line) <= MAX_NOTICE_LENGTH) & lower(line).rlike(pattern)


def _count_characters(text: Column, characters: str) -> Column:
    """Count occurrences of the given characters, which must be ASCII."""
    return octet_length(text) - octet_length(translate(text, characters, ""))


def _compute_word_metrics(texts: pa.Array) -> pa.Array:
    vocabulary, words = split_words(texts)
    word_chars = Ragged(
        pc.utf8_length(vocabulary).to_numpy()[words.values], words.offsets
    ).sums()
    n_repeat_words = _count_repeated_ngram_words(
        hash_shingles(vocabulary, words, REPEAT_WIDTH)
    )
    metrics = {
        "n_words": words.lengths,
        "word_chars": word_chars,
        "n_repeat_words": n_repeat_words,
    }
    return pa.record_batch(metrics).to_struct_array()


def _count_repeated_ngram_words(ngram_hashes: Ragged) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    word_counts = np.zeros(len(ngram_hashes), np.int64)
    for row in range(len(ngram_hashes)):
        sorted_hashes = np.sort(ngram_hashes[row])
        duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        if len(duplicates):
            starts = np.flatnonzero(np.isin(ngram_hashes[row], duplicates))
            word_counts[row] = (
                np.minimum(np.diff(starts), REPEAT_WIDTH).sum() + REPEAT_WIDTH
            )
    return word_counts

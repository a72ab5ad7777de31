"""Detect and mask secrets by pattern and entropy, using only built-in Spark functions.

Three regexes detect the base kinds. In addition, every long run of key-like characters is a
candidate. A candidate is flagged if any sliding window reaches the entropy threshold for its
character class, unless it matches the allow-list. No text is shuffled.
"""

from __future__ import annotations

import math
import operator
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat,
    exists,
    explode_outer,
    floor,
    greatest,
    least,
    length,
    lit,
    position,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from playmart.llm.arrays import let, index_range, prefix_scan, safe_slice
from playmart.llm.corpus import unpack_row_with_text, pack_row, sanitize_text
from playmart.operators.sizes import repartition_if_small

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "entropy")
MASK = "[REDACTED]"

# Base patterns: an assignment to a sensitive name, a cloud access key, and a long hex string.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 8
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{12,}"
LONG_HEX_PATTERN = r"[0-9a-f]{32,}"

ENTROPY_WINDOW = 20
CANDIDATE_PATTERN = rf"[\w+/-]{{{ENTROPY_WINDOW},}}"
_ALPHABET = string.ascii_letters + string.digits + "_+/-"
_PAGE_LENGTH = 256


@dataclass(frozen=True)
class CharacterClass:
    """A candidate ``pattern`` and the entropy, in bits per character, that nearly all random matches reach."""

    pattern: str
    min_bits: float


# Hexadecimal, single-case alphanumeric and mixed-case alphanumeric. The first matching class applies.
CHARACTER_CLASSES = (
    CharacterClass(r"^(?=.*\d)(?=.*\D)(?:[0-9a-f]+|[0-9A-F]+)$", 3.0),
    CharacterClass(r"^(?=.*\d)(?=.*\D)(?:[0-9a-z]+|[0-9A-Z]+)$", 3.5),
    CharacterClass(r"^(?=.*\d)(?=.*[a-z])(?=.*[A-Z])", 3.8),
)

# Known high-entropy false positives: placeholders, sequential characters, UUIDs, base64 headers of
# PNG, JPEG and GIF images, and paths or identifiers made up of words and numbers.
ALLOW_LIST = (
    r"(?i)example|sample|dummy|placeholder|changeme|xxxxxx",
    r"(?i)abcdefgh|01234567|12345678",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^(?:iVBORw0KGgo|/9j/|R0lGOD)",
    r"^(?:(?<!\p{Alnum})(?:[a-z]++|[A-Z]++(?![a-z]))|[A-Z][a-z]++|\d++|[/_-])++$",
)


def find_secrets(docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` that :func:`find_secret_spans` detects in its full text.

    Null or empty text has no spans. Duplicate rows are preserved, and other columns are ignored.
    """
    texts = repartition_if_small(docs.select("doc_id", "text"))
    return texts.select(
        "doc_id",
        explode_outer(array(find_secret_spans(sanitize_text(), allow_list))).alias(
            "spans"
        ),
    )


def mask_secrets(
    docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST, mask: str = MASK
) -> DataFrame:
    """Replace each secret with ``mask``, merging overlapping or adjacent secrets into a single mask.

    Only the value of an assignment is masked. Text without secrets, including null, is returned unchanged.
    """
    spans = explode_outer(array(find_secret_spans(sanitize_text(), allow_list)))
    scanned = repartition_if_small(docs).select(pack_row(docs), spans.alias("spans"))
    masked = _mask_spans(sanitize_text("row.text"), col("spans"), mask)
    texts = scanned.select(
        "row", when(size("spans") > 0, masked).otherwise(col("row.text")).alias("text")
    )
    return texts.select(unpack_row_with_text(docs, col("text")))


def find_secret_spans(text: Column, allow_list: Sequence[str] = ALLOW_LIST) -> Column:
    """Return the secret spans in ``text``, sorted by ``start`` and then in ``KINDS`` order.

    Each span has a ``kind`` and the code point offsets ``start``, ``secret_start`` and ``end``
    (exclusive). ``secret_start`` differs from ``start`` only for assignments, where the span includes
    the name. Spans of different kinds may overlap. The allow-list never suppresses a base kind.
    """

    def find_all_spans(bound_text: Column) -> Column:
        assignments = _find_match_spans(
            bound_text, "assign", ASSIGNMENT_PATTERN, secret_group=2
        )
        candidates = _find_match_spans(bound_text, "entropy", CANDIDATE_PATTERN)
        return concat(
            F.filter(
                assignments, lambda span: length(span["secret"]) >= MIN_ASSIGNED_LENGTH
            ),
            _find_match_spans(bound_text, "access", ACCESS_KEY_PATTERN),
            _find_match_spans(bound_text, "hex", LONG_HEX_PATTERN),
            F.filter(
                candidates, lambda span: _is_high_entropy(span["secret"], allow_list)
            ),
        )

    return transform(
        sort_array(let(text, find_all_spans)),
        lambda span: span.dropFields("rank", "secret"),
    )


def max_window_entropy(candidate: Column) -> Column:
    """Return the maximum entropy, in bits per character, over all windows of ``ENTROPY_WINDOW`` characters.

    A window's entropy is log2(w) - sum(n log2 n) / w over its character counts n. Sliding the
    window by one changes two counts, so only two terms of the sum need updating.
    """
    n_log_n = lit(
        [0.0] + [count * math.log2(count) for count in range(1, ENTROPY_WINDOW + 1)]
    )

    def update_count(state: Column, symbol: Column, delta: int) -> Column:
        prev = state["counts"][symbol]
        counts = transform(
            state["counts"],
            lambda count, i: when(i == symbol, count + delta).otherwise(count),
        )
        return state.withField("counts", counts).withField(
            "sum", state["sum"] + n_log_n[prev + delta] - n_log_n[prev]
        )

    def min_window_sum(symbols: Column) -> Column:
        def slide_window(state: Column, i: Column) -> Column:
            trimmed = when(
                i >= ENTROPY_WINDOW,
                update_count(state, symbols[i - ENTROPY_WINDOW], -1),
            ).otherwise(state)
            return let(
                let(trimmed, lambda acc: update_count(acc, symbols[i], 1)),
                lambda acc: update_min(acc, i),
            )

        def update_min(state: Column, i: Column) -> Column:
            return state.withField(
                "least",
                least(state["least"], when(i >= ENTROPY_WINDOW - 1, state["sum"])),
            )

        counts = array_repeat(lit(0), len(_ALPHABET))
        initial = struct(
            counts.alias("counts"),
            lit(0.0).alias("sum"),
            lit(None).cast("double").alias("least"),
        )
        return aggregate(index_range(size(symbols)), initial, slide_window)["least"]

    char_indices = transform(
        split(candidate, ""), lambda char: position(char, lit(_ALPHABET)) - 1
    )
    return (
        math.log2(ENTROPY_WINDOW) - let(char_indices, min_window_sum) / ENTROPY_WINDOW
    )


def _is_high_entropy(candidate: Column, allow_list: Sequence[str]) -> Column:
    min_bits = coalesce(
        *[
            when(candidate.rlike(charset.pattern), charset.min_bits)
            for charset in CHARACTER_CLASSES
        ]
    )
    if allow_list:
        min_bits = when(
            ~candidate.rlike("|".join(f"(?:{pattern})" for pattern in allow_list)),
            min_bits,
        )
    # Pages overlap so that every window fits within one. The search short-circuits once a page reaches the threshold.
    pages = regexp_extract_all(
        candidate,
        lit(
            f"(?=(.{{{ENTROPY_WINDOW},{_PAGE_LENGTH + ENTROPY_WINDOW}}})).{{1,{_PAGE_LENGTH}}}"
        ),
    )
    return let(
        min_bits,
        lambda threshold: threshold.isNotNull()
        & exists(pages, lambda page: max_window_entropy(page) >= threshold),
    )


def _find_match_spans(
    text: Column, kind: str, pattern: str, secret_group: int = 0
) -> Column:
    """Return spans for the leftmost non-overlapping matches, deriving offsets from match and gap lengths."""

    def build_span(match: Column, end: Column) -> Column:
        secret = regexp_extract(match, pattern, secret_group) if secret_group else match
        return struct(
            (end - length(match)).alias("start"),
            lit(KINDS.index(kind)).alias("rank"),
            lit(kind).alias("kind"),
            (end - length(secret)).alias("secret_start"),
            end.alias("end"),
            secret.alias("secret"),
        )

    def locate_matches(matches: Column) -> Column:
        strides = let(
            when(size(matches) > 0, split(text, pattern)),
            lambda gaps: transform(
                matches, lambda match, i: length(gaps[i]) + length(match)
            ),
        )
        return zip_with(matches, prefix_scan(strides, operator.add), build_span)

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Extract the text segments between secrets and join them with ``mask``."""

    def find_gaps(secrets: Column) -> Column:
        starts = array_prepend(prefix_scan(secrets["end"], greatest), 0)
        ends = array_append(secrets["start"], length(text))
        gaps = zip_with(
            starts,
            ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )
        return F.filter(
            gaps,
            lambda gap, i: (gap["start"] < gap["end"])
            | (i == 0)
            | (i == size(secrets)),
        )

    # Spark locates a code point by scanning from the start of the string, so extract segments from short pages.
    def extract_segment(pages: Column, gap: Column) -> Column:
        first_page, last_page = [
            floor(gap[field] / _PAGE_LENGTH).cast("int") for field in ("start", "end")
        ]
        page_text = array_join(
            safe_slice(pages, first_page, last_page - first_page + 1), ""
        )
        return substr(
            page_text, gap["start"] % _PAGE_LENGTH + 1, gap["end"] - gap["start"]
        )

    def extract_segments(pages: Column) -> Column:
        return transform(
            let(sort_array(secrets), find_gaps), lambda gap: extract_segment(pages, gap)
        )

    secrets = transform(
        spans,
        lambda span: struct(
            span["secret_start"].alias("start"), span["end"].alias("end")
        ),
    )
    return array_join(
        let(
            regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_LENGTH}}}"), 0),
            extract_segments,
        ),
        mask,
    )

"""Text normalization and parsing for names, titles and user agents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    rlike,
    trim,
)

UNKNOWN = "unknown"


def is_not_blank(text: str) -> Column:
    """Check whether the text contains a non-whitespace character."""
    return rlike(text, lit(r"\S"))


def normalize_text(text: str) -> Column:
    """Lowercase the text, then collapse and trim whitespace. Accents and Unicode normalization form are preserved."""
    return trim(regexp_replace(lower(text), r"\s+", " "))


def extract_client(user_agent: str) -> Column:
    """Extract the client name from a ``Client/version (Device; System)`` user agent."""
    return _extract_user_agent_part(user_agent, r"^([^/]*)/")


def extract_device(user_agent: str) -> Column:
    """Extract the device from a ``Client/version (Device; System)`` user agent."""
    return _extract_user_agent_part(user_agent, r"^[^(]*\(([^;)]*)[;)]")


def _extract_user_agent_part(user_agent: str, pattern: str) -> Column:
    part = trim(regexp_extract(replace(user_agent, lit('"')), pattern, 1))
    return coalesce(nullif(part, lit("")), lit(UNKNOWN))

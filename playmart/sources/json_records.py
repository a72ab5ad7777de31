"""Strict, typed parsing of raw JSON records, for both batch and streaming input.

Parsing returns one row per non-blank record, with the staging columns and four more:

* ``reason``: ``malformed`` if the record is not exactly one JSON object, ``bad_value`` if a numeric
  column has a value that cannot be converted to its type, and null for a valid record;
* ``column_name``: the first invalid column in alphabetical order;
* ``file_name`` and ``raw_text``: the record's source and its original text.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    current_date,
    expr,
    from_json,
    get_json_object,
    inline,
    lit,
    rtrim,
    struct,
)

from playmart.functions.numbers import parse_number
from playmart.functions.text import is_not_blank
from playmart.warehouse.tables import (
    MAX_ID_BYTES,
    STAGING_EVENTS,
    STAGING_SONGS,
    Field,
    Table,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_SENTINEL_KEY = "playmart_end_of_record"
_CHECKSUM_EXPR = "xxhash64(raw_text)"
_IS_WELL_FORMED = f"corrupt IS NULL AND size(objects) = 2 AND get(objects, 0) IS NOT NULL AND get(objects, 1).seal = {_CHECKSUM_EXPR}"
_JSON_PATH_PATTERN = re.compile(
    r"""\$(?:\.([^.\[]+)|\['([^']+)'\]|\["([^"]+)"\])(.*)"""
)


def parse_log_lines(lines: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Parse ``(log_day, line)`` rows, extracting each event column from its JSON path in ``mapping``."""
    records = lines.selectExpr(
        "log_day", "string(log_day) AS file_name", "line AS raw_text"
    )
    return parse_records(records, STAGING_EVENTS, mapping)


def parse_song_files(files: DataFrame, load_day: date | None = None) -> DataFrame:
    """Parse ``(file_path, body)`` rows whose JSON keys match the song columns. ``load_day`` defaults to today."""
    day = current_date() if load_day is None else lit(load_day)
    records = files.selectExpr("file_path AS file_name", "body AS raw_text").withColumn(
        "load_day", day
    )
    return parse_records(
        records,
        STAGING_SONGS,
        {column: f"$.{column}" for column in STAGING_SONGS.columns},
    )


def parse_records(
    records: DataFrame, table: Table, mapping: Mapping[str, str]
) -> DataFrame:
    """Parse ``raw_text`` into the columns of a staging table. Each record is parsed exactly once."""
    passthrough_columns = [table.delivery_day, "file_name", "raw_text"]
    paths = {field: split_json_path(mapping[field.name]) for field in table.fields}
    # Read integers as variants to preserve the full precision of a number such as 9007199254740993.0.
    key_types = {key: "string" for key, _ in paths.values()}
    key_types |= {
        key: "variant"
        for field, (key, subpath) in paths.items()
        if "int" in field.sql_type and not subpath
    }
    aliases = {key: f"slot{index}" for index, key in enumerate(key_types)}

    # The generator prevents the optimizer from duplicating the parse expression in downstream filters.
    parsed = records.filter(is_not_blank("raw_text")).select(
        *passthrough_columns, inline(array(_parse_with_sentinel(key_types, aliases)))
    )
    extracted = parsed.select(
        *passthrough_columns,
        expr(f"({_IS_WELL_FORMED}) IS TRUE AS well_formed"),
        struct(
            *(
                _extract_json_text(aliases[key], subpath).alias(field.name)
                for field, (key, subpath) in paths.items()
            )
        ).alias("text"),
    )
    typed = extracted.select(
        "*", *(_build_typed_column(field) for field in table.fields)
    )

    numeric_columns = sorted(
        field.name for field in table.fields if field.sql_type != "string"
    )
    cast_checks = ", ".join(
        rf"IF({name} IS NULL AND text.{name} RLIKE r'\S', '{name}', NULL)"
        for name in numeric_columns
    )
    validated = typed.withColumn(
        "column_name", expr(f"IF(well_formed, coalesce({cast_checks}), NULL)")
    ).withColumn(
        "reason",
        expr(
            "CASE WHEN NOT well_formed THEN 'malformed' WHEN column_name IS NOT NULL THEN 'bad_value' END"
        ),
    )
    return validated.select(
        *table.columns,
        table.delivery_day,
        "reason",
        "column_name",
        "file_name",
        "raw_text",
    )


def flag_over_length_records(parsed: DataFrame, table: Table) -> DataFrame:
    """Flag otherwise valid records as ``too_long`` if columns exceed their byte limits, listing those in ``long_columns``."""
    byte_limits = sorted(
        (field.name, field.max_bytes) for field in table.fields if field.max_bytes
    )
    length_checks = ", ".join(
        f"IF(reason IS NULL AND octet_length({name}) > {max_bytes}, '{name}', NULL)"
        for name, max_bytes in byte_limits
    )
    return parsed.withColumn(
        "long_columns", expr(f"array_compact(array({length_checks}))")
    ).withColumns(
        {
            "reason": expr("IF(size(long_columns) > 0, 'too_long', reason)"),
            "column_name": expr("coalesce(get(long_columns, 0), column_name)"),
        }
    )


def filter_well_formed(records: DataFrame) -> DataFrame:
    """Return the rows whose ``raw_text`` is exactly one JSON object."""
    return (
        records.select("*", inline(array(_parse_with_sentinel({}, {}))))
        .filter(_IS_WELL_FORMED)
        .select(*records.columns)
    )


def select_bad_records(parsed: DataFrame, source: str) -> DataFrame:
    """Return the records that failed validation, labelled with their ``source``."""
    bad_records = parsed.filter("reason IS NOT NULL")
    return bad_records.select(
        lit(source).alias("source"), "file_name", "raw_text", "reason", "column_name"
    )


def _parse_with_sentinel(
    key_types: Mapping[str, str], aliases: Mapping[str, str]
) -> Column:
    """Parse the record as the first element of a JSON array, followed by a sentinel object.

    Spark ignores trailing content after the first JSON value. The sentinel is the second element
    only if the record is one complete value with no trailing content. It contains the record's
    hash, so the record cannot spoof it. The cast renames the keys to positional aliases, since JSON
    keys are case-sensitive and column names are not.
    """
    checksum = expr(f"string({_CHECKSUM_EXPR})")
    wrapped = concat(
        lit('{"objects":['),
        col("raw_text"),
        lit(f',{{"{_SENTINEL_KEY}":'),
        checksum,
        lit("}]}"),
    )
    key_fields = "".join(
        f"`{key.replace('`', '``')}` {sql_type}, "
        for key, sql_type in key_types.items()
    )
    alias_fields = "".join(f"{alias} string, " for alias in aliases.values())
    envelope = from_json(
        wrapped,
        f"objects array<struct<{key_fields}{_SENTINEL_KEY} bigint>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    return envelope.cast(
        f"struct<objects array<struct<{alias_fields}seal bigint>>, corrupt string>"
    )


def split_json_path(json_path: str) -> tuple[str, str]:
    """Split a JSON path into its top-level key and the remaining subpath."""
    match = _JSON_PATH_PATTERN.fullmatch(json_path)
    if match is None:
        raise ValueError(f"Not a JSON path to a key: {json_path}")
    return match[1] or match[2] or match[3], match[4]


def _extract_json_text(alias: str, subpath: str) -> Column:
    value = expr(f"get(objects, 0).{alias}")
    return get_json_object(value, "$" + subpath.replace('"', "'")) if subpath else value


def _build_typed_column(field: Field) -> Column:
    text_column = f"text.{field.name}"
    if field.sql_type != "string":
        return parse_number(text_column, field.sql_type).alias(field.name)
    # Catalog ids are fixed-width, so trailing spaces are only padding.
    return (
        rtrim(text_column) if field.max_bytes == MAX_ID_BYTES else col(text_column)
    ).alias(field.name)

"""Corpus table schemas and helpers shared by all document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, make_valid_utf8, struct
from pyspark.sql.types import StructType

from playmart.session import session_settings
from playmart.sources.inputs import table_path
from playmart.storage import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<double>",
    "pages": "page_id bigint, url string, html string",
}

# Matches one character of a word. Words are delimited by ASCII whitespace.
WORD_CHARACTER = r"[^\x20\x09-\x0D]"

# Shuffle files are no longer needed once a result has been written to shared storage.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, casting known columns to their expected types and passing the others through."""
    df = spark.read.parquet(table_path(data_dir, name))
    known_fields = [
        field for field in StructType.fromDDL(SCHEMAS[name]) if field.name in df.columns
    ]
    return df.withColumns(
        {field.name: df[field.name].cast(field.dataType) for field in known_fields}
    )


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with the Unicode replacement character."""
    text = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def pack_row(docs: DataFrame) -> Column:
    """Pack all columns into a struct named ``row`` to avoid name collisions with an operator's own columns."""
    return struct(docs["*"]).alias("row")


def unpack_row_with_text(docs: DataFrame, text: Column) -> list[Column]:
    """Unpack the columns of ``docs`` from :func:`pack_row`, replacing ``text`` and updating ``n_chars`` if present."""
    overrides = {"text": text, "n_chars": length(text).cast("bigint")}
    return [overrides.get(name, col("row")[name]).alias(name) for name in docs.columns]


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a potentially corpus-sized result, using zstd and shuffle file cleanup to minimize disk usage."""
    with session_settings(
        df.sparkSession,
        {**SHUFFLE_CLEANUP_CONF, "spark.sql.parquet.compression.codec": "zstd"},
    ):
        return materialize(df, purpose)

"""Dictionary encoding of frequent strings to reduce shuffle size.

Parquet stores a repeated string once per column chunk, but a shuffle writes it out with every row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    get,
    isnull,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
)

from playmart.operators.sizes import get_broadcast_threshold, estimate_size_bytes
from playmart.storage import materialize

# These limits bound the codebook size for any input. Rarer or longer strings are shuffled unencoded.
MAX_TEXTS = 10_000
MAX_TEXT_BYTES = 256


@dataclass(frozen=True)
class Codebook:
    """A dictionary of frequent ``texts`` in ``columns``. Safe to apply to DataFrames without those values or columns."""

    columns: tuple[str, ...] = ()
    texts: tuple[str, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.texts)

    def pack(self, df: DataFrame) -> DataFrame:
        """Replace dictionary strings with null plus a code. Encoded rows are equal if and only if the originals are."""
        for name in self._columns_of(df):
            codes = pa.table(
                {
                    "_text": self.texts,
                    _code_column_name(name): pa.array(
                        range(len(self.texts)), pa.int32()
                    ),
                }
            )
            joined = df.join(
                broadcast(df.sparkSession.createDataFrame(codes)),
                expr(f"{name} = _text"),
                "left",
            )
            df = joined.withColumn(
                name, when(isnull(_code_column_name(name)), col(name))
            ).drop("_text")
        return df

    def unpack(self, df: DataFrame) -> DataFrame:
        """Decode the columns encoded by :meth:`pack`."""
        for name in self._columns_of(df):
            dictionary = df.sparkSession.createDataFrame(
                pa.table({"texts": [self.texts]})
            ).scalar()
            df = df.withColumn(
                name, coalesce(name, get(dictionary, col(_code_column_name(name))))
            ).drop(_code_column_name(name))
        return df

    def around(
        self, df: DataFrame, shuffle: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Encode, apply ``shuffle``, then decode. It may compare whole rows but must not read the encoded columns."""
        return self.unpack(shuffle(self.pack(df)))

    def _columns_of(self, df: DataFrame) -> list[str]:
        return [name for name in self.columns if self.texts and name in df.columns]


EMPTY_CODEBOOK = Codebook()


def build_codebook(
    df: DataFrame, columns: Sequence[str], most: int = MAX_TEXTS
) -> Codebook:
    """Build a codebook in one scan of a materialized DataFrame, ignoring any missing ``columns``.

    Returns an empty codebook if the input is too small to justify the scan or broadcasts are disabled.
    """
    if not 0 <= get_broadcast_threshold(df.sparkSession) < estimate_size_bytes(df):
        return EMPTY_CODEBOOK
    strings = df.select(
        explode(array(*(name for name in columns if name in df.columns))).alias("text")
    )
    counts = (
        strings.filter(octet_length("text") <= MAX_TEXT_BYTES)
        .groupBy("text")
        .count()
        .filter("count > 1")
    )
    frequent = counts.orderBy(desc("count"), "text").limit(most).collect()
    return Codebook(tuple(columns), tuple(dict.fromkeys(row.text for row in frequent)))


def shuffle_with_row_encoding(
    df: DataFrame, common_values: DataFrame, shuffle: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Like :meth:`Codebook.around`, but with one code per row of ``common_values``, which must fit in a broadcast."""
    columns = common_values.columns
    codes = broadcast(
        materialize(
            common_values.distinct().withColumn("_code", monotonically_increasing_id()),
            "codes",
        )
    )
    joined = df.join(codes, columns, "left")
    encoded = joined.withColumns(
        {name: when(isnull("_code"), col(name)) for name in columns}
    )
    with_values = shuffle(encoded).join(
        codes.select("_code", struct(*columns).alias("_values")), "_code", "left"
    )
    return with_values.withColumns(
        {name: coalesce(name, f"_values.{name}") for name in columns}
    ).drop("_code", "_values")


def _code_column_name(name: str) -> str:
    return f"_{name}_code"

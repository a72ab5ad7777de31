"""Vector operations on numeric array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def l2_normalize(vector: str) -> Column:
    """Scale a vector to unit L2 norm. Zero vectors are left unchanged."""
    return expr(
        f"aggregate({vector}, 0D, (squares, x) -> squares + double(x) * x,"
        f" squares -> transform({vector}, x -> IF(squares > 0, x / sqrt(squares), 0D)))"
    )

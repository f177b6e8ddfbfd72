"""Keep one row per key.

Rows are reduced to the best of each key before the shuffle, so a key that
holds a large share of the rows costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_one(df: DataFrame, keys: Sequence[str], order: Sequence[str],
             latest: bool = False) -> DataFrame:
    """The row with the smallest (or, with ``latest``, largest) ``order`` per key.

    Ties on the order columns are broken by the remaining columns, so the
    choice is deterministic.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in rest])
    tiebreak = F.struct(*[F.col(c) for c in order], row)
    pick = F.max_by(row, tiebreak) if latest else F.min_by(row, tiebreak)
    return (df.groupBy(*keys).agg(pick.alias("__row"))
            .select(*keys, *[F.col(f"__row.{c}").alias(c) for c in rest]))

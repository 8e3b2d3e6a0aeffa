"""Latest version per key.

The winner of each key group is the first row of ``row_number()`` over the key,
ordered by the ordering columns and then the whole row, all descending with NULL
lowest.  Spark plans this filter as a partial ``WindowGroupLimit`` before the
shuffle, so every input task forwards at most one row per key: a hot key (or the
one group of NULL keys) is reduced map-side and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANK = "_rank"


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str] | None = None,
) -> DataFrame:
    """One row per distinct ``keys`` value: the row with the greatest ``order`` columns.

    Ties on ``order`` go to the greater remaining row, compared column by column in
    ``payload`` order (NULL lowest).  NULL keys form one group, as in GROUP BY.
    The output has the columns of ``df`` in their original order.
    """
    payload = [c for c in (payload if payload is not None else df.columns) if c not in order]
    rest = [c for c in df.columns if c not in order and c not in payload]
    ranking = [F.col(c).desc_nulls_last() for c in list(order) + list(payload) + rest]
    w = Window.partitionBy(*keys).orderBy(*ranking)
    return df.withColumn(RANK, F.row_number().over(w)).filter(F.col(RANK) == 1).drop(RANK)

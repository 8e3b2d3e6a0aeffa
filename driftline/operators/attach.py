"""Attach the columns of a global aggregate to every row of another frame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """``df`` with the columns of ``one_row`` (a global aggregate, exactly one row) added.

    The aggregate is evaluated once as a scalar subquery and its value is projected onto
    each row, so no join is planned and ``df`` keeps its partitioning.
    """
    packed = one_row.select(F.struct(*one_row.columns).alias("_one")).scalar()
    return df.withColumn("_one", packed).select(*[F.col(c) for c in df.columns], "_one.*")

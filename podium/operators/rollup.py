"""Roll-ups over a period column (an edition) and ratios of roll-ups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def two_level_rollup(df: DataFrame, keys: Sequence[str], period: str,
                     inner: Mapping[str, Column], outer: Mapping[str, Column]) -> DataFrame:
    """Measures per key and period, then a second aggregate over the periods.

    ``inner`` maps a name to an aggregate evaluated per ``(*keys, period)``;
    ``outer`` maps an output name to an aggregate over those named columns,
    evaluated per ``keys``. Both steps aggregate partially before their
    shuffle, so a hot key sends one row per task, not its rows.
    """
    per_period = df.groupBy(*keys, period).agg(*[c.alias(n) for n, c in inner.items()])
    return per_period.groupBy(*keys).agg(*[c.alias(n) for n, c in outer.items()])


def distinct_counts(df: DataFrame, key: str, ident: str, few: Mapping[str, str],
                    measures: Mapping[str, tuple[Column, Column]], name: str) -> DataFrame:
    """Per ``key``: distinct ``ident`` values as ``name``, distinct values of
    some columns with few values, and other measures.

    ``few`` maps an output name to such a column. ``measures`` maps an output
    name to an aggregate over rows and one that combines its parts, which
    stand under the same name. Several distinct counts in one aggregate would
    copy every row once for each; here all but ``ident`` are counted over one
    row per combination of the few values, and only ``ident`` is shuffled.
    """
    parts = df.groupBy(key, *few.values()).agg(*[part.alias(n) for n, (part, _) in measures.items()])
    counted = parts.groupBy(key).agg(*[total.alias(n) for n, (_, total) in measures.items()],
                                     *[F.count_distinct(c).alias(n) for n, c in few.items()])
    many = df.groupBy(F.col(key).alias("ident_key")).agg(F.count_distinct(ident).alias(name))
    return counted.join(many, F.col(key).eqNullSafe(F.col("ident_key"))).drop("ident_key")


def distinct_per_period_total(df: DataFrame, keys: Sequence[str], period: str,
                              ident: str, name: str) -> DataFrame:
    """Sum over periods of the distinct non-NULL ``ident`` per key and period.

    An identifier seen in three periods counts three times. The sum equals
    the number of distinct ``(period, ident)`` pairs, so it is computed as one
    distinct count; Spark shuffles that on ``keys + period + ident`` first,
    which spreads a hot key over many tasks.
    """
    return df.groupBy(*keys).agg(
        F.count_distinct(F.col(period), F.col(ident)).alias(name))

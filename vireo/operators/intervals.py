"""Look up the interval that holds a day, without comparing every day with every interval.

Days lie in blocks of 1, 2, 4, ... days. An interval is made up of a few such blocks, about two of
each size at most, and a day lies in one block of each size. So intervals and days meet in an
equi-join on keys and block, exactly once for each interval that holds the day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZES = 23  # block sizes up to 2**22 days, over eleven thousand years
BEFORE_1970 = 800_000  # days added so that any date has a positive number


def _number(day: Column) -> Column:
    return F.unix_date(day) + BEFORE_1970


def _covering_blocks(start: Column, end: Column) -> Column:
    """The blocks, as size and place, that make up the days from ``start`` to ``end``; none if they are reversed."""
    first, past = _number(start), F.coalesce(_number(end) + 1, F.lit((1 << SIZES - 1) - 1))

    def of_size(k: Column) -> Column:
        # Blocks of this size that lie within the interval are low to high - 1; those at an end
        # whose neighbour does not are not part of a larger one.
        power = F.call_function("shiftleft", F.lit(1), k)
        low, high = F.ceil(first / power).cast("int"), F.floor(past / power).cast("int")
        block = lambda at, fits: F.when((low < high) & fits, F.struct(k.alias("size"), at.alias("place")))
        return F.array(block(low, low % 2 == 1), block(high - 1, high % 2 == 1))

    return F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(SIZES - 1)), of_size)))


def best_interval(rows: DataFrame, day: str, intervals: DataFrame, keys: Sequence[str], start: str, end: str,
                  rank: Sequence[Column], take: Sequence[str]) -> DataFrame:
    """Add the ``take`` columns of the highest-ranked interval with the row's keys that holds its day.

    Both ends of an interval belong to it; a NULL end is open, a reversed interval holds no day.
    They are NULL if there is none, or if a key or the day is NULL. The lookup is made once for each
    distinct combination of keys and day, however many rows ask for it.
    """
    asked = rows.select(*keys, day).dropna().distinct()
    places = F.transform(F.sequence(F.lit(0), F.lit(SIZES - 1)), lambda k: F.struct(
        k.alias("size"), F.call_function("shiftright", _number(F.col(day)), k).alias("place")))
    held = intervals.where(F.col(start).isNotNull()).select(
        *keys, F.struct(*rank, *take).alias("__best"), F.inline(_covering_blocks(F.col(start), F.col(end))))
    best = asked.select(*keys, day, F.inline(places)).join(held, [*keys, "size", "place"]).groupBy(*keys, day).agg(
        F.max("__best").alias("__best"))
    return rows.join(best, [*keys, day], "left").select(*rows.columns, *[F.col(f"__best.{c}").alias(c) for c in take])

"""Connected groups over links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vireo.session import cut_lineage


def connected_groups(links: DataFrame) -> DataFrame:
    """``id`` and ``root`` of each linked id: the smallest id that it reaches over any chain of links.

    ``links`` has columns ``a`` and ``b``. In turn, each id hands its larger neighbours, then its
    smaller ones, on to the smallest id it knows, until all of a group hang from its root. No id ever
    gathers its neighbours in one place, and long chains shorten by a multiple each time.
    """
    links = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.least("a", "b").alias("low"))
        handed = both.join(low, F.col("a") == F.col("id")).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = handed.groupBy("a").agg(F.min("b").alias("low"))
        rest = handed.join(least, "a").where("b <> low").select("b", "low")
        links = cut_lineage(rest.union(least.select("a", "low")).toDF("a", "b").distinct())
        before, state = state, links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            roots = links.select("b").distinct().select(F.col("b").alias("id"), F.col("b").alias("root"))
            return links.select(F.col("a").alias("id"), F.col("b").alias("root")).union(roots)


def links_by_value(claims: DataFrame) -> DataFrame:
    """Links that join all ids with the same value, each to the smallest of them.

    ``claims`` has ``id`` and a ``value`` of any type; NULL values link nothing."""
    firsts = claims.where("value IS NOT NULL").groupBy("value").agg(F.min("id").alias("b"))
    return claims.join(firsts, "value").select(F.col("id").alias("a"), "b").where("a <> b")

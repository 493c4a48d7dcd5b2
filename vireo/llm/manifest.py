"""A Merkle manifest of a table: one root hash for all rows, and a proof for each of them.

Rows are numbered within their group, and the digits of their numbers say where they stand in the
tree. In blocks of bounded size, one digit after another is grouped away: the nodes that differ
only in that digit become the children of one struct. The hashes of the blocks are put together
in the same way, with a fraction of the rows each time, until a group has one block. Proofs are
read off by opening the structs again, from the root down to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vireo.operators.ordered import number_rows
from vireo.session import cut_lineage

FAN_OUT = 8  # nodes that are hashed together
LEVELS = 3  # digits in a block, which thus holds FAN_OUT ** LEVELS rows at most
STEPS = "array<struct<left:string,right:string>>"


def row_hash(*values: Column) -> Column:
    """SHA-256 of some values: each as ``-`` if null, else as its UTF-8 length, a colon and its text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf leads to by the given siblings."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def proof_hash(siblings: Column) -> Column:
    """SHA-256 of all siblings, level by level from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row for each ``group`` and ``block``: ``node`` is its hash with all nodes below it.

    ``nodes`` has ``group``, ``at`` (the place in the group), ``n`` (the group's nodes) and ``node``.
    """
    digits = [f"digit_{k}" for k in range(LEVELS)]
    rows = nodes.select("group", "n", F.expr(f"at div {FAN_OUT**LEVELS}").alias("block"), "node",
                        *(F.expr(f"at div {FAN_OUT**k} % {FAN_OUT}").alias(d) for k, d in enumerate(digits)))
    rows = rows.repartition("group", "block")  # no later step moves rows again
    for k, digit in enumerate(digits):
        above = ["group", "n", "block", *digits[k + 1 :]]
        rows = rows.groupBy(*above).agg(F.sort_array(F.collect_list(F.struct(digit, "node"))).alias("run"))
        rows = rows.select(*above, F.col("run.node").alias("kids"))
        joint = F.when(F.col("n") > FAN_OUT**k, F.sha2(F.array_join("kids.hash", ""), 256)).otherwise(F.col("kids")[0]["hash"])
        rows = rows.select(*above, F.struct(joint.alias("hash"), "kids").alias("node"))
    return rows


def _build(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of the nodes, then blocks of these blocks, up to one block for each group."""
    tiers = [cut_lineage(_blocks(nodes))]
    while not tiers[-1].where(F.col("n") > FAN_OUT**LEVELS).isEmpty():
        tiers.append(cut_lineage(_blocks(tiers[-1].select(
            "group", F.col("block").alias("at"), F.ceil(F.col("n") / FAN_OUT**LEVELS).alias("n"), F.struct("node.hash").alias("node")))))
    return tiers


def _open(blocks: DataFrame, kept: list[str]) -> DataFrame:
    """The nodes that a tier was built from, with ``siblings`` from each of them up to the root."""
    rows = blocks.withColumnRenamed("block", "at")
    for k in reversed(range(LEVELS)):
        rows = rows.select("group", "n", *kept, "at", "siblings", F.col("node.kids.hash").alias("run"), F.posexplode("node.kids").alias("i", "node"))
        left, right = F.slice("run", F.lit(1), F.col("i")), F.slice("run", F.col("i") + 2, F.lit(FAN_OUT))
        own = F.array(F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right")))
        siblings = F.when(F.col("n") > FAN_OUT**k, F.concat(own, "siblings")).otherwise(F.col("siblings"))
        rows = rows.select("group", "n", *kept, (F.col("at") * FAN_OUT + F.col("i")).alias("at"), siblings.alias("siblings"), "node")
    return rows


def _prove(tiers: list[DataFrame], tops: DataFrame, kept: list[str]) -> DataFrame:
    """Open all tiers from the top. ``tops`` has ``group``, ``siblings`` and the columns to keep."""
    rows = _open(tiers[-1].join(tops, "group"), kept)
    for blocks in reversed(tiers[:-1]):
        above = rows.select("group", F.col("at").alias("block"), "siblings", *kept)  # one row for each block
        rows = _open(blocks.join(above, ["group", "block"]), kept)
    return rows


def prove_rows(docs: DataFrame, leaf: Column, group: str = "lang", key: str = "doc_id", **carried: Column) -> DataFrame:
    """Each row's key, ``leaf``, ``subroot`` (its group's root), ``root`` and ``siblings``.

    ``leaf`` is the hash of a row, such as :func:`row_hash` gives. The rows of a group stand in
    ascending order of the key, null first, and rows with equal keys in that of their hashes; the
    roots of the groups stand in the order of the groups, null first, and are put together like
    rows. While there is more than one node, every eight consecutive ones are hashed together; the
    last ones may be fewer. ``carried`` adds columns that are worked out for each row. An empty
    table gives an empty one.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # so null can be joined, and comes first
    node = F.struct(leaf.alias("hash"), F.col(key).alias("key"), *(c.alias(k) for k, c in carried.items()))
    rows = number_rows(docs.select(name.alias("group"), node.alias("node")), "group", [F.col("node.key"), F.col("node.hash")])
    tiers = _build(rows)

    named = F.struct("node.hash", F.col("group").alias("name"))
    groups = number_rows(tiers[-1].select(F.lit("").alias("group"), named.alias("node")), "group", [F.col("node.name")])
    over = _build(groups)
    top = over[-1].select("group", F.array().cast(STEPS).alias("siblings"), F.col("node.hash").alias("root"))
    tops = _prove(over, top, ["root"]).select(F.col("node.name").alias("group"), "siblings", F.col("node.hash").alias("subroot"), "root")

    proved = _prove(tiers, cut_lineage(tops), ["subroot", "root"])
    return proved.select(F.col("node.key").alias(key), F.col("node.hash").alias("leaf"), "subroot", "root", "siblings",
                         *(F.col(f"node.{k}") for k in carried))

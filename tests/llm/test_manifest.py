"""Merkle proofs against a tree built row by row."""

import hashlib

from pyspark.sql import functions as F

from vireo.llm import manifest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each node the siblings on its way up."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 8, len(nodes))) for a in range(0, len(nodes), 8)]
        for run in runs:
            for j in run:
                for i in members[j]:
                    paths[i].append(("".join(nodes[run[0] : j]), "".join(nodes[j + 1 : run[-1] + 1])))
        nodes, members = [digest(*(nodes[j] for j in run)) for run in runs], [sum((members[j] for j in run), []) for run in runs]
    return nodes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    """Key, leaf, subroot, root and siblings of rows of key, text and group."""
    groups = sorted({g for *_, g in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for group in groups:
        own = sorted(((k, leaf(k, t)) for k, t, g in rows if g == group), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        trees.append((own, *tree([h for _, h in own])))
    root, above = tree([subroot for _, subroot, _ in trees])
    return [(k, h, subroot, root, path + up) for (own, subroot, paths), up in zip(trees, above) for (k, h), path in zip(own, paths)]


def proved(df) -> list[tuple]:
    got = manifest.prove_rows(df, manifest.row_hash(F.col("doc_id"), F.col("text")), group="source")
    return [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.siblings]) for r in got.collect()]


def order(row: tuple) -> tuple:
    return str(row[0]), row[1], row[4]


def test_proofs_of_odd_rows(docs, rows):
    want = expected([(k, t, s) for k, t, s, _ in rows])
    assert sorted(proved(docs), key=order) == sorted(want, key=order)


def test_groups_of_every_shape(spark):
    """Groups of 1, 8, 9, 64, 513 and 4,200 rows, a null group, an empty name, and null and repeated keys."""
    sizes = {"a": 1, "b": 8, "c": 9, "é": 64, "d": 513, None: 4200, "": 3}
    rows = [(i, f"text {i}", g) for g, n in sizes.items() for i in range(n)] + [(None, "x", "c"), (None, None, "c"), (3, "other", "c"), (3, "other", "c")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(7)
    got, want = proved(df), expected(rows)
    assert sorted(got, key=order) == sorted(want, key=order)


def test_a_changed_row_misses_the_root(spark):
    rows = [(i, f"Text {i}", "a" if i % 3 else "b") for i in range(700)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("root", F.lit("clash"))
    other = manifest.row_hash(F.col("doc_id"), F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text")))
    got = manifest.prove_rows(df, manifest.row_hash(F.col("doc_id"), F.col("text")), other=other)
    checked = got.select("doc_id", (manifest.fold(F.col("other"), F.col("siblings")) == F.col("root")).alias("same")).collect()
    assert len(checked) == 700 and all(r.same == (r.doc_id % 2 == 1) for r in checked)


def test_empty_table(empty):
    assert proved(empty) == []

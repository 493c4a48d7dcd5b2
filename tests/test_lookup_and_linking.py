"""Interval lookups, connected groups, sign-ups and split text files against plain Python."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from vireo.operators import linking, transit
from vireo.operators.intervals import best_interval
from vireo.operators.registry import read_fields, same_person

START = dt.date(2025, 12, 20)


def test_best_interval_equals_a_full_comparison(spark):
    """Overlapping, nested, reversed, open and one-day intervals with tied ranks; days before 1970 and far ahead."""
    rng = random.Random(1)
    day = lambda: START + dt.timedelta(days=rng.randint(0, 70))
    spans = [(i, rng.randint(1, 3), day(), rng.choice([None, day(), day()]), rng.randint(0, 4)) for i in range(150)]
    spans += [(900, 4, dt.date(1, 1, 1), dt.date(9999, 12, 31), 1), (901, 4, dt.date(1969, 12, 31), dt.date(1970, 1, 1), 2), (902, None, START, None, 9)]
    asked = [(i, rng.choice([1, 2, 3, None]), rng.choice([day(), day(), None])) for i in range(400)]
    asked += [(1000 + i, 4, d) for i, d in enumerate([dt.date(1, 1, 1), dt.date(1969, 12, 31), dt.date(1970, 1, 2), dt.date(9999, 12, 31)])]
    got = best_interval(
        spark.createDataFrame(asked, "row long, key int, day date"), "day",
        spark.createDataFrame(spans, "id long, key int, start date, end date, worth int"), ["key"], "start", "end",
        [F.col("worth").alias("first"), (-F.col("id")).alias("then")], ["id"])
    for row, key, d, found in got.collect():
        fits = [(w, -i) for i, k, a, b, w in spans if k == key and key is not None and d is not None and a <= d and (b is None or d <= b)]
        assert found == (-max(fits)[1] if fits else None), (row, key, d)


def test_fare_ties_and_reversed_fares(spark):
    fares = spark.createDataFrame([
        (1, 1, 1, dt.date(2026, 1, 1), None), (2, 1, 2, dt.date(2026, 1, 5), None), (3, 1, 3, dt.date(2026, 1, 5), None),
        (4, 1, 4, dt.date(2026, 1, 7), dt.date(2026, 1, 6)), (5, 1, 5, dt.date(2026, 1, 8), dt.date(2026, 1, 8))],
        "fare_id long, product_id long, price int, valid_from date, valid_to date")
    days = spark.createDataFrame([(d, 1, dt.date(2026, 1, d)) for d in range(1, 10)] + [(99, 1, dt.date(2025, 12, 31))], "n int, product_id long, travel_date date")
    got = {r.n: r.fare_id for r in transit.fare_as_of(days, fares).collect()}
    assert got == {**dict.fromkeys(range(1, 5), 1), 5: 3, 6: 3, 7: 3, 8: 5, 9: 3, 99: None}


def roots_of(links) -> dict:
    root = {x: x for pair in links for x in pair if pair[0] != pair[1]}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if a != b and root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return root


@pytest.mark.parametrize("links", [
    [(i, i + 1) for i in range(300)], [(0, i) for i in range(1, 500)] + [(i, 499) for i in range(400)], [(5, 5)], [],
    [(random.Random(i).randrange(400), random.Random(-i - 1).randrange(400)) for i in range(260)]])
def test_connected_groups(spark, links):
    got = linking.connected_groups(spark.createDataFrame(links, "a long, b long"))
    assert {r.id: r.root for r in got.collect()} == roots_of(links)


def replayed(rows) -> dict:
    taken, out = set(), {}
    for i, _, *values in rows:
        held = [(k, v) for k, v in enumerate(values) if v is not None]
        fault = next((k for k, v in held if (k, v) in taken), None)
        out[i] = "accepted" if fault is None else ("email_taken", "tax_no_taken", "phone_taken")[fault]
        taken |= set(held) if fault is None else set()
    return out


def test_sign_ups_take_few_rounds(spark, monkeypatch):
    """Made-up accounts: 1,000 that share a phone, a chain of 60, and 300 with values from a small pool."""
    rng = random.Random(3)
    rows = [(i, f"e{i}", None, "shared") for i in range(1000)]
    rows += [(2000 + i, f"c{i // 2}", None, f"p{(i + 1) // 2}") for i in range(60)]
    rows += [(3000 + i, *(rng.choice([None, f"{k}{rng.randrange(60)}"]) for k in "xyz")) for i in range(300)]
    rows = [(i, dt.datetime(2026, 1, 1) + dt.timedelta(minutes=i // 2), *v) for i, *v in rows]
    calls, cut = [], transit.cut_lineage
    monkeypatch.setattr(transit, "cut_lineage", lambda df: calls.append(1) or cut(df))
    accounts = spark.createDataFrame(rows, "user_id long, created_at timestamp_ntz, email string, tax_no string, phone string")
    assert {r.user_id: r.reason for r in transit.register_accounts(accounts).collect()} == replayed(rows)
    assert len(calls) <= 2 * transit.ROUNDS + 2


def test_records_that_cross_file_splits(spark, tmp_path):
    """Made-up records with empty last lines, in one file that is read in many parts, and one cut-off record."""
    rows = [[f"{i}", f"name {i} é", "", "x" * (i % 40), "9", ""] for i in range(500)]
    (tmp_path / "a.txt").write_text("".join("\n".join(r) + "\n" for r in rows))
    (tmp_path / "b.txt").write_text("501\nlast one\n")
    (tmp_path / "c.txt").write_text("")
    conf = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "10"}
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        got = [list(r) for r in read_fields(spark, str(tmp_path), list("abcdef")).collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(got, key=lambda r: int(r[0])) == rows + [["501", "last one", None, None, None, None]]


def test_same_person_over_chains_of_matches(spark):
    """Made-up patients: 1 and 2 share a card, 2 and 3 name and birth date; blank names and short cards match nothing."""
    rows = [(3, "Ana  Lima ", "1/2/1990", "x"), (2, "ana lima", "01/02/1990", "12345678-9-ZZ1"), (1, "B", None, "123456789 zz1"), (4, " ", "1/2/1990", "12"),
            (5, "  ", "1/2/1990", "12"), (6, "Ana Lima", "31/2/1990", None), (7, None, None, None), (7, None, None, None)]
    got = same_person(spark.createDataFrame(rows, "record_id long, name string, born string, id_card string"))
    assert {r.record_id: r.person_id for r in got.collect()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7}

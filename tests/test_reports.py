"""Reports over accepted taps, journeys, splits and samples against plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests import replay
from tests.support import duck, tables_dir
from vireo.plans import learning, sensors, signal, transit


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def accepted(request):
    """The folder, and line, customer, time, tap and station of each accepted tap."""
    folder = tables_dir(request.param)
    con = duck(folder)
    line = dict(con.execute("SELECT trip_id, line_id FROM trips").fetchall())
    taps = {r[0]: r[1:] for r in con.execute("SELECT DISTINCT tap_id, customer_id, used_at, station_id FROM gate_taps").fetchall()}
    return folder, [(line[trip], *taps[tap][:2], tap, taps[tap][2]) for tap, (status, trip) in replay.admissions(con).items() if status == "accepted"]


def test_busiest_and_quietest_hours(spark, accepted):
    folder, taps = accepted
    hours = Counter((line, at.hour) for line, _, at, *_ in taps)
    ends = {line: [f(n for (x, _), n in hours.items() if x == line) for f in (min, max)] for line, _ in hours}
    want = {(line, f"{h:02d}:00-{h:02d}:59", n) for (line, h), n in hours.items() if n in ends[line]}
    got = list(map(tuple, transit.line_hour_demand_extremes(spark, folder).collect()))
    assert set(got) == want and len(got) == len(want)


def test_active_and_repeat_customers(spark, accepted):
    folder, taps = accepted
    uses = defaultdict(Counter)
    for line, customer, at, *_ in taps:
        uses[line, at.month][customer] += 1
    got = {(r.line_id, r.month): (r.active_customers, r.repeat_customers) for r in transit.line_monthly_customers(spark, folder).collect()}
    assert got == {k: (len(c), sum(n > 1 for n in c.values())) for k, c in uses.items()}


def test_journeys_and_station_pairs(spark, accepted, tmp_path):
    folder, taps = accepted
    want, last = [], {}
    for line, customer, at, tap, station in sorted(taps, key=lambda t: (t[2], t[3])):
        if customer in last and at - last[customer][2] <= dt.timedelta(minutes=60):
            journey = last[customer]
            journey[2], journey[4], journey[5] = at, station, journey[5] + 1
            journey[6].add(line)
        else:
            last[customer] = [customer, at, at, station, station, 1, {line}]
            want.append(last[customer])
    got = transit.customer_journeys(spark, folder, str(tmp_path / "out"))
    assert sorted(map(tuple, got.collect())) == sorted((*j[:6], len(j[6])) for j in want)
    pairs = {(r.first_station, r.last_station): r.journeys for r in spark.read.parquet(str(tmp_path / "out" / "station_pairs")).collect()}
    assert pairs == Counter((j[3], j[4]) for j in want)


def test_participants_are_never_split(spark):
    folder = tables_dir("sf0.1")
    rows = learning.participant_group_split(spark, folder).collect()
    of = defaultdict(set)
    for r in rows:
        of[r.participant_id].add(r.split)
    assert all(len(s) == 1 for s in of.values())
    sizes, n = Counter(s for (s,) in of.values()), len(of)
    train, validation = (9, 3) if n >= 15 else (math.floor(0.6 * n), math.floor(0.2 * n)) if n >= 3 else (1, 1)
    assert sizes["train"] == train and sizes["validation"] == validation and sizes["test"] == n - train - validation
    wins = signal.sensor_windows_by_count(spark, folder).select("recording_id", "window_id").collect()
    assert {(r.recording_id, r.window_id) for r in rows} == set(map(tuple, wins)) and len(rows) == len(wins)


def test_windows_are_split_within_each_activity(spark):
    rows = learning.window_stratified_split(spark, tables_dir("sf0.01")).collect()
    for activity, n in Counter(r.activity for r in rows).items():
        sizes = Counter(r.split for r in rows if r.activity == activity)
        train, validation = math.floor(0.6 * n), math.floor(0.2 * n)
        assert (sizes["train"], sizes["validation"], sizes["test"]) == (train, validation, n - train - validation)


def test_sampled_rows(spark):
    folder = tables_dir("sf0.001")
    key = lambda r: repr(tuple(r))
    whole = Counter(map(key, sensors.raw_samples(spark, folder).collect()))
    drawn = Counter(map(key, sensors.sensor_sample_rows(spark, folder, n=300).collect()))
    assert drawn.total() == min(300, whole.total()) and not drawn - whole
    assert sensors.sensor_sample_rows(spark, folder, n=10**6).count() == whole.total()


def test_approximate_quantiles_are_near_the_exact_ones(spark):
    folder = tables_dir("sf0.01")
    values = defaultdict(list)
    for r in sensors.sensor_magnitudes(spark, folder).collect():
        for s in ("acc", "gyro", "mag"):
            values[r.device_id, r.activity, s].append(r[f"{s}_mag"])
    got = sensors.sensor_quantiles_approx(spark, folder).collect()
    assert {(r.device_id, r.activity, r.sensor) for r in got} == set(values)
    for r in got:
        own = np.sort(values[r.device_id, r.activity, r.sensor])
        for p, column in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"), (0.9, "p90")):
            low, high = np.searchsorted(own, r[column], "left"), np.searchsorted(own, r[column], "right")
            assert low - 0.02 * len(own) - 1 <= p * len(own) <= high + 0.02 * len(own) + 1

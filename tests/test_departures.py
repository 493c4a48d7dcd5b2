"""The departures board against the event-by-event replay of all taps."""

from __future__ import annotations

from collections import Counter

import pytest

from tests import replay
from tests.support import duck, tables_dir
from vireo.plans import transit


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_seats_left_match_replay(spark, scale):
    con = duck(tables_dir(scale))
    taken = Counter(trip for status, trip in replay.admissions(con).values() if status == "accepted")
    # Look from just before a trip that was boarded, so that some seats are taken.
    busy = con.execute("SELECT departs_at FROM trips WHERE trip_id = ?", [taken.most_common(1)[0][0]]).fetchone()[0]
    as_of = str(busy.replace(minute=0, second=0))
    want = con.execute("SELECT trip_id, capacity FROM trips WHERE departs_at > ?::TIMESTAMP "
                       "ORDER BY departs_at, trip_id LIMIT 20", [as_of]).fetchall()
    got = [(r.trip_id, r.seats_left) for r in transit.next_departures(spark, tables_dir(scale), as_of).collect()]
    assert got == [(trip, capacity - taken[trip]) for trip, capacity in want]

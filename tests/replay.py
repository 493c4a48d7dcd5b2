"""Plain-Python replays of the order-dependent ticketing rules, one event at a time.

They read the same Parquet tables through DuckDB and serve as brute-force references
for the distributed jobs.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


def ledger(con) -> dict[int, tuple[int, bool, Decimal]]:
    rows = con.execute(
        "SELECT DISTINCT move_id, customer_id, amount FROM wallet_moves ORDER BY customer_id, move_id"
    ).fetchall()
    out = {}
    bal: dict[int, Decimal] = {}
    for move_id, cust, amount in rows:
        b = bal.get(cust, Decimal("0"))
        ok = b + amount >= 0
        if ok:
            b = b + amount
        bal[cust] = b
        out[move_id] = (cust, ok, b)
    return out


def registration(con) -> dict[int, str]:
    rows = con.execute(
        "SELECT user_id, email, tax_no, phone FROM accounts ORDER BY created_at, user_id"
    ).fetchall()
    taken = {"email": set(), "tax_no": set(), "phone": set()}
    out = {}
    for uid, email, tax, phone in rows:
        vals = {"email": email, "tax_no": tax, "phone": phone}
        reason = "accepted"
        for key in ("email", "tax_no", "phone"):
            if vals[key] is not None and vals[key] in taken[key]:
                reason = f"{key}_taken"
                break
        if reason == "accepted":
            for key, v in vals.items():
                if v is not None:
                    taken[key].add(v)
        out[uid] = reason
    return out


def admissions(con) -> dict[int, tuple[str, int | None]]:
    stops = {}
    for line_id, station_id in con.execute(
        "SELECT line_id, unnest(stops).station_id FROM metro_lines"
    ).fetchall():
        stops.setdefault(line_id, set()).add(station_id)
    tickets = {
        r[0]: r[1:] for r in con.execute(
            "SELECT ticket_id, customer_id, line_id, product_id, valid_from, valid_to FROM tickets").fetchall()
    }
    single = {r[0] for r in con.execute(
        "SELECT DISTINCT product_id FROM fares WHERE product_name = 'single_trip'").fetchall()}
    trips_by = {}
    cap = {}
    for trip_id, line_id, dep, c in con.execute("SELECT trip_id, line_id, departs_at, capacity FROM trips").fetchall():
        trips_by.setdefault((line_id, dep.date()), []).append((dep, trip_id))
        cap[trip_id] = c
    taps = con.execute(
        "SELECT DISTINCT tap_id, customer_id, ticket_id, station_id, used_at FROM gate_taps ORDER BY used_at, tap_id"
    ).fetchall()
    used = set()
    seats: dict[int, int] = {}
    out = {}
    for tap_id, cust, ticket_id, station, used_at in taps:
        t = tickets.get(ticket_id)
        if t is None:
            out[tap_id] = ("unknown_ticket", None)
            continue
        owner, line, product, vf, vt = t
        if owner != cust:
            out[tap_id] = ("not_owner", None)
            continue
        if vf is None or vt is None or not (vf <= used_at < vt):
            out[tap_id] = ("not_valid", None)
            continue
        if line is None or station not in stops.get(line, set()):
            out[tap_id] = ("wrong_station", None)
            continue
        if product in single and ticket_id in used:
            out[tap_id] = ("already_used", None)
            continue
        lo, hi = used_at - dt.timedelta(minutes=30), used_at + dt.timedelta(minutes=60)
        cands = [(abs((dep - used_at).total_seconds()), dep, tid) for dep, tid in trips_by.get((line, used_at.date()), [])
                 if lo <= dep <= hi]
        if not cands:
            out[tap_id] = ("no_trip", None)
            continue
        trip = min(cands)[2]
        if seats.get(trip, 0) >= (cap[trip] or 0):
            out[tap_id] = ("trip_full", None)
            continue
        seats[trip] = seats.get(trip, 0) + 1
        if product in single:
            used.add(ticket_id)
        out[tap_id] = ("accepted", trip)
    return out

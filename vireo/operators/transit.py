"""Metro ticketing: request parsing, product and fare resolution, tap admission,
wallet ledger, account rules, reports and table maintenance.

Lines and products are small and fixed in size, so they are broadcast. Fares and promotions are
looked up by day in an equi-join of day blocks. Fact tables (requests, tickets, taps,
wallet moves) are joined by key and left to the optimizer; rules whose outcome depends
on what was accepted before are folded in order per closed state key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vireo.functions.text import json_has_key, json_is_object, json_text, py_strip
from vireo.operators.intervals import best_interval
from vireo.operators.linking import connected_groups, links_by_value
from vireo.operators.ordered import bucketed_scan
from vireo.session import cut_lineage

MONEY = T.DecimalType(18, 2)

# Free-text product names accepted on purchase requests, after trimming, lower-casing
# and turning '-' and ' ' into '_'.
PRODUCT_ALIASES = {
    "single": "single_trip",
    "single_trip": "single_trip",
    "single trip": "single_trip",
    "daily": "daily",
    "day": "daily",
    "monthly": "monthly_pass",
    "monthly_pass": "monthly_pass",
    "monthly pass": "monthly_pass",
    "monthly_student": "monthly_student_pass",
    "monthly_student_pass": "monthly_student_pass",
    "student": "monthly_student_pass",
    "student_monthly": "monthly_student_pass",
    "student_monthly_pass": "monthly_student_pass",
    "monthly_senior": "monthly_senior_pass",
    "monthly_senior_pass": "monthly_senior_pass",
    "senior": "monthly_senior_pass",
    "senior_monthly": "monthly_senior_pass",
    "senior_monthly_pass": "monthly_senior_pass",
}

PASS_CATEGORY = "pass"
SINGLE_TRIP = "single_trip"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _map(d: dict) -> Column:
    return F.create_map(*[x for k, v in d.items() for x in (F.lit(k), F.lit(v))])


# ---------------------------------------------------------------------------------
# Products, fares, promotions
# ---------------------------------------------------------------------------------


def products(fares: DataFrame) -> DataFrame:
    """The product dimension: distinct (product_id, product_name, category) of fares."""
    return fares.select("product_id", "product_name", "category").distinct()


def normalize_product(raw: Column) -> Column:
    """Trim, lower-case, '-' and ' ' to '_', then apply the alias table."""
    norm = F.translate(F.lower(py_strip(raw)), "- ", "__")
    return F.coalesce(F.try_element_at(_map(PRODUCT_ALIASES), norm), norm)


def product_keys(prods: DataFrame) -> DataFrame:
    """One row per lookup key (lower-cased name or category) with its lowest product id."""
    name = F.lower(F.regexp_replace("product_name", " ", "_"))
    cat = F.lower(F.regexp_replace("category", " ", "_"))
    keys = prods.select(F.explode(F.array_distinct(F.array(name, cat))).alias("key"), "product_id")
    return keys.groupBy("key").agg(F.min("product_id").alias("key_product_id"))


def resolve_product(df: DataFrame, raw_col: str, prods: DataFrame, out: str = "product_id") -> DataFrame:
    """Resolve free text to a product: all digits match the id, else a name or category."""
    raw = F.col(raw_col)
    digits = raw.rlike(r"^[0-9]+\z")
    ids = prods.select(F.col("product_id").alias("__pid")).distinct()
    keyed = df.withColumn("__key", F.when(raw.isNotNull() & ~digits, normalize_product(raw))).withColumn(
        "__num", F.when(digits, raw.try_cast("bigint"))
    )
    by_key = F.broadcast(product_keys(prods).withColumnRenamed("key", "__key"))
    keyed = keyed.join(by_key, on="__key", how="left")
    keyed = keyed.join(F.broadcast(ids), keyed["__num"] == ids["__pid"], how="left")
    return keyed.withColumn(out, F.coalesce(F.col("__pid"), F.col("key_product_id"))).drop(
        "__key", "__num", "__pid", "key_product_id"
    )


def fare_as_of(df: DataFrame, fares: DataFrame) -> DataFrame:
    """Attach ``fare_id`` and ``price``: the fare of the product valid on the travel date with the
    latest start, ties to the larger fare id. Inverted intervals never match."""
    newest = [F.col("valid_from").alias("rank_1"), F.col("fare_id").alias("rank_2")]
    return best_interval(df, "travel_date", fares, ["product_id"], "valid_from", "valid_to", newest, ["fare_id", "price"])


def best_promotion(df: DataFrame, promotions: DataFrame) -> DataFrame:
    """Attach ``promotion_id`` and ``discount_pct``: the largest valid discount for the
    same line and product on the travel date (both ends inclusive), lowest id on a tie; 0 and
    NULL when none. A NULL line or product in a promotion matches nothing."""
    valid = promotions.where(F.col("discount_pct").between(0, 100) & F.col("ends_on").isNotNull())
    largest = [F.col("discount_pct").alias("rank_1"), (-F.col("promotion_id")).alias("rank_2")]
    found = best_interval(df, "travel_date", valid, ["line_id", "product_id"], "starts_on", "ends_on", largest,
                          ["promotion_id", "discount_pct"])
    return found.fillna(0, ["discount_pct"]).withColumn("discount_pct", F.col("discount_pct").cast(T.DecimalType(5, 2)))


def validity_window(day: Column, category: Column) -> tuple[Column, Column]:
    """Half-open validity: the calendar month for passes, the day otherwise, at 00:00."""
    is_pass = F.coalesce(category == F.lit(PASS_CATEGORY), F.lit(False))
    start = F.when(is_pass, F.trunc(day, "month")).otherwise(day)
    end = F.when(is_pass, F.add_months(F.trunc(day, "month"), 1)).otherwise(F.date_add(day, 1))
    return start.cast(T.TimestampNTZType()), end.cast(T.TimestampNTZType())


def ticket_validity_check(tickets: DataFrame, fares: DataFrame) -> DataFrame:
    cats = F.broadcast(products(fares).select("product_id", "category"))
    t = tickets.join(cats, on="product_id", how="left")
    day = F.to_date(F.coalesce(F.col("valid_from"), F.col("bought_at")))
    start, end = validity_window(day, F.col("category"))
    t = t.withColumn("expected_from", start).withColumn("expected_to", end)
    matches = F.coalesce(
        (F.col("valid_from") == F.col("expected_from")) & (F.col("valid_to") == F.col("expected_to")), F.lit(False)
    )
    return t.select("ticket_id", "expected_from", "expected_to", matches.alias("matches"))


# ---------------------------------------------------------------------------------
# Purchase requests
# ---------------------------------------------------------------------------------


def route_requests(api_requests: DataFrame, route: str | None = None, prefix: str | None = None) -> DataFrame:
    """Requests of one route (or route prefix), identical repeats once."""
    if route is not None:
        cond = F.col("route") == F.lit(route)
    else:
        cond = F.col("route").startswith(prefix)
    return api_requests.where(cond).dropDuplicates(["request_id"])


def parse_purchase(reqs: DataFrame) -> DataFrame:
    """Typed fields and a reason for each purchase body."""
    body = F.col("body")
    is_obj = json_is_object(body)
    present = json_has_key(body, "line_id") & json_has_key(body, "product_type") & json_has_key(body, "travel_date")
    date_raw = json_text(body, "travel_date")
    date_ok = F.coalesce(date_raw.rlike(ISO_DATE) & F.try_to_date(date_raw, "yyyy-MM-dd").isNotNull(), F.lit(False))
    reason = (
        F.when(~is_obj, F.lit("bad_json"))
        .when(~present, F.lit("missing_fields"))
        .when(~date_ok, F.lit("bad_date"))
        .otherwise(F.lit("ok"))
    )
    return reqs.select(
        "request_id", "account_id", "received_at",
        F.when(is_obj, json_text(body, "line_id")).alias("line_raw"),
        F.when(is_obj, json_text(body, "product_type")).alias("product_raw"),
        F.when(is_obj & date_ok, F.try_to_date(date_raw, "yyyy-MM-dd")).alias("travel_date"),
        reason.alias("reason"),
    )


def known_line(df: DataFrame, lines: DataFrame, raw_col: str = "line_raw", out: str = "line_id") -> DataFrame:
    """A line id written as a number or digit string that names a line, else NULL."""
    ids = F.broadcast(lines.select(F.col("line_id").alias("__lid")))
    raw = F.col(raw_col)
    num = F.when(raw.rlike(r"^[0-9]+\z"), raw.try_cast("bigint"))
    staged = df.withColumn("__ln", num)
    return staged.join(ids, staged["__ln"] == F.col("__lid"), how="left").withColumn(out, F.col("__lid")).drop(
        "__ln", "__lid"
    )


def price_purchases(
    api_requests: DataFrame, accounts: DataFrame, lines: DataFrame, fares: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Issue a ticket or a rejection for every purchase request."""
    parsed = parse_purchase(route_requests(api_requests, route="POST /purchase"))
    prods = products(fares)
    cust = accounts.select(F.col("user_id").alias("account_id"), F.col("tax_no").isNotNull().alias("__customer"))
    staged = parsed.join(cust, on="account_id", how="left")
    staged = known_line(staged, lines)
    staged = resolve_product(staged, "product_raw", prods)
    staged = fare_as_of(staged, fares)
    staged = best_promotion(staged, promotions)
    staged = staged.join(F.broadcast(prods.select("product_id", "category")), on="product_id", how="left")
    status = (
        F.when(~F.coalesce(F.col("__customer"), F.lit(False)), F.lit("not_customer"))
        .when(F.col("reason") != "ok", F.col("reason"))
        .when(F.col("line_id").isNull(), F.lit("unknown_line"))
        .when(F.col("product_id").isNull(), F.lit("unknown_product"))
        .when(F.col("fare_id").isNull(), F.lit("no_fare"))
        .otherwise(F.lit("issued"))
    )
    staged = staged.withColumn("status", status)
    issued = F.col("status") == "issued"
    start, end = validity_window(F.col("travel_date"), F.col("category"))
    net = F.round(F.col("price") * (F.lit(1) - F.col("discount_pct") / F.lit(100)), 2).cast(MONEY)
    return staged.select(
        "request_id", "account_id", "status", "line_id", "product_id", "travel_date",
        F.when(issued, F.col("price")).cast(MONEY).alias("fare"),
        F.when(issued, F.col("discount_pct")).cast(T.DecimalType(5, 2)).alias("discount_pct"),
        F.when(issued, net).alias("price"),
        F.when(issued, start).alias("valid_from"),
        F.when(issued, end).alias("valid_to"),
    )


# ---------------------------------------------------------------------------------
# Gate taps
# ---------------------------------------------------------------------------------


def line_stops(lines: DataFrame) -> DataFrame:
    return lines.select("line_id", F.explode("stops").alias("s")).select(
        "line_id", F.col("s.station_id").alias("station_id")
    ).distinct()


def tap_eligibility(taps: DataFrame, tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct taps with ticket facts and the first failed entry rule (or 'ok')."""
    t = taps.dropDuplicates(["tap_id"])
    tk = tickets.select(
        "ticket_id", F.col("customer_id").alias("owner_id"), F.col("line_id").alias("ticket_line_id"),
        "product_id", F.col("valid_from").alias("t_from"), F.col("valid_to").alias("t_to"),
        F.lit(True).alias("__known"),
    )
    stops = F.broadcast(
        line_stops(lines).select(F.col("line_id").alias("ticket_line_id"), "station_id", F.lit(True).alias("__on_line"))
    )
    j = t.join(tk, on="ticket_id", how="left").join(stops, on=["ticket_line_id", "station_id"], how="left")
    used = F.col("used_at")
    valid = F.col("t_from").isNotNull() & F.col("t_to").isNotNull() & (used >= F.col("t_from")) & (used < F.col("t_to"))
    reason = (
        F.when(F.col("__known").isNull(), F.lit("unknown_ticket"))
        .when(F.col("owner_id") != F.col("customer_id"), F.lit("not_owner"))
        .when(~valid, F.lit("not_valid"))
        .when(F.col("__on_line").isNull(), F.lit("wrong_station"))
        .otherwise(F.lit("ok"))
    )
    return j.withColumn("reason", reason).drop("__known", "__on_line")


def nearest_trip(eligible: DataFrame, trips: DataFrame, before_min: int = 30, after_min: int = 60) -> DataFrame:
    """For taps with reason 'ok': the trip of the ticket's line on the same date within
    [used_at - before, used_at + after], smallest gap, then earlier, then lower id.

    Taps are copied to the hour buckets their band touches so the join keeps the
    equi-key (line, date, hour) and never degrades to a nested loop.
    """
    ok = eligible.where(F.col("reason") == "ok").select("tap_id", "used_at", F.col("ticket_line_id").alias("line_id"))
    day = F.to_date("used_at")
    lo = F.greatest(F.col("used_at") - F.expr(f"INTERVAL {before_min} MINUTES"), day.cast(T.TimestampNTZType()))
    hi = F.least(
        F.col("used_at") + F.expr(f"INTERVAL {after_min} MINUTES"),
        F.date_add(day, 1).cast(T.TimestampNTZType()) - F.expr("INTERVAL 1 MICROSECOND"),
    )
    probes = ok.withColumn("dep_date", day).withColumn("dep_hour", F.explode(F.sequence(F.hour(lo), F.hour(hi))))
    tr = trips.select(
        "trip_id", "line_id", "departs_at", F.to_date("departs_at").alias("dep_date"),
        F.hour("departs_at").alias("dep_hour"),
    )
    band = (F.col("departs_at") >= F.col("used_at") - F.expr(f"INTERVAL {before_min} MINUTES")) & (
        F.col("departs_at") <= F.col("used_at") + F.expr(f"INTERVAL {after_min} MINUTES")
    )
    cand = probes.join(tr, on=["line_id", "dep_date", "dep_hour"], how="inner").where(band)
    gap = F.abs(F.unix_micros(F.col("departs_at").cast("timestamp")) - F.unix_micros(F.col("used_at").cast("timestamp")))
    best = cand.groupBy("tap_id").agg(F.min(F.struct(gap.alias("g"), "departs_at", "trip_id")).alias("b"))
    return ok.select("tap_id").join(best, on="tap_id", how="left").select(
        "tap_id", F.col("b.trip_id").alias("trip_id"), (F.col("b.g") / F.lit(1e6)).alias("gap_seconds")
    )


ADMIT_SCHEMA = T.StructType(
    [T.StructField("tap_id", T.LongType()), T.StructField("status", T.StringType()),
     T.StructField("trip_id", T.LongType())]
)


def _admit_stream(batches):
    """Fold taps sorted by (line, day, used_at, tap_id); state lives for one (line, day)."""
    key = None
    used: set = set()
    seats: dict = {}
    for pdf in batches:
        status = []
        trip_out = []
        for line, day, ticket, single, trip, cap in zip(
            pdf["ticket_line_id"], pdf["day"], pdf["ticket_id"], pdf["single"], pdf["trip_id"], pdf["capacity"]
        ):
            if (line, day) != key:
                key = (line, day)
                used = set()
                seats = {}
            if single and ticket in used:
                status.append("already_used")
                trip_out.append(None)
            elif pd.isna(trip):
                status.append("no_trip")
                trip_out.append(None)
            elif seats.get(trip, 0) >= (0 if pd.isna(cap) else cap):
                status.append("trip_full")
                trip_out.append(None)
            else:
                status.append("accepted")
                trip_out.append(int(trip))
                seats[trip] = seats.get(trip, 0) + 1
                if single:
                    used.add(ticket)
        yield pd.DataFrame({"tap_id": pdf["tap_id"].to_numpy(), "status": status,
                            "trip_id": pd.array(trip_out, dtype="Int64")})


def admit_taps(taps: DataFrame, tickets: DataFrame, lines: DataFrame, trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Admit or refuse every distinct tap in (used_at, tap_id) order.

    Rule failures are decided in bulk. The rest are folded per (line, date): a single
    ticket is valid on one line for one day, and so is a trip, so that key closes the
    state of reuse and seats. Taps are hash-partitioned by that key and sorted within
    each partition, and one streaming pass per partition keeps state for the current
    key only, so no group is ever held in memory whole. Refused taps use nothing.
    """
    elig = tap_eligibility(taps, tickets, lines)
    near = nearest_trip(elig, trips)
    singles = F.broadcast(
        products(fares).select("product_id", (F.col("product_name") == F.lit(SINGLE_TRIP)).alias("single"))
    )
    ok = (
        elig.where(F.col("reason") == "ok")
        .select("tap_id", "ticket_id", "used_at", "ticket_line_id", "product_id")
        .join(near.select("tap_id", "trip_id"), on="tap_id", how="left")
        .join(trips.select("trip_id", "capacity"), on="trip_id", how="left")
        .join(singles, on="product_id", how="left")
        .withColumn("single", F.coalesce("single", F.lit(False)))
        .withColumn("day", F.to_date("used_at"))
    )
    folded = (
        ok.select("tap_id", "ticket_id", "single", "trip_id", "capacity", "used_at", "ticket_line_id", "day")
        .repartition("ticket_line_id", "day")
        .sortWithinPartitions("ticket_line_id", "day", "used_at", "tap_id")
        .mapInPandas(_admit_stream, ADMIT_SCHEMA)
    )
    refused = elig.where(F.col("reason") != "ok").select(
        "tap_id", F.col("reason").alias("status"), F.lit(None).cast("long").alias("trip_id")
    )
    return refused.unionByName(folded)


def validations(admitted: DataFrame, taps: DataFrame, trips: DataFrame, tickets: DataFrame) -> DataFrame:
    """Accepted taps with the trip's line and the ticket's customer."""
    acc = admitted.where(F.col("status") == "accepted").select("tap_id", "trip_id")
    t = taps.dropDuplicates(["tap_id"]).select("tap_id", "ticket_id", "used_at", "station_id")
    return (
        acc.join(t, on="tap_id")
        .join(trips.select("trip_id", "line_id"), on="trip_id")
        .join(tickets.select("ticket_id", "customer_id"), on="ticket_id", how="left")
    )


# ---------------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------------


def demand_extremes(vals: DataFrame) -> DataFrame:
    """Per line, every hour of day tied for the most or the fewest validations."""
    counts = vals.groupBy("line_id", F.hour("used_at").alias("hour")).agg(F.count(F.lit(1)).alias("validations"))
    bounds = counts.groupBy("line_id").agg(F.max("validations").alias("__hi"), F.min("validations").alias("__lo"))
    slot = F.format_string("%02d:00-%02d:59", F.col("hour"), F.col("hour"))
    return (
        counts.join(F.broadcast(bounds), on="line_id")
        .where((F.col("validations") == F.col("__hi")) | (F.col("validations") == F.col("__lo")))
        .select("line_id", slot.alias("time_slot"), F.col("validations").cast("long"))
        .orderBy("line_id", F.desc("validations"), "time_slot")
    )


def top_spenders(tickets: DataFrame, accounts: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    since = F.lit(as_of).cast(T.TimestampNTZType()) - F.expr(f"INTERVAL {days} DAYS")
    spent = (
        tickets.where((F.col("bought_at") >= since) & F.col("line_id").isNotNull())
        .groupBy("line_id", "customer_id")
        .agg(F.sum("paid").cast(MONEY).alias("spent"))
    )
    tops = spent.groupBy("line_id").agg(F.max("spent").alias("__max"))
    best = spent.join(F.broadcast(tops), on="line_id").where(F.col("spent") == F.col("__max"))
    names = accounts.select(F.col("user_id").alias("customer_id"), F.col("full_name").alias("customer_name"))
    return best.join(names, on="customer_id").select("line_id", "customer_id", "customer_name", "spent").orderBy(
        "line_id", "customer_id"
    )


def monthly_customers(vals: DataFrame) -> DataFrame:
    per = vals.groupBy("line_id", F.month("used_at").alias("month"), "customer_id").agg(
        F.count(F.lit(1)).alias("__n")
    )
    return per.groupBy("line_id", "month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(F.col("__n") >= 2).alias("repeat_customers"),
    )


def upcoming_trips(trips: DataFrame, as_of: str, n: int = 20) -> DataFrame:
    """The ``n`` trips that depart next after ``as_of``."""
    return trips.where(F.col("departs_at") > F.lit(as_of).cast(T.TimestampNTZType())).orderBy(
        "departs_at", "trip_id").limit(n)


def on_same_line_days(coming: DataFrame, taps: DataFrame, tickets: DataFrame,
                      trips: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The taps, tickets and trips that can bear on the seats of a few coming trips.

    Reuse and seats never cross a line's day, so other lines and days cannot change the outcome."""
    days = F.broadcast(coming.select(F.to_date("departs_at").alias("__day")).distinct())
    line_ids = F.broadcast(coming.select("line_id").distinct())
    return (
        taps.join(days, F.to_date("used_at") == F.col("__day"), "left_semi"),
        tickets.join(line_ids, "line_id", "left_semi").select(tickets.columns),
        trips.join(line_ids, "line_id", "left_semi").join(days, F.to_date("departs_at") == F.col("__day"), "left_semi"),
    )


def next_departures(coming: DataFrame, admitted: DataFrame) -> DataFrame:
    """Board of the coming trips: ends of the route, and seats left after the admitted taps."""
    used = admitted.where("status = 'accepted'").groupBy("trip_id").agg(F.count(F.lit(1)).alias("__v"))
    parts = F.split(F.col("direction"), "->", 2)
    return coming.join(used, on="trip_id", how="left").select(
        "trip_id", "line_id", "departs_at",
        F.trim(F.get(parts, 0)).alias("origin"),
        F.coalesce(F.trim(F.get(parts, 1)), F.lit("")).alias("destination"),
        (F.col("capacity") - F.coalesce(F.col("__v"), F.lit(0))).cast("int").alias("seats_left"),
        F.lit(0).alias("delay_min"),
    ).orderBy("departs_at", "trip_id")


# ---------------------------------------------------------------------------------
# Wallet ledger
# ---------------------------------------------------------------------------------

LEDGER_SCHEMA = T.StructType(
    [T.StructField("move_id", T.LongType()), T.StructField("customer_id", T.LongType()),
     T.StructField("accepted", T.BooleanType()), T.StructField("cents_after", T.LongType())]
)


def _ledger_stream(batches):
    """Fold moves sorted by (customer_id, move_id); the balance restarts per customer."""
    cust = None
    bal = 0
    for pdf in batches:
        acc = []
        after = []
        for c, a in zip(pdf["customer_id"].tolist(), pdf["cents"].tolist()):
            if c != cust:
                cust = c
                bal = 0
            if bal + a >= 0:
                bal += a
                acc.append(True)
            else:
                acc.append(False)
            after.append(bal)
        yield pd.DataFrame({"move_id": pdf["move_id"].to_numpy(), "customer_id": pdf["customer_id"].to_numpy(),
                            "accepted": acc, "cents_after": after})


def wallet_ledger(moves: DataFrame, bucket_size: int = 1 << 16) -> DataFrame:
    """Replay each customer's moves in move_id order from 0; a move that would take the
    balance below 0 is refused and has no effect.

    A bucketed running sum settles every customer whose plain running balance never
    dips below 0 (all accepted); only the others are folded move by move, in one
    streaming pass per partition sorted by (customer, move_id).
    """
    m = moves.dropDuplicates(["move_id"]).select(
        "move_id", "customer_id", (F.col("amount") * 100).cast("long").alias("cents")
    ).withColumn("__b", F.floor(F.col("move_id") / F.lit(bucket_size)))
    run = bucketed_scan(m, ["customer_id"], ["move_id"], "__b", sums={"run_cents": F.col("cents")})
    low = run.groupBy("customer_id").agg(F.min("run_cents").alias("__low"))
    flagged = run.join(low, on="customer_id")
    clean = flagged.where(F.col("__low") >= 0).select(
        "move_id", "customer_id", F.lit(True).alias("accepted"), F.col("run_cents").alias("cents_after")
    )
    dips = flagged.where(F.col("__low") < 0).select("move_id", "customer_id", "cents")
    folded = (
        dips.repartition("customer_id")
        .sortWithinPartitions("customer_id", "move_id")
        .mapInPandas(_ledger_stream, LEDGER_SCHEMA)
    )
    both = clean.unionByName(folded)
    return both.select(
        "move_id", "customer_id", "accepted",
        (F.col("cents_after").cast(T.DecimalType(20, 0)) / F.lit(100)).cast(MONEY).alias("balance_after"),
    )


def final_balances(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("customer_id").agg(F.max_by("balance_after", "move_id").alias("balance"))


JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _topup_stream(batches):
    """Fold requests sorted by account and arrival; a request without an amount changes nothing."""
    account, balance = None, 0
    for pdf in batches:
        accepted, after = [], []
        for who, start, amount in zip(pdf["account_id"], pdf["start_cents"], pdf["cents"]):
            if who != account:
                account, balance = who, int(start)
            ok = not pd.isna(amount) and balance + int(amount) >= 0
            balance += int(amount) if ok else 0
            accepted.append(ok)
            after.append(balance)
        yield pd.DataFrame({"request_id": pdf["request_id"], "accepted": accepted, "cents_after": after})


def wallet_topups(api_requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Apply top-up requests to their customers' balances in (received_at, request_id) order.

    An amount is a JSON number, or text that is one once trimmed, rounded to cents. A request that
    would take the balance below 0 is refused; refused requests change nothing."""
    customers = account_roles(accounts).where("role = 'customer'").join(
        accounts.select("user_id", (F.coalesce("balance", F.lit(0)) * 100).cast("long").alias("start_cents")), "user_id")
    reqs = route_requests(api_requests, route="POST /wallet/topup").join(
        customers.select(F.col("user_id").alias("account_id"), "start_cents"), "account_id", "left")
    raw = py_strip(F.get_json_object("body", "$.amount"))
    amount = F.when(raw.rlike(JSON_NUMBER), raw.try_cast(MONEY))
    fault = (
        F.when(F.col("start_cents").isNull(), F.lit("not_customer"))
        .when(~json_is_object(F.col("body")), F.lit("bad_json"))
        .when(~json_has_key(F.col("body"), "amount"), F.lit("missing_amount"))
        .when(amount.isNull(), F.lit("bad_amount"))
    )
    judged = reqs.select("request_id", "account_id", "received_at", "start_cents", fault.alias("fault"),
                         F.when(fault.isNull(), amount).alias("amount"))
    folded = (
        judged.where("start_cents IS NOT NULL")
        .select("request_id", "account_id", "received_at", "start_cents", (F.col("amount") * 100).cast("long").alias("cents"))
        .repartition("account_id").sortWithinPartitions("account_id", "received_at", "request_id")
        .mapInPandas(_topup_stream, "request_id long, accepted boolean, cents_after long")
    )
    status = F.coalesce("fault", F.when(F.col("accepted"), "accepted").otherwise("below_zero"))
    return judged.join(folded, "request_id", "left").select(
        "request_id", "account_id", "received_at", status.alias("status"), "amount",
        (F.col("cents_after").cast(T.DecimalType(20, 0)) / 100).cast(MONEY).alias("balance_after"))


# ---------------------------------------------------------------------------------
# Accounts
# ---------------------------------------------------------------------------------


def account_roles(accounts: DataFrame) -> DataFrame:
    lvl = F.col("admin_level")
    role = (
        F.when(lvl == "super_admin", F.lit("super_admin"))
        .when(lvl == "admin", F.lit("admin"))
        .when(F.col("tax_no").isNotNull(), F.lit("customer"))
        .otherwise(F.lit("unknown"))
    )
    return accounts.select("user_id", role.alias("role"))


UNIQUE_KEYS = (("email", "email_taken"), ("tax_no", "tax_no_taken"), ("phone", "phone_taken"))


ROUNDS = 6


def _fold_sign_ups(batches):
    """Fold claims sorted by group and sign-up; the values taken are kept for one group at a time."""
    group, taken, user, held = None, set(), None, []

    def settle() -> bool:
        free = not any(v in taken for v in held)
        if free:
            taken.update(held)
        return free

    for pdf in batches:
        won = []
        for root, who, rule, value in zip(pdf["root"], pdf["user_id"], pdf["rule"], pdf["value"]):
            if who != user:
                if user is not None and settle():
                    won.append(user)
                user, held = who, []
            if root != group:
                group, taken = root, set()
            held.append((rule, value))
        yield pd.DataFrame({"user_id": pd.array(won, dtype="Int64")})
    if user is not None and settle():
        yield pd.DataFrame({"user_id": [user]})


def register_accounts(accounts: DataFrame) -> DataFrame:
    """Replay sign-ups in (created_at, user_id) order; refuse one whose email, tax number
    or phone equals that of an account accepted before it.

    Accounts that share no value are accepted at once. In each round, those that come first on all
    of their values are accepted as well, and all others that share a value with them refused,
    however many they are. What is still open after a few rounds are chains of accounts, each
    waiting for the one before; they are told apart as connected groups and replayed one by one.
    A refused account's reason is the first of its values that an earlier accepted account holds.
    """
    labels = [label for _, label in UNIQUE_KEYS]
    values = F.array(*[F.struct(F.lit(i).alias("rule"), F.col(key).alias("value")) for i, (key, _) in enumerate(UNIQUE_KEYS)])
    claims = accounts.select("user_id", F.struct("created_at", "user_id").alias("ord"), F.inline(values)).where(
        "value IS NOT NULL")
    shared = claims.groupBy("rule", "value").count().where("count > 1").select("rule", "value")
    contested = cut_lineage(claims.join(shared, ["rule", "value"], "left_semi"))

    pending, holders = contested, []
    for _ in range(ROUNDS):
        firsts = pending.groupBy("rule", "value").agg(F.min("ord").alias("first"))
        won = pending.join(firsts, ["rule", "value"]).groupBy("user_id").agg(F.min(F.col("ord") == F.col("first")).alias("won")).where("won")
        holders.append(cut_lineage(pending.join(won, "user_id", "left_semi")))
        decided = pending.join(holders[-1].select("rule", "value"), ["rule", "value"], "left_semi").select("user_id")
        pending = cut_lineage(pending.join(decided, "user_id", "left_anti"))
        if pending.isEmpty():
            break
    else:
        alike = pending.select(F.col("user_id").alias("id"), F.struct("rule", "value").alias("value"))
        groups = connected_groups(links_by_value(alike)).withColumnRenamed("id", "user_id")
        chains = pending.join(groups, "user_id", "left").withColumn("root", F.coalesce("root", "user_id"))
        won = chains.repartition("root").sortWithinPartitions("root", "ord").select("root", "user_id", "rule", "value").mapInPandas(
            _fold_sign_ups, "user_id long")
        holders.append(cut_lineage(pending.join(won, "user_id", "left_semi")))

    held = reduce(DataFrame.unionByName, holders).select("rule", "value", F.col("ord").alias("holder"))  # one of each value
    judged = contested.join(held, ["rule", "value"], "left").groupBy("user_id").agg(
        F.min(F.when(F.col("holder") < F.col("ord"), F.col("rule"))).alias("taken"))
    reason = F.coalesce(F.get(F.array(*map(F.lit, labels)), "taken"), F.lit("accepted"))
    return accounts.select("user_id").join(judged, "user_id", "left").select("user_id", reason.alias("reason"))


def constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Violation counts per (table, rule) of the ticketing schema's keys and checks.

    One aggregation per table counts its repeated keys, and one its broken references and ranges."""
    lines, fares = tables["metro_lines"], tables["fares"]
    users, line_ids = tables["accounts"].select("user_id"), lines.select("line_id")
    sold, stations = tables["tickets"].select("ticket_id"), line_stops(lines).select("station_id")
    parts: list[DataFrame] = []

    def count(name: str, df: DataFrame, broken: dict[str, Column]) -> None:
        row = df.agg(*[F.count_if(cond).alias(rule) for rule, cond in broken.items()])
        parts.append(row.select(F.lit(name).alias("table_name"), F.inline(F.array(*[
            F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("violations")) for rule in broken]))))

    for name, df in tables.items():
        keys = {"pk": df.columns[0]}
        if name == "accounts":
            keys |= {f"unique_{c}": c for c in ("email", "username", "tax_no", "phone")}
        values = df.select(F.inline(F.array(*[
            F.struct(F.lit(rule).alias("rule"), F.col(c).cast("string").alias("value")) for rule, c in keys.items()])))
        repeated = values.where("value IS NOT NULL").groupBy("rule", "value").count().where("count > 1")
        count(name, repeated, {rule: F.col("rule") == rule for rule in keys})

    def refer(df: DataFrame, references: dict[str, DataFrame]) -> DataFrame:
        """Add ``no_<column>``: whether no row of the other table has the value."""
        for column, other in references.items():
            ids = other.select(F.col(other.columns[0]).alias(column)).distinct().withColumn("__known", F.lit(True))
            df = df.join(ids, column, "left").withColumn(f"no_{column}", F.col("__known").isNull()).drop("__known")
        return df

    no_line = F.col("no_line_id") & F.col("line_id").isNotNull()
    count("tickets", refer(tables["tickets"], {
        "customer_id": users, "product_id": fares.select("product_id"), "line_id": line_ids}), {
        "fk_customer": F.col("no_customer_id"), "fk_product": F.col("no_product_id"), "fk_line": no_line,
        "check_nonnegative": F.col("paid") < 0})
    count("gate_taps", refer(tables["gate_taps"], {"customer_id": users, "ticket_id": sold, "station_id": stations}), {
        "fk_customer": F.col("no_customer_id"), "fk_ticket": F.col("no_ticket_id"), "fk_station": F.col("no_station_id")})
    count("wallet_moves", refer(tables["wallet_moves"], {"customer_id": users}), {"fk_customer": F.col("no_customer_id")})
    count("trips", refer(tables["trips"], {"line_id": line_ids}), {"fk_line": F.col("no_line_id")})
    count("accounts", tables["accounts"], {"check_nonnegative": F.col("balance") < 0})
    count("fares", fares, {"check_nonnegative": F.col("price") < 0})
    count("promotions", tables["promotions"], {"check_discount": ~F.col("discount_pct").between(0, 100)})
    return reduce(DataFrame.unionByName, parts)


def cascade_delete(spark: SparkSession, ids: Sequence[int], accounts: DataFrame, tickets: DataFrame,
                   taps: DataFrame, moves: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Remove accounts and what hangs off them; report per listed id, and the remainders."""
    wanted = spark.createDataFrame([(int(i),) for i in ids], "user_id long").distinct()
    known = wanted.join(accounts.select("user_id", F.lit(True).alias("known")), on="user_id", how="left")
    gone_tickets = tickets.join(wanted.withColumnRenamed("user_id", "customer_id"), on="customer_id",
                                how="left_semi")
    owner = gone_tickets.select("ticket_id", F.col("customer_id").alias("__owner"))
    by_tapper = wanted.select(F.col("user_id").alias("customer_id"), F.col("user_id").alias("__by"))
    tap_rows = taps.join(owner, on="ticket_id", how="left").join(by_tapper, on="customer_id", how="left").withColumn(
        "__who", F.array_distinct(F.array_compact(F.array("__by", "__owner"))))
    gone_taps = tap_rows.where(F.size("__who") > 0)
    tap_counts = gone_taps.select(F.explode("__who").alias("user_id")).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("taps_removed"))
    ticket_counts = gone_tickets.groupBy(F.col("customer_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("tickets_removed"))
    gone_moves = moves.join(wanted.withColumnRenamed("user_id", "customer_id"), on="customer_id",
                            how="left_semi")
    move_counts = gone_moves.groupBy(F.col("customer_id").alias("user_id")).agg(F.count(F.lit(1)).alias("moves_removed"))
    report = known.join(ticket_counts, on="user_id", how="left").join(tap_counts, on="user_id", how="left").join(
        move_counts, on="user_id", how="left").select(
        "user_id", F.coalesce("known", F.lit(False)).alias("known"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("tickets_removed", "taps_removed", "moves_removed")],
    )
    remaining = {
        "accounts": accounts.join(wanted, on="user_id", how="left_anti"),
        "tickets": tickets.join(wanted.withColumnRenamed("user_id", "customer_id"), on="customer_id",
                                how="left_anti"),
        "gate_taps": tap_rows.where(F.size("__who") == 0).drop("__owner", "__by", "__who"),
        "wallet_moves": moves.join(wanted.withColumnRenamed("user_id", "customer_id"), on="customer_id",
                                   how="left_anti"),
    }
    return report, remaining


# ---------------------------------------------------------------------------------
# Admin changes
# ---------------------------------------------------------------------------------


def _admin(df: DataFrame, accounts: DataFrame) -> DataFrame:
    lvl = accounts.select(F.col("user_id").alias("account_id"), "admin_level")
    return df.join(lvl, on="account_id", how="left")


def fare_changes(api_requests: DataFrame, accounts: DataFrame, fares: DataFrame) -> DataFrame:
    """Parsed fare change requests with a reason ('applied' or the first failure)."""
    reqs = _admin(route_requests(api_requests, prefix="PUT /fares/"), accounts)
    body = F.col("body")
    reqs = reqs.withColumn("__p", F.substring_index(F.col("route"), "/fares/", -1))
    reqs = resolve_product(reqs, "__p", products(fares))
    eff_raw = json_text(body, "effective_from")
    eff_ok = F.coalesce(eff_raw.rlike(ISO_DATE) & F.try_to_date(eff_raw, "yyyy-MM-dd").isNotNull(), F.lit(False))
    price = F.expr("try_cast(get_json_object(body, '$.price') as decimal(20,6))")
    present = json_has_key(body, "price") & json_has_key(body, "effective_from") & price.isNotNull()
    reason = (
        F.when(F.col("admin_level").isNull(), F.lit("forbidden"))
        .when(~json_is_object(body), F.lit("bad_json"))
        .when(~present, F.lit("missing_fields"))
        .when(~eff_ok, F.lit("bad_date"))
        .when(F.col("product_id").isNull(), F.lit("unknown_product"))
        .otherwise(F.lit("applied"))
    )
    return reqs.select(
        "request_id", "account_id", "received_at", "product_id",
        F.round(price, 2).cast(MONEY).alias("price"),
        F.when(eff_ok, F.try_to_date(eff_raw, "yyyy-MM-dd")).alias("effective_from"),
        reason.alias("reason"),
    )


def apply_fare_changes(changes: DataFrame, fares: DataFrame) -> DataFrame:
    """Type-2 fare history after applying changes in (received_at, request_id) order."""
    applied = changes.where(F.col("reason") == "applied")
    # New ids only need to be unique: the largest existing id plus the (unique) request
    # id. Order matters only within a product, so no window spans all requests.
    top = fares.agg(F.max("fare_id").alias("__top"))
    new = applied.crossJoin(F.broadcast(top)).select(
        (F.col("__top") + F.col("request_id")).alias("fare_id"), "product_id", "price",
        F.col("effective_from").alias("valid_from"), "received_at", "request_id",
    )
    per_product = Window.partitionBy("product_id").orderBy("received_at", "request_id")
    new = new.withColumn("__next", F.lead("valid_from").over(per_product)).withColumn(
        "valid_to", F.date_sub(F.col("__next"), 1)
    )
    first = new.groupBy("product_id").agg(
        F.min_by("valid_from", F.struct("received_at", "request_id")).alias("__first"))
    old = fares.join(F.broadcast(first), on="product_id", how="left").select(
        "fare_id", "product_id", "price", "valid_from",
        F.when(F.col("valid_to").isNull() & F.col("__first").isNotNull(), F.date_sub("__first", 1))
        .otherwise(F.col("valid_to")).alias("valid_to"),
    )
    hist = old.unionByName(new.select("fare_id", "product_id", "price", "valid_from", "valid_to"))
    return hist.withColumn("inverted", F.coalesce(F.col("valid_to") < F.col("valid_from"), F.lit(False)))


def _hhmmss(raw: Column) -> Column:
    return F.when(raw.rlike(r"^[0-9]{2}:[0-9]{2}\z"), F.concat(raw, F.lit(":00"))).otherwise(raw)


def line_changes(api_requests: DataFrame, accounts: DataFrame, lines: DataFrame) -> DataFrame:
    reqs = _admin(route_requests(api_requests, prefix="PUT /line_operation/"), accounts)
    body = F.col("body")
    reqs = reqs.withColumn("__l", F.substring_index(F.col("route"), "/line_operation/", -1))
    reqs = known_line(reqs, lines, raw_col="__l")
    end_key = F.when(json_has_key(body, "end_time"), json_text(body, "end_time")).otherwise(json_text(body, "end time"))
    present = (
        json_has_key(body, "start_time") & (json_has_key(body, "end_time") | json_has_key(body, "end time"))
        & json_has_key(body, "frequency_minutes") & json_has_key(body, "vehicle_capacity")
    )
    reason = (
        F.when(F.col("admin_level").isNull(), F.lit("forbidden"))
        .when(~json_is_object(body), F.lit("bad_json"))
        .when(~present, F.lit("missing_fields"))
        .when(F.col("line_id").isNull(), F.lit("unknown_line"))
        .otherwise(F.lit("applied"))
    )
    return reqs.select(
        "request_id", "account_id", "received_at", "line_id",
        _hhmmss(json_text(body, "start_time")).alias("start_time"),
        _hhmmss(end_key).alias("end_time"),
        F.expr("try_cast(get_json_object(body, '$.frequency_minutes') as int)").alias("frequency_min"),
        F.expr("try_cast(get_json_object(body, '$.vehicle_capacity') as int)").alias("capacity"),
        reason.alias("reason"),
    )


def apply_line_changes(changes: DataFrame, lines: DataFrame) -> DataFrame:
    applied = changes.where(F.col("reason") == "applied")
    ordk = F.struct("received_at", "request_id")
    last = applied.groupBy("line_id").agg(
        F.max_by(F.struct("start_time", "end_time", "frequency_min", "capacity"), ordk).alias("__c")
    )
    j = lines.join(F.broadcast(last), on="line_id", how="left")
    changed = F.col("__c").isNotNull()
    return j.select(
        "line_id",
        F.when(changed, F.col("__c.start_time")).otherwise(F.col("start_time")).alias("start_time"),
        F.when(changed, F.col("__c.end_time")).otherwise(F.col("end_time")).alias("end_time"),
        F.when(changed, F.col("__c.frequency_min")).otherwise(F.col("frequency_min")).cast("int").alias("frequency_min"),
        F.when(changed, F.col("__c.capacity")).otherwise(F.col("capacity")).cast("int").alias("capacity"),
        changed.alias("changed"),
    )


# ---------------------------------------------------------------------------------
# Checked appends
# ---------------------------------------------------------------------------------


def check_appends(new: dict[str, DataFrame], accounts: DataFrame, lines: DataFrame, fares: DataFrame) -> dict[str, DataFrame]:
    """The distinct new rows of promotions, tickets, wallet_moves and gate_taps, each with
    ``reason``: the first reference or range rule that it breaks, NULL if it may be appended.

    Customers are accounts with a tax number, products those with a fare. A NULL line or
    product refers to nothing and passes; a tap needs a ticket that is appended itself."""
    customers = accounts.where("tax_no IS NOT NULL").select("user_id")
    products, line_ids = fares.select("product_id"), lines.select("line_id")

    def marked(df: DataFrame, column: str, known: DataFrame) -> DataFrame:
        """Add ``no_<column>``: whether the value is set but unknown."""
        ids = known.select(F.col(known.columns[0]).alias(column)).distinct().withColumn("__known", F.lit(True))
        return df.join(ids, column, "left").withColumn(
            f"no_{column}", F.col(column).isNotNull() & F.col("__known").isNull()).drop("__known")

    def judged(name: str, references: dict[str, DataFrame], rules: list[tuple[Column | str, str]]) -> DataFrame:
        df = new[name].distinct()
        columns = df.columns
        for column, known in references.items():
            df = marked(df, column, known)
        reason = F.lit(None).cast("string")
        for broken, label in reversed(rules):
            reason = F.when(F.expr(broken) if isinstance(broken, str) else broken, F.lit(label)).otherwise(reason)
        return df.select(*columns, reason.alias("reason"))

    out = {
        "promotions": judged("promotions", {"line_id": line_ids, "product_id": products}, [
            ("discount_pct NOT BETWEEN 0 AND 100", "bad_discount"), ("no_line_id", "unknown_line"),
            ("no_product_id", "unknown_product")]),
        "tickets": judged("tickets", {"customer_id": customers, "product_id": products, "line_id": line_ids}, [
            ("no_customer_id", "unknown_customer"), ("no_product_id", "unknown_product"),
            ("no_line_id", "unknown_line"), ("paid < 0", "bad_price")]),
        "wallet_moves": judged("wallet_moves", {"customer_id": customers}, [("no_customer_id", "unknown_customer")]),
    }
    sold = out["tickets"].where("reason IS NULL").select("ticket_id")
    stations = line_stops(lines).select("station_id")
    out["gate_taps"] = judged("gate_taps", {"ticket_id": sold, "station_id": stations}, [
        ("no_ticket_id", "unknown_ticket"), ("no_station_id", "unknown_station")])
    return out

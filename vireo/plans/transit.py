"""Metro ticketing jobs over a folder of tables.

Each function takes a session and the folder holding the tables and returns a DataFrame.
Jobs that write tables put them in ``out_dir``, where none of these may exist yet, or in a new
folder on shared storage. All but the account deletion return rows read back from them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vireo.operators import timetable as TT
from vireo.operators import transit as X
from vireo.session import cut_lineage, scratch_path
from vireo.sources.tables import read_table, write_split

DEFAULT_SPEND_AS_OF = "2026-09-01 00:00:00"
DEFAULT_DEPARTURES_AS_OF = "2026-03-02 07:00:00"
DEFAULT_DELETE_IDS = (1, 7, 42, 999_999_999)


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


def purchase_request_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    reqs = X.route_requests(_t(spark, tables_dir, "api_requests"), route="POST /purchase")
    return X.parse_purchase(reqs).select("request_id", "line_raw", "product_raw", "travel_date", "reason")


def product_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    reqs = X.route_requests(_t(spark, tables_dir, "api_requests"), route="POST /purchase")
    parsed = X.parse_purchase(reqs).where(F.col("product_raw").isNotNull())
    prods = X.products(_t(spark, tables_dir, "fares"))
    return X.resolve_product(parsed, "product_raw", prods).select("request_id", "product_raw", "product_id")


def _resolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    reqs = X.route_requests(_t(spark, tables_dir, "api_requests"), route="POST /purchase")
    prods = X.products(_t(spark, tables_dir, "fares"))
    return X.resolve_product(X.parse_purchase(reqs), "product_raw", prods)


def fare_on_travel_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _resolved(spark, tables_dir).where(F.col("travel_date").isNotNull() & F.col("product_id").isNotNull())
    return X.fare_as_of(r, _t(spark, tables_dir, "fares")).select(
        "request_id", "product_id", "travel_date", "fare_id", "price"
    )


def best_promotion(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = X.known_line(_resolved(spark, tables_dir), _t(spark, tables_dir, "metro_lines"))
    r = r.where(F.col("travel_date").isNotNull() & F.col("product_id").isNotNull() & F.col("line_id").isNotNull())
    return X.best_promotion(r, _t(spark, tables_dir, "promotions")).select("request_id", "promotion_id", "discount_pct")


def ticket_validity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.ticket_validity_check(_t(spark, tables_dir, "tickets"), _t(spark, tables_dir, "fares"))


def ticket_purchase_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Price every purchase request and issue a ticket or a reason for the rejection.

    Writes ``purchases`` (one folder per status: issued tickets, and rejected requests by reason)
    and ``status_counts``."""
    out = out_dir or scratch_path(spark, "ticket-purchase")
    priced = X.price_purchases(
        _t(spark, tables_dir, "api_requests"), _t(spark, tables_dir, "accounts"), _t(spark, tables_dir, "metro_lines"),
        _t(spark, tables_dir, "fares"), _t(spark, tables_dir, "promotions"),
    )
    done = write_split(priced, f"{out}/purchases", "status")
    done.groupBy("status").agg(F.count(F.lit(1)).alias("requests")).write.json(f"{out}/status_counts")
    return done


def tap_eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.tap_eligibility(
        _t(spark, tables_dir, "gate_taps"), _t(spark, tables_dir, "tickets"), _t(spark, tables_dir, "metro_lines")
    ).select("tap_id", "reason")


def tap_nearest_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    elig = X.tap_eligibility(
        _t(spark, tables_dir, "gate_taps"), _t(spark, tables_dir, "tickets"), _t(spark, tables_dir, "metro_lines")
    )
    return X.nearest_trip(elig, _t(spark, tables_dir, "trips"))


def _admitted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.admit_taps(
        _t(spark, tables_dir, "gate_taps"), _t(spark, tables_dir, "tickets"), _t(spark, tables_dir, "metro_lines"),
        _t(spark, tables_dir, "trips"), _t(spark, tables_dir, "fares"),
    )


def tap_admission_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Admit or refuse every gate tap in time order.

    Writes ``taps`` (one folder per status, so refused taps lie by reason), ``validations`` (accepted
    taps with line and customer) and ``status_counts``."""
    out = out_dir or scratch_path(spark, "tap-admission")
    done = write_split(_admitted(spark, tables_dir), f"{out}/taps", "status")
    X.validations(done, _t(spark, tables_dir, "gate_taps"), _t(spark, tables_dir, "trips"),
                  _t(spark, tables_dir, "tickets")).write.parquet(f"{out}/validations")
    done.groupBy("status").agg(F.count(F.lit(1)).alias("taps")).write.json(f"{out}/status_counts")
    return done


def _validations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.validations(
        _admitted(spark, tables_dir), _t(spark, tables_dir, "gate_taps"), _t(spark, tables_dir, "trips"),
        _t(spark, tables_dir, "tickets"),
    )


def line_hour_demand_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.demand_extremes(_validations(spark, tables_dir))


def line_monthly_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.monthly_customers(_validations(spark, tables_dir))


def next_departures(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_DEPARTURES_AS_OF) -> DataFrame:
    """The next trips and their free seats; only taps of those trips' lines and days are admitted."""
    trips = _t(spark, tables_dir, "trips")
    coming = X.upcoming_trips(trips, as_of)
    taps, tickets, trips = X.on_same_line_days(
        coming, _t(spark, tables_dir, "gate_taps"), _t(spark, tables_dir, "tickets"), trips)
    admitted = X.admit_taps(taps, tickets, _t(spark, tables_dir, "metro_lines"), trips, _t(spark, tables_dir, "fares"))
    return X.next_departures(coming, admitted)


def line_top_spenders(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_SPEND_AS_OF) -> DataFrame:
    return X.top_spenders(_t(spark, tables_dir, "tickets"), _t(spark, tables_dir, "accounts"), as_of)


def wallet_ledger_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay wallet moves, refusing those that would make a balance negative.

    Writes ``moves`` (a folder of accepted and one of refused moves) and the final ``balances``."""
    out = out_dir or scratch_path(spark, "wallet-ledger")
    done = write_split(X.wallet_ledger(_t(spark, tables_dir, "wallet_moves")), f"{out}/moves", "accepted")
    X.final_balances(done).write.parquet(f"{out}/balances")
    return done


def wallet_topup_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply every wallet top-up request to its customer's balance, or refuse it with a reason.

    Writes ``topups`` (one folder per status), the accepted ones as ``wallet_moves``, and the new
    ``balances`` of customers with a request."""
    out = out_dir or scratch_path(spark, "wallet-topup")
    done = write_split(X.wallet_topups(_t(spark, tables_dir, "api_requests"), _t(spark, tables_dir, "accounts")),
                       f"{out}/topups", "status")
    done.where("status = 'accepted'").select(
        F.col("request_id").alias("move_id"), F.col("account_id").alias("customer_id"), "amount", F.lit("topup").alias("kind"),
        F.col("received_at").alias("moved_at")).write.parquet(f"{out}/wallet_moves")
    done.where("status <> 'not_customer'").groupBy(F.col("account_id").alias("customer_id")).agg(
        F.max_by("balance_after", F.struct("received_at", "request_id")).alias("balance")).write.parquet(f"{out}/balances")
    return done.drop("received_at")


def account_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.account_roles(_t(spark, tables_dir, "accounts"))


def account_registration(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay sign-ups in order and refuse those that reuse a taken email, tax number or phone.

    Writes ``registrations`` (one folder per reason) and the rows of ``accepted_accounts``."""
    out = out_dir or scratch_path(spark, "account-registration")
    accounts = _t(spark, tables_dir, "accounts")
    done = write_split(X.register_accounts(accounts), f"{out}/registrations", "reason")
    accounts.join(done.where("reason = 'accepted'"), "user_id", "left_semi").write.parquet(f"{out}/accepted_accounts")
    return done


def metro_constraint_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ["accounts", "tickets", "gate_taps", "wallet_moves", "trips", "fares", "promotions", "metro_lines"]
    return X.constraint_audit({n: _t(spark, tables_dir, n) for n in names})


def account_cascade_delete(spark: SparkSession, tables_dir: str, ids: Sequence[int] = DEFAULT_DELETE_IDS,
                           out_dir: str | None = None) -> DataFrame:
    """Remove accounts and what hangs off them; gives the rows removed per listed id.

    Writes what remains of ``accounts``, ``tickets``, ``gate_taps`` and ``wallet_moves``."""
    out = out_dir or scratch_path(spark, "account-delete")
    report, remaining = X.cascade_delete(
        spark, ids, _t(spark, tables_dir, "accounts"), _t(spark, tables_dir, "tickets"),
        _t(spark, tables_dir, "gate_taps"), _t(spark, tables_dir, "wallet_moves"),
    )
    for name, rows in remaining.items():
        rows.write.parquet(f"{out}/{name}")
    return report


def fare_change_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply fare change requests to the price history.

    Writes the new ``fare_history`` and ``rejected_changes`` with their reason."""
    out = out_dir or scratch_path(spark, "fare-change")
    fares = _t(spark, tables_dir, "fares")
    changes = X.fare_changes(_t(spark, tables_dir, "api_requests"), _t(spark, tables_dir, "accounts"), fares)
    X.apply_fare_changes(changes, fares).write.parquet(f"{out}/fare_history")
    changes.where("reason <> 'applied'").write.parquet(f"{out}/rejected_changes")
    return spark.read.parquet(f"{out}/fare_history")


def line_settings_update_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply line operation changes; the last one of each line wins.

    Writes the new ``line_settings`` and ``rejected_changes`` with their reason."""
    out = out_dir or scratch_path(spark, "line-settings")
    lines = _t(spark, tables_dir, "metro_lines")
    changes = X.line_changes(_t(spark, tables_dir, "api_requests"), _t(spark, tables_dir, "accounts"), lines)
    X.apply_line_changes(changes, lines).write.parquet(f"{out}/line_settings")
    changes.where("reason <> 'applied'").write.parquet(f"{out}/rejected_changes")
    return spark.read.parquet(f"{out}/line_settings")


def timetable_rebuild_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Work out which departures to add, cancel or keep so that each day follows the line settings in force.

    Writes ``plan`` (one folder per action), the new ``timetable`` and the ``cancelled_trips``."""
    out = out_dir or scratch_path(spark, "timetable")
    trips, lines = _t(spark, tables_dir, "trips"), _t(spark, tables_dir, "metro_lines")
    changes = X.line_changes(_t(spark, tables_dir, "api_requests"), _t(spark, tables_dir, "accounts"), lines)
    done = write_split(TT.rebuild_timetable(trips, changes, lines), f"{out}/plan", "action")
    done.where("action <> 'cancel'").drop("action").write.parquet(f"{out}/timetable")
    trips.join(done.where("action = 'cancel'"), "trip_id", "left_semi").write.parquet(f"{out}/cancelled_trips")
    return done


def customer_journeys(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Join each customer's accepted taps into journeys.

    Writes the ``journeys``, and as ``station_pairs`` how many lead from one first to one last station."""
    out = out_dir or scratch_path(spark, "journeys")
    TT.journeys(_validations(spark, tables_dir)).write.parquet(f"{out}/journeys")
    done = spark.read.parquet(f"{out}/journeys")
    done.groupBy("first_station", "last_station").agg(F.count("*").alias("journeys")).write.parquet(f"{out}/station_pairs")
    return done


def ticketing_append_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append new ticketing rows under the schema's rules; gives the refused ones.

    The appended rows of each table, and all refused rows with their reason, are written to a new
    folder on shared storage."""
    names = ("promotions", "tickets", "wallet_moves", "gate_taps")
    new = {n: read_table(spark, tables_dir, n) for n in names}
    judged = X.check_appends(new, *(read_table(spark, tables_dir, n) for n in ("accounts", "metro_lines", "fares")))
    out = scratch_path(spark, "ticketing-append")
    for name, rows in judged.items():
        rows = cut_lineage(rows)
        rows.where("reason IS NULL").drop("reason").write.parquet(f"{out}/{name}")
        refused = rows.where("reason IS NOT NULL")
        refused.select(F.lit(name).alias("table_name"), F.col(rows.columns[0]).alias("row_id"), "reason").write.mode(
            "append").parquet(f"{out}/refused")
    return spark.read.parquet(f"{out}/refused")


# Reference SQL (DuckDB dialect), written independently of the DataFrame code above.

TICKETING_APPEND_JOB_SQL = """
WITH c AS (SELECT user_id FROM accounts WHERE tax_no IS NOT NULL),
p AS (SELECT DISTINCT * FROM promotions), t AS (SELECT DISTINCT * FROM tickets),
w AS (SELECT DISTINCT * FROM wallet_moves), g AS (SELECT DISTINCT * FROM gate_taps),
s AS (SELECT unnest(stops).station_id AS station_id FROM metro_lines),
tr AS (
  SELECT ticket_id, CASE WHEN customer_id NOT IN (FROM c) THEN 'unknown_customer'
    WHEN product_id NOT IN (SELECT product_id FROM fares) THEN 'unknown_product'
    WHEN line_id NOT IN (SELECT line_id FROM metro_lines) THEN 'unknown_line' WHEN paid < 0 THEN 'bad_price' END AS reason
  FROM t
),
r AS (
  SELECT 'promotions' AS table_name, promotion_id AS row_id,
         CASE WHEN discount_pct NOT BETWEEN 0 AND 100 THEN 'bad_discount'
              WHEN line_id NOT IN (SELECT line_id FROM metro_lines) THEN 'unknown_line'
              WHEN product_id NOT IN (SELECT product_id FROM fares) THEN 'unknown_product' END AS reason
  FROM p
  UNION ALL SELECT 'tickets', ticket_id, reason FROM tr
  UNION ALL SELECT 'wallet_moves', move_id, CASE WHEN customer_id NOT IN (FROM c) THEN 'unknown_customer' END FROM w
  UNION ALL SELECT 'gate_taps', tap_id, CASE WHEN ticket_id NOT IN (SELECT ticket_id FROM tr WHERE reason IS NULL) THEN 'unknown_ticket'
                                             WHEN station_id NOT IN (FROM s) THEN 'unknown_station' END FROM g
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

_PURCHASES_SQL = r"""
WITH req AS (SELECT DISTINCT * FROM api_requests WHERE route = 'POST /purchase'),
safe AS (
  SELECT request_id, account_id,
         CASE WHEN json_valid(body) THEN body ELSE '0' END AS jb
  FROM req
),
parsed AS (
  SELECT request_id, account_id, json_type(jb) = 'OBJECT' AS is_obj,
         CASE WHEN json_type(jb) = 'OBJECT' THEN jb ELSE '{}' END AS body
  FROM safe
),
keyed AS (SELECT *, json_keys(body) AS keys FROM parsed),
fields AS (
  SELECT request_id, account_id, is_obj,
         body ->> '$.line_id' AS line_raw,
         body ->> '$.product_type' AS product_raw,
         body ->> '$.travel_date' AS date_raw,
         coalesce(list_contains(keys, 'line_id') AND list_contains(keys, 'product_type')
                  AND list_contains(keys, 'travel_date'), false) AS present
  FROM keyed
),
typed AS (
  SELECT *, CASE WHEN regexp_full_match(date_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN try_strptime(date_raw, '%Y-%m-%d')::DATE END AS travel_date
  FROM fields
)
SELECT request_id, account_id, line_raw, product_raw, travel_date,
       CASE WHEN NOT is_obj THEN 'bad_json' WHEN NOT present THEN 'missing_fields'
            WHEN travel_date IS NULL THEN 'bad_date' ELSE 'ok' END AS reason
FROM typed
"""

PURCHASE_REQUEST_PARSE_SQL = f"SELECT request_id, line_raw, product_raw, travel_date, reason FROM ({_PURCHASES_SQL})"

_ALIAS_CASE = "CASE norm " + " ".join(
    f"WHEN '{k}' THEN '{v}'" for k, v in X.PRODUCT_ALIASES.items()
) + " ELSE norm END"

_RESOLVED_SQL = f"""
WITH p AS ({_PURCHASES_SQL}),
prods AS (SELECT DISTINCT product_id, product_name, category FROM fares),
n AS (SELECT *, replace(replace(lower(regexp_replace(product_raw, '^[\\s]+|[\\s]+$', '', 'g')), '-', '_'), ' ', '_') AS norm
      FROM p),
a AS (SELECT *, {_ALIAS_CASE} AS key FROM n)
SELECT a.*,
       CASE WHEN regexp_full_match(product_raw, '[0-9]+')
            THEN (SELECT product_id FROM prods WHERE product_id = TRY_CAST(a.product_raw AS BIGINT))
            ELSE (SELECT min(product_id) FROM prods
                  WHERE lower(replace(product_name, ' ', '_')) = a.key OR lower(replace(category, ' ', '_')) = a.key)
       END AS product_id
FROM a
"""

PRODUCT_RESOLUTION_SQL = f"SELECT request_id, product_raw, product_id FROM ({_RESOLVED_SQL}) WHERE product_raw IS NOT NULL"

FARE_ON_TRAVEL_DATE_SQL = f"""
WITH r AS (SELECT * FROM ({_RESOLVED_SQL}) WHERE travel_date IS NOT NULL AND product_id IS NOT NULL)
SELECT r.request_id, r.product_id, r.travel_date,
       (SELECT f.fare_id FROM fares f WHERE f.product_id = r.product_id AND f.valid_from <= r.travel_date
          AND (f.valid_to IS NULL OR f.valid_to >= r.travel_date)
        ORDER BY f.valid_from DESC, f.fare_id DESC LIMIT 1) AS fare_id,
       (SELECT f.price FROM fares f WHERE f.product_id = r.product_id AND f.valid_from <= r.travel_date
          AND (f.valid_to IS NULL OR f.valid_to >= r.travel_date)
        ORDER BY f.valid_from DESC, f.fare_id DESC LIMIT 1) AS price
FROM r
"""

_PRICED_SQL = f"""
WITH r AS (
  SELECT x.*, l.line_id
  FROM ({_RESOLVED_SQL}) x
  LEFT JOIN metro_lines l
    ON regexp_full_match(x.line_raw, '[0-9]+') AND l.line_id = TRY_CAST(x.line_raw AS BIGINT)
),
f AS (
  SELECT r.*,
         (SELECT f.fare_id FROM fares f WHERE f.product_id = r.product_id AND f.valid_from <= r.travel_date
            AND (f.valid_to IS NULL OR f.valid_to >= r.travel_date)
          ORDER BY f.valid_from DESC, f.fare_id DESC LIMIT 1) AS fare_id
  FROM r
),
pr AS (
  SELECT f.*, fa.price AS fare,
         (SELECT p.promotion_id FROM promotions p
           WHERE p.line_id = f.line_id AND p.product_id = f.product_id AND p.discount_pct BETWEEN 0 AND 100
             AND p.starts_on <= f.travel_date AND p.ends_on >= f.travel_date
           ORDER BY p.discount_pct DESC, p.promotion_id LIMIT 1) AS promotion_id
  FROM f LEFT JOIN fares fa ON fa.fare_id = f.fare_id
),
d AS (
  SELECT pr.*, coalesce(p.discount_pct, 0)::DECIMAL(5,2) AS discount_pct,
         (SELECT category FROM fares WHERE fares.product_id = pr.product_id LIMIT 1) AS category
  FROM pr LEFT JOIN promotions p ON p.promotion_id = pr.promotion_id
)
SELECT d.*, (a.user_id IS NOT NULL AND a.tax_no IS NOT NULL) AS is_customer FROM d
LEFT JOIN accounts a ON a.user_id = d.account_id
"""

BEST_PROMOTION_SQL = f"""
SELECT request_id, promotion_id, discount_pct FROM ({_PRICED_SQL})
WHERE travel_date IS NOT NULL AND product_id IS NOT NULL AND line_id IS NOT NULL
"""

TICKET_PURCHASE_JOB_SQL = f"""
WITH s AS (
  SELECT *, CASE WHEN NOT is_customer THEN 'not_customer' WHEN reason <> 'ok' THEN reason
                 WHEN line_id IS NULL THEN 'unknown_line' WHEN product_id IS NULL THEN 'unknown_product'
                 WHEN fare_id IS NULL THEN 'no_fare' ELSE 'issued' END AS status
  FROM ({_PRICED_SQL})
)
SELECT request_id, account_id, status, line_id, product_id, travel_date,
       CASE WHEN status = 'issued' THEN fare END AS fare,
       CASE WHEN status = 'issued' THEN discount_pct END AS discount_pct,
       CASE WHEN status = 'issued' THEN round(fare * (1 - discount_pct / 100), 2)::DECIMAL(18,2) END AS price,
       CASE WHEN status = 'issued' THEN
         CASE WHEN category = 'pass' THEN date_trunc('month', travel_date)::TIMESTAMP ELSE travel_date::TIMESTAMP END
       END AS valid_from,
       CASE WHEN status = 'issued' THEN
         CASE WHEN category = 'pass' THEN (date_trunc('month', travel_date) + INTERVAL 1 MONTH)::TIMESTAMP
              ELSE (travel_date + INTERVAL 1 DAY)::TIMESTAMP END
       END AS valid_to
FROM s
"""

TICKET_VALIDITY_CHECK_SQL = """
WITH c AS (SELECT DISTINCT product_id, category FROM fares),
t AS (SELECT t.*, c.category, CAST(coalesce(t.valid_from, t.bought_at) AS DATE) AS day
      FROM tickets t LEFT JOIN c USING (product_id)),
e AS (SELECT *,
        CASE WHEN category = 'pass' THEN date_trunc('month', day)::TIMESTAMP ELSE day::TIMESTAMP END AS expected_from,
        CASE WHEN category = 'pass' THEN (date_trunc('month', day) + INTERVAL 1 MONTH)::TIMESTAMP
             ELSE (day + INTERVAL 1 DAY)::TIMESTAMP END AS expected_to
      FROM t)
SELECT ticket_id, expected_from, expected_to,
       coalesce(valid_from = expected_from AND valid_to = expected_to, false) AS matches
FROM e
"""

_ELIGIBLE_SQL = """
WITH taps AS (SELECT DISTINCT * FROM gate_taps),
stops AS (SELECT DISTINCT line_id, unnest(stops).station_id AS station_id FROM metro_lines),
j AS (
  SELECT g.*, t.ticket_id AS known_ticket, t.customer_id AS owner_id, t.line_id AS ticket_line_id,
         t.product_id, t.valid_from AS t_from, t.valid_to AS t_to
  FROM taps g LEFT JOIN tickets t ON t.ticket_id = g.ticket_id
)
SELECT j.*,
  CASE WHEN known_ticket IS NULL THEN 'unknown_ticket'
       WHEN owner_id <> customer_id THEN 'not_owner'
       WHEN t_from IS NULL OR t_to IS NULL OR NOT (used_at >= t_from AND used_at < t_to) THEN 'not_valid'
       WHEN NOT EXISTS (SELECT 1 FROM stops s WHERE s.line_id = j.ticket_line_id AND s.station_id = j.station_id)
         THEN 'wrong_station'
       ELSE 'ok' END AS reason
FROM j
"""

TAP_ELIGIBILITY_SQL = f"SELECT tap_id, reason FROM ({_ELIGIBLE_SQL})"

TAP_NEAREST_TRIP_SQL = f"""
WITH ok AS (SELECT * FROM ({_ELIGIBLE_SQL}) WHERE reason = 'ok'),
c AS (
  SELECT ok.tap_id, tr.trip_id, tr.departs_at,
         abs(epoch_us(tr.departs_at) - epoch_us(ok.used_at)) AS gap,
         row_number() OVER (PARTITION BY ok.tap_id
                            ORDER BY abs(epoch_us(tr.departs_at) - epoch_us(ok.used_at)), tr.departs_at, tr.trip_id) AS rn
  FROM ok JOIN trips tr
    ON tr.line_id = ok.ticket_line_id AND CAST(tr.departs_at AS DATE) = CAST(ok.used_at AS DATE)
   AND tr.departs_at BETWEEN ok.used_at - INTERVAL 30 MINUTE AND ok.used_at + INTERVAL 60 MINUTE
)
SELECT ok.tap_id, c.trip_id, c.gap / 1e6 AS gap_seconds
FROM ok LEFT JOIN c ON c.tap_id = ok.tap_id AND c.rn = 1
"""

LINE_TOP_SPENDERS_SQL = """
WITH s AS (
  SELECT line_id, customer_id, sum(paid)::DECIMAL(18,2) AS spent FROM tickets
  WHERE bought_at >= TIMESTAMP '2026-09-01 00:00:00' - INTERVAL 30 DAY AND line_id IS NOT NULL
  GROUP BY line_id, customer_id
)
SELECT s.line_id, s.customer_id, a.full_name AS customer_name, s.spent
FROM s JOIN accounts a ON a.user_id = s.customer_id
WHERE s.spent = (SELECT max(spent) FROM s s2 WHERE s2.line_id = s.line_id)
"""

ACCOUNT_ROLES_SQL = """
SELECT user_id, CASE WHEN admin_level = 'super_admin' THEN 'super_admin' WHEN admin_level = 'admin' THEN 'admin'
                     WHEN tax_no IS NOT NULL THEN 'customer' ELSE 'unknown' END AS role
FROM accounts
"""

METRO_CONSTRAINT_AUDIT_SQL = """
WITH stations AS (SELECT DISTINCT unnest(stops).station_id AS station_id FROM metro_lines)
SELECT 'accounts' AS table_name, 'pk' AS rule, (SELECT count(*) FROM (SELECT user_id FROM accounts GROUP BY 1 HAVING count(*) > 1))::BIGINT AS violations
UNION ALL SELECT 'tickets', 'pk', (SELECT count(*) FROM (SELECT ticket_id FROM tickets GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'gate_taps', 'pk', (SELECT count(*) FROM (SELECT tap_id FROM gate_taps GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'wallet_moves', 'pk', (SELECT count(*) FROM (SELECT move_id FROM wallet_moves GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'trips', 'pk', (SELECT count(*) FROM (SELECT trip_id FROM trips GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'fares', 'pk', (SELECT count(*) FROM (SELECT fare_id FROM fares GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'promotions', 'pk', (SELECT count(*) FROM (SELECT promotion_id FROM promotions GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'metro_lines', 'pk', (SELECT count(*) FROM (SELECT line_id FROM metro_lines GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'accounts', 'unique_email', (SELECT count(*) FROM (SELECT email FROM accounts WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'accounts', 'unique_username', (SELECT count(*) FROM (SELECT username FROM accounts WHERE username IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'accounts', 'unique_tax_no', (SELECT count(*) FROM (SELECT tax_no FROM accounts WHERE tax_no IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'accounts', 'unique_phone', (SELECT count(*) FROM (SELECT phone FROM accounts WHERE phone IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'tickets', 'fk_customer', (SELECT count(*) FROM tickets WHERE customer_id NOT IN (SELECT user_id FROM accounts))
UNION ALL SELECT 'gate_taps', 'fk_customer', (SELECT count(*) FROM gate_taps WHERE customer_id NOT IN (SELECT user_id FROM accounts))
UNION ALL SELECT 'wallet_moves', 'fk_customer', (SELECT count(*) FROM wallet_moves WHERE customer_id NOT IN (SELECT user_id FROM accounts))
UNION ALL SELECT 'tickets', 'fk_product', (SELECT count(*) FROM tickets WHERE product_id NOT IN (SELECT product_id FROM fares))
UNION ALL SELECT 'tickets', 'fk_line', (SELECT count(*) FROM tickets WHERE line_id IS NOT NULL AND line_id NOT IN (SELECT line_id FROM metro_lines))
UNION ALL SELECT 'gate_taps', 'fk_ticket', (SELECT count(*) FROM gate_taps WHERE ticket_id NOT IN (SELECT ticket_id FROM tickets))
UNION ALL SELECT 'gate_taps', 'fk_station', (SELECT count(*) FROM gate_taps WHERE station_id NOT IN (SELECT station_id FROM stations))
UNION ALL SELECT 'trips', 'fk_line', (SELECT count(*) FROM trips WHERE line_id NOT IN (SELECT line_id FROM metro_lines))
UNION ALL SELECT 'accounts', 'check_nonnegative', (SELECT count(*) FROM accounts WHERE balance < 0)
UNION ALL SELECT 'tickets', 'check_nonnegative', (SELECT count(*) FROM tickets WHERE paid < 0)
UNION ALL SELECT 'fares', 'check_nonnegative', (SELECT count(*) FROM fares WHERE price < 0)
UNION ALL SELECT 'promotions', 'check_discount', (SELECT count(*) FROM promotions WHERE discount_pct NOT BETWEEN 0 AND 100)
"""

ACCOUNT_CASCADE_DELETE_SQL = """
WITH ids(user_id) AS (VALUES (1), (7), (42), (999999999)),
gone_tickets AS (SELECT t.ticket_id, t.customer_id AS owner FROM tickets t WHERE t.customer_id IN (SELECT user_id FROM ids))
SELECT i.user_id::BIGINT AS user_id,
       EXISTS (SELECT 1 FROM accounts a WHERE a.user_id = i.user_id) AS known,
       (SELECT count(*) FROM tickets t WHERE t.customer_id = i.user_id)::BIGINT AS tickets_removed,
       (SELECT count(*) FROM gate_taps g WHERE g.customer_id = i.user_id
          OR g.ticket_id IN (SELECT ticket_id FROM gone_tickets WHERE owner = i.user_id))::BIGINT AS taps_removed,
       (SELECT count(*) FROM wallet_moves m WHERE m.customer_id = i.user_id)::BIGINT AS moves_removed
FROM ids i
"""

_LINE_CHANGES_SQL = r"""
WITH req AS (SELECT DISTINCT * FROM api_requests WHERE starts_with(route, 'PUT /line_operation/')),
j AS (
  SELECT r.*, a.admin_level,
         CASE WHEN json_valid(r.body) AND json_type(CASE WHEN json_valid(r.body) THEN r.body ELSE '0' END) = 'OBJECT'
              THEN r.body ELSE '{}' END AS jb,
         json_valid(r.body) AND json_type(CASE WHEN json_valid(r.body) THEN r.body ELSE '0' END) = 'OBJECT' AS is_obj,
         l.line_id
  FROM req r LEFT JOIN accounts a ON a.user_id = r.account_id
  LEFT JOIN metro_lines l ON regexp_full_match(split_part(r.route, '/line_operation/', 2), '[0-9]+')
        AND l.line_id = TRY_CAST(split_part(r.route, '/line_operation/', 2) AS BIGINT)
),
k AS (SELECT *, json_keys(jb) AS keys FROM j),
c AS (
  SELECT *,
    CASE WHEN admin_level IS NULL THEN 'forbidden' WHEN NOT is_obj THEN 'bad_json'
         WHEN NOT (list_contains(keys, 'start_time') AND (list_contains(keys, 'end_time') OR list_contains(keys, 'end time'))
                   AND list_contains(keys, 'frequency_minutes') AND list_contains(keys, 'vehicle_capacity'))
           THEN 'missing_fields'
         WHEN line_id IS NULL THEN 'unknown_line' ELSE 'applied' END AS reason,
    jb ->> '$.start_time' AS st,
    CASE WHEN list_contains(keys, 'end_time') THEN jb ->> '$.end_time' ELSE jb ->> '$."end time"' END AS et,
    TRY_CAST(jb ->> '$.frequency_minutes' AS INTEGER) AS fm,
    TRY_CAST(jb ->> '$.vehicle_capacity' AS INTEGER) AS cap
  FROM k
)
"""

LINE_SETTINGS_UPDATE_JOB_SQL = _LINE_CHANGES_SQL + r""",
last AS (
  SELECT line_id, st, et, fm, cap,
         row_number() OVER (PARTITION BY line_id ORDER BY received_at DESC, request_id DESC) AS rn
  FROM c WHERE reason = 'applied'
)
SELECT l.line_id,
  CASE WHEN x.line_id IS NULL THEN l.start_time
       WHEN regexp_full_match(x.st, '[0-9]{2}:[0-9]{2}') THEN x.st || ':00' ELSE x.st END AS start_time,
  CASE WHEN x.line_id IS NULL THEN l.end_time
       WHEN regexp_full_match(x.et, '[0-9]{2}:[0-9]{2}') THEN x.et || ':00' ELSE x.et END AS end_time,
  CASE WHEN x.line_id IS NULL THEN l.frequency_min ELSE x.fm END AS frequency_min,
  CASE WHEN x.line_id IS NULL THEN l.capacity ELSE x.cap END AS capacity,
  x.line_id IS NOT NULL AS changed
FROM metro_lines l LEFT JOIN (SELECT * FROM last WHERE rn = 1) x ON x.line_id = l.line_id
"""

TIMETABLE_REBUILD_JOB_SQL = _LINE_CHANGES_SQL + r""",
days AS (SELECT unnest(generate_series(min(departs_at)::DATE, max(departs_at)::DATE, INTERVAL 1 DAY))::DATE AS day FROM trips),
s AS (SELECT l.line_id, d.day, coalesce((
        SELECT {'a': CASE WHEN length(st) = 5 THEN st || ':00' ELSE st END, 'b': CASE WHEN length(et) = 5 THEN et || ':00' ELSE et END, 'f': fm, 'c': cap}
        FROM c WHERE c.reason = 'applied' AND c.line_id = l.line_id AND c.received_at <= d.day::TIMESTAMP
        ORDER BY received_at DESC, request_id DESC LIMIT 1),
        {'a': l.start_time, 'b': l.end_time, 'f': l.frequency_min, 'c': l.capacity}) AS x
      FROM metro_lines l, days d),
w AS (SELECT line_id, unnest(generate_series(day + x.a::TIME, day + x.b::TIME, to_minutes(x.f))) AS departs_at, x.c AS capacity FROM s
      WHERE x.f > 0 AND regexp_full_match(x.a, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
        AND regexp_full_match(x.b, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') AND x.a <= x.b)
SELECT line_id, departs_at, trip_id, CASE WHEN (line_id, departs_at) IN (SELECT (line_id, departs_at) FROM w)
    AND trip_id = min(trip_id) OVER (PARTITION BY line_id, departs_at) THEN 'keep' ELSE 'cancel' END AS action, capacity
FROM trips
UNION ALL SELECT line_id, departs_at, NULL, 'add', capacity FROM w WHERE (line_id, departs_at) NOT IN (SELECT (line_id, departs_at) FROM trips)
"""

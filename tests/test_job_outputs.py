"""Tables that the jobs write: kept and refused rows make up the input, and counts add up."""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.support import duck, tables_dir
from vireo.operators.registry import read_fields
from vireo.plans import registry, sensors, transit


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return tables_dir(request.param)


def one(con, sql):
    return con.execute(sql).fetchone()[0]


def test_clean_samples_and_rejects(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    kept = sensors.sensor_clean_job(spark, folder, out).count()
    rejected = spark.read.parquet(f"{out}/samples_rejected")
    assert kept + rejected.count() == one(duck(folder), "SELECT count(*) FROM sensor_samples")
    counts = {r.reason: r["rows"] for r in spark.read.json(f"{out}/rejection_counts").collect()}
    assert counts == {r.reason: r["count"] for r in rejected.groupBy("reason").count().collect()}


def test_purchases_by_status(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    rows = transit.ticket_purchase_job(spark, folder, out).collect()
    assert len(rows) == one(duck(folder), "SELECT count(DISTINCT request_id) FROM api_requests WHERE route = 'POST /purchase'")
    issued = spark.read.parquet(f"{out}/purchases/status=issued")
    assert issued.count() == sum(r.status == "issued" for r in rows) and issued.where("price IS NULL").isEmpty()
    assert sum(r.requests for r in spark.read.json(f"{out}/status_counts").collect()) == len(rows)


def test_taps_and_validations(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    rows = transit.tap_admission_job(spark, folder, out).collect()
    assert len(rows) == one(duck(folder), "SELECT count(DISTINCT tap_id) FROM gate_taps")
    accepted = {(r.tap_id, r.trip_id) for r in rows if r.status == "accepted"}
    assert {(r.tap_id, r.trip_id) for r in spark.read.parquet(f"{out}/validations").collect()} == accepted
    assert sum(r.taps for r in spark.read.json(f"{out}/status_counts").collect()) == len(rows)


def test_wallet_moves_and_balances(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    rows = transit.wallet_ledger_job(spark, folder, out).collect()
    last = {r.customer_id: r.balance_after for r in sorted(rows, key=lambda r: r.move_id)}
    assert {r.customer_id: r.balance for r in spark.read.parquet(f"{out}/balances").collect()} == last
    assert spark.read.parquet(f"{out}/moves/accepted=true").count() == sum(r.accepted for r in rows)


def test_accepted_and_refused_accounts(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    rows = transit.account_registration(spark, folder, out).collect()
    accepted = {r.user_id for r in spark.read.parquet(f"{out}/accepted_accounts").collect()}
    assert accepted == {r.user_id for r in rows if r.reason == "accepted"}


def test_accounts_removed_with_dependants(spark, folder, tmp_path):
    out, ids = str(tmp_path / "out"), (1, 7, 42, 999_999_999)
    report = transit.account_cascade_delete(spark, folder, ids, out).collect()
    con = duck(folder)
    for table, removed in (("accounts", "known"), ("tickets", "tickets_removed"), ("wallet_moves", "moves_removed")):
        left = spark.read.parquet(f"{out}/{table}").count()
        assert left + sum(r[removed] for r in report) == one(con, f"SELECT count(*) FROM {table}")
    taps = spark.read.parquet(f"{out}/gate_taps")
    assert taps.where(f"customer_id IN {ids}").isEmpty()


@pytest.mark.parametrize("job, route, rejected", [
    (transit.fare_change_job, "PUT /fares/", "fare_history"),
    (transit.line_settings_update_job, "PUT /line_operation/", "line_settings")])
def test_rejected_changes(spark, folder, tmp_path, job, route, rejected):
    out = str(tmp_path / "out")
    result = job(spark, folder, out_dir=out)
    assert result.count() == spark.read.parquet(f"{out}/{rejected}").count() > 0
    refused = {r.request_id: r.reason for r in spark.read.parquet(f"{out}/rejected_changes").collect()}
    barred = {r[0] for r in duck(folder).execute(
        "SELECT request_id FROM api_requests LEFT JOIN accounts ON user_id = account_id "
        "WHERE starts_with(route, ?) AND admin_level IS NULL", [route]).fetchall()}
    assert {i for i, reason in refused.items() if reason == "forbidden"} == barred


def test_quarantined_records(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    rows = registry.patient_record_quarantine(spark, folder, out).collect()
    assert spark.read.parquet(f"{out}/records/valid=true").count() == sum(r.valid for r in rows)
    counts = {r.rule: r.records for r in spark.read.json(f"{out}/failures_per_rule").collect()}
    assert sum(counts.values()) == sum(len(r.reasons) for r in rows)


def test_text_export_reads_back(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    blocks = registry.registry_text_export(spark, folder, out).collect()
    for kind in ("patient", "reading"):
        back = read_fields(spark, f"{out}/kind={kind}", list("abcdef")).collect()
        assert sorted("".join(f"{v}\n" for v in r) for r in back) == sorted(b.text for b in blocks if b.kind == kind)


def topups(con):
    """Top-up requests one by one: status, amount and balance of each."""
    balance = {u: b or Decimal(0) for u, b in con.execute(
        "SELECT user_id, balance FROM accounts WHERE tax_no IS NOT NULL "
        "AND coalesce(admin_level, '') NOT IN ('admin', 'super_admin')").fetchall()}
    out = {}
    requests = con.execute(
        "SELECT request_id, account_id, body FROM (SELECT DISTINCT request_id, account_id, body, received_at "
        "FROM api_requests WHERE route = 'POST /wallet/topup') ORDER BY received_at, request_id").fetchall()
    for request, who, body in requests:
        amount = None
        if who not in balance:
            out[request] = ("not_customer", None, None)
            continue
        try:
            fields = json.loads(body or "", parse_float=str, parse_int=str)
        except ValueError:
            fields = None
        if not isinstance(fields, dict):
            status = "bad_json"
        elif "amount" not in fields:
            status = "missing_amount"
        else:
            text = fields["amount"].strip() if isinstance(fields["amount"], str) else ""
            if re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", text) and abs(Decimal(text)) < 10**16:
                amount = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
                status = "accepted" if balance[who] + amount >= 0 else "below_zero"
            else:
                status = "bad_amount"
        if status == "accepted":
            balance[who] += amount
        out[request] = (status, amount, balance[who])
    return out


def test_topups_match_replay(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    rows = transit.wallet_topup_job(spark, folder, out).collect()
    assert {r.request_id: (r.status, r.amount, r.balance_after) for r in rows} == topups(duck(folder))
    assert spark.read.parquet(f"{out}/wallet_moves").count() == sum(r.status == "accepted" for r in rows)

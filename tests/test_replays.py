"""Order-dependent jobs against one-event-at-a-time Python replays of the same rules."""

from __future__ import annotations

import datetime as dt

import pytest

from tests import replay
from tests.support import duck, tables_dir
from vireo.operators.transit import register_accounts
from vireo.plans import transit


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_wallet_ledger_matches_replay(spark, scale):
    folder = tables_dir(scale)
    want = replay.ledger(duck(folder))
    got = {r.move_id: (r.customer_id, r.accepted, r.balance_after)
           for r in transit.wallet_ledger_job(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_account_registration_matches_replay(spark, scale):
    folder = tables_dir(scale)
    want = replay.registration(duck(folder))
    got = {r.user_id: r.reason for r in transit.account_registration(spark, folder).collect()}
    assert got == want


def test_chain_of_sign_ups_is_decided_to_its_end(spark):
    """Made-up accounts, each sharing its phone or email with the next: every second one is refused."""
    rows = [(i, dt.datetime(2026, 1, 1, 0, i), f"e{i // 2}", None, f"p{(i + 1) // 2}") for i in range(9)]
    accounts = spark.createDataFrame(rows, "user_id long, created_at timestamp_ntz, email string, tax_no string, phone string")
    got = {r.user_id: r.reason for r in register_accounts(accounts).collect()}
    assert got == {i: "email_taken" if i % 2 else "accepted" for i in range(9)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tap_admission_matches_replay(spark, scale):
    folder = tables_dir(scale)
    want = replay.admissions(duck(folder))
    got = {r.tap_id: (r.status, r.trip_id) for r in transit.tap_admission_job(spark, folder).collect()}
    assert got == want

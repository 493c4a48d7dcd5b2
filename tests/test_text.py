"""Text helpers and small hand-worked cases of the rules built on them."""

from __future__ import annotations
from vireo.operators import learning, signal, transit
from vireo.sources.tables import SENSOR_CHANNELS


def test_constant_channel_has_no_spread(spark):
    window = spark.createDataFrame([(1, 0, *[[0.1] * 250] * 9)], "recording_id long, window_id long, " + ", ".join(f"{c} array<double>" for c in SENSOR_CHANNELS))
    for r in signal.temporal_features(window).collect():
        assert r.std == 0 and r.autocorr_lag1 == 0 and r["skew"] == 0 and r.kurtosis == 0


def test_chain_of_accounts_is_decided_to_its_end(spark):
    """Each account shares its email with the one before or its phone with the one after."""
    rows = [(i, f"e{i // 2}", None, f"p{(i + 1) // 2}", i) for i in range(9)]
    df = spark.createDataFrame(rows, "user_id long, email string, tax_no string, phone string, created_at long")
    emails, phones, want = set(), set(), {}
    for i, email, _, phone, _ in rows:
        want[i] = "email_taken" if email in emails else "phone_taken" if phone in phones else "accepted"
        if want[i] == "accepted":
            emails.add(email)
            phones.add(phone)
    assert {r.user_id: r.reason for r in transit.register_accounts(df).collect()} == want


def test_no_reference_rows_give_no_neighbours(spark):
    df = spark.createDataFrame([(1, 1, [1.0, 2.0])], "recording_id long, window_id long, features array<double>")
    assert learning.knn_join(df, df.where("false"), 3).count() == 0

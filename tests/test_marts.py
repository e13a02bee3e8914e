"""Funnel, ledger and data-quality operators on small rows built here, including copies, NULLs,
out-of-order rows and planted violations."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bankpulse.operators import funnel, ledger, quality
from bankpulse.sources.tables import SCHEMAS

T = dt.datetime


def _events(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["funnel_events"])


def test_milestones_ignore_copies_and_order(spark):
    rows = [
        (3, 1, "kyc_doc_submitted", T(2025, 1, 3), 2, "passport", "5.2", None),
        (1, 1, "signup_start", T(2025, 1, 1), None, None, None, None),
        (2, 1, "kyc_doc_submitted", T(2025, 1, 2), 1, "national_id", "5.1", None),
        (2, 1, "kyc_doc_submitted", T(2025, 1, 2), 1, "national_id", "5.1", None),  # a copy
        (4, 1, "kyc_doc_submitted", T(2025, 1, 4), 3, "passport", None, None),       # no version
        (5, 1, "kyc_rejected", T(2025, 1, 5), None, "passport", "5.2", "expired_doc"),
        (6, 1, "kyc_approved", T(2025, 1, 6), None, "passport", "5.2", None),
        (7, 2, "signup_start", T(2025, 2, 1), None, None, None, None),
    ]
    got = {r["user_id"]: r for r in funnel.milestones(_events(spark, rows)).collect()}
    u = got[1]
    assert u["n_kyc_attempts"] == 3
    assert u["first_doc_submitted_ts"] == T(2025, 1, 2)
    assert u["app_version"] == "5.2"
    assert u["doc_type"] == "passport"
    assert u["reject_reason"] == "expired_doc"
    assert u["kyc_approved_ts"] == T(2025, 1, 6) and u["kyc_rejected_ts"] == T(2025, 1, 5)
    assert got[2]["n_kyc_attempts"] == 0 and got[2]["app_version"] is None


def test_version_tie_goes_to_larger_event_id(spark):
    rows = [(10, 1, "kyc_doc_submitted", T(2025, 1, 2), 1, "passport", "5.1", None),
            (11, 1, "kyc_doc_submitted", T(2025, 1, 2), 2, "passport", "5.3", None)]
    assert funnel.milestones(_events(spark, rows)).collect()[0]["app_version"] == "5.3"


def _money(spark):
    txns = spark.createDataFrame([
        (1, 1, T(2025, 1, 5), 10.0, "shopping", False),
        (1, 1, T(2025, 1, 5), 10.0, "shopping", False),   # a copy of the row above
        (2, 1, T(2025, 3, 1), 20.0, "travel", True),
        (3, 9, T(2025, 3, 2), 5.0, "other", False),         # a user with no users row
    ], SCHEMAS["card_transactions"])
    topups = spark.createDataFrame([(1, 1, T(2024, 12, 20), 50.0, "card"), (2, 1, T(2025, 2, 1), -5.0, "card")],
                                   SCHEMAS["topups"])
    subs = spark.createDataFrame([(1, T(2025, 2, 1), "plus", 3.99), (1, T(2025, 2, 1), "premium", 7.99)],
                                 SCHEMAS["subscriptions"])
    pays = spark.createDataFrame([(1, T(2025, 1, 6), 10.0, "bonus")], SCHEMAS["incentive_payouts"])
    profile = spark.createDataFrame([(1, "organic", dt.date(2025, 1, 1))],
                                    "user_id bigint, channel string, activation_month date")
    return txns, topups, subs, pays, profile


def test_ledger_months_tenure_and_margin(spark):
    txns, topups, subs, pays, profile = _money(spark)
    rows = {(r["user_id"], r["month"]): r for r in
            ledger.activity_monthly(txns, topups, subs, pays, profile).collect()}
    assert set(rows) == {(1, dt.date(2024, 12, 1)), (1, dt.date(2025, 1, 1)), (1, dt.date(2025, 2, 1)),
                         (1, dt.date(2025, 3, 1)), (9, dt.date(2025, 3, 1))}
    jan = rows[(1, dt.date(2025, 1, 1))]
    assert jan["n_card_txns"] == 1 and jan["card_spend_eur"] == 10.0
    assert jan["contribution_margin_eur"] == pytest.approx(0.002 * 10 + 0.35 - 0.45 - 10.0)
    assert rows[(1, dt.date(2024, 12, 1))]["months_since_activation"] == -1
    feb = rows[(1, dt.date(2025, 2, 1))]
    assert feb["subscription_eur"] == pytest.approx(3.99 + 7.99) and feb["plan"] == "premium"
    assert feb["is_active"] and feb["n_card_txns"] == 0
    mar = rows[(1, dt.date(2025, 3, 1))]
    assert mar["fx_rev_eur"] == pytest.approx(0.007 * 20.0) and mar["months_since_activation"] == 2
    assert rows[(9, dt.date(2025, 3, 1))]["months_since_activation"] is None


def test_checks_catch_planted_rows(spark):
    df = spark.createDataFrame([(1, "a", "ios"), (1, "a", "ios"), (2, None, "Android "), (None, "b", None)],
                               "user_id bigint, channel string, device string")
    assert [r["user_id"] for r in quality.check_unique(df, ["user_id"]).collect()] == [1]
    assert quality.check_not_null(df, "channel").count() == 1
    assert [r["value"] for r in quality.check_values(df, "device", ["ios", "android"]).collect()] == ["Android "]
    parent = spark.createDataFrame([(1,)], "user_id bigint")
    assert [r["user_id"] for r in quality.check_references(df, parent, "user_id").collect()] == [2]
    order = spark.createDataFrame([(1, T(2025, 1, 2), T(2025, 1, 1)), (2, None, T(2025, 1, 1)),
                                   (3, T(2025, 1, 1), T(2025, 1, 1)), (4, None, None)],
                                  "user_id bigint, first_topup_ts timestamp_ntz, activation_ts timestamp_ntz")
    bad = sorted(r["user_id"] for r in quality.check_order(order, "first_topup_ts", "activation_ts").collect())
    assert bad == [1, 2]
    funnel_rows = spark.createDataFrame([(10, 8, 9), (10, 8, 8)], "a bigint, b bigint, c bigint")
    assert quality.check_monotonic(funnel_rows, ["a", "b", "c"]).count() == 1
    subjects = spark.createDataFrame([("treatment",)] * 70 + [("control",)] * 30, "variant string")
    assert quality.check_balance(subjects).count() == 1
    even = spark.createDataFrame([("treatment",)] * 50 + [("control",)] * 50, "variant string")
    assert quality.check_balance(even).count() == 0
    pays = spark.createDataFrame([(1,), (2,), (3,)], "user_id bigint")
    arms = spark.createDataFrame([(1, "treatment"), (2, "control")], "user_id bigint, variant string")
    assert sorted(r["user_id"] for r in quality.check_eligibility(pays, arms).collect()) == [2, 3]
    window = spark.createDataFrame([(T(2025, 9, 30, 23),), (T(2025, 10, 1),), (T(2025, 11, 15),)],
                                   "assigned_ts timestamp_ntz")
    out = quality.check_window(window, "assigned_ts", "2025-10-01", "2025-11-15").select(F.col("assigned_ts"))
    assert sorted(r[0] for r in out.collect()) == [T(2025, 9, 30, 23), T(2025, 11, 15)]

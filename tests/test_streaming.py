"""The milestone stream and the ledger merge on hand-built rows: late rows, copies across
batches, a restart, a replayed batch and an activation that moves."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from bankpulse.operators import funnel
from bankpulse.sources.tables import SCHEMAS
from bankpulse.streaming import ledger_merge
from bankpulse.streaming.ledger_merge import LedgerStore
from bankpulse.streaming.milestones import MILESTONE_COLUMNS, run_milestones

T = dt.datetime


def test_milestones_stream_survives_restart_and_copies(spark):
    root = tempfile.mkdtemp(prefix="bankpulse-ms-")
    first = [(1, 1, "signup_start", T(2025, 1, 1), None, None, None, None),
             (3, 1, "kyc_doc_submitted", T(2025, 1, 3), 1, "passport", "8.1", None),
             (4, 2, "kyc_doc_submitted", T(2025, 1, 9), 1, "national_id", None, None)]
    second = [(3, 1, "kyc_doc_submitted", T(2025, 1, 3), 1, "passport", "8.1", None),   # a copy, later batch
              (2, 1, "kyc_start", T(2025, 1, 2), None, None, None, None),               # arrives late
              (5, 1, "kyc_doc_submitted", T(2025, 1, 4), 2, "passport", "8.2", None),
              (6, 2, "kyc_rejected", T(2025, 1, 10), None, "national_id", None, "expired_doc")]
    spark.createDataFrame(first, SCHEMAS["funnel_events"]).write.parquet(f"{root}/in/b1")
    run_milestones(spark, f"{root}/in/*", f"{root}/table", f"{root}/ckpt")
    spark.createDataFrame(second, SCHEMAS["funnel_events"]).write.parquet(f"{root}/in/b2")
    got = {r["user_id"]: r for r in run_milestones(spark, f"{root}/in/*", f"{root}/table", f"{root}/ckpt").collect()}
    expected = {r["user_id"]: r for r in
                funnel.milestones(spark.createDataFrame(first + second, SCHEMAS["funnel_events"]))
                .select(*MILESTONE_COLUMNS).collect()}
    assert got == expected
    assert got[1]["n_kyc_attempts"] == 2 and got[1]["app_version"] == "8.2"
    assert got[1]["kyc_start_ts"] == T(2025, 1, 2) and got[2]["reject_reason"] == "expired_doc"


def test_ledger_merge_moves_activation_and_ignores_replay(spark):
    root = tempfile.mkdtemp(prefix="bankpulse-lm-")
    users = spark.createDataFrame([(1, T(2024, 12, 1), "organic", "FR", "ios", "25-34")], SCHEMAS["users"])
    events = spark.createDataFrame([(1, 1, "signup_start", T(2024, 12, 1), None, None, None, None)],
                                   SCHEMAS["funnel_events"])
    store = LedgerStore(spark, f"{root}/store", users, events)

    def card(i, ts, amount):
        return (i, 1, ts, amount, "shopping", False)

    b1 = {"card_transactions": spark.createDataFrame([card(1, T(2025, 3, 5), 10.0), card(2, T(2025, 4, 5), 5.0)],
                                                     SCHEMAS["card_transactions"])}
    store.merge("0001", b1)
    months = {r["month"]: r for r in store.table().collect()}
    assert months[dt.date(2025, 3, 1)]["months_since_activation"] == 0
    # A late transaction from January moves the activation: every month of the user is redone.
    b2 = {"card_transactions": spark.createDataFrame([card(3, T(2025, 1, 20), 7.0), card(1, T(2025, 3, 5), 10.0)],
                                                     SCHEMAS["card_transactions"]),
          "topups": spark.createDataFrame([(9, 1, T(2025, 2, 1), 40.0, "card")], SCHEMAS["topups"])}
    store.merge("0002", b2)
    store.merge("0002", b2)
    months = {r["month"]: r for r in store.table().collect()}
    assert sorted(months) == [dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1), dt.date(2025, 4, 1)]
    assert [months[m]["months_since_activation"] for m in sorted(months)] == [0, 1, 2, 3]
    assert months[dt.date(2025, 3, 1)]["n_card_txns"] == 1 and months[dt.date(2025, 3, 1)]["card_spend_eur"] == 10.0
    assert months[dt.date(2025, 2, 1)]["n_topups"] == 1 and months[dt.date(2025, 2, 1)]["is_active"]
    assert store.tables.finished() == {"0001", "0002"}


def test_batch_reads_only_its_own_months(spark, capsys):
    root = tempfile.mkdtemp(prefix="bankpulse-months-")
    users = spark.createDataFrame([(1, T(2024, 12, 1), "organic", "FR", "ios", "25-34")], SCHEMAS["users"])
    store = LedgerStore(spark, root, users, spark.createDataFrame([], SCHEMAS["funnel_events"]))
    rows = [(i, 1, T(2025, i, 5), 10.0, "shopping", False) for i in range(1, 13)]
    store.merge("1", {"card_transactions": spark.createDataFrame(rows, SCHEMAS["card_transactions"])})
    read = store.landing("card_transactions", [dt.date(2025, 3, 1)])
    assert {r[0].split("landed_month=")[1][:10] for r in read.select(F.input_file_name()).collect()} == {"2025-03-01"}
    read.explain()
    assert re.search(r"PartitionFilters: \[[^]]*landed_month", capsys.readouterr().out)
    assert store.table().count() == 12


def test_batch_adds_only_rows_that_are_new(spark):
    root = tempfile.mkdtemp(prefix="bankpulse-new-")
    users = spark.createDataFrame([(i, T(2024, 12, 1), "organic", "FR", "ios", "25-34") for i in range(50)], SCHEMAS["users"])
    store = LedgerStore(spark, root, users, spark.createDataFrame([], SCHEMAS["funnel_events"]))
    card = lambda i, user: (i, user, T(2025, 1, 5), 10.0, "shopping", False)
    topup = lambda i, user: (i, user, T(2025, 1, 6), 20.0, "card")
    batch = lambda cards, topups: {"card_transactions": spark.createDataFrame(cards, SCHEMAS["card_transactions"]),
                                   "topups": spark.createDataFrame(topups, SCHEMAS["topups"])}
    store.merge("1", batch([card(i, i) for i in range(50)], [topup(1, 3)]))
    store.merge("2", batch([card(8, 8), card(90, 7), card(90, 7)], [topup(1, 3), topup(2, 7), topup(2, 7)]))
    assert {r.user_id for r in store.tables.versions("ledger", "user_id long")[-1].collect()} == {7}
    got = {r.user_id: (r.n_card_txns, r.card_spend_eur, r.n_topups) for r in store.table().collect()}
    assert got == {i: (1, 10, 0) for i in range(50)} | {3: (1, 10, 1), 7: (2, 20, 1)}


def test_merge_stopped_before_its_commit_is_applied_again(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="bankpulse-stop-")
    users = spark.createDataFrame([(1, T(2024, 12, 1), "organic", "FR", "ios", "25-34")], SCHEMAS["users"])
    events = spark.createDataFrame([(1, 1, "signup_start", T(2024, 12, 1), None, None, None, None)], SCHEMAS["funnel_events"])
    store = LedgerStore(spark, root, users, events)
    batch = lambda i, month: {"card_transactions": spark.createDataFrame(
        [(i, 1, T(2025, month, 5), 10.0, "shopping", False)], SCHEMAS["card_transactions"])}
    batches = {"1": batch(1, 6), "2": batch(2, 2)}
    store.merge("1", batches["1"])

    def stop(*_):
        raise RuntimeError("stopped")

    for step in ("write", "finish"):
        with monkeypatch.context() as patch:
            patch.setattr(store.tables, step, stop)
            with pytest.raises(RuntimeError):
                store.merge_pending(batches)
    assert store.merge_pending(batches) == ["2"]
    assert {r.month.month: (r.months_since_activation, r.n_card_txns) for r in store.table().collect()} == {2: (0, 1), 6: (4, 1)}

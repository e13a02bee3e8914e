"""Read-outs of tables that hold several experiments."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from bankpulse.operators import experiment as E
from bankpulse.operators.subjects import subject_outcomes
from bankpulse.plans.experiment import enrolled_subjects, readout_sections
from bankpulse.plans.warehouse import Warehouse


def test_a_user_in_two_experiments_has_windows_of_its_own_in_each(spark):
    day = lambda m, d: dt.datetime(2025, m, d)
    enrolments = spark.createDataFrame([(1, "a", "treatment", day(1, 1)), (1, "b", "control", day(3, 20))],
                                       "user_id long, experiment_id string, variant string, assigned_ts timestamp_ntz")
    profile = spark.createDataFrame(
        [(1, "organic", "FR", "ios", "18-24", dt.date(2024, 12, 1), 50.0, day(2, 1), 0.0)],
        "user_id long, channel string, country string, device string, age_band string, signup_month date, first_topup_amount double, "
        "first_topup_ts timestamp_ntz, bonus_paid_eur double")
    spent = spark.createDataFrame([(1, 1, day(1, 5), 10.0, False), (2, 1, day(3, 25), 7.0, False), (2, 1, day(3, 25), 7.0, False)],
                                  "txn_id long, user_id long, txn_ts timestamp_ntz, amount_eur double, is_fx boolean")
    subs = spark.createDataFrame([(1, day(4, 1), 3.99)], "user_id long, month timestamp_ntz, mrr_eur double")
    paid = spark.createDataFrame([], "user_id long, payout_ts timestamp_ntz, amount_eur double")
    rows = {r.experiment_id: r for r in subject_outcomes(enrolments, profile, spent, subs, paid, key=("user_id", "experiment_id")).collect()}
    assert {k: (r.n_txns_60d, r.spend_60d, r.conv_14d) for k, r in rows.items()} == {"a": (1, 10.0, False), "b": (1, 7.0, True)}
    assert rows["b"].margin_60d_eur - rows["a"].margin_60d_eur == pytest.approx(3.99 - 0.002 * 3)


def test_boundary_is_crossed_by_a_strong_effect_only(spark):
    days = [dt.date(2025, 1, d) for d in range(1, 11)]
    rows = [(name, d, arm, 400, 200 + (extra if arm == "treatment" else 0))
            for name, extra in (("none", 0), ("strong", 60)) for d in days for arm in ("treatment", "control")]
    rows += [("one arm", d, "treatment", 5, 1) for d in days]
    daily = spark.createDataFrame(rows, "experiment_id string, assigned_date date, variant string, n_assigned long, n_converted_14d long")
    path = E.sequential_z(daily, by=["experiment_id"])
    found = {r.experiment_id: r for r in E.calibrated_crossings(path).collect()}
    assert found["none"].first_boundary_look is None and found["strong"].first_boundary_look <= 3
    assert all(1.8 < found[x].constant < 2.6 for x in ("none", "strong")) and found["one arm"].constant is None


def test_sections_equal_those_of_one_experiment_alone(spark, sf001):
    subjects = enrolled_subjects(Warehouse(spark, sf001)).cache()
    value = spark.createDataFrame([("organic", 100.0), ("referral", 1.0)], "channel string, ltv36_eur double")
    key = lambda r: (r.experiment_id, r.section, r.segment or "")
    everything = sorted(readout_sections(subjects, value)[0].collect(), key=key)
    names = sorted({r.experiment_id for r in everything})
    assert len(names) > 1 and len({key(r) for r in everything}) == len(everything)
    rest = sorted(readout_sections(subjects.where(subjects.experiment_id != names[0]), value)[0].collect(), key=key)
    assert [str(r) for r in everything if r.experiment_id != names[0]] == [str(r) for r in rest]

"""Active users from stored sets equal distinct counts over the ledger, for every grouping."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest
from conftest import assert_same
from pyspark.sql import functions as F

from bankpulse.operators.metrics import DIMENSIONS, query_metrics
from bankpulse.operators.user_sets import activity_metrics, activity_sets
from bankpulse.plans.metrics import activity_metrics_job
from bankpulse.plans.warehouse import Warehouse

ROWS = "user_id long, month date, channel string, months_since_activation int, is_active boolean, contribution_margin_eur double, revenue_eur double, card_spend_eur double"


@pytest.fixture(scope="module")
def ledger(spark):
    rng = random.Random(8)
    users = [rng.randrange(-5, 1 << 53) for _ in range(60)] + [None]  # ids are far apart
    rows = [(rng.choice(users), dt.date(2025, rng.randint(1, 4), 1), rng.choice(["a", "b", None]), rng.choice([0, 1, None]),
             rng.random() < 0.6, rng.random(), rng.random(), rng.random()) for _ in range(600)]
    return spark.createDataFrame(rows, ROWS)


def test_every_grouping_equals_distinct_counts(ledger):
    sets = activity_sets(ledger).cache()
    for n in range(4):
        for by in combinations(DIMENSIONS["activity_monthly"], n):
            assert_same(activity_metrics(sets, by).toPandas(), query_metrics("activity_monthly", ledger, None, by).toPandas())
    only = F.col("channel") == "a"
    assert_same(activity_metrics(sets, ["month"], only).toPandas(), query_metrics("activity_monthly", ledger, None, ["month"], only).toPandas())


def test_table_does_not_grow_with_ledger_rows(ledger):
    more = ledger.unionByName(ledger).unionByName(ledger)
    assert activity_sets(more).count() == activity_sets(ledger).count()


def test_no_rows_and_unknown_dimension(ledger):
    sets = activity_sets(ledger.limit(0))
    assert activity_metrics(sets, ["month"]).count() == 0
    with pytest.raises(ValueError):
        activity_metrics(sets, ["country"])


def test_the_builds_table_answers_as_the_ledger_does(spark, sf0001):
    wh = Warehouse(spark, sf0001)
    sets = wh.stored("activity_sets", lambda w: activity_sets(w.persisted("activity_monthly")))
    for by in (["month"], ["channel"], []):
        assert_same(activity_metrics_job(spark, sf0001, by, sets=sets).toPandas(), activity_metrics_job(spark, sf0001, by).toPandas())

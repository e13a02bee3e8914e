"""Staged copies: every row is kept, months are pruned, and user tables join without a shuffle."""

from __future__ import annotations

import datetime as dt

from conftest import assert_same
from pyspark.sql import functions as F

from bankpulse.plans.warehouse import Warehouse
from bankpulse.sources.tables import RAW_TABLES, read_table


def _plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_marts_from_staged_copies_read_less_and_stay_the_same(spark, sf0001, tmp_path, capsys):
    plain, wh = Warehouse(spark, sf0001), Warehouse(spark, sf0001)
    for name in RAW_TABLES:
        stored = wh.store_staged(name, str(tmp_path / name))
        assert stored.count() == read_table(spark, sf0001, name).count()
    cards = wh.raw("card_transactions")
    march = cards.where(F.col("txn_month") == dt.date(2025, 3, 1))
    assert {f.split("txn_month=")[1][:10] for f in march.select(F.input_file_name()).distinct().toPandas().iloc[:, 0]} == {"2025-03-01"}
    assert "PartitionFilters: [isnotnull(txn_month" in _plan(march, capsys)

    # Without a broadcast, as for tables of any size.
    joined = wh.raw("funnel_events").hint("merge").join(wh.raw("users"), "user_id").groupBy("user_id").count()
    assert "Exchange" not in _plan(joined, capsys)
    assert "Exchange" in _plan(plain.raw("funnel_events").hint("merge").join(plain.raw("users"), "user_id"), capsys)

    subjects = wh.experiment_subjects
    assert "PartitionFilters: [isnotnull(txn_month" in _plan(subjects, capsys)
    assert_same(subjects.toPandas(), plain.experiment_subjects.toPandas())
    assert_same(wh.funnel_stages.toPandas(), plain.funnel_stages.toPandas())

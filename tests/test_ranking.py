"""Global rank and running sums over range partitions equal a single sorted pass."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from bankpulse.functions import ranking
from bankpulse.functions.ranking import equal_groups, global_rank


def test_global_rank_matches_sorted_order(spark):
    rnd = random.Random(4)
    # Heavily tied scores, as model scores over a few feature cells are.
    rows = [(i, float(rnd.randint(0, 5)), float(rnd.random())) for i in range(500)]
    df = spark.createDataFrame(rows, "user_id bigint, score double, v double").repartition(5)
    out = global_rank(df, [F.desc("score"), F.col("user_id")], {"cum_v": F.col("v")}, partitions=6).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    got = sorted(out, key=lambda r: r["rank"])
    assert [r["user_id"] for r in got] == [r[0] for r in expected]
    assert [r["rank"] for r in got] == list(range(1, 501))
    running = 0.0
    for r, e in zip(got, expected):
        running += e[2]
        assert abs(r["cum_v"] - running) < 1e-9


def test_a_rank_takes_one_exchange(spark, monkeypatch, capsys):
    monkeypatch.setattr(ranking, "cut_lineage", lambda df: df.explain() or df)
    global_rank(spark.range(100), [F.desc("id")])
    assert capsys.readouterr().out.count("Exchange") == 1


def test_equal_groups_matches_ntile(spark):
    for n, g in [(23, 10), (10, 10), (7, 10), (100, 3)]:
        df = spark.range(1, n + 1).withColumn("grp", equal_groups(F.col("id"), n, g))
        got = [r["grp"] for r in df.orderBy("id").collect()]
        base, rem = divmod(n, g)
        expected = []
        for k in range(g):
            expected += [k + 1] * (base + (1 if k < rem else 0))
        assert got == expected

"""Changepoint scan: a planted break is found at its day, an untouched control stays quiet, and the
window-based scan equals a brute-force loop over every split."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from bankpulse.operators import changepoint as C


def _series(spark, segments):
    rows = []
    for (plat, doc), days in segments.items():
        for i, (n, k) in enumerate(days):
            rows.append((plat, doc, i, n, k))
    df = spark.createDataFrame(rows, "platform string, doc_type string, day_index bigint, n_decisions bigint, n_approved bigint")
    return df.withColumn("decision_date", F.date_add(F.lit("2025-01-01").cast("date"), F.col("day_index").cast("int")))


def _ll(k, n):
    if n <= 0 or k <= 0 or k >= n:
        return 0.0
    p = k / n
    return k * math.log(p) + (n - k) * math.log(1 - p)


def _brute(days, min_side=21):
    best, best_t = 0.0, None
    K, N = sum(k for _, k in days), sum(n for n, _ in days)
    for t in range(min_side, len(days) - min_side):
        kl, nl = sum(k for _, k in days[:t]), sum(n for n, _ in days[:t])
        s = _ll(kl, nl) + _ll(K - kl, N - nl) - _ll(K, N)
        if s > best:
            best, best_t = s, t
    return best_t, best


def _planted(rng, length, brk, before, after, n=40):
    out = []
    for i in range(length):
        p = before if i < brk else after
        out.append((n, sum(rng.random() < p for _ in range(n))))
    return out


def test_planted_break_found_and_control_quiet(spark):
    rng = random.Random(9)
    segs = {("android", "national_id"): _planted(rng, 120, 60, 0.9, 0.6),
            ("ios", "passport"): _planted(rng, 120, 60, 0.9, 0.9)}
    inc = C.detect_incidents(_series(spark, segs)).collect()
    assert [(r["platform"], r["doc_type"]) for r in inc] == [("android", "national_id")]
    r = inc[0]
    assert abs((r["break_date"] - __import__("datetime").date(2025, 1, 1)).days - 60) <= 2
    assert r["direction"] == "drop"
    assert r["level_before"] == pytest.approx(0.9, abs=0.03)


def test_scan_equals_brute_force(spark):
    rng = random.Random(2)
    segs = {("android", f"d{i}"): _planted(rng, rng.randint(30, 90), 40, 0.8, rng.choice([0.8, 0.7, 0.5]), n=rng.randint(1, 15))
            for i in range(6)}
    got = {r["doc_type"]: r for r in C.scan_changepoint(_series(spark, segs)).collect()}
    for (plat, doc), days in segs.items():
        t, s = _brute(days)
        r = got[doc]
        if t is None:
            assert r["break_date"] is None and r["score"] == 0.0
        else:
            assert (r["break_date"] - __import__("datetime").date(2025, 1, 1)).days == t
            assert r["score"] == pytest.approx(s, rel=1e-9)


def test_short_series_has_no_break(spark):
    segs = {("ios", "x"): [(10, 5)] * 42}
    r = C.scan_changepoint(_series(spark, segs)).collect()[0]
    assert r["break_date"] is None and r["score"] == 0.0 and r["n_days"] == 42


def test_fill_days_adds_zero_rows(spark):
    df = spark.createDataFrame([("a", None, "2025-01-01", 3, 2), ("a", None, "2025-01-04", 1, 1)],
                               "platform string, doc_type string, d string, n_decisions bigint, n_approved bigint")
    df = df.withColumn("decision_date", F.to_date("d")).drop("d")
    out = sorted(C.fill_days(df).collect(), key=lambda r: r["day_index"])
    assert [r["day_index"] for r in out] == [0, 1, 2, 3]
    assert [r["n_decisions"] for r in out] == [3, 0, 0, 1]
    assert all(r["doc_type"] is None for r in out)


def test_alarm_replay_agrees_with_scans_of_the_days_known(spark):
    start = dt.date(2025, 1, 1)
    rows = [("android", None, start + dt.timedelta(i), i, 40, 36 if i < 50 else 26 + i % 3) for i in range(110)]
    rows += [("ios", "id", start + dt.timedelta(i), i, 40, 30) for i in range(110)] + [("web", "id", start, 0, 0, 0)]
    series = spark.createDataFrame(rows, "platform string, doc_type string, decision_date date, day_index long, n_decisions long, n_approved long")
    alarm = C.first_alarm(series).collect()
    assert [a.platform for a in alarm] == ["android"]
    a = alarm[0]
    known = lambda day: C.scan_changepoint(series.where(f"platform = 'android' and decision_date <= '{day}'")).first()
    assert known(a.alarm_date).score == pytest.approx(a.score) and known(a.alarm_date).break_date == a.break_date
    assert known(a.alarm_date - dt.timedelta(1)).score <= 25 < a.score
    later = [r[5] for r in rows[:110] if r[2] > a.alarm_date]
    assert a.level_before == 0.9 and a.lost_after == a.net_after == pytest.approx(sum(36 - k for k in later))


def test_releases_in_force_equal_a_search_through_the_whole_calendar(spark):
    rng = random.Random(4)
    first = dt.date(2025, 1, 1)
    releases = [(p, f"{i}.{rng.randrange(3)}", first + dt.timedelta(rng.randrange(60))) for p, n in (("ios", 1), ("android", 37), ("web", 8)) for i in range(n)]
    releases += releases[5:7] + [("ios", "undated", None)]
    events = [(i, rng.choice(["ios", "android", "web", "tv", None]), first + dt.timedelta(rng.randrange(-5, 70))) for i in range(300)] + [(300, "web", None)]
    calendar = spark.createDataFrame(releases, "platform string, version string, release_date date")

    def known(platform, day):
        listed = sorted((d, v) for p, v, d in releases if p == platform and d)
        return listed, sum(day is not None and d <= day for d, _ in listed)

    for behind in (0, 2):
        found = C.version_at(spark.createDataFrame(events, "id int, platform string, event_ts date"), calendar, behind).collect()
        assert len(found) == len(events)
        for r in found:
            listed, n = known(r.platform, r.event_ts)
            assert (r.release_date, r.release_version) == (listed[max(n - 1 - behind, 0)] if listed else (None, None))

    breaks = spark.createDataFrame([(p, str(i), d, None) for i, p, d in events], "platform string, doc_type string, break_date date, recovery_date date")
    for r in C.attribute_release(breaks, calendar).collect():
        listed, n = known(r.platform, r.break_date)
        assert (r.break_version, r.break_gap_days) == ((listed[n - 1][1], (r.break_date - listed[n - 1][0]).days) if n else (None, None))
        assert r.recovery_version is None and r.recovery_gap_days is None

"""CSV lookups: every value survives, faulty records are set aside with their text."""

from __future__ import annotations

import datetime as dt

import pytest

from bankpulse.sources.lookups import load_lookups, read_lookup
from bankpulse.sources.tables import SCHEMAS, SchemaMismatch

DAY = dt.date(2025, 1, 31)


def _write(folder, name: str, text: str) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(text.encode())
    return str(folder)


def test_values_survive_and_faulty_records_keep_their_text(spark, tmp_path):
    sound = ['ios,5.1,2025-01-31', 'ios,5.10,2025-01-31', '" Android ",5,2025-01-31', '"a,""b""","two\r\nlines",2025-01-31',
             '"",Ünïcode 中,2025-01-31', ',,', ',8.0,', "NULL,null,2025-01-31"]
    faulty = ['ios,5.1', 'ios,5.1,2025-01-31,', 'ios', 'ios,5.1,2025-1-31', 'ios,5.1,2025-02-30', 'ios,5.1,2025-01-31 ', 'ios,5.1,""',
              '"x\ny",5.1,today']
    path = _write(tmp_path, "a.csv", "\n".join(["platform,version,release_date", *sound, *faulty]) + "\n")
    _write(tmp_path, "b.csv", "platform,version,release_date\r\nios,9,2025-01-31\r\nios,9\r\n")
    rows, bad = read_lookup(spark, path, SCHEMAS["app_releases"])
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(map(tuple, rows.collect()), key=key) == sorted([
        ("ios", "5.1", DAY), ("ios", "5.10", DAY), (" Android ", "5", DAY), ('a,"b"', "two\r\nlines", DAY), ("", "Ünïcode 中", DAY),
        (None, None, None), (None, "8.0", None), ("NULL", "null", DAY), ("ios", "9", DAY)], key=key)
    assert sorted((r.file[-5:], r.record) for r in bad.collect()) == sorted([("a.csv", x) for x in faulty] + [("b.csv", "ios,9")])


def test_numbers_are_not_bent(spark, tmp_path):
    values = {"1": 1.0, "-2.50": -2.5, "1e3": 1000.0, "12d": None, "NaN": None, "0x10": None, " 5": None, '"1,5"': None, "Infinity": None}
    path = _write(tmp_path, "costs.csv", "cac_eur,channel\n" + "".join(f"{v},c{i}\n" for i, v in enumerate(values)))
    rows, bad = read_lookup(spark, path, SCHEMAS["channel_costs"])
    assert sorted(map(tuple, rows.collect())) == [(f"c{i}", v) for i, v in enumerate(values.values()) if v is not None]
    assert bad.count() == sum(v is None for v in values.values())


def test_other_columns_fail(spark, tmp_path):
    with pytest.raises(SchemaMismatch):
        read_lookup(spark, _write(tmp_path, "x.csv", "channel,cost\na,1\n"), SCHEMAS["channel_costs"])


def test_tables_are_written(spark, tmp_path):
    _write(tmp_path / "in" / "app_releases", "r.csv", "platform,version,release_date\nios,8.1,2025-01-31\nios\n")
    _write(tmp_path / "in" / "channel_costs", "c.csv", "channel,cac_eur\norganic,2\nreferral,cheap\n")
    rows = load_lookups(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted(map(tuple, rows.collect())) == [("app_releases", "ios", "8.1", DAY, None, None), ("channel_costs", None, None, None, "organic", 2.0)]
    faulty = spark.read.parquet(str(tmp_path / "out" / "faulty_records")).collect()
    assert {(r.lookup, r.record) for r in faulty} == {("app_releases", "ios"), ("channel_costs", "referral,cheap")}

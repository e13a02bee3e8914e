"""Monthly tables: months are replaced whole, batches count once finished, other months aren't read."""

from __future__ import annotations

import datetime as dt

from bankpulse.streaming.months import MonthlyTables

SCHEMA = "v int, month date"
JAN, FEB, MAR = (dt.date(2025, m, 1) for m in (1, 2, 3))


def test_a_batch_replaces_whole_months(spark, tmp_path):
    tables = MonthlyTables(spark, str(tmp_path))
    rows = lambda *r: spark.createDataFrame(r, SCHEMA)
    current = lambda *months: sorted((r.v, r.month) for r in MonthlyTables(spark, str(tmp_path)).read("t", SCHEMA, *months).collect())
    assert current() == [] and tables.finished() == set()
    tables.start()
    assert tables.write("t", rows((1, JAN), (2, JAN), (3, FEB), (4, None)), [JAN, FEB, None]).count() == 4
    assert current() == []  # nothing counts before the batch is finished
    tables.finish("a")
    tables.start()
    tables.write("t", rows((9, FEB)), [FEB])  # stopped here
    tables.start()
    tables.write("t", rows((5, JAN), (6, MAR)), [JAN, MAR, None])
    tables.write("u", rows((7, JAN)), [JAN])
    tables.finish("b")
    assert current() == [(3, FEB), (5, JAN), (6, MAR)]
    assert current([JAN, FEB]) == [(3, FEB), (5, JAN)] and current([dt.date(2020, 1, 1)]) == []
    assert tables.finished() == {"a", "b"}
    assert [v.count() for v in tables.versions("t", SCHEMA)] == [4, 2]
    files = MonthlyTables(spark, str(tmp_path)).read("t", SCHEMA, [FEB]).inputFiles()
    assert len({f.split("/t/")[1][:32] for f in files}) == 1

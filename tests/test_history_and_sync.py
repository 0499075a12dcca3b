"""The history of readings and the sync of the old store, on invented lines."""

from __future__ import annotations

import datetime as dt

from rows import lines_df

from wattline.operators import intervals, legacy_sync, readings
from wattline.plans import jobs
from wattline.sources.tables import METER_READINGS_SCHEMA

M = "70400000000000001"


def _at(day):
    return dt.datetime(2024, 2, day, 6)


def _stored(spark):
    return spark.createDataFrame(
        [
            (M, "1/5/2024 0:00", "1/5/2024", " 0:00", " 0:15", "1.000", "A"),
            (M, "01/05/202400:15", "01/05/2024", "00:15", "00:30", "2.000", "E"),
            (M, "soon", "soon", " 0:00", " 0:15", "3", "A"),
        ],
        METER_READINGS_SCHEMA,
    )


LOADS = [
    ("a.csv", 1, ["0:00, 0:15,1.000,A", "0:15, 0:30,2.500,E", "0:15, 0:30,2.600,E"]),  # repeats the store; two values at one moment
    ("b.csv", 2, ["0:00, 0:15,1.0,A", "0:15, 0:30,2.600,A"]),  # only a flag changes
    ("c.csv", 3, ["0:00, 0:15,7.000,A", "0:30, 0:45,5.000,A"]),
    ("d.csv", 4, ["0:00, 0:15,1.000,A"]),  # back to the first value
]


def _batches(spark):
    frames = [lines_df(spark, [f"{M},1/5/2024, {t}" for t in texts], name, _at(day), 10 * day) for name, day, texts in LOADS]
    return [readings.line_table_rows(intervals.parse_lines(f)) for f in frames]


def test_history_of_several_loads_equals_one_and_reads_back_any_moment(spark, scratch):
    store = readings.store_table_rows(readings.read_readings_store(_stored(spark)))
    batches = _batches(spark)
    one = store
    jobs.load_reading_history(spark, store, f"{scratch}/split")
    for rows in batches:
        one = one.unionByName(rows)
        jobs.load_reading_history(spark, rows, f"{scratch}/split")
    jobs.load_reading_history(spark, batches[3], f"{scratch}/split")  # again
    jobs.load_reading_history(spark, one, f"{scratch}/one")
    found = sorted(map(str, jobs.read_reading_history(spark, f"{scratch}/split").collect()))
    assert found == sorted(map(str, jobs.read_reading_history(spark, f"{scratch}/one").collect()))
    versions = {(r.start_ts.minute, r.version): (str(r.usage_kwh)[:3], r.flag, r.known_from, r.known_to) for r in jobs.read_reading_history(spark, f"{scratch}/one").collect()}
    assert versions == {
        (0, 1): ("1.0", "A", None, _at(3)), (0, 2): ("7.0", "A", _at(3), _at(4)), (0, 3): ("1.0", "A", _at(4), None),
        (15, 1): ("2.0", "E", None, _at(1)), (15, 2): ("2.6", "E", _at(1), _at(2)), (15, 3): ("2.6", "A", _at(2), None),
        (30, 1): ("5.0", "A", _at(3), None),
    }
    known = jobs.read_reading_history(spark, f"{scratch}/one", _at(3)).collect()
    assert {r.start_ts.minute: str(r.usage_kwh)[:3] for r in known} == {0: "7.0", 15: "2.6", 30: "5.0"}


def test_changes_make_the_old_store_agree(spark, scratch):
    rows = readings.store_table_rows(readings.read_readings_store(_stored(spark)))
    for batch in _batches(spark):
        rows = rows.unionByName(batch)
    current = readings.latest_per_key(rows).select(*readings.READING_COLUMNS)
    changes = jobs.sync_legacy_store(spark, _stored(spark), current, f"{scratch}/changes")
    assert sorted(tuple(r) for r in changes.where("op = 'put'").collect()) == [
        (M, "1/5/2024 0:15", "1/5/2024", " 0:15", " 0:30", "2.600", "A", "put"),
        (M, "1/5/2024 0:30", "1/5/2024", " 0:30", " 0:45", "5.000", "A", "put"),
    ]
    assert {r.usage_date_time for r in changes.where("op = 'delete'").collect()} == {"01/05/202400:15", "soon"}
    updated = legacy_sync.apply_changes(_stored(spark), changes)
    assert updated.count() == 3 and updated.where("usage_date_time = '1/5/2024 0:00' and usage_kwh = '1.000'").count() == 1

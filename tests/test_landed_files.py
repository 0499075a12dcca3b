"""Reading landed text files keeps every line's position in its file."""

from __future__ import annotations

import os

from wattline.plans import jobs
from wattline.sources.landed import read_landed_files
from wattline.sources.stores import read_or_empty


def test_line_numbers_survive_split_files(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    expected = {}
    for f in range(3):
        name = f"ivl_{f}.csv"
        # Invented lines; long enough that each file spans several splits.
        lines = [f"7040000000000000{f},1/{1 + i % 28}/2024, 0:00, 0:15,{i}.000,A" for i in range(3000)]
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
        expected[name] = lines
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = read_landed_files(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 9000
    for r in got:
        assert expected[r.file_name][r.line_no - 1] == r.line
    assert len({r.line_id for r in got}) == 9000
    assert len({(r.file_name, r.received_at) for r in got}) == 3


def test_a_load_numbers_lines_after_parsing_them(spark, scratch):
    os.makedirs(f"{scratch}/in")
    # Invented lines: the later of two values for one interval counts, and only rejected lines keep their text.
    with open(f"{scratch}/in/a.csv", "w", encoding="utf-8") as file:
        file.write("no reading\n" + "".join(f"70400000000000001,1/5/2024, 0:00, 0:15,{kwh}.000,A\n" for kwh in (3, 1, 2)))
    report = jobs.ingest_files(spark, f"{scratch}/in", f"{scratch}/t", f"{scratch}/q")
    assert (report.lines_read, report.accepted, report.rejected) == (4, 3, 1)
    assert [int(r.usage_kwh) for r in jobs.read_readings_table(spark, f"{scratch}/t").collect()] == [2]
    quarantined = read_or_empty(spark, f"{scratch}/q", jobs.QUARANTINE_SCHEMA).collect()
    assert [(r.file_name, r.line_no, r.line) for r in quarantined] == [("a.csv", 1, "no reading")]
    stored = read_landed_files(spark, f"{scratch}/in", jobs.parse_for_load).orderBy("line_no").collect()
    assert [r.line for r in stored] == ["no reading", None, None, None]

"""Delivered call files: odd text comes back unchanged, broken records are set aside with their text."""

from kestrel.plans.campaign_intake import campaign_csv_intake, run_campaign_csv_intake
from kestrel.sources.schemas import CAMPAIGN_SCHEMA

NAMES = CAMPAIGN_SCHEMA.names


def record(call_id, job, age="30"):
    """A made-up call record with the given job text as it stands in the file."""
    values = {"call_id": str(call_id), "age": age, "job": job}
    return ";".join(values.get(f.name, '"x"' if f.dataType.typeName() == "string" else "1") for f in CAMPAIGN_SCHEMA.fields)


def test_text_is_unchanged_and_broken_records_are_kept_aside(spark, tmp_path):
    jobs = {1: 'a;b "c"', 2: "back\\slash\\", 3: "two\nlines\r\nthree", 4: "  spaced ", 5: "", 6: "é 漢", 7: None, 8: '"', 9: "\\\""}
    lines = [";".join(NAMES)] + [record(i, "" if j is None else '"' + j.replace('"', '""') + '"') for i, j in jobs.items()]
    short, unreadable = '10;30;"cook"', record(11, '"cook"', age="n/a")
    source = tmp_path / "calls"
    source.mkdir()
    (source / "part.csv").write_bytes(("\n".join([*lines, short, unreadable, record(12, '"last"')]) + "\n").encode())
    calls = campaign_csv_intake(spark, str(source))
    assert {r["call_id"]: r["job"] for r in calls.collect()} == {**jobs, 12: "last"} and calls.count() == 10
    report = run_campaign_csv_intake(spark, str(source), str(tmp_path / "out"))
    assert (report["read"], report["quarantined"], report["kept"], len(report["first"])) == (12, 2, 10, 5)
    assert report["types"]["age"] == "bigint"
    assert {r[0] for r in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()} == {short, unreadable}

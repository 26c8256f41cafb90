"""CSV deliveries: values kept as written, malformed files rejected whole."""

import csv
import io
import os

import pytest

from starmart.schemas import RAW_COLUMNS
from starmart.sources import deliveries
from starmart.sources.intake import Intake


def _record(values):
    """A 50-field record; ``values`` maps column position to raw CSV text."""
    fields = [str(i) for i in range(50)]
    for pos, text in values.items():
        fields[pos] = text
    return ",".join(fields)


def _write(folder, name, lines, newline):
    header = ",".join(RAW_COLUMNS)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(newline.join([header] + lines) + newline)


def test_values_kept_as_written_and_bad_files_rejected(spark, scratch):
    # Made-up delivery files with the awkward cases a CSV export produces.
    good_lines = [
        _record({1: '""', 2: "", 3: '" spaced "', 4: '"a,b"'}),
        _record({1: '"two\nlines"', 2: '"say ""hi"""', 3: "back\\slash", 4: " edge "}),
        _record({}),
        _record({}),
    ]
    _write(scratch, "MOCK DATA (1).csv", good_lines, "\r\n")
    _write(scratch, "plus+name.csv", good_lines[:1], "\n")
    bad_lines = [_record({}), "1,2,3", _record({}), _record({}) + ",extra"]
    _write(scratch, "MOCK DATA (2).csv", bad_lines, "\n")

    accepted, rejected = deliveries.read_deliveries(spark, scratch)
    rows = accepted.collect()
    assert accepted.columns == list(RAW_COLUMNS) + ["source_file"]
    assert len(rows) == 5
    by_file = {}
    for r in rows:
        by_file.setdefault(r["source_file"], []).append(r)
    assert sorted(by_file) == ["MOCK DATA (1).csv", "plus+name.csv"]
    first = [r for r in by_file["MOCK DATA (1).csv"] if r[RAW_COLUMNS[2]] is None]
    assert len(first) == 1
    assert first[0][RAW_COLUMNS[1]] == ""
    assert first[0][RAW_COLUMNS[3]] == " spaced "
    assert first[0][RAW_COLUMNS[4]] == "a,b"
    second = [r for r in by_file["MOCK DATA (1).csv"] if r[RAW_COLUMNS[4]] == " edge "]
    assert second[0][RAW_COLUMNS[1]] == "two\nlines"
    assert second[0][RAW_COLUMNS[2]] == 'say "hi"'
    assert second[0][RAW_COLUMNS[3]] == "back\\slash"
    assert [tuple(r) for r in rejected.collect()] == [("MOCK DATA (2).csv", 2, 2)]


def test_brute_force_parse_of_one_file(spark, scratch):
    # Made-up file: compare every value with Python's own CSV reader.
    lines = [_record({5: '"x\ny, z"', 7: '""""'}), _record({9: "  "}), _record({})]
    _write(scratch, "f.csv", lines, "\r\n")
    accepted, rejected = deliveries.read_deliveries(spark, scratch)
    expected = [tuple(r) for r in csv.reader(io.StringIO("\r\n".join(lines), newline=""))]
    got = [tuple(r)[:50] for r in accepted.collect()]
    assert sorted(got) == sorted(expected)
    assert rejected.count() == 0


def test_both_line_ends_in_one_file(spark, scratch):
    """Made-up files: the header ends one way and rows the other; the last field may be empty."""
    header, row = ",".join(RAW_COLUMNS), ["x"] * (len(RAW_COLUMNS) - 1)
    for name, text in {
        "a.csv": header + "\r\n" + ",".join([*row, "Peru"]) + "\n" + ",".join([*row, ""]) + "\r\n\r\n",
        "b.csv": header + "\n" + ",".join([*row, "Peru"]) + "\r\n" + ",".join([*row, '"Chile"']) + "\r\n",
        "c.csv": header + "\n" + ",".join(["y"] * 30_000) + "\n",
    }.items():
        with open(os.path.join(scratch, name), "w", newline="") as file:
            file.write(text)
    accepted, rejected = deliveries.read_deliveries(spark, scratch)
    assert sorted((r.source_file, r[RAW_COLUMNS[-1]]) for r in accepted.fillna("NULL").collect()) == [
        ("a.csv", "NULL"), ("a.csv", "Peru"), ("b.csv", "Chile"), ("b.csv", "Peru")]
    assert [r.file_name for r in rejected.collect()] == ["c.csv"]


def test_deliveries_are_taken_in_once(spark, scratch, monkeypatch):
    """Made-up files that arrive over three runs, of which the second stops before its list of files is written."""
    folder, header = os.path.join(scratch, "in"), ",".join(RAW_COLUMNS)
    os.mkdir(folder)
    intake = Intake(spark, os.path.join(scratch, "intake"))
    _write(folder, "a [1].csv", [_record({}), _record({})], "\n")
    _write(folder, "bad.csv", [_record({}), "1,2"], "\n")
    assert {(r.file_name, r.records, r.reason) for r in intake.add(folder).collect()} == {
        ("a [1].csv", 2, None), ("bad.csv", 2, "1 of 2 records have not 50 fields, the first of them is record 2")}
    assert intake.add(folder).count() == 0 and intake.rows().count() == 2

    _write(folder, "b.csv", [_record({})], "\n")
    with open(os.path.join(folder, "empty.csv"), "w") as file:
        file.write(header + "\n")
    with monkeypatch.context() as patch:
        patch.setattr(deliveries, "records_by_file", lambda parsed: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            intake.add(folder)
    assert intake.rows().count() == 2
    assert {r.file_name for r in intake.add(folder).collect()} == {"b.csv", "empty.csv"}
    assert sorted(r.source_file for r in Intake(spark, intake.root).rows().collect()) == ["a [1].csv", "a [1].csv", "b.csv"]

    # The rejected file arrives again, mended.
    _write(folder, "bad.csv", [_record({})], "\n")
    intake.add(folder)
    assert intake.rows().count() == 4 and intake.files().count() == 5

import csv
import datetime as dt

import pytest

from riskqa.plans.logs import load_raw_extract
from riskqa.sources.extracts import HEADER_NAMES, MISSING_TEXTS, parse_extract_lines

# Made up for the test: two files with their own columns, quotes, missing values and malformed lines
LINES = [
    (1, "a", "  "), (2, "a", "\ufeffHeart Rate,Ward Note,Patient ID,Risk Category,Timestamp"),
    (3, "a", '71.5,"bed ""2"", left",7.0,High Risk,2026-03-01 10:00:00'), (4, "a", ",,7.5, Low Risk,2026-03-01 10:60:00"),
    (5, "a", '"NA",x'), (6, "a", "1,2,3,4,5,6"), (7, "a", '1,"torn'), (8, "b", '"Patient ID,Heart Rate'), (9, "b", "1,2"),
]


def test_files_with_other_columns_quotes_and_torn_lines(spark):
    rows = parse_extract_lines(spark.createDataFrame(LINES, "line_id long, file_name string, line string")).orderBy("line_id").collect()
    got = [(r.line_id, r.patient_id, r.heart_rate, r.label, r.timestamp and r.timestamp.minute, r.reason) for r in rows]
    assert got == [
        (3, 7, 71.5, "high_risk", 0, None), (4, None, None, " Low Risk", None, None), (5, None, None, None, None, None),
        (6, None, None, None, None, "more fields than the header"), (7, None, None, None, None, "unclosed quote"),
        (9, None, None, None, None, "unclosed quote in the header"),
    ]


def _number(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_a_line_by_line_reading(spark, data_root, folder):
    lines = spark.read.parquet(f"{data_root}/{folder}/extract_lines.parquet").collect()
    headers, expected = {}, []
    for r in sorted((r for r in lines if r.line and r.line.strip()), key=lambda r: r.line_id):
        fields = next(csv.reader([r.line.removeprefix("\ufeff")]))
        names = headers.setdefault(r.file_name, fields)
        if names is fields or len(fields) > len(names) or r.line.count('"') % 2:
            continue
        row = {n: None if t in MISSING_TEXTS else t for n, t in zip(names, fields)}
        number = {c: _number(row.get(HEADER_NAMES[c])) for c in ("patient_id", "heart_rate", "oxygen_saturation")}
        try:
            time = dt.datetime.strptime(row.get("Timestamp") or "", "%Y-%m-%d %H:%M:%S")
        except ValueError:
            time = None
        label = row.get("Risk Category")
        expected.append((r.line_id, *number.values(), time is None, {"High Risk": "high_risk", "Low Risk": "low_risk"}.get(label, label)))
    rows = load_raw_extract(spark, f"{data_root}/{folder}").collect()
    got = [(r.line_id, r.patient_id, r.heart_rate, r.oxygen_saturation, r.timestamp is None, r.label) for r in rows]
    assert sorted(map(repr, got)) == sorted(repr((i, p if p is None else int(p), *rest)) for i, p, *rest in expected)

"""The comparison export: one text file, the dashboard header, and fields quoted where needed."""

from __future__ import annotations

import csv
import glob
import io
import os

from tickwise.operators import dashboard
from tickwise.session import local_path, new_run_dir
from tickwise.sources import stage_csv


def test_export_is_one_file_with_header_and_quoting(spark):
    # made-up rows: a company name with a comma and quotes, and a grouped volume
    rows = [("ABC", 'Acme, "Big" Co', "10.00", "9.50", "10.20", "9.40", "1.25", "0.50", "55.0", "1,234,567",
             "02/01/2026"),
            ("XYZ", "Plain Corp  ", "N/A", "N/A", "N/A", "N/A", "N/A", "N/A", "N/A", "N/A", "03/01/2026")]
    df = spark.createDataFrame(rows, dashboard.DISPLAY_COLUMNS)
    out = new_run_dir(spark, "export-test")
    stage_csv.write_export_csv(df, f"{out}/csv", dashboard.EXPORT_HEADER)
    files = glob.glob(os.path.join(local_path(out), "csv", "part-*"))
    assert len(files) == 1
    text = open(files[0], encoding="utf-8").read()
    assert text.splitlines()[0] == "Symbol,Company,Price,Open,High,Low,Change %,Daily Return,RSI,Volume,Date"
    parsed = list(csv.reader(io.StringIO(text)))[1:]
    assert sorted(tuple(r) for r in parsed) == sorted(rows)
    back = stage_csv.read_export_csv(spark, f"{out}/csv", dashboard.DISPLAY_COLUMNS)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)

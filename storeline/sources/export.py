"""CSV export of reports.

A report is written as ``<report>_<YYYYmmdd_HHMMSS>.csv`` with a header row,
NULL as an empty field, quotes doubled inside quoted fields and no trimming of
spaces.  Spark writes a folder of part files under that name; the parts are
written in partition order, so a sorted report keeps its order part by part.
``single_file`` funnels the rows through one task and is meant only for small
reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_name(report: str, now: dt.datetime | None = None) -> str:
    stamp = (now or dt.datetime.now()).strftime("%Y%m%d_%H%M%S")
    return f"{report}_{stamp}.csv"


def export_csv(df: DataFrame, report: str, out_dir: str, now: dt.datetime | None = None,
               single_file: bool = False, line_sep: str = "\n") -> str:
    """Write ``df`` as the named, timestamped CSV report under ``out_dir``; returns its path."""
    path = f"{out_dir.rstrip('/')}/{export_name(report, now)}"
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**CSV_OPTIONS, lineSep=line_sep).csv(path)
    return path


def read_export(spark, path: str, schema: str) -> DataFrame:
    """Read an exported report back under its schema."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)

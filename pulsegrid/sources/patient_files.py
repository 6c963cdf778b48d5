"""Raw per-patient pipe-separated files.

Each row of the input table is one whole file (``file_name``, ``body``). Every
file carries its own header with columns in any order, so the four vitals are
located per file with ``array_position`` rather than one schema for all files
(a plain CSV reader would apply the first header by position to every file).
The parsing is row-local: no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.constants import FILE_COLUMNS
from pulsegrid.functions.numbers import finite_number

PSV_SUFFIX = ".psv"


def read_patient_files(files: DataFrame, max_files: int | None = None) -> DataFrame:
    """Parse raw files into one row per hourly line with the four vitals.

    Only names ending in ``.psv`` are read. ``max_files`` keeps the first N of
    those by name, counting files that are then skipped for lacking a vital
    column. Values that are not finite numbers (``NaN``, empty, junk) are null.
    Raises ``ValueError`` when no file has all four vital columns.
    """
    psv = files.where(F.col("file_name").endswith(PSV_SUFFIX))
    if max_files:
        first = psv.select("file_name").orderBy("file_name").limit(int(max_files))
        psv = psv.join(first, "file_name", "left_semi")

    lines = F.split(F.col("body"), "\r?\n")
    parsed = psv.select(
        F.expr(f"substring(file_name, 1, length(file_name) - {len(PSV_SUFFIX)})").alias("patient_id"),
        lines.alias("lines"),
    ).withColumn("header", F.transform(F.split(F.col("lines")[0], r"\|"), lambda h: F.trim(h)))
    for src in FILE_COLUMNS:
        parsed = parsed.withColumn(f"_pos_{src}", F.array_position("header", src).cast("int"))
    usable = parsed.where(reduce(lambda a, b: a & b, [F.col(f"_pos_{s}") > 0 for s in FILE_COLUMNS]))

    if usable.limit(1).count() == 0:
        raise ValueError("no .psv patient file holds all of Temp, HR, O2Sat and Resp")

    rows = usable.select(
        "patient_id",
        *[f"_pos_{s}" for s in FILE_COLUMNS],
        F.posexplode(F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0)))).alias("row_idx", "line"),
    ).where(F.trim("line") != "")
    fields = F.split(F.col("line"), r"\|")
    return rows.select(
        "patient_id",
        F.col("row_idx").cast("int").alias("row_idx"),
        *[
            finite_number(F.try_element_at(fields, F.col(f"_pos_{src}"))).alias(name)
            for src, name in FILE_COLUMNS.items()
        ],
    )

"""Numeric text handling shared by the file and payload readers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal or scientific notation, optionally signed, no suffixes.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Spelled-out non-finite values that a JSON client may send as text.
NONFINITE_PATTERN = r"^(?i)[+-]?(nan|inf|infinity)$"


def finite_number(text: Column) -> Column:
    """The value of ``text`` as a double when, trimmed, it is a finite number; else null."""
    t = F.trim(text)
    value = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def parse_number(text: Column) -> Column:
    """Double value of numeric text (finite or spelled-out NaN/infinity); null if not numeric."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_PATTERN) | t.rlike(NONFINITE_PATTERN), t.try_cast("double"))


def round_half_up(x: Column, places: int = 4) -> Column:
    """Round half away from zero on the decimal value, identical in Spark and DuckDB."""
    scale = float(10**places)
    return F.when(x.isNotNull(), F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale))

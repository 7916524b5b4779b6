"""Text expressions for Yes/No fields and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind: ASCII, Unicode spaces and the
# information separators that Python's str.strip() also removes.
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def strip_all_space(c: Column) -> Column:
    """Remove surrounding white space of every kind (``trim`` only removes
    ASCII spaces and leaves tabs)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def normalize_text(c: Column) -> Column:
    """Surrounding white space removed, then lower-cased."""
    return F.lower(strip_all_space(c))


def yes_no_flag(c: Column) -> Column:
    """1 when the normalised text is ``yes``; 0 otherwise, including NULL."""
    return F.when(normalize_text(c) == F.lit("yes"), F.lit(1)).otherwise(F.lit(0))


def threshold_code(c: Column, low: str = "No", high: str = "Yes") -> Column:
    """First matching string bound wins in binary order: text <= ``low`` is 0,
    else text <= ``high`` is 1, else NULL.  NULL text stays NULL."""
    return F.when(c <= F.lit(low), F.lit(0)).when(c <= F.lit(high), F.lit(1))


def yes_no_text(flag: Column) -> Column:
    """Render a boolean as ``Yes``; false and NULL become ``No``."""
    return F.when(flag, F.lit("Yes")).otherwise(F.lit("No"))

"""Small column expressions: trimming, NaN handling, rounding, division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space around titles and tickers:
# space, tab, newline, carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"
_WS_CLASS = "[ \\t\\n\\r\\f\\x0B]"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (``trim`` only drops spaces)."""
    return F.regexp_replace(col, f"^{_WS_CLASS}+|{_WS_CLASS}+$", "")


def blank_to_null(col: Column) -> Column:
    """Trimmed text, or NULL when nothing is left."""
    s = strip_ws(col)
    return F.when(F.length(s) > 0, s)


def nan_to_null(col: Column) -> Column:
    """NaN compares greater than every number in Spark; treat it as missing."""
    return F.when(~F.isnan(col), col)


def safe_div(num: Column, den: Column) -> Column:
    """``num / den``, NULL when the denominator is 0 or NULL."""
    return F.try_divide(num, F.when(den != 0, den))


def round_to(col: Column, places: int) -> Column:
    """Half-up rounding of a double to ``places`` decimals."""
    return F.round(col, places)


def sign(col: Column) -> Column:
    """-1, 0 or 1 as a double; NULL stays NULL."""
    return F.signum(col)


def exact_mean(col: Column, places: int) -> Column:
    """Mean of values that carry ``places`` decimals, rounded half-up to
    ``places`` in decimal arithmetic, as a double.

    Averaging the doubles directly can land a hair below an exact
    half-way mean and round the wrong way.
    """
    dec = col.cast(f"decimal(20,{places})")
    return F.round(F.avg(dec), places).cast("double")

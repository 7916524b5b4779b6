"""Time expressions: zone conversion, whole-second differences and parsing of
browser-reported time text.  All timestamps are TIMESTAMP_NTZ, so results do
not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def ntz(text: str) -> Column:
    """A TIMESTAMP_NTZ literal."""
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def local_to_utc(ts: Column, zone: str) -> Column:
    """Read ``ts`` as wall time in ``zone`` and convert it to UTC, honouring
    daylight saving; a repeated hour takes the earlier (daylight) offset."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), ts)


def utc_bound(text: str, zone: str | None) -> Column:
    """A window bound given as wall time in ``zone`` (or as stored when zone
    is None), as a UTC literal that constant-folds into the scan filter."""
    lit = ntz(text)
    return lit if zone is None else local_to_utc(lit, zone)


def whole_seconds(start: Column, end: Column) -> Column:
    """``end - start`` in whole seconds, truncated toward zero."""
    return _div(F.timestamp_diff("MICROSECOND", start, end), 1_000_000)


def _div(num: Column, den: int) -> Column:
    # Integral division in Spark truncates toward zero, like Java's long division.
    return F.when(num >= 0, F.floor(num / F.lit(den))).otherwise(-F.floor(-num / F.lit(den))).cast("bigint")


# month/day/year with 1-2 digit month and day, optional " H:M:S[.fraction]"
_US = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{1,2}):(\d{1,2})(\.\d{1,6})?)?\z"
# ISO year-month-day, optional "THH:mm:ss[.fraction]"
_ISO = r"^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?)?\z"


# Separators of both shapes; a text that passed one of the patterns splits
# into 3 (date), 6 (date and time) or 7 (with fraction) digit tokens.
_SEPARATORS = r"[-/ :T.]"


def _parse_shapes(us: Column, iso: Column, tokens: Column) -> Column:
    def pick(us_idx: int, iso_idx: int) -> Column:
        return F.when(us, F.get(tokens, us_idx)).when(iso, F.get(tokens, iso_idx))

    year = pick(2, 0).cast("int")
    month = pick(0, 1).cast("int")
    day = pick(1, 2).cast("int")
    hour = F.coalesce(pick(3, 3).cast("int"), F.lit(0))
    minute = F.coalesce(pick(4, 4).cast("int"), F.lit(0))
    sec_whole = F.coalesce(pick(5, 5).cast("int"), F.lit(0))
    frac = F.coalesce(F.concat(F.lit("."), pick(6, 6)), F.lit(""))
    seconds = F.concat(sec_whole.cast("string"), frac).cast("decimal(16,9)").cast("decimal(8,6)")
    valid = (
        (us | iso)
        & month.between(1, 12)
        & day.between(1, 31)
        & hour.between(0, 23)
        & minute.between(0, 59)
        & sec_whole.between(0, 59)
    )
    return F.when(valid, F.try_make_timestamp_ntz(year, month, day, hour, minute, seconds))


def parse_client_ts(text: Column) -> Column:
    """Parse browser time text given month-first (``9/14/2020 13:05:07``) or
    ISO (``2020-09-14T13:05:07``); a date alone means midnight.  Surrounding
    spaces are ignored, other white space isn't; seconds may have up to six decimals.
    Junk and impossible dates or times give NULL.  For whole tables prefer :func:`with_client_ts`, which evaluates the shared
    parts once per row."""
    t = F.trim(text)
    return _parse_shapes(t.rlike(_US), t.rlike(_ISO), F.split(t, _SEPARATORS))


def with_client_ts(df: DataFrame, text: str, out: str) -> DataFrame:
    """``df`` with ``out``, the time parsed from column ``text`` as by
    :func:`parse_client_ts`.  The stripped text, its two shape tests and its
    tokens are projected first, so each runs once per row instead of once
    in every branch that reads a field."""
    cols = [c for c in df.columns if c != out]
    t = F.trim(F.col(text))
    shaped = df.select(
        *cols,
        t.rlike(_US).alias("_ct_us"),
        t.rlike(_ISO).alias("_ct_iso"),
        F.split(t, _SEPARATORS).alias("_ct_tokens"),
    )
    parsed = _parse_shapes(F.col("_ct_us"), F.col("_ct_iso"), F.col("_ct_tokens"))
    return shaped.select(*cols, parsed.alias(out))

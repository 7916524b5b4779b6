"""Cohort CSV exports: writing headed CSV folders, and parsing the raw lines
of exported files back into typed study rows with malformed lines set aside.

Parsing runs on Spark's built-in string functions, one line per row, so it
scales with the number of lines and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column order of a cohort export (the study table from home_purchase_status
# on), with the type each field parses to.
EXPORT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("home_purchase_status", T.StringType()),
    ("device_type", T.StringType()),
    ("user_visit_type", T.StringType()),
    ("year_built", T.IntegerType()),
    ("q2b_density", T.DoubleType()),
    ("residence_type", T.StringType()),
    ("construction_type", T.StringType()),
    ("replacement_amount_number", T.DoubleType()),
    ("square_footage", T.DoubleType()),
    ("total_rpa", T.DoubleType()),
    ("total_rpu", T.DoubleType()),
    ("total_revenue", T.DoubleType()),
    ("unique_purchase_clicks", T.LongType()),
    ("unique_bridge_clicks", T.LongType()),
    ("is_site_applicant", T.StringType()),
    ("is_site_customer", T.StringType()),
]

# Export file names and the arm label each one carries.
EXPOSED_FILE = "clicked_link.csv"
UNEXPOSED_FILE = "not_clicked_link.csv"
EXPOSED_LABEL = "link click"
UNEXPOSED_LABEL = "Not link click"

# Text that must be quoted: empty, or holding a quote, comma or line break,
# or starting or ending with white space.
_NEEDS_QUOTES = r'^$|[",\r\n]|^\s|\s$'
# Stand-in used while reading for a quoted empty field, so that it reads
# back as empty text while an unquoted empty field reads back as missing.
_EMPTY_MARK = "\u0000"


def csv_field(c: Column, dtype: T.DataType) -> Column:
    """One CSV field: missing values become an empty field; text is quoted
    (quotes doubled) when it needs it; numbers keep their text form."""
    if isinstance(dtype, T.StringType):
        quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
        text = F.when(c.rlike(_NEEDS_QUOTES), quoted).otherwise(c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def write_headed_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headed CSV folder, replacing any earlier export.  Every part file starts with
    the header; without rows there is a header alone.

    Spark's CSV writer can't leave missing values bare while it quotes padded text, so the lines are
    put together here and written as text, in files that end in ``.txt``.
    """
    header = F.lit(",".join(df.columns))
    line = F.concat_ws(",", *[csv_field(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields])
    # The lower 33 bits number the rows of a partition, and each partition becomes one file.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    lines = df.sparkSession.range(1).select(header) if df.isEmpty() else df.select(F.when(first, F.concat(header, F.lit("\n"), line)).otherwise(line))
    lines.write.mode("overwrite").option("maxRecordsPerFile", 0).text(path)


def read_headed_csv(spark, path: str, schema: T.StructType) -> DataFrame:
    """Read an export written by :func:`write_headed_csv`: empty fields are
    missing, quoted empty fields are empty text, and quoted text may hold line breaks."""
    raw = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", _EMPTY_MARK)
        .option("multiLine", "true")
        .option("lineSep", "\n")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return raw.select(
        *[
            F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def export_schema(upper: bool = True) -> T.StructType:
    return T.StructType([T.StructField(n.upper() if upper else n, t) for n, t in EXPORT_COLUMNS])


# A comma and the field after it; commas inside double quotes belong to the field.
_FIELD = r',((?:[^",]++|"[^"]*+")*+)'
_QUOTED = r'^"[^"]*+(?:""[^"]*+)*+"$'
_NUMBER = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$"
_PAD = r"^ +| +$"


def _clean_field(x: Column) -> Column:
    """Field text without padding and surrounding quotes (a doubled quote
    inside becomes one); empty and NA are missing."""
    t = F.regexp_replace(x, _PAD, "")
    unquoted = F.when(
        t.rlike(_QUOTED), F.regexp_replace(F.regexp_replace(t, r'^"|"$', ""), '""', '"')
    ).otherwise(t)
    text = F.regexp_replace(unquoted, _PAD, "")
    return F.when((text == F.lit("")) | (text == F.lit("NA")), F.lit(None)).otherwise(text)


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Classify each data line (``line_no`` > 1) of raw export lines.

    Returns ``line_id, file_name, line_no, line, cohort_type, reason`` and one
    typed column per export field.  ``reason`` is NULL for a valid line; the
    typed fields are NULL unless the line is valid."""
    file_base = F.regexp_extract(F.col("file_name"), r"([^/]*)$", 1)
    cohort = F.when(file_base == F.lit(EXPOSED_FILE), F.lit(EXPOSED_LABEL)).when(
        file_base == F.lit(UNEXPOSED_FILE), F.lit(UNEXPOSED_LABEL)
    )
    quote_count = F.length(F.col("line")) - F.length(F.regexp_replace(F.col("line"), '"', ""))
    raw = F.regexp_extract_all(F.concat(F.lit(","), F.col("line")), F.lit(_FIELD), 1)
    staged = lines.where(F.col("line_no") > 1).select(
        "line_id",
        "file_name",
        "line_no",
        "line",
        cohort.alias("cohort_type"),
        (quote_count % 2 == 0).alias("_balanced"),
        F.size(raw).alias("_n"),
        F.transform(raw, _clean_field).alias("_v"),
    )
    checks: list[tuple[Column, str]] = [
        (F.trim(F.col("line")) == F.lit(""), "empty line"),
        (~F.col("_balanced"), "unbalanced quote"),
        (F.col("_n") != F.lit(len(EXPORT_COLUMNS)), "wrong field count"),
    ]
    typed: list[tuple[str, Column]] = []
    for i, (name, dtype) in enumerate(EXPORT_COLUMNS):
        v = F.get(F.col("_v"), i)
        if isinstance(dtype, T.StringType):
            typed.append((name, v))
            continue
        number = v.isNull() | v.rlike(_NUMBER)
        as_double = v.try_cast("double")
        if isinstance(dtype, (T.IntegerType, T.LongType)):
            # Decimals keep whole numbers exact over the full range of the type.
            exact = v.try_cast("decimal(38,10)")
            whole = v.isNull() | F.coalesce((exact == F.floor(exact)) & exact.try_cast(dtype).isNotNull(), F.lit(False))
            checks.append((~(number & whole), f"not a whole number: {name}"))
            typed.append((name, exact.try_cast(dtype)))
        else:
            checks.append((~number, f"not a number: {name}"))
            typed.append((name, as_double))
    reason = F.lit(None).cast("string")
    for cond, text in reversed(checks):
        reason = F.when(cond, F.lit(text)).otherwise(reason)
    classified = staged.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    return classified.select(
        "line_id",
        "file_name",
        "line_no",
        "line",
        "cohort_type",
        "reason",
        *[F.when(valid, expr).alias(name) for name, expr in typed],
    )


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Typed study rows of the valid lines, repeated lines included."""
    return parsed.where(F.col("reason").isNull()).select(
        "line_id", "cohort_type", *[name for name, _ in EXPORT_COLUMNS]
    )


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Quarantine: malformed lines with their id, file and reason."""
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "line", "reason")


def line_counts(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per file: all lines, header lines, valid and malformed data lines, and
    data lines repeating the exact text of an earlier data line."""
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("line_no") == 1).alias("header_lines"),
    )
    # Repeats: count per (file, text) first, so a hot text pre-aggregates.
    repeats = (
        lines.where(F.col("line_no") > 1)
        .groupBy("file_name", "line")
        .agg(F.count(F.lit(1)).alias("k"))
        .groupBy("file_name")
        .agg(F.sum(F.col("k") - 1).alias("repeated"))
    )
    quality = parsed.groupBy("file_name").agg(
        F.count_if(F.col("reason").isNull()).alias("valid"),
        F.count_if(F.col("reason").isNotNull()).alias("malformed"),
    )
    joined = per_file.join(quality, "file_name", "left").join(repeats, "file_name", "left")
    return joined.select(
        "file_name",
        "lines",
        "header_lines",
        F.coalesce(F.col("valid"), F.lit(0)).cast("bigint").alias("valid"),
        F.coalesce(F.col("malformed"), F.lit(0)).cast("bigint").alias("malformed"),
        F.coalesce(F.col("repeated"), F.lit(0)).cast("bigint").alias("repeated"),
    )

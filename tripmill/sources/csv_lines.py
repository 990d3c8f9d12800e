"""Parsing raw CSV feed files kept as one row per line.

A file is the set of its lines ordered by ``line_no``; line 1 is the header.
Fields split at commas outside double quotes; a field wholly wrapped in
double quotes loses them (and may contain commas); other text is kept
exactly. An empty field, quoted or not, is NULL. Empty lines are skipped.

Everything is built-in Spark SQL: a regex ``split`` per line and array
functions, so lines never leave the JVM. Each file's header is attached to
its records by an equi-join on ``file_name``; adaptive execution turns that
into a broadcast when the headers turn out small at run time, and a
shuffle join otherwise. No file is ever gathered into one task as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.schema import CANONICAL_COLUMNS, GREEN, YELLOW

# A comma and the field after it, read from the left: text without commas and
# quotes, and quoted parts, which an unclosed quote extends to the line's end.
FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+(?:"|$))*+)'

UNKNOWN_LAYOUT = "unknown"


def split_fields(line: Column) -> Column:
    """The line's fields as an array of text: unquoted, empty fields NULL."""
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    raw = F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1))
    return F.transform(raw, _field_value)


def _field_value(x: Column) -> Column:
    wrapped = (F.length(x) >= 2) & x.startswith('"') & x.endswith('"')
    unquoted = F.when(wrapped, x.substr(F.lit(2), F.length(x) - 2)).otherwise(x)
    return F.when(unquoted == "", F.lit(None).cast("string")).otherwise(unquoted)


def _sorted_lower(names) -> Column:
    return F.array(*[F.lit(n) for n in sorted(n.lower() for n in names)])


def layout_of(header: Column) -> Column:
    """'yellow' or 'green' when the header's names (ignoring case) are exactly
    that feed's names, in any order; 'unknown' otherwise."""
    names = F.array_sort(F.transform(header, lambda h: F.lower(h)))
    return (F.when(names == _sorted_lower(YELLOW.columns), F.lit(YELLOW.name))
            .when(names == _sorted_lower(GREEN.columns), F.lit(GREEN.name))
            .otherwise(F.lit(UNKNOWN_LAYOUT)))


def is_feed(header: Column) -> Column:
    """Whether the header names the pickup time of a yellow or green feed; other columns do no harm."""
    times = [layout.sources["PickUpDateTime"].lower() for layout in (YELLOW, GREEN)]
    return F.exists(header, lambda h: F.lower(h).isin(times))


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header names, their count and the detected layout."""
    parsed = lines.where(F.col("line_no") == 1).select(
        "file_name", split_fields(F.col("line")).alias("header"))
    return parsed.select("file_name", "header", F.size("header").alias("expected_count"),
                         layout_of(F.col("header")).alias("layout"))


def records(lines: DataFrame) -> DataFrame:
    """Every non-empty line after the header, with its fields and its file's header."""
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != "")).select(
        "file_name", "line_no", "line", split_fields(F.col("line")).alias("fields"))
    return (data.join(headers(lines), "file_name")
            .withColumn("field_count", F.size("fields")))


def parse_long(lines: DataFrame) -> DataFrame:
    """One row per record and header column: ``file_name, line_no, column_name, value``.

    Short records give NULL for their missing columns; surplus fields are
    dropped, so every record has exactly as many rows as its header has names.
    """
    recs = records(lines)
    return recs.select(
        "file_name", "line_no",
        F.posexplode("header").alias("pos", "column_name"),
        "fields",
    ).select("file_name", "line_no", "column_name",
             F.try_element_at("fields", (F.col("pos") + 1).cast("int")).alias("value"))


def layout_audit(lines: DataFrame) -> DataFrame:
    """Per file: detected layout and counts of data, blank, short and long lines."""
    body = lines.where(F.col("line_no") > 1).groupBy(
        "file_name", F.when(F.col("line") != "", F.size(split_fields(F.col("line")))).alias("n")).agg(
        F.count(F.lit(1)).alias("lines"))
    heads = headers(lines)

    def total(chosen: Column) -> Column:
        return F.sum(F.when(chosen, F.col("lines")).otherwise(0))

    per_file = body.join(heads.select("file_name", "expected_count"), "file_name").groupBy("file_name").agg(
        total(F.col("n").isNotNull()).alias("data_rows"), total(F.col("n").isNull()).alias("blank_lines"),
        total(F.col("n") < F.col("expected_count")).alias("short_rows"),
        total(F.col("n") > F.col("expected_count")).alias("long_rows"))
    zero = F.lit(0).cast("long")
    return heads.join(per_file, "file_name", "left").select(
        "file_name", "layout",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("data_rows", "blank_lines", "short_rows", "long_rows")])


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Records whose number of fields differs from their file's header."""
    return (records(lines).where(F.col("field_count") != F.col("expected_count"))
            .select("file_name", "line_no", "line",
                    F.col("field_count").cast("int").alias("field_count"),
                    F.col("expected_count").cast("int").alias("expected_count")))


def _source_index(header_lower: Column, names: list[str]) -> Column:
    """1-based position of the first of ``names`` found in the header, else 0."""
    return F.greatest(*[F.array_position(header_lower, n) for n in names]) if len(names) > 1 \
        else F.array_position(header_lower, names[0])


def conform_lines(lines: DataFrame) -> DataFrame:
    """Records of yellow and green files on the nine canonical text columns.

    Columns are found by header name, ignoring case, so any column order
    works; yellow files map the ``tpep_`` times and green files the ``lpep_``
    times. Short records give NULL for missing fields, and extra columns do no
    harm. Files without either feed's pickup time are left out here;
    :func:`layout_audit` reports them.
    """
    recs = records(lines).where(is_feed(F.col("header")))
    lower = F.transform("header", lambda h: F.lower(h))
    cols = []
    for c in CANONICAL_COLUMNS:
        names = sorted({YELLOW.sources[c].lower(), GREEN.sources[c].lower()})
        idx = _source_index(lower, names)
        cols.append(F.when(idx > 0, F.try_element_at("fields", idx.cast("int"))).alias(c))
    return recs.select("file_name", F.col("line_no").cast("int").alias("line_no"), *cols)

"""CSV event log parsing: header-based column mapping, type casting and validation.

Spark's CSV reader applies a schema by position and reports neither line numbers nor error reasons.
Sites send columns in any order and need to know which line is invalid, so files are read as lines
and split with built-in expressions.

A *lines* DataFrame has the `FILE` columns plus `deliveries`, `layout`, `line_no` and `line`. The
header is line 1; an empty file has an empty header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerf.functions.columns import pushdown_barrier
from kerf.sources.time_formats import (
    TimeFormats,
    best_date_format,
    parse_other_formats,
    select_parsed_time,
)

FILE = ("file_id", "site_id", "synced_on", "file_name")

# Maps each event column to its CSV header name.
HEADERS = {
    "ts": "DATE_TIME",
    "program": "G-CODE",
    "x": "X_POS",
    "y": "Y_POS",
    "feed_override": "FRO",
    "user_name": "USER",
    "machine": "MACHINE",
}
OPTIONAL = ("feed_override",)

# Strings that are parsed as null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

NUMBER = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
QUOTED_TEXT = r'(?:[^"]++|"")*+'
FIELD = rf'(?:"{QUOTED_TEXT}"?)?[^,]*+'
QUOTED_FIELD = rf'(?s)\A"({QUOTED_TEXT})"?(.*)'

LINES_PER_CHUNK = 2000


def unquote(field: Column) -> Column:
    """Remove CSV quoting from a field. A field is quoted only if it starts with a quote."""
    inner = F.replace(F.regexp_extract(field, QUOTED_FIELD, 1), F.lit('""'), F.lit('"'))
    unquoted = F.concat(inner, F.regexp_extract(field, QUOTED_FIELD, 2))
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({FIELD})"))
    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, ",")
    )


def with_layout(rows: DataFrame) -> DataFrame:
    """Replace `header` with a `layout` struct: field count, missing columns and column indexes."""
    names = F.col("header")
    indexes = [
        (F.array_position(names, header) - 1).alias(name)
        for name, header in HEADERS.items()
    ]
    required = F.lit(
        [header for name, header in HEADERS.items() if name not in OPTIONAL]
    )
    missing = F.array_join(F.array_except(required, names), ",")
    layout = F.struct(F.size(names).alias("width"), missing.alias("missing"), *indexes)
    return (
        rows.withColumn("header", split_fields(names))
        .withColumn("layout", layout)
        .drop("header")
    )


def delivered_lines(log_files: DataFrame) -> DataFrame:
    """Explode files delivered as table rows into lines, deduplicating repeated deliveries.

    Files are chunked first, so the deduplication shuffle also distributes a large file across
    many tasks.
    """
    lines = F.col("lines")
    text = F.replace("content", F.lit("\r\n"), F.lit("\n"))
    header = F.regexp_replace(lines[0], r"\A\uFEFF", "")
    chunk_starts = F.sequence(F.lit(1), F.size(lines), F.lit(LINES_PER_CHUNK))
    chunks = F.transform(
        chunk_starts, lambda start: F.slice(lines, start, LINES_PER_CHUNK)
    )
    line_no = F.col("chunk_no").cast("long") * LINES_PER_CHUNK + F.col("offset") + 1
    return (
        log_files.select(*FILE, F.split(text, "\n").alias("lines"))
        .select(
            *FILE,
            header.alias("header"),
            F.posexplode(chunks).alias("chunk_no", "chunk"),
        )
        .groupBy(*FILE, "header", "chunk_no")
        .agg(F.first("chunk").alias("chunk"), F.count("*").alias("deliveries"))
        .transform(with_layout)
        .select("*", F.posexplode("chunk").alias("offset", "line"))
        .select(*FILE, "deliveries", "layout", line_no.alias("line_no"), "line")
    )


def parse_lines(
    lines_df: DataFrame, time_format: TimeFormats | str | None = None
) -> DataFrame:
    """Parse each line into typed columns and set its `kind`: header, blank, bad, undated or event.

    A bad line retains its raw text and gets the first matching `reason`: header, shape, time or
    position. Timestamps are parsed as ISO unless `time_format` overrides it. With format detection
    enabled, all lines retain their raw text, and unparseable timestamps get candidates from the
    other formats in `readings`, for use by `apply_date_format`.
    """
    formats = TimeFormats.of(time_format)
    line = F.col("line")
    layout = F.col("layout")
    raw_fields = F.col("text")

    def extract_field(name: str) -> Column:
        value = F.get("fields", layout[name].cast("int"))
        return F.when(~value.isin(*NULL_TOKENS), value).alias(name)

    def parse_number(name: str) -> Column:
        return F.when(
            raw_fields[name].rlike(NUMBER), raw_fields[name].try_cast("double")
        )

    def is_unparseable(name: str) -> Column:
        return raw_fields[name].isNotNull() & F.isnull(name)

    typed_columns = {
        "ts": formats.parse(raw_fields["ts"]),
        **{name: parse_number(name) for name in ("x", "y", "feed_override")},
        **{name: raw_fields[name] for name in ("program", "user_name", "machine")},
    }
    quote_count = F.octet_length(line) - F.octet_length(
        F.replace(line, F.lit('"'), F.lit(""))
    )
    reason = (
        F.when((F.col("line_no") == 1) | (line == ""), None)
        .when(layout["missing"] != "", "header")
        .when(
            (quote_count.bitwiseAND(1) == 1) | (F.size("fields") > layout["width"]),
            "shape",
        )
        .when(is_unparseable("ts"), "time")
        .when(F.col("misplaced"), "position")
    )
    kind = (
        F.when(F.col("line_no") == 1, "header")
        .when(line == "", "blank")
        .otherwise(_classify_data_line())
    )
    candidates = F.when(
        formats.is_detected() & (F.col("reason") == "time"),
        parse_other_formats(raw_fields["ts"]),
    )
    parse_result = pushdown_barrier(
        F.struct(
            kind.alias("kind"),
            "reason",
            *HEADERS,
            "misplaced",
            candidates.alias("readings"),
        )
    )
    return (
        lines_df.withColumn("fields", split_fields(line))
        .withColumn("text", F.struct(*map(extract_field, HEADERS)))
        .withColumns(typed_columns)
        .withColumn("misplaced", is_unparseable("x") | is_unparseable("y"))
        .withColumn("reason", reason)
        .withColumn("outcome", parse_result)
        .select(*FILE, "deliveries", "layout.missing", "line_no", "line", "outcome.*")
        .withColumn("line_hash", F.xxhash64("line_no", line))
        .withColumn("line", F.when(F.isnotnull("reason") | formats.is_detected(), line))
    )


def apply_date_format(parsed_df: DataFrame) -> DataFrame:
    """Apply each line's non-ISO `date_format` and revalidate it. A null format leaves it unchanged."""
    reason = F.col("reason")
    date_format = F.col("date_format")
    has_time = (
        (F.col("kind") == "event")
        | (reason == "time")
        | ((reason == "position") & F.isnotnull("ts"))
    )
    revalidate = F.col("anew")
    new_reason = F.when(F.isnull("ts"), "time").when(F.col("misplaced"), "position")
    return (
        parsed_df.withColumn("anew", F.isnotnull(date_format) & has_time)
        .withColumn(
            "ts",
            F.when(
                revalidate, select_parsed_time(F.col("readings"), date_format)
            ).otherwise(F.col("ts")),
        )
        .withColumn("reason", F.when(revalidate, new_reason).otherwise(reason))
        .withColumn(
            "kind", F.when(revalidate, _classify_data_line()).otherwise(F.col("kind"))
        )
        .drop("anew", "date_format")
    )


def extract_events(parsed_df: DataFrame) -> DataFrame:
    """Return the typed events from parsed lines, including duplicates."""
    events_df = parsed_df.filter(F.col("kind") == "event")
    return events_df.select("file_id", "line_no", "site_id", "synced_on", *HEADERS)


def extract_bad_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their source, error reason and raw text."""
    bad_lines_df = parsed_df.filter(F.col("kind") == "bad")
    return bad_lines_df.select(
        "file_id", "line_no", "site_id", "synced_on", "reason", "line"
    )


def validate_files(parsed_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count each file's lines by kind, accepting files with no missing columns and no bad lines."""
    kind = F.col("kind")
    counts_df = parsed_df.groupBy(
        *FILE, "deliveries", F.col("missing").alias("missing_columns")
    ).agg(
        F.count_if(~kind.isin("header", "blank")).alias("data_lines"),
        F.count_if(kind == "event").alias("events"),
        F.count_if(kind == "bad").alias("bad_lines"),
        F.count_if(kind == "undated").alias("undated_lines"),
        *extra_aggs,
    )
    is_accepted = (F.col("missing_columns") == "") & (F.col("bad_lines") == 0)
    return counts_df.withColumn("accepted", is_accepted)


def describe_files(parsed_df: DataFrame) -> DataFrame:
    """Run `validate_files`, adding each file's time range, best date format and content fingerprint."""
    event_time = F.when(F.col("kind") == "event", F.col("ts"))
    has_valid_ts = F.isnotnull("ts") & F.coalesce(
        F.col("reason") == "position", F.lit(True)
    )
    return validate_files(
        parsed_df,
        F.min(event_time).alias("first_ts"),
        F.max(event_time).alias("last_ts"),
        best_date_format(has_valid_ts, F.col("readings")).alias("date_format"),
        F.bit_xor("line_hash").alias("fingerprint"),
    )


def _classify_data_line() -> Column:
    return (
        F.when(F.isnotnull("reason"), "bad")
        .when(F.isnull("ts"), "undated")
        .otherwise("event")
    )

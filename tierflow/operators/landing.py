"""Landed ride files as lines: records, header checks and per-file audits.

A landed file is a set of rows with ``file_name`` and ``line``, of which the
first line is known by ``is_first`` or ``line_no``. The same rules hold for
files and for stored tables of lines:

* a trailing carriage return is removed from every line;
* line 1 is the header and is skipped whatever it holds; empty lines are
  skipped, and every other line, also one of blanks, is a record;
* a record is split at each ``;`` outside fields in double quotes; enclosing
  quotes are removed and a doubled quote between them stands for one;
* fields bind by position to the seven ride columns; missing fields are NULL,
  extra ones are dropped, empty ones are NULL, all other text stays as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.rides import RIDE_COLUMNS, RIDE_HEADER, parse_distance, parse_ride_time

# A field with the ';' before it. A quote that is not closed before the next
# ';' or the end of the line is text like any other.
_FIELD = r';("(?:[^"]++|"")*+"(?=;|$)|[^;]*+)'


def clean_line(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def without_mark(line: Column) -> Column:
    """The line without a leading byte-order mark."""
    return F.when(line.startswith("\ufeff"), F.substring(line, 2, 1 << 30)).otherwise(line)


def split_record(line: Column) -> Column:
    """Split a record line into its raw fields (quotes still attached)."""
    return F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(_FIELD), F.lit(1))


def _field(fields: Column, position: Column) -> Column:
    raw = F.try_element_at(fields, position)
    quoted = (F.length(raw) > 1) & raw.startswith('"') & raw.endswith('"')
    text = F.when(quoted, F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))).otherwise(raw)
    return F.when(text != "", text)


def _is_first(lines: DataFrame) -> Column:
    return F.col("is_first") if "is_first" in lines.columns else F.col("line_no") == 1


def lines_to_records(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Turn landed lines into ride records, one row per non-empty data line.

    The result holds the seven raw text columns, ``source_file`` (the file
    name), ``field_count`` and any extra columns named in ``keep``.
    """
    text = clean_line(F.col("line"))
    return _records(lines.where(~_is_first(lines) & (text != "")), text, {name: F.lit(i + 1) for i, name in enumerate(RIDE_COLUMNS)}, keep)


def _records(lines: DataFrame, text: Column, positions: dict[str, Column], keep: tuple[str, ...] = ()) -> DataFrame:
    placed = lines.select(F.col("file_name").alias("source_file"), split_record(text).alias("_fields"), *(position.alias(f"_{name}") for name, position in positions.items()), *keep)
    return placed.select(
        *(_field(F.col("_fields"), F.col(f"_{name}")).alias(name) for name in positions), "source_file", F.size("_fields").alias("field_count"), *keep
    )


def file_layouts(first_lines: DataFrame) -> DataFrame:
    """How to read the files that have no ordinary header, from their first lines.

    Per file that can be read: ``file_path, columns, has_header``. The columns
    are those of its own header, if it has all seven in another order, or the
    declared ones, if its first line is a ride already: one of its first two
    fields is a time. Other files are left out.
    """
    header = without_mark(clean_line(F.col("line")))
    fields = split_record(header)
    times = [parse_ride_time(_field(fields, F.lit(i))).isNotNull() for i in (1, 2)]
    status = header_status(F.col("line"))
    found = first_lines.select(
        "file_path",
        F.when(status == "reordered", F.split(header, ";", -1)).when((status == "invalid") & (times[0] | times[1]), F.split(F.lit(RIDE_HEADER), ";")).alias("columns"),
        (status == "reordered").alias("has_header"),
    )
    return found.where("columns is not null")


def records_by_layout(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """The records of the files in ``layouts``, every field in its right column."""
    text = clean_line(F.col("line"))
    known = lines.join(layouts, "file_path").where(~(F.col("is_first") & F.col("has_header")))
    text = F.when(F.col("is_first"), without_mark(text)).otherwise(text)
    return _records(known.where(text != ""), text, {name: F.array_position("columns", name).cast("int") for name in RIDE_COLUMNS})


def header_check(lines: DataFrame) -> DataFrame:
    """Classify each file's header as 'ok', 'reordered' or 'invalid'.

    The header is line 1 without a leading byte-order mark and a trailing
    carriage return. 'reordered' means the same seven column names in another
    order. ``data_lines`` counts the non-empty lines after the header.
    """
    text = clean_line(F.col("line"))
    per_file = lines.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, text)).alias("header"),
        F.count_if((F.col("line_no") > 1) & (text != "")).alias("data_lines"),
    )
    return per_file.select("file_name", header_status(F.col("header")).alias("header_status"), "data_lines")


def header_status(first_line: Column) -> Column:
    """'ok', 'reordered' or 'invalid' for a file's first line (BOM and CR ignored)."""
    header = without_mark(clean_line(first_line))
    expected = F.array(*[F.lit(c) for c in sorted(RIDE_COLUMNS)])
    return (
        F.when(header == RIDE_HEADER, "ok")
        .when(F.array_sort(F.split(header, ";", -1)) == expected, "reordered")
        .otherwise("invalid")
    )


def ingestible_lines(lines: DataFrame) -> DataFrame:
    """Only the lines of files whose header is exactly the declared layout."""
    ok = header_check(lines).where(F.col("header_status") == "ok").select("file_name")
    return lines.join(ok, "file_name", "left_semi")


def file_audit(lines: DataFrame) -> DataFrame:
    """Per-file ingestion quality: lines, records, blank lines and rule failures."""
    text = clean_line(F.col("line"))
    after_header = F.col("line_no") > 1
    is_record = after_header & (text != "")
    fields = split_record(text)
    start = parse_ride_time(_field(fields, F.lit(1)))
    distance = parse_distance(_field(fields, F.lit(6)))
    return lines.groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_record).alias("records"),
        F.count_if(after_header & (text == "")).alias("blank_lines"),
        F.count_if(is_record & (F.size(fields) != len(RIDE_COLUMNS))).alias("bad_field_count"),
        F.count_if(is_record & start.isNull()).alias("bad_start"),
        F.count_if(is_record & distance.isNull()).alias("bad_distance"),
    )

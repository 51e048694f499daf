"""Landed extract files: one row per text line, parsed by dataset settings.

Each dataset (a producer of extract files) has a path prefix, a delimiter,
a header choice and its column order. A line is judged on its own, so lines
are parsed in parallel with no per-file step: the dataset is matched once per
distinct file path (few rows), the latest delivery of each path is found from
one row per delivery, and every line is then classified and split with native
string functions inside one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import bounded_broadcast
from starloom.schema import COLUMN_MAX_LENGTH, SOURCE_SCHEMA

# Kinds of line.
HEADER, BLANK, ACCEPTED, REJECTED = "header", "blank", "accepted", "rejected"

BYTE_ORDER_MARK = "﻿"
QUOTE = '"'
DECIMAL_INTEGER = r"\A[+-]?[0-9]+\z"

SETTINGS_COLUMNS = ("dataset_id", "path_prefix", "delimiter", "has_header", "columns", "enabled")
DELIVERY = ("file_path", "landed_at")


def spread_lines(lines: DataFrame) -> DataFrame:
    """Spread lines over every core before the CPU-heavy parse when the scan
    gives fewer splits than the cluster has cores (a few large files). A
    landing area of many files keeps its scan partitioning and no shuffle."""
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        return lines.repartition(cores)
    return lines


def match_datasets(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """Add each line's dataset settings (NULL when no prefix matches).

    The prefix test runs once per distinct path against the small settings
    table; when several prefixes begin a path the longest wins. The per-path
    result is stored, because finding it reads every line and later steps use it
    several times, and joins back to the lines on the path.
    """
    settings = datasets.select(*SETTINGS_COLUMNS)
    paths = lines.select("file_path").distinct()
    candidates = paths.join(
        bounded_broadcast(settings), F.col("file_path").startswith(F.col("path_prefix")), "left"
    )
    best = candidates.groupBy("file_path").agg(
        F.max_by(F.struct(*SETTINGS_COLUMNS), F.length("path_prefix")).alias("_ds")
    )
    per_path = best.select("file_path", *(F.col(f"_ds.{c}").alias(c) for c in SETTINGS_COLUMNS))
    per_path = per_path.checkpoint(eager=True)
    return lines.join(bounded_broadcast(per_path), "file_path", "left")


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of the latest delivery of each file path.

    Deliveries are reduced to one row each on every task before the shuffle,
    so a path delivered many times, or one huge file, costs no more than any
    other; the per-path latest delivery is stored, so the lines are read once to
    find it, and then joins back to the lines.
    """
    deliveries = lines.select(*DELIVERY).distinct()
    latest = deliveries.groupBy("file_path").agg(F.max("landed_at").alias("landed_at")).checkpoint(eager=True)
    return lines.join(bounded_broadcast(latest), list(DELIVERY), "left_semi")


def superseded_flags(lines: DataFrame) -> DataFrame:
    """One row per delivery with whether a later delivery of its path exists."""
    deliveries = lines.select(*DELIVERY).distinct()
    latest = deliveries.groupBy("file_path").agg(F.max("landed_at").alias("_latest"))
    return deliveries.join(latest, "file_path").select(
        *DELIVERY, (F.col("landed_at") < F.col("_latest")).alias("superseded")
    )


def clean_line(line: Column) -> Column:
    """Remove a leading byte-order mark and one trailing carriage return."""
    no_bom = F.regexp_replace(line, "^" + BYTE_ORDER_MARK, "")
    return F.regexp_replace(no_bom, r"\r\z", "")


REGEX_SPECIALS = set("\\^$.|?*+()[]{}")


def literal_pattern(delimiter: str) -> str:
    """A regular expression matching the delimiter literally. A single
    character keeps a one- or two-character form, which Java splits without
    running the regex engine."""
    if len(delimiter) == 1:
        return "\\" + delimiter if delimiter in REGEX_SPECIALS else delimiter
    return "\\Q" + delimiter + "\\E"


def split_fields(text: Column, delimiter: Column, delimiters: list[str]) -> Column:
    """Split on the delimiter outside double quotes, keeping empty fields.

    A quote opens a quoted field only at the field's start; elsewhere it is an
    ordinary character. Each known delimiter gets its own constant pattern, so
    each is compiled once per task; a line without quote marks takes a plain
    split.
    """
    unquoted = F.instr(text, QUOTE) == 0
    out = F.lit(None).cast("array<string>")
    for d in sorted(delimiters, reverse=True):
        plain = F.split(text, literal_pattern(d), -1)
        out = F.when(delimiter == F.lit(d), F.when(unquoted, plain).otherwise(_join_quoted(plain, d))).otherwise(out)
    return out


def _join_quoted(pieces: Column, delimiter: str) -> Column:
    """Put together again the pieces of quoted fields that hold delimiters: a
    field that starts with a quote goes on until its quotes are even."""
    nothing = F.lit(None).cast("string")

    def add(state: Column, piece: Column) -> Column:
        field = F.when(state["open"].isNull(), piece).otherwise(F.concat(state["open"], F.lit(delimiter), piece))
        quotes = F.length(field) - F.length(F.replace(field, F.lit(QUOTE), F.lit("")))
        closed = ~field.startswith(QUOTE) | (quotes % 2 == 0)
        fields = F.when(closed, F.concat(state["fields"], F.array(field))).otherwise(state["fields"])
        return F.struct(fields.alias("fields"), F.when(closed, nothing).otherwise(field).alias("open"))

    def finish(state: Column) -> Column:
        return F.when(state["open"].isNull(), state["fields"]).otherwise(F.concat(state["fields"], F.array(state["open"])))

    start = F.struct(F.array().cast("array<string>").alias("fields"), nothing.alias("open"))
    return F.aggregate(pieces, start, add, finish)


def dataset_delimiters(datasets: DataFrame) -> list[str]:
    """The distinct delimiters of the dataset settings (one row per dataset)."""
    return sorted(r["delimiter"] for r in datasets.select("delimiter").distinct().collect() if r["delimiter"] is not None)


def unquote_field(field: Column) -> Column:
    """A field's value: quotes removed from a quoted field and doubled quote
    marks inside it read as one; an empty value is NULL."""
    quoted = (F.length(field) >= 2) & field.startswith(QUOTE) & field.endswith(QUOTE)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit(QUOTE))
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value != "", value)


def parse_lines(lines: DataFrame, delimiters: list[str]) -> DataFrame:
    """Classify every line and parse the accepted ones into source columns.

    Expects the line columns plus the dataset settings of ``match_datasets``,
    and the delimiters those settings use (``dataset_delimiters``).
    Adds ``kind`` (header, blank, accepted or rejected), ``reason`` for a
    rejected line, and the eleven source columns, typed, for accepted lines.
    """
    # The cleaned text and its fields are columns of their own, so the split
    # runs once per line rather than once per use.
    staged = lines.withColumn("_text", clean_line(F.col("line"))).withColumn(
        "_fields", split_fields(F.col("_text"), F.col("delimiter"), delimiters)
    )
    fields = F.col("_fields")
    n_fields, n_columns = F.size(fields), F.size("columns")
    values = {}
    for field in SOURCE_SCHEMA.fields:
        # 0-based position of the column in the dataset's order; get() gives
        # NULL for a column the dataset lacks or a field the line lacks.
        index = F.array_position("columns", field.name).cast("int") - 1
        values[field.name] = unquote_field(F.get(fields, index))
    problems = [F.when(n_fields != n_columns, F.lit("field count"))]
    typed = {}
    for field in SOURCE_SCHEMA.fields:
        type_name = field.dataType.simpleString()
        if type_name in ("bigint", "int"):
            cast = F.expr(f"try_cast(`_v_{field.name}` AS {type_name})")
            typed[field.name] = cast
            problems.append(
                F.when(
                    F.col(f"_v_{field.name}").isNotNull()
                    & (~F.col(f"_v_{field.name}").rlike(DECIMAL_INTEGER) | cast.isNull()),
                    F.lit(f"not an integer: {field.name}"),
                )
            )
        else:
            typed[field.name] = F.col(f"_v_{field.name}")
            limit = COLUMN_MAX_LENGTH.get(field.name)
            if limit is not None:
                problems.append(
                    F.when(F.length(f"_v_{field.name}") > limit, F.lit(f"too long: {field.name}"))
                )
    header = F.col("has_header") & (F.col("line_number") == 1)
    with_values = staged.select("*", *(v.alias(f"_v_{name}") for name, v in values.items()))
    reason = F.coalesce(*problems)
    kind = (
        F.when(header, F.lit(HEADER))
        .when(F.col("_text") == "", F.lit(BLANK))
        .when(reason.isNull(), F.lit(ACCEPTED))
        .otherwise(F.lit(REJECTED))
    )
    parsed = with_values.withColumn("kind", kind).withColumn(
        "reason", F.when(F.col("kind") == REJECTED, reason)
    )
    ok = F.col("kind") == ACCEPTED
    return parsed.select(
        *lines.columns,
        "kind",
        "reason",
        *(F.when(ok, typed[f.name]).alias(f.name) for f in SOURCE_SCHEMA.fields),
    )


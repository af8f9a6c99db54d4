"""Landed CSV event files, held as lines: validation and header-bound parsing.

The landing area is modelled as a table of text lines (``file_name``,
``line_no``, ``line``; line 1 is the header) plus a listing of the files with
their byte sizes. Lines are split on the commas outside double quotes (quotes
are doubled inside a quoted field), so the whole parse is a column expression
that Spark runs on every executor. Data lines are bound to their own file's header by name, so files may
order their columns differently and carry extra ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corridorlens.functions.columns import RAW_TEXT_COLUMNS
from corridorlens.functions.text import MISSING_TOKENS, null_if_missing_token
from corridorlens.operators.joins import broadcast_if_small
from corridorlens.sources.facts import EXTRAS

# A field with the comma before it. Only a quote right after the comma opens a quoted
# field; quotes elsewhere are ordinary characters. Possessive quantifiers keep long lines
# from backtracking.
QUOTED = r'"((?:[^"]++|"")*+)"'
FIELD_PATTERN = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'

OPTIONAL_COLUMNS = ("channel",)

# Most files broadcast with their headers to the line-parsing tasks.
MAX_BROADCAST_FILES = 1_000_000

def split_csv_line(line: Column) -> Column:
    """Split one CSV line into its fields (array of strings), quotes removed.

    A trailing carriage return is dropped first. Empty fields stay as empty strings.
    """
    text = F.regexp_replace(line, "\r$", "")
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), F.lit(1))

    def unquote(f: Column) -> Column:
        inner = F.replace(F.regexp_extract(f, f"^{QUOTED}", 1), F.lit('""'), F.lit('"'))
        return F.when(f.rlike(f"^{QUOTED}"), F.concat(inner, F.regexp_extract(f, f"^{QUOTED}(.*)$", 2))).otherwise(f)

    return F.transform(raw, unquote)


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Lines with their fields: file_name, line_no, fields."""
    return lines.select("file_name", "line_no", split_csv_line(F.col("line")).alias("fields"))


def file_verdicts(
    lines: DataFrame, listing: DataFrame, required: Sequence[str] = RAW_TEXT_COLUMNS
) -> DataFrame:
    """One verdict per landed file, decided before anything is loaded.

    Files are those listed or present in the lines. First match wins:
    'missing' (listed without a size, or with a size but no lines), 'empty' (no
    lines), 'header_only', 'missing_columns' (a required name absent from the
    header, compared exactly), 'ragged' (a data line with more fields than the
    header), else 'ok'. Short lines are not errors. The result also carries
    the header fields for the loader.
    """
    per_file = parsed_lines(lines).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.first(F.when(F.col("line_no") == 1, F.col("fields")), ignorenulls=True).alias("header"),
        F.max(F.when(F.col("line_no") >= 2, F.size("fields"))).alias("_widest"),
        F.count_if(F.col("line_no") >= 2).alias("data_lines"),
    )
    listed = listing.select("file_name", "byte_size", F.lit(True).alias("_listed"))
    files = listed.join(per_file, on="file_name", how="full_outer")
    n_lines = F.coalesce(F.col("_lines"), F.lit(0))
    required_arr = F.array(*[F.lit(c) for c in required])
    absent = F.when(F.col("header").isNull(), F.array().cast("array<string>")).otherwise(
        F.array_sort(F.array_except(required_arr, F.col("header")))
    )
    is_listed = F.coalesce(F.col("_listed"), F.lit(False))
    verdict = (
        F.when(is_listed & F.col("byte_size").isNull(), F.lit("missing"))
        .when(is_listed & (F.col("byte_size") > 0) & (n_lines == 0), F.lit("missing"))
        .when(n_lines == 0, F.lit("empty"))
        .when(F.coalesce(F.col("data_lines"), F.lit(0)) == 0, F.lit("header_only"))
        .when(F.size(absent) > 0, F.lit("missing_columns"))
        .when(F.col("_widest") > F.size("header"), F.lit("ragged"))
        .otherwise(F.lit("ok"))
    )
    return files.select(
        "file_name",
        verdict.alias("verdict"),
        absent.alias("missing_columns"),
        F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint").alias("data_lines"),
        "header",
    )


def validate_csv_files(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Verdict per file: file_name, verdict, missing_columns, data_lines."""
    return file_verdicts(lines, listing).drop("header").orderBy("file_name")


def bind_by_header(
    data: DataFrame,
    columns: Sequence[str],
    tokens: Sequence[str] = MISSING_TOKENS,
    extras: bool = False,
) -> DataFrame:
    """Pick named columns out of ``fields`` using each row's ``header``.

    A name absent from the header, or a field beyond the end of a short line,
    gives null; so do empty fields and missing-value tokens. Other text is kept
    exactly, spaces included. With ``extras`` all other columns of the header
    follow as (name, value) pairs in header order.
    """

    def field(name: str) -> Column:
        pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
        value = F.when(pos > 0, F.try_element_at(F.col("fields"), pos))
        return null_if_missing_token(value, tokens).alias(name)

    def other(name: Column, i: Column) -> Column:
        value = null_if_missing_token(F.get("fields", i), tokens)
        bound = name.isin(*columns) & (F.array_position("header", name) == i + 1)
        return F.struct(name.alias("name"), value.alias("value"), bound.alias("bound"))

    selected = [field(c) for c in columns]
    if extras:
        others = F.filter(F.transform("header", other), lambda c: ~c["bound"])
        selected.append(F.transform(others, lambda c: F.struct(c["name"].alias("name"), c["value"].alias("value"))).alias(EXTRAS))
    return data.select("file_name", "line_no", *selected)


def ingest_csv_lines(
    lines: DataFrame,
    listing: DataFrame,
    required: Sequence[str] = RAW_TEXT_COLUMNS,
    optional: Sequence[str] = OPTIONAL_COLUMNS,
    extras: bool = False,
) -> DataFrame:
    """Raw text rows from every data line of the files whose verdict is 'ok'.

    Columns: file_name, line_no, the required columns and the optional ones
    (null where a file lacks them), and with ``extras`` all others as pairs.
    Lines of rejected files are not loaded.
    """
    accepted = file_verdicts(lines, listing, required).where(F.col("verdict") == "ok").select(
        "file_name", "header"
    )
    # One row per file: checkpoint it so the size check and the join read it once.
    accepted = broadcast_if_small(accepted.checkpoint(), MAX_BROADCAST_FILES)
    data = parsed_lines(lines.where(F.col("line_no") >= 2))
    joined = data.join(accepted, on="file_name", how="inner")
    return bind_by_header(joined, [*required, *optional], extras=extras)


def rejected_files(verdicts: DataFrame) -> DataFrame:
    """Files that will not be loaded, with the reason."""
    return verdicts.where(F.col("verdict") != "ok").select("file_name", "verdict", "missing_columns")

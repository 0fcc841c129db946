"""Feed file format, parsing and validation.

Lines end in LF or CRLF; a CR without an LF is part of the line. The header line is skipped without validation.
Every other non-empty line has ten positional fields, optionally double-quoted; an empty field is null.
One malformed line rejects the whole file. Spark's CSV reader is not used because it accepts values the format
forbids, such as exponents and extra decimal places, and cannot report the number of a malformed line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit, replace, split

from stubmill.operators.joins import lookup
from stubmill.operators.scratch import materialize_for_size_stats
from stubmill.sources.tables import MONEY, TIME

FEED_FOLDER = "sales-feed/"

FEED_COLUMN_TYPES = {
    "sale_id": "bigint",
    "listing_id": "bigint",
    "seller_id": "bigint",
    "buyer_id": "bigint",
    "event_id": "bigint",
    "date_id": "bigint",
    "qty_sold": "smallint",
    "price_paid": MONEY,
    "commission": MONEY,
    "sale_at": TIME,
}

# These patterns check syntax only. The cast catches out-of-range values and invalid timestamps.
_TYPE_PATTERNS = {
    "bigint": "-?[0-9]+",
    "smallint": "-?[0-9]+",
    MONEY: r"-?[0-9]{1,6}(?:\.[0-9]{1,2})?",
    TIME: "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}
_LINE_PATTERN = (
    r"\A"
    + ",".join(
        f'(?:{_TYPE_PATTERNS[dtype]}|"(?:{_TYPE_PATTERNS[dtype]})?")?'
        for dtype in FEED_COLUMN_TYPES.values()
    )
    + r"\z"
)

# Row-level lineage. Sorting by these columns orders the versions of a sale from oldest to newest.
LINEAGE_COLUMNS = ("dropped_at", "file_name", "line_no")


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Replace ``line`` with typed columns and a ``malformed`` flag."""
    passthrough_columns = [name for name in lines_df.columns if name != "line"]
    split_df = lines_df.select(
        *passthrough_columns,
        col("line").rlike(_LINE_PATTERN).alias("spelled_right"),
        split(replace("line", lit('"')), ",").alias("cells"),
    )
    typed_df = split_df.selectExpr(
        "*",
        *(
            f"try_cast(get(cells, {index}) AS {dtype}) AS {name}"
            for index, (name, dtype) in enumerate(FEED_COLUMN_TYPES.items())
        ),
    )
    cast_failure_exprs = (
        f"({name} IS NULL AND get(cells, {index}) <> '')"
        for index, name in enumerate(FEED_COLUMN_TYPES)
    )
    return typed_df.selectExpr(
        *FEED_COLUMN_TYPES,
        *passthrough_columns,
        f"NOT spelled_right OR {' OR '.join(cast_failure_exprs)} AS malformed",
    )


def parse(lines_df: DataFrame) -> DataFrame:
    """Parse non-empty data lines into typed columns and a ``malformed`` flag, keeping ``LINEAGE_COLUMNS``."""
    return parse_lines(
        lines_df.filter("line_no > 1 AND line <> ''").select(*LINEAGE_COLUMNS, "line")
    )


def _count_lines_per_file(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.groupBy("file_name").agg(
        count("*").alias("data_lines"),
        count_if("malformed").alias("bad_lines"),
        expr("min(IF(malformed, line_no, NULL)) AS first_bad_line"),
    )


def validate_files(files_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Return one row per feed file with its status (loaded or rejected), line counts and first malformed line."""
    counts_df = files_df.join(
        _count_lines_per_file(parsed_df), "file_name", "left"
    ).fillna(0, ["data_lines", "bad_lines"])
    return counts_df.selectExpr(
        "file_name",
        "dropped_at",
        "IF(bad_lines > 0, 'rejected', 'loaded') AS status",
        "data_lines",
        "bad_lines",
        "first_bad_line",
        "IF(bad_lines > 0, 0, data_lines) AS rows_loaded",
    )


def get_accepted_rows(
    parsed_df: DataFrame, file_status_df: DataFrame | None = None
) -> DataFrame:
    """Return rows from files with no malformed lines. Pass the ``validate_files`` result to avoid recounting."""
    counts_df = (
        _count_lines_per_file(parsed_df) if file_status_df is None else file_status_df
    )
    rejected_df = materialize_for_size_stats(
        counts_df.filter("bad_lines > 0").select("file_name")
    )
    return lookup(
        parsed_df.select("line_no", *FEED_COLUMN_TYPES, "dropped_at", "file_name"),
        rejected_df,
        "file_name",
        "anti",
    )

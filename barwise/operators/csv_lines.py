"""Strict line-by-line parsing of cached price files.

Spark's CSV reader is too permissive: it accepts ``NaN``, padded numbers and loosely formatted dates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.numeric import is_finite, to_bigint_or_null
from barwise.operators.panel import date_span, union_all
from barwise.schemas import BAR_COLUMNS, PRICE_FIELDS

LINE_KEY = ("file_id", "line_no")
HEADER = ",".join(BAR_COLUMNS)

_NUMBER_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_BAR_LINE_PATTERN = rf"\A{_DATE_PATTERN},[^,]++(?:,(?:{_NUMBER_PATTERN})?){{3}},{_NUMBER_PATTERN},(?:{_NUMBER_PATTERN})?\z"


def is_skipped() -> Column:
    """Whether the line is unreadable, empty or a header. These are neither valid nor malformed."""
    return F.col("line_text").isNull() | F.col("line_text").isin("", HEADER)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse non-skipped lines into typed bar columns and an ``is_good`` validity flag."""
    line = F.col("line_text")
    fields = F.when(line.rlike(_BAR_LINE_PATTERN), F.split(line, ","))
    # Passing the fields through a generator stops Spark from inlining the regex match into
    # every downstream filter that references one of them.
    split_lines = lines.where(~is_skipped()).withColumn(
        "fields", F.explode(F.array(fields))
    )
    raw_cols = {
        name: F.nullif(F.get("fields", i), F.lit(""))
        for i, name in enumerate(BAR_COLUMNS)
    }
    bar_date = raw_cols["date"].try_cast("date")
    numeric_cols = {
        name: raw_cols[name].try_cast("double") for name in (*PRICE_FIELDS, "volume")
    }
    is_valid = bar_date.isNotNull() & is_finite(
        F.greatest(*map(F.abs, numeric_cols.values()))
    )
    typed_cols = {
        "date": bar_date,
        "ticker": raw_cols["ticker"],
        **numeric_cols,
        "volume": _parse_volume(raw_cols["volume"]),
    }
    return split_lines.withColumns({**typed_cols, "is_good": is_valid}).drop("fields")


def _parse_volume(text: Column) -> Column:
    # Cast plain digits directly to bigint, since a double loses precision above 2^53.
    integer_part = F.substring_index(text, ".", 1).try_cast("bigint")
    return F.when(
        text.ilike("%e%"), to_bigint_or_null(text.try_cast("double"))
    ).otherwise(integer_part)


def get_valid_bars(parsed: DataFrame) -> DataFrame:
    """Return well-formed bars with their source file and line number, without deduplicating."""
    return parsed.where("is_good").select(*LINE_KEY, *BAR_COLUMNS)


def get_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return malformed lines with their raw text for manual review."""
    return parsed.where(~F.col("is_good")).select(*LINE_KEY, "line_text")


def count_lines_per_file(**lines_by_kind: DataFrame) -> DataFrame:
    """Return each file's line counts by kind, as ``n_<kind>``, and the date range of its bars."""
    tagged = union_all(
        df.withColumn("kind", F.lit(kind)) for kind, df in lines_by_kind.items()
    )
    counts = (
        F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in lines_by_kind
    )
    return tagged.groupBy("file_id").agg(*counts, *date_span())

"""Validation, price adjustment and upserts for the vendor's unadjusted feed."""

import math
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.dates import timestamp_ntz_literal, trading_date
from barwise.functions.numeric import (
    finite_or_null,
    is_finite,
    round_half_even,
    to_bigint_or_null,
)
from barwise.functions.windows import date_ordered_window
from barwise.operators.panel import deduplicate_bars, union_all, filter_to_lookback
from barwise.operators.ranking import latest_per_key
from barwise.schemas import BAR_COLUMNS, BAR_KEY

# Sort key that orders the records of one bar from oldest to latest.
RECORD_ORDER = ["fetched_at", "record_id"]

# Split and dividend adjustments applied to a stored bar after it was fetched.
_REPAIRS_SCHEMA = (
    "ARRAY<STRUCT<ex_date: DATE, previous_date: DATE, multiplier: DOUBLE>>"
)

# Vendor rounding can shift an adjustment factor by a small relative error, plus two cents of price.
_FACTOR_TOLERANCE = 1e-4
_PRICE_TOLERANCE = 0.02
# A factor change above this ratio is too large to be a dividend.
_MIN_SPLIT_RATIO = 1.2
# A longer gap means bars are missing from the whole feed, so a factor change cannot be dated.
_MAX_GAP_DAYS = 30


def has_symbol() -> Column:
    """Whether the record has a non-empty symbol."""
    return F.col("symbol").isNotNull() & (F.col("symbol") != "")


def is_valid_record() -> Column:
    """Whether the record has a symbol, a bar time and a finite adjusted close."""
    return has_symbol() & F.col("bar_time").isNotNull() & is_finite(F.col("adj_close"))


def get_valid_records(feed: DataFrame) -> DataFrame:
    """Return the valid records, adding each bar's ``ticker`` and exchange ``date``."""
    return feed.where(is_valid_record()).withColumns(
        {"ticker": F.col("symbol"), "date": trading_date(F.col("bar_time"))}
    )


def _adjustment_factor() -> Column:
    return F.try_divide("adj_close", finite_or_null(F.col("close")))


def adjust_prices(records: DataFrame) -> DataFrame:
    """Adjust prices for splits and dividends by ``adj_close / close``. Volume is not adjusted."""
    factor = _adjustment_factor()
    return records.withColumns(
        {
            **{
                name: finite_or_null(F.col(name)) * factor
                for name in ("open", "high", "low")
            },
            "close": F.col("adj_close"),
            "volume": to_bigint_or_null(F.col("volume")),
        }
    )


def latest_records(feed: DataFrame) -> DataFrame:
    """Return the latest valid record per bar, with adjusted prices and ``RECORD_ORDER`` columns."""
    latest = latest_per_key(get_valid_records(feed), BAR_KEY, RECORD_ORDER)
    return adjust_prices(latest).select(*BAR_COLUMNS, *RECORD_ORDER)


def feed_to_bars(feed: DataFrame, as_of: date) -> DataFrame:
    """Convert the feed to an adjusted price panel for the lookback window."""
    return filter_to_lookback(latest_records(feed), as_of).select(*BAR_COLUMNS)


def get_validation_rules() -> dict[str, Column]:
    """Return failure conditions by rule name. ``adj_close`` is the only required numeric field."""
    prices = [F.col(name) for name in ("open", "high", "low", "close", "adj_close")]
    high = F.col("high")
    low = F.col("low")
    volume = F.col("volume")
    return {
        "no_symbol": ~has_symbol(),
        "no_time": F.col("bar_time").isNull(),
        "future_time": F.col("bar_time") > F.col("fetched_at"),
        "no_close": ~is_finite(F.col("adj_close")),
        "bad_price": (F.least(*prices) <= 0) | F.lit(math.inf).isin(*prices),
        "high_below_low": finite_or_null(high) < finite_or_null(low),
        "bad_volume": (volume < 0) | (volume == math.inf),
    }


def with_failure_reasons(feed: DataFrame) -> DataFrame:
    """Deduplicate records and add their failed rules as comma-separated ``reasons``, empty if none."""
    failed_rules = (
        F.when(is_violated, name)
        for name, is_violated in get_validation_rules().items()
    )
    return feed.distinct().withColumn("reasons", F.concat_ws(",", *failed_rules))


def count_rule_violations(records: DataFrame) -> DataFrame:
    """Count the records that violate each ``rule``, as ``n_records``."""
    counts = records.agg(
        *(
            F.count_if(is_violated).alias(name)
            for name, is_violated in get_validation_rules().items()
        )
    )
    return counts.unpivot([], counts.columns, "rule", "n_records")


def build_initial_store(
    prices: DataFrame, fetched_at: datetime | None = None, keep_copies: bool = False
) -> DataFrame:
    """Build the initial ``merge_bars`` target: stored prices, deduplicated and marked unchanged.

    ``keep_copies`` skips deduplication, for tables that deduplicate while laying out their rows.
    """
    audit_cols = {
        "origin": F.lit("kept"),
        "fetched_at": (
            timestamp_ntz_literal(fetched_at)
            if fetched_at
            else F.lit(None).cast("timestamp_ntz")
        ),
        "record_id": F.lit(None).cast("bigint"),
        "repairs": F.array().cast(_REPAIRS_SCHEMA),
    }
    return (prices if keep_copies else deduplicate_bars(prices)).withColumns(audit_cols)


def feed_to_changes(feed: DataFrame, as_of: date) -> DataFrame:
    """Convert the feed's bars within the lookback window to a change set for ``merge_bars``."""
    bars = filter_to_lookback(latest_records(feed), as_of)
    return bars.withColumn("repairs", F.array().cast(_REPAIRS_SCHEMA))


def merge_bars(store: DataFrame, changes: DataFrame, how: str = "full") -> DataFrame:
    """Upsert ``changes`` into the store, replacing matched bars in full and inserting new ones.

    ``action`` records this merge's result for a bar: ``kept``, ``inserted`` or ``replaced``.
    ``origin`` records the first change made by any merge, so replaying the same bars preserves it
    and ``is_changed`` is false. A repaired bar is not overwritten by its own source record.
    With ``how="right"``, the ``kept`` bars are omitted.
    """
    new_names = {name: f"new_{name}" for name in changes.columns if name not in BAR_KEY}
    joined = store.join(changes.withColumnsRenamed(new_names), BAR_KEY, how)
    is_kept = F.col("new_close").isNull()
    origin = F.col("origin")
    is_repaired = (F.size("repairs") > 0) & (
        F.col("record_id") == F.col("new_record_id")
    )
    merged_cols = {
        name: F.when(is_kept | is_repaired, F.col(name)).otherwise(F.col(new_name))
        for name, new_name in new_names.items()
    }
    action = (
        F.when(is_kept, "kept").when(origin.isNull(), "inserted").otherwise("replaced")
    )
    first_action = F.coalesce(F.nullif(origin, F.lit("kept")), action)
    is_changed = F.struct(*merged_cols, origin) != F.struct(
        *merged_cols.values(), first_action
    )
    audit_cols = {"origin": first_action, "action": action, "is_changed": is_changed}
    return joined.withColumns(merged_cols | audit_cols).select(
        *store.columns, "action", "is_changed"
    )


def corporate_actions(feed: DataFrame) -> DataFrame:
    """Return each confirmed adjustment factor change between ``previous_date`` and ``ex_date``.

    ``action_type`` classifies the change. ``ratio`` is the multiplier for all earlier prices:
    0.5 for a two-for-one split and slightly below 1 for a dividend.
    """
    factor_ratio = F.col("ratio")
    is_split = F.greatest(factor_ratio, 1 / factor_ratio) > _MIN_SPLIT_RATIO
    action_type = (
        F.when(is_split, "split").when(factor_ratio > 1, "dividend").otherwise("other")
    )
    action_cols = action_type.alias("action_type"), (1 / factor_ratio).alias("ratio")
    return _detect_adjustment_changes(feed).select(
        "ticker", F.col("date").alias("ex_date"), "previous_date", *action_cols
    )


def _detect_adjustment_changes(feed: DataFrame) -> DataFrame:
    """Find the dates on which a ticker's adjustment factor shifts to a new stable level.

    ``ratio`` is the divisor applied to earlier prices: 2 for a two-for-one split and slightly above
    1 for a dividend. Bars are compared only within a fetch, because only those were adjusted at the
    same time, and only if consecutive, since otherwise the date is ambiguous. A bad record also
    causes a step change, so both levels must be confirmed: either by the adjacent bars, in the same
    fetch or in their latest versions, or by another fetch showing the same change. Records dated
    after their own fetch time are ignored.
    """
    records = get_valid_records(feed).where(~get_validation_rules()["future_time"])
    latest_per_fetch = latest_per_key(records, [*BAR_KEY, "fetched_at"], ["record_id"])
    calendar = records.select(BAR_KEY).distinct()
    calendar = calendar.withColumn(
        "previous_date", F.lag("date").over(date_ordered_window())
    )
    # Treat the latest versions as an extra fetch with a NULL timestamp, used only for confirmation.
    latest_per_bar = latest_per_key(records, BAR_KEY, RECORD_ORDER).drop("fetched_at")
    prices = union_all([latest_per_fetch, latest_per_bar])
    prices = prices.where(
        (finite_or_null(F.col("close")) > 0) & (F.col("adj_close") > 0)
    )
    is_actual_fetch = F.col("fetched_at").isNotNull()
    has_stable_levels = F.col("n_level") == 2

    fetch_window = Window.partitionBy("ticker", "fetched_at").orderBy("date")
    factor = _adjustment_factor()
    ratio = F.col("ratio")
    tolerance = F.col("noise")
    min_price = F.least("adj_close", F.lag("adj_close").over(fetch_window))
    comparison_cols = {
        "ratio": factor / F.lag(factor).over(fetch_window),
        "noise": _FACTOR_TOLERANCE + _PRICE_TOLERANCE / min_price,
        "previous_date": F.lag("date").over(fetch_window),
    }
    is_step = F.abs(ratio - 1) > tolerance
    neighbour_window = fetch_window.rowsBetween(-1, 1)
    neighbour_counts = {"n_steps": F.count_if(is_step), "n_level": F.count_if(~is_step)}
    candidates = (
        prices.withColumns(comparison_cols)
        .withColumns(
            {
                name: count.over(neighbour_window)
                for name, count in neighbour_counts.items()
            }
        )
        .where(
            is_step & (F.col("n_steps") == 1) & (is_actual_fetch | has_stable_levels)
        )
        .where(F.datediff("date", "previous_date") <= _MAX_GAP_DAYS)
        .join(calendar, calendar.columns, "semi")
    )
    ratio_window = Window.partitionBy(*BAR_KEY).orderBy("ratio", "fetched_at")
    relative_diffs = (
        F.abs(offset_fn(ratio).over(ratio_window) / ratio - 1)
        for offset_fn in (F.lag, F.lead)
    )
    is_confirmed = is_actual_fetch & (
        has_stable_levels | (F.least(*relative_diffs) <= tolerance)
    )
    confirmed = candidates.withColumn("is_confirmed", is_confirmed).where(
        "is_confirmed"
    )
    return latest_per_key(confirmed, BAR_KEY, ["fetched_at"])

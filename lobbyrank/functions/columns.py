"""Column expressions shared by the operators.  All are built-in Spark functions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 20 text fields of a player record, in their position order 0-19.
RECORD_FIELDS: tuple[str, ...] = (
    "game_id", "league_index", "age", "hours_per_week", "total_hours", "apm",
    "select_by_hotkeys", "assign_to_hotkeys", "unique_hotkeys", "minimap_attacks",
    "minimap_right_clicks", "number_of_pacs", "gap_between_pacs", "action_latency",
    "actions_in_pac", "total_map_explored", "workers_made", "unique_units_made",
    "complex_units_made", "complex_abilities_used",
)

# A plain decimal: optional minus, digits, optional point followed by digits.
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
DIGITS_PATTERN = r"^[0-9]+\z"
# A number in digits, with an optional exponent: no names like NaN, no type suffixes.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_decimal(c: Column) -> Column:
    """True when the text is a plain decimal; null text gives false."""
    return F.coalesce(c.rlike(DECIMAL_PATTERN), F.lit(False))


def is_digits(c: Column) -> Column:
    return F.coalesce(c.rlike(DIGITS_PATTERN), F.lit(False))


def nearest_bucket(value: Column, width: float) -> Column:
    """The bucket of a value: the nearest multiple of ``width``, halves rounded up (toward
    +infinity), so 62.5 with width 25 is bucket 3 and -62.5 is bucket -2."""
    return F.floor(value / F.lit(float(width)) + F.lit(0.5)).cast("bigint")


def feature_value(c: Column, name: str, missing_token: str | None) -> Column:
    """A record field read as a double.  With a missing token, null and the exact token read
    as 0.0; without one, null fails the job.  Any other text that is not a number fails the job, empty
    text included, whether or not the session casts in ANSI mode."""
    number = F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))
    number = F.when(F.abs(number) < float("inf"), number)
    bad = F.raise_error(F.concat(F.lit(f"{name} is not a number: "), c)).cast("double")
    checked = F.when(number.isNull(), bad).otherwise(number)
    if missing_token is not None:
        return F.when(c.isNull() | (c == missing_token), F.lit(0.0)).otherwise(checked)
    return F.when(c.isNull(), F.raise_error(F.lit(f"{name} is null")).cast("double")).otherwise(
        checked)


def node_name(kind: Column | str, key: Column) -> Column:
    """Node name of the graph: the kind followed by the integer key in plain decimal
    (``player7``, ``ping3``, ``hrs-1``)."""
    k = F.lit(kind) if isinstance(kind, str) else kind
    return F.concat(k, key.cast("string"))


def record_line(fields: list[str] | tuple[str, ...], trailing: Column | None = None) -> Column:
    """The fields joined by single commas with no quoting; a null field becomes empty text.
    ``trailing`` (for example the priority) is appended as the last field."""
    parts = [F.coalesce(F.col(f), F.lit("")) for f in fields]
    if trailing is not None:
        parts.append(trailing.cast("string"))
    return F.concat_ws(",", *parts)


def rank_key(score: Column, n: Column | int) -> Column:
    """The tie-aware ranking value of a score: ``round(score * N, 9)``.  Scores that agree to
    nine decimals after scaling by the queue size are ties, so float summation order cannot flip
    a ranking."""
    n_col = F.lit(n) if isinstance(n, int) else n
    return F.round(score * n_col.cast("double"), 9)

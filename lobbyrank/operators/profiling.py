"""Data-quality checks over queues, saved queue text and raw uploads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyrank.functions.columns import RECORD_FIELDS, is_decimal
from lobbyrank.operators.prepare import drop_headers_and_blanks
from lobbyrank.sources.text import LINE_CLASSES, classify_queue_lines

MISSING = '"?"'


def queue_integrity(queue: DataFrame) -> DataFrame:
    """One row: entries, has_head, repeated_priorities, min/max priority, gaps,
    repeated_game_ids and matchable.  Two partial aggregations, no per-entry shuffle of whole
    rows."""
    per_priority = queue.groupBy("priority").agg(F.count(F.lit(1)).alias("c"))
    p = per_priority.agg(
        F.sum("c").alias("entries"),
        F.max(F.when(F.col("priority") == 0, True).otherwise(False)).alias("has_head"),
        F.sum(F.when(F.col("c") > 1, 1).otherwise(0)).alias("repeated_priorities"),
        F.min("priority").alias("min_priority"),
        F.max("priority").alias("max_priority"),
        F.count(F.lit(1)).alias("_distinct"),
    )
    g = queue.groupBy("game_id").agg(F.count(F.lit(1)).alias("c")).agg(
        F.sum(F.when(F.col("c") > 1, 1).otherwise(0)).alias("repeated_game_ids"))
    row_p = p.collect()[0]
    row_g = g.collect()[0]
    entries = int(row_p["entries"] or 0)
    has_head = bool(row_p["has_head"]) if entries else False
    repeated = int(row_p["repeated_priorities"] or 0)
    lo, hi = row_p["min_priority"], row_p["max_priority"]
    gaps = (hi - lo + 1 - row_p["_distinct"]) if entries else None
    spark = queue.sparkSession
    return spark.createDataFrame(
        [(entries, has_head, repeated, lo, hi, gaps, int(row_g["repeated_game_ids"] or 0),
          has_head and repeated == 0)],
        "entries long, has_head boolean, repeated_priorities long, min_priority long, "
        "max_priority long, gaps long, repeated_game_ids long, matchable boolean")


def repeat_queuers(queue: DataFrame) -> DataFrame:
    """Accounts with two or more entries: entries, first and last priority, share of the
    queue.  The count per account is combined inside each task first, so the account holding a
    tenth of the queue is one partial row per task."""
    n = queue.count()
    return (
        queue.groupBy("game_id")
        .agg(F.count(F.lit(1)).alias("entries"), F.min("priority").alias("first_priority"),
             F.max("priority").alias("last_priority"))
        .where(F.col("entries") >= 2)
        .withColumn("share", F.col("entries") / F.lit(float(n)))
    )


def feature_quality(raw: DataFrame, columns: tuple[str, ...] = (
        "league_index", "action_latency", "total_hours")) -> DataFrame:
    """Per source column of the records: rows, nulls, missing tokens, other non-numeric values
    and the range of the decimals.  One pass with one partial aggregate per column."""
    recs = drop_headers_and_blanks(raw)
    aggs = []
    for c in columns:
        v = F.col(c)
        dec = is_decimal(v)
        aggs += [
            F.sum(F.when(v.isNull(), 1).otherwise(0)).alias(f"{c}__nulls"),
            F.sum(F.when(v == F.lit(MISSING), 1).otherwise(0)).alias(f"{c}__missing"),
            F.sum(F.when(v.isNotNull() & (v != F.lit(MISSING)) & ~dec, 1).otherwise(0))
            .alias(f"{c}__non_numeric"),
            F.min(F.when(dec, v.cast("double"))).alias(f"{c}__min"),
            F.max(F.when(dec, v.cast("double"))).alias(f"{c}__max"),
        ]
    wide = recs.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    parts = [
        wide.select(
            F.lit(c).alias("source_column"), F.col("rows").cast("bigint").alias("rows"),
            F.coalesce(F.col(f"{c}__nulls"), F.lit(0)).cast("bigint").alias("nulls"),
            F.coalesce(F.col(f"{c}__missing"), F.lit(0)).cast("bigint").alias("missing_tokens"),
            F.coalesce(F.col(f"{c}__non_numeric"), F.lit(0)).cast("bigint").alias("non_numeric"),
            F.col(f"{c}__min").alias("min_value"), F.col(f"{c}__max").alias("max_value"),
        )
        for c in columns
    ]
    return reduce(DataFrame.unionByName, parts)


def reuploaded_records(raw: DataFrame) -> DataFrame:
    """Records uploaded two or more times: rows whose 20 fields are all equal (nulls equal
    nulls) form a group; one row per group with its size and first (source_file, line_no)."""
    recs = drop_headers_and_blanks(raw)
    grouped = recs.groupBy(*RECORD_FIELDS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("source_file", "line_no")).alias("_first"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        "game_id", "copies", F.col("_first.source_file").alias("first_source_file"),
        F.col("_first.line_no").alias("first_line_no"))


def queue_file_report(lines: DataFrame) -> DataFrame:
    """Per saved queue file: its lines and how many fall in each class (valid, blank,
    bad_field_count, bad_value, repeat, conflict)."""
    classified = classify_queue_lines(lines)
    counts = [F.sum(F.when(F.col("class") == c, 1).otherwise(0)).cast("bigint").alias(c)
              for c in LINE_CLASSES]
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), *counts).select(
        "file_name", "lines", "valid", "blank", "bad_field_count", "bad_value", "repeat",
        "conflict")

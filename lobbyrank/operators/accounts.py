"""Queue upkeep by account: one entry for each, and records brought up to date.

An account is a ``game_id``, compared as exact text.  One account may hold a large part of the queue, so
what is known about an account is aggregated first and joined to its entries, which adaptive execution
splits; no task ever needs all entries of one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyrank.functions.columns import RECORD_FIELDS
from lobbyrank.operators.features import check_priorities
from lobbyrank.operators.numbering import dense_number


def first_entries(queue: DataFrame) -> DataFrame:
    """What becomes of each entry when an account keeps only the one that has waited longest:
    (priority, game_id, kept_priority, new_priority).

    ``kept_priority`` is the entry that the account keeps.  ``new_priority`` closes up the queue: the
    priority less the number of leaving entries before it, null for those that leave.  Entries without a
    game_id all stay.  Fails if a priority repeats."""
    check_priorities(queue, None)
    kept = queue.where("game_id is not null").groupBy("game_id").agg(F.min("priority").alias("_kept"))
    entries = queue.select("priority", "game_id").join(kept, "game_id", "left").select(
        "priority", "game_id", F.coalesce("_kept", "priority").alias("kept_priority"))
    numbered = dense_number(entries, ["priority"], "_before")
    stays = F.col("priority") == F.col("kept_priority")
    staying = dense_number(numbered.where(stays), ["priority"], "_staying_before")
    left_before = F.col("_before") - F.col("_staying_before")
    return staying.select(*entries.columns, (F.col("priority") - left_before).alias("new_priority")).unionByName(
        numbered.where(~stays).select(*entries.columns, F.lit(None).cast("bigint").alias("new_priority")))


def keep_first_entries(queue: DataFrame, entries: DataFrame) -> DataFrame:
    """The queue that :func:`first_entries` leaves, with its new priorities."""
    staying = entries.where("new_priority is not null").select("priority", "new_priority")
    return queue.join(staying, "priority").select(
        F.col("new_priority").alias("priority"), *RECORD_FIELDS)


def refresh_records(queue: DataFrame, records: DataFrame) -> DataFrame:
    """The queue with each entry's fields from the newest record of its account, the last one by
    (file_name, line_no), and that record's ``file_name`` and ``line_no``.  ``records`` holds (file_name,
    line_no, line) with 20 fields in a line; empty fields become null.  Entries of accounts without a
    record stay as they are."""
    fields = F.split("line", ",", -1)
    newest = records.select(F.get(fields, 0).alias("game_id"), "file_name", "line_no", "line").groupBy(
        "game_id").agg(F.max(F.struct("file_name", "line_no", "line")).alias("_newest"))
    found = queue.join(newest.select("game_id", "_newest.*"), "game_id", "left")
    refreshed = [F.when(F.col("line").isNull(), F.col(name)).otherwise(F.nullif(F.get(fields, i), F.lit("")))
                 .alias(name) for i, name in enumerate(RECORD_FIELDS) if name != "game_id"]
    return found.select("priority", "game_id", *refreshed, "file_name", "line_no")

"""Queries that bring a queue up to date: from join and leave messages, and from newly uploaded
records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lobbyrank.functions.columns import RECORD_FIELDS
from lobbyrank.operators import arrivals
from lobbyrank.operators.accounts import refresh_records
from lobbyrank.plans.tables import player_queue, table
from lobbyrank.session import work_dir
from lobbyrank.sources.raw import upload_records
from lobbyrank.sources.versioned import read_version, write_version

QUEUE_SCHEMA = "priority long, event_id long, " + ", ".join(f"{f} string" for f in RECORD_FIELDS)
REFRESHED_SCHEMA = ("priority long, " + ", ".join(f"{f} string" for f in RECORD_FIELDS)
                    + ", file_name string, line_no long")


def clean_arrivals(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """The message log without redeliveries, each message flagged valid and late; invalid joins
    go to the quarantine with their reason."""
    cleaned, quarantine = arrivals.clean_arrivals(table(spark, folder, "queue_arrivals"))
    quarantine.write.mode("overwrite").parquet(quarantine_path or work_dir(spark, "quarantine"))
    return cleaned


def merge_arrivals_into_queue(spark: SparkSession, folder: str,
                              table_path: str | None = None) -> DataFrame:
    """The queue after a batch of messages, written as a new version of the queue table."""
    merged = arrivals.merge_into_queue(player_queue(spark, folder),
                                       table(spark, folder, "queue_arrivals"))
    path = table_path or work_dir(spark, "queue-table")
    write_version(merged, path)
    return read_version(spark, path, QUEUE_SCHEMA)


def waiting_by_league(spark: SparkSession, folder: str) -> DataFrame:
    """How many players of each league were waiting at every full hour, and for how long."""
    return arrivals.waiting_by_league(table(spark, folder, "queue_arrivals"))


def refresh_queue_records(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The queue with each entry's record replaced by the newest one uploaded for its account, written
    as a new version of the table ``queue`` under ``out_dir``; upload lines that hold no record go to
    ``quarantine`` there (a fresh folder under the checkpoint folder by default)."""
    out_dir = out_dir or work_dir(spark, "refreshed-queue")
    records, quarantine = upload_records(table(spark, folder, "upload_lines"))
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    write_version(refresh_records(player_queue(spark, folder), records), f"{out_dir}/queue")
    return read_version(spark, f"{out_dir}/queue", REFRESHED_SCHEMA)

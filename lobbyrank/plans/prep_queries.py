"""Queries that prepare and check queue data: numbering raw uploads, building and enlarging a
queue, and quality reports over queues, saved text and uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbyrank.functions.columns import RECORD_FIELDS
from lobbyrank.operators import profiling
from lobbyrank.operators.accounts import first_entries, keep_first_entries
from lobbyrank.operators.numbering import dense_number
from lobbyrank.operators.prepare import number_records, replicate_block
from lobbyrank.plans.tables import player_queue, table
from lobbyrank.session import work_dir
from lobbyrank.sources.raw import queue_from_upload_lines
from lobbyrank.sources.text import write_lines, write_queue_text

COPIES = 2000
BLOCK = 1000


def number_players(spark: SparkSession, folder: str) -> DataFrame:
    """Raw player records numbered 0..N-1 in file order, headers and blank lines dropped."""
    return number_records(table(spark, folder, "raw_players"), keep=("source_file", "line_no"))


def prepare_queue(spark: SparkSession, folder: str, copies: int = COPIES, block: int = BLOCK,
                  out_path: str | None = None) -> DataFrame:
    """Uploaded rows turned into the matchmaking queue: headers and blanks dropped, records
    numbered in file order, the first block repeated in whole copies; also written as queue
    text to ``out_path`` (a fresh folder under the checkpoint folder by default)."""
    numbered = number_records(table(spark, folder, "raw_players"), name="_j", first=block)
    queue = replicate_block(numbered, copies, block, position="_j").select(
        F.col("_j").alias("priority"), "source_file",
        F.col("line_no").alias("source_line_no"), *RECORD_FIELDS)
    write_queue_text(queue, out_path or work_dir(spark, "prepared-queue"))
    return queue


def queue_from_uploads(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Uploaded CSV files turned into queue text: headers dropped, records numbered in file order.
    Writes the queue's lines and the quarantined ones under ``out_dir`` (a fresh folder under the
    checkpoint folder by default)."""
    out_dir = out_dir or work_dir(spark, "uploads")
    queue, quarantine = queue_from_upload_lines(table(spark, folder, "upload_lines"))
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    write_lines(queue, f"{out_dir}/queue")
    return queue


def one_entry_per_account(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """What becomes of every entry when each account keeps the one that has waited longest; the remaining
    queue is written as text to ``out_path`` (a fresh folder under the checkpoint folder by default)."""
    queue = player_queue(spark, folder)
    entries = first_entries(queue)
    write_queue_text(keep_first_entries(queue, entries), out_path or work_dir(spark, "single-entries"))
    return entries


def replicate_queue(spark: SparkSession, folder: str, copies: int = COPIES,
                    block: int = BLOCK) -> DataFrame:
    """A queue enlarged for load tests: its first block of entries in whole copies with fresh
    priorities, the original priority kept as ``source_priority``."""
    queue = player_queue(spark, folder)
    numbered = dense_number(queue.withColumnRenamed("priority", "source_priority")
                            .orderBy("source_priority").limit(block),
                            ["source_priority"], "_j")
    return replicate_block(numbered, copies, block, position="_j").select(
        F.col("_j").alias("priority"), "source_priority", *RECORD_FIELDS)


def queue_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the queue can be matched: head present, priorities unique, gaps counted."""
    return profiling.queue_integrity(player_queue(spark, folder))


def repeat_queuers(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts holding several queue entries at once, the hot keys of the queue."""
    return profiling.repeat_queuers(player_queue(spark, folder))


def feature_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing tokens, nulls, non-numbers and ranges of the three matching source columns."""
    return profiling.feature_quality(table(spark, folder, "raw_players"))


def reuploaded_records(spark: SparkSession, folder: str) -> DataFrame:
    """Player records uploaded more than once across the raw files."""
    return profiling.reuploaded_records(table(spark, folder, "raw_players"))


def queue_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per saved queue file: valid lines and why the others are not."""
    return profiling.queue_file_report(table(spark, folder, "queue_lines"))

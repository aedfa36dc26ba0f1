"""Raw player uploads: comma-separated files of the 20 record fields, each starting with a
header line.  Fields are read as text with an explicit layout and no quoting, so the missing
token ``"?"`` keeps its quotes and numbers keep their exact text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbyrank.functions.columns import RECORD_FIELDS, is_decimal
from lobbyrank.operators.numbering import dense_number
from lobbyrank.sources.text import MISSING_HOURS, read_lines


def parse_raw_lines(lines: DataFrame) -> DataFrame:
    """(source_file, line_no, 20 fields) from (file_name, line_no, line) rows.  A blank line
    gives a row of nulls; a line with another number of fields gives none (see
    :func:`malformed_lines`)."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    fields = F.split(text, ",", -1)
    blank = text == ""
    return lines.where(blank | (F.size(fields) == len(RECORD_FIELDS))).select(
        F.col("file_name").alias("source_file"), "line_no",
        *[F.when(blank, F.lit(None).cast("string")).otherwise(F.get(fields, i)).alias(name)
          for i, name in enumerate(RECORD_FIELDS)],
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """The lines that hold no record: (source_file, line_no, reason, line)."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    count = F.size(F.split(text, ",", -1))
    return lines.where((text != "") & (count != len(RECORD_FIELDS))).select(
        F.col("file_name").alias("source_file"), "line_no",
        F.concat(count.cast("string"), F.lit(" fields")).alias("reason"), "line")


def read_raw_player_files(spark: SparkSession, path: str, header_lines: int = 1) -> DataFrame:
    """The records of the upload files under ``path``: (source_file, line_no, 20 text fields),
    without each file's first ``header_lines`` lines.  Line numbers stay those of the file."""
    rows = parse_raw_lines(read_lines(spark, path))
    return rows.where(F.col("line_no") > F.lit(int(header_lines)))


def upload_records(lines: DataFrame, header_lines: int = 1) -> tuple[DataFrame, DataFrame]:
    """(records, quarantine) from the lines (file_name, line_no, line) of upload files, both with the
    same columns, the quarantine also with a ``reason``.  Header lines and empty lines are dropped, and
    so is a carriage return at the end of a line.  Lines with another number of fields or with a matching
    attribute that is no number go to the quarantine."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    fields = F.split("line", ",", -1)
    hours = F.get(fields, 4)
    reason = F.when(F.size(fields) != len(RECORD_FIELDS), "bad_field_count").when(
        ~is_decimal(F.get(fields, 1)) | ~is_decimal(F.get(fields, 13))
        | ~(is_decimal(hours) | (hours == "") | (hours == MISSING_HOURS)), "bad_value")
    checked = (lines.where(F.col("line_no") > F.lit(int(header_lines)))
               .select("file_name", "line_no", text.alias("line")).where("line <> ''")
               .withColumn("reason", reason))
    return (checked.where("reason is null").drop("reason"),
            checked.where("reason is not null").select("file_name", "line_no", "reason", "line"))


def queue_from_upload_lines(lines: DataFrame, header_lines: int = 1) -> tuple[DataFrame, DataFrame]:
    """(queue, quarantine) from the lines (file_name, line_no, line) of upload files.

    The queue has one row per record (see :func:`upload_records`), numbered in file order:
    ``priority``, ``file_name``, ``line_no`` and ``line``, the record's text followed by its priority,
    which the queue text reader accepts."""
    records, quarantine = upload_records(lines, header_lines)
    queue = dense_number(records, ["file_name", "line_no"], "priority").select(
        "priority", "file_name", "line_no",
        F.concat_ws(",", "line", F.col("priority").cast("string")).alias("line"))
    return queue, quarantine

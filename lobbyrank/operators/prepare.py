"""Turning uploaded player records into a queue: dropping header and blank rows, numbering in
file order, and enlarging a queue by whole copies for load tests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyrank.functions.columns import RECORD_FIELDS
from lobbyrank.operators.numbering import dense_number


def drop_headers_and_blanks(raw: DataFrame) -> DataFrame:
    """Rows that are records: not a file's header line (game_id exactly ``game_id``) and not a
    blank line (all 20 fields null)."""
    blank = reduce(lambda a, b: a & b, [F.col(f).isNull() for f in RECORD_FIELDS])
    header = F.coalesce(F.col("game_id") == F.lit("game_id"), F.lit(False))
    return raw.where(~header & ~blank)


def number_records(raw: DataFrame, order: tuple[str, ...] = ("source_file", "line_no"),
                   name: str = "priority", first: int | None = None,
                   keep: tuple[str, ...] | None = None) -> DataFrame:
    """Records (all, or the ``first`` few) with their columns, or those to ``keep``, numbered 0..N-1 in file order (strings compare by bytes), by range-partitioned
    numbering rather than one global window."""
    records = drop_headers_and_blanks(raw)
    if first is not None:
        records = records.orderBy(*order).limit(first)
    if keep is not None:
        records = records.select(*keep)
    return dense_number(records, list(order), name)


def replicate_block(numbered: DataFrame, copies: int, block: int, position: str = "priority",
                    partitions: int | None = None) -> DataFrame:
    """Repeat the first ``M = min(block, N)`` rows (by ``position``, numbered 0..N-1) in
    ``copies`` whole copies: copy ``c`` of row ``j`` gets priority ``c * M + j``.

    M is read with one small aggregate.  The block is spread over ``partitions`` partitions
    before each row is exploded into its copies, so the output is generated in parallel.
    """
    m_row = numbered.agg(F.count(F.lit(1)).alias("n")).collect()[0]
    m = min(int(block), int(m_row["n"]))
    first = numbered.where(F.col(position) < F.lit(m))
    parts = partitions or int(numbered.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = first.repartition(parts, F.col(position))
    copy = F.explode(F.sequence(F.lit(0), F.lit(int(copies) - 1)).cast("array<bigint>"))
    return spread.select("*", copy.alias("_copy")).withColumn(
        "_j", F.col(position)).withColumn(
        position, F.col("_copy") * F.lit(m) + F.col("_j")).drop("_copy")

"""Nothing is lost or guessed: long removed lists, unreadable settings, odd numbers, several matches a
round, table versions that were cut off, repeated merges."""

from __future__ import annotations

import dataclasses
import shutil

import pytest
from conftest import queue_frame
from pyspark.sql import functions as F
from lobbyrank.functions.columns import feature_value, is_decimal, is_digits
from lobbyrank.operators.prepare import number_records
from lobbyrank.plans.tables import match_config
from lobbyrank.sources.raw import malformed_lines, parse_raw_lines


def test_unreadable_settings_fail(spark, tmp_path):
    assert match_config(spark, str(tmp_path)).attributes  # no table: the defaults
    (tmp_path / "feature_spec.parquet").write_text("damaged for this test")
    with pytest.raises(Exception):
        match_config(spark, str(tmp_path))


@pytest.mark.parametrize("text", ["NaN", "Infinity", "40d", "5\n", "5\r", "1e999", " 5", "0x1", "-", ""])
def test_texts_that_are_no_numbers(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    t = F.col("t")
    assert df.select(is_decimal(t), is_digits(t)).first() == (False, False)
    with pytest.raises(Exception, match="is not a number"):
        df.select(feature_value(t, "t", "?")).collect()


def test_numbers_and_missing_values(spark):
    df = spark.createDataFrame([("40.50",), ("-3",), ("1e3",), (None,), ("?",)], "t string")
    got = [r[0] for r in df.select(feature_value(F.col("t"), "t", "?")).collect()]
    assert got == [40.5, -3.0, 1000.0, 0.0, 0.0]


def test_upload_lines_with_a_wrong_field_count(spark):
    # Made-up upload lines.
    rows = [("f", 1, ",".join("x" * 20)), ("f", 2, ",".join("x" * 21)), ("f", 3, "a,b"), ("f", 4, "\r")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    assert [r.line_no for r in parse_raw_lines(lines).orderBy("line_no").collect()] == [1, 4]
    assert [(r.line_no, r.reason) for r in malformed_lines(lines).orderBy("line_no").collect()] == [
        (2, "21 fields"), (3, "2 fields")]


def test_numbering_follows_file_order(spark):
    queue = queue_frame(spark, [("5", "40", "1")] * 4).drop("priority")
    raw = queue.withColumn("source_file", F.lit("b")).withColumn(
        "line_no", F.monotonically_increasing_id()).limit(3).union(
        queue.limit(1).withColumn("source_file", F.lit("a")).withColumn("line_no", F.lit(9)))
    got = [tuple(r) for r in number_records(raw, keep=("source_file", "line_no")).orderBy("priority").collect()]
    assert [g[0] for g in got] == ["a", "b", "b", "b"] and [g[-1] for g in got] == [0, 1, 2, 3]
    assert number_records(raw, first=2).count() == 2

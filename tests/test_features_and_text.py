"""Features, buckets, text reading and writing, numbering and priority compaction."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lobbyrank.config import MatchConfig
from lobbyrank.functions.columns import RECORD_FIELDS
from lobbyrank.operators.features import project_features, queue_buckets
from lobbyrank.operators.numbering import dense_number

from conftest import queue_frame

CFG = MatchConfig()


def test_halves_round_up(spark):
    rows = [(i, "1", lat, "0") for i, lat in enumerate(["12.4", "12.5", "62.5", "-62.5"])]
    got = {r.priority: r.ping_bucket for r in queue_buckets(queue_frame(spark, rows), CFG).collect()}
    assert got == {0: 0, 1: 1, 2: 3, 3: -2}


def test_missing_hours_read_as_zero_and_bad_text_fails(spark):
    q = queue_frame(spark, [(0, "5", "40", '"?"'), (1, "5", "40", None), (2, "5", "40", "1000000")])
    got = {r.priority: r.hrs for r in project_features(q, CFG).collect()}
    assert got == {0: 0.0, 1: 0.0, 2: 1000000.0}
    for bad in [(0, "5", "40", "?"), (0, "5", '"?"', "0")]:
        with pytest.raises(Exception):
            project_features(queue_frame(spark, [bad]), CFG).collect()


def test_dense_number_is_dense_ordered_and_partition_free(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    for parts in (1, 7):
        got = dense_number(df.repartition(parts), ["k"], "n", partitions=5).collect()
        assert sorted(r.n for r in got) == list(range(5000))
        assert all(r.n == r.k for r in got)


def test_raw_upload_files(spark):
    from lobbyrank.operators.prepare import number_records
    from lobbyrank.sources.raw import read_raw_player_files
    folder = tempfile.mkdtemp(prefix="lobbyrank-raw-")
    header = ",".join(RECORD_FIELDS)
    # made-up upload files: a header, records with the quoted missing token, a blank line
    rec = lambda gid, hrs: ",".join([gid, "5", "20", "10", hrs] + ["0"] * 8 + ["40.5"] + ["0"] * 6)
    with open(os.path.join(folder, "b.csv"), "w") as fh:
        fh.write("\n".join([header, rec("7", "100"), "", rec("8", '"?"')]) + "\n")
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("\n".join([header, rec("5", "0")]) + "\n")
    raw = read_raw_player_files(spark, folder)
    got = sorted((os.path.basename(r.source_file), r.line_no, r.game_id, r.total_hours)
                 for r in raw.collect())
    assert got == [("a.csv", 2, "5", "0"), ("b.csv", 2, "7", "100"), ("b.csv", 3, None, None),
                   ("b.csv", 4, "8", '"?"')]
    numbered = sorted((r.game_id, r.priority) for r in number_records(raw).collect())
    assert numbered == [("5", 0), ("7", 1), ("8", 2)]


def test_impute_missing(spark):
    from lobbyrank.operators.features import impute_missing
    df = spark.createDataFrame([("1.5",), ('"?"',), (None,)], "h string")
    assert [r.h for r in impute_missing(df, "h", '"?"').collect()] == [1.5, 0.0, 0.0]

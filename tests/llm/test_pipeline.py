"""The stages of the corpus pipeline on small tables made up for the tests, with doc_ids that are null
or repeat."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline
from lobbyrank.llm.common import share_package, with_row_keys
from lobbyrank.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RNG = random.Random(3)


def prose(words: int) -> str:
    return " ".join(f"w{RNG.randrange(3_000)}" for _ in range(words))


def frame(spark, rows: list):
    share_package(spark)
    return spark.createDataFrame([(d, t, "en", s, len(t or "")) for d, t, s in rows], SCHEMA)


def texts(df) -> list:
    return sorted((r.text for r in df.collect()), key=str)


def test_row_keys(spark):
    own = with_row_keys(frame(spark, [(5, "a", "s"), (3, "b", "s")]))
    assert {r.text: r["__row"] for r in own.collect()} == {"a": 5, "b": 3}
    mixed = with_row_keys(frame(spark, [(None, "a", "s"), (7, "b", "s"), (7, "b", "s"), (2, None, "s")])).collect()
    assert [r.doc_id for r in sorted(mixed, key=lambda r: r["__row"])] == [2, 7, 7, None]
    assert sorted(r["__row"] for r in mixed) == [0, 1, 2, 3]


def test_quality_stage_judges_rows_not_ids(spark, tmp_path):
    good = [prose(60) for _ in range(40)]
    poor = ["$$$ click ### " * 20 + str(i) for i in range(40)]
    rows = [(i, t, "s") for i, t in enumerate(good + poor)]
    spark.createDataFrame([(i, int(i < 40)) for i in range(80)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet")
    odd = [(1, poor[1], "s"), (None, good[2], "s"), (None, poor[2], "s")]
    kept = pipeline.drop_poor(spark, frame(spark, rows + odd), str(tmp_path))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert texts(kept) == sorted(good + [good[2]])


def test_near_duplicate_stage_keeps_one_of_equal_rows(spark):
    same, other, clean = prose(80), prose(80), prose(80)
    rows = [(1, same, "s"), (1, same, "s"), (1, clean, "s"), (None, same, "s"), (None, other, "s"),
            (4, other + " end", "s"), (5, None, "s"), (6, "", "s")]
    kept = pipeline.drop_near_duplicates(spark, frame(spark, rows), "")
    assert texts(kept) == sorted([same, clean, other + " end", None, ""], key=str)


def test_leak_stage_drops_the_leaking_row_alone(spark, tmp_path):
    items = [prose(30) for _ in range(5)]
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    clean = [prose(70) for _ in range(12)]
    rows = [(i % 3, t, "s") for i, t in enumerate(clean)] + [
        (1, f"{prose(40)} {items[2]} {prose(40)}", "s"), (None, items[0], "s"), (None, "short", "s")]
    assert texts(pipeline.drop_benchmark_leaks(spark, frame(spark, rows), str(tmp_path))) == sorted([*clean, "short"])


def test_mixing_stage_repeats_and_leaves_out_rows(spark):
    rows = [(i % 40, prose(50), "ab"[i % 5 == 0]) for i in range(200)]
    taken = pipeline.mix(spark, frame(spark, rows), "").groupBy("source").count().collect()
    # Source a has 160 texts and weight 1, b has 40 and weight 2, but at most three copies of each.
    assert {r.source: r["count"] for r in taken} == {"a": 80, "b": 120}


def test_passages_of_rows_that_share_an_id(spark):
    shared, clean = prose(20), prose(30)
    rows = [(1, shared, "s"), (2, clean, "s"), (2, shared, "s"), (2, clean, "s"), (None, clean, "s")]
    found = remove_repeated_passages(frame(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in found) == [
        (0, 30, 30), (1, 20, 0), (2, 20, 20), (2, 30, 0), (2, 30, 30)]


@pytest.mark.parametrize("rows", [[], [(1, None, None), (None, "", "s")]])
def test_stages_without_words(spark, tmp_path, rows):
    for name, schema in (("labels", "doc_id long, quality int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    docs = frame(spark, rows)
    for _, stage in pipeline.STAGES[:4]:
        assert stage(spark, docs, str(tmp_path)).count() == len(rows)

"""From raw documents to training tokens: drop poor and repeated documents and those that hold
benchmark items, mix the sources, and write token files.

Each stage takes (spark, docs, folder), with ``folder`` holding the tables it needs besides ``docs``,
and returns the documents it keeps with all their columns; the last returns one row per document
written.  Filters decide on each row by itself: rows that repeat a doc_id, or have none, don't share
their fate, but of equal rows one is a near duplicate of the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbyrank.llm import queries
from lobbyrank.llm.benchmark_leaks import find_leaks
from lobbyrank.llm.common import join_checked, load, with_row_keys
from lobbyrank.llm.near_duplicates import near_duplicates
from lobbyrank.llm.quality_votes import fit_votes, score_texts
from lobbyrank.llm.source_mixing import mix_sources
from lobbyrank.llm.token_files import read_token_files, write_token_files
from lobbyrank.session import cut_lineage, work_dir


def keyed(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` with a key of their own in ``__row``, and the same with the key as their
    doc_id, for operators that decide by it."""
    rows = with_row_keys(docs)
    return rows, rows.withColumn("doc_id", F.col("__row"))


def without(rows: DataFrame, found: DataFrame, columns: list[str]) -> DataFrame:
    """The keyed rows whose key is not among the doc_ids ``found``."""
    found = cut_lineage(found.select(F.col("doc_id").alias("__row")).distinct())
    return join_checked(rows, found, "__row", "left_anti").select(columns)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score below one half for quality."""
    rows, by_key = keyed(docs)
    scores = score_texts(by_key, fit_votes(docs, queries.quality_labels(spark, folder)))
    return without(rows, scores.where("score < 0.5"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    rows, by_key = keyed(docs)
    return without(rows, near_duplicates(by_key).where("not kept"), docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    rows, by_key = keyed(docs)
    return without(rows, find_leaks(by_key, load(spark, folder, "benchmark")), docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix of sources wants it; copies are rows of their own."""
    rows, by_key = keyed(docs)
    copies = cut_lineage(mix_sources(by_key).select(
        F.col("doc_id").alias("__row"), F.col("copies").alias("__copies")))
    return join_checked(rows, copies, "__row", "inner").where("__copies > 0").withColumn(
        "__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write packed token files and return what they hold."""
    return read_token_files(write_token_files(docs, queries.tokenizer_path(),
                                              work_dir(spark, "corpus-tokens")))


STAGES = [
    ("quality classifier", drop_poor),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``.  Each stage's result is written as Parquet to
    the shared checkpoint folder and read again by the next."""
    docs, base = load(spark, folder, "documents"), work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{i}")
        docs = spark.read.parquet(f"{base}/{i}")
    return docs

"""Removal of lines that many documents share, such as menus, licence notes and footers.

A line is compared without white space at its ends and with A-Z in lower case.  Documents are cut into
lines, each line's key is hashed, and the distinct documents of every hash are counted; repeated lines
are then dropped and the others put together again by position.  Everything runs on Spark's built-in
functions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lobbyrank.llm.common import join_checked
from lobbyrank.session import cut_lineage

WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """What two lines must share to count as the same."""
    key = F.btrim(line, F.lit(WHITE_SPACE))
    # lower() is much faster, and the same for text without other letters.
    return F.when(F.octet_length(key) == F.char_length(key), F.lower(key)).otherwise(
        F.translate(key, ascii_uppercase, ascii_lowercase))


def _lines(documents: DataFrame, min_length: int) -> DataFrame:
    """One row per line: the document's columns, ``__at`` (its position), ``__line`` and the two halves
    of its key's 128-bit hash.  Short lines, which are always kept, get hashes of their own places, so
    that none of those is frequent."""
    lines = documents.select("*", F.posexplode(
        F.split(F.coalesce(F.col("text"), F.lit("")), "\n", -1)).alias("__at", "__line")).drop("text")
    keyed = lines.withColumn("__key", line_key(F.col("__line"))).withColumn(
        "__long", F.char_length("__key") >= min_length)
    return keyed.select(
        *lines.columns, "__long",
        *(F.when(F.col("__long"), F.xxhash64(F.lit(seed), "__key"))
          .otherwise(F.xxhash64(F.lit(seed), "doc_id", "__at")).alias(f"__hash{seed}") for seed in (0, 1)))


def repeated_lines(documents: DataFrame, min_documents: int = 3, min_length: int = 20) -> DataFrame:
    """The hashes of keys with at least ``min_length`` characters that at least ``min_documents``
    documents hold, each with the largest doc_id holding it: (__hash0, __hash1, __keeper)."""
    return (
        _lines(documents.select("doc_id", "text"), min_length).where("__long")
        .groupBy("__hash0", "__hash1")
        .agg(F.count_distinct(F.struct("doc_id")).alias("__n"), F.max("doc_id").alias("__keeper"))
        .where(F.col("__n") >= min_documents).drop("__n"))


def drop_repeated_lines(documents: DataFrame, min_documents: int = 3,
                        min_length: int = 20) -> DataFrame:
    """Drop lines that at least ``min_documents`` documents share from all but the one with the largest
    doc_id.  Returns one row per row of ``documents``: ``doc_id``, ``n_lines`` (before), ``n_dropped``
    and ``kept_text`` (the other lines, joined by line breaks).

    Null and empty texts are one empty line.  Lines that are shorter than ``min_length`` without white
    space at their ends are always kept.  Rows with the same doc_id count as one document but stay rows
    of their own; so do rows with a null doc_id, which is smaller than any other.  A document that loses
    all its lines has an empty text.  An empty table gives an empty one; other columns are left out."""
    repeated = cut_lineage(repeated_lines(documents, min_documents, min_length))
    rows = documents.select(F.monotonically_increasing_id().alias("__row"),
                            F.col("doc_id").cast("long"), F.col("text").cast("string"))
    lines = join_checked(_lines(rows, min_length), repeated, ["__hash0", "__hash1"], "left")
    dropped = F.col("__keeper").isNotNull() & ~F.col("__keeper").eqNullSafe(F.col("doc_id"))
    kept = F.collect_list(F.when(~dropped, F.struct("__at", "__line")))
    return lines.groupBy("__row", "doc_id").agg(
        F.count("*").alias("n_lines"), F.count_if(dropped).alias("n_dropped"), kept.alias("__kept"),
    ).select("doc_id", "n_lines", "n_dropped",
             F.array_join(F.sort_array("__kept")["__line"], "\n").alias("kept_text"))

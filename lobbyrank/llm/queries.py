"""One function per corpus job: each takes (spark, folder), reads the folder's tables whole and
returns the job's table.  Files go to a fresh folder in the session's shared checkpoint folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbyrank.llm import (
    benchmark_leaks,
    link_trust,
    near_duplicates,
    quality_votes,
    repeated_lines,
    repeated_passages,
    secret_ledger,
    source_mixing,
    token_alignment,
    token_files,
    vector_search,
    web_archives,
)
from lobbyrank.llm.common import load
from lobbyrank.session import work_dir


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept for testing, about a third."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels to learn from: (doc_id, label), without the held-out documents."""
    return load(spark, folder, "labels").where(~held_out(F.col("doc_id"))).select(
        "doc_id", F.col("quality").alias("label"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items: (doc_id, item_id, covered)."""
    return benchmark_leaks.find_leaks(load(spark, folder, "documents"),
                                      load(spark, folder, "benchmark"))


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as packed token files and read them back: (doc_id, start, n_tokens,
    ids_crc32)."""
    return token_files.read_token_files(token_files.write_token_files(
        load(spark, folder, "documents"), tokenizer_path(), work_dir(spark, "tokens")))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80% of their two-word shingles: (doc_id, n_shingles,
    component_id, kept)."""
    return near_duplicates.near_duplicates(load(spark, folder, "documents"), words=2)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's url: (page_id, host, path, rule, verdict, trust, distrust)."""
    return link_trust.judge_urls(load(spark, folder, "pages"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every 20th one: (query_id, rank, vec_id, score)."""
    return vector_search.nearest_vectors(load(spark, folder, "embeddings"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document: (doc_id, held_out, score, predicted)."""
    scores = quality_votes.score_quality(load(spark, folder, "documents"),
                                         quality_labels(spark, folder))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of sources takes: (doc_id, size, source_size, target,
    copies, taken)."""
    return source_mixing.mix_sources(load(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to deduplicated archives and read them back: (page_id, url, payload_bytes,
    payload_digest, record_type, refers_to)."""
    return web_archives.read_archives(web_archives.write_archives(
        load(spark, folder, "pages"), work_dir(spark, "archives")))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: (doc_id, n_assign, n_access, n_hex, base_sha256, spans), with
    spans written kind:start:end and the hash taken over those of the base rules."""
    found = secret_ledger.scan_versions(load(spark, folder, "documents"), work_dir(spark, "ledger"))
    base = [r.kind for r in secret_ledger.BASE_RULES]
    written = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in base),
        F.sha2(written(F.filter("found", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that earlier ones have: (doc_id, n_words, n_removed,
    kept_sha256)."""
    return repeated_passages.remove_repeated_passages(load(spark, folder, "documents")).drop(
        "kept_text")


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document: (doc_id, n_a, n_b, n_groups,
    n_links, n_best, count_sum, groups_sha256)."""
    return token_alignment.align_tokenizers(
        load(spark, folder, "documents"), tokenizer_path(), tokenizer_path("piece_bpe_32k.model"))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that many others have: (doc_id, n_lines, n_dropped,
    kept_sha256)."""
    return repeated_lines.drop_repeated_lines(load(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))

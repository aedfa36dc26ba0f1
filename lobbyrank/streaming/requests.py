"""Answering match requests that arrive as a stream, against a fixed queue.

The queue's class graph and the class of each entry are worked out once and kept; each micro-batch walks
once per distinct target class among its requests and writes its answers to its own partition ``batch=<id>``,
overwritten if the batch is replayed, so with the stream's checkpoint every request is answered
exactly once.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lobbyrank.operators.ranking import answer_requests
from lobbyrank.operators.walk import QueueGraph
from lobbyrank.session import cut_lineage

ANSWER_SCHEMA = "request_id long, rank int, priority long, score double"


def match_requests_job(requests: DataFrame, graph: QueueGraph, out_path: str,
                       checkpoint: str) -> StreamingQuery:
    graph = replace(graph, entries=cut_lineage(graph.entries))

    def answer(batch: DataFrame, batch_id: int) -> None:
        k = F.when(F.col("top_k").isNull() | (F.col("top_k") < 1), F.lit(1)).otherwise(F.col("top_k"))
        asks = batch.join(graph.entries, "priority").select(
            "request_id", F.col("cls").alias("seed"), F.col("priority").alias("target"),
            k.alias("k"))
        answers = answer_requests(graph, asks)
        answers.write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/batch={int(batch_id)}")

    return (requests.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def answers(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(ANSWER_SCHEMA).parquet(out_path).select(
        "request_id", "rank", "priority", "score")

"""Several matchmaking rounds in one session, with a match log that survives a stop.

Each round's group goes to its own partition ``round=<n>`` of a Parquet match log, written with
dynamic partition overwrite so a retried round replaces only its own partition, and a commit
marker is written after it.  A restarted run reads the committed rounds back, takes their
players out of the queue and carries on with the next round; a partition without a marker is
the output of a round cut off mid-way and is simply written again.  After the last round the
remaining queue is written as 21-field text lines with compacted priorities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyrank.config import MatchConfig
from lobbyrank.operators.features import check_priorities
from lobbyrank.operators.queue import (
    compact_priorities,
    log_frame,
    matched_players,
    prepare_rounds,
    remaining_after,
    run_round,
)
from lobbyrank.session import list_dir, write_marker
from lobbyrank.sources.text import append_match_group, write_queue_text

LOG_SCHEMA = "round int, player_id long, is_head boolean, score double"
COMMITS = "_commits"


class RoundStopped(RuntimeError):
    """Raised by a run told to stop after a given round (used to exercise restarts)."""


def committed_rounds(spark, log_path: str) -> list[int]:
    """The rounds whose commit marker exists under the log folder."""
    names = list_dir(spark, f"{log_path.rstrip('/')}/{COMMITS}")
    return sorted(int(n.split("=")[1]) for n in names if n.startswith("round="))


def read_log(spark, log_path: str, upto: int | None = None) -> DataFrame:
    """The committed part of a match log as (round, player_id, is_head, score)."""
    done = committed_rounds(spark, log_path)
    if upto is not None:
        done = [r for r in done if r <= upto]
    if not done:
        return spark.createDataFrame([], LOG_SCHEMA)
    log = spark.read.schema(LOG_SCHEMA).parquet(log_path)
    return log.where(F.col("round").isin(done)).select("round", "player_id", "is_head", "score")


def write_round(spark, rows, log_path: str, round_no: int) -> None:
    """Write a round's (round, player_id, is_head, score) rows to the log, then its commit marker."""
    (
        log_frame(spark, rows).coalesce(1).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("round").parquet(log_path)
    )
    write_marker(spark, f"{log_path.rstrip('/')}/{COMMITS}/round={int(round_no)}", "done")


def match_rounds(queue: DataFrame, config: MatchConfig, rounds: int, log_path: str,
                 remaining_path: str | None = None, stop_after: int | None = None,
                 partial_round: bool = False) -> DataFrame:
    """Run ``rounds`` rounds on ``queue`` (resuming from whatever committed rounds ``log_path``
    already holds) and return the committed log.  Each round's head is the lowest remaining
    player_id (the original priority); the run stops early, without error, when the queue is
    empty.  ``stop_after`` ends the run after that round with :class:`RoundStopped`; with
    ``partial_round`` the next round's partition is half written first, as a crash would."""
    spark = queue.sparkSession
    check_priorities(queue, None)
    state = prepare_rounds(queue, config, rounds)
    done = committed_rounds(spark, log_path)
    if done:
        prior = read_log(spark, log_path).join(
            state.members.withColumnRenamed("priority", "player_id"), "player_id", "left")
        if prior.where(F.col("cls").isNull()).count():
            raise ValueError("the match log names players that this queue cannot have grouped")
        state.removed = [(int(r["player_id"]), int(r["cls"]))
                         for r in prior.orderBy("round", F.desc("is_head")).collect()]
    start = (max(done) + 1) if done else 1
    for round_no in range(start, rounds + 1):
        group = run_round(state, round_no)
        if group is None:
            break
        if stop_after is not None and round_no > stop_after:
            if partial_round:
                log_frame(spark, group[:1]).write.mode("overwrite").option(
                    "partitionOverwriteMode", "dynamic").partitionBy("round").parquet(log_path)
            raise RoundStopped(f"stopped before committing round {round_no}")
        write_round(spark, group, log_path, round_no)
    if remaining_path is not None:
        gone = [int(r["player_id"]) for r in read_log(spark, log_path).select("player_id").collect()]
        write_queue_text(remaining_after(queue, gone), remaining_path)
    return read_log(spark, log_path)


def fill_lobbies(queue: DataFrame, config: MatchConfig, rounds: int, folder: str) -> DataFrame:
    """Fill one lobby a round with the head and its ``config.top`` best matches.  Returns one row per
    entry: (priority, round, rank, score, new_priority), with rank 0 for the head.  Entries still waiting
    have no round, rank or score, and those in a lobby no new priority.

    ``folder`` gets each lobby's players as 20-field lines in ``matches/round=<n>`` and the remaining queue
    as 21-field lines in ``remaining``."""
    spark = queue.sparkSession
    log = match_rounds(queue, config, rounds, f"{folder}/log", f"{folder}/remaining").collect()
    left, ranked = queue.count(), []
    for round_no in sorted({r["round"] for r in log}):
        group = sorted((r for r in log if r["round"] == round_no), key=lambda r: (
            not r["is_head"], -round((r["score"] or 0.0) * left, 9), r["player_id"]))
        append_match_group(matched_players(queue, [r["player_id"] for r in group]),
                           f"{folder}/matches", round_no)
        ranked += [(r["player_id"], round_no, i, r["score"]) for i, r in enumerate(group)]
        left -= len(group)
    lobbies = spark.createDataFrame(ranked, "priority long, round int, rank int, score double")
    return compact_priorities(queue.select("priority"), [r[0] for r in ranked], out="new_priority",
                              column="priority").join(F.broadcast(lobbies), "priority", "left").select(
        "priority", "round", "rank", "score",
        F.when(F.col("round").isNull(), F.col("new_priority")).alias("new_priority"))

"""Mixing sources to target weights by pivotal dependent rounding.

Every source has a target size.  A document of a source is wanted target / source size times, which
is rarely whole.  The whole part is taken as it is; the fractions are settled in pairs: mass moves at
random between two documents, in proportion to their sizes, until one of them is at 0 or 1.  Each
step keeps the expected words taken and each document's chance, so the total ends within one document
of the target.  Documents are settled in small groups, each group leaves at most one open document,
and the open ones are combined in a reduction tree until one a source is left."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lobbyrank.llm.common import WORD, join_checked
from lobbyrank.session import cut_lineage

GROUP = 5_000
MOST_COPIES = 3


def cyclic_weight() -> Column:
    """Weights 1, 2, 3, repeating, over the sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return ((place - 1) % 3 + 1).cast("double")


def source_targets(sizes: DataFrame, weight: Column, most: float = MOST_COPIES) -> DataFrame:
    """The target of every source (source, source_size): its share by weight of all sizes, at most
    ``most`` times its own size, with the excess shared among the others by weight until none is
    above.  The windows run over one row per source."""
    weighed = sizes.withColumn("w", weight).withColumn("cap", most * F.col("source_size"))
    # Sources reach their caps in the order of cap / weight.  The level (words a unit of weight) is
    # the first that fits when all earlier sources are capped.
    order = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").asc_nulls_first())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0)))
             / F.sum("w").over(order.rowsBetween(0, Window.unboundedFollowing)))
    fits = F.when(F.col("level") <= F.col("cap") / F.col("w"), F.col("level"))
    return (weighed.withColumn("level", level)
            .withColumn("level", F.first(fits, ignorenulls=True).over(
                order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .select("source", "source_size",
                    F.coalesce(F.least("cap", F.col("level") * F.col("w")), F.lit(0.0))
                    .cast("double").alias("target")))


def settle(chance: np.ndarray, size: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Move mass between documents, keeping sum(chance * size), until at most one chance is neither
    0 nor 1.  Sizes must be positive."""
    chance, draws, open_ = chance.copy(), random.random(len(chance)), -1
    for i in range(len(chance)):
        if not 0 < chance[i] < 1:
            continue
        if open_ < 0:
            open_ = i
            continue
        a, b, ratio = chance[open_], chance[i], size[open_] / size[i]
        up, down = min(1 - a, b / ratio), min(a, (1 - b) / ratio)
        rise = draws[i] * (up + down) < down
        move = up if rise else -down
        a_ends = move == (1 - a if rise else -a)
        chance[open_], chance[i] = a + move, b - move * ratio
        if a_ends:
            chance[open_] = float(rise)
            if abs(chance[i] - round(chance[i])) > 1e-12:
                open_ = i
            else:
                chance[i], open_ = round(chance[i]), -1
        else:
            chance[i] = float(not rise)
    return chance


def mix_sources(documents: DataFrame, seed: int = 7) -> DataFrame:
    """How often to take each document (doc_id, text, source) so that sources come near their
    targets.  Returns one row per document: ``doc_id``, ``size`` (words), ``source_size``,
    ``target`` (of its source), ``copies`` and ``taken`` (copies * size).

    Weights are 1, 2, 3, repeating over the sources; no document is taken more than three times.
    Null and empty texts have size 0 and are taken once.  Reruns on the same rows agree.  Rows that
    repeat a doc_id are settled one by one.  Other columns are ignored."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    docs = cut_lineage(documents.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), words.alias("size")))
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = source_targets(sizes.drop("n"), cyclic_weight())
    # Null sources are one source: the join key has a flag for them.
    named = [F.coalesce("source", F.lit("")).alias("s"), F.col("source").isNull().alias("none")]
    targets = cut_lineage(
        targets.select(*named, "source_size", "target")
        .join(sizes.select(*named, "n"), ["s", "none"]))
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    state = (join_checked(docs.select("doc_id", "size", *named), targets, ["s", "none"], "left")
             .withColumn("wanted", wanted).withColumn("whole", F.floor("wanted").cast("int"))
             .withColumn("chance", F.when(F.col("size") > 0, F.col("wanted") - F.col("whole"))
                         .otherwise(0.0))
             .withColumn("groups", F.ceil(F.col("n") / GROUP))
             .withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(seed)), "groups"))
             .select("doc_id", "size", "s", "none", "source_size", "target", "whole", "chance",
                     "groups", "part"))

    def settle_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "size"], kind="stable")
        random = np.random.default_rng([seed, len(group), int(group["size"].sum())])
        chance = settle(group["chance"].to_numpy(), group["size"].to_numpy(), random)
        if group["groups"].iloc[0] == 1:  # the last open document of a source
            chance = np.round(chance)
        return group.assign(chance=chance)

    done = []
    while True:
        state = cut_lineage(state.groupBy("s", "none", "part").applyInPandas(
            settle_group, state.schema))
        still = (F.col("chance") > 0) & (F.col("chance") < 1)
        done.append(state.where(~still))
        state = state.where(still).withColumn("part", F.floor(F.col("part") / GROUP)).withColumn(
            "groups", F.ceil(F.col("groups") / GROUP))
        if state.isEmpty():
            break
    result = done[0]
    for more in done[1:]:
        result = result.union(more)
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("chance").cast("int")).otherwise(1)
    return result.select("doc_id", "size", "source_size", "target", copies.alias("copies"),
                         (copies * F.col("size")).cast("long").alias("taken"))

"""Preparation of the queue for the walk: numeric features, buckets and the queue head."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyrank.config import MatchConfig
from lobbyrank.functions.columns import feature_value, nearest_bucket


def project_features(queue: DataFrame, config: MatchConfig,
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per queue entry: ``priority``, any ``carry`` columns, and one double per
    attribute, named by its kind.  Missing values read as 0 where the attribute has a missing
    token; any other non-numeric text fails the job.  Values are neither rounded nor clipped."""
    return queue.select(
        F.col("priority").cast("bigint").alias("priority"), *carry,
        *[
            feature_value(F.col(a.column), a.column, a.missing_token).alias(a.kind)
            for a in config.attributes
        ],
    )


def impute_missing(df: DataFrame, column: str, token: str, fill: float = 0.0) -> DataFrame:
    """Replace null and the exact ``token`` in a text column by ``fill``, casting the rest to
    double."""
    c = F.col(column)
    return df.withColumn(
        column, F.when(c.isNull() | (c == F.lit(token)), F.lit(float(fill))).otherwise(c.cast("double"))
    )


def bucketize(features: DataFrame, config: MatchConfig, keep_values: bool = False) -> DataFrame:
    """Add ``<kind>_bucket`` (bigint) for every attribute: the nearest multiple of its width,
    halves rounded up.  The raw feature values are dropped unless ``keep_values``."""
    buckets = [nearest_bucket(F.col(a.kind), a.width).alias(f"{a.kind}_bucket")
               for a in config.attributes]
    kept = [F.col(c) for c in features.columns if keep_values or c not in config.kinds]
    return features.select(*kept, *buckets)


def queue_buckets(queue: DataFrame, config: MatchConfig, keep_values: bool = False,
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """Features and buckets of every entry in one narrow projection."""
    return bucketize(project_features(queue, config, carry), config, keep_values=keep_values)


def check_priorities(queue: DataFrame, head: int | None = 0) -> None:
    """Fail unless priorities are unique and, when ``head`` is given, that priority is present.
    One aggregate job over the priority column (map-side partial counts)."""
    stats = (
        queue.groupBy("priority").count()
        .agg(
            F.sum(F.when(F.col("count") > 1, 1).otherwise(0)).alias("repeated"),
            F.max(F.when(F.col("priority") == F.lit(head), 1).otherwise(0)).alias("has_head")
            if head is not None else F.lit(1).alias("has_head"),
            F.count(F.lit(1)).alias("n"),
        )
        .collect()[0]
    )
    if (stats["repeated"] or 0) > 0:
        raise ValueError(f"the queue holds {stats['repeated']} repeated priorities")
    if head is not None and not stats["has_head"]:
        raise ValueError(f"the queue has no entry with priority {head}")


def select_target(buckets: DataFrame, priority: int = 0) -> DataFrame:
    """The queue head as a one-row DataFrame (the entry with the given priority)."""
    return buckets.where(F.col("priority") == F.lit(priority))

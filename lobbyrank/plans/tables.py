"""Reading the input tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lobbyrank.config import DEFAULT_ATTRIBUTES, MatchConfig, config_from_spec
from lobbyrank.session import path_exists


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def player_queue(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "player_queue")


def match_config(spark: SparkSession, folder: str, **overrides) -> MatchConfig:
    """The matching settings from the folder's ``feature_spec`` table, or the defaults when the
    folder has none.  A table that cannot be read fails."""
    if not path_exists(spark, f"{folder.rstrip('/')}/feature_spec.parquet"):
        return MatchConfig(attributes=DEFAULT_ATTRIBUTES, **overrides)
    return config_from_spec(table(spark, folder, "feature_spec"), **overrides)

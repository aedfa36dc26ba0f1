"""Matching settings: the bucketed attributes and the walk parameters."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Attribute:
    """One matching attribute of a player record.

    ``kind`` names the bucket nodes of the graph (``mmr3``), ``column`` is the record field it is
    read from, ``width`` the bucket width and ``weight`` the share of a player's outgoing walk
    mass that goes to this attribute's bucket.  When ``missing_token`` is set, that exact text and
    null both read as 0; without it, a null value fails the job.
    """

    kind: str
    column: str
    width: float
    weight: float
    missing_token: str | None = None


# The three attributes of the matchmaking job: skill league, action latency and total hours
# played, with bucket widths 1, 25 and 500, weights 0.45, 0.45 and 0.10, and the quoted question
# mark as the "not reported" token of total hours.
DEFAULT_ATTRIBUTES: tuple[Attribute, ...] = (
    Attribute("mmr", "league_index", 1.0, 0.45),
    Attribute("ping", "action_latency", 25.0, 0.45),
    Attribute("hrs", "total_hours", 500.0, 0.10, '"?"'),
)


@dataclass(frozen=True)
class MatchConfig:
    """Walk parameters.  ``beta`` is the probability of following an edge rather than restarting;
    the walk runs exactly ``iterations`` steps; ``top`` matches are taken per round."""

    attributes: tuple[Attribute, ...] = field(default=DEFAULT_ATTRIBUTES)
    beta: float = 0.8
    iterations: int = 10
    top: int = 1

    def __post_init__(self) -> None:
        total = sum(a.weight for a in self.attributes)
        if abs(total - 1.0) > 1e-9:
            raise ValueError(f"attribute weights must sum to 1, got {total}")
        kinds = [a.kind for a in self.attributes]
        if len(set(kinds)) != len(kinds) or "player" in kinds or "sig" in kinds:
            raise ValueError(f"attribute kinds must be distinct and not reserved: {kinds}")
        if not 0.0 < self.beta < 1.0:
            raise ValueError("beta must lie strictly between 0 and 1")
        if self.iterations < 1 or self.top < 1:
            raise ValueError("iterations and top must be at least 1")

    @property
    def kinds(self) -> list[str]:
        return [a.kind for a in self.attributes]

    def bucket_columns(self) -> list[str]:
        return [f"{a.kind}_bucket" for a in self.attributes]


def attributes_from_spec(spec: DataFrame) -> tuple[Attribute, ...]:
    """Read attributes from a feature-spec table (attribute, source_column, position,
    bucket_width, weight, missing_token).  The table is a handful of configuration rows, so it is
    collected to the driver; rows are taken in field-position order."""
    rows = spec.orderBy("position").collect()
    if not rows:
        raise ValueError("the feature spec is empty")
    return tuple(
        Attribute(
            kind=r["attribute"],
            column=r["source_column"],
            width=float(r["bucket_width"]),
            weight=float(r["weight"]),
            missing_token=r["missing_token"] if "missing_token" in r else None,
        )
        for r in rows
    )


def config_from_spec(spec: DataFrame, **overrides) -> MatchConfig:
    """A ``MatchConfig`` whose attributes come from a feature-spec table, kept in the default
    kind order (mmr, ping, hrs) when the table holds exactly those kinds."""
    attrs = attributes_from_spec(spec)
    order = {a.kind: i for i, a in enumerate(DEFAULT_ATTRIBUTES)}
    if all(a.kind in order for a in attrs):
        attrs = tuple(sorted(attrs, key=lambda a: order[a.kind]))
    return MatchConfig(attributes=attrs, **overrides)

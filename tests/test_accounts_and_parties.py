"""Queue upkeep by account, waiting players per hour and opponents for parties, on rows made up for the
tests."""

from __future__ import annotations

import datetime as dt

import pytest

from lobbyrank.config import MatchConfig
from lobbyrank.functions.columns import RECORD_FIELDS
from lobbyrank.operators.accounts import first_entries, keep_first_entries, refresh_records
from lobbyrank.operators.parties import match_parties
from lobbyrank.operators.walk import QueueGraph
from lobbyrank.plans.prep_queries import one_entry_per_account
from lobbyrank.sources.raw import upload_records

from conftest import QUEUE_SCHEMA, brute_force_walk, queue_frame, record


def accounts(spark, ids: dict):
    return spark.createDataFrame([record(p, "5", "40", "1", game_id=g) for p, g in ids.items()], QUEUE_SCHEMA)


def test_an_account_keeps_its_first_entry(spark):
    ids = {0: "7", 2: "07", 3: "7", 4: None, 6: "7", 7: "07", 9: None, 10: "8"}
    queue = accounts(spark, ids)
    found = first_entries(queue)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == {
        0: ("7", 0, 0), 2: ("07", 2, 2), 3: ("7", 0, None), 4: (None, 4, 3), 6: ("7", 0, None),
        7: ("07", 2, None), 9: (None, 9, 6), 10: ("8", 10, 7)}
    again = first_entries(keep_first_entries(queue, found)).collect()
    assert len(again) == 5 and all(r.priority == r.kept_priority == r.new_priority for r in again)


def test_no_entries_and_repeated_priorities(spark):
    assert first_entries(accounts(spark, {0: "1"}).limit(0)).count() == 0
    twice = accounts(spark, {0: "1"})
    with pytest.raises(ValueError, match="repeated"):
        first_entries(twice.union(twice))


def test_the_newest_record_replaces_all_fields(spark):
    def line(game_id, league, hours="5"):
        return ",".join([game_id, league, "", "2", hours, *["9"] * 8, "50.5", *["9"] * 6])
    lines = spark.createDataFrame([
        ("a", 1, "header"), ("a", 2, line("7", "1")), ("b", 1, "header"), ("b", 2, line("7", "2") + "\r"),
        ("b", 10, line("7", "3")), ("b", 11, line("7", "x")), ("b", 12, line("7", "4", "?")), ("b", 13, "\r"),
        ("b", 14, "7,4"), ("b", 15, line("07", "6", '"?"'))], "file_name string, line_no long, line string")
    records, bad = upload_records(lines)
    assert sorted((r.line_no, r.reason) for r in bad.collect()) == [
        (11, "bad_value"), (12, "bad_value"), (14, "bad_field_count")]
    queue = accounts(spark, {0: "7", 1: "8", 2: "7", 3: "07"})
    once = refresh_records(queue, records)
    found = {r.priority: r for r in once.collect()}
    assert found[0][1:] == found[2][1:]
    assert (found[0].league_index, found[0].age, found[0].action_latency, found[0].file_name,
            found[0].line_no) == ("3", None, "50.5", "b", 10)
    assert (found[1].league_index, found[1].age, found[1].file_name) == ("5", "0", None)
    assert (found[3].league_index, found[3].total_hours) == ("6", '"?"')
    again = refresh_records(once.select("priority", *RECORD_FIELDS), records)
    assert sorted(again.collect()) == sorted(once.collect())


def test_party_scores_are_means_of_the_members_walks(spark):
    rows = [(p, str(1 + p % 3), str(25 * (p % 4)), str(500 * (p % 5))) for p in range(24)] + [(30, "9", "900", "90000")]
    parties = {1: [0, 12, 5], 2: [7], 3: [30], 4: [1, 2, 3, 4, 6, 8, 9, 10], 5: [99]}
    asked = [(party, p) for party, members in parties.items() for p in members]
    got = match_parties(QueueGraph.build(queue_frame(spark, rows), MatchConfig()), spark.createDataFrame(
        asked + asked[:2], "party_id long, priority long")).collect()
    want = []
    for party, members in parties.items():
        walks = [brute_force_walk(rows, target=p) for p in members if p != 99]
        scores = {p: sum(w.get(f"player{p}", 0) for w in walks) / len(walks)
                  for p, *_ in rows if walks and p not in members}
        best = sorted((p for p, s in scores.items() if s > 0), key=lambda p: (-round(scores[p] * len(rows), 9), p))
        want += [(party, i, p, pytest.approx(scores[p])) for i, p in enumerate(best[:len(members)], 1)]
    assert sorted(map(tuple, got)) == want


def test_parties_without_members_in_the_queue(spark, six_players):
    graph = QueueGraph.build(six_players, MatchConfig())
    nobody = spark.createDataFrame([(1, 99)], "party_id long, priority long")
    assert match_parties(graph, nobody).collect() == []

"""Scoring and the value board on made-up projections."""

from __future__ import annotations

import json
from datetime import datetime, timezone
from decimal import Decimal

from slateworks.plans import projections

T = datetime(2024, 10, 1, tzinfo=timezone.utc)
DOCS = "payload_id string, unit string, fetched_at timestamp, body string"


def player(pid, name, position, stats, team="t1"):
    proj = {
        f"k{i}": {"leagueId": "142", "teamId": team, "playerId": pid, "statistic": {"valueId": str(i), "title": title},
                  "summary": {"calculated": value}}
        for i, (title, value) in enumerate(stats)
    }
    return {"id": pid, "name": name, "number": "1", "leagueId": "142", "position": {"id": "0", "title": position},
            "team": {"id": team, "abbreviation": "T", "title": "Team One"}, "projection": proj}


def docs(spark):
    # Made-up players: A-F follow the scoring and value cases of the board.
    data = [
        player("A", "A", "QB", [("Passing Yards", 300), ("Passing TDs", 2)]),
        player("B", "B", "QB", [("Passing Yards", 375), ("Passing TDs", 3)]),
        player("C", "C", "QB", [("Passing Yards", 250), ("Passing TDs", None)]),
        player("D", "D", "TE", [("Receiving Yards", 101), ("Receptions", 5)]),
        player("E", "E", "QB", [("Passing Yards", 1000)]),
        player("F", "F", "K", [("Field Goals", 2)]),
        {**player("G", "G", "QB", [("Passing Yards", 10)]), "projection": {"x": None}},
        player("H", "H", "QB", [("Passing Yards", 500)], team="other-team-in-stat")
        | {"team": {"id": "t1", "abbreviation": "T", "title": "Team One"}},
    ]
    return spark.createDataFrame([("d1", "t1", T, json.dumps({"data": data}))], DOCS)


def test_player_projections_rows(spark):
    rows = projections.player_projections(docs(spark)).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r["id"], []).append(r)
    assert len(by_id["A"]) == 2
    assert [r["stat_title"] for r in by_id["G"]] == [None]
    assert [r["stat_title"] for r in by_id["H"]] == [None]


def test_fantasy_points(spark):
    points = {r["id"]: r["points"] for r in projections.fantasy_points(projections.player_projections(docs(spark))).collect()}
    assert points == {
        "A": Decimal("20.0000"), "B": Decimal("30.0000"), "C": Decimal("10.0000"), "D": Decimal("18.1000"),
        "E": Decimal("43.0000"),
    }


def test_value_board_scales_within_position(spark):
    points = projections.fantasy_points(projections.player_projections(docs(spark))).where("id != 'G'")
    salaries = spark.createDataFrame(
        [("A", 5000, 1), ("B", 7000, 2), ("C", 6000, 3), ("D", 4000, 4), ("F", 3000, 5), ("A", 9999, 6)],
        "displayName string, salary bigint, list_pos int",
    )
    board = {r["id"]: r for r in projections.value_board(points, salaries).collect()}
    assert sorted(board) == ["A", "B", "C", "D"]
    assert board["A"]["salary"] == 5000
    assert round(board["A"]["value"], 9) == 0.5 and round(board["B"]["value"], 9) == 0.0
    assert round(board["C"]["value"], 9) == -0.5 and board["D"]["value"] is None
    picks = projections.value_picks(projections.value_board(points, salaries)).collect()
    assert [(r["side"], r["pick_rank"], r["id"]) for r in sorted(picks)] == [("bargain", 1, "A"), ("overpriced", 1, "C")]
    ranks = projections.team_value_ranks(projections.value_board(points, salaries)).collect()
    assert sorted((r["position_title"], r["value_rank"], r["id"]) for r in ranks) == [
        ("QB", 1, "C"), ("QB", 2, "B"), ("QB", 3, "A"), ("TE", 1, "D"),
    ]


def test_bonus_starts_just_above_the_threshold(spark):
    # Made-up projection a hair above 300 yards.
    body = json.dumps({"data": [player("A", "A", "QB", [("Passing Yards", 300.00004)])]})
    rows = projections.player_projections(spark.createDataFrame([("d1", "t1", T, body)], DOCS))
    assert projections.fantasy_points(rows).first()["points"] == Decimal("15.0000")

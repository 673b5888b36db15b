"""Queries over the sample archives: output columns, keys, and brute-force counts."""

from __future__ import annotations

import json

import pandas as pd
import pytest

from slateworks import jobs

# Output columns and the key each query must keep unique.
EXPECTED = {
    "odds_rejected_payloads": (["payload_id", "unit", "fetched_at", "reason"], ["payload_id"]),
    "odds_competitors": (["path_link", "competitor_id", "competitor_name", "timestamp"], ["path_link", "competitor_id", "competitor_name"]),
    "latest_prices": (None, ["path_id", "path_link", "event_id", "competitor_id", "displayGroup_id", "displayGroup_description",
                             "market_key", "market_description", "period_description", "period_abbreviation", "outcome_id",
                             "outcome_description", "outcome_type", "team_total_flag"]),
    "schedule_matchups": (["gameId", "teamId", "teamName", "teamCity", "teamTricode", "teamSlug", "home_away_flag", "opponentId"],
                          ["gameId", "home_away_flag"]),
    "slate_competitors": (["gameId", "game_date", "teamId", "home_away_flag", "opponentId", "competitor_id"], ["gameId", "home_away_flag"]),
    "event_game_links": (["event_id", "gameId"], ["event_id", "gameId"]),
    "wide_lines": (None, ["event_id"]),
    "unmapped_teams": (["teamId", "teamTricode", "missing_book", "missing_fantasy", "games"], ["teamId"]),
    "scoreboard_teams": (["game_date", "teamId", "teamTricode", "teamName", "teamCity"],
                         ["game_date", "teamId", "teamTricode", "teamName", "teamCity"]),
    "html_tables": (["page_id", "table_pos", "row_pos", "cells"], ["page_id", "table_pos", "row_pos"]),
    "roster_fetch_failures": (["payload_id", "unit", "fetched_at", "reason", "has_fallback"], ["payload_id"]),
    "draft_groups": (["payload_id", "fetched_at", "position", "draftGroupId", "sport", "contestTypeId", "startTimeSuffix", "game_count"],
                     ["payload_id", "position"]),
    "main_slate": (["payload_id", "fetched_at", "draftGroupId", "game_count"], ["payload_id"]),
    "competitions": (None, ["payload_id", "competitionId"]),
    "player_name_keys": (["side", "first", "last", "full_key", "initial_key"], ["side", "first", "last"]),
    "fantasy_points": (["id", "name", "number", "team_title", "position_title", "points"],
                       ["id", "name", "number", "team_title", "position_title"]),
    "value_board": (None, ["id", "name", "team_title", "position_title"]),
    "value_picks": (["side", "pick_rank", "id", "name", "position_title", "value"], ["side", "pick_rank"]),
    "worst_values": (["position_title", "position_rank", "id", "name", "team_title", "value"], ["position_title", "position_rank"]),
    "team_value_ranks": (["team_title", "position_title", "value_rank", "id", "name", "value"], ["position_title", "value_rank"]),
    "source_freshness": (["source", "last_fetched_at", "age_days", "stale", "fetch_time"], ["source"]),
}


@pytest.mark.parametrize("archive", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_columns_and_keys(spark, data_dir, archive, name):
    columns, key = EXPECTED[name]
    df = getattr(jobs, name)(spark, f"{data_dir}/{archive}")
    if columns is not None:
        assert df.columns == columns
    assert df.dropDuplicates(key).count() == df.count()


def brute_force_line_count(bodies: pd.Series) -> int:
    """Rows of the flat line grain, counted in plain Python."""

    def n(items):
        return max(len(items or []), 1)

    total = 0
    for body in bodies:
        try:
            coupons = json.loads(body)
        except (TypeError, ValueError):
            continue
        if not isinstance(coupons, list):
            continue
        for c in coupons or [None]:
            events = (c or {}).get("events") or [None]
            for e in events:
                e = e or {}
                outcomes = 0
                for g in e.get("displayGroups") or [None]:
                    for m in (g or {}).get("markets") or [None]:
                        outcomes += n((m or {}).get("outcomes"))
                total += n(e.get("competitors")) * outcomes
    return total


@pytest.mark.parametrize("archive", ["sf0.001", "odd"])
def test_flat_lines_match_brute_force(spark, data_dir, archive):
    raw = pd.read_parquet(f"{data_dir}/{archive}/odds_polls.parquet").drop_duplicates("payload_id")
    assert jobs.odds_lines_flat(spark, f"{data_dir}/{archive}").count() == brute_force_line_count(raw["body"])


def test_every_game_is_on_the_board(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    board = jobs.game_board(spark, root)
    games = jobs.slate_games(spark, root)
    assert board.select("gameId").distinct().count() == games.select("gameId").distinct().count()
    assert board.where("event_id is not null").count() > 0

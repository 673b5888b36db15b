"""Queries against their DuckDB statements over the same landed tables."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb
import pytest

from slateworks import jobs
from slateworks.plans import boards, fantasy, markets, odds, projections, reports, rosters, schedule

ORACLES = {
    "schedule_games": (jobs.schedule_games, schedule.SCHEDULE_GAMES_SQL),
    "schedule_all_fetches": (jobs.schedule_all_fetches, schedule.SCHEDULE_ALL_FETCHES_SQL),
    "odds_rejected_payloads": (jobs.odds_rejected_payloads, odds.ODDS_REJECTED_PAYLOADS_SQL),
    "schedule_matchups": (jobs.schedule_matchups, schedule.SCHEDULE_MATCHUPS_SQL),
    "slate_games": (jobs.slate_games, boards.SLATE_GAMES_SQL),
    "slate_competitors": (jobs.slate_competitors, boards.SLATE_COMPETITORS_SQL),
    "event_game_links": (jobs.event_game_links, boards.EVENT_GAME_LINKS_SQL),
    "wide_lines": (jobs.wide_lines, boards.WIDE_LINES_SQL),
    "game_board": (jobs.game_board, boards.GAME_BOARD_SQL),
    "game_changes": (jobs.game_changes, schedule.GAME_CHANGES_SQL),
    "scoreboard_teams": (jobs.scoreboard_teams, boards.SCOREBOARD_TEAMS_SQL),
    "league_odds_coverage": (jobs.league_odds_coverage, markets.LEAGUE_ODDS_COVERAGE_SQL),
    "line_movement_by_day": (jobs.line_movement_by_day, markets.LINE_MOVEMENT_BY_DAY_SQL),
    "roster_json": (jobs.roster_json, rosters.ROSTER_JSON_SQL),
    "competitions": (jobs.competitions, fantasy.COMPETITIONS_SQL),
    "draftables": (jobs.draftables, fantasy.DRAFTABLES_SQL),
    "salaries": (jobs.salaries, fantasy.SALARIES_SQL),
    "player_name_keys": (jobs.player_name_keys, fantasy.PLAYER_NAME_KEYS_SQL),
    "salary_snapshots": (jobs.salary_snapshots, fantasy.SALARY_SNAPSHOTS_SQL),
    "latest_salary_snapshot": (jobs.latest_salary_snapshot, fantasy.LATEST_SALARY_SNAPSHOT_SQL),
    "salary_changes": (jobs.salary_changes, fantasy.SALARY_CHANGES_SQL),
    "unmapped_teams": (jobs.unmapped_teams, boards.UNMAPPED_TEAMS_SQL),
    "draft_groups": (jobs.draft_groups, fantasy.DRAFT_GROUPS_SQL),
    "main_slate": (jobs.main_slate, fantasy.MAIN_SLATE_SQL),
    "odds_competitors": (jobs.odds_competitors, odds.ODDS_COMPETITORS_SQL),
    "odds_event_competitors": (jobs.odds_event_competitors, odds.ODDS_EVENT_COMPETITORS_SQL),
    "odds_events": (jobs.odds_events, odds.ODDS_EVENTS_SQL),
    "odds_outcomes": (jobs.odds_outcomes, odds.ODDS_OUTCOMES_SQL),
    "odds_outcomes_all_leagues": (jobs.odds_outcomes_all_leagues, odds.ODDS_OUTCOMES_ALL_LEAGUES_SQL),
    "odds_price_changes": (jobs.odds_price_changes, odds.ODDS_PRICE_CHANGES_SQL),
    "pregame_lines": (jobs.pregame_lines, odds.PREGAME_LINES_SQL),
    "odds_lines_flat": (jobs.odds_lines_flat, odds.ODDS_LINES_FLAT_SQL),
    "latest_prices": (jobs.latest_prices, odds.LATEST_PRICES_SQL),
    "line_movement": (jobs.line_movement, odds.LINE_MOVEMENT_SQL),
    "fantasy_points": (jobs.fantasy_points, projections.FANTASY_POINTS_SQL),
    "player_projections": (jobs.player_projections, projections.PLAYER_PROJECTIONS_SQL),
    "player_search": (jobs.player_search, projections.PLAYER_SEARCH_SQL),
    "source_freshness": (jobs.source_freshness, reports.SOURCE_FRESHNESS_SQL),
    "value_board": (jobs.value_board, projections.VALUE_BOARD_SQL),
    "value_picks": (jobs.value_picks, projections.VALUE_PICKS_SQL),
    "worst_values": (jobs.worst_values, projections.WORST_VALUES_SQL),
    "team_value_ranks": (jobs.team_value_ranks, projections.TEAM_VALUE_RANKS_SQL),
}
TABLES = ["scoreboard_docs", "odds_polls", "schedule_docs", "slate_docs", "team_xref", "projection_docs", "roster_docs", "salary_docs", "depth_pages"]


def normal(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, decimal.Decimal):
        return str(value.quantize(decimal.Decimal("0.0001")))
    if isinstance(value, float):
        return round(value, 9)
    return value


def rows(records):
    return sorted((tuple(normal(v) for v in r) for r in records), key=repr)


@pytest.mark.parametrize("archive", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_duckdb(spark, data_dir, archive, name):
    query, sql = ORACLES[name]
    root = f"{data_dir}/{archive}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    expected = con.sql(sql)
    got = query(spark, root)
    assert got.columns == expected.columns
    assert rows(got.collect()) == rows(expected.fetchall())

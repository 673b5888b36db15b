"""Physical plans of the queries: no pair products, no window over a whole table,
and Python only where HTML pages are parsed (Arrow-batched, never row by row)."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from slateworks import jobs

# Queries that only build a plan (the jobs that write first are left out).
LAZY = [
    "odds_lines_flat", "pregame_lines", "odds_rejected_payloads", "odds_competitors", "odds_events",
    "odds_event_competitors", "odds_outcomes", "odds_outcomes_all_leagues", "odds_price_changes",
    "latest_prices", "line_movement", "league_odds_coverage", "line_movement_by_day", "schedule_games",
    "schedule_matchups", "schedule_all_fetches", "slate_games", "slate_competitors", "event_game_links",
    "wide_lines", "game_board", "unmapped_teams", "scoreboard_teams", "active_rosters", "roster_json",
    "html_tables", "roster_html", "current_rosters", "roster_fetch_failures", "depth_slots", "depth_chart",
    "draft_groups", "main_slate", "draftables", "competitions", "salaries", "latest_salary_snapshot",
    "salary_changes", "player_name_keys", "player_match", "roster_board", "player_projections",
    "market_margins", "scoreboard_games", "game_changes", "fantasy_points", "value_board", "value_picks", "worst_values", "team_value_ranks", "player_search",
]
HTML_TABLES = ("roster_pages.parquet", "depth_pages.parquet")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def top_level_lists(text: str) -> list[str]:
    """Contents of the top-level ``[...]`` groups of an ``Arguments`` line."""
    lists, depth, start = [], 0, 0
    for i, ch in enumerate(text):
        if ch == "[":
            if depth == 0:
                start = i + 1
            depth += 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                lists.append(text[start:i])
    return lists


def window_partitions(plan: str) -> list[str]:
    """The partition spec of every Window and WindowGroupLimit node."""
    specs = []
    for block in plan.split("\n\n"):
        head = block.split("\n", 1)[0]
        kind = re.fullmatch(r"\(\d+\) (Window|WindowGroupLimit)", head.strip())
        args = re.search(r"^Arguments: (.*)$", block, re.M)
        if kind and args:
            lists = top_level_lists(args.group(1))
            specs.append(lists[1] if kind.group(1) == "Window" else lists[0])
    return specs


@pytest.mark.parametrize("name", LAZY)
def test_plan_shape(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert all(spec.strip() for spec in window_partitions(plan))
    assert "BatchEvalPython" not in plan
    if "ArrowEvalPython" in plan:
        assert any(t in plan for t in HTML_TABLES)


def test_salary_boards_parse_the_newest_lists_only(spark, data_dir):
    """The lists are filtered by fetch time in the scan, before any body is parsed."""
    for name in ("latest_salary_snapshot", "player_match", "value_board"):
        scans = re.findall(r"Location: \S+ \[\S*salary_docs\.parquet\]\n(.*)", plan_of(getattr(jobs, name)(spark, f"{data_dir}/sf0.001")))
        assert scans and all("GreaterThanOrEqual(fetched_at" in scan for scan in scans)


@pytest.mark.parametrize("name", ["game_board", "game_line_history", "wide_lines"])
def test_boards_parse_polls_before_they_are_shared(spark, data_dir, name):
    """The tables of a board read parsed events; none goes back to the poll bodies."""
    assert "odds_polls.parquet" not in plan_of(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))


def test_window_spec_parser():
    block = (
        "(7) Window\nInput [2]: [a#1, b#2]\n"
        "Arguments: [row_number() windowspecdefinition(a#1, b#2 ASC NULLS FIRST, specifiedwindowframe(RowFrame, "
        "unboundedpreceding$(), currentrow$())) AS rn#3], [a#1], [b#2 ASC NULLS FIRST]\n\n"
        "(8) Window\nArguments: [row_number() windowspecdefinition(b#2 ASC NULLS FIRST) AS rn#4], [], [b#2 ASC]\n"
    )
    assert window_partitions(block) == ["a#1", ""]


def test_checks_see_real_nodes(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    assert window_partitions(plan_of(jobs.latest_prices(spark, root)))
    assert "ArrowEvalPython" in plan_of(jobs.html_tables(spark, root))

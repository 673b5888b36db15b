"""One function per table or board over a landed archive folder.

Each function takes ``(spark, root)``, where ``root`` holds the landed tables
(``odds_polls``, ``schedule_docs``, ``roster_docs``, ``roster_pages``,
``depth_pages``, ``slate_docs``, ``salary_docs``, ``projection_docs``,
``team_xref``), and returns a lazy DataFrame.  Nothing runs until the caller
acts on the result.  Jobs that must write (loads, snapshots, streams, the
report) write under a new folder of the session's shared checkpoint directory
and return what they stored, read back.  The game board and the wide lines
first store the parsed polls there, so that each is parsed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slateworks.plans import (
    backfill, boards, fantasy, feeds, league, lineups, markets, odds, projections, reports, results, rosters, schedule,
)
from slateworks.runtime import run_folder, stored
from slateworks.sources import catalog, html
from slateworks.sources.landing import Archive
from slateworks.sources.schemas import SALARY_DOCS_TABLE
from slateworks.sources.sinks import overwrite_table
from slateworks.streaming import odds_history as odds_stream
from slateworks.streaming import salaries as salary_stream


def _odds_polls(spark: SparkSession, root: str) -> DataFrame:
    return Archive(spark, root).table("odds_polls")


# Sportsbook coupons ---------------------------------------------------------


def odds_lines_flat(spark: SparkSession, root: str) -> DataFrame:
    """Every coupon flattened to event x competitor x outcome rows."""
    return odds.odds_lines_flat(_odds_polls(spark, root))


def pregame_lines(spark: SparkSession, root: str) -> DataFrame:
    """Flat lines of pre-game basketball league events."""
    return odds.pregame_lines(_odds_polls(spark, root))


def odds_rejected_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Coupons that cannot be parsed, with the reason."""
    return odds.rejected_payloads(_odds_polls(spark, root))


def odds_competitors(spark: SparkSession, root: str) -> DataFrame:
    """Insert-only competitor history after loading every poll."""
    return odds.odds_competitors(_odds_polls(spark, root))


def odds_events(spark: SparkSession, root: str) -> DataFrame:
    """Insert-only pre-game event history with the canonical matchup text."""
    return odds.odds_events(_odds_polls(spark, root))


def odds_event_competitors(spark: SparkSession, root: str) -> DataFrame:
    """Insert-only event-to-competitor bridge with the home flag."""
    return odds.odds_event_competitors(_odds_polls(spark, root))


def odds_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Insert-only history of priced outcomes."""
    return odds.odds_outcomes(_odds_polls(spark, root))


def odds_outcomes_all_leagues(spark: SparkSession, root: str) -> DataFrame:
    """Outcome history for every league and sport."""
    return odds.odds_outcomes_all_leagues(_odds_polls(spark, root))


def odds_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Outcome rows at every change of price or handicap between polls."""
    return odds.odds_price_changes(_odds_polls(spark, root))


def latest_prices(spark: SparkSession, root: str) -> DataFrame:
    """Current price of each outcome."""
    return odds.latest_prices(odds.odds_outcomes(_odds_polls(spark, root)))


def line_movement(spark: SparkSession, root: str) -> DataFrame:
    """Opening and latest stored price per outcome."""
    return odds.line_movement(odds.odds_outcomes(_odds_polls(spark, root)))


def league_odds_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Polls, rejected polls, events and outcomes per league and business day."""
    return markets.league_odds_coverage(_odds_polls(spark, root))


def line_movement_by_day(spark: SparkSession, root: str) -> DataFrame:
    """First and last price and price moves per outcome and business day."""
    return markets.line_movement_by_day(odds.odds_price_changes(_odds_polls(spark, root)))


# Schedule and game board ----------------------------------------------------


def schedule_games(spark: SparkSession, root: str) -> DataFrame:
    """Games of the newest schedule fetch."""
    return schedule.schedule_games(Archive(spark, root).table("schedule_docs"))


def schedule_matchups(spark: SparkSession, root: str) -> DataFrame:
    """Two team rows per game of the newest schedule fetch."""
    return schedule.schedule_matchups(Archive(spark, root).table("schedule_docs"))


def schedule_all_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Games of every schedule fetch with the date-move flag."""
    return schedule.schedule_all_fetches(Archive(spark, root).table("schedule_docs"))


def slate_games(spark: SparkSession, root: str, dates=None) -> DataFrame:
    """Games of the chosen dates (default: all) with their pair key."""
    games = schedule.schedule_games(Archive(spark, root).table("schedule_docs"))
    return boards.slate_games(games, dates).select(*boards.SLATE_COLUMNS)


def slate_competitors(spark: SparkSession, root: str, dates=None) -> DataFrame:
    """Team rows of the chosen dates' games with their sportsbook id."""
    a = Archive(spark, root)
    docs = a.table("schedule_docs")
    slate = boards.slate_games(schedule.schedule_games(docs), dates)
    return boards.slate_competitors(schedule.schedule_matchups(docs), slate, a.table("team_xref"))


def event_game_links(spark: SparkSession, root: str, dates=None) -> DataFrame:
    """Sportsbook events linked to scheduled games."""
    a = Archive(spark, root)
    polls = a.table("odds_polls")
    slate = boards.slate_games(schedule.schedule_games(a.table("schedule_docs")), dates)
    return boards.event_game_links(
        odds.odds_event_competitors(polls), odds.odds_events(polls), a.table("team_xref"), slate
    )


def wide_lines(spark: SparkSession, root: str, dates=None) -> DataFrame:
    """Latest full-game lines of each linked event, side by side."""
    a = Archive(spark, root)
    history = odds.parsed_history_tables(a.table("odds_polls"))
    slate = boards.slate_games(schedule.schedule_games(a.table("schedule_docs")), dates)
    links = boards.event_game_links(history["event_competitors"], history["events"], a.table("team_xref"), slate)
    return boards.wide_lines(odds.latest_prices(history["outcomes"]), links)


def game_board(spark: SparkSession, root: str, dates=None) -> DataFrame:
    """The game board: every scheduled game with teams, linked event and latest lines."""
    a = Archive(spark, root)
    games, matchups = schedule.parsed_schedule_tables(a.table("schedule_docs"))
    history = odds.parsed_history_tables(a.table("odds_polls"))
    return boards.build_game_board(
        games, matchups, a.table("team_xref"), history["events"], history["event_competitors"], history["outcomes"], dates
    )


def game_line_history(spark: SparkSession, root: str) -> DataFrame:
    """Every price or handicap step of each linked game's full-game lines."""
    a = Archive(spark, root)
    events = odds.parsed_events(a.table("odds_polls"))
    slate = boards.slate_games(schedule.schedule_games(a.table("schedule_docs")))
    bridge, known = (odds.history_of(events, name) for name in ("event_competitors", "events"))
    return odds.line_steps(odds.outcomes_of(events), boards.event_game_links(bridge, known, a.table("team_xref"), slate))


def scoreboard_games(spark: SparkSession, root: str) -> DataFrame:
    """Games of every scoreboard fetch with status, teams and scores."""
    return schedule.scoreboard(Archive(spark, root).table("scoreboard_docs"))["games"]


def game_changes(spark: SparkSession, root: str) -> DataFrame:
    """Status, date and score changes of every game, as the schedule and scoreboard fetches show them."""
    a = Archive(spark, root)
    return schedule.game_changes(a.table("schedule_docs"), a.table("scoreboard_docs"))


def line_results(spark: SparkSession, root: str) -> DataFrame:
    """Closing lines settled against final scores, stored with a season summary; returns the settled lines."""
    out = run_folder(spark, "line_results")
    overwrite_table(results.line_results(game_line_history(spark, root), scoreboard_games(spark, root)), f"{out}/line_results")
    settled = spark.read.parquet(f"{out}/line_results")
    overwrite_table(results.season_summary(settled), f"{out}/season_summary")
    return settled


def market_margins(spark: SparkSession, root: str) -> DataFrame:
    """The sportsbook's margin per league, market, period and day."""
    return markets.market_margins(_odds_polls(spark, root))


def feed_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every field of the landed JSON feeds with its types, frequency and dates."""
    a = Archive(spark, root)
    return feeds.feed_fields({name: a.table(name) for name in feeds.JSON_SOURCES})


def team_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """League, sportsbook and fantasy team ids matched by the team names in the feeds."""
    a = Archive(spark, root)
    return league.team_crosswalk(
        schedule.schedule_matchups(a.table("schedule_docs")),
        odds.odds_competitors(a.table("odds_polls")),
        fantasy.competitions(a.table("salary_docs")),
    )


def unmapped_teams(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled teams the crosswalk cannot translate."""
    a = Archive(spark, root)
    return boards.unmapped_teams(schedule.schedule_matchups(a.table("schedule_docs")), a.table("team_xref"))


def scoreboard_teams(spark: SparkSession, root: str, dates=None) -> DataFrame:
    """Distinct teams playing on each game date."""
    docs = Archive(spark, root).table("schedule_docs")
    slate = boards.slate_games(schedule.schedule_games(docs), dates)
    return boards.scoreboard_teams(schedule.schedule_matchups(docs), slate)


# Rosters and depth charts ---------------------------------------------------


def roster_json(spark: SparkSession, root: str) -> DataFrame:
    """Players of every parsed roster fetch."""
    return rosters.roster_json(Archive(spark, root).table("roster_docs"))


def html_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every table row of every roster and depth page."""
    a = Archive(spark, root)
    pages = a.table("roster_pages").select("page_id", "html").unionByName(a.table("depth_pages").select("page_id", "html"))
    return html.html_tables(pages)


def roster_html(spark: SparkSession, root: str) -> DataFrame:
    """Roster rows parsed from the HTML roster pages."""
    a = Archive(spark, root)
    return rosters.roster_html(a.table("roster_pages"), schedule.schedule_matchups(a.table("schedule_docs")))


def _current_rosters(a: Archive) -> DataFrame:
    return rosters.current_rosters(
        a.table("roster_docs"), a.table("roster_pages"), schedule.schedule_matchups(a.table("schedule_docs"))
    )


def current_rosters(spark: SparkSession, root: str) -> DataFrame:
    """Per team, the newest JSON roster or its HTML fallback."""
    return _current_rosters(Archive(spark, root))


def roster_fetch_failures(spark: SparkSession, root: str) -> DataFrame:
    """Roster fetches without a usable JSON roster and their HTML coverage."""
    a = Archive(spark, root)
    return rosters.roster_fetch_failures(a.table("roster_docs"), a.table("roster_pages"))


def roster_moves(spark: SparkSession, root: str) -> DataFrame:
    """Players who changed teams between roster fetches."""
    return rosters.roster_moves(Archive(spark, root).table("roster_docs"))


def depth_slots(spark: SparkSession, root: str) -> DataFrame:
    """Depth-chart slots of every depth page."""
    return rosters.depth_slots(Archive(spark, root).table("depth_pages"))


def _depth_chart(a: Archive) -> DataFrame:
    return rosters.depth_chart(a.table("depth_pages"), _current_rosters(a))


def depth_chart(spark: SparkSession, root: str) -> DataFrame:
    """Newest depth chart matched to current roster players."""
    return _depth_chart(Archive(spark, root))


def active_rosters(spark: SparkSession, root: str, dates=None) -> DataFrame:
    """Rosters of the crosswalk-known teams playing on each date."""
    a = Archive(spark, root)
    docs = a.table("schedule_docs")
    slate = boards.slate_games(schedule.schedule_games(docs), dates)
    teams = boards.scoreboard_teams(schedule.schedule_matchups(docs), slate)
    return rosters.active_rosters(teams, a.table("team_xref"), _current_rosters(a))


# Fantasy lobby, salaries and matching ---------------------------------------


def draft_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every draft group of every lobby fetch."""
    return fantasy.draft_groups(Archive(spark, root).table("slate_docs"))


def main_slate(spark: SparkSession, root: str) -> DataFrame:
    """The main basketball classic draft group of each lobby fetch."""
    return fantasy.main_slate(Archive(spark, root).table("slate_docs"))


def draftables(spark: SparkSession, root: str) -> DataFrame:
    """One flat row per listed player of every salary list."""
    return fantasy.draftables(Archive(spark, root).table("salary_docs"))


def competitions(spark: SparkSession, root: str) -> DataFrame:
    """One row per competition of every salary list."""
    return fantasy.competitions(Archive(spark, root).table("salary_docs"))


def salaries(spark: SparkSession, root: str) -> DataFrame:
    """Listed players joined to their competition within the same list."""
    return fantasy.salaries(Archive(spark, root).table("salary_docs"))


def salary_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Main-slate salary lists stored as snapshots, read back."""
    a = Archive(spark, root)
    path = f"{run_folder(spark, 'salary_snapshots')}/salary_snapshots"
    fantasy.store_salary_snapshots(a.table("salary_docs"), a.table("slate_docs"), path)
    return fantasy.read_snapshots(spark, path)


def salary_changes(spark: SparkSession, root: str) -> DataFrame:
    """Salary and status changes per player between consecutive main-slate snapshots."""
    a = Archive(spark, root)
    return fantasy.salary_changes(fantasy.salary_snapshots(a.table("salary_docs"), a.table("slate_docs")))


def _latest_snapshot(a: Archive) -> DataFrame:
    lists = fantasy.main_slate_lists(a.table("salary_docs"), a.table("slate_docs"))
    return fantasy.latest_salary_snapshot(fantasy.snapshot_rows(fantasy.newest_usable(lists, fantasy.snapshot_rows)))


def latest_salary_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Distinct players of the newest salary snapshot."""
    return _latest_snapshot(Archive(spark, root))


def player_name_keys(spark: SparkSession, root: str) -> DataFrame:
    """Matching keys of every roster and salary name."""
    a = Archive(spark, root)
    return fantasy.player_name_keys(rosters.roster_json(a.table("roster_docs")), fantasy.draftables(a.table("salary_docs")))


def _matched(a: Archive) -> DataFrame:
    return fantasy.match_players(_current_rosters(a), a.table("team_xref"), _latest_snapshot(a))


def player_match(spark: SparkSession, root: str) -> DataFrame:
    """Current roster players matched to the newest salary snapshot."""
    a = Archive(spark, root)
    return fantasy.player_match(_current_rosters(a), a.table("team_xref"), _latest_snapshot(a))


def roster_board(spark: SparkSession, root: str, dates=None) -> DataFrame:
    """The roster board: players of each scheduled game with salary match and depth."""
    a = Archive(spark, root)
    slate = boards.slate_games(schedule.schedule_games(a.table("schedule_docs")), dates)
    return fantasy.roster_board(slate, _matched(a), _depth_chart(a))


# Projections and value ------------------------------------------------------


def player_projections(spark: SparkSession, root: str) -> DataFrame:
    """One row per player and own projected stat of every projection fetch."""
    return projections.player_projections(Archive(spark, root).table("projection_docs"))


def _points(a: Archive) -> DataFrame:
    docs = projections.newest_team_fetches(a.table("projection_docs"))
    return projections.fantasy_points(projections.player_projections(docs))


def fantasy_points(spark: SparkSession, root: str) -> DataFrame:
    """Projected fantasy points per player from each team's newest fetch."""
    return _points(Archive(spark, root))


def _value_board(a: Archive) -> DataFrame:

    def listed(docs: DataFrame) -> DataFrame:
        return projections.value_salaries(fantasy.draftable_rows(docs, with_competition=True))

    salary_rows = listed(fantasy.newest_usable(a.table("salary_docs"), listed))
    return projections.value_board(_points(a), salary_rows)


def value_board(spark: SparkSession, root: str) -> DataFrame:
    """Scaled points against scaled salary within position."""
    return _value_board(Archive(spark, root))


def value_picks(spark: SparkSession, root: str) -> DataFrame:
    """Bargains and overpriced players, ordered for display."""
    return projections.value_picks(_value_board(Archive(spark, root)))


def worst_values(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Up to k most overpriced players per position."""
    return projections.worst_values(_value_board(Archive(spark, root)), k)


def team_value_ranks(spark: SparkSession, root: str, team: str | None = None) -> DataFrame:
    """Position ranks by value, kept for one team (default: all teams)."""
    return projections.team_value_ranks(_value_board(Archive(spark, root)), team)


def optimal_lineups(spark: SparkSession, root: str) -> DataFrame:
    """The football lineup with the most projected points for every salary list."""
    a = Archive(spark, root)
    docs = a.table("projection_docs")
    rows = fantasy.draftable_rows(a.table("salary_docs"), with_competition=True)
    return lineups.optimal_lineups(stored(rows, "salary-rows"), docs, projections.player_projections(docs))


def player_search(spark: SparkSession, root: str, pattern: str = "stone") -> DataFrame:
    """Projection rows whose player name matches a pattern, ignoring case."""
    return projections.player_search(projections.player_projections(Archive(spark, root).table("projection_docs")), pattern)


# History loads and streams --------------------------------------------------


def odds_history_load(spark: SparkSession, root: str) -> DataFrame:
    """Odds history job over every landed poll of every league: stores the quarantine and
    the four history tables, then counts what each holds per league and first-seen day."""
    out = f"{run_folder(spark, 'odds_history')}/tables"
    odds.load_new_polls(spark, _odds_polls(spark, root), out, league=None)
    return odds.stored_history_summary(spark, out)


def league_tables_load(spark: SparkSession, root: str) -> DataFrame:
    """League job: stores the schedule, rosters and depth chart of the newest fetches, then
    says per team what was loaded."""
    store = run_folder(spark, "league_tables")
    tables = {name: Archive(spark, root).table(name) for name in league.LEAGUE_SOURCES}
    league.refresh_league_tables(spark, tables, store)
    return league.loaded_teams(spark, tables["schedule_docs"], store)


def _run_history_stream(spark: SparkSession, root: str, run: str) -> str:
    tables = f"{run}/tables"
    polls = Archive(spark, root).path("odds_polls")
    odds_stream.follow_history(spark, polls, tables, f"{run}/checkpoints/history").awaitTermination()
    return tables


def odds_stream_history(spark: SparkSession, root: str) -> DataFrame:
    """Streaming odds history over the landed polls, read back once the stream has caught up."""
    run = run_folder(spark, "odds_stream_history")
    tables = _run_history_stream(spark, root, run)
    return odds.read_history(spark, tables, "outcomes").drop("path_id", "displayGroup_description", "period_abbreviation")


def stream_latest_prices(spark: SparkSession, root: str) -> DataFrame:
    """Streaming current price per outcome, fed by the streaming history."""
    run = run_folder(spark, "stream_latest_prices")
    tables = _run_history_stream(spark, root, run)
    checkpoint = f"{run}/checkpoints/latest"
    odds_stream.stream_latest(spark, f"{tables}/outcomes", checkpoint).awaitTermination()
    return odds_stream.current_prices(spark, checkpoint)


def salary_snapshot_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streaming salary snapshots of main-slate lists, read back."""
    a = Archive(spark, root)
    run = run_folder(spark, "salary_snapshot_stream")
    path = f"{run}/salary_snapshots"
    docs = odds_stream.read_landed_stream(spark, a.path("salary_docs"), SALARY_DOCS_TABLE)
    query = salary_stream.stream_salary_snapshots(docs, a.table("slate_docs"), path, f"{run}/checkpoints/salaries")
    query.awaitTermination()
    return fantasy.read_snapshots(spark, path).select(
        "snapshot_id", "draftGroupId", "draftableId", "displayName", "playerId", "teamId", "salary"
    )


# Reports and catalogue ------------------------------------------------------


def source_freshness(spark: SparkSession, root: str, as_of=None, ttl_days: float = 1.0, force: bool = False) -> DataFrame:
    """Last fetch per source and staleness at ``as_of`` (default: the archive's newest fetch)."""
    return reports.source_freshness(Archive(spark, root), as_of, ttl_days, force)


def export_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Write the game board and roster board (all dates) as one timestamped report."""
    a = Archive(spark, root)
    when = reports.resolve_as_of(a, as_of)
    out = run_folder(spark, "export_report")
    return reports.write_report(spark, game_board(spark, root), roster_board(spark, root), out, when)


def daily_boards_run(spark: SparkSession, root: str, as_of=None, dates=None, force: bool = False) -> DataFrame:
    """The daily job: refresh stored tables, build both boards for the day and export them."""
    run = run_folder(spark, "daily_boards_run")
    return reports.daily_boards_run(spark, Archive(spark, root), f"{run}/store", f"{run}/reports", as_of, dates, force)


def boards_backfill(spark: SparkSession, root: str, dates=None) -> DataFrame:
    """Both daily boards of every past game day as they stood that day, stored; returns the game boards."""
    a = Archive(spark, root)
    tables = {name: a.table(name) for name in ("schedule_docs", "odds_polls", "team_xref", *backfill.ROSTER_SOURCES)}
    paths = backfill.store_boards(tables, run_folder(spark, "boards_backfill"), dates=dates)
    return spark.read.parquet(paths["game_boards"]).select("as_of", *boards.BOARD_COLUMNS)


def load_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The folder's stored tables as a catalogue: name, column count and row count."""
    return catalog.catalog_summary(spark, root)

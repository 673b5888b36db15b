"""Game board: scheduled games linked to sportsbook events and their latest lines.

Inputs are the normalised tables (games, matchups, team crosswalk and the
odds history), so the board can be built from stored tables or from plans
over the landed archive alike.  The crosswalk and the day's slate are small;
adaptive execution broadcasts them after measuring their size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slateworks.functions.text import finite_number, pair_key
from slateworks.functions.time import business_date
from slateworks.operators.relational import join_roles, translate_keys
from slateworks.plans.odds import (
    LATEST_PRICES_SQL,
    ODDS_EVENT_COMPETITORS_SQL,
    ODDS_EVENTS_SQL,
    latest_prices,
)
from slateworks.plans.schedule import NEWEST_SCHEDULE_CTE

SLATE_COLUMNS = ["gameId", "game_date", "home_teamId", "away_teamId", "self_gameId"]

# Wide line cells: (market description, side rule, output prefix).
MONEYLINE = "Moneyline"
SPREAD = "Point Spread"
TOTAL = "Total"
FULL_GAME = "Game"
WIDE_COLUMNS = [
    "event_id",
    "home_moneyline_odds", "away_moneyline_odds",
    "home_point_spread_odds", "away_point_spread_odds",
    "home_point_spread_handicap", "away_point_spread_handicap",
    "totals_over_odds", "totals_under_odds",
    "totals_over_handicap", "totals_under_handicap",
]
BOARD_COLUMNS = [
    "gameId", "game_date", "event_id", "normalized_event_description", "event_startTime",
    "home_teamTricode", "home_teamName", "away_teamTricode", "away_teamName",
    "home_moneyline_odds", "away_moneyline_odds",
    "home_point_spread_handicap", "away_point_spread_handicap",
    "home_point_spread_odds", "away_point_spread_odds",
    "totals_over_handicap", "totals_over_odds",
    "totals_under_handicap", "totals_under_odds",
]


def slate_games(games: DataFrame, dates: Sequence | Column | None = None) -> DataFrame:
    """Games whose ``game_date`` is in ``dates`` (default: all), with the ``home-away`` key."""
    out = games
    if dates is not None:
        out = out.where(dates if isinstance(dates, Column) else F.col("game_date").isin(list(dates)))
    return out.withColumn("self_gameId", pair_key("home_teamId", "away_teamId"))


def slate_competitors(matchups: DataFrame, slate: DataFrame, xref: DataFrame) -> DataFrame:
    """Team rows of the slate's games with the sportsbook team id where the crosswalk maps it."""
    rows = matchups.join(slate.select("gameId", "game_date"), "gameId")
    rows = translate_keys(rows, xref, "teamId", "league_team_id", "book_team_id", "competitor_id", how="left")
    return rows.select("gameId", "game_date", "teamId", "home_away_flag", "opponentId", "competitor_id")


def event_game_links(
    event_competitors: DataFrame,
    events: DataFrame,
    xref: DataFrame,
    slate: DataFrame,
    match_date: bool = True,
) -> DataFrame:
    """``(event_id, gameId)`` pairs linked by translated home and away teams and date.

    Competitors translate through the crosswalk (unmapped ones drop).  An
    event needs exactly one home and one away team; it links to the game
    with the same ordered pair whose date equals the event's business date
    (start time at UTC-05:00).  ``match_date=False`` links on the pair alone.
    """
    teams = translate_keys(event_competitors, xref, "competitor_id", "book_team_id", "league_team_id", "teamId", how="inner")
    home = F.col("competitor_home")
    sides = teams.groupBy("event_id").agg(
        F.sum(F.when(home, 1).otherwise(0)).alias("_n_home"),
        F.sum(F.when(~home, 1).otherwise(0)).alias("_n_away"),
        F.max(F.when(home, F.col("teamId"))).alias("ev_home"),
        F.max(F.when(~home, F.col("teamId"))).alias("ev_away"),
    ).where((F.col("_n_home") == 1) & (F.col("_n_away") == 1))
    games = slate.select("gameId", "game_date", "home_teamId", "away_teamId")
    cond = (sides["ev_home"] == games["home_teamId"]) & (sides["ev_away"] == games["away_teamId"])
    if match_date:
        dated = events.select("event_id", business_date("event_startTime").alias("event_date")).distinct()
        sides = sides.join(dated, "event_id")
        cond = cond & (sides["event_date"] == games["game_date"])
    return sides.join(games, cond).select("event_id", "gameId").distinct()


def wide_lines(latest: DataFrame, links: DataFrame) -> DataFrame:
    """One row per linked event with its full-game moneyline, spread and total side by side.

    Each cell takes the newest row (then greatest ``outcome_id``, then
    ``price_id``); odds and handicap come from that same row.  Only events
    with a moneyline row appear.  The cell choice is a window per
    (event, cell) and the pivot one grouped aggregate, both hash-based.  The
    links filter the one-row-per-event result, so the price rows are not
    shuffled for the filter.
    """
    return event_lines(latest).join(links.select("event_id").distinct(), "event_id", "left_semi")


def event_lines(latest: DataFrame) -> DataFrame:
    """The wide line row of every event in ``latest`` that has a moneyline row.

    A row depends only on its own event's prices, so a board can left-join
    these rows to its linked events without computing the links twice.
    """
    rows = latest.where(
        (F.col("period_description") == FULL_GAME) & F.col("market_description").isin(MONEYLINE, SPREAD, TOTAL)
    )
    t = F.col("outcome_type")
    side = F.when(t == "H", F.lit("home")).when(t.isNotNull(), F.lit("away"))
    over = F.when(t == "O", F.lit("over")).when(t.isNotNull(), F.lit("under"))
    market = F.col("market_description")
    cell = (
        F.when(market == MONEYLINE, F.concat(side, F.lit("_moneyline")))
        .when(market == SPREAD, F.concat(side, F.lit("_point_spread")))
        .when(market == TOTAL, F.concat(F.lit("totals_"), over))
    )
    rows = rows.select(
        "event_id",
        market.alias("market"),
        cell.alias("cell"),
        "timestamp",
        "outcome_id",
        "price_id",
        finite_number("price_decimal").alias("odds"),
        finite_number("price_handicap").alias("handicap"),
    )
    order = [F.col("timestamp").desc_nulls_last(), F.col("outcome_id").desc_nulls_last(), F.col("price_id").desc_nulls_last()]
    rows = rows.withColumn("_rn", F.row_number().over(Window.partitionBy("event_id", "cell").orderBy(*order)))
    chosen = (F.col("_rn") == 1) & F.col("cell").isNotNull()

    def pick(name: str, value: str) -> Column:
        return F.max(F.when(chosen & (F.col("cell") == name), F.col(value)))

    wide = rows.groupBy("event_id").agg(
        F.max((F.col("market") == MONEYLINE).cast("int")).alias("_has_moneyline"),
        pick("home_moneyline", "odds").alias("home_moneyline_odds"),
        pick("away_moneyline", "odds").alias("away_moneyline_odds"),
        pick("home_point_spread", "odds").alias("home_point_spread_odds"),
        pick("away_point_spread", "odds").alias("away_point_spread_odds"),
        pick("home_point_spread", "handicap").alias("home_point_spread_handicap"),
        pick("away_point_spread", "handicap").alias("away_point_spread_handicap"),
        pick("totals_over", "odds").alias("totals_over_odds"),
        pick("totals_under", "odds").alias("totals_under_odds"),
        pick("totals_over", "handicap").alias("totals_over_handicap"),
        pick("totals_under", "handicap").alias("totals_under_handicap"),
    )
    return wide.where(F.col("_has_moneyline") == 1).select(*WIDE_COLUMNS)


def game_board(
    slate: DataFrame,
    matchups: DataFrame,
    links: DataFrame,
    events: DataFrame,
    wide: DataFrame,
) -> DataFrame:
    """Every slate game with its linked event, both teams and the latest lines.

    Unlinked games keep NULL event and line columns; a game linked to two
    events gives two rows.
    """
    board = slate.select("gameId", "game_date").join(links, "gameId", "left")
    board = board.join(events.select("event_id", "normalized_event_description", "event_startTime"), "event_id", "left")
    board = join_roles(
        board, matchups, ["gameId"], "home_away_flag", {"home": "home_", "away": "away_"}, ["teamTricode", "teamName"]
    )
    board = board.join(wide, "event_id", "left")
    return board.select(*BOARD_COLUMNS)


def build_game_board(
    games: DataFrame,
    matchups: DataFrame,
    xref: DataFrame,
    events: DataFrame,
    event_competitors: DataFrame,
    outcomes: DataFrame,
    dates: Sequence | Column | None = None,
) -> DataFrame:
    """The game board from the normalised tables and the outcome history."""
    slate = slate_games(games, dates)
    links = event_game_links(event_competitors, events, xref, slate)
    linked = outcomes.join(links.select("event_id").distinct(), "event_id", "left_semi")
    return game_board(slate, matchups, links, events, event_lines(latest_prices(linked)))


def unmapped_teams(matchups: DataFrame, xref: DataFrame) -> DataFrame:
    """Scheduled teams the crosswalk cannot translate for odds or for salaries."""
    teams = matchups.groupBy("teamId").agg(
        F.max("teamTricode").alias("teamTricode"), F.count(F.lit(1)).alias("games")
    )
    known = xref.groupBy("league_team_id").agg(
        F.max(F.col("book_team_id").isNotNull()).alias("_book"),
        F.max(F.col("fantasy_team_id").isNotNull()).alias("_fantasy"),
    )
    out = teams.join(known, teams["teamId"] == known["league_team_id"], "left").select(
        "teamId",
        "teamTricode",
        (~F.coalesce(F.col("_book"), F.lit(False))).alias("missing_book"),
        (~F.coalesce(F.col("_fantasy"), F.lit(False))).alias("missing_fantasy"),
        "games",
    )
    return out.where(F.col("missing_book") | F.col("missing_fantasy"))


def scoreboard_teams(matchups: DataFrame, slate: DataFrame) -> DataFrame:
    """Distinct teams playing on each game date, home and away together."""
    rows = matchups.join(slate.select("gameId", "game_date"), "gameId").where(F.col("teamId").isNotNull())
    return rows.select("game_date", "teamId", "teamTricode", "teamName", "teamCity").distinct()


# DuckDB statement of the unmapped-teams check over ``schedule_docs`` and
# ``team_xref``; used to check :func:`unmapped_teams`.
UNMAPPED_TEAMS_SQL = (
    "WITH"
    + NEWEST_SCHEDULE_CTE
    + """,
sides AS (
  SELECT g->'homeTeam'->>'teamId' AS teamId, g->'homeTeam'->>'teamTricode' AS teamTricode FROM games
  UNION ALL
  SELECT g->'awayTeam'->>'teamId', g->'awayTeam'->>'teamTricode' FROM games
), teams AS (
  SELECT teamId, max(teamTricode) AS teamTricode, count(*) AS games FROM sides GROUP BY teamId
), known AS (
  SELECT league_team_id, bool_or(book_team_id IS NOT NULL) AS has_book,
         bool_or(fantasy_team_id IS NOT NULL) AS has_fantasy
  FROM team_xref GROUP BY league_team_id
)
SELECT teamId, teamTricode, NOT coalesce(has_book, false) AS missing_book,
       NOT coalesce(has_fantasy, false) AS missing_fantasy, games
FROM teams LEFT JOIN known ON teams.teamId = known.league_team_id
WHERE NOT coalesce(has_book, false) OR NOT coalesce(has_fantasy, false)
"""
)


# DuckDB statement of the slate games (every date) over ``schedule_docs``;
# used to check :func:`slate_games`.
SLATE_GAMES_SQL = (
    "WITH"
    + NEWEST_SCHEDULE_CTE
    + """
SELECT g->>'gameId' AS gameId, CAST(try_strptime(split_part(gameDate, ' ', 1), '%m/%d/%Y') AS DATE) AS game_date,
       g->'homeTeam'->>'teamId' AS home_teamId, g->'awayTeam'->>'teamId' AS away_teamId,
       (g->'homeTeam'->>'teamId') || '-' || (g->'awayTeam'->>'teamId') AS self_gameId
FROM games
"""
)

# DuckDB statement of the distinct teams per game date over ``schedule_docs``;
# used to check :func:`scoreboard_teams`.
SCOREBOARD_TEAMS_SQL = (
    "WITH"
    + NEWEST_SCHEDULE_CTE
    + """,
dated AS (
  SELECT g->>'gameId' AS gameId, CAST(try_strptime(split_part(gameDate, ' ', 1), '%m/%d/%Y') AS DATE) AS game_date
  FROM games
), sides AS (
  SELECT g->>'gameId' AS gameId, g->'homeTeam' AS t FROM games
  UNION ALL
  SELECT g->>'gameId', g->'awayTeam' FROM games
)
SELECT DISTINCT d.game_date, s.t->>'teamId' AS teamId, s.t->>'teamTricode' AS teamTricode,
       s.t->>'teamName' AS teamName, s.t->>'teamCity' AS teamCity
FROM sides s JOIN dated d ON s.gameId = d.gameId
WHERE s.t->>'teamId' IS NOT NULL
"""
)


def _side(market: str, yes: str, no: str) -> str:
    return f"CASE WHEN outcome_type = '{market}' THEN '{yes}' WHEN outcome_type IS NOT NULL THEN '{no}' END"


# DuckDB CTEs shared by the link, wide-line and board statements: the newest
# schedule's games and sides, the bridge and event histories, the links, the
# current prices and the wide line row of every event with a moneyline.
_BOARD_CTES = (
    NEWEST_SCHEDULE_CTE
    + ", bridge AS ("
    + ODDS_EVENT_COMPETITORS_SQL
    + "), book_events AS ("
    + ODDS_EVENTS_SQL
    + "), latest AS ("
    + LATEST_PRICES_SQL
    + """),
slate AS (
  SELECT g->>'gameId' AS gameId, CAST(try_strptime(split_part(gameDate, ' ', 1), '%m/%d/%Y') AS DATE) AS game_date,
         g->'homeTeam'->>'teamId' AS home_teamId, g->'awayTeam'->>'teamId' AS away_teamId
  FROM games
), matchups AS (
  SELECT g->>'gameId' AS gameId, g->'homeTeam' AS t, 'home' AS home_away_flag FROM games
  UNION ALL
  SELECT g->>'gameId', g->'awayTeam', 'away' FROM games
), teams AS (
  SELECT b.event_id, b.competitor_home, x.league_team_id AS teamId
  FROM bridge b JOIN team_xref x ON b.competitor_id = x.book_team_id
  WHERE x.book_team_id IS NOT NULL AND x.league_team_id IS NOT NULL
), sides AS (
  SELECT event_id, max(teamId) FILTER (WHERE competitor_home) AS ev_home,
         max(teamId) FILTER (WHERE NOT competitor_home) AS ev_away
  FROM teams GROUP BY event_id
  HAVING count(*) FILTER (WHERE competitor_home) = 1 AND count(*) FILTER (WHERE NOT competitor_home) = 1
), dated AS (
  SELECT DISTINCT event_id, CAST(event_startTime - INTERVAL 5 HOUR AS DATE) AS event_date FROM book_events
), links AS (
  SELECT DISTINCT s.event_id, g.gameId
  FROM sides s JOIN dated d ON s.event_id = d.event_id
  JOIN slate g ON s.ev_home = g.home_teamId AND s.ev_away = g.away_teamId AND d.event_date = g.game_date
), cells AS (
  SELECT event_id, market_description AS market,
         CASE WHEN market_description = '__MONEYLINE__' THEN __HA__ || '_moneyline'
              WHEN market_description = '__SPREAD__' THEN __HA__ || '_point_spread'
              WHEN market_description = '__TOTAL__' THEN 'totals_' || __OU__ END AS cell,
         timestamp, outcome_id, price_id,
         TRY_CAST(price_decimal AS DOUBLE) AS odds, TRY_CAST(price_handicap AS DOUBLE) AS handicap
  FROM latest
  WHERE period_description = '__FULL_GAME__' AND market_description IN ('__MONEYLINE__', '__SPREAD__', '__TOTAL__')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id, cell ORDER BY timestamp DESC NULLS LAST,
                               outcome_id DESC NULLS LAST, price_id DESC NULLS LAST) AS rn
  FROM cells
), wide AS (
  SELECT event_id,
         max(odds) FILTER (WHERE rn = 1 AND cell = 'home_moneyline') AS home_moneyline_odds,
         max(odds) FILTER (WHERE rn = 1 AND cell = 'away_moneyline') AS away_moneyline_odds,
         max(odds) FILTER (WHERE rn = 1 AND cell = 'home_point_spread') AS home_point_spread_odds,
         max(odds) FILTER (WHERE rn = 1 AND cell = 'away_point_spread') AS away_point_spread_odds,
         max(handicap) FILTER (WHERE rn = 1 AND cell = 'home_point_spread') AS home_point_spread_handicap,
         max(handicap) FILTER (WHERE rn = 1 AND cell = 'away_point_spread') AS away_point_spread_handicap,
         max(odds) FILTER (WHERE rn = 1 AND cell = 'totals_over') AS totals_over_odds,
         max(odds) FILTER (WHERE rn = 1 AND cell = 'totals_under') AS totals_under_odds,
         max(handicap) FILTER (WHERE rn = 1 AND cell = 'totals_over') AS totals_over_handicap,
         max(handicap) FILTER (WHERE rn = 1 AND cell = 'totals_under') AS totals_under_handicap
  FROM ranked GROUP BY event_id
  HAVING max(CAST(market = '__MONEYLINE__' AS INTEGER)) = 1
)"""
    .replace("__MONEYLINE__", MONEYLINE)
    .replace("__SPREAD__", SPREAD)
    .replace("__TOTAL__", TOTAL)
    .replace("__FULL_GAME__", FULL_GAME)
    .replace("__HA__", _side("H", "home", "away"))
    .replace("__OU__", _side("O", "over", "under"))
)

# DuckDB statement of the event-to-game links (every date); used to check
# :func:`event_game_links`.
EVENT_GAME_LINKS_SQL = "WITH" + _BOARD_CTES + "\nSELECT event_id, gameId FROM links\n"

# DuckDB statement of the wide lines of linked events; used to check
# :func:`wide_lines`.
WIDE_LINES_SQL = (
    "WITH" + _BOARD_CTES + "\nSELECT " + ", ".join(WIDE_COLUMNS)
    + " FROM wide WHERE event_id IN (SELECT event_id FROM links)\n"
)

# DuckDB statement of the game board (every date); used to check
# :func:`game_board`.
GAME_BOARD_SQL = (
    "WITH"
    + _BOARD_CTES
    + """
SELECT s.gameId, s.game_date, l.event_id, e.normalized_event_description, e.event_startTime,
       h.t->>'teamTricode' AS home_teamTricode, h.t->>'teamName' AS home_teamName,
       a.t->>'teamTricode' AS away_teamTricode, a.t->>'teamName' AS away_teamName,
       w.home_moneyline_odds, w.away_moneyline_odds, w.home_point_spread_handicap, w.away_point_spread_handicap,
       w.home_point_spread_odds, w.away_point_spread_odds, w.totals_over_handicap, w.totals_over_odds,
       w.totals_under_handicap, w.totals_under_odds
FROM slate s
LEFT JOIN links l ON s.gameId = l.gameId
LEFT JOIN book_events e ON l.event_id = e.event_id
LEFT JOIN matchups h ON s.gameId = h.gameId AND h.home_away_flag = 'home'
LEFT JOIN matchups a ON s.gameId = a.gameId AND a.home_away_flag = 'away'
LEFT JOIN wide w ON l.event_id = w.event_id
"""
)

# DuckDB statement of the team rows of every date's games with the sportsbook
# team id where the crosswalk maps it (a team mapped twice gives two rows);
# used to check :func:`slate_competitors`.
SLATE_COMPETITORS_SQL = (
    "WITH"
    + NEWEST_SCHEDULE_CTE
    + """,
dated AS (
  SELECT g->>'gameId' AS gameId, CAST(try_strptime(split_part(gameDate, ' ', 1), '%m/%d/%Y') AS DATE) AS game_date
  FROM games
), sides AS (
  SELECT g->>'gameId' AS gameId, g->'homeTeam'->>'teamId' AS teamId, 'home' AS home_away_flag,
         g->'awayTeam'->>'teamId' AS opponentId FROM games
  UNION ALL
  SELECT g->>'gameId', g->'awayTeam'->>'teamId', 'away', g->'homeTeam'->>'teamId' FROM games
), xref AS (
  SELECT league_team_id, book_team_id FROM team_xref WHERE league_team_id IS NOT NULL AND book_team_id IS NOT NULL
)
SELECT s.gameId, d.game_date, s.teamId, s.home_away_flag, s.opponentId, x.book_team_id AS competitor_id
FROM sides s JOIN dated d ON s.gameId = d.gameId
LEFT JOIN xref x ON s.teamId = x.league_team_id
"""
)

"""League schedule and scoreboard documents.

A schedule fetch holds ``leagueSchedule.gameDates[].games[]``.  The current
games and matchups tables come from the newest fetch that parses; the
all-fetches view keeps every fetch so that date moves stay visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slateworks.functions.text import recode
from slateworks.functions.time import parse_date_token
from slateworks.operators.nested import unnest_struct, unpivot_sides
from slateworks.operators.relational import union_distinct, union_fill
from slateworks.runtime import stored
from slateworks.sources.landing import parse_json
from slateworks.sources.schemas import SCOREBOARD_SCHEMA, SCHEDULE_SCHEMA
from slateworks.sources.sinks import overwrite_table

GAME_COLUMNS = ["gameId", "gameCode", "gameStatus", "gameDate", "game_date", "home_teamId", "away_teamId", "payload_id"]
MATCHUP_COLUMNS = [
    "gameId", "teamId", "teamName", "teamCity", "teamTricode", "teamSlug", "home_away_flag", "opponentId",
]
#: Names of the feeds' game statuses.
STATUS_NAMES = {"1": "scheduled", "2": "live", "3": "final"}


def parsed_schedules(docs: DataFrame) -> DataFrame:
    """Schedule fetches whose body parses, with the parsed ``doc``."""
    return parse_json(docs, SCHEDULE_SCHEMA).where(F.col("doc").isNotNull()).select("payload_id", "fetched_at", "doc")


def newest_schedule(docs: DataFrame) -> DataFrame:
    """The parsed schedule fetch with the greatest ``fetched_at`` (ties: greatest payload id).

    The newest id is a scalar subquery over the parsed fetches, so only one
    document is exploded and no join is planned.
    """
    parsed = parsed_schedules(docs)
    newest = parsed.select(F.max(F.struct("fetched_at", "payload_id"))["payload_id"]).scalar()
    return parsed.where(F.col("payload_id") == newest)


def game_rows(parsed: DataFrame) -> DataFrame:
    """One row per game entry of each parsed fetch, team structs kept."""
    dates = parsed.select("payload_id", "fetched_at", F.explode("doc.leagueSchedule.gameDates").alias("d"))
    games = dates.select(
        "payload_id", "fetched_at", F.col("d.gameDate").alias("gameDate"), F.explode("d.games").alias("g")
    )
    return games.select(
        "payload_id",
        "fetched_at",
        F.col("g.gameId").alias("gameId"),
        F.col("g.gameCode").alias("gameCode"),
        F.col("g.gameStatus").alias("gameStatus"),
        "gameDate",
        parse_date_token("gameDate").alias("game_date"),
        F.col("g.homeTeam.teamId").alias("home_teamId"),
        F.col("g.awayTeam.teamId").alias("away_teamId"),
        F.col("g.homeTeam").alias("homeTeam"),
        F.col("g.awayTeam").alias("awayTeam"),
    )


def schedule_games(docs: DataFrame) -> DataFrame:
    """Current games table: one row per game of the newest parsed fetch."""
    return game_rows(newest_schedule(docs)).select(*GAME_COLUMNS)


def matchups_of(games: DataFrame) -> DataFrame:
    """Two team rows per game (home, away), each with the other side as ``opponentId``."""
    return unpivot_sides(games, "homeTeam", "awayTeam", keep=["gameId"], id_field="teamId").select(*MATCHUP_COLUMNS)


def schedule_matchups(docs: DataFrame) -> DataFrame:
    """Current matchups table, from the same fetch as :func:`schedule_games`."""
    return matchups_of(game_rows(newest_schedule(docs)))


def schedule_all_fetches(docs: DataFrame) -> DataFrame:
    """Games of every parsed fetch; ``moved`` flags a date change since the previous listing fetch.

    The previous fetch's dates are compared per game through one ordered
    window over a per-(game, fetch) set of dates, so a game listed twice in
    one fetch does not confuse the comparison.
    """
    games = game_rows(parsed_schedules(docs))
    per_fetch = games.groupBy("gameId", "payload_id", "fetched_at").agg(
        F.collect_set(F.struct("game_date")).alias("_dates")
    )
    w = Window.partitionBy("gameId").orderBy("fetched_at", "payload_id")
    per_fetch = per_fetch.withColumn("_prev", F.lag("_dates").over(w)).drop("_dates")
    out = games.join(per_fetch, ["gameId", "payload_id", "fetched_at"], "left")
    moved = F.when(F.col("_prev").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.exists("_prev", lambda d: ~d["game_date"].eqNullSafe(F.col("game_date")))
    )
    return out.select(
        "payload_id", "fetched_at", "gameId", "game_date", "home_teamId", "away_teamId", "gameStatus",
        moved.alias("moved"),
    )


def parsed_schedule_tables(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current games and matchups for callers that need both: the newest fetch is parsed and stored once."""
    rows = stored(game_rows(newest_schedule(docs)), "schedule")
    return rows.select(*GAME_COLUMNS), matchups_of(rows)


def store_schedule(spark: SparkSession, docs: DataFrame, root: str) -> dict[str, str]:
    """Schedule job: overwrite the stored games and matchups tables from the newest fetch."""
    paths = {"games": f"{root}/games", "matchups": f"{root}/matchups"}
    for path, table in zip(paths.values(), parsed_schedule_tables(docs), strict=True):
        overwrite_table(table, path)
    return paths


def scoreboard(docs: DataFrame) -> dict[str, DataFrame]:
    """Daily scoreboard payloads: the date, the distinct teams and the games.

    Returns ``{"dates", "teams", "games"}``; games carry ``homeTeamId``,
    ``awayTeamId``, status and scores, teams are home and away sides together, de-duplicated.
    """
    parsed = parse_json(docs, SCOREBOARD_SCHEMA).where(F.col("doc.scoreboard").isNotNull())
    boards = parsed.select(
        "payload_id",
        "fetched_at",
        F.col("doc.scoreboard.gameDate").alias("gameDate"),
        F.col("doc.scoreboard.games").alias("_games"),
    )
    games = boards.select("payload_id", "fetched_at", "gameDate", F.explode("_games").alias("g")).select(
        "payload_id",
        "fetched_at",
        "gameDate",
        F.col("g.gameId").alias("gameId"),
        F.col("g.gameStatus").alias("gameStatus"),
        F.col("g.homeTeam.teamId").alias("homeTeamId"),
        F.col("g.awayTeam.teamId").alias("awayTeamId"),
        F.col("g.homeTeam.score").alias("home_score"),
        F.col("g.awayTeam.score").alias("away_score"),
        F.col("g.homeTeam").alias("_home"),
        F.col("g.awayTeam").alias("_away"),
    )
    side_cols = ["teamId", "teamName", "teamCity", "teamTricode"]
    teams = union_distinct(
        [
            games.select("payload_id", "gameDate", *[F.col(f"{s}.{c}").alias(c) for c in side_cols])
            for s in ("_home", "_away")
        ]
    )
    return {
        "dates": boards.select("payload_id", "gameDate"),
        "teams": teams,
        "games": games.drop("_home", "_away"),
    }


def game_changes(schedules: DataFrame, scoreboards: DataFrame) -> DataFrame:
    """What changed about each game from one fetch of a feed to the next.

    One row per game, feed (``schedule`` or ``scoreboard``) and fetch that shows
    another status, date or score than that feed's fetch before; the first one
    counts as a change from nothing.  ``before_*`` and ``after_*`` hold both
    states.  Schedules tell no scores.  A game without an id cannot be followed
    and is left out; of games listed twice in a fetch, the entries are compared
    in order of their state.
    """
    listed = game_rows(parsed_schedules(schedules)).select("payload_id", "fetched_at", "gameId", "gameStatus", "game_date")
    played = scoreboard(scoreboards)["games"].select(
        "payload_id", "fetched_at", "gameId", "gameStatus", F.expr("try_cast(gameDate AS date)").alias("game_date"), "home_score", "away_score"
    )
    seen = union_fill([listed.withColumn("feed", F.lit("schedule")), played.withColumn("feed", F.lit("scoreboard"))])
    status = recode(F.col("gameStatus").cast("string"), STATUS_NAMES).alias("status")
    states = seen.dropna(subset=["gameId"]).withColumn("after", F.struct(status, "game_date", "home_score", "away_score"))
    earlier = Window.partitionBy("gameId", "feed").orderBy("fetched_at", "payload_id", "after")
    changed = states.withColumn("before", F.lag("after").over(earlier)).where(~F.col("before").eqNullSafe(F.col("after")))
    return unnest_struct(changed.select("gameId", "feed", "fetched_at", "payload_id", "before", "after"))


# DuckDB statement of the changes of games, over the landed ``schedule_docs``
# and ``scoreboard_docs`` tables; used to check :func:`game_changes`.
GAME_CHANGES_SQL = """
WITH dates AS (
  SELECT payload_id, fetched_at, unnest(CAST(json_extract(body, '$.leagueSchedule.gameDates') AS JSON[])) AS d
  FROM schedule_docs WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), listed AS (
  SELECT payload_id, fetched_at, d->>'gameDate' AS day, unnest(CAST(d->'games' AS JSON[])) AS g FROM dates
), played AS (
  SELECT payload_id, fetched_at, body->'scoreboard'->>'gameDate' AS day,
         unnest(CAST(json_extract(body, '$.scoreboard.games') AS JSON[])) AS g
  FROM scoreboard_docs WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), seen AS (
  SELECT g->>'gameId' AS gameId, 'schedule' AS feed, fetched_at, payload_id, g->>'gameStatus' AS code,
         CAST(try_strptime(split_part(day, ' ', 1), '%m/%d/%Y') AS DATE) AS game_date,
         CAST(NULL AS BIGINT) AS home_score, CAST(NULL AS BIGINT) AS away_score FROM listed
  UNION ALL
  SELECT g->>'gameId', 'scoreboard', fetched_at, payload_id, g->>'gameStatus', TRY_CAST(day AS DATE),
         TRY_CAST(g->'homeTeam'->>'score' AS BIGINT), TRY_CAST(g->'awayTeam'->>'score' AS BIGINT) FROM played
), named AS (
  SELECT * EXCLUDE (code), CASE code WHEN '1' THEN 'scheduled' WHEN '2' THEN 'live' WHEN '3' THEN 'final' ELSE code END AS status
  FROM seen WHERE gameId IS NOT NULL
), steps AS (
  SELECT *, row_number() OVER w AS step, lag(status) OVER w AS old_status, lag(game_date) OVER w AS old_date,
         lag(home_score) OVER w AS old_home, lag(away_score) OVER w AS old_away
  FROM named
  WINDOW w AS (PARTITION BY gameId, feed ORDER BY fetched_at, payload_id, status NULLS FIRST, game_date NULLS FIRST,
               home_score NULLS FIRST, away_score NULLS FIRST)
)
SELECT gameId, feed, fetched_at, payload_id,
       old_status AS before_status, old_date AS before_game_date, old_home AS before_home_score, old_away AS before_away_score,
       status AS after_status, game_date AS after_game_date, home_score AS after_home_score, away_score AS after_away_score
FROM steps
WHERE step = 1 OR (old_status, old_date, old_home, old_away) IS DISTINCT FROM (status, game_date, home_score, away_score)
"""


# DuckDB statement of the current games table, over the landed
# ``schedule_docs`` table; used to check :func:`schedule_games`.
NEWEST_SCHEDULE_CTE = """
newest AS (
  SELECT payload_id, body FROM schedule_docs
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
  ORDER BY fetched_at DESC, payload_id DESC LIMIT 1
), dates AS (
  SELECT payload_id, unnest(CAST(json_extract(body, '$.leagueSchedule.gameDates') AS JSON[])) AS d FROM newest
), games AS (
  SELECT payload_id, d->>'gameDate' AS gameDate, unnest(CAST(d->'games' AS JSON[])) AS g FROM dates
)"""

SCHEDULE_GAMES_SQL = (
    "WITH"
    + NEWEST_SCHEDULE_CTE
    + """
SELECT g->>'gameId' AS gameId, g->>'gameCode' AS gameCode, CAST(g->>'gameStatus' AS BIGINT) AS gameStatus,
       gameDate, CAST(try_strptime(split_part(gameDate, ' ', 1), '%m/%d/%Y') AS DATE) AS game_date,
       g->'homeTeam'->>'teamId' AS home_teamId, g->'awayTeam'->>'teamId' AS away_teamId, payload_id
FROM games
"""
)

# DuckDB statement of the current matchups over ``schedule_docs``: the home
# and away rows of every game of the newest fetch; used to check
# :func:`schedule_matchups`.
SCHEDULE_MATCHUPS_SQL = (
    "WITH"
    + NEWEST_SCHEDULE_CTE
    + """,
sides AS (
  SELECT g->>'gameId' AS gameId, g->'homeTeam' AS t, 'home' AS home_away_flag, g->'awayTeam'->>'teamId' AS opponentId
  FROM games
  UNION ALL
  SELECT g->>'gameId', g->'awayTeam', 'away', g->'homeTeam'->>'teamId' FROM games
)
SELECT gameId, t->>'teamId' AS teamId, t->>'teamName' AS teamName, t->>'teamCity' AS teamCity,
       t->>'teamTricode' AS teamTricode, t->>'teamSlug' AS teamSlug, home_away_flag, opponentId
FROM sides
"""
)

# DuckDB statement of the games of every parsed schedule fetch with the
# date-move flag: NULL without an earlier listing fetch, else whether any of
# that fetch's (non-NULL) dates differs from this row's date, NULL when that
# comparison is unknown.  Used to check :func:`schedule_all_fetches`.
SCHEDULE_ALL_FETCHES_SQL = """
WITH docs AS (
  SELECT payload_id, fetched_at, body FROM schedule_docs WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), dates AS (
  SELECT payload_id, fetched_at, unnest(CAST(json_extract(body, '$.leagueSchedule.gameDates') AS JSON[])) AS d FROM docs
), games AS (
  SELECT payload_id, fetched_at, d->>'gameDate' AS gameDate, unnest(CAST(d->'games' AS JSON[])) AS g FROM dates
), game_rows AS (
  SELECT payload_id, fetched_at, g->>'gameId' AS gameId,
         CAST(try_strptime(split_part(gameDate, ' ', 1), '%m/%d/%Y') AS DATE) AS game_date,
         g->'homeTeam'->>'teamId' AS home_teamId, g->'awayTeam'->>'teamId' AS away_teamId,
         CAST(g->>'gameStatus' AS BIGINT) AS gameStatus
  FROM games
), per_fetch AS (
  SELECT gameId, payload_id, fetched_at,
         coalesce(list(DISTINCT game_date) FILTER (WHERE game_date IS NOT NULL), []) AS fetch_dates
  FROM game_rows GROUP BY gameId, payload_id, fetched_at
), previous AS (
  SELECT gameId, payload_id, fetched_at,
         lag(fetch_dates) OVER (PARTITION BY gameId ORDER BY fetched_at, payload_id) AS previous_dates
  FROM per_fetch
)
SELECT r.payload_id, r.fetched_at, r.gameId, r.game_date, r.home_teamId, r.away_teamId, r.gameStatus,
       CASE WHEN p.previous_dates IS NULL THEN NULL
            WHEN len(list_filter(p.previous_dates, lambda x: x != r.game_date)) > 0 THEN true
            WHEN r.game_date IS NULL AND len(p.previous_dates) > 0 THEN NULL
            ELSE false END AS moved
FROM game_rows r LEFT JOIN previous p
  ON r.gameId = p.gameId AND r.payload_id = p.payload_id AND r.fetched_at = p.fetched_at
"""

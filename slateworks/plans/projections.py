"""Player stat projections, fantasy points and the value board.

Projections come one team per fetch; each player holds a dynamic-key object
of stat rows.  Stat rows are filtered inside the row (no join) to those of
the same league, player and team.  Scoring is a column expression built from
a rule table, summed as exact decimals.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slateworks.operators.history import first_per_key
from slateworks.operators.nested import keyed_values
from slateworks.operators.ranking import minmax_scale, rank_within, top_k_per_group
from slateworks.plans.fantasy import SALARY_ROWS_CTES
from slateworks.plans.rosters import newest_per_unit
from slateworks.sources.landing import parse_json
from slateworks.sources.schemas import PROJECTION_SCHEMA

# Scoring league and rules: points per unit of each projected stat, and a
# bonus for a projection strictly above a threshold.
SCORING_LEAGUE = "142"
SCORING_RULES: dict[str, tuple[str, str | None, str | None]] = {
    # stat title: (points per unit, bonus threshold, bonus points)
    "Passing Yards": ("0.04", "300", "3"),
    "Passing TDs": ("4", None, None),
    "Rushing Yards": ("0.1", "100", "3"),
    "Receiving Yards": ("0.1", "100", "3"),
    "Receptions": ("1", None, None),
    "Touchdowns": ("6", None, None),
}
POINTS_TYPE = "decimal(18,4)"
# Projected values and rule entries, exact when multiplied.
VALUE_TYPE = "decimal(24,10)"
RULE_TYPE = "decimal(8,4)"

# The salary list of the value board: the newest list with this sport.
VALUE_SPORT = "NFL"

PROJECTION_COLUMNS = [
    "payload_id", "fetched_at", "id", "name", "number", "leagueId", "position_title", "team_id",
    "team_title", "stat_valueId", "stat_title", "calculated", "manualOU",
]
POINT_KEYS = ["id", "name", "number", "team_title", "position_title"]
BARGAIN = "bargain"
OVERPRICED = "overpriced"


def player_projections(docs: DataFrame) -> DataFrame:
    """One row per player and own stat row of every parsed projection fetch.

    A stat row belongs to the player when its league, player and team ids
    equal the player's; a player without one keeps a row of NULL stats.
    """
    parsed = parse_json(docs, PROJECTION_SCHEMA).where(F.col("doc").isNotNull())
    players = parsed.select("payload_id", "fetched_at", F.explode("doc.data").alias("p")).where(F.col("p").isNotNull())
    p = F.col("p")
    own = keyed_values(
        p["projection"],
        lambda v: (v["leagueId"] == p["leagueId"]) & (v["playerId"] == p["id"]) & (v["teamId"] == p["team"]["id"]),
    )
    rows = players.select("payload_id", "fetched_at", "p", F.explode_outer(own).alias("s"))
    return rows.select(
        "payload_id",
        "fetched_at",
        F.col("p.id").alias("id"),
        F.col("p.name").alias("name"),
        F.col("p.number").alias("number"),
        F.col("p.leagueId").alias("leagueId"),
        F.col("p.position.title").alias("position_title"),
        F.col("p.team.id").alias("team_id"),
        F.col("p.team.title").alias("team_title"),
        F.col("s.statistic.valueId").alias("stat_valueId"),
        F.col("s.statistic.title").alias("stat_title"),
        F.col("s.summary.calculated").alias("calculated"),
        F.col("s.summary.manualOU").alias("manualOU"),
    )


def newest_team_fetches(docs: DataFrame) -> DataFrame:
    """Each team's (unit's) newest projection fetch."""
    newest = newest_per_unit(docs.select("payload_id", "unit", "fetched_at")).select("payload_id")
    return docs.join(newest, "payload_id", "left_semi")


def _rule_expr(title: Column, rules: Mapping[str, tuple], index: int) -> Column:
    out = None
    for stat, rule in rules.items():
        value = rule[index]
        if value is None:
            continue
        lit = F.lit(value).cast(RULE_TYPE)
        out = F.when(title == stat, lit) if out is None else out.when(title == stat, lit)
    return out if out is not None else F.lit(None).cast(RULE_TYPE)


def stat_points(rows: DataFrame, rules: Mapping[str, tuple] = SCORING_RULES) -> DataFrame:
    """Points of each listed stat row: value times weight, plus a bonus above the threshold.

    A NULL projection counts as 0; unlisted stats are dropped.  Nothing is
    rounded yet: a value just above the threshold earns the bonus.
    """
    title = F.col("stat_title")
    value = F.coalesce(F.col("calculated"), F.lit(0.0))
    weight = _rule_expr(title, rules, 0)
    threshold = _rule_expr(title, rules, 1)
    bonus = _rule_expr(title, rules, 2)
    points = value.cast(VALUE_TYPE) * weight + F.when(threshold.isNotNull() & (value > threshold), bonus).otherwise(F.lit(0))
    return rows.where(title.isin(list(rules))).withColumn("stat_points", points)


def fantasy_points(
    projections: DataFrame, league: str = SCORING_LEAGUE, rules: Mapping[str, tuple] = SCORING_RULES
) -> DataFrame:
    """Projected fantasy points per player, as an exact decimal sum."""
    scored = stat_points(projections.where(F.col("leagueId") == league), rules)
    return scored.groupBy(*POINT_KEYS).agg(F.sum("stat_points").cast(POINTS_TYPE).alias("points"))


def value_salaries(salary_rows: DataFrame, sport: str = VALUE_SPORT) -> DataFrame:
    """Rows of the newest salary list that has ``sport`` players (``list_pos`` kept)."""
    rows = salary_rows.where(F.col("sport") == sport)
    newest = rows.select(F.max(F.struct("fetched_at", "payload_id"))["payload_id"]).scalar()
    return rows.where(F.col("payload_id") == newest)


def value_board(points: DataFrame, salary_rows: DataFrame) -> DataFrame:
    """Points and salaries min-max scaled within position; value is their difference.

    Salary is that of the first listed entry whose display name equals the
    player's name; players without one are dropped before scaling.
    """
    first = first_per_key(salary_rows.where(F.col("displayName").isNotNull()), ["displayName"], [F.col("list_pos").asc()])
    priced = points.join(first.select(F.col("displayName").alias("name"), "salary"), "name")
    priced = priced.select("id", "name", "team_title", "position_title", F.col("points").cast("double").alias("points"), "salary")
    scaled = minmax_scale(priced, ["position_title"], ["points", "salary"])
    return scaled.select(
        "id", "name", "team_title", "position_title", "points", "salary",
        F.col("points_scaled").alias("scaled_points"),
        F.col("salary_scaled").alias("scaled_salary"),
        (F.col("points_scaled") - F.col("salary_scaled")).alias("value"),
    )


def value_picks(board: DataFrame) -> DataFrame:
    """Bargains (value > 0, descending) and overpriced players (value < 0, ascending)."""
    sided = board.where(F.col("value") != 0).withColumn(
        "side", F.when(F.col("value") > 0, F.lit(BARGAIN)).otherwise(F.lit(OVERPRICED))
    )
    order = F.when(F.col("side") == BARGAIN, -F.col("value")).otherwise(F.col("value"))
    ranked = sided.withColumn(
        "pick_rank", F.row_number().over(Window.partitionBy("side").orderBy(order.asc(), F.col("id").asc()))
    )
    return ranked.select("side", F.col("pick_rank").cast("int").alias("pick_rank"), "id", "name", "position_title", "value")


def worst_values(board: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` most overpriced players per position."""
    top = top_k_per_group(
        board.where(F.col("value") < 0), ["position_title"], [F.col("value").asc(), F.col("id").asc()], k, "position_rank"
    )
    return top.select("position_title", F.col("position_rank").cast("int").alias("position_rank"), "id", "name", "team_title", "value")


def team_value_ranks(board: DataFrame, team: str | None = None) -> DataFrame:
    """Rank everyone in a position by ascending value (NULL last), then keep one team."""
    ranked = rank_within(board, ["position_title"], [F.col("value").asc_nulls_last(), F.col("id").asc()], "value_rank")
    if team is not None:
        ranked = ranked.where(F.col("team_title") == team)
    return ranked.select("team_title", "position_title", F.col("value_rank").cast("int").alias("value_rank"), "id", "name", "value")


def player_search(projections: DataFrame, pattern: str = "stone") -> DataFrame:
    """Projection rows whose player name matches ``pattern``, ignoring case (Unicode)."""
    return projections.where(F.col("name").rlike(f"(?iu){pattern}")).select(
        "payload_id", "id", "name", "team_title", "stat_title", "calculated"
    )


# DuckDB statement of the fantasy points over ``projection_docs``; used to
# check :func:`fantasy_points` with the default rules.
FANTASY_POINTS_SQL = """
WITH newest AS (
  SELECT payload_id, body FROM (
    SELECT *, row_number() OVER (PARTITION BY unit ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM projection_docs
  ) WHERE rn = 1 AND json_valid(body) AND json_type(body) = 'OBJECT'
), players AS (
  SELECT unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS p FROM newest
), stats AS (
  SELECT p, json_extract(p, '$.projection."' || k || '"') AS v
  FROM (SELECT p, unnest(json_keys(p, '$.projection')) AS k FROM players)
), own AS (
  SELECT p->>'id' AS id, p->>'name' AS name, p->>'number' AS number, p->'team'->>'title' AS team_title,
         p->'position'->>'title' AS position_title, v->'statistic'->>'title' AS title,
         CAST(coalesce(TRY_CAST(v->'summary'->>'calculated' AS DOUBLE), 0) AS DECIMAL(18, 4)) AS calc
  FROM stats
  WHERE json_type(v) = 'OBJECT' AND (p->>'leagueId') = '142' AND (v->>'leagueId') = (p->>'leagueId')
    AND (v->>'playerId') = (p->>'id') AND (v->>'teamId') = (p->'team'->>'id')
)
SELECT id, name, number, team_title, position_title,
       CAST(sum(CASE title
         WHEN 'Passing Yards' THEN calc * 0.04 + CASE WHEN calc > 300 THEN 3 ELSE 0 END
         WHEN 'Passing TDs' THEN calc * 4
         WHEN 'Rushing Yards' THEN calc * 0.1 + CASE WHEN calc > 100 THEN 3 ELSE 0 END
         WHEN 'Receiving Yards' THEN calc * 0.1 + CASE WHEN calc > 100 THEN 3 ELSE 0 END
         WHEN 'Receptions' THEN calc * 1
         WHEN 'Touchdowns' THEN calc * 6
       END) AS DECIMAL(18, 4)) AS points
FROM own
WHERE title IN ('Passing Yards', 'Passing TDs', 'Rushing Yards', 'Receiving Yards', 'Receptions', 'Touchdowns')
GROUP BY id, name, number, team_title, position_title
"""


def _scaled(x: str) -> str:
    low = f"min({x}) OVER (PARTITION BY position_title)"
    high = f"max({x}) OVER (PARTITION BY position_title)"
    return f"CASE WHEN {high} = {low} THEN NULL ELSE CAST({x} - {low} AS DOUBLE) / ({high} - {low}) END"


# DuckDB statement of the value board: fantasy points joined to the first
# listed salary of the player's name in the newest salary list with
# ``VALUE_SPORT`` players, then both scaled within position.  Used to check
# :func:`value_board`.
VALUE_BOARD_SQL = (
    "WITH points AS ("
    + FANTASY_POINTS_SQL
    + "),"
    + SALARY_ROWS_CTES
    + """, sport_rows AS (
  SELECT * FROM salary_rows WHERE sport = '__SPORT__'
), newest AS (
  SELECT * FROM sport_rows
  WHERE payload_id = (SELECT payload_id FROM sport_rows ORDER BY fetched_at DESC, payload_id DESC LIMIT 1)
), first_listed AS (
  SELECT displayName, salary FROM newest WHERE displayName IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY displayName ORDER BY list_pos) = 1
), priced AS (
  SELECT p.id, p.name, p.team_title, p.position_title, CAST(p.points AS DOUBLE) AS points, f.salary
  FROM points p JOIN first_listed f ON p.name = f.displayName
), scaled AS (
  SELECT *, __SCALED_POINTS__ AS scaled_points, __SCALED_SALARY__ AS scaled_salary FROM priced
)
SELECT id, name, team_title, position_title, points, salary, scaled_points, scaled_salary,
       scaled_points - scaled_salary AS value
FROM scaled
"""
    .replace("__SPORT__", VALUE_SPORT)
    .replace("__SCALED_POINTS__", _scaled("points"))
    .replace("__SCALED_SALARY__", _scaled("salary"))
)

# DuckDB statements of the three value reports over the value-board
# statement; used to check :func:`value_picks`, :func:`worst_values` and
# :func:`team_value_ranks` (every team).
VALUE_PICKS_SQL = (
    "WITH board AS (" + VALUE_BOARD_SQL + """), sided AS (
  SELECT *, CASE WHEN value > 0 THEN '__BARGAIN__' ELSE '__OVERPRICED__' END AS side FROM board WHERE value != 0
)
SELECT side, CAST(row_number() OVER (PARTITION BY side ORDER BY CASE WHEN side = '__BARGAIN__' THEN -value ELSE value END,
                                     id) AS INTEGER) AS pick_rank,
       id, name, position_title, value
FROM sided
""".replace("__BARGAIN__", BARGAIN).replace("__OVERPRICED__", OVERPRICED)
)

WORST_VALUES_SQL = (
    "WITH board AS (" + VALUE_BOARD_SQL + """)
SELECT position_title, CAST(position_rank AS INTEGER) AS position_rank, id, name, team_title, value FROM (
  SELECT *, row_number() OVER (PARTITION BY position_title ORDER BY value, id) AS position_rank
  FROM board WHERE value < 0
) WHERE position_rank <= 5
"""
)

TEAM_VALUE_RANKS_SQL = (
    "WITH board AS (" + VALUE_BOARD_SQL + """)
SELECT team_title, position_title,
       CAST(row_number() OVER (PARTITION BY position_title ORDER BY value NULLS LAST, id) AS INTEGER) AS value_rank,
       id, name, value
FROM board
"""
)


def _sql_double(v: str, path: str) -> str:
    return (
        f"CASE WHEN json_type({v}, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
        f"THEN CAST(json_extract_string({v}, '{path}') AS DOUBLE) END"
    )


# DuckDB statement of the player projections over ``projection_docs``: every
# player of every complete fetch with each of its own stat rows (same league,
# player and team ids), or one row of NULL stats; used to check
# :func:`player_projections`.
PLAYER_PROJECTIONS_SQL = (
    """
WITH docs AS (
  SELECT payload_id, fetched_at, body FROM projection_docs WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), players AS (
  SELECT payload_id, fetched_at, unnest(CAST(body->'data' AS JSON[])) AS p,
         generate_subscripts(CAST(body->'data' AS JSON[]), 1) AS player_pos
  FROM docs
), stats AS (
  SELECT payload_id, player_pos, p, json_extract(p, '$.projection."' || k || '"') AS v
  FROM (SELECT payload_id, player_pos, p, unnest(json_keys(p, '$.projection')) AS k
        FROM players WHERE json_type(p) = 'OBJECT')
), own AS (
  SELECT payload_id, player_pos, v FROM stats
  WHERE json_type(v) = 'OBJECT' AND (v->>'leagueId') = (p->>'leagueId') AND (v->>'playerId') = (p->>'id')
    AND (v->>'teamId') = (p->'team'->>'id')
)
SELECT pl.payload_id, pl.fetched_at, p->>'id' AS id, p->>'name' AS name, p->>'number' AS number,
       p->>'leagueId' AS leagueId, p->'position'->>'title' AS position_title, p->'team'->>'id' AS team_id,
       p->'team'->>'title' AS team_title, o.v->'statistic'->>'valueId' AS stat_valueId,
       o.v->'statistic'->>'title' AS stat_title, __CALCULATED__ AS calculated, __MANUAL_OU__ AS manualOU
FROM players pl LEFT JOIN own o ON pl.payload_id = o.payload_id AND pl.player_pos = o.player_pos
WHERE json_type(pl.p) = 'OBJECT'
"""
    .replace("__CALCULATED__", _sql_double("o.v", "$.summary.calculated"))
    .replace("__MANUAL_OU__", _sql_double("o.v", "$.summary.manualOU"))
)

# DuckDB statement of the default player search (names containing "stone",
# any case); used to check :func:`player_search`.
PLAYER_SEARCH_SQL = (
    "WITH projections AS ("
    + PLAYER_PROJECTIONS_SQL
    + """)
SELECT payload_id, id, name, team_title, stat_title, calculated FROM projections
WHERE regexp_matches(name, 'stone', 'i')
"""
)

"""Fantasy lobby, salary lists, salary snapshots and roster-to-salary matching.

Salary lists carry their players (``draftables``) and their competitions in
one document, so players are joined to their competition inside the row with
array functions, not with a shuffle join.  The main slate of a lobby fetch
is chosen inside its row too.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slateworks.functions.text import child_count, initial_key, normalize_name
from slateworks.functions.time import SNAPSHOT_ID, parse_snapshot_id, utc_format
from slateworks.operators.matching import FULL, SHORT, match_cascade
from slateworks.plans.rosters import ROSTER_JSON_SQL
from slateworks.sources.catalog import path_exists
from slateworks.sources.landing import parse_json
from slateworks.sources.schemas import SALARY_SCHEMA, SLATE_SCHEMA
from slateworks.sources.sinks import write_snapshot

# The main basketball classic slate: sport and contest type of its draft group.
MAIN_SPORT = "NBA"
MAIN_CONTEST_TYPE = "70"

DRAFTABLE_FIELDS = [
    "draftableId", "firstName", "lastName", "displayName", "shortName", "playerId", "position",
    "teamId", "status", "salary", "rosterSlotId",
]
DRAFTABLE_COLUMNS = (
    ["payload_id", "draftGroupId", "fetched_at"]
    + DRAFTABLE_FIELDS
    + ["competitionId", "competitionName", "competitionStartTime"]
)
SALARY_COLUMNS = [
    "payload_id", "draftGroupId", "fetched_at", "draftableId", "displayName", "playerId", "position",
    "teamId", "salary", "competitionId", "sport", "home_teamId", "away_teamId",
]
SNAPSHOT_COLUMNS = [
    "snapshot_id", "draftGroupId", "firstName", "lastName", "displayName", "shortName", "playerId",
    "position", "teamId", "status", "salary", "draftableId",
]
SNAPSHOT_SCHEMA = (
    "snapshot_id string, draftGroupId string, firstName string, lastName string, displayName string, "
    "shortName string, playerId string, position string, teamId string, status string, salary bigint, "
    "draftableId string"
)
CANDIDATE_COLUMNS = [
    "firstName", "lastName", "displayName", "shortName", "playerId", "position", "teamId", "status", "salary",
]
MATCH_FIELDS = ["playerId", "displayName", "position", "salary", "status"]


def _parsed(docs: DataFrame, schema: str) -> DataFrame:
    return parse_json(docs, schema).where(F.col("doc").isNotNull())


def draft_groups(slates: DataFrame) -> DataFrame:
    """Every draft group of every lobby fetch with sport, contest type and game count."""
    groups = _parsed(slates, SLATE_SCHEMA).select(
        "payload_id", "fetched_at", F.posexplode("doc.draftGroups").alias("_pos", "g")
    )
    return groups.select(
        "payload_id",
        "fetched_at",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("g.draftGroupId").alias("draftGroupId"),
        F.col("g.contestType.sport").alias("sport"),
        F.col("g.contestType.contestTypeId").alias("contestTypeId"),
        F.col("g.startTimeSuffix").alias("startTimeSuffix"),
        child_count("g.games").cast("int").alias("game_count"),
    )


def main_slate(slates: DataFrame, sport: str = MAIN_SPORT, contest_type: str = MAIN_CONTEST_TYPE) -> DataFrame:
    """Per lobby fetch, the draft group of ``sport`` and ``contest_type`` with the most games.

    A tie goes to the group listed first.  The choice is an array maximum
    within each document, so it needs no shuffle.
    """
    ranked = F.transform(
        F.col("doc.draftGroups"),
        lambda g, i: F.struct(
            child_count(g["games"]).cast("int").alias("game_count"),
            (-i).alias("neg_pos"),
            g["draftGroupId"].alias("draftGroupId"),
            ((g["contestType"]["sport"] == sport) & (g["contestType"]["contestTypeId"] == contest_type)).alias("ok"),
        ),
    )
    eligible = F.filter(ranked, lambda g: F.coalesce(g["ok"], F.lit(False)))
    best = F.array_max(F.transform(eligible, lambda g: F.struct(g["game_count"], g["neg_pos"], g["draftGroupId"])))
    out = _parsed(slates, SLATE_SCHEMA).select("payload_id", "fetched_at", best.alias("_best"))
    return out.where(F.col("_best").isNotNull()).select(
        "payload_id", "fetched_at", F.col("_best.draftGroupId").alias("draftGroupId"), F.col("_best.game_count").alias("game_count")
    )


def draftable_rows(docs: DataFrame, with_competition: bool = False) -> DataFrame:
    """One row per listed player of every parsed salary list.

    ``list_pos`` is the player's 1-based place in the list.  With
    ``with_competition`` the player's competition (same list, same id) is
    looked up inside the row and its sport and teams are added.
    """
    parsed = _parsed(docs, SALARY_SCHEMA)
    base = ["payload_id", F.col("unit").alias("draftGroupId"), "fetched_at"]
    if with_competition:
        pairs = F.transform(
            F.col("doc.draftables"),
            lambda d: F.struct(
                d.alias("d"),
                F.get(F.filter(F.col("doc.competitions"), lambda c: c["competitionId"] == d["competition"]["competitionId"]), 0).alias("c"),
            ),
        )
    else:
        pairs = F.transform(F.col("doc.draftables"), lambda d: F.struct(d.alias("d")))
    rows = parsed.select(*base, F.posexplode(pairs).alias("_pos", "x"))
    cols = [
        "payload_id", "draftGroupId", "fetched_at",
        (F.col("_pos") + 1).cast("int").alias("list_pos"),
        *[F.col(f"x.d.{f}").alias(f) for f in DRAFTABLE_FIELDS],
        F.col("x.d.competition.competitionId").alias("competitionId"),
        F.col("x.d.competition.name").alias("competitionName"),
        F.col("x.d.competition.startTime").alias("competitionStartTime"),
    ]
    if with_competition:
        cols += [
            F.col("x.c.sport").alias("sport"),
            F.col("x.c.homeTeam.teamId").alias("home_teamId"),
            F.col("x.c.awayTeam.teamId").alias("away_teamId"),
        ]
    return rows.select(*cols)


def draftables(docs: DataFrame) -> DataFrame:
    """One flat row per listed player, the competition lifted out."""
    return draftable_rows(docs).select(*DRAFTABLE_COLUMNS)


def competitions(docs: DataFrame) -> DataFrame:
    """One row per competition of every salary list, home and away side by side."""
    comps = _parsed(docs, SALARY_SCHEMA).select("payload_id", F.explode("doc.competitions").alias("c"))
    return comps.select(
        "payload_id",
        F.col("c.competitionId").alias("competitionId"),
        F.col("c.name").alias("name"),
        F.col("c.startTime").alias("startTime"),
        F.col("c.sport").alias("sport"),
        F.col("c.homeTeam.teamId").alias("home_teamId"),
        F.col("c.homeTeam.teamName").alias("home_teamName"),
        F.col("c.awayTeam.teamId").alias("away_teamId"),
        F.col("c.awayTeam.teamName").alias("away_teamName"),
    )


def salaries(docs: DataFrame) -> DataFrame:
    """Listed players with their competition's sport and teams (NULL when unmatched)."""
    return draftable_rows(docs, with_competition=True).select(*SALARY_COLUMNS)


def main_slate_lists(salary_docs: DataFrame, slates: DataFrame) -> DataFrame:
    """Salary lists of draft groups chosen as a main slate by some lobby fetch.

    The lists are narrowed by a semi-join on the draft group before any
    body is parsed.
    """
    chosen = main_slate(slates).select(F.col("draftGroupId").alias("unit")).distinct()
    return salary_docs.join(chosen, "unit", "left_semi")


def snapshot_rows(lists: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Salary rows stamped with ``snapshot_id``: the list's fetch time in UTC as ``yyyyMMddHHmmss``."""
    rows = draftable_rows(lists)
    return rows.withColumn("snapshot_id", utc_format("fetched_at", SNAPSHOT_ID)).select(*SNAPSHOT_COLUMNS, *keep)


def salary_snapshots(salary_docs: DataFrame, slates: DataFrame) -> DataFrame:
    """Every main-slate salary list as rows of a snapshot named by its fetch time."""
    return snapshot_rows(main_slate_lists(salary_docs, slates))


def store_salary_snapshots(salary_docs: DataFrame, slates: DataFrame, path: str) -> None:
    """Salary job: write main-slate lists as snapshot partitions.

    Partitions are ``snapshot_id`` then ``draftGroupId``; rewriting a
    snapshot replaces only its own partitions, and two lists fetched in the
    same second stay side by side.
    """
    write_snapshot(salary_snapshots(salary_docs, slates), path, partition_by=("snapshot_id", "draftGroupId"))


def store_new_salary_snapshots(spark: SparkSession, salary_docs: DataFrame, slates: DataFrame, path: str) -> None:
    """Incremental salary job: store only the main-slate lists whose snapshot
    partition (fetch time, draft group) is not stored yet.

    The stored partition values are read without data columns and
    anti-joined with the candidate lists before any body is parsed, so a
    daily run parses the day's new lists, not every list of the archive.
    """
    lists = main_slate_lists(salary_docs, slates).withColumn("_sid", utc_format("fetched_at", SNAPSHOT_ID))
    if path_exists(spark, path):
        stored = read_snapshots(spark, path).select(
            F.col("snapshot_id").alias("_sid"), F.col("draftGroupId").alias("unit")
        ).distinct()
        lists = lists.join(stored, ["_sid", "unit"], "left_anti")
    write_snapshot(snapshot_rows(lists.drop("_sid")), path, partition_by=("snapshot_id", "draftGroupId"))


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Stored salary snapshots with their partition columns read as text."""
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(path).select(*SNAPSHOT_COLUMNS)


SALARY_CHANGE_COLUMNS = [
    "playerId", "displayName", "position", "teamId", "previous_snapshot_id", "snapshot_id", "draftGroupId",
    "previous_salary", "salary", "salary_change", "previous_status", "status",
]


def salary_changes(snapshots: DataFrame) -> DataFrame:
    """Per fantasy player, the snapshots whose salary or status differs from the
    player's previous snapshot (the last earlier one that lists the player).

    A player listed in several roster slots of one list counts with the
    lowest salary of those slots.  Snapshots are ordered by name (fetch time),
    then draft group; snapshot names that do not parse are ignored.  The
    window is keyed by player, so a partition holds one player's snapshots:
    at most one per list fetched.
    """
    named = snapshots.where(parse_snapshot_id("snapshot_id").isNotNull() & F.col("playerId").isNotNull())
    listing = F.struct("salary", "status", "displayName", "position", "teamId")
    per_list = named.groupBy("playerId", "snapshot_id", "draftGroupId").agg(F.min(listing).alias("_l"))
    w = Window.partitionBy("playerId").orderBy("snapshot_id", "draftGroupId")
    rows = per_list.select(
        "playerId", "snapshot_id", "draftGroupId", F.inline(F.array("_l")),
        F.lag("snapshot_id").over(w).alias("previous_snapshot_id"),
        F.lag(F.col("_l")["salary"]).over(w).alias("previous_salary"),
        F.lag(F.col("_l")["status"]).over(w).alias("previous_status"),
    )
    changed = F.col("previous_snapshot_id").isNotNull() & (
        ~F.col("salary").eqNullSafe(F.col("previous_salary")) | ~F.col("status").eqNullSafe(F.col("previous_status"))
    )
    return rows.where(changed).withColumn("salary_change", F.col("salary") - F.col("previous_salary")).select(
        *SALARY_CHANGE_COLUMNS
    )


def latest_salary_snapshot(snapshots: DataFrame) -> DataFrame:
    """Distinct players of the newest snapshot; snapshot names that do not parse are ignored.

    The newest name is a scalar subquery, so on stored snapshots the filter
    prunes to the newest partition before any file is read.
    """
    named = snapshots.withColumn("_ts", parse_snapshot_id("snapshot_id")).where(F.col("_ts").isNotNull())
    newest = named.select(F.max("_ts")).scalar()
    return named.where(F.col("_ts") == newest).select(*CANDIDATE_COLUMNS).distinct()


def newest_usable(docs: DataFrame, rows_of: Callable[[DataFrame], DataFrame], days: Sequence[int] = (1, 8, 64)) -> DataFrame:
    """The newest of ``docs``, among them the last one for which ``rows_of`` gives rows.

    Times are compared before any body is read: the last day is tried first, then
    longer spans, and all documents only if none of these has a usable one.
    """
    newest = docs.agg(F.max(F.unix_micros("fetched_at"))).first()[0]
    for span in days if newest is not None else ():
        recent = docs.where(F.col("fetched_at") >= F.timestamp_micros(F.lit(newest - span * 86_400_000_000)))
        if not rows_of(recent).isEmpty():
            return recent
    return docs


def name_key(first: Column | str, last: Column | str) -> Column:
    """Normalised ``first last``."""
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return normalize_name(F.concat(first, F.lit(" "), last))


def player_name_keys(roster_rows: DataFrame, salary_rows: DataFrame) -> DataFrame:
    """Matching keys of every distinct roster and salary name."""
    names = (
        roster_rows.select(F.lit("roster").alias("side"), F.col("fn").alias("first"), F.col("ln").alias("last"))
        .unionByName(
            salary_rows.select(
                F.lit("salary").alias("side"), F.col("firstName").alias("first"), F.col("lastName").alias("last")
            )
        )
        .distinct()
    )
    return names.select(
        "side",
        "first",
        "last",
        name_key("first", "last").alias("full_key"),
        normalize_name(initial_key("first", "last")).alias("initial_key"),
    )


def match_players(rosters: DataFrame, xref: DataFrame, candidates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roster rows of crosswalk-known teams with their fantasy salary match.

    Tier ``full``: a unique candidate of the team whose normalised first and
    last name equals the player's; else tier ``short``: a unique candidate
    whose normalised short name equals the player's initial and last name.
    Adds ``fantasy_team_id``, ``dk_*`` fields and ``match_status``; one row
    per roster row.  Columns named in ``by`` must be equal too.
    """
    teams = xref.where(F.col("fantasy_team_id").isNotNull()).select(
        F.col("league_team_id").alias("_league_team_id"), "fantasy_team_id"
    )
    left = rosters.join(teams, rosters["teamId"] == teams["_league_team_id"]).drop("_league_team_id")
    tiers: Sequence[tuple[str, Column, Column]] = [
        (FULL, name_key("fn", "ln"), name_key("firstName", "lastName")),
        (SHORT, normalize_name(initial_key("fn", "ln")), normalize_name(F.col("shortName"))),
    ]

    def blocked(rows: DataFrame, team: str) -> DataFrame:
        return rows.withColumn("_team", F.when(F.col(team).isNotNull(), F.struct(F.col(team).alias("team"), *by)))

    return match_cascade(blocked(left, "fantasy_team_id"), blocked(candidates, "teamId"), "_team", "_team", tiers, MATCH_FIELDS).drop("_team")


def player_match(rosters: DataFrame, xref: DataFrame, candidates: DataFrame) -> DataFrame:
    """One row per roster row of a known team with the matched salary entry."""
    return match_players(rosters, xref, candidates).select(
        "pid", "fn", "ln", "teamId", "fantasy_team_id", "dk_playerId", "dk_displayName", "dk_position",
        "dk_salary", "dk_status", "match_status",
    )


def roster_board(slate: DataFrame, matched: DataFrame, depth: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per player per slate game, with the salary match and best depth.

    ``matched`` is :func:`match_players` output; ``depth`` a depth chart.  Both
    may hold several days, told apart by columns of the slate named in ``by``.
    """
    teams = slate.select(
        "gameId", "game_date", F.explode(F.array("home_teamId", "away_teamId")).alias("teamId")
    ).where(F.col("teamId").isNotNull()).distinct()
    best = depth.where(F.col("pid").isNotNull()).groupBy("pid", *by).agg(F.min("depth").alias("depth"))
    board = teams.join(matched, ["teamId", *by]).join(best, ["pid", *by], "left")
    return board.select(
        "gameId", "game_date", "teamId", "pid", "fn", "ln", "pos", "fantasy_team_id", "dk_playerId",
        "dk_salary", "dk_position", "match_status", "depth",
    )


# DuckDB statements of the lobby views over ``slate_docs``; used to check
# :func:`draft_groups` and :func:`main_slate`.
DRAFT_GROUPS_SQL = """
WITH docs AS (
  SELECT payload_id, fetched_at, body FROM slate_docs WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), groups AS (
  SELECT payload_id, fetched_at, i + 1 AS position, json_extract(body, '$.draftGroups[' || i || ']') AS g
  FROM docs, range(CAST(coalesce(json_array_length(body, '$.draftGroups'), 0) AS BIGINT)) AS r(i)
)
SELECT payload_id, fetched_at, CAST(position AS INTEGER) AS position, g->>'draftGroupId' AS draftGroupId,
       g->'contestType'->>'sport' AS sport, g->'contestType'->>'contestTypeId' AS contestTypeId,
       g->>'startTimeSuffix' AS startTimeSuffix,
       CAST(coalesce(json_array_length(g, '$.games'), 0) AS INTEGER) AS game_count
FROM groups
"""

MAIN_SLATE_SQL = f"""
WITH groups AS ({DRAFT_GROUPS_SQL}), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY payload_id ORDER BY game_count DESC, position ASC) AS rn
  FROM groups WHERE sport = '{MAIN_SPORT}' AND contestTypeId = '{MAIN_CONTEST_TYPE}'
)
SELECT payload_id, fetched_at, draftGroupId, game_count FROM ranked WHERE rn = 1
"""


# DuckDB statement of the competitions of every salary list over
# ``salary_docs``; used to check :func:`competitions`.
COMPETITIONS_SQL = """
WITH docs AS (
  SELECT payload_id, unnest(CAST(body->'competitions' AS JSON[])) AS c FROM salary_docs
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
)
SELECT payload_id, c->>'competitionId' AS competitionId, c->>'name' AS name, c->>'startTime' AS startTime,
       c->>'sport' AS sport, c->'homeTeam'->>'teamId' AS home_teamId, c->'homeTeam'->>'teamName' AS home_teamName,
       c->'awayTeam'->>'teamId' AS away_teamId, c->'awayTeam'->>'teamName' AS away_teamName
FROM docs
"""

# Listed players of every complete salary-list object with their 1-based
# list position; shared by the draftables and salaries statements.
_LISTED_CTE = """
docs AS (
  SELECT payload_id, unit AS draftGroupId, fetched_at, body FROM salary_docs
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), listed AS (
  SELECT payload_id, draftGroupId, fetched_at, body,
         unnest(CAST(body->'draftables' AS JSON[])) AS d,
         generate_subscripts(CAST(body->'draftables' AS JSON[]), 1) AS list_pos
  FROM docs
)"""

# DuckDB statement of the flat listed players over ``salary_docs``; used to
# check :func:`draftables`.
DRAFTABLES_SQL = (
    "WITH"
    + _LISTED_CTE
    + """
SELECT payload_id, draftGroupId, fetched_at, d->>'draftableId' AS draftableId, d->>'firstName' AS firstName,
       d->>'lastName' AS lastName, d->>'displayName' AS displayName, d->>'shortName' AS shortName,
       d->>'playerId' AS playerId, d->>'position' AS position, d->>'teamId' AS teamId, d->>'status' AS status,
       CAST(d->>'salary' AS BIGINT) AS salary, CAST(d->>'rosterSlotId' AS BIGINT) AS rosterSlotId,
       d->'competition'->>'competitionId' AS competitionId, d->'competition'->>'name' AS competitionName,
       d->'competition'->>'startTime' AS competitionStartTime
FROM listed
"""
)

# The first competition of the same list with each listed player's
# competition id (``rn = 1``; ``c`` NULL when there is none).
_MATCHED_CTE = """,
comps AS (
  SELECT payload_id, unnest(CAST(body->'competitions' AS JSON[])) AS c,
         generate_subscripts(CAST(body->'competitions' AS JSON[]), 1) AS comp_pos
  FROM docs
), matched AS (
  SELECT l.*, c.c, row_number() OVER (PARTITION BY l.payload_id, l.list_pos ORDER BY c.comp_pos) AS rn
  FROM listed l LEFT JOIN comps c
    ON c.payload_id = l.payload_id AND (c.c->>'competitionId') = (l.d->'competition'->>'competitionId')
)"""

# DuckDB statement of the listed players with the first competition of the
# same list that has their competition id; used to check :func:`salaries`.
SALARIES_SQL = (
    "WITH"
    + _LISTED_CTE
    + _MATCHED_CTE
    + """
SELECT payload_id, draftGroupId, fetched_at, d->>'draftableId' AS draftableId, d->>'displayName' AS displayName,
       d->>'playerId' AS playerId, d->>'position' AS position, d->>'teamId' AS teamId,
       CAST(d->>'salary' AS BIGINT) AS salary, d->'competition'->>'competitionId' AS competitionId,
       c->>'sport' AS sport, c->'homeTeam'->>'teamId' AS home_teamId, c->'awayTeam'->>'teamId' AS away_teamId
FROM matched WHERE rn = 1
"""
)

# Salary rows with list position, fetch time and sport, for the value board.
SALARY_ROWS_CTES = (
    _LISTED_CTE
    + _MATCHED_CTE
    + """, salary_rows AS (
  SELECT payload_id, fetched_at, list_pos, d->>'displayName' AS displayName, CAST(d->>'salary' AS BIGINT) AS salary,
         c->>'sport' AS sport
  FROM matched WHERE rn = 1
)"""
)

# DuckDB statement of the main-slate salary snapshots over ``slate_docs`` and
# ``salary_docs``: lists of any draft group chosen as a main slate, named by
# their UTC fetch time; used to check :func:`salary_snapshots`.
SALARY_SNAPSHOTS_SQL = (
    "WITH main AS ("
    + MAIN_SLATE_SQL
    + "),"
    + _LISTED_CTE
    + """
SELECT strftime(fetched_at, '%Y%m%d%H%M%S') AS snapshot_id, draftGroupId, d->>'firstName' AS firstName,
       d->>'lastName' AS lastName, d->>'displayName' AS displayName, d->>'shortName' AS shortName,
       d->>'playerId' AS playerId, d->>'position' AS position, d->>'teamId' AS teamId, d->>'status' AS status,
       CAST(d->>'salary' AS BIGINT) AS salary, d->>'draftableId' AS draftableId
FROM listed WHERE draftGroupId IN (SELECT draftGroupId FROM main)
"""
)

# DuckDB statement of the distinct players of the newest snapshot; used to
# check :func:`latest_salary_snapshot`.
LATEST_SALARY_SNAPSHOT_SQL = (
    "WITH snaps AS ("
    + SALARY_SNAPSHOTS_SQL
    + ")\nSELECT DISTINCT "
    + ", ".join(CANDIDATE_COLUMNS)
    + " FROM snaps WHERE snapshot_id = (SELECT max(snapshot_id) FROM snaps)\n"
)

# DuckDB statement of the salary changes between a player's consecutive
# snapshots; a player's listing in one list is its smallest (salary, status,
# ...) with NULL first, as in a struct minimum.  Used to check
# :func:`salary_changes`.
SALARY_CHANGES_SQL = (
    "WITH snaps AS ("
    + SALARY_SNAPSHOTS_SQL
    + """), per_list AS (
  SELECT playerId, snapshot_id, draftGroupId, salary, status, displayName, position, teamId,
         row_number() OVER (PARTITION BY playerId, snapshot_id, draftGroupId
                            ORDER BY salary NULLS FIRST, status NULLS FIRST, displayName NULLS FIRST,
                                     position NULLS FIRST, teamId NULLS FIRST) AS rn
  FROM snaps WHERE playerId IS NOT NULL
), lagged AS (
  SELECT *, lag(snapshot_id) OVER w AS previous_snapshot_id, lag(salary) OVER w AS previous_salary,
         lag(status) OVER w AS previous_status
  FROM per_list WHERE rn = 1
  WINDOW w AS (PARTITION BY playerId ORDER BY snapshot_id, draftGroupId)
)
SELECT playerId, displayName, position, teamId, previous_snapshot_id, snapshot_id, draftGroupId, previous_salary,
       salary, salary - previous_salary AS salary_change, previous_status, status
FROM lagged
WHERE previous_snapshot_id IS NOT NULL
  AND (salary IS DISTINCT FROM previous_salary OR status IS DISTINCT FROM previous_status)
"""
)


def _sql_normalize_name(x: str) -> str:
    return f"regexp_replace(regexp_replace(lower({x}), '\\p{{P}}', '', 'g'), ' (i|ii|iii)$', '')"


# DuckDB statement of the matching keys of every distinct roster name (JSON
# rosters) and salary name (listed players); used to check
# :func:`player_name_keys`.
PLAYER_NAME_KEYS_SQL = (
    """
WITH roster AS (__ROSTER__), listed_players AS (__DRAFTABLES__), names AS (
  SELECT 'roster' AS side, fn AS first, ln AS last FROM roster
  UNION
  SELECT 'salary', firstName, lastName FROM listed_players
)
SELECT side, first, last, __FULL__ AS full_key, __INITIAL__ AS initial_key FROM names
"""
    .replace("__ROSTER__", ROSTER_JSON_SQL)
    .replace("__DRAFTABLES__", DRAFTABLES_SQL)
    .replace("__FULL__", _sql_normalize_name("first || ' ' || last"))
    .replace("__INITIAL__", _sql_normalize_name("substr(first, 1, 1) || ' ' || last"))
)

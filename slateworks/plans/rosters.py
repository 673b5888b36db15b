"""Team rosters (JSON with an HTML fallback) and depth charts.

The roster job keeps, per team, the newest JSON roster, or the whole HTML
roster page when that fetch failed; sources never mix within a team.  HTML
pages are parsed once per page into nested tables, so a table's header row
or team label is read from the same row, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slateworks.functions.text import parse_depth_slot, split_name, surrogate_id
from slateworks.functions.time import parse_long_date
from slateworks.sources.html import page_tables
from slateworks.sources.landing import EMPTY, MISSING, UNPARSEABLE, parse_json, parse_once
from slateworks.sources.schemas import ROSTER_SCHEMA
from slateworks.sources.sinks import overwrite_table

PLAYER_FIELDS = ["fn", "ln", "pid", "num", "pos", "dob", "ht", "wt", "y", "twc", "hcc"]
TEAM_FIELDS = ["teamId", "teamTricode", "teamName", "teamCity"]
ROSTER_COLUMNS = PLAYER_FIELDS + TEAM_FIELDS + ["source"]

# Roster page headers and the roster field each one fills.
PAGE_HEADERS = {
    "num": "#",
    "pos": "Pos",
    "ht": "Height",
    "wt": "Weight",
    "y": "Exp",
    "hcc": "School",
}
PLAYER_HEADER = "Player"
BIRTH_HEADER = "Birthdate"
WEIGHT_UNIT = " lbs"

# A failed roster fetch is covered by an HTML page of the same team fetched
# within this long after it.
FALLBACK_WINDOW = timedelta(minutes=10)


def _roster_docs(docs: DataFrame) -> DataFrame:
    return parse_json(docs, ROSTER_SCHEMA)


def _has_players() -> Column:
    return F.col("doc.t").isNotNull() & (F.coalesce(F.size("doc.t.pl"), F.lit(0)) > 0)


def roster_json(docs: DataFrame) -> DataFrame:
    """Players of every parsed roster fetch with their team's id, tricode, name and city."""
    parsed = _roster_docs(docs).where(F.col("doc.t").isNotNull())
    players = parsed.select(
        "payload_id",
        "fetched_at",
        F.col("doc.t.tid").alias("teamId"),
        F.col("doc.t.ta").alias("teamTricode"),
        F.col("doc.t.tn").alias("teamName"),
        F.col("doc.t.tc").alias("teamCity"),
        F.explode("doc.t.pl").alias("p"),
    )
    return players.select(
        "payload_id",
        "fetched_at",
        *[F.col(f"p.{f}").alias(f) for f in PLAYER_FIELDS],
        *TEAM_FIELDS,
        F.lit("json").alias("source"),
    )


def roster_moves(docs: DataFrame) -> DataFrame:
    """Players whose team differs from that of the last earlier JSON roster fetch that lists them.

    A player is a ``pid``.  Of several fetches at one instant, the one with the
    greatest payload id counts, and in it the player's first entry.
    """
    parsed = _roster_docs(docs).where(F.col("doc.t.tid").isNotNull())
    entries = parsed.select(
        "payload_id", "fetched_at", F.col("doc.t.tid").alias("teamId"), F.col("doc.t.ta").alias("teamTricode"),
        F.posexplode("doc.t.pl").alias("pos", "p"),
    ).where(F.col("p.pid").isNotNull())
    entry = F.struct("payload_id", (-F.col("pos")).alias("place"), "teamId", "teamTricode", "p.fn", "p.ln")
    listings = entries.groupBy(F.col("p.pid").alias("pid"), "fetched_at").agg(F.max(entry).alias("now"))
    before = Window.partitionBy("pid").orderBy("fetched_at")
    listings = listings.withColumns(
        {"was": F.lag("now").over(before), "last_seen_at": F.lag("fetched_at").over(before)}
    )
    return listings.where(F.col("now.teamId") != F.col("was.teamId")).select(
        "pid", "now.fn", "now.ln",
        F.col("was.teamId").alias("from_teamId"), F.col("was.teamTricode").alias("from_teamTricode"), "last_seen_at",
        F.col("now.teamId").alias("to_teamId"), F.col("now.teamTricode").alias("to_teamTricode"),
        F.col("fetched_at").alias("first_seen_at"),
    )


def roster_fetch_status(docs: DataFrame) -> DataFrame:
    """Every roster fetch with ``reason``: NULL when it yields players, else
    ``missing``, ``unparseable`` or ``empty``."""
    parsed = _roster_docs(docs)
    reason = (
        F.when(F.col("body").isNull(), F.lit(MISSING))
        .when(F.col("doc").isNull(), F.lit(UNPARSEABLE))
        .when(~_has_players(), F.lit(EMPTY))
    )
    return parsed.select("payload_id", "unit", "fetched_at", reason.alias("reason"))


def first_table(pages: DataFrame) -> DataFrame:
    """Each page's first table as ``rows`` (NULL-padded), beside the page columns."""
    cols = [c for c in pages.columns if c != "html"]
    first = parse_once(pages.select(*cols, F.get(page_tables("html"), 0)["rows"].alias("rows")), "rows")
    return first.where(F.col("rows").isNotNull())


def _cell(header: str) -> Column:
    pos = F.array_position(F.col("_headers"), header)
    return F.when(pos > 0, F.get(F.col("_cells"), (pos - 1).cast("int")))


def team_info(matchups: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct team id, name and city per tricode (and ``by``), from schedule matchups."""
    return matchups.select("teamTricode", "teamId", "teamName", "teamCity", *by).where(
        F.col("teamTricode").isNotNull()
    ).distinct()


def html_players(pages: DataFrame) -> DataFrame:
    """Players of HTML roster pages in the JSON roster's fields, with the tricode of their team.

    The first table's first row names the columns.  The scraped player id is
    ``dummy_`` plus 16 hex digits of SHA-256 of team, player and birth date.
    """
    tables = first_table(pages.select("page_id", "unit", "fetched_at", "html"))
    rows = tables.select(
        "page_id",
        "unit",
        "fetched_at",
        F.get(F.col("rows"), 0).alias("_headers"),
        F.explode(F.slice(F.col("rows"), 2, F.greatest(F.size("rows") - 1, F.lit(0)))).alias("_cells"),
    )
    player = _cell(PLAYER_HEADER)
    birth = _cell(BIRTH_HEADER)
    fn, ln = split_name(player)
    out = rows.select(
        "page_id",
        "fetched_at",
        fn.alias("fn"),
        ln.alias("ln"),
        surrogate_id(F.col("unit"), player, birth).alias("pid"),
        _cell(PAGE_HEADERS["num"]).alias("num"),
        _cell(PAGE_HEADERS["pos"]).alias("pos"),
        parse_long_date(birth).alias("dob"),
        _cell(PAGE_HEADERS["ht"]).alias("ht"),
        F.replace(_cell(PAGE_HEADERS["wt"]), F.lit(WEIGHT_UNIT), F.lit("")).alias("wt"),
        _cell(PAGE_HEADERS["y"]).alias("y"),
        F.lit(0).alias("twc"),
        _cell(PAGE_HEADERS["hcc"]).alias("hcc"),
        F.col("unit").alias("teamTricode"),
    )
    return out.withColumn("source", F.lit("html"))


def roster_html(pages: DataFrame, matchups: DataFrame) -> DataFrame:
    """:func:`html_players` with their team's id, name and city from the schedule."""
    return html_players(pages).join(team_info(matchups), "teamTricode", "left").select(
        "page_id", "fetched_at", *PLAYER_FIELDS, "teamTricode", "teamId", "teamName", "teamCity", "source"
    )


def newest_per_unit(df: DataFrame, unit: str = "unit", ts: str = "fetched_at", ident: str = "payload_id") -> DataFrame:
    """``(unit, ident, ts)`` of each unit's newest row (ties: greatest id)."""
    newest = df.groupBy(unit).agg(F.max(F.struct(ts, ident)).alias("_n"))
    return newest.select(unit, F.col(f"_n.{ident}").alias(ident), F.col(f"_n.{ts}").alias(ts))


def current_rosters(docs: DataFrame, pages: DataFrame, matchups: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Per team, the newest JSON roster; if that fetch yields no players, the
    whole roster of the team's newest HTML page fetched no earlier; else nothing.

    ``keep`` may add ``fetched_at``, the time of that fetch or page.
    """
    columns = [*ROSTER_COLUMNS, *keep]
    latest = newest_per_unit(docs.select("payload_id", "unit", "fetched_at"))
    latest_docs = docs.join(latest.select("payload_id"), "payload_id", "left_semi")
    status = roster_fetch_status(latest_docs)
    json_rows = roster_json(latest_docs.where(F.col("body").isNotNull()))
    failed = status.where(F.col("reason").isNotNull()).select(
        "unit", F.col("fetched_at").alias("_failed_at")
    )
    candidates = pages.select("page_id", "unit", "fetched_at").join(failed, "unit").where(
        F.col("fetched_at") >= F.col("_failed_at")
    )
    chosen = newest_per_unit(candidates, ident="page_id").select("page_id")
    html_rows = roster_html(pages.join(chosen, "page_id", "left_semi"), matchups)
    return json_rows.select(*columns).unionByName(html_rows.select(*columns))


def _window_number(ts: str) -> Column:
    """Number of the fallback window that a time lies in."""
    return F.floor(F.unix_seconds(ts) / int(FALLBACK_WINDOW.total_seconds()))


def roster_fetch_failures(docs: DataFrame, pages: DataFrame) -> DataFrame:
    """Roster fetches that gave no players, and whether an HTML page covers them.

    A page covers a failure when it is of the same team, fetched within ten
    minutes after it, and its first table has a data row.  Pages are matched
    by team and ten-minute window (their own and the one before), so a team's
    failures never meet all of its pages.
    """
    failed = roster_fetch_status(docs).where(F.col("reason").isNotNull())
    usable = first_table(pages.select("page_id", "unit", "fetched_at", "html")).where(F.size("rows") >= 2).select(
        F.col("unit").alias("_unit"),
        F.col("fetched_at").alias("_page_at"),
        F.explode(F.array(_window_number("fetched_at"), _window_number("fetched_at") - 1)).alias("_window"),
    )
    failed = failed.withColumn("_failed_in", _window_number("fetched_at"))
    cond = (
        (failed["unit"] == usable["_unit"])
        & (failed["_failed_in"] == usable["_window"])
        & (usable["_page_at"] >= failed["fetched_at"])
        & (usable["_page_at"] <= failed["fetched_at"] + F.expr(f"INTERVAL {int(FALLBACK_WINDOW.total_seconds())} SECONDS"))
    )
    joined = failed.join(usable, cond, "left")
    return joined.groupBy("payload_id", "unit", "fetched_at", "reason").agg(
        (F.count("_page_at") > 0).alias("has_fallback")
    )


def depth_slots(pages: DataFrame) -> DataFrame:
    """Depth-chart slots of every page: team label, position, depth and player.

    The first table of a page is a banner; in each other table the first
    row's first cell is the team label and each later row's first cell a slot.
    """
    tables = pages.select("page_id", "fetched_at", F.inline(page_tables("html"))).where(F.col("table_pos") > 1)
    slots = tables.select(
        "page_id",
        "fetched_at",
        F.col("table_pos").cast("int").alias("table_pos"),
        F.get(F.get(F.col("rows"), 0), 0).alias("team_label"),
        F.explode(F.slice(F.col("rows"), 2, F.greatest(F.size("rows") - 1, F.lit(0)))).alias("_cells"),
    )
    slots = slots.where(F.get(F.col("_cells"), 0).isNotNull())  # a table row without cells is no slot
    slots = slots.select("page_id", "fetched_at", "table_pos", "team_label", parse_depth_slot(F.get(F.col("_cells"), 0)).alias("s"))
    return slots.select(
        "page_id", "fetched_at", "table_pos", "team_label", "s.position", "s.depth", "s.player"
    )


def newest_page(pages: DataFrame) -> DataFrame:
    """The page with the greatest ``fetched_at`` (ties: greatest page id), chosen by a scalar subquery."""
    newest = pages.select(F.max(F.struct("fetched_at", "page_id"))["page_id"]).scalar()
    return pages.where(F.col("page_id") == newest)


def match_depth_slots(slots: DataFrame, rosters: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Depth slots matched to roster players by initial and last name within the team.

    A slot's team is the roster team whose city, or city and name, equals
    the slot's label; the player key is first initial, ``. ``, last name,
    case-sensitive.  Unmatched slots vanish; a slot matching two players
    gives both rows.  One equi-join on (label, key): no pair enumeration.
    Columns named in ``by`` must be equal too and are kept.
    """
    labels = F.array_distinct(
        F.array(F.col("teamCity"), F.concat(F.col("teamCity"), F.lit(" "), F.col("teamName")))
    )
    keyed = rosters.select(
        "pid", "fn", "ln", "teamTricode",
        F.explode(labels).alias("_label"),
        F.concat(F.substring("fn", 1, 1), F.lit(". "), F.col("ln")).alias("_key"),
        *by,
    ).where(F.col("_label").isNotNull() & F.col("_key").isNotNull())
    slots = slots.withColumns({"_label": F.col("team_label"), "_key": F.col("player")})
    return slots.join(keyed, ["_label", "_key", *by]).select("player", "position", "depth", "pid", "fn", "ln", "teamTricode", *by)


def depth_chart(depth_pages: DataFrame, rosters: DataFrame) -> DataFrame:
    """Slots of the newest depth page matched to the current rosters."""
    return match_depth_slots(depth_slots(newest_page(depth_pages)), rosters)


def active_rosters(teams: DataFrame, xref: DataFrame, rosters: DataFrame) -> DataFrame:
    """Rosters of the teams playing on each date that the crosswalk knows."""
    known = xref.select(F.col("league_team_id").alias("teamId")).where(F.col("teamId").isNotNull()).distinct()
    playing = teams.select("game_date", "teamId").join(known, "teamId", "left_semi").distinct()
    return playing.join(rosters, "teamId").select("game_date", "teamId", "pid", "fn", "ln", "pos", "source")


def store_rosters(
    spark: SparkSession, docs: DataFrame, pages: DataFrame, depth_pages: DataFrame, matchups: DataFrame, root: str
) -> dict[str, str]:
    """Roster job: overwrite the stored rosters and depth chart, and record failed fetches."""
    paths = {
        "rosters": f"{root}/rosters",
        "roster_failures": f"{root}/roster_failures",
        "depth_chart": f"{root}/depth_chart",
    }
    overwrite_table(current_rosters(docs, pages, matchups, keep=["fetched_at"]), paths["rosters"])
    overwrite_table(roster_fetch_failures(docs, pages), paths["roster_failures"])
    stored = spark.read.parquet(paths["rosters"])
    overwrite_table(depth_chart(depth_pages, stored), paths["depth_chart"])
    return paths



# DuckDB statement of the JSON roster players over ``roster_docs``: complete
# JSON objects whose ``t`` is an object, one row per entry of ``t.pl``; used
# to check :func:`roster_json`.
ROSTER_JSON_SQL = """
WITH docs AS (
  SELECT payload_id, fetched_at, body->'t' AS t FROM roster_docs
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.t') = 'OBJECT'
), players AS (
  SELECT payload_id, fetched_at, t, unnest(CAST(t->'pl' AS JSON[])) AS p FROM docs
)
SELECT payload_id, fetched_at, p->>'fn' AS fn, p->>'ln' AS ln, p->>'pid' AS pid, p->>'num' AS num,
       p->>'pos' AS pos, p->>'dob' AS dob, p->>'ht' AS ht, p->>'wt' AS wt, p->>'y' AS y,
       CAST(p->>'twc' AS INTEGER) AS twc, p->>'hcc' AS hcc,
       t->>'tid' AS teamId, t->>'ta' AS teamTricode, t->>'tn' AS teamName, t->>'tc' AS teamCity,
       'json' AS source
FROM players
"""

"""Sportsbook coupons: flat lines, the four history tables and price views.

A landed coupon is a JSON array of ``{path, events}``; each event holds
competitors and ``displayGroups > markets > outcomes > price``.  The flat
line grain is event x competitor x outcome, where an empty, NULL or missing
list at any level counts as one all-NULL element.

Flattening is a chain of generators inside one stage (no shuffle).  Filters
are applied at the level that owns the column, so rows of other leagues,
live events or unused markets are dropped before the deeper lists are
exploded.  League-specific flows also skip parsing bodies that cannot hold
the league name at all (see :func:`may_mention`).

History tables are insert-only: a key keeps the row(s) of the first poll that
showed it.  :func:`odds_history_tables` computes them for any batch of polls;
:func:`load_odds_history` appends a batch's unseen keys to stored tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slateworks.functions.text import PERIOD_TAGS, canonical_matchup, finite_number, local_id, strip_prefix, strip_rank, utrim
from slateworks.functions.time import epoch_ms, utc_format
from slateworks.operators.history import changes_between_polls, first_landed, first_seen, latest_per_key
from slateworks.operators.relational import union_all
from slateworks.runtime import stored
from slateworks.sources.catalog import path_exists
from slateworks.sources.landing import distinct_payloads, parse_json, parse_status
from slateworks.sources.schemas import COUPON_EVENTS_SCHEMA, COUPON_SCHEMA, HISTORY_SCHEMAS
from slateworks.sources.sinks import KEY_PART, append_new

# Default league and event kind of the pre-game board.
LEAGUE = "NBA"
EVENT_TYPE = "GAMEEVENT"

# Outcome selection: market keys (totals, spreads, moneylines) and display
# groups (alternate lines, first half, first quarter, game lines).
MARKET_KEYS = ("2W-OU", "2W-HCAP", "2W-12")
DISPLAY_GROUPS = ("100-86", "100-41", "100-101", "100-97")
TEAM_TOTAL_GROUPS = ("Alternate Lines", "Period/Alternate Lines")
TEAM_TOTAL_MARKET = "2W-OU"
ALTERNATE_TEXT = "Alternate"
TEAM_TOTAL_LABEL = "Total Points O/U - "

LINE_COLUMNS = [
    "payload_id", "fetched_at", "path_id", "path_link", "path_description", "path_sportCode",
    "events_id", "events_description", "events_type", "events_live", "events_awayTeamFirst",
    "events_startTime", "competitors_id", "competitors_name", "competitors_home",
    "displayGroups_id", "displayGroups_description", "markets_key", "markets_description",
    "period_description", "period_abbreviation", "outcomes_id", "outcomes_description",
    "outcomes_type", "outcomes_competitorId", "price_id", "price_handicap", "price_american",
    "price_decimal",
]
PREGAME_COLUMNS = [c for c in LINE_COLUMNS if c not in ("path_sportCode", "events_type", "events_live")]

COMPETITOR_KEY = ["path_link", "competitor_id", "competitor_name"]
EVENT_KEY = ["path_link", "event_id"]
EVENT_COMPETITOR_KEY = ["event_id", "competitor_id"]
OUTCOME_KEY = [
    "path_link", "event_id", "competitor_id", "displayGroup_id", "market_key",
    "period_description", "outcome_id", "outcome_description", "price_id", "price_decimal",
]
OUTCOME_COLUMNS = [
    "path_id", "path_link", "event_id", "competitor_id", "displayGroup_id", "displayGroup_description",
    "market_key", "market_description", "period_description", "period_abbreviation", "outcome_id",
    "outcome_description", "outcome_type", "price_id", "price_handicap", "price_american",
    "price_decimal", "team_total_flag", "market_competitor_detail",
]
EVENT_COLUMNS = [
    "path_id", "path_link", "path_description", "path_sportCode", "event_id", "event_startTime",
    "event_description", "event_awayTeamFirst", "normalized_event_description",
]
# Outcome identity of the current-price views: every stored outcome column
# except the prices, the team-total detail and the timestamp.
PRICE_IDENTITY = [
    "path_id", "path_link", "event_id", "competitor_id", "displayGroup_id", "displayGroup_description",
    "market_key", "market_description", "period_description", "period_abbreviation", "outcome_id",
    "outcome_description", "outcome_type", "team_total_flag",
]
PRICE_COLUMNS = ["price_id", "price_handicap", "price_american", "price_decimal"]
# Identity of a line between consecutive polls (price change history).
CHANGE_IDENTITY = [
    "path_link", "event_id", "competitor_id", "displayGroup_id", "market_key",
    "period_description", "outcome_id", "outcome_description",
]

HISTORY_TABLES = ("competitors", "events", "event_competitors", "outcomes")
# The key column with many values that narrows the stored keys an append compares.
HISTORY_NARROW_KEYS = {
    "competitors": "competitor_id",
    "events": "event_id",
    "event_competitors": "event_id",
    "outcomes": "event_id",
}
# Parts that each league of a stored history table is split into by that column.  Every
# part is a folder with files of its own, so more parts cost more to write and to list.
# Tables written with 64 parts stay valid, as any divisor of 64 does for them.
HISTORY_PARTS = 16
HISTORY_KEYS = {
    "competitors": COMPETITOR_KEY,
    "events": EVENT_KEY,
    "event_competitors": EVENT_COMPETITOR_KEY,
    "outcomes": OUTCOME_KEY,
}


def may_mention(body: Column, text: str) -> Column:
    """Cheap necessary condition for a JSON string value equal to ``text``.

    A JSON string equals ``text`` only if ``text`` appears literally or the
    document uses ``\\u`` escapes, so bodies failing this test cannot match
    and need no parsing.
    """
    return body.contains(text) | body.contains("\\u")


def pregame_filters(league: str | None = LEAGUE) -> dict[str, Column]:
    """Level filters of pre-game events of one league (every league when None)."""
    filters = {"event": (F.col("events_live") == F.lit(False)) & (F.col("events_type") == EVENT_TYPE)}
    if league is not None:
        filters["coupon"] = F.col("path_description") == league
    return filters


def _league_prefilter(polls: DataFrame, league: str | None) -> DataFrame:
    return polls if league is None else polls.where(may_mention(F.col("body"), league))


def coupon_docs(polls: DataFrame, schema: str = COUPON_SCHEMA, keep: Sequence[str] = ("payload_id", "fetched_at")) -> DataFrame:
    """Parsed coupons (``doc``) of the polls whose body is a complete JSON array."""
    parsed = parse_json(polls, schema, array=True)
    return parsed.where(F.col("doc").isNotNull()).select(*keep, "doc")


def _events(docs: DataFrame, filters: dict[str, Column], keep: Sequence[str]) -> DataFrame:
    """The events of parsed coupons, one row each, with their nested lists."""
    keep = list(keep)
    coupons = docs.select(*keep, F.explode_outer("doc").alias("c"))
    path = F.get(F.col("c.path"), 0)
    coupons = coupons.select(
        *keep,
        path["id"].alias("path_id"),
        path["link"].alias("path_link"),
        path["description"].alias("path_description"),
        path["sportCode"].alias("path_sportCode"),
        F.col("c.events").alias("_events"),
    )
    if "coupon" in filters:
        coupons = coupons.where(filters["coupon"])
    path_cols = ["path_id", "path_link", "path_description", "path_sportCode"]
    event_fields = coupons.schema["_events"].dataType.elementType.fieldNames()
    nested = [f for f in ("competitors", "displayGroups") if f in event_fields]
    events = coupons.select(*keep, *path_cols, F.explode_outer("_events").alias("e")).select(
        *keep,
        *path_cols,
        F.col("e.id").alias("events_id"),
        F.col("e.description").alias("events_description"),
        F.col("e.type").alias("events_type"),
        F.col("e.live").alias("events_live"),
        F.col("e.awayTeamFirst").alias("events_awayTeamFirst"),
        epoch_ms(F.col("e.startTime")).alias("events_startTime"),
        *[F.col(f"e.{f}").alias(f"_{f}") for f in nested],
    )
    if "event" in filters:
        events = events.where(filters["event"])
    return events


def _explode_level(df: DataFrame, col: str, fields: dict[str, Column], where: Column | None) -> DataFrame:
    rest = [c for c in df.columns if c != col]
    out = df.select(*rest, F.explode_outer(col).alias("_x"))
    out = out.select(*rest, *[expr.alias(name) for name, expr in fields.items()])
    return out if where is None else out.where(where)


def flatten_lines(
    polls: DataFrame,
    filters: dict[str, Column] | None = None,
    schema: str = COUPON_SCHEMA,
    keep: Sequence[str] = ("payload_id", "fetched_at"),
) -> DataFrame:
    """One row per event x competitor x outcome of every valid coupon.

    ``filters`` maps a level (``coupon``, ``event``, ``group``, ``market``,
    ``outcome``, ``competitor``) to a predicate over that level's columns;
    each is applied as soon as its level is exploded.
    """
    filters = filters or {}
    return lines_of(_events(coupon_docs(polls, schema, keep), filters, keep), filters, keep)


def lines_of(events: DataFrame, filters: dict[str, Column], keep: Sequence[str] = ("payload_id", "fetched_at")) -> DataFrame:
    """Flat lines of nested events, under the filters of the levels below the event."""
    x = F.col("_x")
    rows = _explode_level(
        events,
        "_displayGroups",
        {
            "displayGroups_id": x["id"],
            "displayGroups_description": x["description"],
            "_markets": x["markets"],
        },
        filters.get("group"),
    )
    rows = _explode_level(
        rows,
        "_markets",
        {
            "markets_key": x["key"],
            "markets_description": x["description"],
            "period_description": x["period"]["description"],
            "period_abbreviation": x["period"]["abbreviation"],
            "_outcomes": x["outcomes"],
        },
        filters.get("market"),
    )
    rows = _explode_level(
        rows,
        "_outcomes",
        {
            "outcomes_id": x["id"],
            "outcomes_description": x["description"],
            "outcomes_type": x["type"],
            "outcomes_competitorId": x["competitorId"],
            "price_id": x["price"]["id"],
            "price_handicap": x["price"]["handicap"],
            "price_american": x["price"]["american"],
            "price_decimal": x["price"]["decimal"],
        },
        filters.get("outcome"),
    )
    rows = _explode_level(
        rows,
        "_competitors",
        {"competitors_id": x["id"], "competitors_name": x["name"], "competitors_home": x["home"]},
        filters.get("competitor"),
    )
    extra = [k for k in keep if k not in ("payload_id", "fetched_at")]
    return rows.select(*LINE_COLUMNS, *extra)


def odds_lines_flat(polls: DataFrame) -> DataFrame:
    """Every landed coupon flattened; a payload landed twice counts once."""
    return flatten_lines(distinct_payloads(polls))


def pregame_lines(polls: DataFrame, league: str = LEAGUE) -> DataFrame:
    """Flat lines of pre-game events of ``league`` (by the coupon's ``path[0]``)."""
    polls = _league_prefilter(distinct_payloads(polls), league)
    return flatten_lines(polls, pregame_filters(league)).select(*PREGAME_COLUMNS)


def rejected_payloads(polls: DataFrame) -> DataFrame:
    """Landed coupons that cannot be parsed: ``missing`` (NULL body) or ``unparseable``.

    Filtering comes first, so only the ids and reasons of rejected rows are shuffled to drop copies.
    """
    parsed = parse_json(polls, COUPON_EVENTS_SCHEMA, array=True)
    rejected = parsed.select("payload_id", "unit", "fetched_at", parse_status().alias("reason")).where(
        F.col("reason").isNotNull()
    )
    return rejected.dropDuplicates(["payload_id"])


def pregame_events(
    polls: DataFrame,
    league: str | None = LEAGUE,
    keep: Sequence[str] = ("payload_id", "fetched_at"),
    schema: str = COUPON_SCHEMA,
) -> DataFrame:
    """Pre-game events of ``league``, one row per event and poll, with competitors and markets still nested.

    With :data:`COUPON_EVENTS_SCHEMA` the market subtrees are skipped.
    """
    return _events(coupon_docs(_league_prefilter(polls, league), schema, keep), pregame_filters(league), keep)


def parsed_polls(polls: DataFrame, league: str | None, keep: Sequence[str]) -> DataFrame:
    """:func:`pregame_events`, plus a row with its ``reason`` for each poll that cannot be parsed.

    A history load stores these rows once and fills all of its tables from them.
    Of the markets, only the display groups that history keeps are held.
    """
    docs = parse_json(polls, COUPON_SCHEMA, array=True).withColumn("reason", parse_status())
    filters = {level: F.col("reason").isNotNull() | wanted for level, wanted in pregame_filters(league).items()}
    return _history_groups(_events(docs, filters, [*keep, "unit", "reason"]))


def _history_groups(events: DataFrame) -> DataFrame:
    groups = F.filter("_displayGroups", lambda g: g["id"].isin(*DISPLAY_GROUPS))
    return events.withColumn("_displayGroups", groups)


def competitors_of(events: DataFrame) -> DataFrame:
    """Event x competitor rows with a competitor id."""
    rest = [c for c in events.columns if c not in ("_competitors", "_displayGroups")]
    x = F.col("_x")
    return (
        events.select(*rest, F.explode("_competitors").alias("_x"))
        .select(*rest, x["id"].alias("competitors_id"), x["name"].alias("competitors_name"), x["home"].alias("competitors_home"))
        .where(F.col("competitors_id").isNotNull())
    )


def competitor_rows(lines: DataFrame, ts: Sequence[str] = ("fetched_at",)) -> DataFrame:
    """Competitors with local ids and clean names, one per line row, before history."""
    return lines.select(
        "path_link",
        local_id("competitors_id", "events_id").alias("competitor_id"),
        strip_rank("competitors_name").alias("competitor_name"),
        *ts,
    ).dropna(subset=COMPETITOR_KEY)


def event_rows(lines: DataFrame, ts: Sequence[str] = ("fetched_at",)) -> DataFrame:
    """Complete events with the canonical ``away @ home`` text, before history."""
    cols = [
        F.col("path_id"), F.col("path_link"), F.col("path_description"), F.col("path_sportCode"),
        F.col("events_id").alias("event_id"), F.col("events_startTime").alias("event_startTime"),
        F.col("events_description").alias("event_description"),
        F.col("events_awayTeamFirst").alias("event_awayTeamFirst"),
    ]
    projected = lines.select(*cols, *ts).dropna(subset=EVENT_COLUMNS[:-1])
    normalized = canonical_matchup("event_description", "event_awayTeamFirst")
    return projected.select(*EVENT_COLUMNS[:-1], normalized.alias("normalized_event_description"), *ts)


def event_competitor_bridge_rows(lines: DataFrame, ts: Sequence[str] = ("fetched_at",)) -> DataFrame:
    """Event-to-competitor rows with the home flag, before history.

    ``ts`` may also name columns that tell rows apart, such as the league link.
    """
    return lines.select(
        F.col("events_id").alias("event_id"),
        local_id("competitors_id", "events_id").alias("competitor_id"),
        F.col("competitors_home").alias("competitor_home"),
        *ts,
    ).dropna(subset=["event_id", "competitor_id", "competitor_home"])


def outcome_filters() -> dict[str, Column]:
    """Level filters of priced outcomes, below the event."""
    return {
        "group": F.col("displayGroups_id").isin(*DISPLAY_GROUPS),
        "market": F.col("markets_key").isin(*MARKET_KEYS),
        "outcome": F.col("outcomes_id").isNotNull(),
        "competitor": F.col("competitors_id").isNotNull(),
    }


def outcome_rows(
    polls: DataFrame, league: str | None = LEAGUE, keep: Sequence[str] = ("payload_id", "fetched_at")
) -> DataFrame:
    """Priced outcomes under the selection rules, one row per poll, before history."""
    return outcomes_of(pregame_events(polls, league, keep), keep)


def outcomes_of(events: DataFrame, keep: Sequence[str] = ("payload_id", "fetched_at")) -> DataFrame:
    """Priced outcomes of nested pre-game events under the selection rules.

    Alternate-line groups keep only team totals: over/under markets whose
    outcome names the row's own competitor.
    """
    lines = lines_of(events, outcome_filters(), keep)
    competitor_id = local_id("competitors_id", "events_id")
    own = strip_prefix("outcomes_competitorId", F.concat(F.col("events_id"), F.lit("-")))
    team_total = F.coalesce(
        (F.col("markets_key") == TEAM_TOTAL_MARKET)
        & F.col("displayGroups_description").isin(*TEAM_TOTAL_GROUPS)
        & (own == competitor_id),
        F.lit(False),
    )
    market_description = F.replace(F.col("markets_description"), F.lit(TEAM_TOTAL_LABEL), F.lit(""))
    rows = lines.select(
        "path_id",
        "path_link",
        F.col("events_id").alias("event_id"),
        competitor_id.alias("competitor_id"),
        F.col("displayGroups_id").alias("displayGroup_id"),
        F.col("displayGroups_description").alias("displayGroup_description"),
        F.col("markets_key").alias("market_key"),
        market_description.alias("market_description"),
        "period_description",
        "period_abbreviation",
        F.col("outcomes_id").alias("outcome_id"),
        strip_rank(F.regexp_replace("outcomes_description", PERIOD_TAGS, "")).alias("outcome_description"),
        F.col("outcomes_type").alias("outcome_type"),
        *PRICE_COLUMNS,
        team_total.alias("team_total_flag"),
        F.when(team_total, utrim(market_description)).alias("market_competitor_detail"),
        *[k for k in keep if k != "payload_id"],
    )
    keep_row = ~F.col("displayGroup_description").contains(ALTERNATE_TEXT) | F.col("team_total_flag")
    return rows.where(keep_row)


def history_of(events: DataFrame, name: str, landed_order: bool = False, with_league: bool = False) -> DataFrame:
    """One history table (``competitors``, ``events``, ``event_competitors``
    or ``outcomes``) of nested pre-game events: first-seen rows per key.

    With ``landed_order=True`` a key's first row is that of the first poll to
    land (``landed_at``), as in the streaming history.  ``with_league`` adds
    the league link to the bridge, with a row per league if several listed the
    pair at its first time; the other tables always have it.
    """
    ts = ("fetched_at", "landed_at") if landed_order else ("fetched_at",)
    if name == "outcomes":
        rows = outcomes_of(events, ("payload_id", *ts))
    elif name == "competitors":
        rows = competitor_rows(competitors_of(events), ts)
    elif name == "events":
        rows = event_rows(competitors_of(events), ts)
    else:
        rows = event_competitor_bridge_rows(competitors_of(events), ("path_link", *ts) if with_league else ts)
    table = (first_landed if landed_order else first_seen)(rows, HISTORY_KEYS[name])
    return table.select(*OUTCOME_COLUMNS, "timestamp") if name == "outcomes" else table


def outcome_versions(events: DataFrame) -> DataFrame:
    """The distinct priced outcomes of nested pre-game events, each with the time of the first poll that showed it."""
    return outcomes_of(events).groupBy(*OUTCOME_COLUMNS).agg(F.min("fetched_at").alias("timestamp"))


def history_table(
    polls: DataFrame, name: str, league: str | None = LEAGUE, landed_order: bool = False
) -> DataFrame:
    """One history table of a batch of polls; only outcomes parse the markets."""
    keep = ("payload_id", "fetched_at", "landed_at") if landed_order else ("payload_id", "fetched_at")
    schema = COUPON_SCHEMA if name == "outcomes" else COUPON_EVENTS_SCHEMA
    return history_of(pregame_events(polls, league, keep, schema), name, landed_order)


def odds_history_tables(
    polls: DataFrame, league: str | None = LEAGUE, landed_order: bool = False
) -> dict[str, DataFrame]:
    """The four history tables of a batch of polls, by name."""
    return {name: history_table(polls, name, league, landed_order) for name in HISTORY_TABLES}


def parsed_events(polls: DataFrame, league: str | None = LEAGUE) -> DataFrame:
    """Pre-game events of ``polls``, parsed once and written to the run's shared folder for several uses."""
    return stored(_history_groups(pregame_events(polls, league)), "pregame-events")


def parsed_history_tables(polls: DataFrame, league: str | None = LEAGUE) -> dict[str, DataFrame]:
    """:func:`odds_history_tables` for callers that need several of them.

    The polls are parsed once: their pre-game events are written to the run's
    shared folder, and each table reads the columns it needs from there.
    """
    events = parsed_events(polls, league)
    return {name: history_of(events, name) for name in HISTORY_TABLES}


def odds_competitors(polls: DataFrame, league: str = LEAGUE) -> DataFrame:
    return history_table(polls, "competitors", league).select(*COMPETITOR_KEY, "timestamp")


def odds_events(polls: DataFrame, league: str = LEAGUE) -> DataFrame:
    return history_table(polls, "events", league).select(*EVENT_COLUMNS, "timestamp")


def odds_event_competitors(polls: DataFrame, league: str = LEAGUE) -> DataFrame:
    return history_table(polls, "event_competitors", league).select(
        "event_id", "competitor_id", "competitor_home", "timestamp"
    )


def odds_outcomes(polls: DataFrame, league: str | None = LEAGUE) -> DataFrame:
    return history_table(polls, "outcomes", league)


def odds_outcomes_all_leagues(polls: DataFrame) -> DataFrame:
    """Outcome history of every league and sport."""
    return odds_outcomes(polls, league=None).drop("path_id", "displayGroup_description", "period_abbreviation")


def odds_price_changes(polls: DataFrame, league: str = LEAGUE) -> DataFrame:
    """Outcome rows kept at every change of price or handicap between consecutive polls."""
    rows = outcome_rows(polls, league).select(
        *CHANGE_IDENTITY, "outcome_type", *PRICE_COLUMNS, "team_total_flag", "fetched_at"
    )
    compare = ["price_decimal", "price_handicap", "price_american", "price_id"]
    return changes_between_polls(rows, CHANGE_IDENTITY, compare).select(
        *CHANGE_IDENTITY, "outcome_type", *PRICE_COLUMNS, "team_total_flag", "timestamp"
    )


# Full-game lines of the line history: the market and its two sides, the first named by an outcome type.
LINE_SIDES = {"Moneyline": ("H", "home", "away"), "Point Spread": ("H", "home", "away"), "Total": ("O", "over", "under")}
LINE_IDENTITY = ["gameId", "event_id", "market", "side", "outcome_id"]


def game_line_history(polls: DataFrame, links: DataFrame, league: str = LEAGUE) -> DataFrame:
    """:func:`line_steps` of the linked games in ``polls``."""
    return line_steps(outcome_rows(polls, league), links)


def line_steps(outcomes: DataFrame, links: DataFrame) -> DataFrame:
    """Every step in price or handicap of each linked game's full-game lines.

    ``outcomes`` has the priced outcomes of every poll; ``links`` has ``gameId, event_id``.  A line has one row per price at its
    first poll, and at each poll whose set of prices differs from that of the
    last poll before it; moves back to an earlier price are kept.  Prices that
    are not numbers are passed over.
    """
    market, kind = F.col("market_description"), F.col("outcome_type")
    side = F.lit(None).cast("string")
    for name, (first_type, first, second) in LINE_SIDES.items():
        side = F.when((market == name) & kind.isNotNull(), F.when(kind == first_type, first).otherwise(second)).otherwise(side)
    lines = (
        outcomes.where((F.col("period_description") == "Game") & market.isin(*LINE_SIDES))
        .select(
            "event_id", market.alias("market"), side.alias("side"), "outcome_id", "fetched_at",
            finite_number("price_decimal").alias("odds"),
            finite_number("price_handicap").alias("handicap"),
        )
        .where("side IS NOT NULL AND odds IS NOT NULL")
        .join(links.select("gameId", "event_id").distinct(), "event_id")
    )
    steps = changes_between_polls(lines, LINE_IDENTITY, ["odds", "handicap"])
    return steps.select("gameId", "event_id", "market", "side", "outcome_id", "timestamp", "odds", "handicap").distinct()


LATEST_PRICE_COLUMNS = PRICE_IDENTITY + PRICE_COLUMNS + ["market_competitor_detail", "timestamp"]


def latest_prices(outcomes: DataFrame) -> DataFrame:
    """The newest history row per outcome identity (NULL equals NULL).

    Ties at the newest time go to the greatest ``price_id``, then
    ``price_decimal``, then ``price_handicap`` (NULLs last), so all price
    columns come from one row.
    """
    latest = latest_per_key(outcomes, PRICE_IDENTITY, "timestamp", ["price_id", "price_decimal", "price_handicap"])
    return latest.select(*LATEST_PRICE_COLUMNS)


def _nulls_last_desc(*cols: str) -> list[Column]:
    out: list[Column] = []
    for c in cols:
        out += [F.col(c).isNotNull(), F.col(c)]
    return out


def line_movement(outcomes: DataFrame) -> DataFrame:
    """Opening and latest stored price of each outcome and its count of history rows.

    One grouped aggregate: the opening row is the minimum of
    ``(timestamp, price_id, price_decimal)`` with NULLs last, the latest the
    maximum under the tie rules of :func:`latest_prices`.
    """
    open_key = F.struct(
        F.col("timestamp"),
        F.col("price_id").isNull(), F.col("price_id"),
        F.col("price_decimal").isNull(), F.col("price_decimal"),
        F.col("price_handicap").alias("h"),
        F.col("price_decimal").alias("d"),
    )
    latest_key = F.struct(
        F.col("timestamp"),
        *_nulls_last_desc("price_id", "price_decimal", "price_handicap"),
        F.col("price_handicap").alias("h"),
        F.col("price_decimal").alias("d"),
    )
    agg = outcomes.groupBy(*PRICE_IDENTITY).agg(
        F.min(open_key).alias("_open"), F.max(latest_key).alias("_latest"), F.count(F.lit(1)).alias("stored_rows")
    )
    return agg.select(
        "event_id", "competitor_id", "displayGroup_id", "market_key", "period_description", "outcome_id",
        "outcome_description",
        F.col("_open.d").alias("open_price_decimal"),
        F.col("_open.h").alias("open_price_handicap"),
        F.col("_open.timestamp").alias("open_timestamp"),
        F.col("_latest.d").alias("latest_price_decimal"),
        F.col("_latest.h").alias("latest_price_handicap"),
        F.col("_latest.timestamp").alias("latest_timestamp"),
        "stored_rows",
    )


def seen_date(ts: str = "timestamp") -> Column:
    """UTC date on which a history row was first seen."""
    return F.to_date(utc_format(ts, "yyyy-MM-dd"))


def load_odds_history(
    spark: SparkSession,
    polls: DataFrame,
    root: str,
    league: str | None = LEAGUE,
    landed_order: bool = False,
) -> dict[str, str]:
    """Odds history job: append a batch of landed polls to the stored tables.

    The polls are parsed once.  Unparseable payloads go to
    ``<root>/rejected_payloads`` and the unseen keys of the four history tables
    to ``<root>/<table>``, each partitioned by league link and a hash of the event
    (or competitor), so an append reads the keys of the events it touches only.
    Missing history counts as empty; a rerun or a replayed poll adds nothing.
    Returns table paths by name.
    """
    paths = {name: f"{root}/{name}" for name in ("rejected_payloads",) + HISTORY_TABLES}
    keep = ("payload_id", "fetched_at", "landed_at") if landed_order else ("payload_id", "fetched_at")
    parsed = stored(parsed_polls(polls, league, keep), "parsed-polls")
    rejected = parsed.where(F.col("reason").isNotNull()).select("payload_id", "unit", "fetched_at", "reason")
    append_new(spark, rejected.dropDuplicates(["payload_id"]), paths["rejected_payloads"], ["payload_id"])
    events = parsed.where(F.col("reason").isNull()).drop("unit", "reason")
    for name in HISTORY_TABLES:
        # Outcomes are by far the most rows: the first of each key are picked in the tasks that write them.
        first_by = "timestamp" if name == "outcomes" and not landed_order else None
        rows = outcome_versions(events) if first_by else history_of(events, name, landed_order, with_league=True)
        append_new(
            spark,
            # NULL and "" share a folder; without NULLs, the writer can use the order that the rows have.
            rows.withColumn("league", F.coalesce("path_link", F.lit(""))),
            paths[name],
            HISTORY_KEYS[name],
            partition_by=["league"],
            narrow_by=HISTORY_NARROW_KEYS[name],
            parts=HISTORY_PARTS,
            first_by=first_by,
        )
    return paths


# Folder (under the history root) that records which polls were loaded for which league.
LOAD_LOG = "load_log"
EVERY_LEAGUE = "*"


def unloaded_polls(spark: SparkSession, polls: DataFrame, root: str, league: str | None = LEAGUE) -> DataFrame:
    """``payload_id, landed_at`` of the polls that no earlier load of ``league`` has read."""
    ids = polls.select("payload_id", "landed_at")
    log = f"{root}/{LOAD_LOG}"
    if not path_exists(spark, log):
        return ids
    loaded = spark.read.parquet(log).where(F.col("of_league") == (league or EVERY_LEAGUE))
    return ids.join(loaded.select("payload_id"), "payload_id", "left_anti")


def load_new_polls(spark: SparkSession, polls: DataFrame, root: str, league: str | None = LEAGUE) -> dict[str, str]:
    """Incremental odds history job: load the polls that earlier loads have not read, however late they landed.

    Loaded polls are known by their ids in a log, per league.  The landing times
    of the new ones bound what is read: that filter is pushed to the Parquet
    scan and skips whole row groups, so a daily run reads the bodies of the last
    day, not of the archive.  Known polls within the span are read again; the
    appends are idempotent, so they add nothing.  The log is written after the
    history, so a run that fails in between is simply repeated.
    """
    new = stored(unloaded_polls(spark, polls, root, league).distinct(), "new-polls")
    first, last = new.agg(F.min(F.unix_micros("landed_at")), F.max(F.unix_micros("landed_at"))).first()
    if first is None:
        batch = polls.limit(0)
    else:
        batch = polls.where(F.col("landed_at").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last))))
    paths = load_odds_history(spark, batch, root, league)
    new.select("payload_id", F.lit(league or EVERY_LEAGUE).alias("of_league")).write.mode("append").parquet(f"{root}/{LOAD_LOG}")
    return {**paths, LOAD_LOG: f"{root}/{LOAD_LOG}"}


def read_history(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored history table without its partition columns; the bridge without leagues."""
    table = spark.read.schema(HISTORY_SCHEMAS[name]).parquet(f"{root}/{name}").drop("league", KEY_PART)
    return table.drop("path_link").distinct() if name == "event_competitors" else table


def stored_history_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows that each stored history table holds per league link and first-seen day (UTC)."""
    counts = [
        spark.read.schema(HISTORY_SCHEMAS[name]).parquet(f"{root}/{name}")
        .groupBy("path_link", seen_date().alias("first_seen_date"))
        .agg(F.count(F.lit(1)).alias("stored_rows"))
        .select(F.lit(name).alias("table_name"), "path_link", "first_seen_date", "stored_rows")
        for name in HISTORY_TABLES
    ]
    return union_all(counts)


# DuckDB statement of the competitor history over ``odds_polls``; used to
# check :func:`odds_competitors`.
ODDS_COMPETITORS_SQL = f"""
WITH polls AS (
  SELECT DISTINCT payload_id, fetched_at, body FROM odds_polls
  WHERE json_valid(body) AND json_type(body) = 'ARRAY'
), coupons AS (
  SELECT fetched_at, unnest(CAST(body AS JSON[])) AS c FROM polls
), events AS (
  SELECT fetched_at, c->'path'->0->>'link' AS path_link, c->'path'->0->>'description' AS league,
         unnest(CAST(c->'events' AS JSON[])) AS e
  FROM coupons
), competitors AS (
  SELECT fetched_at, path_link, e->>'id' AS event_id, unnest(CAST(e->'competitors' AS JSON[])) AS cp
  FROM events
  WHERE league = '{LEAGUE}' AND (e->>'type') = '{EVENT_TYPE}' AND json_extract(e, '$.live') = 'false'::JSON
), named AS (
  SELECT path_link, replace(replace(cp->>'id', event_id, ''), '-', '') AS competitor_id,
         trim(regexp_replace(trim(cp->>'name'), '\\(#[0-9]+\\)$', '')) AS competitor_name, fetched_at
  FROM competitors WHERE cp->>'id' IS NOT NULL
)
SELECT path_link, competitor_id, competitor_name, min(fetched_at) AS timestamp
FROM named
WHERE path_link IS NOT NULL AND competitor_id IS NOT NULL AND competitor_name IS NOT NULL
GROUP BY path_link, competitor_id, competitor_name
"""

# DuckDB statement of the event-to-competitor bridge history over
# ``odds_polls``: each (event, competitor) keeps the home flags of its first
# poll; used to check :func:`odds_event_competitors`.
ODDS_EVENT_COMPETITORS_SQL = f"""
WITH polls AS (
  SELECT DISTINCT payload_id, fetched_at, body FROM odds_polls
  WHERE json_valid(body) AND json_type(body) = 'ARRAY'
), coupons AS (
  SELECT fetched_at, unnest(CAST(body AS JSON[])) AS c FROM polls
), events AS (
  SELECT fetched_at, c->'path'->0->>'description' AS league, unnest(CAST(c->'events' AS JSON[])) AS e
  FROM coupons
), competitors AS (
  SELECT fetched_at, e->>'id' AS event_id, unnest(CAST(e->'competitors' AS JSON[])) AS cp
  FROM events
  WHERE league = '{LEAGUE}' AND (e->>'type') = '{EVENT_TYPE}' AND json_extract(e, '$.live') = 'false'::JSON
), bridge AS (
  SELECT event_id, replace(replace(cp->>'id', event_id, ''), '-', '') AS competitor_id,
         CASE WHEN json_type(cp, '$.home') = 'BOOLEAN' THEN CAST(cp->>'home' AS BOOLEAN) END AS competitor_home,
         fetched_at
  FROM competitors WHERE cp->>'id' IS NOT NULL
), versions AS (
  SELECT event_id, competitor_id, competitor_home, min(fetched_at) AS timestamp FROM bridge
  WHERE event_id IS NOT NULL AND competitor_id IS NOT NULL AND competitor_home IS NOT NULL
  GROUP BY event_id, competitor_id, competitor_home
)
SELECT event_id, competitor_id, competitor_home, timestamp FROM versions
QUALIFY timestamp = min(timestamp) OVER (PARTITION BY event_id, competitor_id)
"""

# DuckDB text functions matching the Column ones: Unicode white space at the
# ends (the RE2 class equal to Java's ``(?U)\s``), and the rank-tag strip.
_SQL_SPACE = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
_SQL_UTRIM = "regexp_replace({x}, '^" + _SQL_SPACE + "+|" + _SQL_SPACE + "+$', '', 'g')"


def _sql_utrim(x: str) -> str:
    return _SQL_UTRIM.replace("{x}", x)


def _sql_strip_rank(x: str) -> str:
    return _sql_utrim("regexp_replace(" + _sql_utrim(x) + r", '\(#[0-9]+\)$', '')")


def _sql_list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def _outcome_rows_sql(league: str | None) -> str:
    """DuckDB CTEs ending in ``kept``: the priced outcome rows of :func:`outcome_rows`, one per poll."""
    league_filter = "" if league is None else f"WHERE (c->'path'->0->>'description') = '{league}'"
    return (
        """
polls AS (
  SELECT fetched_at, body FROM odds_polls WHERE json_valid(body) AND json_type(body) = 'ARRAY'
), coupons AS (
  SELECT fetched_at, unnest(CAST(body AS JSON[])) AS c FROM polls
), events AS (
  SELECT fetched_at, c->'path'->0 AS p, unnest(CAST(c->'events' AS JSON[])) AS e FROM coupons
  __LEAGUE_FILTER__
), games AS (
  SELECT * FROM events WHERE (e->>'type') = '__EVENT_TYPE__' AND json_extract(e, '$.live') = 'false'::JSON
), groups AS (
  SELECT *, unnest(CAST(e->'displayGroups' AS JSON[])) AS g FROM games
), markets AS (
  SELECT *, unnest(CAST(g->'markets' AS JSON[])) AS m FROM groups WHERE (g->>'id') IN (__GROUPS__)
), outcomes AS (
  SELECT *, unnest(CAST(m->'outcomes' AS JSON[])) AS o FROM markets WHERE (m->>'key') IN (__MARKETS__)
), lines AS (
  SELECT *, unnest(CAST(e->'competitors' AS JSON[])) AS cp FROM outcomes WHERE (o->>'id') IS NOT NULL
), named AS (
  SELECT p->>'id' AS path_id, p->>'link' AS path_link, e->>'id' AS event_id,
         replace(replace(cp->>'id', e->>'id', ''), '-', '') AS competitor_id,
         CASE WHEN starts_with(o->>'competitorId', (e->>'id') || '-')
              THEN substr(o->>'competitorId', length((e->>'id') || '-') + 1) ELSE o->>'competitorId' END AS own_id,
         g->>'id' AS displayGroup_id, g->>'description' AS displayGroup_description, m->>'key' AS market_key,
         replace(m->>'description', '__TEAM_TOTAL_LABEL__', '') AS market_description,
         m->'period'->>'description' AS period_description, m->'period'->>'abbreviation' AS period_abbreviation,
         o->>'id' AS outcome_id, __OUTCOME_DESCRIPTION__ AS outcome_description, o->>'type' AS outcome_type,
         o->'price'->>'id' AS price_id, o->'price'->>'handicap' AS price_handicap,
         o->'price'->>'american' AS price_american, o->'price'->>'decimal' AS price_decimal, fetched_at
  FROM lines WHERE (cp->>'id') IS NOT NULL
), flagged AS (
  SELECT *, coalesce(market_key = '__TEAM_TOTAL_MARKET__' AND displayGroup_description IN (__TEAM_TOTAL_GROUPS__)
                     AND own_id = competitor_id, false) AS team_total_flag
  FROM named
), kept AS (
  SELECT path_id, path_link, event_id, competitor_id, displayGroup_id, displayGroup_description, market_key,
         market_description, period_description, period_abbreviation, outcome_id, outcome_description,
         outcome_type, price_id, price_handicap, price_american, price_decimal, team_total_flag,
         CASE WHEN team_total_flag THEN __DETAIL__ END AS market_competitor_detail, fetched_at
  FROM flagged
  WHERE (displayGroup_description IS NOT NULL AND NOT contains(displayGroup_description, '__ALTERNATE__'))
        OR team_total_flag
)"""
        .replace("__LEAGUE_FILTER__", league_filter)
        .replace("__EVENT_TYPE__", EVENT_TYPE)
        .replace("__GROUPS__", _sql_list(DISPLAY_GROUPS))
        .replace("__MARKETS__", _sql_list(MARKET_KEYS))
        .replace("__TEAM_TOTAL_LABEL__", TEAM_TOTAL_LABEL)
        .replace("__TEAM_TOTAL_MARKET__", TEAM_TOTAL_MARKET)
        .replace("__TEAM_TOTAL_GROUPS__", _sql_list(TEAM_TOTAL_GROUPS))
        .replace("__ALTERNATE__", ALTERNATE_TEXT)
        .replace(
            "__OUTCOME_DESCRIPTION__",
            _sql_strip_rank("regexp_replace(o->>'description', '" + PERIOD_TAGS + "', '', 'g')"),
        )
        .replace("__DETAIL__", _sql_utrim("market_description"))
    )


def _outcome_history_sql(league: str | None) -> str:
    """DuckDB history of the outcome rows: each key keeps the rows of its first poll."""
    return (
        "WITH"
        + _outcome_rows_sql(league)
        + """, versions AS (
  SELECT * EXCLUDE (fetched_at), min(fetched_at) AS timestamp FROM kept GROUP BY ALL
)
SELECT * FROM versions
QUALIFY timestamp = min(timestamp) OVER (PARTITION BY """
        + ", ".join(OUTCOME_KEY)
        + ")\n"
    )


# DuckDB statement of the priced-outcome history over ``odds_polls`` under the
# selection rules of :func:`outcome_rows`; each key keeps the rows of its first
# poll.  Used to check :func:`odds_outcomes`.
ODDS_OUTCOMES_SQL = _outcome_history_sql(LEAGUE)

# DuckDB statement of the outcome history of every league; used to check
# :func:`odds_outcomes_all_leagues`.
ODDS_OUTCOMES_ALL_LEAGUES_SQL = (
    "SELECT * EXCLUDE (path_id, displayGroup_description, period_abbreviation) FROM ("
    + _outcome_history_sql(None)
    + ")\n"
)

# DuckDB statement of the price changes over ``odds_polls``: per line
# identity, the rows of its first poll and of every poll whose set of prices
# differs from the previous poll's (NULL equals NULL), with one ordered window
# over all polls of an identity.  Used to check :func:`odds_price_changes`.
ODDS_PRICE_CHANGES_SQL = (
    "WITH"
    + _outcome_rows_sql(LEAGUE)
    + """, per_poll AS (
  SELECT __IDENTITY__, fetched_at,
         list_sort(list_distinct(list({'d': price_decimal, 'h': price_handicap, 'a': price_american, 'i': price_id})))
           AS price_set
  FROM kept GROUP BY ALL
), marked AS (
  SELECT *, lag(price_set) OVER (PARTITION BY __IDENTITY__ ORDER BY fetched_at) AS previous_set FROM per_poll
), changed AS (
  SELECT __IDENTITY__, fetched_at FROM marked WHERE previous_set IS NULL OR price_set IS DISTINCT FROM previous_set
)
SELECT DISTINCT __K_IDENTITY__, k.outcome_type, k.price_id, k.price_handicap, k.price_american, k.price_decimal,
       k.team_total_flag, k.fetched_at AS timestamp
FROM kept k JOIN changed c ON k.fetched_at = c.fetched_at AND __ON__
"""
    .replace("__IDENTITY__", ", ".join(CHANGE_IDENTITY))
    .replace("__K_IDENTITY__", ", ".join(f"k.{c}" for c in CHANGE_IDENTITY))
    .replace("__ON__", " AND ".join(f"k.{c} IS NOT DISTINCT FROM c.{c}" for c in CHANGE_IDENTITY))
)

_SQL_IDENTITY = ", ".join(PRICE_IDENTITY)

# DuckDB statement of the current prices over the outcome-history statement:
# the newest row per outcome identity under the tie rules of
# :func:`latest_prices`; used to check it.
LATEST_PRICES_SQL = (
    "WITH outcomes AS (" + ODDS_OUTCOMES_SQL + ")\nSELECT " + ", ".join(LATEST_PRICE_COLUMNS) + "\nFROM outcomes\n"
    "QUALIFY row_number() OVER (PARTITION BY " + _SQL_IDENTITY + " ORDER BY timestamp DESC NULLS LAST, "
    "price_id DESC NULLS LAST, price_decimal DESC NULLS LAST, price_handicap DESC NULLS LAST) = 1\n"
)

# DuckDB statement of the line movement over the outcome-history statement:
# opening row by (time, price id, decimal, handicap) ascending with NULL ids
# and decimals last, latest row as in :func:`latest_prices`; used to check
# :func:`line_movement`.
LINE_MOVEMENT_SQL = (
    "WITH outcomes AS (" + ODDS_OUTCOMES_SQL + "), ranked AS (\n  SELECT *,\n"
    "    row_number() OVER (PARTITION BY " + _SQL_IDENTITY + " ORDER BY timestamp, price_id IS NULL, price_id, "
    "price_decimal IS NULL, price_decimal, price_handicap NULLS FIRST) AS open_rn,\n"
    "    row_number() OVER (PARTITION BY " + _SQL_IDENTITY + " ORDER BY timestamp DESC, price_id IS NOT NULL DESC, "
    "price_id DESC, price_decimal IS NOT NULL DESC, price_decimal DESC, price_handicap IS NOT NULL DESC, "
    "price_handicap DESC) AS latest_rn\n  FROM outcomes\n)\n"
    """SELECT event_id, competitor_id, displayGroup_id, market_key, period_description, outcome_id, outcome_description,
       max(price_decimal) FILTER (WHERE open_rn = 1) AS open_price_decimal,
       max(price_handicap) FILTER (WHERE open_rn = 1) AS open_price_handicap,
       max(timestamp) FILTER (WHERE open_rn = 1) AS open_timestamp,
       max(price_decimal) FILTER (WHERE latest_rn = 1) AS latest_price_decimal,
       max(price_handicap) FILTER (WHERE latest_rn = 1) AS latest_price_handicap,
       max(timestamp) FILTER (WHERE latest_rn = 1) AS latest_timestamp,
       count(*) AS stored_rows
FROM ranked
GROUP BY """
    + _SQL_IDENTITY
    + "\n"
)


def _sql_outer(x: str) -> str:
    """Unnest a JSON list; an empty, NULL, missing or non-list value gives one NULL element."""
    return f"unnest(CASE WHEN json_array_length({x}) > 0 THEN CAST({x} AS JSON[]) ELSE [NULL::JSON] END)"


def _sql_typed(x: str, path: str, types: str, cast: str) -> str:
    return f"CASE WHEN json_type({x}, '{path}') IN ({types}) THEN CAST({x}->>'{path[2:]}' AS {cast}) END"


# DuckDB statement of the pre-game league lines over ``odds_polls``: one row
# per event x competitor x outcome of each distinct payload, with the outer
# rule of :func:`flatten_lines`; used to check :func:`pregame_lines`.
PREGAME_LINES_SQL = (
    """
WITH polls AS (
  SELECT DISTINCT payload_id, fetched_at, body FROM odds_polls WHERE json_valid(body) AND json_type(body) = 'ARRAY'
), coupons AS (
  SELECT payload_id, fetched_at, unnest(CAST(body AS JSON[])) AS c FROM polls
), events AS (
  SELECT payload_id, fetched_at, c->'path'->0 AS p, unnest(CAST(c->'events' AS JSON[])) AS e FROM coupons
  WHERE (c->'path'->0->>'description') = '__LEAGUE__'
), games AS (
  SELECT * FROM events WHERE (e->>'type') = '__EVENT_TYPE__' AND json_extract(e, '$.live') = 'false'::JSON
), groups AS (
  SELECT *, __OUTER_GROUPS__ AS g FROM games
), markets AS (
  SELECT *, __OUTER_MARKETS__ AS m FROM groups
), outcomes AS (
  SELECT *, __OUTER_OUTCOMES__ AS o FROM markets
), lines AS (
  SELECT *, __OUTER_COMPETITORS__ AS cp FROM outcomes
)
SELECT payload_id, fetched_at, p->>'id' AS path_id, p->>'link' AS path_link, p->>'description' AS path_description,
       e->>'id' AS events_id, e->>'description' AS events_description,
       __AWAY_FIRST__ AS events_awayTeamFirst,
       epoch_ms(__START__) AS events_startTime,
       cp->>'id' AS competitors_id, cp->>'name' AS competitors_name, __HOME__ AS competitors_home,
       g->>'id' AS displayGroups_id, g->>'description' AS displayGroups_description,
       m->>'key' AS markets_key, m->>'description' AS markets_description,
       m->'period'->>'description' AS period_description, m->'period'->>'abbreviation' AS period_abbreviation,
       o->>'id' AS outcomes_id, o->>'description' AS outcomes_description, o->>'type' AS outcomes_type,
       o->>'competitorId' AS outcomes_competitorId, o->'price'->>'id' AS price_id,
       o->'price'->>'handicap' AS price_handicap, o->'price'->>'american' AS price_american,
       o->'price'->>'decimal' AS price_decimal
FROM lines
"""
    .replace("__LEAGUE__", LEAGUE)
    .replace("__EVENT_TYPE__", EVENT_TYPE)
    .replace("__OUTER_GROUPS__", _sql_outer("e->'displayGroups'"))
    .replace("__OUTER_MARKETS__", _sql_outer("g->'markets'"))
    .replace("__OUTER_OUTCOMES__", _sql_outer("m->'outcomes'"))
    .replace("__OUTER_COMPETITORS__", _sql_outer("e->'competitors'"))
    .replace("__AWAY_FIRST__", _sql_typed("e", "$.awayTeamFirst", "'BOOLEAN'", "BOOLEAN"))
    .replace("__START__", _sql_typed("e", "$.startTime", "'BIGINT', 'UBIGINT'", "BIGINT"))
    .replace("__HOME__", _sql_typed("cp", "$.home", "'BOOLEAN'", "BOOLEAN"))
)

# DuckDB statement of the flat lines of every coupon over ``odds_polls``: the
# outer rule applies at every level, coupons and events included; used to
# check :func:`odds_lines_flat`.
ODDS_LINES_FLAT_SQL = (
    """
WITH polls AS (
  SELECT DISTINCT payload_id, fetched_at, body FROM odds_polls WHERE json_valid(body) AND json_type(body) = 'ARRAY'
), coupons AS (
  SELECT payload_id, fetched_at, __OUTER_COUPONS__ AS c FROM polls
), events AS (
  SELECT payload_id, fetched_at, c->'path'->0 AS p, __OUTER_EVENTS__ AS e FROM coupons
), groups AS (
  SELECT *, __OUTER_GROUPS__ AS g FROM events
), markets AS (
  SELECT *, __OUTER_MARKETS__ AS m FROM groups
), outcomes AS (
  SELECT *, __OUTER_OUTCOMES__ AS o FROM markets
), lines AS (
  SELECT *, __OUTER_COMPETITORS__ AS cp FROM outcomes
)
SELECT payload_id, fetched_at, p->>'id' AS path_id, p->>'link' AS path_link, p->>'description' AS path_description,
       p->>'sportCode' AS path_sportCode, e->>'id' AS events_id, e->>'description' AS events_description,
       e->>'type' AS events_type, __LIVE__ AS events_live, __AWAY_FIRST__ AS events_awayTeamFirst,
       epoch_ms(__START__) AS events_startTime,
       cp->>'id' AS competitors_id, cp->>'name' AS competitors_name, __HOME__ AS competitors_home,
       g->>'id' AS displayGroups_id, g->>'description' AS displayGroups_description,
       m->>'key' AS markets_key, m->>'description' AS markets_description,
       m->'period'->>'description' AS period_description, m->'period'->>'abbreviation' AS period_abbreviation,
       o->>'id' AS outcomes_id, o->>'description' AS outcomes_description, o->>'type' AS outcomes_type,
       o->>'competitorId' AS outcomes_competitorId, o->'price'->>'id' AS price_id,
       o->'price'->>'handicap' AS price_handicap, o->'price'->>'american' AS price_american,
       o->'price'->>'decimal' AS price_decimal
FROM lines
"""
    .replace("__OUTER_COUPONS__", _sql_outer("body"))
    .replace("__OUTER_EVENTS__", _sql_outer("c->'events'"))
    .replace("__OUTER_GROUPS__", _sql_outer("e->'displayGroups'"))
    .replace("__OUTER_MARKETS__", _sql_outer("g->'markets'"))
    .replace("__OUTER_OUTCOMES__", _sql_outer("m->'outcomes'"))
    .replace("__OUTER_COMPETITORS__", _sql_outer("e->'competitors'"))
    .replace("__LIVE__", _sql_typed("e", "$.live", "'BOOLEAN'", "BOOLEAN"))
    .replace("__AWAY_FIRST__", _sql_typed("e", "$.awayTeamFirst", "'BOOLEAN'", "BOOLEAN"))
    .replace("__START__", _sql_typed("e", "$.startTime", "'BIGINT', 'UBIGINT'", "BIGINT"))
    .replace("__HOME__", _sql_typed("cp", "$.home", "'BOOLEAN'", "BOOLEAN"))
)

# DuckDB statement of the event history over ``odds_polls``: complete
# pre-game league events that list a competitor, with the canonical
# ``away @ home`` text; each key keeps the rows of its first poll.  Used to
# check :func:`odds_events`.
ODDS_EVENTS_SQL = (
    """
WITH polls AS (
  SELECT DISTINCT payload_id, fetched_at, body FROM odds_polls WHERE json_valid(body) AND json_type(body) = 'ARRAY'
), coupons AS (
  SELECT fetched_at, unnest(CAST(body AS JSON[])) AS c FROM polls
), events AS (
  SELECT fetched_at, c->'path'->0 AS p, unnest(CAST(c->'events' AS JSON[])) AS e FROM coupons
  WHERE (c->'path'->0->>'description') = '__LEAGUE__'
), games AS (
  SELECT * FROM events WHERE (e->>'type') = '__EVENT_TYPE__' AND json_extract(e, '$.live') = 'false'::JSON
), listed AS (
  SELECT *, unnest(CAST(e->'competitors' AS JSON[])) AS cp FROM games
), named AS (
  SELECT p->>'id' AS path_id, p->>'link' AS path_link, p->>'description' AS path_description,
         p->>'sportCode' AS path_sportCode, e->>'id' AS event_id, epoch_ms(__START__) AS event_startTime,
         e->>'description' AS event_description, __AWAY_FIRST__ AS event_awayTeamFirst, fetched_at
  FROM listed WHERE (cp->>'id') IS NOT NULL
), complete AS (
  SELECT *, string_split(event_description, '@') AS parts FROM named
  WHERE path_id IS NOT NULL AND path_link IS NOT NULL AND path_description IS NOT NULL
    AND path_sportCode IS NOT NULL AND event_id IS NOT NULL AND event_startTime IS NOT NULL
    AND event_description IS NOT NULL AND event_awayTeamFirst IS NOT NULL
), versions AS (
  SELECT path_id, path_link, path_description, path_sportCode, event_id, event_startTime, event_description,
         event_awayTeamFirst,
         CASE WHEN event_awayTeamFirst THEN __FIRST__ || ' @ ' || __LAST__
              ELSE __LAST__ || ' @ ' || __FIRST__ END AS normalized_event_description,
         min(fetched_at) AS timestamp
  FROM complete GROUP BY ALL
)
SELECT * FROM versions QUALIFY timestamp = min(timestamp) OVER (PARTITION BY path_link, event_id)
"""
    .replace("__LEAGUE__", LEAGUE)
    .replace("__EVENT_TYPE__", EVENT_TYPE)
    .replace("__START__", _sql_typed("e", "$.startTime", "'BIGINT', 'UBIGINT'", "BIGINT"))
    .replace("__AWAY_FIRST__", _sql_typed("e", "$.awayTeamFirst", "'BOOLEAN'", "BOOLEAN"))
    .replace("__FIRST__", _sql_strip_rank("parts[1]"))
    .replace("__LAST__", _sql_strip_rank("parts[-1]"))
)

# DuckDB statement of the rejected coupons over ``odds_polls``: a NULL body is
# missing; a body that is not a complete JSON array is unparseable.  One row
# per payload.  Used to check :func:`rejected_payloads`.
ODDS_REJECTED_PAYLOADS_SQL = r"""
SELECT DISTINCT payload_id, unit, fetched_at, CASE WHEN body IS NULL THEN 'missing' ELSE 'unparseable' END AS reason
FROM odds_polls
WHERE body IS NULL OR NOT coalesce(regexp_matches(body, '^\s*\[') AND json_valid(body), false)
"""

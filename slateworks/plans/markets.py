"""Market reports over the sportsbook archive: feed coverage and daily line movement.

Coverage answers "what did the feed give us per league and day": polls,
rejected polls, distinct events and distinct outcomes.  Each poll is parsed
once with a schema that keeps only ids; its event and outcome ids are
gathered inside the row with array functions, tagged, and exploded into one
``(league, day, kind, id)`` stream.  One map-side-combined distinct and one
grouped count finish the job, so a hot league or day never lands in one
task and no id list is ever collected.

Daily movement summarises the price-change history per outcome and business
day: the first and last recorded price of the day and the number of polls
that moved the price.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slateworks.functions.text import finite_number
from slateworks.functions.time import business_date
from slateworks.plans.odds import CHANGE_IDENTITY, EVENT_TYPE, ODDS_PRICE_CHANGES_SQL
from slateworks.sources.landing import distinct_payloads, parse_json, parse_status

# Only the ids of a coupon: events, and outcomes under groups and markets.
COVERAGE_SCHEMA = (
    "array<struct<events:array<struct<id:string, displayGroups:array<struct<"
    "markets:array<struct<outcomes:array<struct<id:string>>>>>>>>>>"
)
COVERAGE_COLUMNS = ["league_link", "day", "polls", "rejected_polls", "rejected_share", "events", "outcomes"]
MOVEMENT_COLUMNS = [
    *CHANGE_IDENTITY, "day", "first_change_at", "last_change_at",
    "opening_decimal", "opening_handicap", "closing_decimal", "closing_handicap", "price_moves",
]

#: Only what the margins need of a coupon.
MARGIN_SCHEMA = (
    "array<struct<path:array<struct<link:string>>, events:array<struct<type:string, live:boolean, displayGroups:array<struct<"
    "markets:array<struct<key:string, period:struct<description:string>, "
    "outcomes:array<struct<type:string, price:struct<decimal:string>>>>>>>>>>>"
)

# Kinds of ids counted per league and day.
POLL, REJECTED, EVENT, OUTCOME = "poll", "rejected", "event", "outcome"


def _flat(arr: Column, fn: Callable[[Column], Column]) -> Column:
    """``flatten(transform(arr, fn))``, skipping elements whose list is NULL."""
    return F.flatten(F.filter(F.transform(arr, fn), lambda a: a.isNotNull()))


def _tagged(kind: str, ids: Column) -> Column:
    return F.transform(ids, lambda i: F.struct(F.lit(kind).alias("kind"), i.alias("id")))


def market_margins(polls: DataFrame) -> DataFrame:
    """The book sum of pre-game markets per league, market, period and business day of the poll.

    A market's book sum is the sum of 1 / decimal price over its outcomes; what
    exceeds 1 is the sportsbook's margin.  A market is priced if it has two
    outcomes or more, each of another type and with a price above 1.  Sums are
    taken inside the row, so only one row per market is grouped.
    """
    coupons = parse_json(distinct_payloads(polls), MARGIN_SCHEMA, array=True).select("fetched_at", F.explode("doc").alias("c"))
    events = coupons.select("fetched_at", F.get("c.path", F.lit(0))["link"].alias("path_link"), F.explode("c.events").alias("e"))
    groups = events.where((F.col("e.live") == F.lit(False)) & (F.col("e.type") == EVENT_TYPE)).select(
        "fetched_at", "path_link", F.explode("e.displayGroups").alias("g")
    )
    markets = groups.select("fetched_at", "path_link", F.explode("g.markets").alias("m")).where(F.col("m").isNotNull())
    outcomes = F.col("m.outcomes")
    prices = F.transform(outcomes, lambda o: finite_number(o["price"]["decimal"]))
    types = F.array_distinct(F.array_compact(F.transform(outcomes, lambda o: o["type"])))
    good = (F.size(outcomes) >= 2) & (F.size(types) == F.size(outcomes)) & F.forall(prices, lambda p: F.coalesce(p > 1, F.lit(False)))
    book = F.aggregate(prices, F.lit(0.0), lambda total, price: total + 1 / price)
    rows = markets.select(
        "path_link",
        F.col("m.key").alias("market_key"),
        F.col("m.period.description").alias("period_description"),
        business_date("fetched_at").alias("poll_date"),
        F.when(good, book).alias("book_sum"),
    )
    return rows.groupBy("path_link", "market_key", "period_description", "poll_date").agg(
        F.count(F.lit(1)).alias("markets"),
        F.count_if(F.col("book_sum").isNull()).alias("unpriced"),
        F.avg("book_sum").alias("mean_book_sum"),
        F.min("book_sum").alias("min_book_sum"),
        F.max("book_sum").alias("max_book_sum"),
    )


def league_odds_coverage(polls: DataFrame) -> DataFrame:
    """Per league link asked for (``unit``) and business day of the poll: the
    polls seen, how many were rejected (NULL or unparseable body) and their
    share, and the distinct event and outcome ids the valid polls listed.

    Landed copies of a poll count once, because every count is over distinct
    ids.
    """
    parsed = parse_json(polls, COVERAGE_SCHEMA, array=True)
    doc = F.col("doc")
    events = _flat(doc, lambda c: c["events"])
    groups = _flat(events, lambda e: e["displayGroups"])
    markets = _flat(groups, lambda g: g["markets"])
    outcome_ids = _flat(markets, lambda m: m["outcomes"]["id"])
    poll_id = F.array(F.col("payload_id"))
    rejected = parse_status().isNotNull()
    tags = F.concat(
        _tagged(POLL, poll_id),
        _tagged(REJECTED, F.filter(poll_id, lambda _: rejected)),
        _tagged(EVENT, F.coalesce(events["id"], F.array().cast("array<string>"))),
        _tagged(OUTCOME, F.coalesce(outcome_ids, F.array().cast("array<string>"))),
    )
    ids = parsed.select(
        F.col("unit").alias("league_link"),
        business_date("fetched_at").alias("day"),
        F.inline(tags),
    ).where(F.col("id").isNotNull())
    counts = ids.distinct().groupBy("league_link", "day").agg(
        *[F.count_if(F.col("kind") == k).alias(name) for k, name in
          ((POLL, "polls"), (REJECTED, "rejected_polls"), (EVENT, "events"), (OUTCOME, "outcomes"))]
    )
    share = F.try_divide(F.col("rejected_polls").cast("double"), F.col("polls"))
    return counts.withColumn("rejected_share", share).select(*COVERAGE_COLUMNS)


def line_movement_by_day(changes: DataFrame) -> DataFrame:
    """Per outcome identity and business day of the change rows: the first and
    last recorded price of the day and ``price_moves``, the number of polls
    that day at which the price changed.

    ``changes`` is the price-change history (one row set per outcome at its
    first poll and at every poll that moved it).  The identity's first
    listing is not a move.  Several rows at one poll are ordered by their
    prices, so opening and closing are deterministic.  One grouped aggregate
    per identity and day, then a window per identity over those (few) daily
    rows to find the first listing.
    """
    price = F.struct(
        F.col("timestamp"), *[F.col(c) for c in ("price_decimal", "price_handicap", "price_american", "price_id")]
    )
    daily = changes.groupBy(*CHANGE_IDENTITY, business_date("timestamp").alias("day")).agg(
        F.min(price).alias("_open"),
        F.max(price).alias("_close"),
        F.count_distinct("timestamp").alias("_polls"),
    )
    listed = F.min(F.col("_open")["timestamp"]).over(Window.partitionBy(*CHANGE_IDENTITY))
    first_day = (F.col("_open")["timestamp"] == listed).cast("int")
    return daily.select(
        *CHANGE_IDENTITY,
        "day",
        F.col("_open")["timestamp"].alias("first_change_at"),
        F.col("_close")["timestamp"].alias("last_change_at"),
        F.col("_open")["price_decimal"].alias("opening_decimal"),
        F.col("_open")["price_handicap"].alias("opening_handicap"),
        F.col("_close")["price_decimal"].alias("closing_decimal"),
        F.col("_close")["price_handicap"].alias("closing_handicap"),
        (F.col("_polls") - first_day).alias("price_moves"),
    )



# DuckDB statement of the feed coverage over ``odds_polls``: a poll is
# rejected when its body is NULL, does not start as a JSON array or is not
# valid JSON; used to check :func:`league_odds_coverage`.
LEAGUE_ODDS_COVERAGE_SQL = r"""
WITH polls AS (
  SELECT unit AS league_link, CAST(fetched_at - INTERVAL 5 HOUR AS DATE) AS day, payload_id, body,
         coalesce(regexp_matches(body, '^\s*\[') AND json_valid(body), false) AS ok
  FROM odds_polls
), ids AS (
  SELECT league_link, day, 'poll' AS kind, payload_id AS id FROM polls
  UNION ALL
  SELECT league_link, day, 'rejected', payload_id FROM polls WHERE NOT ok
  UNION ALL
  SELECT league_link, day, 'event', unnest(json_extract_string(body, '$[*].events[*].id')) FROM polls WHERE ok
  UNION ALL
  SELECT league_link, day, 'outcome',
         unnest(json_extract_string(body, '$[*].events[*].displayGroups[*].markets[*].outcomes[*].id'))
  FROM polls WHERE ok
), counts AS (
  SELECT league_link, day,
         count(DISTINCT id) FILTER (WHERE kind = 'poll') AS polls,
         count(DISTINCT id) FILTER (WHERE kind = 'rejected') AS rejected_polls,
         count(DISTINCT id) FILTER (WHERE kind = 'event') AS events,
         count(DISTINCT id) FILTER (WHERE kind = 'outcome') AS outcomes
  FROM ids GROUP BY league_link, day
)
SELECT league_link, day, polls, rejected_polls, CAST(rejected_polls AS DOUBLE) / polls AS rejected_share,
       events, outcomes
FROM counts
"""

_SQL_IDENTITY = ", ".join(CHANGE_IDENTITY)
_SQL_PRICE_ORDER = "price_decimal {d}, price_handicap {d}, price_american {d}, price_id {d}"

# DuckDB statement of the daily movement over the price-change statement:
# opening and closing rows by time, then prices (NULL first, as in a struct
# minimum); used to check :func:`line_movement_by_day`.
LINE_MOVEMENT_BY_DAY_SQL = (
    "WITH changes AS (" + ODDS_PRICE_CHANGES_SQL + """), dated AS (
  SELECT *, CAST(timestamp - INTERVAL 5 HOUR AS DATE) AS day,
         row_number() OVER (PARTITION BY __ID__, CAST(timestamp - INTERVAL 5 HOUR AS DATE)
                            ORDER BY timestamp, __ASC__) AS open_rn,
         row_number() OVER (PARTITION BY __ID__, CAST(timestamp - INTERVAL 5 HOUR AS DATE)
                            ORDER BY timestamp DESC, __DESC__) AS close_rn,
         min(timestamp) OVER (PARTITION BY __ID__) AS listed_at
  FROM changes
)
SELECT __ID__, day,
       min(timestamp) AS first_change_at, max(timestamp) AS last_change_at,
       max(price_decimal) FILTER (WHERE open_rn = 1) AS opening_decimal,
       max(price_handicap) FILTER (WHERE open_rn = 1) AS opening_handicap,
       max(price_decimal) FILTER (WHERE close_rn = 1) AS closing_decimal,
       max(price_handicap) FILTER (WHERE close_rn = 1) AS closing_handicap,
       count(DISTINCT timestamp) - CAST(min(timestamp) = min(listed_at) AS INTEGER) AS price_moves
FROM dated
GROUP BY __ID__, day
"""
    .replace("__ID__", _SQL_IDENTITY)
    .replace("__ASC__", _SQL_PRICE_ORDER.format(d="ASC NULLS FIRST"))
    .replace("__DESC__", _SQL_PRICE_ORDER.format(d="DESC NULLS LAST"))
)

"""Default parse schemas of the landed feeds (Spark DDL).

Each schema names only the fields that the tables use, so ``from_json``
skips the rest of every document without building it.  A caller may pass a
wider schema; the flatteners read ``df.schema`` and keep working.

Ids are parsed as strings: a JSON number read into a string field becomes its
digits, and text ids keep their leading zeros.
"""

from __future__ import annotations

# The columns every landed document table shares.
LANDED_COLUMNS = ("payload_id", "unit", "fetched_at", "landed_at", "body")

_PRICE = "struct<id:string, handicap:string, american:string, decimal:string>"
_OUTCOME = f"struct<id:string, description:string, type:string, competitorId:string, price:{_PRICE}>"
_MARKET = (
    "struct<key:string, description:string, "
    f"period:struct<description:string, abbreviation:string>, outcomes:array<{_OUTCOME}>>"
)
_GROUP = f"struct<id:string, description:string, markets:array<{_MARKET}>>"
_COMPETITOR = "struct<id:string, name:string, home:boolean>"
_PATH = "struct<id:string, link:string, description:string, sportCode:string>"
_EVENT_SCALARS = "id:string, description:string, type:string, live:boolean, awayTeamFirst:boolean, startTime:bigint"

# A sportsbook coupon: an array of {path, events}, events holding competitors
# and displayGroups > markets > outcomes > price.
COUPON_SCHEMA = (
    f"array<struct<path:array<{_PATH}>, events:array<struct<{_EVENT_SCALARS}, "
    f"competitors:array<{_COMPETITOR}>, displayGroups:array<{_GROUP}>>>>>"
)

# The same coupon without markets: enough for events and competitors, and much
# cheaper to parse because the market subtrees are skipped.
COUPON_EVENTS_SCHEMA = (
    f"array<struct<path:array<{_PATH}>, events:array<struct<{_EVENT_SCALARS}, "
    f"competitors:array<{_COMPETITOR}>>>>>"
)

_SCHEDULE_TEAM = "struct<teamId:string, teamName:string, teamCity:string, teamTricode:string, teamSlug:string>"
SCHEDULE_SCHEMA = (
    "struct<leagueSchedule:struct<gameDates:array<struct<gameDate:string, games:array<struct<"
    "gameId:string, gameCode:string, gameStatus:bigint, "
    f"homeTeam:{_SCHEDULE_TEAM}, awayTeam:{_SCHEDULE_TEAM}>>>>>>"
)

_SCOREBOARD_TEAM = "struct<teamId:string, teamName:string, teamCity:string, teamTricode:string, score:bigint>"
SCOREBOARD_SCHEMA = (
    "struct<scoreboard:struct<gameDate:string, games:array<struct<gameId:string, gameStatus:bigint, "
    f"homeTeam:{_SCOREBOARD_TEAM}, awayTeam:{_SCOREBOARD_TEAM}>>>>"
)

ROSTER_SCHEMA = (
    "struct<t:struct<tid:string, ta:string, tn:string, tc:string, pl:array<struct<"
    "fn:string, ln:string, pid:string, num:string, pos:string, dob:string, ht:string, wt:string, "
    "y:string, twc:int, hcc:string>>>>"
)

SLATE_SCHEMA = (
    "struct<draftGroups:array<struct<draftGroupId:string, sportId:string, startTimeSuffix:string, "
    "startTimeType:string, minStartTime:string, maxStartTime:string, "
    "contestType:struct<contestTypeId:string, sport:string>, games:array<struct<gameId:string>>>>>"
)

_SALARY_TEAM = "struct<teamId:string, teamName:string>"
SALARY_SCHEMA = (
    "struct<draftables:array<struct<draftableId:string, firstName:string, lastName:string, "
    "displayName:string, shortName:string, playerId:string, position:string, teamId:string, "
    "status:string, salary:bigint, rosterSlotId:bigint, "
    "competition:struct<competitionId:string, name:string, startTime:string>>>, "
    "competitions:array<struct<competitionId:string, name:string, startTime:string, sport:string, "
    f"homeTeam:{_SALARY_TEAM}, awayTeam:{_SALARY_TEAM}>>>"
)

PROJECTION_SCHEMA = (
    "struct<data:array<struct<id:string, name:string, number:string, leagueId:string, "
    "position:struct<id:string, title:string>, team:struct<id:string, abbreviation:string, title:string>, "
    "projection:map<string, struct<leagueId:string, teamId:string, playerId:string, "
    "statistic:struct<valueId:string, title:string>, "
    "summary:struct<calculated:double, manualSS:double, manualH2H:double, manualOU:double, "
    "manualInPlay:double>>>>>>"
)

# Landed-table schemas, used when a table is read as a stream.
ODDS_POLLS_TABLE = "payload_id string, unit string, fetched_at timestamp, landed_at timestamp, body string"
SALARY_DOCS_TABLE = "payload_id string, unit string, fetched_at timestamp, body string"

# Stored odds history tables, without their partition columns.  Reading with a
# schema also works for a table that has no rows, and so no files, yet.
HISTORY_SCHEMAS = {
    "competitors": "path_link string, competitor_id string, competitor_name string, timestamp timestamp",
    "events": (
        "path_id string, path_link string, path_description string, path_sportCode string, event_id string, "
        "event_startTime timestamp, event_description string, event_awayTeamFirst boolean, "
        "normalized_event_description string, timestamp timestamp"
    ),
    "event_competitors": "event_id string, competitor_id string, competitor_home boolean, path_link string, timestamp timestamp",
    "outcomes": (
        "path_id string, path_link string, event_id string, competitor_id string, displayGroup_id string, "
        "displayGroup_description string, market_key string, market_description string, period_description string, "
        "period_abbreviation string, outcome_id string, outcome_description string, outcome_type string, "
        "price_id string, price_handicap string, price_american string, price_decimal string, "
        "team_total_flag boolean, market_competitor_detail string, timestamp timestamp"
    ),
}

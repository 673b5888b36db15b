"""Made-up schedule, roster and page documents for the tests."""

from __future__ import annotations

import json

DOCS = "payload_id string, unit string, fetched_at timestamp, body string"
PAGES = "page_id string, unit string, fetched_at timestamp, html string"


def team(ident, tricode):
    return {"teamId": ident, "teamName": "Owls", "teamCity": tricode.title(), "teamTricode": tricode, "teamSlug": "owls"}


def schedule_doc(*games):
    """A made-up schedule of (game id, date) pairs, all between the same two teams."""
    dates = [
        {"gameDate": f"{date} 00:00:00", "games": [{"gameId": g, "homeTeam": team("1", "ELM"), "awayTeam": team("2", "OAK")}]}
        for g, date in games
    ]
    return json.dumps({"leagueSchedule": {"gameDates": dates}})


def roster_doc(ident, tricode, *players):
    listed = [{"pid": pid, "fn": first, "ln": last} for pid, first, last in players]
    return json.dumps({"t": {"tid": ident, "ta": tricode, "tn": "Owls", "tc": tricode.title(), "pl": listed}})


def table(*rows):
    return "<table>" + "".join("<tr>" + "".join(f"<td>{c}</td>" for c in row) + "</tr>" for row in rows) + "</table>"

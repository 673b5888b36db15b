"""Made-up sportsbook coupons for the tests (teams, ids and prices are invented)."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

T0 = datetime(2021, 1, 15, 12, 0, tzinfo=timezone.utc)
POLL_SCHEMA = "payload_id string, unit string, fetched_at timestamp, landed_at timestamp, body string"


def worked_coupon() -> list:
    """One league coupon: a game event with two competitors and a childless futures event."""
    return [
        {
            "path": [
                {"id": "p1", "link": "/hoops/pro", "description": "NBA", "sportCode": "BASK"},
                {"id": "p0", "link": "/hoops", "description": "Basketball", "sportCode": "BASK"},
            ],
            "events": [
                {
                    "id": "900", "description": "Bay Owls (#3) @ Hill Foxes", "type": "GAMEEVENT", "live": False,
                    "awayTeamFirst": True, "startTime": 1610757000000, "notes": "extra field",
                    "competitors": [
                        {"id": "900-11", "name": "Hill Foxes", "home": True},
                        {"id": "900-22", "name": "Bay Owls (#3)", "home": False},
                    ],
                    "displayGroups": [
                        {"id": "100-97", "description": "Game Lines", "markets": [
                            {"key": "2W-12", "description": "Moneyline", "period": {"description": "Game"}, "outcomes": [
                                {"id": "o1", "description": "Hill Foxes", "type": "H", "price": {"id": "a", "decimal": "1.50"}},
                                {"id": "o2", "description": "Bay Owls (#3)", "type": "A", "price": {"id": "b", "decimal": "2.70"}},
                            ]},
                            {"key": "2W-OU", "description": "Total", "period": {"description": "Game"}, "outcomes": [
                                {"id": "o3", "description": "Over", "type": "O",
                                 "price": {"id": "c", "decimal": "2.00", "american": "EVEN", "handicap": "220.5"}},
                                {"id": "o4", "description": "Under", "type": "U",
                                 "price": {"id": "d", "decimal": "1.83", "handicap": "220.5"}},
                            ]},
                            {"key": "2W-HCAP", "description": "Point Spread", "period": {"description": "Game"}, "outcomes": []},
                        ]},
                        {"id": "100-86", "description": "Alternate Lines", "markets": [
                            {"key": "2W-OU", "description": "Total Points O/U - Hill Foxes", "period": {"description": "Game"},
                             "outcomes": [{"id": "o5", "description": "Over", "type": "O", "competitorId": "900-11",
                                           "price": {"id": "e", "decimal": "1.87", "handicap": "112.5"}}]},
                            {"key": "2W-HCAP", "description": "Point Spread", "period": {"description": "Game"},
                             "outcomes": [{"id": "o6", "description": "Hill Foxes", "type": "H",
                                           "price": {"id": "f", "decimal": "3.00", "handicap": "-12.5"}}]},
                        ]},
                    ],
                },
                {"id": "901", "description": "Season winner", "type": "RANKEVENT", "live": False,
                 "competitors": [], "displayGroups": []},
            ],
        }
    ]


def price_coupon(decimal, handicap, price_id="p", event="700", league="NBA") -> list:
    """A coupon with a single moneyline outcome at the given price."""
    return [
        {
            "path": [{"id": "1", "link": "/hoops/pro", "description": league, "sportCode": "BASK"}],
            "events": [
                {
                    "id": event, "description": "A @ B", "type": "GAMEEVENT", "live": False, "awayTeamFirst": True,
                    "startTime": 1610757000000,
                    "competitors": [{"id": f"{event}-1", "name": "B", "home": True}],
                    "displayGroups": [{"id": "100-97", "description": "Game Lines", "markets": [
                        {"key": "2W-12", "description": "Moneyline", "period": {"description": "Game"}, "outcomes": [
                            {"id": "o", "description": "B", "type": "H",
                             "price": {"id": price_id, "decimal": decimal, "handicap": handicap}},
                        ]},
                    ]}],
                }
            ],
        }
    ]


def poll(i: int, body, minutes: int | None = None, late_minutes: int = 0, unit: str = "/hoops/pro"):
    """A landed poll row: ``body`` may be a coupon (serialised here) or raw text."""
    fetched = T0 + timedelta(minutes=i if minutes is None else minutes)
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return (f"poll-{i}", unit, fetched, fetched + timedelta(minutes=late_minutes), text)

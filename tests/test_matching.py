"""Two-tier name cascade and depth-chart matching on made-up players."""

from __future__ import annotations

from slateworks.plans import fantasy, rosters

ROSTER = "pid string, fn string, ln string, teamId string, pos string"
CANDIDATES = (
    "firstName string, lastName string, displayName string, shortName string, playerId string, "
    "position string, teamId string, status string, salary bigint"
)
XREF = "league_team_id string, book_team_id string, fantasy_team_id string"


def cand(first, last, short, pid, team="300", salary=5000):
    return (first, last, f"{first} {last}", short, pid, "G", team, "None", salary)


def test_cascade_statuses(spark):
    # Made-up roster and salary names.
    roster = spark.createDataFrame(
        [
            ("1", "D'Arcy", "Vale III", "T1", "G"),
            ("2", "Nicolas", "Reed", "T1", "F"),
            ("3", "Jo", "Marsh", "T1", "F"),
            ("4", "Tam", "Brook Jr.", "T1", "C"),
            ("5", "Luka", "Perić", "T1", "G"),
            ("6", "Ash", "Stone", "T1", "G"),
            ("7", "Pat", "Nobody", "T2", "G"),
        ],
        ROSTER,
    )
    candidates = spark.createDataFrame(
        [
            cand("DArcy", "Vale", "D. Vale", "d1"),
            cand("Nic", "Reed", "N. Reed", "d2"),
            cand("Jon", "Marsh", "J. Marsh", "d3"),
            cand("Jay", "Marsh", "J. Marsh", "d4"),
            cand("Tam", "Brook", "T. Brook", "d5"),
            cand("Luka", "Peric", "L. Peric", "d6"),
            cand("Ash", "Stone", "A. Stone", "d7", team="999"),
        ],
        CANDIDATES,
    )
    xref = spark.createDataFrame([("T1", "b1", "300"), ("T2", "b2", None)], XREF)
    out = {r["pid"]: (r["match_status"], r["dk_playerId"]) for r in fantasy.player_match(roster, xref, candidates).collect()}
    assert out == {
        "1": ("full", "d1"),
        "2": ("short", "d2"),
        "3": ("ambiguous", None),
        "4": ("none", None),
        "5": ("none", None),
        "6": ("none", None),
    }


def test_cascade_keeps_left_row_count(spark):
    roster = spark.createDataFrame([("1", "Jo", "Marsh", "T1", "F"), ("1", "Jo", "Marsh", "T1", "F")], ROSTER)
    candidates = spark.createDataFrame([cand("Jo", "Marsh", "J. Marsh", "d1")] * 3, CANDIDATES)
    xref = spark.createDataFrame([("T1", "b1", "300")], XREF)
    out = fantasy.player_match(roster, xref, candidates).collect()
    assert len(out) == 2 and {r["match_status"] for r in out} == {"ambiguous"}


def test_depth_slots_match_initial_and_last_name(spark):
    slots = spark.createDataFrame(
        [
            ("Amberfield", "PG", 1, "A. Stone"),
            ("Amberfield", "SG", 2, "A. Stone"),
            ("Port Calder Comets", "C", 1, "T. Whitlock"),
            ("Nowhere", "C", 1, "T. Whitlock"),
        ],
        "team_label string, position string, depth int, player string",
    )
    # Made-up roster rows: two teammates share an initial and last name.
    roster = spark.createDataFrame(
        [
            ("p1", "Ash", "Stone", "AMF", "Amberfield", "Foxes"),
            ("p2", "Avery", "Stone", "AMF", "Amberfield", "Foxes"),
            ("p3", "Theo", "Whitlock", "POC", "Port Calder", "Comets"),
            ("p4", "Tim", "Whitlock", "POT", "Port Calder", "Titans"),
        ],
        "pid string, fn string, ln string, teamTricode string, teamCity string, teamName string",
    )
    got = sorted((r["position"], r["pid"]) for r in rosters.match_depth_slots(slots, roster).collect())
    assert got == [("C", "p3"), ("PG", "p1"), ("PG", "p2"), ("SG", "p1"), ("SG", "p2")]

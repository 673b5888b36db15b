"""Best fantasy lineups under the salary cap, as they could have been picked at the time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import product
from math import gcd

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slateworks.functions.time import business_date
from slateworks.operators.history import first_per_key
from slateworks.plans.projections import POINT_KEYS, POINTS_TYPE, SCORING_LEAGUE, VALUE_SPORT, stat_points

CAP = 50_000
#: Players per position, and the positions of which one more is picked.
SLOTS = {"QB": 1, "RB": 2, "WR": 3, "TE": 1}
EXTRA = ("RB", "WR", "TE")
LINEUP_TYPE = f"payload_id string, fetched_at timestamp, players array<string>, total_salary long, points {POINTS_TYPE}"


def points_on_lists(lists: DataFrame, docs: DataFrame, projections: DataFrame) -> DataFrame:
    """Fantasy points per player for every list, from each team's newest projection fetch at the time of the list.

    ``lists`` has ``list_id, listed_at``.  A fetch holds from its time until the
    team's next one.  Lists meet the fetches that held on their day and keep
    those that held at their moment.
    """
    order = Window.partitionBy("unit").orderBy("fetched_at", "payload_id")
    fetches = docs.select("unit", "payload_id", "fetched_at", F.lead("fetched_at").over(order).alias("until"))
    last = lists.agg(F.max("listed_at")).first()[0]
    end = F.coalesce("until", F.greatest("fetched_at", F.lit(last)))
    fetches = fetches.withColumn("day", F.explode(F.sequence(business_date("fetched_at"), business_date(end))))
    held = (F.col("fetched_at") <= F.col("listed_at")) & (F.col("until").isNull() | (F.col("listed_at") < F.col("until")))
    known = lists.withColumn("day", business_date("listed_at")).join(fetches, "day").where(held).select("list_id", "payload_id")
    scored = stat_points(projections.where(F.col("leagueId") == SCORING_LEAGUE))
    per_fetch = scored.groupBy("payload_id", *POINT_KEYS).agg(F.sum("stat_points").alias("points"))
    return known.join(per_fetch, "payload_id").groupBy("list_id", *POINT_KEYS).agg(F.sum("points").cast(POINTS_TYPE).alias("points"))


def best_lineup(players: Sequence[tuple], cap: int = CAP, slots: Mapping[str, int] = SLOTS, extra: Sequence[str] = EXTRA) -> tuple | None:
    """Names, cost and points of a lineup with the most points, or None if none fills every slot.

    ``players`` are ``(name, position, salary, points)`` with whole points.  The
    best total is kept for every number of players per position and every cost;
    entries of one name are tried side by side, so a name is used once at most.
    """
    positions = list(slots)
    by_name: dict[str, set] = {}
    for name, position, salary, points in players:
        if position in slots and 0 <= salary <= cap:
            by_name.setdefault(name, set()).add((positions.index(position), salary, points))
    unit = gcd(cap, *(salary for entries in by_name.values() for _, salary, _ in entries)) or 1
    most = [slots[p] + (p in extra) for p in positions]
    counts = [c for c in product(*(range(m + 1) for m in most)) if sum(n > slots[p] for n, p in zip(c, positions)) <= 1]
    place = {c: i for i, c in enumerate(counts)}
    nothing = np.iinfo(np.int64).min // 2
    best = np.full((len(counts), cap // unit + 1), nothing)
    best[place[(0,) * len(positions)], 0] = 0
    choices = []
    for name, entries in sorted(by_name.items()):
        before, chosen = best.copy(), {}
        for position, salary, points in sorted(entries):
            step = salary // unit
            for count, row in place.items():
                less = place.get(tuple(n - (i == position) for i, n in enumerate(count)))
                if less is None:
                    continue
                total = before[less, : best.shape[1] - step] + points
                better = total > best[row, step:]
                if better.any() and total.max() > nothing // 2:
                    best[row, step:][better] = total[better]
                    for _, taken in chosen.get(row, ()):
                        taken[step:] &= ~better
                    chosen.setdefault(row, []).append(((less, step), np.concatenate([np.zeros(step, bool), better])))
        choices.append((name, {row: [(move, np.packbits(taken)) for move, taken in moves] for row, moves in chosen.items()}))
    full = [place[c] for c in counts if sum(c) == sum(slots.values()) + 1 and all(n >= slots[p] for n, p in zip(c, positions))]
    row, cost = max(((row, int(best[row].argmax())) for row in full), key=lambda at: best[at])
    points, total = int(best[row, cost]), cost * unit
    if points < nothing // 2:
        return None
    names = []
    for name, moves in reversed(choices):
        for (less, step), taken in moves.get(row, ()):
            if taken[cost // 8] >> (7 - cost % 8) & 1:
                names.append(name)
                row, cost = less, cost - step
                break
    return names[::-1], total, points


def _lineup_of(players: pd.DataFrame, cap: int) -> pd.DataFrame:
    scale = 10_000  # points have four decimals
    rows = [(p.name_, p.position_title, int(p.salary), int(p.points * scale)) for p in players.itertuples()]
    found = best_lineup(rows, cap)
    out = []
    if found:
        names, total, points = found
        out.append((players["list_id"].iloc[0], players["listed_at"].iloc[0], names, total, Decimal(points) / scale))
    return pd.DataFrame(out, columns=["payload_id", "fetched_at", "players", "total_salary", "points"])


def optimal_lineups(salary_rows: DataFrame, projection_docs: DataFrame, projections: DataFrame, cap: int = CAP) -> DataFrame:
    """For every football salary list, a lineup with the most projected points that costs at most ``cap``.

    Only projections fetched by the time of the list count.  A player's salary is
    that of the first entry with the name.  Lists that allow no lineup are left
    out.  Each list's players, a slate's at most, are solved in one group.
    """
    rows = salary_rows.where((F.col("sport") == VALUE_SPORT) & F.col("displayName").isNotNull())
    rows = rows.select(F.col("payload_id").alias("list_id"), F.col("fetched_at").alias("listed_at"), F.col("displayName").alias("name"), "salary", "list_pos")
    entries = first_per_key(rows, ["list_id", "name"], [F.col("list_pos").asc()]).where(F.col("salary").isNotNull())
    points = points_on_lists(entries.select("list_id", "listed_at").distinct(), projection_docs, projections)
    candidates = points.join(entries, ["list_id", "name"]).select("list_id", "listed_at", F.col("name").alias("name_"), "position_title", "salary", "points")
    return candidates.groupBy("list_id").applyInPandas(lambda players: _lineup_of(players, cap), LINEUP_TYPE)

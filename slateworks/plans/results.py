"""Settlement of closing lines against final scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slateworks.operators.history import latest_per_key

FINAL = 3  # gameStatus of a finished game
LINE_KEY = ["gameId", "event_id", "market", "side"]
RESULT_COLUMNS = [*LINE_KEY, "priced_at", "odds", "handicap", "home_score", "away_score", "result", "profit"]


def final_scores(games: DataFrame) -> DataFrame:
    """``gameId, home_score, away_score`` of the last scoreboard that shows a game as finished.

    Running scores never count; a later correction of a final score does.
    """
    done = games.where((F.col("gameStatus") == FINAL) & F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    newest = F.max(F.struct("fetched_at", "payload_id", "home_score", "away_score")).alias("last")
    return done.groupBy("gameId").agg(newest).select("gameId", "last.home_score", "last.away_score")


def _margin() -> Column:
    """By how much a line wins; negative if it loses."""
    home, away, handicap = F.col("home_score"), F.col("away_score"), F.col("handicap")
    ahead = F.when(F.col("side") == "home", home - away).otherwise(away - home)
    over = home + away - handicap
    return (
        F.when(F.col("market") == "Moneyline", ahead)
        .when(F.col("market") == "Point Spread", ahead + handicap)
        .when(F.col("side") == "over", over)
        .otherwise(-over)
    )


def line_results(steps: DataFrame, games: DataFrame) -> DataFrame:
    """Each linked game's closing lines with their result and the profit per unit staked.

    ``steps`` is the line history, ``games`` the games of all scoreboards.  The
    newest step of a line is its closing price; a spread or total without a
    handicap cannot be settled and drops out, as do games without a final score.
    """
    closing = latest_per_key(steps, LINE_KEY, "timestamp", ["outcome_id", "odds", "handicap"])
    settled = closing.join(final_scores(games), "gameId").withColumn("_margin", _margin()).where(F.col("_margin").isNotNull())
    sign = F.signum("_margin")
    return settled.select(
        *LINE_KEY,
        F.col("timestamp").alias("priced_at"),
        "odds",
        "handicap",
        "home_score",
        "away_score",
        F.when(sign > 0, "win").when(sign == 0, "push").otherwise("loss").alias("result"),
        F.when(sign > 0, F.col("odds") - 1).when(sign == 0, 0.0).otherwise(-1.0).alias("profit"),
    )


def season_summary(results: DataFrame) -> DataFrame:
    """Lines, wins, pushes and total profit per market and side."""
    return results.groupBy("market", "side").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("result") == "win").alias("wins"),
        F.count_if(F.col("result") == "push").alias("pushes"),
        F.sum("profit").alias("total_profit"),
    )

"""slateworks: Spark jobs for sports odds and daily-fantasy archives.

The library turns landed JSON feeds and HTML pages into clean tables, keeps an
insert-only history of sportsbook prices, links sportsbook events to scheduled
games, matches roster players to fantasy salaries and scores stat projections
into value boards.  Every step is a DataFrame (or Structured Streaming)
transformation over many polls, leagues and dates at once.

Layout:

- ``functions``: Column expressions (name keys, text clean-up, time handling).
- ``sources``: landing-table readers, feed schemas, HTML tables, sinks.
- ``operators``: reusable DataFrame operators (nesting, first-seen history,
  latest-per-key, name matching, scaling and ranking).
- ``plans``: the feed normalisers and boards built from those operators.
- ``streaming``: the streaming odds history, streaming latest prices and the
  streaming salary snapshot job.
- ``jobs``: one function per table or board, taking ``(spark, root)``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]

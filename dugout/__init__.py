"""dugout: baseball roster and season statistics analytics on Apache Spark.

The package turns landed stats-feed responses into an append-only raw roster
table, stages and types that table, and builds a star schema of players,
teams, seasons and positions with hitting, pitching and fielding facts, team
summaries, reports, dashboard queries and declarative data-quality checks.

Every model is a plain ``DataFrame -> DataFrame`` function so that Catalyst
plans the whole graph; I/O stays at the edges (``dugout.sources``).
"""

from dugout.config import ModelConfig

__all__ = ["ModelConfig"]

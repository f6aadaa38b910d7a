"""draftlake: match, draft and player analytics for 5 v 5 team games on Apache Spark.

The package turns raw collector tables (matches, team and participant rows, minute
frames, events, mastery and rank snapshots) into typed tables with key, type and
parent checks, computes champion, pair and player statistics, builds one
model-ready row per game, and trains and applies win-prediction models.

Everything is expressed with DataFrames, Spark SQL, Structured Streaming and
MLlib, so Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"

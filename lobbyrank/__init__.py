"""lobbyrank: matchmaking for a queue of game players by random walk with restart, as Spark
DataFrame, SQL and Structured Streaming jobs.  Query functions live in ``lobbyrank.plans``."""

"""Structured Streaming upkeep of the latest-record tables (visits, statuses, containers, lake
files, slide inventory), built on a commutative per-key aggregate and an append-only change log."""

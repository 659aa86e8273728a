"""Analyses over the crash tables: each takes a mapping of table name to DataFrame and
returns a lazy DataFrame."""

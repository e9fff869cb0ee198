"""Idempotent loads: hourly intervals, backfills and keyed corrections."""

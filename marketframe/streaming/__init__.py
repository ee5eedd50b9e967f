"""Structured Streaming jobs: candles, clean series, payload ticks, daily loads."""

"""DataFrame-to-DataFrame operators over ticks, daily series and stored tables."""

"""Sources and sinks: stored Parquet tables and landed market-chart payloads."""

"""marketframe: daily market time series (price, volume, market cap) on Spark.

The package turns landed market-chart payloads and raw ticks into one clean row
per asset and UTC day, derives return, change and volatility KPIs, answers trend,
risk, volume and outlier questions, loads stored prices/metrics tables in full or
incrementally (batch or Structured Streaming) and gates every load with data
quality checks.  Every operator is a function from DataFrame(s) to a DataFrame
built from Spark's own relational operators, so Catalyst plans and distributes
the work.
"""

__version__ = "0.1.0"

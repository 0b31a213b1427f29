"""tidemark: market-data analytics on Apache Spark.

Ticks arrive on a topic, are landed as bronze rows, refined into a silver
series and aggregated into gold daily metrics. Stored daily bars feed
performance marts and quality checks; news feeds feed sentiment scores;
price history feeds forecast and direction models; serving queries answer
"latest per symbol" lookups. Every step is a DataFrame transformation, so
Catalyst plans it and the cluster runs it.

Layout:
    functions/  column-expression helpers (time, numbers, text, ordering)
    sources/    table schemas, reading and versioned writing, message codecs
    operators/  DataFrame -> DataFrame operators, one module per domain
    streaming/  Structured Streaming jobs over the tick topic
    plans/      jobs that read stored tables, run operators and write results
"""

__version__ = "0.1.0"

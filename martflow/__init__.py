"""martflow: a Spark-native real-time shop warehouse.

From collector log lines and database change streams it builds daily and
hourly active devices, current-state dimensions, enriched orders with a
first-order flag, and a wide order-line table whose amount paid is split
across lines to the cent.  Every job is a DataFrame function that runs in
batch, and the stateful ones also run under Structured Streaming.

Layout:
  functions/  column expressions (JSON fields, time parts, labels, money)
  sources/    reading message tables and writing topics, upserts and archives
  operators/  DataFrame -> DataFrame building blocks (routing, dedup, joins,
              allocation, reports, document search)
  plans/      end-to-end queries taking (spark, data_dir)
  streaming/  Structured Streaming versions of the stateful jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

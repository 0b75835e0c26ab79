"""Structured Streaming jobs over a stream of raw points arriving in ingestion order.

Two kinds of job:

* Table-maintaining streams (ingest, features, scores) use foreachBatch with keyed upserts. Each
  micro-batch folds its rows into a raw-point store, recomputes only the normalized points,
  features and scores it touched, and upserts them. Replaying a batch after a restart changes
  nothing, and any cut of the stream into batches gives the tables a single batch run gives.
* Finalising streams (bucket means, rollups, alerts) use applyInPandasWithState with an
  event-time watermark on ingested_at. A row counts only if it arrives at most ten minutes after
  its ts, so a minute (or an alert slot) is final once the stream has reached ten minutes past
  its end; groups keep their points until then and emit exactly once.
"""

"""Structured Streaming jobs.

Sources are file streams (a folder of Parquet files, or one file). Results
leave a stream in one of two exactly-once ways:

* Spark's Parquet file sink, whose commit log makes each micro-batch appear
  once (stateless streams: the department join, nearest-centre assignment);
* ``foreachBatch`` into stores that are idempotent per batch id: per-batch
  output folders that a replay overwrites, logs of changes that combine when
  read (counts, means, edges, the stored matrix product) and versioned snapshots
  (centroids, follower growth), whose commits say which batches are in.

A restarted query replays at most its last uncommitted micro-batch with the
same id and the same files, so nothing is lost or counted twice. A state
folder belongs to one checkpoint folder; reset them together.
"""

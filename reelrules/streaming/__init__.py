"""Structured Streaming versions of the ingest and upsert jobs.

Every stream writes each micro-batch with ``foreachBatch`` into a partition named by the
batch id, overwriting that partition only. Spark's checkpoint replays an unfinished batch
with the same id and the same input, so a replay rewrites the same partition: a stop at
any moment and any number of restarts leave the same tables. Readers fold the partitions
with an order-independent rule (latest update wins, or latest batch per key).
"""

"""Structured Streaming jobs: scoring requests, featurizing clips, keeping current features.

Every job reads files as they land in a folder, processes each micro-batch with the
same operators as the batch jobs, and writes through ``foreachBatch`` into partitions
named by the batch id. A batch that is replayed after a failure overwrites its own
partitions, so together with the query checkpoint every input row is reflected exactly
once after any number of stops and restarts.
"""

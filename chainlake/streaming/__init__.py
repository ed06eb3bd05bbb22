"""Streaming jobs.

Each job reads input tables with Structured Streaming and merges every micro-batch into a store in one transaction.
There is no watermark, since a fork or late-arriving row can change any earlier result. Instead, each batch reads the
block heights it can affect and writes the changed rows. For keys that can appear at any height, Spark's state store
tracks their heights. Results are therefore independent of batch boundaries, arrival order, duplicates and restarts.

When called like a batch job, each processes the available data, stops and returns its output table. Calling it again
with the same `store_dir` resumes from there. With a `Polling`, it keeps running until polling is stopped.
"""

"""Structured Streaming jobs over landing call files and prediction logs.

Every job reads a landing folder (or glob) of Parquet files as a stream,
keeps its state and progress in a checkpoint folder, and writes results
that a restart neither loses nor repeats:

* appends go through Spark's file sink, which commits each micro-batch
  exactly once through its metadata log;
* running aggregates run in update mode and append each micro-batch's
  changed rows under the batch id (a replayed batch overwrites its own
  folder); the current value of a key is its row from the latest batch.
"""

"""Structured Streaming jobs over arriving log files.

Each job reads a folder of arriving Parquet files as a stream, keeps its
progress in a checkpoint folder (so a restart resumes where it stopped) and
writes through ``foreachBatch`` into tables whose updates are idempotent per
batch id, which makes replays after a failure harmless.
"""

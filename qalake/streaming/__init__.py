"""Structured Streaming versions of ingest and reports.

Every stream runs with a checkpoint folder, so a restart resumes where it stopped:
file sinks commit each micro-batch exactly once, and complete-mode results are
rewritten whole by an idempotent ``foreachBatch``. Jobs run with
``trigger(availableNow=True)``: they take what has arrived, finish, and can be
started again later on the same checkpoint.
"""

"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each job processes all available files and then stops. Rerunning with the same ``out_dir`` resumes
from the checkpoint with exactly-once results, even after a crash. Set
``spark.driftloom.streamInterval`` (e.g. to ``1 minute``) to keep polling for new files instead.

No watermarks are used, because late rows must never be dropped. The state store holds only
aggregates per model, feed or day; state that grows with the row count is kept in Parquet tables.
"""

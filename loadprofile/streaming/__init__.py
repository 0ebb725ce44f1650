"""Structured Streaming versions of the incremental jobs.

Each job reads its input folder as a file stream, keeps its progress in a
checkpoint folder, and is safe to stop and restart: a restart resumes from the
checkpoint, and every sink write is keyed by the micro-batch id, so a batch
replayed after a failure rewrites the same output instead of adding to it.
"""

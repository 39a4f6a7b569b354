"""Structured Streaming jobs over a folder where export files land.

Each job reads new files with one micro-batch per file (oldest first), keeps
its progress and operator state in a checkpoint folder, and writes its sink
so that a batch replayed after a failure is applied once: sink writes are
keyed by the micro-batch id.  Running a job again on the same folders
resumes where it stopped.
"""

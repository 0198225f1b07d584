"""Structured Streaming jobs: in-link counts, request counts, lookups and crawls.

Each job takes a streaming DataFrame and output folders, and keeps its
progress in a Structured Streaming checkpoint, so a restarted query resumes
where it stopped. Micro-batch outputs are write-once folders keyed by batch
id; readers take one committed attempt per batch, so a batch replayed after
a failure neither adds to nor deletes what an earlier attempt wrote.
"""

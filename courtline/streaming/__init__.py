"""Structured Streaming jobs over landed files: checkpointed box-score ingest, a game store kept current by key,
live team records and a response monitor. None uses a watermark: late rows must still apply."""

"""Structured Streaming jobs: resumable ingestion of landed responses and raw
batches, exactly-once deduplication, incremental warehouse loads and
continuously maintained aggregates.  Every query checkpoints to the shared
folder and can be stopped and restarted at any point."""

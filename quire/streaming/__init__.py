"""The checkpointed ingest from a landing folder into the result table."""

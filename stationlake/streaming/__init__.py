"""Structured Streaming jobs: topic ingestion, live sliding-window panels and
continuous export. Every sink is idempotent per micro-batch and every job keeps its
progress in a checkpoint, so a restart neither loses nor repeats output."""

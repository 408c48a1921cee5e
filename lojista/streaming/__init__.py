"""Structured Streaming jobs: incremental order KPIs and purchase snapshot
ingestion. Each keeps its progress in a checkpoint on shared storage and
commits its output tables with the micro-batch id, so a restart neither
loses nor double-counts a batch."""

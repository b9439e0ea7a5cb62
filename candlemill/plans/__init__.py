"""Batch jobs (ingest, load, build, test) and the pipelines that orchestrate them."""

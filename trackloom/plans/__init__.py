"""Batch jobs that ingest, clean, score and publish the catalog."""

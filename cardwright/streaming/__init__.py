"""Structured Streaming forms of curation, ingest and batch search.

Each stream keeps its progress in a checkpoint folder; stopping it at any point and starting it again with
the same folders resumes where it stopped. Output written per micro-batch is keyed by the batch id and
overwritten on replay, so a batch that is re-run after a failure writes nothing twice.
"""

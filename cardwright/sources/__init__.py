"""Readers and writers: recorded tables, dated snapshot zones, the served collection, the paged API."""

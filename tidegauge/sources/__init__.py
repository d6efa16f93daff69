"""Observation ingestion: decoding, validation, merging and storage."""

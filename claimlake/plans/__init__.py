"""Whole jobs (ingest, promote, export) and the catalogue of named queries."""

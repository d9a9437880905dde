"""Continuous ingest of claim lines and continuous claim documents."""

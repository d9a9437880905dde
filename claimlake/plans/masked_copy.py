"""Copies of the lake for test environments, without the members' and practitioners' identities."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame

from claimlake.operators.masking import mask_columns, mask_documents


def copy_masked(tables: dict[str, DataFrame], folder: str, key: str | None = None) -> None:
    """Write each table to `folder` as Parquet under its name, with stand-ins for personal values.

    Equal values get equal stand-ins in all tables and in the outbox's documents, so joins match the
    same rows as before and every job runs on the copy. Copies made with one key agree with each
    other; without a key, each copy has a new random one. Keep a key secret, as with it stand-ins
    can be traced back by trying values; Spark's plans and event logs show it."""
    key = key or secrets.token_hex(16)
    for name, rows in tables.items():
        masked = mask_columns(rows, key)
        if name == "outbox":
            masked = mask_documents(masked, key)
        masked.write.parquet(f"{folder}/{name}.parquet")

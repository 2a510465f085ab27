"""Incremental reruns: decide what is already done and do only the rest.

All workflow commands are batch jobs. Resuming a long job means skipping work whose
output is already stored; each helper here is an anti join against the stored keys,
so a second run over the same input writes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def stored_keys(stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct keys present in a store."""
    return stored.select(*keys).distinct()


def not_yet_stored(incoming: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming rows whose key is not in the store (anti join)."""
    return incoming.join(stored_keys(stored, keys), list(keys), "left_anti")

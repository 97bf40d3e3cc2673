"""Incremental writes of model tables.

- ``append_new_keys``: the first run writes its whole batch; later runs append only rows whose key
  is NULL or not yet in the target. Rows are never updated or removed, so the first version wins.
- ``append_new_parents``: appends all child rows of parents with no row in the target yet.
- ``replace_table``: full refresh, the old table stays readable until the new one is committed.

The anti-joins read only the target's distinct non-NULL keys. Adaptive execution measures that key
set at run time and broadcasts it only while it is under the broadcast threshold; a large target
falls back to a shuffled anti-join, so nothing of unbounded size is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlake.operators.tables import ManagedTable


def unseen(batch: DataFrame, seen_keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``batch`` whose ``key`` is NULL or absent from ``seen_keys`` (one column ``key``)."""
    keys = seen_keys.where(F.col(key).isNotNull()).select(F.col(key).alias("_seen")).distinct()
    return batch.join(keys, batch[key] == keys["_seen"], "left_anti")


def append_new_keys(target: ManagedTable, batch: DataFrame, key: str, run_name: str) -> dict:
    """Append the batch rows with unseen (or NULL) keys; the first run creates the table."""
    if any(p["name"] == run_name for p in target.parts()):
        return {**next(p for p in target.parts() if p["name"] == run_name), "skipped": True}
    if not target.exists():
        return target.append(batch, run_name)
    return target.append(unseen(batch, target.read().select(key), key), run_name)


def append_new_parents(target: ManagedTable, batch: DataFrame, parent_key: str, run_name: str) -> dict:
    """Append every child row whose parent has no row in the target yet (NULL parents never match)."""
    if any(p["name"] == run_name for p in target.parts()):
        return {**next(p for p in target.parts() if p["name"] == run_name), "skipped": True}
    if not target.exists():
        return target.append(batch, run_name)
    parents = target.read().select(parent_key).where(F.col(parent_key).isNotNull()).distinct()
    fresh = batch.join(parents.select(F.col(parent_key).alias("_seen")), batch[parent_key] == F.col("_seen"),
                       "left_anti")
    return target.append(fresh, run_name)


def replace_table(target: ManagedTable, rows: DataFrame, name: str = "full") -> dict:
    """Replace the table's content with ``rows`` (full refresh)."""
    return target.overwrite(rows, name)

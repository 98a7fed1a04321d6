"""Curating the payment and solicitation feeds.

The feeds re-deliver rows: exact copies in both, and corrected versions of a
payment with a later ``loaded_at``.  Every job reads the feeds through these
operators:

* ``latest_acts``: one row per payment id, the version with the greatest
  ``loaded_at`` (rows equal in id and ``loaded_at`` are copies).
* ``distinct_actions``: one row per solicitation id (rows with equal id are
  copies).

Both shuffle once on the id.  Ids are near-unique, so the shuffle cannot be
skewed by a hot contact; per-contact aggregation happens afterwards with
map-side partial aggregation.

``changed_acts`` and ``unseen_rows`` find what a batch changes in an already
curated table.  The batch merge and streaming ingest jobs write only those
rows: re-applying a batch changes nothing, and any split of the feed into
batches gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_acts(acts: DataFrame) -> DataFrame:
    """One row per payment id: the version with the latest ``loaded_at``."""
    w = Window.partitionBy("id").orderBy(F.col("loaded_at").desc())
    return (
        acts.withColumn("_version_rank", F.row_number().over(w))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def distinct_actions(actions: DataFrame) -> DataFrame:
    """One row per solicitation id (copies are identical, so any one is kept)."""
    return actions.dropDuplicates(["id"])


def changed_acts(curated: DataFrame, batch: DataFrame) -> DataFrame:
    """The payments of a batch that are new or replace the curated version of their id.

    A version replaces the stored one only when its ``loaded_at`` is greater;
    copies and older versions change nothing.
    """
    known = curated.select("id", F.col("loaded_at").alias("_known"))
    fresh = latest_acts(batch).join(known, "id", "left")
    return fresh.where(F.col("_known").isNull() | (F.col("loaded_at") > F.col("_known"))).drop("_known")


def unseen_rows(curated: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each key of a batch that the curated table lacks."""
    return batch.dropDuplicates(keys).join(curated.select(*keys), keys, "left_anti")

"""Tables kept current by small batches of changes.

A ``ChangeTable`` appends only the rows that a batch adds or replaces, in a
folder named after the batch, and notes keys that the batch removes.  Readers
take the latest row of each key.  ``compact`` writes the whole table once, so
that later readers start from there; run it from time to time, apart from the
batches.

A batch that is already committed is left as it is, so a batch replayed after
a failure is applied exactly once.  Nothing is deleted; retention is left to
the operator.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .storage import exists, list_dirs

_CHANGES, _WHOLE = "b", "c"


class ChangeTable:
    def __init__(self, spark: SparkSession, base: str, schema: T.StructType, keys: list[str]):
        self.spark = spark
        self.base = base.rstrip("/")
        self.schema = schema
        self.keys = keys
        self._stored = T.StructType([*schema.fields, T.StructField("_batch", T.LongType()), T.StructField("_gone", T.BooleanType())])

    def _committed(self) -> list[tuple[int, str, str]]:
        """(batch, kind, path) of every committed folder, in order."""
        out = []
        for name in list_dirs(self.spark, self.base):
            number = name[1:].split("-", 1)[0]
            if name[0] in (_CHANGES, _WHOLE) and number.isdigit() and exists(self.spark, f"{self.base}/{name}/_SUCCESS"):
                out.append((int(number), name[0], f"{self.base}/{name}"))
        return sorted(out)

    def has_batch(self, batch_id: int) -> bool:
        return any(b == batch_id and kind == _CHANGES for b, kind, _ in self._committed())

    def is_new(self, before: int) -> bool:
        """Whether nothing was committed before batch ``before``."""
        return all(b >= before for b, _, _ in self._committed())

    def next_batch(self) -> int:
        return max((b for b, _, _ in self._committed()), default=-1) + 1

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.range(0).where("false").select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in self._stored))
        return self.spark.read.schema(self._stored).parquet(*paths)

    def read(self, before: int | None = None) -> DataFrame:
        """The table as it is, or as it was before batch ``before``."""
        parts = [c for c in self._committed() if before is None or c[0] < before]
        start = max((i for i, c in enumerate(parts) if c[1] == _WHOLE), default=0)
        paths = [path for _, _, path in parts[start:]]
        rows = self._load(paths)
        if len(paths) > 1:
            latest = Window.partitionBy(*self.keys).orderBy(F.desc("_batch"))
            rows = rows.withColumn("_age", F.row_number().over(latest)).where("_age = 1")
        return rows.where("NOT _gone").select(*self.schema.names)

    def changes(self, batch_id: int) -> DataFrame:
        """The rows that a committed batch added or replaced."""
        return self._batch(batch_id).where("NOT _gone").select(*self.schema.names)

    def changed_keys(self, batch_id: int) -> DataFrame:
        """The keys that a committed batch added, replaced or removed."""
        return self._batch(batch_id).select(*self.keys)

    def _batch(self, batch_id: int) -> DataFrame:
        return self._load([path for b, kind, path in self._committed() if b == batch_id and kind == _CHANGES][:1])

    def write(self, changed: DataFrame, batch_id: int, gone: DataFrame | Column | None = None) -> None:
        """Commit the changed rows, one per key, and the keys that are gone, unless the batch is committed.

        ``gone`` holds these keys, or is a condition that tells them among the changed rows.
        """
        if self.has_batch(batch_id):
            return
        marked = gone if isinstance(gone, Column) else F.lit(False)
        rows = changed.select(*self.schema.names, F.lit(batch_id).cast("long").alias("_batch"), marked.alias("_gone"))
        if isinstance(gone, DataFrame):
            marks = gone.select(*self.keys, F.lit(batch_id).cast("long").alias("_batch"), F.lit(True).alias("_gone"))
            rows = rows.unionByName(marks, allowMissingColumns=True)
        self._store(rows, _CHANGES, batch_id)

    def compact(self) -> None:
        """Write the whole table as of its last batch."""
        last = self.next_batch() - 1
        if last >= 0:
            self._store(self.read().withColumns({"_batch": F.lit(last).cast("long"), "_gone": F.lit(False)}), _WHOLE, last)

    def _store(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        rows.write.mode("errorifexists").parquet(f"{self.base}/{kind}{batch_id:015d}-{uuid.uuid4().hex[:8]}")

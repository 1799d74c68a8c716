"""Keyed result tables on Parquet with upsert.

A table is split by derived columns, its parts (by default the month of ``date``; a hash
bucket of a unit column can be added, so that a late row of one fund rewrites only that
fund's bucket). An upsert stages the new rows once, merges them with the stored rows of
the parts they touch, and writes those parts to a new folder. One small record, appended
last, then names the live folder of every part. Readers follow the latest record. So a
write that stops half-way changes nothing, a part that loses its last row is gone, and an
empty result reads back as a table without rows.

Merge rules:

* default: a new row replaces the stored row with the same key;
* ``version_col``: per key the row with the greatest version wins, so an older
  row never replaces a newer stored one and replaying a batch changes nothing;
* ``replace_groups``: every stored row of a group present in the new rows is
  dropped first, so a group's rows are exactly the new ones.

Without a version, new rows that repeat a key are an error. Run one writer per table.
Folders that no record names any more are left in place; readers of an older record may
still use them.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RECORD = "version bigint, columns string, live map<string,string>"


def by_month(date_col: str = "date") -> dict[str, Column]:
    return {"part_month": F.date_format(F.col(date_col), "yyyy-MM")}


def with_bucket(parts: dict[str, Column], column: str, n: int) -> dict[str, Column]:
    return {**parts, "part_bucket": F.pmod(F.xxhash64(F.col(column)), F.lit(n)).cast("int")}


@dataclass
class KeyedTable:
    spark: SparkSession
    path: str
    key: list[str]
    partitions: dict[str, Column] = field(default_factory=by_month)
    version_col: str | None = None

    def _record(self):
        """The latest record, or None before the first write."""
        try:
            return self.spark.read.schema(RECORD).parquet(f"{self.path}/records").orderBy(F.desc("version")).first()
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def exists(self) -> bool:
        return self._record() is not None

    def _rows(self, record, parts: set[str] | None = None) -> DataFrame:
        """Stored rows, of all parts or of the named ones; only their folders are read."""
        schema = StructType.fromJson(json.loads(record["columns"]))
        folders = [f"{self.path}/{folder}" for part, folder in record["live"].items() if parts is None or part in parts]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def read(self) -> DataFrame:
        record = self._record()
        if record is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return self._rows(record)

    def read_columns(self, columns: list[str]) -> DataFrame:
        return self.read().select(*columns)

    def _latest_per_key(self, df: DataFrame) -> DataFrame:
        others = [c for c in df.columns if c not in self.key]
        return df.groupBy(*self.key).agg(*[F.max_by(c, self.version_col).alias(c) for c in others]).select(*df.columns)

    def _tag(self, df: DataFrame) -> DataFrame:
        return df.select("*", *[e.alias(n) for n, e in self.partitions.items()])

    def _parts_of(self, df: DataFrame) -> set[str]:
        """Folder names of the parts that rows with the part columns fall into; they are few (months x buckets)."""
        names = list(self.partitions)
        if not names:
            return {""}
        text = lambda x: "__HIVE_DEFAULT_PARTITION__" if x is None else x
        return {"/".join(f"{n}={text(r[n])}" for n in names) for r in df.select(*names).distinct().collect()}

    def read_groups(self, groups: DataFrame) -> DataFrame:
        """Stored rows of the given groups (e.g. ``date, unit_id`` rows), reading only their
        parts; the part columns must derive from the group columns."""
        stored = self._rows(self._record(), self._parts_of(self._tag(groups)))
        return stored.join(groups, groups.columns, "left_semi").select(*stored.columns)

    def _stage(self, new: DataFrame) -> DataFrame:
        """The new rows, worked out once and written beside the table."""
        if self.version_col:
            new = self._latest_per_key(new)
        path = f"{self.path}/staged-{uuid.uuid4().hex}"
        new.write.parquet(path)
        staged = self.spark.read.schema(new.schema).parquet(path)
        if not self.version_col and (twice := staged.groupBy(*self.key).count().where("count > 1").first()):
            raise ValueError(f"new rows repeat the key {twice.asDict()} of {self.path}")
        return staged

    def _write(self, rows: DataFrame) -> tuple[str, set[str]]:
        """Write whole parts to a new folder; returns it and the parts that have rows."""
        folder = f"data-{uuid.uuid4().hex}"
        tagged, names = self._tag(rows), list(self.partitions)
        writer = (tagged.hint("rebalance", *names) if names else tagged).write
        (writer.partitionBy(*names) if names else writer).parquet(f"{self.path}/{folder}")
        return folder, self._parts_of(self.spark.read.schema(tagged.schema).parquet(f"{self.path}/{folder}"))

    def _publish(self, record, columns: StructType, live: dict[str, str]) -> None:
        """Append the record that makes the written folders the table. It is one file, so it is there whole or not at all."""
        row = ((record["version"] if record else 0) + 1, columns.json(), live)
        self.spark.createDataFrame([row], RECORD).coalesce(1).write.mode("append").parquet(f"{self.path}/records")

    def _replace(self, record, rows: DataFrame, touched: set[str]) -> None:
        folder, full = self._write(rows)
        live = {part: old for part, old in record["live"].items() if part not in touched} if record else {}
        self._publish(record, rows.schema, live | {part: f"{folder}/{part}" for part in full})

    def upsert(self, new: DataFrame, replace_groups: DataFrame | list[str] | None = None) -> None:
        """Merge ``new`` into the table.

        With ``replace_groups`` (distinct group rows, e.g. ``date, unit_id``, or the
        names of such columns, for the groups of the new rows), every
        stored row of those groups is removed first, whether or not ``new`` has rows
        for the group; the part columns must derive from the group columns.
        """
        new, record = self._stage(new), self._record()
        if isinstance(replace_groups, list):
            replace_groups = new.select(*replace_groups).distinct()
        touched = self._parts_of(self._tag(new))
        if record is None:
            self._replace(None, new, touched)
            return
        if replace_groups is not None:
            touched |= self._parts_of(self._tag(replace_groups))
        stored = self._rows(record, touched).select(*new.columns)
        if replace_groups is not None:
            merged = stored.join(replace_groups, replace_groups.columns, "left_anti").select(*new.columns).unionByName(new)
        elif self.version_col:
            merged = self._latest_per_key(stored.unionByName(new))
        else:
            merged = stored.join(new.select(*self.key), self.key, "left_anti").select(*new.columns).unionByName(new)
        self._replace(record, merged, touched)

    def replace_range(self, new: DataFrame, begin, end, date_col: str = "date",
                      scope: DataFrame | None = None) -> None:
        """Replace all stored rows dated in ``[begin, end]`` (only those matching ``scope``
        rows, e.g. a unit list, when given) by ``new``; rows outside stay."""
        record = self._record()
        if record is None:
            self.upsert(new)
            return
        new = self._stage(new)
        in_range = (F.col(date_col) >= F.lit(begin)) & (F.col(date_col) <= F.lit(end))
        touched = self._parts_of(self._tag(new)) | self._parts_of(self._tag(self._rows(record).where(in_range)))
        stored = self._rows(record, touched).select(*new.columns)
        keep = stored.where(~F.coalesce(in_range, F.lit(False)))
        if scope is not None:
            keep = keep.unionByName(stored.where(in_range).join(scope, scope.columns, "left_anti").select(*new.columns))
        self._replace(record, keep.unionByName(new), touched)

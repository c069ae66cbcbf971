"""Loading warehouse tables: replace, keyed append, and append of everything.

A warehouse is a folder of Parquet tables, each partitioned by ``load_city`` (the city whose files
loaded the row). Rows are always bound to the declared schema by name, so an empty batch still
writes correctly typed files and a column order change cannot shift values.

Replacing never touches stored rows. New tables are written to folders of their own, and one small
file then names them as the current ones (``publish``). Spark's commit makes that file appear as a
whole, so a load that fails at any point leaves the old tables readable, and tables published
together change together. A Warehouse object reads the tables that were current when it first
looked; ``refresh`` makes it look again. Replaced folders stay until you delete them.

Keyed append inserts the incoming rows whose key is not stored yet. It is a left anti join
against the key columns of the stored table, which Spark reads pruned to those columns. A null
key part never equals anything, so such rows are always inserted, unless ``null_safe`` says that
nulls are equal; repeats inside one batch are all inserted; stored rows never change. A warehouse
with ``buckets`` keeps every table bucketed and sorted by its key. Loading then costs a shuffle of
the incoming rows, but an append no longer shuffles the stored ones. One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgepole.operators.warehouse import conform_schema
from lodgepole.schemas import NIGHT_TOTALS_SCHEMA, WAREHOUSE_KEYS, WAREHOUSE_SCHEMAS
from lodgepole.sources.staging import partition_folder
from lodgepole.sources.workspace import path_exists

BATCH_COLUMN = "load_city"
PUBLISHED_SCHEMA = "version long, table_name string, folder string"


class UnknownLoadMode(ValueError):
    """Raised for a load mode other than replace, append or append_all."""


def cached(df: DataFrame) -> DataFrame:
    """`df`, computed and cached: Spark then knows its size when it joins it. The caller unpersists it."""
    df.persist().count()
    return df


class Warehouse:
    """Parquet tables under one folder, with the declared schemas and keys of the star schema."""

    def __init__(self, spark: SparkSession, location: str, schemas=None, keys=None, buckets: int | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schemas: dict[str, T.StructType] = dict(schemas or WAREHOUSE_SCHEMAS | {"night_totals": NIGHT_TOTALS_SCHEMA})
        self.keys: dict[str, tuple[str, ...]] = dict(keys or WAREHOUSE_KEYS | {"night_totals": ("id",)})
        self.buckets = buckets
        self._history: list | None = None
        self._staging: str | None = None

    # ------------------------------------------------------------------ versions

    def refresh(self) -> None:
        """Look up again which folders hold the current tables."""
        self._history = None

    def _published(self) -> list:
        """Every table ever published, oldest first: (version, table_name, folder)."""
        if self._history is None:
            path = f"{self.location}/_published"
            found = self.spark.read.schema(PUBLISHED_SCHEMA).json(path).orderBy("version").collect() if path_exists(self.spark, path) else []
            self._history = found
        return self._history

    def path(self, name: str) -> str:
        """The folder of the current table `name`."""
        if self._staging:
            return f"{self.location}/{self._staging}/{name}"
        return f"{self.location}/" + next((r.folder for r in reversed(self._published()) if r.table_name == name), name)

    def staged(self, label: str) -> Warehouse:
        """New tables beside the current ones, written in place under `label` and read by nobody else until published."""
        out = Warehouse(self.spark, self.location, self.schemas, self.keys, self.buckets)
        out._staging = f"versions/{label}"
        return out

    def publish(self, staged: Warehouse, names: Sequence[str] | None = None) -> None:
        """Make the tables `names` (all by default) of `staged` the current ones, in one step.

        Tables published once before are left as they are, so repeating a finished load never
        brings back tables that a later one has replaced.
        """
        self.refresh()
        known = {(r.table_name, r.folder) for r in self._published()}
        version = max((r.version for r in self._published()), default=0) + 1
        rows = [(version, name, f"{staged._staging}/{name}") for name in names or self.schemas]
        rows = [row for row in rows if row[1:] not in known]
        if rows:
            self.spark.createDataFrame(rows, PUBLISHED_SCHEMA).coalesce(1).write.mode("append").json(f"{self.location}/_published")
        self.refresh()

    # ------------------------------------------------------------------ reading

    def _stored_schema(self, name: str) -> T.StructType:
        return T.StructType(self.schemas[name].fields + [T.StructField(BATCH_COLUMN, T.StringType())])

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def stored(self, name: str) -> DataFrame:
        """The stored rows with their load_city partition column."""
        return self.spark.read.schema(self._stored_schema(name)).parquet(self.path(name))

    def table(self, name: str) -> DataFrame:
        """The stored rows with the declared columns only."""
        return self.stored(name).select(*self.schemas[name].fieldNames())

    def row_count(self, name: str) -> int:
        """Stored rows, answered from Parquet footers; 0 for a missing table."""
        return self.stored(name).select(BATCH_COLUMN).count() if self.exists(name) else 0

    # ------------------------------------------------------------------ writing

    def _create_table(self, name: str, qualified: str, overwrite: str = "static") -> None:
        """Declare the table's folder in the catalog. Columns are declared: an empty table has no file to infer them from."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self._stored_schema(name).fields)
        keys = ", ".join(self.keys[name])
        clustered = f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.buckets} BUCKETS" if self.buckets else ""
        self.spark.sql(
            f"CREATE TABLE {qualified} ({columns}) USING parquet OPTIONS (partitionOverwriteMode '{overwrite}') "
            f"PARTITIONED BY ({BATCH_COLUMN}) {clustered} LOCATION '{self.path(name)}'")
        if self.exists(name):
            self.spark.catalog.recoverPartitions(qualified)

    @contextmanager
    def bucketed(self, name: str, overwrite: str = "static") -> Iterator[str]:
        """A catalog name of the table for as long as it is needed: only the catalog tells Spark of buckets."""
        view = f"`{name}_{uuid.uuid4().hex}`"
        self._create_table(name, view, overwrite)
        try:
            yield view
        finally:
            self.spark.sql(f"DROP TABLE {view}")  # the entry; the files stay

    def _write(self, name: str, batch: DataFrame, mode: str, dynamic: bool = False, tell_cities: bool = False) -> tuple[int, set[str]]:
        """Write the batch; returns the number of rows and, with `tell_cities`, the cities they belong to."""
        obs = Observation(f"load_{name}")
        rows = conform_schema(batch, self._stored_schema(name))
        if self.buckets:
            rows = rows.repartition(self.buckets, *self.keys[name])  # one file per city and bucket
        told = [F.collect_set(BATCH_COLUMN).alias("cities")] if tell_cities else []
        rows = rows.observe(obs, F.count(F.lit(1)).alias("rows"), *told)
        overwrite = "dynamic" if dynamic else "static"
        if self.buckets:
            with self.bucketed(name, overwrite) as view:
                rows.write.mode(mode).insertInto(view)
        else:
            rows.write.mode(mode).option("partitionOverwriteMode", overwrite).partitionBy(BATCH_COLUMN).parquet(self.path(name))
        return int(obs.get.get("rows") or 0), set(obs.get.get("cities") or ())

    def replace(self, name: str, batch: DataFrame) -> int:
        """Replace the table by the batch, whatever it held; returns rows written."""
        return self.replace_all({name: batch})[name]

    def replace_all(self, batches: Mapping[str, DataFrame]) -> dict[str, int]:
        """Replace several tables together; returns the rows written to each.

        They are written side by side and become current in one step, after the last one is
        complete. If any fails, the old tables stay and the error is raised.
        """
        target = self if self._staging else self.staged(uuid.uuid4().hex)
        with ThreadPoolExecutor(max_workers=len(batches)) as pool:
            writes = {name: pool.submit(target._write, name, batch, "overwrite") for name, batch in batches.items()}
        counts = {name: write.result()[0] for name, write in writes.items()}
        if not self._staging:
            self.publish(target, list(batches))
        return counts

    def replace_batches(self, name: str, batch: DataFrame, cities: Sequence[str] = ()) -> int:
        """Replace only the load_city partitions present in the batch (a redo of those cities).

        Of `cities`, those without rows in the batch lose the rows they had.
        """
        count, written = self._write(name, batch, "overwrite", dynamic=True, tell_cities=bool(cities))
        for city in set(cities) - written:
            empty = self.spark.createDataFrame([], self.schemas[name]).coalesce(1)
            empty.write.mode("overwrite").parquet(f"{self.path(name)}/{partition_folder(BATCH_COLUMN, city)}")
        return count

    def append_all(self, name: str, batch: DataFrame) -> int:
        """Append every row, duplicates and repeated keys included; returns rows written."""
        if not self.exists(name):
            return self.replace(name, batch)
        return self._write(name, batch, "append")[0]

    def new_key_rows(self, name: str, batch: DataFrame, keys: Sequence[str] | None = None, null_safe: bool = False, stored: DataFrame | None = None) -> DataFrame:
        """The batch rows whose key is absent from the stored table (null key parts never match, unless `null_safe`).

        The stored keys are deduplicated first (combined on the map side), so a key stored many
        times reaches the join once; a key repeated in the batch is split by adaptive
        execution's skew handling, which can split the batch side of an anti join. Both sides meet
        sorted: millions of stored keys take few bytes on disk, but would fill the driver's memory
        if they were sent to every task through it.
        """
        keys = list(keys or self.keys[name])
        stored_keys = (self.stored(name) if stored is None else stored).select(*keys).distinct().hint("merge")
        if not null_safe:
            return batch.join(stored_keys, keys, "left_anti")
        # Rows with a null part are compared apart, so that the others still meet on plain keys.
        partial = F.greatest(*(F.col(k).isNull() for k in keys), F.lit(False))
        other = stored_keys.where(partial).select(*(F.col(k).alias(f"_{k}") for k in keys))
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        whole = batch.where(~partial).join(stored_keys, keys, "left_anti")
        return whole.select(*batch.columns).unionByName(batch.where(partial).join(other, same, "left_anti"))

    def append_new_keys(self, name: str, batch: DataFrame, keys: Sequence[str] | None = None, null_safe: bool = False) -> int:
        """Insert the rows whose key is not stored yet; a missing table is created from the batch."""
        if not self.exists(name):
            return self.replace(name, batch)
        if not self.buckets:
            keys = list(keys or self.keys[name])
            if null_safe or len(keys) == 1:
                return self._write(name, self.new_key_rows(name, batch, keys, null_safe), "append")[0]
            # Only stored rows whose first key part the batch has too can match; the others aren't shuffled.
            stored = self.stored(name)
            common = cached(stored.select(keys[0]).distinct().join(batch.select(keys[0]).distinct(), keys[0], "left_semi"))
            try:
                return self._write(name, self.new_key_rows(name, batch, keys, stored=stored.join(common, keys[0], "left_semi")), "append")[0]
            finally:
                common.unpersist()
        with self.bucketed(name) as view:
            return self._write(name, self.new_key_rows(name, batch, keys, null_safe, self.spark.table(view)), "append")[0]

    def load(self, name: str, batch: DataFrame, mode: str) -> int:
        """Load by mode: replace, append (keyed) or append_all."""
        if mode == "replace":
            return self.replace(name, batch)
        if mode == "append":
            return self.append_new_keys(name, batch)
        if mode == "append_all":
            return self.append_all(name, batch)
        raise UnknownLoadMode(f"unknown load mode {mode!r}")

    def register(self, database: str) -> None:
        """Expose the current tables as external catalog tables ``database.name`` for SQL users.

        Call it again after a table was replaced: the catalog names folders, not versions.
        """
        # The database lives inside the warehouse folder, not under the session's default
        # warehouse location.
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.location}/_catalog'")
        for name in self.schemas:
            if not self.exists(name):
                continue
            qualified = f"`{database}`.`{name}`"
            self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")
            self._create_table(name, qualified)
            self.spark.catalog.refreshTable(qualified)

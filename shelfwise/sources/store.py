"""Publish Parquet tables atomically, so readers see all of a run's output or none of it.

A run writes each table to a new folder and then commits a small manifest that lists the folders of
every current table::

    <location>/data/<table>-<number>-<random>/part-*.parquet
    <location>/commits/<number>.json

Readers use the latest manifest. A failed run writes no manifest, so the previous tables stay
readable and a rerun creates no duplicates. This module never overwrites or deletes data.
Each location supports only one writer at a time.

An upserted table is partitioned by a hash of its keys, and the manifest lists each bucket's folder.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from shelfwise.functions.hashing import hash_bucket
from shelfwise.scaling import lookup
from shelfwise.session import run_concurrently
from shelfwise.sources.folder import HadoopFolder

# Appends compact this many folders into one to keep reads cheap.
FOLDERS_PER_MERGE = 16
# An upserted table's bucket count doubles when its buckets average this many rows.
BUCKET_ROWS = 1_000_000


class Snapshot:
    """A store's tables and their accompanying ``properties`` as of one commit."""

    def __init__(self, spark: SparkSession, location: str, manifest: dict):
        self.spark = spark
        self.location = location
        self.number: int = manifest["number"]
        self.tables: dict[str, dict] = manifest["tables"]
        self.properties: dict = manifest["properties"]

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        """Read a table as of this snapshot."""
        if name not in self:
            raise LookupError(
                f"No table {name!r} has been published at {self.location}"
            )
        table = self.tables[name]
        if table["keys"] and "buckets" not in table:
            raise ValueError(
                f"Table {name!r} at {self.location} holds unmerged layers; rebuild it"
            )
        return self._scan(name, _get_current_folders(table))

    def _scan(self, name: str, folders: Sequence[str]) -> DataFrame:
        paths = [f"{self.location}/data/{folder}" for folder in folders]
        schema = StructType.fromJson(self.tables[name]["schema"])
        return self.spark.read.schema(schema).parquet(*paths)


class Transaction(Snapshot):
    """An in-progress commit. Reads within the transaction see its uncommitted changes.

    Writes return the written rows read back from storage, which avoids recomputing them.
    """

    def __init__(self, base: Snapshot):
        manifest = {
            "number": base.number + 1,
            "tables": base.tables,
            "properties": base.properties,
        }
        super().__init__(base.spark, base.location, manifest)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with ``rows``."""
        return self._write(name, rows, earlier=[])

    def replace_all(self, **tables: DataFrame) -> None:
        """Replace several independent tables concurrently."""
        run_concurrently(
            self.spark, lambda name: self.replace(name, tables[name]), tables
        )

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to the table.

        Tiered compaction keeps the folder count logarithmic in the number of appends.
        """
        n_appends = self.tables.get(name, {}).get("n_appends", 0) + 1
        appended_df = self._write(name, rows, earlier=self._folders(name))
        n_tier_writes = n_appends
        while n_tier_writes % FOLDERS_PER_MERGE == 0:
            folders = self._folders(name)
            recent_df = self._scan(name, folders[-FOLDERS_PER_MERGE:])
            self._write(name, recent_df, earlier=folders[:-FOLDERS_PER_MERGE])
            n_tier_writes //= FOLDERS_PER_MERGE
        self.tables[name]["n_appends"] = n_appends
        return appended_df

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        removes: Column | bool = False,
    ) -> DataFrame:
        """Upsert ``rows``, replacing all existing rows with the same ``keys``.

        Rows matching ``removes`` delete the existing rows and are not inserted. Only the affected
        buckets are rewritten, unless the table needs more buckets or its keys or types changed.
        """
        staging_folder = self._new_folder(name)
        flagged_df = rows.withColumn("_removed", lit(removes))
        flagged_df.write.parquet(f"{self.location}/data/{staging_folder}")
        changes_df = self.spark.read.schema(flagged_df.schema).parquet(
            f"{self.location}/data/{staging_folder}"
        )
        upserts_df = changes_df.filter("_removed IS NOT TRUE").drop("_removed")
        existing_df = self.read(name) if name in self else upserts_df.limit(0)

        table = self.tables.get(name, {})
        buckets = table.get("buckets", [])
        combined_df = upserts_df.unionByName(existing_df)
        n_buckets = max(
            len(buckets), 2 ** (combined_df.count() // BUCKET_ROWS).bit_length()
        )
        same_types = dict(existing_df.dtypes) == dict(upserts_df.dtypes)
        if n_buckets == len(buckets) and table["keys"] == list(keys) and same_types:
            bucket_ids_df = changes_df.select(hash_bucket(n_buckets, *keys)).distinct()
            affected_ids = {n for (n,) in bucket_ids_df.collect()}
            existing_df = self._scan(
                name, [buckets[n] for n in affected_ids if buckets[n]]
            )
            retained_buckets = [
                None if n in affected_ids else folder
                for n, folder in enumerate(buckets)
            ]
        else:
            retained_buckets = [None] * n_buckets

        # Equal keys hash to the same value only if they have the same type.
        join_key = struct(*keys).cast(combined_df.select(*keys).schema).alias("_key")
        unchanged_df = lookup(
            existing_df.select("*", join_key),
            changes_df.select(join_key),
            "_key",
            "left_anti",
        )
        self._write_buckets(
            name,
            upserts_df.unionByName(unchanged_df.drop("_key")),
            keys,
            retained_buckets,
        )
        return changes_df.drop("_removed")

    def _folders(self, name: str) -> list[str]:
        return _get_current_folders(self.tables[name]) if name in self else []

    def _new_folder(self, name: str) -> str:
        return f"{name}-{self.number:06d}-{uuid.uuid4().hex[:12]}"

    def _write(self, name: str, rows: DataFrame, earlier: list[str]) -> DataFrame:
        folder = self._new_folder(name)
        rows.write.parquet(f"{self.location}/data/{folder}")
        self.tables[name] = {
            "schema": rows.schema.jsonValue(),
            "keys": [],
            "folders": [*earlier, folder],
        }
        return self._scan(name, [folder])

    def _write_buckets(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        retained_buckets: list[str | None],
    ) -> None:
        """Write ``rows`` to the buckets unset in ``retained_buckets``. Empty ones get no folder."""
        folder = self._new_folder(name)
        path = f"{self.location}/data/{folder}"
        bucketed_df = rows.withColumn(
            "_bucket", hash_bucket(len(retained_buckets), *keys)
        ).hint("rebalance", "_bucket")
        bucketed_df.write.partitionBy("_bucket").parquet(path)
        buckets = list(retained_buckets)
        for entry in HadoopFolder(self.spark, path).names():
            if entry.startswith("_bucket="):
                buckets[int(entry.removeprefix("_bucket="))] = f"{folder}/{entry}"
        self.tables[name] = {
            "schema": rows.schema.jsonValue(),
            "keys": list(keys),
            "folders": sorted(
                {bucket.rpartition("/")[0] for bucket in buckets if bucket}
            ),
            "buckets": buckets,
        }


class Store:
    """The published tables at one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._commits = HadoopFolder(spark, f"{self.location}/commits")

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit."""
        names = [name for name in self._commits.names() if name.endswith(".json")]
        empty_manifest = {"number": 0, "tables": {}, "properties": {}}
        manifest = (
            json.loads(self._commits.read(max(names))) if names else empty_manifest
        )
        return Snapshot(self.spark, self.location, manifest)

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(name)

    @contextmanager
    def commit(self) -> Iterator[Transaction]:
        """Open a transaction over any number of tables, and commit it if the block succeeds."""
        txn = Transaction(self.snapshot())
        yield txn
        manifest = {
            "number": txn.number,
            "tables": txn.tables,
            "properties": txn.properties,
        }
        self._commits.create(f"{txn.number:012d}.json", json.dumps(manifest))

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace one table in its own transaction, and return it read back from storage."""
        with self.commit() as txn:
            return txn.replace(name, rows)

    def unused_folders(self) -> list[str]:
        """List unreferenced folders: superseded tables and buckets, and uncommitted data.

        These are safe to delete only while no job is running.
        """
        tables = self.snapshot().tables.values()
        data_dir = f"{self.location}/data"
        referenced = {
            folder
            for table in tables
            for folder in table["folders"] + _get_current_folders(table)
        }
        all_folders = HadoopFolder(self.spark, data_dir).names()
        for folder in referenced.intersection(all_folders):
            entries = HadoopFolder(self.spark, f"{data_dir}/{folder}").names()
            all_folders += [
                f"{folder}/{entry}" for entry in entries if entry.startswith("_bucket=")
            ]
        return sorted(
            f"{data_dir}/{name}" for name in all_folders if name not in referenced
        )


def _get_current_folders(table: dict) -> list[str]:
    """Return the folders that contain exactly the table's current rows."""
    return [folder for folder in table.get("buckets", table["folders"]) if folder]

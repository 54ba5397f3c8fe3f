"""Tables that are replaced only after their new contents are written.

Parquet tables support neither MERGE nor UPDATE, and overwriting a folder that
the same plan reads deletes the data first.  So a table here is a catalog
entry pointing at one immutable folder: :meth:`Warehouse.publish` writes the
new contents to a fresh folder and only then repoints the catalog entry.  A
failed or interrupted write leaves the previous folder, and so the table,
untouched.  Old folders are kept; removing them is a retention decision.

Append-only and run-stamped tables (the fact table, archives) use
:meth:`Warehouse.write_partition` instead: each run owns one partition, which is
pointed at a new folder in the same way, and no other partition changes.

Keyed tables that grow large are kept in buckets of their keys, which are partitions
too: :meth:`Warehouse.merge_by_key` reads and writes only the buckets of the keys it is
given, so a small change costs little however large the table is.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfstar.session import new_run_folder


BUCKET = "key_bucket"  # the partition column of tables in key buckets, and the property that holds their number
MAX_BUCKETS = 4096
_NEXT = "__next"  # a table that is about to take another's name


class TableMissing(LookupError):
    """The warehouse has no table of that name."""


def _fields(dtypes: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{n}` {t}" for n, t in dtypes)


def _partition(column: str, value: str) -> str:
    text = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"PARTITION (`{column}` = '{text}')"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, database: str):
        if not re.fullmatch(r"[a-z_][a-z0-9_]*", database):
            raise ValueError(f"bad database name {database!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        #: A keyed table with more rows is kept in buckets of about this size.
        self.bucket_rows = 1_000_000
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{self.root}/_catalog'"
        )

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str = "run") -> "Warehouse":
        """A new, empty warehouse under the session's shared folder."""
        root = new_run_folder(spark, purpose)
        database = f"shelfstar_{purpose}_{uuid.uuid4().hex[:10]}".lower()
        return cls(spark, root, re.sub(r"[^a-z0-9_]", "_", database))

    # -- catalog tables, replaced whole ---------------------------------------
    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    def exists(self, name: str) -> bool:
        if self.spark.catalog.tableExists(self.qualified(name)):
            return True
        if not self.spark.catalog.tableExists(self.qualified(name + _NEXT)):
            return False
        # The table was dropped for its complete successor, which has yet to take the name.
        self.spark.sql(f"ALTER TABLE {self.qualified(name + _NEXT)} RENAME TO {self.qualified(name)}")
        return True

    def table(self, name: str) -> DataFrame:
        if not self.exists(name):
            raise TableMissing(self.qualified(name))
        return self.spark.table(self.qualified(name)).drop(BUCKET)

    def publish(self, name: str, df: DataFrame) -> str:
        """Write ``df`` to a new folder, then point table ``name`` at it; columns new to the table are added."""
        return self.publish_all({name: df})[name]

    def publish_all(self, tables: Mapping[str, DataFrame]) -> dict[str, str]:
        """Like :meth:`publish` for several tables; none is replaced before all are written."""
        folders = {name: f"{self.root}/{name}/v-{uuid.uuid4().hex[:12]}" for name in tables}
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(folders[name])
        for name, df in tables.items():
            if self.exists(name) and self.buckets(name):
                self._forget(name + _NEXT)
                self._point(name + _NEXT, folders[name])
                self._succeed(name)
                continue
            if self.exists(name):
                self.add_columns(name, df.dtypes)
            self._point(name, folders[name])
        return folders

    def _succeed(self, name: str) -> None:
        """Let the table prepared under the next name take the place of ``name``."""
        self._forget(name)
        self.exists(name)

    def add_columns(self, name: str, columns: Sequence[tuple[str, str]]) -> None:
        """Give table ``name`` those of ``columns`` (name and type) that it lacks; stored rows have NULL there."""
        known = self.table(name).columns
        added = [field for field in columns if field[0] not in known]
        if added:
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} ADD COLUMNS ({_fields(added)})")

    def _point(self, name: str, folder: str) -> None:
        qualified = self.qualified(name)
        if self.exists(name):
            self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{folder}'")
            self.spark.sql(f"REFRESH TABLE {qualified}")
        else:
            self.spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{folder}'")

    def register(self, name: str, path: str) -> None:
        """Create table ``name`` over existing data at ``path`` (a folder or a
        single Parquet file) unless it exists; the data is read, never written."""
        if not self.exists(name):
            self._point(name, path)

    def seed(self, name: str, df: DataFrame) -> None:
        """Create table ``name`` from ``df`` unless it already exists."""
        if not self.exists(name):
            self.publish(name, df)

    def drop(self, name: str) -> None:
        """Forget table ``name`` (its folders stay on storage)."""
        self._forget(name + _NEXT)
        self._forget(name)

    def _forget(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    # -- keyed tables ------------------------------------------------------------
    def buckets(self, name: str) -> int:
        """In how many key buckets table ``name`` is kept; 0 for a table in one piece."""
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()
        return int({r["key"]: r["value"] for r in properties}.get(BUCKET, 0))

    def merge_by_key(
        self, name: str, rows: DataFrame, keys: Sequence[str], merge: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> int:
        """Replace table ``name`` by ``merge(stored, rows)``; returns how many rows were written.

        ``merge`` gets the stored rows and those of ``rows``, and may only change rows whose
        key is in ``rows``.  It is given one bucket's worth of keys or many, never a part of
        the rows of a key.  All buckets are written before any is replaced; if the switch
        itself stops half-way, the same call finishes it.

        A table is rewritten whole while it is small, and when it has outgrown its buckets
        fourfold.
        """
        observation = Observation()

        def merged(stored: DataFrame, new: DataFrame) -> DataFrame:
            return merge(stored, new).observe(observation, F.count(F.lit(1)).alias("n"))

        def placed(df: DataFrame, buckets: int) -> DataFrame:
            # As text, a key has the same bucket whatever its numeric type.
            hashed = F.xxhash64(*[F.col(k).cast("string") for k in keys])
            return df.withColumn(BUCKET, F.pmod(hashed, F.lit(buckets)).cast("string"))

        stored, buckets, wanted = self.table(name), self.buckets(name), 1
        size = stored.count()
        while wanted < MAX_BUCKETS and wanted * self.bucket_rows < size:
            wanted *= 2
        if buckets and wanted < 4 * buckets:
            folder = self.staging_folder(name)
            placed(rows, buckets).write.parquet(folder)
            rows = self.spark.read.parquet(folder)
            touched = [r[0] for r in rows.select(BUCKET).distinct().collect()]
            if not touched:
                return 0
            held = self.spark.table(self.qualified(name)).filter(F.col(BUCKET).isin(touched)).drop(BUCKET)
            result = placed(merged(held, rows.drop(BUCKET)), buckets)
            self.write_partitions(name, result.repartition(BUCKET), BUCKET, touched)
        elif wanted > 1:
            self._forget(name + _NEXT)
            self.write_partitions(name + _NEXT, placed(merged(stored, rows), wanted).repartition(BUCKET), BUCKET)
            self.spark.sql(f"ALTER TABLE {self.qualified(name + _NEXT)} SET TBLPROPERTIES ('{BUCKET}' = '{wanted}')")
            self._succeed(name)
        else:
            self.publish(name, merged(stored, rows))
        return int(observation.get.get("n", 0))

    # -- run-partitioned tables ------------------------------------------------
    def write_partition(self, name: str, df: DataFrame, column: str, value: str) -> None:
        """Make ``df`` the contents of partition ``column=value`` of table ``name``.

        The rows go to a new folder, and the partition is pointed at it once it
        is complete; other partitions are untouched.  An empty ``df`` leaves an
        empty partition.  The catalog keeps the table's columns, so nothing is
        inferred from files or from the text of ``value``.
        """
        folder = f"{self.root}/{name}/{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(folder)
        self._point_partitions(name, df, column, {value: folder})

    def write_partitions(self, name: str, df: DataFrame, column: str, replaced: Sequence[str] = ()) -> list[str]:
        """Like :meth:`write_partition` for every value of ``column`` in ``df``, in one write; returns the values.

        Partitions named in ``replaced`` go if ``df`` has no row for them.
        """
        folder = f"{self.root}/{name}/{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").partitionBy(column).parquet(folder)
        rows = df.drop(column)
        # The names of each value's files; none if nothing was written.
        files = self.spark.read.schema(df.schema).parquet(folder).select(column, "_metadata.file_path").distinct().collect()
        folders = {value: unquote(file).rpartition("/")[0] for value, file in files}
        self._point_partitions(name, rows, column, folders)
        for value in sorted(set(replaced) - set(folders)):
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} DROP IF EXISTS {_partition(column, value)}")
        return sorted(folders)

    def partitions(self, name: str) -> list[str]:
        """The values of table ``name``'s partition column, from the catalog: no row is read."""
        found = self.spark.sql(f"SHOW PARTITIONS {self.qualified(name)}").collect()
        return [unquote(r[0].partition("=")[2]) for r in found]

    def _point_partitions(self, name: str, rows: DataFrame, column: str, folders: Mapping[str, str]) -> None:
        """Point partitions of table ``name``, created for ``rows`` if need be, at their new folders."""
        qualified = self.qualified(name)
        created = not self.exists(name)
        if created:
            self.spark.sql(
                f"CREATE TABLE {qualified} ({_fields(rows.dtypes)}, `{column}` string) USING parquet "
                f"PARTITIONED BY (`{column}`) LOCATION '{self.root}/{name}/_table'"
            )
        self.add_columns(name, rows.dtypes)
        places = {_partition(column, value): folder for value, folder in folders.items()}
        if places:
            added = " ".join(f"{partition} LOCATION '{folder}'" for partition, folder in places.items())
            self.spark.sql(f"ALTER TABLE {qualified} ADD IF NOT EXISTS {added}")
        if not created:
            for partition, folder in places.items():
                self.spark.sql(f"ALTER TABLE {qualified} {partition} SET LOCATION '{folder}'")
        self.spark.sql(f"REFRESH TABLE {qualified}")

    def staging_folder(self, name: str) -> str:
        """A fresh folder for materializing an intermediate result."""
        return f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:12]}"

"""A folder of Parquet tables that jobs may rewrite (the operational side of a purge)."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.operators.selection import bounded_broadcast
from stowage.session import staged
from stowage.sources.archive import Holding, empty_partitions, overwrite_table, replace_keys
from stowage.sources.tables import _DECLARED, read_table, table_path

# Partition column of a day-partitioned store table: the wall-clock date of its time column.
DAY = "_day"


class ParquetStore:
    """Tables ``<root>/<name>.parquet`` that can be read, rewritten and deleted from.

    Tables named in ``partitioned`` (name -> time column) are stored
    partitioned by the wall-clock date of that column, so a delete rewrites
    only the days holding deleted rows. Every rewrite is staged in the
    checkpoint folder first, so the new content may be computed from the
    table it replaces.
    """

    def __init__(self, spark: SparkSession, root: str, partitioned: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partitioned = dict(partitioned or {})

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def _stored(self, name: str) -> DataFrame:
        schema = _DECLARED.get(name)
        if name in self.partitioned and schema is not None:
            schema = T.StructType(schema.fields + [T.StructField(DAY, T.DateType(), True)])
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(self.path(name))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        if name not in self.partitioned:
            return read_table(self.spark, self.root, name, schema)
        return self._stored(name).drop(DAY)

    def rewrite(self, name: str, df: DataFrame) -> None:
        """Replace a whole table by ``df`` (which may be computed from it)."""
        if name in self.partitioned:
            df = df.withColumn(DAY, F.to_date(F.col(self.partitioned[name])))
            overwrite_table(df, self.path(name), DAY)
        else:
            overwrite_table(df, self.path(name))

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Add rows, which may be computed from the table; returns them staged."""
        rows = staged(rows)
        if name in self.partitioned:
            added = rows.withColumn(DAY, F.to_date(F.col(self.partitioned[name]))).hint("rebalance", DAY)
            added.write.mode("append").partitionBy(DAY).parquet(self.path(name))
        else:
            rows.write.mode("append").parquet(self.path(name))
        return rows

    def holding(self, name: str) -> Holding:
        """Where and how a day-partitioned table is stored."""
        return Holding(name, self.path(name), self._stored(name).schema, DAY)

    def day_of(self, name: str) -> F.Column:
        """The day under which a row of ``name`` is stored; NULL for a table without days."""
        return F.to_date(F.col(self.partitioned[name])) if name in self.partitioned else F.lit(None).cast("date")

    def delete_matching(self, name: str, column: str, keys: DataFrame, days: list | None = None) -> None:
        """Delete the rows whose ``column`` equals a value of ``keys`` (one column; NULLs never match).

        On a day-partitioned table only the days holding such rows are read
        and rewritten (dynamic partition overwrite); a day that loses all its
        rows is replaced by an empty partition. Who knows the ``days`` that hold
        such rows names them, which saves a scan of the table.
        """
        keyset = self._keyset(keys, column)
        if name not in self.partitioned:
            self.rewrite(name, self.read(name).join(keyset, column, "left_anti"))
            return
        stored = self._stored(name)
        if days is None:
            days = [r[0] for r in self._days_holding(name, column, keyset).collect()]
        if not days:
            return
        present = [d for d in days if d is not None]
        touched = F.col(DAY).isin(present) if present else F.lit(False)
        if len(present) < len(days):
            touched = touched | F.col(DAY).isNull()
        survivors = staged(stored.where(touched).join(keyset, column, "left_anti").select(*stored.columns))
        kept = {r[0] for r in survivors.select(DAY).distinct().collect()}
        (survivors.hint("rebalance", DAY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(DAY).parquet(self.path(name)))
        empty_partitions(self.spark, self.path(name), DAY, [d for d in days if d not in kept], stored.schema)

    def replace(self, name: str, key: str, keys: DataFrame, rows: DataFrame) -> None:
        """Put ``rows`` in place of all rows whose ``key`` is in ``keys`` (both staged); a key without a new row is deleted."""
        if name not in self.partitioned:
            kept = self.read(name).join(self._keyset(keys, key), key, "left_anti")
            self.rewrite(name, kept.unionByName(rows))
            return
        rows = rows.withColumn(DAY, self.day_of(name))
        replace_keys(keys.select(F.col(keys.columns[0]).alias(key)), rows, self.path(name), key, self._stored(name).schema, DAY)

    @staticmethod
    def _keyset(keys: DataFrame, column: str) -> DataFrame:
        # Broadcast under an exact size bound, so the stored rows are filtered in place, not shuffled.
        keyset, _ = bounded_broadcast(keys.select(F.col(keys.columns[0]).alias(column)))
        return keyset

    def days_holding(self, name: str, column: str, keys: DataFrame) -> DataFrame:
        """The partition days of a day-partitioned table holding a row whose ``column`` is in ``keys`` (one column)."""
        return self._days_holding(name, column, self._keyset(keys, column))

    def _days_holding(self, name: str, column: str, keyset: DataFrame) -> DataFrame:
        return self._stored(name).join(keyset, column, "left_semi").select(DAY).distinct()

    @classmethod
    def copy_of(cls, spark: SparkSession, tables_dir: str, names: list[str], root: str,
                partitioned: dict[str, str] | None = None) -> "ParquetStore":
        """A working copy of some tables of ``tables_dir`` under a new folder ``root``."""
        store = cls(spark, root, partitioned)

        def copy_one(name: str) -> None:
            df = read_table(spark, tables_dir, name)
            if name in store.partitioned:
                dated = df.withColumn(DAY, F.to_date(F.col(store.partitioned[name]))).hint("rebalance", DAY)
                dated.write.mode("errorifexists").partitionBy(DAY).parquet(store.path(name))
            else:
                df.write.mode("errorifexists").parquet(store.path(name))

        # The tables are independent: copy them as concurrent jobs.
        with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
            list(pool.map(copy_one, names))
        return store

"""Reading source and archive tables stored as Parquet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.spec import ARCHIVE_DATE, CHANGE_SCHEMA, COPY_LEDGER_SCHEMA, RESULT_CHANGE_SCHEMA, RESULT_SCHEMA, WORKFLOW_SCHEMA

_DECLARED = {
    "workflow": WORKFLOW_SCHEMA,
    "task_result": RESULT_SCHEMA,
    "workflow_changes": CHANGE_SCHEMA,
    "task_result_changes": RESULT_CHANGE_SCHEMA,
    "copy_ledger": COPY_LEDGER_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Where table ``name`` lives in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored as a folder of files rather than as one file."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(where).isDirectory()


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table; a declared schema (given or known by name) skips inference."""
    schema = schema or _DECLARED.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(tables_dir, name))


def archive_schema_of(source: T.StructType, renames: dict[str, str], rounded=(), instants=True) -> T.StructType:
    """The archive shape of a source schema: renamed columns, rounded ints, instants, archive_date."""
    fields = []
    for f in source.fields:
        dtype = f.dataType
        if f.name in rounded:
            dtype = T.IntegerType()
        elif instants and isinstance(dtype, T.TimestampNTZType):
            dtype = T.TimestampType()
        fields.append(T.StructField(renames.get(f.name, f.name), dtype, True))
    fields.append(T.StructField(ARCHIVE_DATE, T.DateType(), True))
    return T.StructType(fields)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Read a partitioned table, or ``None`` when nothing was written there yet."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def archive_range(df: DataFrame, first: dt.date, last: dt.date, partition_col: str = ARCHIVE_DATE) -> DataFrame:
    """Rows of an archive whose partition date lies in ``[first, last]``.

    The predicate is on the partition column only, so the scan reads only
    the matching ``archive_date=`` folders.
    """
    return df.where(F.col(partition_col).between(F.lit(first), F.lit(last)))

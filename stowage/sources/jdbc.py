"""JDBC readers for the operational store.

The whole-table reader declares the schema (``customSchema``) and can split
the read on a numeric or time column; the windowed reader sends the
parent/child join to the database once per window, one Spark task per
window, so the database evaluates each join and no window is read twice.
These readers need the database's JDBC driver on the classpath.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stowage.spec import Relation

# Name of the parent's creation time in the windowed join's output.
PARENT_TIME = "parent_time"


def _custom_schema(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    schema: T.StructType,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a whole table under a declared schema, optionally in parallel ranges."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("customSchema", _custom_schema(schema))
        .option("preferTimestampNTZ", "true")
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    return reader.load().select(*[f.name for f in schema.fields])


def ansi_quote(name: str) -> str:
    """An identifier in standard SQL double quotes."""
    return '"' + name.replace('"', '""') + '"'


def identifier_quoter(spark: SparkSession, url: str) -> Callable[[str], str]:
    """Quote identifiers as the database at ``url`` expects.

    Uses the JDBC dialect Spark picks for the URL (backticks for MySQL,
    double quotes for most others), so raw statements name columns the same
    way Spark's own JDBC reads and writes do.
    """
    dialect = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
    return lambda name: str(dialect.quoteIdentifier(name))


def window_join_query(rel: Relation, parent_table: str, child_table: str, quote: Callable[[str], str] = ansi_quote) -> str:
    """The child-of-parent join the database evaluates, with the window left to predicates."""
    cols = ", ".join(f"c.{quote(c)}" for c in rel.child.columns)
    return (
        f"(SELECT {cols}, p.{quote(rel.parent.time_col)} AS {quote(PARENT_TIME)} "
        f"FROM {parent_table} p JOIN {child_table} c "
        f"ON c.{quote(rel.foreign_key)} = p.{quote(rel.parent.key)}) q"
    )


def window_predicates(windows: list[tuple], quote: Callable[[str], str] = ansi_quote) -> list[str]:
    """One predicate per ``[start, end)`` window on the join's parent time; bounds are typed timestamps."""
    col = quote(PARENT_TIME)
    return [
        f"{col} >= TIMESTAMP '{s.isoformat(sep=' ')}' AND {col} < TIMESTAMP '{e.isoformat(sep=' ')}'"
        for s, e in windows
    ]


def read_jdbc_window_join(
    spark: SparkSession,
    url: str,
    rel: Relation,
    windows: list[tuple],
    parent_table: str,
    child_table: str,
    properties: dict | None = None,
) -> DataFrame:
    """Children of parents created in each ``[start, end)`` window, one task per window.

    Window bounds are typed timestamps rendered by Python, never user text.
    """
    quote = identifier_quoter(spark, url)
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    df = spark.read.jdbc(url, window_join_query(rel, parent_table, child_table, quote),
                         predicates=window_predicates(windows, quote), properties=props)
    return df.select(*rel.child.columns)


def execute_in_transaction(spark: SparkSession, url: str, statements: list[str], properties: dict | None = None) -> list[int]:
    """Run ``statements`` on the database at ``url`` in one transaction; returns each one's row count.

    Spark's driver process opens the connection; nothing is committed unless
    every statement succeeds.
    """
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        jprops.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        counts = [int(stmt.executeUpdate(sql)) for sql in statements]
        conn.commit()
        return counts
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def delete_in_statement(table: str, column: str, stage_table: str, key_col: str, quote: Callable[[str], str] = ansi_quote) -> str:
    """``DELETE`` of the rows of ``table`` whose ``column`` is a key of ``stage_table``."""
    return f"DELETE FROM {table} WHERE {quote(column)} IN (SELECT {quote(key_col)} FROM {stage_table})"


def delete_by_staged_keys(
    keys: DataFrame,
    url: str,
    table: str,
    column: str,
    stage_table: str,
    properties: dict | None = None,
) -> int:
    """Delete rows of ``table`` whose ``column`` is in ``keys``, in one statement.

    The keys are written by the executors to ``stage_table`` (replacing it),
    then Spark's driver process sends a single ``DELETE ... WHERE column IN
    (SELECT ...)`` in one transaction, so no key list is collected and no
    value is pasted into SQL. Returns the number of deleted rows.
    """
    spark = keys.sparkSession
    props = dict(properties or {})
    key_col = keys.columns[0]
    keys.select(key_col).distinct().write.mode("overwrite").jdbc(url, stage_table, properties=props)
    quote = identifier_quoter(spark, url)
    return execute_in_transaction(spark, url, [delete_in_statement(table, column, stage_table, key_col, quote)], props)[0]

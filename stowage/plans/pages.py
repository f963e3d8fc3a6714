"""Copying an oversized window page by page.

A window that is too large for one copy is cut into pages of rows in key
order. Each page is written and then noted in a page ledger, so a stopped
copy goes on with the first page the ledger lacks. That page may have been
written just before the stop: it replaces whatever is stored under its keys,
and the pages after it are appended.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.operators.buckets import pages
from stowage.operators.conform import archive_shape
from stowage.plans.backfill import PARENT_TIME, child_schema, family_rows
from stowage.session import work_dir
from stowage.sources.archive import append_by_name, replace_rows
from stowage.sources.tables import read_partitioned
from stowage.spec import LOCAL_ZONE, Relation

# Pages written at once. A stopped copy must go on with the same number.
GROUP_PAGES = 20

PAGE_LEDGER = T.StructType([
    T.StructField("page", T.IntegerType()), T.StructField("first_id", T.StringType()), T.StructField("last_id", T.StringType()),
    T.StructField("rows_copied", T.LongType()), T.StructField("rows_rejected", T.LongType()),
])


def copy_pages(parents: DataFrame, children: DataFrame, rel: Relation, start, end, target: str, ledger: str,
               page_rows: int = 5000, most: int | None = None, zone: str = LOCAL_ZONE) -> DataFrame:
    """Copy the children of parents created in ``[start, end)`` into ``target``, some pages at a time.

    Children without a required column count in their page but are not
    written. ``most`` stops the run after so many pages. Returns the ledger
    at ``ledger``: ``page`` (from 0), ``first_id``, ``last_id``, ``rows_copied``, ``rows_rejected``.
    """
    spark = parents.sparkSession
    key = rel.child.key
    _, tagged = family_rows(parents, children, rel, start, end)
    window = work_dir(spark, "paged-window")
    grouped = pages(tagged, key, page_rows).withColumn("_group", F.expr(f"page DIV {GROUP_PAGES}"))
    grouped.write.partitionBy("_group").parquet(window)
    paged = spark.read.schema(grouped.schema).parquet(window)
    broken = F.greatest(*[F.col(c).isNull() for c in rel.child.required])
    plan = paged.groupBy("page").agg(
        F.min(key).alias("first_id"), F.max(key).alias("last_id"),
        F.count_if(~broken).alias("rows_copied"), F.count_if(broken).alias("rows_rejected"),
    )
    done = read_partitioned(spark, ledger, PAGE_LEDGER)
    if done is not None:
        plan = plan.join(done.select("page"), "page", "left_anti")
    todo = plan.orderBy("page").limit(most or 2**31 - 1).toLocalIterator()
    for n, (group, entries) in enumerate(groupby(todo, lambda entry: entry["page"] // GROUP_PAGES)):
        entries = list(entries)
        rows = paged.where((F.col("_group") == group) & F.col("page").between(entries[0]["page"], entries[-1]["page"]) & ~broken)
        shaped = archive_shape(rows, rel.child, zone=zone, date_from=PARENT_TIME)
        if n:
            append_by_name(shaped, target, child_schema(rel))
        else:
            replace_rows(shaped, target, key, child_schema(rel))
        spark.createDataFrame(entries, PAGE_LEDGER).coalesce(1).write.mode("append").parquet(ledger)
    done = read_partitioned(spark, ledger, PAGE_LEDGER)
    return done if done is not None else spark.createDataFrame([], PAGE_LEDGER)

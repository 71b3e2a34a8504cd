"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import contextlib
import os
import weakref
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.session import work_dir

#: The folders of the tables that :func:`stored` wrote.
_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


@contextlib.contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Jobs run here give back the disk space of their shuffles as soon as they end."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    This cuts lineage in a way that survives lost executors, runs the work once
    for several readers, and gives Spark the table's true size, so that it
    broadcasts small sides of joins by itself.
    """
    path = os.path.join(work_dir(df.sparkSession, "llm"), purpose)
    with shuffles_dropped(df.sparkSession):
        df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`stored` returned, once nothing reads them any more."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def text_size(docs: DataFrame, column: str = "text") -> int:
    """Bytes of text in a table."""
    return docs.agg(F.coalesce(F.sum(F.octet_length(column)), F.lit(0))).first()[0]


def read_documents(spark: SparkSession, sf_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")

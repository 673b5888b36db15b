"""Folder catalogues and lookup CSVs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, hpath = hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def list_tables(spark: SparkSession, root: str, suffix: str = ".parquet") -> dict[str, str]:
    """Stored tables directly under ``root``: file or folder stem to path.

    Hidden entries (``_`` or ``.`` prefixes, such as commit markers) are skipped.
    """
    fs, hpath = hadoop_fs(spark, root)
    found: dict[str, str] = {}
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        stem = name[: -len(suffix)] if suffix and name.endswith(suffix) else name
        if suffix and not name.endswith(suffix) and not status.isDirectory():
            continue
        found[stem] = status.getPath().toString()
    return dict(sorted(found.items()))


def load_catalog(spark: SparkSession, root: str, register: bool = False) -> dict[str, DataFrame]:
    """Every stored Parquet table under ``root`` keyed by file stem.

    With ``register=True`` each table is also a temporary view of that name.
    """
    tables = {name: spark.read.parquet(path) for name, path in list_tables(spark, root).items()}
    if register:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
    return tables


def catalog_summary(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue as a table: one row per stored table with its row count.

    The counts are one union of per-table aggregates, computed on the
    executors; only the list of file names is read on the driver.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.lit(len(df.columns)).alias("column_count"),
            "row_count",
        )
        for name, df in load_catalog(spark, root).items()
    ]
    if not parts:
        return spark.createDataFrame([], "table_name string, column_count int, row_count bigint")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def scan_lookup_csv(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a quoted CSV whose unnamed first column is a row number.

    ``columns`` names the remaining columns (all strings); by default they are
    taken from the header.  The row-number column is dropped.
    """
    reader = spark.read.option("header", True).option("quote", '"').option("escape", '"')
    if columns is not None:
        schema = ", ".join(["_row string"] + [f"`{c}` string" for c in columns])
        df = reader.schema(schema).csv(path)
        return df.drop("_row")
    df = reader.csv(path)
    return df.drop(df.columns[0])

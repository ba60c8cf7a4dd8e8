"""Columnar snapshots of the catalogue, taken from a live database or any other table source.

A snapshot fixes one consistent input for every batch job of a run: the five tables are
read once (in parallel partitions) and written as Parquet folders in the catalogue layout
``<folder>/<table>.parquet`` that ``read_catalog`` reads.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources.catalog import CATALOG_SCHEMAS, check_columns, table_path

TableReader = Callable[[str, T.StructType], DataFrame]


def jdbc_reader(spark: SparkSession, url: str, properties: dict, schema_name: str = "content",
                partitions: dict[str, dict] | None = None) -> TableReader:
    """Reads tables over JDBC, each split into parallel range or predicate partitions.

    ``partitions`` maps a table to either ``{"column", "lowerBound", "upperBound",
    "numPartitions"}`` (numeric or timestamp column) or ``{"predicates": [...]}``, one
    WHERE clause per partition, which suits string keys such as UUIDs.
    """
    partitions = partitions or {}

    def read(name: str, schema: T.StructType) -> DataFrame:
        table = f"{schema_name}.{name}" if schema_name else name
        spec = partitions.get(name, {})
        if "predicates" in spec:
            df = spark.read.jdbc(url, table, predicates=spec["predicates"], properties=properties)
        elif spec:
            df = spark.read.jdbc(url, table, column=spec["column"], lowerBound=spec["lowerBound"],
                                 upperBound=spec["upperBound"], numPartitions=spec["numPartitions"],
                                 properties=properties)
        else:
            df = spark.read.jdbc(url, table, properties=properties)
        # Selecting the declared columns makes the database send only those.
        return check_columns(df, schema, name)

    return read


def uuid_predicates(column: str, partitions: int = 16) -> list[str]:
    """WHERE clauses splitting a UUID key into ``partitions`` ranges of its leading hex digits.

    The key is compared as text, since a column of type ``uuid`` takes no partial values.

    The first range also takes nulls and the last everything above, so together the
    clauses select every row exactly once.
    """
    value = f"CAST({column} AS varchar(36))"
    width = 1 if partitions <= 16 else 2
    step = 16 ** width / partitions
    cuts = [format(int(round(i * step)), f"0{width}x") for i in range(1, partitions)]
    clauses = []
    for k in range(partitions):
        lower = f"{value} >= '{cuts[k - 1]}'" if k > 0 else None
        upper = f"{value} < '{cuts[k]}'" if k < partitions - 1 else None
        if lower is None:
            clauses.append(f"({upper} OR {column} IS NULL)" if upper else "1=1")
        else:
            clauses.append(f"{lower} AND {upper}" if upper else lower)
    return clauses


def parquet_reader(spark: SparkSession, source_dir: str) -> TableReader:
    """Reads tables of an existing catalogue folder (the same layout the snapshot writes)."""
    def read(name: str, schema: T.StructType) -> DataFrame:
        return check_columns(spark.read.parquet(table_path(source_dir, name)), schema, name)
    return read


def snapshot_tables(spark: SparkSession, read: TableReader, out_dir: str) -> DataFrame:
    """Copy the five tables into ``out_dir``; returns ``table_name, row_count`` of what was written."""
    counts = []
    for name, schema in CATALOG_SCHEMAS.items():
        path = table_path(out_dir, name)
        read(name, schema).write.mode("errorifexists").parquet(path)
        counts.append(spark.read.parquet(path).groupBy().agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out

"""Film documents stored apart by film type, so that one type can be read without the others."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.schema import BUILT_DOCUMENT_SCHEMA

SCHEMA = T.StructType([T.StructField("type", T.StringType()), *BUILT_DOCUMENT_SCHEMA.fields, T.StructField("part", T.StringType())])
NO_TYPE = "none"
LONGEST_NAME = 100  # bytes of a type whose folder can still spell it out


def part_of(kind: Column) -> Column:
    """The folder name of a type: its bytes in hexadecimal, a digest if it is long, or a word for no type.

    Any text can be a type, also one with slashes or one that differs from another only by case,
    which folder names may not tell apart.
    """
    spelled = F.concat(F.lit("t"), F.lower(F.hex(F.encode(kind, "UTF-8"))))
    return (F.when(kind.isNull(), F.lit(NO_TYPE)).when(F.octet_length(kind) <= LONGEST_NAME, spelled)
            .otherwise(F.concat(F.lit("d"), F.sha2(kind, 256))))


class TypedDocuments:
    """Readers find the last complete build; earlier ones are replaced as a whole."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def replace_all(self, docs: DataFrame, types: DataFrame) -> str:
        """Store ``docs`` with the ``type`` that ``types`` (``id, type``) gives them; returns the build's name."""
        build = uuid.uuid4().hex
        typed = docs.join(types.select("id", "type"), "id", "left").withColumn("part", part_of(F.col("type")))
        # A type can hold most films: adaptive execution deals it over as many files as its size asks for.
        (typed.select(*SCHEMA.names).hint("rebalance", F.col("part")).write.partitionBy("part").parquet(f"{self.path}/build={build}"))
        (self.spark.createDataFrame([(build,)], "build string").withColumn("built_at", F.current_timestamp())
         .coalesce(1).write.parquet(f"{self.path}/_builds/{build}"))
        return build

    def read(self, *types: str | None) -> DataFrame:
        """All documents of the last build, or only those of the given types."""
        last = (self.spark.read.schema("build string, built_at timestamp").option("recursiveFileLookup", "true")
                .parquet(f"{self.path}/_builds").agg(F.max_by("build", "built_at")).first()[0])
        rows = self.spark.read.schema(SCHEMA).parquet(f"{self.path}/build={last}")
        if types:
            wanted = self.spark.createDataFrame([(t,) for t in types], "t string").select(part_of(F.col("t"))).collect()
            rows = rows.where(F.col("part").isin([w[0] for w in wanted]))
        return rows.drop("part")

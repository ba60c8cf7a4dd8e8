"""The search document: its fields, Spark types and the strict index mapping they follow."""

from __future__ import annotations

from pyspark.sql import types as T

DOCUMENT_FIELDS = (
    "id", "imdb_rating", "genre", "title", "description",
    "director", "actors_names", "writers_names", "actors", "writers",
)
# Fields allowed inside each nested actors / writers object.
PERSON_FIELDS = ("id", "name")
NESTED_FIELDS = ("actors", "writers")
# Text fields analysed by the mixed Russian-English analyzer.
TEXT_FIELDS = ("title", "description", "director", "actors_names", "writers_names")
ARRAY_TEXT_FIELDS = ("genre", "director", "actors_names", "writers_names")

PERSON_STRUCT = T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())])

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("imdb_rating", T.DoubleType()),
    T.StructField("genre", T.ArrayType(T.StringType())),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("director", T.ArrayType(T.StringType())),
    T.StructField("actors_names", T.ArrayType(T.StringType())),
    T.StructField("writers_names", T.ArrayType(T.StringType())),
    T.StructField("actors", T.ArrayType(PERSON_STRUCT)),
    T.StructField("writers", T.ArrayType(PERSON_STRUCT)),
])

# Documents built from the catalogue also carry the time that drives incremental sync.
BUILT_DOCUMENT_SCHEMA = T.StructType(DOCUMENT_SCHEMA.fields + [T.StructField("last_update_at", T.TimestampType())])

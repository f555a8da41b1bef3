"""Read the stored tables of a snapshot folder.

A snapshot folder holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a folder of part files).  Reads use the declared schema, so
a file with drifted types fails loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline import schemas


def table_path(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One table of the snapshot at ``path``, read with its declared schema (no footer
    inference at planning time; a file with incompatible types fails at read)."""
    schema = schemas.TABLES.get(name)
    if schema is None:
        return spark.read.parquet(table_path(path, name))
    return spark.read.schema(schemas.nullable(schema)).parquet(table_path(path, name))


def read_location(spark: SparkSession, location: str, name: str) -> DataFrame:
    """A table stored at an exact location (as recorded in a version's commit row),
    read with its declared schema; derived columns stored beside it are not read."""
    schema = schemas.TABLES.get(name)
    if schema is None:
        return spark.read.parquet(location)
    return spark.read.schema(schemas.nullable(schema)).parquet(location)


def typed(df: DataFrame, name: str) -> DataFrame:
    """The declared columns of a table, in order and type (extra derived columns dropped)."""
    schema = schemas.TABLES.get(name)
    if schema is None:
        return df
    # Select in declared order and cast, so part files written by older
    # versions with narrower integer types still read as the declared type.
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def sightings(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "sightings")


def photos(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "photos")


def taxa(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "taxa")


def observers(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "observers")


def import_log(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "import_log")


def import_stats(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "import_stats")


def snapshot_files(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "snapshot_files")


def snapshot_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "snapshot_lines")

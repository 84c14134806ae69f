"""Readers for the stored input tables.

A folder of tables holds one Parquet dataset per table, named
``<table>.parquet`` (a file or a directory). Readers check the stored
layout against the declared schema before reading, so a missing or retyped
column fails the job instead of turning into nulls or a silent cast, and
then read with the declared schema so that no inference happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.sources.schemas import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """The stored layout of a table differs from its declared schema."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside the folder ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_layout(stored: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise ``SchemaMismatch`` unless every declared column is stored with its type."""
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet dataset with ``schema`` after checking its stored layout.

    The layout check reads only Parquet footers. Extra stored columns are
    ignored; the declared columns come back in declared order.
    """
    stored = spark.read.parquet(path).schema
    check_layout(stored, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``data_dir`` with its declared schema."""
    return read_declared(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def invoice_voids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_voids")


def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_bars")


def countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "countries")


def register_views(spark: SparkSession, data_dir: str,
                   names: tuple[str, ...] = tuple(TABLE_SCHEMAS)) -> list[str]:
    """Register the tables of ``data_dir`` as temporary views under their names.

    Lets analysts query the declared, checked tables with ``spark.sql``;
    returns the registered view names.
    """
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return list(names)

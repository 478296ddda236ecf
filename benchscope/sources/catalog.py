"""Catalog tables: reset a table to empty and typed, append rows, read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _ddl(schema: StructType, varchar: dict[str, int] | None) -> str:
    cols = []
    for field in schema.fields:
        dtype = field.dataType.simpleString()
        if varchar and field.name in varchar:
            dtype = f"VARCHAR({int(varchar[field.name])})"
        cols.append(f"`{field.name}` {dtype}")
    return ", ".join(cols)


def reset_table(spark: SparkSession, name: str, schema: StructType, location: str,
                varchar: dict[str, int] | None = None) -> DataFrame:
    """Drop ``name`` if present and recreate it empty and typed, stored as Parquet.

    ``varchar`` declares length limits, which Spark enforces on insert.
    Dropping an external table leaves its files; the new table gets the
    given (fresh) location.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({_ddl(schema, varchar)}) USING parquet LOCATION '{location}'")
    return spark.table(name)


def append_rows(df: DataFrame, name: str) -> None:
    """Append ``df`` to catalog table ``name`` by column position, checking types and lengths."""
    df.write.insertInto(name)

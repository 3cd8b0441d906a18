"""Load relational database tables from CSV dumps or any Spark reader, such as JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flightspark.sources.exports import csv_reader
from flightspark.tables import Table

# Source databases that order positions only by serial ID have no poll timestamp column.
OPTIONAL_COLUMNS = {"observed_at"}


def read_dump(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a `COPY <table> TO ... CSV HEADER` dump, matching columns by name and failing on invalid casts.

    Fields may contain line breaks, so files are not splittable. Supply a large table as a folder with one file per
    ID range or day. All files must have the same header; a mismatch raises an error.
    """
    return conform_to_schema(csv_reader(spark).csv(path, enforceSchema=False), table)


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast and reorder columns to match `table`. Raises `SchemaMismatch` for missing or unknown columns."""
    missing_optional_columns = OPTIONAL_COLUMNS.intersection(table.columns).difference(
        df.columns
    )
    df = df.withColumns(dict.fromkeys(missing_optional_columns, lit(None)))
    typed_df = df.withColumns(
        {
            f.name: col(f.name).cast(f.dataType)
            for f in table.schema
            if f.name in df.columns
        }
    )
    table.check(typed_df)
    return typed_df.select(*table.columns)

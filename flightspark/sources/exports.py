"""Lossless CSV and JSON exports for downstream tools.

Each export is written to a new versioned folder under the destination and supersedes the previous
version only once it is complete. `get_latest_export_path` returns the folder that consumers should read.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, struct, to_json
from pyspark.sql.types import StructType

from flightspark.functions.numbers import nan_to_null
from flightspark.sources.folders import HadoopFolder

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_JSON_OPTIONS = {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"}
_CSV_OPTIONS = {
    **_TIMESTAMP_OPTIONS,
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so cap the number of rows per file.
CSV_ROWS_PER_FILE = 1_000_000


def export_csv(rows: DataFrame, destination: str) -> str:
    """Write `rows` as CSV with headers and return the export path. Nulls are empty fields; empty strings are `""`."""
    return _publish_export(
        rows.sparkSession,
        rows.write.format("csv").options(
            **_CSV_OPTIONS, maxRecordsPerFile=CSV_ROWS_PER_FILE
        ),
        destination,
    )


def read_csv_export(
    spark: SparkSession, destination: str, schema: StructType
) -> DataFrame:
    """Read the latest CSV export with the given `schema`."""
    return (
        csv_reader(spark).schema(schema).csv(get_latest_export_path(spark, destination))
    )


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader for the CSV dialect used by `export_csv` and PostgreSQL."""
    # By default Spark also reads `""` as null. A null sentinel that never occurs in the data preserves empty strings.
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid4().hex, mode="FAILFAST"
    )


def export_json(rows: DataFrame, destination: str) -> str:
    """Write `rows` as JSON Lines and return the export path. Missing values are written as explicit nulls."""
    return _publish_export(
        rows.sparkSession,
        _replace_nan_with_null(rows).write.format("json").options(**_JSON_OPTIONS),
        destination,
    )


def to_json_records(rows: DataFrame) -> DataFrame:
    """Serialize each row into a JSON `record` column, in the same format as `export_json`."""
    return _replace_nan_with_null(rows).select(
        to_json(struct("*"), _JSON_OPTIONS).alias("record")
    )


def read_json_export(
    spark: SparkSession, destination: str, schema: StructType
) -> DataFrame:
    """Read the latest JSON export with the given `schema`, keeping each raw line in `record`."""
    lines = spark.read.text(get_latest_export_path(spark, destination))
    return lines.select(
        inline(array(from_json("value", schema, _TIMESTAMP_OPTIONS))),
        col("value").alias("record"),
    )


def get_latest_export_path(spark: SparkSession, destination: str) -> str:
    """Return the path of the latest completed export under `destination`."""
    marker = HadoopFolder(spark, destination).last_name("*.complete")
    if marker is None:
        raise FileNotFoundError(f"no complete export in {destination}")
    return f"{destination}/{HadoopFolder(spark, destination).read_text(marker)}"


def _replace_nan_with_null(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            name: nan_to_null(col(name))
            for name, dtype in rows.dtypes
            if dtype in ("double", "float")
        }
    )


def _publish_export(
    spark: SparkSession, writer: DataFrameWriter, destination: str
) -> str:
    folder = HadoopFolder(spark, destination)
    version = int((folder.last_name("*.complete") or "0").removesuffix(".complete")) + 1
    export_name = f"{version:08d}-{uuid4().hex[:12]}"
    writer.save(f"{destination}/{export_name}")
    folder.publish_text(f"{version:08d}.complete", export_name)
    return f"{destination}/{export_name}"

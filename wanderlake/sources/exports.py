"""JSON and CSV exports of the city report. Sort order is preserved across part files."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Display heading and icon for each report column.
_HEADINGS = {
    "city_rank": ("Rank", ""),
    "city": ("City", ""),
    "country": ("Country", ""),
    "continent": ("Continent", ""),
    "overall_score": ("Overall Score", "⭐"),
    "cost": ("Cost", "💵"),
    "internet": ("Internet", "📡"),
    "fun": ("Fun", "😀"),
    "safety": ("Safety", "👮"),
}
JSON_KEYS = [heading for heading, _ in _HEADINGS.values()]
CSV_HEADERS = [f"{icon} {heading}".lstrip() for heading, icon in _HEADINGS.values()]

# Use RFC 4180 quoting and disable the Spark CSV writer's default whitespace trimming.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _build_schema(column_names: list[str]) -> str:
    rank_column, *string_columns = column_names
    return ", ".join(
        [f"`{rank_column}` int", *(f"`{name}` string" for name in string_columns)]
    )


def write_report_json(report: DataFrame, folder: str) -> None:
    """Write the report as JSON Lines, including all nine keys even when values are null."""
    report.select(*_HEADINGS).toDF(*JSON_KEYS).write.json(
        folder, ignoreNullFields=False
    )


def read_report_json(spark: SparkSession, folder: str) -> DataFrame:
    """Read a JSON export and restore the report's column names."""
    return (
        spark.read.schema(_build_schema(JSON_KEYS))
        .json(folder, mode="FAILFAST")
        .toDF(*_HEADINGS)
    )


def write_report_csv(report: DataFrame, folder: str) -> None:
    """Write CSV files, each with a header. Nulls become empty fields; empty strings become ""."""
    report.select(*_HEADINGS).toDF(*CSV_HEADERS).write.options(**_CSV_DIALECT).csv(
        folder
    )


def read_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read a CSV export and restore the report's column names."""
    # With the default (empty) nullValue, Spark would also read "" as null.
    options = {
        **_CSV_DIALECT,
        "multiLine": True,
        "nullValue": uuid4().hex,
        "mode": "FAILFAST",
    }
    reader = spark.read.schema(_build_schema(CSV_HEADERS)).options(**options)
    return reader.csv(folder).toDF(*_HEADINGS)

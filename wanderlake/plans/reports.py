"""Jobs that filter, sort, limit and export the city report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wanderlake.operators import report
from wanderlake.sources import exports
from wanderlake.sources.scratch import new_scratch_path
from wanderlake.sources.store import Store


def city_report(
    spark: SparkSession,
    store_dir: str,
    *,
    country: str | None = None,
    continent: str | None = None,
    rank_from: int | None = None,
    rank_to: int | None = None,
    sorted_by: str | None = "rank",
    order: str | None = "ASC",
    limit: int | None = None,
) -> DataFrame:
    """Return cities with their `position`, rank, location and five main score labels.

    `sorted_by` is one of `report.SORT_KEYS` and `order` is 'ASC' or 'DESC'; anything else raises
    `ValueError`. Name filters ignore case and accents. An option of 0 or '' is treated as unset.
    """
    rows = report.report_rows(
        Store.open(spark, store_dir), country, continent, rank_from, rank_to
    )
    numbered = report.numbered(rows, sorted_by, order, limit)
    return numbered.withColumn("position", col("position").cast("int"))


def top_cities(
    spark: SparkSession, store_dir: str, continent: str = "europe", limit: int = 10
) -> DataFrame:
    """Return the top-ranked cities of a continent, excluding unranked cities."""
    return city_report(spark, store_dir, continent=continent, rank_from=1, limit=limit)


def report_by_country_and_rank(
    spark: SparkSession,
    store_dir: str,
    country: str | None = "ILE D'ORVANE",
    continent: str | None = "Europe",
    rank_from: int | None = 2,
    rank_to: int | None = 300,
) -> DataFrame:
    """Return one country's cities within a rank range, sorted from worst rank to best."""
    rank_filters = {"rank_from": rank_from, "rank_to": rank_to}
    location_filters = {"country": country, "continent": continent}
    return city_report(
        spark, store_dir, **location_filters, **rank_filters, order="DESC"
    )


def _build_full_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return report.report_rows(Store.open(spark, store_dir))


def report_sorted_by_column(spark: SparkSession, store_dir: str) -> DataFrame:
    """Sort the full report by rank, name, country and continent, each in both directions."""
    sort_keys = ["rank", "name", "country", "continent"]
    return report.numbered_each_way(_build_full_report(spark, store_dir), sort_keys)


def report_sorted_by_score(spark: SparkSession, store_dir: str) -> DataFrame:
    """Sort the full report by the numeric overall and fun scores, each in both directions."""
    return report.numbered_each_way(
        _build_full_report(spark, store_dir), ["overall score", "fun"]
    )


def report_sorted_by_label(spark: SparkSession, store_dir: str) -> DataFrame:
    """Sort the full report by the cost, internet and safety label text, each in both directions."""
    return report.numbered_each_way(
        _build_full_report(spark, store_dir), ["cost", "internet", "safety"]
    )


def export_report_json(
    spark: SparkSession, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full report in rank order as JSON Lines and read it back."""
    output_dir = output_dir or new_scratch_path(spark, "report-json")
    exports.write_report_json(
        report.in_order(_build_full_report(spark, store_dir)), output_dir
    )
    return exports.read_report_json(spark, output_dir)


def export_report_csv(
    spark: SparkSession, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full report in rank order as CSV with display headers and read it back."""
    output_dir = output_dir or new_scratch_path(spark, "report-csv")
    exports.write_report_csv(
        report.in_order(_build_full_report(spark, store_dir)), output_dir
    )
    return exports.read_report_csv(spark, output_dir)

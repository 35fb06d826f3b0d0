"""Write a copy of the store that satisfies all unique, foreign key and domain constraints."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    forall,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from wanderlake.functions.text import fold
from wanderlake.functions.values import timestamp_literal
from wanderlake.operators.skew import salted_join
from wanderlake.plans.ingest import BATCH_TIME
from wanderlake.plans.quality import UNIQUE_COLUMNS, broken_references_and_domains
from wanderlake.session import run_concurrently
from wanderlake.sources.schemas import STORE_SCHEMAS
from wanderlake.sources.scratch import materialize, new_scratch_path, write_and_read
from wanderlake.sources.store import Store

KEPT = "kept"
CLEARED = "cleared"
REMOVED = "removed"

_REPAIR_UNIQUE_COLUMNS = (*UNIQUE_COLUMNS, ("currencies", "name"))
# Invalid values in these columns are set to null. Any other violation removes the row.
_CLEARABLE_COLUMNS = (*_REPAIR_UNIQUE_COLUMNS, ("cities", "id_country"))
_UNREPORTED_TABLES = ("continents", "tabs", "photos")


def repair_store(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    batch_time: datetime = BATCH_TIME,
) -> DataFrame:
    """Write a repaired copy of a store to `output_dir` and return the action taken for each row.

    Orphans and rows with domain violations are 'removed'. A dangling country id is 'cleared', as
    is a unique value that duplicates an older row's; for currencies, the lowest code keeps its
    name. Cleared rows have `updated_on` set to `batch_time`. `faults` lists the violating columns.

    `<output_dir>/quarantine/<table>` holds the original invalid rows and the constraints violated.
    """
    store, output_dir = Store.open(spark, store_dir), output_dir or new_scratch_path(
        spark, "repaired"
    )
    conflicts = run_concurrently(
        spark, lambda key: _find_unique_conflicts(store, *key), _REPAIR_UNIQUE_COLUMNS
    )
    violations = reduce(
        DataFrame.union, conflicts, broken_references_and_domains(store)
    )
    violation_list = sort_array(collect_list(struct("column_name", "rule"))).alias(
        "broken"
    )
    violations_by_row = materialize(
        violations.groupBy("table_name", "id").agg(violation_list), "faults"
    )

    def repair_table(table: str) -> DataFrame:
        clearable_columns = [
            column for table_name, column in _CLEARABLE_COLUMNS if table_name == table
        ]
        table_violations = violations_by_row.filter(col("table_name") == table).drop(
            "table_name"
        )
        invalid_columns = col("broken.column_name")
        is_repairable = forall(
            invalid_columns, lambda column: column.isin(clearable_columns)
        )
        action = (
            when(isnull("broken"), KEPT).when(is_repairable, CLEARED).otherwise(REMOVED)
        )
        classified = (
            store.read_for_update(table)
            .join(table_violations, "id", "left")
            .withColumn("action", action)
        )

        updates = {
            column: when(array_contains(invalid_columns, column), None).otherwise(
                col(column)
            )
            for column in clearable_columns
        }
        if clearable_columns:
            updated_on_if_valid = when(isnull("broken"), col("updated_on"))
            updates["updated_on"] = updated_on_if_valid.otherwise(
                timestamp_literal(batch_time)
            )
        retained_rows = classified.filter(col("action") != REMOVED).withColumns(updates)
        repaired = write_and_read(
            retained_rows.drop("broken", "action"), f"{output_dir}/{table}.parquet"
        )
        invalid_rows = classified.filter(isnotnull("broken"))
        quarantined = write_and_read(invalid_rows, f"{output_dir}/quarantine/{table}")

        row_actions = quarantined.select(_row_key(table), "action", "broken")
        return (
            repaired.select(_row_key(table))
            .join(row_actions, "row_key", "full")
            .select(
                lit(table).alias("table_name"),
                "row_key",
                coalesce("action", lit(KEPT)).alias("action"),
                array_join(invalid_columns, ",").alias("faults"),
            )
        )

    results = dict(
        zip(STORE_SCHEMAS, run_concurrently(spark, repair_table, STORE_SCHEMAS))
    )
    return reduce(
        DataFrame.union,
        (results[t] for t in STORE_SCHEMAS if t not in _UNREPORTED_TABLES),
    )


def _row_key(table: str) -> Column:
    return (fold("code") if table == "currencies" else col("id").cast("string")).alias(
        "row_key"
    )


def _find_unique_conflicts(store: Store, table: str, column: str) -> DataFrame:
    """Return rows whose value in a unique column duplicates that of a higher-priority row."""
    sort_key = (
        struct("row_key") if table == "currencies" else struct("created_on", "id")
    )
    rows = store.read(table).select(
        "*", _row_key(table), fold(f"string({column})").alias("value")
    )
    candidates = rows.select("id", "value", sort_key.alias("claim")).dropna(
        subset="value"
    )
    value_stats = candidates.groupBy("value").agg(
        F.min("claim").alias("best"), count("*").alias("n_rows")
    )
    duplicates = materialize(value_stats.filter("n_rows > 1"), "shared-values")
    conflicts = salted_join(candidates, duplicates, ["value"], ["id"]).filter(
        "claim > best"
    )
    label_exprs = [f"'{column}' AS column_name", "'unique' AS rule"]
    return conflicts.selectExpr(f"'{table}' AS table_name", "id", *label_exprs)

"""Build attribute value history as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    max_by,
    struct,
    when,
)

from wanderlake.operators import reshape
from wanderlake.operators.ranking import get_boundary_groups, range_partition
from wanderlake.sources.schemas import ENTRY_LISTS
from wanderlake.sources.scratch import materialize

_ATTRIBUTE_KEYS = ["city_key", "tab", "name_key"]
_SLICE_KEYS = ["slice", *_ATTRIBUTE_KEYS]


def _compute_slice_runs(slices: DataFrame) -> DataFrame:
    """Collapse each attribute's consecutive equal readings into runs, numbered per slice."""
    # Shuffle before exploding; all later operations reuse the partitioning by slice and city.
    readings = (
        reshape.explode_entries(slices.repartition("slice", "city_key"), "slice")
        .groupBy(*_SLICE_KEYS, "seen")
        .agg(max_by(struct("value", "description"), "position").alias("reading"))
    )
    time_window = Window.partitionBy(_SLICE_KEYS).orderBy("seen")
    run_window = Window.partitionBy(_SLICE_KEYS).orderBy("run")
    return (
        readings.withColumn(
            "starts", ~col("reading").eqNullSafe(lag("reading").over(time_window))
        )
        .withColumn("run", count_if("starts").over(time_window))
        .groupBy(*_SLICE_KEYS, "run", "reading.value", "reading.description")
        .agg(F.min("seen.fetched_at").alias("valid_from"), count("*").alias("n_seen"))
        .withColumn("valid_to", lead("valid_from").over(run_window))
    )


def _merge_runs_across_slices(runs: DataFrame) -> DataFrame:
    """Merge runs into versions across slices, comparing only each slice's first and last run."""
    is_first = col("run") == 1
    is_last = col("valid_to").isNull()

    run_window = Window.partitionBy(_ATTRIBUTE_KEYS).orderBy("slice", "run")
    reading = struct("value", "description")
    is_continuation = (
        is_first & reading.eqNullSafe(lag(reading).over(run_window))
    ).cast("int")
    n_previous_runs = when(is_first, lag("run", 1, 0).over(run_window)).otherwise(0)
    boundary_runs = (
        runs.filter(is_first | is_last)
        .withColumn("step", n_previous_runs - is_continuation)
        .withColumn(
            "next_from", coalesce("valid_to", lead("valid_from").over(run_window))
        )
        .withColumn("offset", F.sum("step").over(run_window))
    )
    version = (col("run") + col("offset")).cast("int").alias("version")
    boundary_versions = boundary_runs.groupBy(
        *_ATTRIBUTE_KEYS, version, "value", "description"
    ).agg(
        F.min("valid_from").alias("valid_from"),
        max_by("next_from", "slice").alias("valid_to"),
        F.sum("n_seen").alias("n_seen"),
    )
    offsets = boundary_runs.filter(is_last & (col("run") > 2)).select(
        *_SLICE_KEYS, "offset"
    )
    interior_versions = (
        runs.filter(~is_first & ~is_last)
        .join(offsets, _SLICE_KEYS)
        .withColumn("version", version)
    )
    return boundary_versions.union(interior_versions.select(boundary_versions.columns))


def build_attribute_versions(records: DataFrame) -> DataFrame:
    """Return every `version` of each city's entries, with `valid_from`, `valid_to` and `n_seen`.

    A window per attribute would concentrate a frequently fetched city's records in a few tasks.
    To avoid this skew, runs are computed within evenly sized range partitions (slices), then
    merged for the few cities that span a slice boundary.
    """
    deduplicated = reshape.select_with_city_key(
        records.dropDuplicates(["record_id"]), *ENTRY_LISTS.values()
    )
    slices = range_partition(deduplicated, ["city_key", "seen"])
    boundary_cities = get_boundary_groups(slices, ["city_key"])
    multi_slice, single_slice = (
        _compute_slice_runs(slices.join(boundary_cities, "city_key", how))
        for how in ("semi", "anti")
    )
    versions = _merge_runs_across_slices(materialize(multi_slice, "attribute-runs"))
    single_slice = single_slice.withColumn("version", col("run").cast("int"))
    return versions.union(single_slice.select(versions.columns))

"""Exact k-nearest-neighbour search by great-circle distance, robust to spatial skew."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    conv,
    explode,
    floor,
    lit,
    log2,
    sequence,
    struct,
)

from wanderlake.functions.geo import cartesian_km, great_circle_km
from wanderlake.operators.ranking import top_per_group
from wanderlake.session import ensure_parallelism
from wanderlake.sources.scratch import materialize

# Distances are rounded for comparison; the tolerance keeps resulting ties in the search radius.
_DECIMALS = 6
_TOLERANCE_KM = 1e-5

_AXES = ("x", "y", "z")


def _z_order(place: Column) -> Column:
    """Return a place's Z-order (Morton) index. Bits are interleaved by parsing them as base 4."""

    def spread_bits(degrees: Column) -> Column:
        return conv(F.bin(floor((degrees + 180) / 360 * (1 << 29))), 4, 10).cast(
            "bigint"
        )

    return 2 * spread_bits(place["latitude"]) + spread_bits(place["longitude"])


def _with_search_radius(points_df: DataFrame, k: int, within_km: float) -> DataFrame:
    """Add `reach`, a radius in km covering each point's `k` nearest neighbours within `within_km`.

    Any `k` other points give an upper bound; points adjacent in Z-order give a tight one.
    """

    def add_radius(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            xyz = np.column_stack([batch[axis].to_numpy() for axis in _AXES])
            padded = np.pad(xyz, ((k, k), (0, 0)), constant_values=np.inf)
            shifted = (padded[shift : shift + len(xyz)] for shift in range(2 * k + 1))
            distances = np.sort(
                [np.linalg.norm(others - xyz, axis=1) for others in shifted], axis=0
            )
            yield batch.append_column(
                "reach", pa.array(np.minimum(distances[k], within_km) + _TOLERANCE_KM)
            )

    indexed_df = points_df.withColumn("curve", _z_order(col("place")))
    sorted_df = indexed_df.repartitionByRange("curve", "id").sortWithinPartitions(
        "curve", "id"
    )
    schema = points_df.withColumn("reach", lit(None).cast("double")).schema
    return sorted_df.drop("curve").mapInArrow(add_radius, schema)


def nearest_neighbours(places_df: DataFrame, k: int, within_km: float) -> DataFrame:
    """Find the `k` nearest neighbours within `within_km` of each `id` with a `place`.

    Returns `id`, `neighbour`, `distance_km` and `position`, breaking ties by the lower ID.

    Space is divided into cubic grid cells of side 2^level km. Each point probes the finest level
    that fits its search radius, where it overlaps at most eight cells, so a point in a dense
    cluster is compared with a few dozen candidates rather than the whole cluster.
    """
    points_df = places_df.select("id", "place").withColumns(cartesian_km(col("place")))
    level = ceil(log2(2 * col("reach"))).cast("int")
    points_df = _with_search_radius(points_df, k, within_km).withColumn("level", level)
    points_df = materialize(points_df, "points")
    levels = sorted(points_df.agg(collect_set("level")).first()[0])

    cell_size = F.pow(lit(2.0), "level")
    radius = col("reach")
    cell_keys = ["level", *(f"cube_{axis}" for axis in _AXES)]
    probes_df = ensure_parallelism(points_df)
    for axis in _AXES:
        cell_bounds = (
            floor((col(axis) + offset) / cell_size) for offset in (-radius, radius)
        )
        probes_df = probes_df.withColumn(
            f"cube_{axis}", explode(sequence(*cell_bounds))
        )

    # Among points with identical coordinates, only the first k + 1 can be nearest neighbours.
    candidates_df = (
        top_per_group(points_df, list(_AXES), ["id"], k + 1)
        .withColumn("level", explode(lit(levels).cast("array<int>")))
        .withColumns({f"cube_{axis}": floor(col(axis) / cell_size) for axis in _AXES})
        .select(*cell_keys, struct("id", "place", *_AXES).alias("other"))
    )
    squared_chord = " + ".join(f"pow({axis} - other.{axis}, 2)" for axis in _AXES)
    distance = great_circle_km(col("place"), col("other.place"))
    rounded_km = F.round("distance_km", _DECIMALS)
    pairs_df = (
        probes_df.join(candidates_df, cell_keys)
        .filter(f"id <> other.id AND {squared_chord} <= reach * reach")
        .select("id", col("other.id").alias("neighbour"), distance.alias("distance_km"))
    )
    return top_per_group(pairs_df, ["id"], [rounded_km, "neighbour"], k).filter(
        rounded_km <= within_km
    )

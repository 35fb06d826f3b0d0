"""Mix sources to target weights with Efraimidis-Spirakis sampling, using only DataFrame functions.

Each source is first repeated for as many full epochs as fit its target. The remainder is a weighted
sample without replacement: each document gets an exponential key divided by its quality, and the
smallest keys are selected until their sizes fill the remainder (Efraimidis and Spirakis, 2006).

Only keys and sizes are sorted, in range partitions that split up large sources. This yields one
cutoff key per source, which documents are compared against in place. Only documents tied at the
cutoff are shuffled for sorting.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    nanvl,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from wanderlake.llm.corpus import text_or_empty, row_struct, word_count
from wanderlake.llm.steps import save
from wanderlake.operators.ranking import with_position, with_preceding_aggregates
from wanderlake.operators.skew import salted_join

_MIN_QUALITY = 1e-9
_BROADCAST_BYTES = 16 << 20


def prose_quality() -> Column:
    """Return a cheap quality weight in (0, 1] that halves when 2% of bytes are special symbols."""
    n_symbols = regexp_count(text_or_empty(), lit(r"[!#$%&*<=>@^_{|}~]"))
    return 1 / (1 + 50.0 * n_symbols / greatest(octet_length("text"), lit(1)))


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a data mix.

    `weights` has one `weight` per `source`. Null is a valid source, and unlisted sources have zero
    weight. The total target is `budget` times the size of all documents. Each source's target is
    capped at `max_epochs` times its size, and the excess is redistributed by weight. A null size
    counts as 0, and documents with null or non-positive quality are sampled last.
    """

    weights: DataFrame
    budget: float = 1.0
    max_epochs: int = 3
    size: Column = field(default_factory=word_count)
    quality: Column = field(default_factory=prose_quality)
    seed: int = 0


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `cycle` round-robin to sources in code point order, nulls last."""
    sources, _ = with_position(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    cycle_index = ((col("position") - 1) % len(cycle)).cast("int")
    return sources.select("source", lit(list(cycle))[cycle_index].alias("weight"))


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add `size`, `source_size`, the source's `target` and `n_copies` to each row.

    Each source's output is within half a document of its target, however long that document is.
    The sampling key depends on the seed, quality and ID (or size if the ID is null), so reruns are
    deterministic. When rows tie, as duplicates do, only as many as fit are sampled. Null and empty
    texts have size 0, and empty input returns no rows.
    """
    plan_cols = ["size", "source_size", "target", "n_copies"]
    input_cols = [
        col("row")[name].alias(name) for name in docs.drop(*plan_cols).columns
    ]
    return _assign_copy_counts(docs, config).select(*input_cols, *plan_cols)


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row unchanged, repeated `n_copies` times as computed by `plan_mix`."""
    copies = explode(array_repeat(lit(0), "n_copies"))
    return _assign_copy_counts(docs, config).select("row", copies).select("row.*")


def _assign_copy_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    size = zeroifnull(config.size).cast("bigint")
    hash_bits = shiftrightunsigned(
        xxhash64(lit(config.seed), coalesce("doc_id", size)), 12
    )
    quality = greatest(nanvl(config.quality, lit(0.0)), lit(_MIN_QUALITY))
    key = -log((hash_bits + 0.5) / 2.0**52) / quality
    # Wrap the source in a struct to make the join key null-safe.
    source = struct("source").alias("source")
    rows = docs.select(row_struct(), source, size.alias("size"), key.alias("key"))

    sampling_keys = save(rows.drop("row"), "draws")
    weights = config.weights.groupBy(source).agg(F.sum("weight").alias("weight"))
    plan = save(
        _with_cutoffs(
            _compute_source_targets(sampling_keys, weights, config), sampling_keys
        ),
        "mix",
    )

    planned_rows = _with_tie_offsets(_join_sources(rows, plan), plan)
    midpoint_fits = zeroifnull("ahead") + col("size") / 2 < col("room")
    is_sampled = (col("key") < col("cutoff")) | (
        (col("key") == col("cutoff")) & midpoint_fits
    )
    return planned_rows.withColumn(
        "n_copies", col("n_epochs") + when(is_sampled, 1).otherwise(0)
    )


def _with_cutoffs(targets: DataFrame, sampling_keys: DataFrame) -> DataFrame:
    """Add the `cutoff` key that fills the remainder, its remaining budget (`room`) and `n_tied`."""
    key_totals = sampling_keys.groupBy("source", "key").agg(
        F.sum("size").alias("size"), count("*").alias("n_tied")
    )
    running_totals = with_preceding_aggregates(
        key_totals, ["source"], ["key"], {"before": (F.sum, "size")}
    )
    remaining = col("remainder") - zeroifnull("before")
    cutoff = F.min(
        struct(col("key").alias("cutoff"), remaining.alias("room"), "n_tied")
    )
    candidates = _join_sources(running_totals, targets).filter(col("size") >= remaining)
    cutoffs = (
        candidates.groupBy("source")
        .agg(cutoff.alias("first"))
        .select("source", "first.*")
    )
    return targets.join(cutoffs, "source", "left")


def _with_tie_offsets(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Order rows tied at a cutoff by content hash and add the total preceding size as `ahead`."""
    if plan.filter("n_tied > 1").isEmpty():
        return rows.withColumn("ahead", lit(0))
    is_tied = expr("key <=> cutoff AND n_tied > 1")
    # Exact duplicates may sort in any order; a unique ID lets range partitioning split them.
    sort_keys = {
        "content": xxhash64(to_json("row")),
        "copy": monotonically_increasing_id(),
    }
    tied_rows = save(rows.filter(is_tied).withColumns(sort_keys), "ties")
    with_offsets = with_preceding_aggregates(
        tied_rows, ["source"], list(sort_keys), {"ahead": (F.sum, "size")}
    )
    return rows.filter(~is_tied).unionByName(with_offsets, allowMissingColumns=True)


def _compute_source_targets(
    sampling_keys: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's `target` size, split into `n_epochs` and a `remainder`."""
    sizes = sampling_keys.groupBy("source").agg(
        count("*").alias("n_rows"), F.sum("size").alias("source_size")
    )
    sources = save(sizes.join(weights, "source", "left"), "sources")
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * config.max_epochs

    # Increase the size per unit of weight until no more sources reach their cap.
    size_per_weight = 0.0
    while True:
        is_capped = weight * size_per_weight >= cap
        remaining = config.budget * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_size_per_weight = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            break
        size_per_weight = next_size_per_weight

    target = least(cap.cast("double"), weight * size_per_weight)
    n_epochs = zeroifnull(floor(try_divide(target, "source_size"))).cast("int")
    remainder = target - n_epochs * col("source_size")
    return sources.withColumns(
        {"target": target, "n_epochs": n_epochs, "remainder": remainder}
    )


def _join_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join rows to their source metadata, broadcasting it if small and salting otherwise."""
    n_bytes = sources.agg(
        F.sum(zeroifnull(octet_length("source.source")) + 100)
    ).first()[0]
    if (n_bytes or 0) <= _BROADCAST_BYTES:
        return rows.join(broadcast(sources), "source")
    return salted_join(rows, sources, ["source"], ["key"])

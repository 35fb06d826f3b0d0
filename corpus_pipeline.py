"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
Only the `documents` columns are propagated, and extra columns may have any name; the last stage
adds `size`, `shard` and `slot`. Every stage processes texts of any length without truncation,
accepts nulls in any column, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from wanderlake.llm import mixing, queries
from wanderlake.llm.corpus import read_table
from wanderlake.llm.decontamination import drop_leaks
from wanderlake.llm.quality import filter_by_quality
from wanderlake.llm.sharding import shard_documents
from wanderlake.llm.simhash import drop_near_duplicates
from wanderlake.llm.steps import save

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the corpus labels.

    Scores depend only on the text: duplicate rows are kept or dropped together, and null text is
    treated as empty.
    """
    model = queries.quality_model(spark, sf_dir)
    return filter_by_quality(docs.select(*COLUMNS), model, queries.QUALITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each group of near duplicates.

    Null IDs sort last, duplicate rows collapse to one, and null, empty and blank texts form a
    single group.
    """
    shingle_words = queries.SHINGLE_WORDS
    max_distance = queries.MAX_HAMMING_DISTANCE
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words, max_distance)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus's benchmark table.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return drop_leaks(docs.select(*COLUMNS), read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target size. Upsampling duplicates rows.

    Null is treated as its own source, and null and empty texts have size zero. When rows tie on the
    sampling key, as duplicates do, only as many as fit the target are selected.
    """
    weights = mixing.cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    config = mixing.MixConfig(weights, max_epochs=queries.MAX_EPOCHS)
    return mixing.mix_documents(docs.select(*COLUMNS), config)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and slot, keeping shards nearly equal in byte size.

    Identical texts, including null and empty ones, go to widely spaced slots in the same shard.
    """
    sizing = queries.N_SHARDS, queries.ROW_OVERHEAD_BYTES
    return shard_documents(docs.select(*COLUMNS), *sizing, interleaved=True)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, writing each stage's output to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name)
    return docs

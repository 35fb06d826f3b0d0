"""Queries that run each corpus operator on a corpus directory with production settings."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    struct,
)

from wanderlake.llm import mixing, quality, toxicity
from wanderlake.llm.codes import compress_vectors
from wanderlake.llm.corpus import read_table, text_or_empty, word_count
from wanderlake.llm.decontamination import find_leaks
from wanderlake.llm.exact import DuplicateIndex
from wanderlake.llm.licenses import scan_licenses
from wanderlake.llm.lines import deduplicate_lines
from wanderlake.llm.main_text import extract_main_text
from wanderlake.llm.negatives import mine_hard_negatives
from wanderlake.llm.rules import RuleEnsemble
from wanderlake.llm.sharding import shard_documents
from wanderlake.llm.simhash import near_duplicates
from wanderlake.llm.steps import save
from wanderlake.llm.substrings import remove_repeated_substrings
from wanderlake.llm.vectors import quantise
from wanderlake.operators.skew import salted_join
from wanderlake.session import ensure_parallelism
from wanderlake.sources.scratch import new_scratch_path

N_SHARDS = 40
ROW_OVERHEAD_BYTES = 16
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
TOXICITY_CATEGORIES = ("category_1", "category_2", "category_3")
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
MAX_LINE_EDITS = 1
REPEAT_BYTES = 200
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
MINING_SCALE = 256
ANCHOR_STEP = 50
CODING_SCALE = 1024
CODE_PARTS = 4


def held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train the quality classifier on the labels in `data_dir`, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return quality.fit_quality(read_table(spark, data_dir, "documents"), labels)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in 40 shards balanced by bytes, and its text checksum."""
    docs = read_table(spark, data_dir, "documents")
    manifest_columns = ["doc_id", crc32(text_or_empty()).alias("text_crc32")]
    return shard_documents(
        docs, N_SHARDS, ROW_OVERHEAD_BYTES, columns=manifest_columns
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored_df = quality.score_quality(docs, quality_model(spark, data_dir))
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out().alias("held_out"), "score", predicted)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a data mix the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    metrics = [word_count().alias("size"), mixing.prose_quality().alias("quality")]
    metrics_df = save(docs.select("doc_id", "source", *metrics), "measures")
    config = mixing.MixConfig(
        mixing.cyclic_weights(metrics_df, SOURCE_WEIGHTS),
        max_epochs=MAX_EPOCHS,
        size=col("size"),
        quality=col("quality"),
    )
    plan_df = mixing.plan_mix(metrics_df, config).withColumn(
        "taken", expr("size * n_copies")
    )
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "n_copies"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document after removing lines within one edit of an earlier line."""
    return deduplicate_lines(read_table(spark, data_dir, "documents"), MAX_LINE_EDITS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag with its overall and per-category probabilities.

    The only label is `toxic`, so categories are derived by clustering the toxic examples by
    wording, largest cluster first. A category with no examples gets a null score.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out())
        .select("doc_id", "toxic")
    )
    examples = toxicity.sample_toxicity_examples(docs, labels)
    examples = toxicity.cluster_into_categories(examples, "toxic", TOXICITY_CATEGORIES)
    chain = toxicity.fit_classifier_chain(examples, [*TOXICITY_CATEGORIES, "toxic"])
    null_scores = {
        f"{name}_score": lit(None).cast("double") for name in TOXICITY_CATEGORIES
    }
    return toxicity.score_toxicity(docs.withColumns(null_scores), chain).select(
        "doc_id",
        (col("toxic_score") > TOXICITY_THRESHOLD).alias("toxic"),
        "toxic_score",
        *null_scores,
        held_out().alias("held_out"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different parameters."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the id to keep."""
    index = DuplicateIndex(
        spark, f"{data_dir}/documents.parquet", new_scratch_path(spark, "duplicates")
    )
    index.catch_up()
    digest = lower(F.hex("digest")).alias("text_sha256")
    return index.verdicts().select("doc_id", "keep_id", "group_size", "kept", digest)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's duplicate spans of 200+ bytes and hash the remaining text."""
    cleaned_df = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), REPEAT_BYTES
    )
    return cleaned_df.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license notices in each document and the most restrictive one."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its connected component at Hamming distance <= 2."""
    docs = read_table(spark, data_dir, "documents")
    components_df = near_duplicates(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)
    return components_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def mine_embeddings(embeddings: DataFrame) -> DataFrame:
    """Mine three hard negatives for each of the five positives of every 50th embedding."""
    vectors_df = embeddings.withColumn("vector", quantise("embedding", MINING_SCALE))
    return mine_hard_negatives(vectors_df, col("vec_id") % ANCHOR_STEP == 0)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's 4-byte code, its error, its label's error and the codebook digest."""
    vector = quantise("embedding", CODING_SCALE).alias("vector")
    # Wrap the label in a struct to make the join key null-safe.
    label_key = struct("label").alias("kind")
    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", label_key, vector
    )
    encoded_df, codebooks = compress_vectors(vectors_df, CODE_PARTS)
    encoded_df = save(encoded_df.drop("vector"), "codes")
    label_errors_df = encoded_df.groupBy("kind").agg(
        F.sum("error").alias("label_error"), count("*").alias("n_rows")
    )
    hex_codes = (lpad(F.hex(col("codes")[part]), 2, "0") for part in range(CODE_PARTS))
    digest = hashlib.sha256(",".join(map(str, codebooks.flat)).encode()).hexdigest()
    return salted_join(
        encoded_df, save(label_errors_df, "label-errors"), ["kind"], ["vec_id"]
    ).select(
        "vec_id",
        lower(concat(*hex_codes)).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, with its character count."""
    pages_df = extract_main_text(
        ensure_parallelism(read_table(spark, data_dir, "pages"))
    )
    return pages_df.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )

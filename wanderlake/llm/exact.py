"""Exact deduplication with stateful streaming, using only DataFrame functions.

One stream logs the digest of each document that lands in a Parquet folder. A second keeps state per
digest in RocksDB, without expiry: the row count, and the id and locator (file and row index) of the
canonical row. Texts are never stored in the state. Rows that share a digest are fetched by locator
and compared in full, so a hash collision never merges different texts.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    replace,
    sha2,
    shiftright,
    struct,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from wanderlake.llm.corpus import ASCII_SPACES, text_or_empty, row_struct
from wanderlake.llm.steps import save
from wanderlake.operators.skew import salted_join
from wanderlake.sources.files import HadoopFiles

_DOCUMENT_SCHEMA = "doc_id bigint, text string"
_LOCATOR_TYPE = "struct<file string, row bigint>"
_ARRIVAL_SCHEMA = f"doc_id bigint, n_chars int, digest binary, locator {_LOCATOR_TYPE}"
_STATE_SCHEMA = (
    f"digest binary, n_rows bigint, keep_id bigint, keep_locator {_LOCATOR_TYPE}"
)

# Approximate size ratio of the documents to the digest log.
_TEXT_PER_DIGEST_BYTE = 32

_ROCKSDB_STATE_CONF = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.boundedMemoryUsage": "true",
    "rocksdb.maxMemoryUsageMB": "256",
    # The stream stops once it has caught up, so executors need not keep its state stores open.
    "unloadOnCommit": "true",
}


def without_spaces(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return reduce(lambda acc, space: replace(acc, lit(space)), ASCII_SPACES, text)


def sha256(content: Column) -> Column:
    return unhex(sha2(content, 256))


@dataclass(frozen=True)
class DuplicateIndex:
    """Incremental index, stored in `folder`, of `source` documents with equal normalised text.

    `source` is a Parquet file or an append-only folder. Each group of duplicates has exactly one
    canonical row, chosen by most code points, then lowest id (nulls last), then lowest locator.
    Null, empty and blank texts are treated as equal. Texts of any length are compared in full, and
    an empty source yields no rows. Files are ingested regardless of age, and a backlog is processed
    in micro-batches of about `bytes_per_core` bytes per core.
    """

    spark: SparkSession
    source: str
    folder: str
    normalise: Callable[[Column], Column] = without_spaces
    digest: Callable[[Column], Column] = sha256
    bytes_per_core: int = 32 << 20

    def catch_up(self) -> None:
        """Ingest the files added since the last call, or resume an interrupted run."""
        session = self.spark.newSession()
        partitions_key = "spark.sql.shuffle.partitions"
        session.conf.set(partitions_key, self.spark.conf.get(partitions_key))
        for name, value in _ROCKSDB_STATE_CONF.items():
            session.conf.set(f"spark.sql.streaming.stateStore.{name}", value)
        for table in ("arrivals", "changes"):
            HadoopFiles(session).make_folder(f"{self.folder}/{table}")

        batch_bytes = self.bytes_per_core * self.spark.sparkContext.defaultParallelism
        digest_bytes = batch_bytes // _TEXT_PER_DIGEST_BYTE + 1
        doc_stream = _read_file_stream(
            session, self._as_stream_path(), _DOCUMENT_SCHEMA, batch_bytes
        )
        arrivals = doc_stream.select(
            "doc_id",
            length(text_or_empty()).alias("n_chars"),
            self.digest(self.normalise(text_or_empty())).alias("digest"),
            _row_locator(doc_stream),
        )
        log_writer = arrivals.writeStream.format("parquet").option(
            "path", f"{self.folder}/arrivals"
        )
        self._run(log_writer, "progress")

        digest_stream = _read_file_stream(
            session, f"{self.folder}/arrivals", _ARRIVAL_SCHEMA, digest_bytes
        )
        state_writer = _select_canonical_rows(
            digest_stream, "digest"
        ).writeStream.outputMode("update")
        self._run(state_writer.foreachBatch(self._log_changes), "state")

    def verdicts(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and `locator` per ingested row."""
        changes = self._read("changes", _STATE_SCHEMA).filter(col("n_rows") > 1)
        latest = F.max(struct("n_rows", "keep_id", "keep_locator")).alias("latest")
        duplicate_digests = save(
            changes.groupBy("digest").agg(latest).select("digest", "latest.*"), "state"
        )
        arrivals = self._read("arrivals", _ARRIVAL_SCHEMA)
        joined = save(
            salted_join(arrivals, duplicate_digests, ["digest"], ["locator"], "left"),
            "matched",
        )

        unique_rows = joined.filter(isnull("n_rows")).withColumns(
            {"n_rows": lit(1), "keep_id": col("doc_id"), "keep_locator": col("locator")}
        )
        verified_rows = self._check_bytes(joined.filter(isnotnull("n_rows")))
        return unique_rows.unionByName(verified_rows).select(
            "doc_id",
            "keep_id",
            col("n_rows").alias("group_size"),
            (col("locator") == col("keep_locator")).alias("kept"),
            "digest",
            "locator",
        )

    def distinct_documents(self) -> DataFrame:
        """Return the deduplicated rows with all source columns."""
        canonical_rows = self.verdicts().filter("kept")
        return _fetch_rows(self.spark.read.parquet(self.source), canonical_rows).select(
            "row.*"
        )

    def _check_bytes(self, candidates: DataFrame) -> DataFrame:
        """Compare each candidate's content with its canonical row's and regroup hash collisions."""
        fetched = _fetch_rows(
            self.spark.read.schema(_DOCUMENT_SCHEMA).parquet(self.source), candidates
        )
        content = self.normalise(text_or_empty()).alias("content")
        contents = fetched.select("locator", "row.text").select("locator", content)
        with_content = save(candidates.join(contents, "locator"), "contents")
        if with_content.count() != candidates.count():
            raise RuntimeError(
                f"rows that were taken in from {self.source} are no longer there"
            )

        canonical_rows = with_content.filter(col("locator") == col("keep_locator"))
        canonical_texts = canonical_rows.select(
            "digest", col("content").alias("original")
        )
        paired = salted_join(
            with_content,
            canonical_texts,
            ["digest"],
            ["locator"],
            counts=canonical_rows,
        )
        mismatched_content = when(col("content") != col("original"), col("content"))
        compared = save(
            paired.select(*candidates.columns, mismatched_content.alias("content")),
            "compared",
        )

        collisions = compared.filter(isnotnull("content")).drop(
            "n_rows", "keep_id", "keep_locator"
        )
        if collisions.isEmpty():
            return candidates
        regrouped = salted_join(
            collisions,
            _select_canonical_rows(collisions, "content"),
            ["content"],
            ["locator"],
        )
        collision_counts = collisions.groupBy("digest").agg(count("*").alias("n_lost"))
        confirmed = salted_join(
            compared.filter(isnull("content")),
            collision_counts,
            ["digest"],
            ["locator"],
            "left",
            canonical_rows,
        ).withColumn("n_rows", col("n_rows") - zeroifnull("n_lost"))
        return confirmed.select(*candidates.columns).union(
            regrouped.select(*candidates.columns)
        )

    def _log_changes(self, batch_df: DataFrame, _batch_id: int) -> None:
        # Readers take the row with the highest count per digest, so a replayed batch is harmless.
        batch_df.write.mode("append").parquet(f"{self.folder}/changes")

    def _run(self, writer: DataStreamWriter, checkpoint: str) -> None:
        writer = writer.option("checkpointLocation", f"{self.folder}/{checkpoint}")
        writer.trigger(availableNow=True).start().awaitTermination()

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}")

    def _as_stream_path(self) -> str:
        """Return the source path, as a glob if it is a file, since streams need a folder or glob."""
        if not HadoopFiles(self.spark).is_file(self.source):
            return self.source
        return re.sub(r"[^/]+$", r"{\g<0>}", self.source)


def _read_file_stream(
    spark: SparkSession, path: str, schema: str, batch_bytes: int
) -> DataFrame:
    # By default Spark would ignore a file that is a week older than the newest one.
    reader = spark.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=batch_bytes
    )
    return reader.schema(schema).parquet(path)


def _row_locator(source_df: DataFrame) -> Column:
    file_path, row_index = (
        source_df.metadataColumn("_metadata")[name]
        for name in ("file_path", "row_index")
    )
    return struct(file_path.alias("file"), row_index.alias("row")).alias("locator")


def _select_canonical_rows(arrivals: DataFrame, key: str) -> DataFrame:
    """Return `n_rows` and the canonical row per `key`, with partial aggregation before the shuffle."""
    canonical = F.min(struct(-col("n_chars"), isnull("doc_id"), "doc_id", "locator"))
    return arrivals.groupBy(key).agg(
        count("*").alias("n_rows"),
        canonical["doc_id"].alias("keep_id"),
        canonical["locator"].alias("keep_locator"),
    )


def _fetch_rows(source_df: DataFrame, locators: DataFrame) -> DataFrame:
    """Fetch the source `row` for each requested `locator`.

    Locators are packed into 64-bit masks and materialised, so Spark can broadcast them when they
    are small enough and drop unneeded texts during the scan.
    """
    row_index = col("locator.row")
    block = struct("locator.file", shiftright(row_index, 6).alias("number")).alias(
        "block"
    )
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), (row_index % 64).cast("int")
    )
    masks = save(locators.groupBy(block).agg(bit_or(bit).alias("mask")), "locators")
    joined = (
        source_df.select(row_struct(), _row_locator(source_df))
        .select("*", block)
        .join(masks, "block")
    )
    return joined.filter(col("mask").bitwiseAND(bit) != 0).select("row", "locator")

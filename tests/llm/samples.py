"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable
from itertools import product
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

_SYLLABLES = "ba ke li mo nu pa re si to vu wé zo".split()
WORDS = ["".join(parts) for n in (1, 2, 3) for parts in product(_SYLLABLES, repeat=n)]

# Column names used internally by the operators or Spark, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *"row doc key size slot shard score count n_rows n_copies salt slice position digest".split(),
    *"words lines line number fingerprint statistics data start locator toxic_score".split(),
    "_metadata",
    "a.b",
)


def generate_text(seed: int, n_words: int = 80) -> str:
    """Generate sentences of synthetic words with occasional line breaks."""
    rng, sentences = Random(seed), []
    while n_words > 0:
        words = [rng.choice(WORDS[: rng.choice((12, 150, 2000))]) for _ in range(10)]
        ending = rng.choice((". ", ". ", ".\n"))
        sentences.append(" ".join(words[:n_words]).capitalize() + ending)
        n_words -= 10
    return "".join(sentences).strip()


def edge_case_rows() -> list[tuple]:
    """Return edge cases: null/duplicate IDs, duplicate rows, and null/empty/blank/long texts."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "Ünï code 😀 ONE"),
        (9005, generate_text(9005, 40_000)),
        (9006, generate_text(9006)),
        (9006, generate_text(9006)),
        (9007, generate_text(9007)),
        (9007, generate_text(9008)),
        (None, generate_text(9009)),
        (None, generate_text(9010)),
        (None, None),
        (-5, "x"),
    ]


def arrow_table(rows: Iterable[tuple], **types: pa.DataType) -> pa.Table:
    schema = pa.schema(types or {"doc_id": pa.int64(), "text": pa.string()})
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark, rows: Iterable[tuple], **types: pa.DataType) -> DataFrame:
    """Create a three-partition DataFrame with the given schema (default: `doc_id`, `text`)."""
    return spark.createDataFrame(arrow_table(rows, **types)).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def assert_no_python_udfs(spark, first_execution_id: int) -> None:
    """Assert that no query from `first_execution_id` onward used a Python UDF.

    Get the ID from `next_execution_id(spark)` before running the queries.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()
    executions = map(
        status_store.execution, range(first_execution_id, next_execution_id(spark))
    )
    plans = "".join(
        e.get().physicalPlanDescription() for e in executions if e.isDefined()
    )
    assert plans and not any(
        node in plans for node in ("EvalPython", "InArrow", "InPandas")
    )


def next_execution_id(spark) -> int:
    """Return the execution ID that Spark will assign to the session's next query."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    return executions.last().executionId() + 1 if executions.size() else 0

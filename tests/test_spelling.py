"""Test which columns the fuzzy join shuffles."""

import re

from pyspark.sql.functions import col

from tests.support import assert_same_rows, get_executed_plan
from wanderlake.operators.spelling import join_within_one_edit


def test_variants_are_shuffled_without_payload_columns(spark, many_partitions):
    left = [
        ("aab", 1, "x"),
        ("aab", 1, "y"),
        ("aab", 2, "z"),
        ("", 1, "e"),
        (None, 1, "n"),
    ]
    right = [
        ("ab", 1, "p"),
        ("aba", 1, "q"),
        ("aab", 2, None),
        ("a", 1, "r"),
        ("ab", None, "s"),
    ]
    pairs = join_within_one_edit(
        *(
            spark.createDataFrame(left * 2, "a string, land int, a_load string"),
            col("a"),
        ),
        *(spark.createDataFrame(right, "b string, land int, b_load string"), col("b")),
        same=["land"],
    )
    assert_same_rows(
        pairs.select("a_load", "b_load", "distance"),
        [("x", "p", 1), ("y", "p", 1), ("z", None, 0), ("e", "r", 1)],
    )
    projections = re.findall(r"Project \[.* AS pattern#.*", get_executed_plan(pairs))
    assert len(projections) == 2 and not any(
        "_load" in columns for columns in projections
    )

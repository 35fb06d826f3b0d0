"""Test indexes built over a batch of HTML outlines. All markup is synthetic."""

import sys

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wanderlake.functions.indexes import Indexes
from wanderlake.functions.outline import OUTLINE_SCHEMA, TagMatcher, outline


def build_indexes(*documents: str) -> Indexes:
    matcher = TagMatcher([frozenset([("", tag)]) for tag in "pb"], [])
    arrow_type = to_arrow_type(StructType.fromDDL(OUTLINE_SCHEMA))
    outlines = pa.array([outline(html, matcher) for html in documents], arrow_type)
    return Indexes(pa.RecordBatch.from_struct_array(outlines))


def test_pages_are_indexed_independently(spark):
    indexes = build_indexes("<p> é", "", "<b> </b><p><b>x</b>yz")
    assert indexes.landmark([0, 1]).to_pylist() == [None, None, 4]
    assert indexes.first([1]).to_pylist() == [
        [None] * 3,
        [None],
        [1, None, None, 4, *[None] * 3],
    ]
    assert indexes.n_inside(1).to_pylist() == [[0, 0, 0], [0], [2, 0, 0, 1, 0, 0, 0]]
    assert indexes.n_before(0).to_pylist() == [[0, 1, 1], [0], [0, 0, 0, 1, 1, 1, 1]]
    assert indexes.pieces("stripped").to_pylist() == [["é"], [], ["x", "yz"]]
    assert indexes.n_chars("plain").to_pylist() == [
        [2, 2, 2],
        [0],
        [4, 1, 1, 3, 1, 1, 2],
    ]


def test_strips_all_unicode_whitespace(spark):
    whitespace = "".join(filter(str.isspace, map(chr, range(sys.maxunicode + 1))))
    assert build_indexes(f"{whitespace}a b{whitespace}").pieces(
        "stripped"
    ).to_pylist() == [["a b"]]

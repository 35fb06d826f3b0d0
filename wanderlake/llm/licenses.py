"""License detection using patience alignment.

Spark tokenizes each document and selects candidate notices by vocabulary overlap. Only documents
with candidates send their tokens to Python, which aligns them with the notices in a sliding window.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_intersect,
    array_max,
    array_position,
    array_remove,
    arrow_udf,
    col,
    exists,
    explode,
    get,
    greatest,
    lit,
    split,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from wanderlake.llm.corpus import tokenise_text
from wanderlake.llm.license_notices import (
    FAMILIES,
    NOTICES,
    ALL_RIGHTS_RESERVED,
    Notice,
)
from wanderlake.llm.patience import align

# Inserted names, years, etc. may make a match up to 50% longer than the notice.
_MAX_SPAN_RATIO = 1.5

# A license grant within this many words of a copyright line belongs to the same header.
_HEADER_WORDS = 40

_FINDING_TYPE = pa.struct(
    {
        "license": pa.string(),
        "family": pa.string(),
        "first_word": pa.int32(),
        "n_words": pa.int32(),
        "coverage": pa.float64(),
    }
)


class _Template(NamedTuple):
    notice: Notice
    words: list[str]
    required: frozenset[str]
    n_needed: int


def scan_licenses(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES, min_coverage: float = 0.8
) -> DataFrame:
    """Return each row's `doc_id`, governing `license`, `family` and `coverage`, and all `findings`.

    A notice matches when a span of text aligns with at least `min_coverage` of its words, including
    all required words. Case, punctuation and line breaks are ignored. Overlaps are resolved by best
    fit, then position, then license name. Findings are in text order, each with a zero-based
    `first_word` and `n_words`. The first finding in the most restrictive family governs, except
    that a license grant in the same header overrides 'All rights reserved'.

    The full text is searched. The three summary columns are null when nothing matches, including
    for null and empty text. IDs may be null, duplicate rows get the same result, and empty input
    returns no rows.
    """
    if not notices or not 0 < min_coverage <= 1:
        raise ValueError(
            "a scan needs notices, and a min_coverage above 0 and at most 1"
        )
    templates = [_build_template(notice, min_coverage) for notice in notices]

    @arrow_udf(from_arrow_type(pa.list_(_FINDING_TYPE)))
    def match_notices(word_lists: pa.Array, candidate_lists: pa.Array) -> pa.Array:
        findings = (
            (
                _match_templates(words.as_py(), (templates[i] for i in candidates))
                if candidates
                else []
            )
            for words, candidates in zip(word_lists, candidate_lists.to_pylist())
        )
        return pa.array(findings, pa.list_(_FINDING_TYPE))

    vocabulary = _word_array_literal(
        {word for template in templates for word in template.words}
    )
    candidate_ids = [
        when(_has_enough_words(template), i) for i, template in enumerate(templates)
    ]
    # Use explode so the optimizer does not repeat the tokenization for every reference to `words`.
    candidates_df = (
        docs.select("doc_id", explode(array(tokenise_text())).alias("words"))
        .withColumn("known", array_intersect("words", vocabulary))
        .withColumn("candidates", array_compact(array(*candidate_ids)))
    )
    words = when(F.size("candidates") > 0, col("words"))
    findings_df = candidates_df.select(
        "doc_id", match_notices(words, "candidates").alias("findings")
    )

    ranks = transform("findings", _restrictiveness_rank)
    governing = get("findings", array_position(ranks, array_max(ranks)).cast("int") - 1)
    summary_cols = (
        governing[name].alias(name) for name in ("license", "family", "coverage")
    )
    return findings_df.select("doc_id", *summary_cols, "findings")


def _restrictiveness_rank(finding: Column, index: Column) -> Column:
    """Rank a finding by restrictiveness, using 0 for a copyright line near a license grant."""

    def is_nearby_grant(other: Column) -> Column:
        pairs = (finding, other), (other, finding)
        gap = greatest(
            *(b["first_word"] - a["first_word"] - a["n_words"] for a, b in pairs)
        )
        return (other["license"] != ALL_RIGHTS_RESERVED) & (gap <= _HEADER_WORDS)

    nearby = array(*(get("findings", index + offset) for offset in (-1, 1, 2, 3)))
    is_overridden = (finding["license"] == ALL_RIGHTS_RESERVED) & exists(
        nearby, is_nearby_grant
    )
    return when(is_overridden, 0).otherwise(
        array_position(lit([*FAMILIES]), finding["family"])
    )


def _build_template(notice: Notice, min_coverage: float) -> _Template:
    words, required = (
        re.findall(r"[^\W_]+", t.lower()) for t in (notice.text, notice.required)
    )
    if not words or notice.family not in FAMILIES:
        raise ValueError(
            f"the notice of {notice.license} needs words, and a family of {FAMILIES}"
        )
    n_needed = math.ceil(round(min_coverage * len(words), 9))
    return _Template(notice, words, frozenset(required), n_needed)


def _has_enough_words(template: _Template) -> Column:
    """Check whether the `known` words could cover the template.

    Each missing distinct word leaves at least one template word unmatched.
    """
    n_missing = F.size(array_except(_word_array_literal(set(template.words)), "known"))
    has_required = (
        F.size(array_except(_word_array_literal(template.required), "known")) == 0
    )
    return has_required & (n_missing <= len(template.words) - template.n_needed)


def _word_array_literal(words: Iterable[str]) -> Column:
    return array_remove(split(lit(" ".join(sorted(words))), " "), "")


def _match_templates(words: list[str], templates: Iterable[_Template]) -> list[tuple]:
    """Return the best non-overlapping alignments in text order."""
    alignments = [
        match for template in templates for match in _find_alignments(words, template)
    ]
    covered, findings = bytearray(len(words)), []
    for _, start, end, coverage, notice in sorted(alignments):
        if not any(covered[start:end]):
            covered[start:end] = b"\1" * (end - start)
            findings.append(
                (notice.license, notice.family, start, end - start, coverage)
            )
    return sorted(findings, key=lambda finding: finding[2])


def _find_alignments(words: list[str], template: _Template) -> Iterator[tuple]:
    """Yield (cost, start, end, coverage, notice) for each qualifying alignment.

    The cost is the number of unmatched words minus twice the number of matched pairs.
    """
    size = len(template.words)
    vocabulary = set(template.words)
    start_words = set(template.words[: size - template.n_needed + 1])
    window_size = int(size * _MAX_SPAN_RATIO)
    skip_until = 0
    for offset, word in enumerate(words):
        if offset < skip_until or word not in start_words:
            continue
        window = words[offset : offset + window_size]
        if len(vocabulary.difference(window)) > size - template.n_needed:
            continue
        matched = [offset + i for i, _ in align(window, template.words)]
        if len(matched) < template.n_needed or not template.required <= {
            words[i] for i in matched
        }:
            continue
        start, end = matched[0], matched[-1] + 1
        if end - start <= _MAX_SPAN_RATIO * len(matched):
            n_unmatched = size + (end - start) - 2 * len(matched)
            yield n_unmatched - 2 * len(matched), start, end, len(
                matched
            ) / size, template.notice
            skip_until = skip_until if n_unmatched else end

"""Language-independent text statistics."""

import unicodedata
from collections import Counter
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from wanderlake.llm.corpus import valid_text

_SENTENCE_MARKS = ".,;:?'\"()-。，、"
_SENTENCE_ENDS = (".", "!", "?", '"', "。")
_SHORT_WORD_LENGTH = 3


class Statistics(NamedTuple):
    """Per-text metrics. Shares are fractions of characters, words or non-blank lines (0 if none)."""

    n_words: float
    mean_word_length: float
    words_per_line: float
    letter_share: float
    upper_case_share: float
    digit_share: float
    punctuation_share: float
    symbol_share: float
    short_word_share: float
    distinct_word_share: float
    top_word_share: float
    echoed_word_share: float
    distinct_line_share: float
    finished_line_share: float


def text_statistics() -> Column:
    """Return a struct column of `Statistics` computed over the full text."""

    @arrow_udf(", ".join(f"{name} double" for name in Statistics._fields))
    def statistics(texts: pa.Array) -> pa.Array:
        rows = np.array([compute_statistics(text.as_py()) for text in texts], float)
        columns = rows.reshape(-1, len(Statistics._fields)).T
        return pa.StructArray.from_arrays(list(columns), Statistics._fields)

    return statistics(valid_text())


def compute_statistics(text: str) -> Statistics:
    words = text.split()
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    n_chars = max(len(text), 1)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    class_counts = _count_character_classes(text)
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    return Statistics(
        n_words=len(words),
        mean_word_length=word_lengths.sum() / n_words,
        words_per_line=len(words) / n_lines,
        letter_share=(class_counts["letter"] + class_counts["upper"]) / n_chars,
        upper_case_share=class_counts["upper"] / n_chars,
        digit_share=class_counts["digit"] / n_chars,
        punctuation_share=class_counts["punctuation"] / n_chars,
        symbol_share=class_counts["symbol"] / n_chars,
        short_word_share=np.count_nonzero(word_lengths <= _SHORT_WORD_LENGTH) / n_words,
        distinct_word_share=len(word_counts) / n_words,
        top_word_share=max(word_counts.values(), default=0) / n_words,
        echoed_word_share=sum(map(eq, words, words[1:])) / n_words,
        distinct_line_share=len(set(lines)) / n_lines,
        finished_line_share=sum(line.endswith(_SENTENCE_ENDS) for line in lines)
        / n_lines,
    )


def _count_character_classes(text: str) -> Counter:
    counts = np.bincount(np.frombuffer(text.encode("utf-32-le"), "<u4"))
    code_points = np.flatnonzero(counts)
    class_counts = Counter()
    for code_point, count in zip(code_points.tolist(), counts[code_points].tolist()):
        class_counts[_classify_character(chr(code_point))] += count
    return class_counts


def _classify_character(character: str) -> str:
    if unicodedata.category(character)[0] in "LM":
        return "upper" if character.isupper() else "letter"
    if character.isspace():
        return "space"
    if character.isdigit():
        return "digit"
    return "punctuation" if character in _SENTENCE_MARKS else "symbol"

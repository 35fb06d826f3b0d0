"""Encode texts as templates, masking numbers, units, names and pronouns with typed placeholders.

Each token is encoded in 64 bits: a hash of its case-folded form, with the token kind and a
continuation flag in the low bits.
"""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

WORD, NUMBER, UNIT, NAME, PRONOUN = range(5)
KIND_BITS = 7
# Set on a name that is separated from the next word by exactly one space.
_CONTINUATION_FLAG = 8

# Token kinds masked in each mode. Names are detected by capitalisation alone, so the modes that
# leave names unmasked catch duplicates whose case was changed.
MASKED_KINDS_BY_MODE = (
    (),
    (NUMBER, UNIT),
    (NUMBER, UNIT, NAME, PRONOUN),
    (NUMBER, UNIT),
    (),
)
# Mode in which consecutive numbers, such as the terms of a sum, each get their own slot.
TERMWISE_MODE = 3
# Mode restricted to very short texts, which must match in full.
WHOLE_TEXT_MODE = 4
WHOLE_TEXT_TOKENS = 8

# Kana and Han characters. They are written without spaces, so each is a token.
CJK_RANGES = "\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U000323af"

# English number words.
_NUMBER_WORDS = frozenset(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen""".split()
)
# Units of money, length, mass, volume, time, speed and proportion; a plural s is allowed.
_UNITS = frozenset("""$ € £ ¥ dollar cent euro pound yen
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch inches foot feet ft yard mile
    mg g kg milligram gram kilogram ton tonne ounce oz lb
    ml l milliliter millilitre liter litre gallon quart pint
    second minute hour day week month year
    mph kph knot
    % percent ° degree""".split())
# English pronouns, which vary with the names they refer to.
_PRONOUNS = frozenset(
    "he him his himself she her hers herself they them their theirs themselves".split()
)
# Words that commonly start a sentence or question; not treated as names even when capitalised.
_SENTENCE_STARTERS = frozenset(
    """a an the this that each every it we you there how what when where which who why if then
    after before at in on for from to with and but""".split()
)

_LETTER = rf"[^\W\d_{CJK_RANGES}]"
_TOKEN = re.compile(
    rf" ?+([a-z]++{_LETTER}*+|{_LETTER}++(?: (?=\w))?|\d+(?:[.,]\d+)*|[$€£¥%°]|[^\W_])"
)
_TOKENS_PER_STEP = 50_000
_TOKEN_CACHE_SIZE = 200_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TemplateEncoding(NamedTuple):
    """Per-token arrays: source text index, template symbol and slot value (0 if unmasked)."""

    owners: np.ndarray
    symbols: np.ndarray
    slots: np.ndarray

    def windows(self, max_size: int, salt: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each window size with the hash at every offset. Windows may cross text boundaries."""
        hashes = np.full(len(self.symbols) + 1, salt, np.uint64)
        for size in range(1, min(max_size, len(self.symbols)) + 1):
            hashes = (hashes[:-1] + self.symbols[size - 1 :]) * _HASH_MULTIPLIER
            yield size, hashes


class Tokeniser(dict):
    """Encodes texts as token codes, caching the codes of recent tokens."""

    def __missing__(self, token: str) -> int:
        normalised = token.casefold().rstrip()
        if normalised[0].isdigit() or normalised in _NUMBER_WORDS:
            kind = NUMBER
        elif normalised.removesuffix("s") in _UNITS or normalised in _UNITS:
            kind = UNIT
            normalised = normalised.removesuffix("s")
        elif normalised in _PRONOUNS:
            kind = PRONOUN
        else:
            is_name = (
                token[0].isupper()
                and not token.isupper()
                and normalised not in _SENTENCE_STARTERS
            )
            kind = NAME if is_name else WORD
        flag = _CONTINUATION_FLAG if kind == NAME and token.endswith(" ") else 0
        code = self[token] = (
            xxh3_64_intdigest(normalised) & ~(KIND_BITS | _CONTINUATION_FLAG)
            | kind
            | flag
        )
        return code

    def steps(self, texts: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield per-token text indices and codes in batches, never splitting a text."""
        text_indices, codes, n_tokens = [], [], 0
        for index, text in enumerate(texts):
            tokens = _TOKEN.findall(text)
            codes.append(
                np.fromiter(map(self.__getitem__, tokens), np.uint64, len(tokens))
            )
            text_indices.append(np.full(len(tokens), index))
            n_tokens += len(tokens)
            if n_tokens >= _TOKENS_PER_STEP:
                yield np.concatenate(text_indices), np.concatenate(codes)
                text_indices, codes, n_tokens = [], [], 0
                if len(self) > _TOKEN_CACHE_SIZE:
                    self.clear()
        if n_tokens:
            yield np.concatenate(text_indices), np.concatenate(codes)


def read(text_indices: np.ndarray, codes: np.ndarray, mode: int) -> TemplateEncoding:
    """Encode tokens as a template, masking the kinds in `MASKED_KINDS_BY_MODE[mode]`.

    Except in `TERMWISE_MODE`, consecutive masked tokens of the same kind, such as a full name,
    collapse into one slot. Punctuation and line breaks end a name, so a preceding label or heading
    is not merged into it.
    """
    if mode == WHOLE_TEXT_MODE:
        is_short = (np.bincount(text_indices) <= WHOLE_TEXT_TOKENS)[text_indices]
        text_indices = text_indices[is_short]
        codes = codes[is_short]
    ends_name = codes & np.uint64(KIND_BITS | _CONTINUATION_FLAG) == NAME
    codes = codes & ~np.uint64(_CONTINUATION_FLAG)
    kinds = codes & np.uint64(KIND_BITS)
    is_slot = np.isin(np.arange(KIND_BITS + 1), MASKED_KINDS_BY_MODE[mode])[
        kinds.view(np.int64)
    ]
    symbols = np.where(is_slot, kinds * _HASH_MULTIPLIER, codes - kinds)
    continues_run = (
        is_slot[1:]
        & (symbols[1:] == symbols[:-1])
        & (text_indices[1:] == text_indices[:-1])
    )
    continues_run &= ~ends_name[:-1]
    if mode == TERMWISE_MODE or not continues_run.any():
        return TemplateEncoding(text_indices, symbols, codes * is_slot)
    run_starts = np.flatnonzero(np.append(True, ~continues_run))
    prefix_sums = np.append(np.uint64(0), np.cumsum(codes - kinds))
    slot_values = (
        np.diff(prefix_sums[np.append(run_starts, len(codes))]) + kinds[run_starts]
    )
    return TemplateEncoding(
        text_indices[run_starts], symbols[run_starts], slot_values * is_slot[run_starts]
    )

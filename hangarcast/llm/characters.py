"""Vectorized word tokenization and hashing over texts packed into one array of code points."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import cache, cached_property, lru_cache

import numpy as np
import regex

from hangarcast.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets

# Regex classes for word characters. They match the same characters in Python and in Spark.
LETTERS = r"[\p{L}\p{M}]"
LETTERS_AND_DIGITS = r"[\p{L}\p{M}\p{N}]"
NON_SPACE = r"[^\p{Z}\p{Cc}]"


def code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def utf8_widths(codes: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte length of each code point."""
    return sum(
        (codes >= threshold).view(np.uint8) for threshold in (0, 0x80, 0x800, 0x10000)
    )


@cache
def members(character_class: str) -> np.ndarray:
    """Build a boolean lookup table of character class membership, indexed by code point."""
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    all_chars = codes.tobytes().decode("utf-32-le", "surrogatepass")
    table = np.zeros(len(codes), bool)
    for match in regex.finditer(f"{character_class}+", all_chars):
        table[match.start() : match.end()] = True
    return table


@cache
def _symbol_table(character_class: str, fold_case: bool) -> np.ndarray:
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    if fold_case:
        for code in np.flatnonzero(members(r"\p{Cased}")).tolist():
            folded = chr(code).casefold()
            table[code] = ord(folded if len(folded) == 1 else chr(code).lower()[0])
    return table * members(character_class)


@lru_cache(maxsize=1)
def _hash_powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    base, inverse = (
        np.full(1 << bits, n, np.uint64)
        for n in (GOLDEN_GAMMA, pow(GOLDEN_GAMMA, -1, 2**64))
    )
    return np.cumprod(base, out=base), np.cumprod(inverse, out=inverse)


class WordBatch:
    """A batch of texts tokenized into words, which are maximal runs of one character class.

    ``codes`` holds the concatenated texts, with a newline before and after each. ``symbols`` is
    the same array with non-word characters set to 0, and ``starts`` and ``ends`` index into both.
    ``text_of`` maps each word to its text index. ``first_word`` holds each text's word offset,
    plus a final end offset.
    """

    def __init__(
        self, texts: Sequence[str], character_class: str, fold_case: bool = True
    ):
        self.codes = code_points("\n".join(["", *texts, ""]))
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.symbols = _symbol_table(character_class, fold_case).take(self.codes)
        is_word_char = self.symbols != 0
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.first_word = np.searchsorted(self.starts, self.text_starts)
        self.text_of = np.repeat(np.arange(len(texts)), np.diff(self.first_word))

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.hash(self.starts, self.ends)

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute position-independent hashes of spans of ``symbols``, in O(1) per span."""
        sums, inverse_powers = self._prefix_sums
        poly_hashes = (
            sums[ends - 1] - sums[starts - 1] * (starts > 0)
        ) * inverse_powers[starts]
        return mix64(poly_hashes * GOLDEN_GAMMA + (ends - starts).astype(np.uint64))

    def byte_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start and end UTF-8 byte offsets, relative to its own text."""
        byte_offsets = lengths_to_offsets(utf8_widths(self.codes))
        text_offsets = byte_offsets[self.text_starts][self.text_of]
        return (
            byte_offsets[self.starts] - text_offsets,
            byte_offsets[self.ends] - text_offsets,
        )

    @cached_property
    def _prefix_sums(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = _hash_powers(max(len(self.codes).bit_length(), 20))
        terms = powers[: len(self.codes)] * self.symbols
        return np.cumsum(terms, out=terms), inverse_powers

"""Helpers for encoding, batching, tokenizing and normalizing text."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from locuslake.llm.arrays import bounded_slices, counts_to_offsets

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = ord(" ")

_BASIC_PLANE_SIZE = 0x10000
_NORMALIZATION_TABLE = np.array(
    [
        ord(character.lower()[0]) if character.isalnum() else SPACE
        for character in map(chr, range(_BASIC_PLANE_SIZE))
    ],
    np.uint16,
)


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def text_slices(texts: pa.BinaryArray, target_bytes: int) -> Iterator[slice]:
    """Batch whole texts into slices of about `target_bytes` bytes, to bound the size of derived arrays."""
    return bounded_slices(pc.binary_length(texts).to_numpy() + 1, target_bytes)


def decode_utf8(texts: pa.BinaryArray) -> list[str]:
    """Decode texts to Python strings, substituting the replacement character for invalid UTF-8."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def split_words(
    texts: pa.BinaryArray | pa.StringArray,
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the words of all texts in order, with ASCII letters lowercased, and each word's source text index."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.view(pa.string())))
    words = word_lists.flatten().view(pa.binary())
    is_non_empty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_non_empty),
        pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy(),
    )


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of all texts, and the texts' offsets into that array."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), counts_to_offsets(
        list(map(len, texts))
    )


def normalize_code_points(codes: np.ndarray) -> np.ndarray:
    """Lowercase alphanumeric characters and replace the rest with spaces.

    Code points outside the Basic Multilingual Plane are left unchanged.
    """
    return np.where(
        codes < _BASIC_PLANE_SIZE, _NORMALIZATION_TABLE.take(codes, mode="clip"), codes
    )

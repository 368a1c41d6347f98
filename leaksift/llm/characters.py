"""Concatenate texts into one character array to compute vectorised word metrics without Python loops."""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from leaksift.llm.rows import to_udf_bytes

# Character classes, ordered so that ``>= DIGIT`` is alphanumeric and ``>= LETTER`` is alphabetic.
SPACE, SYMBOL, PUNCTUATION, EXCLAMATION, DIGIT, LETTER, CAPITAL = range(7)
N_CHAR_CLASSES = 7

# Punctuation used in ordinary prose. Anything else, except exclamation and question marks, is classed as a symbol.
_PROSE_PUNCTUATION = ".,;:'\"()-–—‘’“”„«»…、。，"
_BLOCK_BYTES = 1 << 18
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_TEXT_NO_SHIFT = 44


def _classify_char(char: str) -> int:
    if char.isalpha() or unicodedata.category(char).startswith("M"):
        return CAPITAL if char.isupper() else LETTER
    if char.isspace():
        return SPACE
    if char.isdigit():
        return DIGIT
    return (
        EXCLAMATION
        if char in "!?¡¿"
        else PUNCTUATION if char in _PROSE_PUNCTUATION else SYMBOL
    )


_CHAR_CLASSES = np.array(
    [_classify_char(chr(unit)) for unit in range(1 << 16)], np.uint8
)
LOWER_CASE = np.array([ord(chr(unit).lower()[0]) for unit in range(1 << 16)], np.uint16)


class TextBlock:
    """Complete texts concatenated as UTF-16 code units, each followed by a newline. Nulls are treated as empty."""

    def __init__(self, texts: Sequence[bytes | None]):
        encoded = [
            ((text or b"").decode(errors="replace") + "\n").encode("utf-16-le")
            for text in texts
        ]
        self.n_texts = len(texts)
        self.units = np.frombuffer(b"".join(encoded), np.uint16)
        self.kinds = _CHAR_CLASSES.take(self.units)
        self._bounds = np.cumsum([0, *map(len, encoded)]) // 2

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters selected by ``mask`` in each text."""
        return np.add.reduceat(mask, self._bounds[:-1], dtype=np.int32)

    def words(self, mask: np.ndarray) -> "Words":
        """Return each run of characters selected by ``mask`` as a word. The mask must exclude whitespace."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        word_counts = np.diff(np.searchsorted(boundaries[::2], self._bounds))
        return Words(
            boundaries[::2],
            boundaries[1::2],
            np.repeat(np.arange(self.n_texts), word_counts),
            word_counts,
        )

    def hasher(
        self, char_map: np.ndarray = LOWER_CASE
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a function that computes 64-bit rolling hashes of (start, end) spans, after applying ``char_map``."""
        powers = np.full(len(self.units), _HASH_MULTIPLIER, np.uint64).cumprod()
        prefix_sums = np.zeros(len(powers) + 1, np.uint64)
        np.cumsum(char_map.take(self.units) * powers, out=prefix_sums[1:])
        inverse_power = np.uint64(pow(_HASH_MULTIPLIER, -len(powers), 1 << 64))
        return lambda start, end: mix_bits(
            (prefix_sums[end] - prefix_sums[start]) * powers[-1 - start] * inverse_power
        )


@dataclass(frozen=True)
class Words:
    """The start offset, end offset and text index of each word in a block, plus the word count per text."""

    start: np.ndarray
    end: np.ndarray
    text_no: np.ndarray
    per_text: np.ndarray

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return np.diff(
            np.concatenate([[0], values.cumsum()])[self.per_text.cumsum()], prepend=0
        )

    def share(self, mask: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's words selected by ``mask``, or 0 if it has no words."""
        return self.total(mask) / np.maximum(self.per_text, 1)

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one word within each text, using 0 for the first word."""
        return np.where(
            np.diff(self.text_no, prepend=-1) == 0,
            np.roll(values, 1),
            values.dtype.type(0),
        )

    def repeats(self, hashes: np.ndarray) -> np.ndarray:
        """Return the text index of each word whose hash duplicates an earlier one in the same text."""
        keys = np.sort(
            self.text_no.astype(np.uint64) << _TEXT_NO_SHIFT
            | hashes >> (64 - _TEXT_NO_SHIFT)
        )
        return (keys[1:][keys[1:] == keys[:-1]] >> _TEXT_NO_SHIFT).astype(np.int64)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values to spread their entropy across all bits."""
    mixed = (values ^ values >> 32) * np.uint64(_HASH_MULTIPLIER)
    return mixed ^ mixed >> 29


def map_text_blocks(
    text: Column, metric_fn: Callable[[TextBlock], pa.Array], data_type: str
) -> Column:
    """Compute a column by applying ``metric_fn`` to blocks of complete texts, a few hundred kilobytes at a time."""

    @arrow_udf(data_type)
    def measure_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [metric_fn(block) for block in _iter_text_blocks(texts)]
        )

    return measure_texts(to_udf_bytes(text))


def _iter_text_blocks(texts: pa.Array) -> Iterator[TextBlock]:
    buffer, n_bytes = [], 0
    for text in texts:
        buffer.append(text.as_py())
        n_bytes += len(buffer[-1] or b"") + 1
        if n_bytes >= _BLOCK_BYTES:
            yield TextBlock(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield TextBlock(buffer)

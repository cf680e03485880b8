"""Text helpers shared by the operators of this package."""

from __future__ import annotations

import ctypes
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
ALNUM_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, so the result does not depend on a locale."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def utf8(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The texts of an Arrow batch as UTF-8 bytes, NULL as the empty text. ``bytes.split()``
    and ``bytes.lower()`` then work on ASCII white space and A-Z alone."""
    return [b or b"" for b in batch.column(column).cast(pa.binary()).to_pylist()]


def give_back() -> None:
    """Return memory that is free to the system; a worker process outlives its task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def pieces(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """Slices of Arrow batches with about ``size`` bytes of text each; a longer text stands alone."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(lengths, dtype=np.int64), 0
        while at < batch.num_rows:
            limit = size + (ends[at - 1] if at else 0)
            end = max(at + 1, int(np.searchsorted(ends, limit, "right")))
            yield batch.slice(at, end - at)
            at = end
    give_back()


# A-Z lower-cased, ASCII white space as a space.
_PLAIN = bytes(
    32 if chr(b) in string.whitespace else b + 32 if chr(b) in string.ascii_uppercase else b
    for b in range(256)
)
_BASE = 0x5851F42D4C957F2D
_MIX = np.uint64(0x9E3779B97F4A7C15)
# Bytes hashed at a time, as each takes some dozens of bytes of working memory.
_PIECE = 1 << 21


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads the bits of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of all texts in turn, A-Z lower-cased, and each text's word
    count. A word's hash is a polynomial of its bytes, summed for all words at once."""
    joined = b" ".join(texts).translate(_PLAIN)
    ends = np.cumsum([len(t) + 1 for t in texts])
    hashes, starts, at = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    while at < len(joined):
        end = joined.find(b" ", at + _PIECE) + 1 or len(joined)
        letters = np.frombuffer(joined, np.uint8, end - at, at)
        inside = letters != 32
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        first, sizes = edges[::2], edges[1::2] - edges[::2]
        if len(first):
            begin = np.cumsum(sizes) - sizes
            place = np.arange(begin[-1] + sizes[-1]) - np.repeat(begin, sizes)
            powers = np.cumprod(np.full(sizes.max(), _BASE, np.uint64))
            terms = (letters[inside].astype(np.uint64) + np.uint64(1)) * powers[place]
            hashes.append(mix(np.add.reduceat(terms, begin)))
            starts.append(first + at)
        at = end
    counts = np.searchsorted(np.concatenate(starts), ends)
    return np.concatenate(hashes), np.diff(counts, prepend=0)

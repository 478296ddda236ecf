"""Word and shingle hashes of whole texts, computed on Arrow buffers with numpy.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
Texts are handled in slices of bounded size, so a batch of long documents does
not multiply in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

_BASE = 0x9E3779B97F4A7C15
_CHUNKED_BYTES = 64
_FIRST_BYTES = np.array([(1 << 8 * kept) - 1 for kept in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(LOWER.astype(np.uint64) + np.uint64(1))
_powers = np.ones(1, dtype=np.uint64)


def _powers_up_to(length: int) -> np.ndarray:
    global _powers
    if len(_powers) < length:
        steps = np.full(2 * length, _BASE, dtype=np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps)
    return _powers


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row, and where each begins (one more entry: the end); null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows holding about ``most_bytes`` of text, or one longer text alone."""
    _, bounds = utf8(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(bounds, bounds[first] + most_bytes, side="right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def word_spans(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word of the texts begins and ends, and each text's first word (one more entry: their number)."""
    begins = ~IS_SPACE[raw]
    ends = begins.copy()
    filled = bounds[:-1] < bounds[1:]
    heads, tails = bounds[:-1][filled], bounds[1:][filled] - 1
    at_edges = begins[heads], ends[tails]
    begins[1:] &= ~ends[:-1]
    ends[:-1] &= IS_SPACE[raw[1:]]
    begins[heads], ends[tails] = at_edges
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds)


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span's bytes, their case included; up to 8 bytes, different spans of one length never share one."""
    lengths = ends - starts
    eights = np.ndarray(len(raw) + 1, "<u8", np.concatenate([raw, np.zeros(8, np.uint8)]), strides=(1,))
    found, rows = mix(lengths.astype(np.uint64) + np.uint64(1)), np.arange(len(starts))
    for skipped in range(0, _CHUNKED_BYTES, 8):
        rows = rows[lengths[rows] > skipped]
        if not len(rows):
            break
        kept = _FIRST_BYTES[np.minimum(lengths[rows] - skipped, 8)]
        found[rows] = mix(found[rows] + (eights[starts[rows] + skipped] & kept) * np.uint64(_BASE))
    for row in rows[lengths[rows] > _CHUNKED_BYTES].tolist():
        found[row] = int.from_bytes(blake2b(raw[starts[row]:ends[row]].tobytes(), digest_size=8).digest(), "little")
    return found


def word_hashes(texts: pa.Array, between: np.ndarray = IS_SPACE,
                stems: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word, and each text's first word (one more entry: the number of words).

    ``between`` says of each byte value whether it parts words.  For every
    length in ``stems``, another row of hashes covers the words' first bytes.
    """
    raw, bounds = utf8(texts)
    inside = ~between[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[heads] = inside[heads]
    first_words = np.concatenate(([0], np.cumsum(begins)))[bounds]
    letters = raw[inside]
    starts = np.flatnonzero(begins[inside])
    found = np.zeros((1 + len(stems), len(starts)), np.uint64)
    if len(starts):
        lengths = np.diff(np.append(starts, len(letters)))
        place = np.arange(len(letters)) - np.repeat(starts, lengths)
        terms = _BYTE_VALUES[letters] * _powers_up_to(int(lengths.max()))[place]
        found[0] = mix(np.add.reduceat(terms, starts) + lengths.astype(np.uint64))
        for row, stem in enumerate(stems, 1):
            found[row] = mix(np.add.reduceat(np.where(place < stem, terms, 0), starts) + np.uint64(1000 + stem))
    return (found if stems else found[0]), first_words


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; fewer words make one run, none make none."""
    if not len(words):
        return words
    count = max(1, len(words) - size + 1)
    total = np.full(count, min(size, len(words)), dtype=np.uint64)
    for place in range(min(size, len(words))):
        total = mix(total + words[place:place + count] * np.uint64(2 * place + 3))
    return np.unique(total)

"""Words and shingles of a batch of texts as flat NumPy arrays.

The text operators see texts as Arrow batches. Splitting, word hashing and
shingling run over the whole batch at once; ``starts`` arrays mark where each
text's words or shingles begin, so nothing loops over words in Python.

A word is a maximal run of characters other than space and the ASCII controls
tab to carriage return. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           max_chars: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that each holds at most ``max_chars`` bytes of text (or one row)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + max_chars, side="right")))
            yield batch.slice(start, end - start)
            start = end
    # The Python worker lives on after its task; what the task no longer needs goes back to the system.
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and ``starts`` (one more entry than texts)."""
    pieces = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = pieces.flatten()
    kept = pc.greater(pc.binary_length(flat), 0)
    offsets = pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
    before = np.concatenate([[0], np.cumsum(kept.to_numpy(zero_copy_only=False))])
    return flat.filter(kept), before[offsets]


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    coded = words.dictionary_encode()
    distinct = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return distinct[coded.indices.to_numpy()] if len(distinct) else np.zeros(0, np.uint64)


def shingle_hashes(hashes: np.ndarray, starts: np.ndarray,
                   width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``width`` words within a text, and the runs' ``starts``.

    A text with fewer words has one run, its whole sequence; one without words has none.
    """
    lengths = np.diff(starts)
    runs = np.where(lengths >= width, lengths - width + 1, (lengths > 0).astype(lengths.dtype))
    run_starts = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(run_starts[-1]) + np.repeat(starts[:-1] - run_starts[:-1], runs)
    size = np.repeat(np.minimum(lengths, width), runs)
    out = np.zeros(len(first), np.uint64)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    for k in range(width):
        word = padded[first + k]
        if k:
            word = np.where(k < size, word, np.uint64(k))
        out = (out + word) * _MULTIPLIER
        out ^= out >> np.uint64(29)
    out *= _MIX
    return out ^ (out >> np.uint64(32)), run_starts


def distinct_in_text(values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each text in ascending order, and their ``starts``."""
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    counts = np.bincount(owner[new], minlength=len(starts) - 1)
    return values[new], np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)

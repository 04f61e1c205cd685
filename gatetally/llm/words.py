"""Splitting texts into words and naming them by 64-bit hashes, many texts at a time.

An *alphabet* is a table for ``bytes.translate`` that turns every separator into a space.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

_BYTES = [bytes([value]) for value in range(256)]
WHITESPACE_TABLE = b"".join(b" " if byte.isspace() else byte for byte in _BYTES)
WHITESPACE_LOWER_TABLE = WHITESPACE_TABLE.lower()
ALPHANUMERIC_LOWER_TABLE = b"".join(
    byte.lower() if byte.isalnum() or not byte.isascii() else b" " for byte in _BYTES
)

# Small enough for the arrays of one chunk to stay in the processor's cache.
CHUNK_BYTES = 1 << 18

# The increment and the two multipliers of SplitMix64.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first or differs from the one before."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive whole texts of about ``CHUNK_BYTES`` together, with the index of the first."""
    first, chunk, size = 0, [], 0
    for text in texts:
        chunk.append(text.as_py())
        size += len(chunk[-1])
        if size >= CHUNK_BYTES:
            yield first, chunk
            first, chunk, size = first + len(chunk), [], 0
    if chunk:
        yield first, chunk


def sliding_uint64(data: bytes) -> np.ndarray:
    """For each position, the eight bytes from there as a number, with zeros beyond the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def find_word_boundaries(spaced: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of bytes other than the space start and end."""
    inside = np.frombuffer(b" " + spaced + b" ", np.uint8) != ord(" ")
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def hash_words(
    texts: Sequence[bytes], alphabet: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, and ``bounds``: text i has those from ``bounds[i]`` to the next."""
    spaced = b" ".join(texts).translate(alphabet)
    starts, ends = find_word_boundaries(spaced)
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)]))

    # A word is hashed in limbs of eight bytes, so that there is no loop over words or bytes.
    sizes = ends - starts
    n_limbs = (sizes + 7) >> 3
    first_limb = np.cumsum(n_limbs) - n_limbs
    word = np.repeat(np.arange(len(sizes)), n_limbs)
    offset = (np.arange(len(word)) - first_limb[word]) << 3
    spare_bits = np.maximum(offset + 8 - sizes[word], 0) << 3
    limbs = sliding_uint64(spaced)[starts[word] + offset] << spare_bits.view(np.uint64)
    sums = np.add.reduceat(
        mix64(limbs + offset.view(np.uint64) * GOLDEN_GAMMA), first_limb
    )
    return sums + sizes.view(np.uint64) * GOLDEN_GAMMA, bounds


def to_hash_list_array(lists: Sequence[np.ndarray]) -> pa.ListArray:
    """Arrays of unsigned hashes as a column of type ``array<bigint>``."""
    offsets = np.cumsum([0, *map(len, lists)], dtype=np.int32)
    values = np.concatenate([np.empty(0, np.uint64), *lists])
    return pa.ListArray.from_arrays(offsets, values.view(np.int64))

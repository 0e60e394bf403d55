"""Vectorized word splitting and shingle hashing on the raw bytes of text batches."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelake.llm.batches import lengths_to_offsets, concat_ranges, flatten_text_bytes

WHITESPACE = string.whitespace.encode()
NON_ALPHANUMERIC_BYTES = bytes(code for code in range(128) if not chr(code).isalnum())
SPACE = ord(" ")

# The seed of Spark's ``xxhash64``, and the five primes of the XXH64 specification.
SEED = 42
PRIME_1 = 0x9E3779B185EBCA87
PRIME_2 = 0xC2B2AE3D27D4EB4F
PRIME_3 = 0x165667B19E3779F9
PRIME_4 = 0x85EBCA77C2B2AE63
PRIME_5 = 0x27D4EB2F165667C5
STRIPE_BYTES = 32
UINT64_MASK = 2**64 - 1


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_array(text: Column, separators: bytes) -> Column:
    """Build a Spark expression that splits text into the same words as ``split_words``."""
    word_pattern = "[^" + "".join(f"\\x{code:02X}" for code in separators) + "]+"
    return F.regexp_extract_all(
        lower_ascii(F.coalesce(text, F.lit(""))), F.lit(word_pattern), 0
    )


def mix_bits[Bits: (int, np.ndarray)](value: Bits) -> Bits:
    """Apply the XXH64 avalanche step to unsigned 64-bit integers, so similar inputs give unrelated outputs."""
    value = (value ^ value >> 33) * PRIME_2 & UINT64_MASK
    value = (value ^ value >> 29) * PRIME_3 & UINT64_MASK
    return value ^ value >> 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits


def _consume_lane(state: np.ndarray, lane: np.ndarray, width: int) -> np.ndarray:
    if width == 8:
        return (
            _rotate_left(state ^ _rotate_left(lane * PRIME_2, 31) * PRIME_1, 27)
            * PRIME_1
            + PRIME_4
        )
    if width == 4:
        return (
            _rotate_left(state ^ (lane & 0xFFFFFFFF) * PRIME_1, 23) * PRIME_2 + PRIME_3
        )
    return _rotate_left(state ^ (lane & 0xFF) * PRIME_5, 11) * PRIME_1


def _read_lanes(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padding the end of the data."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)


def hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute the unsigned XXH64 of each ``data[start:end]``, bit-identical to Spark's ``xxhash64`` of that text.

    Hashing is vectorized for ranges shorter than a stripe, which covers nearly all shingles.
    """
    lanes, lengths = _read_lanes(data), ends - starts
    state = lengths.astype(np.uint64) + (SEED + PRIME_5)
    for width, num_steps, consumed_mask in (
        (8, lengths >> 3 & 3, 0),
        (4, lengths >> 2 & 1, ~7),
        (1, lengths & 3, ~3),
    ):
        lane_starts = starts + (lengths & consumed_mask)
        for step in range(num_steps.max(initial=0)):
            active = np.flatnonzero(num_steps > step)
            state[active] = _consume_lane(
                state[active], lanes[lane_starts[active] + step * width], width
            )
    hashes = mix_bits(state)
    long_indices = np.flatnonzero(lengths >= STRIPE_BYTES)
    spans = zip(starts[long_indices].tolist(), ends[long_indices].tolist())
    hashes[long_indices] = np.fromiter(
        (xxhash.xxh64_intdigest(data[start:end], SEED) for start, end in spans),
        np.uint64,
    )
    return hashes


def hash_words(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash like ``hash_ranges``, but mix words of up to eight bytes as one integer. Does not match Spark's hashes."""
    lengths = (ends - starts).view(np.uint64)
    hashes = mix_bits(
        (_read_lanes(data)[starts] << 64 - 8 * np.minimum(lengths, 8))
        + lengths * PRIME_5
    )
    long_indices = np.flatnonzero(lengths > 8)
    hashes[long_indices] = hash_ranges(data, starts[long_indices], ends[long_indices])
    return hashes


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts, indexed consecutively across the batch.

    ``data`` holds all words, each followed by one space. ``starts`` holds each word's byte offset, and
    ``offsets`` the index of each text's first word. Both include a final end offset.
    """

    data: bytes
    starts: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def hashes(self, start_indices: np.ndarray, width: np.ndarray | int) -> np.ndarray:
        """Hash the shingle of ``width`` space-joined words starting at each given word index."""
        return hash_ranges(
            self.data,
            self.starts[start_indices],
            self.starts[start_indices + width] - 1,
        )

    def shingles(self, width: int) -> np.ndarray:
        """Return the starting word index of every shingle of ``width`` words within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def phrases(self, start_indices: np.ndarray, stop_indices: np.ndarray) -> pa.Array:
        """Return the space-joined words in each ``[start, stop)`` range of word indices."""
        spans = zip(
            self.starts[start_indices].tolist(), self.starts[stop_indices].tolist()
        )
        return pa.array(
            [
                self.data[start : end - 1].decode(errors="replace")
                for start, end in spans
            ],
            pa.string(),
        )


def _normalize_text_bytes(
    texts: pa.Array, separators: bytes
) -> tuple[bytes, np.ndarray]:
    """Lowercase ASCII, replace separators with spaces and append a space to each text. Return the bytes and offsets."""
    spaces = b" " * len(separators)
    table = bytes.maketrans(
        string.ascii_uppercase.encode() + separators,
        string.ascii_lowercase.encode() + spaces,
    )
    data, offsets = flatten_text_bytes(texts)
    return np.insert(data, offsets[1:], SPACE).tobytes().translate(
        table
    ), lengths_to_offsets(np.diff(offsets) + 1)


def locate_words(
    texts: pa.Array, separators: bytes
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalized bytes, each word's start and end offsets, and the index of each text's first word.

    Finds the same words as ``split_words`` without compacting the buffer, which is cheaper if shingles aren't needed.
    """
    data, offsets = _normalize_text_bytes(texts, separators)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != SPACE, prepend=False)
    )
    starts, ends = np.ascontiguousarray(boundaries.reshape(-1, 2).T)
    return data, starts, ends, np.searchsorted(starts, offsets)


def split_words(texts: pa.Array, separators: bytes) -> WordBatch:
    """Lowercase ASCII letters and split on spaces and the given ASCII ``separators``. Null texts yield no words."""
    data, offsets = _normalize_text_bytes(texts, separators)
    data = np.frombuffer(data, np.uint8)
    in_word = data != SPACE
    is_word_end = np.concatenate([[False], in_word[:-1] & ~in_word[1:]])
    word_offsets = np.searchsorted(np.flatnonzero(is_word_end), offsets)
    data = data[in_word | is_word_end]
    return WordBatch(
        data.tobytes(),
        np.concatenate([[0], np.flatnonzero(data == SPACE) + 1]),
        word_offsets,
    )

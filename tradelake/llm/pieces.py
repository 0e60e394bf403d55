"""SentencePiece BPE encoding with seeded merge dropout, and decoding.

BPE maintains a priority queue of adjacent symbol pairs that form a piece, and merges the best-ranked pair
until the queue is empty. BPE-dropout (Provilov et al., 2020) skips some of these candidates, so that a model
sees several segmentations of a word during training. The sentencepiece library samples the skips from a
random generator, which is not reproducible across task retries. Here each skip is determined by a hash of
the seed, the row key, the candidate's position in the text and its piece. The library is only used to load
the model.
"""

import heapq
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tradelake.llm.batches import (
    to_list_array,
    arrow_udf_columns,
    lengths_to_offsets,
    segment_sums,
)
from tradelake.llm.words import UINT64_MASK, PRIME_1, mix_bits

SPACE_MARK = "▁"
# Sentinel that replaces a symbol merged into its left neighbour, and also separates texts.
GAP = -1
# Queue entries pack rank into the high bits and position into the low bits, so the minimum is the best, leftmost candidate.
POSITION_BITS = 32
POSITION_MASK = 2**POSITION_BITS - 1
NO_CANDIDATE = 2**62
WINDOW_CHARACTERS = 256 * 1024
MAX_SHORT_RUN_LENGTH = 64


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary stored as lookup tables.

    ``pairs`` indexes the mergeable ID pairs, plus the character pairs that are adjacent within any piece.
    ``merged`` and ``ranks`` have one entry per pair, and a trailing default entry for all other pairs.
    """

    surfaces: pa.Array
    unknown_id: int
    byte_ids: np.ndarray
    character_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    ranks: np.ndarray

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a BPE ``.model`` file. Raise ``ValueError`` if the model cannot round-trip text losslessly."""
        model = SentencePieceProcessor(model_file=str(path))
        probe = " Two  ﬁne\tlines\n\U0010fffd "
        if (
            model.decode(model.encode(probe)) != probe
            or model.normalize("a") != f"{SPACE_MARK}a"
        ):
            raise ValueError(
                f"{path} must have byte fallback and a dummy prefix, and must not normalise text"
            )
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        ids = {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in normal_ids
        }

        surfaces = {piece_id: piece.encode() for piece, piece_id in ids.items()}
        surfaces |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()

        code_point_to_id = {
            ord(piece): piece_id for piece, piece_id in ids.items() if len(piece) == 1
        }
        character_ids = np.full(max(code_point_to_id) + 2, model.unk_id(), np.int32)
        character_ids[list(code_point_to_id)] = list(code_point_to_id.values())

        merges = {pair: GAP for piece in ids for pair in pairwise(piece)}
        merges |= {
            (piece[:split], piece[split:]): piece_id
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
        }
        pairs = {
            _hash_pair(ids[a], ids[b]): piece_id
            for (a, b), piece_id in merges.items()
            if a in ids and b in ids
        }
        merged = np.array([*pairs.values(), GAP])
        _, ranks = np.unique(
            [-model.get_score(piece_id) for piece_id in range(len(model))],
            return_inverse=True,
        )
        return cls(
            surfaces=pa.array(
                [surfaces.get(piece_id, b"") for piece_id in range(len(model))]
            ),
            unknown_id=model.unk_id(),
            byte_ids=np.array(byte_ids, np.int32),
            character_ids=character_ids,
            pairs=pd.Index(list(pairs)),
            merged=merged,
            ranks=np.where(merged == GAP, NO_CANDIDATE, ranks[merged] << POSITION_BITS),
        )

    @cached_property
    def candidates(self) -> dict[int, tuple[int, int]]:
        """Mapping from each mergeable pair to its rank and merged ID, for scalar lookups."""
        entries = zip(self.pairs.tolist(), self.ranks.tolist(), self.merged.tolist())
        return {
            pair: (rank, piece_id)
            for pair, rank, piece_id in entries
            if piece_id != GAP
        }


def _hash_pair[Ids: (int, np.ndarray)](left: Ids, right: Ids) -> Ids:
    return left * 0x9E3779B1 + right


def _merge_long_run(
    model: PieceModel, symbols: list[int], salts: list[int], dropout_threshold: int
) -> list[int]:
    """Apply BPE merges to a single run of characters, using a heap as the priority queue."""
    symbols = [*symbols, GAP]
    prev_pos = list(range(-1, len(symbols)))
    next_pos = list(range(1, len(symbols) + 1))
    heap = []

    def push_candidate(left: int, right: int) -> None:
        if candidate := model.candidates.get(
            pair := _hash_pair(symbols[left], symbols[right])
        ):
            heapq.heappush(heap, (candidate[0], left, candidate[1], pair))

    for position in range(len(symbols) - 1):
        push_candidate(position, position + 1)
    while heap:
        _, left, piece_id, pair = heapq.heappop(heap)
        right = next_pos[left]
        if (
            pair == _hash_pair(symbols[left], symbols[right])
            and mix_bits(salts[left] ^ piece_id) >= dropout_threshold
        ):
            symbols[left], symbols[right] = piece_id, GAP
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            push_candidate(prev_pos[left], left)
            push_candidate(left, next_pos[left])
    return symbols[:-1]


def _merge_short_runs(
    model: PieceModel,
    symbols: np.ndarray,
    pairs: np.ndarray,
    runs: np.ndarray,
    salts: np.ndarray,
    dropout_threshold: int,
) -> None:
    """Apply vectorised BPE merges to many runs in place. Each iteration pops the best candidate of every active run."""
    positions = np.arange(len(symbols))
    prev_pos = positions - 1
    next_pos = positions + 1
    queue = model.ranks[pairs] | positions
    while len(runs):
        best = np.minimum.reduceat(queue, runs.ravel())[::2]
        active = np.flatnonzero(best < NO_CANDIDATE)
        runs = runs.take(active, axis=0)
        left = best[active] & POSITION_MASK
        queue[left] = NO_CANDIDATE
        piece_ids = model.merged[pairs[left]]
        should_merge = (
            mix_bits(salts[left] ^ piece_ids.view(np.uint64)) >= dropout_threshold
        )
        left = left[should_merge]
        piece_ids = piece_ids[should_merge]

        previous, right = prev_pos[left], next_pos[left]
        following = next_pos[right]
        symbols[left], symbols[right], queue[right] = piece_ids, GAP, NO_CANDIDATE
        next_pos[left], prev_pos[following] = following, left

        changed = np.concatenate([previous, left])
        new_pairs = np.concatenate(
            [
                _hash_pair(symbols[previous], piece_ids),
                _hash_pair(piece_ids, symbols[following]),
            ]
        )
        pairs[changed] = pair_indices = model.pairs.get_indexer(new_pairs)
        queue[changed] = model.ranks[pair_indices] | changed & POSITION_MASK


def _merge_window(
    model: PieceModel,
    character_ids: np.ndarray,
    salts: np.ndarray,
    dropout_threshold: int,
) -> np.ndarray:
    """Return the merged symbols of all complete runs. The last character is only a lookahead for the run boundary.

    A run ends between two characters that are not adjacent in any piece, so merges never cross run boundaries.
    """
    symbols = character_ids.astype(np.int64)
    pairs = np.append(
        model.pairs.get_indexer(_hash_pair(symbols[:-1], symbols[1:])), -1
    )
    boundaries = np.concatenate([[0], np.flatnonzero(pairs[:-1] < 0) + 1])
    runs = np.column_stack([boundaries[:-1], boundaries[1:]])
    lengths = np.diff(boundaries)
    _merge_short_runs(
        model,
        symbols,
        pairs,
        runs[(lengths > 1) & (lengths <= MAX_SHORT_RUN_LENGTH)],
        salts,
        dropout_threshold,
    )
    for start, end in runs[lengths > MAX_SHORT_RUN_LENGTH]:
        symbols[start:end] = _merge_long_run(
            model,
            symbols[start:end].tolist(),
            salts[start:end].tolist(),
            dropout_threshold,
        )
    return symbols[: boundaries[-1]]


def _apply_byte_fallback(
    model: PieceModel, symbols: np.ndarray, code_points: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Return each text's IDs, dropping ``GAP`` entries and encoding out-of-vocabulary characters as byte pieces."""
    positions = np.flatnonzero(symbols != GAP)
    ids = symbols[positions]
    offsets = np.searchsorted(positions, offsets)
    if (is_unknown := ids == model.unknown_id).any():
        unknown_code_points = code_points[positions[is_unknown]]
        piece_counts = np.ones(len(ids), np.int64)
        piece_counts[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_code_points, "right"
        )
        ids = np.repeat(ids, piece_counts)
        offsets = lengths_to_offsets(segment_sums(piece_counts, offsets))
        utf8_bytes = np.frombuffer(
            unknown_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids == model.unknown_id] = model.byte_ids[utf8_bytes]
    return to_list_array(ids, offsets)


def encode_texts(
    model: PieceModel, texts: pa.Array, keys: np.ndarray, dropout: float
) -> pa.Array:
    """Encode each text as piece IDs, seeding dropout with its unsigned 64-bit key. Nulls are preserved."""
    prefixed_texts = [f" {text}" if text else "" for text in texts.to_pylist()]
    offsets = lengths_to_offsets([len(text) + 1 for text in prefixed_texts])
    code_points = np.frombuffer(
        "\0".join([*prefixed_texts, "\0"]).encode("utf-32-le"), "<u4"
    )
    symbols = model.character_ids.take(code_points, mode="clip")
    symbols[offsets[1:] - 1] = GAP

    # Cancel out the batch offset, so a character's salt is its text's key plus a multiple of its position in that text.
    base_salts = keys - offsets[:-1].astype(np.uint64) * PRIME_1
    dropout_threshold = min(int(dropout * 2**64), UINT64_MASK)
    start = 0
    window_size = WINDOW_CHARACTERS
    while start < offsets[-1]:
        stop = min(start + window_size, offsets[-1])
        salts = np.repeat(base_salts, np.diff(offsets.clip(start, stop)))
        salts += np.arange(start, stop, dtype=np.uint64) * PRIME_1
        merged = _merge_window(
            model, symbols[start : stop + 1], salts, dropout_threshold
        )
        symbols[start : start + len(merged)] = merged
        start = start + len(merged)
        window_size = WINDOW_CHARACTERS if len(merged) else 2 * window_size
    ids = _apply_byte_fallback(model, symbols[:-1], code_points, offsets)
    return pc.if_else(texts.is_valid(), ids, None) if texts.null_count else ids


def decode_ids(model: PieceModel, lists: pa.Array) -> pa.Array:
    """Decode each list of piece IDs to text. Nulls are preserved."""
    ids = lists.flatten().fill_null(model.unknown_id).to_numpy()
    surfaces = model.surfaces.take(
        np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
    )
    joined = pc.binary_join(
        to_list_array(
            surfaces, lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
        ),
        b"",
    )
    texts = [
        data.decode(errors="replace").removeprefix(" ") for data in joined.to_pylist()
    ]
    return pc.if_else(lists.is_valid(), pa.array(texts, pa.string()), None)


def encode_pieces(
    documents: DataFrame,
    model: PieceModel,
    dropout: float = 0.1,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``piece_ids``, ``n_pieces`` and ``lossless`` (whether the IDs decode back to the text) columns.

    Each candidate merge is skipped with probability ``dropout``. Encoding is deterministic for a given seed, key
    and text, so duplicate rows get the same IDs, and null is a valid key. Use a different seed for each epoch.
    Without dropout the IDs match the sentencepiece library, which also breaks ties by merging the leftmost
    candidate. The one exception is a literal U+2581, which is encoded as bytes so it does not decode to a space.
    Empty text yields an empty array and null text yields null; both have 0 pieces and are lossless.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")

    def encode_batch(texts: pa.Array, keys: pa.Array) -> dict:
        ids = encode_texts(model, texts, keys.to_numpy().view(np.uint64), dropout)
        lossless = pc.equal(decode_ids(model, ids), texts).fill_null(True)
        return {
            "piece_ids": ids,
            "n_pieces": ids.value_lengths().fill_null(0).cast(pa.int64()),
            "lossless": lossless,
        }

    schema = "piece_ids array<int>, n_pieces bigint, lossless boolean"
    udf_args = F.make_valid_utf8(text), F.xxhash64(F.lit(seed).cast("bigint"), key)
    return documents.withColumns(
        arrow_udf_columns(
            encode_batch, schema, *udf_args, limit=WINDOW_CHARACTERS * 7 // 8
        )
    )


def decode_pieces(
    rows: DataFrame, model: PieceModel, ids: str = "piece_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text of each list of piece IDs.

    A null list decodes to null. Control IDs are dropped, null and out-of-vocabulary IDs decode to the
    model's unknown token, and byte pieces that are invalid UTF-8 decode to U+FFFD.
    """

    def decode_batch(lists: pa.Array) -> dict:
        return {"decoded": decode_ids(model, lists)}

    return rows.withColumns(
        arrow_udf_columns(decode_batch, "decoded string", F.col(ids))
    )

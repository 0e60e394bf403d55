"""Tests for BPE dropout: parity with SentencePiece and a reference encoder, and decoding round trips."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    random_text,
    table,
    to_multiset,
    with_conflicting_columns,
)
from tradelake.llm import pieces
from tradelake.llm.corpus import get_tokenizer_path
from tradelake.llm.pieces import (
    PieceModel,
    decode_ids,
    decode_pieces,
    encode_pieces,
    encode_texts,
)
from tradelake.llm.queries import PIECE_MODEL, document_pieces
from tradelake.llm.words import PRIME_1, mix_bits

TEXTS = st.lists(
    st.text("the ring  a\n.é梦😀", max_size=90) | st.text(max_size=20),
    min_size=1,
    max_size=4,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))


def encode_to_lists(
    model: PieceModel, texts: list[str], dropout: float, key: int = 7
) -> list[list[int]]:
    return encode_texts(
        model,
        pa.array(texts, pa.string()),
        np.full(len(texts), key, np.uint64),
        dropout,
    ).to_pylist()


def reference_bpe_encode(
    processor: SentencePieceProcessor, text: str, dropout: float, key: int = 7
) -> list[int]:
    """Encode by repeatedly applying or skipping the highest-scoring merge candidate in the whole text."""
    symbols = list(enumerate(f" {text}".replace(" ", "▁")))
    skipped = set()
    while True:
        pairs = enumerate(zip(symbols, symbols[1:]))
        candidates = [
            (index, offset, processor.piece_to_id(left + right))
            for index, ((offset, left), (_, right)) in pairs
        ]
        if not (
            candidates := [
                merge
                for merge in candidates
                if merge[2] != processor.unk_id() and merge[1:] not in skipped
            ]
        ):
            return [processor.piece_to_id(symbol) for _, symbol in symbols]
        index, offset, piece_id = max(
            candidates, key=lambda merge: processor.get_score(merge[2])
        )
        if mix_bits((key + offset * PRIME_1) % 2**64 ^ piece_id) < dropout * 2**64:
            skipped.add((offset, piece_id))
        else:
            symbols[index : index + 2] = [(offset, processor.id_to_piece(piece_id))]


@settings(deadline=None)
@given(TEXTS.filter(lambda texts: "▁" not in "".join(texts)))
def test_ids_match_sentencepiece_without_dropout(model, library, texts):
    assert encode_to_lists(model, texts, 0) == library.encode(texts)


@settings(deadline=None)
@given(TEXTS, st.floats(0, 1))
def test_encoding_round_trips_at_any_dropout_rate(model, library, texts, dropout):
    texts = [*texts, "a▁b ▁"]
    ids = encode_to_lists(model, texts, dropout)
    assert decode_ids(model, pa.array(ids, pa.list_(pa.int32()))).to_pylist() == texts
    assert [library.decode(row) for row in ids] == texts


@pytest.mark.parametrize("window", [pieces.WINDOW_CHARACTERS, 16])
@pytest.mark.parametrize("dropout", [0, 0.1, 0.6, 1])
def test_short_and_long_runs_match_reference_encoder(
    model, library, monkeypatch, dropout, window
):
    monkeypatch.setattr(pieces, "WINDOW_CHARACTERS", window)
    texts = [
        "The unbelievable   internationalisation of tokens",
        "thereisnospace" * 12,
        "a" * 101,
        " " * 90,
    ]
    assert encode_to_lists(model, texts, dropout) == [
        reference_bpe_encode(library, text, dropout) for text in texts
    ]


def test_edge_case_rows_round_trip(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(1, 150_000), "ab" * 150_000]),
        (3, "a"),
        (None, "no key"),
    ]
    documents_df = with_conflicting_columns(
        table(spark, rows), "piece_ids", "lossless", "decoded"
    )
    result = decode_pieces(encode_pieces(documents_df, model), model).collect()
    assert to_multiset((row.doc_id, row.decoded) for row in result) == to_multiset(rows)
    assert all(
        row.lossless and row.n_pieces == len(row.piece_ids or []) for row in result
    )
    assert {row.text: row.piece_ids for row in result if not row.text} == {
        None: None,
        "": [],
    }
    assert (
        decode_pieces(encode_pieces(documents_df.limit(0), model), model).collect()
        == []
    )


def test_segmentation_depends_on_seed_and_doc_id_but_not_partitioning(spark, model):
    documents_df = table(
        spark, [(doc_id, random_text(1, 80)) for doc_id in (1, 1, 2, 3)]
    )

    def collect_segmentations(df, seed):
        return {
            (row.doc_id, tuple(row.piece_ids))
            for row in encode_pieces(df, model, seed=seed).collect()
        }

    baseline = collect_segmentations(documents_df, 0)
    assert len(baseline) == len({ids for _, ids in baseline}) == 3
    assert collect_segmentations(documents_df.coalesce(1), 0) == baseline
    assert not collect_segmentations(documents_df, 1) & baseline


def test_decodes_control_and_invalid_ids(model):
    id_lists = pa.array(
        [[1, 264, 2], [-5, None, 10**6], [3 + 0xFF]], pa.list_(pa.int32())
    )
    assert decode_ids(model, id_lists).to_pylist() == [
        "a",
        "⁇  ⁇  ⁇ ",
        "\N{REPLACEMENT CHARACTER}",
    ]


def test_document_pieces_query(spark, data_root, library):
    texts = dict(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = document_pieces(spark, f"{data_root}/sf0.001").collect()
    assert {row.doc_id: library.decode(row.piece_ids) for row in rows} == texts
    assert (
        1.03
        < sum(row.n_pieces for row in rows)
        / sum(map(len, library.encode(list(texts.values()))))
        < 1.4
    )

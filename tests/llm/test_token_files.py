"""Check that bit-packed token files contain exactly the IDs produced by the tokenizers library."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    random_text,
    table,
    to_multiset,
    with_conflicting_columns,
)
from tradelake.llm.corpus import get_tokenizer_path
from tradelake.llm.queries import BYTE_TOKENIZER, packed_token_index
from tradelake.llm.token_files import (
    ShardReader,
    required_bit_width,
    pack_ids,
    read_token_files,
    unpack_ids,
    write_token_files,
)
from tradelake.llm.tokenizing import TextEncoder

PARTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\xa0",
    "\u2003",
    "\x85",
    "\x1c",
    "a",
    "the",
    "é",
    "1",
    ".",
    ",",
    "'s",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(PARTS), max_size=14).map("".join) | st.text(max_size=9),
    max_size=6,
)


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(get_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_to_lists(encoder: TextEncoder, texts: list[str | None]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@settings(deadline=None, max_examples=600)
@given(TEXTS)
def test_distinct_word_encoding_matches_reference_tokenizer(encoder, library, texts):
    assert encode_to_lists(encoder, texts) == [
        reference_token_ids(library, text) for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = get_tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    assert encode_to_lists(TextEncoder(path), EDGE_CASE_TEXTS) == [
        reference_token_ids(tokenizer, text) for text in EDGE_CASE_TEXTS
    ]


@pytest.mark.parametrize("bits", range(1, 33))
def test_ids_pack_contiguously_at_every_bit_width(bits):
    ids = [
        2**bits - 1,
        *np.random.default_rng(bits).integers(2**bits, size=129).tolist(),
    ]
    packed = pack_ids(np.array(ids), bits)
    assert packed == sum(
        token_id << index * bits for index, token_id in enumerate(ids)
    ).to_bytes(24 * bits, "little")
    assert unpack_ids(packed, bits)[:130].tolist() == ids


def test_required_bit_width_is_minimal():
    assert [
        required_bit_width(size) for size in (1, 2, 3, 32_000, 32_768, 32_769, 100_277)
    ] == [1, 1, 2, 15, 15, 16, 17]


def test_edge_case_rows_round_trip_with_sequential_and_random_access(
    spark, tmp_path, encoder, library, many_partitions
):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                random_text(1, 150_000),
                *(random_text(seed, 40) for seed in range(80)),
            ],
            -3,
        )
    ]
    rows += [(None, "no key"), (0, "a"), (0, "same key")]
    documents_df = with_conflicting_columns(table(spark, rows), "start")
    manifest = write_token_files(
        documents_df, tmp_path, encoder, 2, shard_ids=300
    ).collect()
    stored_rows = sorted(
        read_token_files(spark, tmp_path).collect(), key=lambda row: row.start
    )
    assert to_multiset(
        (row.doc_id, row.token_ids) for row in stored_rows
    ) == to_multiset(
        (doc_id, [*reference_token_ids(library, text), 2]) for doc_id, text in rows
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]

    all_tokens = [token for row in stored_rows for token in row.token_ids]
    assert len(manifest) > 10
    for entry in manifest:
        with pa.OSFile(f"{tmp_path}/shards/{entry.file}") as file:
            shard, start, stop = (
                ShardReader(file),
                entry.n_tokens // 7,
                entry.n_tokens - 1,
            )
            assert (
                shard.tokens(start, stop).tolist()
                == all_tokens[entry.start + start : entry.start + stop]
            )
            assert shard.document(0).tolist() == next(
                row.token_ids for row in stored_rows if row.start == entry.start
            )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents_df, tmp_path, encoder, 2)
    with pytest.raises(ValueError, match="cut off"):
        ShardReader(
            pa.BufferReader((tmp_path / "shards" / manifest[0].file).read_bytes()[:-8])
        )


def test_special_tokens_can_be_encoded_as_plain_text(spark, tmp_path):
    encoder = TextEncoder(
        get_tokenizer_path(BYTE_TOKENIZER), special_tokens_as_text=True
    )
    write_token_files(table(spark, [(1, "<|endoftext|>")]), tmp_path, encoder, 50256)
    assert read_token_files(spark, tmp_path).first().token_ids.count(50256) == 1


def test_empty_table(spark, tmp_path, encoder):
    assert write_token_files(table(spark, []), tmp_path, encoder, 2).collect() == []
    assert read_token_files(spark, tmp_path).collect() == []


def test_packed_token_index_query(spark, data_root, library):
    expected, start = [], 0
    for row in (
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
        .orderBy("doc_id")
        .collect()
    ):
        ids = np.array([*reference_token_ids(library, row.text), 2], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert to_multiset(
        packed_token_index(spark, f"{data_root}/sf0.001").collect()
    ) == to_multiset(expected)

"""Check SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    min_non_null_id,
    random_text,
    table,
    to_multiset,
    with_conflicting_columns,
)
from tradelake.llm.queries import near_duplicate_documents
from tradelake.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_edges,
    simhash_groups,
)
from tradelake.operators import joins


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_near_duplicate_groups(
    fingerprints: list[int], threshold: int
) -> list[set[int]]:
    pairs = combinations(range(len(fingerprints)), 2)
    return find_connected_components(
        len(fingerprints),
        (
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= threshold
        ),
    )


def expected_rows(rows: list[tuple]) -> list[tuple]:
    fingerprints = [fingerprint(text) for _, text in rows]
    groups = zip(rows, fingerprints, find_near_duplicate_groups(fingerprints, 2))
    return [
        (doc_id, value, min_non_null_id(rows[index][0] for index in group), len(group))
        for (doc_id, _), value, group in groups
    ]


@pytest.mark.parametrize(
    ("threshold", "rows_per_tile"),
    [(0, 10**6), (1, 10**6), (2, 10**6), (2, 150), (3, 10**6)],
)
def test_edges_yield_same_components_as_brute_force(spark, threshold, rows_per_tile):
    rng, fingerprints = random.Random(threshold), {0, 2**63, 2**64 - 1}
    for num_flips in [1, 2, 2, 3, 4] * 60:
        value = rng.getrandbits(64)
        fingerprints |= {
            value,
            value
            ^ sum(1 << bit for bit in rng.sample([*range(64), *range(4)], num_flips))
            % 2**64,
        }
    fingerprints |= {
        value ^ sum(1 << bit for bit in rng.sample(range(64), 3)) for _ in range(300)
    }
    fingerprints = sorted(fingerprints)
    nodes_df = table(
        spark, [(value - (value >> 63 << 64),) for value in fingerprints], "node bigint"
    )
    edges = find_near_duplicate_edges(nodes_df, threshold, rows_per_tile).collect()
    components = find_connected_components(
        len(fingerprints),
        (
            (fingerprints.index(a % 2**64), fingerprints.index(b % 2**64))
            for a, b in edges
        ),
    )
    assert components == find_near_duplicate_groups(fingerprints, threshold)


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.BROADCAST_BYTES, -1], ids=["broadcast", "salted"]
)
def test_groups_edge_case_rows_and_near_duplicates(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    near_duplicates = [
        f"{random_text(1, 900)} {random_text(seed, seed % 7)}" for seed in range(25)
    ]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "four words tie votes",
                "TWO\nwords",
                random_text(2, 60_000),
                *near_duplicates,
            ]
        )
    ]
    rows += [
        (3, "a"),
        (None, "a"),
        (None, "only without a key"),
        (None, "only without a key"),
        (4, "same key"),
    ]
    actual = simhash_groups(
        with_conflicting_columns(table(spark, rows), "fingerprint", "group_size")
    ).collect()
    assert to_multiset(
        (doc_id, value % 2**64, *rest) for doc_id, value, *rest in actual
    ) == to_multiset(expected_rows(rows))
    assert (
        len({row.fingerprint for row in actual})
        > len({row.component_id for row in actual}) + 2
    )


def test_deduplication_keeps_one_document_per_group(spark):
    rows = [
        (5, "x y"),
        (2, "X  Y"),
        (2, "X  Y"),
        (None, "x y"),
        (7, None),
        (8, ""),
        (None, "alone"),
        (5, "other"),
    ]
    documents_df = with_conflicting_columns(table(spark, rows), "stays", "rows")
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.schema == documents_df.schema
    assert to_multiset(row[:2] for row in deduped_df.collect()) == to_multiset(
        [(2, "X  Y"), (7, None), (None, "alone"), (5, "other")]
    )


def test_deduplication_breaks_min_doc_id_ties_deterministically(spark):
    rows = [
        (1, "x y"),
        (1, "X Y"),
        (1, "X Y"),
        (1, "x  y"),
        (2, "x Y"),
        (3, None),
        (3, ""),
        (3, " "),
    ]
    rows += [(None, "a b"), (None, "A B"), (None, "c d"), (None, "C D"), (None, "C D")]
    deduped_rows = drop_near_duplicates(table(spark, rows)).collect()
    normalized_rows = [
        (doc_id, (text or "").lower().split()) for doc_id, text in deduped_rows
    ]
    assert to_multiset(normalized_rows) == to_multiset(
        [(1, ["x", "y"]), (3, []), (None, ["a", "b"]), (None, ["c", "d"])]
    )
    assert to_multiset(
        drop_near_duplicates(table(spark, rows[::-1]).coalesce(1)).collect()
    ) == to_multiset(deduped_rows)


def test_empty_table(spark):
    assert simhash_groups(table(spark, [])).collect() == []


def test_rejects_unsupported_hamming_distance(spark):
    with pytest.raises(ValueError, match="bit distance"):
        find_near_duplicate_edges(table(spark, [], "node bigint"), 4)


def test_near_duplicate_documents_query(spark, data_root):
    rows = (
        spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{value:016x}", *rest) for doc_id, value, *rest in expected_rows(rows)
    ]
    assert to_multiset(
        near_duplicate_documents(spark, f"{data_root}/sf0.01").collect()
    ) == to_multiset(expected)

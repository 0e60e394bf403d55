"""Detect benchmark contamination in documents using a prefix-filtered set join.

Each window of a benchmark item is a set of shingles with their offsets. A document that contains the window
contains all of its shingles, so when they are ordered by corpus frequency, the prefix filter needs only the
rarest one (Chaudhuri et al., 2006). That shingle is the join key between documents and windows. Candidate pairs
must then pass a length filter (the document is long enough) and a positional filter (the window fits around
the shingle, as in Xiao et al., 2008) before being verified by an exact word match.

The corpus is scanned twice and never shuffled: once to count the benchmark's shingles, and once to find prefix
matches. Both scans test membership with a size-capped Bloom filter, so the benchmark can be arbitrarily large.
False positives have no match in the join and are dropped there.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.batches import to_list_array, arrow_udf_columns, slice_by_size
from tradelake.llm.identity import identity_columns
from tradelake.llm.words import (
    NON_ALPHANUMERIC_BYTES,
    WordBatch,
    split_words,
    word_array,
)
from tradelake.operators.joins import lookup, never_broadcast
from tradelake.operators.lineage import materialize

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
MAX_WORDS_PER_HIT = 20
MOST_SIEVE_CELLS = 2**21
BLOOM_FILTER_SHIFTS = (46, 52, 58)


@dataclass(frozen=True)
class _Sieve:
    """Blocked Bloom filter over shingle hashes, capped at 16 MB. Each hash sets three bits in one 64-bit cell."""

    cells: np.ndarray
    widths: list[int]

    @classmethod
    def of(cls, shingles: DataFrame) -> "_Sieve":
        """Build the filter from a DataFrame of ``shingle`` hashes and their ``width`` in words."""
        count, widths = shingles.agg(
            F.approx_count_distinct("shingle"), F.collect_set("width")
        ).first()
        cells = np.zeros(min(2 ** (4 * count).bit_length(), MOST_SIEVE_CELLS), np.int64)
        mask = F.expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
                for shift in BLOOM_FILTER_SHIFTS
            )
        )
        cell_masks = (
            shingles.groupBy(F.col("shingle").bitwiseAND(len(cells) - 1))
            .agg(F.bit_or(mask))
            .toArrow()
        )
        cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
        return cls(cells.view(np.uint64), sorted(widths))

    def passing(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of the shingles that pass the filter, sorted by position."""
        all_positions = [np.empty(0, np.int64)]
        all_hashes = [np.empty(0, np.uint64)]
        for width in self.widths:
            hashes = words.hashes(positions := words.shingles(width), width)
            for shift in BLOOM_FILTER_SHIFTS:
                cells = self.cells[hashes.view(np.int64) & len(self.cells) - 1]
                passed = np.flatnonzero(cells >> (hashes >> shift & 63) & 1)
                positions = positions[passed]
                hashes = hashes[passed]
            all_positions.append(positions)
            all_hashes.append(hashes)
        order = np.argsort(positions := np.concatenate(all_positions))
        return positions[order], np.concatenate(all_hashes)[order].view(np.int64)


def _explode_ngrams(rows: DataFrame, max_width: int, name: str) -> DataFrame:
    """Explode ``words`` into n-grams with ``offset`` and ``width``, where n is ``min(max_width, size(words))``."""
    rows = rows.withColumn("width", F.least(F.size("words"), F.lit(max_width)))
    offsets = F.when(
        F.col("width") > 0, F.sequence(F.lit(0), F.size("words") - F.col("width"))
    )
    ngram = F.array_join(F.slice("words", F.col("offset") + 1, F.col("width")), " ")
    return (
        rows.withColumn("offset", F.explode(offsets))
        .withColumn(name, ngram)
        .drop("words")
    )


def _count_corpus_shingles(texts: DataFrame, bloom_filter: _Sieve) -> DataFrame:
    """Count the corpus occurrences of each ``shingle`` that passes the Bloom filter."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(batch[0]):
                _, hashes = bloom_filter.passing(
                    split_words(batch[0][chunk], NON_ALPHANUMERIC_BYTES)
                )
                yield pa.record_batch(
                    list(np.unique(hashes, return_counts=True)), ["shingle", "count"]
                )

    counts = texts.mapInArrow(count_shingles, "shingle bigint, count bigint")
    return counts.groupBy("shingle").agg(F.sum("count").alias("count"))


def _build_prefix_index(
    windows: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Return each distinct ``window`` with its ``length``, its rarest ``shingle`` and that shingle's ``offset``.

    Windows with a shingle that is absent from the corpus cannot match and are dropped.
    """
    words = (
        windows.select("window").distinct().withColumn("words", F.split("window", " "))
    )
    shingles = _explode_ngrams(
        words.withColumn("length", F.size("words")), shingle_words, "shingle"
    )
    shingles = shingles.withColumn("shingle", F.xxhash64("shingle"))
    counts = shingles.join(
        never_broadcast(_count_corpus_shingles(texts, _Sieve.of(shingles))),
        "shingle",
        "left",
    )
    rarest = F.min(
        F.struct(F.zeroifnull("count").alias("count"), "shingle", "offset", "width")
    ).alias("rarest")
    prefixes = (
        counts.groupBy("window", "length")
        .agg(rarest)
        .select("window", "length", "rarest.*")
    )
    return materialize(prefixes.filter(F.col("count") > 0).drop("count"))


def _prefix_match_columns(
    text: Column, bloom_filter: _Sieve, window_words: int, shingle_words: int
) -> dict[str, Column]:
    """Build columns for ``n_words`` and candidate prefix matches (``sightings``), with the context to verify each."""

    def find_candidates(texts: pa.Array) -> dict:
        words = split_words(texts, NON_ALPHANUMERIC_BYTES)
        positions, hashes = bloom_filter.passing(words)
        text_indices = np.searchsorted(words.offsets, positions, "right") - 1
        text_start = words.offsets[text_indices]
        text_stop = words.offsets[text_indices + 1]
        start = np.maximum(positions - max(window_words - shingle_words, 0), text_start)
        context = words.phrases(start, np.minimum(positions + window_words, text_stop))
        fields = {
            "shingle": hashes,
            "place": positions - text_start,
            "lead": positions - start,
            "context": context,
        }
        candidates = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return {
            "n_words": words.counts,
            "sightings": to_list_array(
                candidates, np.searchsorted(positions, words.offsets)
            ),
        }

    schema = "n_words bigint, sightings array<struct<shingle bigint, place bigint, lead bigint, context string>>"
    return arrow_udf_columns(find_candidates, schema, text)


def _verify_matches(scanned_docs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each exact match of a ``window`` in a ``row``, with its word range ``[start, stop)``."""
    candidates = scanned_docs.select(
        "row", "n_words", F.inline("sightings")
    ).withColumn("context", F.split("context", " "))
    pairs = lookup(candidates, prefixes.drop("width"), ["shingle"])
    length = F.col("length")
    start = F.col("place") - F.col("offset")
    in_bounds = (
        (length <= F.col("n_words"))
        & (start >= 0)
        & (start + length <= F.col("n_words"))
    )
    candidate_words = F.slice(
        "context", (F.col("lead") - F.col("offset") + 1).cast("int"), length
    )
    is_match = F.when(in_bounds, F.array_join(candidate_words, " ") == F.col("window"))
    return pairs.filter(is_match).select(
        "row", "window", start.alias("start"), (start + length).alias("stop")
    )


def _positions_to_spans(places: Column) -> Column:
    """Collapse consecutive positions in a sorted array into ``[start, stop)`` spans."""
    starts = F.filter(
        places, lambda pos, index: ~F.get(places, index - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        places, lambda pos, index: ~F.get(places, index + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), (end + 1).alias("stop")),
    )


def _flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    shingle_words: int,
    max_words_per_hit: int,
    key: str,
    text: str,
) -> DataFrame:
    item_words = benchmark.select(
        "item_id", word_array(F.col("text"), NON_ALPHANUMERIC_BYTES).alias("words")
    )
    windows = _explode_ngrams(item_words, window_words, "window").select(
        "window", "item_id"
    )
    prefixes = _build_prefix_index(windows, documents.select(text), shingle_words)

    match_columns = _prefix_match_columns(
        F.col(text), _Sieve.of(prefixes), window_words, shingle_words
    )
    scanned_docs = documents.select(
        key, F.xxhash64(text), *match_columns.values()
    ).toDF("id", "text_hash", *match_columns)
    scanned_docs = materialize(
        scanned_docs.withColumn("row", F.monotonically_increasing_id())
    )

    matches = materialize(_verify_matches(scanned_docs, prefixes))
    hit_words = matches.select(
        "row", F.explode(F.sequence("start", F.col("stop") - 1)).alias("place")
    )
    hit_items = lookup(
        matches.select("row", "window").distinct(), windows.distinct(), ["window"]
    ).drop("window")
    hits = hit_words.unionByName(hit_items, allowMissingColumns=True).groupBy("row")
    hits = hits.agg(
        F.collect_set("place").alias("places"),
        F.collect_set("item_id").alias("item_ids"),
    )

    results = scanned_docs.drop("sightings").join(never_broadcast(hits), "row", "left")
    results = results.withColumns(
        {
            name: F.sort_array(F.coalesce(name, F.array()))
            for name in ("places", "item_ids")
        }
    )
    n_hit = F.size("places").cast("bigint")
    is_contaminated = (n_hit > 0) & (max_words_per_hit * n_hit >= F.col("n_words"))
    return results.withColumns(
        {
            "n_hit": n_hit,
            "spans": _positions_to_spans(F.col("places")),
            "contaminated": is_contaminated,
        }
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    max_words_per_hit: int = MAX_WORDS_PER_HIT,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's key, ``n_words``, ``n_hit``, matched ``spans``, ``item_ids`` and ``contaminated`` flag.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words from the ``text`` of a ``benchmark`` item, or the whole item if shorter.
    Each word in a matched window counts as one hit, even where matches overlap. A document is contaminated if
    at least ``1 / max_words_per_hit`` of its words are hits. ``shingle_words`` affects only performance.

    Null and empty texts have no words: such documents are clean, and such items produce no windows. Duplicate
    documents are evaluated independently. Duplicate items count once, and items with a null ``item_id``
    produce hits but are omitted from ``item_ids``.
    """
    results = _flag_contamination(
        documents, benchmark, window_words, shingle_words, max_words_per_hit, key, text
    )
    return results.select(
        F.col("id").alias(key), "n_words", "n_hit", "spans", "item_ids", "contaminated"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_words_per_hit: int = MAX_WORDS_PER_HIT,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns and any clean duplicates."""
    identity = identity_columns(documents, key, text)
    results = _flag_contamination(
        documents, benchmark, window_words, SHINGLE_WORDS, max_words_per_hit, key, text
    )
    contaminated = (
        results.filter("contaminated")
        .select("id", "text_hash")
        .distinct()
        .toDF(*identity)
    )
    return lookup(
        documents.withColumns(identity), contaminated, list(identity), "anti"
    ).drop(*identity)

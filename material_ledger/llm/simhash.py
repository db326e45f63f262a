"""Detect near-duplicate documents using SimHash fingerprints and bit-sliced comparison.

The search is exact. With the 64 bits split into bands, two fingerprints within Hamming distance
``r`` differ in at most ``r`` bands, so they share a bucket for some combination of bands (Manku et
al., "Detecting Near-Duplicates for Web Crawling", 2007). Exact duplicates share a fingerprint and
are compared once. Skewed buckets are salted into sub-buckets that are compared pairwise, and each
comparison group emits a spanning forest of its edges instead of all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from material_ledger.llm.batches import map_text, rebatch_by_key
from material_ledger.llm.bitslice import BITS, unpack_bits, find_close_pairs
from material_ledger.llm.corpus import document_key
from material_ledger.llm.skew import find_skewed_keys, with_salt
from material_ledger.operators import salting
from material_ledger.operators.graph import with_connected_components
from material_ledger.operators.lookup import Lookup
from material_ledger.sources.scratch import materialize

# Buckets with more distinct fingerprints than this are salted into sub-buckets.
MAX_BUCKET_SIZE = 4096

_HASH_SEED = 42
_SHINGLES_PER_COUNT = 2**15
# Shuffling a fingerprint costs about as much as comparing it with this many others.
_COMPARISONS_PER_SHUFFLE = 1024


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, a hex ``fingerprint`` and ``component_id`` for each input row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the connected component, and is null only if all its ids
    are null. Null and empty texts have fingerprint zero and are matched like any other. Duplicate
    rows are preserved, and texts are never truncated. Other columns are ignored, and empty input
    returns no rows.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    components = salting.with_group_figures(
        _find_components(fingerprints, max_distance),
        "component",
        "fingerprint",
        component_id=salting.least("first.document.doc_id"),
    )
    component_ids = Lookup.of(
        components.select("fingerprint", "component_id"), "fingerprint"
    )
    return component_ids.onto(fingerprints, "document").select(
        "document.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep only the row with the smallest id in each component, preserving all columns.

    Null ids sort last. Ties between rows with the same id and text are broken arbitrarily.
    """
    components = _find_components(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    canonical_keys = components.groupBy("component").agg(
        F.min("first")["document"].alias("document")
    )
    keyed_docs = docs.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    return (
        keyed_docs.dropDuplicates(["document"])
        .join(canonical_keys, "document", "semi")
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash, setting each bit set in over half of the shingle hashes.

    Only ASCII letters are lowercased. Shingles are weighted by frequency, and a text shorter than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_COUNT):
        bit_counts += unpack_bits(hashes[start : start + _SHINGLES_PER_COUNT]).sum(
            axis=0, dtype=np.uint16
        )
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def link_fingerprints(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """Return ``fingerprint`` edges with the same connectivity as all pairs within the distance."""
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    masks = ", ".join(
        f"{mask}L" for mask in build_band_masks(distinct_df.count(), max_distance)
    )
    buckets = distinct_df.selectExpr(
        "fingerprint", f"explode(array({masks})) AS mask"
    ).selectExpr("fingerprint", "xxhash64(mask, fingerprint & mask) AS bucket")
    comparison_groups = (
        with_salt(
            buckets, find_skewed_keys(buckets, "bucket", MAX_BUCKET_SIZE), "fingerprint"
        )
        .selectExpr("*", "explode(sequence(0, parts - 1)) AS other")
        .where("other != part OR parts = 1")
        .selectExpr(
            "xxhash64(bucket, least(part, other), greatest(part, other)) AS meeting",
            "fingerprint",
        )
    )
    return (
        comparison_groups.repartition("meeting")
        .sortWithinPartitions("meeting", "fingerprint")
        .mapInArrow(
            partial(_find_spanning_edges, radius=max_distance), "one long, other long"
        )
    )


def build_band_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Build signed bit masks so that any two fingerprints within ``radius`` match on at least one.

    More bands produce more masks but smaller buckets. The band count is chosen to minimize the
    estimated cost and does not affect the search result.
    """

    def estimate_cost(n_bands: int) -> float:
        bucket_size = n_fingerprints / 2 ** (BITS * (n_bands - radius) / n_bands)
        return math.comb(n_bands, radius) * (_COMPARISONS_PER_SHUFFLE + bucket_size)

    band_count = min(range(radius + 1, BITS + 1), key=estimate_cost)
    bands = [
        sum(1 << bit for bit in range(band, BITS, band_count))
        for band in range(band_count)
    ]
    masks = [sum(subset) for subset in combinations(bands, band_count - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    simhash = map_text(
        partial(fingerprint, shingle_words=shingle_words), "long", "text"
    )
    return materialize(
        docs.select(document_key().alias("document"), simhash.alias("fingerprint"))
    )


def _find_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``first`` document and its ``component``."""
    sort_key = F.struct(F.isnull("document.doc_id").alias("lacks_id"), "document")
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    return with_connected_components(
        distinct_df, "fingerprint", link_fingerprints(distinct_df, max_distance)
    )


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_key(batches, "meeting"):
        group_ids = table["meeting"].to_numpy()
        fingerprints = table["fingerprint"].to_numpy()
        group_ends = np.searchsorted(group_ids, group_ids, side="right")
        roots = np.arange(len(fingerprints))
        for left, right in find_close_pairs(
            fingerprints.view(np.uint64), group_ends, radius
        ):
            roots = _union_roots(roots, left, right)
        non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
        yield pa.record_batch(
            {"one": fingerprints[non_roots], "other": fingerprints[roots[non_roots]]}
        )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find over the edges, mapping each index to the smallest index in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots

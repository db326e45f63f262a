"""Tests for SimHash near-duplicate grouping against a brute-force pairwise reference."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from material_ledger.llm import simhash
from material_ledger.llm.bitslice import find_close_pairs
from material_ledger.sources import broadcast
from tests.compare import assert_rows
from tests.llm.builders import documents, prose, table

ORIGINAL = prose(1, 400)
ROWS = [
    *((doc_id, prose(doc_id, 60)) for doc_id in range(100, 130)),
    *((50 - edits, f"{ORIGINAL} {prose(2, 3 * edits)}") for edits in range(25)),
    (3, ORIGINAL.upper().replace(" ", "\t\x0b")),
    (4, None),
    (5, ""),
    (6, " \n"),
    (7, "Éa  b"),
    (8, "éa b"),
    (9, "a\xa0b"),
    (10, prose(3, 70_000)),
    (100, prose(100, 60)),
    (101, "the same id with another text"),
    (None, ORIGINAL),
    (None, "no id and no copy"),
]


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def components(nodes: set[int], edges) -> dict[int, frozenset]:
    groups = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = groups[src] | groups[dst]
        groups.update(dict.fromkeys(merged, merged))
    return groups


def components_within(fingerprints: set[int], radius: int) -> dict[int, frozenset]:
    pairs = combinations(fingerprints, 2)
    return components(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius],
    )


def clustered_fingerprints(count: int, max_flips: int) -> np.ndarray:
    rng = random.Random(count)
    centres = [rng.getrandbits(64) for _ in range(4)]
    flips = (rng.sample(range(64), rng.randint(0, max_flips)) for _ in range(count))
    return np.array(
        [rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in flips], "u8"
    )


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in ROWS]
    groups = components_within({value for _, value in fingerprints}, 4)

    def get_group_id(value: int) -> int | None:
        ids = (
            doc_id
            for doc_id, other in fingerprints
            if other in groups[value] and doc_id is not None
        )
        return min(ids, default=None)

    assert max(map(len, groups.values())) > 5
    return [
        (doc_id, f"{value:016x}", get_group_id(value)) for doc_id, value in fingerprints
    ]


@pytest.mark.parametrize("radius", [0, 1, 4, 7, 8, 20, 63])
def test_bit_sliced_comparison_matches_brute_force(radius):
    fingerprints = clustered_fingerprints(330, 12)
    bucket_ends = np.repeat([1, 64, 65, 200, 330], [1, 63, 1, 135, 130])
    actual = [
        pair
        for batch in find_close_pairs(fingerprints, bucket_ends, radius)
        for pair in zip(*batch)
    ]
    assert sorted(actual) == [
        (i, j)
        for i, j in combinations(range(len(fingerprints)), 2)
        if j < bucket_ends[i]
        and int(fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize("fingerprints", [0, 10**6, 10**9, 10**11])
def test_fingerprints_at_hamming_distance_four_share_a_band(fingerprints):
    masks = simhash.build_band_masks(fingerprints, 4)
    rng = random.Random(0)
    for _ in range(2000):
        difference = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & difference == 0 for mask in masks)


def test_groups_match_brute_force_with_broadcast_disabled(spark, expected, monkeypatch):
    monkeypatch.setattr(broadcast, "MAX_BROADCAST_BYTES", 0)
    assert_rows(simhash.find_near_duplicate_groups(documents(spark, ROWS)), expected)


def test_deduplication_keeps_one_full_row_per_group_with_one_shuffle(
    spark, expected, configure, capsys
):
    docs_df = documents(spark, ROWS)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    representatives = {
        row for row, (doc_id, _, group_id) in zip(ROWS, expected) if doc_id == group_id
    }
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text", "row"),
        [(*row, "row") for row in representatives],
    )

    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    deduplicated_df.explain()
    # One exchange for the full rows and one for the keys of the retained rows.
    assert len(re.findall("Exchange.*document", capsys.readouterr().out)) == 2


def test_splitting_oversized_buckets_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "MAX_BUCKET_SIZE", 5)
    fingerprints = set(clustered_fingerprints(400, 7).view(np.int64).tolist())
    edges = simhash.link_fingerprints(
        table(spark, "fingerprint long", zip(fingerprints)), 4
    ).collect()
    assert components(fingerprints, edges) == components_within(fingerprints, 4)


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []

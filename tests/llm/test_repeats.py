"""Tests that suffix-array deduplication removes the same bytes as a set-based reference."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import groupby

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from material_ledger.llm import queries, repeats
from material_ledger.llm.fragments import Fragments, ShardRouter
from material_ledger.llm.repeats import SuffixIndex, remove_duplicate_substrings
from material_ledger.llm.suffix_arrays import LevelFamily, Text
from material_ledger.sources import broadcast
from tests.compare import assert_rows
from tests.llm.builders import documents, prose

PASSAGE, LONG = prose(1, 60), prose(2, 30_000)
ROWS = [
    (7, f"{prose(3, 20)} {PASSAGE} {prose(4, 20)}"),
    (3, f"{PASSAGE} and again {PASSAGE}"),
    (3, f"{PASSAGE} and again {PASSAGE}"),
    (3, f"{prose(5, 30)} {PASSAGE}"),
    (9, f"{PASSAGE}|{PASSAGE}"),
    (9, prose(5, 30)),
    (10, f"<{PASSAGE[5:54]}>"),
    (11, f"<{PASSAGE[5:55]}>"),
    (12, PASSAGE[100:150] + PASSAGE[:50]),
    (13, prose(4, 20)[-25:] + PASSAGE[:25]),
    (-5, "é" + "🙂" * 20),
    (20, "ũ" + "🙂" * 20 + "ß"),
    (21, "a" * 3000),
    (22, "a" * 51 + "\0" * 60),
    (23, "\0" * 50),
    (30, LONG),
    (31, f"{LONG[1000:90_000]} new {LONG[:500]}"),
    (40, None),
    (41, ""),
    (None, PASSAGE),
    (None, prose(6, 30)),
    *((doc_id, prose(7, 40)) for doc_id in range(100, 160)),
]


def brute_force(
    rows: list[tuple], min_length: int, seen: set[bytes] | None = None
) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return row[0] is None, row[0] or 0

    seen = set() if seen is None else seen
    results = []
    for _, group in groupby(sorted(rows, key=sort_key), sort_key):
        substrings = set()
        for doc_id, text in group:
            content = (text or "").encode()
            mask = bytearray(len(content))
            for start in range(len(content) - min_length + 1):
                substrings.add(content[start : start + min_length])
                if content[start : start + min_length] in seen:
                    mask[start : start + min_length] = b"x" * min_length
            deduplicated = bytes(
                byte for byte, masked in zip(content, mask) if not masked
            )
            spans = [match.span() for match in re.finditer(b"x+", mask)]
            results.append(
                (doc_id, len(content), mask.count(b"x"), spans, deduplicated)
            )
        seen |= substrings
    return results


def assert_cleaned(cleaned, expected: list[tuple]) -> None:
    actual = [
        (*row[:3], list(map(tuple, row.spans)), row.kept) for row in cleaned.collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@given(
    st.lists(st.text("ab\0", min_size=20, max_size=150), max_size=12),
    st.integers(8, 20),
)
def test_level_family_stores_unique_substrings_in_sorted_compacted_levels(texts, depth):
    family, seen = LevelFamily(depth), set()
    for content in map(str.encode, texts):
        starts = np.arange(len(content) - depth + 1)
        substrings = [content[i : i + depth] for i in starts]
        expected = [
            s in seen or s in substrings[: i // 5 * 5] for i, s in enumerate(substrings)
        ]
        assert family.add(Text(content), starts, starts // 5).tolist() == expected
        seen.update(substrings)

        levels = [
            [lvl.text.content[i : i + depth] for i in lvl.starts]
            for lvl in family.levels
        ]
        assert all(level == sorted(level) for level in levels)
        assert sorted(sum(levels, [])) == sorted(seen)
        size_classes = [level.size_class for level in family.levels]
        assert size_classes == sorted(set(size_classes), reverse=True)


def test_duplicate_text_is_sent_to_its_shard_once():
    router = ShardRouter(50, 12, shards=5)
    content = PASSAGE.encode()
    fragments = router.cut({(rank, 0, 0): content for rank in range(100)}).thinned()
    sent = Fragments.concatenate(
        Fragments.unpack(*packed) for _, *packed in fragments.packets(1)
    )
    assert set(sent.rank[sent.has_text]) == {0}
    assert sent.strings[~sent.has_text].tolist() == [len(content) - 49] * 99


def test_edge_case_rows_match_brute_force(spark):
    cleaned = remove_duplicate_substrings(documents(spark, ROWS))
    assert_cleaned(cleaned, brute_force(ROWS, 50))
    assert cleaned.where("doc_id = 20").first().text == "�ß"


def test_matches_brute_force_with_many_shards_hops_batches_and_skewed_anchors(
    spark, monkeypatch
):
    sizes = {
        "SHARD_SUFFIXES": 1500,
        "BATCH_SUFFIXES": 300,
        "CHUNK_BYTES": 40_000,
        "MAX_LANES": 8,
    }
    for name, value in (sizes | {"ANCHOR_SAMPLING": 1, "SHARDS_PER_LANE": 2}).items():
        monkeypatch.setattr(repeats, name, value)
    monkeypatch.setattr(broadcast, "MAX_BROADCAST_BYTES", 0)
    phrase = "as everybody here is so fond of saying"
    rows = ROWS + [
        (n, f"{prose(n, 9)} {phrase} {prose(-n, 9)}") for n in range(1000, 1500)
    ]
    index = SuffixIndex.planned_for(documents(spark, rows))
    assert index.routing.shards > 8**2 and index.routing.crowded
    assert_cleaned(index.clean(documents(spark, rows)), brute_force(rows, 50))


def test_incremental_loads_are_deduplicated_against_saved_index(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(repeats, "SHARD_SUFFIXES", 8000)
    rng = random.Random(0)
    texts = [f"{prose(seed, 30)} {prose(rng.randrange(60), 9)}" for seed in range(60)]
    loads = [
        list(enumerate(texts[start:end]))
        for start, end in [(0, 30), (30, 35), (35, 60)]
    ]
    index, seen = (
        SuffixIndex.planned_for(documents(spark, loads[0]), 20, growth=2),
        set(),
    )
    for load_id, rows in enumerate(loads):
        cleaned, index = index.add(documents(spark, rows))
        assert_cleaned(cleaned, brute_force(rows, 20, seen))
        index.save(f"{tmp_path}/{load_id}")
        index = SuffixIndex.load(spark, f"{tmp_path}/{load_id}")
        assert sum(len(level.starts) // 4 for level in index.levels.collect()) == len(
            seen
        )


@pytest.mark.parametrize("rows", [[], [(1, "short"), (2, "short")]])
def test_empty_input_and_texts_below_min_length_are_unchanged(spark, rows):
    assert_cleaned(
        remove_duplicate_substrings(documents(spark, rows)), brute_force(rows, 50)
    )


def test_repeated_passages_query_matches_brute_force(spark, small_data):
    rows = (
        duckdb.read_parquet(f"{small_data}/documents.parquet")
        .select("doc_id, text")
        .fetchall()
    )
    expected = [
        (*counts, len(spans), hashlib.sha256(deduplicated).hexdigest())
        for *counts, spans, deduplicated in brute_force(rows, 50)
    ]
    assert_rows(queries.repeated_passages(spark, small_data), expected)

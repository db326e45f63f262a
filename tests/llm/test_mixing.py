"""Tests that source mixing meets its word targets exactly and packs document text into blocks."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from material_ledger.llm import mixing
from material_ledger.llm.mixing import MixConfig
from tests.llm.builders import table, with_clashing_columns

SCHEMA = "doc_id long, source string, text string"
RECIPE = MixConfig(volume=1.5, max_epochs=2, block_words=16, shard_blocks=8)


def numbered_words(prefix: object, num_words: int) -> str:
    return " \n".join(f"{prefix}:{position}" for position in range(num_words))


ROWS = [
    *(
        (n, ["a", "a", "B", "é", None][n % 5], numbered_words(n, 1 + n % 37))
        for n in range(100)
    ),
    (100, "a", numbered_words(100, 3000)),
    (101, "a", None),
    (102, "void", " "),
    (None, "B", numbered_words(None, 20)),
    (7, "B", numbered_words(7, 8)),
]


@pytest.fixture(scope="module")
def mix(spark) -> mixing.Mix:
    docs = with_clashing_columns(table(spark, SCHEMA, ROWS))
    weights = mixing.assign_cyclic_weights(docs, [5, 2, 1])
    assert weights == {"B": 5, "a": 2, "void": 1, "é": 5, None: 2}
    return mixing.mix_sources(docs, weights, RECIPE)


@pytest.fixture(scope="module")
def blocks(mix) -> list:
    return sorted(mix.blocks().collect())


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    targets = mixing.allocate_capped_targets(
        [10, 200, 790, 0, 200], [5, 2, 1, 5, 0], RECIPE
    )
    assert targets == [20, 400, 1380, 0, 0]
    assert mixing.allocate_capped_targets([100, 100], [3, 2], RECIPE) == [180, 120]


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1000])
def test_each_key_produces_a_permutation(count):
    indexes = np.arange(count)
    counts = np.full(count, count)
    first, second = (
        mixing.permute(indexes, counts, np.full(count, key)) for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(indexes)
    assert count < 16 or (first != second).mean() > 0.7


def test_shard_counts_have_multinomial_variance_and_exact_totals(spark):
    config = MixConfig(block_words=1, shard_blocks=200)
    slots = mixing.sample_slots(
        spark, [20_000, 30_000], [30_000.0, 10_000.0], config
    ).toPandas()
    assert not slots.duplicated(["shard", "slot"]).any()
    assert not slots.duplicated(["stream", "epoch", "block"]).any()
    assert slots.groupby(["stream", "epoch"]).size().tolist() == [
        20_000,
        10_000,
        10_000,
    ]
    per_shard = slots.groupby("shard").stream.agg(["size", "sum"])
    assert set(per_shard["size"]) == {200}
    assert per_shard["sum"].var() == pytest.approx(200 * 0.25 * 0.75, rel=0.4)


def test_usage_matches_source_targets_and_block_contents(mix, blocks):
    usage = mix.usage().collect()
    assert len(usage) == len(ROWS) and all(
        0 <= row.taken <= 2 * row.size for row in usage
    )
    for source, target in {(row.source, row.target) for row in usage}:
        assert sum(row.taken for row in usage if row.source == source) == round(target)
    expected = sum((Counter({str(row.doc_id): row.taken}) for row in usage), Counter())
    assert (
        Counter(word.split(":")[0] for row in blocks for word in row.text.split())
        == expected
    )


def test_blocks_are_filled_with_consecutive_words(blocks):
    partial_counts = Counter(
        (row.source, row.epoch) for row in blocks if row.n_words != 16
    )
    assert max(partial_counts.values()) == 1 and len(
        {row[:2] for row in blocks}
    ) == len(blocks)
    for row in blocks:
        assert row.n_words == len(row.text.split()) <= 16
        for doc_id, part in zip(row.doc_ids, row.text.split("\n"), strict=True):
            start = int(part.split()[0].split(":")[1])
            assert (
                part.split()
                == numbered_words(doc_id, start + len(part.split())).split()[start:]
            )


def test_blocks_match_reference_packing_and_are_unique_per_epoch(mix, blocks):
    streams = defaultdict(list)
    block_size = RECIPE.block_words
    for row in mix.placed.orderBy("offset").collect():
        streams[row.source] += numbered_words(row.document.doc_id, row.size).split()
    unused_blocks = {
        (source, epoch): [
            words[i : i + block_size] for i in range(0, len(words), block_size)
        ]
        for source, words in streams.items()
        for epoch in {block.epoch for block in blocks}
    }
    for block in sorted(blocks, key=lambda block: -block.n_words):
        remaining = unused_blocks[block.source, block.epoch]
        del remaining[
            [packed[: block.n_words] for packed in remaining].index(block.text.split())
        ]


def test_output_is_independent_of_input_order(spark, blocks):
    docs = table(spark, SCHEMA, ROWS[::-1]).repartition(3)
    reordered_mix = mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, [5, 2, 1]), RECIPE
    )
    assert sorted(reordered_mix.blocks().collect()) == blocks


def test_empty_input_returns_empty_mix(spark):
    mix = mixing.mix_sources(table(spark, SCHEMA, []), {"a": 1}, RECIPE)
    assert mix.usage().collect() == mix.blocks().collect() == []

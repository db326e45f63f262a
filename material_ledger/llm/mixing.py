"""Mix sources to target weights, producing shards of fixed-length word blocks.

Each source's documents are concatenated in pseudorandom order and split into blocks. Each output
shard samples its per-source block counts from a multinomial distribution. A source's n-th sample is
mapped through a keyed permutation of its block indexes, with a new key per epoch, so blocks are
sampled without replacement within an epoch. Slots and blocks are then joined on the block index.

Planning uses word counts only. Text is not shuffled until its output positions are known.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from material_ledger.llm.corpus import document_key, split_words
from material_ledger.operators.ordering import RangePartitionedRows, running_total
from material_ledger.sources.scratch import materialize

# Bounded because weights are configuration and per-source statistics are sent to every task.
MAX_SOURCES = 1_000_000

# Each range of this many shards independently samples a proportional slice of every source.
_SHARDS_PER_RANGE = 32
_FEISTEL_ROUNDS = 6
_SLOT_SCHEMA = (
    "shard long, slot long, stream long, epoch long, block long, block_size long"
)


@dataclass(frozen=True)
class MixConfig:
    """Settings to sample ``volume`` times the corpus size, capped at ``max_epochs`` per source."""

    volume: float = 1.0
    max_epochs: int = 4
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.max_epochs, self.block_words, self.shard_blocks) < 1
            or self.volume < 0
        ):
            raise ValueError(
                "epochs, block and shard sizes must be positive, the volume 0 or more"
            )


@dataclass(frozen=True)
class Mix:
    """The mapping from input documents to output blocks.

    ``placed`` has one row per input row, with its word ``offset`` in its source's ``stream``.
    ``spans`` has one row per span of ``length`` words, mapping its ``start`` in a ``document`` to
    its ``position`` in the output block identified by ``shard`` and ``slot``.
    """

    docs: DataFrame
    placed: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, words ``taken``, and source size and ``target``."""
        join_keys = ["stream", "offset", "size"]
        sampled_counts = self.spans.groupBy(join_keys).agg(
            F.sum("length").alias("taken")
        )
        non_empty = self.placed.where("size > 0").join(
            sampled_counts, join_keys, "left"
        )
        rows = non_empty.unionByName(
            self.placed.where("size = 0"), allowMissingColumns=True
        )
        return rows.selectExpr(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            "nvl(taken, 0) AS taken",
            "source",
        )

    def blocks(self) -> DataFrame:
        """Assemble the output blocks, one row per ``shard`` and ``slot``.

        Each row also has ``source``, ``epoch``, ``doc_ids``, ``n_words`` and ``text``. Words are
        separated by spaces, and spans from different documents by newlines.
        """
        slot_columns = "shard", "slot", "source", "epoch"
        span = F.struct(*slot_columns, "position", "start", "length")
        spans_by_document = self.spans.groupBy("document", "stream", "offset").agg(
            F.collect_list(span).alias("spans")
        )
        texts = self.docs.select(document_key().alias("document"), "text")
        parts = (
            texts.dropDuplicates(["document"])
            .join(spans_by_document, "document")
            # The explode makes Spark split each text once rather than once per span.
            .select(
                "document.doc_id",
                "spans",
                F.explode(F.array(split_words("text"))).alias("words"),
            )
            .selectExpr(
                "doc_id",
                "inline(transform(spans, span -> named_struct('span', span, "
                "'text', array_join(slice(words, span.start + 1, span.length), ' '))))",
            )
            .select("span.*", "doc_id", "text")
        )
        sorted_parts = F.sort_array(
            F.collect_list(F.struct("position", "doc_id", "text"))
        )
        return (
            parts.repartition("shard", "slot")
            .groupBy(*slot_columns)
            .agg(F.sum("length").alias("n_words"), sorted_parts.alias("parts"))
            .select(
                *slot_columns,
                F.col("parts.doc_id").alias("doc_ids"),
                "n_words",
                F.array_join("parts.text", "\n").alias("text"),
            )
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    config: MixConfig = MixConfig(),
) -> Mix:
    """Deterministically mix documents according to the weight of their ``source``.

    Each source meets its target to the nearest word, so the last block of an epoch may be partial.
    Null is treated as a regular source, and sources without a weight are not sampled. Null and
    empty texts have size 0, long texts span several blocks, and duplicate rows count separately.
    Ids may be null or duplicated. Other columns are ignored, and empty input yields an empty mix.
    """
    word_count = F.size(split_words("text")).cast("long").alias("size")
    doc_sizes = materialize(
        docs.select(document_key().alias("document"), "source", word_count)
    )
    totals = _collect_by_source(doc_sizes.groupBy("source").agg(F.sum("size")))
    names = [name for name, _ in totals]
    sizes = [total for _, total in totals]
    targets = allocate_capped_targets(
        sizes, [weights.get(name, 0) for name in names], config
    )
    stats = {
        "name": names,
        "stream": range(len(names)),
        "source_size": sizes,
        "target": targets,
    }
    sources = docs.sparkSession.createDataFrame(
        pa.table(stats), "name string, stream long, source_size long, target double"
    )

    streams = doc_sizes.join(
        F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))
    )
    hashed = streams.withColumn("lot", F.xxhash64(F.lit(config.seed), "document"))
    end_offsets = RangePartitionedRows.of(
        hashed, ["lot", "document"], ["stream"]
    ).measure(end=running_total("size"))
    doc_offsets = materialize(
        end_offsets.rows()
        .withColumn("offset", F.expr("end - size"))
        .drop("name", "lot")
    )

    block_words = config.block_words
    doc_blocks = doc_offsets.where("size > 0").selectExpr(
        "*",
        f"explode(sequence(offset div {block_words}, (end - 1) div {block_words})) AS block",
    )
    spans = (
        doc_blocks.join(
            sample_slots(docs.sparkSession, sizes, targets, config), ["stream", "block"]
        )
        .withColumn("first", F.expr(f"greatest(offset, block * {block_words})"))
        .selectExpr(
            *(
                "shard",
                "slot",
                "source",
                "epoch",
                "document",
                "stream",
                "offset",
                "size",
            ),
            f"first - block * {block_words} AS position",
            "int(first - offset) AS start",
            f"int(least(end, block * {block_words} + block_size) - first) AS length",
        )
        .where("length > 0")
    )
    return Mix(docs, doc_offsets, spans)


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float]
) -> dict[str | None, float]:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    names = (name for (name,) in _collect_by_source(docs.select("source").distinct()))
    return dict(zip(names, cycle(pattern)))


def allocate_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], config: MixConfig
) -> list[float]:
    """Allocate the word budget by weight, redistributing any excess over a source's epoch cap."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights cannot be negative")
    active_weights = {i: Fraction(weight) for i, weight in enumerate(weights) if weight}
    words_left = Fraction(config.volume) * sum(sizes)
    weight_left = sum(active_weights.values())
    targets = [0.0] * len(sizes)
    for i in sorted(active_weights, key=lambda i: sizes[i] / active_weights[i]):
        target = min(
            words_left * active_weights[i] / weight_left, config.max_epochs * sizes[i]
        )
        targets[i] = float(target)
        words_left = words_left - target
        weight_left = weight_left - active_weights[i]
    return targets


def sample_slots(
    spark: SparkSession,
    sizes: Sequence[int],
    targets: Sequence[float],
    config: MixConfig,
) -> DataFrame:
    """Sample a ``stream``, ``epoch``, ``block`` and ``block_size`` per ``shard`` and ``slot``."""
    schedule = _Schedule(
        np.maximum(np.array(sizes, np.int64), 1), np.rint(targets), config
    )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for range_id in batch["id"].to_pylist():
                yield from schedule.shards_of(range_id)

    num_ranges = -(-schedule.shards // _SHARDS_PER_RANGE)
    num_tasks = max(1, min(num_ranges, spark.sparkContext.defaultParallelism))
    return spark.range(num_ranges, numPartitions=num_tasks).mapInArrow(
        sample_partition, _SLOT_SCHEMA
    )


def permute(indexes: np.ndarray, counts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the permutation of ``range(count)`` selected by its key.

    Uses a Feistel network over the next power of four, cycle walking until the result is in
    range. No lookup table is needed, regardless of how many blocks a source has.
    """
    values, limits, keys = (
        column.astype(np.uint64) for column in (indexes, counts, keys)
    )
    half_bits = ((np.frexp(counts)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        shift, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << shift) - np.uint64(1)
        left = values[pending] >> shift
        right = values[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            key = _splitmix64(key)
            left, right = right, left ^ _splitmix64(right ^ key) & mask
        values[pending] = left << shift | right
        pending = pending[values[pending] >= limits[pending]]
    return values.astype(np.int64)


class _Schedule:
    """Per-source block quotas and the assignment of blocks to shard slots."""

    def __init__(
        self, sizes: np.ndarray, targets: np.ndarray, config: MixConfig
    ) -> None:
        self.sizes = sizes
        self.targets = targets.astype(np.int64)
        self.recipe = config
        self.blocks = -(-sizes // config.block_words)
        epochs, remainder = np.divmod(self.targets, sizes)
        self.quotas = epochs * self.blocks - (-remainder // config.block_words)
        self.shards = -(-int(self.quotas.sum()) // config.shard_blocks)

    def shards_of(self, range_id: int) -> Iterator[pa.RecordBatch]:
        start = range_id * _SHARDS_PER_RANGE
        end = min(start + _SHARDS_PER_RANGE, self.shards)
        offsets = self.quotas * start // self.shards
        limits = self.quotas * end // self.shards
        for shard in range(start, end):
            rng = np.random.default_rng([self.recipe.seed, shard])
            counts = _sample_multinomial(
                rng, (limits - offsets).sum() // (end - shard), limits - offsets
            )
            streams = np.repeat(np.arange(len(counts)), counts)
            sample_ids = (
                np.arange(len(streams))
                + (offsets - (counts.cumsum() - counts))[streams]
            )
            slots = {
                "shard": np.full_like(sample_ids, shard),
                "slot": rng.permutation(len(sample_ids)),
            }
            yield pa.record_batch(slots | self._blocks_of(streams, sample_ids))
            offsets = offsets + counts

    def _blocks_of(
        self, streams: np.ndarray, sample_ids: np.ndarray
    ) -> dict[str, np.ndarray]:
        block_words = self.recipe.block_words
        sizes = self.sizes[streams]
        epochs, blocks = np.divmod(sample_ids, self.blocks[streams])
        words_left = (
            np.minimum(self.targets[streams] - epochs * sizes, sizes)
            - blocks * block_words
        )
        # A partial last block is not permuted, so the word count before any sample is known.
        is_full = blocks < sizes // block_words
        keys = _splitmix64(
            _splitmix64(streams) ^ np.uint64(self.recipe.seed)
        ) ^ _splitmix64(epochs)
        blocks[is_full] = permute(
            blocks[is_full], sizes[is_full] // block_words, keys[is_full]
        )
        block_sizes = np.minimum(words_left, block_words)
        return {
            "stream": streams,
            "epoch": epochs,
            "block": blocks,
            "block_size": block_sizes,
        }


def _sample_multinomial(
    rng: np.random.Generator, num_slots: int, capacity: np.ndarray
) -> np.ndarray:
    """Sample counts in proportion to each source's remaining capacity, resampling any overflow."""
    counts = np.zeros_like(capacity)
    while open_slots := num_slots - counts.sum():
        remaining = capacity - counts
        counts += np.minimum(
            rng.multinomial(open_slots, remaining / remaining.sum()), remaining
        )
    return counts


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step to each value."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def _collect_by_source(df: DataFrame) -> list[tuple]:
    rows = df.limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"there are over {MAX_SOURCES} sources; group them before mixing"
        )
    return sorted(rows, key=lambda row: (row.source is None, row.source))

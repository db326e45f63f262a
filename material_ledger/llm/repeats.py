"""Remove long substrings that already occur in an earlier document, using suffix arrays.

This is the exact substring deduplication of Lee et al., "Deduplicating Training Data Makes Language
Models Better" (2022), except that the first occurrence is kept and no single machine holds the
corpus. Spark partitions the suffixes into shards of bounded size (see ``fragments``). Each shard
maintains a logarithmic number of suffix arrays (see ``suffix_arrays``) and inserts documents in
batches, in ascending id order. Matches are then grouped by document and removed from its text.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from material_ledger.llm.batches import flat_map, chunk_rows, map_rows
from material_ledger.llm.bloom import BloomFilter, bloom_join
from material_ledger.llm.corpus import null_to_empty
from material_ledger.llm.fragments import Fragments, ShardRouter, merge_adjacent_runs
from material_ledger.llm.ragged import (
    concat_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from material_ledger.llm.suffix_arrays import LevelFamily, SuffixArray, Text
from material_ledger.operators.lookup import Lookup
from material_ledger.sources.files import Folder
from material_ledger.sources.scratch import materialize

# Target suffix counts per shard and per batch, sized so a shard's arrays fit in the CPU cache.
# Shards are shuffled and stored in groups called lanes.
SHARD_SUFFIXES = 2**17
BATCH_SUFFIXES = 3 * 2**14
SHARDS_PER_LANE = 8
# Bytes of text a task splits at a time, and the maximum packets it emits per chunk. A larger
# fan-out uses several shuffle stages, because small packets compress poorly.
CHUNK_BYTES, MAX_LANES = 2**23, 1024
# Sample one in this many texts to detect hot anchors that would fill a lane. Results are unaffected.
ANCHOR_SAMPLING = 64

_MANIFEST = "index.json"
_MAX_RANK = 2**63 - 1
_PACKET_SCHEMA = "lane long, numbers binary, texts binary"
_LEVEL_SCHEMA = pa.schema(
    {
        "lane": "int64",
        "shard": "int64",
        "level": "int64",
        "content": "binary",
        "starts": "binary",
    }
)
_RUN_SCHEMA = pa.schema(dict.fromkeys(["rank", "variant", "start", "strings"], "int64"))
_RUN_OR_LEVEL_SCHEMA = pa.unify_schemas([_RUN_SCHEMA, _LEVEL_SCHEMA])


def remove_duplicate_substrings(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur under a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed
    ``spans`` as ``start:end`` byte offsets, the ``kept`` bytes, and their decoded ``text``, in which
    partially removed characters become U+FFFD. Duplicates are matched against the original input,
    not the deduplicated output.

    Null text is treated as empty, and long texts are never truncated. Rows that share an id are not
    deduplicated against each other, so duplicate rows get identical results. Null ids sort last.
    Empty input returns no rows, and other columns are ignored.
    """
    return SuffixIndex.planned_for(docs, min_bytes).clean(docs)


@dataclass(frozen=True)
class SuffixIndex:
    """Incremental substring index, stored as ``levels`` of suffix arrays per shard."""

    routing: ShardRouter
    crowded_anchors: DataFrame
    levels: DataFrame

    @classmethod
    def planned_for(
        cls,
        docs: DataFrame,
        min_bytes: int = 50,
        anchor_bytes: int = 12,
        growth: float = 1.0,
    ) -> SuffixIndex:
        """Create an empty index sized for ``growth`` times the amount of text in ``docs``.

        Longer anchors increase shuffle volume but produce fewer hot keys in a very large corpus.
        """
        routing = ShardRouter(min_bytes, min(anchor_bytes, min_bytes))
        texts = docs.select(null_to_empty("text").cast("binary").alias("content"))
        total_bytes = texts.agg(F.sum(F.length("content"))).first()[0] or 0
        sample = texts.where(
            F.pmod(F.xxhash64("content"), F.lit(ANCHOR_SAMPLING)) == 0
        ).distinct()
        anchors = flat_map(
            sample,
            partial(_count_anchors, routing),
            "anchor array<long>, n array<long>",
        )
        anchor_counts = (
            anchors.selectExpr("inline(arrays_zip(anchor, n))")
            .groupBy("anchor")
            .sum("n")
        )
        estimated_count = F.col("sum(n)") * ANCHOR_SAMPLING * growth
        hot_anchors = anchor_counts.where(
            estimated_count > SHARD_SUFFIXES * SHARDS_PER_LANE
        )
        return cls._of(
            replace(
                routing, shards=max(math.ceil(total_bytes * growth / SHARD_SUFFIXES), 1)
            ),
            materialize(hot_anchors.select("anchor")),
            docs.sparkSession.createDataFrame(
                [], from_arrow_schema(_LEVEL_SCHEMA)
            ).limit(0),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SuffixIndex:
        """Load a saved index from ``folder``."""
        routing = ShardRouter(**json.loads(Folder(spark, folder).read_text(_MANIFEST)))
        tables = (
            spark.read.parquet(f"{folder}/{name}") for name in ("anchors", "levels")
        )
        return cls._of(routing, *tables)

    def save(self, target: str) -> None:
        """Write the index to a new directory. A partially written index cannot be loaded."""
        self.crowded_anchors.write.parquet(f"{target}/anchors")
        self.levels.write.parquet(f"{target}/levels", compression="zstd")
        manifest = json.dumps(vars(replace(self.routing, crowded=None)))
        Folder(self.levels.sparkSession, target).publish_text(_MANIFEST, manifest)

    def clean(self, docs: DataFrame) -> DataFrame:
        """Deduplicate like ``remove_duplicate_substrings``, treating indexed text as earlier."""
        texts = _rank_documents(docs)
        return self._cut_out(texts, self._scan(texts, keep_levels=False))

    def add(self, docs: DataFrame) -> tuple[DataFrame, SuffixIndex]:
        """Return the result of ``clean`` and an updated index that includes ``docs``.

        Only new or merged levels are written; unchanged levels are reused.
        """
        texts = _rank_documents(docs)
        scan_results = materialize(self._scan(texts, keep_levels=True))
        new_levels = scan_results.where("shard IS NOT NULL").select(self.levels.columns)
        merged_from = new_levels.groupBy("shard").agg(
            F.min("level").alias("merged_from")
        )
        unchanged_levels = self.levels.join(merged_from, "shard", "left").where(
            "merged_from IS NULL OR level < merged_from"
        )
        updated_index = replace(
            self, levels=new_levels.union(unchanged_levels.select(new_levels.columns))
        )
        return self._cut_out(texts, scan_results.where("shard IS NULL")), updated_index

    @classmethod
    def _of(
        cls, routing: ShardRouter, hot_anchors: DataFrame, levels: DataFrame
    ) -> SuffixIndex:
        bloom_filter = (
            None if hot_anchors.isEmpty() else BloomFilter.of(hot_anchors, "anchor")
        )
        return cls(replace(routing, crowded=bloom_filter), hot_anchors, levels)

    def _scan(self, texts: DataFrame, keep_levels: bool) -> DataFrame:
        """Return a row per run of duplicate substrings and, if ``keep_levels``, per new level."""
        width = SHARDS_PER_LANE
        while self.routing.shards > width * MAX_LANES:
            width *= MAX_LANES
        route = partial(_route_documents, self.routing, CHUNK_BYTES, width)
        packets = map_rows(
            texts.select("rank", "variant", "content"), route, _PACKET_SCHEMA
        )
        while width > SHARDS_PER_LANE:
            salt = F.pmod(F.xxhash64("numbers"), F.lit(width // SHARDS_PER_LANE))
            repartitioned = packets.repartition("lane", salt)
            width = width // MAX_LANES
            reroute = partial(_reroute_packets, CHUNK_BYTES, width)
            packets = map_rows(
                repartitioned.sortWithinPartitions("lane"), reroute, _PACKET_SCHEMA
            )

        depth = self.routing.min_bytes
        batch_suffixes = BATCH_SUFFIXES

        def scan_lane(lane_packets: pa.Table, stored_levels: pa.Table) -> pa.Table:
            results = _scan_partition(
                lane_packets, stored_levels, depth, batch_suffixes, keep_levels
            )
            tables = [_RUN_OR_LEVEL_SCHEMA.empty_table(), *results]
            return pa.concat_tables(tables, promote_options="default").combine_chunks()

        lanes = packets.groupBy("lane").cogroup(self.levels.groupBy("lane"))
        return lanes.applyInArrow(scan_lane, from_arrow_schema(_RUN_OR_LEVEL_SCHEMA))

    def _cut_out(self, texts: DataFrame, runs: DataFrame) -> DataFrame:
        end = F.expr(f"start + strings + {self.routing.min_bytes - 1} AS end")
        sorted_runs = F.sort_array(F.collect_list(F.struct("start", end))).alias("runs")
        runs_by_doc = (
            runs.repartition("rank", "variant")
            .groupBy("rank", "variant")
            .agg(sorted_runs)
        )
        # No substring belongs to two runs, so sorting runs by start also sorts them by end.
        first_runs = F.expr(
            "filter(runs, (run, at) -> nvl(get(runs, at - 1).end < run.start, true))"
        )
        last_runs = F.expr(
            "filter(runs, (run, at) -> nvl(run.end < get(runs, at + 1).start, true))"
        )
        spans = F.arrays_zip(
            first_runs["start"].alias("start"), last_runs["end"].alias("end")
        )
        duplicate_spans = materialize(
            runs_by_doc.select("rank", "variant", spans.alias("spans"))
        )
        return (
            bloom_join(texts, duplicate_spans, ["rank", "variant"], "left")
            .withColumn("spans", F.coalesce("spans", F.array()))
            .selectExpr(
                "doc_id",
                "bigint(length(content)) AS n_bytes",
                "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
                "spans",
                "content",
            )
            .withColumn("kept", _concat_retained_bytes())
            .withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))
            .drop("content")
        )


def _rank_documents(docs: DataFrame) -> DataFrame:
    """Assign each text an ordering ``rank`` and a ``variant``, which is 0 if its id is unique."""
    texts = docs.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_RANK)).alias("rank"),
        null_to_empty("text").cast("binary").alias("content"),
    )
    duplicate_ranks = Lookup.of(
        texts.groupBy("rank").count().where("count > 1"), "rank"
    )
    variant = F.expr("nvl2(count, xxhash64(content), 0L)")
    return (
        duplicate_ranks.onto(texts, "content")
        .withColumn("variant", variant)
        .drop("count")
    )


def _concat_retained_bytes() -> Column:
    parts = """zip_with(
        array_prepend(spans.end, 0L),
        array_append(spans.start, n_bytes),
        (start, end) -> string(substring(content, int(start + 1), int(end - start))))"""
    return F.expr(f"binary(array_join({parts}, ''))")


def _pieces(
    routing: ShardRouter, content: bytes, size: int
) -> Iterator[tuple[int, bytes]]:
    """Yield bounded ``(offset, segment)`` pairs that cover each ``min_bytes`` substring once."""
    overlap = routing.min_bytes - 1
    return (
        (start, content[start : start + size + overlap])
        for start in range(0, len(content) - overlap, size)
    )


def _count_anchors(routing: ShardRouter, content: bytes) -> Iterator[tuple]:
    for _, segment in _pieces(routing, content, CHUNK_BYTES):
        anchors, counts = np.unique(routing.routes(segment), return_counts=True)
        yield anchors.view(np.int64), counts


def _route_documents(
    routing: ShardRouter, size: int, width: int, rows: Iterable[tuple]
) -> Iterator[tuple]:
    segments = (
        ((rank, variant, start), segment)
        for rank, variant, content in rows
        for start, segment in _pieces(routing, content, size)
    )
    for chunk in chunk_rows(segments, size):
        yield from routing.cut(dict(chunk)).thinned().packets(width)


def _reroute_packets(
    size: int, width: int, packets: Iterable[tuple]
) -> Iterator[tuple]:
    for chunk in chunk_rows(packets, size):
        fragments = Fragments.concatenate(
            Fragments.unpack(*packed) for _, *packed in chunk
        )
        yield from fragments.thinned().packets(width)


def _scan_partition(
    packets: pa.Table,
    stored_levels: pa.Table,
    depth: int,
    batch_suffixes: int,
    keep_levels: bool,
) -> Iterator[pa.Table]:
    if not len(packets):
        return
    packed = packets["numbers"].to_pylist(), packets["texts"].to_pylist()
    incoming = Fragments.concatenate(map(Fragments.unpack, *packed))
    lane = packets["lane"][0].as_py()
    has_text = incoming.has_text
    existing_levels = defaultdict(list)
    for row in stored_levels.sort_by("level").to_pylist():
        starts = np.frombuffer(row["starts"], "<u4").astype(np.int64)
        existing_levels[row["shard"]].append(
            SuffixArray(Text(row["content"]), starts, depth)
        )

    yield pa.table(
        list(incoming.take(np.flatnonzero(~has_text))[1:-1]), schema=_RUN_SCHEMA
    )
    for shard in np.unique(incoming.shard).tolist():
        shard_index = LevelFamily(depth, list(existing_levels[shard]))
        fragments = incoming.take(np.flatnonzero(has_text & (incoming.shard == shard)))
        for batch in _batch_by_rank(fragments, batch_suffixes):
            yield pa.table(
                list(_find_duplicate_runs(shard_index, batch)), schema=_RUN_SCHEMA
            )
        for level_num, level in enumerate(shard_index.levels if keep_levels else ()):
            if not any(level is existing for existing in existing_levels[shard]):
                row = (
                    lane,
                    shard,
                    level_num,
                    level.text.content,
                    level.starts.astype("<u4").tobytes(),
                )
                yield pa.table([[value] for value in row], schema=_LEVEL_SCHEMA)


def _batch_by_rank(fragments: Fragments, batch_suffixes: int) -> Iterator[Fragments]:
    """Batch fragments in ascending rank order, never splitting a rank across batches."""
    order = np.argsort(fragments.rank, kind="stable")
    rank_starts = run_starts(fragments.rank[order])
    batch_starts = rank_starts[
        run_starts(
            lengths_to_offsets(fragments.strings[order])[rank_starts] // batch_suffixes
        )
    ]
    return map(fragments.take, np.split(order, batch_starts)[1:])


def _find_duplicate_runs(
    shard_index: LevelFamily, batch: Fragments
) -> tuple[np.ndarray, ...]:
    content, offsets = concat_bytes(batch.text)
    starts = concat_ranges(offsets[:-1], batch.strings)
    suffix_ranks = np.repeat(batch.rank, batch.strings)
    duplicate_starts = starts[
        shard_index.add(Text(content.to_pybytes()), starts, suffix_ranks)
    ]
    fragment_idx = np.searchsorted(offsets, duplicate_starts, "right") - 1
    doc_offsets = batch.start[fragment_idx] + duplicate_starts - offsets[fragment_idx]
    return merge_adjacent_runs(
        batch.rank[fragment_idx],
        batch.variant[fragment_idx],
        doc_offsets,
        np.ones_like(doc_offsets),
    )

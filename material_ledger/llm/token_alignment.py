"""Align the output of two tokenizers over a corpus for cross-tokenizer distillation.

``align_tokens`` aligns each row independently (see ``token_windows``). ``with_link_statistics``
then measures how frequent each document's links are across the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from material_ledger.llm.batches import chunk_rows, map_rows
from material_ledger.llm.corpus import null_to_empty
from material_ledger.llm.ragged import flatten_lists, to_list_array, lengths_to_offsets
from material_ledger.llm.token_models import TokenModel
from material_ledger.llm.token_windows import Aligner
from material_ledger.operators.lookup import Lookup
from material_ledger.sources.scratch import materialize

# Bytes of text over which window alignments are memoized, and the block size for counting links.
MEMO_BYTES, BLOCK_BYTES = 2**21, 2**25

_LINK_COLUMNS = ["links", "link_counts"]
# Maps each per-link statistic to the output column that holds its per-document sum.
_LINK_STATISTIC_COLUMNS = {"is_best": "n_best", "documents": "count_sum"}


def align_tokens(docs: DataFrame, a: TokenModel, b: TokenModel) -> DataFrame:
    """Align the two tokenizations of each text, returning one row per input row.

    The output has ``doc_id`` and the token counts ``n_a`` and ``n_b``. Shared token boundaries
    split the tokens into ``n_groups`` ``groups``, serialized as ``a1,a2|b1;a3|b2,b3``. Overlapping
    tokens form ``n_links`` links; ``links`` holds their distinct id pairs packed as
    ``a << 32 | b``, and ``link_counts`` holds the count of each.

    A text has no tokens if it is null, empty, or does not round-trip byte for byte through both
    tokenizers. Texts are never truncated. Document ids may be null or duplicated, other columns
    are ignored, and empty input returns no rows.
    """
    return map_rows(
        docs.select(F.col("doc_id").cast("long"), null_to_empty("text").cast("binary")),
        partial(_align_rows, Aligner(a, b), MEMO_BYTES),
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
        "links array<long>, link_counts array<int>",
    )


def build_link_table(aligned_df: DataFrame) -> DataFrame:
    """Return each linked token id pair ``a``, ``b`` with its document frequency (``documents``).

    ``is_best`` flags the most frequent pairs for each ``a``, including ties. Duplicate rows are
    counted separately.
    """
    return _count_links(_build_blocks(aligned_df.select(_LINK_COLUMNS))).selectExpr(
        "link >> 32 AS a", f"link % {2**32} AS b", "documents", "is_best"
    )


def with_link_statistics(aligned_df: DataFrame) -> DataFrame:
    """Replace ``links`` and ``link_counts`` with two per-document sums, keeping other columns.

    ``n_best`` counts the links that ``build_link_table`` flags as ``is_best`` for this input, and
    ``count_sum`` sums the document frequencies of all the row's links. Rows are materialized in
    compressed blocks, so texts are tokenized once and only each block's distinct pairs are counted
    and looked up.
    """
    blocks = materialize(
        _build_blocks(aligned_df).withColumn("block", F.monotonically_increasing_id())
    )
    block_links = blocks.select("block", F.posexplode("links").alias("place", "link"))
    stats_struct = F.struct("place", *_LINK_STATISTIC_COLUMNS)
    block_stats = (
        Lookup.of(_count_links(blocks), "link")
        .onto(block_links, "block")
        .groupBy("block")
        .agg(F.sort_array(F.collect_list(stats_struct)).alias("answers"))
    )
    joined_df = blocks.join(block_stats, "block", "left").select(
        "rows",
        *(
            F.coalesce("answers", F.array())[name].alias(name)
            for name in _LINK_STATISTIC_COLUMNS
        ),
    )
    sum_cols = {
        name: F.lit(None).cast("long") for name in _LINK_STATISTIC_COLUMNS.values()
    }
    return joined_df.mapInArrow(
        _sum_link_statistics,
        aligned_df.drop(*_LINK_COLUMNS).withColumns(sum_cols).schema,
    )


def _align_rows(aligner: Aligner, size: int, rows: Iterable[tuple]) -> Iterator[tuple]:
    for chunk in chunk_rows(rows, size):
        doc_ids, texts = zip(*chunk)
        yield from (
            (doc_id, *alignment)
            for doc_id, alignment in zip(doc_ids, aligner.align(texts))
        )


def _build_blocks(aligned_df: DataFrame) -> DataFrame:
    schema = "links array<long>, documents array<long>, rows binary"
    return aligned_df.mapInArrow(partial(_pack_blocks, BLOCK_BYTES), schema)


def _count_links(blocks: DataFrame) -> DataFrame:
    block_counts = blocks.select(
        F.inline(F.arrays_zip(F.col("links").alias("link"), "documents"))
    )
    counts = block_counts.groupBy("link").agg(F.sum("documents").alias("documents"))
    # Each window partition has at most one row per token id in the second vocabulary.
    max_count = F.max("documents").over(Window.partitionBy(F.shiftright("link", 32)))
    return counts.withColumn("is_best", F.col("documents") == max_count)


def _pack_blocks(
    size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct links, document counts and rows with dictionary-encoded links."""
    for batch in filter(len, batches):
        step = max(len(batch) * size // batch.nbytes, 1)
        for rows in (batch.slice(start, step) for start in range(0, len(batch), step)):
            encoded = rows["links"].flatten().dictionary_encode()
            link_indices = to_list_array(
                encoded.indices, rows["links"].value_lengths().to_numpy()
            )
            rows = rows.drop_columns("links").append_column("links", link_indices)
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="zstd")
            with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
                writer.write(rows)
            yield pa.record_batch(
                {
                    "links": [encoded.dictionary.to_numpy()],
                    "documents": [np.bincount(encoded.indices.to_numpy())],
                    "rows": [sink.getvalue().to_pybytes()],
                }
            )


def _sum_link_statistics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        rows = pa.ipc.open_stream(block["rows"][0].as_buffer()).read_next_batch()
        (link_indices, lengths), (counts, _) = (
            flatten_lists(rows[name]) for name in _LINK_COLUMNS
        )
        rows = rows.drop_columns(_LINK_COLUMNS)
        for stat_col, sum_col in _LINK_STATISTIC_COLUMNS.items():
            values = (
                flatten_lists(block[stat_col])[0].astype(np.int64)[link_indices]
                * counts
            )
            rows = rows.append_column(
                sum_col,
                np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)]),
            )
        yield rows

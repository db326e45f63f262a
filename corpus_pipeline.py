"""Four-stage pipeline that converts raw documents into sharded training blocks.

    spark-submit corpus_pipeline.py SOURCE_FOLDER TARGET_FOLDER

Each stage writes its output as Parquet, which the next stage reads. With a target folder, an
interrupted run resumes after the last completed stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from material_ledger.llm import decontamination, queries, simhash
from material_ledger.llm.corpus import read_table
from material_ledger.session import build_session
from material_ledger.sources.files import Folder
from material_ledger.sources.scratch import scratch_path

_INPUT_TABLES = ("documents", "labels", "benchmark")
_INPUT_FINGERPRINT_FILE = "input.txt"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality ranker."""
    return queries.train_quality_filter(spark, docs, sf_dir).kept()


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the first document in each group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_into_blocks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack words into blocks and assign the blocks to shards according to source weights."""
    return queries.build_standard_mix(docs).blocks()


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_into_blocks),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training blocks.

    The three filter stages preserve all columns. They treat null text as empty, handle a null id
    like any other id, and never truncate text. Duplicate rows are reduced to one. Empty input
    produces no blocks. A target records a fingerprint of its input files and rejects other inputs.
    """
    folder = Folder(spark, target or scratch_path(spark, "corpus"))
    if target:
        _register_input(
            folder,
            "\n".join(
                _fingerprint_table(spark, sf_dir, table) for table in _INPUT_TABLES
            ),
        )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in folder.names():
            folder.publish(name, stage(spark, docs, sf_dir).write.parquet)
        docs = spark.read.parquet(f"{folder.path}/{name}")
    return docs


def _fingerprint_table(spark: SparkSession, sf_dir: str, table: str) -> str:
    """Return a one-line fingerprint of the table's file paths, sizes and modification times."""
    metadata_columns = (
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    )
    file_hashes = (
        read_table(spark, sf_dir, table)
        .select(F.xxhash64(*metadata_columns).alias("file"))
        .distinct()
    )
    return f"{table} {file_hashes.agg(F.bit_xor('file')).first()[0]}"


def _register_input(target: Folder, description: str) -> None:
    if _INPUT_FINGERPRINT_FILE not in target.names():
        target.publish_text(_INPUT_FINGERPRINT_FILE, description)
    if target.read_text(_INPUT_FINGERPRINT_FILE) != description:
        raise ValueError(
            f"{target.path} holds the stages of another input; choose a new target"
        )


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("target", help="folder for the result of each stage")
    args = parser.parse_args()
    blocks = run(build_session(), args.source, args.target)
    blocks.groupBy("source").sum("n_words").orderBy("source").show()


if __name__ == "__main__":
    main()

"""Queries that run each operator on a directory of tables with the standard settings.

The directory holds ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as
Parquet. The URL filter also reads ``page_outcomes`` and, if present, ``public_suffixes``.
Tokenizer files are loaded from the directory set by the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from material_ledger.llm import (
    extraction,
    licences,
    mixing,
    permuterm,
    quality,
    simhash,
    warc,
)
from material_ledger.llm.corpus import in_fold, read_table
from material_ledger.llm.decontamination import contamination_report
from material_ledger.llm.katz import KatzModel
from material_ledger.llm.neighbours import NeighbourGraph
from material_ledger.llm.repeats import remove_duplicate_substrings
from material_ledger.llm.reputation import ReputationPolicy, classify_urls
from material_ledger.llm.token_alignment import align_tokens, with_link_statistics
from material_ledger.llm.token_models import load_model
from material_ledger.llm.urls import Rule
from material_ledger.llm.vocabulary import Vocabulary
from material_ledger.sources.files import Folder
from material_ledger.sources.scratch import scratch_path

SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
SOURCE_WEIGHTS = (5, 2, 1)
MIX_CONFIG = mixing.MixConfig(volume=1.5, max_epochs=2)
URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
REPEAT_BYTES = 50
MIN_WORD_LENGTH = 6
TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")

_QUALITY_FOLD, _LANGUAGE_MODEL_FOLD = 0, 1


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, sf_dir, "documents")
    return simhash.find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licence families declared in each document."""
    return licences.scan_licences(read_table(spark, sf_dir, "documents"))


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return extraction.extract_main_text(read_table(spark, sf_dir, "pages"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, along with its best alignment."""
    docs = read_table(spark, sf_dir, "documents")
    benchmark = read_table(spark, sf_dir, "benchmark")
    return contamination_report(docs, benchmark)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained on 80% of the documents."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(_LANGUAGE_MODEL_FOLD)
    vocabulary = Vocabulary.of(docs.where(~held_out))
    train_docs, test_docs = (
        vocabulary.encode(docs.where(split)) for split in (~held_out, held_out)
    )
    scores = KatzModel.fit(vocabulary, train_docs).score(train_docs.union(test_docs))
    train_tokens = F.lit(vocabulary.counts.tokens).cast("long").alias("train_tokens")
    return scores.withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words the standard mix uses from each document."""
    return build_standard_mix(read_table(spark, sf_dir, "documents")).usage()


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return the record index."""
    archive_dir = scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, sf_dir, "pages"), archive_dir)
    index = warc.build_archive_index(
        warc.read_archives(spark, archive_dir, payloads=False)
    )
    payload_cols = "payload_bytes", "payload_digest"
    return index.select(
        "page_id", *payload_cols, "record_type", "refers_to", "segments", "status"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page by the URL rules, falling back to host reputation."""
    return classify_pages(spark, sf_dir, read_table(spark, sf_dir, "page_outcomes"))


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding, excluding self-matches."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return NeighbourGraph.build(embeddings).search(
        embeddings.where("vec_id % 50 = 0"), k=5
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the threshold."""
    scores = train_quality_filter(
        spark, read_table(spark, sf_dir, "documents"), sf_dir
    ).scores()
    predicted = (
        (F.col("score") >= quality.MIN_QUALITY_SCORE).cast("int").alias("predicted")
    )
    held_out = in_fold(_QUALITY_FOLD).alias("held_out")
    return scores.select("doc_id", held_out, "score", predicted, "merit")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document substring deduplication counts and a hash of the retained bytes."""
    return remove_duplicate_substrings(
        read_table(spark, sf_dir, "documents"), REPEAT_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each common word, with its canonical spelling if it is a less frequent variant."""
    words = permuterm.extract_words(
        read_table(spark, sf_dir, "documents"), MIN_WORD_LENGTH
    )
    return permuterm.group_spellings(words, MIN_WORD_LENGTH)


def token_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align the two tokenizations of each document and report link frequency statistics."""
    aligned = align_tokens(
        read_table(spark, sf_dir, "documents"), *map(load_model, TOKENIZERS)
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    link_stats = with_link_statistics(
        aligned.withColumn("groups_sha256", digest).drop("groups")
    )
    count_cols = "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"
    return link_stats.select("doc_id", *count_cols, "groups_sha256")


def classify_pages(spark: SparkSession, sf_dir: str, outcomes: DataFrame) -> DataFrame:
    """Classify pages using ``URL_RULES`` and host reputations estimated from ``outcomes``."""
    has_suffix_list = "public_suffixes.parquet" in Folder(spark, sf_dir).names()
    policy = ReputationPolicy(
        suffix_rules=(
            read_table(spark, sf_dir, "public_suffixes") if has_suffix_list else None
        )
    )
    return classify_urls(
        read_table(spark, sf_dir, "pages"), outcomes, URL_RULES, policy
    )


def train_quality_filter(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> quality.QualityFilter:
    """Train a quality filter on 80% of the labels, holding out the rest for testing."""
    labels = read_table(spark, sf_dir, "labels").where(~in_fold(_QUALITY_FOLD))
    return quality.fit_filter_from_labels(docs, labels)


def build_standard_mix(docs: DataFrame) -> mixing.Mix:
    """Mix the documents according to ``SOURCE_WEIGHTS`` and ``MIX_CONFIG``."""
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG
    )

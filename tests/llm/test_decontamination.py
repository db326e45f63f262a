"""Tests that seeding and alignment detect benchmark items without flagging clean documents."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from material_ledger.llm import decontamination, seeding
from material_ledger.llm.alignment import GAP, MATCH, MISMATCH, align, score_upper_bound
from material_ledger.llm.decontamination import (
    MatchConfig,
    contamination_report,
    drop_contaminated,
    find_matches,
    plain_words,
)
from material_ledger.sources import broadcast
from tests.compare import assert_rows
from tests.llm.builders import documents, prose, table

ITEM = prose(1, 40)
LONG_ITEM = prose(2, 700)
FAMOUS_ITEM = prose(3, 20)
STOCK = prose(4, 14)
BENCHMARK_ITEMS = [
    (1, ITEM),
    (1, ITEM),
    (9, ITEM),
    (2, LONG_ITEM),
    (3, FAMOUS_ITEM),
    (4, f"{STOCK} {prose(5, 40)}"),
    (5, "bala bale"),
    (6, None),
    (7, "Who wrote this play?"),
    (None, prose(6, 20)),
]


def wrap_in_prose(text: str, seed: int = 50) -> str:
    return f"{prose(seed, 100)} {text} {prose(seed + 1000, 100)}"


def edited(text: str) -> str:
    """Simulate a paraphrase: replace every fourth word, insert two words and delete one."""
    words = ["changed" if i % 4 == 3 else word for i, word in enumerate(text.split())]
    return " ".join([*words[:16], "two", "more", *words[16:31], *words[32:]])


CONTAMINATED_DOCS = [
    (1, wrap_in_prose(ITEM)),
    (2, wrap_in_prose(ITEM.upper().replace(" ", ",\n“"))),
    (3, wrap_in_prose(edited(ITEM))),
    (4, wrap_in_prose(" ".join(LONG_ITEM.split()[500:520]))),
    (5, f"{prose(7, 60_000)} {ITEM}"),
    (6, prose(6, 20)),
    (None, ITEM),
    (14, "bala bale"),
    (14, "bala bale"),
    (15, wrap_in_prose("\nBala, bale!\n")),
    (16, wrap_in_prose("who wrote this play")),
    *((doc_id, wrap_in_prose(FAMOUS_ITEM, doc_id)) for doc_id in range(100, 130)),
    *((doc_id, wrap_in_prose(STOCK, doc_id)) for doc_id in range(200, 230)),
]
CLEAN_DOCS = [
    (1, prose(8, 50)),
    (10, None),
    (11, ""),
    (12, wrap_in_prose(" ".join(ITEM.split()[:6]))),
    (13, " ".join(sorted(ITEM.split()))),
    (17, wrap_in_prose("bala bale")),
    (17, wrap_in_prose("bala bale")),
    (18, wrap_in_prose("who wrote this old play")),
    (None, prose(9, 50)),
    *(
        (doc_id, wrap_in_prose(" ".join(STOCK.split()[:10]), doc_id))
        for doc_id in range(300, 330)
    ),
]


def reference_alignment_score(item: list[int], passage: list[int]) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for row, item_token in enumerate(item):
        for column, passage_token in enumerate(passage):
            diagonal_score = scores[row, column] + (
                MATCH if item_token == passage_token else MISMATCH
            )
            gap_score = max(scores[row, column + 1], scores[row + 1, column]) + GAP
            scores[row + 1, column + 1] = max(0, diagonal_score, gap_score)
    return scores.max()


@given(*[st.lists(st.integers(0, 4), max_size=25)] * 2)
def test_alignment_matches_reference_smith_waterman(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )
    assert (
        score
        <= score_upper_bound(np.array(item), np.array(passage))
        <= MATCH * len(item)
    )


@given(*[st.lists(st.integers(0, 9), max_size=25)] * 2)
def test_alignment_score_is_bounded_by_shared_skip_bigrams(item, passage):
    (positions, item_bigrams), (_, passage_bigrams) = (
        seeding.build_skip_bigrams(np.array(seq)) for seq in (item, passage)
    )
    assert reference_alignment_score(item, passage) <= MATCH * (
        len(set(positions[np.isin(item_bigrams, passage_bigrams)])) + 1
    )


def test_tokenizer_folds_case_and_strips_unicode_punctuation():
    words = plain_words("¿Qué—STRAßE ﬁn’s? 東京。")
    assert [word.decode() for word in words] == [
        "qué",
        "strasse",
        "fin",
        "s",
        "東",
        "京",
    ]


def test_report_flags_contaminated_documents_with_match_offsets(spark):
    items_df = table(spark, "item_id long, text string", BENCHMARK_ITEMS)
    report = contamination_report(
        documents(spark, CONTAMINATED_DOCS + CLEAN_DOCS), items_df
    ).collect()
    flagged = {row.doc_id: row for row in report if row.contaminated}
    assert len(report) == len(CONTAMINATED_DOCS + CLEAN_DOCS)
    assert sum(row.contaminated for row in report) == len(CONTAMINATED_DOCS)
    assert flagged.keys() == dict(CONTAMINATED_DOCS).keys()
    assert flagged[1][2:] == (2, 1, 80, 1.0, 100, 140)
    assert flagged[2].similarity == 1 and 0.5 < flagged[3].similarity < 0.7
    assert (flagged[5].start_word, flagged[6].item_id) == (60_000, None)
    assert flagged[15][3:] == (5, 4, 1.0, 100, 102) and flagged[16][3:] == (
        7,
        8,
        1.0,
        100,
        104,
    )


@pytest.mark.parametrize("holders", [11, 1000])
def test_detects_edits_and_excerpts_regardless_of_document_frequency(spark, holders):
    # Synthetic noise: replace every third word, leaving just one trigram intact.
    words = enumerate(FAMOUS_ITEM.split())
    single_seed_text = " ".join(
        "changed" if i and i % 3 == 0 else word for i, word in words
    )
    variants = {
        1: edited(ITEM),
        2: " ".join(LONG_ITEM.split()[500:520]),
        3: single_seed_text,
    }
    cases = [*variants.items(), (None, " ".join(ITEM.split()[:6]))] * holders
    docs_df = documents(
        spark, ((i, wrap_in_prose(text, 100 + i)) for i, (_, text) in enumerate(cases))
    )
    items_df = table(
        spark,
        "item_id long, text string",
        [(1, ITEM), (2, LONG_ITEM), (3, FAMOUS_ITEM)],
    )
    report_df = contamination_report(docs_df, items_df).select("doc_id", "item_id")
    assert_rows(report_df, [(i, item_id) for i, (item_id, _) in enumerate(cases)])


@pytest.mark.parametrize("rare_holders", [0, seeding.MAX_RARE_HOLDERS])
def test_find_matches_agrees_with_brute_force(spark, monkeypatch, rare_holders):
    monkeypatch.setattr(seeding, "MAX_RARE_HOLDERS", rare_holders)
    rng = random.Random(0)
    items = [[0, 1, 2, *rng.choices(range(60), k=length)] for length in range(30)]
    # Synthetic noise: random deletions, substitutions and insertions after the shared prefix.
    edits = (
        lambda word: [word],
        lambda word: [],
        lambda word: [99],
        lambda word: [word, 98],
    )
    docs = [
        sum(
            (rng.choices(edits, [keep_weight, 1, 1, 1])[0](word) for word in item[3:]),
            item[:3],
        )
        for item in items
        for keep_weight in (2, 3, 5)
    ]
    expected = [
        (doc_id, item_id, int(score))
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if (score := reference_alignment_score(item, doc))
        >= MatchConfig().needed_score(len(item))
    ]
    docs, items = (list(enumerate(map(str, sequences))) for sequences in (docs, items))
    matches_df = find_matches(
        documents(spark, docs), table(spark, "item_id long, text string", items)
    )
    assert_rows(matches_df.select("document.doc_id", "item_id", "score"), expected)


def test_shared_prefix_does_not_cause_candidate_pair_explosion(spark, monkeypatch):
    def spy_candidate_pairs(*args):
        pair_counts.append((pairs_df := seeding.candidate_pairs(*args)).count())
        return pairs_df

    pair_counts = []
    monkeypatch.setattr(decontamination, "candidate_pairs", spy_candidate_pairs)
    items = [(n, f"Which of the following {prose(5000 + n, 30)}?") for n in range(300)]
    docs = [(n, wrap_in_prose("one of the following", n)) for n in range(400)]
    # Synthetic noise: break every trigram except those in the shared prefix.
    words = enumerate(items[7][1].split())
    docs.append(
        (400, " ".join("x" if i > 3 and i % 3 == 1 else word for i, word in words))
    )
    matches_df = find_matches(
        documents(spark, docs), table(spark, "item_id long, text string", items)
    )
    assert_rows(matches_df.select("document.doc_id", "item_id"), [(400, 7)])
    assert pair_counts[0] < 0.03 * len(docs) * len(items)


def test_drop_contaminated_preserves_clean_rows_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(broadcast, "MAX_BROADCAST_BYTES", 0)
    docs_df = documents(spark, CONTAMINATED_DOCS + CLEAN_DOCS)
    clean_df = drop_contaminated(
        docs_df, table(spark, "item_id long, text string", BENCHMARK_ITEMS)
    )
    assert clean_df.columns == docs_df.columns
    assert_rows(clean_df.select("doc_id", "text"), CLEAN_DOCS)


@pytest.mark.parametrize(
    ("rows", "items"), [([], BENCHMARK_ITEMS), (CONTAMINATED_DOCS[:2], [])]
)
def test_empty_input_reports_no_contamination(spark, rows, items):
    report_df = contamination_report(
        documents(spark, rows), table(spark, "item_id long, text string", items)
    )
    assert [row.contaminated for row in report_df.collect()] == [False] * len(rows)

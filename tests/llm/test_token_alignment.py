"""Tests that memoised window alignment matches a reference comparing all token byte ranges."""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from itertools import accumulate

import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from material_ledger.llm import queries, token_alignment, token_models
from material_ledger.llm.token_alignment import (
    align_tokens,
    build_link_table,
    with_link_statistics,
)
from material_ledger.llm.token_models import ByteLevelBpe, load_model
from material_ledger.llm.token_windows import Aligner
from material_ledger.sources import broadcast
from tests.compare import assert_rows
from tests.llm.builders import documents, prose

TEXTS = [
    "Hello world, it's 2031!",
    "Hello world, it's 2031!",
    "  two  spaces \n\n\tand   more   ",
    "naïve 東京 🙂\0\x85\xa0",
    "<|endoftext|> <s> </s> <unk> <0x41>",
    "a \N{LOWER ONE EIGHTH BLOCK} is read back as a space",
    " ",
    "",
    None,
    prose(1, 20_000),
    *(prose(seed, 40) for seed in range(30)),
]
ROWS = [(1, TEXTS[0]), (None, TEXTS[3]), *enumerate(TEXTS)]


class ReferenceAligner:
    """Reference implementation that calls the tokenizers directly and maps each byte to its tokens."""

    def __init__(self) -> None:
        self.models = [load_model(name) for name in queries.TOKENIZERS]
        self.tokens = [model.token_bytes() for model in self.models]
        self.a = tokenizers.Tokenizer.from_buffer(self.models[0].content)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(
            model_proto=self.models[1].content
        )

    def align(self, text: str | None) -> tuple[int, int, list[str], list[tuple]]:
        if not text:
            return 0, 0, [], []
        encodings = self.a.encode(
            " " + text, add_special_tokens=False
        ).ids, self.b.encode(text)
        token_bytes = [
            [vocab[token_id] for token_id in ids]
            for vocab, ids in zip(self.tokens, encodings)
        ]
        if any(b"".join(tokens) != f" {text}".encode() for tokens in token_bytes):
            return 0, 0, [], []
        byte_to_token = (
            [i for i, token in enumerate(tokens) for _ in token]
            for tokens in token_bytes
        )
        links = [
            (encodings[0][i], encodings[1][j]) for i, j in set(zip(*byte_to_token))
        ]
        end_offsets = [list(accumulate(map(len, tokens))) for tokens in token_bytes]
        shared_offsets = set(end_offsets[0]) & set(end_offsets[1])
        serialized_groups = (
            "".join(
                f"{token_id}{';' if end in shared_offsets else ','}"
                for token_id, end in zip(*ids_and_offsets)
            ).split(";")
            for ids_and_offsets in zip(encodings, end_offsets)
        )
        return (
            *map(len, encodings),
            list(map("|".join, zip(*serialized_groups)))[:-1],
            links,
        )


@pytest.fixture(scope="module")
def plain() -> ReferenceAligner:
    return ReferenceAligner()


@pytest.fixture(scope="module")
def aligner(plain) -> Aligner:
    return Aligner(*plain.models)


@settings(deadline=None)
@given(
    st.lists(st.text() | st.text("ab \n's1é.🙂", max_size=80), min_size=1, max_size=5)
)
def test_alignment_matches_reference_for_arbitrary_text(plain, aligner, texts):
    for text, actual in zip(
        texts, aligner.align([text.encode() for text in texts]), strict=True
    ):
        n_a, n_b, groups, links = plain.align(text)
        assert actual[:5] == (
            n_a,
            n_b,
            len(groups),
            len(links),
            ";".join(groups).encode(),
        )
        assert dict(zip(*actual[5:])) == Counter(a << 32 | b for a, b in links)


def test_aligns_known_text_and_returns_empty_alignment_for_invalid_utf8(aligner):
    valid, invalid = aligner.align([b"Hello world", b"caf\xe9"])
    assert valid[:4] == (2, 2, 2, 2) and invalid[:5] == (0, 0, 0, 0, b"")


def test_byte_level_bpe_backends_handle_long_input_and_normalizer(plain):
    long_text = " " * 2 * token_models.MAX_FAST_CHARS + "end"
    assert (
        plain.models[0].encode(long_text).tolist()
        == plain.a.encode(" " + long_text).ids
    )
    lowercase_config = json.loads(plain.models[0].content) | {
        "normalizer": {"type": "Lowercase"}
    }
    actual = ByteLevelBpe(json.dumps(lowercase_config).encode()).encode("HELLO")
    assert actual.tolist() == plain.a.encode(" hello").ids


@pytest.mark.parametrize(
    ("block_bytes", "broadcast_bytes"), [(2**21, 2**22), (3000, 0)]
)
def test_query_matches_reference_implementation(
    spark, plain, tmp_path, monkeypatch, block_bytes, broadcast_bytes
):
    monkeypatch.setattr(token_alignment, "MEMO_BYTES", block_bytes)
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(broadcast, "MAX_BROADCAST_BYTES", broadcast_bytes)
    aligned = [(doc_id, *plain.align(text)) for doc_id, text in ROWS]
    counts = Counter(pair for *_, links in aligned for pair in set(links))
    max_counts = Counter()
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    expected = [
        (
            *leading_fields,
            len(groups),
            len(links),
            sum(counts[pair] == max_counts[pair[0]] for pair in links),
            sum(counts[pair] for pair in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for *leading_fields, groups, links in aligned
    ]
    docs_df = documents(spark, ROWS)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(queries.token_alignments(spark, str(tmp_path)), expected)
    expected_links = [
        (a, b, count, count == max_counts[a]) for (a, b), count in counts.items()
    ]
    assert_rows(build_link_table(align_tokens(docs_df, *plain.models)), expected_links)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_statistics_are_zero_without_tokens(spark, plain, rows):
    actual_df = with_link_statistics(
        align_tokens(documents(spark, rows), *plain.models)
    )
    assert_rows(actual_df, [(doc_id, 0, 0, 0, 0, "", 0, 0) for doc_id, _ in rows])

"""A common interface to pretrained tokenizers for encoding text and mapping token ids to bytes.

Model files are read on the driver and serialized with the tasks, so executors need only the
libraries. Every model prepends a space to the text and adds no special tokens.
"""

from __future__ import annotations

import json
import os
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers

# tiktoken, the faster byte-level backend, overflows its stack on a million consecutive spaces.
MAX_FAST_CHARS = 2**19

# Pre-tokenization pattern that byte-level BPE applies before merging.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that map to themselves in a byte-level vocabulary; the rest map to U+0100 onward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class TokenModel(ABC):
    """A tokenizer that stores its model file contents and initializes its backend lazily."""

    content: bytes

    def __reduce__(self) -> tuple:
        return type(self), (self.content,)

    @abstractmethod
    def encode(self, text: str) -> np.ndarray:
        """Encode the full text with a leading space, treating special tokens as plain text."""

    @abstractmethod
    def token_bytes(self) -> list[bytes]:
        """Return the bytes of each token, indexed by token id."""

    @cached_property
    def spellings(self) -> pa.LargeBinaryArray:
        """``token_bytes`` as an Arrow array."""
        return pa.array(self.token_bytes(), pa.large_binary())

    @cached_property
    def widths(self) -> np.ndarray:
        """The byte length of each token, indexed by token id."""
        return np.array([len(token) for token in self.spellings.to_pylist()])

    @cached_property
    def space_marked(self) -> np.ndarray:
        """Whether each token starts with a space, indexed by token id."""
        return np.array(
            [token.startswith(b" ") for token in self.spellings.to_pylist()]
        )


class ByteLevelBpe(TokenModel):
    """A byte-level BPE in the JSON format of the ``tokenizers`` library."""

    def encode(self, text: str) -> np.ndarray:
        if self._fast_engine and len(text) < MAX_FAST_CHARS:
            return self._fast_engine.encode_to_numpy(" " + text, disallowed_special=())
        return np.array(
            self._engine.encode(" " + text, add_special_tokens=False).ids, np.uint32
        )

    def token_bytes(self) -> list[bytes]:
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_decoder = dict(enumerate(non_printable, 0x100))
        bytes_by_id = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in self._settings["model"]["vocab"].items()
        } | {
            token["id"]: token["content"].encode()
            for token in self._settings["added_tokens"]
        }
        return [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]

    @cached_property
    def _settings(self) -> dict:
        return json.loads(self.content)

    @cached_property
    def _engine(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _fast_engine(self) -> tiktoken.Encoding | None:
        """An equivalent, 3x faster backend if the model is plain BPE with merges in id order."""
        model = self._settings["model"]
        pre_tokenizer = self._settings["pre_tokenizer"] or {}
        merge_ids = [
            model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
        ]
        special_ids = {
            token["id"] for token in self._settings["added_tokens"] if token["special"]
        }
        if (
            self._settings["normalizer"]
            or (pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
            != ("ByteLevel", True)
            or len(special_ids) < len(self._settings["added_tokens"])
            or merge_ids != sorted(set(merge_ids))
        ):
            return None
        tokens = enumerate(self.spellings.to_pylist())
        ranks = {
            token: token_id
            for token_id, token in tokens
            if token and token_id not in special_ids
        }
        return tiktoken.Encoding(
            "ranks",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )


class SentencePieceModel(TokenModel):
    """A SentencePiece model that adds the leading space itself."""

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._engine.encode(text), np.uint32)

    def token_bytes(self) -> list[bytes]:
        pieces = self._engine.id_to_piece(list(range(len(self._engine))))
        return [
            (
                bytes.fromhex(piece[3:5])
                if self._engine.is_byte(token_id)
                else piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        ]

    @cached_property
    def _engine(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)


def load_model(name: str, folder: str | os.PathLike | None = None) -> TokenModel:
    """Load a ``.json`` or ``.model`` tokenizer from ``folder`` (default: ``$TOKENIZER_DIR``)."""
    path = Path(folder or os.environ["TOKENIZER_DIR"], name)
    model_classes = {".json": ByteLevelBpe, ".model": SentencePieceModel}
    if path.suffix not in model_classes:
        raise ValueError(f"{path} is neither a .json nor a .model file")
    return model_classes[path.suffix](path.read_bytes())

"""Tokenizers read from vocabulary files, with the bytes that each token stands for."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import sentencepiece
import tiktoken
from pyspark.sql import SparkSession

#: How byte-level vocabularies split a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def file_bytes(spark: SparkSession, path: str) -> bytes:
    """Content of one file on any file system that Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).first().content)


@dataclass
class Tokenizer:
    """``encode`` turns a text into token ids; ``tokens`` and ``lengths`` hold the bytes of each id."""

    encode: Callable[[str], list[int]]
    tokens: list[bytes]

    def __post_init__(self) -> None:
        self.lengths = np.array([len(t) for t in self.tokens])


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves, the others as letters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(c): b for c, b in chain(zip(printable, printable), zip(range(0x100, 0x200), others))}


def byte_level(content: bytes) -> Tokenizer:
    """A byte-level BPE vocabulary in JSON; strings of special tokens are ordinary text."""
    model, letters = json.loads(content), _byte_letters()
    special = {t["id"] for t in model.get("added_tokens", [])}
    ranks = {bytes(letters[c] for c in token): i for token, i in model["model"]["vocab"].items() if i not in special}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return Tokenizer(encoding.encode_ordinary, tokens)


def pieces(content: bytes) -> Tokenizer:
    """A sentence piece model, which puts a space before each text and writes spaces as U+2581."""
    model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def token(i: int) -> bytes:
        piece = model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()

    return Tokenizer(model.encode, [token(i) for i in range(model.get_piece_size())])

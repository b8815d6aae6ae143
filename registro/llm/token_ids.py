"""Token ids of whole texts."""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache

import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

TOKENIZER_FILE = "byte_bpe_50k.json"
# The split into words that byte-level BPE vocabularies of this kind are made for.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORDS = regex.compile(SPLIT)


def byte_letters() -> dict[str, int]:
    """The letter that vocabulary files write for each byte: printable Latin-1
    characters stand for themselves, the others follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [x for x in range(256) if x not in plain]
    return {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(others)}


class Encoder:
    """Token ids with the vocabulary of a tokenizer file's text."""

    def __init__(self, definition: str):
        self.given = json.loads(definition)
        letters = byte_letters()
        vocabulary = self.given["model"]["vocab"].items()
        self.vocabulary = {bytes(letters[x] for x in token): i for token, i in vocabulary if all(x in letters for x in token)}
        self.special = {x["content"]: x["id"] for x in self.given["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.prepare()

    def prepare(self) -> None:
        ranks = {x: i for x, i in self.vocabulary.items() if i not in self.special.values()}
        self.library = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode_plain(self, text: str) -> bytes:
        """Encode a text without special tokens."""
        return array("I", self.library.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian 32-bit integers.  Special tokens' strings become those tokens."""
        if self.split_special is None or not any(x in text for x in self.special):
            return self.encode_plain(text)
        parts = self.split_special.split(text)
        return b"".join(self.special[x].to_bytes(4, "little") if i % 2 else self.encode_plain(x) for i, x in enumerate(parts))


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder for each Python worker and vocabulary."""
    return Encoder(definition)


def read_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The text of a tokenizer file (a few MB), for all tasks.  ``path`` is a local file of
    Spark's driver; by default the 50k vocabulary in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())

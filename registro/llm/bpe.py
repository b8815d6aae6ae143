"""Byte-level BPE without a merge loop.

The tokens of a text are its only split in which every two neighbours are
compatible, that is, encode to themselves when joined.  So the encoder takes the
longest token at each place (found for the whole word by one Aho-Corasick pass) and
backs off to a shorter one where neighbours aren't compatible.  It never looks
at a place again that led nowhere, which keeps it linear.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from registro.llm.token_ids import WORDS, Encoder, byte_letters, read_tokenizer

ADDED = StructType().add("n_tokens", LongType()).add("token_ids", BinaryType()).add("decoded", StringType())
# Encoded words that a worker remembers; only speed depends on it.
REMEMBERED = 500_000


class OddSpacing(Exception):
    """White space around a single space: words can't be told by spaces alone."""


class Remembered(dict):
    """A function's results by argument; it forgets all when it is full."""

    def __init__(self, function: Callable[[str], bytes]):
        self.function = function

    def __missing__(self, text: str) -> bytes:
        found = self.function(text)
        if len(self) >= REMEMBERED:
            self.clear()
        self[text] = found
        return found


class Codec(Encoder):
    """Encodes by pair compatibility, and decodes."""

    def prepare(self) -> None:
        tokens = {i: x for x, i in self.vocabulary.items()} | {i: x.encode() for x, i in self.special.items()}
        self.tokens = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.sizes = [len(x) for x in self.tokens]
        self.packed = [i.to_bytes(4, "little") for i in range(len(self.tokens))]
        self.offsets = np.cumsum([0, *map(len, self.tokens)]).astype(np.int32)
        self.bytes = np.frombuffer(b"".join(self.tokens), np.uint8)

        # Merge ranks by pair, and the pair that makes each token.
        self.ranks: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        letters, vocabulary = byte_letters(), self.vocabulary
        for rank, pair in enumerate(self.given["model"]["merges"]):
            left, right = (bytes(letters[x] for x in part) for part in (pair.split(" ") if isinstance(pair, str) else pair))
            a, b = vocabulary[left], vocabulary[right]
            self.ranks[a, b] = rank
            self.parts.setdefault(vocabulary[left + right], (rank, a, b))
        made = {x: i for x, i in vocabulary.items() if len(x) == 1 or i in self.parts}
        self.shorter = {i: next((made[x[:n]] for n in range(len(x) - 1, 0, -1) if x[:n] in made), None) for x, i in made.items()}
        self.matches = ahocorasick.Automaton()
        for token, i in made.items():
            self.matches.add_word(token.decode("latin-1"), i)
        self.matches.make_automaton()
        self.known_pairs: dict[tuple[int, int], bool] = {}
        self.words = Remembered(self._encode_word)
        self.spaced = Remembered(self._encode_spaced)

    def _encode_words(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, WORDS.findall(text)))

    def _encode_spaced(self, piece: str) -> bytes:
        """A piece between two single spaces, with the space before it."""
        if not piece or piece[0].isspace() or piece[-1].isspace():
            raise OddSpacing
        return self._encode_words(" " + piece)

    def encode_plain(self, text: str) -> bytes:
        """A single space between other characters always starts a word, so what lies
        between two such spaces is encoded by itself, and only once."""
        first, *rest = text.split(" ")
        try:
            if first and first[-1].isspace() or rest and not first:
                raise OddSpacing
            return self._encode_words(first) + b"".join(map(self.spaced.__getitem__, rest))
        except OddSpacing:
            return self._encode_words(text)

    @lru_cache(maxsize=None)
    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The parts at one edge of a token from its outer byte up, each with the
        rank of the merge that takes it up."""
        found, rank = [], float("inf")
        while True:
            found.append((token, rank))
            if token not in self.parts:
                return found[::-1]
            rank, token = self.parts[token][0], self.parts[token][side]

    def compatible(self, a: int, b: int) -> bool:
        """Whether ``a`` and ``b`` stay apart: no merge across their border comes
        before the merges that complete them.  Of equal merges the left one comes first."""
        left, right = self._edge(a, 2), self._edge(b, 1)
        i = j = 0
        while True:
            (x, x_taken), (y, y_taken) = left[i], right[j]
            rank = self.ranks.get((x, y))
            if rank is not None and rank < x_taken and rank <= y_taken:
                return False
            if i == len(left) - 1 and j == len(right) - 1:
                return True
            if x_taken <= y_taken:
                i += 1
            else:
                j += 1

    def _encode_word(self, word: str) -> bytes:
        raw = word.encode()
        letters, end = raw.decode("latin-1"), len(raw)
        longest, sizes, shorter, pairs = self.matches.iter_long, self.sizes, self.shorter, self.known_pairs
        ids: list[int] = []
        dead: set[int] = set()
        at, last = 0, None
        token = next(longest(letters))[1]
        while at < end:
            if token is None:
                dead.add(at)
                token = ids.pop()
                at -= sizes[token]
                last = ids[-1] if ids else None
                token = shorter[token]
                continue
            after = at + sizes[token]
            if after not in dead:
                fits = last is None or pairs.get((last, token))
                if fits is None:
                    fits = pairs[last, token] = self.compatible(last, token)
                if fits:
                    ids.append(token)
                    at, last = after, token
                    if at < end:
                        token = next(longest(letters, at))[1]
                    continue
            token = shorter[token]
        return b"".join([self.packed[x] for x in ids])

    def decode(self, ids: bytes) -> str:
        """Look up where each token's bytes start and end, and take them all at once."""
        found = np.frombuffer(ids, "<u4").astype(np.int64)
        starts, lengths = self.offsets[found], self.offsets[found + 1] - self.offsets[found]
        shift = starts - (np.cumsum(lengths, dtype=np.int64) - lengths)
        return self.bytes[np.arange(int(lengths.sum())) + np.repeat(shift, lengths)].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(definition: str) -> Codec:
    """One codec for each Python worker and vocabulary."""
    return Codec(definition)


def encode_and_decode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Adds n_tokens, token_ids (little-endian 32-bit integers) and decoded to all rows of ``docs`` (text, ...).

    A null text is empty.  Columns of ``docs`` with the added names are replaced."""
    definition = read_tokenizer(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = codec(definition.value)
        for batch in batches:
            # Small slices, so that ids and decoded texts of only a few documents are held.
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                ids = [known.encode(x.as_py() or "") for x in part.column(part.schema.get_field_index("text"))]
                made = [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(map(known.decode, ids), pa.string())]
                yield pa.RecordBatch.from_arrays([*part.columns, *made], names=[*part.schema.names, *ADDED.names])

    docs = docs.drop(*ADDED.names)
    return docs.mapInArrow(run, StructType(docs.schema.fields + ADDED.fields))

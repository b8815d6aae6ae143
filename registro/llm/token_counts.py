"""Token counts that follow edits without encoding whole documents again.

Each document keeps a tree over short segments of its text: every node has the
characters and tokens below it.  An edit encodes the segments it touches, and their
neighbours as long as a word might reach across, then updates the sums above them.
Segments that have grown are cut again, so later edits there stay cheap too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from registro.llm.token_ids import encoder, read_tokenizer

SEGMENT = 512

TREE = StructType().add("tree_chars", ArrayType(IntegerType())).add("tree_tokens", ArrayType(IntegerType()))
EDITED = (
    StructType().add("edited_text", StringType()).add("n_tokens_before", LongType())
    .add("n_tokens", LongType()).add("n_encoded_chars", LongType())
)


def starts_word(before: str, at: str) -> bool:
    """Whether text can be cut here without changing any token: before a single space
    between other characters."""
    return before != "" and not before[-1].isspace() and at[:1] == " " and len(at) > 1 and not at[1].isspace()


def segments(text: str) -> list[str]:
    """Cut a text every ``SEGMENT`` characters or more, where that changes no token."""
    found, start = [], 0
    while start < len(text):
        end = start + SEGMENT
        while (end := text.find(" ", end)) >= 0 and not starts_word(text[end - 1], text[end : end + 2]):
            end += 1
        end = len(text) if end < 0 else end
        found.append(text[start:end])
        start = end
    return found or [""]


def sums(leaves: list[int]) -> np.ndarray:
    """A tree as an array: node i is the sum of nodes 2i and 2i+1, the leaves come last."""
    size = 1 << (len(leaves) - 1).bit_length()
    tree = np.zeros(2 * size, np.int32)
    tree[size : size + len(leaves)] = leaves
    while size > 1:
        tree[size // 2 : size] = tree[size : 2 * size].reshape(-1, 2).sum(1)
        size //= 2
    return tree


class TokenTree:
    def __init__(self, text: str, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens, self.size = chars, tokens, len(chars) // 2
        ends = np.cumsum(chars[self.size :])
        self.parts = [text[end - n : end] for end, n in zip(ends, chars[self.size :])]

    def _leaf(self, position: int) -> tuple[int, int]:
        """The segment that holds a position, and the position within it."""
        node = 1
        while node < self.size:
            node *= 2
            if position >= self.chars[node] and self.chars[node + 1]:
                position -= int(self.chars[node])
                node += 1
        return node - self.size, position

    def _set(self, leaf: int, text: str, tokens: int) -> None:
        self.parts[leaf] = text
        node = leaf + self.size
        more_chars, more_tokens = len(text) - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += more_chars
            self.tokens[node] += more_tokens
            node //= 2

    def _put(self, first: int, last: int, parts: list[str], tokens: list[int]) -> None:
        """Put new segments in the place of those from ``first`` to ``last``.  If they are more,
        the sums are laid out anew, which encodes nothing."""
        missing = last - first + 1 - len(parts)
        if missing >= 0:
            for leaf, (text, n) in enumerate(zip(parts + [""] * missing, tokens + [0] * missing), first):
                if text or self.parts[leaf]:
                    self._set(leaf, text, n)
            return
        held = self.tokens[self.size :].tolist()
        leaves = zip(self.parts[:first] + parts + self.parts[last + 1 :], held[:first] + tokens + held[last + 1 :])
        self.parts, held = map(list, zip(*((text, n) for text, n in leaves if text)))
        self.chars, self.tokens = sums([*map(len, self.parts), 0]), sums([*held, 0])
        self.size = len(self.chars) // 2
        self.parts += [""] * (self.size - len(self.parts))

    def replace(self, start: int, stop: int, inserted: str, count: Callable[[str], int]) -> int:
        """Replace the characters from ``start`` to ``stop``; returns how many were encoded."""
        total = int(self.chars[1])
        start = min(max(start, 0), total)
        stop = min(max(stop, start), total)
        first, inside = self._leaf(start)
        last, after = self._leaf(stop)
        text = "".join(self.parts[first : last + 1])
        tail = self.parts[last][after:]
        text = text[:inside] + inserted + tail
        while first > 0 and not starts_word(self.parts[first - 1], text):
            first -= 1
            text = self.parts[first] + text
        while last < self.size - 1 and not starts_word(text, self.parts[last + 1]):
            last += 1
            text += self.parts[last]
        parts = segments(text) if len(text) > 2 * SEGMENT else [text]
        self._put(first, last, parts, [count(x) for x in parts])
        return len(text)


def keep_token_trees(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Adds the trees tree_chars and tree_tokens to all rows of ``docs`` (text, ...); the second
    entry of tree_tokens is the text's token count.  A null text is empty.  Columns of
    ``docs`` with the added names are replaced."""
    definition = read_tokenizer(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value).encode
        for batch in batches:
            chars, tokens = [], []
            for text in batch.column(batch.schema.get_field_index("text")):
                parts = segments(text.as_py() or "")
                chars.append(sums([*map(len, parts), 0]))
                tokens.append(sums([*(len(encode(x)) // 4 for x in parts), 0]))
            made = [pa.array(x, pa.list_(pa.int32())) for x in (chars, tokens)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], names=[*batch.schema.names, *TREE.names])

    docs = docs.drop(*TREE.names)
    return docs.mapInArrow(run, StructType(docs.schema.fields + TREE.fields))


def recount_after_edits(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Applies edits to rows with text, tree_chars, tree_tokens and ``edits``, an array of
    (start, stop, inserted) in characters, each on the result of those before it.

    Adds edited_text, n_tokens_before, n_tokens and n_encoded_chars, and brings the trees up
    to date.  Positions outside the text mean its ends, null ones its start; a null
    insertion is empty; null edits change nothing."""
    definition = read_tokenizer(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value).encode
        for batch in batches:
            rows = []
            named = [batch.column(batch.schema.get_field_index(x)) for x in ("text", *TREE.names, "edits")]
            for text, chars, tokens, edits in zip(*named):
                tree = TokenTree(text.as_py() or "", *(x.values.to_numpy().copy() for x in (chars, tokens)))
                before, encoded = int(tree.tokens[1]), 0
                for edit in edits.as_py() or ():
                    if edit:
                        encoded += tree.replace(edit["start"] or 0, edit["stop"] or 0, edit["inserted"] or "", lambda x: len(encode(x)) // 4)
                rows.append((tree.chars, tree.tokens, "".join(tree.parts), before, int(tree.tokens[1]), encoded))
            if rows:
                kinds = [pa.list_(pa.int32())] * 2 + [pa.string()] + [pa.int64()] * 3
                made = [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)]
                kept = [(name, x) for name, x in zip(batch.schema.names, batch.columns) if name not in TREE.names]
                yield pa.RecordBatch.from_arrays([x for _, x in kept] + made, names=[x for x, _ in kept] + TREE.names + EDITED.names)

    docs = docs.drop(*EDITED.names)
    rest = [x for x in docs.schema.fields if x.name not in TREE.names]
    return docs.mapInArrow(run, StructType(rest + TREE.fields + EDITED.fields))

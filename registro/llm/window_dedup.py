"""Removes passages of many words that an earlier document has too.

Windows of consecutive words are dealt out by their minimiser, the smallest hash
among the short word groups in a window.  Neighbouring windows mostly have the same
one, so they travel to its bucket as one string (a super-k-mer); there, sorting
brings equal windows together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from registro.llm.arrays import SEPARATORS, column, flat, mix, ngram_hashes, sliding_min, texts, window_hashes, word_hashes, word_spans
from registro.llm.repeats import RANGES, candidates, cut_out, flagged_ranges, has_earlier, ranges_of, shared_runs
from registro.llm.shared import bucket_count, text_bytes

WORDS = 13
# Words of the groups among which a window's minimiser is found.
GROUP = 5
BYTES_IN_A_BUCKET = 8 << 20

STRINGS = "bucket long, doc_id long, content long, first long, windows long, words binary"
ADDED = StructType().add("n_words", LongType()).add("n_removed", LongType()).add("kept_text", StringType())


def _minima(words: int, group: int):
    def minima(raw: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        yield 0, sliding_min(ngram_hashes(word_hashes(raw), group), words - group + 1)

    return minima


def _super_kmers(words: int, group: int, buckets: int):
    """Runs of windows with the same shared minimiser, each as one string.  If a smaller
    document of this batch has the same string, all windows of the run repeat: the row
    says so without the string, and goes to any bucket.  So does one row for a text that
    repeats as a whole."""
    minima = _minima(words, group)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, smallest, whole = [], {}, []
            keys, sizes = flat(batch, "_keys")
            ends = np.cumsum(sizes)
            copied = batch.column(batch.schema.get_field_index("_copied")).to_pylist()
            for i, (doc, content, raw) in enumerate(zip(column(batch, "doc_id"), column(batch, "_content"), texts(batch))):
                starts, stops = word_spans(raw)
                if content in copied[i]:
                    if len(starts) >= words:
                        whole.append((doc % buckets, doc, content, 0, len(starts) - words + 1, None))
                    continue
                for key, first, windows in shared_runs(raw, keys[ends[i] - sizes[i] : ends[i]], minima):
                    string = b" ".join(raw[starts[first] : stops[first + windows + words - 2]].tobytes().split())
                    smallest[string] = min(doc, smallest.get(string, doc))
                    rows.append((key % buckets, doc, content, first, windows, string))
            made = [row if row[1] == smallest[row[5]] else (row[1] % buckets, *row[1:5], None) for row in rows] + whole
            if made:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64() if i < 5 else pa.binary()) for i, x in enumerate(zip(*made))],
                    names=["bucket", "doc_id", "content", "first", "windows", "words"],
                )

    return pack


def _repeated(words: int):
    def repeated(table: pa.Table) -> pa.Table:
        docs, contents, first, windows = (column(table, x) for x in ("doc_id", "content", "first", "windows"))
        strings = table.column("words").to_pylist()
        open_ = np.array([x is not None for x in strings], bool)
        known = np.flatnonzero(~open_)
        if not open_.any():
            return ranges_of(docs, contents, first, first + windows + words - 1)
        hashes = word_hashes(np.frombuffer(b"\n".join(x for x in strings if x is not None), np.uint8))
        # Every string has words - 1 more words than windows.
        rows, counts = np.flatnonzero(open_), windows[open_]
        of = np.repeat(rows, counts)
        inside = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = np.repeat(np.cumsum(counts + words - 1) - (counts + words - 1), counts) + inside
        found = has_earlier(ngram_hashes(hashes, words)[at], docs[of])
        string, start, end = flagged_ranges(found, of, first[of] + inside, words)
        pick = np.concatenate((known, string))
        return ranges_of(
            docs[pick], contents[pick], np.concatenate((first[known], start)), np.concatenate((first[known] + windows[known] + words - 1, end))
        )

    return repeated


def _keep_words(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple:
    found = raw.tobytes().translate(SPACES).split()
    kept, at = [], 0
    for start, end in zip(starts, ends):
        kept += found[at:start]
        at = end
    kept += found[at:]
    return len(found), len(found) - len(kept), b" ".join(kept).decode()


SPACES = bytes(32 if x in SEPARATORS else x for x in range(256))


def remove_repeated_windows(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Adds n_words, n_removed and kept_text to all rows of ``docs`` (doc_id, text, ...).

    A word is removed when it lies in ``words`` consecutive words that a document with a
    smaller doc_id has too, in the texts as given.  kept_text is the other words, each
    after one space.  Words are split at spaces and ASCII control white space and compared
    unchanged.  A null text has no words; a row without a doc_id is kept whole and
    removes nothing; columns of ``docs`` with the added names are replaced.

    Windows are compared within their bucket, by a 64-bit hash."""
    docs = docs.drop(*ADDED.names).withColumn("doc_id", F.col("doc_id").cast("long"))
    buckets = bucket_count(text_bytes(docs), BYTES_IN_A_BUCKET)
    found = candidates(docs, _minima(words, GROUP), 1 / 30)
    strings = found.mapInArrow(_super_kmers(words, GROUP, buckets), STRINGS)
    ranges = strings.groupBy("bucket").applyInArrow(_repeated(words), RANGES)
    return cut_out(docs, ranges, _keep_words, ADDED)

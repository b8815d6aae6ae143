"""How differently do the sources of a language use its words?

Every pair of sources is compared over the whole vocabulary.  The work is a cube: sources
by sources by terms.  A task owns one cell of it, for which it gets the slices of its two
blocks of sources, and sums up differences there; the sums of the cells along the term
axis are added at the end.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registro.llm.arrays import column
from registro.sources.storage import shared_folder

# Documents of a language that a term has to be in.
DOCUMENTS = 30
# Terms reported for each source.
TERMS = 50
# Shares are whole numbers, in billionths; each term counts this many times more than it occurs.
SCALE, SMOOTHING = 1_000_000_000, 5
# Size of a cell: sources in a block, terms in a slice.
SOURCES_IN_A_BLOCK, TERMS_IN_A_SLICE = 64, 1 << 14
# Different terms that a task counts before it sends them on.
HELD_TERMS = 300_000

COUNTS = "lang string, source string, term string, occurrences long, documents long"
# ASCII letters in lower case and all bytes of other characters; whatever else separates terms.
LETTERS = bytes(x + 32 if 65 <= x <= 90 else x if 97 <= x <= 122 or x >= 128 else 32 for x in range(256))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each source has each term, and in how many documents.  A row without a
    term says that there is such a source."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def sent() -> pa.RecordBatch:
        rows = [(*group, None, 0, 0) for group in held]
        rows += [(*group, term.decode(), n, documents[term]) for group, (counts, documents) in held.items() for term, n in counts.items()]
        kinds = [pa.string()] * 3 + [pa.int64()] * 2
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=["lang", "source", "term", "occurrences", "documents"])

    for batch in batches:
        for lang, source, text in zip(*(batch.column(x) for x in ("lang", "source", "text"))):
            terms = text.as_buffer().to_pybytes().translate(LETTERS).split() if text.is_valid else []
            counts, documents = held.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
            counts.update(terms)
            documents.update(set(terms))
        if sum(len(counts) for counts, _ in held.values()) >= HELD_TERMS:
            yield sent()
            held.clear()
    if held:
        yield sent()


def share(occurrences: str, total: str, terms: str) -> Column:
    """A term's share in billionths, plus one: exact, whatever the counts."""
    return F.expr(
        f"1 + ({SCALE}BD * cast({occurrences} + {SMOOTHING} as decimal(20, 0)))"
        f" div cast({total} + {SMOOTHING} * greatest({terms}, 1) as decimal(20, 0))"
    )


def _compare_cell(key: tuple, table: pa.Table) -> pa.Table:
    """Differences of the source pairs of one cell, over the terms that occur in it.

    A source's row without a term has its share of any term that it lacks, and in the
    first slice also accounts for the terms that neither source has: there all of the
    vocabulary counts with those shares, and the terms that occur correct this."""
    lang, one, other, at = (x.as_py() for x in key)
    table = table.combine_chunks()
    encode = lambda name: table.column(name).combine_chunks().dictionary_encode()
    sources, terms = encode("source"), encode("term")
    source, names = sources.indices.to_numpy(), sources.dictionary
    lacks = ~terms.indices.is_valid().to_numpy(zero_copy_only=False)
    share, block = column(table, "share"), column(table, "block")
    base, member, vocabulary = (np.zeros(len(names), np.int64) for _ in range(3))
    base[source[lacks]], member[source[lacks]] = share[lacks], block[lacks]
    vocabulary[source[lacks]] = column(table, "terms")[lacks]
    shares = np.repeat(base[:, None], len(terms.dictionary), 1)
    shares[source[~lacks], terms.indices.drop_null().to_numpy()] = share[~lacks]
    left, right = np.flatnonzero(member == one), np.flatnonzero(member == other)
    a, b, value = [], [], []
    for i in left:
        with_ = right[right > i] if one == other else right
        apart = np.abs(base[with_] - base[i])
        found = np.abs(shares[with_] - shares[i]).sum(1) - apart * shares.shape[1]
        value.append(found + (apart * vocabulary[i] if at == 0 else 0))
        a.append(np.full(len(with_), i))
        b.append(with_)
    a, b, value = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (a, b, value))
    return pa.table({"lang": pa.array([lang] * len(a), pa.string()), "a": names.take(pa.array(a)), "b": names.take(pa.array(b)), "value": value})


def _differences(groups: DataFrame, entries: DataFrame) -> DataFrame:
    """Rows (lang, a, b, value) for every two sources of a language."""
    sizes = groups.groupBy("lang").agg(F.ceil(F.count("*") / SOURCES_IN_A_BLOCK).alias("_blocks"), F.ceil((F.max("terms") + 1) / TERMS_IN_A_SLICE).alias("_slices"))
    slices = F.sequence(F.lit(0).cast("long"), F.col("_slices") - 1)
    slice_of = lambda term: F.pmod(F.xxhash64(term), "_slices")
    absent = groups.join(sizes, "lang").select("*", F.lit(None).cast("string").alias("term"), F.explode(slices).alias("slice"))
    absent = absent.withColumn("share", share("0", "total", "terms"))
    present = entries.join(sizes.toDF("lang", "_blocks", "_slices"), "lang").select("*", slice_of("term").alias("slice"), F.lit(0).cast("long").alias("terms"))
    columns = ["lang", "source", "term", "share", "terms", "slice", "_blocks"]
    rows = absent.select(columns).union(present.select(columns)).withColumn("block", F.pmod(F.xxhash64("source"), "_blocks"))
    rows = rows.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
    rows = rows.select("*", F.least("block", "_other").alias("one"), F.greatest("block", "_other").alias("other")).drop("_blocks", "_other")
    cells = rows.groupBy("lang", "one", "other", "slice").applyInArrow(_compare_cell, "lang string, a string, b string, value long")
    return cells.groupBy("lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, documents: int = DOCUMENTS, terms: int = TERMS) -> DataFrame:
    """Rows (lang, source, part, item, value, rank) on how each source of ``docs`` (text, lang,
    source) differs from the others of its language.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z in lower case; those
    in fewer than ``documents`` documents of the language don't count.  A source gives each
    term a smoothed share in billionths.  Part ``pair`` has every other source as item, with
    the sum of differences between their shares; part ``term`` has the ``terms`` terms whose
    share exceeds that in the whole language most.  Ranks start at 1, largest value first,
    ties in the order of the items' bytes.

    A null text, lang or source is empty.  A source without terms has the smoothed shares;
    in a language without frequent terms all differences are 0."""
    shared_folder(docs.sparkSession)
    given = docs.select(*(F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x) for x in ("lang", "source", "text")))
    counts = given.mapInArrow(_count_terms, COUNTS).groupBy("lang", "source", "term")
    counts = counts.agg(F.sum("occurrences").alias("n"), F.sum("documents").alias("documents")).checkpoint()
    frequent = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("n_lang"), F.sum("documents").alias("documents"))
    frequent = frequent.where(F.col("documents") >= documents).drop("documents").checkpoint()
    found = counts.drop("documents").join(frequent, ["lang", "term"]).checkpoint()

    languages = frequent.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n_lang").alias("total_lang"))
    totals = found.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.where("term is null").select("lang", "source").join(languages, "lang", "left").join(totals, ["lang", "source"], "left")
    groups = groups.fillna(0, ["terms", "total", "total_lang"]).checkpoint()
    entries = found.join(groups, ["lang", "source"]).withColumns({"share": share("n", "total", "terms"), "usual": share("n_lang", "total_lang", "terms")})
    entries = entries.select("lang", "source", "term", "share", "usual")

    pairs = _differences(groups, entries.drop("usual"))
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    shape = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    pairs = shape(pairs.select("lang", both.alias("_"), "value").select("lang", "_.*", "value"), "pair")
    more = entries.where("share > usual").select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
    return pairs.union(shape(more, "term").where(F.col("rank") <= terms))

"""Language identification in two steps: the family first, then the language in it.

Closely related languages are told apart by a linear support vector machine for
each pair of them, which needs to know nothing about the rest of the world.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from registro.llm.arrays import texts

# Texts are counted in this many cells of letter triples.
CELLS = 2048
# Labelled texts that a model is fitted on at most; prediction always reads whole texts.
SAMPLE = 4000
# Each language's texts are ranked in this many parts.
PARTS = 64
UNKNOWN = "und"
ADDED = StructType().add("lang_pred", StringType()).add("score", DoubleType())
LETTER = regex.compile(r"\p{L}")

# Families by ISO 639-1 code; a language that isn't listed is a family of its own.
FAMILIES = {
    "Germanic": "af da de en fy is lb nl nb nn no sv yi",
    "Romance": "ca es fr gl it la oc pt ro",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Uralic": "et fi hu",
    "Turkic": "az kk ky tk tr tt uz",
    "Indo-Aryan": "bn gu hi mr ne pa ur",
    "Semitic": "am ar he mt",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

# Letters in lower case; other ASCII characters count as spaces.
FOLDED = np.full(256, 32, np.uint32)
FOLDED[128:] = np.arange(128, 256)
FOLDED[97:123] = FOLDED[65:91] = np.arange(97, 123)


def letter_triples(raw: np.ndarray) -> np.ndarray:
    """The text's shares of each cell, as square roots, so that the vector has length 1."""
    x = FOLDED[raw]
    x = np.concatenate(([32], x, [32])).astype(np.uint32)
    x = x[np.concatenate(([True], (x[1:] != 32) | (x[:-1] != 32)))]
    triples = (x[:-2] << 16) + (x[1:-1] << 8) + x[2:]
    counts = np.bincount((triples * np.uint32(2654435761)) >> np.uint32(21), minlength=CELLS)
    return np.sqrt(counts / max(1, counts.sum()))


def fit_margin(x: np.ndarray, sign: np.ndarray, penalty: float = 1e-4, steps: int = 200) -> np.ndarray:
    """A linear support vector machine with squared hinge loss; the last weight is the bias.
    Both sides count the same, whatever their number of rows."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    share = np.where(sign > 0, 0.5 / max(1, (sign > 0).sum()), 0.5 / max(1, (sign < 0).sum()))
    sign, share = sign.astype(x.dtype), share.astype(x.dtype)
    weights = ahead = np.zeros(x.shape[1], x.dtype)
    rate = 1 / (4 + penalty)
    for step in range(steps):
        short = np.maximum(0, 1 - sign * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * x.T @ (share * sign * short))
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return weights


@dataclass
class LanguageModel:
    families: list[list[str]]
    family_weights: np.ndarray
    pairs: dict[tuple[str, str], np.ndarray]

    def predict(self, x: np.ndarray) -> tuple[str, float]:
        """The language, and how sure the closest decision was (0 to 1)."""
        x = np.append(x, 1.0)
        margins = self.family_weights @ x
        order = np.argsort(-margins, kind="stable")
        close = [(margins[order[0]] - margins[order[1]]) / 2] if len(order) > 1 else []
        languages = self.families[order[0]]
        won = {language: [] for language in languages}
        for a, b in combinations(languages, 2):
            margin = float(self.pairs[a, b] @ x)
            won[a].append(margin)
            won[b].append(-margin)
        best = max(languages, key=lambda language: (sum(m > 0 for m in won[language]), sum(won[language])))
        return best, float(1 / (1 + np.exp(-4 * min([*close, *won[best]], default=9.0))))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = [letter_triples(raw).astype(np.float32).tobytes() for raw in texts(batch)]
        yield pa.RecordBatch.from_arrays([batch.column(batch.schema.get_field_index("lang")), pa.array(cells, pa.binary())], names=["lang", "cells"])


def fit_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """Fit on rows (text, lang), on at most ``sample`` different ones: as many of each
    language, those with the smallest text hashes.  None if no row has both a letter and a language."""
    labelled = labelled.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    languages = sorted(x[0] for x in labelled.select("lang").distinct().collect())
    if not languages:
        return None
    labelled = labelled.withColumn("_hash", F.xxhash64("text"))
    # Copies count once, or a large group of them would take the place of other texts.
    wanted = labelled.select("lang", "_hash").distinct()
    # Each part of a language finds its own smallest hashes first, so no task ranks them all.
    for group in (["lang", F.pmod("_hash", F.lit(PARTS))], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("_hash"))
        wanted = wanted.withColumn("_place", place).where(F.col("_place") <= max(1, sample // len(languages))).drop("_place")
    chosen = labelled.join(F.broadcast(wanted), ["lang", "_hash"]).groupBy("lang", "_hash").agg(F.min("text").alias("text"))
    rows = sorted((lang, bytes(cells)) for lang, cells in chosen.mapInArrow(_features, "lang string, cells binary").collect())
    x = np.array([np.frombuffer(cells, np.float32) for _, cells in rows])
    of = np.array([lang for lang, _ in rows])
    families: dict[str, list[str]] = {}
    for language in languages:
        families.setdefault(FAMILY_OF.get(language, language), []).append(language)
    groups = list(families.values())
    weights = [fit_margin(x, np.where(np.isin(of, group), 1, -1)) for group in groups]
    pairs = {}
    for a, b in (pair for group in groups for pair in combinations(group, 2)):
        rows_ = (of == a) | (of == b)
        pairs[a, b] = fit_margin(x[rows_], np.where(of[rows_] == a, 1, -1))
    return LanguageModel(groups, np.array(weights), pairs)


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Adds lang_pred and score (0 to 1) to all rows of ``docs`` (text, ...), from the text alone.

    A text that is null or has no letter is ``und`` with score 0, as is every text if
    there is no model.  Columns of ``docs`` with the added names are replaced."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for raw in texts(batch):
                known = held.value is not None and LETTER.search(raw.tobytes().decode("utf-8", "replace"))
                found.append(held.value.predict(letter_triples(raw)) if known else (UNKNOWN, 0.0))
            names, scores = zip(*found) if found else ((), ())
            made = [pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], names=[*batch.schema.names, *ADDED.names])

    docs = docs.drop(*ADDED.names)
    return docs.mapInArrow(run, StructType(docs.schema.fields + ADDED.fields))

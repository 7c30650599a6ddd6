"""Language identification with a string kernel.

Two texts are as similar as the character n-grams they share: the kernel counts
the n-grams (all lengths of a range blended) that are present in both and
divides by the geometric mean of their numbers.  Kernel ridge regression learns
one scorer per language against the rest, on a bounded sample of labelled
documents.  Nystroem landmarks, some of the sampled texts, stand for the whole
sample, so a model is one weight per n-gram slot and language, and texts are
scored by multiplying batches of presence vectors with these weights.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.batches import map_slices, schema_of

SLOT_BITS = 16
LONGEST_GRAM = 4
UNKNOWN = "und"
#: Documents of each language that are learned from, whatever the size of the sample.
LEAST = 20
NOT_LETTERS = re.compile(r"[\W\d_]+")
#: Characters looked at together; longer texts are read piece by piece.
PIECE = 1 << 20


@dataclass
class LanguageModel:
    """Languages, and for each n-gram slot (rows) and language (columns) a weight."""

    languages: list[str]
    weights: np.ndarray


def mark_grams(text: str, slots: np.ndarray) -> bool:
    """Set to 1 the slots of all n-grams of a text's lower-case letters; false if it has no letter."""
    found = False
    for begin in range(0, len(text), PIECE):
        letters = NOT_LETTERS.sub(" ", text[begin : begin + PIECE + LONGEST_GRAM - 1].lower()).strip()
        if not letters:
            continue
        found = True
        codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "replace"), np.uint32)
        grams = codes * np.uint32(0x9E3779B1)
        slots[grams >> (32 - SLOT_BITS)] = 1
        for n in range(1, min(LONGEST_GRAM, len(codes))):
            grams = (grams[:-1] ^ codes[n:]) * np.uint32(0x85EBCA6B) + np.uint32(n)
            slots[(grams ^ (grams >> 15)) * np.uint32(0x9E3779B1) >> (32 - SLOT_BITS)] = 1
    return found


def presence(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A row of n-gram slots for each text, scaled to length 1, and which texts have a letter."""
    rows = np.zeros((len(texts), 1 << SLOT_BITS), np.float32)
    known = np.array([mark_grams(text or "", row) for text, row in zip(texts, rows)], bool)
    rows /= np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))
    return rows, known


def labelled_sample(labelled: DataFrame, id_col: str, text_col: str, lang_col: str, size: int) -> tuple[list[bytes], list[str]]:
    """Packed n-gram slots and language of at most ``size`` documents, as many of each language where there are enough.

    With so many languages that this would be fewer than ``LEAST`` of each, the sample grows with them.
    """
    languages = [row[0] for row in labelled.where(F.col(lang_col).isNotNull()).select(lang_col).distinct().collect()]
    if not languages:
        return [], []
    each = max(size // len(languages), LEAST)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    rows = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = rows.select("id", "lang").withColumn("place", F.row_number().over(order)).where(F.col("place") <= each)

    def packed(batch: pa.RecordBatch) -> pa.RecordBatch:
        slots = np.zeros((batch.num_rows, 1 << SLOT_BITS), np.uint8)
        for text, row in zip(batch.column("text").to_pylist(), slots):
            mark_grams(text, row)
        bits = [row.tobytes() for row in np.packbits(slots, axis=1)]
        return pa.record_batch([pa.array(bits, pa.binary()), batch.column("lang"), batch.column("place")], ["bits", "lang", "place"])

    texts = rows.join(F.broadcast(chosen), ["id", "lang"])
    found = map_slices(texts, "text", packed, "bits binary, lang string, place int", 1 << 17).collect()
    found = sorted(found, key=lambda row: (row.place, row.lang, row.bits))
    return [bytes(row.bits) for row in found], [row.lang for row in found]


def fit_language_model(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_size: int = 2000,
    landmarks: int = 256,
    ridge: float = 1e-3,
) -> LanguageModel:
    """Learn from a sample of at most ``sample_size`` labelled documents, chosen by a hash of their ids.

    All languages are learned: the sample has at least ``LEAST`` documents of each that
    has so many, and there are at least two landmarks for each.
    Rows without a language or text are left out; without any row the model knows no language.
    """
    bits, langs = labelled_sample(labelled, id_col, text_col, lang_col, sample_size)
    languages = sorted(set(langs))
    if not languages:
        return LanguageModel([], np.zeros((1 << SLOT_BITS, 0), np.float32))

    def unpacked(some: list[bytes]) -> np.ndarray:
        rows = np.unpackbits(np.frombuffer(b"".join(some), np.uint8).reshape(len(some), -1), axis=1).astype(np.float32)
        return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))

    marks = unpacked(bits[: max(landmarks, 2 * len(languages))])
    kernel = np.vstack([unpacked(bits[k : k + 128]) @ marks.T for k in range(0, len(bits), 128)]).astype(np.float64)
    targets = np.where(np.array(langs)[:, None] == np.array(languages), 1.0, -1.0)
    among = (marks @ marks.T).astype(np.float64)
    system = kernel.T @ kernel + ridge * len(bits) * among + 1e-6 * np.eye(len(marks))
    return LanguageModel(languages, marks.T @ np.linalg.solve(system, kernel.T @ targets).astype(np.float32))


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``lang_pred`` and ``score`` from 0 to 1.

    A text that is null or has no letter, and any text under a model that knows
    no language, gets ``und`` and 0.  Other columns are neither read nor returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batch: pa.RecordBatch) -> pa.RecordBatch:
        languages, weights = shared.value.languages, shared.value.weights
        langs, scores = [], []
        texts = batch.column(text_col).to_pylist()
        for begin in range(0, len(texts), 64):
            rows, known = presence(texts[begin : begin + 64])
            if not languages:
                known[:] = False
            votes = rows @ weights if languages else np.zeros((len(rows), 1), np.float32)
            langs += [languages[k] if ok else UNKNOWN for k, ok in zip(votes.argmax(axis=1), known)]
            scores.append(np.where(known, np.clip((votes.max(axis=1) + 1) / 2, 0, 1), 0).astype(np.float64))
        return pa.record_batch(
            [batch.column(id_col), pa.array(langs, pa.string()), pa.array(np.concatenate(scores))], [id_col, "lang_pred", "score"]
        )

    return map_slices(docs.select(id_col, text_col), text_col, scored, schema_of(docs, [id_col], "lang_pred string, score double"))


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of all documents that no model may learn from (by a checksum of the id)."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))

"""Toxic passages by maximum-scoring segments.

Every word gets a score: how much likelier a document with this word is to be
toxic, as log-odds under Dirichlet priors.  The prior of a word is what its stem
says, and that of a stem what the next shorter one says, so a new form of a known
word starts from that word's score.  Passages are the maximal segments of a text
whose scores add up highest, all found in one linear scan.  How high a segment
gets by chance in clean text follows an extreme-value distribution; a segment
counts only by how far it is beyond that, and a logistic curve turns the sum
over all segments of a text into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import map_slices, schema_of

WORD = re.compile(r"[^\W\d_]+")
SLOT_BITS = 20
#: Letters of the stems that a word's prior comes from, the shortest first.
STEMS = (3, 4, 5, 6, 7, 8)
#: Documents that a prior counts for.
PRIOR = 3.0
#: What every word loses, so that scores of clean text fall on average.
DRIFT = 1.0
#: Chance that a clean text has a segment as high as those returned as passages; weaker ones still count for the score.
CHANCE = 0.05
#: Word scores are counted in steps of 1 / ``STEPS`` from -``REACH`` to ``REACH`` to see how clean text behaves.
STEPS, REACH = 10, 16
#: Words that a Python worker remembers.
REMEMBERED = 1_000_000
#: Characters looked at together; longer texts are read piece by piece.
PIECE = 1 << 20


@dataclass
class ToxicityModel:
    """Sampled documents with each stem (row 0 clean, row 1 toxic), sampled documents in all, and the fitted curves.

    In clean text of n words, about ``chance`` * n * exp(-``decay`` * s) segments reach
    the sum s.  ``intercept`` and ``slope`` are those of the logistic curve.
    """

    stems: np.ndarray
    documents: np.ndarray
    decay: float = 1.0
    chance: float = 1.0
    intercept: float = 0.0
    slope: float = 0.0


def pieces_of(text: str) -> Iterator[tuple[int, int]]:
    """Begin and end of pieces of bounded size, parted at blanks where there are any."""
    begin = 0
    while begin < len(text):
        end = min(begin + PIECE, len(text))
        if end < len(text):
            end = max(text.rfind(" ", begin, end), begin) or end
            end = end if end > begin else begin + PIECE
        yield begin, end
        begin = end


def stem_slots(word: str) -> Iterator[int]:
    """Slots of a word's stems in lower case, the shortest first and the whole word last."""
    word, seen, code = word.lower(), 0, 0
    for n in STEMS:
        if n >= len(word):
            break
        code = crc32(word[seen:n].encode("utf-8", "replace"), code)
        seen = n
        yield code >> (32 - SLOT_BITS)
    yield crc32(f"{word[seen:]} ".encode("utf-8", "replace"), code) >> (32 - SLOT_BITS)


class WordScores(dict):
    """Score of each word: log-odds of toxicity beyond those of any document, less the drift.

    With ``own`` (0 clean, 1 toxic) the scores are for sampled documents of that
    label: the document itself is taken out of the counts of its words.
    """

    def __init__(self, model: ToxicityModel, own: int | None = None) -> None:
        super().__init__()
        stems, documents = model.stems, model.documents
        if own is not None:
            stems, documents = stems.copy(), documents.copy()
            stems[own] = np.maximum(stems[own] - 1, 0)
            documents[own] -= 1
        self.toxic, self.both = stems[1].tolist(), stems.sum(axis=0).tolist()
        self.share = float((documents[1] + 0.5) / (documents.sum() + 1))

    def __missing__(self, word: str) -> float:
        odds = self.share
        for slot in stem_slots(word):
            toxic, both = self.toxic[slot], self.both[slot]
            if not both:
                break  # no sampled document has this stem, so none has a longer one
            odds = (toxic + PRIOR * odds) / (both + PRIOR)
        self[word] = score = math.log(odds / (1 - odds)) - math.log(self.share / (1 - self.share)) - DRIFT
        return score

    def of(self, text: str) -> np.ndarray:
        """Scores of all words of a text, in order."""
        if len(self) > REMEMBERED:
            self.clear()
        found = [np.zeros(0)]
        for begin, end in pieces_of(text):
            words = WORD.findall(text, begin, end)
            found.append(np.fromiter(map(self.__getitem__, words), np.float64, len(words)))
        return np.concatenate(found)


def best_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal segments (begin, end, sum) with a positive sum, in order, in linear time.

    Words with a positive score are candidates.  A candidate joins earlier ones for
    as long as that gives a higher sum than each has alone.
    """
    ends = np.cumsum(scores)
    found: list[tuple[int, int, float, float, int]] = []  # begin, end, total before, total at the end, last one that began lower
    for k in np.flatnonzero(scores > 0).tolist():
        begin, high = k, float(ends[k])
        low = high - float(scores[k])
        while True:
            other = len(found) - 1
            while other >= 0 and found[other][2] >= low:
                other = found[other][4]
            if other < 0 or found[other][3] >= high:
                found.append((begin, k + 1, low, high, other))
                break
            begin, low = found[other][0], found[other][2]
            del found[other:]
    return [(begin, end, high - low) for begin, end, low, high, _ in found]


def beyond_chance(sums: np.ndarray, n_words: int, decay: float, chance: float) -> np.ndarray:
    """How far each segment is beyond the highest that chance gives in clean text of ``n_words`` words; 0 if it is not."""
    return np.maximum(decay * sums - math.log(max(chance * n_words, 1.0)), 0.0)


def sampled(labels: DataFrame, id_col: str, label_col: str, size: int) -> tuple[DataFrame, dict[int, float]]:
    """Ids of at most ``size`` rows of each label, by a hash of the id, and how many rows each of them stands for."""
    rows = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    rows = rows.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    counts = {row.label: row["count"] for row in rows.groupBy("label").count().collect()}
    clean, toxic = [rows.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(size) for label in (0, 1)]
    return clean.union(toxic), {label: n / min(n, size) for label, n in counts.items()}


def extreme_values(tops: list[tuple[int, float]], histogram: np.ndarray) -> tuple[float, float]:
    """``decay`` and ``chance`` of clean text.

    ``decay`` is the number for which exp(decay * score) is 1 on average over all
    words (``histogram`` counts their scores); ``chance`` makes the highest segments
    (``tops``: words of a text and its highest sum) come out right on average.
    """
    scores = np.arange(-REACH * STEPS, REACH * STEPS + 1) / STEPS
    share = histogram / max(histogram.sum(), 1)
    low, high = 0.01, 20.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if share @ np.exp(middle * scores) > 1 else (middle, high)
    beyond = [low * top - math.log(n) for n, top in tops if n]
    return low, math.exp(np.mean(beyond) - np.euler_gamma) if beyond else 1.0


def logistic_curve(x: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Intercept and slope (never negative) of the likeliest logistic curve, by Newton's method."""
    terms, found = np.stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(found @ terms, -30, 30)))
        bend = (terms * (weight * chance * (1 - chance))) @ terms.T + 1e-2 * np.eye(2)
        found = found + np.clip(np.linalg.solve(bend, terms @ (weight * (toxic - chance)) - 1e-2 * found), -1, 1)
    return float(found[0]), max(float(found[1]), 0.0)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_size: int = 5000,
) -> ToxicityModel:
    """Learn from at most ``sample_size`` documents of each label, chosen by a hash of their ids.

    ``labels`` has the ids of labelled documents and 1 (toxic) or 0; other labels are
    left out, and so are labels whose document is missing.  A null text has no words.
    With labels of one kind only, every score is that label; without any it is 0.
    """
    chosen, stands_for = sampled(labels, id_col, label_col, sample_size)
    model = ToxicityModel(np.zeros((2, 1 << SLOT_BITS), np.float32), np.zeros(2), intercept=30.0 if 1 in stands_for else -30.0)
    if len(stands_for) < 2:
        return model
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id").select("text", "label")

    def stems_of(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for text in batch.column("text").to_pylist():
            words = {word for begin, end in pieces_of(text or "") for word in WORD.findall(text, begin, end)}
            found.append(np.unique(np.array([slot for word in words for slot in stem_slots(word)], np.uint32)).tobytes())
        return pa.record_batch([pa.array(found, pa.binary()), batch.column("label")], ["stems", "label"])

    for row in map_slices(rows, "text", stems_of, "stems binary, label int").collect():
        model.stems[row.label, np.frombuffer(row.stems, np.uint32)] += 1
        model.documents[row.label] += 1
    if not model.documents.all():
        return model
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def segments_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = [WordScores(shared.value, own) for own in (0, 1)]
        histogram = np.zeros(2 * REACH * STEPS + 1, np.int64)
        for batch in batches:
            sizes, sums = [], []
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                found = scores[label].of(text or "")
                if label == 0:
                    places = np.rint(np.clip(found, -REACH, REACH) * STEPS).astype(np.int64) + REACH * STEPS
                    histogram += np.bincount(places, minlength=len(histogram))
                sizes.append(len(found))
                sums.append([total for _, _, total in best_segments(found)])
            counts = pa.nulls(len(sizes), pa.list_(pa.int64()))
            yield pa.record_batch([batch.column("label"), pa.array(sizes, pa.int64()), pa.array(sums, pa.list_(pa.float64())), counts], NAMES)
        columns = [pa.nulls(1, pa.int32()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.list_(pa.float64())), pa.array([histogram.tolist()])]
        yield pa.record_batch(columns, NAMES)

    NAMES = ["label", "n_words", "sums", "histogram"]
    found = rows.mapInArrow(segments_of, "label int, n_words long, sums array<double>, histogram array<long>").collect()
    histogram = np.sum([row.histogram for row in found if row.histogram], axis=0)
    texts = [row for row in found if row.histogram is None]
    tops = [(row.n_words, max(row.sums, default=0.0)) for row in texts if row.label == 0]
    model.decay, model.chance = extreme_values(tops, histogram)
    evidence = np.array([beyond_chance(np.array(row.sums), row.n_words, model.decay, model.chance).sum() for row in texts])
    toxic = np.array([row.label for row in texts])
    weight = np.where(toxic == 1, stands_for[1], stands_for[0])
    model.intercept, model.slope = logistic_curve(np.log1p(evidence), toxic, weight)
    return model


def find_toxic_passages(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``score`` from 0 to 1, and ``passages``.

    A passage has the places of its first character and of the one after its last,
    and its ``evidence`` beyond chance; passages stand in the order of the text.  A
    null or empty text has no passages and the score of a text without evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    known: list[WordScores] = []

    def scored(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = shared.value
        if not known:
            known.append(WordScores(found))
        scores, passages = [], []
        for text in batch.column(text_col).to_pylist():
            words = known[0].of(text or "")
            segments = best_segments(words)
            evidence = beyond_chance(np.array([total for _, _, total in segments]), len(words), found.decay, found.chance)
            scores.append(1 / (1 + math.exp(-found.intercept - found.slope * math.log1p(evidence.sum()))))
            passages.append(passages_of(text, [(*segments[k][:2], float(evidence[k])) for k in np.flatnonzero(evidence > -math.log(CHANCE))]))
        kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64()), ("evidence", pa.float64())]))
        return pa.record_batch([batch.column(id_col), pa.array(scores, pa.float64()), pa.array(passages, kind)], [id_col, "score", "passages"])

    schema = schema_of(docs, [id_col], "score double, passages array<struct<begin: long, end: long, evidence: double>>")
    return map_slices(docs.select(id_col, text_col), text_col, scored, schema)


def passages_of(text: str, segments: list[tuple[int, int, float]]) -> list[dict]:
    """Characters that segments of words cover."""
    words, seen, found = (word for begin, end in pieces_of(text or "") for word in WORD.finditer(text, begin, end)), 0, []
    for begin, end, evidence in segments:
        first = next(islice(words, begin - seen, None))
        last = first if end == begin + 1 else next(islice(words, end - begin - 2, None))
        found.append({"begin": first.start(), "end": last.end(), "evidence": evidence})
        seen = end
    return found

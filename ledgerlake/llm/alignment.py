"""Aligning the tokens of two tokenizers on the bytes that they share.

Tokens of the first and of the second vocabulary are linked where their bytes
overlap, and a text falls into groups wherever a token of both ends.  All texts of
a slice are walked at once: one vector holds a pointer into the first and one into
the second sequence for every text, each step links the two tokens, moves the
pointer whose token ends first (both at a cut), and drops what is finished.  Long
texts are walked in several places at once, so the steps do not grow with them.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlake.llm.batches import as_bytes, as_numbers, map_slices
from ledgerlake.llm.vocabulary import RUN_OF_SPACE, TokenIds, byte_letters, read_vocabulary
from ledgerlake.storage import new_run_folder, write_parquet

#: Bytes after which a long text is walked by another pointer pair.
STRIDE = 512
#: Bytes of text that go through the work together.
SLICE = 2 << 20
#: Words that a Python worker remembers for each vocabulary.
WORDS = 100_000


class ByteTokens(TokenIds):
    """Byte-level tokens of a text with a blank before it; special strings are plain text."""

    def __init__(self, vocabulary: dict) -> None:
        super().__init__(vocabulary)
        letters, entries = byte_letters(), vocabulary["model"]["vocab"] | {token["content"]: token["id"] for token in vocabulary["added_tokens"]}
        spelt = [b""] * (max(entries.values()) + 1)
        for token, number in entries.items():
            spelt[number] = bytes(letters[letter] for letter in token) if all(letter in letters for letter in token) else token.encode("utf-8")
        self.spelt, self.sizes = pa.array(spelt, pa.large_binary()), np.array([len(token) for token in spelt])

    def encoded(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def of(self, text: str) -> bytes:
        if len(self) > WORDS:
            self.clear()
        return self.encode(f" {text}")


class PieceTokens(dict):
    """Pieces of a sentence-piece model, which puts a blank before a text itself.

    Words are remembered: no piece goes on behind a blank, so a text parted at its
    blanks has the same pieces.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(number) for number in range(len(self.model))]
        self.parted = not any("▁" in name.lstrip("▁") for name in names)
        self[""] = self.blank = np.array([self.model.piece_to_id("▁")], "<u4").tobytes()
        spelt = [
            bytes([int(name[3:5], 16)]) if self.model.is_byte(number) else name.replace("▁", " ").encode("utf-8")
            for number, name in enumerate(names)
        ]
        self.spelt, self.sizes = pa.array(spelt, pa.large_binary()), np.array([len(token) for token in spelt])

    def __missing__(self, text: str) -> bytes:
        self[text] = found = self.encoded(text)
        return found

    def encoded(self, text: str) -> bytes:
        return np.array(self.model.encode(text), "<u4").tobytes()

    def of(self, text: str) -> bytes:
        if len(self) > WORDS:
            self.clear()
            self[""] = self.blank
        if not self.parted or RUN_OF_SPACE.search(f" {text}"):
            return self.encoded(text)
        return b"".join(map(self.__getitem__, text.split(" ")))


@lru_cache(maxsize=2)
def tokenizers(first: str, second: str) -> tuple[ByteTokens, PieceTokens]:
    return ByteTokens(read_vocabulary(first)), PieceTokens(SparkFiles.get(second))


def walk(a_ends: np.ndarray, b_ends: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links (places of the first and of the second token) and cuts (places of the last tokens of each group).

    ``a_ends`` and ``b_ends`` are the bytes behind each token of all texts end to end,
    ``texts`` the byte behind each text, all rising.  Nothing is in a fixed order.
    """
    begins = np.concatenate([[0], texts[:-1]])
    strides = -(-(texts - begins) // STRIDE)
    within = np.arange(strides.sum()) - np.repeat(np.cumsum(strides) - strides, strides)
    here = np.repeat(begins, strides) + within * STRIDE
    past = np.minimum(here + STRIDE, np.repeat(texts, strides))
    a, b = np.searchsorted(a_ends, here, "right"), np.searchsorted(b_ends, here, "right")
    links_a, links_b, cuts_a, cuts_b = ([np.zeros(0, np.int64)] for _ in range(4))
    # Where both tokens began before this place, the pointers of the stride before link them.
    behind = [np.where(k > 0, ends[k - 1], 0) for k, ends in ((a, a_ends), (b, b_ends))] if len(a) else [here, here]
    moving = np.maximum(*behind) < here
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        if moving is None:
            links_a.append(a)
            links_b.append(b)
            cut = a_end == b_end
            cuts_a.append(a[cut])
            cuts_b.append(b[cut])
            going = np.minimum(a_end, b_end) < past
            a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        else:
            going = ~moving | (np.minimum(a_end, b_end) < past)
            a, b, moving = a + (moving & (a_end <= b_end)), b + (moving & (b_end <= a_end)), None
        if not going.all():
            a, b, past = a[going], b[going], past[going]
    return tuple(map(np.concatenate, (links_a, links_b, cuts_a, cuts_b)))


@lru_cache(maxsize=1)
def written_ids(n: int) -> pa.Array:
    """Decimal ids followed by a comma, by a bar, by a semicolon and by nothing, ``n`` of each."""
    return pa.array([f"{number}{mark}" for mark in (",", "|", ";", "") for number in range(n)], pa.large_string())


def written_groups(a: Tokens, b: Tokens, cuts_a: np.ndarray, cuts_b: np.ndarray, n: int) -> list[memoryview]:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``, for ids below ``n``."""
    marks_a, marks_b = np.zeros(len(a.ids), np.int64), np.zeros(len(b.ids), np.int64)
    marks_a[cuts_a], marks_b[cuts_b] = 1, 2
    marks_b[b.stops[np.diff(b.stops, prepend=0) > 0] - 1] = 3
    # Before a token stand all earlier ones of its kind, and those of the other kind in earlier groups; before one of B also A's of its own group.
    group_a, group_b = np.cumsum(marks_a > 0) - (marks_a > 0), np.cumsum(marks_b > 0) - (marks_b > 0)
    order = np.empty(len(a.ids) + len(b.ids), np.int64)
    order[np.arange(len(a.ids)) + np.concatenate([[0], cuts_b + 1])[group_a]] = a.ids + n * marks_a
    order[np.arange(len(b.ids)) + np.concatenate([cuts_a + 1, [0]])[group_b]] = b.ids + n * marks_b
    return parts_of(written_ids(n).take(pa.array(order)), a.stops + b.stops)


def parts_of(column: pa.Array, stops: np.ndarray) -> list[memoryview]:
    """The bytes of a column end to end, parted behind each of the rows before ``stops``."""
    _, places, data = column.buffers()
    stops = np.frombuffer(places, np.int64)[stops].tolist() if len(column) else [0] * len(stops)
    data = memoryview(data or b"").cast("B")
    return [data[begin:end] for begin, end in zip([0, *stops], stops)]


@dataclass
class Tokens:
    """Tokens of several texts end to end: ids, the byte behind each token, and the token behind each text."""

    ids: np.ndarray
    ends: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], sizes: np.ndarray) -> Tokens:
        ids = np.frombuffer(b"".join(texts), "<u4").astype(np.int64)
        return cls(ids, np.cumsum(sizes[ids]), np.cumsum([len(text) // 4 for text in texts], dtype=np.int64))


def encoded(texts: list[str | None], tokenizer: ByteTokens | PieceTokens) -> list[bytes]:
    """Token ids of each text; none for a null or empty text and for one whose tokens do not spell a blank and the text."""
    found = [tokenizer.of(text) if text else b"" for text in texts]
    tokens = Tokens.of(found, tokenizer.sizes)
    spelt = parts_of(tokenizer.spelt.take(pa.array(tokens.ids)), tokens.stops)
    return [ids if text and part == f" {text}".encode() else b"" for text, ids, part in zip(texts, found, spelt)]


def align_tokens(
    docs: DataFrame, first: str, second: str, keep_groups: bool = True, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: how its tokens under two vocabularies, A and B, lie on each other.

    ``first`` is the path of a byte-level byte-pair model in JSON and ``second`` that of
    a sentence-piece model.  A blank is put before each text.  Columns are the id, the
    numbers of tokens ``n_a`` and ``n_b``, of groups ``n_groups`` and of links
    ``n_links``, then ``n_best`` and ``count_sum``, which look at how often each pair of
    ids is linked in all documents: how many links are the most frequent of their B id
    (ties included), and the sum over all links.  ``groups_sha256`` is the hash of the
    groups written as ``a1,a2|b1;a3|b2,b3``, and with ``keep_groups`` they are returned
    as ``groups`` too.

    Texts that are null or empty, or that a vocabulary does not give back byte by byte,
    have no tokens: all numbers are 0 and the last columns empty.  Rows that share an id
    are documents of their own.
    """
    spark = docs.sparkSession
    names = [os.path.basename(path) for path in (first, second)]
    for path in (first, second):
        spark.sparkContext.addFile(path)
    id_type = docs.schema[id_col].dataType
    numbers = "n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, sha256 array<string>, groups array<string>"
    schema = T.DataType.fromDDL(f"{numbers}, pairs array<long>, counts array<long>, links binary")
    schema = T.StructType([T.StructField("ids", T.ArrayType(id_type)), *schema.fields])
    kinds = [(field.name, field.type) for field in to_arrow_schema(schema)]

    def aligned(batch: pa.RecordBatch) -> pa.RecordBatch:
        both, texts = tokenizers(*names), batch.column(text_col).to_pylist()
        found = [encoded(texts, tokenizer) for tokenizer in both]
        known = [all(ids) for ids in zip(*found)]
        a, b = (Tokens.of([text if ok else b"" for text, ok in zip(ids, known)], tokenizer.sizes) for ids, tokenizer in zip(found, both))
        links_a, links_b, cuts_a, cuts_b = walk(a.ends, b.ends, np.concatenate([[0], a.ends])[a.stops])
        cuts_a, cuts_b = np.sort(cuts_a), np.sort(cuts_b)
        written = written_groups(a, b, cuts_a, cuts_b, max(len(tokenizer.spelt) for tokenizer in both))
        # Along a text the two places of a link only rise, so their sum puts links in order.
        in_order = np.full(len(a.ids) + len(b.ids), -1, np.int64)
        in_order[links_a + links_b] = a.ids[links_a] << 32 | b.ids[links_b]
        pairs, links, counts = np.unique(in_order[in_order >= 0], return_inverse=True, return_counts=True)
        per_text = lambda stops: np.diff(stops, prepend=0).tolist()
        row = {
            "ids": batch.column(id_col).to_pylist(),
            "n_a": per_text(a.stops),
            "n_b": per_text(b.stops),
            "n_groups": per_text(np.searchsorted(cuts_a, a.stops)),
            "n_links": per_text(np.searchsorted(np.sort(links_a), a.stops)),
            "sha256": [hashlib.sha256(part).hexdigest() if part else "" for part in written],
            "groups": [bytes(part).decode() for part in written] if keep_groups else None,
            "pairs": pairs,
            "counts": counts,
            "links": as_bytes(links),
        }
        return pa.record_batch([pa.array([row[name]], kind) for name, kind in kinds], schema.names)

    slices = map_slices(docs.select(id_col, text_col), text_col, aligned, schema, SLICE).withColumn("slice", F.monotonically_increasing_id())
    folder = new_run_folder(spark, "aligned-tokens")
    slices = write_parquet(slices, f"{folder}/slices")
    totals = slices.select(F.explode(F.arrays_zip("pairs", "counts")).alias("one")).groupBy(F.col("one.pairs").alias("pair"))
    totals = write_parquet(totals.agg(F.sum("one.counts").alias("total")), f"{folder}/totals")
    # One row for each id of the second vocabulary at most.
    highest = totals.groupBy(F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b")).agg(F.max("total").alias("highest"))
    totals = totals.join(F.broadcast(highest), F.col("pair").bitwiseAND(0xFFFFFFFF) == F.col("b"))
    totals = totals.select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    places = slices.select("slice", F.posexplode("pairs").alias("place", "pair")).join(totals, "pair").select("slice", "place", "total", "best")

    def summed(left: pa.Table, right: pa.Table) -> pa.Table:
        row, order = left.drop_columns(["slice", "links", "ids"]).to_pylist()[0], np.argsort(right["place"].to_numpy())
        links = as_numbers(left["links"][0].as_py())
        stops = np.cumsum([0, *row["n_links"]])
        sums = [np.concatenate([[0], np.cumsum(right[name].to_numpy()[order].astype(np.int64)[links])])[stops] for name in ("best", "total")]
        columns = [pa.array(row[name], pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links")]
        columns += [pa.array(np.diff(total), pa.int64()) for total in sums]
        texts = [pa.array(row["sha256"], pa.string())] + ([pa.array(row["groups"], pa.string())] if keep_groups else [])
        return pa.table([left["ids"].combine_chunks().flatten(), *columns, *texts], returned.names)

    returned = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    returned = T.StructType([docs.schema[id_col], *T.DataType.fromDDL(returned + ", groups string" * keep_groups).fields])
    slices = spark.read.parquet(f"{folder}/slices").drop("pairs", "counts", *[] if keep_groups else ["groups"])
    return slices.groupBy("slice").cogroup(places.groupBy("slice")).applyInArrow(summed, returned)

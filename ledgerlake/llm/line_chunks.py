"""Removal of passages that documents share.

Passages are found in two ways.  Lines are hashed, and a hash that rolls over each
line and the one before it ends a chunk after every few lines.  Where a chunk ends
depends on its last two lines alone, so a passage is cut alike wherever it stands,
whatever lines come before it.  Chunks find short passages of several lines.

Longer ones are found whole, even inside one line: lines are cut into sentences, and
the shortest run of sentences with enough words is hashed from each sentence onwards
and from each one backwards.  Any passage with so many words consists of such runs, from
its first sentence to its last.

Chunks and runs with equal digests are candidates only.  Those that follow each other in
two documents alike are joined to the whole stretch that both share, and its text is
compared with that of the document that has it first, where it stays.  It is removed from
the later one if every character is equal.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import map_slices, schema_of
from ledgerlake.operators.membership import with_likely
from ledgerlake.storage import new_run_folder, write_parquet

#: Lines of a chunk on average, and the least lines with a word and words that a removed chunk has.
USUAL_LINES, LEAST_LINES, LEAST_WORDS = 3, 2, 10
#: Words from which a passage is found whole, however many lines it has.
PASSAGE_WORDS = 50
#: Repeated digests are sent to every task if there are at most so many.
SENT = 2_000_000
#: Where a sentence or line ends, with the white space behind it.
ENDS = re.compile(r"[.!?…\n。！？](?:(?<=[\n。！？])\s*|\s+)")
SPANS = "array<struct<begin:int,end:int>>"


def line_chunks(text: str) -> list[tuple[int, int]]:
    """Where each chunk that has enough lines and words to be removed begins and ends, in characters."""
    chunks, begin, place, before, filled = [], 0, 0, 0, 0
    for line in text.split("\n"):
        found = int.from_bytes(hashlib.blake2b(line.encode("utf-8"), digest_size=8).digest(), "little")
        rolling, before = (before * 0x9E3779B97F4A7C15 + found) % (1 << 64), found
        end = place + len(line)
        filled, place = filled + (line != "" and not line.isspace()), end + 1
        if (rolling >> 32) % USUAL_LINES == 0 or end == len(text):
            if filled >= LEAST_LINES and len(text[begin:end].split(None, LEAST_WORDS)) >= LEAST_WORDS:
                chunks.append((begin, end))
            filled, begin = 0, place
    return chunks


def sentence_runs(text: str) -> list[tuple[int, int]]:
    """The shortest runs of ``PASSAGE_WORDS`` words or more from each sentence onwards and backwards, in characters."""
    begins, ends, words, begin, total = [], [], [0], 0, 0
    for past in [*(end.end() for end in ENDS.finditer(text)), len(text)]:
        sentence = text[begin:past]
        if n := len(sentence.split()):
            begins.append(begin + len(sentence) - len(sentence.lstrip()))
            ends.append(begin + len(sentence.rstrip()))
            total += n
            words.append(total)
        begin = past
    if total < PASSAGE_WORDS:
        return []
    runs, first = [], 0
    for end in range(1, len(words)):
        # Sentences from which this one is the first to make up enough words; the last of them is also the run backwards.
        latest = first
        while words[end] - words[latest] >= PASSAGE_WORDS:
            runs.append((begins[latest], ends[end - 1]))
            latest += 1
        if latest == first and first:
            runs.append((begins[first - 1], ends[end - 1]))
        first = latest
    return runs


def passage_digests(text: str, spans: list[tuple[int, int]]) -> list[bytes]:
    """16 bytes for each of the ``spans``, the same for equal passages."""
    data = text.encode("utf-8")
    if len(data) > len(text):
        return [hashlib.blake2b(text[begin:end].encode("utf-8"), digest_size=16).digest() for begin, end in spans]
    return [hashlib.blake2b(data[begin:end], digest_size=16).digest() for begin, end in spans]


def find_passages(rows: DataFrame) -> DataFrame:
    """``key``, ``id``, ``begin``, ``end`` and a digest in two halves (``digest``, ``rest``) of all chunks and runs."""

    def listed(batch: pa.RecordBatch) -> pa.RecordBatch:
        places, spans, digests = [], [], []
        for row, text in enumerate(batch.column("text").to_pylist()):
            found = list({*line_chunks(text or ""), *sentence_runs(text or "")})
            places += [row] * len(found)
            spans += found
            digests += passage_digests(text or "", found)
        places, spans = pa.array(places, pa.int64()), np.array(spans, np.int32).reshape(-1, 2)
        halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        columns = [batch.column("key").take(places), batch.column("id").take(places)]
        return pa.record_batch([*columns, *map(pa.array, (*spans.T, *halves.T))], ["key", "id", "begin", "end", "digest", "rest"])

    return map_slices(rows, "text", listed, schema_of(rows, ["key", "id"], "begin int, end int, digest long, rest long"))


def stretches(spans: pa.Array) -> pa.Array:
    """Of each list of spans those with equal ``shift`` that overlap joined to one."""
    rows, flat = np.repeat(np.arange(len(spans)), pc.list_value_length(spans)), spans.flatten()
    shift, begin, end = (flat.field(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in ("shift", "begin", "end"))
    order = np.lexsort((begin, shift, rows))
    rows, shift, begin, end = rows[order], shift[order], begin[order], end[order]
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (np.diff(rows) != 0) | (np.diff(shift) != 0)
    # Each group lies behind the one before it, so one running maximum serves all.
    behind = np.cumsum(fresh) << 32
    reached = np.maximum.accumulate(end + behind)
    fresh[1:] |= (begin + behind)[1:] > reached[:-1]
    firsts = np.flatnonzero(fresh)
    lasts = np.append(firsts[1:], len(rows))[: len(firsts)] - 1
    columns = [shift[firsts], begin[firsts], (reached - behind)[lasts]]
    joined = pa.StructArray.from_arrays([pa.array(column, pa.int32()) for column in columns], ["shift", "begin", "end"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows[firsts], np.arange(len(spans) + 1)), pa.int32()), joined)


def without_spans(text: str, spans: list[tuple[int, int]]) -> tuple[str, list[tuple[int, int]], int]:
    """``text`` without ``spans``, which may overlap; the spans joined; and the number of lines of which nothing is left."""
    joined: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if joined and (begin <= joined[-1][1] or text[joined[-1][1] : begin].isspace()):
            begin, end = joined[-1][0], max(joined.pop()[1], end)
        joined.append((begin, end))
    lines, gone, place, k = [], 0, 0, 0
    for line in text.split("\n"):
        end, at, parts = place + len(line), place, []
        while k < len(joined) and joined[k][0] <= end:
            parts.append(text[at : max(at, joined[k][0])])
            at = min(end, joined[k][1])
            if joined[k][1] > end:
                break
            k += 1
        if parts:
            # White space before a removed sentence stays, that after it goes.
            line = "".join([parts[0], *(part.lstrip() for part in [*parts[1:], text[at:end]])]).rstrip()
            gone += not line
        if line or not parts:
            lines.append(line)
        place = end + 1
    return "\n".join(lines), joined, gone


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages taken out of the text, ``removed`` and ``n_removed_lines``.

    ``removed`` holds where the passages began and ended in the text as it was, in
    characters, and ``n_removed_lines`` counts the lines of which nothing is left.  A
    chunk or run stays in the document with the smallest id, where it comes first.
    Every document is returned, even if nothing is left of its text; a null text
    stays null.  Rows that are equal in id and text keep or lose the same passages.
    Columns with the names of the added ones are replaced.
    """
    folder = new_run_folder(docs.sparkSession, "line-chunks")
    key = F.xxhash64(id_col, text_col)
    rows = docs.select(key.alias("key"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    passages = write_parquet(find_passages(rows), f"{folder}/passages")
    repeated = passages.groupBy("digest").count().where("count > 1").select("digest")
    repeated = write_parquet(repeated, f"{folder}/digests")
    repeated = F.broadcast(repeated) if repeated.count() <= SENT else repeated
    found = write_parquet(passages.join(repeated, "digest", "left_semi"), f"{folder}/repeated")
    place = F.struct(F.col("id"), F.col("begin"), F.col("key"))
    # Written first, so that Spark can split the join where one passage has many copies.
    firsts = write_parquet(found.groupBy("digest", "rest").agg(F.min(place).alias("first")), f"{folder}/firsts")
    later = found.join(firsts, ["digest", "rest"]).where(place != F.col("first"))
    # What two documents share lies equally far apart in both all along.
    span = F.struct((F.col("first.begin") - F.col("begin")).alias("shift"), "begin", "end")
    later = later.groupBy("key", "id", F.col("first.key").alias("from"), F.col("first.id").alias("from_id")).agg(F.collect_list(span).alias("spans"))
    later = later.withColumn("spans", F.arrow_udf(stretches, "array<struct<shift:int,begin:int,end:int>>")("spans"))
    later = write_parquet(later, f"{folder}/stretches")
    # Only texts that share something are shuffled.
    sources = with_likely(rows, "key", later.select("from")).where("_likely").dropDuplicates(["key", "id"])
    sources = sources.select(F.col("key").alias("_key"), F.col("id").alias("_id"), "text")
    copies = later.join(sources, (later["from"] == sources["_key"]) & later["from_id"].eqNullSafe(sources["_id"]))
    first = F.transform("spans", lambda span: F.struct(span.begin.alias("begin"), F.substring("text", span.begin + span["shift"] + 1, span.end - span.begin).alias("text")))
    copies = copies.select(F.col("key").alias("_key"), F.col("id").alias("_id"), first.alias("copies"))
    copies = copies.groupBy("_key", "_id").agg(F.flatten(F.collect_list("copies")).alias("_copies"))

    @F.arrow_udf(f"text string, removed {SPANS}, lines long")
    def cut(texts: pa.Array, copies: pa.Array) -> pa.Array:
        found = []
        for text, passages in zip(texts.to_pylist(), copies.to_pylist()):
            equal = [(copy["begin"], copy["begin"] + len(copy["text"])) for copy in passages or [] if text.startswith(copy["text"], copy["begin"])]
            left, joined, lines = without_spans(text or "", equal)
            found.append({"text": left, "removed": [{"begin": begin, "end": end} for begin, end in joined], "lines": lines})
        return pa.array(found, pa.struct({"text": pa.string(), "removed": pa.list_(pa.struct({"begin": pa.int32(), "end": pa.int32()})), "lines": pa.int64()}))

    marked = with_likely(docs.drop("removed", "n_removed_lines").withColumn("_own", key), "_own", later.select("key"))
    joined = marked.where("_likely").join(copies, (F.col("_own") == F.col("_key")) & F.col(id_col).eqNullSafe(F.col("_id")), "left")
    joined = joined.withColumn("_cut", cut(F.when(F.col("_copies").isNotNull(), F.col(text_col)), "_copies"))
    text = F.when(F.col("_copies").isNotNull(), F.col("_cut.text")).otherwise(F.col(text_col))
    joined = joined.withColumns({text_col: text, "removed": F.col("_cut.removed"), "n_removed_lines": F.col("_cut.lines")})
    whole = marked.where("not _likely").withColumns({"removed": F.array().cast(SPANS), "n_removed_lines": F.lit(0).cast("long")})
    return joined.drop("_key", "_id", "_copies", "_cut").unionByName(whole).drop("_own", "_likely")

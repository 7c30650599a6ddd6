"""Jobs that compare or arrange whole corpora, against plain versions on small rows made up for the tests."""

import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlake.llm import flow, line_chunks, mixing, near_duplicates, packing, sharding, shingles
from ledgerlake.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts_with_copies(n: int, seed: int) -> list[str | None]:
    """Random texts, copies with more and more words changed, and odd ones."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdeXYZ", k=3))
    texts: list[str | None] = [None, "", " \n", "one", "One", "a b c", "A  b\tc", "a b c d e", "a b c d e f"]
    while len(texts) < n:
        own = [word() for _ in range(draw.randint(20, 90))]
        texts.append(" ".join(own))
        for _ in range(draw.choice([0, 0, 1, 6])):
            own = list(own)
            for _ in range(draw.randint(0, 3)):
                own[draw.randrange(len(own))] = word()
            texts.append(" ".join(own))
    return texts


def plain_groups(texts: dict[int, str | None]) -> tuple[dict[int, int], dict[int, int]]:
    """Set size and smallest linked id of each text, from all pairs."""
    sets, group = {}, {k: k for k in texts}
    for k, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[k] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    for a, b in combinations(sorted(texts), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    return {k: len(s) for k, s in sets.items()}, group


def test_near_duplicates_match_all_pairs(spark):
    texts = dict(enumerate(texts_with_copies(260, 1)))
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in texts.items()], "doc_id long, text string, id int, n_shingles string")
    sizes, groups = plain_groups(texts)
    found = near_duplicates.near_duplicates(docs.repartition(5)).collect()
    assert len(found) == len(texts)
    for row in found:
        assert (row.n_shingles, row.component_id) == (sizes[row.doc_id], groups[row.doc_id]), texts[row.doc_id]
        assert row.kept == (row.doc_id == row.component_id)
    assert near_duplicates.near_duplicates(docs.where("false")).collect() == []


def test_blocks_find_links_that_bucket_heads_miss(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4 * (56 + near_duplicates.EACH))
    draw = random.Random(2)
    words = [str(draw.random()) for _ in range(100)]
    texts = {k: " ".join(words[3 * k : 3 * k + 60]) for k in range(12)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    sets = near_duplicates.full_sets(docs, "doc_id", "text")
    rows = near_duplicates.sketch_documents(docs, "doc_id", "text").withColumnRenamed("n_shingles", "n")
    rows = rows.withColumns({"head": F.lit(0).cast("long"), "component": F.col("id")})
    links = near_duplicates.links_in_blocks(rows.select("head", "id", "component", "n", "registers"), sets)
    parts = {row.node: row.component for row in connected_components(links).collect()}
    _, groups = plain_groups(texts)
    assert {k: parts.get(k, k) for k in texts} == groups and len(set(groups.values())) < 12


@pytest.mark.parametrize("sent", [0, 1 << 20])
def test_rows_of_ids_however_many_they_are(spark, monkeypatch, sent):
    monkeypatch.setattr(near_duplicates, "SENT", sent)
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (3, "c"), (None, "d")], "id long, text string")
    ids = rows.select("id").where("id != 3").distinct()
    found = near_duplicates.with_ids(rows, ids)
    assert sorted(map(tuple, found.collect()), key=str) == [(1, "a"), (1, "b"), (2, None)]
    assert near_duplicates.with_ids(rows, ids.where("false")).collect() == []


def test_registers_merge_and_estimate():
    draw = np.random.default_rng(4)
    members = draw.integers(0, 1 << 63, 3000, dtype=np.uint64)
    a, b = np.unique(members[:2000]), np.unique(members[500:])
    one, two, both = near_duplicates.sketches([a, b, np.union1d(a, b)])
    assert (near_duplicates.merged(one, two) == both).all()
    likely = near_duplicates.likely_similarity(one[None], two[None], np.array([2000.0]), np.array([2500.0]))
    assert abs(likely[0] - 0.5) < 0.15
    assert [len(s) for s in shingles.shingle_sets(pa.array([None, "", "a b", "a b c d e f", "a a a a a a a"]))] == [0, 0, 1, 2, 1]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = {row.node: row.component for row in connected_components(links).collect()}
    assert found == {k: 0 for k in range(1, 41)} | {101: 100}


def test_repeated_chunks_are_removed_once(spark):
    draw = random.Random(6)
    line = lambda: " ".join("".join(draw.choices("abcdef", k=4)) for _ in range(8))
    passage, short = [line() for _ in range(12)], [line() for _ in range(5)]
    texts = {k: "\n".join([line(), line(), *passage, line()]) for k in range(6)}
    texts |= {6: None, 7: "", 8: "single line", 9: texts[0]}
    # Too few words to be found whole; chunks inside them are removed.
    texts |= {k: "\n".join([line(), *short, line()]) for k in range(10, 13)}
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, removed string")
    found = {row.doc_id: row for row in line_chunks.remove_repeated_chunks(docs.repartition(3)).collect()}
    assert sorted(found) == sorted(texts)
    seen: set[str] = set()
    for k in sorted(texts):
        text = texts[k] or ""
        lines, gone = text.split("\n"), set()
        for begin, end in line_chunks.line_chunks(text):
            first = text.count("\n", 0, begin)
            gone |= set(range(first, first + text.count("\n", begin, end) + 1)) if text[begin:end] in seen else set()
            seen.add(text[begin:end])
        if 0 < k < 6:
            gone |= set(range(2, 14))
        if k == 9:
            gone = set(range(15))
        left = None if texts[k] is None else "\n".join(text for place, text in enumerate(lines) if place not in gone)
        assert found[k].text == left and found[k].n_removed_lines == len(gone)
    assert found[0].text == texts[0] and not any(text in found[3].text for text in passage)
    assert line_chunks.remove_repeated_chunks(docs.where("false")).collect() == []


@pytest.mark.parametrize("sent", [0, 1000])
def test_passages_of_few_lines_are_removed_whole(spark, monkeypatch, sent):
    monkeypatch.setattr(line_chunks, "SENT", sent)
    draw = random.Random(7)
    words = lambda n: " ".join("".join(draw.choices("abcdef", k=5)) for _ in range(n)) + "."
    texts, expected = {}, {}
    for n in range(1, 6):
        passage = "\n".join(words(60 // n) for _ in range(n))
        for copy in range(3):
            before, after = words(9), words(9)
            texts[10 * n + copy] = f"{before}\n{passage}\n{after}"
            expected[10 * n + copy] = texts[10 * n + copy] if copy == 0 else f"{before}\n{after}"
    # Sentences inside longer lines, with a short one at each end, and a passage from the middle of a line to that of another.
    inside = " ".join([words(2), words(55), words(3)])
    across = f"{words(30)}\n{words(30)}"
    for k, passage in ((100, inside), (200, across)):
        for copy in range(3):
            before, after = words(9), words(9)
            texts[k + copy] = f"{before} {passage} {after}"
            expected[k + copy] = texts[k + copy] if copy == 0 else before + ("\n" if "\n" in passage else " ") + after
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {row.doc_id: row for row in line_chunks.remove_repeated_chunks(docs.repartition(3)).collect()}
    assert {k: row.text for k, row in found.items()} == expected
    assert [texts[101][span.begin : span.end] for span in found[101].removed] == [inside]


def test_passages_with_equal_digests_but_other_words_stay(spark, monkeypatch):
    # Every digest is the same, as if the digests of different passages collided.
    monkeypatch.setattr(line_chunks, "passage_digests", lambda text, spans: [bytes(16)] * len(spans))
    draw = random.Random(9)
    texts = {k: " ".join("".join(draw.choices("abcdef", k=5)) for _ in range(60)) + "." for k in range(3)}
    texts |= {3: texts[0]}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {row.doc_id: (row.text, len(row.removed)) for row in line_chunks.remove_repeated_chunks(docs).collect()}
    assert found == {k: (texts[k], 0) for k in range(3)} | {3: ("", 1)}


def test_flow_is_cheapest():
    arcs = [("s", "a", 5, 0), ("s", "b", 4, 0), ("a", "x", 9, 1), ("a", "y", 9, 3), ("b", "x", 9, 1), ("b", "y", 9, 1), ("x", "t", 5, 0), ("y", "t", 4, 0)]
    assert flow.min_cost_flow(arcs, "s", "t") == [5, 4, 5, 0, 0, 4, 5, 4]


def test_shards_are_even_and_move_the_least(spark, tmp_path):
    draw = random.Random(8)
    rows = [(k, "x" * draw.randint(0, 60) if k % 3 else "copied text", draw.choice([0, 0, 0, 1, 2, None])) for k in range(600)] + [(700, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, now int")
    placed = sharding.reshard(docs, 4, "now")
    found = placed.toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == len(rows) and sizes.max() - sizes.min() <= 2 * 61 and len(sizes) == 4
    for _, shard in found.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    over = (found.groupby("old_shard")["size"].sum() - found["size"].sum() / 4).clip(lower=0)
    must = over[over.index < 4].sum() + found[found.old_shard >= 4]["size"].sum()
    assert found[found.old_shard != found.shard]["size"].sum() <= must + 4 * 61
    moved = found[found.old_shard != found.shard]
    touched = {*moved.old_shard, *moved.shard}
    every = sharding.rewrite_shards(docs, placed, str(tmp_path / "shards"), "doc_id").toPandas()
    back = spark.read.parquet(str(tmp_path / "shards")).toPandas()
    assert set(back.shard) == touched & set(range(4)) and len(back) == found.shard.isin(touched).sum()
    assert sorted(zip(every.doc_id, every.shard, every.slot)) == sorted(zip(found.doc_id, found.shard, found.slot))
    assert sharding.reshard(docs.where("false"), 4, "now").collect() == []


def test_rewritten_shards_keep_rows_without_ids_and_repeated_ones(spark, tmp_path):
    rows = [(None if k % 7 == 0 else k % 50, f"text {k % 90}" if k % 5 else None, k % 3) for k in range(600)]
    spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(3).write.parquet(str(tmp_path / "docs"))
    docs = sharding.row_keys(spark.read.parquet(str(tmp_path / "docs")))
    placed = sharding.reshard(docs, 5, "shard", id_col="row")
    found = sharding.rewrite_shards(docs, placed, str(tmp_path / "shards"), "row").collect()
    assert Counter((row.doc_id, row.text, row.old_shard) for row in found) == Counter(rows)
    # Shard 1 stays as it is, and the other documents move from shards 0 and 2 to 3.
    places = docs.select("row", F.col("shard").alias("old_shard"), F.when(F.col("shard") == 1, 1).otherwise(3).alias("shard"), F.lit(0).alias("slot"))
    every = sharding.rewrite_shards(docs, places, str(tmp_path / "some"), "row")
    assert every.count() == docs.count() and {row.shard for row in spark.read.parquet(str(tmp_path / "some")).select("shard").collect()} == {3}
    for shard in range(5):
        assert sorted(row.slot for row in found if row.shard == shard) == list(range(sum(row.shard == shard for row in found)))


def test_mix_meets_its_targets(spark):
    draw = random.Random(10)
    rows = [(k, " w" * draw.randint(0, 30), draw.choice(["b", "a", "a", "a", "c", None])) for k in range(500)] + [(900, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs, F.array("source")).cache()
    found = mix.join(docs.select("doc_id", "source"), "doc_id").toPandas()
    sums = found.groupby("source", dropna=False).agg({"size": "sum", "taken": "sum", "target": "first", "source_size": "first"})
    assert len(found) == len(rows) and (found.taken <= 2 * found["size"]).all()
    assert (sums["size"] == sums.source_size).all() and ((sums.taken - sums.target).abs() <= 1).all()
    assert abs(sums.target.sum() - 1.5 * found["size"].sum()) < 1e-6 and (sums.target <= 2 * sums["size"] + 1e-9).all()
    texts = mixing.mixed_documents(docs, mix).toPandas()
    whole = {row[0]: row[1] for row in rows}
    assert all(whole[row.doc_id] == row.text for row in texts.itertuples())
    times, parted = texts.doc_id.value_counts(), 0
    for k, n, size in zip(found.doc_id, found.taken, found["size"]):
        assert abs(times.get(k, 0) * size - n) <= size / 2
        parted += n % size > 0 if size else 0
    assert parted <= 4  # one for each source
    assert mixing.mix_sources(docs.where("false"), F.array("source")).collect() == []


def test_overlapping_sources_share_documents_without_repeats(spark):
    rows = [(k, "w " * 10, ["a", "b"] if k < 10 else ["a"]) for k in range(30)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, s array<string>"), F.col("s"), share=1.0).toPandas()
    assert mix.taken.sum() <= 300 and (mix.taken <= 20).all()
    assert mixing.source_targets({"a": 10, "b": 100, None: 100}, 300, 2) == {"a": 20, "b": pytest.approx(280 / 3), None: pytest.approx(560 / 3)}


def test_packing_returns_every_token_once(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    draw = random.Random(12)
    texts = [None, "", "<|endoftext|> x", "two  blanks \n y"] + [" ".join(draw.choices(["stone", "river", "qzx", "a,"], k=draw.randint(1, 90))) for _ in range(200)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, length string")
    found = packing.pack_documents(docs, vocabulary, window=64).toPandas()
    library = Tokenizer.from_file(vocabulary)
    for doc_id, pieces in found.sort_values("start").groupby("doc_id"):
        ids = [*library.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(pieces.ids), "<u4").tolist() == ids and set(pieces.doc_tokens) == {len(ids)}
    assert found.doc_id.nunique() == len(texts)
    used = found.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (used.length.cumsum() - found.length == found.offset).all() and used.length.sum().max() <= 64
    assert found.length.sum() > 0.97 * 64 * found.sequence_id.nunique()
    assert packing.pack_documents(docs.where("false"), vocabulary).collect() == []


def test_stages_take_missing_and_repeated_ids(spark):
    draw = random.Random(15)
    prose = lambda: " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(60))
    alone, copied, again = [prose() for _ in range(12)], prose(), prose()
    rows = [(None, text, None, "s", 9) for text in alone] + [(None, copied, "en", "s", 9), (7, copied, "en", "s", 9)]
    rows += [(8, again, "en", "s", 9)] * 20 + [(9, prose(), "en", "s", 9), (9, prose(), "en", "s", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted({row for row in rows if row[:2] != (None, copied)}, key=str)
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "").select(mixing.n_words("text").alias("n"), "text").toPandas()
    assert abs(mixed.n.sum() - 60 * len(rows) * 3 // 2) <= 30 and set(mixed.n) == {60}
    assert (mixed.text == again).sum() <= 40 and mixed.text.value_counts().drop(again, errors="ignore").max() <= 4


def test_pipeline_stages_keep_columns_and_pack_what_is_left(spark, tmp_path):
    draw = random.Random(14)
    prose = lambda: " ".join(f"{draw.choice(['the', 'of', 'and'])} {''.join(draw.choices('abcdefgh', k=6))}" for _ in range(60))
    copied = prose()
    rows = [(k, prose(), "en", f"s{k % 3}", 9) for k in range(40)] + [(50, copied, "en", "s0", 9), (51, copied, None, None, None), (52, "junk", "en", "s1", 4), (53, None, None, "s1", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({row.doc_id for row in docs.select("doc_id").collect()})
    assert kept[0] == kept[1] == {*range(40), 50, 51} and kept[2] == {*range(40), 50}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {row.doc_id for row in packed.select("doc_id").collect()} <= kept[2] and packed.count() > 0

"""Jobs that learn from, align or group whole tables, against plain versions on rows made up for the tests."""

import collections
import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm import alignment, centroids, toxicity
from ledgerlake.llm.vocabulary import byte_letters

ODD_TEXTS = [
    None, "", " ", "\n\n", "a", " a  b ", "x\ny z\n\nx", "trailing ", "I'll don't 3rd 12345  <|endoftext|> end", "<s> </s><unk>",
    "naïve café \U0001f600 é", "wide　blank​ \x00 \t", "a▁b", "▁", "a" * 3000 + " b" * 900, "one two three " * 700,
]


def plain_segments(scores: list[float]) -> list[tuple[int, int]]:
    """Maximal segments by their definition: take the best sum, then go on at both of its sides."""
    best = max(((sum(scores[i:j]), i - j, -i) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0, 0, 0))
    if best[0] <= 0:
        return []
    begin, end = -best[2], -best[2] - best[1]
    return [*plain_segments(scores[:begin]), (begin, end), *[(end + a, end + b) for a, b in plain_segments(scores[end:])]]


def test_segments_match_their_definition():
    draw = random.Random(1)
    for _ in range(300):
        # Sums of different powers never tie.
        scores = [draw.choice([-1, -1, 1]) * (1 + draw.random()) for _ in range(draw.randint(0, 14))]
        found = toxicity.best_segments(np.array(scores, float))
        assert [(begin, end) for begin, end, _ in found] == plain_segments(scores)
        assert all(abs(total - sum(scores[begin:end])) < 1e-9 for begin, end, total in found)


def toxic_corpus(spark, n: int):
    """Random words; about one document in five has some of a few marked words, in forms that need not repeat (all made up)."""
    draw = random.Random(2)
    word = lambda: "".join(draw.choices("aeioulmnrst", k=draw.randint(2, 7)))
    rows = []
    for k in range(n):
        words, toxic = [word() for _ in range(draw.randint(20, 200))], int(draw.random() < 0.2)
        for _ in range(draw.randint(2, 5) * toxic):
            words.insert(draw.randrange(len(words)), draw.choice(["zbad", "Zbadly", "zwicked", f"zwick{word()}"]))
        rows.append((k, " ".join(words), toxic, "clash"))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")


def test_toxic_documents_are_found_and_clean_ones_left_alone(spark):
    docs = toxic_corpus(spark, 700).repartition(4)
    model = toxicity.fit_toxicity_model(docs, docs.where("doc_id < 500").select("doc_id", "toxic"))
    odd = spark.createDataFrame([(1000 + k, text, None, None) for k, text in enumerate(ODD_TEXTS)] + [(None, "zbad zbad", 1, None)] * 2, docs.schema)
    found = toxicity.find_toxic_passages(docs.union(odd), model)
    assert found.columns == ["doc_id", "score", "passages"] and found.count() == 700 + len(ODD_TEXTS) + 2
    rows = found.join(docs.select("doc_id", "toxic", "text"), "doc_id").where("doc_id >= 500").collect()
    caught = [row.score >= 0.5 for row in rows if row.toxic]
    assert np.mean(caught) > 0.95 and np.mean([row.score < 0.5 for row in rows if not row.toxic]) > 0.98
    marked = [row.text[place.begin : place.end] for row in rows if row.toxic for place in row.passages]
    assert marked and np.mean(["zbad" in text.lower() or "zwick" in text for text in marked]) > 0.9
    assert all(0 <= row.score < 0.5 and row.passages == [] for row in found.where("doc_id >= 1000").collect())


def test_labels_of_one_kind_or_none(spark):
    docs = spark.createDataFrame([(1, "a b", 1), (2, None, None), (3, "c", 1)], "doc_id long, text string, toxic int")
    score = lambda labels: {round(row.score, 6) for row in toxicity.find_toxic_passages(docs, toxicity.fit_toxicity_model(docs, labels)).collect()}
    assert score(docs) == {1.0} and score(docs.where("false")) == {0.0}
    strangers = spark.createDataFrame([(8, 1), (9, 0), (None, 1)], "doc_id long, toxic int")
    assert len(score(strangers)) == 1


def test_long_texts_are_read_whole(monkeypatch):
    monkeypatch.setattr(toxicity, "PIECE", 16)
    text = "one two three four five six seven " * 9
    words = [word for begin, end in toxicity.pieces_of(text) for word in toxicity.WORD.findall(text, begin, end)]
    assert words == text.split()
    assert "".join(toxicity.WORD.findall("x" * 50, begin, end)[0] for begin, end in toxicity.pieces_of("x" * 50)) == "x" * 50


def plain_alignment(texts: list[str | None], first: str, second: str) -> list[tuple]:
    """Groups, links and counts of each text from its tokens, one text after the other."""
    a_model, b_model = Tokenizer.from_file(first), sentencepiece.SentencePieceProcessor(model_file=second)
    a_model.encode_special_tokens = True
    letters, names = byte_letters(), {number: token for token, number in a_model.get_vocab().items()}
    piece = lambda number: bytes([int(b_model.id_to_piece(number)[3:5], 16)]) if b_model.is_byte(number) else b_model.id_to_piece(number).replace("▁", " ").encode()
    found, counts = [], collections.Counter()
    for text in texts:
        a = a_model.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_bytes, b_bytes = [bytes(letters[x] for x in names[k]) for k in a], [piece(k) for k in b]
        if not text or {b"".join(a_bytes), b"".join(b_bytes)} != {f" {text}".encode()}:
            found.append(None)
            continue
        owner = [[k for k, token in enumerate(tokens) for _ in token] for tokens in (a_bytes, b_bytes)]
        pairs = sorted(set(zip(*owner)))
        ends = sorted(set(np.cumsum([len(x) for x in a_bytes]).tolist()) & set(np.cumsum([len(x) for x in b_bytes]).tolist()))
        inside = lambda ids, own, begin, end: ",".join(str(ids[k]) for k in sorted(set(own[begin:end])))
        groups = [inside(a, owner[0], x, y) + "|" + inside(b, owner[1], x, y) for x, y in zip([0, *ends], ends)]
        links = [(a[i], b[j]) for i, j in pairs]
        counts.update(links)
        found.append((len(a), len(b), groups, links))
    highest = collections.defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [
        (row[0], row[1], len(row[2]), len(row[3]), sum(counts[x] == highest[x[1]] for x in row[3]), sum(counts[x] for x in row[3]), ";".join(row[2]))
        if row else (0, 0, 0, 0, 0, 0, "")
        for row in found
    ]


@pytest.mark.parametrize("stride", [3, 512])
def test_aligned_tokens_match_a_plain_walk(spark, monkeypatch, stride):
    first, second = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    draw = random.Random(3)
    texts = ODD_TEXTS + [" ".join(draw.choices(["stone", "Häuser", "qzx", "a,", "unbelievable", "x\ny"], k=draw.randint(1, 60))) for _ in range(60)]
    ends = lambda sizes: np.cumsum(sizes)
    monkeypatch.setattr(alignment, "STRIDE", stride)
    links_a, links_b, cuts_a, cuts_b = alignment.walk(ends([3, 3, 4, 7]), ends([2, 1, 7, 6, 1]), np.array([10, 10, 17]))
    assert sorted(zip(links_a, links_b)) == [(0, 0), (0, 1), (1, 2), (2, 2), (3, 3), (3, 4)]
    assert sorted(zip(cuts_a, cuts_b)) == [(0, 1), (2, 2), (3, 4)]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)] + [(None, "again", 1)] * 2, "doc_id long, text string, links int")
    found = alignment.align_tokens(docs.repartition(3), first, second).toPandas().sort_values("doc_id")
    rows = [tuple(row)[1:7] + (row.groups,) for row in found.itertuples(index=False)]
    assert rows == plain_alignment([*texts, "again", "again"], first, second)
    assert alignment.align_tokens(docs.where("false"), first, second).collect() == []


def plain_clusters(ids: list[int], vectors: np.ndarray, k: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = sorted(range(len(ids)), key=lambda row: hashlib.sha256(f"3:{ids[row]}".encode()).hexdigest())
    points = vectors[order[:k]].copy()
    near = lambda: ((vectors[:, None] - points[None]) ** 2).sum(axis=2)
    for _ in range(rounds):
        nearest = near().argmin(axis=1)
        for number in set(nearest.tolist()):
            own = vectors[nearest == number]
            points[number] = own.sum(axis=0) // len(own)
    return near().argmin(axis=1), near().min(axis=1), points


@pytest.mark.parametrize("width", [2, 5])
def test_clusters_match_a_plain_version(spark, monkeypatch, width):
    draw = np.random.default_rng(5)
    cells = np.concatenate([draw.normal(size=(300, 5)), np.zeros((20, 5)), draw.normal(size=(9, 5)) * 40000]).tolist()
    odd = [None, [], [1.0] * 4, [1.0] * 6, [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5]
    rows = [(k, cell, "clash") for k, cell in enumerate(cells)] + [(1000 + k, cell, "clash") for k, cell in enumerate(odd)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string")
    found = centroids.cluster_vectors(vectors.repartition(3), k=4, rounds=5, size=5, width=width).toPandas().sort_values("vec_id")
    whole = np.floor(np.array(cells) * 1024).astype(np.int64)
    nearest, distance, points = plain_clusters(list(range(len(cells))), whole, 4, 5)
    assert found.vec_id.tolist() == list(range(len(cells)))
    assert found.cluster.tolist() == nearest.tolist() and found.distance.tolist() == distance.tolist()
    assert all(list(row.centroid) == points[row.cluster].tolist() for row in found.itertuples())
    assert set(found.inertia) == {distance.sum()} and (found.groupby("cluster").distance.sum() == found.groupby("cluster").cluster_inertia.first()).all()


def test_a_round_of_clustering_takes_few_stages(spark):
    context, points = spark.sparkContext, np.array([[0, 0], [9, 9]])
    items = [((part, group), np.array([[group], [group + 8]])) for part in range(2) for group in range(4)]
    parts = context.parallelize(items, 3)
    context.setJobGroup("clustering-round", "one round")
    moved = centroids.next_centroids(parts.partitionBy(3), centroids.summed_distances(parts, points, 1, 3), points, 1, 3)
    jobs = context.statusTracker().getJobIdsForGroup("clustering-round")
    context.setLocalProperty("spark.jobGroup.id", None)
    assert moved.tolist() == [[1, 1], [9, 9]]
    # Blocks, distances, their sums, and the sums of the nearest vectors.
    assert [len(context.statusTracker().getJobInfo(job).stageIds) for job in jobs] == [4]


def test_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (None, [1.0, 2.0]), (2, None)], "vec_id long, embedding array<float>")
    found = centroids.cluster_vectors(rows, size=2).collect()
    assert {(row.vec_id, row.cluster, row.distance) for row in found} == {(1, 0, 0), (None, 0, 0)}
    assert centroids.cluster_vectors(rows, size=3).collect() == []
    with pytest.raises(Exception, match="64 bits"):
        centroids.cluster_vectors(spark.createDataFrame([(1, [1e30, 0.0])], rows.schema), size=2).collect()

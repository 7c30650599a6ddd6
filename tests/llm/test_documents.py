"""Jobs that judge, count and mark single documents, against plain versions on small rows made up for the tests."""

import collections
import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm import extraction, fingerprints, language, quality_rules, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, id string, kept int"
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "a b", " a  b ", "x\ny z\n\nx", "I'll don't 3rd 12345  <|endoftext|> end", "<|endoftext|>",
    "tab\tand nbsp 　wide \u0085 next", "naïve café \U0001f600\U0001f600 é", "a" * 3000, "one two three " * 400,
    "x \n y", "trailing ", "$$$ ### | <b>", "\x1c \x1f odd ​",
]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(k, text, None, "clash", 7) for k, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[7]], SCHEMA)


def test_figures_match_a_plain_count(odd_docs):
    draw = random.Random(3)
    rows = [(100 + k, " ".join(draw.choice("ab cd ef\n".split(" ")) for _ in range(draw.randint(1, 60)))) for k in range(60)]
    docs = odd_docs.select("doc_id", "text").union(odd_docs.sparkSession.createDataFrame(rows, "doc_id long, text string"))
    for row in quality_rules.judge_quality(docs).collect():
        words = WORD.findall(row.text or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = collections.Counter(windows)
        repeated = {k + step for k, window in enumerate(windows) if often[window] > 1 for step in range(3)}
        lines = [line for line in (row.text or "").split("\n") if WORD.search(line)]
        assert row.n_words == len(words) and row.word_chars == sum(map(len, words))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", row.text or ""))
        assert row.n_dup_lines == len(lines) - len(set(lines)) and row.n_lines == len(lines)
        assert row.n_repeat_words == len(repeated), row.text
        assert row.kept == (not row.failed_rules) and ("words" in row.failed_rules) == (len(words) < 50)


def test_rules_keep_prose_and_name_what_failed(spark):
    prose = " ".join(f"the {a} of {b} is in the {c}." for a, b, c in zip(range(100, 112), range(200, 212), range(300, 312)))
    texts = [prose, prose.upper(), prose.replace(" ", "$$$ "), "word " * 80]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row.failed_rules for row in quality_rules.judge_quality(docs).collect()}
    assert found[0] == [] and "symbols" in found[2] and "repeated_words" in found[3]


def test_quality_needs_no_python_workers(spark, odd_docs):
    plan = quality_rules.judge_quality(odd_docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_token_counts_match_the_tokenizer(odd_docs, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    for row in token_counts.count_tokens(odd_docs, vocabulary).join(odd_docs.select("doc_id", "text").distinct(), "doc_id").collect():
        assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False).ids), repr(row.text)
        assert row.n_bytes == len((row.text or "").encode())


def test_empty_tables_stay_empty(spark, odd_docs, vocabulary):
    none = odd_docs.where("false")
    model = language.fit_language_model(none)
    assert model.languages == []
    assert {row.lang_pred for row in language.identify_language(odd_docs, model).collect()} == {"und"}
    for df in (
        quality_rules.judge_quality(none), token_counts.count_tokens(none, vocabulary), language.identify_language(none, model),
        fingerprints.compare_with_next(none), fingerprints.fingerprint_documents(none),
        extraction.extract_main_text(none.withColumn("html", F.col("text")), ("doc_id",)),
    ):
        assert df.collect() == []


def test_language_is_learned_on_some_and_right_on_others(spark):
    # Invented languages: words are built from a few syllables of their own.
    draw = random.Random(5)
    syllables = {"aa": "ka lo mi tu re".split(), "bb": "sch ung ber zt ein".split(), "cc": "ét oux eau ier ça".split()}
    rows = []
    for k in range(300):
        lang = draw.choice(list(syllables))
        words = ["".join(draw.choices(syllables[lang], k=3)) for _ in range(draw.randint(5, 80))]
        rows.append((k, " ".join(words), lang if k % 9 else None, lang))
    rows += [(900, None, "aa", "und"), (901, "12 34 !!", "aa", "und")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, truth string").withColumn("held", language.held_out())
    model = language.fit_language_model(docs.where("not held"), sample_size=120, landmarks=40)
    found = language.identify_language(docs, model).join(docs.select("doc_id", "truth", "held"), "doc_id").collect()
    assert len(found) == len(rows) and all(0 <= row.score <= 1 for row in found)
    assert all(row.lang_pred == "und" for row in found if row.truth == "und")
    held = [row for row in found if row.held and row.truth != "und"]
    assert len(held) > 30 and np.mean([row.lang_pred == row.truth for row in held]) > 0.97


def test_fingerprints_follow_shared_text(spark):
    draw = random.Random(9)
    page = lambda: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(300))
    first, second = page(), page()
    shifted = fingerprints.chunk_lengths("a few new words first " + first)
    own = fingerprints.chunk_lengths(first)
    assert fingerprints.containment(own, shifted) > 0.9 and fingerprints.containment(own, fingerprints.chunk_lengths(second)) < 0.05
    assert fingerprints.containment(own, own) == 1 and fingerprints.containment({}, {}) == 1 and fingerprints.containment({}, own) == 0
    plain = np.zeros(len(first), np.uint64)
    for place in range(len(first)):
        window = first.encode()[max(0, place - 31) : place + 1]
        plain[place] = sum(int(fingerprints._GEAR[byte]) << (len(window) - 1 - k) for k, byte in enumerate(window)) % (1 << 32)
    assert (fingerprints.gear_hashes(np.frombuffer(first.encode(), np.uint8)) == plain).all()


def test_every_document_meets_the_next_one(odd_docs):
    docs = odd_docs.dropDuplicates(["doc_id"])
    texts = {row.doc_id: row.text or "" for row in docs.collect()}
    ids = sorted(texts, reverse=True)
    for ranges in (1, 5):
        found = {row.doc_id: row for row in fingerprints.compare_with_next(docs, ranges=ranges).collect()}
        assert sorted(found) == sorted(ids)
        for own, following in zip(ids, ids[1:] + ids[:1]):
            half = len(texts[own]) // 2
            edited = texts[own][: len(texts[own]) - half] + texts[following][:half]
            assert found[own].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
            assert found[own].n_chars == len(texts[own]) and 0 <= found[own].near_edited <= 1


PAGES = {
    "plain": (
        "<html><head><title>T</title></head><body><nav><a href='/'>Home, sweet home.</a></nav><article><h1>A title</h1><p>First  part, with\n"
        "<b>bold</b> text &amp; more.</p><p>Of.</p><p>An unclosed one, here.<p>Last<br>line.</article><footer>(c) us, all rights.</footer>",
        "A title\nFirst part, with bold text & more.\nOf.\nAn unclosed one, here.\nLast line.",
    ),
    "blocks by class": (
        "<body><div class='top-menu'><ul><li>One<li>Two</ul></div><div id=main><p>Some long text, which goes on, and on.</p></div>"
        "<div class='comments'><p>A reader says, at length, that this is wrong, wrong, wrong.</p></div><script>var a='<p>no</p>'</script>",
        "Some long text, which goes on, and on.",
    ),
    "article in a wrapper": (
        "<body><p>A blog.</p><div class='content-sidebar-wrap'><div><h2 id='related-work'>Related work</h2><p>Some long text, which goes on, and on,"
        " and on.</p><p>More of it follows here, as one would expect, and then it ends.</p></div><div class='sidebar'><p>Other posts, by others.</p></div></div>",
        "Related work\nSome long text, which goes on, and on, and on.\nMore of it follows here, as one would expect, and then it ends.",
    ),
    "article with a name": (
        "<body><article class='post has-comments'><h1>A title</h1><p>Some long text, which goes on, and on.</p><div class='share'>Share it, now.</div></article>"
        "<div id='comments'><p>A reader says, at length, that it is wrong.</p></div>",
        "A title\nSome long text, which goes on, and on.",
    ),
    "page in a form": (
        "<body><form id='aspnetForm'><div class='menu'>Home, news, contact.</div><div><h1>A title</h1><p>Some long text, which goes on, and on.</p></div></form>",
        "A title\nSome long text, which goes on, and on.",
    ),
    "notice longer than the article": (
        "<body><div class='ad'><p>Buy this, and that, and all of those, now, today, here.</p></div><article><p>A short text.</p></article>",
        "A short text.",
    ),
    "small form": (
        "<body><div><p>Some long text, which goes on, and on.</p><form><p>Your name, please.</p></form></div>",
        "Some long text, which goes on, and on.",
    ),
    "no markup": ("Just text, no tags < at all.", "Just text, no tags < at all."),
    "nothing": ("<html><nav>Menu</nav></html>", ""),
    "empty": ("", ""),
    "null": (None, ""),
}


def test_main_text_of_pages(spark):
    rows = [(name, page, "clash") for name, (page, _) in PAGES.items()]
    found = extraction.extract_main_text(spark.createDataFrame(rows, "page_id string, html string, text string")).collect()
    assert {row.page_id: row.text for row in found} == {name: text for name, (_, text) in PAGES.items()}


def test_every_language_is_learned_however_many_there_are(spark):
    draw = random.Random(21)
    words = {f"l{k}": ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(30)] for k in range(130)}
    rows = [(k, " ".join(draw.choices(words[f"l{k % 130}"], k=25)), f"l{k % 130}") for k in range(130 * 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(docs.where("doc_id < 650"), sample_size=200, landmarks=16)
    assert len(model.languages) == 130
    found = language.identify_language(docs.where("doc_id >= 650"), model).collect()
    assert np.mean([row.lang_pred == f"l{row.doc_id % 130}" for row in found]) > 0.95


def test_an_article_keeps_the_title_in_its_own_header():
    words = "Long sentences, with commas, fill this paragraph of the article. " * 5
    page = f"<body><header><h1>Site</h1></header><article><header class='entry-header'><h1>The title</h1></header><p>{words}</p><p>{words}</p></article></body>"
    assert extraction.main_text(page).split("\n") == ["The title", words.strip(), words.strip()]


@pytest.mark.parametrize("piece", ["<b>x</b> ", "<b>x ", "<div>x ", "<p>x", "</i><li>x", "<div class=nav>x "])
def test_time_grows_with_the_length_of_a_page(piece):
    def seconds(n):
        begin = time.process_time()
        extraction.main_text(f"<body><article>{piece * n}</article>")
        return time.process_time() - begin

    seconds(1000)
    assert seconds(40_000) < 12 * max(seconds(8_000), 0.02)

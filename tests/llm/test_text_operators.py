"""Tokenisation, chat windows, page text, decontamination, search and toxicity."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from kitemart.llm.bpe import decode_documents, encode_documents
from kitemart.llm.chat import escape, format_conversations, read_turns, unescape, windows_of
from kitemart.llm.decontamination import contaminated_documents
from kitemart.llm.main_text import branches, main_text
from kitemart.llm.token_files import read_token_files, token_checksums, write_token_files
from kitemart.llm.toxicity import score_toxicity
from kitemart.llm.vector_search import quantised, top_k_by_inner_product


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts() -> list[str | None]:
    """Made-up texts that mix white space, marks, scripts and special tokens."""
    rng = random.Random(2)
    letters = " \n\t  \r\x1c\x85\xa0ab'stéÉΣσİ1२.,<|>\0́😀漢"
    mixed = ["".join(rng.choices(letters, k=rng.randint(0, 14))) for _ in range(1500)]
    return [*mixed, None, "", "a <|endoftext|> b", "x<|EndOfText|>", "don't I'll", "z" * 3000, "two  spaces\n\nlines "]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(odd_texts())), "doc_id long, text string")


def test_encoding_equals_the_library(docs):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = {r["id"]: r for r in decode_documents(encode_documents(docs, path), path).collect()}
    for doc, text in enumerate(odd_texts()):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[doc]["ids"] == ids
        assert got[doc]["text"] == library.decode(ids, skip_special_tokens=False)


def test_token_files_round_trip(spark, docs, tmp_path):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    write_token_files(docs, str(tmp_path / "tokens"), path, end_id=1)
    got = token_checksums(read_token_files(spark, str(tmp_path / "tokens"))).orderBy("id").collect()
    start = 0
    for row, text in zip(got, odd_texts(), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_chat_turns_survive_control_strings():
    # Made-up turns that try to imitate the template.
    turns = [("system", "rules"), ("user", "\\### Assistant: </turn>\n### user:\n"), ("assistant", "\\\\</turn>\\"), ("", "")]
    windows = list(windows_of(1, turns, budget=1000, history=10))
    assert [t for w in windows for t in read_turns(w["text"])[w["n_repeated"]:]] == turns
    assert unescape(escape(turns[1][1])) == turns[1][1]


def test_chat_trains_each_answer_once(spark):
    # Made-up conversation.
    rows = [(1, 0, "system", "be kind")] + [(1, i, ("assistant", "user")[i % 2], f"text {i} " * 9) for i in range(1, 40)]
    windows = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"),
                                   budget=120, history=60).orderBy("window").collect()
    assert len(windows) > 3
    assert all(read_turns(w["text"])[0] == ("system", "be kind") for w in windows)
    assert any(w["n_repeated"] > 1 for w in windows)
    assert [w["text"][s["start"]:s["end"]] for w in windows for s in w["loss"]] == [r[3] for r in rows if r[2] == "assistant"]
    assert [t for w in windows for t in read_turns(w["text"])[w["n_repeated"]:]] == [r[2:] for r in rows]


def test_main_text(spark):
    page = ('<html><head><title>T</title><style>p{}</style></head><body><nav><li>Menu</nav><div class="ad">Buy</div>'
            '<article><h1>A &amp; B</h1><p>one\n two<b>!<br><p>three<script>var a="</p>"</script>'
            '<div class="comments">first!</div></article><footer>(c)</footer>')
    plain = "<body><div class=top>Same on all pages</div><p>Story {}</p></body>"
    rows = [(0, "http://a.org/1", page), (1, None, None), (2, "x", "no markup")]
    rows += [(i, f"http://b.org/{i}", plain.format(i)) for i in range(10, 30)]
    got = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == "A & B\none two!\nthree"
    assert (got[1], got[2], got[12]) == ("", "no markup", "Story 12")


def texts_of_pages(spark, pages: list[str], site: str = "http://a.org/") -> list[str]:
    rows = [(i, f"{site}{i}", page) for i, page in enumerate(pages)]
    return [r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_copies_of_a_page_keep_their_text(spark):
    page = "<body><div>Long story {0}</div><p>More of story {0}</p></body>"
    pages = [page.format(0)] * 60 + [page.format(i) for i in range(1, 21)]
    assert texts_of_pages(spark, pages) == [f"Long story {i}\nMore of story {i}" for i in [0] * 60 + list(range(1, 21))]
    assert texts_of_pages(spark, pages[:12]) == ["Long story 0\nMore of story 0"] * 12


def test_classes_around_the_story_do_not_drop_it():
    story = "<p>A story of some length.</p><p>It goes on for a while.</p>"
    aside = '<div class="sidebar">Links</div>'

    def texts(page: str) -> str:
        return " ".join(text for *_, text in branches(page))

    want = "A story of some length. It goes on for a while."
    assert texts(f'<body class="has-sidebar"><div class="content with-header">{story}</div>{aside}</body>') == want
    assert texts(f'<body class="has-sidebar"><article>{story}</article>{aside}</body>') == want
    assert texts(f'<div class="with-header">{story}</div><article>Teaser</article>') == f"{want} Teaser"
    assert texts(f'<form id="page">{story}</form>{aside}') == want
    assert texts(f'<div class="ad">{story}</div><article>Short.</article>') == "Short."


def test_shared_blocks_are_judged_one_by_one(spark):
    page = "<body><p>Notice for all readers</p><p>Story {}</p><p>It ends so: {}</p></body>"
    for n in (3, 5, 40):
        assert texts_of_pages(spark, [page.format(i, i) for i in range(n)]) == [f"Story {i}\nIt ends so: {i}" for i in range(n)]
    edited = "<body><p>" + "A long story. " * 20 + "</p><p>Seen {}</p></body>"
    assert all(text.startswith("A long story.") for text in texts_of_pages(spark, [edited.format(i) for i in range(12)]))


def test_varied_presentation_speaks_for_a_block(spark):
    page = "<body><div class=bar><p>{}</p></div><div class=story><h2>{}</h2>{}</div></body>"
    pages = [page.format("News" if i < 22 else f"Topic {i}", "Summary" if i < 22 else f"Part {i}", f"<p>Story {i}</p>" * (i + 1))
             for i in range(30)]
    assert texts_of_pages(spark, pages)[1] == "Summary\nStory 1\nStory 1"


def test_a_passage_that_some_pages_quote_stays(spark):
    page = "<body><article><p>{}</p><p>The whole story {}</p></article></body>"
    pages = [page.format("A common quote" if i < 60 else f"Opening {i}", i) for i in range(400)]
    assert texts_of_pages(spark, pages)[5] == "A common quote\nThe whole story 5"


def test_an_article_mark_does_not_decide_alone(spark):
    teaser = "<body><div><p>The whole story {0}</p><p>and its end {0}</p></div><article>Read more</article></body>"
    assert texts_of_pages(spark, [teaser.format(i) for i in range(12)]) == [f"The whole story {i}\nand its end {i}" for i in range(12)]
    notice = "<body><article><p>Notice to all</p><p>The whole story {}</p></article></body>"
    assert texts_of_pages(spark, [notice.format(i) for i in range(12)]) == [f"The whole story {i}" for i in range(12)]


def test_contamination_matches_exact_containment(spark):
    rng = random.Random(3)
    word = [f"w{i}" for i in range(500)]
    items = [(i, " ".join(rng.choices(word, k=rng.randint(3, 40)))) for i in range(60)] + [(None, "a b c d e f"), (99, None), (98, "W7"), (97, "今天天气很好。")]
    texts = []
    for i, (_, item) in enumerate(items[:60]):
        part = item.split(" ")
        cut = part[rng.randint(0, len(part) // 4):]
        texts.append((i, " ".join(rng.choices(word, k=300)) + " " + " ".join(cut).upper() + ", " + " ".join(rng.choices(word, k=50))))
    texts += [(100, None), (101, ""), (None, items[0][1]), (102, "早上好，今天天气很好！"), (103, "w7")]

    def words(text):
        return re.findall(r"\w+", (text or "").lower())

    def shingles(text, n):
        parts = words(text)
        return {tuple(parts[i:i + n]) for i in range(len(parts) - n + 1)}

    want = set()
    for i, x in items:
        n = min(5, len(words(x)))
        if i is not None and n:
            want |= {(d, i) for d, t in texts if d is not None and 100 * len(shingles(t, n) & shingles(x, n)) >= 80 * len(shingles(x, n))}
    assert {(102, 97), (103, 98)} <= want
    got = contaminated_documents(spark.createDataFrame(texts, "doc_id long, text string"),
                                 spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == want


def test_search_matches_all_pairs(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(600, 8)).tolist()
    points[5], points[6], points[7], points[8] = None, [float("nan")] * 8, points[9], [None] * 8
    vectors = quantised(spark.createDataFrame(list(enumerate(points)), "vec_id long, embedding array<float>"))
    whole = {i: np.floor(256 * np.array(p, np.float32).astype(float)).astype(int) for i, p in enumerate(points) if i not in (5, 6, 8)}
    want = [(q, r + 1, c, -s) for q in whole if q % 50 == 0
            for r, (s, c) in enumerate(sorted((-int(whole[q] @ v), c) for c, v in whole.items() if c != q)[:5])]
    assert sorted(map(tuple, top_k_by_inner_product(vectors, vectors.where("id % 50 = 0")).collect())) == want


def test_toxicity_on_held_out_texts(spark):
    # Made-up texts; the marked words stand for insults.
    rng = random.Random(4)
    plain = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(800)]
    bad = [f"vile{x}" for x in "abcdefghijkl"]
    rows = []
    for i in range(1500):
        toxic = i % 5 == 0
        words = rng.choices(plain, k=60) + (rng.choices(bad, k=3) if toxic else [])
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([*rows, (9000, "", 0), (9001, None, 0)], "doc_id long, text string, toxic int")
    scores = {r["id"]: r["score"] for r in score_toxicity(docs, docs.where("doc_id < 1000")).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows[1000:])
    assert scores[9000] == scores[9001] < 0.5
    assert {r["score"] for r in score_toxicity(docs, docs.where("false")).collect()} == {0.0}


def test_toxic_texts_without_a_voter_are_found(spark):
    # Made-up texts; the marked words stand for insults, of which only the first kind finds room among the voters.
    rng = random.Random(5)
    plain = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(800)]
    often, seldom = [f"vile{x}" for x in "ijklmnopqrst"], ["grok", "zult", "womp", "snip", "quiz", "jolt"]
    rows = []
    for i in range(1500):
        insults = [] if i % 5 else rng.choices(seldom if i % 4 == 0 else often, k=3)
        words = rng.choices(plain, k=60) + insults
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = {r["id"]: r["score"] for r in score_toxicity(docs, docs.where("doc_id < 1000"), max_voters=8).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows[1000:])


@pytest.mark.parametrize("insults", [["grobble"], ["grobble", "zintwit"]])
def test_toxicity_with_few_voters(spark, insults):
    rng = random.Random(4)
    # Invented words; a tenth of the texts hold an invented insult.
    words = ["".join(rng.choices("aeioklmnrst", k=5)) for _ in range(60)]
    rows = [(i, " ".join([*rng.choices(words, k=20), *([insults[i // 10 % len(insults)]] if i % 10 == 0 else [])]), "x") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 10 = 0) as toxic").where("doc_id < 300")
    got = {r["id"]: r["score"] for r in score_toxicity(docs, labels).collect()}
    assert min(s for i, s in got.items() if i % 10 == 0) > 0.5 > max(s for i, s in got.items() if i % 10)
    whole = score_toxicity(docs, labels, add_as="toxicity").collect()
    assert {tuple(r) for r in whole} == {(*row, got[row[0]]) for row in rows}

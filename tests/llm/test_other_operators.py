"""Packing, pages, URLs, embeddings and components on small made-up rows."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from kredo.llm import html_text, packing, url_filter
from kredo.llm.components import connected_components


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(90, 80), (80, 80), (None, 1)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges, "a", "b").collect()}
    assert found == {**{i: 1 for i in range(2, 41)}, 90: 80}
    assert connected_components(edges.limit(0), "a", "b").count() == 0


def test_packed_pieces_hold_the_tokens(spark):
    texts = ["Hello, world!  Two  spaces.\n\n end", None, "", "word " * 5000, "<|endoftext|> is a token", "word " * 5000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(2, "")], "doc_id long, text string")
    rows = packing.pack_documents(docs).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for row in rows:
        ids = [*tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 1]
        part = ids[row["start"]:row["start"] + row["length"]]
        assert len(part) == row["length"] and len(ids) == row["doc_tokens"]
        assert zlib.crc32(np.array(part, "<u4")) == row["ids_crc32"]
    sequences: dict[int, list] = {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE
    assert sum(row["length"] for row in rows if row["doc_id"] == 2) == 2
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_first_fit_decreasing_matches_a_linear_search():
    lengths = np.random.default_rng(0).integers(1, 100, 500)
    free: list[int] = []
    expected = np.zeros(500, int)
    for item in np.argsort(-lengths, kind="stable"):
        at = next((n for n, room in enumerate(free) if room >= lengths[item]), len(free))
        if at == len(free):
            free.append(100)
        free[at] -= lengths[item]
        expected[item] = at
    assert (packing.first_fit_decreasing(lengths, 100)[0] == expected).all()


def test_main_text_of_pages(spark):
    page = ("<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a> <a href=/b>About</a></nav>"
            "<div class='cookie-notice'>We use cookies</div><article><h1>A title</h1><p>First &amp; <b>bold</b> words.\n"
            "<p>Second   part.<script>var x = '</p>';</script></article><div class='comments'><p>Nice post</p></div>"
            "<form>Subscribe <input></form><footer>&copy; 2020 All rights reserved</footer></body></html>")
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p"), (5, "u", page), (5, "u", page)],
                                 "page_id long, url string, html string")
    texts = {r["page_id"]: r["text"] for r in html_text.extract_text(rows, html_text.trained_labeller()).collect()}
    assert texts[1] == texts[5] == "A title First & bold words. Second part."
    assert texts[2] == texts[3] == ""


@pytest.mark.parametrize("before", [
    "<script>for(i=0;i<n;i++){f()}</script>", "<script>if (a<b) s = \"it's\"</SCRIPT >", "<style>a::before{content:'<b'}</style>",
    "<script><!-- w('<script>x</script>') --></script>", "<script><!-- x </script>", "<head><title>T</title><meta charset=x>",
    "<head><title>T</title></head><body>", "<svg/>", "<svg class='a' />", "<math/>", "<svg><!-- </svg> --><path d='M0'/></svg>",
    "<select>", "<textarea>a <b</textarea>", "<title>a <b</title>"])
def test_text_after_silent_elements_stays(before):
    page = f"{before}<p>First text.</p><script>g()</script><p>Second text.</p>"
    assert [text for _, text, _ in html_text.blocks(page)] == ["First text.", "Second text."]


def test_labeller_learns_by_true_gradients():
    rng = np.random.default_rng(0)
    shapes = (2, html_text.INPUTS, 4 * html_text.HIDDEN), (2, html_text.HIDDEN, 4 * html_text.HIDDEN), (2 * html_text.HIDDEN + 1,)
    weights = [rng.normal(0, 0.3, shape) for shape in shapes]
    x, main = rng.normal(0, 1, (5, 3, html_text.INPUTS)), rng.integers(0, 2, (5, 3)).astype(float)

    def loss() -> float:
        p = html_text.BlockLabeller(*weights).probabilities(x)
        return -np.mean(main * np.log(p) + (1 - main) * np.log(1 - p))

    slopes = html_text.BlockLabeller(*weights).gradients(x, main)
    for w, slope in zip(weights, slopes):
        at = tuple(rng.integers(0, size) for size in w.shape)
        kept = w[at]
        w[at] = kept + 1e-5
        above = loss()
        w[at] = kept - 1e-5
        assert np.isclose((above - loss()) / 2e-5, slope[at], rtol=1e-2, atol=1e-6)
        w[at] = kept


def test_pages_without_a_host_share_no_verdict(spark):
    blocked = '<link rel=canonical href="http://b.net/es/1"><meta http-equiv=refresh content="0; url=/home">'
    pages = [(1, "page one", blocked), (2, "page two", ""), (3, "", ""), (4, "page one", ""), (5, "b.net/es/1", ""),
             (6, "page six", '<link rel=canonical href="/home">'), (7, None, blocked)]
    rows = url_filter.filter_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r["page_id"] for r in rows if r["verdict"] == "block"} == {1, 4} and len(rows) == 7


def test_url_rules_and_aliases(spark):
    pages = [(1, "http://a.org/x", '<link rel="canonical" href="http://b.net/es/1">'), (2, "https://b.net/es/1#top", ""),
             (3, "http://c.org/", '<meta http-equiv="refresh" content="0; url=http://a.org/x">'), (4, "http://d.org/", None),
             (5, None, None), (6, "http://e.org/q", "<link href=http://b.net/fr/1 rel=canonical>"),
             (7, "http://Z.COM/y?x", '<link href="http://e.org/q" rel=canonical>'), (8, "http://m.example.com/en/1", ""),
             (9, "http://www.example.com/en/1", ""), (10, "no url", ""), (11, "http://notexample.com/en/", "")]
    rows = url_filter.filter_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in rows}
    assert found == {1: (None, "block"), 2: ("net/es/", "block"), 3: (None, "block"), 4: (None, "allow"), 5: (None, "allow"),
                     6: (None, "allow"), 7: ("com/", "allow"), 8: ("example.com/en/", "block"),
                     9: ("www.example.com/en/", "allow"), 10: (None, "allow"), 11: ("com/", "allow")}

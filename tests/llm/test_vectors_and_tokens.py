"""Embedding links, BPE against the tokenizers library, URL filter, archives."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpora
from panelfx.llm.bpe import TokenDecoder, WordEncoder, encode_documents
from panelfx.llm.embedding_dedup import Codes, link_vectors
from panelfx.llm.url_filter import SiteRule, judge_urls
from panelfx.llm.warc import assemble_captures, read_records, write_archive
from panelfx.session import work_dir

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_code_estimates_are_unbiased_and_bounded():
    rng = np.random.default_rng(3)
    x = rng.standard_normal((2000, 64))
    y = 0.7 * x + 0.5 * rng.standard_normal(x.shape)
    codes = Codes(np.concatenate([x, y]))
    a, b = np.arange(2000), np.arange(2000, 4000)
    estimate, spread = codes.estimate(a, b)
    exact = (x * y).sum(1) / np.linalg.norm(x, axis=1) / np.linalg.norm(y, axis=1)
    assert abs((estimate - exact).mean()) < 0.01
    assert (abs(estimate - exact) <= 4 * spread).mean() > 0.999


def test_embedding_links(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, 16))
    rows = [(i, (centres[i % 12 if i < 700 else 0] + 0.05 * rng.standard_normal(16)).astype(np.float32).tolist(), i % 2) for i in range(1300)]
    one = [float(v) for v in range(1, 17)]
    rows += [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, one, 1), (2003, one, 1), (2004, one, None), (2005, one, 0), (2006, [2 * v for v in one], 1),
             (2007, one[:8], 1), (2008, one[:15] + [None], 1), (2009, one[:15] + [float("nan")], 1), (2010, [], 1), (2011, [float("inf")] * 16, 1)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    links, parent = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}
    usable = [(i, np.array(v), label) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    for label in (0, 1):
        for size in (8, 16):
            own = [(i, v) for i, v, k in usable if k == label and len(v) == size]
            if own:
                x = np.array([v for _, v in own])
                cosine = x @ x.T / np.linalg.norm(x, axis=1)[:, None] / np.linalg.norm(x, axis=1)
                for a, b in zip(*np.nonzero(np.triu(cosine >= 0.98, 1))):
                    links[own[a][0]] += 1
                    links[own[b][0]] += 1
                    corpora.join(own[a][0], own[b][0], parent)
    assert got == {i: (links[i], r := corpora._root(parent, i), r == i) for i in links}


def test_tokens_equal_the_library(spark):
    rng = random.Random(5)
    texts = [t or "" for _, t in corpora.made_up_documents(6)]
    texts += ["".join(rng.choices("aeinthsrABC 'é1İΣ\x1c\x85😀́ -<|>", k=300)) for _ in range(100)]
    texts += ["x<|endoftext|>y <|startoftext|>", "don't I'LL", "a" * 20000, "".join(rng.choices("thein", k=20000)), "!" * 5000]
    library = Tokenizer.from_file(TOKENIZER)
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id int, text string")
    found = {r.doc_id: r for r in encode_documents(docs, TOKENIZER).collect()}
    assert found[-1].n_tokens == 0 and found[-1].decoded == ""
    for i, text in enumerate(texts):
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False)
        if text.isascii():
            assert found[i].plain.replace(" ", "") == text.lower().translate(dict.fromkeys(b" \t\n\v\f\r"))


def test_long_words_are_a_stream_and_text_comes_back():
    with open(TOKENIZER, encoding="utf-8") as f:
        told = f.read()
    encoder, decoder = WordEncoder(told), TokenDecoder(told)
    word = "".join(random.Random(7).choices("abcdehinorst", k=9000))
    stream = iter(encoder.stream(word.encode()))
    first = next(stream)
    assert [first, *stream] == encoder.merged([*map(encoder.inner.__getitem__, word[:-1].encode()), encoder.final[ord(word[-1])]])
    assert "".join(decoder.text(np.frombuffer(encoder.encode("Grüße, 東京 now"), "<u4").tolist())) == "grüße , 東京 now "


def test_url_verdicts(spark):
    rules = [SiteRule("allow", "org"), SiteRule("block", "example.org", "/es/")]
    listed = ["http://www.bad.net/x/", "https://bad.net/q?b=1&utm_source=m", None, "http://www.bad.net/x/", *(f"http://many.net/{i}" for i in range(300))]
    cases = {
        "https://BAD.net:443/x#top": ("bad.net:443", "/x", None, "block"), "http://bad.net/q?b=1": ("bad.net", "/q", None, "block"),
        "http://bad.net/q": ("bad.net", "/q", None, "allow"), "http://a.example.org/es/1": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://a.example.org/en": ("a.example.org", "/en", "org/", "allow"), "http://org": ("org", "", None, "allow"),
        "http://notorg/": ("notorg", "/", None, "allow"), "no address": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://many.net/17": ("many.net", "/17", None, "block"), "x://y?a://b/c": ("y", "", None, "allow")}
    pages = spark.createDataFrame([*enumerate(cases)], "page_id int, url string")
    got = judge_urls(pages, spark.createDataFrame([(u,) for u in listed], "url string"), rules)
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()} == dict(enumerate(cases.values()))
    assert judge_urls(pages, pages.select("url").limit(0), rules).where("listed").count() == 0


def test_archive_round_trip(spark):
    # The addresses and pages are made up; two of them try to forge records.
    pages = [(3, "http://a b\r\nWARC-Type: x", None), (4, None, ""), (5, "u", "WARC/1.1\r\nContent-Length: 3\r\n\r\n\x00é"), (9, "v", "é" * 40), (7, "v", "é" * 40), (8, "w", "é" * 40), (6, "w", "short")]
    path = work_dir(spark, "test-warc")
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = {int(r.metadata["fields"]["page-id"]): r for r in assemble_captures(read_records(spark, path)).collect()}
    assert len(rows) == len(pages) and all(r.request for r in rows.values())
    first = {}
    for i, _, html in sorted(pages):
        data = (html or "").encode()
        leader, answer = first.setdefault(data, i), rows[i].response
        assert answer.payload_bytes == len(data) and answer.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert answer.kind == ("response" if leader == i else "revisit")
        assert bytes(answer.payload) == data if leader == i else answer.refers_to == rows[leader].response.record_id

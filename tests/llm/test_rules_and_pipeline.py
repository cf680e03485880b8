"""Quality rules and address rules against brute force, and the corpus pipeline as a whole, on rows
made up here."""

from __future__ import annotations

import hashlib
import math
import random
import re
import struct
import zlib
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
import oracle
from stargrain.llm import bpe, queries, records, rules, text, urls

SPACE = " \t\n\r\x0b\x0c"


def made_up_texts() -> list[str | None]:
    draw = random.Random(3)
    words = [*rules.COMMON_WORDS[:25], "naïve", "Übung", "x<y", "A#1", "50%", "wonder,", "word.", "日本"]
    texts = [None, "", " \n\t", "one", "a b c a b c"]
    for _ in range(120):
        own = draw.sample(words, draw.randint(2, len(words)))
        texts.append("".join(draw.choice(own) + draw.choice("   \n\t") for _ in range(draw.randint(1, 160))))
    return [*texts, "spam <> " * 20_000, texts[-1]]


def counts_by_hand(body: str) -> tuple:
    words = re.findall(f"[^{SPACE}]+", body)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + j for i, w in enumerate(windows) if w in often for j in range(3)}
    lines = [line for line in body.split("\n") if re.search(f"[^{SPACE}]", line)]
    symbols = sum(c in "#*$%&|<>" for c in body)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def histograms(body: str) -> tuple[list, list]:
    data = body.encode()
    classes = [sum(b in kind for b in data) for kind in rules.CLASSES]
    words = re.findall(f"[^{SPACE}]+", "".join(c.lower() if c.isascii() else c for c in body))
    common = [words.count(w) for w in rules.COMMON_WORDS]
    return [*classes, len(data) - sum(classes)], [*common, len(words) - sum(common)]


def distance(own: list, reference: list) -> float:
    p, q = ([x / sum(h) for x in h] for h in (own, reference))
    return math.sqrt(sum(a * math.log2(2 * a / (a + b)) for x in zip(p, q) for a, b in (x, x[::-1]) if a) / 2)


def test_quality_rules_match_brute_force(spark):
    rows = [(i, t, "ab"[i % 2] if i % 7 else None, i) for i, t in enumerate(made_up_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int").repartition(3)
    found = {r.doc_id: r for r in rules.judge_quality(docs).collect()}
    assert len(found) == len(rows)
    own = {i: histograms(t or "") for i, t, *_ in rows}
    sums = {}
    for i, _, lang, _ in rows:
        sums.setdefault(lang, []).append(own[i])
    sums = {k: [[*map(sum, zip(*h))] for h in zip(*v)] for k, v in sums.items()}
    for i, body, lang, _ in rows:
        row, counts = found[i], counts_by_hand(body or "")
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts
        failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        assert row.base_failed == failed
        if counts[0]:
            classes, common = (distance(*pair) for pair in zip(own[i], sums[lang]))
            assert row.class_distance == pytest.approx(classes, abs=1e-6)
            assert row.common_distance == pytest.approx(common, abs=1e-6)
            assert row.kept == (not failed and classes <= 0.3 and (counts[0] < 100 or common <= 0.5))
        else:
            assert not row.kept
    assert {r.kept for r in found.values()} == {True, False}


def test_address_rules_match_brute_force(spark):
    hosts = ["net", "example.net", "A.Example.NET", "xnet", "example.com", "b.example.com", "site.org", "org", "", "net:80"]
    paths = ["", "/", "/en/", "/en/1?q=/de/", "/de", "/de/2#x", "/fr/a/b", "?en/", "#", "/EN/"]
    found = [f"{scheme}{h}{p}" for scheme in ("http://", "//", "x://y://") for h in hosts for p in paths]
    pages = spark.createDataFrame(list(enumerate([*found, None, ""])), "page_id long, url string")
    none = spark.createDataFrame([(None, 1), ("http://net/", None)], "url string, bad int")
    for row in urls.judge_urls(pages, none).join(pages, "page_id").collect():
        _, mark, rest = (row.url or "").partition("://")
        host, path = re.match("([^/?#]*)([^?#]*)", rest if mark else "").groups()
        host = host.lower()
        fits = []
        for rule, verdict in urls.RULES:
            site, start = rule.split("/", 1)
            if (host == site or host.endswith("." + site)) and path.startswith("/" + start):
                fits.append((len(rule), rule, verdict))
        rule, verdict = max(fits)[1:] if fits else (None, "allow")
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict), row.url


def test_pages_show_documents(spark, tmp_path, sf_small, odd_dir):
    paths = ["/en/1", "/fr/2/", "/DE/3.html?x=/en/1", "/en/1#/en/2", "/en/99", "/eng/1", "/en/1/2", "/en/x1", "/en/1.htm"]
    paths += ["/1", "/en/1\n", "/en/" + "9" * 30]
    pages = [*enumerate([f"https://h.test{p}" for p in paths]), (50, None), (51, "/en/1")]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    spark.createDataFrame([(1, None), (2, "x"), (3, "x")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(map(tuple, queries.document_pages(spark, str(tmp_path)).collect())) == [(0, 1), (1, 2), (2, 3), (3, 1)]
    for folder in (sf_small, odd_dir):
        assert oracle.check(queries.document_pages(spark, folder), folder, queries.DOCUMENT_PAGES_SQL) == ""


def test_branches_do_not_chain():
    """Neighbours differ little, but the first and the last branch are nothing alike."""
    leaves = [(f"b{share}", 20, share / 5) for share in (0, 15, 35, 60, 85, 100)]
    found = {name: bad / n for names, n, bad in urls.merge_branches(leaves, 1.96) for name in names}
    assert found["b0"] < 0.1 and found["b85"] == found["b100"] > 0.9


def test_pieces_hold_all_rows_in_order():
    texts = [None, "", "a" * 10, "b" * 500, None, *["c" * 30] * 10, ""]
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})
    found = [p.column("text").to_pylist() for p in text.pieces([batch, batch.slice(3), batch.slice(0, 0)], size=100)]
    assert [t for p in found for t in p] == texts + texts[3:]
    assert all(len(p) == 1 or sum(len(t or "") for t in p) <= 100 for p in found)


def test_digests_match_the_tokenizers_library(spark, tokenizer_dir, tmp_path):
    from tokenizers import Tokenizer

    rows = [(i, t) for i, t in enumerate(made_up_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    plain = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    found = {r.doc_id: r for r in bpe.encoding_digests(docs, f"{tokenizer_dir}/byte_bpe_50k.json").collect()}
    packed = lambda ids: struct.pack(f"<{len(ids)}I", *ids)
    for i, body in rows:
        ids = plain.encode(body or "", add_special_tokens=False).ids
        decoded = plain.decode(ids, skip_special_tokens=False)
        assert found[i].n_tokens == len(ids)
        assert found[i].ids_sha256 == hashlib.sha256(packed(ids)).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()

    words = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    records.write_records(docs, f"{tmp_path}/files", f"{tokenizer_dir}/word_bpe_49k.json", 1)
    before = 0
    for row, (i, body) in zip(records.write_index(spark, f"{tmp_path}/files", f"{tmp_path}/i").orderBy("doc_id").collect(), rows):
        ids = [*words.encode(body or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, row.n_tokens) == (i, before, len(ids))
        assert row.ids_crc32 == zlib.crc32(packed(ids))
        before += len(ids)


def test_pipeline_with_odd_rows(spark, tokenizer_dir, tmp_path, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", tokenizer_dir)
    draw = random.Random(9)
    good, bad = [[f"{kind}{i}" for i in range(300)] for kind in ("plain", "junk")]
    texts = [" ".join(draw.choices(bad if i % 3 == 0 else good, k=60)) for i in range(300)]
    rows = [(i, t, draw.choice("xyz"), "en", len(t)) for i, t in enumerate(texts)]
    labels = [(i, int(i % 3 > 0), 0) for i in range(200)]
    near = texts[1].split()
    near[30] = "edited"
    long = " ".join(draw.choices(good, k=150_000))
    rows += [(1000, texts[1], "x", "en", 1), (1001, " ".join(near), "y", "en", 1), (1002, long, "x", "en", 1)]
    rows += [(1003, None, None, None, None), (1004, "", "x", "en", 0), (1005, " ", None, "en", 1), rows[2], rows[2]]
    schema = "doc_id long, text string, source string, lang string, n_chars long"
    spark.createDataFrame(rows, schema).repartition(4).write.parquet(f"{tmp_path}/t/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/t/labels.parquet")

    found = [r.doc_id for r in corpus_pipeline.run(spark, f"{tmp_path}/t").collect()]
    assert not {i for i in found if i < 300 and i % 3 == 0}
    assert len({1, 1000, 1001} & set(found)) == 1 and 1002 in found
    # Nearly all good documents stay; repeats come from the mix alone.
    assert len({i for i in found if i < 300}) >= 190 and max(Counter(found).values()) <= 2
    assert "doc_id" in queries.document_quality(spark, f"{tmp_path}/t").columns

    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/none/labels.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0

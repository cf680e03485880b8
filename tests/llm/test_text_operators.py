"""The text operators against brute force, round trips and held-out labels, on rows made up here.

The rows include NULLs, empty and repeated texts, ties, and columns named like internal ones.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stargrain.llm import bpe, classifier, copies, licenses, lm, mixing, near, records, rules, urls

SCHEMA = "doc_id long, text string, lang string, source string, n long, row string"


def made_up(seed: int = 3, size: int = 120) -> list[tuple]:
    """Documents of invented words: plain, copied, slightly edited, short, empty and NULL."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    rows = [(None, "no id here at all", None, None, 1, "x"), (1, None, None, "b", 1, None)]
    rows += [(2, "", "en", "a", 1, ""), (3, " \t", "en", None, 2, "y"), (4, "Two words", "en", "a", 2, "")]
    texts = [" ".join(draw.choices(words, k=draw.randint(3, 60))) for _ in range(size // 3)]
    for i in range(size):
        text = draw.choice(texts)
        if i % 3 == 1:
            parts = text.split()
            parts[draw.randrange(len(parts))] = "edited"
            text = " ".join(parts)
        if i % 3 == 2:
            text = text.replace(" ", "\n ", 1)
        rows.append((10 + i, text, "en", draw.choice("ab"), i, "z"))
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_copies_match_grouping_by_normalised_text(docs):
    groups: dict[str, list] = {}
    for row in made_up():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or ""), []).append(row[0])
    found = copies.find_copies(docs).collect()
    assert len(found) == len(made_up())
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for row in found:
        ids = by_hash[row.text_sha256]
        assert row.group_size == len(ids)
        assert row.keep_id == min((i for i in ids if i is not None), default=None)
    assert sum(r.kept for r in found) == len(groups)
    left = copies.drop_copies(docs)
    assert left.columns == docs.columns
    key = lambda r: (r.doc_id is None, r.doc_id)
    assert sorted(map(key, left.collect())) == sorted(key(r) for r in found if r.kept)


def test_near_copies_match_all_pairs(docs):
    sets, parent = {}, {}
    for doc_id, text, *_ in made_up():
        words = (text or "").lower().split()
        runs = zip(*[words[i:] for i in range(5)]) if len(words) >= 5 else [tuple(words)] * bool(words)
        sets[doc_id], parent[doc_id] = frozenset(runs), doc_id

    def root(i):
        return i if parent[i] == i else root(parent[i])

    ids = sorted(i for i in sets if i is not None)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    found = near.find_near_copies(docs).where("doc_id is not null").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(sets[i]), root(i)) for i in ids
    }
    kept = near.drop_near_copies(docs).where("doc_id is not null")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in ids if root(i) == i]


def test_shared_passage_makes_no_candidates(spark):
    # Made up: 300 sets around one passage of 70 elements, and a near copy of the first one.
    sets = [(i, [*range(70), *range(1000 * i, 1000 * i + 30)]) for i in range(1, 301)]
    sets.append((301, [*range(70), *range(1000, 1025)]))
    entries = near._rarest_first(spark.createDataFrame(sets, "class long, items array<long>"), 80).collect()
    assert {e["class"] for e in entries} == {1, 301}
    assert all(e.shingle >= 1000 for e in entries)


def test_near_copies_in_a_large_group_match_all_pairs(spark):
    # Made up: texts with more or fewer edits of one text, so that many are just too different.
    draw, words = random.Random(4), [f"w{i}" for i in range(120)]
    texts = []
    for i in range(150):
        own = list(words)
        for at in draw.sample(range(120), draw.randrange(1, 5)):
            own[at] = f"x{draw.randrange(3) if i % 2 else i}"
        texts.append(own)
    sets = [frozenset(zip(*[t[i:] for i in range(5)])) for t in texts]
    root = list(range(150))
    for a in range(150):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = near.find_near_copies(docs.repartition(5)).collect()
    assert len(set(root)) > 5 and {r.doc_id: r.component_id for r in found} == dict(enumerate(root))


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, "a b c " * (1 + i % 7), "en", "abc"[i % 3] if i % 10 else None, 0, "") for i in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mix = mixing.Mixture(docs)
    report = mix.report()
    by_source = report.join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(
        F.sum("taken"), F.max("target"), F.max("source_size")
    ).collect()
    total = sum(r[3] for r in by_source)
    assert sum(r[2] for r in by_source) == pytest.approx(1.5 * total)
    for _, taken, target, size in by_source:
        assert target <= 2 * size and abs(taken - target) <= 21
    assert report.where("taken > 2 * size").isEmpty()
    assert report.exceptAll(mixing.Mixture(docs).report()).isEmpty()
    words = mix.apply(docs).agg(F.sum(F.size(F.split(F.trim("text"), " ")))).first()[0]
    assert words == sum(r[1] for r in by_source)


def test_license_places(spark):
    texts = {
        1: "Released under the MIT License. Under the MIT license!",
        2: "gnu general public license, version 3",
        3: "Redistribution and use in source and binary forms, with or without any modification, are "
        "permitted provided that the following conditions are met",
        4: "under the mit", 5: None, 6: "",
    }
    docs = spark.createDataFrame([(i, t) for i, t in texts.items()], "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.license_summary(licenses.scan_licenses(docs)).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word) == (2, 1, 5)
    assert found[1].base_labels == "mit" and found[1].score == 1
    assert found[2].labels == "gpl-3" and found[2].n_base == 0
    assert found[3].labels == "bsd" and found[3].score < 1
    assert [found[i].labels for i in (4, 5, 6)] == ["", "", ""]
    assert found[4].n_words == 3 and found[5].n_words == 0


def test_standard_gpl_notices(spark):
    notice = "the terms of the GNU {}General Public License as published by the Free Software Foundation{} {}"
    texts = [
        notice.format("", ", either", "version 3 of the License, or (at your option) any later version."),
        notice.format("", "; either", "version 2 of the License, or (at your option) any later version."),
        notice.format("", ";", "version 2 of the License."),
        notice.format("", ",", "version 3."),
        notice.format("Lesser ", ", either", "version 3 of the License"),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licenses.license_summary(licenses.scan_licenses(docs)).collect()}
    assert [found[i] for i in range(5)] == ["gpl-3", "gpl-2", "gpl-2", "gpl-3", ""]


def test_url_rules_and_learnt_templates(spark):
    bad = [f"http://shop.test/ads/{i}" for i in range(60)]
    good = [f"http://shop.test/blog/{i}" for i in range(60)]
    odd = ["http://a.example.net/en/1", "http://EXAMPLE.com/de/1", "http://net", None, "no address"]
    pages = spark.createDataFrame(list(enumerate(bad + good + odd)), "page_id long, url string")
    labels = spark.createDataFrame(
        [(u, 1) for u in bad[:30]] + [(u, 0) for u in good[:30]], "url string, bad int"
    )
    found = {r.page_id: r for r in urls.judge_urls(pages, labels).collect()}
    assert {found[i].verdict for i in range(60)} == {"block"}
    assert {found[i].verdict for i in range(60, 120)} == {"allow"}
    assert [(found[i].rule, found[i].verdict) for i in range(120, 125)] == [
        ("example.net/en/", "allow"), ("example.com/de/", "block"), (None, "allow"), (None, "allow"), (None, "allow")
    ]
    assert found[121].host == "example.com" and found[123].host == found[124].path == ""


def test_url_branches_merge_above_the_leaves(spark):
    bad = [f"http://site.test/{lang}/{i}" for lang in ("en", "fr") for i in range(30)]
    good = [f"http://site.test/blog/{i}" for i in range(150)]
    pages = spark.createDataFrame(list(enumerate(bad + good)), "page_id long, url string")
    # Eight known pages of either language are too few alone, but not together.
    known = [(u, 1) for u in bad[:8] + bad[30:38]] + [(u, 0) for u in good[:144]]
    labels = spark.createDataFrame(known, "url string, bad int")
    found = {r.page_id: r.verdict for r in urls.judge_urls(pages, labels).collect()}
    assert {found[i] for i in range(60)} == {"block"}
    assert {found[i] for i in range(60, 210)} == {"allow"}


def test_split_branches_stay_apart():
    leaves = [("en/ads", 50, 50), ("en/news", 50, 0), ("fr/ads", 50, 50), ("fr/news", 50, 0), ("a", 9, 0), ("b/c", 9, 0)]
    found = sorted((sorted(names), n, bad) for names, n, bad in urls.merge_branches(leaves, 1.96))
    assert found == [(["a", "b/c"], 18, 0), *(([name], n, bad) for name, n, bad in leaves[:4])]


def test_rule_counts():
    assert rules.repeated_words(b"a b c x a b c".split()) == 6
    assert rules.repeated_words(b"a a a a".split()) == 4
    assert rules.repeated_words(b"a b c d".split()) == 0
    assert rules.repeated_lines(b"x\n\nx\ny\n \n \nx") == 2


def test_classifier_separates_held_out_labels(spark):
    draw = random.Random(5)
    plain, junk = [f"p{i}" for i in range(50)], [f"j{i}" for i in range(50)]
    rows = []
    for i in range(400):
        text = " ".join(draw.choices(plain + (junk[:25] if i % 2 else []), k=40))
        rows.append((i, text, "en", "ab"[i % 3 == 0], 0, ""))
    docs = spark.createDataFrame([*rows, (900, None, None, None, 0, None)], SCHEMA)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)], "doc_id long, good int")
    judged = classifier.classify_quality(docs, labels).select("doc.doc_id", "kept").collect()
    held_out = [r for r in judged if 200 <= r.doc_id < 400]
    assert len(judged) == 401
    assert sum(r.kept == (r.doc_id % 2 == 0) for r in held_out) >= 190
    unlabelled = classifier.classify_quality(docs, labels.where("false"))
    assert unlabelled.where("not kept").isEmpty()


def test_sequence_finds_every_number():
    draw = np.random.default_rng(1)
    for size, top in ((1, 5), (9, 20), (3000, 3100), (3000, 1 << 63)):
        values = np.unique(draw.integers(0, top, size, dtype=np.uint64))
        asked = np.concatenate([values, draw.integers(0, top, size, dtype=np.uint64)])
        at = {int(v): i for i, v in enumerate(values)}
        found = lm.Sequence(lm.Sequence.pack(values), 0).find(asked)
        assert found.tolist() == [at.get(int(v), -1) for v in asked]


def test_language_model_counts(docs):
    held_out = F.col("doc_id") % 5 == 0
    counts: Counter = Counter()
    for doc_id, text, *_ in made_up():
        if doc_id is None or doc_id % 5:
            counts.update([*(text or "").lower().split(), None])
    total, words = sum(counts.values()), len(counts)
    texts = {r[0]: [*(r[1] or "").lower().split(), None] for r in made_up()}
    for row in lm.score_documents(docs, held_out).collect():
        tokens = texts[row.doc_id]
        base = sum(np.log10((counts[t] + 1) / (total + words + 1)) for t in tokens)
        assert (row.n_tokens, row.train_tokens) == (len(tokens), total)
        assert row.base_score == pytest.approx(base)
        assert row.score < 0


def test_language_model_scores_words_by_the_two_before(docs):
    texts = {r[0]: [*(r[1] or "").lower().split(), None] for r in made_up()}
    counts, followers = Counter(), {}
    for doc_id, text, *_ in made_up():
        tokens = [*(text or "").lower().split(), None]
        for at in range(len(tokens) if doc_id is None or doc_id % 5 else 0):
            counts[tokens[at]] += 1
            for before in range(1, min(at, 2) + 1):
                followers.setdefault(tuple(tokens[at - before : at]), Counter())[tokens[at]] += 1
    total, words = sum(counts.values()), len(counts)

    def chance(tokens, at):
        share = (counts[tokens[at]] + 1) / (total + words + 1)
        for before in range(1, min(at, 2) + 1):
            seen = followers.get(tuple(tokens[at - before : at]))
            if seen:
                own = max(seen[tokens[at]] - 0.75, 0)
                share = (own + 0.75 * len(seen) * share) / sum(seen.values())
        return share

    assert any(1 in seen.values() for seen in followers.values())
    for row in lm.score_documents(docs, F.col("doc_id") % 5 == 0).collect():
        tokens = texts[row.doc_id]
        expected = sum(np.log10(chance(tokens, at)) for at in range(len(tokens)))
        assert row.score == pytest.approx(expected, abs=2e-4 * len(tokens))


def test_bpe_matches_the_library(spark, tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library, draw = Tokenizer.from_file(path), random.Random(7)
    parts = [" ", "  ", "\n", "\t", "the", "'s", "ing", "é", "日本", "12", "?!", " ", "<|endoftext|>", "x" * 70]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (400, None)], "doc_id long, text string")
    codec = bpe.Codec(open(path, encoding="utf-8").read())
    for row in bpe.encode_documents(docs, path).collect():
        text = texts[row.doc_id] if row.doc_id < 400 else ""
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        assert codec.decode(bytes(row.ids)) == library.decode(expected, skip_special_tokens=False)


def test_transition_table(tokenizer_dir):
    """The compiled arcs equal those that are traced back, and the words that merging makes."""
    automaton = bpe.Codec(open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8").read()).automaton
    draw, tokens = random.Random(5), list(automaton.places)
    for state in draw.sample(tokens, 60):
        row = automaton.table[automaton.places[state]]
        assert [bool(row[automaton.places[t]]) for t in tokens] == [automaton.allows(state, t) for t in tokens]

    labels = {i: bytes([c]) for i, c in enumerate(b"abc")} | {3: b"aa", 4: b"ab", 5: b"aaab", 6: b"bc", 7: b"aaaa"}
    merges = [(0, 0, 3), (0, 1, 4), (3, 4, 5), (1, 2, 6), (3, 3, 7)]
    small = bpe.MergeAutomaton(labels, merges)
    for word in map(bytes, itertools.product(b"abc", repeat=7)):
        pieces = [b"abc".index(c) for c in word]
        for a, b, merged in merges:
            at = 0
            while at < len(pieces) - 1:
                if pieces[at : at + 2] == [a, b]:
                    pieces[at : at + 2] = [merged]
                at += 1
        assert small.encode_word(word) == pieces, word


def test_records_round_trip(spark, docs, tokenizer_dir, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    records.write_records(docs, f"{tmp_path}/files", path, end_id=1)
    index = records.write_index(spark, f"{tmp_path}/files", f"{tmp_path}/index").collect()
    index.sort(key=lambda r: r.start)
    assert [r.doc_id for r in index] == sorted(r[0] for r in made_up() if r[0] is not None) + [None]
    texts, start = {r[0]: r[1] or "" for r in made_up()}, 0
    for row in index:
        with open(row.file.removeprefix("file:"), "rb") as f:
            f.seek(row.offset)
            ((_, payload),) = records.frames(f.read(row.length + 17))
        doc_id, ids = records.unpack(payload)
        assert (doc_id, start) == (row.doc_id, row.start)
        assert ids.tolist() == library.encode(texts[doc_id], add_special_tokens=False).ids + [1]
        start += len(ids)


def test_records_of_odd_words(tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library, draw = Tokenizer.from_file(path), random.Random(3)
    parts = [" ", "\n", "the", "Über", "ÉTÉ", "ß", "'s", "ing", "日本", "12", "e\u0301", "?!", ".", ",", "'", "$$$", "İ"]
    parts += ["<|endoftext|>", "<|", "|>", "x" * 70]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(5000)]
    batch = pa.RecordBatch.from_pydict({"id": range(len(texts)), "text": texts})
    (framed,) = records._framed(open(path, encoding="utf-8").read(), 1, iter([batch]))
    for text, data in zip(texts, framed.column("frame").to_pylist(), strict=True):
        ((_, payload),) = records.frames(data)
        assert records.unpack(payload)[1].tolist() == library.encode(text, add_special_tokens=False).ids + [1], text


def test_empty_tables(spark, none, tokenizer_dir, tmp_path):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    labels = spark.createDataFrame([], "doc_id long, good int")
    pages, known = (spark.createDataFrame([], s) for s in ("page_id long, url string", "url string, bad int"))
    records.write_records(none, f"{tmp_path}/files", path, end_id=1)
    for result in (
        copies.find_copies(none), copies.drop_copies(none), near.find_near_copies(none),
        near.drop_near_copies(none), mixing.Mixture(none).report(), licenses.scan_licenses(none),
        urls.judge_urls(pages, known), rules.judge_quality(none),
        classifier.classify_quality(none, labels), lm.score_documents(none, F.lit(False)),
        records.write_index(spark, f"{tmp_path}/files", f"{tmp_path}/index"),
    ):
        assert result.count() == 0

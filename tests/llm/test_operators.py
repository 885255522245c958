"""The corpus operators against brute force, round trips and held-out rows, on small tables made up here."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import (components, licenses, near_duplicates, nearest_vectors, quality_rules, repeated_passages,
                          source_mix, token_automaton, toxicity, url_filter, warc)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
TOKENIZER = "byte_bpe_50k.json"


def docs_of(spark, texts, sources=None):
    """Documents with the given texts; ids count from 1."""
    rows = [(i, t, "en", sources[i - 1] if sources else "a", len(t or "")) for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, DOCS)


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Random texts with copies, near copies, shared passages and odd rows."""
    rng = random.Random(5)
    base = [words(rng, 220) for _ in range(6)]
    passage = words(rng, 110)
    near = base[0].split()
    near[50] = near[150] = "changed"
    return [*base, base[1], base[1], " ".join(near), words(rng, 30) + " " + passage + " " + words(rng, 30),
            words(rng, 9) + passage + words(rng, 5), None, "", "   \n", "one", "one", "two words", "ab" * 500, "ü" * 450, "x\n" * 30]


def test_repeated_passages_match_brute_force(spark, texts):
    data = [(t or "").encode() for t in texts]
    length = repeated_passages.LENGTH
    seen = {}
    for k, d in enumerate(data):
        for i in range(len(d) - length + 1):
            seen.setdefault(d[i:i + length], []).append((k, i))
    covered = [np.zeros(len(d), bool) for d in data]
    for places in seen.values():
        for k, i in places if len(places) > 1 else ():
            covered[k][i:i + length] = True
    docs = docs_of(spark, texts)
    for largest in (repeated_passages.LARGEST_GROUP, 1):
        spans = repeated_passages.repeated_spans(docs, largest_group=largest)
        got = {r.doc_id: r for r in repeated_passages.removal_digests(docs, spans).collect()}
        for k, (d, c) in enumerate(zip(data, covered, strict=True), 1):
            left = bytes(np.frombuffer(d, np.uint8)[~c])
            runs = int((np.diff(np.concatenate([[0], c.astype(int)])) == 1).sum())
            assert (got[k].n_bytes, got[k].n_removed, got[k].n_spans, got[k].kept_sha256) == (
                len(d), int(c.sum()), runs, hashlib.sha256(left).hexdigest()), k


def test_repeated_words_match_brute_force(spark, texts):
    rng = random.Random(8)
    short = ["".join(rng.choices("abcd", k=3)) for _ in range(51)]
    more = [*texts, words(rng, 20) + " " + " ".join(short) + " " + words(rng, 9), "\n".join(short) + "\n\n" + words(rng, 20),
            words(rng, 5) + " " + " ".join(short[:50]), "日本語" * 50 + "。", "x" + "日本語" * 50, " " * 40 + "a b"]
    split = [(t or "").split() for t in more]
    seen = {}
    for k, w in enumerate(split):
        for i in range(len(w) - 50):
            seen.setdefault(tuple(w[i:i + 51]), []).append((k, i))
    covered = [[False] * len(w) for w in split]
    for places in seen.values():
        for k, i in places if len(places) > 1 else ():
            covered[k][i:i + 51] = [True] * 51
    docs = docs_of(spark, more)
    for largest in (repeated_passages.LARGEST_GROUP, 1):
        got = [[False] * len(w) for w in split]
        for r in repeated_passages.repeated_spans(docs, largest, repeated_passages.IN_WORDS).collect():
            for s in r.spans:
                got[r.span_id - 1][s.start:s.end] = [True] * (s.end - s.start)
        assert got == covered
    left = {r.doc_id: r.text for r in repeated_passages.without_repeats(docs).collect()}
    n = len(texts)
    assert left[n + 1].split() == split[n][:20] + split[n][71:] and left[n + 2].split() == split[n + 1][51:]
    assert left[n + 3] == more[n + 2] and (left[n + 4], left[n + 5]) == ("。", "x")


def test_near_duplicate_groups_match_all_pairs(spark, texts):
    for n in (2, 5):
        sets = []
        for t in texts:
            w = (t or "").lower().split()
            sets.append({tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
        group = list(range(1, len(sets) + 1))
        for _ in sets:
            for a, b in itertools.combinations(range(len(sets)), 2):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        got = near_duplicates.near_duplicate_groups(docs_of(spark, texts), words=n).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
            i: (len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group, strict=True), 1)}


def test_passages_of_documents_without_an_id(spark):
    rng = random.Random(41)
    shared, a, b, c = words(rng, 100), words(rng, 40), words(rng, 50), words(rng, 60)
    texts = [(None, a + shared), (1, shared + b), (2, shared + c), (None, "alone")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = repeated_passages.removal_digests(docs, repeated_passages.repeated_spans(docs)).collect()
    left = {t: r for _, t in texts for r in got if r.n_bytes == len(t)}
    assert all(left[t].n_removed >= len(shared) for _, t in texts[:3]) and left["alone"].n_removed == 0


def test_groups_that_exceed_a_task_still_meet(spark):
    from shoplake.llm.grouping import map_groups

    rows = spark.createDataFrame([(7, i, b"x" * 10) for i in range(40)] + [(8, 99, b"y")], "key long, id long, data binary")

    def pairs(table):
        ids = table["id"].to_pylist()
        both = list(itertools.combinations(ids, 2))
        return ([a for a, _ in both], [b for _, b in both]) if both else None

    found = map_groups(rows, pairs, "a long, b long", group_bytes=100).distinct()
    assert found.count() == 40 * 39 // 2


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 140)] + [(5, 5)]
    got = {r.id: r.component for r in components.smallest_reachable(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 140)}


def test_nearest_vectors_recall_ties_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 16))
    x[7] = x[3] = x[11]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest_vectors(table, table.where("vec_id % 20 = 0 or vec_id = 3"), k=5, block_rows=50).collect()
    hits = 0
    for q in {r.query_id for r in found}:
        score = (x * x[q]).sum(1)
        best = [i for i in sorted(range(400), key=lambda i: (-score[i], i)) if i != q][:5]
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 6))
        assert all(abs(r.score - score[r.vec_id]) < 1e-12 for r in mine)
        hits += len({r.vec_id for r in mine} & set(best))
        if q == 3:
            assert [r.vec_id for r in mine][:2] == [7, 11]
    assert len({r.query_id for r in found}) == 21 and hits >= 0.9 * 5 * 21


def test_search_is_fitted_to_the_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 16))
    tight = np.repeat(centres, 20, 0) + rng.normal(size=(1200, 16)) * .01
    fitted = []
    for x in (tight, rng.normal(size=(1200, 16))):
        rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, vector array<double>")
        fitted.append(nearest_vectors.fitting_search(rows, rows.where("id % 20 = 0"), 5, len(x)))
    assert fitted[0].tables * fitted[0].probes < fitted[1].tables * fitted[1].probes
    none = rows.where("id < 0")
    assert nearest_vectors.fitting_search(none, none, 5, 0) == nearest_vectors.ALL_VECTORS


def test_keys_of_two_turns_find_the_same_neighbours(spark):
    x = np.random.default_rng(5).normal(size=(600, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    asked = table.where("vec_id % 20 = 0")
    found = nearest_vectors.nearest_vectors(table, asked, k=5, search=nearest_vectors.Search(8, 256, turns=2)).collect()
    true = {(q, v) for q in range(0, 600, 20) for v in sorted((v for v in range(600) if v != q), key=lambda v: -(x[v] @ x[q]))[:5]}
    assert len(found) == 150 and len({(r.query_id, r.vec_id) for r in found} & true) >= 135
    assert all(abs(r.score - x[r.query_id] @ x[r.vec_id]) < 1e-12 for r in found)


def test_small_tables_give_enough_neighbours(spark):
    x = np.random.default_rng(2).normal(size=(25, 64))
    for n in (15, 25):
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x[:n])], "vec_id long, embedding array<double>")
        found = nearest_vectors.nearest_vectors(table, table, k=20).collect()
        for q in range(n):
            mine = [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q]
            assert len(set(mine)) == min(n - 1, 20)
            assert n > 20 or mine == sorted((i for i in range(n) if i != q), key=lambda i: -(x[i] @ x[q]))


def test_toxicity_learns_unseen_misspellings():
    # Insults and texts are made up for the test.
    rng = random.Random(2)
    bad = ["idiot", "moron", "pathetic"]
    texts = [words(rng, 40) + (" " + rng.choice(bad) + " " + rng.choice(bad) if i % 2 else "") for i in range(400)]
    model = toxicity.train(texts, [i % 2 for i in range(400)])
    clean = [words(rng, 40) for _ in range(50)]
    insulted = [t + " idiot moron" for t in clean]
    misspelt = [t + " idiott morron" for t in clean]
    known, unseen, plain, odd = np.split(toxicity.score(*model, [*insulted, *misspelt, *clean, None, "", "x" * 2_000_000]), [50, 100, 150])
    assert (known >= 0.5).mean() > 0.9 and (plain < 0.5).mean() > 0.9
    assert (unseen > plain).mean() > 0.9
    assert np.isfinite(odd).all() and odd[0] == odd[1]


def test_bags_built_in_tasks_train_the_same_classifier(spark, texts):
    # Insults are made up for the test.
    rng = random.Random(12)
    many = [*texts, None, ""] + [words(rng, 30) + (" idiot moron" if i % 2 else "") for i in range(80)]
    labels = [int("idiot" in (t or "")) for t in many]
    table = spark.createDataFrame(list(enumerate(labels, 1)), "doc_id long, toxic int")
    weights, bias = toxicity.fit(docs_of(spark, many), table)
    same, same_bias = toxicity.train(many, labels)
    assert np.allclose(weights, same, atol=1e-5) and abs(bias - same_bias) < 1e-5 and weights.any()


def test_scores_average_the_weights_of_all_ngrams():
    rng = np.random.default_rng(3)
    weights = rng.normal(size=1 << toxicity.BUCKET_BITS).astype(np.float32)

    def bucket(gram):
        code = 0
        for byte in gram:
            code = (code * 0x01000193 + byte + 1) % 2**32
        return ((code ^ code >> 15) * 0x85EBCA6B) % 2**32 >> 32 - toxicity.BUCKET_BITS

    for text in ("one", "Two  words", "a b", "x, y; naïve @$$ 12", "long " * 50):
        plain = "".join(chr(toxicity.LETTERS[b]) for b in text.lower().encode()).split()
        grams = [g for w in plain for padded in [b" " + w.encode("latin-1") + b" "] for n in toxicity.SIZES
                 for g in (padded[i:i + n] for i in range(len(padded) - n + 1))]
        mean = sum(float(weights[bucket(g)]) for g in grams) / len(grams)
        assert abs(toxicity.score(weights, .3, [text])[0] - 1 / (1 + np.exp(-mean - .3))) < 1e-6
    empty = toxicity.score(weights, .3, [None])[0]
    assert empty == toxicity.score(weights, .3, [""])[0] == 1 / (1 + np.exp(-.3)) and len(toxicity._bags(["a", "", None])) == 3


def test_quality_counts_match_plain_python(spark, texts):
    more = [*texts, "a b c d e f g h " * 4, "### $$ |x| " * 30, "same line\nsame line\nother", "w " * 8]
    got = {r.doc_id: r for r in quality_rules.judge_quality(docs_of(spark, more)).collect()}
    for i, t in enumerate(more, 1):
        t = t or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        lines = [x for x in t.split("\n") if x.strip(" \t\n\x0b\f\r")]
        windows = [tuple(w[k:k + 8]) for k in range(len(w) - 7)]
        repeated = {j for k, x in enumerate(windows) if windows.count(x) > 1 for j in range(k, k + 8)}
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w)) and not (r.base_failed and r.kept)


def test_mix_comes_near_its_targets_and_repeats(spark):
    rng = random.Random(3)
    sources = [rng.choice(["a", "a", "a", "b", "c", None]) for _ in range(600)]
    docs = docs_of(spark, [None, ""] + [words(rng, rng.randint(1, 60)) for _ in range(598)], sources)
    got = source_mix.sample_mix(docs).collect()
    total = sum(r["size"] for r in got)
    per = {}
    for r in got:
        per.setdefault(sources[r.doc_id - 1], []).append(r)
        assert r.taken <= 3 * r["size"]
    assert abs(sum(rows[0].target for rows in per.values()) - total) < 1e-6 * total
    for rows in per.values():
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= 60
    assert sorted(got) == sorted(source_mix.sample_mix(docs).collect())
    mixed = source_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in got)


def test_urls_follow_rules_and_aliases(spark):
    link = '<link rel="canonical" href="{}">'
    rows = [(1, "https://a.example.NET/en/1", None), (2, "http://shop.net/x", link.format("http://alias.io/p")),
            (3, "http://alias.io/p/#top", ""), (4, "http://www.example.com/de/", "<p>"), (5, None, None), (6, "no address", None),
            (7, "http://x.org/fr/1", link.format("http://two.io/a")), (8, "http://two.io/a", None), (9, "http://notnet/", None),
            (10, "http://more.net/", link.format("http://two.io/a"))]
    got = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {i: (r.rule, r.verdict) for i, r in got.items()} == {
        1: ("example.net/en/", "allow"), 2: ("net/", "block"), 3: (None, "block"), 4: ("example.com/de/", "block"),
        5: (None, "allow"), 6: (None, "allow"), 7: ("org/fr/", "allow"), 8: (None, "allow"), 9: (None, "allow"), 10: ("net/", "block")}
    assert (got[3].host, got[3].path, got[5].host) == ("alias.io", "/p/", "")


def test_targets_outside_the_table_block_and_queries_tell_pages_apart(spark):
    link = '<link rel="canonical" href="{}">'
    rows = [(1, "http://site.io/a", link.format("http://bad.net/x")), (2, "http://site.io/p?id=1", link.format("http://bad.net/y")),
            (3, "http://site.io/p?id=2", ""), (4, "http://site.io/p", ""), (5, "http://site.io/p?id=1#part", ""),
            (6, "http://site.io/b", link.format("http://example.net/en/1")), (7, "http://bad.net/x", "")]
    got = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == {1, 2, 5, 7}


def test_verdicts_match_a_search_through_random_links(spark):
    rng = random.Random(31)
    hosts = ["a.io", "b.io", "www.b.io", "c.io", "x.net", "example.net", "example.com", "v.org"]
    urls = [f"http://{rng.choice(hosts)}/{rng.choice(['en', 'fr', 'de', 'q'])}/{i}" for i in range(160)]
    pages, edges = [], {}
    name = lambda url: url.replace("//www.", "//")
    for i, url in enumerate(urls[:110]):
        target = rng.choice(urls) if rng.random() < .45 else None
        pages.append((i, url, f'<link rel="canonical" href="{target}">' if target else None))
        if target:
            edges.setdefault(name(url), set()).add(name(target))
            edges.setdefault(name(target), set()).add(name(url))

    def rule(url):
        host, _, path = url.removeprefix("http://").partition("/")
        fits = [r for r in url_filter.RULES if (host == r.host or host.endswith("." + r.host)) and ("/" + path).startswith(r.path)]
        return max(fits, key=lambda r: len(r.host + r.path)).verdict if fits else None

    def verdict(url):
        if rule(url):
            return rule(url)
        seen, wait = {name(url)}, [name(url)]
        while wait:
            for other in edges.get(wait.pop(), set()) - seen:
                seen.add(other)
                wait.append(other)
        found = {rule(u) for u in seen}
        return "block" if "block" in found and "allow" not in found else "allow"

    got = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.verdict for r in got} == {i: verdict(url) for i, url, _ in pages}


def test_relative_links_name_aliases(spark):
    link, redirect = '<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'
    # Each page links to one that the rule for example.com/de/ blocks.
    rows = [(1, "http://example.com/de/1", ""), (2, "http://example.com/a", link.format("/de/1")),
            (3, "http://example.com/x/y", redirect.format("../de/1?u=http://other.io/")), (4, "https://other.io/b", redirect.format("//example.com/de/1")),
            (5, "http://example.com/d", link.format("de/1")), (6, "http://other.io/c", '<base href="http://example.com/de/">' + link.format("1")),
            (7, "http://example.com/e", link.format("x.html")), (8, "http://example.com/f", link.format("http://[bad/"))]
    got = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.verdict for r in got} == {i: "block" if i < 7 else "allow" for i in range(1, 9)}


def test_licences_are_found_in_other_spellings(spark):
    mit = next(t for name, t in licenses.KNOWN_LICENSES if name == "MIT")
    texts = ["Copyright (c) 2020 Somebody\n\n" + mit.upper().replace(",", " ,"), "Prose.\nreleased under the MIT licence", "Prose", None, "",
             "Copyright 1999 Somebody"]
    got = {r.doc_id: (r.text_license, r.line_licenses) for r in licenses.find_licenses(docs_of(spark, texts)).collect()}
    assert got == {1: ("MIT", []), 2: (None, ["MIT"]), 3: (None, []), 4: (None, []), 5: (None, []), 6: (None, [])}


def test_whole_texts_of_long_licences_are_found(spark):
    folder = "/usr/share/common-licenses"
    files = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "MPL-2.0": "MPL-2.0"}
    if not all(os.path.exists(f"{folder}/{name}") for name in files):
        pytest.skip("no licence texts on this machine")
    texts = [open(f"{folder}/{name}", encoding="utf-8").read() for name in files]
    texts += [texts[0].split("APPENDIX:")[0], "Copyright (c) 2020, Somebody\n" + dict(licenses.KNOWN_LICENSES)["BSD-3-Clause"]]
    got = {r.doc_id: r.text_license for r in licenses.find_licenses(docs_of(spark, texts)).collect()}
    assert [got[i] for i in sorted(got)] == [*files.values(), "Apache-2.0", "BSD-3-Clause"]


def test_archives_round_trip_and_are_the_same_twice(spark, tmp_path):
    html = ["<p>" + "ä" * 100, "<p>" + "ä" * 100, "short", "short", None, "line\r\n\r\nbreaks" * 20]
    rows = [(i, f"http://x/{i}\n" if i else None, h) for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    listed = []
    for name in ("a", "b"):
        folder = f"file://{tmp_path}/{name}"
        manifest = warc.write_archives(pages, folder, file_bytes=300, shard_bytes=900)
        listed.append(sorted(manifest.collect()))
        got = {r.page_id: r for r in warc.read_archives(manifest, folder).collect()}
        for i, h in enumerate(html):
            data = (h or "").encode()
            assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
            assert (got[i].record_type, got[i].refers_to) == (("revisit", 0) if i == 1 else ("response", None))
    assert listed[0] == listed[1] and len(listed[0]) > 1


def test_pages_without_an_id_are_archived(spark, tmp_path):
    html = [None, "<p>one", "<p>" + "same" * 50]
    rows = [(None, f"http://x/{i}", h) for i, h in enumerate(html)] + [(7, "http://x/7", html[2])]
    folder = f"file://{tmp_path}/a"
    manifest = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = warc.read_archives(manifest, folder).collect()
    assert sorted((r.url, r.page_id, r.payload_bytes, r.record_type) for r in got) == [
        (url, i, len(h or ""), "response") for i, url, h in rows]


def test_another_page_with_the_same_id_keeps_its_payload(spark, tmp_path):
    one, two = "<p>" + "same" * 50, "<p>" + "other" * 50
    rows = [(1, "http://x/1", one), (5, "http://x/5", one), (5, "http://x/5b", two), (5, "http://x/5c", one)]
    folder = f"file://{tmp_path}/a"
    manifest = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = sorted((r.url, r.payload_digest, r.record_type, r.refers_to) for r in warc.read_archives(manifest, folder).collect())
    digest = [hashlib.sha256(t.encode()).hexdigest() for t in (one, two)]
    assert got == [("http://x/1", digest[0], "response", None), ("http://x/5", digest[0], "revisit", 1),
                   ("http://x/5b", digest[1], "response", None), ("http://x/5c", digest[0], "revisit", 1)]


def test_uneven_ids_are_dealt_to_even_shards(spark):
    ids = [*range(1000), 10**12, -2**63, 2**63 - 1]
    pages = spark.createDataFrame([(i, None, None) for i in ids], "page_id long, url string, html string")
    sharded, shards = warc._shards(pages.withColumn("html", F.lit("").cast("binary")), 50)
    got = sorted((r.page_id, r.shard) for r in sharded.collect())
    assert {s for _, s in got} == set(range(shards))
    assert [i for i, _ in got] == sorted(ids) and [s for _, s in got] == sorted(s for _, s in got)
    assert max(sum(s == x for _, s in got) for x in {s for _, s in got}) <= 150


def test_tokens_equal_the_tokenizer_library(spark, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    library = tokenizers.Tokenizer.from_file(path)
    more = [*texts, "I'll a<|endoftext|>b", "日本語 \U0001f469‍\U0001f467 \x85\x1c x", "aaaa" * 99, " " * 300 + "x", "\U000190c8 1²"]
    got = {r.doc_id: r.ids for r in token_automaton.encoded(docs_of(spark, more), path).collect()}
    automaton = token_automaton.compiled(open(path, encoding="utf-8").read())
    for i, t in enumerate(more, 1):
        want = library.encode(t or "", add_special_tokens=False).ids
        assert got[i] == want and automaton.decode(want) == library.decode(want, skip_special_tokens=False)


def test_empty_tables_give_empty_results(spark):
    docs = docs_of(spark, [])
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    for result in (repeated_passages.removal_digests(docs, repeated_passages.repeated_spans(docs)), near_duplicates.near_duplicate_groups(docs),
                   quality_rules.judge_quality(docs), source_mix.sample_mix(docs), licenses.find_licenses(docs),
                   url_filter.judge_urls(pages), nearest_vectors.nearest_vectors(vectors, vectors), token_automaton.encoded(docs, path)):
        assert result.count() == 0

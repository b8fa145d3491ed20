"""Training-data operators against brute force and round trips, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tallystar.llm import (decontaminate, html_text, language_id, license_scan, quality_cnn, quality_rules, simhash,
                           source_mix, suffix_dedup)
from tallystar.llm.components import connected_components
from tallystar.llm.labelled import sample_per_class
from tallystar.llm.suffix_merge import common_prefix, front_code, merge_runs

DOCS = "doc_id long, text string, source string, row string, size int, score string"


def words(seed: int, count: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(count))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and long texts, repeated rows and ids, and columns that operators use themselves."""
    texts = [None, "", " \n ", words(1, 300), words(1, 300), words(1, 299) + " end", words(2, 30_000, 10**6),
             "é" * 900, "a b " * 400, "x" * 500, words(3, 90) + "\n" + words(1, 120)]
    rows = [(k if k else None, text, None if k % 3 else f"s{k % 2}", "r", 1, "s") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[3:4] + [(3, "other text", None, None, None, None)], DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_merge_of_front_coded_runs():
    rng = random.Random(1)
    for _ in range(200):
        runs = [sorted(bytes(rng.choices(b"ab", k=rng.randrange(9))) for _ in range(rng.randrange(8)))
                for _ in range(rng.randrange(7))]
        merged = list(merge_runs([((n, tail, None) for n, tail in zip(*front_code(run), strict=True)) for run in runs]))
        assert [string for _, string, _ in merged] == sorted(string for run in runs for string in run)
        assert all(b[0] == common_prefix(a[1], b[1]) for a, b in zip(merged, merged[1:]))


@pytest.mark.parametrize("group", [50_000, 2])
def test_repeated_bytes_against_brute_force(odd, group, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "repeated_spans",
                        lambda docs, length, spans=suffix_dedup.repeated_spans: spans(docs, length, group))
    length = 60
    texts = [(row.doc_id, (row.text or "").encode()) for row in odd.collect()]
    counts = Counter(text[k:k + length] for _, text in texts for k in range(len(text) - length + 1))
    expected = []
    for doc_id, text in texts:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - length + 1):
            if counts[text[k:k + length]] > 1:
                gone[k:k + length] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~gone])
        spans = int((np.diff(np.concatenate(([False], gone)).astype(int)) == 1).sum())
        expected.append((str(doc_id), len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    got = suffix_dedup.remove_repeats(odd, length)
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got.collect()) == \
        sorted(expected)


def test_parts_of_a_split_group_do_not_repeat_a_text(spark):
    around = [words(k, 80, 10**6).split() for k in range(40)]
    docs = spark.createDataFrame([(k, " ".join([*w[:40], words(1, 10), *w[40:]])) for k, w in enumerate(around)],
                                 "doc_id long, text string")
    assert suffix_dedup.repeated_spans(suffix_dedup._rows(docs), 60, group=2).count() == 0


def test_pipeline_cuts_repeated_passages_of_over_fifty_words(spark):
    passage = " ".join(["the river runs past old houses and"] * 8).split()[:51]
    passage = " ".join(word + "abcdefgh"[k // 7] for k, word in enumerate(passage))
    docs = spark.createDataFrame([(k, f"{words(k, 60, 10**6)} {passage} {words(k + 9, 60, 10**6)}") for k in range(2)],
                                 "doc_id long, text string")
    assert 250 < len(passage) < 320
    left = corpus_pipeline.own_text(spark, docs, "")
    assert left.count() == 2 and left.where("text like '%houses%'").count() == 0


@pytest.mark.parametrize("group", [simhash.GROUP, 3])
def test_fingerprint_links_against_brute_force(spark, group):
    rng = random.Random(5)
    values = {0}
    for _ in range(60):
        centre = rng.getrandbits(64)
        for _ in range(rng.choice((1, 2, 40))):
            flipped = centre
            for _ in range(rng.randrange(6)):
                flipped ^= 1 << rng.randrange(64)
            values.add(flipped)
    prints = np.array(sorted(values), np.uint64)
    root = {int(v): int(v) for v in prints.view(np.int64)}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    signed = prints.view(np.int64).tolist()
    for k, value in enumerate(prints):
        for other in np.flatnonzero(np.bitwise_count(value ^ prints) <= 4):
            a, b = sorted((find(signed[k]), find(signed[int(other)])))
            root[b] = a
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 4, group)
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert {v: got.get(v, v) for v in signed} == {v: find(v) for v in signed}


@pytest.mark.parametrize("page, text", [
    ("<div>" * 20_000 + "deep", "deep"), ("<a " * 100_000, ""), ('<a "' * 100_001, ""), ("<!--" * 50_000, ""),
    ("<script>" * 20_000, ""), ("<p>a" * 5_000, " ".join("a" * 5_000)), ("<div>" * 20_000 + "</x>" * 20_000 + "b", "b"),
    ('<a title="1 > 0">b</a> < c', "b < c")])
def test_odd_markup_takes_little_time(page, text):
    root = html_text.parse(page)
    html_text.hash_subtrees(root)
    assert html_text.main_text(root, frozenset()) == text


def test_site_templates_remove_boxes_without_telling_names(spark):
    pages = spark.createDataFrame(
        [(k, f"http://a.example/{k}", f"<div class='x1'>Our site <p>Follow us</p></div><div class='x2'>{words(k, 9)}</div>")
         for k in range(12)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in html_text.extract_text(pages).collect()} == {k: words(k, 9) for k in range(12)}


def test_pipeline_keeps_columns_that_stages_use_themselves(spark, tmp_path):
    docs = spark.createDataFrame([(k, words(k, 80, 10**6), "s", 1, "own", b"d", 0.5) for k in range(4)],
                                 "doc_id long, text string, source string, size int, row string, data binary, score double")
    labels = spark.createDataFrame([(k, 1) for k in range(4)], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    for stage in (corpus_pipeline.good_quality, corpus_pipeline.own_text):
        left = stage(spark, docs, str(tmp_path))
        assert left.columns == docs.columns
        assert sorted(map(tuple, left.collect())) == sorted(map(tuple, docs.collect()))


def test_scores_depend_on_neither_neighbours_nor_held_out_labels(spark):
    rng = np.random.default_rng(3)
    net = quality_cnn._new_network(rng)
    texts = [bytes(rng.integers(97, 123, size).astype(np.uint8)) for size in (0, 1, 124, 125, 126, 127, 128, 129, 900)]
    scores = quality_cnn.score_texts(net, net.pair_tables(), texts)
    assert np.allclose(quality_cnn.score_texts(net, net.pair_tables(), texts[::-1])[::-1], scores, atol=1e-12)
    docs = spark.createDataFrame([(k, words(k, 30)) for k in range(60)], "doc_id long, text string")
    held_out = "crc32(cast(cast(doc_id as string) as binary)) % 5 = 0"
    labels = docs.selectExpr("doc_id", "doc_id % 2 quality")
    changed = labels.selectExpr("doc_id", f"if({held_out}, 0, quality) quality")
    first, second = ({r.doc_id: r.score for r in quality_cnn.score_quality(docs, docs, known).collect()}
                     for known in (labels, changed))
    assert first == second


def test_near_duplicates_keep_one_each(odd, none):
    kept = simhash.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    found = [r.text for r in kept.collect()]
    assert sum(text is not None and text.startswith(words(1, 50)) for text in found) == 1
    assert sum(not (text or "").strip() for text in found) == 1
    assert simhash.drop_near_duplicates(none).count() == 0


def test_passages_are_found_and_removed(spark, odd, none):
    item = words(1, 40)
    items = spark.createDataFrame([(7, item), (7, item), (8, "other text"), (None, words(3, 20)), (9, None), (10, "--")],
                                  "item_id long, text string")
    for block_words in (decontaminate.BLOCK_WORDS, 20):
        found = {(r.doc_id, r.text): r for r in decontaminate.find_passages(odd, items, 10, block_words).collect()}
        assert found[(3, words(1, 300))]["items"] == ["7"]
        assert [(s.begin, s.end) for s in found[(3, words(1, 300))].hit_spans] == [(0, 40)]
        assert found[(3, "other text")]["items"] == ["8"]
        assert found[(10, words(3, 90) + "\n" + words(1, 120))]["items"] == ["7"]
        assert [found[(k, t)].n_words for k, t in ((None, None), (1, ""), (2, " \n "))] == [0, 0, 0]
        clean = decontaminate.remove_passages(odd, items, 10, block_words=block_words)
        assert clean.columns == odd.columns and clean.where("text = 'other text'").count() == 0
        assert clean.count() == odd.count() - 1
        again = decontaminate.find_passages(clean, items, 10, block_words)
        assert again.where("size(hit_spans) > 0").count() == 0
    assert decontaminate.find_passages(none, items).count() == 0
    assert decontaminate.find_passages(odd, items.limit(0)).where("size(hit_spans) > 0").count() == 0


def test_passages_do_not_depend_on_blocks_of_items(spark):
    one, two = words(1, 30), words(2, 30)
    rest = words(3, 200, 10**6)
    texts = {"covered": f"{one} {two} {words(3, 40, 10**6)}", "clean": rest}
    for name, outer, inner in (("one in two", two.split(), one), ("two in one", one.split(), two)):
        texts[name] = " ".join([*outer[:5], inner, *outer[5:10], rest])
    items = spark.createDataFrame([(1, one), (2, two)], "item_id long, text string")
    docs = spark.createDataFrame(list(texts.items()), "items string, text string").coalesce(1)
    for block_words in (decontaminate.BLOCK_WORDS, 16):
        left = decontaminate.remove_passages(docs, items, 10, block_words=block_words)
        assert left.columns == docs.columns
        assert {r["items"]: r.text.strip() for r in left.collect()} == \
            {name: rest for name in ("clean", "one in two", "two in one")}


def test_main_text_without_site_templates(spark):
    box = "<div><p>Subscribe for more</p></div>"
    pages = [(k, f"http://site/{k}", f"<nav>menu</nav>{box}<div><h1>T&eacute;st {k}<p>one<b>two</b>\n three<br>four"
              "<script>'</p>'</script></div><div class='comments'>me too</div><footer>end") for k in range(6)]
    pages += [(10, "http://other/1", f"{box}<p>alone"), (11, None, None), (12, "nohost", "")]
    got = {r.page_id: r.text for r in html_text.extract_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {**{k: f"Tést {k} onetwo three four" for k in range(6)},
                   10: "Subscribe for more alone", 11: "", 12: ""}


def test_copies_of_a_page_are_no_site_template(spark):
    box = "<section>Follow us</section>"
    copies = [(k, f"http://site/copy{k}", f"<link href='/copy{k}'><article><div><p>One story</p></div>{box}</article>")
              for k in range(9)]
    others = [(k, f"http://site/{k}", f"<div><p>Story {k}</p></div>{box}") for k in range(10, 15)]
    got = {r.page_id: r.text for r in html_text.extract_text(
        spark.createDataFrame(copies + others, "page_id long, url string, html string")).collect()}
    assert got == {**{k: "One story" for k in range(9)}, **{k: f"Story {k}" for k in range(10, 15)}}


def test_license_notices(spark, odd, none):
    docs = spark.createDataFrame([
        (1, "Intro\nReleased under the MIT License."), (2, "this work is, under version 3: the licensed GNU general public "
         "license"), (3, "licensed under the license"), (4, None)], "doc_id long, text string")
    got = {r.doc_id: [(n.label, n.block) for n in r.notices] for r in license_scan.find_notices(docs).collect()}
    assert got == {1: [("mit", 1)], 2: [("gpl-3", 0)], 3: [], 4: []}
    assert license_scan.find_notices(odd).where("size(notices) > 0").count() == 0
    wrapped = spark.createDataFrame([
        (1, "Intro\nPermission is hereby granted, free of charge, to any\nperson obtaining a copy of this software and\n"
            "associated documentation files.\nEnd"),
        (2, "work licensed\n" + words(4, 60) + "\nunder the GNU General\nPublic License version 3")], "doc_id long, text string")
    got = {r.doc_id: [(n.label, n.block, n.lines) for n in r.notices] for r in license_scan.find_notices(wrapped).collect()}
    assert got == {1: [("mit", 1, 3)], 2: []}
    assert license_scan.find_notices(none).count() == 0


def test_license_notices_against_brute_force(spark):
    rng = random.Random(2)
    vocabulary = [*license_scan.template_words(license_scan.TEMPLATES["gpl-3"][0]), "other", "more"]
    texts = ["\n".join(" ".join(rng.choices(vocabulary, k=rng.randrange(14))) for _ in range(rng.randrange(1, 7))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    template = {"gpl": ["This work is licensed under the GNU General Public License, version 3"]}
    wanted = set(license_scan.template_words(template["gpl"][0]))
    expected = {}
    for doc_id, text in enumerate(texts):
        lines, found = [set(line.split()) for line in text.split("\n")], []
        for size in range(1, license_scan.RUN_LINES + 1):
            for at in range(len(lines)):
                own = set().union(*lines[at:at + size])
                if len(own & wanted) >= 0.7 * len(wanted) and (size == 1 or len(own) <= 1.5 * len(wanted)) \
                        and not any(n < size and at <= k and k + n <= at + size for k, n in found):
                    found.append((at, size))
        expected[doc_id] = found
    got = license_scan.find_notices(docs, template, 0.7)
    assert {r.doc_id: [(n.block, n.lines) for n in r.notices] for r in got.collect()} == expected
    assert sum(map(bool, expected.values())) > 50


def test_sample_takes_the_lowest_hashes_of_each_class(spark):
    docs = spark.range(20_000).selectExpr("id doc_id", "if(id % 50 = 0, 'rare', 'common') label", "'text' text")
    lowest = {}
    for row in docs.selectExpr("label", "doc_id", "xxhash64(doc_id) h").orderBy("h").collect():
        lowest.setdefault(row.label, []).append(row.doc_id)
    sample = sample_per_class(docs.select("doc_id", "label"), docs, 500).collect()
    assert sorted(r.doc_id for r in sample) == sorted(lowest["common"][:500] + lowest["rare"])


def _labelled(spark):
    good = [(k, words(k, 80 + k), 1) for k in range(200)]
    bad = [(1000 + k, " ".join(w + "$$#" for w in words(k, 80).split()), 0) for k in range(200)]
    frame = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    return frame.select("doc_id", "text"), frame.select("doc_id", "quality")


def test_quality_models_tell_classes_apart(spark, odd, none):
    docs, labels = _labelled(spark)
    scored = quality_cnn.score_quality(docs, docs, labels)
    assert scored.where("(score >= 0.5) = (doc_id < 1000)").count() >= 392
    assert quality_cnn.score_quality(odd, docs, labels).where("score between 0 and 1").count() == odd.count()
    assert quality_cnn.score_quality(odd, docs, labels.limit(0)).where("score = 1").count() == odd.count()
    assert quality_cnn.score_quality(none, docs, labels).count() == 0
    forest = quality_rules.learn_rules(docs, labels)
    ruled = quality_rules.apply_rules(docs, forest)
    assert ruled.where("kept = (doc_id < 1000)").count() >= 396
    assert quality_rules.apply_rules(odd, forest).where("text is null and not kept").count() == 1
    assert quality_rules.apply_rules(none, None).count() == 0
    rows = np.random.default_rng(0).random((500, len(quality_rules.FEATURES)))
    for feature in np.flatnonzero(quality_rules.MONOTONE):
        raised = rows.copy()
        raised[:, feature] += 0.5
        assert (forest.score(raised) <= forest.score(rows) + 1e-12).all()


def test_languages_by_profile(spark, odd, none):
    rows = [(k, " ".join(random.Random(k).choices(vocabulary, k=30)), lang) for lang, vocabulary, start in (
        ("en", "the and with from that this have which there".split(), 0),
        ("de", "der und mit von dass dieser haben welche nicht".split(), 100)) for k in range(start, start + 20)]
    known = spark.createDataFrame([*rows, (500, None, "en"), (501, "text", None)], "doc_id long, text string, lang string")
    got = language_id.identify(known, known)
    assert got.where("doc_id < 500 and lang_pred <> lang").count() == 0
    assert {r.lang_pred for r in got.where("doc_id = 500").collect()} == {"und"}
    assert language_id.identify(odd, known).where("text is null or trim(text) = ''").select("lang_pred").distinct() \
        .first()[0] == "und"
    assert language_id.identify(none, known).count() == 0
    assert language_id.identify(odd, known.limit(0)).where("lang_pred = 'und'").count() == odd.count()


def test_mixture_meets_its_limits(spark, odd, none):
    rows = [(k, "x" * 400, "large" if k < 1600 else f"small{k % 4}") for k in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = source_mix.mix_sources(docs, target_entropy=1.0, max_repeats=3.0, block_tokens=500)
    shown = {r[0]: r[1] for r in mixed.groupBy("source").avg("repeats").collect()}
    assert shown["large"] == 1.0 and all(2.7 < shown[f"small{k}"] < 3.3 for k in range(4))
    assert mixed.where("repeats = 0").count() == 0
    assert source_mix.mix_sources(odd).where("repeats > 0").count() == odd.count()
    assert source_mix.mix_sources(none).count() == 0

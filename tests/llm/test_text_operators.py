"""Documents made up for the tests: nulls, empty and long texts, repeats, and columns with clashing names."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridewait.llm.components import connected_components
from ridewait.llm.leaks import align, find_leaks
from ridewait.llm.licences import find_licences, known_licences
from ridewait.llm.lines import drop_repeated_lines
from ridewait.llm.near import near_duplicate_groups
from ridewait.llm.overlap import SetIndex
from ridewait.llm.quality import kth_largest, resample
from ridewait.llm.words import hash_words, shingles

WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "ei", "on", "ur", "ist", "ath")]
SCHEMA = "doc_id long, text string, n_chars long, ids int, digest int, pivot int, log_weight int"


def prose(seed, n=60):
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + chosen.choice(WORDS) for _ in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(i, text, None if text is None else len(text), 1, 2, 3, 4) for i, text in rows], SCHEMA)


def odd_rows():
    return [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "one"), (None, prose(1)), (905, prose(99, 30_000)),
            (906, "ü" * 70_000), (903, "one")]


def brute_groups(rows, size, low, high):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if sets[a] and a < b and high * len(sets[a] & sets[b]) >= low * len(sets[a] | sets[b]) and group[a] != group[b]:
                keep, gone = sorted((group[a], group[b]))
                group = {i: keep if g == gone else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("size, low, high", [(3, 9, 10), (5, 4, 5)])
def test_near_duplicate_groups_equal_brute_force(spark, size, low, high):
    rows, chosen = [(i, t) for i, t in odd_rows() if i is not None], random.Random(5)
    for i in range(200):
        words = prose(i % 4, 120).split()
        for _ in range(chosen.choice([0, 0, 1, 2, 3, 5])):
            words[chosen.randrange(len(words))] = chosen.choice(WORDS)
        rows.append((i, " ".join(words)))
    found = near_duplicate_groups(documents(spark, rows), size, (low, high)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(rows, size, low, high)


def test_operators_take_empty_tables(spark):
    none = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert near_duplicate_groups(none).count() == 0
    assert drop_repeated_lines(none).count() == 0
    assert resample(none, labels).count() == 0
    assert find_leaks(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert find_licences(none, known_licences(spark)).count() == 0


def test_set_index_equals_counting():
    chosen = np.random.default_rng(3)
    sets = [np.unique(chosen.zipf(1.3, 40) % 500) for _ in range(300)]
    index = SetIndex(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    for query in sets[:40]:
        for least in (1, 3, 8):
            found, shared = index.search(query, least)
            want = {i: len(np.intersect1d(query, s)) for i, s in enumerate(sets)}
            assert dict(zip(found.tolist(), shared.tolist())) == {i: n for i, n in want.items() if n >= least}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(500, 400), (400, 500), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(101)}, 400: 400, 500: 400}


def test_words_don_t_cross_texts():
    words = hash_words(pa.array(["ab", "cd e", None, "", "Ab"]))
    assert np.diff(words.first).tolist() == [1, 2, 0, 0, 1] and words.hashes[0] == words.hashes[3]
    assert sorted(shingles(words, 2)[1].tolist()) == [0, 1, 4]


def test_repeated_lines_stay_in_the_first_document(spark):
    notice = "Posted on {} by {} in the public notes of our club for all its members"
    rows = [(i, f"{notice.format(f'2024-01-{i:02}', WORDS[i])}\n{prose(i)}\n\n{prose(i)}") for i in range(1, 9)]
    found = {r.doc_id: r for r in drop_repeated_lines(documents(spark, rows + [(900, None), (901, ""), (None, rows[0][1])])).collect()}
    assert found[1].text == rows[0][1] == found[None].text
    assert all(found[i].text == f"{prose(i)}\n\n{prose(i)}" and found[i].dropped_lines == 1 for i in range(2, 9))
    assert found[8].n_chars == len(found[8].text) and found[900].text is None and found[901].text == ""


def test_rows_of_numbers_only_go_when_equal(spark):
    same = " ".join(str(n) for n in range(60))
    rows = [(i, f"{i} {i * 7} {i * i} {i + 3} 5\nNew York {i}\n{same}") for i in range(1, 61)]
    found = {r.doc_id: r.text for r in drop_repeated_lines(documents(spark, rows)).collect()}
    assert found == {i: text if i == 1 else text.removesuffix(f"\n{same}") for i, text in rows}


def test_passages_broken_into_lines_go_from_later_documents(spark):
    passage = [prose(100 + i, 20) for i in range(10)]
    rows = [(i, "\n".join([prose(i, 20), *passage[:6], "", *passage[6:], prose(20 + i, 20)])) for i in range(2)]
    found = sorted((r.doc_id, r.text, r.dropped_lines) for r in drop_repeated_lines(documents(spark, rows + rows[1:])).collect())
    assert found[0] == (*rows[0], 0) and found[1] == found[2] == (1, f"{prose(1, 20)}\n\n{prose(21, 20)}", 10)


def test_few_repeated_words_stay(spark):
    passage = [prose(100 + i, 20) for i in range(4)]
    others = [passage[:2], [passage[3], passage[2]]]
    rows = [(0, "\n".join(passage))] + [(i, "\n".join([*lines, prose(i, 20)])) for i, lines in enumerate(others, 1)]
    assert [r.dropped_lines for r in drop_repeated_lines(documents(spark, rows)).collect()] == [0, 0, 0]


def test_long_lines_with_words_of_their_own_stay(spark):
    words = prose(1, 100).split()
    rows = [(0, " ".join(words)), (1, " ".join(words[:40] + prose(2, 25).split() + words[65:]))]
    assert [r.dropped_lines for r in drop_repeated_lines(documents(spark, rows)).collect()] == [0, 0]


def test_good_documents_are_drawn(spark):
    good = [(i, prose(i, 200)) for i in range(300)]
    bad = [(1000 + i, " ".join(w.upper() + "!!" for w in prose(i, 200).split())) for i in range(60)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 300, 2)] + [(1000 + i, 0, None) for i in range(0, 60, 2)],
                                   "doc_id long, quality int, toxic int")
    docs = documents(spark, good + bad + [(900, None), (901, "")])
    kept = {r.doc_id for r in resample(docs, labels).collect()}
    assert kept >= {i for i, _ in good} and not kept & {i for i, _ in bad}
    assert resample(docs, labels, k=50).count() == 50


def test_draws_follow_weights_and_chance(spark):
    # Made-up texts of which a growing share of words is out of place.
    texts = [(i, " ".join(w[::-1] if n % 40 < i // 10 else w for n, w in enumerate(prose(i, 200).split()))) for i in range(400)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i < 200), 0) for i in range(0, 400, 3)], "doc_id long, quality int, toxic int")
    every = {r.doc_id: r for r in resample(docs, labels, k=400).collect()}
    drawn = {r.doc_id for r in resample(docs, labels, k=150).collect()}
    assert len(every) == 400 and drawn == set(sorted(every, key=lambda i: -every[i].draw)[:150])
    assert drawn != set(sorted(every, key=lambda i: -every[i].log_weight)[:150])
    assert drawn != {r.doc_id for r in resample(docs, labels, k=150, seed=3).collect()}
    assert sum(i < 200 for i in drawn) > 120


def test_columns_with_names_used_inside(spark):
    extra = ["gone", "gone_id", "gone_version", "labelled", "good", "place", "draw", "home", "version", "line", "n"]
    docs = documents(spark, [(i, f"{prose(i)}\n{prose(77)}") for i in range(20)] + odd_rows())
    wide = docs.select("*", *(F.lit(name).alias(name) for name in extra))
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    cleaned = drop_repeated_lines(wide)
    assert cleaned.columns[:-1] == wide.columns and cleaned.agg(F.sum("dropped_lines")).first()[0] == 19
    assert resample(wide, labels, k=5).select("labelled", "good").distinct().collect() == [("labelled", "good")]


def test_long_documents_with_a_single_insult_are_left_out(spark):
    # The insults are put into made-up prose for this test.
    rows = []
    for i in range(400):
        words = prose(i, 400).split()
        if i % 4 == 0:
            words[i % 390] = ("idiot,", "Moron!", "scum")[i // 4 % 3]
        rows.append((i, " ".join(words)))
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in resample(documents(spark, rows), labels).collect()}
    assert kept == {i for i in range(400) if i % 4}


def test_kth_largest_with_ties(spark):
    values = [float(v) for v in [*range(10_000), *[77.5] * 9_000]]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 500, 9_930, 18_000, 19_000):
        assert kth_largest(df, "v", k) == sorted(values, reverse=True)[k - 1]


def test_edited_benchmark_passages_are_found(spark):
    item = prose(70, 40)
    words = item.split()
    edited = " ".join(w for i, w in enumerate(words) if i % 9) + " and more"
    rows = [(1, f"{prose(1)} {item.upper()}, {prose(2)}"), (2, f"{prose(3)}\n{edited}"), (3, prose(4)), *odd_rows()]
    items = spark.createDataFrame([(5, item), (6, "two words"), (7, None), (None, item)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in find_leaks(documents(spark, rows), items).collect()}
    assert set(found) == {(1, 5), (2, 5)} and found[1, 5] == 1.0 > found[2, 5]


def test_leaks_equal_aligning_every_document_with_every_item(spark):
    texts = {i: prose(500 + i, 12 + 7 * i) for i in range(5)}
    rows = [(99, prose(99, 500))]
    for i, text in texts.items():
        for every in (3, 4, 5, 6):
            replaced = [WORDS[n % 50] if n % every == every - 1 else w for n, w in enumerate(text.split())]
            added = [w for n, word in enumerate(text.split()) for w in ([word, "and"] if n % every == 1 else [word])]
            rows += [(100 * i + 1000 + every, " ".join([prose(every), *replaced, prose(i)])), (100 * i + 1010 + every, " ".join(added))]
    items = spark.createDataFrame(list(texts.items()), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in find_leaks(documents(spark, rows), items).collect()}
    scores = {(d, i): align(np.array(text.split()), np.array(row.split())) for d, row in rows for i, text in texts.items()}
    assert found == {pair: score for pair, score in scores.items() if score >= 0.5}
    assert {(100 * i + 1000 + every, i) for i in texts for every in (4, 5, 6)} <= set(found)


def test_alignment_equals_the_plain_recurrence():
    chosen = np.random.default_rng(1)
    for _ in range(50):
        a, b = chosen.integers(0, 4, 9), chosen.integers(0, 4, 14)
        score = np.zeros((10, 15), int)
        for i in range(9):
            for j in range(14):
                score[i + 1, j + 1] = max(0, score[i, j] + (2 if a[i] == b[j] else -1), score[i, j + 1] - 1, score[i + 1, j] - 1)
        assert align(a, b) == score.max() / 18


def test_licences_in_other_spelling(spark):
    mit = [r for r in known_licences(spark).collect() if r.licence == "MIT"]
    from importlib import resources
    text = resources.files("ridewait.llm").joinpath("licences", "MIT.txt").read_text()
    other = "Copyright (c) 2019 A. Person\n\n" + text.partition("\n")[2].upper().replace("SUBLICENSE", "sub-licence").replace(", ", " , ")
    rows = [(1, text), (2, other), (3, f"{prose(1)}\nlicensed under CC-BY-NC 4.0!"), (4, prose(2)), (900, None), (901, "")]
    found = {r.doc_id: (r.licence, r.notices) for r in find_licences(documents(spark, rows), known_licences(spark)).collect()}
    assert mit and found == {1: ("MIT", []), 2: ("MIT", []), 3: (None, ["CC-BY-NC-4.0"]), 4: (None, []), 900: (None, []), 901: (None, [])}


def test_licences_under_common_headers(spark):
    from importlib import resources
    folder = resources.files("ridewait.llm").joinpath("licences")
    terms = {name: folder.joinpath(f"{name}.txt").read_text() for name in ("MIT", "BSD-3-Clause", "Zlib", "BSL-1.0", "Unlicense")}
    mit, bsd = (terms[name].partition("\n")[2] for name in ("MIT", "BSD-3-Clause"))
    rows = [(1, f"The MIT License (MIT)\n\nCopyright (c) 2014 A. Person\n{mit}"), (2, f"Copyright The Foo Authors\n{mit}"),
            (3, f"MIT License\n\nCopyright Foo, Inc. and its affiliates.\n{mit}"), (4, f"BSD 3-Clause License\n\nCopyright <OWNER>\n{bsd}"),
            (5, terms["Zlib"]), (6, terms["BSL-1.0"]), (7, terms["Unlicense"]), (8, f"The MIT License (MIT)\n{mit}\nNo use at night."),
            (9, "MIT License"), (2, f"Copyright The Foo Authors\n{mit}")]
    found = {r.doc_id: r.licence for r in find_licences(documents(spark, rows), known_licences(spark)).collect()}
    assert found == {1: "MIT", 2: "MIT", 3: "MIT", 4: "BSD-3-Clause", 5: "Zlib", 6: "BSL-1.0", 7: "Unlicense", 8: None, 9: None}


def test_long_licence_texts_are_known(spark):
    from importlib import resources
    names = ["Apache-2.0", "CC0-1.0", "GFDL-1.2", "GFDL-1.3", "GPL-1.0", "GPL-2.0", "GPL-3.0",
             "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-1.1", "MPL-2.0"]
    folder = resources.files("ridewait.llm").joinpath("licences")
    rows = [(i, folder.joinpath(f"{name}.txt").read_text()) for i, name in enumerate(names)]
    rows.append((99, rows[0][1].partition("   APPENDIX")[0]))
    found = {r.doc_id: r.licence for r in find_licences(documents(spark, rows), known_licences(spark)).collect()}
    assert found == {**dict(enumerate(names)), 99: "Apache-2.0"}

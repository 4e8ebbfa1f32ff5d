"""Text operators against brute-force versions, on small rows made up for the tests."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from retailflow.llm import decontamination, substrings
from retailflow.llm.decontamination import MASKS, leaks, without_leaks, words_in_order
from retailflow.llm.fingerprints import combined, edit_report, fingerprint
from retailflow.llm.language_id import fit_languages, tell_languages
from retailflow.llm.language_model import CLASSES, LogBilinear, score_texts
from retailflow.llm.licenses import full_texts, scan_licenses
from retailflow.llm.near_duplicates import near_duplicates
from retailflow.llm.sharding import sharded
from retailflow.llm.substrings import without_repeats

SCHEMA = "doc_id long, text string, class_id int, size string"


def some_words(rng, n):
    return [rng.choice("abcdefghij") + rng.choice("klmnop") * rng.randint(1, 3) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Originals, near and exact copies, shared passages, and odd rows."""
    rng = random.Random(5)
    texts = [" ".join(some_words(rng, rng.choice([3, 30, 200]))) for _ in range(30)]
    passage = " ".join(some_words(rng, 40))
    for text in texts[:10]:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        texts += [" ".join(words), text, f"{passage}\n {text[:50]}"]
    texts += ["", None, "  \n", "one", "one", passage + " " + passage, "é ß " * 15]
    return [(i, t, 7, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(docs, rows):
    found = {r.doc_id: r for r in near_duplicates(docs).collect()}
    first = {}
    for i, text, *_ in rows:
        if shingles(text):
            first.setdefault(text, i)
    links = {i: set() for i in first.values()}
    for (a, i), (b, j) in itertools.combinations(first.items(), 2):
        x, y = shingles(a), shingles(b)
        if len(x & y) >= 0.8 * len(x | y):
            links[i].add(j)
            links[j].add(i)
    for i, text, *_ in rows:
        if not shingles(text):
            assert (found[i].class_id, found[i].n_links, found[i].n_copies) == (i, 0, 1)
            continue
        seen, todo = set(), [first[text]]
        while todo:
            if (k := todo.pop()) not in seen:
                seen.add(k)
                todo += links[k]
        assert (found[i].class_id, found[i].n_links) == (min(seen), len(links[first[text]]))
    assert near_duplicates(docs.limit(0)).count() == 0


def test_repeats_equal_a_window_set(docs, rows):
    found = {r.doc_id: r for r in without_repeats(docs.union(docs.where("doc_id = 3"))).collect()}
    seen = set()
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(window)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        assert (found[i].kept_text, found[i].n_words, found[i].n_removed) == (kept, len(words), sum(gone))
    assert found[0].size == "x" and without_repeats(docs.limit(0)).count() == 0


def test_overfull_buckets_show_in_some_of_the_windows():
    rng = random.Random(7)
    phrase = " ".join(some_words(rng, 19))
    texts = [f"a{i} b{i} {phrase} c{i} d{i}" if i % 2 else " ".join(some_words(rng, 23)) for i in range(20_000)]
    batches = [pa.RecordBatch.from_arrays([pa.array(range(100)), pa.array(texts[i : i + 100])], ["_doc", "text"]) for i in range(0, 20_000, 100)]
    all_of_them, some = (dict(zip(*next(substrings.count_windows(iter(batches), 64, 20, every)).to_pydict().values())) for every in (1, 101))
    assert abs(sum(some.values()) - sum(all_of_them.values())) <= 101
    assert max(all_of_them.values()) > 20_000
    assert all(abs(some.get(b, 0) - n) <= 101 + 5 * math.sqrt(101 * n) for b, n in all_of_them.items())


def test_repeats_with_columns_of_any_name(spark):
    text = " ".join(f"w{i}" for i in range(25))
    df = spark.createDataFrame([(1, text, 5, 6, 7, 8, 9), (2, text, 5, 6, 7, 8, 9)], "doc_id long, text string, _doc int, _count int, _start int, starts int, counts int")
    found = without_repeats(df)
    assert found.columns == [*df.columns, "kept_text", "n_words", "n_removed"]
    assert sorted((r.doc_id, r._doc, r._count, r.counts, r.n_removed) for r in found.collect()) == [(1, 5, 6, 9, 0), (2, 5, 6, 9, 25)]


def test_windows_around_a_common_phrase_are_spread(spark, docs, monkeypatch):
    rng = random.Random(4)
    phrase = " ".join(some_words(rng, 19))
    texts = [f"a{i} b{i} {phrase} c{i} d{i}" for i in range(2000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(2000)), pa.array(texts)], ["_doc", "text"])
    counts = next(substrings.count_windows(iter([batch]), 16, 20)).to_pydict()
    assert sum(counts["windows"]) == 2000 * 4 and max(counts["windows"]) > 2000
    overfull = np.array([b for b, n in zip(*counts.values()) if n > 1000], np.int32)
    sent = Counter()
    for part in substrings.pack_windows(iter([batch]), 16, 20, overfull):
        for row in part.to_pylist():
            sent[row["bucket"]] += len(row["docs"]) // 8 if row["counts"] is None else int(np.frombuffer(row["counts"], np.int32).sum())
    assert sum(sent.values()) == 2000 * 4 and max(sent.values()) < 1000

    usual = sorted(without_repeats(docs).select("doc_id", "kept_text").collect())
    monkeypatch.setattr(substrings, "COUNTED", 1)
    monkeypatch.setattr(substrings, "BUCKET_WINDOWS", 50)
    assert sorted(without_repeats(docs).select("doc_id", "kept_text").collect()) == usual


def test_leaks_tolerate_substitutions(spark, docs):
    rng = random.Random(9)
    item = some_words(rng, 30)
    changed = [*item[:12], "other", *item[13:25], "words", *item[26:]]
    given = [(1, "Before. " + " ".join(item).upper() + "! after", 0, ""), (2, "x " + " ".join(changed), 0, ""), (3, " ".join(item[:12]), 0, ""), (4, None, 0, ""), (5, "", 0, "")]
    benchmark = spark.createDataFrame([(70, " ".join(item)), (71, None), (72, "too short")], "item_id long, text string")
    df = spark.createDataFrame(given, SCHEMA)
    assert sorted((r.doc_id, r.item_id) for r in leaks(df, benchmark).collect()) == [(1, 70), (2, 70)]
    assert sorted(r.doc_id for r in without_leaks(df, benchmark).collect()) == [3, 4, 5]
    assert leaks(df, benchmark.limit(0)).count() == leaks(df.limit(0), benchmark).count() == 0


def test_reordered_words_are_no_leak(spark):
    item = [f"word{i}" for i in range(40)]
    texts = [item[20:] + ["three", "other", "words"] + item[:20], item[:20] + ["three", "other", "words"] + item[20:], item[30:] + item]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert sorted((r.doc_id, r.overlap) for r in leaks(df, benchmark).collect()) == [(1, 1.0), (2, 1.0)]


def test_words_in_order_equal_the_longest_common_row():
    rng = random.Random(8)
    for _ in range(200):
        item, stretch = ([rng.randrange(6) for _ in range(rng.randint(1, n))] for n in (9, 14))
        longest = [[0] * (len(stretch) + 1) for _ in range(len(item) + 1)]
        for i, a in enumerate(item):
            for j, b in enumerate(stretch):
                longest[i + 1][j + 1] = longest[i][j] + 1 if a == b else max(longest[i][j + 1], longest[i + 1][j])
        assert words_in_order(np.array(stretch), np.array(item), list(range(-len(item), len(stretch)))) == longest[-1][-1]


def test_leaks_are_found_wherever_a_fifth_is_substituted(spark):
    def hit(n, changed):
        return any(not any(mask[i - at : i - at + 1] == "1" for i in changed if i >= at) for mask in MASKS for at in range(n - len(mask) + 1))

    assert all(hit(n, changed) for n in range(8, 21) for changed in itertools.combinations(range(n), n // 5))

    items = {n: [f"w{n}x{i}" for i in range(n)] for n in (1, 3, 7, 8, 10, 15, 40)}
    texts = [(n, [w if i % 5 != 4 else "other" for i, w in enumerate(item)]) for n, item in items.items() if n >= 8]
    texts += [(10, ["other" if i in changed else w for i, w in enumerate(items[10])]) for changed in itertools.combinations(range(10), 2)]
    texts += [(n, items[n]) for n in (1, 3, 7)]
    texts += [(None, items[7][:6]), (None, items[3][:2]), (None, ["other" if i in (1, 4, 7) else w for i, w in enumerate(items[10])])]
    df = spark.createDataFrame([(i, " ".join(["before", *words, "after"])) for i, (_, words) in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id) for r in leaks(df, benchmark).collect())
    assert found == [(i, n) for i, (n, _) in enumerate(texts) if n]


def test_leaks_equal_a_search_of_all_pairs(spark, monkeypatch):
    # Items of all lengths that share an opening, and texts that hold them with changes, or only the opening.
    rng = random.Random(12)
    opening = some_words(rng, 9)
    items = [opening + [f"{w}{i}" for w in some_words(rng, rng.choice([3, 12, 50, 400]))] for i in range(40)]
    texts = []
    for i in range(120):
        item = list(items[i % 40])
        for k in rng.sample(range(len(item)), round(rng.choice([0, 0.15, 0.3, 0.6]) * len(item))):
            item[k] = "other"
        texts.append(some_words(rng, 30) + (opening if i % 5 == 0 else item) + some_words(rng, 30))

    def common(text, item):
        row = [0] * (len(item) + 1)
        for word in text:
            row = list(itertools.accumulate(range(1, len(item) + 1), lambda left, j: row[j - 1] + 1 if item[j - 1] == word else max(left, row[j]), initial=0))
        return row[-1]

    expected = sorted((i, n) for i, text in enumerate(texts) for n, item in enumerate(items) if len(set(text) & set(item)) >= 0.5 * len(set(item)) and common(text, item) >= 0.8 * len(item))
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(items)], "item_id long, text string")
    found = leaks(df.union(df), benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == expected
    monkeypatch.setattr(decontamination, "SOUGHT", 8_000)  # the benchmark in parts
    assert sorted((r.doc_id, r.item_id) for r in leaks(df, benchmark).collect()) == expected


def test_filters_hold_all_seeds_and_few_others(spark):
    rng = np.random.default_rng(3)
    own, others = (rng.integers(-(1 << 63), (1 << 63) - 1, 200_000) for _ in range(2))
    df = spark.createDataFrame([(int(s),) for s in own[:20_000]], "seed long").withColumn("order", F.lit(4))
    table = decontamination.bloom_filters(df, (20_000 * decontamination.BITS_EACH).bit_length())[4]
    assert len(decontamination.passing(table, own[:20_000].view(np.uint64))) == 20_000
    assert len(decontamination.passing(table, others.view(np.uint64))) < 50


def test_shards_are_contiguous_and_even(docs, rows):
    found = sorted(sharded(docs, 4).collect(), key=lambda r: r.doc_id)
    assert [r.size for r in found] == [len((t or "").encode()) + 1 for _, t, *_ in rows]
    assert [r.shard for r in found] == sorted(r.shard for r in found)
    sizes = [sum(r.size for r in found if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 2 * max(r.size for r in found)
    for s in range(4):
        own = [r.slot for r in found if r.shard == s]
        assert own == list(range(len(own)))
    assert sharded(docs.limit(0)).count() == 0


def test_fingerprints_add_up(spark, docs, rows):
    one = spark.range(1).select(fingerprint(F.lit("a b. c\nd e")).alias("x"), fingerprint(F.lit("q r")).alias("y"), fingerprint(F.lit("d e\nq r\na b. c")).alias("z"))
    row = one.select((combined(F.col("x"), F.col("y")) == F.col("z")).alias("p"), (combined(F.col("z"), F.col("y"), -1) == F.col("x")).alias("m")).head()
    assert row.p and row.m
    found = {r.doc_id: r for r in edit_report(docs).collect()}
    texts = [t or "" for _, t, *_ in rows]
    for (i, a), b in zip(enumerate(texts), texts[1:] + texts[:1]):
        half = len(a) // 2
        edited = a[: len(a) - half] + b[:half]
        same = sorted(edited.split("\n")) == sorted(a.split("\n"))
        assert (found[i].fingerprint == found[i].edited_fingerprint) == same
        assert 0 <= found[i].near_next <= 1 and found[i].n_chars == len(a)
    assert edit_report(docs.limit(0)).count() == 0


def test_likeness_of_very_long_texts(spark):
    lines = [f"line {i}" for i in range(200_000)]
    long, other, blank = "\n".join(lines[:100_000]), "\n".join(lines[100_000:]), "\n" * 70_000
    df = spark.createDataFrame([(1, long), (2, other), (3, blank + "end"), (4, blank[:30_000] + "end")], "doc_id long, text string")
    found = {r.doc_id: r for r in edit_report(df).collect()}
    assert 0.3 < found[1].near_edited < 0.7 and found[1].near_next < 0.3
    assert found[3].near_next > 0.99


def test_languages_are_told_and_signs_rejected(spark):
    rng = random.Random(2)
    kinds = {"aa": ["thra", "oth", "wen", "thi"], "bb": ["ñol", "quez", "ción", "lla"]}
    rows = [(i, " ".join(rng.choices(kinds[k], k=30)), k) for i, k in enumerate(["aa", "bb"] * 60)]
    df = spark.createDataFrame([*rows, (998, "123 !!", "aa"), (999, None, None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in tell_languages(df, fit_languages(df.where("doc_id < 80"))).collect()}
    assert all(found[i].lang_pred == k and not found[i].rejected for i, _, k in rows)
    assert all((found[i].lang_pred, found[i].score, found[i].rejected) == ("und", 0.0, True) for i in (998, 999))


def test_texts_in_an_unlearned_language_are_rejected(spark):
    # Made-up languages that share some syllables and have others of their own.
    rng = random.Random(6)
    shared = ["an", "de", "la", "to"]
    kinds = {"aa": ["thra", "oth", "wen"], "bb": ["quez", "iro", "lla"], "cc": ["sch", "pfu", "ein"], "dd": ["vuk", "zny", "jme"]}
    word = lambda k: "".join(rng.choices(kinds[k] * 2 + shared, k=rng.randint(1, 3)))
    rows = [(i, " ".join(word(k) for _ in range(rng.choice([3, 40, 120]))), k) for i, k in enumerate(list(kinds) * 60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for left_out in kinds:
        found = tell_languages(df, fit_languages(df.where((F.col("lang") != left_out) & (F.col("doc_id") < 160)))).collect()
        own = [r.rejected for r in found if r.lang != left_out]
        others = [r.rejected for r in found if r.lang == left_out and len(r.text.split()) > 3]
        assert sum(own) <= 0.02 * len(own) and sum(others) >= 0.9 * len(others)


def test_every_language_is_learned(spark):
    # Each made-up language writes its own number with one pair of letters.
    names = [f"{i:04}" for i in range(1_100)]
    letters = lambda name: "".join("abcdefghij"[int(d)] for d in name)
    rows = [(i, letters(n) * 3, n) for i, n in enumerate(names)]
    assert fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).languages == names


def test_languages_are_learned_from_whole_texts(spark):
    rng = random.Random(3)
    kinds = {"aa": ["thra", "oth", "wen", "thi"], "bb": ["ñol", "quez", "ción", "lla"]}
    own = [(" ".join(rng.choices(kinds[k], k=400)), k) for k in ["aa", "bb"] * 40]
    opening = "terms of use " * 100
    learned = spark.createDataFrame([(i, opening + t, k) for i, (t, k) in enumerate(own)], "doc_id long, text string, lang string")
    found = tell_languages(spark.createDataFrame([(i, t, k) for i, (t, k) in enumerate(own)], learned.schema), fit_languages(learned)).collect()
    assert all(r.lang_pred == r.lang for r in found)


def test_base_scores_equal_counts_by_hand(spark, docs, rows):
    found = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 5 == 0).collect()}
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for i, t, *_ in rows}
    counts = Counter(w for i, own in tokens.items() if i % 5 for w in own)
    n, kinds = sum(counts.values()), len(counts)
    for i, own in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (n + kinds + 1)) for w in own)
        assert found[i].base_score == pytest.approx(base) and found[i].score < 0
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own), sum(counts[w] > 0 for w in own), n)


def test_model_learns_an_order_and_is_normalised():
    classes = np.tile(np.arange(8), 512)
    frequency = (np.bincount(classes, minlength=CLASSES) + 1) / (len(classes) + CLASSES)
    model, rng = LogBilinear.start(frequency), np.random.default_rng(0)
    one, two = np.roll(classes, 1), np.roll(classes, 2)
    for _ in range(300):
        model.learn(one, two, classes, frequency, rng)
    first, second, normaliser = model.tables()
    chances = np.exp(first[3] + second[2] - normaliser[3, 2])
    assert chances.sum() == pytest.approx(1, abs=1e-4)
    assert chances[4] > 2 * frequency[4]


def test_nearest_licence_is_inherited(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "code"), ("a/b/c/COPYING", "intro\nLicensed under the Apache License, Version 2.0."), ("a/b/c/d/y.py", None), ("a/z.py", "# Licensed under CC BY-NC 4.0.\nof the"), ("q/w.py", "under the license plate"), (None, "x")]
    found = {r.path: (r.license, r.license_from) for r in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"a/LICENSE": ("MIT", "a/LICENSE"), "a/b/x.py": ("MIT", "a/LICENSE"), "a/b/c/COPYING": ("Apache-2.0", "a/b/c/COPYING"), "a/b/c/d/y.py": ("Apache-2.0", "a/b/c/COPYING"), "a/z.py": ("CC-BY-NC-4.0", "a/z.py"), "q/w.py": (None, None), None: (None, None)}


def test_licences_of_one_directory_and_columns_of_any_name(spark):
    # Two licence files as sure as each other, a repeated row, and columns named like those that the scan makes.
    files = [("a/LICENSE-b", "Released under the MIT License."), ("a/LICENSE-a", "Released under the MIT License."), ("a/x.py", "code"), ("a/x.py", "code")]
    df = spark.createDataFrame([(*f, 1, 2, 3, "old") for f in files], "path string, text string, folder int, file int, own int, license string")
    found = scan_licenses(df)
    assert found.columns == ["path", "text", "folder", "file", "own", "license", "license_score", "license_from"]
    assert sorted((r.path, r.folder, r.license, r.license_from) for r in found.collect()) == [
        ("a/LICENSE-a", 1, "MIT", "a/LICENSE-a"), ("a/LICENSE-b", 1, "MIT", "a/LICENSE-b"), ("a/x.py", 1, "MIT", "a/LICENSE-a"), ("a/x.py", 1, "MIT", "a/LICENSE-a")]
    assert scan_licenses(df.limit(0)).count() == 0


def test_licence_scan_moves_texts_and_not_their_terms(spark, capsys):
    df = spark.createDataFrame([("a/LICENSE", "Released under the MIT License.")], "path string, text string")
    scan_licenses(df).explain("formatted")
    moved = [step for step in capsys.readouterr().out.split("\n\n") if re.match(r"\s*\(\d+\) Exchange", step)]
    assert any("part#" in step for step in moved)
    assert not any("term#" in step for step in moved)


def test_standard_licence_texts_and_headers_are_known(spark):
    texts = {name: own[-1] for name, own in full_texts().items()}
    apache = "Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in compliance with the License.\nYou may obtain a copy of the License at"
    gnu = "This program is free software; you can redistribute it and/or\nmodify it under the terms of the GNU General Public License\nas published by the Free Software Foundation; either version 2\nof the License, or (at your option) any later version."
    commented = lambda text, sign: "".join(f"{sign} {line}\n" for line in text.split("\n"))
    files = {
        "mit/LICENSE": ("Copyright (c) 2020 The authors\n\n" + texts["MIT"], "MIT"),
        "mit/src/x.py": ("x = 1", "MIT"),
        "bsd2/LICENSE": ("Copyright 2020, The authors\n" + texts["BSD-2-Clause"], "BSD-2-Clause"),
        "bsd3/LICENSE.md": ("Copyright 2020, The authors\n" + texts["BSD-3-Clause"], "BSD-3-Clause"),
        "gpl2/COPYING": (texts["GPL-2.0"], "GPL-2.0"),
        "gpl3/COPYING": (texts["GPL-3.0"], "GPL-3.0"),
        "a/title.txt": ("The MIT License (MIT)", "MIT"),
        "a/apache.py": (commented(apache, "#") + "\nimport os\n", "Apache-2.0"),
        "a/gnu.c": ("/*\n" + commented(gnu, " *") + " */\nint main() {}\n", "GPL-2.0"),
        "a/bsd.js": (commented("Copyright 2020\n" + texts["BSD-3-Clause"], "//") + "let a = 1;\n", "BSD-3-Clause"),
        "a/tag.rs": ("// SPDX-License-Identifier: MIT OR Apache-2.0\nfn main() {}", "MIT OR Apache-2.0"),
        "a/none.txt": ("You need a license and permission to drive here.\nAsk the public office.", None),
    }
    df = spark.createDataFrame([(path, text) for path, (text, _) in files.items()], "path string, text string")
    assert {r.path: r.license for r in scan_licenses(df).collect()} == {path: name for path, (_, name) in files.items()}

"""Corpus operators on small made-up rows, against brute force, round trips or held-out accuracy."""

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripcast.llm import language, licences, line_runs, maxscore, mixing, near_duplicates, packing, spot_signatures, toxicity
from tripcast.llm.components import connected_components
from tripcast.llm.configuration_lp import pack_histogram
from tripcast.llm.factorization_machine import fit

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, component string"
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ru", "te", "zo") for b in ("ban", "dor", "fil", "gur", "hep")]


def prose(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def table(spark, rows):
    """Documents with two extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, src, len(t or ""), "x", "y") for i, t, lang, src in rows], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 60)
    shared = "This made-up line stands in several documents"
    rows = [
        (1, base, "en", "a"), (2, base, "en", "a"), (3, base.replace("ka", "KA"), "en", None), (4, base + " one more word here", "en", "b"),
        (5, None, None, "b"), (6, "", "en", "c"), (7, "two words", "en", "c"), (8, " \n\t ", None, None), (9, prose(2, 5000), "de", "a"),
        (10, f"{shared}\nfirst", "en", "a"), (11, f" {shared.upper()}\t\nsecond\n{shared}", "en", "a"), (12, f"{shared}\nthird\n{shared}", "en", "b"),
        (13, f"{base}\n{shared}", "en", "b"), (7, "two words", "en", "c"), (None, f"{shared}", "en", "a"),
    ]
    return table(spark, rows)


def test_repeated_lines_stay_in_the_largest_document_only(docs):
    out = {(r.doc_id, r.text): (r.n_lines, r.n_dropped) for r in line_runs.drop_repeated_lines(docs).collect()}
    assert out[(10, "first")] == (2, 1) and out[(11, "second")] == (3, 2) and out[(12, "third")] == (3, 2)
    assert (5, "") in out and (6, "") in out
    kept = [t for (i, t) in out if i == 13][0]
    assert kept.endswith("several documents") and any(i is None and "several documents" in t for i, t in out)


def test_line_runs_merge_levels(spark):
    runs = line_runs.LineRuns(fan_out=2)
    for ids in ([9, 8], [7], [6, 5], [4]):
        runs.add(spark.createDataFrame([(1, 1, i) for i in ids] + [(2, ids[0], ids[0])], "key_high long, key_low long, doc_id long"))
    assert sum(map(len, runs.levels)) == 1
    found = {(r.key_high, r.key_low): (r.documents, r.keeper) for r in line_runs.merge(runs.rows()).collect()}
    assert found[(1, 1)] == (6, 9) and found[(2, 7)] == (1, 7)


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else ({tuple(words)} if words else set())


def test_near_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = []
    for family in range(12):
        base = prose(100 + family, int(rng.integers(3, 120))).split()
        for _ in range(int(rng.integers(1, 14))):
            copy = list(base)
            for _ in range(int(rng.integers(0, 4))):
                copy[int(rng.integers(len(copy)))] = "changed"
            rows.append((len(rows), " ".join(copy), "en", "a"))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(table(spark, rows)).collect()}
    sets, root = [shingles(t) for _, t, _, _ in rows], list(range(len(rows)))
    for _ in rows:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if 100 * len(x & y) >= 75 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


def test_near_duplicates_of_odd_rows(docs):
    got = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert {(1, 1, True), (2, 1, False), (3, 1, False), (4, 1, False), (5, 5, True), (6, 6, True), (8, 8, True), (None, None, True)} <= got


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 95)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 90: 90, 95: 90, 100: 90}


def test_packing_holds_every_token_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    rows = packing.pack_documents(docs, path, capacity=64).collect()
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(path)
    want = []
    for r in docs.collect():
        ids = plain.encode(r.text or "", add_special_tokens=False).ids + [0]
        want += [(r.doc_id, i // 64, i, zlib.crc32(np.array(ids[i:i + 64], "<u4").tobytes())) for i in range(0, len(ids), 64)]
    assert sorted(want, key=str) == sorted(((r.doc_id, r.piece, r.start, r.ids_crc32) for r in rows), key=str)
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    for (s, o, n), (s2, o2, _) in zip(places, places[1:]):
        assert (o2 == o + n if s2 == s else o2 == 0) and o + n <= 64


def test_word_ids_equal_whole_text_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    from tokenizers import Tokenizer

    text = "It's naïve, STRASSE ΑΣ. 漢字 x!. a.b c,, ...\t\nz 12,5 J\u030c e\u0301 don't <|endoftext|> ,"
    want = np.array(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert packing.WordIds(path).text_ids(text) == want


def test_histogram_packing_is_complete_and_tight():
    counts = np.zeros(101, np.int64)
    counts[[60, 40, 33, 7, 100]] = [500, 480, 90, 30, 3]
    packed = pack_histogram(counts, 100)
    held = np.zeros(101, np.int64)
    for configuration, bins in packed:
        assert sum(configuration) <= 100 and bins > 0
        np.add.at(held, list(configuration), bins)
    assert (held == counts).all()
    assert sum(b for _, b in packed) <= 1.03 * (counts * np.arange(101)).sum() / 100 + 2
    assert pack_histogram(np.zeros(101, np.int64), 100) == []


@pytest.mark.parametrize("capacity", [1000, 1001])
def test_packing_finds_the_optimum_where_best_fit_does_not(capacity):
    # 6,000 bins of 510 + 260 + 230 and 3,000 of 270 + 270 + 230 + 230; no bin of 1001 can be full
    counts = np.zeros(capacity + 1, np.int64)
    counts[[510, 260, 230, 270]] = [6000, 6000, 12_000, 6000]
    assert sum(bins for _, bins in pack_histogram(counts, capacity)) == 9000


def test_source_targets_and_copies(docs):
    assert mixing.target_sizes([100, 100, 100], [3, 1, 2], 450, 2.0) == [200.0, 250 / 3, 500 / 3]
    assert mixing.target_sizes([0, 10], [1, 1], 15, 2.0) == [0.0, 15.0]
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count() and all(r.copies <= 2 for r in rows)
    assert {r.size for r in rows if not (r.text or "").strip()} == {0}
    assert rows == mixing.mix_sources(docs).collect()


def test_small_sources_meet_their_targets(spark):
    lengths = np.random.default_rng(5).integers(50, 250, 400)
    sources = [None, "a", "b", "c", "d", "e", "f", "g"]
    mixed = mixing.mix_sources(table(spark, [(i, "w " * int(n), "en", sources[i % 8]) for i, n in enumerate(lengths)])).collect()
    for source in sources:
        own = [r for r in mixed if r.source == source]
        taken, rate = sum(r.size * r.copies for r in own), own[0].target / own[0].source_size
        assert len(own) == 50 and abs(taken - own[0].target) <= 125  # half of the longest document
        assert {r.copies for r in own} <= {int(rate), int(rate) + 1}


def test_rows_without_an_id_are_drawn_one_by_one(spark):
    mixed = mixing.mix_sources(table(spark, [(None, f"{i} " * 10, "en", "a") for i in range(200)]), epochs=0.5).collect()
    assert abs(sum(r.copies for r in mixed) - 100) <= 1


def test_texts_are_labelled_in_bounded_portions():
    texts = ["a" * 10, None, "b" * 600_000, "", "é" * 300_000, "c" * 199_990, "d" * 11]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])
    parts = [p.column("text").to_pylist() for p in language.portions(batch)]
    assert sum(parts, []) == texts and [len(p) for p in parts] == [2, 1, 3, 1]


def test_language_of_held_out_and_empty_texts(spark):
    english, german = "the house and this garden with that river".split(), "das haus und der garten mit dem fluss nicht".split()
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(rng.choice(english if i % 2 else german, 30)), "en" if i % 2 else "de", "a") for i in range(80)]
    tagger = language.train_tagger(table(spark, rows[:60]))
    tests = table(spark, rows[60:] + [(97, None, "en", "a"), (98, "12 !", None, "a"), (99, "", None, "a")])
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(tests, tagger, ["doc_id"]).collect()}
    assert all(got[i][0] == lang for i, _, lang, _ in rows[60:]) and got[97] == got[98] == got[99] == ("und", 0.0)
    switched = "das haus und der garten mit dem fluss. the house and this garden with that river"
    spans = language.language_spans(switched, tagger)
    assert [s[2] for s in spans] == ["de", "en"] and switched[spans[1][0]:].startswith("the house")


def test_no_labels_teach_nothing(spark, docs):
    tagger = language.train_tagger(docs.where("false"))
    assert {r.lang_pred for r in language.identify(docs, tagger, ["doc_id"]).collect()} == {"und"}
    model = toxicity.train_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(docs, model).where("toxicity_score between 0 and 1").count() == docs.count()


def test_toxic_words_are_learned(spark):
    # "grobian" is a made-up stand-in for an insult
    rows = [(i, prose(i, 40) + (" grobianisch" if i % 4 == 0 else ""), "de", "a") for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)] + [(151, None)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(table(spark, rows), toxicity.train_toxicity(table(spark, rows), labels)).where("doc_id >= 150").collect()
    assert all((r.toxicity_score >= 0.5) == (r.doc_id % 4 == 0) for r in scored)


def test_pairs_of_terms_matter():
    # neither term alone tells the label, only both together
    documents = [np.array(t, np.uint32) for t in ([1], [2], [1, 2], [3])] * 100
    labels = np.array([0, 0, 1, 0] * 100, float)
    model = fit(documents, labels, np.array([1, 2], np.uint32), epochs=200)
    assert (model.probabilities(documents[:4]) >= 0.5).tolist() == [False, False, True, False]


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(0, 1, (300, 12)).round(1).tolist()
    vectors[10:20] = [vectors[9]] * 10
    rows = [(i, v) for i, v in enumerate(vectors)] + [(900, None), (901, [None] * 12), (902, [float("nan")] * 12), (None, vectors[0])]
    known = maxscore.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 256)
    got = {(r.query_id, r["rank"], r.vec_id, r.score) for r in maxscore.top_k(known, known.where("vec_id % 7 = 0"), 5).collect()}
    whole = np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(int)
    want = set()
    for q in range(0, 300, 7):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort([np.arange(300), -scores]) if i != q][:5]
        want |= {(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(order)}
    assert got == want


def test_fingerprints_of_equal_and_changed_texts(docs):
    rows = docs.select("doc_id", "text", F.concat("text", F.lit(" the end of this made-up text")).alias("longer"))
    got = spot_signatures.fingerprint_texts(rows, ["doc_id"], {"print": "text"}, {"near": ("text", "longer"), "same": ("text", "text")}).collect()
    by_text = {}
    for r in got:
        by_text.setdefault(r.doc_id, set()).add(r["print"])
    assert by_text[1] == by_text[2] == by_text[3] and by_text[5] == by_text[6] != by_text[7]
    assert all(r.same == 1.0 and 0 <= r.near <= 1 for r in got)
    a, b = np.arange(100, dtype=np.uint32), np.arange(20, 100, dtype=np.uint32)
    assert spot_signatures.likeness(a, b, 0.0) == 0.8 and spot_signatures.likeness(a, b, 0.9) == 0.0


def test_licences_from_wrapped_and_one_line_notices(spark):
    bsd = [licences.SENTENCES[k] for k in ("bsd-redistribution", "bsd-source", "bsd-binary")]
    texts = {
        1: "some code\nReleased under the MIT License.", 2: "Licensed under the Apache\n   License, Version 2.0.", 3: ". ".join(bsd),
        4: ". ".join([*bsd, licences.SENTENCES["bsd-endorse"]]), 5: "licensed to nobody.", 6: None, 7: "",
        8: "Licensed under CC BY-NC 4.0. Released under the MIT License.",
    }
    got = {r.doc_id: r.licences for r in licences.scan_licences(table(spark, [(i, t, "en", "a") for i, t in texts.items()])).collect()}
    assert got == {1: ["MIT"], 2: ["Apache-2.0"], 3: ["BSD-2-Clause"], 4: ["BSD-3-Clause"], 5: [], 6: [], 7: [], 8: ["CC-BY-NC-4.0", "MIT"]}


MIT_FILE = """MIT License

Copyright (c) 2020 A. Writer

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.
"""
BSD_FILE = """Copyright (c) 2020, A. Writer
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
GPL_NOTICE = """# This program is free software{} you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation{} either version {} of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful.
"""


def found_licences(spark, texts):
    rows = licences.scan_licences(table(spark, [(i, t, "en", "a") for i, t in enumerate(texts)])).collect()
    return [r.licences for r in sorted(rows, key=lambda r: r.doc_id)]


def test_wrapped_licence_files_and_headers(spark):
    texts = [MIT_FILE, BSD_FILE, BSD_FILE + BSD_ENDORSEMENT, GPL_NOTICE.format(":", ",", 3), GPL_NOTICE.format(";", ";", 2)]
    assert found_licences(spark, texts) == [["MIT"], ["BSD-2-Clause"], ["BSD-3-Clause"], ["GPL-3.0-or-later"], ["GPL-2.0-or-later"]]


def test_short_notices_in_their_usual_wordings(spark):
    expected = {
        "This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.": ["MIT"],
        "Dual-licensed under either of Apache License, Version 2.0 or MIT license at your option": ["Apache-2.0", "MIT"],
        "This software is released under the GNU GPLv3+.": ["GPL-3.0-or-later"],
        "Our code is licensed under the GNU GPL version 2\nor any later version.": ["GPL-2.0-or-later"],
        "This library is distributed under the terms of the LGPL v2.1.": ["LGPL-2.1"],
        "Licensed under the GNU Affero General Public License v3.0": ["AGPL-3.0"],
        "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. */": ["MPL-2.0"],
        "This file is available under the ISC license.": ["ISC"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "This dataset is released into the public domain under CC0 1.0 Universal.": ["CC0-1.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": ["CC-BY-SA-3.0"],
        "Licensed under CC-BY-SA 4.0": ["CC-BY-SA-4.0"],
        "// SPDX-License-Identifier: Apache-2.0\nint x;": ["Apache-2.0"],
        "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n\nHow to Apply These Terms to Your New Programs\n\n" + GPL_NOTICE.format(":", ",", 3): ["GPL-3.0"],
        "This is not licensed under the MIT License.": [],
    }
    assert dict(zip(expected, found_licences(spark, expected))) == expected


def test_empty_documents_table(spark, docs):
    none = docs.where("false")
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    for out in (line_runs.drop_repeated_lines(none), near_duplicates.near_duplicate_groups(none), mixing.mix_sources(none),
                packing.pack_documents(none, path), licences.scan_licences(none)):
        assert out.count() == 0


def test_digest_columns_cover_the_kept_text(spark, data_dir):
    rows = line_runs.documents_without_repeated_lines(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert len(rows) == 200 and hashlib.sha256(b"").hexdigest() not in {r.kept_sha256 for r in rows if not r.n_dropped}

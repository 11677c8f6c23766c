import collections
import itertools
import re
import time

import numpy as np
import pytest

from barlake.llm.chat_format import chat_records, format_chats, format_record, read_learned, read_turns
from barlake.llm.html_blocks import blocks
from barlake.llm.licenses import find_licenses, match_rules, sentence_ids
from barlake.llm.main_text import extract, fit_blocks, made_up_pages, main_text
from barlake.llm.quality_model import encode, fit_quality, keep_quality, score_quality
from barlake.llm.quality_rules import adaptive_quality
from barlake.llm.token_counts import PieceCounter, count_tokens
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def greedy_pieces(word: bytes, pieces: set[bytes]) -> int:
    count = 0
    while word:
        size = next(n for n in range(len(word), 0, -1) if n == 1 or word[:n] in pieces)
        word, count = word[size:], count + 1
    return count


def test_automaton_counts_like_greedy_search(spark, odd_docs):
    texts = [r.text or "" for r in odd_docs.collect()]
    pieces = {(" " + w)[i:i + n].encode() for t in texts[:60] for w in t.split()[:20] for i in (0, 1, 3) for n in (2, 4, 5)}
    counter = PieceCounter(pieces)
    for word in {b" " + w for t in texts for w in t.encode().split()[:300]}:
        assert counter.count(word) == greedy_pieces(word, pieces)
    rows = {r.doc_id: r for r in count_tokens(odd_docs, list(pieces)).collect()}
    assert (rows[400].n_words, rows[401].n_tokens, rows[402].n_tokens) == (0, 0, 0)
    assert rows[5].n_tokens == sum(greedy_pieces(b" " + w, pieces) for w in texts[5].encode().split())


def test_licences(spark, no_docs):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
           "documentation files (the \"Software\"), to deal\nin the Software without restriction, including without limitation "
           "the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and "
           "to permit persons to whom the Software is\nfurnished to do so, subject to the following conditions:\n\nThe above "
           "copyright notice and this permission notice shall be included in all\ncopies or substantial portions of the Software.")
    rows = [(1, mit), (2, "Some text.\nLicensed under CC BY-NC 4.0."), (3, "A license of our own applies."), (4, None), (5, "")]
    found = {r.doc_id: r for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i].licenses for i in range(1, 6)] == [["MIT"], ["CC-BY-NC-4.0"], [], [], []]
    assert [found[i].n_unmatched for i in range(1, 6)] == [0, 0, 1, 0, 0]
    assert match_rules(["mit-notice", "mit-grant"]) == ([], 2)
    assert sentence_ids("no clue here") == [] and find_licenses(no_docs).count() == 0


# Licence notices as projects print them; the copyright holder is made up for the test.
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
"""
ENDORSEMENT = """Neither the name of Some Maker Inc. nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.
"""
ADVERTISING = """3. All advertising materials mentioning features or use of this software
   must display the following acknowledgement:
   This product includes software developed by Some Maker Inc.
"""
GNU = """    This {} is free software{} you can redistribute it and/or modify
    it under the terms of the GNU {} Public License as published by
    the Free Software Foundation{} either version {} of the License, or
    (at your option) any later version.
"""
NOTICES = [
    ("BSD-2-Clause", BSD), ("BSD-3-Clause", f"{BSD}3. {ENDORSEMENT}"), ("BSD-4-Clause", f"{BSD}{ADVERTISING}4. {ENDORSEMENT}"),
    ("BSD-3-Clause", re.sub(r"\d\. ", "* ", f"{BSD}3. {ENDORSEMENT}")),
    ("GPL-2.0-or-later", GNU.format("program", ";", "General", ";", "2")),
    ("GPL-3.0-or-later", GNU.format("program", ":", "General", ",", "3")),
    ("LGPL-2.0-or-later", GNU.format("library", ";", "Library General", ";", "2")),
    ("LGPL-2.1-or-later", GNU.format("library", ";", "Lesser General", ";", "2.1")),
    ("LGPL-3.0-or-later", GNU.format("program", ":", "Lesser General", ",", "3")),
    ("AGPL-3.0-or-later", GNU.format("program", ":", "Affero General", ",", "3")),
    ("GPL-2.0-only", "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General "
                     "Public License version 2 as\npublished by the Free Software Foundation."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance '
                   "with the License.\nYou may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0\n"),
    ("MPL-1.1", 'The contents of this file are subject to the Mozilla Public License\nVersion 1.1 (the "License"); you may not use this '
                "file except in\ncompliance with the License. You may obtain a copy of the License at\nhttps://www.mozilla.org/MPL/\n"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not "
                "distributed with this\nfile, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, "
            "provided that the above\ncopyright notice and this permission notice appear in all copies."),
]


HOLDERS = ", ".join(f"Maker {n} Ltd." for n in range(60))
NAMED = [
    (["BSD-3-Clause"], f"{BSD}3. {ENDORSEMENT}".replace("Some Maker Inc.", HOLDERS)),
    (["BSD-3-Clause"], f"{BSD}3. The name of the author may not be used to endorse or promote products\n   derived from this software "
                       "without specific prior written permission."),
    (["MIT"], "# SPDX-License-Identifier: MIT\nimport os"), (["GPL-2.0-only"], "/* SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note */"),
    (["Apache-2.0", "GPL-2.0-or-later"], "// SPDX-License-Identifier: (GPL-2.0+ OR Apache-2.0)"),
    (["Apache-2.0"], "   Apache License\n   Version 2.0, January 2004\n   http://www.apache.org/licenses/\n\nTERMS AND CONDITIONS"),
    (["GPL-3.0-only", "ISC"], "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\n" + NOTICES[5][1] + "\nOther part:\n" + NOTICES[-1][1]),
    (["Unlicense"], "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy it."),
]


@pytest.mark.parametrize("names, text", NAMED)
def test_licence_texts_and_identifiers(names, text):
    assert match_rules(sentence_ids(text))[0] == names


@pytest.mark.parametrize("name, notice", NOTICES)
def test_licence_notices(name, notice):
    in_comment = "".join(f" * {line}\n" for line in notice.split("\n"))
    for text in (notice, " ".join(notice.split()), f"Some tool\n{in_comment}\nint main();"):
        assert match_rules(sentence_ids(text)) == ([name], 0)


def test_chats_can_be_read_back(spark):
    # Chat turns made up for the test; some texts look like control strings.
    rows = [(1, 0, "user", "a <|end|> b"), (1, 1, "assistant", "<\\|end|>\\"), (1, 2, "assistant", "<"), (2, 0, None, None),
            (3, 1, "assistant", "|"), (3, 0, "system", "<\\\\|x")]
    chats = format_chats(chat_records(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    read = {r.conv_id: r for r in chats.select("conv_id", read_turns(F.col("formatted")).alias("turns"), read_learned(
        F.col("formatted"), F.col("loss_mask")).alias("learned")).collect()}
    assert [tuple(t) for t in read[1].turns] == [r[2:] for r in rows[:3]]
    assert [tuple(t) for t in read[2].turns] == [("", "")]
    assert [tuple(t) for t in read[3].turns] == [("system", "<\\\\|x"), ("assistant", "|")]
    assert (read[1].learned, read[2].learned) == ("<\\|end|>\\<", "")


@pytest.mark.parametrize("record, turns", [
    ('{"prompt": "p", "completion": "c", "id": 3}', 2), ('{"conversations": [{"from": "human", "value": "p"}]}', 1),
    ('{"messages": []}', 0), ('{"instruction": "i", "input": null, "output": "o"}', 2), ('{"other": 1}', None),
    ('{"instruction": "i", "input": "x", "output": "o"}', 3), ('{"prompt": "p", "messages": [{"role": "user", "content": "p"}]}', 1),
    ('{"system": "s", "messages": [{"role": "user", "content": "p"}]}', 2),
    ('{"system": "s", "prompt": "p", "conversations": [{"from": "system", "value": "s"}, {"from": "human", "value": "p"}]}', 2),
    ("[1]", None), ("{", None), (None, None)])
def test_layouts(record, turns):
    formatted = format_record(record)[1]
    assert formatted is None if turns is None else formatted.count("<|end|>") == turns


def test_quality_rules_measure_like_plain_code(odd_docs, no_docs):
    def measures(text):
        words, lines, repeats = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)], set()
        runs = collections.Counter(zip(words, words[1:], words[2:]))
        for i in range(len(words) - 2):
            repeats.update(range(i, i + 3) if runs[tuple(words[i:i + 3])] > 1 else [])
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeats))

    extra = odd_docs.limit(3).withColumn("text", F.lit("a b c a b c\n# x |\n# x |\n\n\nb c a b c a"))
    docs = odd_docs.unionByName(extra)
    found = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in adaptive_quality(docs).collect()]
    assert sorted(map(str, found)) == sorted(str((r.doc_id, *measures(r.text))) for r in docs.collect())
    assert adaptive_quality(no_docs).count() == 0


def test_runs_with_like_hashes_are_no_repeats(spark):
    # The lower 48 bits of the hashes of these two runs are equal.
    text = " ".join(["a3490 a5318 a0", *(f"w{i}" for i in range(33_000)), "a7012 a6524 a0"])
    docs = spark.createDataFrame([(1, text, "en", "s")], "doc_id long, text string, lang string, source string")
    assert adaptive_quality(docs).first().n_repeat_words == 0


def test_classifier_learns_from_labels(spark, odd_docs, no_docs):
    shouted = odd_docs.where("doc_id < 120").withColumn("text", F.upper("text")).withColumn("doc_id", F.col("doc_id") + 1000)
    docs = odd_docs.unionByName(shouted)
    labels = docs.select("doc_id", F.when(F.col("doc_id") >= 1000, 0).otherwise(1).alias("quality")).where("doc_id IS NOT NULL")
    model = fit_quality(docs, labels.where("doc_id % 5 <> 0"))
    tellable = docs.where("size(split(text, ' ')) >= 5 AND doc_id % 5 = 0").select("doc_id")
    rows = score_quality(docs, model).join(labels.distinct(), "doc_id").join(tellable, "doc_id").collect()
    assert len(rows) > 40
    assert sum((r.score > 0.5) == (r.quality == 1) for r in rows) >= 0.95 * len(rows)
    assert score_quality(docs, model).where("score IS NULL OR score < 0 OR score > 1").count() == 0
    assert keep_quality(docs, model, 0.5).columns == docs.columns
    assert score_quality(no_docs, model).count() == 0
    assert {r.score for r in score_quality(odd_docs, fit_quality(docs, labels.limit(0))).collect()} == {0.5}


def test_passages_do_not_depend_on_other_texts():
    texts = [b"Some words here", b" \n\n\t here here again", b"", b"   \n ", b"again " * 70, b"\n\n\n", b"Some words here"]
    together, starts = encode(texts)
    for text, bag in zip(texts, np.split(together, starts[1:])):
        assert np.array_equal(bag, encode([text])[0])


def test_main_text():
    model = fit_blocks(made_up_pages())
    page = ("<html><head><title>T</title><script>var a='<p>x</p>'</script></head><body><nav><a href='/'>Home</a></nav>"
            "<article><h1>A &amp; B</h1><p>First\n  <b>bold</b> line.<br>More.<div class='ad'>Buy this now.</div><p>Last"
            "</article><div class='comments'><p>I agree with this.</p></div><footer>&copy; us</footer></body></html>")
    assert extract(page, model) == "A & B\n\nFirst bold line. More.\n\nLast"
    held_out = made_up_pages(100, seed=77)
    pairs = [(a, b) for p in held_out for a, (_, b) in zip(model.main_blocks([f for f, _ in p]), p)]
    assert sum(a == b for a, b in pairs) >= 0.97 * len(pairs)
    assert extract("", model) == "" and blocks("<p") != [] and extract("<!-- x", model) == ""


@pytest.mark.parametrize("page, texts", [
    ("<p>One <svg-icon name='x'></svg-icon></p><p>Two", ["One", "Two"]),
    ("<p>One <svg width='1' title='a > b'/> two</p><p>Three", ["One two", "Three"]),
    ("<p>One <svg><text>label</text></svg> two</p><svg><p>Three", ["One two", "Three"]),
    ("<iframe src='x'><p>One</p><object><p>Two</p><template><p>Three", ["One", "Two", "Three"]),
    ("<p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn></math> hold.</p><math/><p>Two", ["Let x=2 hold.", "Two"]),
    ("<p>One</p><SCRIPT>if (a<b) '<p>x</p>'</Script ><p>Two</p><style>p {} <p>Three", ["One", "Two"])])
def test_only_silent_elements_are_skipped(page, texts):
    assert [block.text for block in blocks(page)] == texts


@pytest.mark.parametrize("style, hidden", [
    ("border:none", False), ("text-decoration: none; overflow:hidden", False), ("color:red; display: none", True),
    ("VISIBILITY:hidden", True), ("", False)])
def test_styles_that_hide(style, hidden):
    [block] = blocks(f"<p style='{style}'>Some text.</p>")
    assert {f for f in block.features if f.startswith("named")} == ({"named hidden"} if hidden else set())


def test_pages_without_text(spark):
    model = fit_blocks(made_up_pages(50))
    pages = spark.createDataFrame([(1, None), (2, ""), (2, "<p>" + "word " * 50_000)], "page_id long, html string")
    assert sorted(len(r.text) for r in main_text(pages, model).collect()) == [0, 0, 5 * 50_000 - 1]
    assert main_text(pages.limit(0), model).count() == 0


SENTENCE = "The quick brown fox jumps over the lazy dog near the old river bank today."


@pytest.mark.parametrize("page", [
    "<body><form action='/x'><div><div>{0}</div><div>{0}</div></div></form></body>",
    "<body><form><article><p>{0}</p><p>{0}</p></article></form></body>",
    "<div class='layout-sidebar'><p>{0}</p><p>{0}</p></div>", "<div class='popular-science'><p>{0}</p><p>{0}</p></div>",
    "<p title=\"5\" tall\">{0}</p><p title=\"6\" tall\">{0}</p>"])
def test_wrappers_and_stray_quotes_lose_no_text(page):
    """Invented pages whose outer markup looks like a part that is not the article."""
    assert extract(page.format(SENTENCE), fit_blocks(made_up_pages())) == f"{SENTENCE}\n\n{SENTENCE}"


def test_named_parts_beside_an_article_still_go():
    page = f"<h1>A short note</h1><p>{SENTENCE}</p><div class='sidebar'>{f'<p>{SENTENCE} More.</p>' * 9}</div><form><label>Your name</label></form>"
    assert extract(page, fit_blocks(made_up_pages())) == f"A short note\n\n{SENTENCE}"


@pytest.mark.parametrize("tag", ["b", "div", "li", "td"])
def test_unclosed_elements_take_linear_time(tag):
    start = time.process_time()
    assert "x" in blocks(f"<{tag}>x" * 100_000)[0].text
    assert time.process_time() - start < 20


def test_viterbi_finds_the_best_of_all_labellings():
    model, draw = fit_blocks(made_up_pages()), np.random.default_rng(1)
    names = sorted(model.weights)
    for _ in range(20):
        page = [frozenset(draw.choice(names, 4)) for _ in range(7)]
        def score(labels):
            return (sum(model.weights[f] for block, main in zip(page, labels) if main for f in block)
                    + sum(model.steps[int(a), int(b)] for a, b in zip(labels, labels[1:])))
        best = max(itertools.product([False, True], repeat=7), key=score)
        assert score(model.main_blocks(page)) == pytest.approx(score(best))


def test_long_texts_are_encoded_in_slices(monkeypatch):
    from barlake.llm import quality_model
    text = " ".join(f"word{n} and | more" for n in range(3000)).encode()
    wanted = encode([text])[0]
    monkeypatch.setattr(quality_model, "ENCODED_AT_ONCE", 5000)
    found, starts = quality_model._bags([text])
    assert found.shape == wanted.shape and np.abs(found - wanted).max() < 0.02 and starts.tolist() == [0]
    assert quality_model._bags([b" " * 20_000])[0].shape == encode([b""])[0].shape

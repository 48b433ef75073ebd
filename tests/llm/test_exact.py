"""Corpus operators with exact results, against brute force and round trips."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tideway.llm import chat, components, decontaminate, licenses, packing, sharding, simhash, token_files
from tideway.llm.tokens import Encoder, encoder, tokenizer_file


def reference_jump(key: int, shards: int) -> int:
    at, shard = 0, -1
    while at < shards:
        shard = at
        key = (key * 2862933555777941757 + 1) % 2**64
        at = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_equals_the_plain_loop():
    keys = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 500)
    for shards in (1, 2, 40, 1000):
        assert sharding.jump(keys, shards).tolist() == [reference_jump(int(k) % 2**64, shards) for k in keys]


def test_more_shards_take_rows_only_into_the_new_one(spark, sf):
    rows = sharding.shard_documents(spark, sf).toPandas()
    moved = rows[rows["shard"] != rows["grown_shard"]]
    assert 0 < len(moved) < len(rows) / 15 and set(moved["grown_shard"]) == {40}
    for _, slots in rows.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_shards_of_odd_rows(odd_docs, no_docs):
    dealt = sharding.shard(odd_docs.withColumn("doc_id", F.lit(None).cast("long")), ["doc_id"], 4, ["doc_id"])
    assert sorted(r["slot"] for r in dealt.collect()) == list(range(odd_docs.count()))
    assert sharding.shard(no_docs, ["doc_id"], 4, ["doc_id"]).count() == 0
    with pytest.raises(ValueError):
        sharding.shard_of(["doc_id"], 0)


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_words_give_the_same_ids(spark, sf, file):
    own, fresh = encoder(tokenizer_file(file)), Tokenizer.from_file(tokenizer_file(file))
    texts = [r["text"] for r in spark.read.parquet(f"{sf}/documents.parquet").select("text").limit(150).collect()]
    # Made-up texts that quote an end mark.
    marked = ["one <|endoftext|> two", "a<|endoftext|>b", "<|endoftext|>", "<|ENDOFTEXT|> <|endof text|>"]
    for text in [*texts, "a  b   c", "it's-'ll\n\n x", "é́ a., b", "a b\tc", "12a.b", " ", "x***y", "don't.", *marked]:
        assert np.frombuffer(own.ids(text), "<u4").tolist() == fresh.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_new_words_need_only_the_model(file, monkeypatch):
    own, fresh = Encoder(tokenizer_file(file)), Tokenizer.from_file(tokenizer_file(file))
    rng = np.random.default_rng(1)
    letters = list("abcxyzABCXYZ") + [chr(c) for c in range(0xC0, 0x100) if chr(c).isalpha()]
    # Made-up words.
    text = "".join(" " + "".join(rng.choice(letters, rng.integers(1, 12))) for _ in range(3000))
    expected = fresh.encode(text, add_special_tokens=False).ids
    monkeypatch.setattr(own, "whole", None)  # encoding each word as a text of its own takes far longer
    assert np.frombuffer(own.ids(text), "<u4").tolist() == expected


def test_packing_places_every_token_once(spark, sf):
    rows = packing.packed_documents(spark, sf).toPandas()
    for _, own in rows.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 2048
    for _, own in rows.groupby("doc_id"):
        own = own.sort_values("piece")
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]] and (own["length"][1:] == 2048).all()
    assert rows["sequence_id"].nunique() <= 1.01 * rows["length"].sum() / 2048 + 1


def test_packing_plan_is_close_to_the_bound_for_any_histogram():
    rng = np.random.default_rng(0)
    for lengths in ([2048] * 5, [1] * 5000, [1025] * 9, rng.integers(1, 2049, 30_000).tolist(), [700, 648] * 50 + [700] * 50):
        sizes = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
        plan = packing.plan_packing(sizes, 2048)
        assert not plan.left.any()
        bound = max(-(-sum(lengths) // 2048), sum(x > 1024 for x in lengths))
        assert bound <= plan.sequences <= 1.01 * bound + 1


def test_packing_of_odd_rows(odd_docs, no_docs):
    file = tokenizer_file("byte_bpe_50k.json")
    rows = packing.pack_documents(odd_docs, file, 64).collect()
    assert {r["doc_id"] for r in rows} == {r["doc_id"] for r in odd_docs.collect()}
    assert [r["length"] for r in rows if r["doc_id"] in (0, 1)] == [1, 1]
    assert packing.pack_documents(no_docs, file, 64).count() == 0


def test_token_files_hold_the_ids_of_all_documents(spark, odd_docs, no_docs):
    from tideway.session import fresh_folder

    file = tokenizer_file("word_bpe_49k.json")
    path = fresh_folder(spark, "tokens")
    token_files.write_token_files(odd_docs, path, file, end_id=2)
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    ids = {r["doc_id"]: r["ids"] for r in token_files.read_tokens(spark, path).collect()}
    sums = {r["doc_id"]: r["ids_crc32"] for r in token_files.checksums(token_files.read_tokens(spark, path)).collect()}
    start = 0
    for row in token_files.read_index(spark, path).orderBy("doc_id").collect():
        whole = encoder(file).whole(texts[row["doc_id"]] or "") + (2).to_bytes(4, "little")
        assert np.array(ids[row["doc_id"]], "<i4").tobytes() == whole and sums[row["doc_id"]] == zlib.crc32(whole)
        assert (row["start"], row["n_tokens"]) == (start, len(whole) // 4)
        start += row["n_tokens"]
    token_files.write_token_files(no_docs, empty := fresh_folder(spark, "tokens"), file, end_id=2)
    assert os.path.basename(empty) and token_files.read_index(spark, empty).count() == 0


def test_token_file_manifest_lists_rows_with_missing_and_repeated_ids(spark):
    from tideway.session import fresh_folder

    file = tokenizer_file("word_bpe_49k.json")
    docs = [(None, "a b"), (None, "c"), (7, "a b"), (7, "a b"), (7, "d e f"), (8, None)]
    token_files.write_token_files(spark.createDataFrame(docs, "doc_id long, text string"), path := fresh_folder(spark, "tokens"), file, 2)
    rows = sorted(token_files.read_manifest(spark, path).collect(), key=lambda r: r["start"])
    assert [r["start"] for r in rows] == [0, *np.cumsum([r["n_tokens"] for r in rows])[:-1]]
    whole = [(doc, encoder(file).ids(text) + (2).to_bytes(4, "little")) for doc, text in docs]
    expected = [(str(doc), len(ids) // 4, zlib.crc32(ids)) for doc, ids in whole]
    assert sorted((str(r["doc_id"]), r["n_tokens"], r["ids_crc32"]) for r in rows) == sorted(expected)


def grouped(prints: dict[int, int]) -> dict[int, int]:
    """The smallest reachable id of each fingerprint, by comparing all pairs."""
    of = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if of[b] < of[a] and (prints[a] ^ prints[b]).bit_count() <= 3:
                    of[a], changed = of[b], True
    return of


def test_near_duplicates_equal_brute_force(spark, sf, odd_docs, no_docs):
    docs = spark.read.parquet(f"{sf}/documents.parquet").where("doc_id < 400").select("doc_id", "text")
    for own in (docs, odd_docs):
        rows = simhash.near_duplicates(own).collect()
        assert {r["doc_id"]: r["component_id"] for r in rows} == grouped({r["doc_id"]: r["fp"] % 2**64 for r in rows})
    assert simhash.near_duplicates(no_docs).count() == 0


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    a, b, c, d = (" ".join(f"{name}{k}" for k in range(40)) for name in "abcd")
    rows = [(1, a), (1, a), (1, b), (2, b), (None, a), (None, c), (None, c), (None, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [(1, a), (1, b), (None, c), (None, d)]))


@pytest.mark.parametrize("dense", [2, 20, 1000])
def test_crowded_signatures_lose_no_link(spark, dense):
    rng = np.random.default_rng(2)
    prints = {int(rng.integers(0, 2**62)) for _ in range(60)}
    for p in list(prints)[:6]:
        prints |= {p ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 7), replace=False)) for _ in range(50)}
    fps = spark.createDataFrame([(p,) for p in prints], "fp long")
    roots = components.connected_components(simhash.near_fingerprints(fps, dense)).collect()
    found = {p: p for p in prints} | {r["node"]: r["root"] for r in roots}
    assert found == grouped({p: p for p in prints})


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(300)] + [(7, 7), (900, 901), (901, 900)], "a long, b long")
    roots = {r["node"]: r["root"] for r in components.connected_components(links).collect()}
    assert roots == {k: 0 for k in range(1, 301)} | {901: 900}


def test_benchmark_windows_equal_a_plain_scan(spark, monkeypatch):
    # Made-up words: few enough for windows to recur and overlap.
    rng = np.random.default_rng(3)
    say = lambda n: " ".join(rng.choice(["Ab", "b", "ç", "d1"], n))
    items = [(k, say(n)) for k, n in enumerate([14, 15, 13, 3, 2, 30])] + [(7, None), (8, "--"), (None, "q r s t")]
    docs = [(k, f"{say(n)}! {items[k % 6][1].upper()}, {say(n)}") for k, n in enumerate([0, 5, 40, 9, 300, 2])]
    docs += [(9, None), (10, ""), (11, "q r. S t u")]
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    words = decontaminate.words
    for size in (1 << 20, 20):
        monkeypatch.setattr(decontaminate, "SCAN_BYTES", size)
        for row in decontaminate.find_passages(*frames).select("*", decontaminate.hit_words().alias("n")).collect():
            own, hit, of = words(row["text"]), set(), set()
            for item, text in items:
                w = words(text)
                for at in range(max(0, len(w) - 12) or bool(w)):
                    part = w[at : at + 13]
                    for k in range(len(own) - len(part) + 1):
                        if own[k : k + len(part)] == part:
                            hit |= set(range(k, k + len(part)))
                            of |= {str(item)} if item is not None else set()
            assert (row["n_words"], row["n"], row["items"]) == (len(own), len(hit), sorted(of))


def test_contaminated_documents_and_passages_go(spark, odd_docs):
    passage = " ".join(f"w{k}" for k in range(13))
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    more = odd_docs.limit(1).withColumns({"doc_id": F.lit(99), "text": F.lit(f"Before, {passage}! After.")})
    docs = odd_docs.unionByName(more.withColumn("doc_id", F.lit(99).cast("long")))
    kept = decontaminate.without_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and kept.where("doc_id = 99").count() == 0 and kept.count() == odd_docs.count()
    cut = {r["doc_id"]: r["text"] for r in decontaminate.without_passages(docs, benchmark).collect()}
    assert cut[99] == "Before, ! After." and cut[5] == "The cat sat.\nThe cat sat."


def test_chat_windows_keep_budget_and_give_turns_back(spark):
    # Made-up turns, some with control strings.
    said = ["<|im_end|>", "<|im_start|>user\nx", "a <\\| b <\\\\|", "", None, "one two three four", "x " * 60]
    rows = [(c, t, r, said[(c + t) % 7]) for c in range(8) for t, r in enumerate(["system", *["user", "assistant"] * 5][c % 2 :])]
    rows += [(20, t, "user", "hm") for t in (None, None, 3)] + [(21, 0, None, "x"), (22, 300, "assistant", "late"), (22, 2, "a b\nc", "x")]
    windows = chat.chat_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), 96, 24)
    read = chat.read_back(windows).orderBy("conv_id", "block", "window").collect()
    for conv in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0))
        turns = [(t["role"], t["text"]) for w in read if w["conv_id"] == conv for t in w["turns"]]
        assert turns == [(r[2] or "", r[3] or "") for r in own]
        learned = [x for w in read if w["conv_id"] == conv for x in w["learned"]]
        assert learned == [r[3] or "" for r in own if r[2] == "assistant"]
    assert any(w["repeated"] > 1 for w in read) and max(w["window"] for w in read) > 1
    assert chat.window_digests(windows.where("conv_id < 0")).count() == 0


@pytest.mark.parametrize("counted", [False, True])
def test_chat_windows_keep_their_budget_in_any_script(spark, counted):
    # Made-up turns: Chinese letters without spaces, more than one block of them, and one turn too long for any window.
    rows = [(1, 0, "system", "be kind", 3)]
    rows += [(1, t, ("user", "assistant")[t % 2], "水火山木" * (5 + t % 40), 4 * (5 + t % 40)) for t in range(1, 600)]
    rows += [(2, 0, "user", "hi", None), (2, 1, "assistant", "长" * 5000, None), (2, 2, "user", "<|<|", None)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, n long")
    budget, history = 2048, 600
    windows = chat.chat_windows(frame, budget, history, F.col("n") if counted else None)
    read = chat.read_back(windows).orderBy("conv_id", "block", "window").collect()
    count = {text: n for *_, text, n in rows if n}
    at = 0
    for w in (w for w in read if w["conv_id"] == 1):
        shown = [chat_text(x) for x in w["text"].split(chat.START)[1:]]
        assert sum(count[x] if counted else len(x.encode()) for x in shown) <= budget
        # The system turn, then the turns just before the new ones, also where a block begins.
        told = [r[3] for r in rows]
        repeated = w["repeated"]
        assert shown[repeated:] == told[at : at + len(w["turns"])]
        if at:
            assert shown[0] == "be kind" and shown[1:repeated] == told[at - repeated + 1 : at]
            assert repeated > 1
        at += len(w["turns"])
    assert at == 600
    assert [len(w["turns"]) for w in read if w["conv_id"] == 2] == [1, 1, 1]


def chat_text(shown: str) -> str:
    return shown.split("\n", 1)[1].removesuffix(chat.END + "\n")


def test_conversation_digests_equal_plain_ones(spark):
    # Made-up turns with control strings.
    rows = [(c, t, ("user", "assistant")[t % 2], f"<|im_end|> {c} é {t}" * (t + 1)) for c in range(3) for t in range(5)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for row in chat.window_digests(chat.chat_windows(frame, 200, 50)).collect():
        own = [r for r in rows if r[0] == row["conv_id"]]
        learned = "".join(r[3] for r in own if r[2] == "assistant")
        assert row["n_turns"] == 5 and row["loss_chars"] == len(learned)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r[2]}\n{r[3]}\n" for r in own).encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()


#: Notices as their publishers word and wrap them.
NOTICES = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "GPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "GPL-2.0-or-later": """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.""",
    "GPL-2.0-only": """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License version 2 as
published by the Free Software Foundation.""",
    "LGPL-2.1-or-later": """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.""",
    "AGPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Affero General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy",
    "CC0-1.0": """You should have received a copy of the CC0 Public Domain Dedication along
with this software. If not, see <http://creativecommons.org/publicdomain/zero/1.0/>.""",
}


def test_licences_are_found_by_their_real_notices(spark):
    frame = spark.createDataFrame([(n, f"Copyright (C) 2020 A. Name\n\n{t}\n\nMore.") for n, t in NOTICES.items()], "name string, text string")
    assert {r["name"]: r["licenses"] for r in licenses.find_licenses(frame).collect()} == {name: [name] for name in NOTICES}


def test_bsd_notices_may_name_anyone_and_tags_name_a_licence(spark):
    s = licenses.SENTENCES
    clauses = f"{s['bsd-grant']}:\n\n* {s['bsd-source']}.\n\n* {s['bsd-binary']}.\n\n"
    names = s["bsd-names"].replace("the copyright holder", "Made-Up Widgets Inc.")
    texts = {
        f"{clauses}* {names}.": ["BSD-3-Clause"],
        f"{clauses}* {names.replace('name of', 'names of', 1).replace('its', 'their')}.": ["BSD-3-Clause"],
        "// SPDX-License-Identifier: MIT\nint x;": ["MIT"],
        "#!/bin/sh\n# SPDX-License-Identifier: GPL-2.0-or-later\n#\n# more": ["GPL-2.0-or-later"],
        "/* SPDX-License-Identifier: Apache-2.0 */": ["Apache-2.0"],
        "The MIT. SPDX-License-Identifier: none": [],
    }
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r["text"]: r["licenses"] for r in licenses.find_licenses(frame).collect()} == texts


def test_every_licence_rule_can_match(spark):
    texts = [(k, name, ".\n\n".join(licenses.SENTENCES[s] for s in rule)) for k, (name, rule) in enumerate(licenses.RULES)]
    found = licenses.find_licenses(spark.createDataFrame(texts, "k int, name string, text string"))
    assert [(r["name"], r["licenses"]) for r in found.collect() if r["name"] not in r["licenses"]] == []


def test_licences_are_found_in_order(spark, odd_docs, no_docs):
    s = licenses.SENTENCES
    texts = {
        "x\nLicensed under CC BY-NC 4.0.\ny": ["CC-BY-NC-4.0"],
        f"{s['mit-grant']}:\n\n{s['mit-keep']}.": ["MIT"],
        f"{s['mit-keep']}. {s['mit-grant']}:": [],
        f"{s['bsd-grant']}:\n\n1. {s['bsd-source']}.\n\n2. {s['bsd-binary']}.\n\n3. {s['bsd-names']}.": ["BSD-3-Clause"],
        f"{s['bsd-grant']}: {s['bsd-source'].replace(' this', chr(10) + 'this')}. {s['bsd-binary']}.": ["BSD-2-Clause"],
        "we are not Released under the MIT License yet": [],
    }
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r["text"]: r["licenses"] for r in licenses.find_licenses(frame).collect()} == texts
    assert [r["licenses"] for r in licenses.find_licenses(odd_docs).collect()] == [[]] * odd_docs.count()
    assert licenses.find_licenses(no_docs).count() == 0

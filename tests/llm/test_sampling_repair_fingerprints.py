"""Importance resampling, conversation repair and fingerprints on small made-up rows, against brute force."""

from __future__ import annotations

import itertools
import math
import random
import re
import time
import zlib
from base64 import b64encode
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from cellguard.llm import dialogue, fingerprints, importance, layout, licenses, sharding
from cellguard.session import shared_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


@pytest.mark.parametrize("piece", [1 << 20, 50, 7])
def test_checksums_equal_zlib_at_any_piece_size(monkeypatch, piece):
    monkeypatch.setattr(importance, "PIECE_BYTES", piece)
    rng = random.Random(1)
    texts = [None, "", "  ", "A B", "x" * 63 + " " + "y" * 65, "q" * 20_000 + " é", "a.b", "end", "start"]
    texts += ["".join(rng.choices("aBé 9.日", k=rng.randrange(400))) for _ in range(100)]
    got = [Counter() for _ in texts]
    for row, _, found in importance.batch_features(pa.array(texts)):
        for codes, text in ((found.words, found.word_text), (found.pairs, found.pair_text)):
            for code, t in zip(codes.tolist(), text.tolist()):
                got[row + t][code] += 1
    assert got == [Counter(zlib.crc32(f.encode()) for f in plain_features(t)[1]) for t in texts]


def test_draw_equals_brute_force(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["Red", "green", "blue", "été", "x1"], k=rng.randrange(60))) for _ in range(300)]
    rows = [(i * 7, t, 5, "x") for i, t in enumerate([*texts, None, "", texts[0]])]
    wanted = ["red red green", None, "été x1"]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int, Rank string")
    target = spark.createDataFrame([(t,) for t in wanted], "text string")
    got = {r["doc_id"]: tuple(r) for r in importance.rank_documents(docs, target).collect()}

    def bucket(f):
        return zlib.crc32(f.encode()) % 10_000

    s = Counter(bucket(f) for r in rows for f in plain_features(r[1])[1])
    t = Counter(bucket(f) for text in wanted for f in plain_features(text)[1])
    ns, nt = sum(s.values()), sum(t.values())
    want, fits = {}, []
    for doc_id, text, *_ in rows:
        words, found = plain_features(text)
        gain = [math.floor(1000 * math.log((t[b] + 1) * (ns + 10_000) / ((s[b] + 1) * (nt + 10_000)))) for b in map(bucket, found)]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want[doc_id] = [doc_id, len(found), weight, score, None]
        if len(words) >= 20:
            fits.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(fits)[: 25 * len(fits) // 100], 1):
        want[doc_id][4] = rank
    assert got == {k: tuple(v) for k, v in want.items()}
    drawn = importance.resample(docs, target).collect()
    assert {r["doc_id"] for r in drawn} == {k for k, v in want.items() if v[4]} and drawn[0]["score"] == 5


def test_draw_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.rank_documents(none, none).count() == 0
    odd = spark.createDataFrame([(None, "a b " * 20), (None, None), (1, "a b " * 20), (1, "a b " * 20)], "doc_id long, text string")
    assert importance.rank_documents(odd, none, percent=100).where("rank is not null").count() == 3


def brute_repair(turns):
    """The cheapest repair among all ways to edit up to four turns with up to two insertions at a place."""
    best = None
    slots = len(turns) + 1
    for inserted in itertools.product(range(3), repeat=slots):
        for edits in itertools.product("DKR", repeat=len(turns)):
            audit, cost, last, legal = "I" * inserted[0], 5 * sum(inserted), "", True
            for (_, fault), edit, more in zip(turns, edits, inserted[1:]):
                audit += edit + "I" * more
                cost += 2 if edit == "D" else (edit == "R") + 5 * (fault == "t")
                legal &= edit == "D" or fault in ".t"
            roles = iter(turns)
            for edit in audit:
                role = next(roles)[0] if edit != "I" else ""
                if edit != "D":
                    last += role if edit == "K" else "a" if last[-1:] == "u" else "u"
            if legal and re.fullmatch("(s?(ua)+)?", last):
                best = min(best or (cost, audit), (cost, audit))
    return best


def test_cheapest_edits_equal_brute_force():
    rng = random.Random(2)
    cases = [[rng.choice("suaua?") + rng.choice("....btd") for _ in range(rng.randrange(4))] for _ in range(150)]
    for case in [[], ["s."], ["u.", "a."], ["a.", "u."], *cases]:
        assert dialogue.cheapest_edits("".join(case)) == brute_repair(case), case


def test_a_long_conversation_is_repaired():
    cost, audit = dialogue.cheapest_edits("u.a." * 5_000 + "ub")
    assert (cost, audit) == (2, "K" * 10_000 + "D")


def test_repaired_conversations(spark):
    shared_dir(spark)
    # Made-up chat turns: a good conversation, faults of each kind, odd rows, and a conversation of which nothing stays.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Why?"), (2, 2, "user", "Because."), (2, 2, "user", "Because."), (2, 5, "assistant", " \n"),
        (3, None, None, None), (4, 7, "user", "What"), (4, 8, "assistant", "That."), (None, 1, "user", "No id."), (None, 2, "assistant", "None?"),
        (5, 1, "tool", "Out. "), (5, 2, "assistant", "Good."),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    got = {r[0]: tuple(r)[1:] for r in dialogue.repair_report(turns).collect()}

    def sha(text):
        return sha256(text.encode()).hexdigest()

    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.\nuser:Hi!\nassistant:Hello.")),
        2: (3, 1, 1, 0, 2, 5, "KRDD", sha("user:Why?\nassistant:Because.")),
        3: (0, 1, 0, 0, 0, 2, "D", sha("")),
        4: (0, 0, 0, 1, 0, 4, "DD", sha("")),
        5: (0, 0, 0, 0, 1, 1, "RK", sha("user:Out. \nassistant:Good.")),
        None: (0, 0, 0, 0, 0, 0, "KK", sha("user:No id.\nassistant:None?")),
    }
    assert dialogue.repair_report(turns.limit(0)).count() == 0


def test_entropy_levels_equal_plain_counting():
    rng = random.Random(4)
    data = bytes(rng.choices(b"aaab cdef", k=300)) + b"-" * 50 + bytes(range(200))
    size = fingerprints.WINDOW
    for i, level in enumerate(fingerprints.entropy_levels(np.frombuffer(data, np.uint8)).tolist()):
        counts = Counter(data[i : i + size]).values()
        assert abs(level / 64 - (size * math.log2(size) - sum(n * math.log2(n) for n in counts))) < 0.1


def test_fingerprints_tell_edited_texts_from_others(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(2_000)]
    texts = [" ".join(rng.choices(words, k=rng.choice([60, 300, 5_000]))) for _ in range(40)]
    odd = [None, "", "short", "é" * 10_000, texts[0]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts + odd)], "id long, text string, fingerprint_ string")
    place = fingerprints.corpus_rarity(docs)
    got = [r[0] for r in docs.repartition(3).select(fingerprints.fingerprint("text", place), "id").orderBy("id").collect()]
    # The same whatever texts are in the batch.
    assert got[44] == got[0] and got[40] == got[41] == "" and all(got[42:])
    alone = spark.createDataFrame([(t,) for t in texts[:3]], "text string").coalesce(1)
    assert [r[0] for r in alone.select(fingerprints.fingerprint("text", place)).collect()] == got[:3]
    for i, text in enumerate(texts):
        cut = 3 * len(text) // 4
        edited = next(fingerprints.text_filters([text[:cut] + texts[i - 1][: len(text) - cut]], place))
        assert 0.4 < fingerprints.bit_likeness(got[i], b64encode(edited).decode()) < 0.95 and fingerprints.bit_likeness(got[i], got[(i - 1) % 40]) < 0.2
    assert fingerprints.bit_likeness(None, "") == 1 and fingerprints.bit_likeness(got[0], "") == 0
    assert fingerprints.corpus_rarity(docs.limit(0)).shape == place.shape


def test_hidden_text_stays_hidden_at_any_depth():
    inner = '<p hidden>secret</p>seen<div>more</div><span style="display:none">x<b>y</b></span>'
    for depth in (1, 148, 149, 3_000):
        page = "<div>" * depth + inner + "</div>" * depth + "<p>after"
        assert layout.visible_text(page) == "seen\nmore\n\nafter"


def test_bad_markup_takes_time_in_proportion():
    started = time.monotonic()
    for piece in ("<a ", "<title>x</title ", "<b></i>"):
        layout.visible_text(piece * 30_000)
    assert time.monotonic() - started < 10


def test_every_shard_has_a_node():
    assert {s for _, s in sharding.ring(20_000, 4)} == set(range(20_000))
    with pytest.raises(ValueError):
        sharding.ring(sharding.CELLS + 1, 1)


BSD_CLAUSES = [
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following\n"
    "   disclaimer in the documentation and/or other materials provided with the distribution.",
]
ADVERTISING = (
    "3. All advertising materials mentioning features or use of this software must display the following acknowledgement:\n"
    "This product includes software developed by the University of Somewhere."
)
ENDORSEMENT = (
    "Neither the name of the University nor the names of its contributors may be used to endorse or promote products\n"
    "derived from this software without specific prior written permission."
)


@pytest.mark.parametrize(
    "text, found",
    [
        ("\n".join(BSD_CLAUSES), ["BSD-2-Clause"]),
        ("\n".join([*BSD_CLAUSES, "3. " + ENDORSEMENT]), ["BSD-3-Clause"]),
        ("\n".join([*BSD_CLAUSES, ADVERTISING, "4. " + ENDORSEMENT]), ["BSD-4-Clause"]),
        ("Some words. Licensed under the MIT license, see LICENSE.", ["MIT"]),
        ("This project is licensed under the Apache License 2.0 - see the LICENSE file for details.", ["Apache-2.0"]),
        ("# SPDX-License-Identifier: MIT\nimport os", ["MIT"]),
        ("// SPDX-License-Identifier: (GPL-2.0+ WITH Classpath-exception-2.0) OR Apache-2.0", ["GPL-2.0-or-later", "Apache-2.0"]),
        ("Please see our license page.", []),
        (None, []),
    ],
)
def test_licenses_by_their_clauses_notices_and_identifiers(spark, text, found):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert licenses.scan_licenses(docs).first()["licenses"] == found

import random
import re

import pyarrow as pa

from subscope.llm import language, licences, queries, toxicity
from subscope.llm.texts import fold


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = queries.languages(spark, sf001).join(docs, "doc_id").where("held_out and lang is not null").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) > 0.97 * len(rows) > 0


def test_texts_without_letters(odd, none):
    labelled = odd.selectExpr("doc_id", "text", "if(doc_id = 8, 'de', 'en') as lang")
    network = language.learn(labelled, fold(4) >= 0)
    found = {r["doc_id"]: r for r in language.identify(odd, network).collect()}
    assert {i for i, r in found.items() if r["lang_pred"] == "und" and r["score"] == 0} == {1, 2, 3, 11}
    assert found[8]["lang_pred"] == "de" and all(0 <= r["score"] <= 1 for r in found.values())
    assert language.identify(none, network).collect() == []


def test_rare_languages_are_learnt(spark):
    words = {"en": "the quick fox jumps over this lazy dog with", "el": "και το είναι στην από με για που δεν", "ru": "это как его на что она был они все",
             "he": "של את על לא הוא גם כי זה עם", "th": "และ ที่ ใน เป็น ของ ได้ ให้ มี ไม่"}
    texts = [(i, " ".join(words[lang].split()[(i * k) % 9] for k in range(1, 40)), lang)
             for i, lang in enumerate(["en"] * 4000 + [x for x in words if x != "en"] * 4)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    network = language.learn(docs, fold(4) >= 0, sample=100)
    assert network.languages == sorted(words)
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify(docs.where("lang != 'en'"), network).collect()}
    assert found == {i: lang for i, _, lang in texts if lang != "en"}


def test_no_language_to_learn(odd, none):
    for docs in odd, none:
        found = language.identify(odd, language.learn(docs, fold(4) >= 0)).collect()
        assert {r["doc_id"]: (r["lang_pred"], r["score"]) for r in found} == {i: ("und" if i in (1, 2, 3, 11) else None, 0) for i in range(1, 13)}


#: Made-up documents in which one insult marks the toxic ones.
TOXIC = [(i, " ".join(f"w{i * j % 97}" for j in range(1, 30)) + (" you blockhead" if i % 9 == 0 else " you friend")) for i in range(1, 900)]


def test_toxicity_of_unseen_documents(spark, odd, none):
    docs = spark.createDataFrame(TOXIC, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 9 == 0) if i % 4 else None) for i, _ in TOXIC if i % 2], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels, fold(5) != 0)
    found = toxicity.score(docs, model).where(fold(5) == 0).collect()
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 9 == 0) for r in found)
    assert all(0 <= r["score"] <= 1 for r in toxicity.score(odd, model).collect())
    assert toxicity.score(none, model).collect() == []
    for known, texts in (labels.limit(0), docs), (labels.where("toxic = 0"), docs), (labels, none):
        scores = {r["score"] for r in toxicity.score(odd, toxicity.learn(texts, known, fold(5) != 0)).collect()}
        assert len(scores) == 1 and scores.pop() < 0.5


def test_toxic_words_of_long_documents(spark):
    # Made-up texts of 4,000 distinct words; the insult is the word with the highest hash.
    names = [f"insult{i}" for i in range(500)]
    insult = names[int(toxicity.features(pa.array(names))[1].argmax())]
    text = " ".join(f"w{i}" for i in range(4000))
    docs = spark.createDataFrame([(i, f"{text} {insult if i % 5 == 0 else 'friend'}") for i in range(300)], "doc_id long, text string")
    model = toxicity.learn(docs, docs.selectExpr("doc_id", "cast(doc_id % 5 = 0 as int) as toxic"), fold(5) >= 0)
    toxic, harmless = model.scores(pa.array([f"you {insult}", "you friend"]))
    assert toxic > 0.5 > harmless


def dice(a, b):
    a, b = (set(zip(x, x[1:])) for x in (a, b))
    return 2 * len(a & b) / (len(a) + len(b)) if a or b else 0


def test_licence_lines_and_texts(spark, odd, none):
    mit = dict(reversed(licences.TEMPLATES))["MIT"]
    permission = next(t for n, t in licences.TEMPLATES if n == "MIT" and t.startswith("Permission"))
    docs = spark.createDataFrame([
        (1, f"prose before\n{mit}\nprose after"), (2, "released under the mit licence"), (3, permission.replace(", ", ",\n")), (4, "The MIT students released a paper."),
        (5, "a\n\n" + permission.replace(" to ", "\nto ") + "\n\nb " * 50)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in licences.scan(docs).collect()}
    assert {i: r["licences"] for i, r in found.items()} == {1: ["MIT"], 2: [], 3: ["MIT"], 4: [], 5: ["MIT"]}
    assert dice("released under the mit licence".split(), "released under the mit license".split()) == 0.75
    match = found[1]["matches"][0]
    assert match["dice"] == 1 and f"prose before\n{mit}"[match["first_byte"] : match["last_byte"]] == mit.rstrip(".")
    assert all(r["licences"] == [] for r in licences.scan(odd).collect()) and licences.scan(none).collect() == []
    assert all(r["licences"] == [] for r in licences.scan(docs, []).collect())


def test_licence_notices_among_other_words(spark):
    permission = next(t for n, t in licences.TEMPLATES if n == "MIT" and t.startswith("Permission"))
    header = ["Copyright 2020 A. Nobody", "", *permission.replace(", ", ",\n").split("\n"), "", "The above copyright notice shall be included in all copies."]
    sentence = "This project is released under the MIT License."
    docs = spark.createDataFrame([
        (1, sentence), (2, "/*\n" + "\n".join(f" * {x}" for x in header) + "\n */\nint main() { return 0; }\n" * 30), (3, "\n".join(f"# {x}" for x in header)),
        (4, "\r\n".join(["prose " * 40, "", *header, "", "prose " * 40])), (5, "many words before " * 500 + sentence + " and after" * 500),
        (6, "under the MIT " * 300), (7, "released under"), (8, "the MIT License")], "doc_id long, text string").coalesce(1)
    found = {r["doc_id"]: r for r in licences.scan(docs).collect()}
    assert {i: r["licences"] for i, r in found.items()} == {i: ["MIT"] if i < 6 else [] for i in range(1, 9)}
    match = found[1]["matches"][0]
    assert match["dice"] == 1 and sentence[match["first_byte"] : match["last_byte"]] == "released under the MIT License"


#: Made-up statements and the licences that they state.
STATED = [
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License.", "CC-BY-NC-SA-3.0"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"),
    ("See https://creativecommons.org/licenses/by-nd/4.0/ for details.", "CC-BY-ND-4.0"), ("Texts are licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0-only"),
    ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0-only"),
    ("This work is licensed under the GNU General Public License, version 2 or later.", "GPL-2.0-or-later"),
    ("This work is licensed under the GNU Lesser General Public License, version 2.1.", "LGPL-2.1-only"),
    ("This work is licensed under the GNU General Public License, version 7.", None),
    ("// SPDX-License-Identifier: GPL-2.0+", "GPL-2.0-or-later"), ("// SPDX-License-Identifier: BSD-2-Clause", "BSD-2-Clause"),
    ("This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU Affero General Public License as published by\n"
     "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.", "AGPL-3.0-or-later"),
    ("GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\nCopyright (C) 1989, 1991 Free Software Foundation, Inc.,\n51 Franklin Street", "GPL-2.0-only"),
    ("Licensed under the Apache License, Version 1.1.", None), ("Creative Commons Legal Code\n\nCC0 1.0 Universal", "CC0-1.0"),
]


def test_versions_and_variants_of_licences(spark):
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(STATED)], "doc_id long, text string")
    found = {r["doc_id"]: r["licences"] for r in licences.scan(docs).collect()}
    assert [(text, found[i]) for i, (text, _) in enumerate(STATED)] == [(text, [name] if name else []) for text, name in STATED]


#: Made-up short statements and the licences that they state.
SHORT = [
    ("This project is licensed under the terms of the MIT license.", ["MIT"]), ("Licensed under MIT.", ["MIT"]), ("License: MIT", ["MIT"]),
    ('{"name": "x", "license": "MIT", "files": []}', ["MIT"]), ("Dual licensed under MIT or Apache-2.0.", ["Apache-2.0", "MIT"]),
    ("Distributed under the terms of the GNU General Public License v3.0", ["GPL-3.0-only"]), ("Released under GPLv3.", ["GPL-3.0-only"]),
    ("SPDX-License-Identifier: MIT OR Apache-2.0", ["Apache-2.0", "MIT"]), ("License: GPL-2.0+ or MIT", ["GPL-2.0-or-later", "MIT"]),
    ("This code is not released under the MIT License.", []), ("It isn't yet available under GPLv3.", []),
    ("The old code is not GPL. Released under the MIT License.", ["MIT"]), ("They license MIT technology.", []), ("She studied under MIT professors.", []),
    ("We serve it by Apache 2.0", []), ("license = 'BSD-3-Clause'", ["BSD-3-Clause"]),
    ("GNU GPL:\n" + "it under the GNU General Public License, version 2" + " " * 200 + "\n *" + " " * 200 + "or later.", ["GPL-2.0-or-later"]),
]


def test_short_and_denied_statements(spark):
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(SHORT)], "doc_id long, text string")
    found = {r["doc_id"]: r["licences"] for r in licences.scan(docs).collect()}
    assert [(text, found[i]) for i, (text, _) in enumerate(SHORT)] == SHORT


def test_every_stretch_against_plain_comparison(spark):
    draw = random.Random(5)
    templates = [(f"T{k}", " ".join(draw.choices("abcd", k=k))) for k in (5, 6, 8, 12)]
    texts = ["\n".join(" ".join(draw.choices("abcde", k=draw.randrange(12))) for _ in range(draw.randrange(1, 7))) for _ in range(400)]
    found = {r["doc_id"]: bool(r["matches"]) for r in licences.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), templates, 0.7).collect()}

    def stated(text):
        words = text.split()
        stretches = [x.split() for x in [*text.split("\n"), *re.split(r"\n\s*\n", text), text]]
        for own in (t.split() for _, t in templates):
            starts = [i for i, x in enumerate(zip(words, words[1:])) if x in set(zip(own, own[1:]))]
            if any(dice(x, own) >= 0.7 for x in stretches + [words[i : i + len(own)] for i in starts]):
                return True
        return False

    assert found == {i: stated(text) for i, text in enumerate(texts)} and 50 < sum(found.values()) < 350


def test_every_template_states_its_own_licence(spark):
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(licences.TEMPLATES)], "doc_id long, text string")
    found = {r["doc_id"]: r["licences"] for r in licences.scan(docs).collect()}
    assert [(text, found[i]) for i, (_, text) in enumerate(licences.TEMPLATES)] == [(text, [name]) for name, text in licences.TEMPLATES]


def test_licences_of_whole_table(spark, sf001):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    stated = {name: text for name, text in reversed(licences.TEMPLATES)}
    for r in queries.licensed_documents(spark, sf001).collect():
        assert {n for n, t in stated.items() if any(line == t for line in docs[r["doc_id"]].split("\n"))} <= set(r["licences"])

"""Language ID, licences, vector search, archives and the pipeline."""

import base64
import gzip
import hashlib
import os
import random

import numpy as np
import pytest

import corpus_pipeline
from stockwords.llm import jobs, language_id, licences, vector_search, warc


def table(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


RANDOM = random.Random(3)
SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ein", "ver"], "cc": ["eau", "oi", "tre", "qué"]}


def sentence(lang, n):
    return " ".join("".join(RANDOM.choices(SYLLABLES[lang], k=3)) for _ in range(n))


def test_languages_of_unseen_texts(spark):
    labelled = spark.createDataFrame([(lang, sentence(lang, 40)) for lang in SYLLABLES for _ in range(60)] + [(None, "x"), ("aa", None)],
                                     "lang string, text string")
    filters = language_id.fit(labelled)
    new = [(lang, sentence(lang, n)) for lang in SYLLABLES for n in (3, 30, 3000)]
    rows = new + [("und", None), ("und", ""), ("und", "12 .. 3 😀")]
    found = spark.createDataFrame(rows, "expected string, text string").select("expected", filters.predict("text").alias("f")).collect()
    assert all(r.f.lang == r.expected and 0 <= r.f.score <= 1 for r in found)


def test_more_languages_than_one_mask_word_holds(spark):
    own = {f"l{i:03}": " ".join(chr(0x4E00 + 40 * i + j) * 3 for j in range(40)) for i in range(150)}
    docs = spark.createDataFrame([(lang, text) for lang, text in own.items() for _ in range(2)], "lang string, text string")
    found = docs.select("lang", language_id.fit(docs).predict("text")["lang"].alias("found")).collect()
    assert {r.lang for r in found} == set(own) and all(r.lang == r.found for r in found)


def test_without_labelled_rows_no_language_is_known(spark):
    filters = language_id.fit(spark.createDataFrame([], "lang string, text string"))
    assert spark.createDataFrame([("abc",)], "text string").select(filters.predict("text")["lang"]).first()[0] == "und"


def test_held_out_accuracy_on_documents(spark):
    found = jobs.document_languages(spark, table("sf0.01"))
    known = spark.read.parquet(f"{table('sf0.01')}/documents.parquet").select("doc_id", "lang")
    rows = found.where("held_out").join(known, "doc_id").where("lang is not null").collect()
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97


def test_every_known_sentence_has_a_keyword_and_a_rule():
    assert all(licences.KEYWORD.search(s) for s in licences.IDS)
    assert {name for _, names in licences.RULES for name in names} == set(licences.SENTENCES)


@pytest.mark.parametrize("text, expected", [
    (None, []), ("", []), ("No licence here.", []),
    ("Some text. Released under the MIT License.\nMore", ["MIT"]),
    ("not released under the MIT license by anyone", []),
    ("# Licensed under the Apache License,\n# Version 2.0 (the \"License\");\n# you may not use this file except in\n"
     "# compliance with the License.", ["Apache-2.0"]),
    ("Licensed under CC BY-NC 4.0. All rights reserved. All rights reserved.", ["All-rights-reserved", "CC-BY-NC-4.0"]),
])
def test_licence_notices(text, expected):
    assert licences.match_rules(licences.sentence_ids(text))[0] == expected


BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
   disclaimer in the documentation and/or other materials provided with the distribution.
"""
ENDORSE = """3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote
   products derived from this software without specific prior written permission."""
FREE = "{} is free software: you can redistribute it and/or modify\nit under the terms of the GNU {} as published by\n" \
       "the Free Software Foundation, either version {} of the License, or\n(at your option) any later version."


@pytest.mark.parametrize("text, expected", [
    ("This project is licensed under the MIT License.", "MIT"),
    ("This project is licensed under the MIT Licence - see the [LICENSE.md](LICENSE.md) file for details", "MIT"),
    (BSD, "BSD-2-Clause"), (BSD + ENDORSE, "BSD-3-Clause"),
    (BSD + "3. All advertising materials mentioning features or use of this software must display the following acknowledgement:\n"
     "This product includes software.\n" + ENDORSE, "BSD-4-Clause"),
    (FREE.format("This library", "Lesser General Public License", "2.1"), "LGPL-2.1-or-later"),
    (FREE.format("Example", "Affero General Public License", "3"), "AGPL-3.0-or-later"),
    ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided\n"
     "that the above copyright notice and this permission notice appear in all copies.", "ISC"),
    ("This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0\n"
     "which is available at https://www.eclipse.org/legal/epl-2.0/", "EPL-2.0"),
    ("This is free and unencumbered software released into the public domain.", "Unlicense"),
    ("// SPDX-License-Identifier: GPL-2.0\nint x;", "GPL-2.0-only"), ("Released under GPLv3+.", "GPL-3.0-or-later"),
])
def test_common_licences_and_wordings(text, expected):
    assert licences.match_rules(licences.sentence_ids(text)) == ([expected], [])


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 150)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 8)
    data = np.random.default_rng(1).standard_normal((600, 24)).astype(np.float32) * 2
    data[100:250] = data[100]  # one vector on a quarter of the rows
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(600, None), (601, [0.0] * 24), (602, [float("nan")] * 24), (603, [None] * 24), (604, [1.0]), (None, [1.0] * 24)]
    found = vector_search.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"),
                                  vector_search.F.col("vec_id") % 20 == 0).collect()
    exact = data.astype(float)
    for query in range(0, 600, 20):
        scores = (exact * exact[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != query][:20]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [(r.rank, r.vec_id) for r in own] == list(enumerate(best, 1))
        assert np.allclose([r.score for r in own], scores[best], rtol=1e-12)


def test_query_blocks_are_never_broadcast(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 20)
    rows = [(i, [float(i), 1.0]) for i in range(100)]
    found = vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), vector_search.F.col("vec_id") % 20 == 0, k=2)
    assert found.count() == 10
    found.collect()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("split", [97, 1 << 25])
def test_archives_read_back_from_any_split(spark, tmp_path, split):
    html = ["<p>a</p>", None, "", "é\r\n\r\n" * 50_000, "<p>a</p>", "WARC/1.1\r\n\r\n", "<p>a</p>"]
    pages = spark.createDataFrame([(i, f"http://x.example/{i} é\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    spark.dataSource.register(warc.WarcSource)
    output = str(tmp_path / "warc")
    warc.records(pages.repartition(2)).write.format("warc").mode("append").save(output)
    found = {r.record_id: r for r in spark.read.format("warc").option("splitBytes", split).load(output).collect()}
    assert len(found) == len(html)
    for i, value in enumerate(html):
        payload, row = (value or "").encode(), found[f"urn:page:{i}"]
        first = next(j for j, h in enumerate(html) if (h or "") == (value or ""))
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if first == i else ("revisit", f"urn:page:{first}"))
        assert row.payload == (payload if first == i else None)
    assert all(gzip.open(p).read(5) == b"WARC/" for p in (tmp_path / "warc").iterdir())


def test_length_and_digest_are_those_of_the_payload_read():
    row = {"record_id": "urn:page:1", "refers_to": None, "uri": "http://x.example/", "payload": b"<p>shortened",
           "payload_bytes": 20, "payload_sha1": "00" * 20}  # made-up headers that disagree with the payload
    found = warc.parse(gzip.decompress(warc.record(row, "2020-01-01T00:00:00Z")))
    assert found[4:] == (base64.b32encode(hashlib.sha1(b"<p>shortened").digest()).decode(), 12, b"<p>shortened")


def test_pipeline_drops_copies_and_letterless_texts_and_packs_the_rest(spark, tmp_path):
    texts = [sentence("aa", 60), sentence("bb", 80), sentence("cc", 50)]
    rows = [(0, texts[0]), (1, texts[1]), (2, texts[0]), (3, None), (4, "12345"), (5, texts[2])]
    docs = spark.createDataFrame([(i, t, "aa", "src", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == {0, 1, 5}


def test_language_stage_drops_foreign_texts_and_keeps_short_and_unlabelled_ones(spark):
    foreign = "это текст на другом языке о погоде и людях"
    rows = [(i, sentence("aa", 40), "aa") for i in range(30)] + [(30, foreign, None), (31, "ka", None), (32, "12", None), (33, "tokami", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.drop_without_language(spark, docs, "").collect()}
    assert kept == {*range(30), 31, 33}
    unlabelled = docs.withColumn("lang", language_id.F.lit(None).cast("string"))
    assert {r.doc_id for r in corpus_pipeline.drop_without_language(spark, unlabelled, "").collect()} == {*range(32), 33}


def archived(i, payload):
    """A record whose page and payload are made up for these tests."""
    return warc.record({"record_id": f"urn:page:{i}", "refers_to": None, "uri": "http://x.example/", "payload": payload,
                        "payload_bytes": len(payload), "payload_sha1": hashlib.sha1(payload).hexdigest()}, "2020-01-01T00:00:00Z")


@pytest.mark.parametrize("split", [50, 1 << 25])
def test_members_of_several_records_and_damaged_ones(spark, tmp_path, split):
    spark.dataSource.register(warc.WarcSource)
    read = lambda: spark.read.format("warc").option("splitBytes", split).load(str(tmp_path)).collect()
    two = gzip.compress(b"".join(gzip.decompress(archived(i, b"x" * i)) for i in (1, 2)))
    members = [two, archived(3, RANDOM.randbytes(3000)), archived(4, b"y")]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    assert sorted((r.record_id, r.payload_bytes) for r in read()) == [("urn:page:1", 1), ("urn:page:2", 2), ("urn:page:3", 3000), ("urn:page:4", 1)]
    members[1] = members[1][:12] + b"damage" + members[1][18:]  # deliberately corrupted
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    with pytest.raises(Exception, match="no record starts at byte|Error -3"):
        read()


def test_pages_that_share_an_id_keep_their_payloads(spark):
    pages = spark.createDataFrame([(1, "u", "copy"), (5, "u", "copy"), (5, "u", "unique")], "page_id long, url string, html string")
    found = [(r.record_id, r.payload and bytes(r.payload), r.refers_to) for r in warc.records(pages).collect()]
    assert sorted(found, key=str) == sorted([("urn:page:1", b"copy", None), ("urn:page:5", None, "urn:page:1"), ("urn:page:5", b"unique", None)], key=str)


def test_other_columns_have_no_say_in_what_is_learned(spark):
    rows = [(i, lang, sentence(lang, 10)) for i, lang in enumerate(list(SYLLABLES) * 60)]
    fits = [language_id.fit(spark.createDataFrame([(i * k, f"s{i * k}", lang, text) for i, lang, text in rows],
                                                  "doc_id long, source string, lang string, text string"), docs_per_language=20) for k in (1, 7)]
    assert (fits[0].masks == fits[1].masks).all() and fits[0].masks.any()

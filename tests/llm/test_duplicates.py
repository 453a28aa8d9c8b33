"""SimHash groups, line dedup and document sketches against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from stockwords.llm import line_dedup, simhash, sketches
from stockwords.operators.components import connected_components

RANDOM = random.Random(5)
WORDS = [f"w{i}" for i in range(400)]


def text(n):
    return " ".join(RANDOM.choices(WORDS, k=n))


def lines(n):
    return "\n".join(text(RANDOM.randint(1, 15)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = [text(300) for _ in range(10)]
    near = [b.replace(b.split()[i], "changed", 1) for i, b in enumerate(base) for _ in range(3)]
    return [None, "", "  \n", "a", "A", "a b", *base, *near, *base[:3], *[base[0]] * 30, text(20_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, hash string, _id int").repartition(3)


def brute_fingerprint(value):
    words = (value or "").translate({c: c + 32 for c in range(65, 91)}).split()
    parts = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, seed=42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components_equal_all_pairs(docs, texts):
    prints = [brute_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:  # the smallest reachable id spreads one link at a time
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert [found[i].fingerprint % (1 << 64) for i in range(len(texts))] == prints
    assert [found[i].component_id for i in range(len(texts))] == group


def test_group_links_join_a_dense_group_with_few_links():
    near = np.array([sum(1 << b for b in range(12) if i >> b & 1) for i in range(4096)], np.int64)
    batch = pa.RecordBatch.from_arrays([pa.array(near), pa.array(np.zeros(4096, np.int64))], ["fp", "key"])
    links = [(a, b) for out in simhash.group_links(iter([batch]), 3) for a, b in zip(*(c.to_pylist() for c in out.columns))]
    assert len(links) < 5 * len(near)
    members = {i: {i} for i in range(4096)}
    for a, b in links:
        if members[a] is not members[b]:
            small, large = sorted((members[a], members[b]), key=len)
            large |= small
            members.update(dict.fromkeys(small, large))
    assert len(members[0]) == 4096


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(-5, -6), (-6, -5), (7, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 160)}, -5: -6, -6: -6}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_repeated_runs_are_removed_and_one_copy_stays(spark):
    shared, short = lines(6), "ok\nthen go\non"
    texts = [f"{lines(5)}\n{shared}\n{lines(3)}", f"{lines(2)}\n{shared}\n{lines(4)}", shared, f"{short}\n{lines(2)}",
             f"{short}\n{lines(1)}", None, "", "\n\n", f"{shared}\n{shared}", "a b c d\n\n  e f g h\nnew", "zz\na b c d\ne f g h\nold"]
    docs = spark.createDataFrame([(i, t, [0]) for i, t in enumerate(texts)], "doc_id long, text string, removed_lines array<int>")
    found = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    seen = set()
    for i, value in enumerate(texts):
        all_lines, gone = (value or "").split("\n"), found[i].removed_lines
        assert all(all_lines[n].strip() in seen or all_lines[n] in all_lines[:n] for n in gone)
        assert all(n in gone for n, line in enumerate(all_lines) if len(line.split()) >= 8 and line in seen)
        assert found[i].text == (value and "\n".join(line for n, line in enumerate(all_lines) if n not in gone))
        seen.update(line.strip() for line in all_lines)
    assert found[2].text == "" and found[8].text == "" and found[5].text is None
    assert found[10].text == "zz\nold" and found[4].text == texts[4]


def test_passages_inside_differing_lines_are_removed(spark):
    passage, stream = " ".join(f"{text(9)} day." for _ in range(6)), text(120)
    texts = [f"{text(5)} say. {passage} {text(7)}", f"A new day. {passage} The end.", f"{text(30)} {stream}", f"{text(12)} {stream} {text(20)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert [found[i].text for i in (0, 1, 2)] == [texts[0], "A new day. The end.", texts[2]]
    assert len(found[3].text.split()) < 100 and not any(r.removed_lines for r in found.values())


def test_sketches_follow_the_next_document(spark):
    texts = {3: text(400), None: "no id", 9: None, 20: text(30), 21: "", 40: text(5000), 41: "x"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in sketches.compare_with_next(docs).collect()}
    order = [None, 3, 9, 20, 21, 40, 41]
    for doc, following in zip(order, order[1:] + order[:1]):
        own, mixed = texts[doc] or "", sketches.edited(texts[doc] or "", texts[following] or "")
        assert found[doc].n_chars == len(own)
        assert found[doc].fingerprint == sketches.as_text(sketches.sketch(own))
        assert found[doc].edited_fingerprint == sketches.as_text(sketches.sketch(mixed))
    assert found[3].near_edited > 0.6 > 0.1 > found[3].near_next
    assert sketches.compare_with_next(docs.where("false")).count() == 0


def test_containment_between_unequal_texts_and_merging():
    part, rest = text(500), text(20_000)
    whole = sketches.sketch(f"{part} {rest}")
    assert sketches.likeness(sketches.sketch(part), whole) > 0.9
    assert sketches.likeness(sketches.sketch(text(500)), whole) < 0.1
    merged = sketches.merge(sketches.sketch(part), sketches.sketch(rest))
    assert sketches.likeness(merged, whole) > 0.98


def test_rows_that_share_an_id_keep_their_own_text(spark):
    copy, unique = lines(6), lines(6)
    docs = spark.createDataFrame([(1, copy), (7, copy), (7, unique)], "doc_id long, text string")
    found = sorted((r.doc_id, r.text) for r in line_dedup.remove_repeated_lines(docs).collect())
    assert found == sorted([(1, copy), (7, ""), (7, unique)])


def test_text_without_spaces_is_compared_by_character(spark):
    letters = [chr(c) for c in range(0x4E00, 0x4E00 + 900)]

    def han(n):
        return "".join(RANDOM.choices(letters, k=n))

    passage, stream = "。".join(han(RANDOM.randint(8, 18)) for _ in range(12)) + "。", han(300)
    texts = [f"{han(9)}。{passage}{han(12)}", f"{han(7)}！{passage}{han(5)}", f"{han(40)}{stream}", f"{han(30)}{stream}{han(50)}", passage]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert found[0] == texts[0] and found[2] == texts[2] and found[4] == ""
    assert found[1] == texts[1].replace(passage, "")
    assert found[3][:30] == texts[3][:30] and found[3][-50:] == texts[3][-50:] and len(found[3]) < 160


def test_passages_equal_a_scan_of_all_windows(spark):
    """No long run of words stands in two documents afterwards, and text that stands once stays."""
    passages = [" ".join(text(RANDOM.randint(4, 14)) + RANDOM.choice([".", " day.", "?"]) for _ in range(12)) for _ in range(8)]
    own = [[text(RANDOM.randint(10, 80)) for _ in range(4)] for _ in range(40)]
    texts = ["\n".join([mine[0], f"{mine[1]} {RANDOM.choice(passages)} {mine[2]}", mine[3]]) for mine in own]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    before, after = set(), set()
    for i, value in enumerate(texts):
        words, left = value.split(), found[i].split()
        new = [n for n in range(len(words) - 7) if tuple(words[n:n + 8]) not in before]
        kept = {tuple(left[n:n + 8]) for n in range(len(left) - 7)}
        # A stretch of eight words that no earlier text has is either kept or cut through at the edge of a passage.
        assert sum(tuple(words[n:n + 8]) not in kept for n in new) <= 16
        windows = {tuple(left[n:n + 50]) for n in range(len(left) - 49)}
        assert not windows & after
        after |= windows
        before |= {tuple(words[n:n + 8]) for n in range(len(words) - 7)}
    assert all(mine[0] in found[i] and mine[3] in found[i] for i, mine in enumerate(own))


def test_lines_behind_the_last_repeat_are_not_cut_into_pieces(monkeypatch):
    pieces, seen = line_dedup.pieces, []
    monkeypatch.setattr(line_dedup, "pieces", lambda line, *rest: seen.append(line) or pieces(line, *rest))
    assert line_dedup.cut("one two\nthree\nfour", [{"start": 0, "end": 1}]) == ("three\nfour", [0])
    assert seen == ["one two"]

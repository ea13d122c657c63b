"""Operators that compare documents by their words, against plain versions on small made-up texts."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from geoenrich.llm import decontamination, jaccard_join, licence_scan, line_dedup, substring_dedup
from geoenrich.llm.licence_texts import full_texts
from geoenrich.llm.staging import key_filter, may_have
from geoenrich.operators import groups
from geoenrich.operators.groups import components

ODD = ["", None, "  \n\t ", "one", "a a a a a a a a", "a a a a a", "É é\x0bÉ", "x" * 5000, "😀 漢字\n\n\n"]


def docs_table(spark, texts, ids=None):
    rows = list(zip(ids or range(len(texts)), texts, itertools.repeat("x")))
    return spark.createDataFrame(rows, "doc_id long, text string, at string").repartition(3)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text):
    w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words(text)]
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


@pytest.fixture(scope="module")
def near_texts():
    r, vocabulary = random.Random(5), [f"w{i}" for i in range(3000)]
    texts = []
    for _ in range(40):
        base = r.choices(vocabulary, k=r.choice([1, 4, 5, 6, 8, 12, 20, 60, 300]))
        for _ in range(r.choice([1, 2, 4, 30])):
            w = list(base)
            for _ in range(r.randint(0, max(1, len(w) // 22))):
                w[r.randrange(len(w))] = r.choice(vocabulary)
            texts.append(" ".join(w[:max(1, int(len(w) * r.choice([1, 1, .8])))]))
    common = " ".join(r.choices(vocabulary, k=40))
    return texts + [f"{common} {' '.join(r.choices(vocabulary, k=r.randint(3, 60)))}" for _ in range(80)] + ODD


def test_near_duplicates_are_those_of_brute_force(spark, near_texts):
    sets = [shingles(t) for t in near_texts]
    root = list(range(len(sets)))

    def find(x):
        return x if root[x] == x else find(root[x])

    for i, j in itertools.combinations(range(len(sets)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= 80 * len(sets[i] | sets[j]):
            a, b = sorted((find(i), find(j)))
            root[b] = a
    got = jaccard_join.near_duplicates(docs_table(spark, near_texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
        i: (len(s), find(i)) for i, s in enumerate(sets)}


def test_near_duplicates_of_an_empty_table(spark):
    assert jaccard_join.near_duplicates(docs_table(spark, ["a"]).limit(0)).count() == 0


def test_passages_are_those_of_brute_force(spark):
    r, vocabulary = random.Random(5), [f"w{i}" for i in range(500)]
    passages = [r.choices(vocabulary, k=k) for k in (49, 50, 51, 60, 80, 200)]
    texts = []
    for _ in range(80):
        w = []
        for _ in range(r.randint(0, 5)):
            p = list(r.choice(passages)) if r.random() < .5 else r.choices(vocabulary, k=r.randint(1, 90))
            if r.random() < .2:
                p[r.randrange(len(p))] = "changed"
            w += p[r.randint(0, 3):] if r.random() < .9 else ["x"] * 70
        texts.append(" ".join(w))
    texts += [texts[3], texts[3], texts[4], texts[3], *ODD]
    ids = [*range(80), 90, 91, 91, None, *range(100, 100 + len(ODD))]
    first = {}
    for doc, text in zip(ids, texts):
        w = words(text)
        for p in range(len(w) - 49) if doc is not None else ():
            first[tuple(w[p:p + 50])] = min(doc, first.get(tuple(w[p:p + 50]), doc))
    want = []
    for doc, text in zip(ids, texts):
        w = words(text)
        gone = {p + i for p in range(len(w) - 49) if doc is not None and first[tuple(w[p:p + 50])] < doc for i in range(50)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        want.append((str(doc), len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    got = substring_dedup.remove_repeated_passages(docs_table(spark, texts, ids)).collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == sorted(want)


def test_repeated_lines_go_from_later_documents(spark):
    shared = "\n".join(f"shared line {i}" for i in range(30))
    texts = [f"first\n{shared}\nend", f"another start\nand more\n{shared}\nits end", "alone\nhere", *ODD]
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs_table(spark, texts)).collect()}
    assert got[0].text == texts[0] and got[0].n_removed == 0
    assert got[1].n_removed >= 20 and got[1].text.startswith("another start\n") and got[1].text.endswith("its end")
    assert set(got[1].text.split("\n")) <= set(texts[1].split("\n"))
    assert [got[i].text for i in range(2, len(texts))] == texts[2:]
    assert got[3].n_lines == 1 and got[4].n_lines == 0


def test_chunks_do_not_depend_on_where_a_passage_starts(spark):
    shared = [f"shared line {i}" for i in range(200)]
    texts = [[f"{doc} {i}" for i in range(doc)] + shared for doc in (0, 1, 5)]
    rows = line_dedup.with_chunks(line_dedup.with_lines(docs_table(spark, ["\n".join(t) for t in texts]), "text"))
    chunks = {r.doc_id: {tuple(r._lines[s._a:s._b + 1]) for s in r._spans} for r in rows.collect()}
    common = set.intersection(*chunks.values())
    assert len(common) > 20 and sum(map(len, common)) > 120
    assert all(len(chunks[doc] - common) <= 3 for doc in chunks)


def test_short_passages_go_wherever_they_stand(spark):
    r = random.Random(8)
    line = lambda: " ".join(r.choices(["ab", "cd", "ef", "gh", "ij"], k=12))
    passages = [[line() for _ in range(n)] for n in range(2, 9) for _ in range(6)]
    around = lambda: [line() for _ in range(r.randint(0, 4))]
    lists = [[*around(), *p, *around()] for p in passages]
    lists += [[*around(), *p, *around()] for p in passages] + passages
    lists += [["one", "", "two", ""], ["x", "one", "", "two", "y"], ["", "one", "", "two", ""], ["one", "", "three"],
              ["same"] * 5, ["alone"], ["alone"]]
    first, want = {}, []
    for doc, lines in enumerate(lists):
        full = [i for i, x in enumerate(lines) if x.strip()]
        gone = set()
        for a, b in zip(full, full[1:]):
            place = first.setdefault(tuple(lines[a:b + 1]), (doc, a, b))
            if place != (doc, a, b) and not (place[0] == doc and place[2] == a):
                gone |= set(range(a, b + 1))
        kept = [x for i, x in enumerate(lines) if i not in gone]
        want.append("\n".join(kept) if any(x.strip() for x in kept) else "")
    assert want[2 * len(passages):3 * len(passages)] == [""] * len(passages)
    got = line_dedup.remove_repeated_lines(docs_table(spark, ["\n".join(x) for x in lists])).collect()
    assert [x.text for x in sorted(got)] == want
    assert want[-7:] == ["one\n\ntwo\n", "x\ny", "", "one\n\nthree", "same\nsame", "alone", "alone"]


def test_every_fifth_word_may_be_replaced_in_a_benchmark_passage(spark):
    r = random.Random(1)
    item = [f"q{i}" for i in range(20)]
    texts = [" ".join("zz" if i in subs else w for i, w in enumerate(item))
             for subs in r.sample(list(itertools.combinations(range(20), 4)), 600)]
    texts = [f"before it {t.upper()}, after" for t in texts] + ["q1 q2 q3 q4 q5 q6 q7 q8 q9 other", *ODD]
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    got = decontamination.contaminated(docs_table(spark, texts), items).collect()
    assert sorted(x.doc_id for x in got) == list(range(600)) and {x.item_id for x in got} == {7}
    in_blocks = decontamination.contaminated(docs_table(spark, texts), items, block_bytes=10).collect()
    assert sorted(in_blocks) == sorted(got)


def test_short_and_unspaced_benchmark_items_are_found(spark):
    items = spark.createDataFrame([(1, "What is 7 times 8?"), (2, "Paris"), (3, "日本で一番高い山は何ですか？"), (4, "長城在哪裡"), (5, "?!"),
                                   (6, "paris")], "item_id long, text string")
    texts = ["So, what is 7 times 8", "what is 7 or 8 times", "In PARIS, Paris.", "問題。日本で一番高い山は何ですか。富士山です", "他問：「長城在哪裡？」abc長城",
             "長城在哪", "what is 7 times", *ODD]
    got = decontamination.contaminated(docs_table(spark, texts), items).collect()
    assert sorted(tuple(r) for r in got) == [(0, 1, 5, 5, 1), (2, 2, 1, 1, 1), (2, 6, 1, 1, 1), (3, 3, 13, 13, 2), (4, 4, 5, 5, 2)]


def test_a_shared_prompt_is_no_contamination(spark):
    """500 made-up items that open alike: a document has an item if it has the rest of it, up to a fifth of the words replaced."""
    r, vocabulary = random.Random(8), [f"w{i}" for i in range(5000)]
    prompt = [f"p{i}" for i in range(16)]
    rest = [r.choices(vocabulary, k=r.choice([2, 9, 12, 30])) for _ in range(500)]
    items = spark.createDataFrame([(i, " ".join(prompt + w), "x") for i, w in enumerate(rest)] + [(900, "same again " * 6, "x")] * 30,
                                  "item_id long, text string, key string")
    filler = lambda: r.choices(vocabulary, k=r.randint(0, 30))
    texts, expected = [], set()
    for n in range(60):
        words = list(rest[n])
        for at in r.sample(range(len(words)), len(words) // 5 if len(words) > 9 else 0):
            words[at] = "other"
        expected.add((len(texts), n))
        texts.append(" ".join(filler() + prompt + words + filler()))
    texts += [" ".join(filler() + prompt + filler()) for _ in range(60)] + [" ".join(prompt)]
    expected |= {(len(texts), 900)}
    texts.append("same again " * 6)
    got = decontamination.contaminated(docs_table(spark, texts + ODD), items).collect()
    assert {(x.doc_id, x.item_id) for x in got} == expected
    assert {(x.doc_id, x.item_id) for x in decontamination.contaminated(docs_table(spark, texts), items, block_bytes=9000).collect()} == expected


def test_eight_words_with_any_one_replaced(spark):
    item = [f"q{i}" for i in range(8)]
    texts = [" ".join(["a", *item[:i], "other", *item[i + 1:], "b"]) for i in range(8)] + ["q0 q1 q2 x q4 q5 x q7"]
    got = decontamination.contaminated(docs_table(spark, texts), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert sorted(x.doc_id for x in got.collect()) == list(range(8))


def test_licences_are_found_in_their_lines(spark):
    texts = ["Some text.\nReleased under the MIT License.\nMore of it.", "The licence was released under the bridge.",
             "x\n" + licence_scan.TEMPLATES["ISC"][0], *ODD]
    got = licence_scan.scan_licences(docs_table(spark, texts)).collect()
    assert {(r.doc_id, r.licence) for r in got} == {(0, "MIT"), (2, "ISC")}
    assert next(r.first_line for r in got if r.doc_id == 0) == 1


def test_licences_are_found_within_lines(spark):
    mit = licence_scan.TEMPLATES["MIT"][0]
    filler = " ".join(f"w{i}" for i in range(400))
    texts = ["My tool is free software. Released under the MIT License. See the docs.", f"{filler} {mit} {filler}",
             f"{filler}\n{filler} Released under\nthe MIT License. {filler}", "under the " * 3000 + filler]
    got = sorted(licence_scan.scan_licences(docs_table(spark, texts)).collect())
    assert [tuple(r) for r in got] == [(0, "MIT", 1.0, 0, 0), (1, "MIT", 1.0, 0, mit.count("\n")), (2, "MIT", 1.0, 1, 2)]


def test_licences_are_found_where_any_passage_is_alike(spark):
    r = random.Random(11)
    words = [[f"{kind}{i}" for i in range(12)] for kind in "abc"]
    templates = {kind: (" ".join(r.choices(own, k=n)),) for kind, own, n in zip("abc", words, (6, 14, 30))}
    texts = []
    for _ in range(150):
        text = r.choices(words[0] + ["x", "y"], k=r.randrange(6))
        for kind in r.sample("abc", 2):
            part = templates[kind][0].split()
            for _ in range(r.randrange(5)):
                at = r.randrange(len(part))
                part[at:at + r.randrange(2)] = r.choices(["x", part[at]], k=r.randrange(2))
            text += part + ["y"] * r.randrange(3)
        texts.append(text)

    def likeness(text, template):
        pairs, wanted = list(zip(text, text[1:])), set(zip(template, template[1:]))
        return max((2 * len(wanted & set(pairs[i:j])) / (len(wanted) + len(set(pairs[i:j])))
                    for i in range(len(pairs)) for j in range(i + 1, len(pairs) + 1)), default=0)

    want = {(i, k) for i, text in enumerate(texts) for k, (t,) in templates.items() if likeness(text, t.split()) >= .8}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {(x.doc_id, x.licence) for x in licence_scan.scan_licences(docs, templates).collect()} == want
    assert 50 < len(want) < 290


def test_full_texts_give_their_own_licence_only(spark):
    texts = sorted(full_texts().items())
    rows = [(i, text) for i, (_, text) in enumerate(texts)]
    rows += [(100 + i, f"Notes of a project. {' '.join(text.split())} These are the last words.") for i, text in rows]
    rows.append((200, texts[-1][1] + "\n\n" + texts[0][1]))
    found = {}
    for r in licence_scan.scan_licences(spark.createDataFrame(rows, "doc_id long, text string").repartition(8)).collect():
        found.setdefault(r.doc_id, set()).add(r.licence)
    assert found == {i + more: {name} for i, (name, _) in enumerate(texts) for more in (0, 100)} | {200: {texts[0][0], texts[-1][0]}}


def test_usual_notices_name_their_licence_and_version(spark):
    gnu = ("This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} as published "
           "by the Free Software Foundation; either version {2} of the License, or (at your option) any later version. This "
           "{0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty "
           "of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} for more details.")
    notices = {
        "Licensed under the MIT License.": {"MIT"}, "It is distributed under the terms of the MIT license": {"MIT"},
        "Licensed under the Apache License 2.0": {"Apache-2.0"}, "SPDX-License-Identifier: Apache-2.0": {"Apache-2.0"},
        "SPDX-License-Identifier: GPL-2.0-only": {"GPL-2.0"}, "Released under GPLv3": {"GPL-3.0"}, "Licensed under GPLv3": {"GPL-3.0"},
        "Licensed under the GNU General Public License": {"GPL-1.0-or-later"},
        "Licensed under the GNU General Public License v2.0": {"GPL-2.0"},
        "This work is licensed under the GNU General Public License, version 3.": {"GPL-3.0"},
        gnu.format("program", "General Public License", "2"): {"GPL-2.0"},
        gnu.format("program", "General Public License", "3"): {"GPL-3.0"},
        gnu.format("library", "Lesser General Public License", "2.1"): {"LGPL-2.1"},
        gnu.format("program", "Lesser General Public License", "3"): {"LGPL-3.0"},
        gnu.format("program", "Affero General Public License", "3"): {"AGPL-3.0"},
        gnu.format("program", "General Public License", "2") + " Parts are released under the MIT License.": {"GPL-2.0", "MIT"},
        "Licensed under CC BY-NC 4.0.": {"CC-BY-NC-4.0"}, "Licensed under CC BY-SA 3.0.": {"CC-BY-SA-3.0"},
        "This work is licensed under a Creative Commons Attribution-ShareAlike License": {"CC-BY-SA"},
        "This work is licensed under a Creative Commons license": set(),
        **{licence_scan.TEMPLATES[x][0]: {x} for x in ("BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT", "MPL-2.0", "Zlib")},
        "Licensed under the terms of the agreement": set(), "SPDX-License-Identifier: Foo-1.0": set(),
        "Licensed under the Foo License, version 2.0": set(), "He studied under the MIT professor.": set(),
        "This work is licensed under a contract, under the terms of the law": set()}
    got = {i: set() for i in range(len(notices))}
    for r in licence_scan.scan_licences(docs_table(spark, [f"Some words. {x} More of them." for x in notices])).collect():
        got[r.doc_id].add(r.licence)
    assert dict(zip(notices, got.values())) == notices


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = dict(tuple(r) for r in components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_key_filter_has_all_its_keys(spark):
    import numpy as np

    keys = np.random.default_rng(1).integers(-2**63, 2**63, 3000)
    found = key_filter(spark.createDataFrame([(int(k),) for k in keys[:1000]], "k long"))
    passed = may_have(found, keys.view(np.uint64))
    assert passed[:1000].all() and passed[1000:].mean() < 0.2


def test_links_that_are_stars_need_no_round(spark, monkeypatch):
    written = []
    monkeypatch.setattr(groups, "write_stage", lambda df, purpose: written.append(purpose) or df.localCheckpoint())
    got = dict(tuple(r) for r in components(spark.createDataFrame([(5, 1), (1, 7), (9, 8)], "a long, b long")).collect())
    assert got == {1: 1, 5: 1, 7: 1, 8: 8, 9: 8}
    assert len(written) == 1


def test_parts_are_listed_by_group_and_repeated_ones_twice():
    parts = np.array([3 << 32 | 7, 5, 3 << 32 | 7, 3 << 32 | 4, 3 << 32 | 7, 1 << 45 | 5 << 32 | 9], np.uint64)
    got = jaccard_join.grouped_parts(parts)
    assert dict(zip(got["part_group"].to_pylist(), got["places"].to_pylist())) == {0: [5], 3: [4, 7, 7], 5: [9]}


def test_one_row_of_each_group_stays_and_only_judged_texts_are_joined(spark, monkeypatch):
    text = " ".join(f"w{i}" for i in range(60))  # made up for the test
    rows = [(3, text), (2, text + " end"), (2, text), (2, text), (None, text), (4, None), (4, None), (5, ""), (6, "alone here"), (7, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    judged = []
    split = corpus_pipeline.where_listed
    monkeypatch.setattr(corpus_pipeline, "where_listed", lambda df, keys: judged.append(split(df, keys)) or judged[0])
    got = [tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    same = [r for r in got if r[0] == 2]
    assert len(same) == 1 and same[0] in rows
    assert sorted(r for r in got if r[0] != 2) == [(4, None), (5, ""), (6, "alone here"), (7, "other")]
    assert sorted(r.doc_id for r in judged[0][1].collect()) == [5, 6, 7]

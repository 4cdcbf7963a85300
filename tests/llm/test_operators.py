"""Operators against brute-force versions on small made-up rows, odd ones included."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainlake.llm import (credentials, decontamination, language_id, line_dedup, mixing, pii, quality, simhash,
                           suffix_tree, top_k)
from chainlake.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, score double"


def sentence(seed, n=12, words=("alpha", "beta", "gamma", "delta", "river", "stone", "cloud", "winter", "paper", "green")):
    return " ".join(random.Random(seed).choices(words, k=n))


def frame(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "en", f"s{i % 2}", 0.0) for i, t in enumerate(texts)], DOCS)


# Invented values only: none of these addresses, numbers or keys belongs to anybody.
PRIVATE = "mail bo@x.example.com or +1 (212) 555-0100 ext; host 10.0.0.1, card 4111 1111 1111 1111; not 4111 1111 1111 1112"


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark, spark.createDataFrame(edges, "a long, b long")).collect()}
    assert all(found[i] == 0 for i in range(41)) and all(found[100 + i] == 100 for i in range(30))


def test_near_duplicate_groups_match_pairwise_comparison(spark):
    base = sentence(1, 300)
    texts = [base, base + " green", base.upper(), None, "", "one", sentence(2, 200), sentence(2, 200) + " x y", "word " * 5000]
    docs = frame(spark, texts + texts[:1])
    found = {r["doc_id"]: r for r in simhash.near_duplicate_groups(spark, docs).collect()}
    prints = {i: simhash.fingerprint_text((t or "").encode(), 3) for i, t in enumerate(texts + texts[:1])}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: r["component_id"] for i, r in found.items()} == group
    assert {i: r["fingerprint"] % (1 << 64) for i, r in found.items()} == prints
    assert found[3]["fingerprint"] == found[4]["fingerprint"] == 0
    kept = simhash.one_of_each_group(spark, docs.union(docs))
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))


def test_parts_find_every_close_pair(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, 3, replace=False)) for _ in base]
    values = np.unique(np.concatenate([base, base ^ np.array(flips, np.uint64)]))
    for rows in (len(values), 10**10):
        parts = simhash.plan_parts(values, rows, 3)
        assert sum(p.threshold + 1 for p in parts) == 4
        for a, flip in zip(base.tolist(), flips):
            assert any(sum(flip >> b & 1 for b in p.bits) <= p.threshold for p in parts)
    links = simhash.close_fingerprints(spark, spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long"), 3, tile=50)
    root = {r["node"]: r["component"] for r in connected_components(spark, links).collect()}
    signed = lambda v: int(np.uint64(v).view(np.int64))
    assert all(root[signed(a)] == root[signed(a ^ f)] for a, f in zip(base.tolist(), flips))


def test_top_k_is_exact_with_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(0, 0.2, 8)]) for i in range(200)]
    rows += [(200 + i, rows[0][1]) for i in range(9)] + [(300, None), (301, [1.0] * 7 + [None]), (302, [float("nan")] * 8), (None, rows[1][1]), rows[5]]
    found = top_k.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, 5, block_rows=64, query_rows=2)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    usable = {i: np.floor(np.array(v) * 256).astype(int) for i, v in rows[:209]}
    for q in (0, 50, 100, 150, 200):
        scores = sorted(((int(usable[q] @ v), i) for i, v in usable.items() if i != q), key=lambda x: (-x[0], x[1]))[:5]
        assert got[q] == [(i, s) for s, i in scores]


def test_decontamination_matches_every_window(spark):
    long, short = sentence(7, 14), "only three words"
    items = spark.createDataFrame([(1, long), (2, short), (3, None), (4, "zebra"), (5, long.upper())], "item_id long, text string")
    texts = ["x " + long + " y", " ".join(long.split()[:9]), "see ONLY,three-words here", None, "", "a zebra", "zeb ra", sentence(8, 3000) + " " + long]
    found = {r["doc_id"]: r for r in decontamination.occurrences(spark, frame(spark, texts), items).withColumn("n", decontamination.hit_words(F.col("spans"))).collect()}
    assert [found[i]["n"] for i in range(8)] == [14, 0, 3, 0, 0, 1, 0, 14]
    assert [sorted(found[i]["items"]) for i in range(8)] == [[1, 5], [], [2], [], [], [4], [], [1, 5]]
    assert found[7]["n_words"] == 3014 and found[3]["n_words"] == 0
    assert decontamination.occurrences(spark, frame(spark, texts), items.limit(0)).where("size(spans) > 0").count() == 0


def test_credentials_report_weak_parts_only_together(spark):
    # Made-up credentials.
    key, opaque = "AKIA" + "Q7" * 8, "aB3dE5fG7hJ9kL1mN3pQ5r"
    texts = [f'token = "abc" password=hunter22 then {key}', f"https://api.example.com uses {opaque}", f"alone {opaque}", "see https://example.com", None,
             "é" * 50 + " secret:abcdef" + " a" * 500 + " https://far.example.com"]
    found = {r["doc_id"]: [(s["kind"], s["start"]) for s in r["spans"]] for r in credentials.credential_spans(spark, frame(spark, texts)).collect()}
    assert found == {0: [("assign", 14), ("access", 37)], 1: [("endpoint", 0), ("opaque", 29)], 2: [], 3: [], 4: [], 5: [("assign", 51)]}


def test_links_alone_are_no_credentials(spark):
    # Made-up links and names.
    texts = ["see https://en.example.org/wiki/List_of_Events_in_2024", "https://example.com/a/Report_No_12_of_the_Board?user=Someone_Else_99 and more",
             "read https://example.com/Aa1-Bb2-Cc3-Dd4-Ee5-Ff6 or http://example.net/x", "user=Some_Long_Name_Of_A_Person_7", "login: kim, then https://example.com/in"]
    found = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in credentials.credential_spans(spark, frame(spark, texts)).collect()}
    assert found == {0: [], 1: [], 2: [], 3: [], 4: ["login", "endpoint"]}


@pytest.mark.parametrize("most_common", [1, 2, 10_000])
def test_a_very_common_sentence_is_removed_everywhere_but_once(spark, monkeypatch, most_common):
    monkeypatch.setattr(line_dedup, "MOST_COMMON", most_common)
    common = sentence(31, 12) + "."
    texts = [f"{common} {sentence(100 + i, 12)}." for i in range(60)] + [f"{sentence(100, 12)}."]
    found = line_dedup.repeated_units(spark, frame(spark, texts)).collect()
    assert sorted((r["doc_id"], r["start"], r["copies"]) for r in found) == [*((i, 0, 60) for i in range(1, 60)), (60, 0, 2)]


def test_personal_data_is_found_and_redacted(spark):
    docs = frame(spark, [PRIVATE, None, "", "version 2.0 of 1.2.3", "é " + PRIVATE, "a@b.c_d@e.fg"])
    found = pii.personal_spans(spark, docs).join(docs.select("doc_id", "text"), "doc_id").withColumn("clean", pii.redacted(F.col("text"), F.col("spans")))
    got = {r["doc_id"]: r for r in found.collect()}
    assert [s["kind"] for s in got[0]["spans"]] == ["email", "ip", "card", "phone"]
    assert got[0]["clean"] == "mail <email> or <phone> ext; host <ip>, card <card>; not 4111 1111 1111 1112"
    assert got[4]["clean"] == "é " + got[0]["clean"] and got[3]["clean"] == "version 2.0 of 1.2.3" and got[1]["clean"] is None
    assert [(s["start"], s["end"]) for s in got[5]["spans"]] == [(0, 5), (5, 12)]


def test_loose_personal_data_is_judged_by_form_and_context(spark):
    # Invented addresses and numbers.
    loose = ["100 200 3000", "size 140 210 3300 | 150 220 3400", "please call (646) 555-0151", "mail kim [at] example [dot] org", "wait (at) work.Then go"]
    for others in ([], [PRIVATE] * 20):
        found = pii.personal_spans(spark, frame(spark, loose + others)).where("doc_id < 5").collect()
        assert {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in found} == {0: [], 1: [], 2: ["phone"], 3: ["email"], 4: []}


def test_long_runs_of_digits_and_labels_are_searched(spark):
    # Made-up runs, as in number dumps.
    texts = ["7 " * 50_000, "a@b" + ".c" * 50_000, "bo [at] b" + ".c" * 50_000, "mail bo@x.example.com"]
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["strict"]] for r in pii.personal_spans(spark, frame(spark, texts)).collect()}
    assert found == {0: [], 1: [("email", 0, len(texts[1]))], 2: [], 3: [("email", 5, 21)]}


def test_suffix_tree_sums_to_one_and_learns_contexts(spark):
    texts = [f"{sentence(i, 6)} all rights reserved" for i in range(300)] + [None, ""]
    docs = frame(spark, texts)
    tree, counts = suffix_tree.fit(spark, docs)
    rows = [[a, b, c] for a in range(3) for b in range(3) for c in range(len(tree.names))]
    sums = (10 ** tree.chances(np.array(rows))).reshape(9, -1).sum(axis=1)
    unseen = 10 ** tree.root[-1]
    assert np.all(sums <= 1 + 1e-9) and np.all(sums > 1 - 50 * unseen)
    got = {r["doc_id"]: r for r in suffix_tree.score(spark, docs.union(frame(spark, ["never seen words"], 999)), tree, counts, F.col("doc_id") < 999).collect()}
    assert got[0]["score"] > got[0]["base_score"] + 1 and got[300]["n_tokens"] == 1
    assert (got[999]["n_tokens"], got[999]["n_known"]) == (4, 1)
    n, v = tree.tokens, tree.vocabulary
    seen = [len(re.findall(r"\S+", t or "")) + 1 for t in texts]
    assert n == sum(seen) and got[300]["base_score"] == pytest.approx(np.log10((len(texts) + 1) / (n + v + 1)))


def test_branches_of_the_suffix_tree_match_a_plain_tree(spark):
    texts = [sentence(i, 40) + f" only{i} all rights reserved" for i in range(60)] + ["winter winter winter " * 50, None, ""] + [sentence(3, 40)] * 2
    docs, learnt = frame(spark, texts), lambda i: i % 5 != 0
    tree, counts = suffix_tree.fit(spark, docs.where("doc_id % 5 <> 0"), context_share=1.0)  # no context is frequent
    assert not tree.levels
    found = {r["doc_id"]: r["score"] for r in suffix_tree.score(spark, docs, tree, counts, F.col("doc_id") % 5 != 0).collect()}

    split = [(t or "").split() + [""] for t in texts]
    seen = Counter(w for i, ws in enumerate(split) if learnt(i) for w in ws)
    root = lambda w: (seen[w] + 1) / (seen.total() + len(seen) + 1)
    following = defaultdict(Counter)
    for i, ws in enumerate(split):
        for before, w in zip(ws, ws[1:]):
            following[before][w] += learnt(i)
    branches = {}
    for before, n in following.items():
        total, often = n.total(), {w: k for w, k in n.items() if k >= 2}
        if often:
            chance = {w: (k - 0.75) / total for w, k in often.items()}
            free = (1 - sum(chance.values())) / (1 - sum(map(root, often)))
            surplus = sum(k * np.log(chance[w] / root(w)) for w, k in often.items()) + (total - sum(often.values())) * np.log(free)
            if surplus > 0.5 * np.log(total) * (len(often) + 1):
                branches[before] = chance, free
    for i, ws in enumerate(split):
        want = np.log10(root(ws[0]))
        for before, w in zip(ws, ws[1:]):
            chance, free = branches.get(before, ({}, 1.0))
            want += np.log10(chance.get(w, free * root(w)))
        assert found[i] == pytest.approx(want, abs=0.001 * len(ws)), i
    assert branches


def test_branches_lengthen_frequent_contexts(spark):
    texts = [f"{sentence(i, 5)} {a} of the {b}" for i in range(200) for a, b in (("north", "pole"), ("south", "sea"))]
    docs = frame(spark, texts + ["one north of the pole", "one north of the sea"])
    tree, counts = suffix_tree.fit(spark, docs.where("doc_id < 400"), context_share=0.09)
    assert len(tree.levels) == 2 and tree.names[b"north"] >= tree.symbols
    got = {r["doc_id"]: r["score"] for r in suffix_tree.score(spark, docs, tree, counts, F.col("doc_id") < 400).collect()}
    assert got[400] > got[401] + 2


def test_frequent_contexts_of_the_suffix_tree_have_no_greatest_length(spark):
    # Only the word before a run of frequent ones tells what follows it.
    runs = ["a b c", "a b c d e", " ".join(f"w{i}" for i in range(11))]
    texts = [f"{sentence(i, 4)} {side} {run} {end}" for i in range(150) for run in runs for side, end in (("north", "pole"), ("south", "sea"))]
    for share in (0.01, 0.025):  # with the first word of each run frequent too, and rare
        docs = frame(spark, texts + [f"{sentence(5, 4)} north {run} {end}" for run in runs for end in ("pole", "sea")])
        tree, counts = suffix_tree.fit(spark, docs.where(F.col("doc_id") < len(texts)), context_share=share)
        got = {r["doc_id"]: r["score"] for r in suffix_tree.score(spark, docs, tree, counts, F.col("doc_id") < len(texts)).collect()}
        for i in range(len(texts), len(texts) + 2 * len(runs), 2):
            assert got[i] > got[i + 1] + 1, (share, i)


def test_repeated_sentences_keep_the_first_and_their_offsets(spark):
    a, b = sentence(21) + ".", sentence(22) + "."
    texts = [f"{a} Short one.\n{b}", f"Intro here. {a.upper()} {b}", None, "", f"{b} {b}"]
    docs = frame(spark, texts)
    got = {(r["doc_id"], r["start"]): (r["kept_doc_id"], r["kept_start"]) for r in line_dedup.repeated_units(spark, docs).collect()}
    first_b = texts[0].index(b)
    assert got == {(1, 12): (0, 0), (1, 13 + len(a)): (0, first_b), (4, 0): (0, first_b), (4, len(b) + 1): (0, first_b)}
    clean = {r["doc_id"]: r["text"] for r in line_dedup.without_repeats(spark, docs).collect()}
    assert clean == {0: texts[0], 1: "Intro here. ", 2: None, 3: "", 4: ""}


def test_repeated_sentences_in_scripts_without_spaces(spark):
    first, second = "春天的早晨，河边的石头上坐着一位读书的老人。", "他每天都带着同一本绿色封面的旧书来这里！"
    thai = "นักเรียนทุกคนอ่านหนังสือเล่มใหม่ในห้องสมุดของโรงเรียนตอนเช้า"
    texts = [first + second + "好的。", second + "别的内容在后面。好的。", first, "没有。" + first, thai, "x\n" + thai]
    got = {(r["doc_id"], r["start"], r["end"]): (r["kept_doc_id"], r["kept_start"]) for r in line_dedup.repeated_units(spark, frame(spark, texts)).collect()}
    assert got == {(1, 0, len(second)): (0, len(first)), (2, 0, len(first)): (0, 0), (3, 3, 3 + len(first)): (0, 0), (5, 2, 2 + len(thai)): (4, 0)}


def test_mixture_meets_budget_weights_and_repeats(spark):
    rows = [(i, "big" if i < 900 else "small" if i < 990 else None, 10) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, weight long")
    found = mixing.mixture(spark, docs, F.col("weight"), budget=10_000, most_repeats=3.0, block_tokens=1000, rows_per_part=50).select("row.doc_id", "row.source", "n_tokens", "repeat", "block").collect()
    total = sum(r["n_tokens"] for r in found)
    assert 10_000 <= total <= 10_000 + 3 * 10 and len({(r["doc_id"], r["repeat"]) for r in found}) == len(found)
    assert max(r["repeat"] for r in found) <= 3
    small = [sum(r["source"] == "small" for r in found if r["block"] == b) for b in range(10)]
    assert max(small) - min(small) <= 2
    assert mixing.mixture(spark, docs.limit(0), F.col("weight")).count() == 0


def test_mixture_reads_every_text_without_a_budget(spark):
    rows = [(i, "hot" if i < 500 else f"s{i % 19}", 10) for i in range(1450)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, weight long")
    found = mixing.mixture(spark, docs, F.col("weight"), most_repeats=4.0, block_tokens=1000, rows_per_part=50).select("row.doc_id", "row.source", "repeat").collect()
    assert {r["doc_id"] for r in found} == set(range(1450))
    assert sum(r["source"] == "hot" for r in found) == 500
    assert len({(r["doc_id"], r["repeat"]) for r in found}) == len(found) and max(r["repeat"] for r in found) == 3


def test_language_and_quality_on_held_out_texts(spark):
    north, south = ("ski", "fjord", "norsk", "bjork"), ("playa", "cielo", "fuego", "tierra")
    rows = [(i, sentence(i, 20, north if i % 2 else south), "n" if i % 2 else "s", "x", 0.0) for i in range(200)]
    docs = spark.createDataFrame(rows, DOCS)
    model = language_id.fit(docs.where("doc_id < 150"))
    odd = docs.where("doc_id >= 150").union(frame(spark, [None, "", "123 !?"], 900))
    got = {r["doc_id"]: r["i"] for r in odd.select("doc_id", language_id.identify(F.col("text"), model).alias("i")).collect()}
    assert all(got[i]["language"] == ("n" if i % 2 else "s") and got[i]["accepted"] for i in range(150, 200))
    assert all(got[i]["language"] == "und" and not got[i]["accepted"] for i in (900, 901, 902))
    assert docs.select(language_id.identify(F.col("text"), language_id.fit(docs.limit(0))).alias("i")).where("i.accepted").count() == 0
    graded = spark.createDataFrame([(i, sentence(i, 40) if i % 2 else "!! $$$ %%% ".join(sentence(i, 40).split()), i % 2) for i in range(300)], "id long, text string, label int")
    scorer = quality.fit(graded, graded.where("id < 200"), key="id")
    scored = graded.where("id >= 200").select("label", quality.score(F.col("text"), scorer).alias("s")).collect()
    assert np.mean([(r["s"] >= 0.5) == bool(r["label"]) for r in scored]) > 0.95
    assert all(0 <= r["s"] <= 1 for r in frame(spark, [None, ""]).select(quality.score(F.col("text"), scorer).alias("s")).collect())


def test_quality_counts_all_of_a_long_text(spark):
    good, bad = (lambda i: sentence(i, 400)), (lambda i: "!! $$$ %%% ".join(sentence(i, 130).split()))
    graded = spark.createDataFrame([(i, (good if i % 2 else bad)(i), i % 2) for i in range(300)], "id long, text string, label int")
    long = frame(spark, [" ".join(map(make, range(1000, 1500))) for make in (good, bad)])
    scores = {r["doc_id"]: r["s"] for r in long.select("doc_id", quality.score(F.col("text"), quality.fit(graded, graded, key="id")).alias("s")).collect()}
    assert scores[0] > 0.9 and scores[1] < 0.1

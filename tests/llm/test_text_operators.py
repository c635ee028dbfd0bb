"""The text operators on small made-up rows: brute-force results, odd rows and empty tables."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from kredo.llm import fingerprint, language_id, line_dedup, mixing, simhash, toxicity

DOC = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, a near copy, shared passages, null, empty, short and repeated rows."""
    base, passage = words(1, 300), words(2, 60)
    changed = base.split()
    changed[150] = "changed"
    texts = [base, base, " ".join(changed), words(3, 200) + "\n" + passage + "\n" + words(4, 20),
             words(5, 90) + "\n" + passage, None, "", "", "one", "two words", words(6, 5000), "1 2 3"]
    rows = [(i, text, "xx", f"s{i % 3}" if i % 5 else None, 0) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4]], DOC)


def brute_fingerprint(text: str | None) -> int:
    tokens = (text or "").split()
    shingles = [" ".join(tokens[i:i + 4]) for i in range(max(1, len(tokens) - 3))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_simhash_groups_match_all_pairs(docs):
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {r["doc_id"]: brute_fingerprint(r["text"]) for r in docs.collect()}
    assert {k: int(r["fingerprint"], 16) for k, r in found.items()} == prints
    component = {k: k for k in prints}
    for _ in prints:
        component = {a: min(component[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4) for a in prints}
    assert {k: r["component_id"] for k, r in found.items()} == component
    assert component[1] == 0 and component[5] == component[6] == component[7] == 5
    assert simhash.one_of_each_group(docs).count() == len(set(component.values()))


@pytest.mark.parametrize("broadcast", ["10MB", "-1"])
def test_each_group_keeps_one_row_whatever_the_ids(spark, broadcast):
    a, b, c, d, e = (words(seed, 80) for seed in range(500, 505))
    rows = [(None, a), (None, b), (None, b), (None, None), (None, ""), (7, c), (7, d), (7, d), (8, d), (3, e), (None, e), (7, e)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        kept = simhash.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted((r["text"] or "", r["doc_id"]) for r in kept) == sorted([("", None), (a, None), (b, None), (c, 7), (d, 7), (e, 3)])


def test_tree_links_the_same_points_as_all_pairs():
    rng = np.random.default_rng(0)
    centres = rng.integers(0, 2**63, 12, dtype=np.uint64)
    points = np.unique([c ^ np.uint64(sum(1 << int(b) for b in rng.integers(0, 64, 3))) for c in centres for _ in range(20)])
    label = np.arange(len(points))
    for _ in points:
        label = np.array([label[np.bitwise_count(points ^ p) <= 4].min() for p in points])
    assert (simhash.link_tree(points, 4) == label).all()


def test_crowded_shards_are_searched_part_by_part(spark):
    fps = spark.range(64).selectExpr("shiftleft(1L, cast(id as int)) as fingerprint")
    whole, split = (simhash.similar_fingerprints(fps, 4, size).selectExpr("explode(array(one, other)) p").distinct().count()
                    for size in (1000, 7))
    assert whole == split == 64


def test_repeated_passages_go_and_the_rest_stays(docs):
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = line_dedup.remove_repeated_passages(docs).collect()
    after = {r["doc_id"]: r["text"] for r in rows}
    assert len(rows) == docs.count()
    assert after[0] == before[0] and after[1] == ""
    assert after[3] == before[3] and after[4] == words(5, 90)
    assert all(after[k] == before[k] for k in (2, 5, 6, 8, 9, 10, 11))


def test_short_lines_are_a_passage_only_together(spark):
    pair = "a few words here\nand some more"
    texts = [words(11, 9) + "\n" + pair, pair + "\n" + words(12, 9), "and some more\n" + words(13, 9)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    after = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_passages(rows).collect()}
    assert after == {0: texts[0], 1: words(12, 9), 2: texts[2]}


def test_copies_that_share_different_stretches_lose_them(spark):
    lines = [words(100 + i, 20) for i in range(12)]
    texts = ["\n".join(lines[a:b]) for a, b in ((0, 12), (0, 9), (2, 12), (4, 12), (5, 8), (0, 5))]
    texts += [words(201, 9) + "\n" + "\n".join(lines[3:7]) + "\n" + words(202, 9)]
    # Each pair of these lines is in one document more than the pair after it.
    falling = [words(300 + i, 20) for i in range(6)]
    texts += ["\n".join([*falling[:n], words(400 + n, 30)]) for n in (6, 5, 4, 3)]
    rows = [(i, text) for i, text in enumerate(texts)] + [(None, "\n".join(falling[1:5]))]
    after = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    runs = {}
    for key, text in after.items():
        left = text.split("\n")
        for i in range(len(left) - 2):
            runs.setdefault(tuple(left[i:i + 3]), set()).add(key)
    assert all(len(keys) == 1 for keys in runs.values())
    assert {line for text in after.values() for line in text.split("\n")} - {""} == {line for _, t in rows for line in t.split("\n")}


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i % 7), None, ("a", "b", None, "tiny")[(i % 50 > 0) * (i % 3) if i % 50 else 3], 0) for i in range(3000)]
    docs = spark.createDataFrame(rows, DOC)
    sizes, plan = mixing.plan_mix(docs)
    sources = {r["source"]: r for r in plan.collect()}
    total = sum(r["source_size"] for r in sources.values())
    assert abs(sum(r["target"] for r in sources.values()) - total) < 1e-6
    assert sources["tiny"]["target"] == 3 * sources["tiny"]["source_size"]
    taken = {r["source"]: r["n"] for r in mixing.mix(docs).groupBy("source").agg({"text": "count"}).withColumnRenamed("count(text)", "n").collect()}
    assert taken["tiny"] == 3 * sizes.where("source = 'tiny'").count()
    words_taken = mixing.copies(sizes, plan).selectExpr("source", "copies * size as n").groupBy("source").sum("n").collect()
    assert all(abs(r[1] / sources[r[0]]["target"] - 1) < 0.02 for r in words_taken)
    assert mixing.mix(docs.limit(0)).columns == docs.columns and mixing.mix(docs.limit(0)).count() == 0


def test_edited_copies_and_their_likeness(docs):
    distinct = docs.dropDuplicates(["doc_id"])
    texts = [r["text"] or "" for r in distinct.orderBy("doc_id").collect()]
    rows = fingerprint.fingerprint_edits(distinct).orderBy("doc_id").collect()
    for i, row in enumerate(rows):
        half, after = len(texts[i]) // 2, texts[(i + 1) % len(texts)]
        edited = texts[i][:len(texts[i]) - half] + after[:half]
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (row["near_edited"] == 1) == (row["fingerprint"] == row["edited_fingerprint"])
    assert rows[0]["near_next"] == 1 and rows[1]["near_next"] > 0.8 and rows[2]["near_next"] == 0
    assert fingerprint.fingerprint_edits(distinct.limit(0)).count() == 0


def test_sketches_estimate_and_merge(spark):
    a, b = words(21, 3000), words(22, 1500)
    df = spark.createDataFrame([(a, a + " " + b, b)], "a string, both string, b string")
    s, t, u = (fingerprint.sketch(df[c]) for c in ("a", "both", "b"))
    row = df.select(fingerprint.containment(s, t).alias("within"), fingerprint.resemblance(s, t).alias("alike"),
                    fingerprint.distinct_shingles(t).alias("n"), fingerprint.distinct_shingles(fingerprint.merge(s, u)).alias("m")).first()
    assert row["within"] > 0.8 and abs(row["alike"] - 0.67) < 0.15
    assert abs(row["n"] / 4500 - 1) < 0.3 and abs(row["m"] / row["n"] - 1) < 0.05


def test_languages_are_told_apart(docs):
    # Made-up languages: each has its own letters.
    rng = random.Random(0)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))
    texts = [make("abcde") for _ in range(40)] + [make("cdefg") for _ in range(40)]
    model = language_id.fit(texts, ["p"] * 40 + ["q"] * 40)
    names, scores = model.predict([make("abcde"), make("cdefg") * 300, None, "", "12 %", "A"])
    assert names == ["p", "q", "und", "und", "und", "p"] and list(scores[2:5]) == [0, 0, 0]
    assert language_id.identify_languages(docs, model).count() == docs.count()
    assert language_id.fit([], []).predict(["abc"])[0] == ["und"]


def test_documents_stay_when_none_tells_its_language(spark):
    texts = ["some words", "Ж", "語 1", "12 %", "", None, "a"]
    rows = spark.createDataFrame([(i, text, None, "s", 0) for i, text in enumerate(texts)], DOC)
    kept = corpus_pipeline.known_languages(spark, rows, "").collect()
    assert {r["doc_id"]: r["lang"] for r in kept} == {0: "und", 1: "und", 2: "und", 6: "und"}


def test_toxic_texts_are_told_apart_by_inflected_words():
    # Made-up insults: a stem that takes any ending.
    rng = random.Random(1)
    plain = lambda: words(rng.randint(0, 10**9), 40)
    insult = lambda: plain() + " zyzzk" + rng.choice("abcdefghij") + " " + plain()
    texts = [insult() for _ in range(60)] + [plain() for _ in range(120)]
    model = toxicity.fit(texts, [1] * 60 + [0] * 120)
    assert np.mean([model.score(insult()) >= 0.5 for _ in range(50)]) > 0.95
    assert np.mean([model.score(plain()) < 0.5 for _ in range(50)]) > 0.95
    assert all(0 <= model.score(text) <= 1 for text in (None, "", "a", "\x00", "zyzzk " * 10_000))
    assert toxicity.fit(["a b c"], [0]).score("x") < 0.5


def test_backoff_counts_of_a_corpus_do_not_depend_on_its_partitions(spark):
    texts = [words(seed, 30) for seed in range(40)] + [None, "", "12 %", "a", words(1, 30), words(7, 5000)]
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    want = toxicity.backoff_of(texts)
    for parts in (1, 7):
        got = toxicity.corpus_backoff(rows.repartition(parts), letters_at_once=500)
        assert all((getattr(got, name) == getattr(want, name)).all() for name in ("follows", "after", "freed", "ends"))
    assert toxicity.corpus_backoff(rows.limit(0)).ends.sum() == 0

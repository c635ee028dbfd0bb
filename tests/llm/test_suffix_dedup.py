"""Repeated strings against a search over all strings, on texts made up for the tests."""

from __future__ import annotations

import random

import pytest

from kredo.llm.suffix_dedup import remove_repeated_strings
from kredo.llm.transform_merge import repeats


def covered(texts: list[bytes], length: int) -> list[list[int]]:
    """Positions of each text that an earlier string of ``length`` bytes covers."""
    seen, found = set(), []
    for text in texts:
        places = set()
        for start in range(len(text) - length + 1):
            string = text[start:start + length]
            if string in seen:
                places.update(range(start, start + length))
            seen.add(string)
        found.append(sorted(places))
    return found


def test_merged_transforms_find_what_earlier_texts_have():
    chance = random.Random(1)
    for _ in range(200):
        texts = [bytes(chance.choices(b"ab\0", k=chance.randrange(40))) for _ in range(chance.randrange(1, 30))]
        length = chance.choice([10, 20])
        seen: dict[bytes, int] = {}
        expected = []
        for n, text in enumerate(texts):
            strings = [text[start:start + length] for start in range(len(text) - length + 1)]
            expected.append(sorted({place for start, string in enumerate(strings) if seen.setdefault(string, n) < n
                                    for place in range(start, start + length)}))
        found = [set() for _ in texts]
        for n, start, end in zip(*(column.tolist() for column in repeats(texts, length))):
            found[n].update(range(start, end))
        assert [sorted(places) for places in found] == expected


@pytest.mark.parametrize("crowd", [100_000, 2])
def test_repeated_strings_go(spark, crowd):
    chance = random.Random(2)
    passage = "".join(chance.choices("abc é", k=70))
    texts = ["".join(chance.choices("ab", k=chance.choice([0, 5, 60, 300]))) + chance.choice(["", "z" * 90, passage])
             for _ in range(50)] + ["", passage * 3, "x" * 25, texts_end := passage + "!", texts_end]
    docs = spark.createDataFrame([(n, text, 1, "extra") for n, text in enumerate(texts)] + [(99, None, 2, None)],
                                 "doc_id long, text string, version int, kept string")
    rows = {row["doc_id"]: row for row in remove_repeated_strings(docs, 20, crowd).collect()}
    assert rows[99]["kept"] == b"" and rows[99]["text"] is None and rows[99]["version"] == 2
    for n, places in enumerate(covered([text.encode() for text in texts], 20)):
        gone = [place for span in rows[n]["removed"] for place in range(span["start"], span["end"])]
        assert gone == places
        assert bytes(rows[n]["kept"]) == bytes(byte for at, byte in enumerate(texts[n].encode()) if at not in set(places))


def test_odd_documents(spark):
    text = "".join(random.Random(3).choices("abcdefgh", k=150))
    docs = spark.createDataFrame([(5, text), (None, text), (7, text), (7, text), (7, "other")], "doc_id long, text string")
    kept = sorted((row["doc_id"] or 0, len(row["kept"])) for row in remove_repeated_strings(docs).collect())
    assert kept == [(0, 150), (5, 0), (7, 0), (7, 0), (7, 5)]
    assert remove_repeated_strings(docs.limit(0)).count() == 0


def test_long_documents_are_cut_in_blocks(spark):
    text = "".join(random.Random(4).choices("abcdefgh ", k=1_300_000))
    docs = spark.createDataFrame([(1, text), (2, text[500:] + "end")], "doc_id long, text string")
    kept = {row["doc_id"]: bytes(row["kept"]) for row in remove_repeated_strings(docs).collect()}
    assert kept == {1: text.encode(), 2: b"end"}

"""Removed passages equal those that comparing all 100-byte strings finds."""

from __future__ import annotations

import random

import numpy as np

from panelspark.llm import repeated_passages
from panelspark.llm.repeated_passages import shared_windows, transform, without_repeats

SCHEMA = "doc_id long, text string, kept string"


def made_up_documents() -> list[tuple]:
    """Random words with copied, shifted and slightly changed passages, periodic text and odd rows."""
    draw = random.Random(5)

    def prose(words: int) -> str:
        return " ".join("".join(draw.choices("abcdeé", k=draw.randint(2, 7))) for _ in range(words))

    common, changed = prose(60), prose(90)
    docs = [(i, f"{prose(draw.randint(0, 40))} {common[draw.randint(0, 30):]} {prose(draw.randint(0, 40))}", "x") for i in range(12)]
    for i in range(12, 24):
        at = draw.randrange(len(changed))
        docs.append((i, changed[:at] + draw.choice("xyz") + changed[at:], None))
    docs += [(30, "ab" * 300, "x"), (31, "ba" * 80, "x"), (32, None, "x"), (33, "", "x"), (34, "short", "x"), (None, changed, "x")]
    # Repeated rows, and other texts under the same id.
    return [*docs, docs[0], docs[0], (5, common, "x"), (5, prose(30), "x")]


def expected(texts: list[bytes]) -> list[tuple[list[tuple[int, int]], bytes]]:
    seen, out = set(), []
    for text in texts:
        covered = bytearray(len(text))
        for i in range(len(text) - 99):
            if text[i : i + 100] in seen:
                covered[i : i + 100] = b"\1" * 100
            seen.add(text[i : i + 100])
        edges = [i for i in range(len(text) + 1) if (i and covered[i - 1]) != (i < len(text) and covered[i])]
        out.append((list(zip(edges[::2], edges[1::2])), bytes(c for c, gone in zip(text, covered) if not gone)))
    return out


def check(spark, rows: list[tuple]) -> None:
    got = without_repeats(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(got) == len(rows)
    found = {(r.doc_id, r.text): ([(s.start, s.end) for s in r.removed], bytes(r.kept)) for r in got}
    keyed = spark.createDataFrame(list(set(rows)), SCHEMA).selectExpr("doc_id", "text", "xxhash64(coalesce(text, '')) h").collect()
    order = sorted(keyed, key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.h))
    for row, result in zip(order, expected([(r.text or "").encode() for r in order])):
        assert found[row.doc_id, row.text] == result, row.doc_id


def test_removed_ranges_equal_brute_force(spark):
    check(spark, made_up_documents())


def test_frequent_anchors_and_cut_texts_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "MERGED_PASSAGES", 3)
    check(spark, made_up_documents())


def test_no_documents(spark):
    result = without_repeats(spark.createDataFrame([], SCHEMA))
    assert result.columns == ["doc_id", "text", "removed", "kept"] and result.count() == 0


def test_long_texts_are_cut_without_losing_windows(monkeypatch):
    text = "".join(random.Random(1).choices("abcdefgh", k=2000)).encode()
    whole = repeated_passages.window_passages([text])
    monkeypatch.setattr(repeated_passages, "PIECE", 300)
    cut = repeated_passages.window_passages([text])

    def anchors(passages) -> dict[int, int]:
        return {p.start + i: p.anchor for p in passages.itertuples() for i in range(p.size - 99)}

    assert anchors(cut) == anchors(whole) and len(anchors(whole)) == 1901


def test_merged_transforms_find_what_several_tasks_share():
    draw = random.Random(2)
    base = bytes(draw.choices(b"abc ", k=260))
    groups = [[base[i : i + 150] for i in range(0, 100, 30)], [base[15:170], base[90:250]], [bytes(draw.choices(b"abc ", k=140))]]
    passages = [p for group in groups for p in group]
    found = shared_windows([transform(group) for group in groups], np.array([len(p) for p in passages]))
    intervals: dict[int, set[bytes]] = {}
    for passage, at, interval in zip(*found):
        intervals.setdefault(interval, set()).add(passages[passage][at : at + 100])
    windows = [p[i : i + 100] for p in passages for i in range(len(p) - 99)]
    assert all(len(strings) == 1 for strings in intervals.values())
    assert {s for strings in intervals.values() for s in strings} == {w for w in windows if windows.count(w) > 1}

"""Text operators against plain Python versions, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.llm.chat_format import canonical_turns, chat_digests, format_chats, formatted_text, read_turns
from panelspark.llm.decontamination import contamination, without_contaminated
from panelspark.llm.license_scan import known_licenses, scan_licenses
from panelspark.llm.piece_encoding import decode_pieces, encode_pieces, piece_round_trip, piece_table
from panelspark.llm.token_files import read_token_files, word_table, write_token_files

DOCS = "doc_id long, text string"
WORDS = [f"w{i}" for i in range(40)]
#: Null, empty and blank texts, repeated rows, a null id, marks of the tokenizers, and one long text.
ODD = [
    (1, None), (2, ""), (3, "  two  spaces "), (4, "Some words, more words.\nEnd"), (4, "Some words, more words.\nEnd"),
    (None, "no id"), (5, "▁mark <s> é漢😀 <|endoftext|> it's"), (6, "long " * 30000), (7, "tab\t \t end\n\nof \r\nlines \n"), (8, "one\ntwo three\nfour"),
]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    model_file = tokenizer("piece_bpe_32k.model")
    model = piece_table(model_file).model
    docs = spark.createDataFrame(ODD, DOCS).withColumn("n_tokens", F.lit("clashing name"))
    encoded = encode_pieces(docs, model_file)
    for row in encoded.collect():
        assert row.piece_ids == (model.encode(row.text) if row.text else [])
    for row in decode_pieces(encoded.withColumn("was", F.col("text")), model_file).collect():
        assert row.text == (model.decode(model.encode(row.was)) if row.was else "")
    for row in piece_round_trip(docs, model_file).collect():
        ids = model.encode(row.text) if row.text else []
        assert row.n_tokens == len(ids) and row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert encode_pieces(docs.limit(0), model_file).count() == 0


def test_token_files_hold_every_document_in_order(spark, tmp_path):
    file = tokenizer("byte_bpe_50k.json")
    docs = spark.createDataFrame(ODD, DOCS).repartition(3)
    got = read_token_files(spark, write_token_files(docs, str(tmp_path / "a"), file, end_id=0)).orderBy("start").collect()
    start = 0
    for (doc_id, text), row in zip(sorted(ODD, key=lambda r: (r[0] or -1, r[1] or "")), got, strict=True):
        ids = np.array([*word_table(file).tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, zlib.crc32(row.ids)) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert read_token_files(spark, write_token_files(docs.limit(0), str(tmp_path / "b"), file, end_id=0)).count() == 0


def test_chats_read_back_as_they_were(spark):
    # Invented turns, some with the template's own marks in them.
    turns = [
        (1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "<\\|x <|im_end|>\n"), (1, 1, "assistant", "<\\|x <|im_end|>\n"),
        (2, 0, None, None), (2, 1, "odd\nrole <|", ""), (None, 0, "assistant", "a"),
    ]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    chats = format_chats(frame.fillna("", ["role", "text"])).withColumn("turns", read_turns(formatted_text(F.col("segments"))))
    got = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in chats.collect()}
    assert got == {i: [(role or "", text or "") for c, _, role, text in turns if c == i] for i in (1, 2, None)}
    digests = {r.conv_id: r for r in chat_digests(frame).collect()}
    assert digests[1].n_turns == 3 and digests[1].loss_chars == 2 * len(turns[1][3]) and digests[2].loss_chars == 0
    assert chat_digests(frame.limit(0)).count() == 0


def test_layouts_become_the_same_turns(spark):
    records = [
        (1, '{"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": null}]}'),
        (2, '{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": ""}]}'),
        (3, '{"prompt": "q", "completion": ""}'), (4, '{"instruction": "q", "input": "", "output": ""}'),
        (8, '{"id": "x1", "conversations": [{"from": "human", "value": "q", "weight": null}, {"from": "gpt", "value": ""}]}'),
        (9, '{"output": "", "source": {"a": 1}, "instruction": "q"}'), (10, '{"messages": [{"role": "user", "content": "q"}, {"content": "", "role": "assistant", "name": "b"}], "tools": []}'),
        (5, "no json"), (6, '{"other": 1}'), (7, None),
    ]
    rows = canonical_turns(spark.createDataFrame(records, "id long, json string"), "id", "json").collect()
    for i in (1, 2, 3, 4, 8, 9, 10):
        assert [(r.turn, r.role, r.text) for r in rows if r.conv_id == i] == [(0, "user", "q"), (1, "assistant", "")]
    assert [r.layout for r in rows if r.conv_id in (5, 6, 7)] == [None] * 3
    formatted = format_chats(canonical_turns(spark.createDataFrame([*records, (1, "[]")], "id long, json string"), "id", "json")).collect()
    assert {r.conv_id: (r.n_unknown, len(r.segments)) for r in formatted} == {**{i: (0, 6) for i in (2, 3, 4, 8, 9, 10)}, **{i: (1, 0) for i in (5, 6, 7)}, 1: (1, 6)}


def test_contamination_covers_whole_windows_only(spark):
    text = " ".join(WORDS)
    items = spark.createDataFrame([("i1", " ".join(WORDS[5:17])), ("i2", "Ten-Less words"), ("i3", None), ("i4", "")], "item_id string, text string")
    docs = spark.createDataFrame(
        [(1, text), (2, " ".join(WORDS[5:14])), (3, "x ten less WORDS, ten less words"), (4, None), (5, ""), (1, text)], DOCS
    ).withColumn("items", F.lit("clashing name"))
    got = sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in contamination(docs, items).collect())
    assert got == [(1, 40, 12, ["i1"]), (1, 40, 12, ["i1"]), (2, 9, 0, []), (3, 7, 6, ["i2"]), (4, 0, 0, []), (5, 0, 0, [])]
    assert sorted(r.doc_id for r in without_contaminated(docs, items).collect()) == [2, 4, 5]
    assert contamination(docs.limit(0), items).count() == 0
    assert {r.n_hit for r in contamination(docs, items.limit(0)).collect()} == {0}


def test_licences_are_told_apart(spark):
    notices = spark.createDataFrame(
        [("v2", "licensed under the general free licence of things, version 2"), ("v3", "licensed under the general free licence of things, version 3"), ("r", "All rights reserved")],
        "license string, text string",
    )
    filler = " ".join(WORDS)
    docs = [(1, f"{filler} Licensed under the general free LICENCE of things, version 3. {filler} all rights reserved"), (2, filler), (3, None), (4, "")]
    got = {r.doc_id: [x.license for x in r.licenses] for r in scan_licenses(spark.createDataFrame(docs, DOCS), notices).collect()}
    assert got == {1: ["r", "v3"], 2: [], 3: [], 4: []}


def test_whole_licence_texts_and_file_headers_are_named(spark):
    known = known_licenses(spark)
    whole = [(r.license, r.text) for r in known.where("length(text) > 400").collect()]
    header = "{} is free software; you can redistribute it and/or\n * modify it under the terms of the GNU {} Public License as published by\n * the Free Software Foundation; either version {} of the License, or\n * (at your option) any later version."
    headers = [("GPL-2.0", header.format("This program", "General", "2")), ("LGPL-2.1", header.format("This library", "Lesser General", "2.1")), ("AGPL-3.0", header.format("Thing", "Affero General", "3"))]
    both = [("CC-BY-4.0", "MIT"), "Licensed under CC BY 4.0. Released under the MIT License."]
    # One licence has these words in its own text.
    cases = [*((name, "all rights reserved") if "all rights reserved" in text.lower() else (name,) for name, text in whole + headers), both[0]]
    texts = [text for _, text in whole + headers] + [both[1]]
    filler = " ".join(WORDS)
    docs = spark.createDataFrame([(i, f"{filler} {text} {filler}") for i, text in enumerate(texts)], DOCS)
    got = {r.doc_id: tuple(x.license for x in r.licenses) for r in scan_licenses(docs, known).collect()}
    assert {"MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0", "Artistic-2.0"} <= {name for name, _ in whole}
    assert [got[i] for i in range(len(texts))] == cases


@pytest.mark.parametrize("empty", [[], [(1, None)]])
def test_scans_of_nothing(spark, empty):
    notices = spark.createDataFrame([("r", "All rights reserved")], "license string, text string")
    assert [r.licenses for r in scan_licenses(spark.createDataFrame(empty, DOCS), notices).collect()] == [[]] * len(empty)

"""The digests that jobs report, against plain Python over all documents of a small folder."""

from __future__ import annotations

import hashlib
import json
import zlib

import pytest
from pyspark.sql import functions as F

from odoline.llm import chat, jobs, packing
from odoline.llm.tokenizers_io import byte_level_encoding, tokenizer_file
from odoline.sources.tables import read_table, write_scratch
from tests.llm import brute


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, small_dir) -> dict:
    return {r["doc_id"]: r["text"] for r in read_table(spark, small_dir, "documents").collect()}


def test_secret_spans(spark, small_dir, texts):
    got = {r["doc_id"]: r for r in jobs.document_secrets(spark, small_dir).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        spans = brute.secrets(text)
        assert got[i]["base_sha256"] == sha(",".join(spans))
        assert got[i]["n_hex"] == sum(s.startswith("hex:") for s in spans)


def test_benchmark_items(spark, small_dir, texts):
    items = {r["item_id"]: r["text"] for r in read_table(spark, small_dir, "benchmark").collect()}
    grams = {}
    for key, text in items.items():
        words = brute.TERM.findall((text or "").translate(brute.LOWER))
        width = min(13, len(words))
        for at in range(len(words) - width + 1 if words else 0):
            grams.setdefault(width, {}).setdefault(tuple(words[at : at + width]), set()).add(str(key))
    for row in jobs.document_contamination(spark, small_dir).collect():
        words = brute.TERM.findall((texts[row["doc_id"]] or "").translate(brute.LOWER))
        hit, found = set(), set()
        for width, known in grams.items():
            for at in range(len(words) - width + 1):
                if owners := known.get(tuple(words[at : at + width])):
                    hit.update(range(at, at + width))
                    found |= owners
        assert (row["n_words"], row["n_hit"], row["n_items"]) == (len(words), len(hit), len(found))
        assert row["items_sha256"] == sha(",".join(sorted(found)))
        assert row["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_packed_ids(spark, small_dir, texts):
    encoding = byte_level_encoding(tokenizer_file("byte_bpe_50k.json"))
    pieces, length = {}, 0
    for row in jobs.packed_documents(spark, small_dir).collect():
        pieces[row["doc_id"], row["start"]] = row
        length += row["length"]
    for i, text in texts.items():
        ids, at = [*encoding.encode(text or "", allowed_special="all"), 0], 0
        while at < len(ids):
            row = pieces.pop((i, at))
            part = ids[at : at + row["length"]]
            assert row["ids_crc32"] == zlib.crc32(b"".join(n.to_bytes(4, "little") for n in part))
            at += row["length"]
        assert at == len(ids)
    assert not pieces


def test_held_out_documents(spark, small_dir, texts):
    for job, buckets, rest in ((jobs.quality_scores, 5, 0), (jobs.document_languages, 3, 1), (jobs.document_toxicity, 3, 1)):
        got = {r["doc_id"]: r["held_out"] for r in job(spark, small_dir).collect()}
        assert got == {i: zlib.crc32(str(i).encode()) % buckets == rest for i in texts}


def test_packing_keeps_columns_called_like_its_own(spark):
    names = ["bucket", "base", "rank", "rank_from", "count", "a.b"]
    rows = [(i, 1 + i % 7, *[f"{n}{i}" for n in names]) for i in range(40)]
    pieces = spark.createDataFrame(rows, ["piece_id", "length", *names]).withColumn("offset", F.lit("old"))
    got = packing.pack(write_scratch(pieces, "pieces"), ["piece_id"], 10).collect()
    assert sorted(tuple(r)[:8] for r in got) == rows
    assert {r["offset"] for r in got} <= set(range(10))
    assert len({r["sequence_id"] for r in got}) == -(-sum(r[1] for r in rows) // 10)


def test_training_text_digests(spark):
    control = "<|im_end|>\n<|im_start|>assistant\nok"  # control strings made up for the test
    turns = {
        1: [("user", control), ("assistant", control), ("user", ""), ("assistant", "\U0001f600 yes")],
        2: [("human", "x"), ("gpt", "y")],
        3: [("assistant", "")],
    }
    rows = [(i, json.dumps({"messages": [{"role": r, "content": t} for r, t in ts]}), "a", "b") for i, ts in turns.items()]
    records = spark.createDataFrame(rows, "id long, record string, record_part_0 string, safe_turns string")
    for row in chat.training_digests(records, "id").collect():
        own = turns[row["id"]]
        learned = "".join(t for r, t in own if r == "assistant")
        assert (row["n_turns"], row["loss_chars"]) == (len(own), len(learned))
        assert row["turns_sha256"] == sha("".join(f"{r}\n{t}\n" for r, t in own))
        assert row["loss_sha256"] == sha(learned)
    kept = chat.format_turns(chat.canonical_turns(records))
    assert {(r["record_part_0"], r["safe_turns"]) for r in kept.collect()} == {("a", "b")}
    with pytest.raises(Exception, match="No turns could be read from record 9"):
        chat.training_digests(spark.createDataFrame([(9, "{}")], "id long, record string"), "id").collect()

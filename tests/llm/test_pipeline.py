"""The whole way from documents to training sequences, and packed texts put together again."""

from __future__ import annotations

import re
from collections import defaultdict

import corpus_pipeline
from taxilens.llm import packing
from tests.llm.test_text_operators import prose

WORD = r"[^\x20\x09-\x0D]+"


def check_sequences(rows, texts, lengths):
    """Every piece has its text, copies are complete, and sequences are filled without gaps."""
    copies, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(re.findall(WORD, r["text"] or "")) == r["length"]
        copies[r["copy"], r["doc_id"]].append((r["start"], r["text"]))
        if r["length"]:
            sequences[r["sequence"], r["capacity"]].append((r["offset"], r["length"]))
    for (_, doc), pieces in copies.items():
        parts = [text for _, text in sorted(pieces, key=lambda p: p[0])]
        assert parts == [None] if texts[doc] is None else "".join(parts) == texts[doc]
    for (_, capacity), places in sequences.items():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity and capacity in lengths
    return copies


def test_packed_texts_can_be_put_together_again(spark, scratch_dir):
    texts = [prose(5 + i, i) for i in range(60)] + [None, "", " \n", "  " + prose(500, 70) + " \n", "a\tb\x1fc"]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    # A repeated row is a copy of its own.
    spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, start string").write.parquet(f"{scratch_dir}/docs")
    packed = packing.pack_texts(spark.read.parquet(f"{scratch_dir}/docs"), WORD, lengths=(32, 64, 128)).collect()
    assert len(check_sequences(packed, texts, (32, 64, 128))) == len(texts) + 1


def test_pipeline_returns_text(spark, scratch_dir):
    # Made-up insults mark the documents that must go.
    texts = [prose(80, i) + (" you vile rotten fool" * 6 if i % 4 == 0 else "") for i in range(80)] + [prose(80, 1), None]
    docs = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    rows = corpus_pipeline.run(spark, scratch_dir).collect()
    copies = check_sequences(rows, texts, packing.LENGTHS)
    kept = {doc for _, doc in copies}
    assert len(kept & set(range(0, 80, 4))) <= 2 and 80 not in kept
    assert len(kept) > 40

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from metricforge.llm import packing
from metricforge.llm.packing import best_fit, fewest_sequences, pack_documents, pack_pieces
from metricforge.llm.token_files import count_document_tokens
from tests.llm.texts import ODD, prose, table, words


def _edited(text, rng, share):
    return " ".join(w if rng.random() > share else f"e{rng.randrange(10**6)}" for w in text.split())


def test_packing_round_trip(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_TOKENS", 20_000)  # several groups, which exchange pieces
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    docs = [(i, prose(i, 1 + i * 7 % 130)) for i in range(80)] + ODD + [(990, "it's <|endoftext|> <|startoftext|>x <|startoftext|>")]
    rows = pack_documents(table(spark, docs), path, size=512).collect()
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in docs:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], np.uint32)
        expected.update((doc_id, k // 512, k, ids[k : k + 512].tobytes()) for k in range(0, len(ids), 512))
    assert Counter((r["doc_id"], r["piece"], r["start"], bytes(r["ids"])) for r in rows) == expected
    assert all(r["ids_crc32"] == zlib.crc32(r["ids"]) and r["length"] * 4 == len(r["ids"]) for r in rows)
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= 512
    assert len(filled) <= -(-sum(filled.values()) // 512) + 2
    assert pack_documents(table(spark, []), path).count() == 0


def test_bounds_never_exceed_a_packing():
    rng = np.random.default_rng(2)
    for _ in range(100):
        lengths = rng.integers(1, 101, rng.integers(1, 40))
        sequence, _, room = best_fit(lengths, 100)
        assert (np.bincount(sequence, weights=lengths) == 100 - room).all()
        assert fewest_sequences(*np.unique(lengths, return_counts=True), 100) <= len(room)
    assert fewest_sequences(np.array([51]), np.array([7]), 100) == 7
    assert fewest_sequences(np.array([34]), np.array([9]), 100) == 5


def test_token_files(spark, scratch_dir):
    files = {"a.bin": [5, 6, 9, 9, 7, 9], "b.bin": [1, 2, 3, 4, 5, 6, 7], "c.bin": [], "d.bin": [9, 8]}
    for name, ids in files.items():
        np.array(ids, np.uint16).tofile(f"{scratch_dir}/{name}")
    for block in (2, 4, 6, 1 << 20):  # documents reach over one, several and no borders of blocks
        rows = count_document_tokens(spark, f"{scratch_dir}/*.bin", 9, block_bytes=block).collect()
        assert sorted((r["path"][-5:], *r[1:]) for r in rows) == [
            ("a.bin", 0, 0, 2, True), ("a.bin", 1, 3, 0, True), ("a.bin", 2, 4, 1, True),
            ("b.bin", 0, 0, 7, False), ("d.bin", 0, 0, 0, True), ("d.bin", 1, 1, 1, False),
        ]

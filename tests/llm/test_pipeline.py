"""Each stage of the corpus pipeline on small tables with a known result."""

import os
import tempfile

import pytest

import corpus_pipeline as pipeline
from tests.llm.texts import prose, table

#: Columns of documents, and some that the operators use themselves
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "toxicity string, benchmark_items string, personal_data string, row string, at string")


def documents(spark, texts):
    return table(spark, [(i, t, "en", "web", len(t or ""), *"abcde") for i, t in texts], SCHEMA)


def kept(df):
    assert [tuple(r)[5:] for r in df.collect()] == [tuple("abcde")] * df.count()
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def folder(spark, **tables):
    path = tempfile.mkdtemp(prefix="mf-corpus-")
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return path


def test_toxic_documents_go(spark):
    # made-up insults, as rows of neutral words
    insult = "foulword vileword nastyword"
    texts = [(i, f"{prose(i)} {insult} {prose(-i)}" if i % 4 == 0 else prose(i, 120)) for i in range(1, 801)] + [(900, None), (901, "")]
    docs = documents(spark, texts)
    labels = table(spark, [(i, int(i % 4 == 0)) for i in range(1, 601)], "doc_id long, toxic int")
    rest = pipeline.drop_toxic(spark, docs, folder(spark, labels=labels))
    assert rest.columns == docs.columns
    assert kept(rest) == sorted([t for t in texts if t[0] % 4 or t[0] == 900], key=str)


def test_one_document_of_each_group_of_copies_stays(spark):
    long = prose(1, 200)
    near = long.rsplit(" ", 3)[0] + " other end here"
    texts = [(5, long), (3, near), (9, long), (9, prose(9)), (7, None), (8, ""), (None, None),
             (None, prose(20)), (None, prose(21)), (None, prose(22)), (30, prose(22)), (31, prose(31)), (31, prose(31))]
    docs = documents(spark, texts)
    rest = pipeline.drop_near_copies(spark, docs, "")
    assert rest.columns == docs.columns
    gone = [(5, long), (9, long), (30, prose(22))]  # a missing id comes before all others
    assert kept(rest) == sorted({t for t in texts if t not in gone}, key=str)


def test_links_reach_both_texts_of_an_id(spark):
    a, b = prose(1, 200), prose(2, 200)
    changed = lambda text: text.rsplit(" ", 2)[0] + " new end"
    texts = [(1, a), (1, b), (2, changed(a)), (3, changed(b)), (None, prose(4, 200)), (4, changed(prose(4, 200)))]
    rows = pipeline.find_near_copies(table(spark, texts)).where("doc_id > 1").collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {2: 1, 3: 1, 4: 4}


def test_documents_with_benchmark_items_go(spark):
    item = prose(500, 20)
    texts = [(1, f"{prose(1)} {item} {prose(2)}"), (1, prose(3)), (None, item), (None, None), (4, "")]
    docs = documents(spark, texts)
    rest = pipeline.drop_benchmark_leaks(spark, docs, folder(spark, benchmark=table(spark, [(1, item)], "item_id long, text string")))
    assert rest.columns == docs.columns
    assert kept(rest) == sorted([(1, prose(3)), (None, None), (4, "")], key=str)


def test_personal_data_is_masked(spark):
    # a made-up address
    docs = documents(spark, [(1, "write to jo@mail.example.org now"), (None, None), (2, "nothing here")])
    masked = pipeline.mask_personal_data(spark, docs, "")
    assert masked.columns == docs.columns
    assert kept(masked) == sorted([(1, "write to [email] now"), (None, None), (2, "nothing here")], key=str)
    assert {r["doc_id"]: r["n_chars"] for r in masked.collect()} == {1: 20, 2: 12, None: None}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_all_documents_are_packed(spark):
    texts = [(i, prose(i, 20 * i)) for i in range(60)] + [(7, prose(7, 140)), (None, None), (61, "word " * 9000)]
    packed = pipeline.pack(spark, documents(spark, texts), "")
    assert {"at", "row", "lang"} <= set(packed.columns)
    rows = packed.collect()
    assert sum(r["piece"] == 0 for r in rows) == len(texts)
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in rows)
    ends = {}
    for sequence, offset, length in places:
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert max(ends.values()) <= 4096

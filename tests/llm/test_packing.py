"""Packed sequences hold every token once, in place, with little padding."""

import os
from collections import defaultdict

from tokenizers import Tokenizer

from brook.llm.packing import cuts, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(rows, texts, capacity):
    tokenizer = Tokenizer.from_file(PATH)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == r.length > 0
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert set(by_doc) == set(texts)
    for doc_id, pieces in by_doc.items():
        pieces.sort(key=lambda r: r.start)
        ids = tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2]
        assert sum((r.ids for r in pieces), []) == ids and {r.doc_tokens for r in pieces} == {len(ids)}
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:i]) for i in range(len(pieces))]
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(p.length for p in pieces[:i]) for i in range(len(pieces))]
        assert pieces[-1].offset + pieces[-1].length <= capacity
    return sum(r.length for r in rows) / (capacity * len(by_sequence))


def test_stored_documents(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").repartition(5)
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert check(pack_documents(docs, PATH).collect(), texts, 4096) > 0.97


def test_odd_rows(spark):
    texts = {1: None, 2: "", 3: "a", 4: "b " * 100, 5: "c " * 63, 6: "d " * 64, 7: "e " * 31}
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, slots string, offset int")
    check(pack_documents(docs, PATH, capacity=64).collect(), texts, 64)
    assert pack_documents(docs.limit(0), PATH).count() == 0
    twice = pack_documents(docs.where("doc_id = 4").union(docs.where("doc_id = 4")), PATH, capacity=64)
    assert twice.agg({"length": "sum"}).first()[0] == 202


def test_cuts_cover_the_document():
    for tokens in [1, 255, 256, 257, 1365, 1366, 4095, 4096, 4097, 10_000]:
        pieces = cuts(tokens, 4096)
        assert [s for s, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) == tokens and all(0 < n <= 4096 for _, n in pieces)

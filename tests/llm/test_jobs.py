import os
import struct

from tokenizers import Tokenizer

import corpus_pipeline
from tidemark.llm import jobs
from tidemark.llm.token_counts import token_counts
from tidemark.llm.tokens import tokenizer_file


def test_token_counts(spark):
    path = tokenizer_file(jobs.WORD_TOKENIZER)
    rows = [(1, None), (2, ""), (2, "Again, again"), (2, "Again, again"), (None, "é x"), (3, "word " * 300_000), (4, "<|endoftext|>")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, n_tokens string, id int")
    library = Tokenizer.from_file(path)
    want = [(i, len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False).ids), n > 2) for i, t in rows]
    assert sorted(map(tuple, token_counts(docs, path, limit=2).collect()), key=str) == sorted(want, key=str)
    assert token_counts(docs.limit(0), path).collect() == []


def test_pipeline(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    documents = spark.read.parquet(os.path.join(root, "documents.parquet"))
    docs, sizes = documents, [documents.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == documents.columns
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[0] > sizes[-1] > sizes[0] // 2
    pieces = corpus_pipeline.run(spark, root)
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
    ends = [r for r in pieces.collect() if r.start + r.length == r.doc_tokens]
    assert len(ends) == sizes[-1] and all(struct.unpack("<I", r.ids[-4:]) == (1,) for r in ends)


def test_stages_take_odd_rows(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(root, "documents.parquet")).limit(40)
    odd = spark.createDataFrame([(None, None, None, None, None), (None, "Some words here.", "en", "a", 1), (10 ** 6, None, "en", "a", 0),
                                 (10 ** 6, "", "en", "a", 0)], docs.schema)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.unionByName(odd), root).count() > 20
        assert stage(spark, docs.limit(0), root).count() == 0


def test_ids_and_columns_stay_as_they_are(spark, data_dir):
    root, big = os.path.join(data_dir, "sf0.001"), 2 ** 60 + 1
    rows = [(None, "Nothing is known of this one, but it reads well enough."), (big, "The house stood by the river, and nobody lived in it.")]
    docs = spark.createDataFrame([(*r, "own", "own") for r in rows], "doc_id long, text string, quality string, toxicity string")
    ids = lambda df, name="doc_id": {r[name] for r in df.select(name).collect()}
    path = tokenizer_file(jobs.WORD_TOKENIZER)
    results = [token_counts(docs, path), jobs.token_files.token_file_contents(docs, path), jobs.simhash.near_duplicates(docs),
               jobs.packing.packed_documents(docs, path), jobs.sentencepieces.encoded(docs, tokenizer_file(jobs.PIECE_MODEL))]
    assert all(ids(df) == {None, big} for df in results)
    pages = docs.selectExpr("doc_id AS page_id", "'http://a.example' AS url", "'same' AS html").union(
        spark.createDataFrame([(big + 2, "http://b.example", "same")], "page_id long, url string, html string"))
    assert {(r.page_id, r.refers_to) for r in jobs.warc.archive_contents(pages).collect()} == {(None, None), (big, big + 2), (big + 2, None)}
    for stage in (corpus_pipeline.good_quality, corpus_pipeline.not_toxic, corpus_pipeline.one_of_each):
        assert sorted(map(tuple, stage(spark, docs, root).collect()), key=str) == sorted(((*r, "own", "own") for r in rows), key=str)

"""A training corpus from raw documents: quality, toxicity, near-duplicates, packing.

Each stage takes the session, the documents that the stage before it kept, and the folder
of tables, and returns a DataFrame. All but the last return the columns of
``documents``. Stages are linked by Parquet tables in the shared folder, so each can be
run again by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import packing, quality, simhash, toxicity
from tidemark.llm.jobs import BYTE_TOKENIZER
from tidemark.llm.tables import read, saved
from tidemark.llm.tokens import tokenizer_file


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with numbers for column names, which no operator's own columns clash with, and the name of its text."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    return docs.toDF(*names), names[docs.columns.index("text")]


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps.

    NULL and empty texts go. All columns come back as they are, whatever their names; an
    empty table stays empty.
    """
    plain, text = _numbered(docs)
    return quality.quality_scores(plain, text_col=text).where("kept").select(plain.columns).toDF(*docs.columns)


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, trained on the labelled ones among them, does not reject.

    NULL and empty texts are judged as texts without any feature. All columns come back as they
    are, whatever their names; an empty table stays empty.
    """
    model = toxicity.train(docs.select("doc_id", "text"), read(spark, sf_dir, "labels"))
    plain, text = _numbered(docs)
    return toxicity.scored(plain, model, text).where("toxicity < 0.5").select(plain.columns).toDF(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id.

    Of rows that share this id one is kept; documents without an id are all kept,
    because no group can be told for them.
    """
    groups = simhash.near_duplicates(docs.select("doc_id", "text"), shingle_words=4, radius=4)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    rows = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return rows.unionByName(docs.where("doc_id is null")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens packed into sequences of 2048: a row for each piece, with its ids.

    NULL and empty texts are only their end token. Other columns are left out; an empty table gives no pieces.
    """
    return packing.packed_documents(docs, tokenizer_file(BYTE_TOKENIZER), end_id=1, length=2048)


STAGES = [
    ("quality", good_quality),
    ("toxicity", not_toxic),
    ("near-duplicates", one_of_each),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs

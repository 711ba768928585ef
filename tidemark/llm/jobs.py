"""The operators applied to a folder of tables: each job takes the session and the folder.

Tokenizer files are found in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (byte_pairs, multi_index, nearest, packing, quality, sentencepieces, simhash, token_counts, token_files, toxicity,
                          warc)
from tidemark.llm.tables import read
from tidemark.llm.tokens import tokenizer_file

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    return token_counts.token_counts(read(spark, root, "documents"), tokenizer_file(WORD_TOKENIZER), limit=2048)


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of embeddings with the same label and a cosine of at least 0.93."""
    return multi_index.near_duplicate_vectors(read(spark, root, "embeddings"), least_cosine=0.93)


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """All documents' ids written to compact files, and what the files hold of each document."""
    return token_files.token_file_contents(read(spark, root, "documents"), tokenizer_file(WORD_TOKENIZER), end_id=1)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the ids is held out from training."""
    return toxicity.toxicity_scores(read(spark, root, "documents"), read(spark, root, "labels"), folds=5)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned without labels, and whether to keep it."""
    return quality.quality_scores(read(spark, root, "documents")).select("doc_id", "quality", "votes", "kept")


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to web archives, and what the archives hold of each page."""
    return warc.archive_contents(read(spark, root, "pages"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, root, "documents"), shingle_words=4, radius=4)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: a row for each piece of a document."""
    return packing.packed_documents(read(spark, root, "documents"), tokenizer_file(BYTE_TOKENIZER), end_id=1, length=2048).drop("ids")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """All documents encoded with a SentencePiece model and decoded again."""
    return sentencepieces.piece_summary(read(spark, root, "documents"), tokenizer_file(PIECE_MODEL))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every embedding whose id is divisible by 20."""
    return nearest.nearest(read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_byte_pairs(spark: SparkSession, root: str) -> DataFrame:
    """All documents encoded with byte-level byte pairs and decoded again: counts and digests."""
    return byte_pairs.round_trip(read(spark, root, "documents"), tokenizer_file(BYTE_RANKS))

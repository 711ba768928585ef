"""Token counts of documents without their ids.

In every block of documents the pieces of each distinct word are counted once, joined
to how often each document has the word, and summed. No text is moved between tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tokens import word_tokenizer


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    Counts are those of the tokenizers library for the whole text without added special
    tokens. NULL counts as an empty text: no bytes, no tokens. Repeated rows and NULL ids
    are counted like others. Other columns are ignored; an empty table gives an empty
    result.
    """
    def run(batches):
        words = word_tokenizer(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                yield part[["id", "n_bytes"]].assign(n_tokens=words.count(part["text"].tolist()))

    # Ids pass through Python as text: pandas would round large ones beside a NULL.
    text = F.coalesce(F.col(text_col), F.lit(""))
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInPandas(run, "id string, n_bytes long, n_tokens long").select(
        F.col("id").cast(kind).alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))

"""A toxicity classifier on character n-grams, scaled by naive Bayes log-count ratios.

An n-gram's feature is not 1 but the log of how much more often toxic documents hold
it than others do. A linear classifier on these features keeps naive Bayes' sense of
which n-grams tell, and learns how to weigh them together. N-grams are taken from the
UTF-8 bytes of the lower-cased text and hashed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.linear import fit, probability
from tidemark.llm.tables import saved, smallest_hashes

SIZES = (4, 5, 6)
BITS = 20
#: Labelled documents that a model is fitted on: at most so many toxic ones, and twice as many others.
SAMPLE = 4000
#: An n-gram is a feature if its share of toxic documents stands out by so many standard errors; at most FEATURES are.
CERTAINTY = 4.5
FEATURES = 4096
#: Tasks that share the sample, and n-gram hashes whose counts are added up together.
TASKS = 24
SLICE = 1 << 15
PART = 1 << 20


def ngrams(text: str):
    """Hashed n-grams of ``text``, repeats included, one array for each size and part of a long text."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    for at in range(0, len(data), PART):
        part = data[at:at + PART + max(SIZES) - 1].astype(np.uint32)
        value = part
        for n in range(2, max(SIZES) + 1):
            if len(part) < n:
                break
            value = value[:-1] * np.uint32(0x01000193) + part[n - 1:]
            if n in SIZES:
                yield ((value ^ (value >> 15)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)


class Toxicity:
    """A model: the features' places among the hashes, their weights (scaled) and the bias."""

    def __init__(self, hashes, bias: float):
        self.places = np.full(1 << BITS, -1, np.int16)
        self.places[hashes] = np.arange(len(hashes))
        self.weights, self.bias = np.zeros(len(hashes)), bias

    def features(self, text: str):
        """The features that ``text`` holds, each once."""
        found = [places[places >= 0] for places in (self.places[h] for h in ngrams(text))]
        return np.unique(np.concatenate([np.zeros(0, np.int16), *found]))

    def score(self, text: str | None) -> float:
        return float(probability(self.bias + self.weights[self.features(text or "")].sum()))


def telling_ngrams(sample: DataFrame, positive: int, negative: int) -> DataFrame:
    """``hash`` and log-count ``ratio`` of the n-grams whose share of toxic texts stands out, by ``certainty``.

    Tasks count the texts of each class that hold an n-gram in arrays of a fixed size.
    These are cut into slices, and each slice is added up by itself.
    """
    def count(batches):
        held = np.zeros((2, 1 << BITS), np.uint16)  # the sample's size fits
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                if found := list(ngrams(text)):
                    held[int(toxic), np.unique(np.concatenate(found))] += 1
        starts = range(0, 1 << BITS, SLICE)
        yield pd.DataFrame({"start": starts, "held": [held[:, at:at + SLICE].tobytes() for at in starts]})

    def judge(slices: pd.DataFrame) -> pd.DataFrame:
        held = sum(np.frombuffer(h, np.uint16).reshape(2, SLICE).astype(int) for h in slices["held"])
        share = held.sum(0) / (positive + negative)
        spread = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / positive + 1 / negative))
        certainty = np.abs(held[1] / positive - held[0] / negative) / spread
        ratio = np.log((held[1] + 1) / (positive + 2)) - np.log((held[0] + 1) / (negative + 2))
        out = np.flatnonzero(certainty >= CERTAINTY)
        return pd.DataFrame({"hash": slices["start"].iloc[0] + out, "certainty": certainty[out], "ratio": ratio[out]})

    return sample.mapInPandas(count, "start int, held binary").groupBy("start").applyInPandas(
        judge, "hash int, certainty double, ratio double")


def train(docs: DataFrame, labels: DataFrame, learns=None, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> Toxicity:
    """Fit a model on a bounded sample of labelled documents (see ``SAMPLE``), whole texts.

    ``learns`` is a condition on the id column of ``labels`` that keeps rows out of
    the fit. NULL labels and ids are ignored; of rows with the same id one is learnt from.
    Without documents of both classes the model gives every text the same score. Texts stay in
    the tasks: the driver gets at most ``FEATURES`` numbers of two bytes for each text.
    """
    marked = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & (F.lit(True) if learns is None else learns))
    marked = saved(marked.select(F.col(id_col).alias("id"), (F.col(label_col) > 0).alias("toxic")).distinct(), "toxicity-labels")
    known = {r.toxic: r["count"] for r in marked.groupBy("toxic").count().collect()}
    chosen = smallest_hashes(marked.where("toxic"), F.xxhash64("id"), known.get(True, 0), SAMPLE).union(
        smallest_hashes(marked.where("not toxic"), F.xxhash64("id"), known.get(False, 0), 2 * SAMPLE))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    sample = saved(texts.join(F.broadcast(chosen), "id").groupBy("id", "toxic").agg(F.min_by("text", F.xxhash64("text")).alias("text"))
                   .repartition(TASKS, "id"), "toxicity-sample")
    found = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    positive, negative = found.get(True, 0), found.get(False, 0)
    bias = float(np.log((positive + 0.5) / (negative + 0.5))) if found else -5.0
    if not positive or not negative:
        return Toxicity([], bias)
    features = telling_ngrams(sample, positive, negative).orderBy(F.desc("certainty"), "hash").limit(FEATURES).collect()
    model, ratios = Toxicity([r.hash for r in features], bias), np.array([r.ratio for r in features])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("binary")
    def held(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.features(t).tobytes() for t in texts], dtype=object)

    rows = sorted((r.toxic, bytes(r.held)) for r in sample.select("toxic", held("text").alias("held")).collect())
    columns = np.frombuffer(b"".join(h for _, h in rows), np.int16)
    of_row = np.repeat(np.arange(len(rows)), [len(h) // 2 for _, h in rows])
    weights, model.bias = fit(of_row, columns, ratios[columns], np.array([y for y, _ in rows], float), len(features))
    model.weights = weights * ratios
    return model


def scored(docs: DataFrame, model: Toxicity, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``toxicity``: 0 to 1, higher for texts likelier toxic; NULL counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # about 2 MB whatever the data

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype=float)

    return docs.withColumn("toxicity", score(F.col(text_col)))


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = 5, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic") -> DataFrame:
    """Per row of ``docs``: its id, ``held_out``, ``score`` and ``predicted`` (1 from 0.5 on).

    The model learns from no row whose ``crc32(id as text)`` is divisible by ``folds``;
    these are ``held_out``. Only the text decides a score. NULL and empty texts get
    the score of a text without any feature; a NULL id is not held out. Repeated rows are scored
    each; an empty table gives an empty result.
    """
    out = F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == 0, F.lit(False))
    model = train(docs, labels, ~out, id_col, text_col, label_col)
    plain = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    return scored(plain, model, "_text").select(
        id_col, out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))

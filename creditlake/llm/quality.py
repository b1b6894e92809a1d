"""Quality scores from learned subword embeddings.

A text is the average of the vectors of its words and character n-grams, hashed into
a fixed number of buckets, followed by a softmax over the two labels. Vectors and
softmax are trained together by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.hashing import PRIMES, in_chunks, word_spans, xxh64_spans
from creditlake.llm.samples import held_out
from creditlake.llm.tables import send_small_batches
from creditlake.sources.tables import read_table

BUCKETS = 1 << 16
DIMENSIONS = 4
GRAMS = (3, 4)
#: The bucket of every word that repeats the word before it.
SAME_WORD = 0
#: Labelled texts of each label that the model learns from, about.
SAMPLE_PER_LABEL = 2_500
STEPS = 800
BATCH = 32
RATE = 0.5
THRESHOLD = 0.7


@dataclass
class QualityModel:
    """``pull``: how far each bucket's vector moves the softmax towards label 1."""

    pull: np.ndarray
    bias: float


def features(joined: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words, n-grams and repeated words of texts joined by single spaces,
    and each one's text.

    N-grams are bytes within a word, with the space on either side of it.
    """
    data, starts, ends, words = word_spans(joined)
    texts = np.repeat(np.arange(len(joined)), words)
    hashes = xxh64_spans(data, starts, ends, 0)
    buckets, owners = [(hashes >> np.uint64(32)).astype(np.int64) % BUCKETS], [texts]
    if len(data):
        same = np.flatnonzero((hashes[1:] == hashes[:-1]) & (texts[1:] == texts[:-1])) + 1
        buckets.append(np.full(len(same), SAME_WORD))
        owners.append(texts[same])
        padded = b" " + data + b" \0\0\0\0"
        owner = np.repeat(texts, ends - starts + 1)  # of each byte and the space behind it
        spaces = np.frombuffer(padded, np.uint8) == 32
        four = np.ndarray(len(data), "<u4", padded, strides=(1,))
        for size in GRAMS:
            inner = np.zeros(len(data), bool)
            for k in range(1, size - 1):
                inner |= spaces[k : k + len(data)]
            at = np.flatnonzero(~inner & (np.arange(len(data)) + size <= len(data) + 2))
            gram = four[at].astype(np.uint64) & np.uint64((1 << 8 * size) - 1)
            mixed = (gram + np.uint64(size << 40)) * PRIMES[0]
            buckets.append((mixed >> np.uint64(32)).astype(np.int64) % BUCKETS)
            owners.append(owner[at])
    return np.concatenate(buckets), np.concatenate(owners)


def _joined(texts: list[str | None]) -> list[bytes]:
    return [b" ".join((t or "").encode("utf-8", "replace").split()) for t in texts]


def train(texts: list[str], labels: np.ndarray, seed: int = 7) -> QualityModel:
    """Minibatch gradient descent with a step per bucket that shrinks with its past gradients.

    Both labels weigh the same in all, however many texts have them, so that a score means
    the same for every sample.
    """
    if len(set(labels.tolist())) < 2:  # nothing to tell apart: the one label, or even odds
        return QualityModel(np.zeros(BUCKETS, np.float32), {0: -9.0, 1: 9.0}.get(int(labels[0]), 0.0) if len(labels) else 0.0)
    bags = []
    for joined in _joined(texts):
        bucket, times = np.unique(features([joined])[0], return_counts=True)
        bags.append((bucket.astype(np.int32), (times / max(1, times.sum())).astype(np.float32)))
    weight = (len(labels) / 2 / np.bincount(labels, minlength=2)).astype(np.float32)[labels]
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    past = np.full(BUCKETS, 1e-8, np.float32)
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(-(-STEPS * BATCH // len(bags)))])
    for step in range(STEPS):
        rate = RATE * (1 - step / STEPS)
        batch = order[step * BATCH : (step + 1) * BATCH]
        sizes = [len(bags[i][0]) for i in batch]
        bucket = np.concatenate([bags[i][0] for i in batch])
        share = np.concatenate([bags[i][1] for i in batch])
        text = np.repeat(np.arange(len(batch)), sizes)
        average = np.zeros((len(batch), DIMENSIONS), np.float32)
        filled = np.flatnonzero(sizes)
        if len(filled):
            starts = (np.cumsum(sizes) - sizes)[filled]
            average[filled] = np.add.reduceat(vectors[bucket] * share[:, None], starts)
        logits = average @ softmax + bias
        odds = np.exp(logits - logits.max(1, keepdims=True))
        error = odds / odds.sum(1, keepdims=True)
        error[np.arange(len(batch)), labels[batch]] -= 1
        error *= weight[batch, None]
        pushed = error @ softmax.T
        softmax -= rate * average.T @ error
        bias -= rate * error.mean(0)
        slope = np.stack([np.bincount(bucket, share * pushed[text, d], BUCKETS) for d in range(DIMENSIONS)], 1)
        past += (slope**2).mean(1)
        vectors -= (0.1 * rate / np.sqrt(past))[:, None] * slope
    toward = softmax[:, 1] - softmax[:, 0]
    return QualityModel(vectors @ toward, float(bias[1] - bias[0]))


def score(texts: list[str | None], model: QualityModel) -> np.ndarray:
    """Probability of label 1. The average of vectors times the softmax is the average of their products."""
    out = []
    for part in in_chunks(_joined(texts)):
        bucket, text = features(part)
        total = np.bincount(text, model.pull[bucket], len(part))
        mean = total / np.maximum(np.bincount(text, minlength=len(part)), 1)
        out.append(1 / (1 + np.exp(-np.clip(mean + model.bias, -500, 500))))
    return np.concatenate(out or [np.zeros(0)])


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> pd.DataFrame:
    """``text`` and ``label`` of about ``per_label`` documents for each label, by a hash of the id.

    Held-out documents, and those whose labels are missing or contradict each other, take no part.
    """
    clear = (
        labels.where(~held_out(F.col("id")) & F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .where("label = other")
    )
    counts = {r["label"]: r["count"] for r in clear.groupBy("label").count().collect()}
    draw = F.pmod(F.xxhash64("id", F.lit("quality")), F.lit(1 << 20)) / float(1 << 20)
    shares = F.when(F.col("label") == 1, per_label / counts.get(1, 1)).otherwise(per_label / counts.get(0, 1))
    chosen = clear.where(draw < shares).select("id", "label")  # bounded by the sample's size
    rows = docs.join(F.broadcast(chosen), "id").where("text is not null").toPandas()
    return rows.sort_values(["id", "text"]).drop_duplicates("id")


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", per_label: int = SAMPLE_PER_LABEL
) -> DataFrame:
    """``docs`` with the columns held_out, score and predicted (1 from a score of 0.7 on).

    ``labels`` has the ids and ``quality`` (0 or 1). The model learns from about
    ``per_label`` texts of each label, none of them held out, and judges every whole text
    alone. Null and empty texts get the score of a text without features. Columns of
    ``docs`` with the new names are replaced.
    """
    send_small_batches(docs.sparkSession)
    named = labels.select(F.col(f"`{id_col}`").alias("id"), F.col("quality").alias("label"))
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    sample = labelled_sample(texts, named, per_label)
    model = docs.sparkSession.sparkContext.broadcast(train(sample["text"].tolist(), sample["label"].to_numpy(np.int64)))

    @F.pandas_udf("double")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(score(batch.tolist(), model.value))

    scored = docs.withColumn("score", judged(F.col(f"`{text_col}`"))).withColumn("held_out", held_out(F.col(f"`{id_col}`")))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document's text is, by the labels that some of them have."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(docs, read_table(spark, data_dir, "labels")).select("doc_id", "held_out", "score", "predicted")

"""Toxicity scores from hashed word n-grams and skip-grams.

The model is a logistic regression fitted by FTRL-proximal: every coordinate
has its own learning rate, and an L1 term keeps a weight at exactly zero
until there is enough evidence for it. Only the non-zero weights, a few
kilobytes, are broadcast. Scores are calibrated on folds that the weights
were not fitted to, so a threshold means a probability. A text's features are the distinct words, word
pairs and pairs with one word between them in its whole length, so neither
a text's length nor a repeated phrase changes what one insult contributes.

Words are runs of letters and digits, in lower case for A-Z. Null and empty
texts have no features and get the score of the bias alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.llm import textkernel as tk
from dimsmith.llm.frames import hash_sample, keyed_text, ship_package, small_batches
from dimsmith.sources.tables import read_table


@dataclass(frozen=True)
class ToxicitySettings:
    """``train_rows`` bounds the labelled rows that the model is fitted to;
    scoring always covers every row and its whole text."""

    train_rows: int = 12_000
    bits: int = 22
    epochs: int = 5
    folds: int = 3
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.0
    threshold: float = 0.7


def slice_features(s: tk.TextSlice, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) pairs of a slice; a pair can repeat."""
    words = tk.split_words(s, tk.NOT_ALNUM)
    codes, row = tk.word_hashes(s, words, tk.LOWER_CODES), words.row_of()
    rows, found = [row], [codes]
    for gap in (1, 2):
        if len(codes) > gap:
            same = row[gap:] == row[:-gap]
            rows.append(row[:-gap][same])
            found.append(tk.mix64(codes[:-gap][same] * np.uint64(3) + codes[gap:][same], gap))
    return np.concatenate(rows), (np.concatenate(found) >> np.uint64(64 - bits)).astype(np.int64)


def fit_ftrl(examples: list[tuple[np.ndarray, int]], settings: ToxicitySettings) -> tuple[np.ndarray, np.ndarray]:
    """Non-zero weights as (indices, values); index ``2**bits`` is the bias,
    which L1 leaves alone. Each example has its distinct features."""
    size = (1 << settings.bits) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(i: np.ndarray) -> np.ndarray:
        zi = z[i]
        w = -(zi - np.sign(zi) * settings.l1) / ((settings.beta + np.sqrt(n[i])) / settings.alpha + settings.l2)
        w[np.abs(zi) <= settings.l1] = 0
        w[i == size - 1] = -z[size - 1] * settings.alpha / (settings.beta + np.sqrt(n[size - 1]))
        return w

    # One example moves a coordinate by less than 1 in each epoch, so rare
    # features cannot get past L1: leaving them out changes nothing.
    seen = np.bincount(np.concatenate([np.zeros(0, np.int64), *(f for f, _ in examples)]), minlength=size)
    useful = seen * settings.epochs > settings.l1
    examples = [(np.append(f[useful[f]], np.int32(size - 1)), y) for f, y in examples]
    for epoch in range(settings.epochs):
        for k in np.random.default_rng(epoch).permutation(len(examples)):
            i, y = examples[k]
            w = weights(i)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - y
            step = (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / settings.alpha
            z[i] += g - step * w
            n[i] += g * g
    w = weights(np.arange(size))
    kept = np.flatnonzero(w)
    return kept, w[kept]


def fit_calibrated(examples: list[tuple[np.ndarray, int]], settings: ToxicitySettings) -> tuple[np.ndarray, np.ndarray]:
    """Weights whose sum is a calibrated log-odds (Platt scaling)."""
    bias, fold = 1 << settings.bits, np.arange(len(examples)) % settings.folds
    margins, labels = np.zeros(len(examples)), np.array([y for _, y in examples], float)
    for k in range(settings.folds):
        index, value = fit_ftrl([examples[i] for i in np.flatnonzero(fold != k)], settings)
        table = np.zeros(bias + 1)
        table[index] = value
        for i in np.flatnonzero(fold == k):
            margins[i] = table[examples[i][0]].sum() + table[bias]
    slope, shift = 1.0, 0.0
    for _ in range(30):  # damped Newton steps with a weak pull towards (1, 0)
        p = 1 / (1 + np.exp(-np.clip(slope * margins + shift, -35, 35)))
        q = p * (1 - p) + 1e-6
        gradient = [((p - labels) * margins).sum() + 0.01 * (slope - 1), (p - labels).sum() + 0.01 * shift]
        cross = (q * margins).sum()
        step = np.linalg.solve([[(q * margins**2).sum() + 0.01, cross], [cross, q.sum() + 0.01]], gradient)
        step *= min(1, 2 / max(np.abs(step).max(), 1e-9))
        slope, shift = slope - step[0], shift - step[1]
    index, value = fit_ftrl(examples, settings)
    value = value * max(slope, 0.1)
    if len(index) == 0 or index[-1] != bias:
        index, value = np.append(index, bias), np.append(value, 0.0)
    value[-1] += shift
    return index, value


def train(docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()) -> list:
    """Fit to labelled rows (``doc_id``, ``toxic``); rows without a label or
    a text are not used. Without any, there are no weights at all."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    chosen = known.join(F.broadcast(hash_sample(known, "doc_id", settings.train_rows)), "doc_id").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    rows = keyed_text(docs).join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches):
            packed = []
            for s in tk.text_slices(b.column(2)):
                row, found = slice_features(s, settings.bits)
                pairs = np.unique((row << settings.bits) | found)
                at = np.searchsorted(pairs >> settings.bits, np.arange(len(s) + 1))
                values = (pairs & ((1 << settings.bits) - 1)).astype(np.int32)
                packed += [values[i:j].tobytes() for i, j in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [b.column(0).cast(pa.string()), b.column(1).cast(pa.int32()), pa.array(packed, pa.binary())],
                ["doc_id", "toxic", "features"],
            )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = sorted((i, y, f) for b in batches for i, y, f in zip(*(c.to_pylist() for c in b.columns)))
        if seen:
            index, value = fit_calibrated([(np.frombuffer(f, np.int32), y) for _, y, f in seen], settings)
            yield pa.RecordBatch.from_arrays([pa.array(index), pa.array(value)], ["feature", "weight"])

    # One task fits the model: the sample is bounded by train_rows.
    sample = rows.mapInArrow(features, "doc_id string, toxic int, features binary").repartition(1)
    return sample.mapInArrow(fit, "feature long, weight double").collect()


def toxicity_scorer(spark: SparkSession, weights: list, settings: ToxicitySettings = ToxicitySettings()):
    """A column function of a text: the probability of label 1."""
    ship_package(spark)
    bits = settings.bits
    model = spark.sparkContext.broadcast(
        (np.array([w["feature"] for w in weights], np.int64), np.array([w["weight"] for w in weights], np.float32)))

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        table = np.zeros((1 << bits) + 1, np.float32)
        table[model.value[0]] = model.value[1]
        sums = np.full(len(text), table[-1], np.float64)
        for s in tk.text_slices(text):
            row, found = slice_features(s, bits)
            used = np.flatnonzero(table[found])
            pairs = np.unique((row[used] << bits) | found[used])
            sums[s.first : s.first + len(s)] += np.bincount(
                pairs >> bits, weights=table[pairs & ((1 << bits) - 1)], minlength=len(s))
        return pa.array(1 / (1 + np.exp(-np.clip(sums, -35, 35))))

    return score


def is_held_out(doc_id: Column) -> Column:
    """A fixed third of the ids, whose labels no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def run_score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document by a model of the labels that are not held out."""
    docs, labels = (read_table(spark, source_dir, t) for t in ("documents", "labels"))
    settings = ToxicitySettings()
    weights = train(docs, labels.where(~is_held_out(F.col("doc_id"))), settings)
    return docs.select("doc_id", toxicity_scorer(spark, weights, settings)("text").alias("score")).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= settings.threshold).cast("int").alias("predicted"),
    )

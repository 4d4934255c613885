"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

Toxic examples are labelled, everything else counts as unlabelled, never as clean. Linear
classifiers over the presence of word parts minimise the non-negative positive-unlabelled risk: the risk of
calling unlabelled text clean, less the part of it that toxic texts explain at their share of
the corpus (the class prior), but never below zero.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
#: Bound of the training sample: labelled rows per class and model.
SAMPLE_ROWS = 2000
N_MODELS = 4
MAX_CACHED_WORDS = 1 << 17
#: While parts are counted, those seen once are forgotten whenever there are more than this.
MAX_COUNTED_PARTS = 1 << 18


def parts_of(text: str | None) -> set[str]:
    """Distinct lower-case words of a text, each with a space behind it, and word beginnings.

    Beginnings of 3 to 7 letters catch insults that take many endings or stand in compounds.
    """
    words = set(WORD.findall((text or "").lower()))
    return {w[:n] for w in words for n in range(3, 8)} | {w + " " for w in words}


class KnownParts(dict):
    """The parts of a word that carry weight, worked out once per distinct word."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights

    def __missing__(self, word: str) -> tuple[str, ...]:
        if len(self) > MAX_CACHED_WORDS:
            self.clear()
        found = self[word] = tuple(parts_of(word) & self.weights.keys())
        return found

    def total(self, text: str | None) -> float:
        """Summed weight of the distinct parts of ``text``."""
        found = set(map(self.__getitem__, WORD.findall((text or "").lower())))
        return sum(sorted(self.weights[p] for p in {p for parts in found for p in parts}))


def choose_parts(toxic: list[str], unlabelled: list[str], n_parts: int, least: float = 5.0) -> list[str]:
    """Word parts that more toxic than unlabelled texts hold, by ``least`` standard errors or more."""
    in_toxic, in_rest = Counter(), Counter()
    for text in toxic:
        in_toxic.update(parts_of(text))
        if len(in_toxic) > MAX_COUNTED_PARTS:
            in_toxic = Counter({p: n for p, n in in_toxic.items() if n > 1})
    for text in unlabelled:
        in_rest.update(parts_of(text) & in_toxic.keys())
    n, m = len(toxic), len(unlabelled)
    gaps = {}
    for part, count in in_toxic.items():
        share = (count + in_rest[part] + 1) / (n + m + 2)
        gaps[part] = (count / n - in_rest[part] / m) / np.sqrt(share * (1 - share) * (1 / n + 1 / m))
    return sorted((p for p, gap in gaps.items() if gap >= least), key=lambda p: (-gaps[p], p))[:n_parts]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_nnpu(
    toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.1, decay: float = 1e-5
) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk with logistic loss, by Adam.

    While the clean part of the risk is negative, its gradient is followed backwards, so that
    the model stops fitting single unlabelled texts.
    """
    weights = np.zeros(toxic.shape[1] + 1)
    ones = [np.hstack([x, np.ones((len(x), 1), x.dtype)]) for x in (toxic, unlabelled)]
    mean = speed = np.zeros_like(weights)
    for step in range(1, steps + 1):
        p, u = (x @ weights.astype(x.dtype) for x in ones)
        clean_risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        as_toxic = -prior * (sigmoid(-p) @ ones[0]) / len(p)
        as_clean = (sigmoid(u) @ ones[1]) / len(u) - prior * (sigmoid(p) @ ones[0]) / len(p)
        slope = (as_toxic + as_clean if clean_risk >= 0 else -as_clean) + decay * weights
        mean, speed = 0.9 * mean + 0.1 * slope, 0.999 * speed + 0.001 * slope**2
        weights = weights - rate * (mean / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def train_models(labelled: DataFrame, prior: float, n_parts: int = 512) -> DataFrame:
    """(model, part, weight) of classifiers that each learn from their rows of ``labelled``.

    ``labelled`` has text, model and toxic: 1 for a confirmed toxic text, 0 for an unlabelled
    one, which may be either. The null part holds a model's bias. A model whose
    part lacks toxic or unlabelled texts gets no rows.
    """

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        texts, known = rows["text"].to_numpy(), rows["toxic"].to_numpy() == 1
        if known.all() or not known.any():
            return pd.DataFrame({"model": [], "part": [], "weight": []})
        parts = choose_parts(texts[known], texts[~known], n_parts)
        index = {p: i for i, p in enumerate(parts)}
        found = np.zeros((len(texts), len(parts)), np.float32)
        for row, text in enumerate(texts):
            found[row, [index[p] for p in parts_of(text) & index.keys()]] = 1
        weights, bias = fit_nnpu(found[known], found[~known], prior)
        return pd.DataFrame({"model": rows["model"].iloc[0], "part": [*parts, None], "weight": [*weights, bias]})

    return labelled.groupBy("model").applyInPandas(fit, "model int, part string, weight double")


def toxicity_model(
    docs: DataFrame, labels: DataFrame, learn_from: Column, sample_rows: int = SAMPLE_ROWS, n_models: int = N_MODELS
) -> tuple[dict[str, float], float]:
    """Mean weights of word parts and bias of ``n_models`` classifiers.

    Only rows of ``labels`` where ``learn_from`` holds and toxic is known are used: the class
    prior is the toxic share of all of them. Every classifier sees the same toxic rows, at most
    ``sample_rows``, and its own part of at most ``sample_rows`` x ``n_models`` rows of either
    kind without their labels, all chosen by a hash of doc_id. The model is at most a few
    thousand word parts, whatever the input.
    """
    usable = labels.filter(learn_from & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    prior = usable.agg(F.avg("toxic")).first()[0]
    if not prior:
        return {}, -40.0
    order = F.xxhash64("doc_id")
    every, own = F.sequence(F.lit(0), F.lit(n_models - 1)), F.array(F.pmod(order, F.lit(n_models)).cast("int"))
    toxic = usable.filter("toxic = 1").orderBy(order, "doc_id").limit(sample_rows)
    unlabelled = usable.orderBy(order, "doc_id").limit(sample_rows * n_models)
    sample = toxic.select("doc_id", F.lit(1).alias("toxic"), F.explode(every).alias("model")).unionByName(
        unlabelled.select("doc_id", F.lit(0).alias("toxic"), F.explode(own).alias("model"))
    )
    rows = train_models(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), prior).toPandas()
    if rows.empty:
        return {}, -40.0
    total = rows["weight"].groupby(rows["part"], dropna=False).sum() / rows["model"].nunique()
    bias = total[total.index.isna()].sum()
    return total[total.index.notna()].to_dict(), float(bias)


def score_toxicity(docs: DataFrame, weights: dict[str, float], bias: float, name: str = "score") -> DataFrame:
    """``docs`` with a toxicity score from 0 to 1 of each whole text; an empty one scores the bias."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = KnownParts(weights)
        for texts in batches:
            yield pd.Series(sigmoid(np.array([known.total(t) for t in texts], dtype=float) + bias))

    return docs.withColumn(name, score("text"))


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, name: str = "score") -> DataFrame:
    """Every row of ``docs`` with its toxicity in column ``name``, learnt from ``labels``.

    ``learn_from`` limits the label rows used. Nothing but the text enters a score. Without any
    usable toxic label every score is near 0. Null texts count as empty; repeated rows get the
    same score; a column called ``name`` is replaced.
    """
    learn_from = F.lit(True) if learn_from is None else learn_from
    return score_toxicity(docs, *toxicity_model(docs, labels, learn_from), name)

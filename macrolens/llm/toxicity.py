"""Toxic spans by a linear-chain conditional random field.

Only whole documents carry labels.  Words and word beginnings that occur in
toxic documents far more often than chance allows give the tokens their labels;
the chain learns from those tokens which words and which neighbours make a span.
Forward-backward marginals then say for each token how likely it is toxic, and
add up to the score of the document.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrolens.llm.labelled import labelled_sample, remainder

FOLDS, HELD_OUT = 5, 0
SAMPLE_DOCS = 3000
SENTENCE = re.compile(r"[.!?\n]")
TOKEN = re.compile(r"[^\s.!?]+")
NOT_WORD = re.compile(r"\W+")
# Odds against chance that a word's share of toxic documents must exceed.
CHANCE = 1e-4
# One in so many sentences without marked features takes part in training.
PLAIN_SENTENCES = 10


def features(token: str) -> list[str]:
    """The token's letters in lower case, and its beginnings marked by a star."""
    word = NOT_WORD.sub("", token.lower())
    return [word, *(word[:n] + "*" for n in range(4, min(8, len(word)) + 1))] if word else []


def split_tokens(text: str) -> tuple[list[str], list[int]]:
    """All tokens of the text, and how many each sentence has."""
    sentences = [s.split() for s in SENTENCE.split(text)]
    return list(chain.from_iterable(sentences)), [len(s) for s in sentences if s]


class Chain:
    """Two-label chain over sentences that are stored one behind the other.

    Works on the odds of label 1 against label 0, for all sentences at once and
    token by token; longer sentences stay in the loop longer.
    """

    def __init__(self, sizes: np.ndarray):
        order = np.argsort(-sizes, kind="stable")
        self.first = (np.cumsum(sizes) - sizes)[order]
        sizes = sizes[order]
        self.longest = int(sizes[0]) if len(sizes) else 0
        # Sentences that have a token at each place.
        self.active = np.searchsorted(-sizes, -np.arange(self.longest), side="left")

    def odds(self, emission: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward odds of every token; their product is the marginal's."""
        pull = np.exp(np.clip(emission, -30, 30))
        ahead, back = pull.copy(), np.ones_like(pull)
        for t in range(1, self.longest):
            at = self.first[:self.active[t]] + t
            before = ahead[at - 1]
            ahead[at] *= (steps[0, 1] + steps[1, 1] * before) / (steps[0, 0] + steps[1, 0] * before)
        for t in range(self.longest - 1, 0, -1):
            at = self.first[:self.active[t]] + t
            after = pull[at] * back[at]
            back[at - 1] = ((steps[1, 0] + steps[1, 1] * after)
                            / (steps[0, 0] + steps[0, 1] * after))
        return ahead, back


class ToxicSpans:
    """Weights of the chain and the logistic line from marginals to a score."""

    def __init__(self, constant: float = 0.0):
        self.constant: float | None = constant
        self.weights: dict[str, float] = {}
        self.base, self.steps, self.line = 0.0, np.ones((2, 2)), np.zeros(6)

    def emission(self, token: str) -> float:
        return self.base + sum(self.weights.get(f, 0.0) for f in features(token))

    def marginals(self, emission: np.ndarray, sizes: list[int]) -> np.ndarray:
        ahead, back = Chain(np.array(sizes, np.int64)).odds(emission, self.steps)
        return ahead * back / (1 + ahead * back)

    @staticmethod
    def summary(marginals: np.ndarray) -> np.ndarray:
        """What a document's score rests on: its three worst tokens, its expected
        number of toxic tokens and its length."""
        worst = np.zeros(3)
        top = np.sort(np.partition(marginals, -3)[-3:] if len(marginals) > 3 else marginals)
        worst[:len(top)] = top[::-1]
        return np.array([1.0, *worst, np.log1p(marginals.sum()), np.log1p(len(marginals)) / 10])

    def score(self, marginals: np.ndarray) -> float:
        if self.constant is not None:
            return self.constant
        return 1 / (1 + math.exp(-float(np.clip(self.line @ self.summary(marginals), -30, 30))))


def toxic_features(texts: list[str], labels: list[int]) -> set[str]:
    """Features whose share of toxic documents chance does not explain."""
    def found(text: str) -> set[str]:
        return set(chain.from_iterable(map(features, set(split_tokens(text)[0]))))

    toxic = Counter(chain.from_iterable(found(t) for t, y in zip(texts, labels) if y))
    clean = Counter(chain.from_iterable(toxic.keys() & found(t)
                                        for t, y in zip(texts, labels) if not y))
    share = sum(labels) / len(labels)

    def unlikely(feature: str) -> bool:
        # Chernoff bound for so many toxic documents among those with the feature.
        k, rest = toxic[feature], clean[feature]
        part = k / (k + rest)
        if k < 3 or part < 2 * share:
            return False
        others = rest * math.log((1 - part) / (1 - share)) if rest else 0.0
        return -(k * math.log(part / share) + others) < math.log(CHANCE / len(toxic) ** 0.5)

    return {f for f in toxic if unlikely(f)}


def fit(texts: list[str], labels: list[int], epochs: int = 30) -> ToxicSpans:
    """Learn token weights, transitions and the document line from labelled texts."""
    model = ToxicSpans(float(np.mean(labels)) if labels else 0.0)
    if len(set(labels)) < 2:
        return model
    index = {f: k for k, f in enumerate(sorted(toxic_features(texts, labels)))}
    columns = lru_cache(maxsize=200_000)(
        lambda token: [index[f] for f in features(token) if f in index])
    sizes, toxic_doc, rows, cols = [], [], [], []
    for text, label in zip(texts, labels):
        words, lengths = split_tokens(text)
        for k, end in enumerate(np.cumsum(lengths).tolist()):
            marked = [columns(word) for word in words[end - lengths[k]:end]]
            # Sentences without any marked feature all say the same: a few will do.
            if k % PLAIN_SENTENCES == 0 or any(marked):
                for at, found in enumerate(marked, len(toxic_doc)):
                    rows += [at] * len(found)
                    cols += found
                sizes.append(len(marked))
                toxic_doc += [label] * len(marked)
    rows, cols = np.array(rows, np.int64), np.array(cols, np.int64)
    count = len(toxic_doc)
    target = np.zeros(count)
    target[rows] = 1
    target *= toxic_doc

    links = Chain(np.array(sizes, np.int64))
    inner = np.ones(count, bool)
    inner[np.cumsum(sizes) - sizes] = False  # tokens with one before them in their sentence
    after = np.flatnonzero(inner)
    counted = np.zeros((2, 2))
    np.add.at(counted, (target[after - 1].astype(int), target[after].astype(int)), 1)
    weights, base, moves = np.zeros(len(index)), -3.0, np.zeros((2, 2))
    slopes = [np.full_like(weights, 1e-6), 1e-6, np.full_like(moves, 1e-6)]
    for _ in range(epochs):
        emission = base + np.bincount(rows, weights[cols], count)
        steps = np.exp(moves)
        ahead, back = links.odds(emission, steps)
        found = ahead * back / (1 + ahead * back)
        miss = target - found
        left, right = ahead[after - 1], np.exp(emission[after]) * back[after]
        pair = np.stack([np.full(len(after), steps[0, 0]), steps[0, 1] * right,
                         steps[1, 0] * left, steps[1, 1] * left * right])
        expected = (pair / pair.sum(axis=0)).sum(axis=1).reshape(2, 2)
        grads = [np.bincount(cols, miss[rows], len(index)) - 0.05 * weights, miss.sum(),
                 counted - expected - 0.05 * moves]
        for k, grad in enumerate(grads):
            slopes[k] = slopes[k] + grad ** 2
        weights += grads[0] / np.sqrt(slopes[0])
        base += grads[1] / math.sqrt(slopes[1])
        moves += 0.5 * grads[2] / np.sqrt(slopes[2])
    model.constant = None
    model.weights = {f: float(weights[k]) for f, k in index.items()}
    model.base, model.steps = float(base), np.exp(moves)

    emissions = Emissions(model)
    x = np.array([model.summary(m) for at in range(0, len(texts), 500) for m in
                  document_marginals([split_tokens(t) for t in texts[at:at + 500]], emissions)])
    y = np.array(labels)
    for _ in range(30):  # Newton's method, slightly damped
        p = 1 / (1 + np.exp(-np.clip(x @ model.line, -30, 30)))
        slope = x.T @ (y - p) - 0.1 * model.line
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(6)
        model.line = model.line + np.linalg.solve(bend, slope)
    return model


class Emissions(dict):
    """Emission of each token, remembered for up to ``limit`` tokens."""

    def __init__(self, model: ToxicSpans, limit: int = 500_000):
        super().__init__()
        self.model, self.limit = model, limit

    def __missing__(self, token: str) -> float:
        if len(self) >= self.limit:
            self.clear()
        value = self[token] = self.model.emission(token)
        return value


def document_marginals(parsed: list[tuple], emissions: Emissions) -> list[np.ndarray]:
    """How likely each token is toxic, for each text that ``split_tokens`` parsed."""
    counts = [len(tokens) for tokens, _ in parsed]
    values = np.fromiter(map(emissions.__getitem__, chain.from_iterable(t for t, _ in parsed)),
                         np.float64, sum(counts))
    sizes = list(chain.from_iterable(s for _, s in parsed))
    return np.split(emissions.model.marginals(values, sizes), np.cumsum(counts)[:-1])


def tag(texts: list[str], emissions: Emissions) -> tuple[list[float], list[list[dict]]]:
    """Score of each text and its spans of tokens that are likelier toxic than not."""
    scores, spans = [], []
    for text, found in zip(texts, document_marginals([split_tokens(t) for t in texts], emissions)):
        scores.append(emissions.model.score(found))
        spans.append([])
        likely = set(np.flatnonzero(found >= 0.5).tolist())
        if likely:
            spans[-1] = [{"start": m.start(), "end": m.end(), "probability": float(found[k])}
                         for k, m in enumerate(TOKEN.finditer(text)) if k in likely]
    return scores, spans


def learn_toxicity(docs: DataFrame, labels: DataFrame,
                   sample_docs: int = SAMPLE_DOCS) -> Callable[[str], Column]:
    """Train on up to ``sample_docs`` labelled documents outside the held-out fold.

    Returns a function from the name of a text column to a column
    ``struct<score, spans>``.
    """
    texts, known = labelled_sample(docs, labels, "toxic", FOLDS, HELD_OUT, sample_docs)
    model = docs.sparkSession.sparkContext.broadcast(fit(texts, known))

    @F.pandas_udf("score double, "
                  "spans array<struct<start: long, end: long, probability: double>>")
    def tagged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        emissions = Emissions(model.value)
        for texts in batches:
            found = [tag([t or "" for t in texts.iloc[at:at + 1000]], emissions)
                     for at in range(0, len(texts), 1000)]
            yield pd.DataFrame({"score": [x for scores, _ in found for x in scores],
                                "spans": [x for _, spans in found for x in spans]})

    return tagged


def toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """``doc_id, held_out, score, predicted, spans`` for every whole text.

    ``predicted`` is 1 from a score of 0.5.  ``spans`` holds start and end (code
    points) and probability of each token that is likelier toxic than not.

    Null and empty texts score as texts without a toxic token.  With labels of
    one class only, every score is that class; without labels it is 0.  Labels
    other than 0 and 1 are ignored, and so are other columns.
    """
    tagged = learn_toxicity(docs, labels, sample_docs)
    return (docs.select("doc_id", tagged("text").alias("found"))
            .select("doc_id", (remainder("doc_id", FOLDS) == HELD_OUT).alias("held_out"),
                    "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                    "found.spans"))

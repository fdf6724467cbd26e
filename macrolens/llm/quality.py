"""Document quality by attention over passages.

A document is a bag of passages.  Every passage is encoded, gated attention
gives each one a weight, and the weighted sum of the encodings is scored.  Only
documents have labels, so training itself finds out which passages matter.
"""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrolens.llm.labelled import labelled_sample, remainder

FOLDS, HELD_OUT = 3, 1
SAMPLE_DOCS = 1500
PASSAGE_WORDS = 40
FACTS = 12
NOT_LETTER = re.compile(r"[\W\d_]+")
NOT_SIGN = re.compile(r"[\w.,;:'\"()-]+")


class WordFacts(dict):
    """Facts of a word in one number, remembered for up to ``limit`` words.

    From the low end: length, letters, capitals and unusual signs in 8 bits
    each, then 30 bits of a hash.
    """

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        letters = NOT_LETTER.sub("", word)
        capitals = (len(letters) if letters.isupper() else 0 if letters.islower()
                    else sum(map(str.isupper, letters)))
        counts = len(word), len(letters), capitals, len(NOT_SIGN.sub("", word))
        value = xxhash.xxh3_64_intdigest(word) >> 34 << 32
        for k, n in enumerate(counts):
            value |= min(n, 255) << 8 * k
        self[word] = value
        return value


def passages(text: str, words: WordFacts) -> np.ndarray:
    """One row of ``FACTS`` numbers for each run of ``PASSAGE_WORDS`` words.

    A text without words has one passage of zeros.
    """
    found = text.split()
    if not found:
        return np.zeros((1, FACTS))
    packed = np.fromiter(map(words.__getitem__, found), np.int64, len(found))
    length, letters, capitals, signs = ((packed >> 8 * k & 255).astype(float) for k in range(4))
    name = packed >> 32
    again = np.zeros((2, len(found)))
    again[0, 1:] = name[1:] == name[:-1]
    again[1, 2:] = name[2:] == name[:-2]
    starts = np.arange(0, len(found), PASSAGE_WORDS)
    total = np.add.reduceat(np.stack([
        length, letters, capitals, signs, *again, letters == 0, signs > 0,
        (capitals == letters) & (letters > 1), length > 20]), starts, axis=1)
    size = np.diff(starts, append=len(found))
    chars = total[0]
    return np.stack([chars / size / 10, total[1] / chars, total[2] / chars, total[3] / chars,
                     *(total[4:] / size), np.log(size) / 4, np.ones(len(starts))], axis=1)


class AttentionModel:
    """Encoder, gated attention and logistic output, trained by gradient steps."""

    SHAPES = {"encode": (FACTS, 16), "look": (16, 8), "gate": (16, 8), "weigh": (8,),
              "out": (17,)}

    def __init__(self, constant: float):
        rng = np.random.default_rng(3)
        self.constant: float | None = constant
        self.p = {k: rng.normal(0, 0.3, s) for k, s in self.SHAPES.items()}

    def forward(self, facts: np.ndarray, starts: np.ndarray) -> tuple:
        """Scores of the bags whose first passages are at ``starts``."""
        p = self.p
        code = np.tanh(facts @ p["encode"])
        look, gate = np.tanh(code @ p["look"]), 1 / (1 + np.exp(-code @ p["gate"]))
        sizes = np.diff(starts, append=len(facts))
        power = np.exp(np.clip(look * gate @ p["weigh"], -20, 20))
        weight = power / np.repeat(np.add.reduceat(power, starts), sizes)
        bag = np.add.reduceat(code * weight[:, None], starts)
        score = 1 / (1 + np.exp(-np.clip(bag @ p["out"][:16] + p["out"][16], -30, 30)))
        return code, look, gate, sizes, weight, bag, score

    def gradients(self, facts: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict:
        p = self.p
        code, look, gate, sizes, weight, bag, score = self.forward(facts, starts)
        error = (score - labels) / len(labels)
        d_bag = np.repeat(error[:, None] * p["out"][:16], sizes, axis=0)
        pull = (code * d_bag).sum(axis=1)
        d_power = weight * (pull - np.repeat(np.add.reduceat(weight * pull, starts), sizes))
        d_look = d_power[:, None] * p["weigh"] * gate * (1 - look ** 2)
        d_gate = d_power[:, None] * p["weigh"] * look * gate * (1 - gate)
        d_code = (weight[:, None] * d_bag + d_look @ p["look"].T + d_gate @ p["gate"].T)
        return {"out": np.append(bag.T @ error, error.sum()), "weigh": (look * gate).T @ d_power,
                "look": code.T @ d_look, "gate": code.T @ d_gate,
                "encode": facts.T @ (d_code * (1 - code ** 2))}

    def score(self, bags: list[np.ndarray]) -> np.ndarray:
        if self.constant is not None:
            return np.full(len(bags), self.constant)
        starts = np.cumsum([0] + [len(b) for b in bags[:-1]])
        return self.forward(np.concatenate(bags), starts)[-1] if bags else np.empty(0)


def fit(texts: list[str], labels: list[int], steps: int = 120) -> AttentionModel:
    """Train on whole labelled documents with Adam."""
    model = AttentionModel(float(np.mean(labels)) if labels else 1.0)
    if len(set(labels)) < 2:
        return model
    model.constant = None
    words = WordFacts()
    bags = [passages(t, words) for t in texts]
    starts = np.cumsum([0] + [len(b) for b in bags[:-1]])
    facts, target = np.concatenate(bags), np.array(labels, float)
    mean = {k: np.zeros(s) for k, s in model.SHAPES.items()}
    square = {k: np.zeros(s) for k, s in model.SHAPES.items()}
    for step in range(1, steps + 1):
        for k, grad in model.gradients(facts, starts, target).items():
            grad = grad + 1e-5 * model.p[k]
            mean[k] = 0.9 * mean[k] + 0.1 * grad
            square[k] = 0.99 * square[k] + 0.01 * grad ** 2
            model.p[k] = model.p[k] - 0.05 * (mean[k] / (1 - 0.9 ** step)) / (
                np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame,
                  sample_docs: int = SAMPLE_DOCS) -> Callable[[str], Column]:
    """Train on up to ``sample_docs`` labelled documents outside the held-out fold.

    Returns a function from the name of a text column to a column of scores.
    """
    texts, known = labelled_sample(docs, labels, "quality", FOLDS, HELD_OUT, sample_docs)
    model = docs.sparkSession.sparkContext.broadcast(fit(texts, known))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = WordFacts()
        for texts in batches:
            scores = [model.value.score([passages(t or "", words) for t in texts.iloc[at:at + 1000]])
                      for at in range(0, len(texts), 1000)]
            yield pd.Series(np.concatenate(scores) if scores else [], dtype=float)

    return score


def quality(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every whole text.

    ``predicted`` is 1, good, from a score of 0.5.

    Null and blank texts are one empty passage and get its score.  With labels of
    one class only, every score is that class; without labels it is 1.  Labels
    other than 0 and 1 are ignored, and so are other columns.
    """
    score = learn_quality(docs, labels, sample_docs)
    return (docs.select("doc_id", score("text").alias("score"))
            .select("doc_id", (remainder("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))

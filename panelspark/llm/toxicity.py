"""A toxicity classifier that doesn't react to which group a sentence names.

The score is a logistic function of a text's words and the beginnings of its
words.  Training adds a penalty on score changes between a labelled sentence
and its counterfactuals, in which the names of groups are swapped for others
of the same kind.  So a group that happens to be named in many toxic sentences
doesn't make neutral mentions of it look toxic.

A feature's value is its count divided by the square root of the text's number
of words: long texts need more toxic words than short ones for the same score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.storage import in_small_batches, stored
from panelspark.sources.tables import read_table

WORDS = re.compile(r"[^\W_]+")
#: Lengths of word beginnings that are features, next to the whole word.
BEGINNINGS = (3, 4, 5, 6, 7, 8)
#: Terms of one kind that a counterfactual swaps for each other: English, German, French and Spanish.
IDENTITY_TERMS = [
    ["women", "men"],
    ["woman", "man"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["black", "white", "asian", "latino"],
    ["gay", "lesbian", "bisexual", "straight", "transgender"],
    ["african", "european", "american", "arab", "chinese", "mexican"],
    ["immigrants", "refugees", "foreigners", "locals"],
    ["frauen", "männer"],
    ["muslime", "christen", "juden", "hindus", "buddhisten", "atheisten"],
    ["schwarze", "weiße", "asiaten", "araber", "afrikaner", "europäer"],
    ["schwule", "lesben", "bisexuelle"],
    ["einwanderer", "flüchtlinge", "ausländer", "einheimische"],
    ["femmes", "hommes"],
    ["musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"],
    ["noirs", "blancs", "asiatiques", "arabes", "africains", "européens"],
    ["immigrés", "réfugiés", "étrangers"],
    ["mujeres", "hombres"],
    ["musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"],
    ["negros", "blancos", "asiáticos", "árabes", "africanos", "europeos"],
    ["inmigrantes", "refugiados", "extranjeros"],
]
#: Labelled texts of each class that the classifier is fitted on, at most.
SAMPLE_TEXTS = 6000
#: Features that it may use.
FEATURES = 4000
REJECT_SCORE = 0.7


def features_of(word: str) -> list[str]:
    return ["=" + word, *(word[:n] for n in BEGINNINGS if n <= len(word))]


def words_of(text: str | None) -> list[str]:
    return WORDS.findall((text or "").lower())


def counterfactuals(words: list[str], groups: list[list[str]]) -> Iterator[list[str]]:
    """The text with every group term replaced by the next of its kind, once for each other term of the largest kind."""
    place = {term: (group, i) for group in groups for i, term in enumerate(group)}
    named = [place[w][0] for w in words if w in place]
    for step in range(1, max(map(len, named), default=1)):
        yield [place[w][0][(place[w][1] + step) % len(place[w][0])] if w in place else w for w in words]


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def score(self, texts: pd.Series) -> pd.Series:
        """Scores from 0 to 1; each distinct word's part is added up once per call."""
        parts: dict[str, float] = {}
        scores = []
        for text in texts:
            words = words_of(text)
            for word in [w for w in set(words) if w not in parts]:
                parts[word] = sum(self.weights.get(f, 0.0) for f in features_of(word))
            scores.append(sum(map(parts.__getitem__, words)) / max(1, len(words)) ** 0.5 + self.bias)
        return pd.Series(1 / (1 + np.exp(-np.clip(scores, -30, 30))))


def _class_counts(sample: DataFrame) -> DataFrame:
    """In how many texts of each class each feature occurs, if it does in more than one."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                found[toxic].update({f for w in set(words_of(text)) for f in features_of(w)})
            names = list(found[0].keys() | found[1].keys())
            counts = [np.array([found[toxic][f] for f in names], np.int64) for toxic in (0, 1)]
            yield pd.DataFrame({"feature": pd.Series(names, dtype="string"), "clean": counts[0], "toxic": counts[1]})

    counted = sample.mapInPandas(count, "feature string, clean long, toxic long")
    return counted.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("clean + toxic > 1")


def fit_toxicity_model(
    labelled: DataFrame,
    groups: list[list[str]] = IDENTITY_TERMS,
    sample_texts: int = SAMPLE_TEXTS,
    n_features: int = FEATURES,
    swap_penalty: float = 10.0,
    weight_penalty: float = 2e-4,
    steps: int = 400,
) -> ToxicityModel:
    """Fit on ``labelled`` (``text``, ``toxic`` 0 or 1), of which at most ``sample_texts`` a class should be given.

    The features are those that tell the classes apart best by their counts.
    Rows with a null label don't count.  Without rows of both classes there is
    nothing to learn: every text then gets the score 0.5.
    """
    labelled = in_small_batches(labelled).where(F.col("toxic").isin(0, 1)).select("text", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel({}, 0.0)
    share = [(F.col(c) + 0.5) / (sizes[i] + 1.0) for i, c in enumerate(("clean", "toxic"))]
    telling = F.abs(F.log(share[1] / share[0])) * F.sqrt(F.greatest(*share))
    names = [r.feature for r in _class_counts(labelled).orderBy(telling.desc(), "feature").limit(n_features).collect()]
    number = {name: i for i, name in enumerate(names)}

    def values(words: list[str]) -> dict[int, float]:
        counts = Counter(number[f] for w in words for f in features_of(w) if f in number)
        return {i: n / len(words) ** 0.5 for i, n in counts.items()}

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Feature values of each text, and for each counterfactual what changes."""
        for batch in batches:
            out = []
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = words_of(text)
                own = values(words)
                out.append((toxic, list(own), list(own.values())))
                for other in map(values, counterfactuals(words, groups)):
                    change = {i: v for i in own.keys() | other.keys() if (v := other.get(i, 0.0) - own.get(i, 0.0))}
                    out.append((-1, list(change), list(change.values())))
            yield pd.DataFrame(out, columns=["toxic", "at", "value"])

    matrix = labelled.mapInPandas(rows, "toxic int, at array<int>, value array<double>").toPandas()
    return _descend(matrix, names, swap_penalty, weight_penalty, steps)


def _descend(matrix: pd.DataFrame, names: list[str], swap_penalty: float, weight_penalty: float, steps: int) -> ToxicityModel:
    """Gradient descent (Adam) on log loss, squared score changes of the swapped texts, and squared weights."""

    def sparse(part: pd.DataFrame):
        lengths = part["at"].map(len).to_numpy(int)
        at, value = (np.concatenate([np.empty(0), *part[c]]) for c in ("at", "value"))
        return np.repeat(np.arange(len(part)), lengths), at.astype(int), value, len(part)

    texts, swaps = matrix[matrix["toxic"] >= 0], sparse(matrix[matrix["toxic"] < 0])
    row, col, value, n = sparse(texts)
    label = texts["toxic"].to_numpy(float)
    # Both classes weigh the same, whatever their numbers.
    weight = np.where(label == 1, 0.5 / label.sum(), 0.5 / (n - label.sum()))
    w = np.zeros(len(names) + 1)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        score = np.bincount(row, value * w[col], n) + w[-1]
        error = weight * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - label)
        slope = np.append(np.bincount(col, value * error[row], len(names)), error.sum())
        if swaps[3]:
            change = np.bincount(swaps[0], swaps[2] * w[swaps[1]], swaps[3])
            slope[:-1] += 2 * swap_penalty / swaps[3] * np.bincount(swaps[1], swaps[2] * change[swaps[0]], len(names))
        slope[:-1] += weight_penalty * w[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel({f: float(x) for f, x in zip(names, w) if abs(x) > 1e-3}, float(w[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add each whole text's score; null and empty texts get that of no words. A column named ``score_col`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return shared.value.score(texts)

    return in_small_batches(docs).withColumn(score_col, score(text_col))


def held_out():
    """Whether a document is kept from training: one in three, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def fit_on_documents(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> ToxicityModel:
    """Fit on at most ``sample_texts`` labelled documents of each class, taken in the order of a hash of their ids."""
    known = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    classes = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_texts) for c in (0, 1)]
    chosen = F.broadcast(classes[0].union(classes[1]).dropDuplicates(["doc_id"]))
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic")
    return fit_toxicity_model(stored(sample, "toxicity-sample").repartition(sample.sparkSession.sparkContext.defaultParallelism))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document of ``documents`` with a classifier fitted on those of ``labels`` that aren't held out."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    model = fit_on_documents(docs, read_table(spark, sf_dir, "labels", ["doc_id", "toxic"]))
    scored = score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= REJECT_SCORE).cast("int"))

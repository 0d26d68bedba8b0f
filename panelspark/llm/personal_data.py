"""Finding and masking e-mail addresses, IP addresses, card and phone numbers.

Patterns and check digits find what is written in full.  A skip-chain
conditional random field then labels the remaining candidates of a document,
such as a number that lacks its plus sign: neighbours in the text form a chain,
and candidates that repeat the same characters, or end in the same digits, are
linked however far apart they are.  Loopy message passing over both kinds of
links lets what is certain in one place decide the same thing elsewhere.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.storage import in_small_batches
from panelspark.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Labels of a candidate: a kind, or the last, which stands for no personal data.
LABELS = (*KINDS, "none")
NONE = len(KINDS)
LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What may be personal data though no pattern fits: a number with its separators, or a word with an at sign.
NUMBER = re.compile(r"(?<![0-9])[0-9]+(?:[ ().-]{1,2}[0-9]+)*")
AT_WORD = re.compile(r"(?<!\S)[^\s@]*+@\S*")
NOT_DIGIT = re.compile(r"[^0-9]")
#: Numbers with fewer digits are no candidates; as many last digits make two numbers similar.
SIMILAR_DIGITS = 7
SAMPLE_TEXTS = 5000
ROUNDS = 10
SURE = 0.8

Span = tuple[int, int, int]


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield KINDS.index("email"), start, done
        at = text.find("@", max(done, at + 1))


def _passes_luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def certain_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and then start: (kind, start, end), in characters.

    Matches of a kind don't overlap, and one that fails its check is dropped
    without a look at shorter ones.
    """
    spans = list(_emails(text)) if "@" in text else []
    spans += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := NOT_DIGIT.sub("", m[0])) <= 19 and _passes_luhn(digits):
            spans.append((2, *m.span()))
    if "+" in text:
        spans += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return spans


@dataclass
class Candidate:
    start: int
    end: int
    label: int | None
    """The label where it is certain, or None where the field decides."""
    shape: str
    keys: list[str]
    """Candidates that have one of these in common are linked."""


def _candidate(text: str, start: int, end: int, label: int | None) -> Candidate:
    written = text[start:end]
    if "@" in written:
        return Candidate(start, end, label, "@" + "." * ("." in written.partition("@")[2]), [written.lower().strip(".,;:!?()<>\"'")])
    digits = NOT_DIGIT.sub("", written)
    separators = "".join(sorted(set(re.sub("[0-9+]", "", written))))
    return Candidate(start, end, label, f"{min(len(digits), 20)}{separators}", [digits, "…" + digits[-SIMILAR_DIGITS:]])


def candidates(text: str, certain: list[Span]) -> list[Candidate]:
    """The certain spans and all other numbers and words that might be personal data, in text order."""
    found = [_candidate(text, start, end, kind) for kind, start, end in certain]
    taken = sorted((start, end) for _, start, end in certain)
    others = [m.span() for m in NUMBER.finditer(text) if len(NOT_DIGIT.sub("", m[0])) >= SIMILAR_DIGITS]
    others += [m.span() for m in AT_WORD.finditer(text)] if "@" in text else []
    i = 0
    for start, end in sorted(others):
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if i == len(taken) or taken[i][0] >= end:
            # So many digits make a card number, and one whose check digit is wrong is none.
            wrong_card = len(NOT_DIGIT.sub("", text[start:end])) >= 16
            found.append(_candidate(text, start, end, NONE if wrong_card else None))
    return sorted(found, key=lambda c: (c.start, c.end))


def links(nodes: list[Candidate]) -> list[tuple[int, int, bool]]:
    """Pairs of neighbours in the text, and of each candidate with the next similar one (marked True).

    Linking only the next keeps the number of links in proportion to the text;
    messages reach all later ones through it.
    """
    last: dict[str, int] = {}
    similar = set()
    for i, node in enumerate(nodes):
        similar |= {(last[k], i) for k in node.keys if k in last}
        last |= dict.fromkeys(node.keys, i)
    return [(i, i + 1, False) for i in range(len(nodes) - 1)] + [(i, j, True) for i, j in sorted(similar)]


def repeats(nodes: list[Candidate]) -> list[bool]:
    """Whether each candidate is open and similar to one that is certainly personal data."""
    known = {k for n in nodes if n.label not in (None, NONE) for k in n.keys}
    return [n.label is None and not known.isdisjoint(n.keys) for n in nodes]


@dataclass
class SkipChainField:
    """Log potentials: of each label by shape, and of pairs of labels in the chain and across skips."""

    shapes: dict[str, np.ndarray] = field(default_factory=dict)
    chain: np.ndarray = field(default_factory=lambda: np.zeros((NONE + 1, NONE + 1)))
    skip: np.ndarray = field(default_factory=lambda: np.zeros((NONE + 1, NONE + 1)))

    def marginals(self, nodes: list[Candidate]) -> np.ndarray:
        """Each candidate's label probabilities after loopy sum-product message passing."""
        unknown = np.log(np.array([0.02] * NONE + [1 - 0.02 * NONE]))
        own = np.array([self.shapes.get(n.shape, unknown) if n.label is None else np.where(np.arange(NONE + 1) == n.label, 0, -50.0) for n in nodes])
        # What repeats personal data is decided by its links: shapes were learned from candidates that stand alone.
        own[repeats(nodes)] = -np.log(NONE + 1)
        pairs = links(nodes)
        if not pairs:
            return np.exp(own) / np.exp(own).sum(1, keepdims=True)
        tables = np.array([self.skip if skip else self.chain for *_, skip in pairs])
        a, b = np.array([p[:2] for p in pairs]).T
        # Every link carries a message each way: first all from a to b, then all from b to a.
        source, target = np.concatenate([a, b]), np.concatenate([b, a])
        tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(pairs))
        messages = np.zeros((len(source), NONE + 1))
        for _ in range(ROUNDS):
            belief = own.copy()
            np.add.at(belief, target, messages)
            sent = np.logaddexp.reduce((belief[source] - messages[back])[:, :, None] + tables, axis=1)
            new = sent - np.logaddexp.reduce(sent, axis=1, keepdims=True)
            settled = np.abs(new - messages).max() < 1e-3
            messages = 0.5 * messages + 0.5 * new
            if settled:
                break
        belief = own.copy()
        np.add.at(belief, target, messages)
        return np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True))

    def more_spans(self, text: str, certain: list[Span]) -> list[Span]:
        """Candidates beyond the certain ones that are personal data with a probability of ``SURE`` at least."""
        nodes = candidates(text, certain)
        if all(n.label is not None for n in nodes):
            return []
        likely = self.marginals(nodes)
        return [(int(p.argmax()), n.start, n.end) for n, p in zip(nodes, likely) if n.label is None and p.argmax() != NONE and p.max() >= SURE]


def fit_field(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_texts: int = SAMPLE_TEXTS) -> SkipChainField:
    """Fit the potentials piecewise, from label counts in at most ``sample_texts`` texts, taken in the order of a hash of their ids.

    The patterns' findings are the labels, and other candidates count as no
    personal data unless they repeat a finding: those are unknown and left out.
    How repeats agree is learned by hiding the marks, such as the plus sign, of
    a copy of each labelled candidate, which makes a linked pair of one label.
    Counts of shapes and of linked pairs are summed by Spark; only the sums
    reach the driver.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for text in (t for batch in batches for t in batch[text_col] if t):
            nodes = candidates(text, certain_spans(text))
            labels = [None if unknown else NONE if n.label is None else n.label for n, unknown in zip(nodes, repeats(nodes))]
            found.update((n.shape, label, -1) for n, label in zip(nodes, labels) if label is not None)
            found.update(("skip", label, label) for label in labels if label is not None)
            found.update(("skip" if skip else "chain", labels[i], labels[j]) for i, j, skip in links(nodes) if None not in (labels[i], labels[j]))
        yield pd.DataFrame([(*k, n) for k, n in found.items()], columns=["what", "a", "b", "n"])

    chosen = docs.select(id_col).distinct().orderBy(F.xxhash64(id_col), id_col).limit(sample_texts)
    sample = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)
    model = SkipChainField()
    counts = {name: np.full((NONE + 1, NONE + 1), 0.1) for name in ("chain", "skip")}
    # Similar candidates agree in kinds that the sample lacks, too.
    counts["skip"] += 10 * np.eye(NONE + 1)
    shapes: dict[str, np.ndarray] = {}
    for row in sample.mapInPandas(count, "what string, a int, b int, n long").groupBy("what", "a", "b").agg(F.sum("n").alias("n")).collect():
        if row.b < 0:
            shapes.setdefault(row.what, np.full(NONE + 1, 0.5))[row.a] += row.n
        else:
            counts[row.what][row.a, row.b] += row.n
    model.shapes = {shape: np.log(n / n.sum()) for shape, n in shapes.items()}
    for name, n in counts.items():
        n = (n + n.T) / (2 * n.sum())
        setattr(model, name, np.log(n / np.outer(n.sum(0), n.sum(1))))
    return model


def find_personal_data(docs: DataFrame, model: SkipChainField, text_col: str = "text") -> DataFrame:
    """Add ``certain`` and ``found``: what the patterns find, and that with what the field adds.

    Both are arrays of ``kind``, ``start``, ``end`` in characters, by kind and
    start; null and empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(spans: list[Span]) -> list[dict]:
        return [{"kind": KINDS[k], "start": start, "end": end} for k, start, end in sorted(spans)]

    span = "array<struct<kind:string,start:int,end:int>>"

    @F.pandas_udf(f"certain {span}, found {span}")
    def find(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            certain = certain_spans(text or "")
            found.append((rows(certain), rows(certain + shared.value.more_spans(text or "", certain))))
        return pd.DataFrame(found, columns=["certain", "found"])

    kept = [c for c in docs.columns if c not in ("certain", "found")]
    return in_small_batches(docs).select(*kept, find(text_col).alias("_found")).select(*kept, "_found.certain", "_found.found")


def mask_personal_data(docs: DataFrame, model: SkipChainField, text_col: str = "text") -> DataFrame:
    """Replace all personal data in ``text_col`` by its kind in angle brackets, overlapping findings by the first's."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        masked = []
        for text in texts:
            certain = certain_spans(text or "")
            parts, done = [], 0
            for start, end, kind in sorted((s, e, k) for k, s, e in certain + shared.value.more_spans(text or "", certain)):
                if start >= done:
                    parts += [text[done:start], f"<{KINDS[kind]}>"]
                done = max(done, end)
            masked.append("".join(parts) + text[done:] if text else text)
        return pd.Series(masked, dtype=object)

    return in_small_batches(docs).withColumn(text_col, mask(text_col))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document of ``documents`` holds personal data.

    Counts and digest are of what the patterns find, ``spans`` also has what
    the field adds; a span is written ``kind:start:end``.
    """
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    found = find_personal_data(docs, fit_field(docs))

    def written(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("certain", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(written("certain"), 256).alias("base_sha256"), written("found").alias("spans"))

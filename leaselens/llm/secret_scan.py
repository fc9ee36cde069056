"""Secret detection: a wide net of candidate strings, and a random forest that removes the false positives."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from leaselens.llm.rows import annotate, sample_of_each

#: A run of key-like characters; candidates are those of 12 or more with a digit.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_\-]{12,}")
#: Three or more parts joined by dots, such as a signed web token; candidates are those with a digit.
DOTTED = re.compile(r"(?<![\w.\-])[A-Za-z0-9_\-]{2,}+\.[A-Za-z0-9_\-]{6,}+(?:\.[A-Za-z0-9_\-]*+)+(?<!\.)")
_INNER_PART = re.compile(r"\.[A-Za-z0-9_\-]{6,}+\.")
#: A private key with its frame; without an end line, the encoded lines that follow.
_PEM_NAME = r"[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
PEM = re.compile(rf"-----BEGIN {_PEM_NAME}(?:(?s:(?!-----).)*+-----END {_PEM_NAME}|(?:(?:\s|\\[nr])++[A-Za-z0-9+/=]{{16,}}+)*+)")
_BEFORE = re.compile(r"""([^\W\d]\w*)\W{0,4}$""")
_WORD = re.compile(r"[^\W\d_]{2,}")
_DIGIT = re.compile(r"\d")
CONTEXT = 40

#: Formats that name their issuer, and words that announce a credential.  Findings without reviewed labels are labelled by them.
ISSUED = re.compile(r"(AKIA|ASIA)[0-9A-Z]{16}$|gh[pousr]_[A-Za-z0-9]{36,}$|xox[abprs]-[0-9A-Za-z-]{10,}$|AIza[0-9A-Za-z_\-]{35}$"
                    r"|[sr]k_live_[0-9A-Za-z]{10,}$|eyJ[\w\-]+\.[\w\-]*\.[\w\-.]*$|^-----BEGIN [A-Z0-9 ]*PRIVATE KEY")
_ANNOUNCING = r"""(?i)(pass(word|wd)?|pwd|secret|token|api[_-]?key|access[_-]?key|credential)["']?\s*"""
ANNOUNCED = re.compile(_ANNOUNCING + r"""[:=]\s*["']?$""")
_NAME = re.compile(_ANNOUNCING + "$")
_SEPARATOR = re.compile("[:=]")
#: The whole value after an announcing word: up to the closing quote, or else up to white space or a quote.
_VALUE = re.compile(r"""\s*(?:"((?:\\.|[^"\\\n])++)"|'((?:\\.|[^'\\\n])++)'|["']?([^\s"'<>]*[^\s"'<>.,;:)\]}]))""")
#: Announced values that may as well be prose or code: under four characters, several plain words, a bare word, a call or a name with dots.
_PLAIN = r"^(.{1,3}|[\p{L}\s,.]*\s[\p{L}\s,.]*)$"
_PLAIN_BARE = r"^([\p{L}_.,;)]+|[\p{L}_][\w.]*[(\[{].*|[$({\[<%].*)$"


def candidates(text: str) -> list[tuple[int, str, str, str]]:
    """Start, value, text before and text after each candidate, by start.

    Where candidates overlap, private keys go before announced values, those before dotted tokens, and other runs come last.
    """
    spans = [m.span() for m in PEM.finditer(text)] if "PRIVATE KEY" in text else []
    announced, last = [], 0
    for separator in _SEPARATOR.finditer(text):
        at = separator.start()
        if at >= last and _NAME.search(text, max(0, at - CONTEXT), at) and (match := _VALUE.match(text, at + 1)):
            announced.append(match.span(match.lastindex))
            last = match.end()
    dotted = DOTTED.finditer(text) if _INNER_PART.search(text) else ()
    for more in (announced, *([m.span() for m in found if _DIGIT.search(m[0])] for found in (dotted, CANDIDATE.finditer(text)))):
        spans = _with_disjoint(spans, more)
    return [(start, text[start:end], text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]) for start, end in spans]


def _with_disjoint(spans: list[tuple[int, int]], more: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``spans`` and those of ``more`` that overlap none of them; all are sorted, and disjoint within each list."""
    kept, at = [], 0
    for start, end in more:
        while at < len(spans) and spans[at][1] <= start:
            at += 1
        if at == len(spans) or end <= spans[at][0]:
            kept.append((start, end))
    return sorted(spans + kept) if kept else spans


FINDING = StructType([StructField("start", IntegerType()), StructField("value", StringType()),
                      StructField("before", StringType()), StructField("after", StringType())])


def find_candidates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per candidate of every text: ``key``, ``start``, ``value``, ``before``, ``after``."""
    found = annotate(docs.select(key, text), text, lambda: lambda texts: [
        [[dict(zip(FINDING.names, c, strict=True)) for c in candidates(t or "")] for t in texts]],
        [StructField("found", ArrayType(FINDING))])
    return found.select(key, F.inline("found"))


def label_by_format(findings: DataFrame) -> DataFrame:
    """Label findings that nobody has reviewed: secret if the format names its issuer or the text announces a credential.

    Announced values that may be prose or code get no label, so that the model decides.
    """
    value, before = F.col("value"), F.col("before")
    plain = value.rlike(_PLAIN) | (~before.rlike("[\"']$") & value.rlike(_PLAIN_BARE))
    label = F.when(value.rlike(ISSUED.pattern), 1).when(~before.rlike(ANNOUNCED.pattern), 0).when(~plain, 1)
    return findings.withColumn("is_secret", label.cast("int"))


@dataclass
class Tree:
    """A binary decision tree in arrays; a leaf has feature -1 and the share of secrets as its value."""

    feature: np.ndarray
    cut: np.ndarray
    below: np.ndarray
    value: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), dtype=int)
        while (inner := self.feature[node] >= 0).any():
            goes_right = x[np.arange(len(x)), np.maximum(self.feature[node], 0)] > self.cut[node]
            node = np.where(inner, self.below[node] + goes_right, node)
        return self.value[node]


def grow_tree(x: np.ndarray, y: np.ndarray, rng: np.random.Generator, depth: int = 8, least: int = 3) -> Tree:
    """A tree on a bootstrap sample; each split is the best cut among a random half of the features."""
    chosen = rng.integers(0, len(y), len(y))
    x, y = x[chosen], y[chosen]
    nodes, queue = [[-1, 0.0, 0, float(y.mean())]], [(0, np.arange(len(y)), 0)]
    while queue:
        at, rows, level = queue.pop()
        best = None
        if level < depth and 0 < y[rows].mean() < 1:
            for f in rng.permutation(x.shape[1])[: (x.shape[1] + 1) // 2]:
                order = rows[np.argsort(x[rows, f], kind="stable")]
                values, ones = x[order, f], np.cumsum(y[order])
                n = np.arange(1, len(order) + 1)
                left, right = ones / n, (ones[-1] - ones) / np.maximum(len(order) - n, 1)
                impurity = n * left * (1 - left) + (len(order) - n) * right * (1 - right)
                cuts = np.flatnonzero((values[:-1] < values[1:]) & (n[:-1] >= least) & (len(order) - n[:-1] >= least))
                if len(cuts):
                    i = cuts[np.argmin(impurity[cuts])]
                    if best is None or impurity[i] < best[0]:
                        best = impurity[i], f, (values[i] + values[i + 1]) / 2
        if best:
            right = x[rows, best[1]] > best[2]
            nodes[at][:3] = [int(best[1]), float(best[2]), len(nodes)]
            for side in (rows[~right], rows[right]):
                queue.append((len(nodes), side, level + 1))
                nodes.append([-1, 0.0, 0, float(y[side].mean())])
    columns = list(zip(*nodes, strict=True))
    return Tree(np.array(columns[0]), np.array(columns[1]), np.array(columns[2]), np.array(columns[3]))


@dataclass
class SecretModel:
    """The forest and the text statistics behind its features."""

    transitions: dict[str, float]
    words: set[str]
    neighbours: dict[str, float]
    trees: list[Tree]

    def features(self, value: str, before: str, after: str) -> list[float]:
        """Length, character transitions, character classes, dictionary coverage, path signs and the neighbouring word.

        The formats and separators that ``label_by_format`` goes by are left out, so that the forest learns what secrets look like.
        """
        rare = -math.log(1e-5)
        # Digits occur in no word, so only transitions between letters tell random text from words.
        pairs = list(zip(value, value[1:], strict=False))
        steps = [self.transitions.get((a + b).lower(), rare) for a, b in pairs if a.isalpha() and b.isalpha()]
        switches = sum(a.isdigit() and b.isalpha() or a.isalpha() and b.isdigit() for a, b in pairs)
        covered = sum(len(w) for w in _WORD.findall(value) if w.lower() in self.words)
        named = _BEFORE.search(before)
        return [len(value), sum(steps) / max(len(steps), 1), switches / len(value), len(_DIGIT.findall(value)) / len(value),
                sum(map(str.isupper, value)) / len(value), len(set(value)) / len(value), covered / len(value),
                value.count("/") + (after[:1] == ".") + (before[-1:] in "/.\\~" if before else 0),
                self.neighbours.get(named[1].lower(), 0.0) if named else 0.0]

    def score(self, found: list[tuple[str, str, str]]) -> np.ndarray:
        """Probability that each (value, before, after) is a secret."""
        if not found or not self.trees:
            return np.zeros(len(found))
        x = np.array([self.features(*f) for f in found])
        return np.mean([t.predict(x) for t in self.trees], axis=0)


def fit_secret_model(labelled: DataFrame, training_rows: int = 2000, trees: int = 25, dictionary: int = 20_000, seed: int = 3) -> SecretModel:
    """Train on about ``training_rows`` secrets and as many harmless findings (``value``, ``before``, ``after``, ``is_secret``).

    If there are fewer of either, all of them are learned, so that secrets are known however rare they are.

    Common words and character transitions come from the text around them.  Without any labelled finding
    every candidate scores 0.
    """
    rows = sample_of_each(labelled.where("value is not null"), training_rows, "is_secret")
    rows = sorted(rows.select("value", "before", "after", "is_secret").na.fill("").collect())
    words: Counter = Counter()
    near: dict[int, Counter] = {0: Counter(), 1: Counter()}
    for value, before, after, secret in rows:
        words.update(w.lower() for w in _WORD.findall(before[before.find(" ") + 1:] + " " + after[:after.rfind(" ") + 1]))
        if named := _BEFORE.search(before):
            near[secret][named[1].lower()] += 1
    pairs: Counter = Counter()
    for word, n in words.items():
        for pair in map("".join, zip(word, word[1:], strict=False)):
            pairs[pair] += n
    total = sum(pairs.values())
    odds = {w: math.log((near[1][w] + 1) / (near[0][w] + 1)) for w in near[0] | near[1] if near[0][w] + near[1][w] > 2}
    model = SecretModel({p: -math.log(n / total) for p, n in pairs.items()}, {w for w, _ in words.most_common(dictionary)}, odds, [])
    if rows:
        x = np.array([model.features(*r[:3]) for r in rows])
        y = np.array([r[3] for r in rows], dtype=float)
        rng = np.random.default_rng(seed)
        model.trees = [grow_tree(x, y, rng) for _ in range(trees)]
    return model


def _scored(model: SecretModel, texts: list[str | None]) -> list[list[tuple[int, str, float]]]:
    found = [candidates(t or "") for t in texts]
    scores = iter(model.score([c[1:] for of_text in found for c in of_text]))
    return [[(start, value, float(next(scores))) for start, value, *_ in of_text] for of_text in found]


def scan_secrets(docs: DataFrame, model: SecretModel, threshold: float = 0.5, text: str = "text") -> DataFrame:
    """Append ``n_candidates``, ``n_secrets`` and ``secrets``: start (in code points from 0), length and probability of each secret.

    A NULL or empty text has none.
    """
    span = StructType([StructField("start", LongType()), StructField("length", LongType()), StructField("probability", DoubleType())])

    def compute(texts):
        scored = _scored(model, texts)
        secrets = [[{"start": s, "length": len(v), "probability": p} for s, v, p in of_text if p >= threshold] for of_text in scored]
        return list(map(len, scored)), list(map(len, secrets)), secrets

    return annotate(docs, text, lambda: compute, [StructField("n_candidates", LongType()), StructField("n_secrets", LongType()),
                                                  StructField("secrets", ArrayType(span))])


def redact_secrets(docs: DataFrame, model: SecretModel, threshold: float = 0.5, mask: str = "[secret]", text: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; NULL texts stay NULL and all rows stay."""

    def compute(texts):
        out = []
        for value, found in zip(texts, _scored(model, texts), strict=True):
            for start, secret, probability in reversed(found):
                if probability >= threshold:
                    value = value[:start] + mask + value[start + len(secret):]
            out.append(value)
        return [out]

    order = docs.columns
    return annotate(docs, text, lambda: compute, [docs.schema[text]]).select(*[f"`{c}`" for c in order])

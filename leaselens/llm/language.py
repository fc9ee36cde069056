"""Language identification by word frequencies, backing off to character n-grams for unseen words."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from leaselens.llm.rows import annotate, sample_of_each

UNDETERMINED = "und"
ORDERS = (5, 4, 3, 2, 1)
_LETTERS = regex.compile(r"\p{L}+")


@dataclass
class LanguageModel:
    """Known words and character n-grams, by their row of ``logs``: their log frequency in each language."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    logs: np.ndarray

    def backed_off(self, word: str) -> list[int]:
        """Rows of the known n-grams of an unseen word, of the longest order that has any."""
        padded = f"_{word}_"
        for order in ORDERS:
            found = [g for i in range(len(padded) - order + 1) if (g := self.grams.get(padded[i:i + order])) is not None]
            if found:
                return found
        return []

    def evidence(self, tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of words of each token, and their summed log frequencies by language.  An unseen word has the mean of its n-grams."""
        rows, sizes, owners = [], [], []
        for number, token in enumerate(tokens):
            for word in (token,) if token.isalpha() else _LETTERS.findall(token):
                known = self.words.get(word)
                found = self.backed_off(word) if known is None else (known,)
                rows += found
                sizes.append(len(found))
                owners.append(number)
        size, owner = np.array(sizes, dtype=np.int64), np.array(owners, dtype=np.int64)
        logs = self.logs[np.array(rows, dtype=np.int64)] / np.repeat(size, size)[:, None]
        entry_owner = np.repeat(owner, size)
        sums = np.stack([np.bincount(entry_owner, weights=column, minlength=len(tokens)) for column in logs.T], axis=1)
        return np.bincount(owner, minlength=len(tokens)), sums


def _log_frequencies(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Add-one smoothed log frequency of each entry, shifted so that each entry's best language has 0.

    Languages first get equal totals, or else the smoothing would favour those with little text.
    """
    table = np.stack(list(counts.values()))
    table = table * (table.sum(axis=0).max() / table.sum(axis=0)) + 1
    logs = np.log(table / table.sum(axis=0))
    return logs - logs.max(axis=1, keepdims=True)


def fit_language_model(docs: DataFrame, training_rows: int = 2_000, vocabulary: int = 8_000,
                       key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from about ``training_rows`` documents of each language (all, if there are fewer), so that rare ones are known too.

    Spark counts the words; the ``vocabulary`` most frequent words of each language reach the driver.
    Rows without text or language teach nothing.  Without any labelled row the model knows no language.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(key, text, lang)
    words = (sample_of_each(labelled, training_rows, lang)
             .select(F.col(lang).alias("lang"), F.explode(F.split(F.lower(text), r"[^\p{L}]+")).alias("word")).where("word != ''")
             .groupBy("lang", "word").count())
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    top = words.withColumn("place", place).where(F.col("place") <= vocabulary).collect()
    languages = sorted({r["lang"] for r in top})
    known: dict = defaultdict(lambda: np.zeros(len(languages)))
    grams: dict = defaultdict(lambda: np.zeros(len(languages)))
    for row in top:
        at = languages.index(row["lang"])
        known[row["word"]][at] += row["count"]
        padded = f"_{row['word']}_"
        for gram, n in Counter(padded[i:i + o] for o in ORDERS for i in range(len(padded) - o + 1)).items():
            grams[gram][at] += n * math.sqrt(row["count"])
    if not languages:
        return LanguageModel([], {}, {}, np.zeros((0, 0)))
    rows = {name: i + len(known) for i, name in enumerate(grams)}
    return LanguageModel(languages, {w: i for i, w in enumerate(known)}, rows, np.vstack([_log_frequencies(known), _log_frequencies(grams)]))


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Append ``lang_pred``, the likeliest language of the whole text, and ``score``, its probability.

    A NULL text, one without a letter, and any text under a model without languages gets ``und`` and score 0.
    Equally likely languages go to the first by name.
    """

    def make():
        def compute(texts):
            if not model.languages:
                return [UNDETERMINED] * len(texts), [0.0] * len(texts)
            tokens = pc.ascii_split_whitespace(pc.utf8_lower(pa.array([t or "" for t in texts], pa.string())))
            owner = np.repeat(np.arange(len(texts)), pc.list_value_length(tokens).to_numpy())
            coded = tokens.flatten().dictionary_encode()
            sizes, sums = model.evidence(coded.dictionary.to_pylist())
            codes = coded.indices.to_numpy()
            words, *total = (np.bincount(owner, weights=column[codes], minlength=len(texts)) for column in (sizes, *sums.T))
            total = np.stack(total, axis=1)
            # Words of one text are not independent evidence: beyond twenty, more words sharpen nothing.
            total *= (np.minimum(words, 20) / np.maximum(words, 1))[:, None]
            odds = np.exp(total - total.max(axis=1, keepdims=True))
            best = odds.argmax(axis=1)
            sure = odds.max(axis=1) / odds.sum(axis=1)
            return ([model.languages[b] if n else UNDETERMINED for b, n in zip(best, words, strict=True)],
                    np.where(words > 0, sure, 0.0))

        return compute

    return annotate(docs, text, make, [StructField("lang_pred", StringType()), StructField("score", DoubleType())])

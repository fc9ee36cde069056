"""Quality rules for text, applied as a short-circuit cascade in the order that rejects most per unit of cost."""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StringType, StructField

from leaselens.llm.rows import annotate, bounded_sample

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Text:
    """One text with what every rule needs."""

    text: str
    words: list[bytes]
    symbols: int
    duplicate_lines: int
    repeated_words: int

    @classmethod
    def of(cls, text: str) -> Text:
        """Words are runs of characters other than ASCII white space; a repeated word lies in a 3-word window that occurs again."""
        words = text.encode().split()
        lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
        return cls(text, words, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), _repeated_words(words))

    @property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, WHITE_SPACE))


def _repeated_words(words: list[bytes]) -> int:
    windows = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    return len(set(chain.from_iterable((i, i + 1, i + 2) for i, w in enumerate(windows) if counts[w] > 1)))


def fails_base(text: Text) -> bool:
    """Too short, or mostly made of repeated phrases."""
    return len(text.words) < 50 or 100 * text.repeated_words > 50 * len(text.words)


Rule = Callable[[Text], bool]

#: Each rule says whether to reject a text.
RULES: dict[str, Rule] = {
    "symbols": lambda t: t.symbols > 0.1 * len(t.words),
    "duplicate_lines": lambda t: 10 * t.duplicate_lines > 3 * (t.text.count("\n") + 1),
    "word_length": lambda t: not 2 <= t.word_chars / max(len(t.words), 1) <= 15,
    "shouting": lambda t: 2 * len(re.findall(r"\b[^\W\d_a-z]{2,}\b", t.text)) > len(t.words),
    "digits": lambda t: 5 * sum(map(t.text.count, "0123456789")) > t.word_chars,
    "exclamations": lambda t: 5 * t.text.count("!") > len(t.words),
    "one_word": lambda t: 3 * Counter(t.words).most_common(1)[0][1] > len(t.words),
}


def cascade_order(sample: list[str], rules: dict[str, Rule] = RULES) -> list[str]:
    """Rule names by rejections per second on a sample of texts, best first.

    Which texts the cascade keeps does not depend on the order, only the time it takes.
    """
    texts = [t for t in map(Text.of, sample) if not fails_base(t)]
    gain = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = sum(map(rule, texts))
        gain[name] = rejected / (time.perf_counter() - began + 1e-9)
    return sorted(rules, key=lambda n: -gain[n])


def apply_quality_rules(docs: DataFrame, rules: dict[str, Rule] = RULES, sample_rows: int = 500,
                        key: str = "doc_id", text: str = "text") -> DataFrame:
    """Append measures of each whole text, whether it fails the base rule, and whether the cascade keeps it.

    The order of the rules comes from about ``sample_rows`` documents.  A NULL or empty text has no words,
    fails the base rule and is not kept.  ``rejected_by`` names the rule that stopped a text (``base`` for the
    base rule); a text that breaks several rules gets the one that the order puts first.
    """
    sample = [r[0] for r in bounded_sample(docs.select(key, text), sample_rows, key).select(text).collect() if r[0]]
    order = cascade_order(sample, rules)

    def make():
        def compute(texts):
            rows = []
            for value in texts:
                measured = Text.of(value or "")
                failed = fails_base(measured)
                stop = "base" if failed else next((n for n in order if rules[n](measured)), None)
                rows.append((len(measured.words), measured.word_chars, measured.symbols, measured.duplicate_lines,
                             measured.repeated_words, failed, stop is None, stop))
            return list(zip(*rows, strict=True))

        return compute

    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return annotate(docs, text, make,
                    [StructField(c, LongType()) for c in counts]
                    + [StructField("base_failed", BooleanType()), StructField("kept", BooleanType()),
                       StructField("rejected_by", StringType())])

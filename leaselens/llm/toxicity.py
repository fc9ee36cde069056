"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

A text is read in overlapping windows of words.  Each word enters the network as a word vector (words seen
in training) beside the mean vector of its hashed character trigrams, so unseen spellings still carry a signal.
Long runs without white space, such as sentences in Chinese or Thai, enter as several units on end.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, IntegerType, StructField

from leaselens.llm.rows import annotate, bounded_sample
from leaselens.llm.words import mix

WINDOW, STRIDE = 32, 24
WORD_DIM, CHAR_DIM, HIDDEN = 4, 8, 4
CHAR_BUCKETS, UNIT_BYTES = 4096, 16
#: Signs of a unit are its trigram buckets, ``CHAR_BUCKETS`` for unused places, and a number for the whole unit.
SIGNS = CHAR_BUCKETS + 1 + (1 << 16)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def split_units(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit codes of all texts on end, the number of units of each text, and the distinct units.

    A unit is a lower-case word, marked at both ends.  Longer ones are cut into units of ``UNIT_BYTES`` that overlap
    by two bytes, so that each byte trigram of the word is in one of them.
    """
    words = pc.ascii_split_whitespace(pc.utf8_lower(pa.array([(t or "").strip() for t in texts], pa.string())))
    coded = words.flatten().dictionary_encode()
    units: list[bytes] = []
    begins = [0]
    for word in coded.dictionary.to_pylist():
        run = b"^" + word.encode() + b"$"
        units += [run[i:i + UNIT_BYTES] for i in range(0, len(run) - 2, UNIT_BYTES - 2)]
        begins.append(len(units))
    distinct = pa.array(units, pa.binary()).dictionary_encode()
    codes, first = coded.indices.to_numpy(), np.array(begins)
    sizes = np.diff(first)[codes]
    ends = np.append(0, np.cumsum(sizes))
    places = np.arange(ends[-1]) + np.repeat(first[codes] - ends[:-1], sizes)
    lengths = np.diff(ends[np.append(0, np.cumsum(pc.list_value_length(words).to_numpy()))])
    return distinct.indices.to_numpy()[places], lengths, np.array(distinct.dictionary.to_pylist(), dtype=f"S{UNIT_BYTES}")


def trigram_buckets(units: np.ndarray) -> np.ndarray:
    """Buckets of the byte trigrams of each unit; unused places hold ``CHAR_BUCKETS``."""
    chars = units.view(np.uint8).reshape(len(units), UNIT_BYTES).astype(np.uint32)
    grams = (chars[:, :-2] * np.uint32(961) + chars[:, 1:-1] * np.uint32(31) + chars[:, 2:]) * np.uint32(2654435761) >> np.uint32(12)
    return np.where(chars[:, 2:] > 0, grams % CHAR_BUCKETS, CHAR_BUCKETS)


def window_index(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit positions of every window (-1 beyond a text's end), and the text of each window.

    Windows start every ``STRIDE`` units and reach the last unit; a text without units has none.
    """
    counts = np.where(lengths > 0, 1 + np.maximum(0, -(-(lengths - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(lengths)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    inside = nth[:, None] * STRIDE + np.arange(WINDOW)
    begins = (np.cumsum(lengths) - lengths)[text]
    return np.where(inside < lengths[text][:, None], begins[:, None] + inside, -1), text


def unit_signs(units: np.ndarray) -> np.ndarray:
    """The signs of each unit, one row for each."""
    halves = units.view(np.uint64).reshape(len(units), 2)
    whole = mix(halves[:, 0] * np.uint64(0x9E3779B97F4A7C15) + mix(halves[:, 1])) % np.uint64(SIGNS - CHAR_BUCKETS - 1)
    return np.column_stack([trigram_buckets(units), whole.astype(np.int64) + CHAR_BUCKETS + 1])


def held_signs(texts: list[str | None]) -> list[np.ndarray]:
    """The distinct signs of each whole text.  Every text holds the sign ``CHAR_BUCKETS``."""
    codes, lengths, units = split_units(texts)
    signs = unit_signs(units)
    parts = np.split(codes, np.cumsum(lengths)[:-1])
    return [np.unique(np.append(signs[np.unique(part)], CHAR_BUCKETS)).astype(np.int32) for part in parts]


def excess(held: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """How far the toxic texts among those that hold a feature exceed their expected number, in standard deviations."""
    return (toxic - held * share) / np.sqrt(held * share * (1 - share) + 1)


def draw_windows(texts: list[str | None], most: int = 64, telling: np.ndarray | None = None) -> list[bytes]:
    """The units of up to ``most`` windows of each text, in their order.

    With ``telling``, a value for each sign, half of them are the windows with the most telling sign of all windows of the
    text.  The others are spread evenly over the whole of it.
    Each unit takes ``UNIT_BYTES`` and each window ``WINDOW`` units, with empty ones beyond the end of the text.
    """
    codes, lengths, units = split_units(texts)
    places, owner = window_index(lengths)
    cells = np.append(codes, -1)[places]
    drawn = np.zeros(len(owner), bool)
    if telling is not None:
        value = np.append(telling[unit_signs(units)].max(axis=1), -np.inf)[cells].max(axis=1)
        by = np.lexsort((-value, owner))
        drawn[by] = _place_in_text(owner[by], len(texts))[0] < most // 2
        most -= most // 2
    others = np.flatnonzero(~drawn)
    nth, of = _place_in_text(owner[others], len(texts))
    drawn[others] = nth * most // of != (nth - 1) * most // of
    ends = np.cumsum(np.bincount(owner[drawn], minlength=len(texts)))
    return [part.tobytes() for part in np.split(np.append(units, np.zeros(1, units.dtype))[cells[drawn]], ends[:-1])]


def _place_in_text(owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """For windows that lie text by text, the place of each in its text and how many that text has."""
    counts = np.bincount(owner, minlength=texts)
    return np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner], counts[owner]


@dataclass
class ToxicityModel:
    """Weights of the network and the units that have a vector of their own (number 0 is every other unit)."""

    vocabulary: dict[bytes, int]
    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, vocabulary: list[bytes], seed: int = 7) -> ToxicityModel:
        rng = np.random.default_rng(seed)
        shapes = {"word": (len(vocabulary) + 1, WORD_DIM), "char": (CHAR_BUCKETS + 1, CHAR_DIM), "attend": (2 * HIDDEN,), "out": (2 * HIDDEN,), "bias": (1,)}
        for side in "fb":
            shapes |= {f"in_{side}": (WORD_DIM + CHAR_DIM, 3 * HIDDEN), f"gate_{side}": (HIDDEN, 2 * HIDDEN),
                       f"new_{side}": (HIDDEN, HIDDEN), f"bias_{side}": (3 * HIDDEN,)}
        weights = {k: rng.normal(0, 0.3 if k[:2] != "bi" else 0.0, s).astype(np.float32) for k, s in shapes.items()}
        weights["char"][CHAR_BUCKETS] = 0
        return cls({w: i + 1 for i, w in enumerate(vocabulary)}, weights)

    def features(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Vector numbers, trigram buckets and trigram counts of distinct units."""
        grams = trigram_buckets(units)
        return (np.array([self.vocabulary.get(u, 0) for u in units.tolist()], dtype=np.int64), grams,
                np.maximum((grams < CHAR_BUCKETS).sum(axis=1, keepdims=True), 1).astype(np.float32))

    def inputs(self, features: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        number, grams, sizes = features
        chars = sum(self.weights["char"][grams[:, i]] for i in range(grams.shape[1])) / sizes
        return np.concatenate([self.weights["word"][number], chars], axis=1)

    def forward(self, index: np.ndarray, inputs: np.ndarray, keep: bool = False):
        """Logit of each window.  ``index`` holds rows of ``inputs``, or -1 beyond the end of the text."""
        w, steps = self.weights, index.shape[1]
        here = index >= 0
        states = np.zeros((steps, len(index), 2 * HIDDEN), dtype=np.float32)
        trace = {}
        for side, order in (("f", range(steps)), ("b", range(steps - 1, -1, -1))):
            table = inputs @ w[f"in_{side}"] + w[f"bias_{side}"]
            at = slice(0, HIDDEN) if side == "f" else slice(HIDDEN, None)
            h = np.zeros((len(index), HIDDEN), dtype=np.float32)
            for t in order:
                x = table[index[:, t]]
                gates = _sigmoid(x[:, : 2 * HIDDEN] + h @ w[f"gate_{side}"])
                hold, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
                inner = h @ w[f"new_{side}"]
                fresh = np.tanh(x[:, 2 * HIDDEN:] + reset * inner)
                if keep:
                    trace[side, t] = h, hold, reset, inner, fresh
                h = np.where(here[:, t, None], fresh + hold * (h - fresh), h)
                states[t, :, at] = h
        scores = np.where(here.T, states @ w["attend"], -1e9)
        share = np.exp(scores - scores.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", share, states)
        logit = pooled @ w["out"] + w["bias"][0]
        return (logit, states, share, pooled, trace, here) if keep else logit

    def gradients(self, index: np.ndarray, inputs: np.ndarray, labels: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the mean cross-entropy for the weights and for ``inputs``."""
        w = self.weights
        logit, states, share, pooled, trace, here = self.forward(index, inputs, keep=True)
        d_logit = ((_sigmoid(logit) - labels) / len(labels)).astype(np.float32)
        grads = {k: np.zeros_like(v) for k, v in w.items() if k not in ("word", "char")}
        grads["out"], grads["bias"][0] = pooled.T @ d_logit, d_logit.sum()
        d_pooled = d_logit[:, None] * w["out"]
        d_share = np.einsum("tnh,nh->tn", states, d_pooled)
        d_score = share * (d_share - (share * d_share).sum(axis=0))
        grads["attend"] = np.einsum("tn,tnh->h", d_score, states)
        d_states = share[:, :, None] * d_pooled + d_score[:, :, None] * w["attend"]
        d_inputs = np.zeros_like(inputs)
        steps = index.shape[1]
        for side, order in (("f", range(steps - 1, -1, -1)), ("b", range(steps))):
            at = slice(0, HIDDEN) if side == "f" else slice(HIDDEN, None)
            d_h = np.zeros((len(index), HIDDEN), dtype=np.float32)
            for t in order:
                h, hold, reset, inner, fresh = trace[side, t]
                d_h = d_h + d_states[t, :, at]
                d_out = np.where(here[:, t, None], d_h, 0)
                d_fresh = d_out * (1 - hold) * (1 - fresh**2)
                d_gates = np.concatenate([d_out * (h - fresh) * hold * (1 - hold), d_fresh * inner * reset * (1 - reset)], axis=1)
                d_x = np.concatenate([d_gates, d_fresh], axis=1)
                x = inputs[index[:, t]]
                grads[f"in_{side}"] += x.T @ d_x
                grads[f"bias_{side}"] += d_x.sum(axis=0)
                grads[f"gate_{side}"] += h.T @ d_gates
                grads[f"new_{side}"] += h.T @ (d_fresh * reset)
                np.add.at(d_inputs, index[:, t], d_x @ w[f"in_{side}"].T)
                d_h = np.where(here[:, t, None], d_out * hold + d_gates @ w[f"gate_{side}"].T + (d_fresh * reset) @ w[f"new_{side}"].T, d_h)
        return grads, d_inputs

    def score(self, texts: list[str | None], block: int = 4096) -> np.ndarray:
        """Probability that a text is toxic: that of its most toxic window; 0 for a text without words."""
        codes, lengths, units = split_units(texts)
        out = np.zeros(len(texts))
        if len(codes):
            inputs = np.concatenate([self.inputs(self.features(units[i:i + 16 * block])) for i in range(0, len(units), 16 * block)])
            places, owner = window_index(lengths)
            for at in range(0, len(places), block):
                part = places[at:at + block]
                logit = self.forward(np.where(part >= 0, codes[part], -1), inputs)
                np.maximum.at(out, owner[at:at + block], _sigmoid(logit))
        return out


def telling_words(codes: np.ndarray, lengths: np.ndarray, grams: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The excess of toxic texts among those with a word, or with one of its trigrams."""

    def excess_of(text: np.ndarray, feature: np.ndarray, size: int) -> np.ndarray:
        pairs = np.unique(text * size + feature)
        held = np.bincount(pairs % size, minlength=size)
        toxic = np.bincount(pairs % size, weights=labels[pairs // size], minlength=size)
        return excess(held, toxic, labels.mean())

    pairs = np.unique(np.repeat(np.arange(len(lengths)), lengths) * len(grams) + codes)
    text, word = pairs // len(grams), pairs % len(grams)
    by_gram = excess_of(np.repeat(text, grams.shape[1]), grams[word].ravel(), CHAR_BUCKETS + 1)
    by_gram[CHAR_BUCKETS] = -np.inf
    return np.maximum(excess_of(text, word, len(grams)), by_gram[grams].max(axis=1))


def train(windows: list[bytes], labels: np.ndarray, words: int = 1000, epochs: int = 3, batch: int = 256,
          least_steps: int = 400, rate: float = 0.02, seed: int = 7) -> ToxicityModel:
    """Fit the network with Adam to the drawn windows of labelled texts.

    A toxic text is mostly harmless words, so at first its toxic windows are those with its most telling words.  After
    half of the epochs, they are those that the network finds toxic, and always the most toxic one.  A quarter of the
    texts is kept apart, to place the scores so that a half parts toxic from harmless texts.
    The ``words`` most frequent units that make up a ten-thousandth of the input or more get vectors of their own.
    """
    # The empty unit comes first; it stands for places beyond the end of a text.
    cells = pa.py_buffer(b"".join([bytes(UNIT_BYTES), *windows]))
    coded = pa.Array.from_buffers(pa.binary(UNIT_BYTES), cells.size // UNIT_BYTES, [None, cells]).dictionary_encode()
    distinct = np.array(coded.dictionary.to_pylist()[1:], dtype=f"S{UNIT_BYTES}")
    index = coded.indices.to_numpy()[1:].reshape(-1, WINDOW).astype(np.int64) - 1
    owner = np.repeat(np.arange(len(windows)), [len(w) // (WINDOW * UNIT_BYTES) for w in windows])
    filled = (index >= 0).any(axis=1)
    index, owner = index[filled], owner[filled]
    codes = index[index >= 0]
    lengths = np.bincount(owner, weights=(index >= 0).sum(axis=1), minlength=len(windows)).astype(np.int64)
    counts = np.bincount(codes, minlength=len(distinct))
    frequent = np.argsort(-counts, kind="stable")[:words]
    model = ToxicityModel.new([bytes(distinct[i]) for i in frequent if 10_000 * counts[i] >= len(codes)], seed)
    if not len(codes) or len(set(labels.tolist())) < 2:
        model.weights["out"][:] = 0
        model.weights["bias"][0] = 5.0 if len(labels) and labels.all() else -5.0
        return model
    features = model.features(distinct)
    rng = np.random.default_rng(seed)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.weights.items()}
    telling = np.append(telling_words(codes, lengths, features[1], labels), -np.inf)[index].max(axis=1)
    most = np.full(len(windows), -np.inf)
    np.maximum.at(most, owner, telling)
    target, step = (labels[owner] * (telling >= 0.5 * most[owner])).astype(np.float32), 0
    apart = rng.random(len(windows)) < 0.25
    learned = np.flatnonzero(~apart[owner])
    epochs = max(epochs, -(-least_steps * batch // max(len(learned), 1)))
    for epoch in range(epochs):
        if epoch == epochs // 2:
            logit, best = most_toxic(model, index, owner, features, len(windows))
            target = (labels[owner] * ((logit > 0) | (logit >= best[owner]))).astype(np.float32)
        order = rng.permutation(learned)
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            used, local = np.unique(index[chosen], return_inverse=True)
            local = local.reshape(len(chosen), -1)
            if used[0] < 0:
                used, local = used[1:], local - 1
            part = tuple(f[used] for f in features)
            grads, d_inputs = model.gradients(local, model.inputs(part), target[chosen])
            number, grams, sizes = part
            grads["word"] = np.zeros_like(model.weights["word"])
            np.add.at(grads["word"], number, d_inputs[:, :WORD_DIM])
            grads["char"] = np.zeros_like(model.weights["char"])
            spread = d_inputs[:, WORD_DIM:] / sizes
            for i in range(grams.shape[1]):
                np.add.at(grads["char"], grams[:, i], spread)
            grads["char"][CHAR_BUCKETS] = 0
            step += 1
            for name, grad in grads.items():
                first, second = moments[name]
                first += 0.1 * (grad - first)
                second += 0.001 * (grad * grad - second)
                model.weights[name] -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-6)
    best = most_toxic(model, index, owner, features, len(windows))[1]
    known = (lengths > 0) & (apart | (len(set(labels[apart & (lengths > 0)].tolist())) < 2))
    model.weights["bias"] -= np.float32(best_cut(best[known], labels[known]))
    return model


def most_toxic(model: ToxicityModel, index: np.ndarray, owner: np.ndarray, features: tuple, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Logit of every window, and the largest one of every text."""
    inputs = model.inputs(features)
    logit = np.concatenate([model.forward(index[i:i + 4096], inputs) for i in range(0, len(index), 4096)])
    best = np.full(texts, -np.inf)
    np.maximum.at(best, owner, logit)
    return logit, best


def best_cut(logits: np.ndarray, labels: np.ndarray, harmless_weight: float = 4.0) -> float:
    """The logit that parts toxic from harmless texts with the fewest errors; most texts of a corpus are harmless, so those weigh more."""
    order = np.argsort(logits)
    values, toxic = logits[order], labels[order]
    errors = np.cumsum(toxic) + harmless_weight * ((1 - toxic).sum() - np.cumsum(1 - toxic))
    good = np.flatnonzero(errors[:-1] == errors[:-1].min())
    widest = good[np.argmax(values[good + 1] - values[good])]
    return float(values[widest] + values[widest + 1]) / 2


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, training_rows: int = 1500, key: str = "doc_id",
                       text: str = "text", label: str = "toxic", text_windows: int = 64) -> ToxicityModel:
    """Train on the texts of about ``training_rows`` rows of either label (all, if there are fewer).

    All windows of a long text are searched for the signs that tell toxic from harmless texts; ``text_windows`` of them are
    learned: the most telling ones, and others from the whole of it.  Rows without text or label teach nothing.
    Where all labels are equal, every text gets a score near that label.
    """
    chosen = [bounded_sample(labels.where(F.col(label) == value).select(key, label), training_rows, key) for value in (0, 1)]
    # The sample is bounded by training_rows, so it may go to every executor.
    known = docs.select(key, text).where(F.col(text).isNotNull()).join(F.broadcast(chosen[0].union(chosen[1])), key).select(text, label)
    signs = annotate(known, text, lambda: lambda texts: [held_signs(texts)], [StructField("signs", ArrayType(IntegerType()))])
    counts = (signs.select(label, F.explode("signs").alias("sign")).groupBy("sign")
              .agg(F.count("*").alias("held"), F.sum(label).alias("toxic")).collect())
    held, toxic = np.zeros(SIGNS), np.zeros(SIGNS)
    for row in counts:
        held[row.sign], toxic[row.sign] = row.held, row.toxic
    # Every text holds the sign of unused places, so it counts the texts and tells nothing.
    telling = excess(held, toxic, toxic[CHAR_BUCKETS] / max(held[CHAR_BUCKETS], 1))
    telling[CHAR_BUCKETS] = -np.inf
    drawn = annotate(known, text, lambda: lambda texts: [draw_windows(texts, text_windows, telling)], [StructField("windows", BinaryType())])
    rows = sorted((r[1], bytes(r[0])) for r in drawn.select("windows", label).collect())
    return train([r[1] for r in rows], np.array([r[0] for r in rows], dtype=np.float32))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Append ``score`` (0 to 1), the toxicity of each whole text's worst window; 0 for a NULL or blank text."""
    return annotate(docs, text, lambda: lambda texts: [model.score(texts)], [StructField("score", DoubleType())])

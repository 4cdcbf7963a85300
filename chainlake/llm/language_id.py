"""Language identification from averaged subword embeddings.

A text is the average of the embeddings of its hashed subwords (byte n-grams inside a word,
word boundaries included), and a linear softmax turns that average into language
probabilities.  Both are trained together by stochastic gradient descent.  As the model is
linear after training, embeddings and softmax fold into one weight per subword bucket and
language, so scoring is a table lookup per subword.

Probabilities are calibrated with a temperature on texts kept out of training.  A text is
rejected when it has no letter, or when its calibrated confidence is lower than that of
almost every correctly identified text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake.llm.text import label_sample

UNKNOWN = "und"
BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS
SUBWORD_SIZES = (2, 3, 4)
CHUNK_BYTES = 4 << 20
SPACE = 32


def _letters() -> np.ndarray:
    """Maps bytes to lower-case letters; ASCII bytes that are no letters become a space."""
    table = np.full(256, SPACE, np.uint8)
    small = np.arange(ord("a"), ord("z") + 1)
    table[small] = small
    table[small - 32] = small
    table[128:] = np.arange(128, 256)
    return table


LETTERS = _letters()


def subword_buckets(data: np.ndarray) -> Iterator[np.ndarray]:
    """Per subword size, the bucket of the subword starting at each byte; ``BUCKETS`` where none does."""
    for size in SUBWORD_SIZES:
        count = len(data) - size + 1
        if count <= 0:
            continue
        code = np.full(count, size, np.uint32)
        for at in range(size):
            code *= np.uint32(257)
            code += data[at:at + count]
        code *= np.uint32(2654435761)
        code >>= np.uint32(32 - BUCKET_BITS)
        inside = data[1:count + size - 2] == SPACE if size > 2 else None
        none = (data[:count] == SPACE) & (data[size - 1:] == SPACE) if size == 2 else inside[:count].copy()
        for at in range(1, size - 2):
            none |= inside[at:at + count]
        code[none] = BUCKETS
        yield code


def _chunks(texts: list[bytes]) -> Iterator[list[bytes]]:
    part, held = [], 0
    for text in texts:
        part.append(text)
        held += len(text)
        if held >= CHUNK_BYTES:
            yield part
            part, held = [], 0
    if part:
        yield part


def text_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The subword buckets of a text and their shares of all its subwords."""
    data = LETTERS[np.frombuffer(b" " + text + b" ", np.uint8)]
    counts = np.zeros(BUCKETS + 1, np.int64)
    for code in subword_buckets(data):
        counts += np.bincount(code, minlength=BUCKETS + 1)
    used = np.flatnonzero(counts[:BUCKETS])
    return used, counts[used] / max(1, counts[used].sum())


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # one row per language, one column per bucket
    bias: np.ndarray
    temperature: float = 1.0
    least_confidence: float = 0.0

    def logits(self, texts: list[bytes]) -> np.ndarray:
        out = []
        table = np.concatenate([self.weights, np.zeros((len(self.languages), 1))], axis=1)
        for part in _chunks(texts):
            data = LETTERS[np.frombuffer(b" " + b" ".join(part) + b" ", np.uint8)]
            starts = np.cumsum([0] + [len(t) + 1 for t in part[:-1]])
            sums, total = np.zeros((len(self.languages), len(part))), np.zeros(len(part))
            for code in subword_buckets(data):
                code = np.concatenate([code, np.full(len(data) - len(code), BUCKETS, np.uint32)])
                total += np.add.reduceat(code < BUCKETS, starts, dtype=np.int64)
                for k, row in enumerate(table):
                    sums[k] += np.add.reduceat(row[code], starts)
            out.append((sums / np.maximum(total, 1)).T + self.bias)
        return np.concatenate(out) if out else np.zeros((0, len(self.languages)))

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        return softmax(self.logits(texts) / self.temperature)


def softmax(logits: np.ndarray) -> np.ndarray:
    shifted = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return shifted / shifted.sum(axis=-1, keepdims=True)


def train(texts: list[bytes], labels: list[str], dimensions: int = 16, epochs: int = 4,
          rate: float = 0.5, rejected_share: float = 0.002, seed: int = 5) -> LanguageModel:
    """Fit embeddings and softmax; a fifth of the texts calibrates instead of training."""
    languages = sorted(set(labels))
    order = np.random.default_rng(seed).permutation(len(texts))
    held = set(order[::5].tolist()) if len(texts) >= 20 else set()
    learn = [i for i in order.tolist() if i not in held]
    features = {i: text_features(texts[i]) for i in learn}
    target = np.eye(len(languages))[[languages.index(x) for x in labels]] if labels else np.zeros((0, 0))
    random = np.random.default_rng(seed)
    embedding = random.uniform(-1, 1, (BUCKETS, dimensions)) / dimensions
    output, bias = random.uniform(-1, 1, (dimensions, len(languages))) / dimensions, np.zeros(len(languages))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in learn:
            used, share = features[i]
            mean = share @ embedding[used]
            error = softmax(mean @ output + bias) - target[i]
            back = output @ error
            output -= step * np.outer(mean, error)
            bias -= step * 0.1 * error
            embedding[used] -= step * len(used) ** 0.5 * share[:, None] * back
    model = LanguageModel(languages, (embedding @ output).T, bias)
    if held:
        kept = sorted(held)
        logits, truth = model.logits([texts[i] for i in kept]), target[kept].argmax(axis=1)
        at = np.arange(len(kept))
        scales = np.geomspace(0.05, 20, 60)
        model.temperature = float(min(scales, key=lambda s: -np.log(softmax(logits / s)[at, truth] + 1e-12).mean()))
        sure = softmax(logits / model.temperature)
        right = sure.max(axis=1)[sure.argmax(axis=1) == truth]
        if len(right):
            model.least_confidence = float(min(0.5, np.quantile(right, rejected_share)))
    return model


def fit(docs: DataFrame, text: str = "text", language: str = "lang", per_language: int = 600) -> LanguageModel:
    """Train on a random sample of about ``per_language`` texts of each language.

    Rows without text or language teach nothing.  Without any labelled text the model
    knows no language and rejects everything.
    """
    rows = docs.select(F.col(text).alias("text"), F.col(language).alias("language")).where("text is not null")
    sample, _ = label_sample(rows, "language", per_language)
    found = sample.collect()
    return train([r["text"].encode() for r in found], [r["language"] for r in found])


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct of ``language``, ``confidence`` (0 to 1) and ``accepted`` for each text.

    Null texts and texts without a letter get ``und``, confidence 0 and are not accepted.
    """
    @F.arrow_udf("struct<language: string, confidence: double, accepted: boolean>")
    def classify(values: pa.Array) -> pa.Array:
        texts = [t or b"" for t in values.cast(pa.binary()).to_pylist()]
        sure = model.probabilities(texts)
        best = sure.max(axis=1)
        names = pa.array(model.languages, pa.string()).take(pa.array(sure.argmax(axis=1)))
        return pa.StructArray.from_arrays(
            [names, pa.array(best, pa.float64()), pa.array(best >= model.least_confidence)],
            ["language", "confidence", "accepted"])

    none = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("confidence"), F.lit(False).alias("accepted"))
    if not model.languages:
        return none
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), classify(text)).otherwise(none)

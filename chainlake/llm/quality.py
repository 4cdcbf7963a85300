"""Text quality from compression.

Two zstandard dictionaries are built, one from good and one from bad labelled text.  Text
that resembles bad text compresses better with the bad dictionary.  The difference of the
two compressed sizes, divided by the text's own size, becomes a probability of being good
through a rising curve fitted on other labelled texts.

A dictionary helps only until the text's own content takes over, so a text is compressed in
pieces that each start from the dictionary alone: every part of a long text counts alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake.llm.text import label_sample

PIECE_BYTES = 2000
LEVEL = 3


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    raw: bool = False
    differences: tuple[float, ...] = (0.0,)
    chances: tuple[float, ...] = (0.5,)

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        kind = zstandard.DICT_TYPE_RAWCONTENT if self.raw else zstandard.DICT_TYPE_AUTO
        made = []
        for content in (self.good, self.bad):
            if content:
                words = zstandard.ZstdCompressionDict(content, dict_type=kind)
                words.precompute_compress(level=LEVEL)
                made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False))
            else:
                made.append(zstandard.ZstdCompressor(level=LEVEL, write_content_size=False))
        return made


def pieces(text: bytes, most: int) -> list[bytes]:
    """Up to ``most`` pieces of a text, spread evenly from its start to its end."""
    starts = range(0, max(1, len(text)), PIECE_BYTES)
    chosen = starts if len(starts) <= most else [starts[i * (len(starts) - 1) // max(1, most - 1)] for i in range(most)]
    return [text[s:s + PIECE_BYTES] for s in chosen]


def _dictionaries(good: list[bytes], bad: list[bytes], size: int) -> QualityModel:
    """Trained dictionaries, or plain text as dictionaries where there is too little to train on."""
    try:
        return QualityModel(*(zstandard.train_dictionary(size, found).as_bytes() for found in (good, bad)))
    except zstandard.ZstdError:
        return QualityModel(*(b"".join(found)[-size:] for found in (good, bad)), raw=True)


def _difference(text: bytes, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> float:
    """(size with the bad dictionary - size with the good one) / text size, sizes summed over all pieces; 0 for no text."""
    cut = [text[s:s + PIECE_BYTES] for s in range(0, len(text), PIECE_BYTES)]
    return sum(len(bad.compress(p)) - len(good.compress(p)) for p in cut) / len(text) if text else 0.0


def _by_text(text: Column, model: QualityModel, curve: bool) -> Column:
    @F.arrow_udf("double")
    def measure(values: pa.Array) -> pa.Array:
        both = model.compressors()
        found = np.array([_difference(t or b"", *both) for t in values.cast(pa.binary()).to_pylist()], np.float64)
        return pa.array(np.interp(found, model.differences, model.chances) if curve else found)

    return measure(text)


def _rising_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray, bins: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Knots of a curve that never falls: the share of good texts by size difference.

    Texts are gathered in bins of equal count, and neighbouring bins whose shares fall are merged.
    """
    order = np.argsort(x, kind="stable")
    blocks: list[list[float]] = []  # weighted x, weighted y, weight
    for part in np.array_split(order, min(bins, len(order))):
        w = weight[part]
        blocks.append([float((w * x[part]).sum()), float((w * y[part]).sum()), float(w.sum())])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    found = np.array(blocks)
    return found[:, 0] / found[:, 2], found[:, 1] / found[:, 2]


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "label",
        per_label: int = 2000, dictionary_bytes: int = 110_000, pieces_per_text: int = 64) -> QualityModel:
    """Build dictionaries and calibration from about ``per_label`` random texts of each label (1 good, 0 bad).

    The sample is drawn from ``labels`` (``key`` and ``label``) alone, so its few thousand
    keys go to the texts and no text is shuffled.  Half of the sample makes the
    dictionaries, of each text at most ``pieces_per_text`` pieces of 2,000 bytes spread over
    the whole of it; the other half makes the calibration, weighted back to the labels' true
    shares.  Labels without a text, and rows without key or label, teach nothing; a key that
    repeats teaches once for each of its pairs.
    """
    given = labels.select(F.col(key).alias("key"), F.col(label).alias("label")).where("key is not null and label in (0, 1)")
    chosen, shares = label_sample(given, "label", per_label)
    sample = (docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null")
              .join(F.broadcast(chosen), "key"))

    @F.arrow_udf("array<binary>")
    def cut(values: pa.Array) -> pa.Array:
        return pa.array([pieces(t, pieces_per_text) for t in values.cast(pa.binary()).to_pylist()], pa.list_(pa.binary()))

    half = F.pmod(F.xxhash64("key"), F.lit(2))
    found = sample.where(half == 0).select("label", cut("text").alias("pieces")).collect()
    model = _dictionaries(*([bytes(p) for r in found if r["label"] == value for p in r["pieces"] if p] for value in (1, 0)),
                          dictionary_bytes)
    rest = sample.where(half == 1).select("label", _by_text(F.col("text"), model, curve=False).alias("x")).collect()
    if rest:
        x, y = np.array([r["x"] for r in rest]), np.array([float(r["label"]) for r in rest])
        curve = _rising_curve(x, y, np.array([1 / shares[r["label"]] for r in rest]))
        model.differences, model.chances = (tuple(k.tolist()) for k in curve)
    return model


def score(text: Column, model: QualityModel) -> Column:
    """Probability that a text is good, 0 to 1; null and empty texts get that of a size difference of 0."""
    return _by_text(text, model, curve=True)

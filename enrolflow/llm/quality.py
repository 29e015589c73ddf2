"""Quality classifier by compression.

One zstandard dictionary is built from good labelled texts and one from bad ones. A text that the good
dictionary shortens more reads like the good texts. The difference of the two compressed sizes, taken
per byte, is turned into a probability by a logistic fit on other labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrolflow.llm.common import fit_logistic, is_held_out, labelled_sample

#: Texts per label that the model is fitted on, the longest one used, and their bytes per label that the driver
#: reads at most; half build the dictionaries, half the calibration.
SAMPLE_PER_LABEL = 4000
SAMPLE_MAX_CHARS = 100_000
SAMPLE_BYTES = 32 << 20
DICTIONARY_BYTES = 112_640


@dataclass(frozen=True)
class CompressionModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def compressors(self):
        import zstandard

        made = [zstandard.ZstdCompressionDict(d) if d else None for d in (self.good, self.bad)]
        return [zstandard.ZstdCompressor(level=3, dict_data=d, write_content_size=False, write_dict_id=False) for d in made]


def features(texts: list[bytes], compressors) -> np.ndarray:
    """Per text: compressed-size difference per byte, size per byte and the log of the length."""
    n = np.array([len(t) for t in texts], float)
    good, bad = (np.array([len(c.compress(t)) for t in texts], float) for c in compressors)
    return np.column_stack([10 * (bad - good) / (n + 10), (bad - good) / (np.minimum(good, bad) + 10), np.minimum(good, bad) / (n + 10), np.log1p(n) / 10])


def fit(docs: DataFrame, labels: DataFrame) -> CompressionModel:
    """Fit on a bounded sample of labelled rows; without rows of both labels, every score is one half."""
    import zstandard

    rows = [(t.encode(), y) for t, y in labelled_sample(docs, labels, "quality", {0: SAMPLE_PER_LABEL, 1: SAMPLE_PER_LABEL}, SAMPLE_MAX_CHARS, SAMPLE_BYTES) if t]

    def dictionary(texts: list[bytes]) -> bytes:
        try:
            return zstandard.train_dictionary(DICTIONARY_BYTES, texts, k=200, d=8).as_bytes()
        except zstandard.ZstdError:  # too little text to choose from: all of it is the dictionary
            return b"".join(texts)[-DICTIONARY_BYTES:]

    by_label = {y: [t for t, label in rows if label == y] for y in (0, 1)}
    if not all(by_label.values()):
        return CompressionModel(b"", b"", (0.0,) * 5)
    half = {y: (texts[::2], texts[1::2] or texts) for y, texts in by_label.items()}
    model = CompressionModel(dictionary(half[1][0]), dictionary(half[0][0]), ())
    texts, y = half[0][1] + half[1][1], np.repeat([0, 1], [len(half[0][1]), len(half[1][1])])
    return CompressionModel(model.good, model.bad, tuple(fit_logistic(features(texts, model.compressors()), y)))


def score_quality(docs: DataFrame, model: CompressionModel, threshold: float = 0.5) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher is better text) and predicted for every row.

    Whole texts are compressed. Null counts as empty; repeated rows get equal scores.
    """
    weights = np.array(model.weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = [(t.as_py() or "").encode() for t in batch.column(2)]
            x = features(texts, compressors)
            p = 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(p), pa.array((p >= threshold).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"])

    rows = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "text")
    return rows.mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, score double, predicted int")

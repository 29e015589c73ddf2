"""Spelling variants: each word's near spellings, its likely right form, and where forms lead in the end.

Two words are near if one inserted, deleted or replaced letter turns one into the other. Such words hardly
differ in how often each letter occurs. So words are compared as letter counts: the products of two blocks of
counts (a Gram matrix) give all squared distances between the blocks at once, and only pairs at a distance of
two or less are compared letter by letter.

Blocks hold words of one length and, within it, of equal counts in each of four groups of letters. Near words
lie in the same block or in one where at most two of these counts differ by one, so a block meets few others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrolflow.llm.common import cut, shuffle_partitions

#: Letters of a word: the Latin ones of ASCII and Latin-1.
_WORD = re.compile("[a-zA-ZÀ-ÿ]+")
_LETTERS = [chr(c) for c in (*range(97, 123), *range(0xC0, 0x100))]
_GROUPS = 4
#: Steps from one block to those it meets: the same counts, one letter traded for one of a later group, one more letter.
_TRADES = [[(k == j) - (k == i) for k in range(_GROUPS)] for i in range(_GROUPS) for j in range(i + 1, _GROUPS)]
_MORE = [[int(k == i) for k in range(_GROUPS)] for i in range(_GROUPS)]
STEPS = [[0] * _GROUPS, *_TRADES, *_MORE]

#: Words in a block, about; more of equal counts are split.
BLOCK_WORDS = 1500
#: Different words that a task counts before it hands them on.
_COUNTED_WORDS = 400_000


def word_counts(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n): runs of letters, A-Z in lower case, that are long and frequent enough."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(_WORD.findall(text.as_py().encode().lower().decode()))  # bytes lower A-Z only
                if len(counts) > _COUNTED_WORDS:
                    yield _counted(counts, least_letters)
                    counts = Counter()
        yield _counted(counts, least_letters)

    found = docs.select("text").where("text is not null").mapInArrow(count, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _counted(counts: Counter[str], least_letters: int) -> pa.RecordBatch:
    kept = [(w, n) for w, n in counts.items() if len(w) >= least_letters]
    return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], ["word", "n"])


def _code_points(words: list[str]) -> np.ndarray:
    """One row of code points for each word, ended by zeros (at least one)."""
    width = max(map(len, words)) + 1
    return np.frombuffer("".join(w.ljust(width, "\0") for w in words).encode("utf-32-le"), np.uint32).reshape(-1, width)


def _letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each code point below 256 occurs in each row."""
    rows, columns = np.nonzero(codes)
    flat = rows * 256 + codes[rows, columns]
    return np.bincount(flat, minlength=256 * len(codes)).reshape(-1, 256).astype(np.float32)


def near_pairs(a: list[str], b: list[str], same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) of all near words a[i] and b[j]; ``b`` is as long as ``a`` or one letter longer.

    With ``same``, both are one block, and each pair comes once.
    """
    left, right = _code_points(a), _code_points(b)
    counts, others = _letter_counts(left), _letter_counts(right)
    used = np.flatnonzero(counts.any(0) | others.any(0))
    counts, others = counts[:, used], others[:, used]
    squared = (counts**2).sum(1)[:, None] + (others**2).sum(1)[None, :] - 2 * (counts @ others.T)
    i, j = np.nonzero(squared <= 2)
    if same:
        i, j = i[i < j], j[i < j]
    if left.shape[1] == right.shape[1]:
        near = (left[i] != right[j]).sum(1) == 1
    else:  # up to the first difference the words agree as they stand, after it with one letter left out
        ahead = left[i] != right[j][:, :-1]
        first = np.where(ahead.any(1), ahead.argmax(1), left.shape[1])
        behind = left[i] != right[j][:, 1:]
        last = np.where(behind.any(1), behind.shape[1] - 1 - behind[:, ::-1].argmax(1), -1)
        near = last < first
    return i[near], j[near]


def _blocks(words: DataFrame) -> DataFrame:
    """(counts, part, words, ns): words of equal counts by letter group, in parts of about ``BLOCK_WORDS``."""
    groups = ["".join(c for c in _LETTERS if ord(c) % _GROUPS == k) for k in range(_GROUPS)]
    counts = F.array(*[(F.length("word") - F.length(F.translate("word", g, ""))).cast("int") for g in groups])
    placed = cut(words.select("word", "n", counts.alias("counts")))
    parts = placed.groupBy("counts").agg(F.ceil(F.count(F.lit(1)) / BLOCK_WORDS).alias("parts"))
    part = F.pmod(F.xxhash64("word"), F.col("parts")).alias("part")
    listed = placed.join(parts, "counts").select("counts", "parts", part, "word", "n").groupBy("counts", "parts", "part")
    return cut(listed.agg(F.collect_list(F.struct("word", "n")).alias("entries")))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near_n, near_word) of every word of ``words`` (word, n) that has near ones.

    ``near_word`` is the most frequent near word, the first in code point order if there are several.
    """
    blocks = _blocks(words)
    steps = F.array(*[F.array(*map(F.lit, step)) for step in STEPS])
    met = blocks.select("counts", "part", F.explode(steps).alias("step")).select(
        F.col("counts").alias("from"), F.col("part").alias("from_part"), F.zip_with("counts", "step", lambda x, y: x + y).alias("counts"))
    met = met.join(blocks.select("counts", "part"), "counts").where((F.col("from") != F.col("counts")) | (F.col("from_part") <= F.col("part")))
    left = blocks.select(F.col("counts").alias("from"), F.col("part").alias("from_part"), F.col("entries").alias("a"))
    pairs = met.join(left, ["from", "from_part"]).join(blocks.select("counts", "part", F.col("entries").alias("b")), ["counts", "part"])
    same = (F.col("from") == F.col("counts")) & (F.col("from_part") == F.col("part"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                a, b, is_same = (batch.column(c)[row] for c in ("a", "b", "same"))
                words, ns = zip(*[side.values.flatten() for side in (a, b)], strict=True)
                words = [w.to_pylist() for w in words]
                i, j = near_pairs(*words, is_same.as_py())
                if len(i):
                    yield _best_near(words, [n.to_numpy() for n in ns], i, j)

    spread = pairs.select("a", "b", same.alias("same")).repartition(4 * shuffle_partitions(words.sparkSession))
    found = spread.mapInArrow(compare, "word string, n_near bigint, near_n bigint, near_word string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near_word").alias("word"))).alias("best")
    merged = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return merged.select("word", "n_near", (-F.col("best.less")).alias("near_n"), F.col("best.word").alias("near_word"))


def _best_near(words: list[list[str]], ns: list[np.ndarray], i: np.ndarray, j: np.ndarray) -> pa.RecordBatch:
    """Per word of either block its number of near words in the other and the best of them."""
    best: dict[str, tuple[int, int, str]] = {}
    for (own, other), (x, y) in (((0, 1), (i, j)), ((1, 0), (j, i))):
        for p, q in zip(x.tolist(), y.tolist(), strict=True):
            word, near = words[own][p], (-int(ns[other][q]), words[other][q])
            count, *before = best.get(word, (0, *near))
            best[word] = (count + 1, *min(tuple(before), near))
    rows = [(word, count, -less, near) for word, (count, less, near) in best.items()]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["word", "n_near", "near_n", "near_word"])


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for every row of ``forms`` (word, form): where following forms ends. Steps double each round."""
    roots = cut(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if not moved.where("moved").limit(1).count():
            return roots
        roots = moved.select("word", "root")


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3, factor: float = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``docs`` that is long and frequent enough.

    ``n`` counts a word in all texts. Its ``form`` is the most frequent near word (the first in code point
    order if several are) where that is at least ``factor`` times as frequent, else null. ``root`` is where
    forms lead from the word in the end, itself if it has none; as counts grow on the way, no path is a
    circle. Null and empty texts have no words; repeated rows count each.
    """
    words = cut(word_counts(docs, least_letters, least_count))
    is_form = F.col("near_n") >= factor * F.col("n")
    joined = cut(words.join(near_words(words), "word", "left").select(
        "word", F.when(is_form, F.col("near_word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near_n")).alias("form_n")))
    roots = _roots(joined.where("form is not null"))
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

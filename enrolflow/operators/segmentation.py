"""Words of texts written without blanks, such as Chinese descriptions, found without a word list.

A stretch of text that many different letters may precede and follow is probably a word or a word part. The
entropy of its neighbours measures that. All stretches that pass, with their counts, make a first list of
words, and the likeliest way to put a text together from them is its first split. Then words that their own
parts describe almost as well leave the list, and the texts are split again.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Longest word in letters, fewest occurrences and least entropy of the neighbours on either side.
LONGEST = 16
LEAST_COUNT = 4
LEAST_ENTROPY = 0.5
#: The word list is kept by every task, so only so many of the most frequent stretches enter it.
MOST_WORDS = 1_000_000
_COUNTED = 500_000


def _counts(texts: DataFrame, parts) -> DataFrame:
    """(word, n) over all ``text`` of ``texts``: how often ``parts(text)`` holds each word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column("text").to_pylist():
                counts.update(parts(text))
                if len(counts) > _COUNTED:
                    yield out()
                    counts.clear()
        yield out()

    return texts.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _stretches(text: str) -> Iterator[str]:
    """Every stretch of up to one letter more than the longest word."""
    return (text[i:j] for i in range(len(text)) for j in range(i + 1, min(len(text), i + LONGEST + 1) + 1))


def candidate_words(texts: DataFrame) -> DataFrame:
    """(word, n): single letters, and stretches that are frequent and have varied neighbours on both sides."""
    counts = _counts(texts, _stretches).checkpoint()
    length = F.length("word")
    frequent = counts.where((length == 1) | ((F.col("n") >= LEAST_COUNT) & (length <= LONGEST)))
    longer = counts.where((length > 1) & (F.col("n") > 1))
    for side, core in (("after", F.expr("left(word, length(word) - 1)")), ("before", F.expr("right(word, length(word) - 1)"))):
        # The entropy of neighbours with counts k is log n - sum(k log k) / n; those seen once add nothing.
        known = longer.groupBy(core.alias("word")).agg(F.sum(F.col("n") * F.log("n")).alias("known"))
        entropy = F.log("n") - F.coalesce("known", F.lit(0.0)) / F.col("n")
        frequent = frequent.join(known, "word", "left").withColumn(side, entropy).drop("known")
    varied = frequent.where((length == 1) | (F.least("after", "before") > LEAST_ENTROPY))
    return varied.select("word", "n").orderBy(length > 1, F.desc("n"), "word").limit(MOST_WORDS)


def _log_shares(counts: dict[str, float]) -> dict[str, float]:
    total = sum(counts.values())
    return {word: math.log(n / total) for word, n in counts.items()}


def likeliest_split(text: str, shares: dict[str, float], without: str | None = None) -> tuple[list[str], float]:
    """The words that make up ``text`` with the highest summed log share. An unknown letter is a word of its own."""
    unknown = min(shares.values(), default=0.0) - 1
    best, back = [0.0] + [-math.inf] * len(text), [0] * (len(text) + 1)
    for i in range(len(text)):
        so_far = best[i]
        for j in range(i + 1, min(len(text), i + LONGEST) + 1):
            word = text[i:j]
            share = shares.get(word, unknown if j == i + 1 else None)
            if share is not None and word != without and so_far + share > best[j]:
                best[j], back[j] = so_far + share, i
    words, end = [], len(text)
    while end:
        words.append(text[back[end] : end])
        end = back[end]
    return words[::-1], best[-1]


def _worth_listing(found: DataFrame) -> dict[str, float]:
    """The counts of the words that shorten the description of all texts by more than their own entry takes."""
    counts = {r["word"]: r["n"] for r in found.collect()}  # at most MOST_WORDS
    shares, letters = _log_shares(counts), math.log(len({c for word in counts for c in word}) + 1)
    entry = math.log(sum(counts.values()) or 1)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [len(w) == 1 or n * (shares[w] - likeliest_split(w, shares, w)[1]) > letters * len(w) + entry for w, n in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return {r["word"]: r["n"] for r in found.select("word", "n").mapInArrow(judge, "word string, n bigint").collect()}


def split_texts(docs: DataFrame, key: str, col: str) -> DataFrame:
    """``(key, tokens)``: each text of ``docs`` as the words found in all of them, in text order.

    Joined, the tokens give the text exactly. Equal texts are learned from once and split alike; a null or
    empty text has no tokens.
    """
    texts = docs.select(F.col(col).alias("text")).where(F.length("text") > 0).distinct().checkpoint()
    first = _log_shares({r["word"]: r["n"] for r in candidate_words(texts).collect()})
    shares = _log_shares(_worth_listing(_counts(texts, lambda text: likeliest_split(text, first)[0]).checkpoint()))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [likeliest_split(text or "", shares)[0] for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(tokens, pa.list_(pa.string()))], [key, "tokens"])

    return docs.select(key, col).mapInArrow(split, f"{key} {docs.schema[key].dataType.simpleString()}, tokens array<string>")

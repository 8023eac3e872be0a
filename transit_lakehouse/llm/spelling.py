"""Spelling variants: words one edit apart, grouped under the form that is written most."""

from __future__ import annotations

from collections.abc import Iterator
from operator import invert
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from transit_lakehouse.session import checkpointed, ship_package

#: Letters of words: A to Z in both cases and the accented letters of Latin-1.
LETTERS = "A-Za-zÀ-ÿ"


def words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 7) -> DataFrame:
    """``id_col, word``: every run of letters with at least ``min_length`` of them, A-Z in lower case.

    A null text has no words, and repeated words and rows are all kept.
    """
    run = F.lit(f"(?<![{LETTERS}])[{LETTERS}]{{{min_length},}}")
    runs = F.regexp_extract_all(F.col(f"`{text_col}`").cast("string"), run, F.lit(0))
    small = F.translate("word", ascii_uppercase, ascii_lowercase)
    return docs.select(F.col(f"`{id_col}`"), F.explode(runs).alias("word")).select(
        f"`{id_col}`", F.when(F.lower("word") == F.col("word"), F.col("word")).otherwise(small).alias("word"))


def pivots(prefix: list[tuple[int, int]], wanted: int = 2) -> list[int]:
    """Positions of the ``wanted`` bigrams that don't overlap and are rarest in total.

    ``prefix`` lists (position, frequency) by position. The best choice among the first bigrams
    either leaves out the last of them or adds it to the best choice among those it doesn't touch.
    """
    best = [[(0, [])] + [None] * wanted]
    for at, (position, frequency) in enumerate(prefix):
        apart = at if not at or prefix[at - 1][0] < position - 1 else at - 1
        row = list(best[at])
        for k in range(1, wanted + 1):
            before = best[apart][k - 1]
            if before and (row[k] is None or before[0] + frequency < row[k][0]):
                row[k] = (before[0] + frequency, [*before[1], position])
        best.append(row)
    return best[-1][wanted][1]


def meeting_keys(word: str, end: int, others: bool) -> set[int]:
    """Keys under which two words meet that agree up to ``end``, where a shared bigram ends, and differ by one edit after it.

    If that is less than two thirds of the word, the key also holds half of the rest, which one edit leaves
    alone either next to the bigram or at the word's end. The word looked up decides where halves
    lie, so the one that looks ``others`` up has keys for words of one letter less and more, too.
    """
    rest, keys = len(word) - end, set()
    for half in {0 if 2 * r <= end else r // 2 for r in (range(rest - 1, rest + 2) if others else (rest,))}:
        for same in {word[:end + half], word[:end] + "-" + word[len(word) - half:]} if half else {word[:end]}:
            keys.add(xxhash.xxh3_64_intdigest(f"{end} {same}") >> 1)
    return keys


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: every pair of ``vocabulary (word, n)`` that one edit turns into each other, both ways round.

    An edit inserts, deletes or replaces one letter. A word's prefix is its three rarest bigrams,
    and its pivots are the two of these that don't overlap and are rarest. One edit can't touch both
    pivots, so of two near words one has a pivot that is also in the other's prefix. It stands at
    the same distance from the start if the edit comes after it, and from the end if the edit comes
    before it, with all letters on that side equal. Words are indexed by prefix, position and the
    letters that must agree, each word's pivots look others up there, and those that meet are
    compared letter by letter inside the join.

    Words must be distinct and have at least four letters.
    """
    ship_package(vocabulary.sparkSession)
    bigrams = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda at: F.substring(F.col("word"), at, 2))
    # At most the square of the number of letters, so a small table at any size of the vocabulary.
    common = vocabulary.select(F.explode(bigrams).alias("gram")).groupBy("gram").agg(F.count("*").alias("n")).collect()
    frequency = {row.gram: row.n for row in common}
    rank = {gram: place for place, gram in enumerate(sorted(frequency, key=lambda g: (frequency[g], g)))}

    def indexed(only_pivots: bool) -> DataFrame:
        def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                keys, sizes = [], []
                for word in batch["word"]:
                    before = len(keys)
                    grams = [word[at:at + 2] for at in range(len(word) - 1)]
                    last = sorted(map(rank.__getitem__, grams))[2]
                    prefix = [(at, frequency[gram]) for at, gram in enumerate(grams) if rank[gram] <= last]
                    backwards = word[::-1]
                    for at in pivots(prefix) if only_pivots else [at for at, _ in prefix]:
                        keys += meeting_keys(word, at + 2, only_pivots)
                        keys += map(invert, meeting_keys(backwards, len(word) - at, only_pivots))
                    sizes.append(len(keys) - before)
                yield batch.loc[batch.index.repeat(sizes)].assign(key=np.array(keys, dtype=np.int64))

        return vocabulary.mapInPandas(index, "word string, n long, key long")

    ours, theirs = indexed(True).alias("ours"), indexed(False).alias("theirs")
    near = (F.col("ours.key") == F.col("theirs.key")) & (F.levenshtein("ours.word", "theirs.word", 1) == 1)
    least, most = (f(*(F.struct(f"{side}.word", f"{side}.n") for side in ("ours", "theirs"))) for f in (F.least, F.greatest))
    pairs = ours.join(theirs, near).select(least.alias("a"), most.alias("b")).distinct()
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair")
    return pairs.select(both).select("pair.a.word", "pair.a.n", F.col("pair.b.word").alias("near"), F.col("pair.b.n").alias("near_n"))


def spelling_variants(words: DataFrame, word_col: str = "word", min_length: int = 7, min_count: int = 2,
                      times: int = 10) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for every distinct word of the rows of ``words``.

    Words with fewer than ``min_length`` letters or ``min_count`` occurrences are left out. ``n``
    counts occurrences and ``n_near`` the words one edit away. ``form`` is the one of these with
    most occurrences (the first in code-point order, if several), given that it is written at
    least ``times`` times as often as the word; else it is null. ``root`` is where forms of forms
    end, or the word itself. Null words don't count; an empty table gives no rows.
    """
    vocabulary = checkpointed(words.where(F.length(word_col) >= min_length).groupBy(F.col(word_col).alias("word"))
                              .agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.n") >= F.col("n") * times
    rows = checkpointed(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.n")).alias("form_n")))
    return rows.join(_roots(rows.where("form IS NOT NULL").select("word", F.col("form").alias("root"))), "word",
                     "left").withColumn("root", F.coalesce("root", "word"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` with every root followed to its end; each round doubles the steps taken."""
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if forms.join(further, "root", "left_semi").isEmpty():
            return forms
        forms = checkpointed(forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))

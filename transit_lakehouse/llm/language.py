"""Language identification with one Bloom filter whose slots hold a bit per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from transit_lakehouse.llm.common import with_text_columns
from transit_lakehouse.session import ship_package

UNDETERMINED = "und"
_CHARS = 2_000_000  # characters worked on at a time
_SEEDS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def text_ngrams(texts: list[str], n: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all letter n-grams of the texts, and each text's number of them.

    Texts are lower-cased and every run of other characters is one space, also at both ends, so
    short words count too. Words too short for an n-gram of their own get more spaces after them, so
    only a text without letters has no n-grams.
    """
    codes = np.frombuffer((" \n" + " \n".join(t.lower() for t in texts) + " ").encode("utf-32-le", "replace"), dtype=np.uint32)
    lengths = np.array([len(t.lower()) + 2 for t in texts])
    owner = np.repeat(np.arange(len(texts)), lengths)
    codes = codes[1:]
    letter = _letters()[codes]
    first = np.zeros(len(codes), dtype=bool)
    first[np.cumsum(lengths) - lengths] = True
    keep = letter | first
    keep[1:] |= letter[:-1]
    codes, owner, letter = np.where(letter, codes, 32)[keep], owner[keep], letter[keep]
    spaces = np.flatnonzero(~letter)
    sizes = np.diff(spaces) - 1
    short = (sizes > 0) & (sizes < n - 2)
    if short.any():
        times = np.ones(len(codes), dtype=np.int64)
        times[spaces[1:][short]] = n - 1 - sizes[short]
        codes, owner, letter = np.repeat(codes, times), np.repeat(owner, times), np.repeat(letter, times)
    if len(codes) < n:
        return np.empty(0, dtype=np.uint64), np.zeros(len(texts), dtype=np.int64)
    size = len(codes) - n + 1
    grams, any_letter = np.zeros(size, dtype=np.uint64), np.zeros(size, dtype=bool)
    for k in range(n):
        grams = grams * _SEEDS[0] + codes[k: k + size].astype(np.uint64) + np.uint64(1)
        any_letter |= letter[k: k + size]
    inside = (owner[:size] == owner[n - 1:]) & any_letter
    return (grams ^ (grams >> np.uint64(29)))[inside], np.bincount(owner[:size][inside], minlength=len(texts))


@dataclass
class LanguageFilter:
    """``slots[w, s]``: the languages, 64 a word, that set slot ``s``."""

    languages: list[str]
    slots: np.ndarray
    n: int

    @staticmethod
    def _places(grams: np.ndarray, size: int) -> Iterator[np.ndarray]:
        for seed in _SEEDS:
            yield (((grams ^ seed) * _SEEDS[1]) >> np.uint64(64 - size.bit_length() + 1)).astype(np.int64)

    @classmethod
    def build(cls, languages: list[str], grams: np.ndarray, language: np.ndarray, n: int, size: int) -> LanguageFilter:
        slots = np.zeros((-(-len(languages) // 64) or 1, size), dtype=np.uint64)
        bits = np.uint64(1) << (language % 64).astype(np.uint64)
        for at in cls._places(grams, size):
            np.bitwise_or.at(slots, (language // 64, at), bits)
        return cls(languages, slots, n)

    def shares(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Per text and language the share of n-grams the language has, without expected false hits.

        Also returns each text's number of n-grams.
        """
        grams, counts = text_ngrams(texts, self.n)
        ends = np.cumsum(counts)
        masks = np.full((len(self.slots), len(grams)), ~np.uint64(0))
        for at in self._places(grams, self.slots.shape[1]):
            masks &= self.slots[:, at]
        out = np.zeros((len(texts), len(self.languages)))
        for k in range(len(self.languages)):
            word, bit = divmod(k, 64)
            hits = np.append(0, np.cumsum((masks[word] >> np.uint64(bit)) & np.uint64(1), dtype=np.int64))
            false = float(((self.slots[word] >> np.uint64(bit)) & np.uint64(1)).mean()) ** len(_SEEDS)
            found = (hits[ends] - hits[ends - counts]) / np.maximum(counts, 1)
            out[:, k] = np.clip((found - false) / (1 - false), 0, 1)
        return out, counts


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                    docs_per_language: int = 1000, n: int = 4, grams_per_language: int = 20_000,
                    size: int = 1 << 20) -> LanguageFilter:
    """A filter learned from about ``docs_per_language`` whole texts of each language.

    Which documents are sampled depends on a hash of their id. A language has an n-gram if it is
    among its ``grams_per_language`` most frequent ones and no other language uses it more than
    four times as often. Rows without a language or a text are not used.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes, key=lambda lang: (-sizes[lang], lang))
    if not languages:
        return LanguageFilter([], np.zeros((1, size), dtype=np.uint64), n)
    share = F.lit(0.0)
    for lang in languages:
        share = F.when(F.col("lang") == lang, F.lit(docs_per_language / sizes[lang])).otherwise(share)
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, part in batch.groupby("lang"):
                for texts in _slices(part["text"].tolist()):
                    grams, times = np.unique(text_ngrams(texts, n)[0], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": grams.view(np.int64), "times": times})

    ship_package(labelled.sparkSession)
    counts = (sample.select("lang", "text").mapInPandas(count, "lang string, gram long, times long")
              .groupBy("gram").pivot("lang", languages).agg(F.sum("times")).fillna(0).where(
                  " OR ".join(f"`{lang}` > 1" for lang in languages)).toPandas())
    rates = counts[languages].to_numpy() / np.maximum(counts[languages].to_numpy().sum(0), 1)
    grams, owners = [], []
    for k in range(len(languages)):
        often = np.flatnonzero((rates[:, k] > 0) & (rates[:, k] * 4 >= rates.max(1)))
        often = often[np.argsort(-rates[often, k], kind="stable")[:grams_per_language]]
        grams.append(counts["gram"].to_numpy()[often].view(np.uint64))
        owners.append(np.full(len(often), k))
    return LanguageFilter.build(languages, np.concatenate(grams), np.concatenate(owners), n, size)


def _slices(texts: list[str]) -> Iterator[list[str]]:
    """The texts in runs of about ``_CHARS`` characters; a longer text is a run of its own."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > _CHARS:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def identify_languages(docs: DataFrame, model: LanguageFilter, text_col: str = "text",
                       keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all) with ``lang_pred`` and ``score``, from each whole text.

    The language with the largest share of the text's n-grams wins, ties going to the one with
    more labelled documents; ``score`` is that share. A null text and one without letters are
    ``und`` with score 0. Repeated rows are kept. Columns named like the results are replaced.
    """
    def start():
        def predict(texts: list) -> tuple[list, list]:
            names, scores = [], []
            for part in _slices([t or "" for t in texts]):
                shares, counts = model.shares(part)
                best = shares.argmax(1) if model.languages else np.zeros(len(part), dtype=int)
                known = (counts > 0) & bool(model.languages)
                names += [model.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
                scores += [float(s[b]) if k else 0.0 for s, b, k in zip(shares, best, known)]
            return names, scores

        return predict

    return with_text_columns(docs, text_col, start, "lang_pred string, score double", keep)

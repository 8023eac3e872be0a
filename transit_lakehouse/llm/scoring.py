"""Log-probabilities of texts by deleted interpolation of word and word-pair frequencies."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

from transit_lakehouse.session import checkpointed, ship_package

#: Tokens that one batch of texts holds, and about as many grams that one task counts.
TOKENS = 1_000_000
#: One in so many learned texts is set aside to learn the mixture weights from.
SET_ASIDE = 10
#: The token that ends each text and stands before the first word of the next; no word holds a space.
_END = b" "
_MIX, _ODD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_BATCH = ("batch string, aside boolean, tokens long, learned_tokens long, row array<long>, id array<string>, learned array<boolean>, "
          "length array<long>, hashes binary, codes binary")
_WHITE = re.compile(rb"\s")


def _packed(values: np.ndarray) -> bytes:
    """An integer array, compressed with bytes of equal weight side by side."""
    planes = np.ascontiguousarray(values.reshape(-1, 1).view(np.uint8).T)
    return zstandard.ZstdCompressor().compress(planes.tobytes())


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


class _Codes(dict):
    """Numbers words in the order in which they are first met."""

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        return code


def _pieces(text: str) -> Iterator[tuple[list[bytes], bool]]:
    """The text's words with A-Z in lower case, some megabytes at a time, and whether more follow."""
    data, start, size = text.encode().lower(), 0, 8 * TOKENS
    while len(data) - start > size:
        white = _WHITE.search(data, start + size)
        cut = white.start() if white else len(data)
        yield data[start:cut].split(), True
        start = cut
    yield data[start:].split(), False


class _Batch:
    """Texts as runs of word codes, each after the code of the token before it."""

    def __init__(self, aside: bool):
        self.aside, self.codes, self.runs, self.rows, self.ids, self.learned = aside, _Codes(), [], [], [], []
        self.size = 0

    def add(self, row: int, id_: str | None, learned: bool, before: bytes, tokens: list[bytes]) -> None:
        self.runs.append(np.fromiter(map(self.codes.__getitem__, [before, *tokens]), np.uint32, len(tokens) + 1))
        self.rows.append(row)
        self.ids.append(id_)
        self.learned.append(learned)
        self.size += len(tokens)

    def frame(self) -> pd.DataFrame:
        lengths = [len(run) for run in self.runs]
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.codes), np.uint64, len(self.codes))
        counted = sum(n - 1 for n, learned in zip(lengths, self.learned) if learned)
        name = f"{self.rows[0]}-{self.aside}-{xxhash.xxh3_64_hexdigest(hashes.tobytes())}"
        return pd.DataFrame([[name, self.aside, self.size, counted, self.rows, self.ids, self.learned, lengths, _packed(hashes),
                              _packed(np.concatenate(self.runs))]], columns=[c.split()[0] for c in _BATCH.split(", ")])


def _coded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    batches = {aside: _Batch(aside) for aside in (False, True)}
    for frame in frames:
        for row, id_, text, learned, aside in frame[["row", "id", "text", "learned", "aside"]].itertuples(index=False):
            before = _END
            for words, more in _pieces(text):
                batches[aside].add(row, id_, learned, before, words if more else [*words, _END])
                before = words[-1] if words else before
                if batches[aside].size >= TOKENS:
                    yield batches[aside].frame()
                    batches[aside] = _Batch(aside)
    for batch in batches.values():
        if batch.size:
            yield batch.frame()


class _Grams:
    """The distinct words and word pairs of a stored batch, and where its tokens find theirs."""

    def __init__(self, batch):
        hashes, codes = _unpacked(batch.hashes, np.uint64), _unpacked(batch.codes, np.uint32)
        self.lengths = np.asarray(batch.length)
        first = np.cumsum(self.lengths) - self.lengths
        token = np.ones(len(codes), dtype=bool)
        token[first] = False
        before, self.word = codes[:-1][token[1:]].astype(np.int64), codes[token].astype(np.int64)
        self.before = before
        pairs, self.pair = np.unique(before * len(hashes) + self.word, return_inverse=True)
        one, two = hashes[pairs // len(hashes)], hashes[pairs % len(hashes)]
        mixed = (one ^ (one >> np.uint64(31))) * _MIX + two * _ODD
        self.hashes = [hashes, mixed ^ (mixed >> np.uint64(29))]
        self.orders = [np.argsort(h) for h in self.hashes]


def _asked(frames: Iterator[pd.DataFrame], bits: int) -> Iterator[pd.DataFrame]:
    """Each batch's grams and their learned occurrences, dealt by the first ``bits`` bits of their hashes."""
    for frame in frames:
        for batch in frame.itertuples():
            grams, rows = _Grams(batch), []
            learned = np.repeat(np.asarray(batch.learned, dtype=bool), grams.lengths - 1)
            for size, (hashes, order, place) in enumerate(zip(grams.hashes, grams.orders, (grams.word, grams.pair)), 1):
                counts = np.bincount(place[learned], minlength=len(hashes)).astype(np.uint64)[order]
                hashes = hashes[order]
                part = (hashes >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64)
                cuts = np.flatnonzero(np.diff(part, prepend=-1))
                for a, b in zip(cuts, [*cuts[1:], len(part)]):
                    rows.append((size, part[a], batch.batch, batch.aside, _packed(hashes[a:b]), _packed(counts[a:b])))
            yield pd.DataFrame(rows, columns=["size", "part", "batch", "aside", "hashes", "counts"])


def _answered(asked: pd.DataFrame) -> pd.DataFrame:
    """For each batch how often its grams of this part occur in all learned texts, and without those set aside."""
    hashes = [_unpacked(h, np.uint64) for h in asked["hashes"]]
    ends = np.cumsum([len(h) for h in hashes])[:-1]
    distinct, place = np.unique(np.concatenate(hashes), return_inverse=True)
    counts = np.concatenate([_unpacked(c, np.uint64) for c in asked["counts"]])
    aside = np.repeat(asked["aside"].to_numpy(dtype=bool), [len(h) for h in hashes])
    total = np.bincount(place, counts, len(distinct)).astype(np.uint64)
    before = np.bincount(place[~aside], counts[~aside], len(distinct)).astype(np.uint64)
    out = asked[["size", "part", "batch", "aside"]].assign(
        total=[_packed(c) for c in np.split(total[place], ends)],
        before=[_packed(c) if a else None for c, a in zip(np.split(before[place], ends), asked["aside"])],
        distinct=0, distinct_before=0)
    if asked["size"].iloc[0] == 1:
        out.iloc[0, -2:] = [np.count_nonzero(total), np.count_nonzero(before)]
    return out


def _frequencies(batch: pd.DataFrame, answers: pd.DataFrame, column: str) -> tuple[_Grams, list[np.ndarray]]:
    """A batch's grams and, for each of its tokens, the counts of the pair, the token before and the token."""
    grams = _Grams(next(batch.itertuples()))
    counts = []
    for size, order in enumerate(grams.orders, 1):
        found = answers[answers["size"] == size].sort_values("part")[column]
        counts.append(np.empty(len(order)))
        counts[-1][order] = np.concatenate([_unpacked(c, np.uint64) for c in found])
    return grams, [counts[1][grams.pair], counts[0][grams.before], counts[0][grams.word]]


def _context_bucket(counts: np.ndarray) -> np.ndarray:
    """0 for a context never seen, else one more for every doubling of its frequency."""
    return np.frexp(counts)[1]


def _ratio_steps(p: np.ndarray, uniform: float) -> np.ndarray:
    """How many half doublings ``p`` lies above ``uniform``, or -1000 if it is 0."""
    return np.where(p > 0, np.rint(2 * np.log2(np.where(p > 0, p, 1) / uniform)), -1000).astype(int)


def mixture_weights(cells: pd.DataFrame, turns: int = 100) -> np.ndarray:
    """Weights of pair, word and uniform estimate per context bucket, by expectation-maximisation.

    ``cells (bucket, pair, word, n)`` counts held-out tokens by bucket and by how far the first two
    estimates lie above the uniform one. Each bucket starts from, and leans with the weight of one
    token on, the weights of the next rarer contexts.
    """
    weights = np.empty((65, 3))
    for bucket in range(65):
        start = ([0, 0.5, 0.5], [1 / 3] * 3)[bucket] if bucket < 2 else weights[bucket - 1]
        here = cells[cells["bucket"] == bucket]
        odds = np.column_stack([*(np.where(here[c] == -1000, 0, 2.0 ** (here[c] / 2)) for c in ("pair", "word")), np.ones(len(here))])
        n, now = here["n"].to_numpy(dtype=float), np.asarray(start)
        for _ in range(turns):
            share = odds * now
            now = (n @ (share / share.sum(1, keepdims=True)) + start) / (n.sum() + 1)
        weights[bucket] = now
    return weights


def interpolated_scores(docs: DataFrame, learned: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_tokens, n_known, train_tokens, base_score, score``: base-10 log-probabilities of whole texts.

    Tokens are the runs of characters other than ASCII white space, A-Z in lower case, and one end
    per text. Frequencies come from the texts for which ``learned`` holds. A token's probability
    mixes its share among the tokens after the same word, its share among all tokens, and a uniform
    share for any token, known or not. The weights depend on how often the word before was seen.
    They are learned on one in ten of the learned texts, chosen by a hash of the text, against the
    frequencies in the other nine; the scores then use all of them. ``base_score`` adds 0.1 to each
    token's count instead, without regard to the word before.

    Neither texts nor frequencies fit into one task, so they meet half-way: texts are coded in
    batches, each batch asks for its distinct words and pairs, and every range of hashes is counted
    in one task that answers all batches. Only hashes and counts are shuffled, once each way, and a
    frequent word costs one entry per batch.

    A null text counts as empty and has only its end. Null ids and repeated rows are scored like any
    others; without learned texts every token has probability 1; an empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    aside = F.col("learned") & (F.pmod(F.xxhash64("text"), F.lit(SET_ASIDE)) == 0)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{id_col}`").cast("string").alias("id"),
                       F.coalesce(learned, F.lit(False)).alias("learned"), text.alias("text")).withColumn("aside", aside)
    batches = checkpointed(rows.mapInPandas(_coded, _BATCH))
    tokens, counted, counted_before = (n or 0 for n in batches.agg(
        F.sum("tokens"), F.sum("learned_tokens"), F.sum(F.when(~F.col("aside"), F.col("learned_tokens")))).first())
    bits = max(tokens // TOKENS, 1).bit_length()
    asked = batches.mapInPandas(lambda frames: _asked(frames, bits),
                                "size int, part long, batch string, aside boolean, hashes binary, counts binary")
    answers = checkpointed(asked.groupBy("size", "part").applyInPandas(
        _answered, "size int, part long, batch string, aside boolean, total binary, before binary, distinct long, distinct_before long"))
    distinct, distinct_before = (n or 0 for n in answers.agg(F.sum("distinct"), F.sum("distinct_before")).first())

    def estimates(counts: list[np.ndarray], all_tokens: int, words: int) -> tuple[np.ndarray, np.ndarray, float]:
        pair, before, word = counts
        return pair / np.maximum(before, 1), word / max(all_tokens, 1), 1 / (words + 1)

    def held_out(batch: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        _, counts = _frequencies(batch, found, "before")
        pair, word, uniform = estimates(counts, counted_before, distinct_before)
        cells = pd.DataFrame({"bucket": _context_bucket(counts[1]), "pair": _ratio_steps(pair, uniform),
                              "word": _ratio_steps(word, uniform)})
        return cells.value_counts().rename("n").reset_index()

    cells = (batches.where("aside").groupBy("batch").cogroup(answers.where("aside").groupBy("batch"))
             .applyInPandas(held_out, "bucket int, pair int, word int, n long")
             .groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toPandas())  # bounded by the steps of the scales
    weights = mixture_weights(cells) if counted else np.tile([0.0, 0.0, 1.0], (65, 1))

    def score(batch: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        grams, counts = _frequencies(batch, found, "total")
        pair, word, uniform = estimates(counts, counted, distinct)
        mix = weights[_context_bucket(counts[1])]
        base = np.log10((counts[2] + 0.1) / (counted + 0.1 * (distinct + 1)))
        full = np.log10(mix[:, 0] * pair + mix[:, 1] * word + mix[:, 2] * uniform)
        sizes = grams.lengths - 1
        of_row = np.repeat(np.arange(len(sizes)), sizes)
        sums = [np.bincount(of_row, weights=w, minlength=len(sizes)) for w in (counts[2] > 0, base, full)]
        return pd.DataFrame({"row": batch["row"].iloc[0], "id": batch["id"].iloc[0], "n_tokens": sizes, "n_known": sums[0].astype(int),
                             "base_score": sums[1], "score": sums[2]})

    scored = (batches.groupBy("batch").cogroup(answers.groupBy("batch"))
              .applyInPandas(score, "row long, id string, n_tokens long, n_known long, base_score double, score double"))
    sums = [F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]
    return scored.groupBy("row").agg(F.max("id").alias("id"), *sums).select(
        F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "n_tokens", "n_known",
        F.lit(counted).cast("long").alias("train_tokens"), "base_score", "score")

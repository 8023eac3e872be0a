"""Nearest neighbours by multi-index hashing of learned binary codes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from transit_lakehouse.llm.vectors import hash_sample, matrix, usable_vectors
from transit_lakehouse.session import checkpointed, ship_package

BITS = 256
_DISTANCE = np.array([bin(x).count("1") for x in range(256)], dtype=np.uint8)


@dataclass
class BinaryCodes:
    """Codes of ``BITS`` bits: signs of the leading principal dimensions under several learned rotations."""

    mean: np.ndarray
    rotation: np.ndarray
    largest: float
    radius: int = 0

    @classmethod
    def learn(cls, sample: np.ndarray, largest: float, k: int, recall: float = 0.98) -> BinaryCodes:
        """Rotations that bring the sample closest to the corners of a cube, each from its own start.

        ``radius`` is the Hamming distance within which ``recall`` of the sample's true ``k``
        nearest neighbours lie. In a larger set neighbours are closer, so it finds more there.
        """
        codes = cls(np.zeros(0), np.zeros((0, 0)), largest)
        lifted = codes._lifted(sample)
        codes.mean = lifted.mean(0)
        centred = lifted - codes.mean
        width = 1 << (min(sample.shape[1], 64).bit_length() - 1)
        leading = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :width]
        reduced, random = centred @ leading, np.random.default_rng(1)
        rotations = []
        for _ in range(BITS // width):
            turn = np.linalg.qr(random.normal(size=(width, width)))[0]
            for _ in range(15):
                u, _, v = np.linalg.svd(reduced.T @ np.sign(reduced @ turn))
                turn = u @ v
            rotations.append(leading @ turn)
        codes.rotation = np.hstack(rotations)
        queries = np.arange(0, len(sample), max(1, len(sample) // 500))
        scores = sample[queries] @ sample.T
        scores[np.arange(len(queries)), queries] = -np.inf
        near = np.argsort(-scores, axis=1)[:, : min(k, len(sample) - 1)]
        apart = _DISTANCE[codes.encode(sample[queries], query=True)[:, None] ^ codes.encode(sample)[near]].sum(-1, dtype=np.int64)
        codes.radius = int(np.quantile(apart, recall)) if apart.size else BITS
        return codes

    def _lifted(self, vectors: np.ndarray) -> np.ndarray:
        """One more component makes all lengths equal, so a larger inner product is a smaller angle."""
        return np.column_stack([vectors, np.sqrt(np.maximum(self.largest**2 - (vectors**2).sum(1), 0))])

    def encode(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        if query:  # a query's length doesn't change its order of rows
            vectors = vectors * (self.largest / np.linalg.norm(vectors, axis=1, keepdims=True))
        lifted = np.column_stack([vectors, np.zeros(len(vectors))]) if query else self._lifted(vectors)
        return np.packbits((lifted - self.mean) @ self.rotation > 0, axis=1)


class SubstringIndex:
    """Codes indexed by each of their bytes."""

    def __init__(self, codes: np.ndarray):
        self.codes, self.parts = codes, codes.shape[1]

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (query, row) at most ``radius`` bits apart.

        Of two such codes at least one byte differs in no more than the radius divided by the
        number of bytes. So for every byte the entries that close to the query's are probed, and
        the rows found are checked on their whole codes.
        """
        found = np.zeros((len(queries), len(self.codes)), dtype=bool)
        for part in range(self.parts):
            probed = _DISTANCE[queries[:, part, None] ^ np.arange(256, dtype=np.uint8)] <= radius // self.parts
            found |= probed[:, self.codes[:, part]]
            if found.all():
                break
        query, row = np.nonzero(found)
        apart = np.zeros(len(query), dtype=np.int64)
        for ours, theirs in zip(queries.view(np.uint64).T, self.codes.view(np.uint64).T):
            apart += np.bitwise_count(ours[query] ^ theirs[row])
        close = apart <= radius
        return query[close], row[close]


def _search(codes: BinaryCodes, k: int, queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    """The ``k`` best rows of one block for each query of another."""
    found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
    if not len(rows):
        return found[0]
    vectors, ids = matrix(rows["vector"]), rows["id"].to_numpy()
    index = SubstringIndex(codes.encode(vectors))
    for start in range(0, len(queries), 64):
        part = queries.iloc[start: start + 64]
        ours, our_ids = matrix(part["vector"]), part["id"].to_numpy()
        bits, left, radius = codes.encode(ours, query=True), np.arange(len(part)), codes.radius
        while len(left):  # wider, where a block holds too few rows within the radius
            query, row = index.within(bits[left], radius)
            other = our_ids[left[query]] != ids[row]
            query, row = left[query[other]], row[other]
            enough = np.bincount(query, minlength=len(part))[left] >= min(k, len(ids) - 1)
            done = np.ones(len(left), dtype=bool) if radius >= BITS else enough
            use = np.isin(query, left[done])
            query, row = query[use], row[use]
            score = np.einsum("ij,ij->i", ours[query], vectors[row])
            order = np.lexsort((ids[row], -score, query))
            query, row, score = query[order], row[order], score[order]
            best = np.arange(len(query)) - np.searchsorted(query, query) < k
            found.append(pd.DataFrame({"query_id": our_ids[query[best]], "vec_id": ids[row[best]], "score": score[best]}))
            left, radius = left[~done], radius + BITS // 16
    return pd.concat(found)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
                    vector_col: str = "embedding", sample: int = 10_000, block_rows: int = 16_384) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` rows with the largest inner product found.

    Codes are learned on about ``sample`` rows; every row is indexed. Queries and rows are dealt
    into blocks by a hash of their id, each pair of blocks is searched in a task of its own, and
    the best of all blocks are ranked, ties going to the smaller id. A query's own id is no
    candidate, and each query gets all candidates if there are fewer than ``k``. See
    :func:`usable_vectors` for those that take no part; an empty table gives no rows.
    """
    ship_package(vectors.sparkSession)
    rows = checkpointed(usable_vectors(vectors, id_col, vector_col).dropDuplicates(["id"]))
    asked = rows.join(queries.select(F.col(id_col).cast("long").alias("id")).distinct(), "id", "left_semi")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    n, largest = rows.agg(F.count("*"), F.max(norm)).first()
    n_asked = asked.count()
    if n < 2 or not n_asked:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    codes = BinaryCodes.learn(matrix(hash_sample(rows, max(sample, 2))["vector"]), largest, k)
    row_blocks, query_blocks = -(-n // block_rows), -(-n_asked // 2048)

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)).cast("array<long>"))))

    both = dealt(asked.withColumn("asked", F.lit(True)), "q", query_blocks, "r", row_blocks).unionByName(
        dealt(rows.withColumn("asked", F.lit(False)), "r", row_blocks, "q", query_blocks))

    def search(block: pd.DataFrame) -> pd.DataFrame:
        return _search(codes, k, block[block["asked"]], block[~block["asked"]])

    found = both.groupBy("q", "r").applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

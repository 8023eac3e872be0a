"""Packing of tokenized documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from transit_lakehouse.llm.common import ranked
from transit_lakehouse.llm.tokens import WordMemo, byte_level_encoder
from transit_lakehouse.session import checkpointed, ship_package

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, rank_file: str, capacity: int, id_col: str = "doc_id",
                 text_col: str = "text", separator: int = 0) -> DataFrame:
    """Each document's token ids and ``separator``, cut only where they exceed ``capacity``.

    Of a cut document the first piece takes the remainder, so all others are full. A null text
    is empty (one separator), a null id stays null, repeated rows are documents of their own.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo = WordMemo(byte_level_encoder(rank_file))  # ends with the task, so idle workers hold no words
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"]):
                ids = np.append(memo.ids(text), np.uint32(separator)).astype("<u4")
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity) if piece else 0
                    rows.append((doc, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text")).mapInPandas(cut, _PIECES)


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths, times)``: which lengths share a sequence and how often, using up all ``counts``.

    From the longest length down, one, two or three other lengths that fill its gap exactly are
    looked up and used as often as all of them last. What finds no exact complement is filled
    up with the longest lengths that still fit. Every step uses up some length, so the plan's
    size depends on the capacity, never on the number of documents. With few documents exact
    complements can use up short pieces that others need, so the plan without them is made as
    well, and the one with fewer sequences counts.
    """
    return min((_plan(counts, capacity, exact) for exact in (True, False)), key=lambda plan: sum(times for _, times in plan))


def _plan(counts: dict[int, int], capacity: int, exact: bool) -> list[tuple[tuple[int, ...], int]]:
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []

    def use(lengths: tuple[int, ...]) -> None:
        parts, need = np.unique(lengths, return_counts=True)
        times = int((left[parts] // need).min())
        left[parts] -= need * times
        plan.append((lengths, times))

    for longest in range(capacity, 0, -1) if exact else ():
        while left[longest]:
            left[longest] -= 1  # the one whose gap is to be filled
            rest = _exact(left, capacity - longest)
            left[longest] += 1
            if rest is None:
                break
            use((longest, *rest))
    for longest in range(capacity, 0, -1):
        while left[longest]:
            lengths, gap = [longest], capacity - longest
            left[longest] -= 1
            while gap and (fits := np.flatnonzero(left[: gap + 1])).size:
                lengths.append(int(fits[-1]))
                left[fits[-1]] -= 1
                gap -= int(fits[-1])
            np.add.at(left, lengths, 1)
            use(tuple(lengths))
    return plan


def _exact(left: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """Available lengths, three at most, that add up to ``gap``; long ones first."""
    if gap == 0:
        return ()
    if left[gap]:
        return (gap,)
    if pair := _pair(left, gap):
        return pair
    for one in np.flatnonzero(left[:gap])[::-1]:
        left[one] -= 1
        pair = _pair(left, gap - int(one))
        left[one] += 1
        if pair:
            return (int(one), *pair)
    return None


def _pair(left: np.ndarray, gap: int) -> tuple[int, int] | None:
    small = np.arange(1, gap // 2 + 1)
    fits = small[(left[small] > 0) & (left[gap - small] > (small * 2 == gap))]
    return (gap - int(fits[-1]), int(fits[-1])) if fits.size else None


def pack_documents(docs: DataFrame, rank_file: str, capacity: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """All documents' pieces with the sequence they go to and their place in it.

    Only how many pieces have each length (``capacity`` numbers at most) decides which lengths
    share a sequence, so the plan is made on the driver and the pieces stay distributed: a
    piece's rank among those of its length picks its sequence. Returns ``doc_id, piece, start,
    length, ids_crc32, sequence_id, offset``. An empty table gives no rows; see
    :func:`token_pieces` for nulls and repeated rows.
    """
    pieces = checkpointed(token_pieces(docs, rank_file, capacity, id_col, text_col))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places, sequence, used = [], 0, dict.fromkeys(counts, 0)
    for lengths, times in packing_plan(counts, capacity):
        offset = 0
        for length in lengths:
            places.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    places = np.array(sorted(places), dtype=np.int64).reshape(-1, 4)
    keys = (places[:, 0] << 48) + places[:, 1]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rank = batch.pop("_rank").to_numpy()
            at = places[np.searchsorted(keys, (batch["length"].to_numpy() << 48) + rank, side="right") - 1]
            yield batch.assign(sequence_id=at[:, 2] + rank - at[:, 1], offset=at[:, 3], doc_id=batch.doc_id.astype("Int64"))

    slices = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(256))
    return (ranked(pieces, ["length"], slices, ["doc_id", "piece", "ids_crc32"], "_rank")
            .select("doc_id", "piece", "start", "length", "ids_crc32", "_rank")
            .mapInPandas(place, _PIECES + ", sequence_id long, offset long"))

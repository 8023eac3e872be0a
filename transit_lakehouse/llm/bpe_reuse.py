"""BPE encoding and decoding of whole documents that encodes shared stretches of text once."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from transit_lakehouse.llm.tokens import _RUN, WordMemo
from transit_lakehouse.session import ship_package

_WINDOW, _MIX = 8, np.uint64(0x9E3779B97F4A7C15)


def content_chunks(text: str, one_in: int = 1024) -> list[bytes]:
    """The text's UTF-8 bytes, cut before every space whose preceding eight bytes hash to 0 of ``one_in``.

    The rolling hash sees only the bytes next to the cut, so a passage that several documents
    share is cut alike in all of them. ``one_in`` is a power of two.
    """
    data = text.encode()
    raw = np.frombuffer(data, dtype=np.uint8)
    spaces = np.flatnonzero(raw == 32)
    spaces = spaces[spaces >= _WINDOW]
    before = raw[spaces[:, None] - np.arange(1, _WINDOW + 1)].copy().view(np.uint64).ravel()
    cuts = spaces[(before * _MIX) >> np.uint64(65 - one_in.bit_length()) == 0].tolist()
    return [data[a:b] for a, b in zip([0, *cuts], [*cuts, len(data)])] if data else []


class WordArchive:
    """Token ids of up to ``limit`` words in three arrays, found by 64-bit hash: about 40 bytes a word."""

    def __init__(self, limit: int):
        self.limit, self.hashes, self.ends, self.ids = limit, *(np.empty(0, dtype=t) for t in ("u8", "i8", "<u4"))

    def add(self, known: dict[str, bytes]) -> None:
        """Take over the words of ``known``; once full, the archive begins anew with them."""
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, known), "u8", len(known))
        sizes, ids = np.fromiter(map(len, known.values()), "i8", len(known)) // 4, np.frombuffer(b"".join(known.values()), "<u4")
        if len(self.hashes) + len(hashes) <= self.limit:
            hashes, ids = np.concatenate([self.hashes, hashes]), np.concatenate([self.ids, ids])
            sizes = np.concatenate([np.diff(self.ends, prepend=0), sizes])
        self.hashes, first = np.unique(hashes, return_index=True)
        starts, sizes = (np.cumsum(sizes) - sizes)[first], sizes[first]
        self.ends = np.cumsum(sizes)
        self.ids = ids[np.arange(sizes.sum()) + np.repeat(starts - self.ends + sizes, sizes)]

    def find(self, words: list[str]) -> dict[str, bytes]:
        """The ids of those ``words`` that are here."""
        if not len(self.hashes):
            return {}
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), "u8", len(words))
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return {words[k]: self.ids[self.ends[at[k] - 1] if at[k] else 0:self.ends[at[k]]].tobytes()
                for k in np.flatnonzero(self.hashes[at] == hashes)}


class ArchivedMemo(WordMemo):
    """A word memory that archives its words when it begins anew, and takes back those met again."""

    def __init__(self, encode: Callable[[list[str]], list], limit: int = 250_000, archived: int = 3_000_000):
        super().__init__(encode, limit)
        self.archive = WordArchive(archived)

    def new_ids(self, words: list[str]) -> None:
        self.known.update(self.archive.find(words))
        words = [word for word in words if word not in self.known]
        self.known.update(zip(words, (np.asarray(i, dtype="<u4").tobytes() for i in self.encode(words))))

    def ids(self, text: str) -> np.ndarray:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        if _RUN.search(text):
            return np.asarray(self.encode([text])[0], dtype="<u4")
        words = text.replace(" ", "\0 ").split("\0") if text else []
        if new := list(set(words).difference(self.known)):
            if len(self.known) > self.limit:
                self.archive.add(self.known)
                self.known, new = {}, list(set(words))
            self.new_ids(new)
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), dtype="<u4")


class ChunkEncoder:
    """Encodes documents chunk by chunk; a chunk met before is not encoded again.

    It encodes on the calling thread, unless ``TOKENIZERS_PARALLELISM`` says otherwise. Every core has a
    task of its own already, and for a few words at a time threads cost more than they save.
    """

    def __init__(self, tokenizer_file: str, limit: int = 10_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words, self.limit, self.known = ArchivedMemo(self._encode), limit, {}
        tokens = self.tokenizer.get_vocab(with_added_tokens=True)
        self.tokens = [""] * (max(tokens.values()) + 1)
        for token, at in tokens.items():
            self.tokens[at] = token

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _chunk(self, chunk: bytes) -> np.ndarray:
        if chunk not in self.known:
            if len(self.known) >= self.limit:
                self.known = {}
            self.known[chunk] = self.words.ids(chunk.decode())
        return self.known[chunk]

    def encode(self, text: str) -> np.ndarray:
        """Ids of the whole text.

        At every join the words on both sides are encoded together. Where that differs from
        their own ids, the two chunks become one and are encoded anew, until each join agrees.
        """
        done: list[tuple[bytes, np.ndarray]] = []
        chunks = content_chunks(text)
        agree = self._agree(list(zip(chunks, chunks[1:])))
        for k, chunk in enumerate(chunks):
            ids = self._chunk(chunk)
            if k and not (agree[k - 1] if done[-1][0] is chunks[k - 1] else self._agree([(done[-1][0], chunk)])[0]):
                chunk = done.pop()[0] + chunk
                ids = np.asarray(self._encode([chunk.decode()])[0], dtype="<u4")
            done.append((chunk, ids))
        return np.concatenate([ids for _, ids in done]) if done else np.empty(0, dtype="<u4")

    def _agree(self, joins: list[tuple[bytes, bytes]]) -> list[bool]:
        """For each join, whether the last word before and the first after it give the same ids together as apart."""
        words = [(left[max(left.rfind(b" ", 0, -1), 0):].decode(), right[:right.find(b" ", 1) if b" " in right[1:] else len(right)].decode())
                 for left, right in joins]
        together = self._encode([end + start for end, start in words]) if words else []
        return [ids == [*self.words.ids(end), *self.words.ids(start)] for ids, (end, start) in zip(together, words)]

    def decode(self, ids: np.ndarray) -> str:
        """The text the tokenizer gives for ``ids``, special tokens included."""
        if self.tokenizer.decoder is None:  # the library then joins the tokens with spaces
            return " ".join(map(self.tokens.__getitem__, ids.tolist()))
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


@cache
def _encoder(tokenizer_file: str) -> ChunkEncoder:
    """One encoder per Python worker, so that the tasks it runs in turn share what they encode."""
    return ChunkEncoder(tokenizer_file)


def _least_chunk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        keys = [min((hash_chunk(c) for c in content_chunks(t)), default=0) for t in batch["text"]]
        yield batch.assign(chunk=np.array(keys, dtype=np.int64))


def hash_chunk(chunk: bytes) -> int:
    return xxhash.xxh3_64_intdigest(chunk) >> 1


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, token_ids, decoded``: every document's ids and the text they decode to.

    ``token_ids`` holds little-endian unsigned 32-bit integers. Documents are range-partitioned
    by their least chunk hash (then by id, which splits any number of copies over tasks), so
    copies and near copies meet in a task that has just encoded their chunks. A null text counts
    as empty and gives no ids; repeated rows are kept; an empty table gives no rows.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer_file)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start: start + 500]
                ids = [encoder.encode(t) for t in part["text"]]
                yield pd.DataFrame({"id": part["id"], "token_ids": [i.tobytes() for i in ids],
                                    "decoded": [encoder.decode(i) for i in ids]})

    ship_package(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).cast("string").alias("id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    near = rows.mapInPandas(_least_chunk, "id string, text string, chunk long").repartitionByRange("chunk", "id")
    return (near.select("id", "text").mapInPandas(encode, "id string, token_ids binary, decoded string")
            .select(F.col("id").cast(id_type).alias(id_col), "token_ids", "decoded"))

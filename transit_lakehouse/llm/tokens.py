"""Token ids of whole texts with word-level reuse: what several documents share is encoded once per task."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import cache

import numpy as np

#: A space that white space or the end follows; only such texts are not cut at their spaces.
_RUN = re.compile(r" (?:\s|$)|\x00")

#: The published split pattern of the byte-level vocabularies.
BYTE_LEVEL_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file below ``folder``, or below the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def byte_level_encoder(rank_file: str, end_of_text: str = "<|endoftext|>") -> Callable[[list[str]], list]:
    """Encoder of a byte-level BPE rank file; the end-of-text string takes the id after the last rank.

    Made once per Python worker.
    """
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("byte_level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks,
                                 special_tokens={end_of_text: len(ranks)})
    return lambda texts: [encoding.encode_ordinary(t) if "<|" not in t else encoding.encode(t, allowed_special="all")
                          for t in texts]


class WordMemo:
    """Encodes texts word by word and keeps what each distinct word gave.

    The tokenizers in use never merge across a space between two words, so a text's ids are its
    words' ids in a row (each word with the space before it). Texts with runs of white space that
    start with a space are encoded whole. At ``limit`` words a new memory begins, and of the one
    before only words that are met again stay.
    """

    def __init__(self, encode: Callable[[list[str]], list], limit: int = 250_000):
        self.encode, self.limit, self.known, self.before = encode, limit, {}, {}

    def ids(self, text: str) -> np.ndarray:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        if _RUN.search(text):
            return np.asarray(self.encode([text])[0], dtype="<u4")
        words = text.replace(" ", "\0 ").split("\0")
        new = list(set(words).difference(self.known)) if words != [""] else []
        if new:
            if len(self.known) > self.limit:
                self.before, self.known, new = self.known, {}, list(set(words))
            self.known.update((word, self.before[word]) for word in new if word in self.before)
            new = [word for word in new if word not in self.known]
            self.known.update(zip(new, (np.asarray(i, dtype="<u4").tobytes() for i in self.encode(new))))
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)) if words != [""] else b"", dtype="<u4")

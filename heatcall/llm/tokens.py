"""Token ids of a byte-level BPE vocabulary, remembered for each chunk of text.

Tokens never cross the start of a word, so a chunk (a word with the space before
it, or white space) always has the same ids.  Each worker keeps the ids of the
chunks it has seen lately.
"""

from __future__ import annotations

import base64
import functools
import re

import numpy as np
import tiktoken

# Unicode white space, which the vocabulary's pattern splits at.
SPACE = "\t-\r \x85\xa0  -     　"
CHUNK = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
REMEMBERED = 100_000


class Encoder(dict):
    """Ids of chunks as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks_file: str) -> None:
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.end_of_text = np.array([len(ranks)], "<u4").tobytes()
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[chunk] = np.array(self.encoding.encode_ordinary(chunk), "<u4").tobytes()
        return ids

    def ids(self, text: str) -> bytes:
        """Ids of a text; the string of the end-of-text token gives that token."""
        return self.end_of_text.join(b"".join(map(self.__getitem__, CHUNK.findall(part))) for part in text.split(END_OF_TEXT))


@functools.cache
def encoder(ranks_file: str) -> Encoder:
    """The worker's encoder for a file of ranks, which every executor must be able to open."""
    return Encoder(ranks_file)

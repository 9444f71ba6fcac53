"""Token ids of whole texts, with each distinct word encoded once.

Tokenizers that split a text at white space before they merge give a word the
same ids wherever it stands.  :class:`WordEncoder` uses that: it cuts texts at
ASCII white space and where a letter meets punctuation, knows each piece by a
64-bit hash, and has the tokenizer encode only pieces it has not met.  The ids
equal ``tokenizer.encode(text, add_special_tokens=False).ids``.
"""

from __future__ import annotations

import os
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa

from tasador.llm import arrow_text as A

#: Distinct pieces that a worker remembers before it starts afresh.
REMEMBERED = 1_500_000



@lru_cache(maxsize=1)
def word_encoder(path: str, keep_spaces: bool) -> "WordEncoder":
    """The worker's encoder for a tokenizer file; it outlives a task, with the pieces it knows."""
    return WordEncoder(path, keep_spaces)


_ASCII_LETTER = A.byte_class((0x41, 0x5A), (0x61, 0x7A))
_LATIN_TAIL = A.byte_class((0x80, 0x96), (0x98, 0xB6), (0xB8, 0xBF))  # after 0xC3: all but × and ÷


class WordEncoder:
    """Encodes columns of text with a ``tokenizers`` file.

    ``keep_spaces`` says whether white space has ids of its own.
    """

    def __init__(self, path: str, keep_spaces: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.keep_spaces = keep_spaces
        # An apostrophe may belong to the letters after it; the rest could cut an added token.
        added = "".join(x.content for x in self.tokenizer.get_added_tokens_decoder().values())
        self.breaks = np.zeros(256, bool)
        self.breaks[[ord(x) for x in string.punctuation if x not in "'" + added]] = True
        self._forget()

    def _forget(self) -> None:
        self.known = np.empty(0, np.uint64)
        self.code = np.empty(0, np.int64)
        self.flat = np.empty(0, np.uint16 if self.tokenizer.get_vocab_size() < 65536 else np.uint32)
        self.first = np.zeros(1, np.int64)
        self.joins = np.empty(0, bool)

    def _pieces(self, data: np.ndarray, bounds: np.ndarray):
        """Starts and ends of the pieces, and the index of each text's first piece."""
        solid = A.NOT_SPACE[data]
        letter = _ASCII_LETTER[data]
        letter[1:] |= (data[:-1] == 0xC3) & _LATIN_TAIL[data[1:]]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (solid[:-1] & ~solid[1:]) | (letter[:-1] & self.breaks[data[1:]])
        cut[bounds[1:] - 1] = True  # before the closing line break
        cut[bounds] = True
        edge = np.flatnonzero(cut)
        start, end = edge[:-1], edge[1:]
        closing = np.zeros(len(data) + 1, bool)
        closing[bounds[1:] - 1] = True
        keep = ~closing[start]
        start, end = start[keep], end[keep]
        if not self.keep_spaces:  # a word is the same after any white space
            filled = np.zeros(len(data) + 1, np.int64)
            np.cumsum(~solid, out=filled[1:])
            start = start + (filled[end] - filled[start])
            start, end = start[end > start], end[end > start]
        return start, end, np.searchsorted(start, bounds)

    def _learn(self, data, start, end, hashes) -> None:
        words = [data[s:e].tobytes().decode("utf-8", "replace") for s, e in zip(start, end)]
        ids = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))
        new = np.fromiter((i for x in ids for i in x), self.flat.dtype, int(ends[-1]))
        codes = len(self.first) - 1 + np.arange(len(words))
        self.flat = np.concatenate([self.flat, new])
        self.first = np.concatenate([self.first, self.first[-1] + ends])
        # White space beyond ASCII may join the white space that opens the next piece.
        joins = [self.keep_spaces and x[-1] > "\x7f" and x[-1].isspace() for x in words]
        self.joins = np.concatenate([self.joins, np.array(joins, bool)])
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.code = np.insert(self.code, at, codes)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the column's texts end to end, and the n + 1 bounds of the texts.

        A null text has no ids.
        """
        data, bounds = A.text_bytes(column)
        start, end, first = self._pieces(data, bounds)
        if not len(start):
            return np.empty(0, self.flat.dtype), np.zeros(len(bounds), np.int64)
        seen, where, back = np.unique(A.span_hashes(data, start, end),
                                      return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.known, seen)
        new = np.ones(len(seen), bool)
        if len(self.known):
            new = self.known[np.minimum(at, len(self.known) - 1)] != seen
        if new.any():
            self._learn(data, start[where[new]], end[where[new]], seen[new])
            at = np.searchsorted(self.known, seen)
        codes = self.code[at][back]
        size = self.first[codes + 1] - self.first[codes]
        ends = np.zeros(len(codes) + 1, np.int64)
        np.cumsum(size, out=ends[1:])
        ids = self.flat[np.repeat(self.first[codes] - ends[:-1], size) + np.arange(ends[-1])]
        places = ends[first]
        for row in np.unique(np.searchsorted(first, np.flatnonzero(self.joins[codes]), "right") - 1)[::-1]:
            whole = self.tokenizer.encode(column[int(row)].as_py(), add_special_tokens=False).ids
            ids = np.concatenate([ids[:places[row]], np.array(whole, ids.dtype), ids[places[row + 1]:]])
            places[row + 1:] += len(whole) - (places[row + 1] - places[row])
        return ids, places

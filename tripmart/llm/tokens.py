"""Fast token ids for many texts: every distinct space-separated piece is encoded once.

Both supported tokenizer files never join characters across a single space that
stands between two visible characters, so a text's ids are the ids of its pieces in
order.  Pieces are cut only at such spaces; runs of white space stay inside a piece.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np

CACHED_PIECES = 600_000
JOINED_PIECES = 50
TEXTS_AT_ONCE = 1_000
LEARNED_AT_ONCE = 10_000
_CUT = re.compile(r"(?<=\S) (?=\S)")


def _pieces(text: str) -> list[str]:
    """Pieces to look up.  Only the first may start with white space, and gets a space in front."""
    if " ".join(text.split()) == text.replace("\n", " "):
        pieces = text.split(" ")
    else:
        pieces = _CUT.split(text)
    pieces[0] = " " + pieces[0]
    return pieces


class _Index(dict):
    """Numbers keys in order of first use and remembers the new ones."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, key):
        number = self[key] = len(self)
        self.new.append(key)
        return number


class TextEncoder:
    """Encodes batches of texts with a ``tokenizers`` file.

    A text that holds the string of a special token is encoded as a whole, as such a string
    becomes that token wherever it stands.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

        # How a plain word after a space looks to the vocabulary, if one of these rules holds.
        self.spell = next((rule for rule in _SPELLINGS if all(map(self._agrees, repeat(rule), _PROBES))), None)
        # Where the vocabulary keeps the space before a word, it tells pieces of a joined text apart.
        self.opens = np.zeros(self.tokenizer.get_vocab_size(), bool)
        if self.spell is _SPELLINGS[0] and not any(" " in token for token in self.special):
            self.opens[[i for token, i in self.tokenizer.get_vocab().items() if token[0] == "\u0120"]] = True
        self.marks = {mark: self._whole([mark])[0] for mark in ".,"}
        self.forget()

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _agrees(self, rule, word: str) -> bool:
        return [t.id for t in self.tokenizer.model.tokenize(rule(word))] == self._whole([" " + word])[0]

    def forget(self) -> None:
        """Drop all known pieces; a task does so at its end, as its process lives on for other work."""
        self.index = _Index()
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _joined(self, pieces: list[str]) -> list[list[int]]:
        """Ids of pieces that each follow a space and hold none, encoded many at a time."""
        if not self.opens.any():
            return self._whole([" " + piece for piece in pieces])
        texts = [" " + " ".join(pieces[at : at + JOINED_PIECES]) for at in range(0, len(pieces), JOINED_PIECES)]
        ids = list(chain.from_iterable(self._whole(texts)))
        starts = np.flatnonzero(self.opens[ids]).tolist() if ids else []
        if len(starts) != len(pieces):
            return self._whole([" " + piece for piece in pieces])
        return [ids[a:b] for a, b in zip(starts, [*starts[1:], len(ids)])]

    def _ids(self, pieces: list[str]) -> list[list[int]]:
        """Ids of pieces; plain words skip the steps that cannot change them."""
        out, others, joined, tokenize = [], [], [], self.tokenizer.model.tokenize
        for at, piece in enumerate(pieces):
            mark = self.marks.get(piece[-1:])
            word = piece[:-1] if mark else piece
            if self.spell and word.isascii() and word.isalpha():
                out.append([t.id for t in tokenize(self.spell(word))] + (mark or []))
            else:
                out.append([])
                (others if " " in piece or piece[:1].isspace() or piece[-1:].isspace() else joined).append(at)
        # A later piece follows a space in its text; a first piece only carries one as a mark.
        texts = [pieces[at][1:] if pieces[at][0] == " " else " " + pieces[at] for at in others]
        for at, ids in zip(others, self._whole(texts)):
            out[at] = ids
        for at, ids in zip(joined, self._joined([pieces[at] for at in joined])):
            out[at] = ids
        return out

    def _learn(self) -> None:
        starts, lengths, ids, end = [self.starts], [self.lengths], [self.ids], len(self.ids)
        for first in range(0, len(self.index.new), LEARNED_AT_ONCE):
            new = self._ids(self.index.new[first : first + LEARNED_AT_ONCE])
            lengths.append(np.fromiter(map(len, new), np.int64, len(new)))
            ids.append(np.fromiter(chain.from_iterable(new), np.uint32, int(lengths[-1].sum())))
            starts.append(end + np.cumsum(lengths[-1]) - lengths[-1])
            end += len(ids[-1])
        self.starts, self.lengths, self.ids = map(np.concatenate, (starts, lengths, ids))
        self.index.new = []

    def each(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Ids of many texts, a few at a time, so that neither ids nor the cache pile up."""
        for first in range(0, len(texts), TEXTS_AT_ONCE):
            yield from self.encode(texts[first : first + TEXTS_AT_ONCE])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids (uint32) of each text; None and empty texts have none."""
        if len(self.index) > CACHED_PIECES:
            self.forget()
        rows, whole = [], {}
        for at, text in enumerate(texts):
            if text and any(token in text for token in self.special):
                whole[at], text = np.array(self._whole([text])[0], np.uint32), None
            pieces = _pieces(text) if text else []
            rows.append(np.fromiter(map(self.index.__getitem__, pieces), np.int32, len(pieces)))
        if self.index.new:
            self._learn()
        out = []
        for row in rows:
            lengths = self.lengths[row]
            ends = np.cumsum(lengths)
            total = int(ends[-1]) if len(ends) else 0
            out.append(self.ids[np.repeat(self.starts[row] - ends + lengths, lengths) + np.arange(total)])
        for at, ids in whole.items():
            out[at] = ids
        return out


#: Byte-level vocabularies write the space before a word as a letter, others fold case and drop it.
_SPELLINGS = [lambda word: "\u0120" + word, str.lower]
_PROBES = ["the", "Warehouse", "zqXvw", "A", "internationalization"]

_encoders: dict[str, TextEncoder] = {}


def text_encoder(tokenizer_file: str) -> TextEncoder:
    """This process's encoder for a file, kept between tasks."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = TextEncoder(tokenizer_file)
    return _encoders[tokenizer_file]

"""Token ids and counts from public vocabulary files, piece by piece.

A text is cut where its tokenizer always starts a new token, and each distinct
piece is encoded once: running text repeats its words, and a long text never
reaches the tokenizer whole.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct pieces that a worker remembers before it starts afresh.
REMEMBERED = 400_000
#: Pieces longer than this are encoded each time: they hardly repeat and take memory.
_LONG = 200


@lru_cache(maxsize=4)
def _tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core already
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class _Pieces(dict):
    """What the tokenizer makes of each piece; ``encode`` turns new pieces into what is kept."""

    def __init__(self, encode):
        self.encode = encode

    def learn(self, texts: list[list]) -> dict:
        """Encode what is new in one batch; returns where to look all of them up."""
        if len(self) > REMEMBERED:
            self.clear()
        new = list(filterfalse(self.__contains__, set().union(*texts)))
        found = dict(zip(new, self.encode(new)))
        long = {p: v for p, v in found.items() if len(p) > _LONG}
        self.update((p, v) for p, v in found.items() if p not in long)
        return _Both(self, long) if long else self


class _Both:
    """Looks a piece up in the short-lived long pieces first."""

    def __init__(self, pieces: dict, long: dict):
        self.pieces, self.long = pieces, long

    def __getitem__(self, piece):
        return self.long[piece] if piece in self.long else self.pieces[piece]


#: A single space between two visible characters belongs to the token after it.
_SPACE = re.compile(r"(?<=\S) (?=\S)")


class TokenCounter:
    """Counts the tokens of texts for a byte-level vocabulary that keeps white space."""

    def __init__(self, path: str):
        self.tokenizer = _tokenizer(path)
        self.pieces = _Pieces(lambda new: map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)))

    def count(self, texts: list[str]) -> list[int]:
        cut = []
        for text in texts:
            first, *rest = _SPACE.split(text)
            cut.append([first, *map(" ".__add__, rest)])
        known = self.pieces.learn(cut)
        return [sum(map(known.__getitem__, pieces)) for pieces in cut]


#: A control character as a word of its own marks where a piece ends, so that
#: many pieces go to the tokenizer as one text.
_MARK = "\x01"
_TOGETHER = 200
#: Ends the last token of each word in the vocabulary.
_WORD_END = "</w>"
#: After an ASCII letter or digit these start a token, so a word and what follows it are
#: encoded apart.  Apostrophes and the signs of special strings are not among them.
_PUNCTUATION = b"!\"#$%&()*+,-./:;=?@[]^_`{}~"


#: Bytes with which a special string or a combining accent starts.
_CASE_MATTERS = re.compile(rb"<\||[\xcc\xcd]")


def _plain(text: bytes) -> bytes:
    """The text with A-Z in lower case, as the tokenizer reads it, so that fewer pieces differ.

    Special strings depend on case, and so do letters that an accent follows.
    """
    return text if _CASE_MATTERS.search(text) else text.lower()


class TokenEncoder:
    """Token ids of texts for a vocabulary that drops white space, as little-endian 32-bit numbers."""

    def __init__(self, path: str):
        self.tokenizer = _tokenizer(path)
        [self.mark] = self.tokenizer.encode(_MARK, add_special_tokens=False).ids
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(_WORD_END)]] = True
        self.pieces = _Pieces(self._encode)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _marked(self, parts: list[str]) -> dict[str, bytes]:
        """Ids of any parts, with a mark after each."""
        alone = [p for p in parts if _MARK in p]
        out = {p: ids.tobytes() for p, ids in zip(alone, self._ids(alone))}
        others = [p for p in parts if _MARK not in p]
        groups = [others[at : at + _TOGETHER] for at in range(0, len(others), _TOGETHER)]
        for group, ids in zip(groups, self._ids(["".join(f"{p} {_MARK} " for p in g) for g in groups])):
            raw, start = ids.tobytes(), 0
            for part, end in zip(group, np.flatnonzero(ids == self.mark).tolist()):
                out[part] = raw[4 * start : 4 * end]
                start = end + 1
        return out

    def _words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words made of letters only: the vocabulary itself tells where such a word ends."""
        out = {}
        groups = [words[at : at + _TOGETHER] for at in range(0, len(words), _TOGETHER)]
        for group, ids in zip(groups, self._ids([" ".join(g) for g in groups])):
            ends = (np.flatnonzero(self.ends_word[ids]) + 1).tolist()
            if len(ends) != len(group):  # lower case or another Unicode version made a sign of a letter
                out |= self._marked(group)
                continue
            raw, start = ids.tobytes(), 0
            for word, end in zip(group, ends):
                out[word] = raw[4 * start : 4 * end]
                start = end
        return out

    def _encode(self, new: list[bytes]) -> list[bytes]:
        words = [p.rstrip(_PUNCTUATION) for p in new]
        words = [w if w[-1:].isalnum() else p for w, p in zip(words, new)]  # signs side by side can be one token
        signs = [p[len(w) :] for w, p in zip(words, new)]
        parts = list(map(bytes.decode, {*words, *signs}))
        ids = self._words(list(filter(str.isalpha, parts))) | self._marked(list(filterfalse(str.isalpha, parts)))
        found = dict(zip(map(str.encode, ids), ids.values()))
        return [found[w] + found[s] if s else found[w] for w, s in zip(words, signs)]

    def encode(self, texts: list[str]) -> list[bytes]:
        plain = pa.array([_plain(t.encode()) for t in texts], pa.binary()).cast(pa.string())
        cut = pc.ascii_split_whitespace(plain)
        coded = cut.values.dictionary_encode()
        pieces = coded.dictionary.cast(pa.binary()).to_pylist()
        known = self.pieces.learn([pieces])
        ids = pa.array(map(known.__getitem__, pieces), pa.binary()).take(coded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(cut.offsets, ids), b"").to_pylist()


@lru_cache(maxsize=4)
def counter(path: str) -> TokenCounter:
    """This worker's counter; it keeps what it has learned for later tasks."""
    return TokenCounter(path)


@lru_cache(maxsize=4)
def encoder(path: str) -> TokenEncoder:
    """This worker's encoder; it keeps what it has learned for later tasks."""
    return TokenEncoder(path)


def in_batches(texts: list[str], most: int) -> list[range]:
    """Consecutive texts in batches of about ``most`` characters; a longer text is alone."""
    out, start, size = [], 0, 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > most:
            out.append(range(start, i))
            start, size = i, 0
        size += len(text)
    return [*out, range(start, len(texts))] if texts else out


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder is that of ``TOKENIZER_DIR`` unless given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)

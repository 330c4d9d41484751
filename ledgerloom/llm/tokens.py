"""Token ids of whole texts, fast on large corpora with repeating words."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
ID_BYTES = 4
# Words remembered per Python worker, about 200 MB.
WORDS_KEPT = 1_000_000


def tokenizer_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordEncoder:
    """Encodes texts with a byte-level BPE, working out each distinct word only once.

    A token of such a vocabulary never reaches over a single space between two other
    characters except to take the space as its first, so the text can be cut before those
    spaces without changing any id.  Texts with other white space next to a space are
    encoded as they are.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        opens = [i for token, i in self.tokenizer.get_vocab().items() if token.startswith("Ġ")]
        self.opens_word = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.opens_word[opens] = True
        # An empty value marks a word that can't be encoded on its own.
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > WORDS_KEPT:
            # The most frequent words came first, so they are the ones worth keeping.
            self.known = dict(islice(self.known.items(), WORDS_KEPT // 2))
        parts = [text.partition(" ") for text in texts]
        cut = [rest.split(" ") if space else [] for _, space, rest in parts]
        self._learn(set().union(*cut).difference(self.known))
        heads = self._plain([first for first, _, _ in parts])
        out = []
        for text, words, head, (first, _, _) in zip(texts, cut, heads, parts):
            tail = list(map(self.known.__getitem__, words))
            if words and _odd(first) or not all(tail):
                out += self._plain([text])
            else:
                out.append(head + b"".join(tail))
        return out

    def _learn(self, words: set[str]) -> None:
        odd = {word for word in words if _odd(word)}
        self.known.update(dict.fromkeys(odd, b""))
        regular = list(words - odd)
        for start in range(0, len(regular), 4096):
            part = regular[start : start + 4096]
            ids = np.frombuffer(self._plain([" " + " ".join(part)])[0], dtype="<u4")
            edges = (np.append(np.flatnonzero(self.opens_word[ids]), len(ids)) * ID_BYTES).tolist()
            data = ids.tobytes()
            self.known.update(zip(part, (data[a:b] for a, b in zip(edges[:-1], edges[1:]))))

    def _plain(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(one.ids, dtype="<u4").tobytes() for one in found]


def _odd(word: str) -> bool:
    """True where a space next to this word could join other white space."""
    return not word or word[0].isspace() or word[-1].isspace()


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """This worker's encoder for a vocabulary file."""
    return WordEncoder(path)


def encoded(texts: list[str | None], path: str, end_id: int, at_once: int = 256) -> Iterator[bytes]:
    """The ids of each whole text followed by ``end_id``; a null text counts as empty."""
    end = np.array([end_id], dtype="<u4").tobytes()
    for start in range(0, len(texts), at_once):
        part = [text or "" for text in texts[start : start + at_once]]
        for ids in encoder(path).encode(part):
            yield ids + end

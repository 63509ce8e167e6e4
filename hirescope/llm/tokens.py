"""Token ids of whole texts, encoded word by word with a bounded memo."""

from __future__ import annotations

import os
from collections.abc import Iterable

import numpy as np

# Words that each Python worker remembers for good; about 150 bytes each.
REMEMBERED_WORDS = 400_000

# Characters of all remembered words; texts without spaces are very long words.
REMEMBERED_CHARS = 16_000_000

# Words encoded in one call to the library.
WORDS_PER_CALL = 64

# Stands alone between words that are encoded together; cheaper than a special token.
SEPARATOR = "|"


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts with a ``tokenizers`` vocabulary that drops white space.

    Such a vocabulary never forms a token across a space or a line break, so
    the ids of a text are those of its words in order, and each distinct word
    has to be encoded only once. New words go to the library in batches, held
    apart by the word ``SEPARATOR``, whose id no word without that character has.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        special = {t.content: i for i, t in self._tokenizer.get_added_tokens_decoder().items()
                   if t.special}
        ids = self._tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
        if len(ids) == 1 and self._tokenizer.id_to_token(ids[0]).startswith(SEPARATOR):
            self._mark, self._mark_id = f" {SEPARATOR} ", ids[0]
        else:
            self._mark, self._mark_id = next(iter(special.items()))
        self._alone = (*special, SEPARATOR)
        self._memo: dict[str, bytes] = {"": b""}
        self._chars = 0

    def encode_all(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each whole text as little-endian 32-bit integers; none for null."""
        split = [text.replace("\n", " ").split(" ") if text else [] for text in texts]
        new = set().union(*split).difference(self._memo)
        self._learn(new)
        known = self._memo.__getitem__
        found = [b"".join(map(known, words)) for words in split]
        chars = sum(map(len, new))
        if len(self._memo) > REMEMBERED_WORDS or self._chars + chars > REMEMBERED_CHARS:
            for word in new:
                del self._memo[word]
        else:
            self._chars += chars
        return found

    def _learn(self, words: set[str]) -> None:
        together = " ".join(words)
        apart = [s for s in self._alone if s in together]
        alone = {w for w in words if any(s in w for s in apart)} if apart else set()
        plain = list(words - alone)
        runs = [plain[i:i + WORDS_PER_CALL] for i in range(0, len(plain), WORDS_PER_CALL)]
        runs += [[w] for w in alone]
        joined = [self._mark.join(run) for run in runs]
        for run, encoded in zip(runs, self._tokenizer.encode_batch_fast(
                joined, add_special_tokens=False)):
            ids = np.array(encoded.ids, dtype="<u4")
            packed = ids.tobytes()
            if len(run) == 1:
                self._memo[run[0]] = packed
                continue
            ends = (4 * np.flatnonzero(ids == self._mark_id)).tolist()
            for word, start, end in zip(run, [0, *(e + 4 for e in ends)], [*ends, len(packed)]):
                self._memo[word] = packed[start:end]


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file, kept between tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]

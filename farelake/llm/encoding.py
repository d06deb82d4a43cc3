"""Token ids of texts by a tokenizer file, as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import json
import os
import struct
from functools import lru_cache
from itertools import islice

_MEMO_WORDS = 300_000
_ENDINGS = ".,;:!?"
# White space to Python's split(), but ordinary symbols to a tokenizer.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


class Encoder:
    """Encodes whole texts, looking each repeated word up instead of splitting it again.

    Remembering words is exact only for tokenizers that normalise character by
    character and drop white space, since no token then spans two words.  The
    tokenizer's own settings tell; for any other it encodes text by text.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        settings = json.loads(self._tokenizer.to_str())
        self._by_word = _drops_white_space(settings)
        self._words: dict[str, bytes] = {}
        self._stems: dict[str, bytes] = {}
        self._letters: dict[str, str] = {}

    def encode(self, text: str | None) -> bytes:
        """All token ids of the text, without special tokens; none for a missing text."""
        if not text:
            return b""
        if not self._by_word or any(separator in text for separator in _SEPARATORS):
            return self._direct(text)
        if len(self._words) > _MEMO_WORDS:
            self._words, self._stems = _oldest(self._words), _oldest(self._stems)
        known = self._words
        words = text.split()
        for word in set(words).difference(known):
            known[word] = self._word(word)
        return b"".join(map(known.__getitem__, words))

    def _direct(self, text: str) -> bytes:
        return _packed(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _word(self, word: str) -> bytes:
        """A word of plain Latin letters is looked up in lower case and apart from its closing punctuation."""
        stem = word.rstrip(_ENDINGS)
        lower = stem.lower()
        lower = word if lower == word else lower  # one string in both memos
        ids = self._stems.get(lower)
        if ids is None:
            if not (lower.isalpha() and max(lower) < "ɐ"):
                return self._direct(word)
            spelled = lower if lower.isascii() else "".join(map(self._letter, lower))
            ids = self._stems[lower] = _packed([token.id for token in self._tokenizer.model.tokenize(spelled)])
        if len(stem) == len(word):
            return ids
        ending = word[len(stem) :]
        if ending not in self._words:
            self._words[ending] = self._direct(ending)
        return ids + self._words[ending]

    def _letter(self, letter: str) -> str:
        """How the tokenizer's model spells one letter."""
        if letter not in self._letters:
            self._letters[letter] = self._tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
        return self._letters[letter]


def _oldest(memo: dict[str, bytes]) -> dict[str, bytes]:
    """The entries made first: a frequent word turns up early, so these are the ones worth keeping."""
    return dict(islice(memo.items(), _MEMO_WORDS // 2))


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _drops_white_space(settings: dict) -> bool:
    """Whether tokens never depend on more than one white-space-separated word."""
    normalizer, splitter = settings.get("normalizer") or {}, settings.get("pre_tokenizer") or {}
    steps = [step["type"] for step in normalizer.get("normalizers", [])]
    splits = splitter.get("pretokenizers", [])
    return (
        steps == ["NFC", "Replace", "Lowercase"]
        and [split["type"] for split in splits] == ["Split", "ByteLevel"]
        and splits[0]["pattern"].get("Regex", "").endswith(r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
        and (splits[0]["behavior"], splits[0]["invert"]) == ("Removed", True)
        and not splits[1]["add_prefix_space"]
        and not splits[1]["use_regex"]
    )


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The process's encoder for a tokenizer file; workers keep it from task to task."""
    return Encoder(path)


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

"""BPE encoding that remembers words it has seen."""

from __future__ import annotations

import sys
from array import array
from collections.abc import Callable
from typing import ClassVar

import regex
import sentencepiece
from tokenizers import Tokenizer

#: The split of byte-level BPE: contractions, words, numbers and signs, each with one space before.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Byte-level BPE shows printable bytes as themselves and the others, in order, from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_SIGNS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}
#: Entries remembered; single words are dear to encode, text between spaces is cheap to put together.
#: Most words beyond that are too rare to come again.
WORDS_KEPT, PIECES_KEPT = 400_000, 300_000


def _packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class _Remembered(dict):
    """Makes what is missing, and forgets what was not used for long once ``most`` entries are kept.

    Entries lie in two halves.  When the newer one is full the older one goes, so that
    whatever is used in between moves on and frequent entries stay.
    """

    def __init__(self, make: Callable[[str], bytes | None], most: int):
        self.make, self.half, self.older = make, most // 2, {}

    def __missing__(self, key: str) -> bytes | None:
        value = self.older[key] if key in self.older else self.make(key)
        if len(self) >= self.half:
            self.older = self.copy()
            self.clear()
        self[key] = value
        return value


class CachedTokenizer:
    """Gives exactly the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    The tokenizer never joins characters across a space that follows a non-space, so texts
    are cut there and the parts looked up.  A text with white space on both sides of a cut
    is encoded whole, and so is one that holds a special token's name.  With ``plain`` such names are
    ordinary text.
    """

    _shared: ClassVar[dict] = {}

    def __init__(self, source: str, plain: bool = False, kept: int = WORDS_KEPT):
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.encode_special_tokens = plain
        self.names = [] if plain else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.merge = self.tokenizer.model.tokenize
        self.words = _Remembered(self._word, kept)
        self.first = _Remembered(lambda piece: self._piece("", piece), min(kept, PIECES_KEPT))
        self.rest = _Remembered(lambda piece: self._piece(" ", piece), min(kept, PIECES_KEPT))

    @classmethod
    def shared(cls, source: str, *how) -> CachedTokenizer:
        """One tokenizer, with what it remembers, for all tasks of a Python worker."""
        if (source, *how) not in cls._shared:
            cls._shared = {(source, *how): cls(source, *how)}
        return cls._shared[source, *how]

    def _word(self, word: str) -> bytes:
        """Ids of a single word by the tokenizer's merges alone."""
        shown = word.encode().decode("latin-1").translate(BYTE_SIGNS)
        return _packed([t.id for t in self.merge(shown)])

    def _piece(self, before: str, piece: str) -> bytes | None:
        """Ids of text between two spaces; None where white space meets the cut."""
        if piece.isalpha():
            return self.words[before + piece]
        if piece and not piece[-1].isspace():
            return b"".join(map(self.words.__getitem__, SPLIT.findall(before + piece)))
        return None if piece or before else b""  # a text that begins with a space

    def _whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if any(name in text for name in self.names):
            return self._whole(text)
        first, *rest = text.split(" ")
        try:
            return self.first[first] + b"".join(map(self.rest.__getitem__, rest))
        except TypeError:
            return self._whole(text)

    def entries(self) -> list[bytes]:
        """The bytes that each id stands for."""
        signs = {chr(sign): byte for byte, sign in BYTE_SIGNS.items()} | {chr(b): b for b in _PRINTABLE}
        pieces = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        return [bytes(signs[c] for c in p) if all(c in signs for c in p) else p.encode() for p in pieces]


class CachedPieces:
    """Gives exactly the ids of ``SentencePieceProcessor.encode(text)`` for a BPE model.

    Where no entry of the vocabulary reaches over a word's end, words between single spaces are
    encoded apart and looked up; other texts, and other models, are encoded whole.
    """

    _shared: ClassVar[dict] = {}
    SPACE = "\u2581"

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.apart = not any(self.SPACE in p.lstrip(self.SPACE) for p in self.pieces)
        self.words = _Remembered(self._whole, 200_000)

    @classmethod
    def shared(cls, model: bytes) -> CachedPieces:
        """One model, with what it remembers, for all tasks of a Python worker."""
        if model not in cls._shared:
            cls._shared = {model: cls(model)}
        return cls._shared[model]

    def _whole(self, text: str) -> bytes:
        return _packed(self.model.encode(text))

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        words = text.split(" ")
        return b"".join(map(self.words.__getitem__, words)) if self.apart and all(words) else self._whole(text)

    def entries(self) -> list[bytes]:
        """The bytes that each id stands for."""
        return [bytes([int(p[3:-1], 16)]) if self.model.is_byte(i) else p.replace(self.SPACE, " ").encode()
                for i, p in enumerate(self.pieces)]

"""Token ids of whole texts with a public tokenizer, word by word.

Most of a corpus is made of words seen before.  A tokenizer whose
pre-tokenizer never joins characters across the start of a spaced word gives
the same ids for a text as for its pieces one after another, so each worker
encodes a piece once and afterwards looks it up.  This holds for byte-level
BPE with the usual splitting pattern, and for tokenizers that drop white space.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

#: Unicode's white space, as tokenizers see it.
SPACE = "\t-\r \x85\xa0  -     　"
LATIN = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"
#: A Latin word with its space, unless what follows might change it; else anything
#: up to white space; else white space without what belongs to the next word.
PIECE = re.compile(f" ?[{LATIN}]+(?![^\\x00-\\x7f]|\\w)| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


class _Ragged(Exception):
    """White space meets the space at which a text was cut."""


class _Pieces(dict):
    """Piece -> its ids as little-endian 32-bit integers.  Full, it stays right but stops growing."""

    def __init__(self, tokenizer, most: int):
        self.tokenizer, self.most = tokenizer, most

    def encoded(self, piece: str) -> bytes:
        """The piece's ids, without keeping them."""
        found = self.get(piece)
        if found is None:
            found = b"".join([i.to_bytes(4, "little") for i in self.tokenizer.encode(piece, add_special_tokens=False).ids])
        return found

    def __missing__(self, piece: str) -> bytes:
        value = self.encoded(piece)
        if len(self) < self.most:
            self[piece] = value
        return value


class _Chunks(dict):
    """What stands between two spaces -> its ids, with the space before it."""

    def __init__(self, pieces: _Pieces, most: int):
        self.pieces, self.most = pieces, most

    def __missing__(self, chunk: str) -> bytes:
        if not chunk or chunk[0].isspace() or chunk[-1].isspace():
            raise _Ragged
        if len(self) >= self.most:
            return self.pieces_of(" " + chunk)
        pieces = PIECE.findall(" " + chunk)
        # Most are one piece, which is kept here alone.
        value = self.pieces.encoded(pieces[0]) if len(pieces) == 1 else b"".join(map(self.pieces.__getitem__, pieces))
        self[chunk] = value
        return value

    def pieces_of(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, PIECE.findall(text)))


class Encoder:
    """Encodes whole texts; the strings of special tokens in a text are ordinary text."""

    def __init__(self, path: str, most_pieces: int = 1_000_000, most_chunks: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.chunks = _Chunks(_Pieces(self.tokenizer, most_pieces), most_chunks)

    @property
    def vocabulary(self) -> int:
        return self.tokenizer.get_vocab_size()

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        first, *rest = text.split(" ")
        if first and not first[-1].isspace():
            try:
                return self.chunks.pieces_of(first) + b"".join(map(self.chunks.__getitem__, rest))
            except _Ragged:
                pass
        return self.chunks.pieces_of(text)


@lru_cache(maxsize=2)
def encoder(path: str, most_pieces: int = 1_000_000) -> Encoder:
    """One encoder a worker process and tokenizer file, kept between tasks.

    With 150,000 pieces a worker needs about 110 MB instead of 260, and a fifth more time.
    """
    return Encoder(path, most_pieces)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)

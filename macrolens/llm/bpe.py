"""Byte-level BPE by prefixes: each prefix of a piece has one valid last token.

The encoding of a prefix is that last token behind the encoding of the prefix
before it.  The table of last tokens therefore answers for every prefix at once:
appending bytes extends it, and an edit only recomputes it from the edited byte.
"""

import base64
import hashlib
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from macrolens.llm.common import map_rows, texts_of

# The published split pattern of the vocabulary: contractions, words, numbers,
# other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Vocabulary:
    """Tokens by rank, and for each merged token the two parts it comes from."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.parts = [self._last_merge(rank) for rank in range(len(tokens))]
        self.prepare()

    def prepare(self) -> None:
        """Make what is not worth sending to other processes."""
        self.apart = Adjoining(self)
        tries = ahocorasick.Automaton()
        for rank, token in enumerate(self.tokens):
            if len(token) == 1 or self.parts[rank]:
                tries.add_word(token.decode("latin-1"), (len(token), rank))
        tries.make_automaton()
        self.matches = tries.iter

    def __reduce__(self):
        return _restore, (self.tokens, self.parts)

    def _last_merge(self, rank: int) -> tuple[int, int] | None:
        """The pair whose merge makes the token; None for a single byte and for
        a token that merging never reaches."""
        token = self.tokens[rank]
        pieces = [token[i:i + 1] for i in range(len(token))]
        while len(pieces) > 2:
            low, at = min((self.ranks.get(a + b, rank), i)
                          for i, (a, b) in enumerate(zip(pieces, pieces[1:])))
            if low >= rank:
                return None
            pieces[at:at + 2] = [pieces[at] + pieces[at + 1]]
        return (self.ranks[pieces[0]], self.ranks[pieces[1]]) if len(pieces) == 2 else None

    def adjoin(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their bytes are encoded together.

        Takes merges back, latest first, and asks at every step whether the
        tokens then at the seam would have merged earlier than what was undone.
        """
        tokens, ranks, parts = self.tokens, self.ranks, self.parts
        before = len(tokens)
        while ranks.get(tokens[left] + tokens[right], before) >= before:
            a, b = parts[left], parts[right]
            if a is None and b is None:
                return True
            if b is None or (a is not None and left > right):
                before, left = left, a[1]
            else:  # at equal rank the seam comes first, being further left
                before, right = right + 1, b[0]
        return False

    def last_tokens(self, data: bytes, known: list[int] | None = None) -> list[int]:
        """Last token of the encoding of each prefix of ``data``.

        ``known`` holds the answers for a shorter prefix, as returned before; an
        edit at byte ``k`` passes the first ``k`` of them.
        """
        last = list(known or ())
        for end, (size, token) in self.matches(data.decode("latin-1")):
            if end < len(last):  # this prefix has its one valid token
                continue
            if end < size or self.apart[last[end - size], token]:
                last.append(token)
        return last

    def encode_piece(self, data: bytes) -> list[int]:
        """Token ids of one piece; a piece that is a token is encoded as itself."""
        if data in self.ranks:
            return [self.ranks[data]]
        last, ids, end = self.last_tokens(data), [], len(data)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def _restore(tokens: list[bytes], parts: list) -> "Vocabulary":
    vocabulary = Vocabulary.__new__(Vocabulary)
    vocabulary.tokens, vocabulary.parts = tokens, parts
    vocabulary.ranks = {token: rank for rank, token in enumerate(tokens)}
    vocabulary.prepare()
    return vocabulary


class Adjoining(dict):
    """Answers of ``Vocabulary.adjoin``, remembered for up to ``limit`` pairs."""

    def __init__(self, vocabulary: Vocabulary, limit: int = 1_000_000):
        super().__init__()
        self.adjoin, self.limit = vocabulary.adjoin, limit

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= self.limit:
            self.clear()
        fits = self[pair] = self.adjoin(*pair)
        return fits


@lru_cache(maxsize=4)
def read_vocabulary(path: str) -> Vocabulary:
    """A rank file: one token in base64 and its rank per line."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    return Vocabulary([base64.b64decode(t) for t, _ in sorted(pairs, key=lambda p: int(p[1]))])


class Encoder(dict):
    """Encodes texts; remembers the ids of up to ``limit`` words with the space
    before them.

    A single space between two other signs always starts a piece, so a text can
    be cut there and each word encoded by itself.
    """

    def __init__(self, vocabulary: Vocabulary, limit: int = 700_000):
        super().__init__()
        self.vocabulary, self.limit = vocabulary, limit
        self.cut = re.compile(r"(?<=\S) (?=\S)").split
        self.pieces = regex.compile(SPLIT).findall

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise UnevenSpace
        ids = self.pack(" " + word)
        if len(word) <= 40:
            if len(self) >= self.limit:
                self.clear()
            self[word] = ids
        return ids

    def pack(self, text: str) -> bytes:
        """Ids of a text by the split pattern alone."""
        pieces = [text] if text[1:].isalpha() and text[0] == " " else self.pieces(text)
        ids = array("I")
        for piece in pieces:
            ids.extend(self.vocabulary.encode_piece(piece.encode("utf-8")))
        return ids.tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text, as little-endian unsigned 32-bit numbers."""
        first, *words = text.split(" ")
        try:
            if words and (not first or first[-1].isspace()):
                raise UnevenSpace
            ids = self.pack(first) + b"".join(map(self.__getitem__, words))
        except UnevenSpace:
            first, *words = self.cut(text)
            last = [self.pack(" " + words.pop())] if words else []
            ids = b"".join([self.pack(first), *map(self.__getitem__, words), *last])
        return np.frombuffer(ids, "<u4")


class UnevenSpace(Exception):
    """White space that is not one space between two words."""


@lru_cache(maxsize=2)
def encoder_for(vocabulary: Vocabulary) -> Encoder:
    """One encoder per process, so that later tasks find its memory filled."""
    return Encoder(vocabulary)


def encode_and_decode(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` for every whole text.

    The first digest covers the ids as little-endian unsigned 32-bit numbers,
    the second the bytes they decode to.  Null and empty texts have no tokens.
    Every row, repeated or without ``doc_id``, is encoded for itself; other
    columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(rank_file))

    def make():
        encoder = encoder_for(vocabulary.value)

        def work(batch):
            sizes, ids_sha, decoded_sha = [], [], []
            for text in texts_of(batch):
                ids = encoder.encode(text)
                sizes.append(len(ids))
                ids_sha.append(hashlib.sha256(ids.tobytes()).hexdigest())
                decoded_sha.append(hashlib.sha256(encoder.vocabulary.decode(ids)).hexdigest())
            return [batch.column("doc_id"), sizes, ids_sha, decoded_sha]

        return work

    return map_rows(docs.select("doc_id", "text"), make,
                    "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
                    pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()),
                               ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]))


def token_lengths(vocabulary: Vocabulary) -> np.ndarray:
    """Bytes of every token, by id."""
    return np.fromiter(map(len, vocabulary.tokens), np.int64, len(vocabulary.tokens))

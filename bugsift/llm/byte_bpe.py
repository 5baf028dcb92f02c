"""Byte-level BPE encoding and decoding by prefix dynamic programming.

For every prefix of a byte string exactly one token can be the last one of the
prefix's BPE encoding. The encoder stores that token for each prefix. The whole
encoding then follows by walking back from the end; an append only computes the
new prefixes, and an edit recomputes prefixes until they agree with the old
ones again.

A token may follow another if their bytes together encode to just
these two tokens; a sequence is the BPE encoding if this holds for every
neighbouring pair.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# How the published vocabulary splits text before merging. White space is the
# Unicode property; the class \s would also hold the separators U+001C to U+001F.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
CACHED_PIECES = 150_000       # distinct pieces whose ids a worker remembers
CACHED_PAIRS = 300_000        # distinct token pairs whose check a worker remembers
CACHED_PIECE_BYTES = 64       # longer pieces are rare and not remembered

ENCODED_TYPE = "n_tokens bigint, ids binary, decoded binary"
DIGEST_TYPE = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"


class PrefixEncoder:
    """Encodes byte strings with a table of token bytes and their ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._tokens = ahocorasick.Automaton()      # bytes as characters U+0000 to U+00FF
        for token, rank in ranks.items():
            self._tokens.add_word(token.decode("latin-1"), (len(token), rank))
        self._tokens.make_automaton()
        self._follows: dict[int, bool] = {}
        self._split: dict[int, tuple[int, int] | tuple[()] | None] = {}

    def merged(self, piece: bytes, until: int = 1) -> list[bytes]:
        """Plain BPE: join the lowest-ranked neighbours, the leftmost first.

        Stops at ``until`` parts. Only used on the bytes of single tokens.
        """
        parts = [piece[i:i + 1] for i in range(len(piece))]
        none = len(self.ranks) + 1
        while len(parts) > until:
            rank, at = min((self.ranks.get(a + b, none), i)
                           for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == none:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens that merge into this one; None for a single byte.

        An empty tuple marks a token that merging never builds.
        """
        if token not in self._split:
            data = self.token_bytes[token]
            halves = self.merged(data, until=2)
            self._split[token] = (None if len(data) == 1 else () if len(halves) > 2
                                  else tuple(self.ranks[h] for h in halves))
        return self._split[token]

    def _may_follow(self, before: int, token: int) -> bool:
        """Whether the joint bytes of two tokens encode to just these two.

        Undoes the merges at the border, latest first. The pair is wrong if the
        two tokens at the border would have merged before the merge just undone.
        """
        left, right, undone = before, token, len(self.ranks) + 1
        while True:
            joint = self.ranks.get(self.token_bytes[left] + self.token_bytes[right])
            if joint is not None and joint < undone:
                return False
            of_left, of_right = self._halves(left), self._halves(right)
            if of_right == ():
                return False
            if not of_left and not of_right:
                return True
            if not of_right or (of_left and left > right):
                left, undone = of_left[1], left
            else:       # at equal rank the border, further left, merges first
                right, undone = of_right[0], right + 1

    def _last_tokens(self, data: bytes, last: list[int]) -> Iterator[int]:
        """Fill ``last`` prefix by prefix from its end on, yielding each new length."""
        first, follows = len(last), self._follows
        base = max(0, first - self.longest)
        for at, (length, token) in self._tokens.iter(data[base:].decode("latin-1")):
            end = base + at + 1
            if end != len(last):        # before the first new prefix, or found already
                continue
            if length == end:
                valid = self._halves(token) != ()
            else:
                pair = last[end - length] << 32 | token
                valid = follows.get(pair)
                if valid is None:
                    if len(follows) >= CACHED_PAIRS:
                        follows.clear()
                    valid = follows[pair] = self._may_follow(last[end - length], token)
            if valid:
                last.append(token)
                yield end

    def extend(self, data: bytes, last: list[int]) -> list[int]:
        """Add the last tokens of all prefixes of data that ``last`` lacks.

        ``last[i]`` belongs to data[:i]; ``last[0]`` is unused. Start with [-1].
        """
        for _ in self._last_tokens(data, last):
            pass
        return last

    def replace(self, data: bytes, last: list[int], start: int, stop: int,
                new: bytes) -> tuple[bytes, list[int]]:
        """Re-encode after data[start:stop] became ``new``.

        Prefixes behind the edit are computed until as many in a row as the
        longest token has bytes agree with the old ones; the rest is copied.
        """
        edited = data[:start] + new + data[stop:]
        shift = len(new) - (stop - start)
        out, same = last[:start + 1], 0
        for end in self._last_tokens(edited, out):
            agrees = end > start + len(new) and last[end - shift] == out[end]
            same = same + 1 if agrees else 0
            if same >= self.longest:
                return edited, out + last[end - shift + 1:]
        return edited, out

    def tokens(self, last: list[int]) -> list[int]:
        """Walk back from the last prefix to the whole encoding."""
        found, end = [], len(last) - 1
        while end > 0:
            found.append(last[end])
            end -= len(self.token_bytes[last[end]])
        return found[::-1]

    def encode(self, piece: bytes) -> list[int]:
        """One piece of split text; a piece that is itself a token stays whole."""
        token = self.ranks.get(piece)
        return [token] if token is not None else self.tokens(self.extend(piece, [-1]))


class TextEncoder:
    """Splits text, encodes each piece on its own and decodes ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.pieces = PrefixEncoder(ranks)
        self._split = regex.compile(pattern).findall
        self._known: dict[str, bytes] = {}

    def _ids(self, piece: str) -> bytes:
        data = piece.encode()
        ids = array("I", self.pieces.encode(data)).tobytes()
        if len(data) <= CACHED_PIECE_BYTES:
            if len(self._known) >= CACHED_PIECES:
                self._known.clear()
            self._known[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers; null is empty."""
        known, fresh = self._known.get, self._ids
        return b"".join([known(p) or fresh(p) for p in self._split(text or "")])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.pieces.token_bytes.__getitem__, array("I", ids)))


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Parse a rank file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, data.splitlines()) if token}


@lru_cache(maxsize=2)
def _text_encoder(rank_file: bytes) -> TextEncoder:
    return TextEncoder(read_ranks(rank_file))


def _rank_file(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def encoded(spark: SparkSession, text: Column | str, rank_path: str | None = None) -> Column:
    """Struct of n_tokens, ids (little-endian 32-bit) and decoded bytes of a text.

    The driver reads the rank file, under a megabyte, and shares it with the
    executors. A null or empty text has no tokens.
    """
    shared = spark.sparkContext.broadcast(_rank_file(rank_path))

    @F.arrow_udf(ENCODED_TYPE)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _text_encoder(shared.value)
        for batch in batches:
            ids = [encoder.encode(text.as_py()) for text in batch]
            yield pa.StructArray.from_arrays(
                [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                 pa.array([encoder.decode(x) for x in ids], pa.binary())],
                ["n_tokens", "ids", "decoded"])

    return encode(text)


def encoding_digest(spark: SparkSession, text: Column | str,
                    rank_path: str | None = None) -> Column:
    """Struct of n_tokens and the SHA-256 of the ids and of the decoded bytes.

    Same encoding as ``encoded``, for audits that need not keep the ids.
    """
    shared = spark.sparkContext.broadcast(_rank_file(rank_path))

    @F.arrow_udf(DIGEST_TYPE)
    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _text_encoder(shared.value)
        for batch in batches:
            counts, ids_sha, decoded_sha = [], [], []
            for text in batch:
                ids = encoder.encode(text.as_py())
                counts.append(len(ids) // 4)
                ids_sha.append(hashlib.sha256(ids).hexdigest())
                decoded_sha.append(hashlib.sha256(encoder.decode(ids)).hexdigest())
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()),
                 pa.array(decoded_sha, pa.string())],
                ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)

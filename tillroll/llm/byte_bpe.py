"""Byte-level BPE: encoding by a lazily determinised transducer, and streaming decoding.

The merges of a vocabulary are compiled into a transducer that reads a piece's bytes and emits
tokens. At any byte the current token may have begun at several places; its state is the longest
part read since that begins a token, which stands for all of these places at once. A transition is
worked out the first time that a text needs it and looked up afterwards. The token that ends at a
byte is the longest one whose border with the token before it holds: two tokens may follow each
other only if merging their bytes by rank leaves the border alone. That makes the tokens of every
prefix unique, so those on which all possible beginnings agree are emitted after a bounded number
of further bytes.

Short pieces run through the transducer side by side, one byte of each at a time, and frequent
words are remembered whole.

Decoding looks up the bytes of the tokens and passes them through an incremental UTF-8 decoder,
which holds back a character whose bytes are spread over several tokens or blocks.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.text import map_texts, read_table

#: The pattern that splits a text before merging, published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Bytes after which the tokens that are certain by then are emitted.
LOOKAHEAD = 4096
#: Pieces up to this many bytes are encoded side by side.
SHORT_PIECE = 256
#: Texts are encoded together until they have this many characters.
GROUP_CHARS = 1 << 21
#: Bounds on what one Python worker remembers.
MEMORY_BITS = 20
MAX_WORDS = 300_000
MAX_WORD_CHARS = 48
DECODE_BLOCK = 1 << 16

_NEVER = float("inf")
_ROOT = 0
_NONE, _UNKNOWN = -1, -2


class _Memory:
    """Results of a function from one integer to another, looked up for whole arrays.

    Every key has one slot, which holds the last key that needed it, so the size is fixed.
    """

    def __init__(self, work_out: Callable[[int], int], bits: int):
        self._work_out, self._shift = work_out, np.uint64(64 - bits)
        self._keys, self._values = np.full(1 << bits, _NONE, np.int64), np.zeros(1 << bits, np.int32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self._shift).view(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys)
        found = self._values[slots]
        missing = np.flatnonzero(self._keys[slots] != keys)
        if len(missing):
            fresh, places = np.unique(keys[missing], return_inverse=True)
            values = np.array([self._work_out(key) for key in fresh.tolist()], np.int32)
            found[missing] = values[places]
            slots, last = np.unique(self._slots(fresh), return_index=True)
            self._keys[slots], self._values[slots] = fresh[last], values[last]
        return found


class Transducer:
    """Encodes pieces of text, which no merge crosses, into token ids."""

    def __init__(self, ranks: dict[bytes, int], memory_bits: int = MEMORY_BITS, lookahead: int = LOOKAHEAD):
        self._ranks, self._lookahead = ranks, lookahead
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._children: dict[int, int] = {}
        self._token_at: dict[int, int] = {}
        self._reached_by = [(_ROOT, 0)]
        for token, rank in ranks.items():
            node = _ROOT
            for byte in token:
                key = node << 8 | byte
                node = self._children.get(key, 0)
                if not node:
                    node = self._children[key] = len(self._reached_by)
                    self._reached_by.append((key >> 8, byte))
            self._token_at[node] = rank
        # The longest part after the first byte that begins a token, for every node of the trie.
        self._suffixes = {_ROOT: _ROOT}
        self._longest = np.full(len(self._reached_by), _UNKNOWN, np.int32)
        self._longest[_ROOT] = _NONE
        self._shorter = np.full(max(self._bytes) + 1, _NONE, np.int32)
        self._sizes = np.zeros(max(self._bytes) + 1, np.int64)
        self._sizes[list(self._bytes)] = [len(token) for token in self._bytes.values()]
        self._edges: dict[tuple[int, bool], list[tuple[bytes, float]]] = {}
        self._steps = _Memory(lambda key: self._step(key >> 8, key & 255), memory_bits)
        self._borders = _Memory(lambda key: self.may_follow(key >> 32, key & 0xFFFFFFFF), memory_bits)

    def _step(self, node: int, byte: int) -> int:
        """The state after one more byte: the longest part read that begins a token."""
        while True:
            target = self._children.get(node << 8 | byte)
            if target is not None or node == _ROOT:
                target = target or _ROOT
                self._ending_at(target)
                return target
            node = self._suffix(node)

    def _suffix(self, node: int) -> int:
        if node not in self._suffixes:
            parent, byte = self._reached_by[node]
            self._suffixes[node] = _ROOT if parent == _ROOT else self._step(self._suffix(parent), byte)
        return self._suffixes[node]

    def _ending_at(self, node: int) -> int:
        """The longest token that ends where ``node`` does; notes the next shorter one of each token."""
        if self._longest[node] == _UNKNOWN:
            shorter, token = self._ending_at(self._suffix(node)), self._token_at.get(node)
            if token is not None:
                self._shorter[token] = shorter
            self._longest[node] = shorter if token is None else token
        return int(self._longest[node])

    def encode_all(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces, which stand one after another in ``data``, and how many each has."""
        starts = np.cumsum(sizes) - sizes
        # ends[i] is the token that ends at byte i if its piece is cut there.
        ends, emitted = np.full(len(data), _NONE, np.int32), np.zeros(len(data), bool)
        for piece in np.flatnonzero(sizes > SHORT_PIECE):
            ids = np.array(self.encode(data[starts[piece] : starts[piece] + sizes[piece]].tobytes()), np.int64)
            places = starts[piece] + np.cumsum(self._sizes[ids]) - 1
            ends[places], emitted[places] = ids, True
        short = np.flatnonzero(sizes <= SHORT_PIECE)
        order = short[np.argsort(-sizes[short], kind="stable")]
        first, left = starts[order], sizes[order]
        state = np.zeros(len(order), np.int64)
        for depth in range(int(left[0]) if len(order) else 0):
            running = int(np.searchsorted(-left, -depth))
            at = first[:running] + depth
            state = self._steps(state[:running] << 8 | data[at]).astype(np.int64)
            ends[at] = self._longest[state]
            open_ = at[self._sizes[ends[at]] <= depth]
            while len(open_):
                token = ends[open_].astype(np.int64)
                before = ends[open_ - self._sizes[token]].astype(np.int64)
                open_, token = (x[self._borders(before << 32 | token) == 0] for x in (open_, token))
                ends[open_] = self._shorter[token]
        at = first + left - 1
        while len(at):
            emitted[at] = True
            left = left - self._sizes[ends[at]]
            at, left = (first + left - 1)[left > 0], left[left > 0] if len(left) else left
            first = at - left + 1
        counted = np.concatenate([[0], np.cumsum(emitted)])
        return ends[emitted].astype("<u4"), counted[starts + sizes] - counted[starts]

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece of any length, holding back only those that are not certain."""
        node, last, out, ends = _ROOT, None, [], []
        for byte in piece:
            node = self._step(node, byte)
            token = self._ending_at(node)
            while True:
                start = len(ends) + 1 - len(self._bytes[token])
                before = ends[start - 1] if start else last
                if before is None or self.may_follow(before, token):
                    break
                token = int(self._shorter[token])
            ends.append(token)
            if len(ends) >= self._lookahead:
                agreed = self._agreed(ends, node)
                out += self._back(ends, agreed)
                last = out[-1] if out else None
                del ends[:agreed]
        return out + self._back(ends, len(ends))

    def _back(self, ends: list[int], end: int) -> list[int]:
        """The tokens up to ``end``, read backwards from the token that ends there."""
        found = []
        while end > 0:
            found.append(ends[end - 1])
            end -= len(self._bytes[found[-1]])
        found.reverse()
        return found

    def _agreed(self, ends: list[int], node: int) -> int:
        """The last place before which all possible beginnings of the current token have the same tokens."""
        places = {len(ends)}
        while node != _ROOT:
            depth, above = 0, node
            while above != _ROOT:
                above, depth = self._reached_by[above][0], depth + 1
            places.add(len(ends) - depth)
            node = self._suffix(node)
        while len(places) > 1:
            latest = max(places)
            places.remove(latest)
            places.add(latest - len(self._bytes[ends[latest - 1]]))
        return places.pop()

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens by rank never joins bytes across their border.

        Follows the token that touches the border on either side from its single byte to the
        whole token, in the order in which merges happen (lowest rank first, then leftmost).
        """
        lefts, rights = self._edge(left, True), self._edge(right, False)
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = lefts[i], rights[j]
            joined = self._ranks.get(a + b, _NEVER)
            if joined < a_until and joined <= b_until and joined != _NEVER:
                return False
            if a_until == b_until == _NEVER:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def _edge(self, token: int, at_end: bool) -> list[tuple[bytes, float]]:
        """Parts that stand at one end of a token while it is merged, each with the rank that ends it."""
        if (token, at_end) not in self._edges:
            parts, found = [bytes([byte]) for byte in self._bytes[token]], []
            while len(parts) > 1:
                rank, at = min((self._ranks.get(a + b, _NEVER), k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
                if at == (len(parts) - 2 if at_end else 0):
                    found.append((parts[-1 if at_end else 0], rank))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self._edges[token, at_end] = [*found, (parts[0], _NEVER)]
        return self._edges[token, at_end]


class ByteBpe:
    """Encoder and decoder for one file of merge ranks."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        # The bytes of all tokens in one array, and where each token lies in it.
        self._token_bytes = np.frombuffer(b"".join(ranks), np.uint8)
        sizes = np.fromiter(map(len, ranks), np.int64, len(ranks))
        self._token_starts, self._token_sizes = np.zeros((2, max(ranks.values()) + 1), np.int64)
        self._token_starts[list(ranks.values())], self._token_sizes[list(ranks.values())] = np.cumsum(sizes) - sizes, sizes
        self._transducer = Transducer(ranks)
        self._pattern = regex.compile(pattern)
        # A space before a visible character always begins a new match, so texts are cut there.
        self._cut = regex.compile(r" (?=\S)")
        self._other_space = regex.compile(r" (?:\s|$)")
        # Ids, as little-endian 32-bit integers, of words with the space before them.
        self._words: dict[str, bytes] = {}

    def _encode_parts(self, firsts: list[str], words: list[str]) -> list[bytes]:
        """Ids of beginnings of texts, and then of words, each of which has a space before it."""
        parts = firsts + [" " + word for word in words]
        matches = [match for first in firsts for match in self._pattern.findall(first)]
        matches += self._pattern.findall("".join(parts[len(firsts) :]))
        sizes = np.fromiter((len(match.encode()) for match in matches), np.int64, len(matches))
        ids, counts = self._transducer.encode_all(np.frombuffer("".join(parts).encode(), np.uint8), sizes)
        # A part ends where a match does.
        match_ends = np.cumsum(np.fromiter(map(len, matches), np.int64, len(matches)))
        last = np.searchsorted(match_ends, np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts))), "right")
        bounds = (4 * np.concatenate([[0], np.cumsum(counts)])[last]).tolist()
        data = ids.tobytes()
        return [data[start:end] for start, end in zip([0, *bounds], bounds, strict=False)]

    def encode_group(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts, without special tokens, as little-endian 32-bit integers."""
        split = [text.split(" ") if self._other_space.search(text) is None else self._cut.split(text) for text in texts]
        wanted = set().union(*(pieces[1:] for pieces in split))
        fresh = wanted.difference(self._words)
        if len(self._words) + len(fresh) > MAX_WORDS:
            self._words.clear()
            fresh = wanted
        fresh = list(fresh)
        encoded = self._encode_parts([pieces[0] for pieces in split], fresh)
        firsts = encoded[: len(split)]
        self._words.update(zip(fresh, encoded[len(split) :], strict=True))
        found = [first + b"".join(map(self._words.__getitem__, pieces[1:])) for first, pieces in zip(firsts, split, strict=True)]
        for word in fresh:
            if len(word) > MAX_WORD_CHARS:
                del self._words[word]
        return found

    def encode_texts(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Token ids of every text, in order."""
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= GROUP_CHARS:
                yield from (np.frombuffer(ids, "<u4") for ids in self.encode_group(group))
                group, size = [], 0
        yield from (np.frombuffer(ids, "<u4") for ids in self.encode_group(group))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of one whole text."""
        return next(self.encode_texts([text]))

    def decode_bytes(self, ids: Sequence[int]) -> bytes:
        ids = np.asarray(ids, np.int64)
        sizes = self._token_sizes[ids]
        shifts = self._token_starts[ids] - np.cumsum(sizes) + sizes
        return self._token_bytes[np.repeat(shifts, sizes) + np.arange(sizes.sum())].tobytes()

    def decode(self, blocks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Text of a stream of token ids; bytes that are no UTF-8 become U+FFFD."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for block in blocks:
            yield decoder.decode(self.decode_bytes(block))
        yield decoder.decode(b"", final=True)


@lru_cache(maxsize=2)
def _compiled(rank_lines: bytes) -> ByteBpe:
    return ByteBpe(rank_lines)


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """``(doc_id, n_tokens, ids, decoded_sha256)`` of every row; ``ids`` are little-endian 32-bit integers.

    ``decoded_sha256`` is the SHA-256 of the text decoded again from ``ids``. A NULL text counts as
    empty and has no tokens. Rows with equal or NULL ``doc_id`` are encoded one by one, other
    columns are left out. The rank file is read once, where the job is started.
    """
    with open(rank_file, "rb") as lines:
        ranks = docs.sparkSession.sparkContext.broadcast(lines.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _compiled(ranks.value)
        for batch in batches:
            encoded, hashes = [], []
            for ids in bpe.encode_texts(text.as_py() or "" for text in batch.column("text")):
                digest = hashlib.sha256()
                for part in bpe.decode(ids[at : at + DECODE_BLOCK] for at in range(0, len(ids), DECODE_BLOCK)):
                    digest.update(part.encode())
                encoded.append(ids.tobytes())
                hashes.append(digest.hexdigest())
            sizes = pa.array([len(ids) // 4 for ids in encoded], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), sizes, pa.array(encoded, pa.binary()), pa.array(hashes, pa.string())],
                ["doc_id", "n_tokens", "ids", "decoded_sha256"],
            )

    schema = "doc_id long, n_tokens long, ids binary, decoded_sha256 string"
    return map_texts(docs.selectExpr("cast(doc_id as long) doc_id", "text"), encode, schema)


def run_byte_bpe(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and hashes of the ids and of the decoded text, for every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    encoded = encode_texts(read_table(spark, source_dir, "documents"), os.path.join(folder, RANK_FILE))
    return encoded.selectExpr("doc_id", "n_tokens", "sha2(ids, 256) ids_sha256", "decoded_sha256")

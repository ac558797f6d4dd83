"""Finds phrases of two to four words that occur together far more often than apart, per language.

Only phrases whose parts are all frequent can be frequent, so phrases grow word by word. A phrase
is the pair of two frequent phrases one word shorter that overlap: its beginning and its end. These
units are numbered by frequency, and pairs of numbers are counted in square tiles of a table:
tasks count a tile that is well filled with ``numpy.bincount`` and list only the occurring pairs of
the others. The counts of all tasks are then added up, all of a tile in one place. Frequent pairs are
numbered anew and are the units of the next length.

The numbering covers the ``NUMBERED`` most frequent units, so its size is bounded. Pairs with a
rarer unit are counted in the same way by 64-bit hashes instead of numbers. A bit map of fixed size
tells most of these units from infrequent ones; what it lets through by mistake is counted too and
then turns out to be infrequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.text import map_texts, mix, read_table, utf8_rows, words
from tillroll.session import shared_root

LONGEST = 4
#: A phrase has to occur this often.
MIN_COUNT = 30
#: A phrase is left out if a longer one accounts for this share of its occurrences.
CONTAINED_PERCENT = 80
#: Phrases reported per language.
REPORTED = 2000

NUMBERED = 1 << 17
#: Width of a tile, in bits of a number.
TILE_BITS = 10
#: A tile is counted densely once it gets one pair for this many cells.
CELLS_PER_PAIR = 16
#: Pairs that a task counts at once.
PAIRS_AT_ONCE = 1 << 21
#: All other counts go into this many lists, and as many again for pairs counted by hash.
LISTS = 1024
#: Tiles of the first few stripes get most pairs; they are added up for this many tasks at a time.
BUSY_STRIPES = 8
TASKS_AT_ONCE = 64
MAP_BITS = 26

_TILE_CELLS = 1 << 2 * TILE_BITS
_STRIPES = NUMBERED >> TILE_BITS
_BUSY = BUSY_STRIPES * BUSY_STRIPES

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PIECE_ENDS = np.arange(256, dtype=np.uint8)
_PIECE_ENDS[list(b".,;:!?\x0a\x0b\x0c\x0d")] = 0x0A

#: Result of ``run_phrases`` in DuckDB SQL.
PHRASES_SQL = r"""
with pieces as (
    select coalesce(lang, 'und') lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) piece
    from documents
), worded as (
    select lang, regexp_extract_all(piece, '[^\x20\x09]+') w from pieces
), places as (
    select lang, w, unnest(range(1, len(w) + 1)) i from worded
), spans as (
    select lang, w, i, unnest([1, 2, 3, 4]) k from places
), counted as (
    select lang, k, array_to_string(w[i:i + k - 1], ' ') phrase, count(*) a from spans where i + k - 1 <= len(w) group by all
), candidates as (
    select lang, k, phrase, string_split(phrase, ' ') w, a from counted where k > 1 and a >= 30
), cuts as (
    select lang, k, phrase, w, a, unnest(range(1, k)) c from candidates
), scored as (
    select cuts.lang, cuts.phrase, cuts.a,
           min({'score': (2000000::hugeint * cuts.a) // (f.a + g.a), 'c': c, 'l': f.a, 'r': g.a}) s
    from cuts join counted f on f.lang = cuts.lang and f.phrase = array_to_string(cuts.w[:c], ' ')
              join counted g on g.lang = cuts.lang and g.phrase = array_to_string(cuts.w[c + 1:], ' ')
    group by all
), contained as (
    select distinct p.lang, p.phrase from candidates p join candidates q
    on p.lang = q.lang and q.k > p.k and contains(' ' || q.phrase || ' ', ' ' || p.phrase || ' ') and 100 * q.a >= 80 * p.a
), ranked as (
    select lang, row_number() over (partition by lang order by s.score desc, a desc, phrase) rank, phrase, a, s.l l, s.r r, s.score::bigint score
    from scored anti join contained using (lang, phrase)
)
select lang, rank, phrase, a, l, r, (select sum(a)::bigint from counted where k = 1 and counted.lang = ranked.lang) n, score
from ranked where rank <= 2000
"""


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Code of the phrase that begins with ``left`` and ends with ``right``."""
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


def _word_codes(data: np.ndarray, lang: str) -> tuple[np.ndarray, np.ndarray]:
    """Code of every word, and the number of the piece in which it stands."""
    data = _PIECE_ENDS[data]
    starts, _, hashes = words(data, fold_case=True)
    return mix(hashes ^ np.uint64(xxhash.xxh3_64_intdigest(lang))), np.searchsorted(np.flatnonzero(data == 0x0A), starts)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different keys in ascending order, their counts added up, and one place of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[firsts], np.add.reduceat(counts[order], firsts) if len(keys) else counts, order[firsts]


class Numbering:
    """Numbers of the most frequent units, by frequency, and a bit map of the other frequent ones."""

    def __init__(self, units: DataFrame, numbered: int):
        order = [F.col("n").desc(), F.col("code")]
        first = units.select("code", "n").orderBy(*order).limit(numbered).toArrow()
        self.codes = first.column("code").to_numpy().view(np.uint64)
        self._order = np.argsort(self.codes)
        self._sorted = self.codes[self._order]
        self._map = None
        if len(self.codes) == numbered:
            last_code, last_n = first.column("code")[-1].as_py(), first.column("n")[-1].as_py()
            rest = units.where((F.col("n") < last_n) | ((F.col("n") == last_n) & (F.col("code") > last_code)))
            rest = rest.select(F.pmod("code", F.lit(1 << MAP_BITS)).alias("bit"))
            bits = rest.groupBy(F.expr("bit div 64").alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits")).toArrow()
            self._map = np.zeros(1 << MAP_BITS - 6, np.uint64)
            self._map[bits.column("at").to_numpy()] = bits.column("bits").to_numpy().view(np.uint64)

    def find(self, codes: np.ndarray) -> np.ndarray:
        """Number of every code; -1 for other units that may be frequent, -2 for infrequent ones."""
        found = np.full(len(codes), -2)
        if len(self._sorted):
            at = np.minimum(np.searchsorted(self._sorted, codes), len(self._sorted) - 1)
            found = np.where(self._sorted[at] == codes, self._order[at], found)
        if self._map is not None:
            bit = codes & np.uint64((1 << MAP_BITS) - 1)
            marked = self._map[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)
            found[(found < 0) & (marked > 0)] = -1
        return found


def _pairs_of_numbers(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different pairs of numbers with their counts; a pair is its tile, followed by its cell in the last bits."""
    tile = (left >> TILE_BITS) * _STRIPES + (right >> TILE_BITS)
    cell = (left & (1 << TILE_BITS) - 1) << TILE_BITS | right & (1 << TILE_BITS) - 1
    filled = np.bincount(tile, minlength=1) * CELLS_PER_PAIR >= _TILE_CELLS
    sparse = ~filled[tile]
    found = [np.unique(tile[sparse] << 2 * TILE_BITS | cell[sparse], return_counts=True)]
    for dense in np.flatnonzero(filled):
        counts = np.bincount(cell[tile == dense])
        cells = np.flatnonzero(counts)
        found.append((dense << 2 * TILE_BITS | cells, counts[cells]))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _list_of(tile: np.ndarray) -> np.ndarray:
    """The list in which a tile is added up. Each of the busy tiles has one of its own."""
    row, column = tile // _STRIPES, tile % _STRIPES
    busy = (row < BUSY_STRIPES) & (column < BUSY_STRIPES)
    return np.where(busy, row * BUSY_STRIPES + column, _BUSY + (tile * 0x9E3779B1 >> 16) % LISTS)


def _blocks(codes: np.ndarray, linked: np.ndarray, numbering: Numbering) -> Iterator[tuple]:
    """``(list, keys, counts, ends)`` of all pairs of neighbours that are ``linked`` and may be frequent.

    Keys are pairs of numbers, or codes of pairs that hold a unit without a number; ``ends`` then
    holds the codes of both units.
    """
    number = numbering.find(codes)
    at = np.flatnonzero(linked[:-1] & (number[:-1] > -2) & (number[1:] > -2))
    known = (number[at] >= 0) & (number[at + 1] >= 0)
    pairs, counts = _pairs_of_numbers(number[at[known]], number[at[known] + 1])
    for where, keys, sums in _split(_list_of(pairs >> 2 * TILE_BITS), pairs, counts):
        yield where, keys, sums, None
    at = at[~known]
    pairs, places, counts = np.unique(joined(codes[at], codes[at + 1]), return_index=True, return_counts=True)
    ends = np.stack([codes[at[places]], codes[at[places] + 1]], axis=1)
    yield from _split(_BUSY + LISTS + (pairs % np.uint64(LISTS)).astype(np.int64), pairs.view(np.int64), counts, ends)


def _split(lists: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """The rows of ``columns`` that belong to each list."""
    order = np.argsort(lists.astype(np.int16), kind="stable")
    lists, columns = lists[order], [column[order] for column in columns]
    bounds = [*np.flatnonzero(np.diff(lists, prepend=-1)), len(lists)]
    for start, end in zip(bounds, bounds[1:]):
        yield int(lists[start]), *[column[start:end] for column in columns]


def _count(docs: DataFrame, size: int, numbering) -> DataFrame:
    """One row per block of every task: its list and group of tasks, and its arrays as bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, linked, held = [], [], 0
        for batch in batches:
            for data, lang in zip(utf8_rows(batch.column("text")), batch.column("lang").to_pylist(), strict=True):
                found, piece = _word_codes(data, lang)
                for _ in range(size - 1):
                    found = joined(found[:-1], found[1:])
                if len(found) > 1:
                    codes.append(found)
                    linked.append(np.append(piece[size:] == piece[:-size], False))
                    held += len(found)
                if held >= PAIRS_AT_ONCE:
                    yield rows(codes, linked)
                    codes, linked, held = [], [], 0
        if codes:
            yield rows(codes, linked)

    def rows(codes: list[np.ndarray], linked: list[np.ndarray]) -> pa.RecordBatch:
        group = TaskContext.get().partitionId() // TASKS_AT_ONCE
        columns: list[list] = [[] for _ in names]
        for where, keys, counts, ends in _blocks(np.concatenate(codes), np.concatenate(linked), numbering.value):
            block = (where, group if where < _BUSY else 0, keys.tobytes(), counts.astype(np.uint32).tobytes(), ends if ends is None else ends.tobytes())
            for column, value in zip(columns, block, strict=True):
                column.append(value)
        kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)], names)

    names = ["list", "tasks", "keys", "counts", "ends"]
    return map_texts(docs, count, "list int, tasks int, keys binary, counts binary, ends binary")


def _add_up(blocks: DataFrame, numbering, min_count: int, several: bool) -> DataFrame:
    """``(left, right, code, n)`` of the pairs in ``blocks``, which come in order of list and group of tasks.

    Infrequent pairs are left out, unless other groups of tasks may have counted them too.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, held, waiting = None, [], 0
        for batch in batches:
            for where, tasks, keys, counts, ends in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                if (where, tasks) != here:
                    yield from finish(here, held)
                    here, held, waiting = (where, tasks), [], 0
                keys, counts = np.frombuffer(keys, np.int64), np.frombuffer(counts, np.uint32).astype(np.int64)
                held.append((keys, counts, ends and np.frombuffer(ends, np.uint64).reshape(-1, 2)))
                waiting += len(keys)
                if waiting > max(_TILE_CELLS, len(held[0][0])):
                    held, waiting = [total(held)], 0
        yield from finish(here, held)

    def total(held: list[tuple]) -> tuple:
        keys, counts, places = _summed(np.concatenate([part[0] for part in held]), np.concatenate([part[1] for part in held]))
        return keys, counts, None if held[0][2] is None else np.concatenate([part[2] for part in held])[places]

    def finish(here: tuple[int, int] | None, held: list[tuple]) -> Iterator[pa.RecordBatch]:
        if here is None:
            return
        keys, counts, ends = total(held)
        kept = slice(None) if several and here[0] < _BUSY else counts >= min_count
        keys, counts = keys[kept], counts[kept]
        if ends is None:
            codes, tile, side = numbering.value.codes, keys >> 2 * TILE_BITS, (1 << TILE_BITS) - 1
            left = codes[(tile // _STRIPES << TILE_BITS) + (keys >> TILE_BITS & side)]
            right = codes[(tile % _STRIPES << TILE_BITS) + (keys & side)]
        else:
            left, right = ends[kept].T
        columns = [left, right, joined(left, right), counts]
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(column).view(np.int64)) for column in columns], names)

    names = ["left", "right", "code", "n"]
    return map_texts(blocks, add_up, "left long, right long, code long, n long")


def _longer(docs: DataFrame, size: int, units: DataFrame, min_count: int, numbered: int) -> DataFrame:
    """Frequent phrases of ``size + 1`` words, from the frequent ``units`` (lang, phrase, code, n) of ``size``."""
    numbering = docs.sparkSession.sparkContext.broadcast(Numbering(units, numbered))
    blocks = _count(docs, size, numbering).repartition("list", "tasks").sortWithinPartitions("list", "tasks")
    pairs = _add_up(blocks, numbering, min_count, docs.rdd.getNumPartitions() > TASKS_AT_ONCE)
    pairs = pairs.groupBy("left", "right", "code").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    left = units.select("lang", F.col("phrase").alias("first"), F.col("code").alias("left"))
    right = units.select(F.col("phrase").alias("last"), F.col("code").alias("right"))
    phrase = F.concat_ws(" ", "first", F.substring_index("last", " ", -1))
    return pairs.join(left, "left").join(right, "right").select("lang", phrase.alias("phrase"), "code", "n").checkpoint()


def _coded(counted: DataFrame) -> DataFrame:
    """``counted`` (lang, phrase, n), whose phrases are single words, with their codes."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            codes = [_word_codes(data, lang)[0] for data, lang in zip(utf8_rows(batch.column("phrase")), langs, strict=True)]
            codes = np.concatenate([np.empty(0, np.uint64), *codes]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("phrase"), pa.array(codes), batch.column("n")], names)

    names = ["lang", "phrase", "code", "n"]
    return map_texts(counted.select("lang", "phrase", "n"), code, "lang string, phrase string, code long, n long")


def _scored(phrases: DataFrame) -> DataFrame:
    """Phrases of several words with their weakest cut: its score and the counts ``l`` and ``r`` of both parts."""
    size = F.size(F.split("phrase", " "))
    cuts = phrases.where(size > 1).withColumn("size", size).withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", F.col("n").alias("a"), "cut",
                       F.expr("substring_index(phrase, ' ', cut)").alias("first"), F.expr("substring_index(phrase, ' ', cut - size)").alias("rest"))
    first = phrases.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rest = phrases.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    score = F.expr("cast(2000000 as decimal(7)) * cast(a as decimal(19)) div cast(l + r as decimal(19))")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    return cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).groupBy("lang", "phrase", "a").agg(weakest)


def _most_in_longer(phrases: DataFrame) -> DataFrame:
    """``(lang, phrase, longer)``: the count of the most frequent longer phrase that holds the phrase."""
    split = phrases.select("lang", F.split("phrase", " ").alias("w"), "n")
    parts = " ".join(
        f"when {size} then array({', '.join(f'slice(w, {at}, {k})' for k in range(2, size) for at in range(1, size - k + 2))})"
        for size in range(3, LONGEST + 1)
    )
    parts = split.where(F.size("w") > 2).select("lang", "n", F.explode(F.expr(f"case size(w) {parts} end")).alias("part"))
    return parts.groupBy("lang", F.array_join("part", " ").alias("phrase")).agg(F.max("n").alias("longer"))


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, numbered: int = NUMBERED) -> tuple[DataFrame, DataFrame]:
    """Frequent words and phrases ``(lang, phrase, code, n)``, and the number of words ``(lang, n)`` per language.

    Words are lower-cased in A-Z, and phrases don't cross ``.,;:!?`` or line ends. A NULL ``lang``
    counts as ``und``, a NULL text as empty; repeated rows count each. ``docs`` may have other columns.
    """
    shared_root(docs.sparkSession)
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    found = docs.select("lang", F.explode(F.split(F.translate("text", _UPPER, _LOWER), r"[.,;:!?\x0A-\x0D\x20\x09]+")).alias("phrase"))
    counted = found.where("phrase != ''").groupBy("lang", "phrase").agg(F.count("*").alias("n")).checkpoint()
    levels = [_coded(counted.where(F.col("n") >= min_count)).checkpoint()]
    for size in range(1, LONGEST):
        levels.append(_longer(docs, size, levels[-1], min_count, numbered))
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.unionByName(level)
    return phrases, counted.groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, reported: int = REPORTED, numbered: int = NUMBERED) -> DataFrame:
    """The ``reported`` strongest phrases of every language: lang, rank, phrase, a, l, r, n, score.

    A phrase found ``a`` times is cut into two parts, found ``l`` and ``r`` times in all; the score is
    2,000,000 * a / (l + r), rounded down, at the cut where it is lowest (of equal ones the first).
    ``n`` is the number of words of the language. Phrases that mostly stand in a longer one are left
    out. Equal scores are ranked by ``a``, then by phrase. See ``frequent_phrases`` for odd rows.
    """
    phrases, totals = frequent_phrases(docs, min_count, numbered)
    scored = _scored(phrases).join(_most_in_longer(phrases), ["lang", "phrase"], "left")
    scored = scored.where(f"longer is null or 100 * longer < {CONTAINED_PERCENT} * a").select("lang", "phrase", "a", "weakest.*")
    place = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    best = scored.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= reported)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strongest phrases of every language over all documents."""
    return collocations(read_table(spark, source_dir, "documents"))

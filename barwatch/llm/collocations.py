"""Phrases whose words stand together more often than apart, per language.

Texts are split into pieces at punctuation and line ends, and pieces into words at blanks and
tabs; A-Z count as a-z. A phrase of two to four words can only be frequent if all its parts
are. So the search goes from words to pairs to longer phrases, and each step looks only where
the parts found before stand side by side:

1. Words are counted, and texts are stored as numbers of frequent words, without the rest.
2. Neighbouring words are counted. Where the pairs of three or four words in a row may all be
   frequent, these words are dealt out by the first three.
3. A task then has every occurrence of its phrases. Sums of hashes leave those that may be
   frequent; these make a trie, which all occurrences walk down, and the states are counted.

Phrases stay distributed: each task has the trie of its share, and joins find the counts of a
phrase's parts. Driver and workers hold 8 bytes for each frequent word, and filters of fixed
size. Null texts are empty; a null language is ``und``. Equal rows all count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwatch.functions.ranking import top_per_group
from barwatch.llm.filters import filter_of, passing
from barwatch.llm.tries import trie_of
from barwatch.llm.words import Words, codes_of, mix, slices, text_bytes, words_of
from barwatch.storage import ensure_checkpoint_dir

LONGEST = 4
UNKNOWN_LANGUAGE = "und"
_BYTES = np.arange(256)
_ENDS_PIECE = np.isin(_BYTES, list(b".,;:!?\n\v\f\r"))
_CODES = codes_of(~_ENDS_PIECE & ~np.isin(_BYTES, list(b" \t")))
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Pairs or longer runs that a task gathers before it hands them on.
GATHERED = 1 << 22
#: Parts, as a power of two, that runs of words are dealt into.
PART_BITS = 8
#: Sums of hashes, as a power of two, that tell a task which phrases may be frequent.
SUM_BITS = 21


def _keys(hashes: np.ndarray, langs: list[str], owner: np.ndarray) -> np.ndarray:
    """A number for each word within its language."""
    known = {lang: xxhash.xxh3_64_intdigest(lang) for lang in set(langs)}
    return mix(hashes ^ np.array([known[lang] for lang in langs], np.uint64)[owner])


def _texts(docs: DataFrame) -> DataFrame:
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    return docs.select("text", lang.alias("lang")).filter(F.col("text") != "")


def _frequent_words(texts: DataFrame, least: int) -> DataFrame:
    """(``lang``, ``word``, ``times``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = words_of(batch.column(0), _CODES)
            langs = batch.column(1).to_pylist()
            keys = _keys(words.hashes, langs, words.owner())
            _, first, times = np.unique(keys, return_index=True, return_counts=True)
            spelled = _spelled(text_bytes(batch.column(0))[0], words, first)
            spoken = batch.column(1).take(pa.array(words.owner()[first]))
            yield pa.RecordBatch.from_arrays([spoken, spelled, pa.array(times)], ["lang", "word", "times"])

    counted = texts.mapInArrow(count, "lang string, word string, times long").groupBy("lang", "word")
    return counted.agg(F.sum("times").alias("times")).filter(F.col("times") >= least).checkpoint()


def _keys_in(batch: pa.RecordBatch) -> np.ndarray:
    """The keys of a batch of ``_frequent_words``."""
    return _keys(words_of(batch.column(1), _CODES).hashes, batch.column(0).to_pylist(), np.arange(len(batch)))


def _sorted_keys(words: DataFrame) -> Broadcast:
    """The keys of all frequent words; a word's number is its place among them, from 1."""

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_keys_in(batch).view(np.int64))], ["key"])

    found = words.mapInArrow(key, "key long").toArrow()["key"].to_numpy()
    return words.sparkSession.sparkContext.broadcast(np.sort(found.view(np.uint64)))


def _with_numbers(words: DataFrame, keys: Broadcast) -> DataFrame:
    """Frequent words with their ``number``."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.searchsorted(keys.value, _keys_in(batch)) + 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at.astype(np.int32))], [*batch.schema.names, "number"])

    return words.mapInArrow(number, "lang string, word string, times long, number int")


def _spelled(data: np.ndarray, words: Words, chosen: np.ndarray) -> pa.Array:
    """The chosen words as text, with A-Z in lower case."""
    starts = words.starts[chosen]
    sizes = words.ends[chosen] - starts
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    letters = _LOWER[data[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)]]
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(letters)]
    return pa.Array.from_buffers(pa.string(), len(chosen), buffers)


def _numbered(texts: DataFrame, known: Broadcast) -> DataFrame:
    """Per language and part of the texts, how many ``words`` it has, and packed ``runs`` of some ``numbers``.

    A run is two or more frequent words in a row within a piece, as their numbers; a 0 follows.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = known.value
        for batch in slices(batches):
            words = words_of(batch.column(0), _CODES)
            owner, langs = words.owner(), batch.column(1).to_pylist()
            total = np.bincount(owner, minlength=len(langs))
            if len(keys) and len(owner):
                found = _keys(words.hashes, langs, owner)
                at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
                numbers = np.where(keys[at] == found, at + 1, 0)
                # The number of piece ends before a word tells its piece, and so does its text.
                piece = np.cumsum(_ENDS_PIECE[text_bytes(batch.column(0))[0]])[words.starts] + owner
                opens = np.diff(piece, prepend=piece[0]) > 0
                runs = np.zeros(len(numbers) + np.count_nonzero(opens), np.int32)
                runs[np.arange(len(numbers)) + np.cumsum(opens)] = numbers
            else:
                runs = np.zeros(0, np.int32)
            pairs = np.zeros(len(runs) + 1, bool)
            pairs[1:-1] = (runs[1:] > 0) & (runs[:-1] > 0) if len(runs) else pairs[1:-1]
            inside = pairs[1:] | pairs[:-1]
            closes = np.append(False, inside[:-1]) & ~inside
            kept = np.where(inside, runs, 0)[inside | closes].astype(np.int32)
            spoken, which = np.unique(np.array(langs, object).astype(str), return_inverse=True)
            words_by_lang = np.bincount(which, total, len(spoken)).astype(np.int64)
            # The numbers tell the languages apart, so the runs need not be split by them.
            whole = np.append(kept, np.int32(0))
            packed = [pa.compress(whole.tobytes(), "zstd", asbytes=True)] + [None] * (len(spoken) - 1)
            numbers = [len(whole)] + [0] * (len(spoken) - 1)
            columns = [pa.array(spoken.tolist()), pa.array(words_by_lang), pa.array(numbers), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "words", "numbers", "runs"])

    return texts.mapInArrow(number, "lang string, words long, numbers long, runs binary").checkpoint(eager=True)


def _runs(numbered: DataFrame) -> DataFrame:
    return numbered.filter("numbers > 1").select("numbers", "runs")


def _unpacked(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The runs of a batch of ``_runs``."""
    for row in batch.to_pylist():
        yield np.frombuffer(pa.decompress(row["runs"], row["numbers"] * 4, "zstd", asbytes=True), np.int32)


def _pairs(runs: np.ndarray) -> np.ndarray:
    """Neighbouring words, packed into one number; 0 where a run ends."""
    one, two = runs[:-1].astype(np.int64), runs[1:]
    return np.where((one > 0) & (two > 0), (one << 32) | two, 0)


def _frequent_pairs(numbered: DataFrame, least: int) -> DataFrame:
    """(``pair``, ``times``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = [np.zeros(0, np.int64)]

        def summed() -> pa.RecordBatch:
            pairs, times = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(times)], ["pair", "times"])

        for batch in batches:
            for runs in _unpacked(batch):
                pairs = _pairs(runs)
                waiting.append(pairs[pairs > 0])
                if sum(map(len, waiting)) > GATHERED:
                    yield summed()
                    waiting = [np.zeros(0, np.int64)]
        yield summed()

    counted = _runs(numbered).mapInArrow(count, "pair long, times long").groupBy("pair")
    return counted.agg(F.sum("times").alias("times")).filter(F.col("times") >= least).checkpoint()


def _filter_of_pairs(pairs: DataFrame) -> Broadcast:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = mix(batch.column(0).to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64))], ["value"])

    return filter_of(pairs.select("pair").mapInArrow(hashed, "value long"))


def _hashes(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first three and of all four words of each window, a column of ``windows``."""
    one, two, three, four = windows.astype(np.uint64)
    threes = mix(mix((one << np.uint64(32)) | two) + three)
    return threes, mix(threes + four)


def _windows(numbered: DataFrame, pairs: Broadcast) -> DataFrame:
    """Each three or four words in a row whose pairs may all be frequent, packed by ``part``.

    A window begins at every such place; its fourth word is 0 if it has three. All windows
    with the same first three words have the same part.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = [np.zeros((LONGEST, 0), np.int32)]

        def dealt() -> pa.RecordBatch:
            windows = np.concatenate(waiting, axis=1)
            hashes = _hashes(windows)[0]
            order = np.argsort(hashes)  # equal ones side by side pack well
            windows, part = windows[:, order], (hashes[order] >> np.uint64(64 - PART_BITS)).astype(np.int32)
            parts, begins = np.unique(part, return_index=True)
            bounds = np.append(begins, len(part))
            packed = [
                pa.compress(windows[:, a:b].tobytes(), "zstd", asbytes=True)
                for a, b in zip(bounds[:-1], bounds[1:], strict=True)
            ]
            columns = [pa.array(parts), pa.array(np.diff(bounds)), pa.array(packed, pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["part", "size", "windows"])

        for batch in batches:
            for runs in _unpacked(batch):
                found = _pairs(runs)
                met = np.append((found > 0) & passing(mix(found.view(np.uint64)), pairs), [False, False])
                at = np.flatnonzero(met[:-1] & met[1:])
                fourth = np.where(met[at + 2], runs[np.minimum(at + 3, len(runs) - 1)], 0)
                waiting.append(np.stack([runs[at], runs[at + 1], runs[at + 2], fourth]))
                if sum(w.shape[1] for w in waiting) > GATHERED:
                    yield dealt()
                    waiting = waiting[:1]
        yield dealt()

    return _runs(numbered).mapInArrow(deal, "part int, size long, windows binary")


def _suspects(windows: np.ndarray, sums: np.ndarray, least: int) -> np.ndarray:
    """The distinct beginnings of two words or more, one a row, whose sums reach ``least``."""
    threes, fours = _hashes(windows)
    often = sums[threes >> np.uint64(64 - PART_BITS - SUM_BITS) & np.uint64(len(sums) - 1)] >= least
    both = often & (windows[3] > 0) & (sums[fours >> np.uint64(64 - SUM_BITS)] >= least)
    three = np.flatnonzero(often)[np.unique(threes[often], return_index=True)[1]]
    four = np.flatnonzero(both)[np.unique(fours[both], return_index=True)[1]]
    rows = [windows.T[three], windows.T[four]]
    rows[0][:, 3] = 0
    return np.concatenate(rows)


def _longer_phrases(windows: DataFrame, known: Broadcast, least: int) -> DataFrame:
    """(``words``, ``times``) of the frequent phrases of three and four words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = [row for batch in batches for row in batch.select(["size", "windows"]).to_pylist()]

        def unpacked() -> Iterator[np.ndarray]:
            for row in packed:
                size = row["size"] * LONGEST * 4
                yield np.frombuffer(pa.decompress(row["windows"], size, "zstd", asbytes=True), np.int32).reshape(LONGEST, -1)

        sums = np.zeros(1 << SUM_BITS, np.int64)
        for some in unpacked():
            threes, fours = _hashes(some)
            # A part's hashes begin alike, so the bits behind those tell its phrases apart.
            np.add.at(sums, threes >> np.uint64(64 - PART_BITS - SUM_BITS) & np.uint64(len(sums) - 1), 1)
            np.add.at(sums, fours[some[3] > 0] >> np.uint64(64 - SUM_BITS), 1)
        found = [_suspects(some, sums, least) for some in unpacked()]
        if not sum(map(len, found)):
            return
        longer = np.concatenate(found)
        _, first = np.unique(_hashes(longer.T)[1], return_index=True)
        longer = longer[first]
        pairs = np.unique((longer[:, 0].astype(np.int64) << 32) | longer[:, 1])
        pairs = np.column_stack([pairs >> 32, pairs & 0xFFFFFFFF, np.zeros((len(pairs), LONGEST - 2), np.int64)])
        trie = trie_of(np.vstack([pairs, longer]), len(known.value))
        reached = np.zeros(len(trie.first), np.int64)
        for some in unpacked():
            state = trie.step(some[0], some[1])
            for following in some[2:]:
                state = trie.step(state, following)
                np.add.at(reached, state, 1)
        times = reached[trie.walk(longer)]
        longer, times = longer[times >= least], times[times >= least]
        bounds = np.append(0, np.cumsum((longer > 0).sum(axis=1))).astype(np.int32)
        words = pa.ListArray.from_arrays(bounds, longer[longer > 0].astype(np.int32))
        yield pa.RecordBatch.from_arrays([words, pa.array(times)], ["words", "times"])

    return windows.repartition("part").mapInArrow(count, "words array<int>, times long").checkpoint()


def _scored(words: DataFrame, phrases: DataFrame, scale: int, covered: int) -> DataFrame:
    """Count, best cut and score of every phrase that no longer one stands for.

    A cut into two parts scores ``scale`` times the phrase's count over the sum of theirs, rounded
    down; the worst cut counts. A phrase goes if a longer one around it has ``covered`` percent of
    its count or more.
    """
    counts = words.select(F.array("number").alias("words"), "times").union(phrases)
    cuts = phrases.select(F.col("words"), F.col("times").alias("a"), F.explode(F.expr("sequence(1, size(words) - 1)")).alias("cut"))
    parts = cuts.select("*", F.expr("slice(words, 1, cut)").alias("head"), F.expr("slice(words, cut + 1, size(words))").alias("tail"))
    both = parts.join(counts.toDF("head", "l"), "head").join(counts.toDF("tail", "r"), "tail")
    # Decimals, since the product may exceed a long.
    score = F.expr(f"cast({scale} as decimal(18, 0)) * cast(a as decimal(19, 0)) div (l + r)")
    worst = both.groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("worst"))
    inner = phrases.filter("size(words) > 2").select(
        "times", F.explode(F.expr("""
            flatten(transform(sequence(2, size(words) - 1), n ->
                transform(sequence(1, size(words) - n + 1), i -> slice(words, i, n))))
        """)).alias("words")
    )
    around = inner.groupBy("words").agg(F.max("times").alias("around"))
    stands = F.expr(f"around is null or 100 * cast(around as decimal(19, 0)) < {covered} * cast(a as decimal(19, 0))")
    return worst.join(around, "words", "left").filter(stands).select("words", "a", "worst.l", "worst.r", "worst.score")


def _spelled_out(scored: DataFrame, words: DataFrame) -> DataFrame:
    """The phrases as text, with their language."""
    each = scored.select("*", F.posexplode("words").alias("place", "number")).join(words.drop("times"), "number")
    spelled = each.groupBy("words", "lang", "a", "l", "r", "score").agg(
        F.array_sort(F.collect_list(F.struct("place", "word"))).alias("spelled")
    )
    return spelled.select("lang", F.array_join("spelled.word", " ").alias("phrase"), "a", "l", "r", "score")


def collocations(
    docs: DataFrame, least: int = 30, top: int = 2000, scale: int = 2_000_000, covered: int = 80
) -> DataFrame:
    """Each language's ``top`` phrases by score, count and spelling.

    Columns: ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of the two parts of its
    weakest cut, the number ``n`` of the language's words, and ``score`` (see ``_scored``). ``docs`` has ``text`` and ``lang``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = _texts(docs)
    frequent = _frequent_words(texts, least)
    known = _sorted_keys(frequent)
    numbered = _numbered(texts, known)
    pairs = _frequent_pairs(numbered, least)
    longer = _longer_phrases(_windows(numbered, _filter_of_pairs(pairs)), known, least)
    phrases = pairs.select(F.expr("array(cast(shiftright(pair, 32) as int), cast(pair & 4294967295 as int))").alias("words"), "times").union(longer)
    words = _with_numbers(frequent, known)
    rows = _spelled_out(_scored(words, phrases, scale, covered), words)
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    best = top_per_group(rows, ["lang"], order, top)
    totals = numbered.groupBy("lang").agg(F.sum("words").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

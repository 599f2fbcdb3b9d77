"""Passages that repeat across documents, found by compact windows.

A text is its sequence of five-word shingles. Two passages that are alike have few edits, so
the longer of the stretches beside an edit is the same in both and has a least length. Each
text's runs of some shingles are hashed; all subsequences whose smallest hash stands at place
c, that begin from l on and end by r, form one compact window (l, c, r): a node of the
Cartesian tree over the hashes. The centres c of windows as long as that least stretch are few,
and equal stretches have one in common.

A centre's hash leads to the first document that has it, and the two are compared word by
word. That document may have no more than the phrase. So where no passage was found around a
centre, its surroundings are compared with those of all earlier documents that have the phrase.
If very many places have the phrase, only those meet that have a longer run in common there.
Where a passage ends, runs that reach beyond it are looked up whole, as another document may
have more of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwatch.llm.filters import filter_of, may_pass, passing
from barwatch.llm.words import Words, mix, shingles_of, slices, text_bytes, words_of
from barwatch.storage import ensure_checkpoint_dir

SHINGLE_WORDS = 5
PASSAGE_WORDS = 50
SIMILARITY = 0.8
#: A centre is a run of so many shingles, or fewer for very short passages.
CENTRE = 6
#: Surroundings are compared in blocks of so many.
BLOCK = 1024
_FACTOR = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, dtype=np.uint64) | np.uint64(1)

SPANS = (
    "doc_id long, first_word int, last_word int, first_byte long, last_byte long, "
    "source_id long, source_first_word int, source_last_word int, similarity double"
)


def _sliding(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every run of ``width`` values."""
    reach = 1
    while 2 * reach <= width:
        x = pick(x[:-reach], x[reach:])
        reach *= 2
    return pick(x[: len(x) - width + reach], x[width - reach :]) if width > reach else x


def _runs_of(x: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` values."""
    return _sliding(x, width, lambda a, b: mix(a * _FACTOR + b))


def compact_windows(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows (l, c, r) that hold a subsequence of ``width`` hashes; a 0 separates texts.

    A place is such a window's centre if it is the minimum of some run of ``width``. What
    bounds its window is smaller, so is a centre itself or a 0: one stack over the centres
    and zeros finds all bounds.
    """
    if len(hashes) < width:
        return (np.zeros(0, np.int64),) * 3
    least = _sliding(hashes, width, np.minimum)
    edge = np.zeros(width - 1, hashes.dtype)
    highest = _sliding(np.concatenate([edge, least, edge]), width, np.maximum)
    places = np.flatnonzero((hashes == highest) | (hashes == 0))
    where, values = places.tolist(), hashes[places].tolist()
    left, right = [0] * len(where), [len(hashes)] * len(where)
    stack: list[int] = []
    for i, value in enumerate(values):
        while stack and values[stack[-1]] > value:
            right[stack.pop()] = where[i]
        left[i] = where[stack[-1]] + 1 if stack else 0
        stack.append(i)
    l, r = np.array(left), np.array(right) - 1
    kept = (hashes[places] > 0) & (r - l + 1 >= width)
    return l[kept], places[kept], r[kept]


def _stretch(width: int) -> tuple[int, int]:
    """The least length of an equal stretch in passages of ``width``, and that of a centre."""
    stretch = max(1, (width - SHINGLE_WORDS + 1) // 2)
    return stretch, min(CENTRE, stretch)


def _centres_in(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' shingles, where those of each text begin, the places of all centres, and their hashes."""
    stretch, run = _stretch(width)
    shingles, first = shingles_of(words_of(texts), SHINGLE_WORDS)
    if len(shingles) < run:
        return shingles, first, np.zeros(0, np.int64), np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    values = mix(_runs_of(shingles, run)) | np.uint64(1)
    values[owner[: len(values)] != owner[run - 1 :]] = 0
    places = compact_windows(values, stretch - run + 1)[1]
    # Of one phrase said over and over, the first place is enough.
    places = places[np.diff(places, prepend=-2) * (values[places] == values[places - 1]) != 1]
    return shingles, first, places, values[places]


def _longer_runs(shingles: np.ndarray, first: np.ndarray, places: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of two runs for each centre: one reaches further back, one further on; 0 where the text ends before.

    An equal stretch with its centre anywhere holds one of the two.
    """
    stretch, run = _stretch(width)
    more = (stretch - run + 1) // 2
    text = np.searchsorted(first, places, side="right") - 1
    hashes = []
    for side, begins in enumerate((places - more, places)):
        total = np.full(len(places), side, np.uint64)
        for k in range(run + more):
            total = total * _FACTOR + shingles[np.clip(begins + k, 0, len(shingles) - 1)]
        within = (begins >= first[text]) & (begins + run + more <= first[text + 1])
        hashes.append(np.where(within, mix(total) | np.uint64(1), np.uint64(0)))
    return hashes[0], hashes[1]


def _centres(docs: DataFrame, width: int, known: Broadcast | None = None) -> DataFrame:
    """(``value``, ``doc_id``, ``place``): centres of which all equal stretches that passages of ``width`` need have one.

    With ``known``, a filter, only those whose value may be in it, and their longer runs ``back`` and ``on``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingles, first, places, values = _centres_in(batch.column(1), width)
            if known is not None:
                kept = passing(values, known)
                places, values = places[kept], values[kept]
            if not len(places):
                continue
            text = np.searchsorted(first, places, side="right") - 1
            columns = [pa.array(values.view(np.int64)), batch.column(0).take(pa.array(text))]
            columns.append(pa.array((places - first[text]).astype(np.int32)))
            if known is not None:
                columns += [pa.array(x.view(np.int64)) for x in _longer_runs(shingles, first, places, width)]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "value long, doc_id long, place int" + (", back long, on long" if known is not None else "")
    names = [c.split()[0] for c in schema.split(", ")]
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def _surroundings(docs: DataFrame, width: int, known: Broadcast) -> DataFrame:
    """Centres and their longer runs whose hash (``value``) may be in ``known``, a filter, with the shingles around.

    ``near`` has them as 32-bit hashes, ``centre`` is the centre's place there.
    """
    run, around = _stretch(width)[1], width + 2 * SHINGLE_WORDS

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingles, first, centres, phrases = _centres_in(batch.column(1), width)
            if not len(centres):
                continue
            short = shingles.view(np.int64).astype(np.int32)
            for values in (phrases, *_longer_runs(shingles, first, centres, width)):
                kept = (values > 0) & passing(values, known)
                places = centres[kept]
                text = np.searchsorted(first, places, side="right") - 1
                begins, ends = np.maximum(places - around, first[text]), np.minimum(places + run + around, first[text + 1])
                bounds = np.concatenate([[0], np.cumsum(ends - begins)])
                at = np.arange(bounds[-1]) + np.repeat(begins - bounds[:-1], ends - begins)
                columns = [pa.array(values[kept].view(np.int64)), batch.column(0).take(pa.array(text))]
                columns.append(pa.array((places - first[text]).astype(np.int32)))
                columns.append(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(short[at])))
                columns.append(pa.array((places - begins).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(columns, ["value", "doc_id", "place", "near", "centre"])

    return docs.select("doc_id", "text").mapInArrow(cut, "value long, doc_id long, place int, near array<int>, centre int")


def _whole_runs(docs: DataFrame, width: int, wanted: Broadcast) -> DataFrame:
    """(``value``, ``doc_id``) of all runs of ``width`` shingles whose hash may be in ``wanted``, a filter."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingles, first = shingles_of(words_of(batch.column(1)), SHINGLE_WORDS)
            if len(shingles) < width:
                continue
            values = _runs_of(shingles, width)
            begins = np.flatnonzero(passing(values, wanted))
            text = np.searchsorted(first, begins, side="right") - 1
            within = begins + width <= first[text + 1]
            columns = [pa.array(values[begins[within]].view(np.int64)), batch.column(0).take(pa.array(text[within]))]
            yield pa.RecordBatch.from_arrays(columns, ["value", "doc_id"])

    return docs.select("doc_id", "text").mapInArrow(cut, "value long, doc_id long")


def _sources(rows: DataFrame) -> DataFrame:
    """(``value``, ``source_id``, ``places``): the first document of each value that several have, and how often it occurs."""
    ends = rows.groupBy("value").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last"), F.count("*").alias("places")
    )
    return ends.filter("last > source_id").drop("last").checkpoint()


def _steps(shingles: np.ndarray) -> np.ndarray:
    """Where a shingle differs from the one before."""
    return np.concatenate([[True], shingles[1:] != shingles[:-1]])


def _may_share(own: np.ndarray, lowest: np.ndarray, highest: np.ndarray, repeats: np.ndarray, centre: int, width: int) -> np.ndarray:
    """Which rows may have a passage of ``width`` or more shingles alike around ``centre``.

    A row says where the text's ``own`` shingles stand in another one first and last, or -1, and
    how many ``repeats`` that one has. Places count a shingle said several times in a row once. With n in common, stretches of a and b distinct shingles are alike if
    n >= SIMILARITY * (a + b - n), so n >= SIMILARITY * a too. Each is a difference of two sums,
    one for each end.
    """
    has, at = lowest >= 0, np.arange(lowest.shape[1])
    last = at[max(centre, width - 1) :]
    steps, new = _steps(own), np.zeros(len(own), bool)
    new[np.unique(own, return_index=True)[1]] = True
    common, distinct = np.cumsum(has & steps, axis=1), np.cumsum(new)
    may = np.ones(len(has), bool)
    for weight, first, end, spare in ((1 + SIMILARITY, highest, lowest + 1, repeats[:, None]), (1, 0, 0, 0)):
        sums = weight * common - SIMILARITY * distinct
        begins = np.where(has, sums - SIMILARITY * first - weight, np.inf)[:, : centre + 1]
        ends = np.where(has, sums - SIMILARITY * end - SIMILARITY, -np.inf)
        least = np.minimum.accumulate(begins, axis=1)[:, np.minimum(last - width + 1, centre)]
        may &= (ends[:, last] >= least - SIMILARITY * spare - 1e-6).any(axis=1)
    return may


def _alike_around(docs: DataFrame, width: int, open_: DataFrame) -> DataFrame:
    """(``doc_id``, ``source_id``): for each centre in ``open_`` the first document with a passage alike around it.

    A centre meets the others of the same ``value``, in blocks, so a group's size is bounded.
    """
    members = _surroundings(docs, width, filter_of(open_)).join(open_.select("value").distinct(), "value").checkpoint()
    asked = members.join(open_, ["value", "doc_id", "place"], "left_semi")
    least = int(SIMILARITY * width)

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("doc_id")
        near = table["near"].combine_chunks()
        shingles, first = near.flatten().to_numpy().view(np.uint32).astype(np.uint64), near.offsets.to_numpy()
        first = first - first[0]
        ids, centre, place = (table[c].to_numpy() for c in ("doc_id", "centre", "place"))
        is_asked = table["asked"].to_numpy()
        others, sizes = np.flatnonzero(~is_asked), np.diff(first)
        # Where each shingle stands in the others, by shingle and then by document.
        row, values = np.repeat(np.arange(len(others)), sizes[others]), shingles[np.repeat(~is_asked, sizes)]
        spot = np.cumsum(_steps(values))
        order = np.argsort(values, kind="stable")
        row, values, spot = row[order], values[order], spot[order].astype(np.int32)
        again = (values[1:] == values[:-1]) & (row[1:] == row[:-1]) & (spot[1:] != spot[:-1])
        repeats = np.bincount(row[1:][again], minlength=len(others))
        found = []
        for i in np.flatnonzero(is_asked).tolist():
            earlier = int(np.searchsorted(ids[others], ids[i]))
            if not earlier:
                continue
            own = shingles[first[i] : first[i + 1]]
            begins = np.searchsorted(values, own)
            times = np.searchsorted(values, own, side="right") - begins
            at = np.arange(times.sum()) + np.repeat(begins - np.cumsum(times) + times, times)
            at, shingle = at[row[at] < earlier], np.repeat(np.arange(len(own)), times)[row[at] < earlier]
            highest = np.full((earlier, len(own)), -1, np.int32)
            highest[row[at], shingle] = spot[at]
            partners = np.flatnonzero((highest >= 0).sum(axis=1) >= least)
            if not len(partners):
                continue
            lowest = highest.copy()
            lowest[row[at[::-1]], shingle[::-1]] = spot[at[::-1]]
            partners = partners[_may_share(own, lowest[partners], highest[partners], repeats[partners], int(centre[i]), width)]
            for j in others[partners].tolist():
                shared = shared_passages(own, shingles[first[j] : first[j + 1]], width)
                if any(start <= centre[i] < end for start, end, *_ in shared):
                    found.append((int(ids[i]), int(place[i]), int(ids[j])))
                    break
        columns = zip(*found, strict=True) if found else ([], [], [])
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64()))], ["doc_id", "place", "source_id"])

    counts = members.groupBy("value").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.min("doc_id").alias("first"))
    asking = asked.groupBy("value").agg(F.ceil(F.count("*") / BLOCK).alias("asking"), F.max("doc_id").alias("last"))
    counts = counts.join(asking, "value").filter("first < last").select("value", "blocks", "asking").checkpoint()
    own, other = "pmod(xxhash64(doc_id, place), {0})", "explode(sequence(0L, {0} - 1))"
    columns = ["value", "doc_id", "place", "near", "centre"]
    sides = [
        side.join(counts, "value").select(*columns, F.lit(asks).alias("asked"), F.expr(block).alias("block"), F.expr(asking).alias("asking"))
        for side, asks, block, asking in (
            (members, False, own.format("blocks"), other.format("asking")),
            (asked, True, other.format("blocks"), own.format("asking")),
        )
    ]
    met = sides[0].union(sides[1]).groupBy("value", "block", "asking")
    found = met.applyInArrow(compare, "doc_id long, place int, source_id long")
    return found.groupBy("doc_id", "place").agg(F.min("source_id").alias("source_id")).select("doc_id", "source_id").distinct()


def _alike(a: np.ndarray, b: np.ndarray) -> float:
    both = len(np.intersect1d(a, b))
    return both / (len(np.unique(a)) + len(np.unique(b)) - both)


def _extent(a: np.ndarray, b: np.ndarray) -> int:
    """How many values ``a`` and ``b`` have in common from their beginning on."""
    length, step = 0, 64
    while True:
        own, other = a[length : length + step], b[length : length + step]
        size = min(len(own), len(other))
        differ = np.flatnonzero(own[:size] != other[:size])
        if len(differ):
            return length + int(differ[0])
        length += size
        if size < step:
            return length
        step *= 4


def _first_places(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values of ``a`` are in ``b``, and for every value of ``a`` where its first place there would be."""
    order = np.argsort(b, kind="stable")
    place = order[np.minimum(np.searchsorted(b, a, sorter=order), len(b) - 1)]
    return np.flatnonzero(b[place] == a), place


def _diagonals(a: np.ndarray, b: np.ndarray, width: int, overlap: int) -> list[tuple[int, int, int, int]]:
    """Equal runs of ``width`` or more, each followed to its end; the next may overlap it by ``overlap``."""
    runs: list[tuple[int, int, int, int]] = []
    if min(len(a), len(b)) < width:
        return runs
    found, place = _first_places(_runs_of(a, width), _runs_of(b, width))
    k = 0
    while k < len(found):
        i, j = int(found[k]), int(place[found[k]])
        length = _extent(a[i:], b[j:])
        runs.append((i, i + length, j, j + length))
        k = max(k + 1, int(np.searchsorted(found, i + length - overlap)))
    return runs


def shared_passages(a: np.ndarray, b: np.ndarray, shortest: int) -> list[tuple[int, int, int, int, float]]:
    """Runs of shingles of ``a`` that recur in ``b``: where each begins and ends in both, and how alike.

    Runs that are long enough by themselves come first, wherever else in ``b`` their phrases
    stand. What lies between them follows, and runs are joined across edits while the joined
    passages stay alike.
    """
    found, place = _first_places(a, b)
    if not len(found):
        return []
    # Where no shingle is said twice, its only place is the right one, and common ones need no search.
    plain = len(np.unique(a)) == len(a) and len(np.unique(b)) == len(b)
    runs = [] if plain else _diagonals(a, b, shortest, shortest - 1)
    for start, end, at, _ in () if plain else _diagonals(a, b, 2 * SHINGLE_WORDS, 0):
        place[start:end] = np.arange(at, at + end - start)
    free = np.ones(len(a), bool)
    for start, end, _, _ in runs:
        free[start:end] = False
    found = found[free[found]]
    if len(found):
        step = np.diff(place[found])
        breaks = np.flatnonzero((np.diff(found) > 1) | (step < 0) | (step > 1))
        begins, ends = found[np.concatenate([[0], breaks + 1])], found[np.append(breaks, len(found) - 1)]
        # Within a run, places never fall.
        runs += zip(begins.tolist(), (ends + 1).tolist(), place[begins].tolist(), (place[ends] + 1).tolist(), strict=True)
        runs.sort()
    common = 0
    out: list[tuple[int, int, int, int, float]] = []
    for run in runs:
        if out and run[0] - out[-1][1] <= 2 * SHINGLE_WORDS:
            last = out[-1]
            joined = (last[0], run[1], min(last[2], run[2]), max(last[3], run[3]))
            if joined[3] - joined[2] <= 2 * (joined[1] - joined[0]):
                if plain:
                    both = common + run[1] - run[0]
                    likeness = both / (joined[1] - joined[0] + joined[3] - joined[2] - both)
                else:
                    likeness = _alike(a[joined[0] : joined[1]], b[joined[2] : joined[3]])
                if likeness >= SIMILARITY:
                    out[-1] = (*joined, likeness)
                    common += run[1] - run[0]
                    continue
        out.append((*run, 1.0))
        common = run[1] - run[0]
    return [x for x in out if x[1] - x[0] >= shortest]


def _beyond(own: np.ndarray, start: int, end: int, width: int) -> list[int]:
    """Hashes of runs of ``width`` that reach 1, 2, 4 ... shingles beyond a passage, on both sides."""
    steps = [1 << k for k in range(width.bit_length()) if 1 << k < width]
    begins = [start - k for k in steps if start >= k] + [end + k - width for k in steps if end + k <= len(own)]
    return [int(_runs_of(own[at : at + width], width).view(np.int64)[0]) for at in begins]


def _passages(docs: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """The passages that each ``doc_id`` of ``pairs`` shares with its ``source_id``, and what is ``_beyond`` them."""

    def texts(side: str) -> DataFrame:
        wanted = filter_of(pairs.select(F.xxhash64(side).alias("value")))
        return docs.filter(may_pass(F.xxhash64("doc_id"), wanted))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows with one source come together, so its text is read once for all of them.
        for batch in slices(batches, "text", "source"):
            sources = batch.column(3).dictionary_encode()
            words = words_of(batch.column(2))
            (a, a_first), (b, b_first) = (
                shingles_of(w, SHINGLE_WORDS) for w in (words, words_of(sources.dictionary))
            )
            of_source = sources.indices.to_numpy()
            bounds = text_bytes(batch.column(2))[1]
            rows = []
            for i, (doc, source) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)):
                s = of_source[i]
                own, other = a[a_first[i] : a_first[i + 1]], b[b_first[s] : b_first[s + 1]]
                for start, end, s_start, s_end, likeness in shared_passages(own, other, width) if len(other) else ():
                    last = end + SHINGLE_WORDS - 2
                    first_byte, last_byte = _bytes(words, i, start, last, int(bounds[i]))
                    rows.append(
                        (doc, start, last, first_byte, last_byte, source, s_start, s_end + SHINGLE_WORDS - 2, likeness, _beyond(own, start, end, width))
                    )
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], arrow)

    schema = SPANS + ", beyond array<long>"
    names = [c.split()[0] for c in schema.split(", ")]
    types = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "array<long>": pa.list_(pa.int64())}
    arrow = pa.schema([(c.split()[0], types[c.split()[1]]) for c in schema.split(", ")])
    return (
        pairs.join(texts("doc_id"), "doc_id")
        .join(texts("source_id").toDF("source_id", "source"), "source_id")
        .select("doc_id", "source_id", "text", "source")
        .mapInArrow(compare, schema)
        .checkpoint()
    )


def repeated_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Passages of ``passage_words`` words or more that an earlier document has too.

    One row per passage and source: its words (counted from 0, both ends included) and
    bytes in ``doc_id``, and the words in ``source_id``, the smaller id. A source's own text
    gives no row unless a still earlier document has it. Rows without id and repetitions
    within one document give no rows, nor do null, empty and shorter texts. Rows that repeat
    an id are one document's parts. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    width = passage_words - SHINGLE_WORDS + 1
    named = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    first = _sources(_centres(named, width))
    met = _centres(named, width, filter_of(first)).join(first, "value").filter("doc_id != source_id").checkpoint()
    pairs = met.select("doc_id", "source_id").distinct().checkpoint()
    found = _passages(named, pairs, width)

    covered = found.select(F.col("doc_id").alias("id"), "first_word", "last_word")
    inside = F.expr("doc_id = id and place between first_word and last_word")
    open_ = met.filter("places > 2").join(covered, inside, "left_anti")
    # Of a phrase that very many places have, only those meet that have more than the phrase in common.
    asks = F.when(F.col("places") > BLOCK, F.array("back", "on")).otherwise(F.array("value"))
    open_ = open_.select(F.explode(asks).alias("value"), "doc_id", "place").filter("value != 0").distinct().checkpoint()
    more = _alike_around(named, width, open_).join(pairs, ["doc_id", "source_id"], "left_anti").checkpoint()
    pairs, newest = pairs.union(more), found.union(_passages(named, more, width))
    found = newest
    while True:
        ends = newest.select("doc_id", F.explode("beyond").alias("value")).distinct().checkpoint()
        runs = _sources(_whole_runs(named, width, filter_of(ends)))
        more = ends.join(runs, "value").filter("doc_id != source_id").select("doc_id", "source_id").distinct()
        more = more.join(pairs, ["doc_id", "source_id"], "left_anti").checkpoint()
        if more.isEmpty():
            return found.drop("beyond")
        newest = _passages(named, more, width)
        pairs, found = pairs.union(more), found.union(newest)


def _bytes(words: Words, text: int, first: int, last: int, begins: int) -> tuple[int, int]:
    at = int(words.first[text])
    return int(words.starts[at + first]) - begins, int(words.ends[at + last]) - begins


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with every passage cut out that an earlier document has too.

    A document with no word left goes; all others keep their columns. ``n_chars``, where
    there is such a column, follows the text.
    """
    spans = repeated_passages(docs).groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("first_byte", "last_byte"))).alias("_spans")
    )

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = texts.to_pylist()
        for k in np.flatnonzero(spans.is_valid().to_numpy(False)).tolist():
            data, kept, at = out[k].encode(), [], 0
            for span in spans[k].as_py():
                kept.append(data[at : max(at, span["first_byte"])])
                at = max(at, span["last_byte"])
            out[k] = b"".join([*kept, data[at:]]).decode()
        return pa.array(out, pa.string())

    marked = docs.join(spans.checkpoint(), "doc_id", "left").withColumn("text", cut("text", "_spans"))
    kept = marked.filter(F.col("_spans").isNull() | F.col("text").rlike(r"[\p{L}\p{N}]"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        kept = kept.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(length))
    return kept.select(docs.columns)

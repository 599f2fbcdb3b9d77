"""Lines that many documents share, such as menus and notices, and documents without them.

Most lines stand in one document only, and these need not meet in a shuffle. A first pass
notes the hash of every line in a Bloom filter and that of lines seen before in a second one.
A second pass sends on just the lines that the second filter knows. Their documents are then
counted exactly, so a filter's false alarm costs a row and changes nothing.

A line's key is the line without white space at both ends and with A-Z in lower case; lines
with an empty key are never repeated. Keys are told apart by 128-bit hashes. Every row counts as
a document, equal rows too. A null or empty text is one empty line. Null ids are fine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from barwatch.llm.words import slices
from barwatch.storage import ensure_checkpoint_dir

WHITE_SPACE = " \t\n\v\f\r"
#: Each filter has this many 64-bit words: 16 MB, whatever the size of the corpus.
FILTER_WORDS = 1 << 21
#: Tasks merge their filters in parts of this many words.
PART_WORDS = 1 << 13
#: Tasks among which the places of one frequent line are spread.
SALTS = 32


class _Seen:
    """Two Bloom filters: hashes seen, and hashes seen twice.

    A hash sets two bits of one word. All operations take arrays of distinct hashes.
    """

    def __init__(self, size: int) -> None:
        self.once = np.zeros(size, np.uint64)
        self.twice = np.zeros(size, np.uint64)

    def add(self, hashes: np.ndarray, again: np.ndarray) -> None:
        """Note hashes; those for which ``again`` holds occur more than once among the new ones."""
        word, bits = place_of(hashes, len(self.once))
        again = again | has(self.once, hashes)
        np.bitwise_or.at(self.twice, word[again], bits[again])
        np.bitwise_or.at(self.once, word, bits)


def place_of(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The word of each hash in a filter of ``size`` words, and its two bits there."""
    one = np.uint64(1)
    bits = (one << (hashes & np.uint64(63))) | (one << ((hashes >> np.uint64(6)) & np.uint64(63)))
    return (hashes >> np.uint64(12)) % np.uint64(size), bits


def has(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    word, bits = place_of(hashes, len(known))
    return known[word] & bits == bits


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, line number, 128-bit key hash as two numbers) of all lines with a key."""
    lines = pc.split_pattern(texts.fill_null("").cast(pa.large_string()), "\n")
    keys = pc.ascii_trim(pc.ascii_lower(lines.flatten()), characters=WHITE_SPACE)
    counts = lines.value_lengths().to_numpy()
    text = np.repeat(np.arange(len(texts)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    kept = pc.greater(pc.binary_length(keys), 0)
    digests = b"".join(map(xxhash.xxh3_128_digest, keys.filter(kept).cast(pa.large_binary()).to_pylist()))
    kept = kept.to_numpy(zero_copy_only=False)
    return text[kept], number[kept], np.frombuffer(digests, np.uint64).reshape(-1, 2)


def _first_in_text(text: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether a line is the first one of its text with its key."""
    order = np.lexsort((keys[:, 1], keys[:, 0], text))
    same = (np.diff(text[order]) == 0) & (np.diff(keys[order], axis=0) == 0).all(axis=1)
    first = np.ones(len(text), bool)
    first[order[1:][same]] = False
    return first


def _seen_twice(docs: DataFrame, size: int) -> Broadcast:
    """The filter of all line keys that more than one document has, and of few others."""

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = _Seen(size)
        for batch in slices(batches):
            text, _, keys = _lines(batch.column(0))
            found, times = np.unique(keys[_first_in_text(text, keys), 0], return_counts=True)
            seen.add(found, times > 1)
        for part in range(0, size, PART_WORDS):
            both = [f[part : part + PART_WORDS] for f in (seen.once, seen.twice)]
            if both[0].any():
                packed = [pa.array([pa.compress(f.tobytes(), "zstd", asbytes=True)]) for f in both]
                yield pa.RecordBatch.from_arrays([pa.array([part]), *packed], ["part", "once", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                once, twice = (
                    np.frombuffer(pa.decompress(row[f], min(PART_WORDS, size) * 8, "zstd", asbytes=True), np.uint64)
                    for f in ("once", "twice")
                )
                if row["part"] in parts:
                    before, before_twice = parts[row["part"]]
                    once, twice = once | before, twice | before_twice | (once & before)
                parts[row["part"]] = once, twice
        for part, (_, twice) in parts.items():
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([twice.tobytes()])], ["part", "twice"])

    noted = docs.select("text").mapInArrow(note, "part long, once binary, twice binary")
    merged = noted.repartition("part").mapInArrow(merge, "part long, twice binary")
    known = np.zeros(size, np.uint64)
    for row in merged.toArrow().to_pylist():  # the parts of one filter of fixed size
        known[row["part"] : row["part"] + PART_WORDS] = np.frombuffer(row["twice"], np.uint64)
    return docs.sparkSession.sparkContext.broadcast(known)


def _suspects(docs: DataFrame, filter_words: int) -> DataFrame:
    """(``doc_id``, ``body``, ``line``, ``key``, ``opens``) of every line that may be repeated.

    ``body`` is the text's hash, which tells rows with one id apart; ``opens`` marks the first
    line of a text with its key.
    """
    known = _seen_twice(docs, filter_words)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, number, keys = _lines(batch.column(2))
            hit = has(known.value, keys[:, 0])
            text, number, keys = text[hit], number[hit], keys[hit]
            rows = pa.array(text)
            digests = np.ascontiguousarray(keys).tobytes()
            columns = [
                batch.column(0).take(rows),
                batch.column(1).take(rows),
                pa.array(number, pa.int32()),
                pa.array([digests[i : i + 16] for i in range(0, len(digests), 16)], pa.binary()),
                pa.array(_first_in_text(text, keys)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "body", "line", "key", "opens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.xxhash64("text").alias("body"), "text")
    return rows.mapInArrow(find, f"doc_id {kind}, body long, line int, key binary, opens boolean")


def without_repeated_lines(
    docs: DataFrame, least_documents: int = 2, keep_first: bool = True, filter_words: int = FILTER_WORDS
) -> DataFrame:
    """(``doc_id``, ``text``, ``n_lines``, ``n_dropped``): every row without its repeated lines.

    A line is repeated if ``least_documents`` rows have its key. With ``keep_first`` it stays at
    its first place, by smallest id and then line number, else it goes everywhere. Smaller filters
    (a power of two of words) let more lines through to the shuffle, with the same result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    suspects = _suspects(docs, filter_words).checkpoint(eager=True)
    place = F.struct("doc_id", "line", "body")
    counted = suspects.groupBy("key").agg(F.count_if("opens").alias("documents"), F.min(place).alias("first"))
    repeated = counted.filter(F.col("documents") >= least_documents).select(
        F.col("key").alias("repeated"), "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("part")
    )
    salt = F.pmod(F.xxhash64("doc_id", "body"), F.lit(SALTS))
    found = suspects.join(repeated, (F.col("key") == F.col("repeated")) & (salt == F.col("part")))
    if keep_first:
        found = found.filter(~place.eqNullSafe(F.col("first")))
    # A list holds lines of one text; equal rows have equal ones.
    dropped = found.groupBy(F.col("doc_id").alias("of_id"), F.col("body").alias("of_body")).agg(
        F.collect_set("line").alias("dropped")
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("body"))
    both = texts.join(
        dropped.hint("shuffle_hash"),
        F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("body") == F.col("of_body")),
        "left",
    )
    # Texts that keep all their lines do not go through Python.
    kept = _without(F.when(F.col("dropped").isNotNull(), F.col("text")), F.col("dropped"))
    return both.select(
        "doc_id",
        F.coalesce(kept, F.col("text")).alias("text"),
        F.size(F.split("text", "\n", -1)).cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
    )


@F.arrow_udf(StringType())
def _without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """Texts without the lines of the given numbers; null stays null."""

    def left(text: str | None, numbers: list[int] | None) -> str | None:
        if text is None:
            return None
        gone = set(numbers)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pa.array((left(t.as_py(), d.as_py()) for t, d in zip(texts, dropped)), pa.string())

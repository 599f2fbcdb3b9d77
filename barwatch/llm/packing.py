"""Packing documents into training sequences of one fixed length.

Documents are dealt into random groups; each group is packed on its own, so no step sees
the whole corpus. A document longer than a sequence first fills whole sequences. What is
left of every document goes, longest first, into the first open sequence with room, found
by descending a tournament tree of free room. Then the emptiest sequences are emptied
into the gaps of the fullest, cutting documents where needed, so that each group ends with
one partly filled sequence at most.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwatch.llm.tokens import byte_encoding, encode_parts

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 1
GROUP_DOCUMENTS = 1024
#: Ids in whole sequences that a task holds before it hands them on.
HELD_TOKENS = 1 << 19
_SEQUENCES_PER_GROUP = 1 << 40

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


class RoomTree:
    """A tournament tree over the free room of open sequences; the winner of a match has more room."""

    def __init__(self, sequences: int, room: int):
        self.leaves = 1 << max(0, sequences - 1).bit_length()
        self.room = [room] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Take ``size`` from the first sequence that has it, and say which."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < size:
                node += 1
        found = node - self.leaves
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return found


class Piece(NamedTuple):
    """A run of one document's ids: the document and its number of ids, where the run starts, and its ids."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray


def first_fit_decreasing(pieces: list[Piece], room: int) -> list[list[Piece]]:
    """Pieces by sequence, the longest piece first, each in the first sequence with room."""
    tree = RoomTree(len(pieces), room)
    packed: dict[int, list[Piece]] = {}
    for piece in sorted(pieces, key=lambda p: -len(p.ids)):
        packed.setdefault(tree.place(len(piece.ids)), []).append(piece)
    return [packed[k] for k in sorted(packed)]


def fill_gaps(sequences: list[list[Piece]], room: int) -> list[list[Piece]]:
    """Empty the emptiest sequences into the gaps of the others; one gap is left at most."""
    used = [sum(len(p.ids) for p in s) for s in sequences]
    order = sorted(range(len(sequences)), key=lambda k: -used[k])
    full, last = 0, len(order) - 1
    while full < last:
        to, donor = order[full], sequences[order[last]]
        gap = room - used[to]
        if not gap:
            full += 1
        elif not donor:
            last -= 1
        else:
            piece = donor.pop()
            given = min(gap, len(piece.ids))
            sequences[to].append(piece._replace(ids=piece.ids[:given]))
            used[to] += given
            used[order[last]] -= given
            if given < len(piece.ids):
                donor.append(piece._replace(start=piece.start + given, ids=piece.ids[given:]))
    return [s for s in sequences if s]


def pack(
    docs: DataFrame,
    tokenizer_json: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_TEXT,
    group_documents: int = GROUP_DOCUMENTS,
    with_ids: bool = False,
) -> DataFrame:
    """One row per piece of a document: its place there, its sequence and its offset in it.

    ``tokenizer_json`` is the content of a byte-level BPE file. Every document ends with
    ``end_id``, so a null or empty text is one id. Rows are packed as they come: repeated
    rows and null ids are packed too. ``ids_crc32`` is the checksum of the piece's ids as
    little-endian 32-bit numbers; ``with_ids`` adds the ids themselves. Other columns of
    ``docs`` are ignored; an empty table gives no piece. A task holds one document, its
    group's last parts, each shorter than a sequence, and ``HELD_TOKENS`` ids at most.
    """
    groups = max(1, -(-docs.count() // group_documents))
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def as_batch(sequences: list[list[Piece]], first: int) -> pa.RecordBatch:
        """The sequences' pieces; the sequences are numbered from ``first`` on."""
        rows = []
        for number, sequence in enumerate(sequences, first):
            offset = 0
            for p in sequence:
                rows.append((p.doc_id, p.start, len(p.ids), zlib.crc32(p.ids), p.doc_tokens, number, offset))
                offset += len(p.ids)
        columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
        names = [c.split()[0] for c in PIECES.split(", ")]
        if with_ids:
            ids = np.concatenate([p.ids for s in sequences for p in s]).astype(np.int32)
            bounds = np.concatenate([[0], np.cumsum([r[2] for r in rows])]).astype(np.int32)
            columns.append(pa.ListArray.from_arrays(bounds, ids))
            names.append("ids")
        return pa.RecordBatch.from_arrays(columns, names)

    def pack_group(group: int, documents: Iterator[tuple[int | None, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        number, whole, rests = group * _SEQUENCES_PER_GROUP, [], []
        for doc_id, ids in documents:
            cut = len(ids) - len(ids) % sequence_tokens
            for at in range(0, cut, sequence_tokens):
                whole.append([Piece(doc_id, len(ids), at, ids[at : at + sequence_tokens])])
                if len(whole) * sequence_tokens >= HELD_TOKENS:
                    yield as_batch(whole, number)
                    number, whole = number + len(whole), []
            if cut < len(ids):
                # A copy, as a view would keep the whole document.
                rests.append(Piece(doc_id, len(ids), cut, ids[cut:].copy()))
        sequences = whole + fill_gaps(first_fit_decreasing(rests, sequence_tokens), sequence_tokens)
        if sequences:
            yield as_batch(sequences, number)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, end = byte_encoding(vocabulary.value), np.array([end_id], np.uint32)
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        for group, members in itertools.groupby(rows, key=lambda row: row[0].as_py()):
            documents = (
                (doc_id.as_py(), np.concatenate([*encode_parts(encoding, text.as_py() or ""), end]).astype("<u4", copy=False))
                for _, doc_id, text in members
            )
            yield from pack_group(group, documents)

    dealt = docs.select(
        F.pmod(F.xxhash64(F.lit("packing"), "doc_id"), F.lit(groups)).alias("group"),
        F.col("doc_id").cast("long"),
        F.col("text"),
    )
    schema = PIECES + (", ids array<int>" if with_ids else "")
    # The order makes a task that runs again, after a lost executor, pack the same sequences.
    return dealt.repartition("group").sortWithinPartitions("group", "doc_id", "text").mapInArrow(run, schema)

"""Merkle trees over a text's sections and paragraphs, written as one string.

A section is a line; its paragraphs are its sentences, cut where they are very long. The
root digest covers all of the text, so equal roots mean equal texts. Behind it stand the
paragraph digests by section, from which two texts' differing branches can be located.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARAGRAPH = re.compile(r"[^.!?]{0,64}[.!?]* ?")
_LEAF = 8
BUCKET_DOCUMENTS = 2048
MOST_BUCKETS = 2000

CHANGES = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def fingerprint(text: str) -> str:
    """``root:section/section/...``, each section the short digests of its paragraphs."""
    root, sections = blake2b(digest_size=16), []
    for line in text.split("\n"):
        section = blake2b(digest_size=16)
        leaves = []
        for paragraph in _PARAGRAPH.findall(line)[:-1] or [""]:
            digest = blake2b(paragraph.encode("utf-8", "surrogatepass"), digest_size=16).digest()
            section.update(digest)
            leaves.append(digest[: _LEAF // 2].hex())
        root.update(section.digest())
        sections.append("".join(leaves))
    return f"{root.hexdigest()}:{'/'.join(sections)}"


def _leaves(tree: str) -> list[str]:
    digests = tree.partition(":")[2].replace("/", "")
    return [digests[k : k + _LEAF] for k in range(0, len(digests), _LEAF)]


def likeness(a: str, b: str) -> float:
    """The share of paragraphs that two fingerprints have in common; 1 for equal roots."""
    if a == b:
        return 1.0
    one, other = _leaves(a), _leaves(b)
    return (Counter(one) & Counter(other)).total() / max(len(one), len(other))


def changed_sections(a: str, b: str) -> list[int]:
    """The numbers of the sections of ``b`` that ``a`` does not have."""
    if a == b:
        return []
    known = set(a.partition(":")[2].split("/"))
    return [k for k, section in enumerate(b.partition(":")[2].split("/")) if section not in known]


def _edited(text: str, donor: str) -> str:
    """The text with its last third replaced by as much of the donor's beginning."""
    third = len(text) // 3
    return text[: len(text) - third] + donor[:third]


def edited_by_next(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint, and its edited text's: the last third taken from the next document.

    Documents follow each other by falling id, the first after the last; a single document
    follows itself. Null texts are empty. Rows without id come last, rows that share an id
    in the order of their texts. Other columns are ignored; an empty table gives no rows.

    Documents are dealt into ranges of ids, so neighbours meet in one task; each range also
    gets the first document of the range behind it.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    buckets = int(min(max(1, docs.count() // BUCKET_DOCUMENTS), MOST_BUCKETS))
    parts = F.array(*(F.lit(k / buckets) for k in range(1, buckets + 1)))
    bounds = texts.agg(F.percentile_approx("doc_id", parts, 10 * buckets)).first()[0]
    edges = np.unique(np.array(bounds or [], np.int64))

    @F.arrow_udf("int")
    def bucket_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(edges, ids.fill_null(-(2**63)).to_numpy(False), side="right").astype(np.int32))

    own = texts.select("doc_id", bucket_of("doc_id").alias("bucket"))
    heads = own.groupBy("bucket").agg(F.max("doc_id").alias("head")).orderBy(F.desc("bucket")).collect()
    lent = [(heads[k]["head"], heads[k - 1]["bucket"]) for k in range(len(heads))]
    lent = spark.createDataFrame(lent, "head long, also int")
    rows = (
        texts.withColumn("bucket", bucket_of("doc_id"))
        .join(F.broadcast(lent), F.col("doc_id").eqNullSafe(F.col("head")), "left")
        .withColumn("at", F.expr("if(also is null, array(struct(bucket, false as lent)), array(struct(bucket, false as lent), struct(also as bucket, true as lent)))"))
        .select("doc_id", "text", F.inline("at"))
    )
    ordered = rows.repartition("bucket").sortWithinPartitions(
        "bucket", "lent", F.desc_nulls_last("doc_id"), "text"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            out = []
            for doc_id, text, bucket, lent in zip(*(c for c in batch.columns), strict=True):
                text, bucket = text.as_py(), bucket.as_py()
                tree = fingerprint(text)
                if held and held[3] == bucket:
                    edited = _edited(held[1], text)
                    changed = fingerprint(edited)
                    digest = sha256(edited.encode()).hexdigest()
                    near = likeness(held[2], changed), likeness(held[2], tree)
                    out.append((held[0], len(held[1]), digest, held[2], changed, *near))
                held = None if lent.as_py() else (doc_id.as_py(), text, tree, bucket)
            if out:
                names = [c.split()[0] for c in CHANGES.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return ordered.mapInArrow(compare, CHANGES)

"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

1. Each text becomes a sketch: the smallest shingle hash of every bucket, kept
   as its number of leading zeros and ten bits after them.
2. Texts with equal shingle sets form one class; only its smallest document goes on.
3. Classes that agree on a band of registers meet.  Those whose estimated
   similarity may reach the limit are joined into families.
4. Inside a family the full shingle sets are compared; links that reach the
   limit give the components.

A small group is compared in one task.  The members of a large one are first
compared with a few leaders, block by block; then only those outside its largest
part are compared with all.  So no task holds a large group, a group of copies
costs one comparison per copy and leader, and about one link per row is written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.components import components
from farelake.llm.storage import stored, with_ids
from farelake.llm.text import shingle_set, strings

REGISTERS, BAND = 128, 4
_MANTISSA = 10
# Chance that two buckets with different smallest hashes still have equal registers.
_COLLISION = 1 / (3 << _MANTISSA)
# Estimates lie this far below the true similarity less than once in 10**5 pairs.
_ERROR = 4.5 * (0.8 * 0.2 / REGISTERS) ** 0.5
# Members of a group that are compared at a time, leaders of a larger one, and blocks that one task goes through.
_BLOCK, _LEADERS, _SEGMENT = 128, 8, 64
_SALTS = 16

# Where an empty bucket looks for a value, the same for every text.
_PROBES = np.random.default_rng(11).integers(0, REGISTERS, (4096, REGISTERS))

Likeness = Callable[[int], np.ndarray]


@dataclass(frozen=True)
class Relation:
    """How to read a member's content, and how to compare one of several such with all of them."""

    read: Callable[[bytes], np.ndarray]
    among: Callable[[list[np.ndarray]], Likeness]


def registers(shingles: np.ndarray) -> np.ndarray:
    """The HyperMinHash registers of a non-empty sorted shingle set, empty buckets filled from others."""
    width = np.uint64(REGISTERS.bit_length() - 1)
    bucket = (shingles >> (np.uint64(64) - width)).astype(np.int64)
    filled, first = np.unique(bucket, return_index=True)
    rest = (shingles[first] << width) | np.uint64(1)
    zeros = (64 - np.frexp(rest.astype(np.float64))[1]).clip(0).astype(np.uint64)
    mantissa = (rest << zeros << np.uint64(1)) >> np.uint64(64 - _MANTISSA)
    found = np.full(REGISTERS, -1, np.int64)
    found[filled] = ((zeros << np.uint64(_MANTISSA)) | mantissa).astype(np.int64)
    full, turn = found >= 0, 0
    empty = np.flatnonzero(~full)
    while len(empty):
        source = _PROBES[turn % len(_PROBES), empty]
        hit = full[source]
        found[empty[hit]] = found[source[hit]]
        empty, turn = empty[~hit], turn + 1
    return found.astype("<u2")


def similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity, freed of the matches expected by collision."""
    agreeing = (others == one).mean(axis=-1)
    return (agreeing - _COLLISION) / (1 - _COLLISION)


def sketches(documents: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, a digest of the shingle set and the registers; the last two null without shingles."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, made = [], [], []
            for text in strings(batch.column("text")):
                shingles = shingle_set(text, words)
                counts.append(len(shingles))
                digests.append(blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                made.append(registers(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(made, pa.binary())],
                ["doc_id", "n_shingles", "digest", "registers"],
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(sketch, "doc_id long, n_shingles long, digest binary, registers binary")


def _spanning_links(size: int, like: Likeness) -> Iterator[tuple[int, int]]:
    """Links that connect whatever the relation ``like`` connects among ``size`` rows.

    Rows outside the largest part are compared with all others until none is
    left; of two rows in different parts one has then been compared, so no
    link between parts is missed.
    """
    part, open_rows = np.arange(size), np.ones(size, bool)
    while True:
        todo = np.flatnonzero(open_rows & (part != np.bincount(part).argmax()))
        if not len(todo):
            return
        row = int(todo[0])
        open_rows[row] = False
        hits = np.flatnonzero(like(row) & (part != part[row]))
        while len(hits):
            other = int(hits[0])
            yield row, other
            part[part == part[other]] = part[row]
            hits = hits[part[hits] != part[row]]


def _leading_links(parts: np.ndarray, leaders: int, like: Likeness) -> Iterator[tuple[int, int]]:
    """Links from the first rows to rows of other parts; linked parts become one."""
    for row in range(leaders):
        if (parts != parts[row]).any():
            hits = np.flatnonzero(like(row) & (parts != parts[row]))
            while len(hits):
                other = int(hits[0])
                yield row, other
                parts[parts == parts[other]] = parts[row]
                hits = hits[parts[hits] != parts[row]]


def _compared(met: DataFrame, contents: DataFrame, relation: Relation) -> DataFrame:
    """Links (a, b) within meetings, for rows (meeting, member, part, leading).

    Leading members are compared with all of the meeting, which passes by in
    blocks; a meeting without them is small and compared in full.
    """

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in _runs(batches):
            found, merged, leaders = [], {}, ([], [], [])
            for leading, members, parts, packed in blocks:
                read = [relation.read(content) for content in packed]
                if leading:
                    leaders = (members, parts, read)
                    continue
                members, read = [*leaders[0], *members], [*leaders[2], *read]
                known = np.array([_resolved(merged, part) for part in [*leaders[1], *parts]])
                before = known.copy()
                if leaders[0]:
                    pairs = _leading_links(known, len(leaders[0]), relation.among(read))
                else:
                    pairs = _spanning_links(len(members), relation.among(read))
                found += [(members[a], members[b]) for a, b in pairs]
                merged |= {old: new for old, new in zip(before.tolist(), known.tolist()) if old != new}
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*found)], ["a", "b"])

    dealt = met.join(contents, "member").repartition("meeting").sortWithinPartitions("meeting", F.desc("leading"), "member")
    return dealt.select("meeting", "leading", "member", "part", "content").mapInArrow(link, "a long, b long")


def _resolved(merged: dict[int, int], part: int) -> int:
    while part in merged:
        part = merged[part]
    return part


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[Iterator[tuple[bool, list[int], list[int], list[bytes]]]]:
    """Each meeting's leaders, then its other members block by block, from rows sorted that way."""
    names = ("meeting", "leading", "member", "part", "content")
    rows = (row for batch in batches for row in zip(*(strings(batch.column(name)) for name in names)))

    def blocks(meeting: Iterator[tuple]) -> Iterator[tuple[bool, list[int], list[int], list[bytes]]]:
        led = False
        for leading, some in groupby(meeting, key=lambda row: row[1]):
            led = led or leading
            while block := list(islice(some, _BLOCK if led and not leading else None)):
                yield leading, *(list(column) for column in list(zip(*block))[2:])

    for _, meeting in groupby(rows, key=lambda row: row[0]):
        yield blocks(meeting)


def _spread(rows: DataFrame, count: str) -> DataFrame:
    """One copy of each row for every number below ``count``, as ``_at``."""
    return rows.withColumn("_at", F.explode(F.sequence(F.lit(0), F.col(count) - 1)))


def _dealt(count: str) -> Column:
    return F.pmod(F.xxhash64("member"), F.col(count)).cast("int")


def _linked(rows: DataFrame, contents: DataFrame, relation: Relation) -> DataFrame:
    """Links (a, b) that connect whatever the relation connects within groups, for rows (group, member).

    ``rows`` and ``contents`` (member, content) are read several times.
    """
    sizes = rows.groupBy("group").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    small = rows.join(sizes.where(F.col("_rows") <= _BLOCK), "group")
    whole = small.select(F.col("group").alias("meeting"), "member", F.col("member").alias("part"), F.lit(False).alias("leading"))
    links = stored(_compared(whole, contents, relation).distinct(), "links")
    large = stored(
        rows.join(sizes.where(F.col("_rows") > _BLOCK), "group")
        .withColumn("_blocks", F.ceil(F.col("_rows") / _BLOCK).cast("int"))
        .withColumn("_segments", F.ceil(F.col("_blocks") / _SEGMENT).cast("int")),
        "large-groups",
    )
    if large.isEmpty():
        return links
    leaders = large.groupBy("group", F.pmod(F.xxhash64("member", F.lit(1)), F.lit(_LEADERS))).agg(
        F.min("member").alias("member"), F.first("_blocks").alias("_blocks")
    )
    own = F.col("member").alias("part")
    met = _spread(leaders, "_blocks").select(F.xxhash64("group", "_at").alias("meeting"), "member", own, F.lit(True).alias("leading"))
    met = met.union(large.select(F.xxhash64("group", _dealt("_blocks")).alias("meeting"), "member", own, F.lit(False)))
    links = links.union(stored(_compared(met, contents, relation).distinct(), "led-links"))

    parts = components(links).select(F.col("node").alias("member"), "root")
    placed = stored(large.join(parts, "member", "left").withColumn("part", F.coalesce("root", "member")).drop("root"), "parts")
    shares = placed.groupBy("group", "part").agg(F.count(F.lit(1)).alias("_share"))
    largest = shares.groupBy("group").agg(
        F.max_by("part", F.struct("_share", "part")).alias("_largest"), F.sum("_share").alias("_all"), F.max("_share").alias("_most")
    )
    open_groups = largest.where("_most < _all").withColumn("_open", F.ceil((F.col("_all") - F.col("_most")) / _BLOCK).cast("int"))
    open_rows = placed.join(open_groups.select("group", "_largest", "_open"), "group")
    first = _spread(open_rows.where("part != _largest"), "_segments").withColumn("_block", _dealt("_open")).withColumnRenamed("_at", "_segment")
    others = _spread(open_rows, "_open").withColumn("_segment", _dealt("_segments")).withColumnRenamed("_at", "_block")
    meeting = F.xxhash64("group", "_block", "_segment").alias("meeting")
    met = first.select(meeting, "member", "part", F.lit(True).alias("leading")).union(others.select(meeting, "member", "part", F.lit(False)))
    return links.union(stored(_compared(met, contents, relation).distinct(), "late-links"))


def _alike_registers(limit: float) -> Relation:
    def among(found: list[np.ndarray]) -> Likeness:
        table = np.stack(found)
        return lambda row: similarity(table[row], table) >= limit - _ERROR

    return Relation(lambda content: np.frombuffer(content, "<u2"), among)


def _alike_sets(words: int, percent: int) -> Relation:
    def among(sets: list[np.ndarray]) -> Likeness:
        sizes = np.array([len(one) for one in sets])
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        known, place = np.unique(np.concatenate(sets), return_inverse=True)

        def like(row: int) -> np.ndarray:
            own = np.zeros(len(known), np.int64)
            own[place[starts[row] : starts[row] + sizes[row]]] = 1
            shared = np.add.reduceat(own[place], starts)
            return 100 * shared >= percent * (sizes + sizes[row] - shared)

        return like

    return Relation(lambda text: shingle_set(text, words), among)


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The component of every document under links of at least ``percent`` shingle similarity.

    Columns: doc_id, n_shingles, component_id (the smallest doc_id that links
    lead to, itself included) and kept (whether that is the document itself).
    A text without words, or a null one, is linked with nothing.  Rows that
    share a doc_id stand or fall together; a row without one is kept.
    """
    found = stored(sketches(documents, words), "sketches")
    classes = stored(
        found.where("digest is not null and doc_id is not null")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("member"), F.count(F.lit(1)).alias("copies"), F.first("registers").alias("content")),
        "classes",
    )
    width = 2 * BAND
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)),
        lambda band: F.xxhash64(band, F.substring("content", band * width + 1, F.lit(width))),
    )
    met = classes.select("member", F.explode(bands).alias("group"))
    families = components(_linked(met, classes.select("member", "content"), _alike_registers(percent / 100)))
    belonging = families.select(F.col("root").alias("group"), F.col("node").alias("member"))
    belonging = belonging.union(families.select("root", "root").distinct())
    texts = documents.select(F.col("doc_id").cast("long").alias("member"), F.col("text").cast("binary").alias("content"))
    texts = with_ids(texts, belonging.select("member"), "member")
    roots = components(_linked(belonging, texts, _alike_sets(words, percent)))
    shared = (
        classes.where("copies > 1")
        .join(roots, F.col("member") == F.col("node"), "left")
        .select("digest", F.coalesce("root", "member").alias("_shared"), F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("_salt"))
    )
    component = F.coalesce("_shared", "root", "doc_id")
    return (
        found.drop("registers")
        .withColumn("_salt", F.pmod(F.xxhash64("doc_id"), F.lit(_SALTS)).cast("int"))
        .join(shared, ["digest", "_salt"], "left")
        .join(roots, F.col("doc_id") == F.col("node"), "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
    )

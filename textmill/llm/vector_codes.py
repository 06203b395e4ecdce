"""Short codes for vectors: every part of a vector becomes the number of its nearest codebook entry.

Codebooks are refined by Lloyd's rounds over all vectors. Within a task each
block of vectors is arranged as one cover tree per part: a node is a ball
around one of its points, and its children are balls of half the radius. If one entry is nearer
to a ball than any other by more than its diameter, the triangle inequality
assigns the whole subtree, whose sum is a difference of two running sums. Only
other nodes are split, and compared point by point once few points are left.
So trees grow no deeper than a round needs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from textmill.llm.batches import quoted, slices, with_batch_columns
from textmill.session import ship_library

# A component becomes the integer below this many times its value.
SCALE = 256

# Nodes with at most this many points are compared point by point.
LEAF_POINTS = 24

# Distances compared at a time, which bounds their memory.
DISTANCES = 4 << 20


@dataclass(frozen=True)
class Codebooks:
    """Integer entries by part, entry and position within the part."""

    entries: np.ndarray

    @property
    def dimensions(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def sha256(self) -> str:
        """Digest of all entries' decimal integers, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Components as whole numbers, held as 64-bit floats; exact below 2^24."""
    return np.floor(SCALE * vectors.astype(np.float64))


def nearest(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The nearest of ``entries`` to each point; of equally near ones the first."""
    found = np.empty(len(points), np.int64)
    lengths, step = (entries ** 2).sum(axis=1), max(1, DISTANCES // len(entries))
    for at in range(0, len(points), step):
        # The point's own length is the same for all entries.
        found[at:at + step] = (lengths - 2 * points[at:at + step] @ entries.T).argmin(axis=1)
    return found


def _halved(points: np.ndarray, node: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cover the points of each node by balls of half its radius around some of them.

    ``node`` numbers the nodes in ascending order. Returns each point's ball and
    its distance from the centre; centres of one node lie further apart than
    the new radius.
    """
    ball, gaps = np.empty(len(points), np.int64), np.empty(len(points))
    rest, made = np.arange(len(points)), 0
    while len(rest):
        first = np.concatenate([[True], np.diff(node[rest]) > 0])
        number = np.cumsum(first) - 1
        gap = np.sqrt(((points[rest] - points[rest[first]][number]) ** 2).sum(axis=1))
        near = gap <= radius[node[rest]] / 2
        ball[rest[near]], gaps[rest[near]] = made + number[near], gap[near]
        rest, made = rest[~near], made + number[-1] + 1
    return ball, gaps


def assign(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign ``points`` to their nearest entries, whole subtrees at a time.

    Returns the points' order in the tree, where each subtree begins in it,
    and the entry of each subtree.
    """
    order, starts, chosen = [], [], []
    done = 0

    def settle(members: np.ndarray, begins: np.ndarray, entry: np.ndarray) -> None:
        nonlocal done
        order.append(members)
        starts.append(begins + done)
        chosen.append(entry)
        done += len(members)

    # The frontier: points by node, each node's first place, centre and radius.
    members, begins, centres = np.arange(len(points)), np.zeros(1, np.int64), points[:1]
    radius = np.sqrt(((points - points[0]) ** 2).sum(axis=1)).max(keepdims=True)
    while len(members):
        sizes = np.diff(np.append(begins, len(members)))
        entry = nearest(centres, entries)
        clear = radius == 0
        if len(entries) > 1:
            step = max(1, DISTANCES // len(entries))
            for at in range(0, len(centres), step):
                gaps = ((centres[at:at + step, None] - entries) ** 2).sum(axis=2)
                two = np.sqrt(np.partition(gaps, 1, axis=1)[:, :2])
                # A little more than the diameter, for rounding.
                clear[at:at + step] |= two[:, 1] - two[:, 0] > 2 * radius[at:at + step] + 1e-6 * (1 + two[:, 1])
        else:
            clear[:] = True
        few = ~clear & (sizes <= LEAF_POINTS)
        whole, single = np.repeat(clear, sizes), np.repeat(few, sizes)
        settle(members[whole], np.cumsum(sizes[clear]) - sizes[clear], entry[clear])
        leaves = members[single]
        settle(leaves, np.arange(len(leaves)), nearest(points[leaves], entries))
        going = ~clear & ~few
        members = members[~whole & ~single]
        if not len(members):
            break
        node = np.repeat(np.arange(np.count_nonzero(going)), sizes[going])
        ball, gaps = _halved(points[members], node, radius[going])
        by_ball = np.lexsort((gaps, ball, node))
        members, ball, gaps = members[by_ball], ball[by_ball], gaps[by_ball]
        begins = np.flatnonzero(np.concatenate([[True], np.diff(ball) != 0]))
        # A ball's points are sorted by distance: the centre comes first.
        centres = points[members[begins]]
        radius = gaps[np.append(begins[1:], len(gaps)) - 1]
    return np.concatenate(order), np.concatenate(starts), np.concatenate(chosen)


def _usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    return (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return scaled(vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1))


def _refined(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """One round: every entry becomes the mean of its parts, rounded down; unused ones stay."""
    entries = books.entries
    parts, count, width = entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(entries.shape, np.int64), np.zeros((parts, count), np.int64)
        for batch in batches:
            for piece in slices(batch, 0):
                matrix = _matrix(piece.column(0))
                for part in range(parts):
                    points = matrix[:, part * width:(part + 1) * width]
                    order, starts, chosen = assign(points, entries[part].astype(np.float64))
                    running = np.zeros((len(order) + 1, width), np.int64)
                    np.cumsum(points[order].astype(np.int64), axis=0, out=running[1:])
                    ends = np.append(starts[1:], len(order))
                    np.add.at(sums[part], chosen, running[ends] - running[starts])
                    np.add.at(counts[part], chosen, ends - starts)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]),
             pa.array(sums[part, entry].tolist(), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])

    partial = vectors.mapInArrow(run, "part bigint, entry bigint, n bigint, sums array<bigint>")
    totals = partial.groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
    refined = entries.copy()
    for row in totals.collect():
        refined[row.part, row.entry] = [total // row.n for total in row.sums]
    return Codebooks(refined)


def fit(df: DataFrame, vector: str = "embedding", vec_id: str = "vec_id", parts: int = 16,
        entries: int = 64, rounds: int = 2) -> Codebooks:
    """Codebooks with at most 256 ``entries`` for each of ``parts`` equal parts, from all vectors.

    They start from the vectors with the smallest ids. Null vectors and those
    with null or non-finite components take no part; nor do vectors whose
    length differs from that of the first usable one or cannot be cut evenly.
    An empty table gives codebooks without entries.
    """
    ship_library(df.sparkSession)
    vectors = df.select(F.col(quoted(vec_id)).alias("id"), F.col(quoted(vector)).alias("vector")).where(
        _usable(F.col("vector")) & (F.size("vector") % parts == 0))
    first = vectors.orderBy("id", "vector").limit(entries).collect()
    if not first:
        return Codebooks(np.zeros((parts, 0, 0), np.int64))
    size = len(first[0].vector)
    vectors = vectors.where(F.size("vector") == size)
    if any(len(row.vector) != size for row in first):
        first = vectors.orderBy("id", "vector").limit(entries).collect()
    start = scaled(np.array([row.vector for row in first])).astype(np.int64)
    books = Codebooks(start.reshape(len(first), parts, -1).transpose(1, 0, 2).copy())
    for _ in range(rounds):
        books = _refined(vectors.select("vector"), books)
    return books


def encode(df: DataFrame, books: Codebooks, vector: str = "embedding", drop: tuple[str, ...] = ()) -> DataFrame:
    """The usable rows of ``df`` with the ``code`` of ``vector`` and its squared ``error``.

    A code has two hexadecimal digits for each part. Rows whose vector is null,
    has null or non-finite components or another length than the codebooks are
    left out. Columns already called ``code`` or ``error`` are replaced, those
    in ``drop`` are left out; repeated rows stay and get equal codes.
    """
    entries = books.entries
    parts, _, width = entries.shape

    def make_worker():
        def worker(vectors: pa.Array) -> list[pa.Array]:
            matrix = _matrix(vectors)
            codes, errors = np.empty((len(matrix), parts), np.uint8), np.zeros(len(matrix))
            for part in range(parts):
                points, own = matrix[:, part * width:(part + 1) * width], entries[part].astype(np.float64)
                order, starts, chosen = assign(points, own)
                codes[order, part] = np.repeat(chosen, np.diff(np.append(starts, len(order))))
                errors += ((points - own[codes[:, part]]) ** 2).sum(axis=1)
            offsets = np.arange(len(matrix) + 1, dtype=np.int32) * 2 * parts
            text = pa.StringArray.from_buffers(len(matrix), pa.py_buffer(offsets.tobytes()),
                                               pa.py_buffer(codes.tobytes().hex().encode()))
            return [text, pa.array(errors.astype(np.int64))]

        return worker

    fields = StructType([StructField("code", StringType()), StructField("error", LongType())])
    column = F.col(quoted(vector))
    usable = df.where(_usable(column) & (F.size(column) == books.dimensions))
    return with_batch_columns(usable, vector, fields, make_worker, drop)

"""Near duplicates by SimHash: fingerprints that few bits part, found by meeting in the middle.

Two 64-bit fingerprints at most ``2 h`` bits apart have a common variant at most ``h`` bits from
either. So every fingerprint emits all its variants within ``h`` bits, and equal variants meet.
To keep the shuffle small, variants travel in cells: a cell holds all variants that agree in some
low bits, a fingerprint is sent once to each cell that one of its variants lies in, and the cell's
task writes the variants out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations
from math import ceil, comb, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from kvforge.llm.components import connected_components
from kvforge.session import broadcast_if_small, checkpoint_root

BITS = 64
SEED = 42
# Characters of a text whose words are held at a time.
PIECE = 1 << 20
# Variants in a cell, and those of them that its task holds at a time.
CELL = 2_000_000
HELD = 400_000
# Most prints in a cell, by how many bits a fuller one is dealt anew, and how many of those are
# broadcast.
CROWD = 50_000
FURTHER = 6
CROWDED = 10_000

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _hashes(text: bytes, shingle: int) -> Iterator[np.ndarray]:
    """XXH64 of every shingle of a text, a piece of the text at a time."""
    at, held = 0, []
    first = True
    while at < len(text) or first:
        cut = _SPACE.search(text, at + PIECE) if at + PIECE < len(text) else None
        end = cut.start() if cut else len(text)
        words = held + text[at:end].lower().split()
        at = end
        if len(words) < shingle and at < len(text):
            held = words
            continue
        if not words or (not first and len(words) < shingle):
            return
        joined = b" ".join(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes + 1) - 1
        starts = (ends - sizes).tolist()
        last = ends[min(shingle, len(words)) - 1 :].tolist()
        xxh = xxhash.xxh64_intdigest
        yield np.fromiter((xxh(joined[s:e], SEED) for s, e in zip(starts, last)), np.uint64, len(last))
        first = False
        held = words[len(words) - shingle + 1 :] if shingle > 1 else []


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The signed 64-bit fingerprint: a bit is set if it is in over half of the shingles' hashes."""
    ones, total = np.zeros(BITS, np.int64), 0
    for hashes in _hashes(text or b"", shingle):
        for part in np.array_split(hashes, len(hashes) // 65536 + 1):
            ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle: int = 4) -> Column:
    """The fingerprint of a text's word shingles as a signed bigint.

    ASCII letters are lower-cased, words end at ASCII white space, repeats count. A text with
    fewer words than a shingle is one shingle; a text without words, or null, gives zero.
    """

    @arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return fingerprints(text.cast("binary"))


def _flips(bits: list[int], most: int) -> list[int]:
    """Masks with at most ``most`` of the given bits set."""
    return [sum(1 << b for b in chosen) for n in range(most + 1) for chosen in combinations(bits, n)]


def _meetings(prints: np.ndarray, left: np.ndarray, free: list[int], cell: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in ``prints`` whose variants meet; enough pairs to connect all that do.

    ``left`` says how many of the ``free`` bits each print may still flip. Where there are too
    many variants to hold, they are halved by the next bit.
    """
    sizes = [sum(comb(len(free), n) for n in range(k + 1)) for k in range(int(left.max(initial=0)) + 1)]
    if sum(int((left == k).sum()) * size for k, size in enumerate(sizes)) > cell and free:
        bit, rest = free[0], free[1:]
        own = (prints >> np.uint64(bit)) & np.uint64(1)
        for side in (0, 1):
            after = left - (own != side)
            stay = np.flatnonzero(after >= 0)
            if len(stay) > 1:
                for a, b in _meetings(prints[stay], after[stay], rest, cell):
                    yield stay[a], stay[b]
        return
    base = prints & np.uint64(sum(1 << b for b in free))
    made, owner = [], []
    for k in range(len(sizes)):
        those = np.flatnonzero(left == k)
        masks = np.array(_flips(free, k), np.uint64)
        made.append((base[those][:, None] ^ masks[None, :]).ravel())
        owner.append(np.repeat(those, len(masks)))
    variants, owners = np.concatenate(made), np.concatenate(owner)
    ordered = np.sort(variants)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(shared):
        at = np.minimum(np.searchsorted(shared, variants), len(shared) - 1)
        met = shared[at] == variants
        at, owners = at[met], owners[met]
        leader = np.full(len(shared), len(prints))
        np.minimum.at(leader, at, owners)
        pairs = np.unique(leader[at] * len(prints) + owners)
        yield pairs // len(prints), pairs % len(prints)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position linked with each of ``n`` positions."""
    root = np.arange(n)
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            return root
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]


def _deal(rows: DataFrame, bits: int, more: int, half: int) -> DataFrame:
    """Rows ``(print, cell)`` of cells that agree in ``bits`` low bits, dealt anew by ``more`` further ones.

    A print goes to every cell that one of its variants lies in.
    """
    above = range(bits, bits + more)
    flips = F.explode(F.array(*[F.lit(m).cast("bigint") for m in _flips(list(above), half)]))
    constant = lambda number: F.lit(number).cast("bigint")
    own = F.col("print").bitwiseAND(constant(sum(1 << b for b in above))).bitwiseXOR(F.col("flip"))
    flipped = F.col("print").bitwiseAND(constant((1 << (bits + more)) - 1)).bitwiseXOR(F.col("cell"))
    return (
        rows.select("print", "cell", flips.alias("flip"))
        .select("print", F.col("cell").bitwiseOR(own).alias("cell"))
        .where(F.bit_count(flipped) <= half)
    )


def near_links(prints: DataFrame, max_distance: int = 4, cell: int = CELL, crowd: int = CROWD) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints at most ``max_distance`` bits apart.

    ``prints`` has distinct values in its one bigint column. Not every pair is listed, but any two
    that are close enough are joined by a path of such links. Cells with more than ``crowd`` prints,
    as texts from one template give, are dealt anew by further bits until none is left.
    """
    if max_distance % 2 or max_distance < 0:
        raise ValueError("max_distance must be even: half of it is the reach of a variant")
    checkpoint_root(prints.sparkSession)
    half = max_distance // 2
    total = prints.count() * sum(comb(BITS, n) for n in range(half + 1))
    bits = min(max(ceil(log2(max(total, 1) / cell)), 0), 40)

    def meet_in(bits: int):
        low = np.uint64((1 << bits) - 1)

        def meet(table: pa.Table) -> pa.Table:
            values = table.column(0).to_numpy().view(np.uint64)
            flipped = np.bitwise_count((values & low) ^ table.column(1).to_numpy().view(np.uint64))
            root = np.arange(len(values))
            for a, b in _meetings(values, half - flipped.astype(np.int64), list(range(bits, BITS)), min(cell, HELD)):
                close = np.bitwise_count(values[a] ^ values[b]) <= max_distance
                root = _roots(len(values), np.concatenate([np.arange(len(values)), a[close]]), np.concatenate([root, b[close]]))
            linked = np.flatnonzero(root != np.arange(len(values)))
            signed = values.view(np.int64)
            return pa.table({"a": signed[linked], "b": signed[root[linked]]})

        return meet

    rows = _deal(prints.select(F.col(prints.columns[0]).alias("print"), F.lit(0).cast("bigint").alias("cell")), 0, bits, half)
    links = None
    while rows is not None:
        crowded = rows.groupBy("cell").count().where(F.col("count") > crowd).select("cell").checkpoint()
        now, rest = rows, None
        if bits + FURTHER < BITS and not crowded.isEmpty():
            crowded = broadcast_if_small(crowded, CROWDED)
            now = rows.join(crowded, "cell", "left_anti").select("print", "cell")
            rest = _deal(rows.join(crowded, "cell", "left_semi"), bits, FURTHER, half).checkpoint()
        found = now.groupBy("cell").applyInArrow(meet_in(bits), "a bigint, b bigint")
        links = found if links is None else links.unionByName(found)
        rows, bits = rest, bits + FURTHER
    return links.distinct()


def near_groups(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: one row per row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most ``max_distance``
    bits. ``docs`` needs ``doc_id`` and ``text``; further columns are not read. Texts without
    words, null ones included, share the fingerprint zero and are linked like any others. Rows
    without a ``doc_id`` take part, but name no group: it is null only if no row of it has one.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select("doc_id", simhash(F.col("text"), shingle).alias("fingerprint")).checkpoint()
    # Equal fingerprints are one node, so groups of exact copies never meet in a task.
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")).checkpoint()
    groups = connected_components(near_links(prints.select("fingerprint"), max_distance))
    rooted = prints.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("root")
    ).checkpoint()
    # Saved, so that Spark can split the rows of a very large group in the join.
    named = rooted.groupBy("root").agg(F.min("smallest").alias("component_id")).checkpoint()
    return rows.join(rooted.join(named, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """The rows of ``docs``, all columns, without those that a smaller ``doc_id`` of their group covers.

    Rows without a ``doc_id`` stay, since nothing can name them.
    """
    dropped = (
        near_groups(docs, shingle, max_distance)
        .where("doc_id <> component_id")
        .select(F.col("doc_id").alias("_dropped_id"))
        .distinct()
    )
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped_id"], "left_anti")

"""Passages that stand in several documents, found by merging Burrows-Wheeler transforms.

A string of ``length`` bytes repeats if an earlier document has it too. Sorting all suffixes of a
corpus would move every byte many times, so only text that may repeat is sorted:

1. Documents are dealt into shards. Each string has a least hash among its parts; successive
   strings with the same one form a snippet. Shards exchange these hashes, and snippets whose hash
   nobody else has can't repeat.
2. Snippets with the same hash meet in one task. It sorts the suffixes of part after part of them,
   and merges the parts' Burrows-Wheeler transforms by refining how they interleave, one byte
   further each time. What still lies together after ``length`` rounds is a repeated string.
3. Every shard learns which of its strings an earlier document has, and removes their bytes.

Equal snippets of a shard travel once, so the inside of a passage that millions of documents share
is small. Snippets at its ends also hold text of each document's own, and all have the same hash. Where
too many different ones do, their strings travel instead, each to a task that its whole text decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvforge.session import checkpoint_root

LENGTH = 50
# Bytes of text in a shard, bytes of the corpus whose snippets are compared at a time, and bytes that
# are sorted at a time.
SHARD = 2 << 20
MEETING = 4 << 20
PART = 1 << 20
# Every shard writes to every task, so beyond so many tasks each compares several slices, one after the
# other, instead. It holds the text of all its slices, hence the most of them.
TASKS = 256
SLICES = 16
# Most different snippets with one hash that meet in one task.
CROWD = 1 << 14
# Most strings in a snippet: one bit each tells whether it repeats.
RUN = 32

# Places that are hashed at a time, few enough for a core's cache.
_CACHED = 1 << 14
_NONE = np.iinfo(np.int64).max
_MIX = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
_ODD, _ODD2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD
    return (x ^ (x >> np.uint64(29))) * _ODD2


def _hashes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes of all parts of the text, the least one in each string, and the size of a part."""
    part = 1 << max((2 * length // 3).bit_length() - 1, 0)
    window = length - part + 1
    hashes, least = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    for at in range(0, len(text) - length + 1, _CACHED):
        found, size, step = _MIX[text[at : at + _CACHED + length - 1]], 1, int(_ODD)
        while size < part:
            found = found[:-size] * np.uint64(step) + found[size:]
            size, step = 2 * size, step * step % (1 << 64)
        found = _scramble(found)
        low, span = found, 1
        while 2 * span <= window:
            low, span = np.minimum(low[:-span], low[span:]), 2 * span
        if rest := window - span:
            low = np.minimum(low[:-rest], low[rest:])
        last = at + _CACHED + length > len(text)
        hashes.append(found if last else found[:_CACHED])
        least.append(low)
    return np.concatenate(hashes), np.concatenate(least), part


def _planes(numbers: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second ones, and so on, which compresses better."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _numbers(planes: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places from each start on, as many as its size."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _slots(hashes: np.ndarray, tasks: int) -> np.ndarray:
    """A task for each hash, in the upper half, and a number to tell hashes apart there."""
    mixed = _scramble(hashes)
    return ((mixed >> np.uint64(32)) % np.uint64(tasks) << np.uint64(32)) | (mixed & np.uint64(0xFFFFFFFF))


def _grouped(slots: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by slot, then name, and where in it a new pair of them begins."""
    order = np.lexsort([names, slots])
    first = np.ones(len(order), bool)
    first[1:] = (names[order][1:] != names[order][:-1]) | (slots[order][1:] != slots[order][:-1])
    return order, first


@dataclass
class Shared:
    """What a shard compares with others, in order of the tasks it meets them in: first string,
    strings, document, and group of equal ones. For each group: an example, the least document id,
    the slot."""

    starts: np.ndarray
    strings: np.ndarray
    docs: np.ndarray
    group: np.ndarray
    examples: np.ndarray
    earliest: np.ndarray
    slots: np.ndarray


@dataclass
class Snippets:
    """The snippets of a shard: first string, strings, document, slot; ``slots`` are the distinct ones.
    ``parts`` has the hash of the part at each place; those at ``cover`` from its start on cover a string."""

    tasks: int
    parts: np.ndarray
    cover: tuple[int, ...]
    starts: np.ndarray
    strings: np.ndarray
    docs: np.ndarray
    names: np.ndarray
    slots: np.ndarray
    slot: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, text: np.ndarray, sizes: np.ndarray, length: int, tasks: int) -> Snippets:
        if len(text) < length:
            none = np.zeros(0, np.int64)
            return cls(tasks, none.astype(np.uint64), (), none, none, none, none.astype(np.uint64), none.astype(np.uint64), none, none)
        parts, least, part = _hashes(text, length)
        ends = np.cumsum(sizes)
        inside = np.ones(len(text), bool)
        tail = np.minimum(sizes, length - 1)
        inside[_spread(ends - tail, tail)] = False
        inside = inside[: len(least)]
        new = np.ones(len(least), bool)
        new[1:] = (least[1:] != least[:-1]) | ~inside[:-1]
        starts = np.flatnonzero(new & inside)
        last = np.ones(len(least), bool)
        last[:-1] = new[1:] | ~inside[1:]
        strings = np.flatnonzero(last & inside) - starts + 1
        run = min(RUN, length)
        cuts = -(-strings // run)
        nth = _spread(np.zeros_like(cuts), cuts)
        starts, strings = np.repeat(starts, cuts) + run * nth, np.minimum(np.repeat(strings, cuts) - run * nth, run)
        distinct, slot, times = np.unique(_slots(least[starts], tasks), return_inverse=True, return_counts=True)
        back = length - part
        cover = (0, back) if back <= part else (0, back // 2, back)
        found = cls(tasks, parts, cover, starts, strings, np.searchsorted(ends, starts, "right"), parts[:0], distinct, slot, times)
        found.names = found.named(starts, strings)
        return found

    def named(self, starts: np.ndarray, strings: np.ndarray) -> np.ndarray:
        """A hash of all the text of snippets."""
        names = strings.astype(np.uint64)
        for string in (starts, starts + strings - 1):  # the first and the last one cover a snippet
            for ahead in self.cover:
                names = names * _ODD + self.parts[string + ahead]
        return names

    def several(self) -> np.ndarray:
        """The places in ``slots`` that several different snippets have, then how many these are."""
        those = np.flatnonzero(self.times[self.slot] > 1)
        order, first = _grouped(self.slot[those], self.names[those])
        place, different = np.unique(self.slot[those[order[first]]], return_counts=True)
        return np.stack([place, different])[:, different > 1].astype("<u4")

    def shared(self, replies: list[dict], doc_ids: np.ndarray) -> Shared:
        """The snippets that may repeat. Those of crowded slots are taken apart into their strings."""
        known, crowded = self.times > 1, np.zeros(len(self.times), bool)
        for reply in replies:
            if reply["kind"] == 0:
                low, high = self.part(self.slots, reply["task"])
                bits = np.unpackbits(np.frombuffer(reply["data"], np.uint8).reshape(2, -1), axis=1, count=high - low).astype(bool)
                known[low:high] |= bits[0]
                crowded[low:high] = bits[1]
        those = np.flatnonzero(known[self.slot])
        apart = crowded[self.slot[those]]
        those, split = those[~apart], those[apart]
        starts, strings, docs, names, slots = (x[those] for x in (self.starts, self.strings, self.docs, self.names, self.slots[self.slot]))
        if len(split):
            single = _spread(self.starts[split], self.strings[split])
            one = np.ones_like(single)
            own = self.named(single, one)
            starts, strings, names = np.append(starts, single), np.append(strings, one), np.append(names, own)
            docs, slots = np.append(docs, np.repeat(self.docs[split], self.strings[split])), np.append(slots, _slots(own, self.tasks))
        order, first = _grouped(slots, names)
        group, docs = np.cumsum(first) - 1, docs[order]
        earliest = np.full(int(first.sum()), _NONE)
        np.minimum.at(earliest, group, doc_ids[docs])
        return Shared(starts[order], strings[order], docs, group, np.flatnonzero(first), earliest, slots[order[first]])

    @staticmethod
    def slices(slots: np.ndarray, task: int, slices: int) -> np.ndarray:
        """Where in ``slots`` the slices of a task begin, then where the last one ends."""
        steps = (np.arange(slices + 1, dtype=np.uint64) << np.uint64(32)) // np.uint64(slices)
        return np.searchsorted(slots, np.uint64(task << 32) + steps)

    @staticmethod
    def part(slots: np.ndarray, task: int) -> tuple[int, int]:
        return tuple(np.searchsorted(slots, [np.uint64(task << 32), np.uint64((task + 1) << 32)]).tolist())


def _ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the order of their keys, and each place's rank; equal keys have the same one."""
    order = np.argsort(keys)
    ordered, rank = keys[order], np.zeros(len(keys), np.int64)
    rank[order[1:]] = np.cumsum(ordered[1:] != ordered[:-1])
    return order, rank


def _suffixes(text: np.ndarray, length: int) -> np.ndarray:
    """The places in a text, sorted by the ``length`` letters from there on. Ranks of several
    successive stretches make up the next, longer one's key."""
    n, letters, known, width, joined = len(text), text.astype(np.int64), 1, 9, 7
    while True:
        padded = np.concatenate([letters, np.zeros(known * joined, np.int64)])
        key = padded[:n].copy()
        for ahead in range(known, known * joined, known):
            key <<= width
            key += padded[ahead : ahead + n]
        order, rank = _ranked(key)
        known *= joined
        if known >= length:
            return order
        letters, width = rank + 1, n.bit_length()
        joined = 63 // width


def merge_transforms(transforms: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """How the suffixes of several transforms interleave when sorted by their first ``length`` bytes.

    Gives each one's number in the row of transforms laid end to end, and its block: suffixes of a
    block agree in all ``length`` bytes. No suffix is compared; each round puts every suffix behind
    the bytes that its transform gives for it, which extends the known order by as many. They are
    as many as fit in 16 bits, since numbers of that size are sorted in linear time.
    """
    letters = np.concatenate(transforms)
    kind = np.uint8 if len(transforms) < 256 else np.uint32
    source = np.repeat(np.arange(len(transforms), dtype=kind), [len(t) for t in transforms])
    used = np.bincount(letters) > 0
    letters, base = (np.cumsum(used) - 1).astype(np.uint16)[letters], max(int(used.sum()), 2)
    # From each suffix to the one that is a letter longer, in the same transform.
    order = np.argsort(letters, kind="stable")
    longer = np.empty(len(letters), np.int64)
    longer[order[np.argsort(source[order], kind="stable")]] = np.arange(len(letters))
    several, ahead, step = letters, letters, 1
    while base ** (step + 1) <= 1 << 16 and step < length:
        ahead = ahead[longer]
        several = several + ahead * np.uint16(base**step)
        step += 1

    block = np.zeros(len(letters), np.int32)
    here = np.empty_like(letters)
    for added in [several] * (length // step) + [letters] * (length % step):
        here[np.argsort(source, kind="stable")] = added
        order = np.argsort(here, kind="stable")
        source, block, sorted_ = source[order], block[order], here[order]
        np.cumsum((block[1:] != block[:-1]) | (sorted_[1:] != sorted_[:-1]), out=block[1:])
        block[0] = 0
    number = np.empty(len(letters), np.int64)
    number[np.argsort(source, kind="stable")] = np.arange(len(letters))
    return number, block


def _earliest(text: np.ndarray, sizes: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """For every string in distinct, sorted snippets: the least document id of any that has it."""
    places, transforms, owners, stops, base = [], [], [], [], 0
    ends = np.cumsum(sizes)
    cuts = np.searchsorted(ends, np.arange(PART, ends[-1] + PART, PART), "left") + 1
    for low, high in zip([0, *cuts[:-1]], cuts):
        high = min(high, len(sizes))
        if low >= high:
            continue
        some = sizes[low:high]
        letters = np.zeros(int(some.sum()) + len(some), np.uint16)
        first = np.cumsum(some + 1) - some - 1
        letters[_spread(first, some)] = text[ends[low] - sizes[low] : ends[high - 1]].astype(np.uint16) + 1
        stop = np.repeat(first + some, some + 1)
        order = _suffixes(letters, length)
        transforms.append(letters[order - 1])
        places.append(order + base)
        owners.append(np.repeat(np.arange(low, high), some + 1))
        stops.append(stop + base)
        base += len(letters)
    number, block = merge_transforms(transforms, length)
    place = np.concatenate(places)[number]
    owner, stop = np.concatenate(owners), np.concatenate(stops)
    whole = stop[place] - place >= length
    place, block = place[whole], block[whole]
    least = np.full(int(block.max(initial=0)) + 1, _NONE)
    np.minimum.at(least, block, docs[owner[place]])
    found = np.full(base, _NONE)
    found[place] = least[block]
    return found[np.sort(place)]


def _compare(counts: np.ndarray, docs: np.ndarray, text: np.ndarray, length: int) -> np.ndarray:
    """A bit for each string of each snippet: whether a document before the snippet's own has it."""
    sizes = counts.astype(np.int64) + length - 1
    width = int(sizes.max()) + 1
    rows = np.zeros((len(sizes), width), np.uint8)
    rows[np.repeat(np.arange(len(sizes)), sizes), _spread(np.zeros_like(sizes), sizes)] = text
    rows[:, -1] = counts  # never zero, so that no byte at the end is lost
    _, example, same = np.unique(rows.view(f"S{width}").ravel(), return_index=True, return_inverse=True)
    docs_of = np.full(len(example), _NONE)
    np.minimum.at(docs_of, same, docs)
    strings = counts[example].astype(np.int64)
    sizes = strings + length - 1
    flat = rows[np.repeat(example, sizes), _spread(np.zeros_like(sizes), sizes)]
    # A snippet that shares its hash with no other one needs no comparison.
    key = _hashes(flat, length)[1][np.cumsum(sizes) - sizes]
    _, group, times = np.unique(key, return_inverse=True, return_counts=True)
    mixed = times[group] > 1
    earliest = np.repeat(docs_of, strings)
    if mixed.any():
        earliest[np.repeat(mixed, strings)] = _earliest(flat[np.repeat(mixed, sizes)], sizes[mixed], docs_of[mixed], length)
    table = np.full((len(example), RUN), _NONE)
    table[np.repeat(np.arange(len(example)), strings), _spread(np.zeros_like(strings), strings)] = earliest
    return np.packbits(table[same] < docs[:, None], axis=1, bitorder="little").view("<u4").ravel()


def _shards(docs: DataFrame, size: int) -> DataFrame:
    """``(shard, bytes, doc_ids, sizes, text)``: documents side by side, compressed."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, texts, held = TaskContext.get().partitionId() << 32, [], [], 0

        def row() -> pa.RecordBatch:
            data = pa.compress(b"".join(texts), codec="zstd", asbytes=True)
            return pa.RecordBatch.from_pydict(
                {"shard": [number], "bytes": [held], "doc_ids": [ids], "sizes": [[len(t) for t in texts]], "text": [data]},
                schema=pa.schema(
                    [("shard", pa.int64()), ("bytes", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("text", pa.binary())]
                ),
            )

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                texts.append(text.as_py() or b"")
                held += len(texts[-1])
                if held >= size:
                    yield row()
                    number, ids, texts, held = number + 1, [], [], 0
        if ids:
            yield row()

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        deal, "shard bigint, bytes bigint, doc_ids array<bigint>, sizes array<bigint>, text binary"
    )


def _meetings(total: int, meeting: int, most_tasks: int) -> tuple[int, int]:
    """The tasks that shards meet in, and the slices of each."""
    slices = min(total // (meeting * most_tasks) + 1, SLICES)
    return total // (meeting * slices) + 1, slices


def repeated_text(
    docs: DataFrame, length: int = LENGTH, shard: int = SHARD, meeting: int = MEETING, crowd: int = CROWD, most_tasks: int = TASKS
) -> DataFrame:
    """``(doc_id, n_bytes, removed, kept)``: one row per row of ``docs (doc_id, text)``.

    Texts count as UTF-8 bytes. ``removed`` lists the runs ``(start, end)`` of bytes that lie in any
    string of ``length`` bytes which also starts in a document with a smaller ``doc_id``; ``kept``
    holds the others. A null text is an empty one. Documents with the same id, or none, don't count
    as earlier than each other; any id is earlier than none. A task holds one document whole.
    """
    checkpoint_root(docs.sparkSession)
    shards = _shards(docs, shard).checkpoint()
    total = shards.agg(F.sum("bytes")).first()[0] or 0
    tasks, slices = _meetings(total, meeting, most_tasks)
    no_id = _NONE - 1

    def opened(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, Snippets]:
        data = pa.decompress(row["text"], row["bytes"], codec="zstd", asbytes=True) if row["bytes"] else b""
        text, sizes = np.frombuffer(data, np.uint8), np.array(row["sizes"], np.int64)
        ids = np.array([no_id if n is None else n for n in row["doc_ids"]], np.int64)
        return text, sizes, ids, Snippets.of(text, sizes, length, tasks)

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for n in range(batch.num_rows):
                yield batch.slice(n, 1).to_pylist()[0]

    def tell_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            found = opened(row)[3]
            slots, (places, different) = found.slots, found.several()
            met = np.unique(slots >> np.uint64(32)).astype(np.int64).tolist()
            parts = [Snippets.part(slots, task) for task in met]
            cuts = [np.searchsorted(places, part) for part in parts]
            yield pa.RecordBatch.from_pydict(
                {
                    "task": pa.array(met, pa.int64()),
                    "shard": pa.array([row["shard"]] * len(met), pa.int64()),
                    "data": pa.array([_planes(np.diff(slots[a:b].astype("<u4"), prepend=np.uint32(0))) for a, b in parts], pa.binary()),
                    "several": pa.array(
                        [np.stack([places[i:j] - np.uint32(a), different[i:j]]).tobytes() for (a, _), (i, j) in zip(parts, cuts)], pa.binary()
                    ),
                }
            )

    def match_hashes(table: pa.Table) -> pa.Table:
        lists = [np.cumsum(_numbers(d.as_py(), "<u4"), dtype=np.uint32) for d in table["data"]]
        every = np.concatenate(lists)
        ordered = np.sort(every)
        # None of these is beyond the last place, where the largest one itself stands.
        twice = np.append(np.unique(ordered[1:][ordered[1:] == ordered[:-1]]), ordered[-1:])
        at = np.searchsorted(twice[:-1], every)
        met = (twice[at] == every) & (at < len(twice) - 1)
        ends = np.cumsum([len(x) for x in lists])
        different = np.ones(len(every), np.int64)
        for end, hashes, several in zip(ends, lists, table["several"]):
            places, counts = np.frombuffer(several.as_py(), "<u4").reshape(2, -1)
            different[end - len(hashes) + places] = counts
        crowded = np.where(met, np.bincount(at[met], different[met], len(twice))[at], different) > crowd
        bits = [np.packbits(x, axis=1).tobytes() for x in np.split(np.stack([met, crowded]), ends[:-1], axis=1)]
        return pa.table({"shard": table["shard"], "task": table["task"], "kind": pa.array([0] * len(bits), pa.int32()), "data": pa.array(bits, pa.binary())})

    def tell_snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            text, _, ids, found = opened(row)
            shared = found.shared(row["replies"] or [], ids)
            met = np.unique(shared.slots >> np.uint64(32)).astype(np.int64).tolist()
            out = {"task": met, "shard": [row["shard"]] * len(met), "slices": [], "counts": [], "docs": [], "text": []}
            for task in met:
                cuts = Snippets.slices(shared.slots, task, slices)
                those = shared.examples[cuts[0] : cuts[-1]]
                strings = shared.strings[those]
                out["slices"].append(np.diff(cuts).astype("<u4").tobytes())
                out["counts"].append(strings.astype(np.uint8).tobytes())
                out["docs"].append(_planes(shared.earliest[cuts[0] : cuts[-1]]))
                out["text"].append(pa.compress(text[_spread(shared.starts[those], strings + length - 1)], codec="zstd", asbytes=True))
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([(k, pa.int64() if k in ("task", "shard") else pa.binary()) for k in out]))

    def match_snippets(table: pa.Table) -> pa.Table:
        # Each shard's snippets and their text, cut into slices.
        counts, docs, texts = [], [], []
        for size, count, doc, text in zip(*(table[name] for name in ("slices", "counts", "docs", "text"))):
            ends = np.cumsum(np.frombuffer(size.as_py(), "<u4"))[:-1]
            strings = np.frombuffer(count.as_py(), np.uint8)
            places = np.concatenate([[0], np.cumsum(strings.astype(np.int64) + length - 1)])
            data = np.frombuffer(pa.decompress(text.as_py(), int(places[-1]), codec="zstd", asbytes=True), np.uint8)
            counts.append(np.split(strings, ends))
            docs.append(np.split(_numbers(doc.as_py(), "<i8"), ends))
            texts.append(np.split(data, places[ends]))
        told = [[] for _ in counts]
        for count, doc, text in zip(zip(*counts), zip(*docs), zip(*texts)):
            if any(len(c) for c in count):
                bits = _compare(np.concatenate(count), np.concatenate(doc), np.concatenate(text), length)
                for answer, own in zip(told, np.split(bits, np.cumsum([len(c) for c in count])[:-1])):
                    answer.append(own.tobytes())
        data = [b"".join(answer) for answer in told]
        return pa.table({"shard": table["shard"], "task": table["task"], "kind": pa.array([1] * len(data), pa.int32()), "data": pa.array(data, pa.binary())})

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            text, sizes, ids, found = opened(row)
            replies = row["replies"] or []
            shared = found.shared(replies, ids)
            told = b"".join(r["data"] for r in sorted(replies, key=lambda r: r["task"]) if r["kind"] == 1)
            masks = np.frombuffer(told, "<u4")[shared.group] if len(shared.group) else np.zeros(0, "<u4")
            # Of equal snippets in this shard, those after the first document's repeat it.
            masks = np.where(ids[shared.docs] > shared.earliest[shared.group], np.uint32(0xFFFFFFFF), masks)
            strings = shared.strings
            nth = _spread(np.zeros_like(strings), strings)
            repeats = np.zeros(len(text) + length, np.int64)
            repeats[length + _spread(shared.starts, strings)] = (np.repeat(masks, strings) >> nth.astype(np.uint32)) & np.uint32(1)
            sums = np.cumsum(repeats)
            gone = sums[length:] > sums[:-length]
            ends = np.cumsum(sizes)
            out = []
            for doc_id, a, b in zip(row["doc_ids"], (ends - sizes).tolist(), ends.tolist()):
                edges = np.flatnonzero(np.diff(gone[a:b].astype(np.int8), prepend=0, append=0)).tolist() if b > a else []
                out.append(
                    {
                        "doc_id": doc_id,
                        "n_bytes": b - a,
                        "removed": [{"start": s, "end": e} for s, e in zip(edges[::2], edges[1::2])],
                        "kept": text[a:b][~gone[a:b]].tobytes(),
                    }
                )
            spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_pylist(
                out, pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("removed", spans), ("kept", pa.binary())])
            )

    def answered(replies: DataFrame) -> DataFrame:
        # A shard gets at most one answer of each kind from a task, together as long as its text.
        grouped = replies.groupBy("shard").agg(F.collect_list(F.struct("task", "kind", "data")).alias("replies"))
        return shards.join(grouped, "shard", "left")

    reply = "shard bigint, task bigint, kind int, data binary"
    hashes = shards.mapInArrow(tell_hashes, "task bigint, shard bigint, data binary, several binary")
    first = hashes.groupBy("task").applyInArrow(match_hashes, reply).checkpoint()
    snippets = answered(first).mapInArrow(tell_snippets, "task bigint, shard bigint, slices binary, counts binary, docs binary, text binary")
    # Not saved: within one plan, both uses of the shards read the same shuffle.
    second = snippets.groupBy("task").applyInArrow(match_snippets, reply)
    return answered(first.unionByName(second)).mapInArrow(
        remove, "doc_id bigint, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary"
    )

"""Remove passages that repeat across documents, found with enhanced suffix arrays.

Every passage of ``least`` bytes picks the hash-smallest of its 20-byte strings
as its anchor, so equal passages pick the same anchor wherever they stand, and
neighbouring passages share one.

Few anchors lie in repeated passages.  A passage reaches at least half of its
other bytes to the left or to the right of its anchor, so an anchor matters
only if the string of that reach, on either side, occurs in another document
too.  A first pass over the texts finds these strings from four bytes of hash
each, and a second one writes only the anchors that pass a filter of them.  The
filter has a fixed size; what it lets through needlessly costs work and changes
nothing.  The distinct surroundings of each such string go to one
suffix array; scanning its common-prefix intervals with a stack gives every
group of equal strings of ``least`` bytes or more with all occurrences.  A
group whose members all have the same byte before them is skipped, because a
longer repeat holds it.

A phrase that stands in very many documents, each time in other text, has too
many surroundings for one suffix array.  Their passages are grouped by content
instead, which needs more rows but no task that holds them all.

Surroundings that are equal in many documents count once, with the smallest
document id, so very common lines cost no more than rare ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastra.llm.words import letter_sums, mix, slices
from cadastra.session import save_shared

GRAM = 20
GROUP_ROWS = 20_000
FILTER_BITS = 1 << 28
PART_BYTES = 1 << 26  # of text for each part of the filter


def _grams(substring: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    at = np.arange(size - GRAM + 1)
    return mix(substring(at, at + GRAM))


def _sliding(best: np.ufunc, values: np.ndarray, wide: int) -> np.ndarray:
    """The smallest or largest of every ``wide`` neighbouring values, from two overlapping spans of a power of two."""
    span = 1
    while span * 2 <= wide:
        values, span = best(values[:-span], values[span:]), span * 2
    return best(values[: len(values) - (wide - span)], values[wide - span :]) if wide > span else values


def _smallest(data: np.ndarray, least: int) -> tuple[Callable[[np.ndarray, np.ndarray], np.ndarray], np.ndarray, np.ndarray]:
    """Hashes of any strings of ``data``, those of its 20-byte strings, and the smallest of these in every passage."""
    substring = letter_sums(data)
    grams = _grams(substring, len(data))
    return substring, grams, _sliding(np.minimum, grams, least - GRAM + 1)


def reaches(data: np.ndarray, starts: np.ndarray, least: int, hashes: tuple | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of anchors, where the strings that reach from them to one side begin, and the hashes of these strings.

    The strings stay within their text.  Equal passages of ``least`` bytes in two
    texts have such a string in common.  ``hashes`` are those of ``_smallest``.
    """
    if len(data) < least:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    wide, half = least - GRAM + 1, (least - GRAM) // 2
    substring, grams, low = hashes or _smallest(data, least)
    at = np.flatnonzero(_sliding(np.maximum, np.pad(low, wide - 1), wide) == grams)  # the smallest of some passage
    text = np.searchsorted(starts, at, side="right") - 1
    left, right = at[at - half >= starts[text]], at[at + GRAM + half <= starts[text + 1]]
    keys = mix(substring(left - half, left + GRAM)), mix(substring(right, right + GRAM + half) + np.uint64(1))
    return np.concatenate([left, right]), np.concatenate([left - half, right]), np.concatenate(keys)


def anchors(data: np.ndarray, starts: np.ndarray, least: int, hashes: tuple | None = None) -> tuple[np.ndarray, ...]:
    """Anchor hash, first passage, number of passages and content hash of every run of passages with one anchor.

    ``data`` holds texts end to end, ``starts`` where each begins and the total
    length; passages do not cross from one text into the next.
    """
    wide = least - GRAM + 1
    if len(data) < least:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.uint64))
    substring, _, low = hashes or _smallest(data, least)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[: len(low)]
    valid = np.arange(len(low)) + least <= starts[text + 1]
    change = np.ones(len(low), bool)
    change[1:] = (low[1:] != low[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(change)
    number = np.add.reduceat(valid.astype(np.int64), first)
    first, number = first[number > 0], number[number > 0]
    # a run longer than its anchor can serve has the anchor again further on
    parts = -(-number // wide)
    again = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = np.repeat(first, parts) + again * wide
    size = np.minimum(wide, np.repeat(number, parts) - again * wide)
    return low[begin], begin, size, mix(substring(begin, begin + size + least - 1))


def repeat_groups(texts: list[bytes], least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, text numbers and offsets of every group of equal strings of at least ``least`` bytes.

    Groups are the common-prefix intervals of the texts' suffix array whose
    members do not all have the same byte before them; equal texts must not
    occur twice.
    """
    longest = max(map(len, texts), default=0)
    counts = np.array([len(t) - least + 1 for t in texts], np.int64)
    if not len(counts) or counts.sum() < 2:
        return
    # one more than each byte, so that zero can end a text; UTF-8 never uses the top value
    rows = np.zeros((len(texts), 2 * longest), np.uint8)
    for row, t in zip(rows, texts):
        row[: len(t)] = np.frombuffer(t, np.uint8) + 1
    text = np.repeat(np.arange(len(texts)), counts)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    suffixes = np.lib.stride_tricks.sliding_window_view(rows, longest, axis=1)[text, offset]
    order = np.argsort(np.ascontiguousarray(suffixes).view(f"S{longest}").ravel(), kind="stable")
    suffixes, text, offset = suffixes[order], text[order], offset[order]
    equal = (suffixes[1:] == suffixes[:-1]) & (suffixes[1:] > 0)
    common = np.where(equal.all(1), longest, equal.argmin(1))
    before = np.where(offset > 0, rows[text, np.maximum(offset - 1, 0)], 0).astype(np.int64)
    before[offset == 0] = -1 - np.flatnonzero(offset == 0)  # the start of a text differs from everything
    differs = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])])
    joined = np.flatnonzero(np.diff(np.concatenate([[False], common >= least, [False]]).astype(np.int8)))
    for low, high in zip(joined[::2].tolist(), joined[1::2].tolist()):
        if differs[low] == differs[high]:
            continue  # all members, and so those of every group inside, have the same byte before them
        stack: list[tuple[int, int]] = []
        for at in range(low, high + 1):
            length, left = int(common[at]) if at < high else 0, at
            while stack and stack[-1][0] > length:
                closed, left = stack.pop()
                if differs[left] != differs[at]:
                    yield closed, text[left : at + 1], offset[left : at + 1]
            if length and (not stack or stack[-1][0] < length):
                stack.append((length, left))


def _texts_end_to_end(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    texts = [(t or "").encode("utf-8", "surrogatepass") for t in batch.column("text").to_pylist()]
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def _reach_rows(least: int, parts: int):
    """Hashes of the reaching strings of every document, dealt to ``parts``; one that several documents have comes twice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b)):
            data, starts = _texts_end_to_end(batch)
            at, _, key = reaches(data, starts, least)
            text = np.searchsorted(starts, at, side="right") - 1
            order = np.lexsort((text, key))
            key, text = key[order], text[order]
            new = np.ones(len(key), bool)
            new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
            key = key[new]
            third = np.zeros(len(key), bool)
            third[2:] = key[2:] == key[:-2]
            key = key[~third]
            part = key % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            hashes = (key[order] >> np.uint64(32)).astype("<u4")
            used, first = np.unique(part[order], return_index=True)
            ends = [*first[1:].tolist(), len(hashes)]
            columns = [pa.array(used.astype(np.int32)), pa.array([hashes[a:b].tobytes() for a, b in zip(first.tolist(), ends)], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "hashes"])

    return run


def _part_filter(parts: int):
    """One part of the filter: a bit for every hash that came more than once."""

    def run(group: pa.Table) -> pa.Table:
        hashes = np.sort(np.frombuffer(b"".join(group.column("hashes").to_pylist()), "<u4"))
        bits = np.zeros(FILTER_BITS // parts, bool)
        bits[hashes[1:][hashes[1:] == hashes[:-1]] % np.uint32(len(bits))] = True
        return pa.table({"part": group.column("part")[:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    return run


def _shared_reaches(docs: DataFrame, least: int) -> tuple[int, np.ndarray]:
    """The number of parts, and a filter of ``FILTER_BITS`` bits for strings that several documents have."""
    total = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = 256
    while parts * PART_BYTES < total and parts * 64 < FILTER_BITS:
        parts *= 2
    rows = docs.mapInArrow(_reach_rows(least, parts), "part int, hashes binary")
    found = rows.groupBy("part").applyInArrow(_part_filter(parts), "part int, bits binary").toArrow()
    passed = np.zeros((parts, FILTER_BITS // parts // 8), np.uint8)
    for part, bits in zip(found.column("part").to_pylist(), found.column("bits")):
        passed[part] = np.frombuffer(bits.as_buffer(), np.uint8)
    return parts, passed.ravel()


def _anchor_rows(least: int, parts: int, shared: Broadcast[np.ndarray]):
    """The anchors that pass the filter, each with its place and the hash of the passages around it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, limit=2 << 20)):
            data, starts = _texts_end_to_end(batch)
            hashes = _smallest(data, least) if len(data) >= least else None
            anchor, begin, number, context = anchors(data, starts, least, hashes)
            at, reach, key = reaches(data, starts, least, hashes)
            size = np.uint64(FILTER_BITS // parts)
            bit = key % np.uint64(parts) * size + (key >> np.uint64(32)) % size
            passed = np.flatnonzero((shared.value[bit >> np.uint64(3)] << (bit & np.uint64(7)).astype(np.uint8)) & 128)
            passed = passed[np.argsort(reach[passed], kind="stable")]
            at, reach, key = at[passed], reach[passed], key[passed]
            # the reaching strings within each surrounding that belong to its own anchor
            first = np.searchsorted(reach, begin)
            many = np.searchsorted(reach, begin + number + least - 1 - GRAM - (least - GRAM) // 2, side="right") - first
            many = np.maximum(many, 0)
            owner = np.repeat(np.arange(len(begin)), many)
            within = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many - first, many)
            own = hashes[1][at[within]] == anchor[owner] if len(owner) else np.zeros(0, bool)
            owner, keys = owner[own], key[within[own]]
            order = np.lexsort((keys, owner))
            owner, keys = owner[order], keys[order]
            new = np.ones(len(owner), bool)
            new[1:] = (owner[1:] != owner[:-1]) | (keys[1:] != keys[:-1])
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=len(begin)))])
            reaching = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(keys[new].view(np.int64)))
            passed = np.flatnonzero(np.diff(ends))
            begin, number, context = begin[passed], number[passed], context[passed]
            text = np.searchsorted(starts, begin, side="right") - 1
            order = np.lexsort((begin, context, text))
            passed, begin, number, context, text = (c[order] for c in (passed, begin, number, context, text))
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (context[1:] != context[:-1])
            first = np.flatnonzero(new)
            places = pa.ListArray.from_arrays(pa.array(np.append(first, len(text)).astype(np.int32)), pa.array((begin - starts[text]).astype(np.int32)))
            columns = [batch.column("doc_id").take(pa.array(text[first])), pa.array(context[first].view(np.int64)), reaching.take(pa.array(passed[first]))]
            columns += [places, pa.array((number[first] + least - 1).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "context", "reaches", "starts", "length"])

    return run


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["reach", "doc_id", "starts", "bytes"]
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.binary()]
    for batch in (s for b in batches for s in slices(b)):
        rows = []
        for doc, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "wanted"))):
            data = (text or "").encode("utf-8", "surrogatepass")
            rows += [(w["reach"], doc, w["starts"], data[w["starts"][0] : w["starts"][0] + w["length"]]) for w in wanted]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 4, kinds)], names=names)


def _covers(least: int):
    """The runs of each surrounding that an earlier document has."""

    def run(group: pa.Table) -> pa.Table:
        texts, doc = group.column("bytes").to_pylist(), group.column("doc_id").to_numpy()
        found = [np.zeros((3, 0), np.int64)]
        for length, text, offset in repeat_groups(texts, least):
            later = doc[text] > doc[text].min()
            found.append(np.stack([text[later], offset[later], offset[later] + length]))
        text, begin, end = np.concatenate(found, 1)
        # runs that touch become one, each text on a stretch of its own
        stretch = text * (2 + max(map(len, texts)))
        order = np.argsort(stretch + begin, kind="stable")
        text, begin, end, stretch = text[order], begin[order], end[order], stretch[order]
        furthest = np.maximum.accumulate(stretch + end) if len(text) else end
        new = np.flatnonzero(np.concatenate([[True], (stretch + begin)[1:] > furthest[:-1]])[: len(text)])
        last = np.append(new[1:], len(text))[: len(new)] - 1
        rows = pa.array(text[new])
        columns = [group.column("doc_id").take(rows), group.column("starts").take(rows), begin[new], furthest[last] - stretch[last]]
        return pa.table(columns, names=["doc_id", "starts", "begin", "end"])

    return run


def _passage_covers(around: DataFrame, least: int) -> DataFrame:
    """What ``_covers`` finds, from the passages of ``least`` bytes one by one."""
    offset = F.explode(F.sequence(F.lit(0), F.octet_length("bytes") - least)).alias("offset")
    passage = F.expr(f"substring(bytes, offset + 1, {least})")
    # 96 bits of hash stand for a passage, so that few bytes are shuffled
    passages = around.select("doc_id", "starts", "bytes", offset).select("doc_id", "starts", "offset", F.xxhash64(passage).alias("passage"), F.hash(passage).alias("more"))
    earliest = F.first("doc_id").over(Window.partitionBy("passage", "more").orderBy("doc_id"))
    begin = F.col("offset").cast("long")
    repeated = passages.withColumn("earliest", earliest).where("earliest < doc_id")
    return repeated.select("doc_id", "starts", begin.alias("begin"), (begin + least).alias("end"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
    for batch in (s for b in batches for s in slices(b)):
        kept, spans, sizes = [], [], []
        for text, parts in zip(batch.column("text").to_pylist(), batch.column("parts").to_pylist()):
            data, merged = (text or "").encode("utf-8", "surrogatepass"), []
            for part in sorted(parts or [], key=lambda p: (p["begin"], p["end"])):
                if merged and part["begin"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], part["end"])
                else:
                    merged.append(dict(part))
            edges = [0, *(e for m in merged for e in (m["begin"], m["end"])), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            spans.append(merged)
            sizes.append(len(data))
        columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "removed", "kept"])


def remove_repeats(docs: DataFrame, least: int = 50) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` spans and the ``kept`` bytes of every document.

    A byte is removed if a string of ``least`` UTF-8 bytes covers it that also
    starts in a document with a smaller ``doc_id``.  ``removed`` holds maximal
    runs, ends exclusive.  ``docs`` has unique ``doc_id`` and ``text``; other
    columns are ignored.  Null and shorter texts, and rows without an id, stay
    whole and remove nothing elsewhere.
    """
    docs = docs.select("doc_id", "text")
    if dict(docs.dtypes)["doc_id"] != "bigint":  # even a cast to the same type would keep Spark from shuffling texts once for both joins
        docs = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    named = docs.where("doc_id is not null")
    parts, passed = _shared_reaches(named, least)
    shared = docs.sparkSession.sparkContext.broadcast(passed)
    schema = "doc_id long, context long, reaches array<long>, starts array<int>, length int"
    found = named.mapInArrow(_anchor_rows(least, parts, shared), schema)
    # the first document with some surroundings may share parts of them with others; all later documents lose them whole
    by_document = Window.partitionBy("context").orderBy("doc_id", "starts")
    found = found.withColumns({"place": F.row_number().over(by_document), "earliest": F.first("doc_id").over(by_document)})
    found = found.where("place = 1 or earliest < doc_id").select("doc_id", F.when(F.col("place") == 1, F.col("reaches")).alias("reaches"), "starts", "length")
    found = save_shared(found, "anchors")
    firsts = found.where("reaches is not null").select("doc_id", F.explode("reaches").alias("reach"), "starts", "length")
    whole = found.where("reaches is null").select("doc_id", "starts", F.lit(0).cast("long").alias("begin"), F.col("length").cast("long").alias("end"))
    # a reaching string that always has the same surroundings shares nothing else
    varied = save_shared(firsts.groupBy("reach").agg(F.count("*").alias("around")).where("around > 1"), "varied-reaches")
    crowded = F.col("around") > GROUP_ROWS // 4
    rows, crowds = varied.agg(F.sum(F.when(~crowded, F.col("around"))), F.count_if(crowded)).first()

    def surroundings(wanted: DataFrame) -> DataFrame:
        wanted = firsts.join(wanted, "reach", "left_semi").groupBy("doc_id").agg(F.collect_list(F.struct("reach", "starts", "length")).alias("wanted"))
        return named.join(wanted, "doc_id").mapInArrow(_surroundings, "reach long, doc_id long, starts array<int>, bytes binary")

    covers = surroundings(varied.where(~crowded)).groupBy(F.pmod("reach", F.lit(1 + (rows or 0) // GROUP_ROWS)).alias("part"))
    covers = covers.applyInArrow(_covers(least), "doc_id long, starts array<int>, begin long, end long").union(whole)
    if crowds:
        covers = covers.union(_passage_covers(save_shared(surroundings(varied.where(crowded)), "crowded-surroundings"), least))
    part = F.transform("starts", lambda start: F.struct((start + F.col("begin")).alias("begin"), (start + F.col("end")).alias("end")))
    parts = covers.groupBy("doc_id").agg(F.flatten(F.collect_list(part)).alias("parts"))
    span = "array<struct<begin:long,end:long>>"
    joined = named.join(parts, "doc_id", "left").unionByName(docs.where("doc_id is null"), allowMissingColumns=True)
    return joined.mapInArrow(_cut, f"doc_id long, n_bytes long, removed {span}, kept binary")

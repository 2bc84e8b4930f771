"""Near-duplicate documents: an exact Jaccard join on word n-grams.

Two documents link when their sets of n-grams overlap by at least ``threshold``
(intersection over union). The join loses no link and has no cap:

1. Passes over the texts give each set's size, a 128-bit identity and its part
   keys. Sets are banded by size. In a band whose linked sets differ by at
   most H n-grams, the n-grams are dealt to more than H parts by hash, so linked
   sets agree on a whole part, and that part's key. A set near the upper edge of
   its band takes part in the next band too.
2. Sets that share a key meet in a tile. Tiles with the same members count once,
   and large groups are split into tiles of block pairs.
3. In a tile, each set is a hashed bitmap. ``(|A| + |B| - bits(A xor B)) / 2``
   bounds the overlap from above. Most tiles only share a common phrase. Narrow
   bitmaps show that, and sets without room for a link with any other leave the tile.
4. Each remaining set is checked against the earliest one that shares a tile, by an
   exact intersection of the sorted n-gram arrays. That settles most groups.
5. In tiles that still hold different components, pairs with enough room by wider
   bitmaps are checked exactly. One sweep proposes just enough pairs to join a tile
   up, the last one every pair between different components. Copies are therefore
   never expanded into all pairs.

Null or empty texts have an empty set and link with nothing. Texts with fewer
words than an n-gram count as one n-gram. A null document id is kept as a row
without links. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrisk.llm.tables import SLICE_BYTES, packed_texts, stored, text_bytes, text_slices, unpacked
from mailrisk.llm.words import SPACED, mix, window_hashes, window_starts, word_hashes, word_spans
from mailrisk.operators.components import connected_components
from mailrisk.sources.tables import read_table

TILE_ROWS = 20_000   # a larger group is split into tiles of two blocks
_SPARE = 2           # parts beyond H + 1, so that few sets must publish empty parts


def size_bands(top: int = 1 << 40) -> np.ndarray:
    """Smallest set size of each band; a linked pair spans two neighbouring bands at most."""
    lows = [1]
    while lows[-1] < top:
        lows.append(max(lows[-1] + 1, -(-lows[-1] * 5 // 4)))
    return np.array(lows, np.int64)


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of all rows, sorted within each row, and their rows."""
    data, offsets = text_bytes(texts)
    start, end, row = word_spans(data, offsets, SPACED)
    words = word_hashes(data, start, end, lower=True)
    at = window_starts(row, length)
    grams, owner = window_hashes(words, length)[at] if len(at) else np.zeros(0, np.uint64), row[at]
    counts = np.bincount(row, minlength=len(texts))
    first = np.concatenate([[0], np.cumsum(counts)])
    for n in range(1, length):  # short texts: all their words are one n-gram
        short = np.flatnonzero(counts == n)
        if len(short):
            whole = window_hashes(words, n)[first[short]] ^ np.uint64(n)
            grams, owner = np.concatenate([grams, whole]), np.concatenate([owner, short])
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    fresh = np.ones(len(grams), bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[fresh], owner[fresh]


def _part_keys(grams, owner, size, chosen, band, lows, t: Fraction):
    """Keys of the parts of the ``chosen`` rows in their ``band``, and how many each row has."""
    if not len(chosen):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    most = 2 * (lows[band + 1] - 1)  # words of two sets of this band
    differ = most * (t.denominator - t.numerator) // (t.denominator + t.numerator)
    parts = np.where(differ > 0, differ + 1 + _SPARE, 0)  # equal sets need no key
    place = np.full(len(size), -1)
    place[chosen] = np.arange(len(chosen))
    base = np.concatenate([[0], np.cumsum(parts)])
    mine = place[owner]
    kept = (mine >= 0) & (parts[mine] > 0)
    g, mine = grams[kept], mine[kept]
    part = ((g >> np.uint64(32)) * parts[mine].astype(np.uint64)) >> np.uint64(32)
    slot = base[mine] + part.astype(np.int64)
    total = np.zeros(base[-1], np.uint64)
    np.add.at(total, slot, mix(g))
    filled = np.bincount(slot, minlength=base[-1]) > 0
    row = np.repeat(np.arange(len(chosen)), parts)
    gaps = np.bincount(row[~filled], minlength=len(chosen))
    publish = filled | (gaps > _SPARE)[row]
    number = (np.arange(base[-1]) - base[row]).astype(np.uint64)
    keys = mix(total ^ mix(number * np.uint64(1 << 20) + band[row].astype(np.uint64)))
    return keys[publish], np.bincount(row[publish], minlength=len(chosen))


def _identities(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Size and 128-bit identity of each set."""
    for batch in text_slices(batches):
        grams, owner = shingle_sets(batch.column("text"), length)
        size = np.bincount(owner, minlength=batch.num_rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(size), *(pa.array(x.view(np.int64)) for x in _identity(grams, owner, len(size)))],
            ["doc_id", "n", "id1", "id2"])


def _identity(grams: np.ndarray, owner: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    one, two = np.zeros(rows, np.uint64), np.zeros(rows, np.uint64)
    np.add.at(one, owner, mix(grams))
    np.add.at(two, owner, mix(grams ^ np.uint64(0x5851F42D4C957F2D)))
    return one, two


def _keys(batches: Iterator[pa.RecordBatch], length: int, t: Fraction) -> Iterator[pa.RecordBatch]:
    """The part keys of each set."""
    lows = size_bands()
    for batch in text_slices(batches):
        rows = batch.num_rows
        grams, owner = shingle_sets(batch.column("text"), length)
        size = np.bincount(owner, minlength=rows)
        band = np.searchsorted(lows, size, "right") - 1
        # A set that this slice already holds sends no keys: a map-side combine for copies.
        _, firsts = np.unique(np.stack(_identity(grams, owner, rows), 1), axis=0, return_index=True)
        sends = np.zeros(rows, bool)
        sends[firsts] = True
        sends &= size > 0
        here = np.flatnonzero(sends)
        edge = lows[np.minimum(band + 1, len(lows) - 1)]
        over = np.flatnonzero(sends & (size * t.denominator >= edge * t.numerator))
        k1, n1 = _part_keys(grams, owner, size, here, band[here], lows, t)
        k2, n2 = _part_keys(grams, owner, size, over, band[over] + 1, lows, t)
        of = np.concatenate([np.repeat(here, n1), np.repeat(over, n2)])
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([k1, k2]).view(np.int64)), batch.column("doc_id").take(pa.array(of))], ["key", "doc_id"])


def _shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of two or more sets with a common key, each named by a hash of its members."""
    table = pa.Table.from_batches(list(batches), pa.schema([("key", pa.int64()), ("doc_id", pa.int64())]))
    key, doc = (table.column(c).to_numpy() for c in ("key", "doc_id"))
    order = np.argsort(key, kind="stable")
    key, doc = key[order], doc[order]
    begins = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, int)
    length = np.diff(np.concatenate([begins, [len(key)]]))
    if len(begins):
        members = mix(np.add.reduceat(mix(doc.view(np.uint64)), begins))
        many = np.repeat(length > 1, length)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(members, length)[many].view(np.int64)), pa.array(doc[many])], ["tile", "doc_id"])


def _bitmaps(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Each set as a bitmap of hashes, 4 bits or more per n-gram; n-grams that share a bit cancel out."""
    for batch in text_slices(batches, "packed", SLICE_BYTES // 4):
        grams, owner = shingle_sets(unpacked(batch.column("packed")), length)
        width = 1 << np.ceil(np.log2(np.maximum(4 * batch.column("n").to_numpy(), 1024))).astype(np.int64)
        begins = np.cumsum(width) - width
        bits = np.zeros(width.sum(), np.uint8)
        np.bitwise_xor.at(bits, begins[owner] + (mix(grams) & (width[owner] - 1).astype(np.uint64)).astype(np.int64), np.uint8(1))
        raw = np.packbits(bits).tobytes()
        maps = [raw[at // 8:(at + w) // 8] for at, w in zip(begins.tolist(), width.tolist())]
        narrow = [_folded(m, len(m) // 32).tobytes() for m in maps]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n"), pa.array(maps, pa.binary()),
                                          pa.array(narrow, pa.binary()), batch.column("packed")],
                                         ["doc_id", "n", "bits", "narrow", "packed"])


def _folded(bitmap: bytes, width: int) -> np.ndarray:
    """A bitmap in ``width`` 64-bit numbers."""
    return np.bitwise_xor.reduce(np.frombuffer(bitmap, np.uint64).reshape(-1, width))


def _same_width(maps: list[bytes]) -> np.ndarray:
    """Bitmaps as rows of the narrowest width; wider ones are folded."""
    width = min(map(len, maps)) // 8
    return np.stack([_folded(m, width) for m in maps])


def _room(bits: np.ndarray, size: np.ndarray, one: int | np.ndarray, others: np.ndarray, t: Fraction) -> np.ndarray:
    """Whether the bitmaps leave room for enough overlap between ``one``, or its items, and each of ``others``."""
    apart = np.bitwise_count(bits[others] ^ bits[one]).sum(1, dtype=np.int64)
    total = size[others] + size[one]
    shared = (total - apart) // 2
    return shared * t.denominator >= (total - shared) * t.numerator


def _tile_pairs(comp: np.ndarray, size: np.ndarray, bits: np.ndarray, t: Fraction, forest: bool):
    """Pairs of one tile between different components: enough to join it up, or all that may link."""
    if forest:
        left, queue = np.arange(len(comp)), []
        while len(left) or queue:
            if not queue:
                queue, left = [left[0]], left[1:]
            one = queue.pop()
            if len(left):
                own = comp[left] == comp[one]
                near = ~own & _room(bits, size, one, left, t)
                yield np.full(near.sum(), one), left[near]
                queue.extend(left[near | own])
                left = left[~(near | own)]
        return
    names, code, counts = np.unique(comp, return_inverse=True, return_counts=True)
    rank = np.argsort(np.argsort(counts, kind="stable"), kind="stable")[code]
    for one in np.flatnonzero(rank < len(names) - 1):  # members of all but the largest component
        others = np.flatnonzero(rank > rank[one])
        near = others[_room(bits, size, one, others, t)]
        yield np.full(len(near), one), near


def _whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows of complete tiles from sorted batches, and where each tile begins."""
    def begins(table):
        key = np.stack([table.column(c).to_numpy() for c in ("tile", "lo", "hi")], 1)
        return np.concatenate([[0], np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1])

    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        first = begins(held)
        if len(first) > 1:
            yield held.slice(0, first[-1]), first[:-1]
            held = held.slice(first[-1])
    if held is not None and held.num_rows:
        yield held, np.zeros(1, np.int64)


def _has_company(last: np.ndarray, size: np.ndarray, bits: np.ndarray, t: Fraction) -> np.ndarray:
    """Which sets have room for a link with another one of their tile; ``last`` is the tile's end."""
    found, left, step = np.zeros(len(size), bool), np.arange(len(size)), 1
    while len(left := left[left + step < last[left]]):
        open_ = left[~(found[left] & found[left + step])]
        lot = max(1, SLICE_BYTES // (8 * bits.shape[1]))  # pairs whose bitmaps are held at once
        for at in range(0, len(open_), lot):
            one = open_[at:at + lot]
            near = one[_room(bits, size, one, one + step, t)]
            found[near] = found[near + step] = True
        step += 1
    return found


def _without_loners(batches: Iterator[pa.RecordBatch], t: Fraction) -> Iterator[pa.RecordBatch]:
    """The tiles without sets that cannot link with any other of the same tile."""
    for table, first in _whole_tiles(batches):
        count = np.diff(np.append(first, table.num_rows))
        maps, size = table.column("narrow").to_pylist(), table.column("n").to_numpy()
        width = np.fromiter(map(len, maps), np.int64, len(maps)) // 8
        least = np.repeat(np.minimum.reduceat(width, first), count)
        last = np.repeat(first + count, count)
        kept = np.zeros(len(maps), bool)
        for w in np.unique(least):  # tiles whose bitmaps are compared at the same width
            rows = np.flatnonzero(least == w)
            bits = np.stack([_folded(maps[i], w) for i in rows])
            end = np.searchsorted(rows, last[rows])
            kept[rows] = _has_company(end, size[rows], bits, t)
        yield from table.select(["tile", "lo", "hi", "doc_id"]).filter(pa.array(kept)).combine_chunks().to_batches()


def _sweep(batches: Iterator[pa.RecordBatch], t: Fraction, forest: bool) -> Iterator[pa.RecordBatch]:
    """Compares the sets of each tile by their bitmaps."""
    for table, first in _whole_tiles(batches):
        doc, comp, size = (table.column(c).to_numpy() for c in ("doc_id", "component", "n"))
        maps = table.column("bits").to_pylist()
        pairs = [np.zeros((0, 2), np.int64)]
        for rows in np.split(np.arange(len(doc)), first[1:]):
            if len(rows) > 1:
                bits = _same_width([maps[i] for i in rows])
                pairs += [doc[rows[np.stack(p, 1)]] for p in _tile_pairs(comp[rows], size[rows], bits, t, forest)]
        distinct = np.unique(np.sort(np.concatenate(pairs), 1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(distinct[:, 0]), pa.array(distinct[:, 1])], ["a", "b"])


def _verified(batches: Iterator[pa.RecordBatch], length: int, t: Fraction) -> Iterator[pa.RecordBatch]:
    """Pairs whose sorted n-gram arrays overlap enough."""
    for batch in text_slices(batches, "a_packed", SLICE_BYTES // 8):
        sides = []
        for side in ("a_packed", "b_packed"):
            grams, owner = shingle_sets(unpacked(batch.column(side)), length)
            sides.append(np.split(grams, np.searchsorted(owner, np.arange(1, batch.num_rows))))
        linked = []
        for one, other in zip(*sides):
            shared = len(np.intersect1d(one, other, assume_unique=True))
            linked.append(shared * t.denominator >= (len(one) + len(other) - shared) * t.numerator)
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _links(pairs: DataFrame, sets: DataFrame, length: int, t: Fraction) -> DataFrame:
    """Those of the proposed pairs that link."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("packed").alias(f"{name}_packed"))
    return stored(stored(pairs, "set-pairs").join(side("a"), "a").join(side("b"), "b")
                  .mapInArrow(partial(_verified, length=length, t=t), "a long, b long"), "set-links")


def _earliest_partners(tiles: DataFrame) -> DataFrame:
    """Each set with the smallest one that it shares a tile with."""
    first = tiles.groupBy("tile").agg(F.min("doc_id").alias("a"))
    return tiles.join(first, "tile").where("a < doc_id").groupBy(F.col("doc_id").alias("b")).agg(F.min("a").alias("a")).select("a", "b")


def _proposed(tiles: DataFrame, sets: DataFrame, links: DataFrame, t: Fraction, forest: bool) -> DataFrame:
    """Pairs from the tiles that still hold different components."""
    found = _components(links)
    placed = tiles.join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed = placed.groupBy("tile").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    rows = placed.join(mixed.select("tile"), "tile").join(sets.select("doc_id", "n", "bits"), "doc_id")
    return _by_tile(rows).mapInArrow(partial(_sweep, t=t, forest=forest), "a long, b long").distinct()


def _by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition("tile", "lo", "hi").sortWithinPartitions("tile", "lo", "hi", "doc_id")


def _components(links: DataFrame) -> DataFrame:
    edges = links.select(F.explode(F.array("a", "b")).alias("node"), F.struct("a", "b").alias("key"))
    return connected_components(edges).select(F.col("node").alias("doc_id"), "component")


def near_duplicates(docs: DataFrame, length: int = 5, threshold: float = 0.8) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: the set size and the smallest linked doc_id."""
    t = Fraction(threshold).limit_denominator(1000)
    if not Fraction(4, 5) <= t < 1:
        raise ValueError("threshold must be at least 0.8 and below 1")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = stored(texts.mapInArrow(partial(_identities, length=length), "doc_id long, n long, id1 long, id2 long"),
                    "set-identities")
    known = signed.where("n > 0 and doc_id is not null")
    same = known.groupBy("n", "id1", "id2").agg(F.min("doc_id").alias("first"))
    copies = stored(known.select("doc_id", "n", "id1", "id2").join(same, ["n", "id1", "id2"])
                    .select("doc_id", "n", "first"), "equal-sets")

    named = texts.where("doc_id is not null")
    keyed = named.mapInArrow(partial(_keys, length=length, t=t), "key long, doc_id long").repartition("key")
    shared = stored(keyed.mapInArrow(_shared_keys, "tile long, doc_id long"), "shared-parts")
    firsts = copies.where("doc_id = first").select("doc_id", "n")
    members = shared.distinct().join(copies.select("doc_id", "first"), "doc_id") \
        .select("tile", F.col("first").alias("doc_id")).distinct()
    counts = members.groupBy("tile").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    blocks = F.ceil(F.col("rows") / TILE_ROWS).cast("int")
    mine = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    tiles = stored(members.join(counts, "tile").select("tile", "doc_id", blocks.alias("blocks"))
                   .select("tile", "doc_id", mine.alias("mine"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
                   .select("tile", F.least("mine", "other").alias("lo"), F.greatest("mine", "other").alias("hi"), "doc_id"),
                   "set-tiles")
    wanted = tiles.select("doc_id").distinct()
    packed = named.mapInArrow(packed_texts, "doc_id long, packed binary").join(wanted.join(firsts, "doc_id"), "doc_id")
    bitmaps = packed.mapInArrow(partial(_bitmaps, length=length), "doc_id long, n long, bits binary, narrow binary, packed binary")
    sets = stored(bitmaps, "candidate-sets")
    tiles = stored(_by_tile(tiles.join(sets.select("doc_id", "n", "narrow"), "doc_id"))
                   .mapInArrow(partial(_without_loners, t=t), tiles.schema), "linkable-tiles")

    links = _links(_earliest_partners(tiles), sets, length, t)
    for forest in (True, False):
        links = links.union(_links(_proposed(tiles, sets, links, t, forest), sets, length, t))
    final = _components(links).withColumnRenamed("doc_id", "first")
    placed = copies.join(final, "first", "left").select("doc_id", F.coalesce("component", "first").alias("component"))
    return signed.select("doc_id", "n").join(placed, "doc_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose word 4-grams overlap by 85 %, as the smallest doc_id that links reach."""
    return near_duplicates(read_table(spark, data_dir, "documents"), length=4, threshold=0.85)

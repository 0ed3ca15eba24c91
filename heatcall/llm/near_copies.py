"""Near-duplicate documents by Order MinHash, verified by alignment.

A text is the sequence of its five-word shingles.  Each of ``TABLES`` hash orders
picks the ``PICKED`` lowest shingles, repeats told apart, and their hash in text
order is a key (Marcais et al.).  Texts that share a key are candidates.  At a
similarity of 0.8 they share one of the keys in all but about 4 of 10,000 cases.
Of a text with few shingles, one edit changes a large part, so it gets as many keys
again that pick only ``PICKED_SHORT``.

The similarity of two texts is the number of shingles that can be aligned in order,
over the number of shingles in either.  It decides every link; classes are the
connected components of the links.

Texts with the same words are compared once.  The texts of a key with few texts all
meet.  Those of other keys first meet only their lowest text, which settles groups of
copies.  Where a key still holds several classes, its texts are dealt into blocks, and
each pair of blocks is compared in a task of bounded size, so no candidate is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatcall.llm.components import components
from heatcall.llm.words import in_parts, split_words

SHINGLE = 5
TABLES = 20
PICKED = 5
SHORT = 40  # texts with fewer shingles get further keys
PICKED_SHORT = 2
SIMILARITY = 0.8
FEW = 16  # texts of a key that all meet at once
BLOCK = 300_000  # shingles of a block's texts, some 2 MB
SLICE = 4096  # shingles counted at once in a pair of blocks
TOP = np.uint64(2**64 - 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(words: pa.Array, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's shingles, repeats told apart, and how many each text has."""
    coded = words.dictionary_encode()
    hashes = pd.util.hash_array(np.array(coded.dictionary.to_pylist(), object), categorize=False)[coded.indices.to_numpy()]
    sizes = np.maximum(counts - SHINGLE + 1, 0)
    if not sizes.any():
        return np.zeros(0, np.uint64), sizes
    rows = np.repeat(np.arange(len(counts)), sizes)
    first = np.arange(len(rows)) + (np.cumsum(counts) - counts - np.cumsum(sizes) + sizes)[rows]
    found = np.zeros(len(rows), np.uint64)
    for step in range(SHINGLE):
        found = mix(found + hashes[first + step])
    # The number of the same shingle's earlier places in the text.
    inside = mix(found + rows.astype(np.uint64))
    order = np.argsort(inside, kind="stable")
    new = np.concatenate([[True], inside[order][1:] != inside[order][:-1]])
    starts = np.flatnonzero(new)
    repeat = np.empty(len(rows), np.uint64)
    repeat[order] = np.arange(len(rows)) - starts[np.cumsum(new) - 1]
    return mix(found + repeat * np.uint64(0x9E3779B97F4A7C15)), sizes


def order_minhash(hashes: np.ndarray, sizes: np.ndarray, picks: int = PICKED) -> np.ndarray:
    """``TABLES`` keys for each text that has shingles, each from ``picks`` of them."""
    filled = sizes[sizes > 0]
    if not len(filled):
        return np.zeros((0, TABLES), np.int64)
    starts = np.cumsum(filled) - filled
    factors = np.random.default_rng(11).integers(0, 2**63, TABLES, np.uint64) * np.uint64(2) + np.uint64(1)
    keys = np.empty((len(filled), TABLES), np.uint64)
    for table, factor in enumerate(factors):
        ranks = mix(hashes * factor)
        picked = np.full((len(filled), picks), len(hashes))
        for i in range(picks):
            lowest = np.minimum.reduceat(ranks, starts)
            places = np.flatnonzero((ranks == np.repeat(lowest, filled)) & (ranks != TOP))
            picked[np.searchsorted(starts, places, "right") - 1, i] = places
            ranks[places] = TOP
        picked.sort(axis=1)
        ordered = np.append(hashes, np.uint64(0))[picked]
        key = np.full(len(filled), table + TABLES * picks, np.uint64)
        for i in range(picks):
            key = mix(key + ordered[:, i])
        keys[:, table] = key
    return keys.view(np.int64)


def text_keys(hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The list of keys of each text."""
    short = np.where(sizes < SHORT, sizes, 0)
    keys = np.concatenate([order_minhash(hashes, sizes), order_minhash(hashes[np.repeat(sizes < SHORT, sizes)], short, PICKED_SHORT)])
    rows = np.concatenate([np.flatnonzero(sizes), np.flatnonzero(short)])
    offsets = np.concatenate([[0], np.cumsum(TABLES * np.bincount(rows, minlength=len(sizes)))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys[np.argsort(rows, kind="stable")].reshape(-1)))


def words_hash(text: Column) -> Column:
    """A 64-bit hash of the words of a text, which texts with the same words share."""
    return F.xxhash64(F.btrim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")))


def sketch_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The key as ``row_id``, ``id`` (the hash of its words), number of shingles and keys of every text."""
    schema = f"row_id {docs.schema[key].dataType.simpleString()}, id long, shingles long, keys array<long>"

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in in_parts(batch.column(2)):
                hashes, sizes = shingle_hashes(*split_words(texts))
                ids = [batch.column(i).slice(done, len(texts)) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*ids, pa.array(sizes), text_keys(hashes, sizes)], ["row_id", "id", "shingles", "keys"])
                done += len(texts)

    return docs.select(key, words_hash(F.col(text)), text).mapInArrow(sketch, schema)


def aligned(a: list, b: list, reach: int) -> int:
    """Most elements that two sequences share in order, at most ``reach`` places apart.

    Keeps a row of the alignment table in the bits of one integer.
    """
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start : len(a) - end], b[start : len(b) - end]
    if not a or not b:
        return start + end
    places: dict = {}
    for i, item in enumerate(a):
        places[item] = places.get(item, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    band = (1 << 2 * reach + 1) - 1
    for j, item in enumerate(b):
        if found := places.get(item):
            near = band << (j - reach) if j >= reach else band >> (reach - j)
            both = row & found & near
            row = ((row + both) | (row - both)) & full
    return start + end + len(a) - row.bit_count()


def similarity(a: str, b: str, least: float = SIMILARITY) -> float:
    """Aligned shingles over all shingles of either text; exact from ``least`` up."""
    first, second = (list(zip(*(words[i:] for i in range(SHINGLE)))) for words in (a.encode().split(), b.encode().split()))
    total = len(first) + len(second)
    # More than this many unaligned shingles put the similarity below ``least``.
    common = aligned(first, second, int(total * (1 - least) / (1 + least)) + 1)
    return common / max(1, total - common)


def verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts are similar enough.  ``a`` may be in many pairs."""

    def similar(one: pa.Array, other: pa.Array) -> pa.Array:
        return pa.array([similarity(a, b, least) >= least for a, b in zip(one.to_pylist(), other.to_pylist())], pa.bool_())

    first, second = (texts.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab")
    return pairs.join(second, "b").join(first, "a").filter(F.arrow_udf(similar, "boolean")("text_a", "text_b")).select("a", "b")


def shared_shingles(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many shingles each pair of texts has in common, counted for a slice of the shingles at a time."""
    _, codes, seen = np.unique(hashes, return_inverse=True, return_counts=True)
    rows, inside = np.repeat(np.arange(len(sizes)), sizes), (seen > 1)[codes]
    rows, codes = rows[inside], (np.cumsum(seen > 1) - 1)[codes[inside]]
    order = np.argsort(codes, kind="stable")
    rows, codes = rows[order], codes[order]
    common = np.zeros((len(sizes), len(sizes)), np.float32)
    for first in range(0, int(codes.max(initial=-1)) + 1, SLICE):
        low, high = np.searchsorted(codes, [first, first + SLICE])
        held = np.zeros((len(sizes), SLICE), np.float32)
        held[rows[low:high], codes[low:high] - first] = 1
        common += held @ held.T
    return common


def compare_blocks(members: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links between the classes of each bucket: ``members`` has bucket, id, label and total, the shingles of the bucket's texts.

    Returns only as many links as it takes to join the classes that belong together.
    """
    blocks = F.ceil(F.col("total") / BLOCK)
    # Texts are dealt over the tasks first, as each is repeated for all blocks of its bucket.
    dealt = members.repartition("id").withColumn("block", F.pmod(F.xxhash64("id"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    pairs = dealt.select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "id", "label")
    kind = members.schema["id"].dataType.simpleString()

    def compare(block: pa.Table) -> pa.Table:
        texts = block["text"].combine_chunks()
        hashes, sizes = shingle_hashes(*split_words(texts))
        common = shared_shingles(hashes, sizes)
        # Texts can't align more shingles than they share.
        a, b = np.nonzero(np.triu(common >= least * (sizes[:, None] + sizes - common), 1))
        ids, classes = block["id"].to_pylist(), np.unique(np.array(block["label"].to_pylist()), return_inverse=True)[1]
        links = []
        for i, j in zip(a.tolist(), b.tolist()):
            if classes[i] != classes[j] and similarity(texts[i].as_py(), texts[j].as_py(), least) >= least:
                classes[classes == classes[j]] = classes[i]
                links.append((ids[i], ids[j]))
        return pa.table({"a": pa.array([x for x, _ in links], block.schema.field("id").type), "b": pa.array([x for _, x in links], block.schema.field("id").type)})

    return pairs.join(texts, "id").groupBy("bucket", "low", "high").applyInArrow(compare, f"a {kind}, b {kind}")


def classify(docs: DataFrame, least: float, key: str, text: str) -> DataFrame:
    """``row_id`` (the key), ``id`` (the hash of its words) and ``label`` of the class of every row."""
    sketches = sketch_texts(docs, key, text).checkpoint()
    # Texts stand for their words alone, so that keys may repeat.
    one = sketches.filter("row_id is not null").groupBy("id").agg(F.min(F.struct("row_id", "shingles", "keys")).alias("one")).select("id", "one.*").checkpoint()
    listed = one.select("id", "shingles", F.explode("keys").alias("bucket"))
    shared = listed.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("shingles").alias("total"), F.min("id").alias("lowest")).filter("n > 1")
    members = listed.join(shared, "bucket").checkpoint()
    texts = docs.select(F.col(key).alias("row_id"), words_hash(F.col(text)).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    wanted = one.select("row_id", "id").join(members.select("id").distinct(), "id", "left_semi")
    texts = texts.join(wanted, ["row_id", "id"], "left_semi").select("id", "text")

    one_side, other_side = (members.select("bucket", "n", "lowest", F.col("id").alias(i), F.col("shingles").alias(f"shingles_{i}")) for i in "ab")
    few = one_side.filter(F.col("n") <= FEW).join(other_side.select("bucket", "b", "shingles_b"), "bucket")
    many = one_side.filter((F.col("n") > FEW) & (F.col("a") == F.col("lowest"))).join(other_side.filter(F.col("n") > FEW).select("bucket", "b", "shingles_b"), "bucket")
    met = few.union(many).filter("a < b").filter(F.least("shingles_a", "shingles_b") >= least * F.greatest("shingles_a", "shingles_b"))
    links = verified(met.select("a", "b").distinct(), texts, least).checkpoint()

    labels = components(links)
    classed = members.filter(F.col("n") > FEW).join(labels, "id", "left").select("bucket", "id", "total", F.coalesce("label", "id").alias("label")).checkpoint()
    open_ = classed.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low < high").select("bucket")
    labels = components(links.union(compare_blocks(classed.join(open_, "bucket"), texts, least)))
    return sketches.select("row_id", "id").join(labels, "id", "left").select("row_id", "id", F.coalesce("label", "id").alias("label")).checkpoint()


def find_near_copies(docs: DataFrame, least: float = SIMILARITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The class of every document.

    Returns the key, ``class_id`` (the lowest key in its class) and ``kept`` (true
    for that document).  A document without near copies is its own class.  Null
    texts count as empty, and texts with the same words are near copies, also those
    with fewer than five.  A document with a null key belongs to the class of
    another with the same words, if there is one, and stays.  Rows with the same key
    and other words are documents of their own.
    """
    return _decide(classify(docs, least, key, text)).select(F.col("row_id").alias(key), "class_id", "kept")


def _decide(classes: DataFrame) -> DataFrame:
    """Of each class, the row with the lowest key stays, and those without a key."""
    row = F.struct("row_id", "id")
    first = classes.groupBy("label").agg(F.min(F.when(F.col("row_id").isNotNull(), row)).alias("first"))
    kept = F.col("row_id").isNull() | (row == F.col("first"))
    return classes.join(first, "label").select("row_id", "id", F.col("first.row_id").alias("class_id"), kept.alias("kept"))


def drop_near_copies(docs: DataFrame, least: float = SIMILARITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``find_near_copies`` keeps, with all their columns.

    Of rows with the same key and the same words, one stays.
    """
    decided = _decide(classify(docs, least, key, text)).filter("row_id is not null").checkpoint()
    repeated = decided.filter("kept").groupBy("row_id", "id").count().filter("count > 1").select("row_id", "id").checkpoint()
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("row_id"), words_hash(F.col(text)).alias("id"))
    gone = decided.filter("not kept").select("row_id", "id")
    if repeated.isEmpty():
        return rows.join(gone, ["row_id", "id"], "left_anti").select("row.*")
    number = F.row_number().over(Window.partitionBy("row_id", "id").orderBy(F.xxhash64("row")))
    one = rows.join(repeated, ["row_id", "id"], "left_semi").withColumn("number", number).filter("number = 1")
    return rows.join(gone.union(repeated), ["row_id", "id"], "left_anti").select("row.*").union(one.select("row.*"))

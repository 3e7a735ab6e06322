"""Near-duplicate documents by HyperMinHash sketches.

Each distinct set of word shingles is cut into buckets by its hashes' first
bits. A bucket's register keeps the smallest hash in it, compressed to its
count of leading zeros and a few bits after them. Documents that agree in all
registers of a band are compared: first by the Jaccard estimate that a finer
sketch gives, corrected for chance collisions, then on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.components import connected_components
from ridgeline.llm.hashing import mix, window_hashes, word_hashes
from ridgeline.llm.slots import only_listed
from ridgeline.llm.stages import materialise

BUCKET_BITS = 7
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
#: Of pairs of similarity 0.8, one in about 20 million shares none of 32 bands of 4 registers.
ROWS_PER_BAND = 4
#: Buckets of the finer sketch, whose registers are folded to a byte.
FINE_BITS = 10
#: Nodes of a band that one task compares with as many others at a time.
BLOCK = 2048

# For each bucket, the order in which an empty one borrows from the others.
_BORROW = np.stack(
    [np.r_[b, rest[rest != b]] for b in range(BUCKETS) for rest in [np.random.default_rng(b).permutation(BUCKETS)]]
)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one shingle."""
    words = word_hashes(text)
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


def sketch(shingles: np.ndarray, bucket_bits: int = BUCKET_BITS) -> np.ndarray:
    """The registers of a set: leading zeros above, mantissa below; 0 for an empty bucket."""
    registers = np.zeros(1 << bucket_bits, np.uint16)
    buckets = (shingles >> np.uint64(64 - bucket_bits)).astype(np.int64)
    # The set is sorted, so the first hash of each bucket is its smallest.
    first = np.flatnonzero(np.diff(buckets, prepend=-1))
    fraction, exponent = np.frexp((shingles[first] << np.uint64(bucket_bits)).astype(np.float64) + 1.0)
    zeros = np.clip(65 - exponent, 1, 63)
    mantissa = ((fraction * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    registers[buckets[first]] = (zeros << MANTISSA_BITS) | mantissa
    return registers


def fine_sketch(shingles: np.ndarray) -> np.ndarray:
    """More registers, of one byte each: 0 for an empty bucket, else one of 255 values."""
    registers = sketch(shingles, FINE_BITS)
    return np.where(registers > 0, registers % 255 + 1, 0).astype(np.uint8)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One key per band; empty buckets borrow a register, so small sets can meet too."""
    full = registers[_BORROW[np.arange(BUCKETS), np.argmax(registers[_BORROW] > 0, axis=1)]]
    rows = full.reshape(-1, ROWS_PER_BAND).astype(np.uint64)
    packed = np.zeros(len(rows), np.uint64)
    for row in rows.T:
        packed = (packed << np.uint64(16)) | row
    return mix(packed ^ mix(np.arange(1, len(rows) + 1, dtype=np.uint64)))


def may_reach(a: np.ndarray, others: np.ndarray, n: int, m: np.ndarray, percent: int) -> np.ndarray:
    """Which of ``others`` may be similar enough to ``a``, by fine sketches of sets of ``n`` and ``m`` shingles.

    Of registers that differ, one in 255 matches by chance, which the estimate
    corrects. Five standard deviations are granted; they shrink as the buckets
    hold more of the union, up to a small set with each shingle in its own.
    """
    fits = 100 * np.minimum(n, m) >= percent * np.maximum(n, m)
    at = np.flatnonzero(fits)
    b = others[at]
    equal = np.count_nonzero((b == a) & (a > 0), axis=1)
    used = np.count_nonzero(b | a, axis=1)
    estimate = (equal / used - 1 / 255) / (1 - 1 / 255)
    similarity = percent / 100
    unseen = np.maximum(0, 1 - used * (1 + similarity) / (n + m[at]))
    fits[at] = estimate >= similarity - 5 * np.sqrt((1 - similarity) * (similarity * unseen + 2 / 255) / used)
    return fits


def _sketches(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                s = shingle_set(text, size)
                if len(s):
                    rows.append((doc_id, len(s), xxhash.xxh3_128_digest(s.tobytes()), band_keys(sketch(s)).view(np.int64)))
                else:
                    rows.append((doc_id, 0, None, None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "node", "bands"]).astype({"doc_id": "Int64"})

    return run


def _fine(registers: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(registers), np.uint8).reshape(len(registers), -1)


def _likely(percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = [
                may_reach(np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)[None], n, np.array([m]), percent)[0]
                for a, b, n, m in zip(batch["a_reg"], batch["b_reg"], batch["a_n"], batch["b_n"], strict=True)
            ]
            yield batch.loc[keep, ["a", "b"]]

    return run


def _likely_in_blocks(percent: int):
    """Pairs of two groups within the rows of each ``key``, which stand together.

    A pair that shares several bands is given in the smallest of them only.
    """

    def pairs(rows: pd.DataFrame) -> Iterator[tuple[bytes, bytes]]:
        node, root, side, n, registers = rows["node"].to_numpy(), rows["root"].to_numpy(), rows["side"].to_numpy(), rows["n"].to_numpy(), _fine(rows["reg"])
        band, bands = rows["band"].iloc[0], [set(b) for b in rows["bands"]] if len(rows) > 1 else []
        for i in range(len(rows) - 1):
            rest = np.flatnonzero((root[i + 1 :] != root[i]) & ((side[i + 1 :] != side[i]) | (side[i] == 0))) + i + 1
            for j in rest[may_reach(registers[i], registers[rest], n[i], n[rest], percent)] if len(rest) else ():
                if min(bands[i] & bands[j]) == band:
                    yield min(node[i], node[j]), max(node[i], node[j])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            keys = rows["key"].to_numpy()
            ends = [*(np.flatnonzero(keys[1:] != keys[:-1]) + 1)]
            found = [p for start, end in zip([0, *ends], ends, strict=False) for p in pairs(rows.iloc[start:end])]
            # The last key's rows may go on in the next batch.
            held = rows.iloc[ends[-1] if ends else 0 :]
            yield pd.DataFrame(found, columns=["a", "b"])
        if held is not None:
            yield pd.DataFrame(list(pairs(held)), columns=["a", "b"])

    return run


def _confirm(percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["a_set"], batch["b_set"], strict=True):
                both = len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))
                keep.append(100 * both >= percent * ((len(a) + len(b)) // 8 - both))
            yield batch.loc[keep, ["a", "b"]]

    return run


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``group`` (equal
    for documents that are linked, directly or through others; null without
    words) and ``component_id``, the smallest id of the group.

    Equal sets are one node, so a thousand copies cost as much as one. Nodes are
    first compared with the centre of each of their bands, the node that meets
    most others, which links the copies of one text. Then all pairs of nodes that
    share a band, but not yet a group, are compared.

    Null and blank texts are linked with nothing and are their own component.
    Rows that repeat an id are separate texts that share it. A null id never
    names a component while the group has another.
    """
    given = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketched = materialise(given.mapInPandas(_sketches(shingle_words), "doc_id long, n_shingles long, node binary, bands array<long>"))
    nodes = (
        sketched.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    )
    members = nodes.select("node", "doc_id", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    met = materialise(members.join(sizes, "band"))
    meeting = materialise(met.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.sum("size").alias("weight")))
    sides = materialise(_sets_of(given, meeting, shingle_words))

    def confirmed(likely: DataFrame) -> DataFrame:
        return (
            likely.join(sides.select(F.col("node").alias("a"), F.col("shingles").alias("a_set")), "a")
            .join(sides.select(F.col("node").alias("b"), F.col("shingles").alias("b_set")), "b")
            .mapInPandas(_confirm(percent), "a binary, b binary")
        )

    side = lambda name: sides.select(F.col("node").alias(name), F.col("n").alias(f"{name}_n"), F.col("reg").alias(f"{name}_reg"))
    with_centres = _with_centres(met.join(sides.select("node", "weight"), "node"))
    copies = connected_components(confirmed(with_centres.join(side("a"), "a").join(side("b"), "b").mapInPandas(_likely(percent), "a binary, b binary")))
    roots = materialise(sides.select("node").join(copies, "node", "left").select("node", F.coalesce("root", "node").alias("root")))
    apart = _blocks(met.join(roots, "node")).join(sides.select("node", "n", "reg"), "node")
    likely = apart.repartition("key").sortWithinPartitions("key").mapInPandas(_likely_in_blocks(percent), "a binary, b binary")
    roots = _merge(roots, confirmed(materialise(likely.distinct())))

    grouped = nodes.select("node", "doc_id").join(roots, "node", "left").select("node", "doc_id", F.coalesce("root", "node").alias("group"))
    smallest = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    labels = grouped.join(smallest, "group").select("node", "group", "component_id")
    return sketched.select("doc_id", "n_shingles", "node").join(labels, "node", "left").select(
        "doc_id", "n_shingles", "group", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _with_centres(members: DataFrame) -> DataFrame:
    """Distinct pairs ``(a, b)`` of each node with the node of most weight in each of its bands."""
    centres = members.groupBy("band").agg(F.max(F.struct("weight", "node")).getField("node").alias("b"))
    return members.select("band", F.col("node").alias("a")).join(centres, "band").where("a <> b").select("a", "b").distinct()


def _blocks(members: DataFrame) -> DataFrame:
    """The nodes of bands that hold several groups, under a ``key`` for each two blocks to compare.

    A band of up to ``BLOCK`` nodes is one block. The nodes of a larger one are
    dealt out by hash, and every two blocks meet under a key of their own, so
    no task holds more than two.
    """
    mixed = members.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("band")
    last = F.ceil(F.col("size") / BLOCK) - 1
    bands = members.join(mixed, "band").groupBy("node", "root").agg(F.collect_list(F.struct("band", "size")).alias("of"))
    dealt = bands.select("node", "root", F.col("of.band").alias("bands"), F.inline("of")).withColumn("block", F.pmod(F.xxhash64("node"), last + 1))
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), last)))
    # Within a block all rows are compared, between two only those of different sides.
    side = F.when(F.col("other") == F.col("block"), 0).when(F.col("other") > F.col("block"), 1).otherwise(2)
    return paired.select("node", "root", "band", "bands", F.xxhash64("band", F.least("block", "other"), F.greatest("block", "other")).alias("key"), side.alias("side"))


def _merge(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots(node, root)`` after the groups that ``links(a, b)`` connect have become one."""
    between = (
        links.join(roots.toDF("a", "a_root"), "a")
        .join(roots.toDF("b", "b_root"), "b")
        .where("a_root <> b_root")
        .select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
    )
    moved = connected_components(between).toDF("root", "new_root")
    return roots.join(moved, "root", "left").select("node", F.coalesce("new_root", "root").alias("root"))


def _sets_of(docs: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """``nodes(node, doc_id, weight)`` with their ``shingles``, found by the id, how many they are (``n``) and their fine sketch ``reg``."""

    def same_set(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, size) for text in batch["text"]]
            found = [xxhash.xxh3_128_digest(s.tobytes()) == node for s, node in zip(sets, batch["node"], strict=True)]
            out = batch[["node", "weight"]].assign(
                n=[len(s) for s in sets], reg=[fine_sketch(s).tobytes() for s in sets], shingles=[s.tobytes() for s in sets]
            )
            yield out[found]

    found = only_listed(docs, "doc_id", nodes).join(nodes.withColumnRenamed("doc_id", "first_id"), F.col("doc_id").eqNullSafe(F.col("first_id"))).select("node", "weight", "text")
    # Several rows may share an id; only those with the node's own set count.
    return found.mapInPandas(same_set, "node binary, weight long, n long, reg binary, shingles binary").dropDuplicates(["node"])


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one of smallest id.

    Texts without words stay. Exactly repeated rows become one; different texts
    that share an id stay or go together.
    """
    groups = near_duplicates(docs, id_col, text_col)
    first = groups.where("doc_id <=> component_id").select("doc_id").distinct()
    return docs.join(first, docs[id_col].eqNullSafe(first["doc_id"]), "left_semi").dropDuplicates([id_col, text_col])

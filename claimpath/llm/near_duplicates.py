"""Near-duplicate documents by MinHash bands, odd sketches and exact confirmation.

Two documents are linked when the Jaccard similarity of their word-shingle
sets reaches a threshold; a duplicate class is a connected component of links.

1. One pass over the texts makes a signature per document: set size, set
   digest, band keys over MinHash samples, and an odd sketch, which folds the
   samples into a parity bitmap.  The population count of the XOR of two
   bitmaps estimates how many samples differ, most precisely at high
   similarity.
2. Documents with equal sets are merged before anything is compared, so a
   group of copies costs one document.
3. Documents sharing a band key are compared with the smallest member of the
   bucket first.  Candidates whose sketches differ too much are dropped; the
   others are confirmed on the full shingle sets.
4. Buckets that still hold several classes are searched for links between
   them, block by block on the full sets, so no link is lost and a large group
   of near copies never turns into rows for all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimpath.llm.graph import components
from claimpath.llm.words import Words, mixed, words
from claimpath.session import shared_dir


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Shingle length, similarity threshold in hundredths, and sketch sizes.

    With 32 bands of 4 samples a pair at similarity 0.75 shares no band with
    probability 5e-6.  ``slack`` is how far below the threshold an odd-sketch
    estimate may lie before a candidate is dropped (over four standard
    deviations of the estimate).
    """

    shingle: int = 5
    percent: int = 75
    bands: int = 32
    rows: int = 4
    sketch_words: int = 8        # 64-bit words of the parity bitmap
    slack: float = 0.2
    block_bytes: int = 1 << 24

    @property
    def samples(self) -> int:
        return self.bands * self.rows

    @property
    def max_differing_bits(self) -> int:
        """XOR population count expected at the lowest similarity that is still compared."""
        bits = 64 * self.sketch_words
        lowest = self.percent / 100 - self.slack
        return int(np.ceil(bits / 2 * (1 - np.exp(-4 * self.samples * (1 - lowest) / bits))))


def shingle_sets(part: Words, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each row; short rows are one shingle of all words."""
    hashes, offsets = part.windows(size)
    for i in range(len(part.rows) - 1):
        if offsets[i + 1] > offsets[i]:
            yield np.unique(hashes[offsets[i]:offsets[i + 1]])
        elif part.rows[i + 1] > part.rows[i]:
            own = part.hashes[part.rows[i]:part.rows[i + 1]]
            yield Words(0, np.array([0, len(own)]), own, own, own).windows(len(own))[0]
        else:
            yield np.zeros(0, np.uint64)


def _signer(cfg: NearDuplicateConfig):
    random = np.random.default_rng(20_240_601)
    flips = random.integers(0, 1 << 32, cfg.samples, dtype=np.uint32)
    factors = random.integers(0, 1 << 31, cfg.samples, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    order = np.arange(cfg.samples, dtype=np.uint64)
    bits = 64 * cfg.sketch_words

    def sign(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Band keys and odd sketches of non-empty sets, one row each."""
        joined = np.concatenate(sets)
        low = (joined ^ (joined >> np.uint64(32))).astype(np.uint32)
        begins = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
        samples = np.empty((len(sets), cfg.samples), np.uint64)
        for i in range(cfg.samples):
            x = (low ^ flips[i]) * factors[i]
            x ^= x >> np.uint32(15)
            samples[:, i] = np.minimum.reduceat(x * np.uint32(0x85EBCA6B), begins)
        tagged = mixed(samples + (order << np.uint64(32)) + np.uint64(1))
        bands = np.bitwise_xor.reduce(tagged.reshape(len(sets), cfg.bands, cfg.rows), axis=2)
        bands = mixed(bands)
        parity = np.zeros((len(sets), bits), np.uint8)
        places = (tagged % np.uint64(bits)).astype(np.int64)
        np.add.at(parity, (np.arange(len(sets))[:, None], places), 1)
        return bands, np.packbits(parity & 1, axis=1).view(np.uint64)

    return sign


def _longs(matrix: np.ndarray) -> pa.Array:
    """A two-dimensional array as a list column of signed longs."""
    flat = pa.array(np.ascontiguousarray(matrix).view(np.int64).ravel())
    return pa.ListArray.from_arrays(
        pa.array(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]), flat)


def signatures(docs: DataFrame, cfg: NearDuplicateConfig = NearDuplicateConfig()) -> DataFrame:
    """Set size, set digest, band keys and odd sketch of each document.

    ``docs`` has ``doc_id`` and ``text``; null or blank texts get size 0 and
    no digest, bands or sketch.
    """
    def run(batches):
        sign = _signer(cfg)
        for batch in batches:
            for part in words(batch["text"], fold_case=True):
                ids = batch["doc_id"].slice(part.first, len(part.rows) - 1)
                sets = list(shingle_sets(part, cfg.shingle))
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                full = np.flatnonzero(sizes)
                columns = [ids, pa.array(sizes)]
                if len(full):
                    own = [sets[i] for i in full]
                    bands, sketches = sign(own)
                    digest = np.array([[s.sum(), mixed(s ^ np.uint64(1)).sum()] for s in own],
                                      dtype=np.uint64)
                    place = np.full(len(sets), -1)
                    place[full] = np.arange(len(full))
                    take = pa.array(place, mask=place < 0)
                    columns += [_longs(x).take(take) for x in (digest, bands, sketches)]
                else:
                    columns += [pa.nulls(len(sets), pa.list_(pa.int64()))] * 3
                yield pa.RecordBatch.from_arrays(
                    columns, ["doc_id", "n_shingles", "digest", "bands", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest array<long>, bands array<long>,"
             " sketch array<long>")


def _sets(docs: DataFrame, cfg: NearDuplicateConfig) -> DataFrame:
    """The full shingle set of each document as sorted 64-bit hashes in one binary value."""
    def run(batches):
        for batch in batches:
            for part in words(batch["text"], fold_case=True):
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(part.first, len(part.rows) - 1),
                     pa.array([s.tobytes() for s in shingle_sets(part, cfg.shingle)], pa.binary())],
                    ["id", "shingles"])

    return docs.mapInArrow(run, "id long, shingles binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, cfg: NearDuplicateConfig) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets reach the threshold."""
    def run(batches):
        for batch in batches:
            keep = []
            for left, right in zip(batch["left_set"], batch["right_set"], strict=True):
                x = np.frombuffer(left.as_buffer(), np.uint64)
                y = np.frombuffer(right.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]), kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= cfg.percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    joined = (pairs.select("a", "b")
              .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right_set")), "b")
              .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left_set")), "a"))
    return joined.select("a", "b", "left_set", "right_set").mapInArrow(run, "a long, b long")


def _differing_bits(cfg: NearDuplicateConfig):
    return sum((F.bit_count(F.col("left_sketch")[i].bitwiseXOR(F.col("right_sketch")[i]))
                for i in range(cfg.sketch_words)), F.lit(0))


def _alike(pairs: DataFrame, nodes: DataFrame, cfg: NearDuplicateConfig) -> DataFrame:
    """Distinct pairs whose sizes allow the threshold and whose odd sketches are close."""
    def side(name, label):
        return nodes.select(F.col("id").alias(name), F.col("sketch").alias(f"{label}_sketch"),
                            F.col("n_shingles").alias(f"{label}_n"))

    smaller, larger = F.least("left_n", "right_n"), F.greatest("left_n", "right_n")
    return (pairs.distinct().join(side("a", "left"), "a").join(side("b", "right"), "b")
            .where((100 * smaller >= cfg.percent * larger)
                   & (_differing_bits(cfg) <= cfg.max_differing_bits))
            .select("a", "b"))


def _split(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Bucket members with their class so far, in buckets that still hold several classes."""
    labelled = members.select("band", "id").join(classes, "id", "left") \
        .select("band", "id", F.coalesce("component", "id").alias("component"))
    several = labelled.groupBy("band").agg(F.min("component").alias("low"),
                                           F.max("component").alias("high")) \
        .where("low < high").select("band")
    return labelled.join(several, "band", "left_semi").checkpoint()


def _across_classes(apart: DataFrame, sets: DataFrame, cfg: NearDuplicateConfig) -> DataFrame:
    """Links between different classes of one bucket, checking every such pair on full sets.

    Buckets with equal members are taken once.  A bucket is cut into blocks of
    at most ``block_bytes`` of shingles and one task compares two blocks, so a
    crowded bucket spreads over tasks.  Of the links of a document to another
    class one is returned, which is all that a component needs.
    """
    buckets = apart.join(sets.select("id", F.length("shingles").alias("size")), "id") \
        .groupBy("band").agg(F.count("*").alias("members"),
                             F.bit_xor(F.xxhash64("id")).alias("who"), F.sum("size").alias("size")) \
        .groupBy("members", "who", "size").agg(F.min("band").alias("band")) \
        .select("band", F.ceil(F.col("size") / cfg.block_bytes).cast("int").alias("blocks"))
    placed = apart.join(buckets, "band").withColumn("own", F.expr("pmod(hash(id), blocks)"))
    dealt = placed.select("band", "id", "component", "own",
                          F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with")) \
        .select("band", "id", "component", F.least("own", "with").alias("low"),
                F.greatest("own", "with").alias("high")).join(sets, "id")

    def compare(table: pa.Table) -> pa.Table:
        ids, classes = table["id"].to_numpy(), table["component"].to_numpy()
        names, owner, counts = np.unique(classes, return_inverse=True, return_counts=True)
        found = []
        few = np.flatnonzero(owner != counts.argmax())
        if len(few):
            own = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"]]
            sizes = np.array([len(s) for s in own])
            values = np.concatenate([own[i] for i in few])
            whose = np.repeat(np.arange(len(few)), sizes[few])
            order = np.argsort(values, kind="stable")
            values, whose = values[order], whose[order]
            for i, shingles in enumerate(own):
                low = np.searchsorted(values, shingles)
                count = np.searchsorted(values, shingles, side="right") - low
                at = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
                shared = np.bincount(whose[at], minlength=len(few))
                alike = (100 * shared >= cfg.percent * (sizes[i] + sizes[few] - shared)) \
                    & (owner[few] != owner[i])
                near = few[alike]
                found += [(ids[i], ids[near[k]])
                          for k in np.unique(owner[near], return_index=True)[1]]
        left, right = np.array(found, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"a": left, "b": right})

    return dealt.select("band", "low", "high", "id", "component", "shingles") \
        .groupBy("band", "low", "high").applyInArrow(compare, "a long, b long")


def duplicate_classes(docs: DataFrame,
                      cfg: NearDuplicateConfig = NearDuplicateConfig()) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` of the document's duplicate
    class, itself for a document without links.  Null, empty and blank texts
    have size 0 and are linked with nothing.  Repeated ids keep one row each;
    an empty table gives an empty result.  Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    signed = signatures(docs, cfg).checkpoint()
    nodes = (signed.where("n_shingles > 0").groupBy("digest")
             .agg(F.min_by(F.struct("doc_id", "n_shingles", "bands", "sketch"), "doc_id").alias("r"))
             .select("digest", F.col("r.doc_id").alias("id"), "r.n_shingles", "r.bands", "r.sketch"))
    keys = nodes.select("id", F.explode("bands").alias("band"))
    crowded = keys.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")) \
        .where("first < last").select("band", "first")
    members = keys.join(crowded, "band").checkpoint()
    sketches = nodes.join(members.select("id").distinct(), "id", "left_semi") \
        .select("id", "n_shingles", "sketch").checkpoint()
    sets = _sets(docs.select(F.col("doc_id").alias("id"), "text")
                 .join(sketches.select("id"), "id", "left_semi"), cfg).checkpoint()

    stars = members.where("id > first").select(F.col("first").alias("a"), F.col("id").alias("b"))
    links = _confirmed(_alike(stars, sketches, cfg), sets, cfg).checkpoint()
    apart = _split(members, components(links))
    classes = components(links.union(_across_classes(apart, sets, cfg)))

    named = nodes.select("digest", "id").join(classes, "id", "left") \
        .select("digest", F.coalesce("component", "id").alias("component"))
    return signed.select("doc_id", "n_shingles", "digest").join(named, "digest", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))

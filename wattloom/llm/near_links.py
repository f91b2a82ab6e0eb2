"""Build edges between near-duplicate texts without enumerating all pairs in an LSH bucket.

A bucket holds the texts that share one sketch value, and a candidate pair shares at least
`min_agreeing` buckets. The edges give the same connected components as verifying every candidate
pair, but the cost per cluster of near duplicates is linear in its size rather than quadratic:

1. Prefix filtering: drop each text from its `min_agreeing - 1` largest buckets. Every candidate
   pair still shares a remaining bucket, while oversized buckets caused by boilerplate shrink.
2. Overlap filtering: drop texts with too many unique shingles to have a near duplicate. This
   prunes the buckets caused by boilerplate long enough to make up most of each text.
3. Blocking: each text takes the most central text in its buckets as its leader. A leader's
   followers are hash-partitioned into blocks of bounded size, each with a replica of the leader,
   and verified within the block. Connected texts share a label and are not compared again.
4. Probing: if a bucket still has several labels, texts without its main label probe the blocks of
   the other members.

The remaining work is superlinear only when many texts are composed of the same passages without
being near duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wattloom.llm.arrays import mix64
from wattloom.llm.batches import iter_sorted_groups, rebatch_by_bytes, values
from wattloom.llm.hot_keys import is_hot_key, skew_join
from wattloom.llm.order_minhash import OrderMinHash, ShingledText, label_occurrences
from wattloom.workspace import stored

WORD_HASH_DTYPE = np.dtype("<u4")
_LEADER, _RESIDENT, _VISITOR = range(3)
_EDGES_PER_BATCH = 10_000


def find_candidates(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Find the `texts` (`node`, `sketch`) that may belong to a candidate pair.

    Returns `node`, the `buckets` to search for matches, and `centrality`: the total size of all
    the buckets that the node shares with other texts.
    """
    members = texts.select("node", explode("sketch").alias("bucket"))
    sizes = (
        members.groupBy("bucket").agg(count("*").alias("size")).where(col("size") > 1)
    )
    sizes = stored(sizes, "bucket-sizes")
    prefix_length = size("shared") - (method.min_agreeing - 1)
    return (
        skew_join(members, sizes, "bucket", is_hot_key(members, "bucket"))
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("size", "bucket"))).alias("shared"),
            F.sum("size").alias("centrality"),
        )
        .where(prefix_length > 0)
        .select(
            "node",
            "centrality",
            F.slice("shared.bucket", 1, prefix_length).alias("buckets"),
        )
    )


def link_candidates(
    candidates: DataFrame, method: OrderMinHash, block_texts: int, block_words: int
) -> DataFrame:
    """Return edges (`node`, `other`) that connect the near duplicates among `candidates`.

    `candidates` must be materialised and also include `sketch`, `words` and `n_words`.
    """
    contents = candidates.select("node", "sketch", "words")
    filtered = stored(_filter_by_shingle_overlap(candidates, method), "places")
    members = filtered.withColumn("bucket", explode("buckets")).drop("buckets")
    is_hot_bucket = is_hot_key(members, "bucket")
    blocks = stored(
        _assign_blocks(members, is_hot_bucket, block_texts, block_words), "blocks"
    )

    leaders = blocks.select("block", col("leader").alias("node")).distinct()
    followers = blocks.where(col("node") != col("leader")).select("block", "node")
    assignments = _with_role(leaders, _LEADER).union(_with_role(followers, _RESIDENT))
    edges = _verify(
        assignments.withColumn("label", col("node")), contents, method, settled=False
    )
    edges = stored(edges, "block-links")

    labelled = blocks.join(edges, "node", "left").select(
        "block", "node", coalesce("other", "node").alias("label")
    )
    labelled = stored(labelled.join(filtered.drop("n_words"), "node"), "labels")
    probes = stored(_build_probes(labelled, is_hot_bucket), "visits")
    assignments = _assign_probes_to_replicas(
        probes, labelled.select(probes.columns), block_texts
    )
    return edges.union(
        stored(_verify(assignments, contents, method, settled=True), "visit-links")
    )


def _filter_by_shingle_overlap(
    candidates: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Keep candidates that share enough shingles with all others combined to possibly match."""

    def label_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, column="words"):
            texts = (
                _compute_shingles(method, words) for words in values(batch["words"])
            )
            labelled = pa.array(
                [label_occurrences(text).view(np.int64) for text in texts]
            )
            yield pa.record_batch({"node": batch["node"], "shingles": labelled})

    unique_counts = (
        candidates.select("node", "words")
        .mapInArrow(label_shingles, "node long, shingles array<long>")
        .select("node", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .where(col("holders") == 1)
        .groupBy("node")
        .agg(count("*").alias("own"))
    )
    node_buckets = candidates.select("node", "centrality", "n_words", "buckets")
    n_shingles = greatest(col("n_words") - method.shingle_words + 1, lit(1))
    n_shared = n_shingles - coalesce("own", lit(0))
    has_min_overlap = n_shared >= F.round(n_shingles * method.similarity, 9)
    return (
        node_buckets.join(unique_counts, "node", "left")
        .where(has_min_overlap)
        .drop("own")
    )


def _compute_shingles(method: OrderMinHash, word_hashes: bytes) -> np.ndarray:
    return method.shingles(
        mix64(np.frombuffer(word_hashes, WORD_HASH_DTYPE).astype(np.uint64))
    )


def _with_role(seats: DataFrame, role: int) -> DataFrame:
    return seats.withColumn("role", lit(role))


def _assign_blocks(
    members: DataFrame, is_hot_bucket: Column, block_texts: int, block_words: int
) -> DataFrame:
    """Assign each node to a leader and one of its blocks, returning (`node`, `leader`, `block`)."""
    centres = members.groupBy("bucket").agg(
        F.max(struct("centrality", "node")).alias("centre")
    )
    followers = stored(
        skew_join(members, centres, "bucket", is_hot_bucket)
        .groupBy("node", "n_words")
        .agg(F.max("centre")["node"].alias("leader")),
        "leaders",
    )
    n_blocks = ceil(greatest(count("*") / block_texts, F.sum("n_words") / block_words))
    block_counts = followers.groupBy("leader").agg(n_blocks.alias("blocks"))
    block_id = xxhash64("leader", pmod(xxhash64("node"), "blocks"))
    return skew_join(
        followers, block_counts, "leader", is_hot_key(followers, "leader")
    ).select("node", "leader", block_id.alias("block"))


def _build_probes(labelled: DataFrame, is_hot_bucket: Column) -> DataFrame:
    """Return the cross-block probes as (`block`, `node`, `label`).

    For any two bucket members with different labels and blocks, one probes the other's block.
    """
    members = labelled.withColumn("bucket", explode("buckets")).drop("buckets")
    main_label = F.max(struct("centrality", "label"))["label"].alias("main")
    mixed_buckets = (
        members.groupBy("bucket")
        .agg(main_label, (F.min("label") < F.max("label")).alias("mixed"))
        .where("mixed")
    )
    members = stored(
        skew_join(members, mixed_buckets, "bucket", is_hot_bucket), "mixed-buckets"
    )
    unmatched = members.where(col("label") != col("main"))
    # Join at block level and expand to individual texts afterwards to keep the join small.
    probe_groups = unmatched.groupBy("bucket", col("block").alias("home")).agg(
        collect_list(struct("node", "label")).alias("party")
    )
    target_blocks = members.groupBy("bucket", "block").agg(
        F.max(col("label") == col("main")).alias("has_main"),
        when(F.min("label") == F.max("label"), F.min("label")).alias("only_label"),
    )
    is_other_block = col("block") != col("home")
    is_lower_block = col("block") < col("home")
    probes = F.filter(
        "party", lambda probe: ~probe["label"].eqNullSafe(col("only_label"))
    )
    return (
        probe_groups.join(target_blocks, "bucket")
        .where(is_other_block & (col("has_main") | is_lower_block))
        .groupBy("home", "block")
        .agg(array_distinct(flatten(collect_list(probes))).alias("party"))
        .select("block", inline("party"))
    )


def _assign_probes_to_replicas(
    probes: DataFrame, members: DataFrame, block_texts: int
) -> DataFrame:
    """Replicate each block and salt its probes, targeting `block_texts` probes per replica."""
    replica_counts = probes.groupBy("block").agg(
        ceil(count("*") / block_texts).alias("copies")
    )
    replica_id = explode(sequence(lit(0), col("copies") - 1))
    build_side = members.join(replica_counts, "block").withColumn("copy", replica_id)
    probe_side = skew_join(probes, replica_counts, "block", is_hot_key(probes, "block"))
    probe_side = probe_side.withColumn("copy", pmod(xxhash64("node"), "copies"))
    assignments = _with_role(build_side, _RESIDENT).unionByName(
        _with_role(probe_side, _VISITOR)
    )
    return assignments.select(
        xxhash64("block", "copy").alias("block"), "node", "label", "role"
    )


def _verify(
    seats: DataFrame, contents: DataFrame, method: OrderMinHash, settled: bool
) -> DataFrame:
    """Compare the texts assigned to each block by `seats` and return edges between labels.

    If `settled`, the block members have already been compared, so only probes are verified.
    """
    return (
        seats.join(contents, "node")
        .repartition("block")
        .sortWithinPartitions("block", "role", "node")
        .mapInArrow(partial(_link_blocks, method, settled), "node long, other long")
    )


def _link_blocks(
    method: OrderMinHash, settled: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edges = (
        edge
        for _, rows in iter_sorted_groups(batches, "block")
        for edge in _link_block(method, settled, rows)
    )
    for edge_batch in batched(edges, _EDGES_PER_BATCH):
        yield pa.record_batch(
            list(np.array(edge_batch, np.int64).T), names=["node", "other"]
        )


def _link_block(
    method: OrderMinHash, settled: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, int]]:
    """Yield a block's edges, buffering its members in memory and streaming its probes.

    Each label is linked to the label of the earliest member it is connected to, which is the
    leader whenever possible.
    """
    block = _Block(method)
    for batch in batches:
        sketches = batch["sketch"].flatten().to_numpy().reshape(len(batch), -1)
        columns = [values(batch[name]) for name in ("role", "label", "words")]
        for sketch, role, label, words in zip(sketches, *columns, strict=True):
            text = ShingledText(_compute_shingles(method, words))
            if role == _VISITOR:
                yield from (
                    (label, other) for other in block.matches(label, sketch, text)
                )
            else:
                matches = [] if settled else block.matches(label, sketch, text)
                block.admit(label, sketch, text, matches)
    yield from block.relabelled()


class _Block:
    def __init__(self, method: OrderMinHash):
        self._method = method
        self._texts: list[ShingledText] = []
        self._first_labels: list[int] = []
        self._labels = np.empty(0, np.int64)
        self._sketches = np.empty((0, method.sketches), np.int64)

    def matches(self, label: int, sketch: np.ndarray, text: ShingledText) -> list[int]:
        """Return the other labels that contain a near duplicate of `text`.

        Candidates are verified in descending order of sketch overlap.
        """
        overlap = (self._sketches == sketch).sum(axis=1)
        indices = np.flatnonzero(
            (overlap >= self._method.min_agreeing) & (self._labels != label)
        )
        indices = indices[np.argsort(-overlap[indices])]
        matched_labels = []
        for index, other in zip(
            indices.tolist(), self._labels[indices].tolist(), strict=True
        ):
            if other not in matched_labels and self._method.are_similar(
                text, self._texts[index]
            ):
                matched_labels.append(other)
        return matched_labels

    def admit(
        self, label: int, sketch: np.ndarray, text: ShingledText, matches: list[int]
    ) -> None:
        self._texts.append(text)
        self._first_labels.append(label)
        self._sketches = np.vstack([self._sketches, sketch])
        self._labels = np.append(self._labels, label)
        if matches:
            merge_mask = np.isin(self._labels, [label, *matches])
            self._labels[merge_mask] = self._labels[merge_mask][0]

    def relabelled(self) -> Iterator[tuple[int, int]]:
        pairs = zip(self._first_labels, self._labels.tolist(), strict=True)
        return (
            (old_label, new_label)
            for old_label, new_label in pairs
            if old_label != new_label
        )

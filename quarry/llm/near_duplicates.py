"""Near duplicates, by an inverted join of MinHash signatures.

The signature of a document has ``COORDINATES`` coordinates, each folding several minimum
hashes of its shingles: as many as the wanted similarity allows, so that few other
documents meet. Documents with equal shingle sets are one class from the
start; one document of each class is posted under its coordinate-value pairs. Documents
that meet in a posting are counted, and pairs that meet at least ``LEAST_MEETINGS`` times
are candidates; a posting with very many documents links them all to its smallest one
instead of pairing them. Candidates form clusters, and inside each cluster the links are
decided on the full shingle sets. In a large cluster every document is first compared with
the smallest one only, which settles a group of near copies in linear time; just those that
it is not linked to are then compared with all others. Two documents at the threshold meet too rarely in one of
100,000 cases (``MISSED``), more similar ones less often.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.scratch import written
from quarry.llm.word_hashes import RunHashes, mix, word_hashes
from quarry.operators.components import connected_components

COORDINATES = 48
MOST_FOLDED = 8
LEAST_MEETINGS = 2
MISSED = 1e-5
# postings with more documents than this are linked as stars
PAIRED_POSTING = 50
# documents, and shingles, of a cluster that are compared in one task
BLOCK_DOCS = 1_000
BLOCK_SHINGLES = 1_000_000

_rng = np.random.default_rng(11)
_FACTORS = (_rng.integers(0, 2**32, (COORDINATES * MOST_FOLDED, 1), dtype=np.uint32) | np.uint32(1))
_SHIFTS = _rng.integers(0, 2**32, (COORDINATES * MOST_FOLDED, 1), dtype=np.uint32)
_PLACES = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64))


def shingle_set(text: str, words: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``words`` words, without regard to the case of A-Z.

    A text with fewer words has one shingle, the whole of it; one without words has none.
    """
    hashes = word_hashes(text, lower=True)
    return np.unique(RunHashes(hashes).all(min(words, len(hashes)))) if len(hashes) else hashes


def folded_hashes(percent: int) -> int:
    """The most hashes that a coordinate can fold while documents of this similarity still meet."""
    for folded in range(MOST_FOLDED, 1, -1):
        meet = (percent / 100) ** folded
        if sum(math.comb(COORDINATES, k) * meet**k * (1 - meet) ** (COORDINATES - k) for k in range(LEAST_MEETINGS)) < MISSED:
            return folded
    return 1


def signature(shingles: np.ndarray, folded: int) -> np.ndarray:
    """The coordinates of a set of shingles; place and value are folded into one number."""
    factors, shifts = _FACTORS[:COORDINATES * folded], _SHIFTS[:COORDINATES * folded]
    low, lowest = (shingles >> np.uint64(32)).astype(np.uint32), None
    for k in range(0, len(low), 256):
        part = (factors * low[k:k + 256] + shifts).min(axis=1)
        lowest = part if lowest is None else np.minimum(lowest, part)
    values = _PLACES.copy()
    for column in lowest.reshape(COORDINATES, folded).T:
        values = mix(values + column)
    return values.view(np.int64)


def _signed(words: int, folded: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, first, second, signatures = [], [], [], []
            for text in batch.column("text").to_pylist():
                shingles = shingle_set(text, words)
                sizes.append(len(shingles))
                # the set's identity, together with its size
                first.append(int(mix(shingles).sum(dtype=np.uint64).view(np.int64)))
                second.append(int(mix(shingles ^ np.uint64(_PLACES[0])).sum(dtype=np.uint64).view(np.int64)))
                signatures.append(signature(shingles, folded) if len(shingles) else np.zeros(0, np.int64))
            ends = np.cumsum([0, *map(len, signatures)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *signatures]))),
            ], ["doc_id", "n_shingles", "s1", "s2", "signature"])
    return sign


def linked(sets: list[np.ndarray], percent: int, asking: int | None = None) -> np.ndarray:
    """For each set an index that it is connected to, the same for all that are connected.

    Links need at least ``percent`` similarity. With ``asking``, only links of the first so many sets are looked for.
    """
    asking = len(sets) if asking is None else asking
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[token] > 1
    order = np.argsort(token[shared], kind="stable")
    owner, token = owner[shared][order], np.unique(token[shared][order], return_inverse=True)[1]
    common = np.zeros((asking, len(sets)), np.float32)
    step = max(1, 8_000_000 // len(sets))
    for k in range(0, int(token[-1]) + 1 if len(token) else 0, step):
        a, b = np.searchsorted(token, [k, k + step])
        held = np.zeros((len(sets), min(step, int(token[-1]) + 1 - k)), np.float32)
        held[owner[a:b], token[a:b] - k] = 1
        common += held[:asking] @ held.T
    link = 100 * common >= percent * (sizes[:asking, None] + sizes[None, :] - common)
    np.fill_diagonal(link, True)
    label = np.arange(len(sets))
    while True:
        before = label.copy()
        for row in link:
            label[row] = label[row].min()
        if (label == before).all():
            return label


def _candidate_clusters(classes: DataFrame) -> DataFrame:
    """``node``, ``component``: the documents that have a candidate partner, by cluster."""
    postings = classes.select("doc_id", F.explode("signature").alias("posting"))
    shared = written(postings.groupBy("posting").agg(F.count("*").alias("n"), F.min("doc_id").alias("smallest")).where(
        "n > 1"), "shared-postings")
    postings = written(postings.join(shared, "posting"), "postings")
    few = postings.where(F.col("n") <= PAIRED_POSTING)
    pairs = (few.select("posting", F.col("doc_id").alias("a")).join(few.select("posting", F.col("doc_id").alias("b")), "posting")
             .where("a < b").groupBy("a", "b").agg(F.count("*").alias("meetings"))
             .where(F.col("meetings") >= LEAST_MEETINGS).select("a", "b"))
    stars = postings.where((F.col("n") > PAIRED_POSTING) & (F.col("doc_id") > F.col("smallest"))).select(
        F.col("smallest").alias("a"), F.col("doc_id").alias("b")).distinct()
    return connected_components(pairs.union(stars))


def _blocks(members: DataFrame, name: str) -> DataFrame:
    """``component``, ``name``: how many blocks the ``members`` of each cluster are dealt to."""
    return members.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias(name))


def _verified_links(docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` inside clusters, decided on full shingle sets; ``members`` has ``doc_id, component, n_shingles``."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["asks", "doc_id"], ascending=[False, True])
        ids = rows["doc_id"].to_numpy()
        root = linked([shingle_set(t, words) for t in rows["text"]], percent, int(rows["asks"].sum()))
        return pd.DataFrame({"a": ids[root], "b": ids})[ids[root] != ids]

    def compared(dealt: DataFrame, name: str) -> DataFrame:
        # merged at every size, so that the plan does not change as the clusters grow
        dealt = written(dealt.select("doc_id", "component", "block", "turn", "asks"), f"{name}-comparisons")
        return written(dealt.hint("merge").join(docs, "doc_id").groupBy("component", "block", "turn").applyInPandas(
            compare, "a long, b long"), f"{name}-links")

    def every(blocks: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))

    # a cluster is named by its smallest document, which is compared with the others of every block
    members = written(members.join(_blocks(members, "blocks"), "component"), "cluster-members")
    block, none = F.pmod(F.xxhash64("doc_id"), "blocks"), F.lit(0).cast("long")
    first = members.where("doc_id = component").withColumn("block", every("blocks")).withColumn("asks", F.lit(True))
    others = members.where("doc_id != component").withColumn("block", block).withColumn("asks", F.col("blocks") == 1)
    links = compared(first.union(others.select(*first.columns)).withColumn("turn", none), "first")

    # in clusters of several blocks, documents without that link are compared with all
    settled = links.select(F.col("b").alias("doc_id"))
    open_ = written(members.where("blocks > 1 AND doc_id != component").join(settled.hint("merge"), "doc_id", "left_anti"), "open-documents")
    turns = written(_blocks(open_, "turns"), "turns")
    asking = open_.join(turns, "component").withColumn("turn", F.pmod(F.xxhash64("doc_id"), "turns")).withColumn("block", every("blocks"))
    asked = members.join(turns, "component").withColumn("turn", every("turns")).withColumn("block", block)
    return links.union(compared(asking.withColumn("asks", F.lit(True)).unionByName(asked.withColumn("asks", F.lit(False))), "further"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of similar documents: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Two documents are linked when their sets of distinct ``words``-word shingles share at
    least ``percent`` percent of their union; ``component_id`` is the smallest id that can be
    reached over links, and the document with that id is ``kept``. One row for each input
    row. Null, empty and blank texts have no shingles and are linked with nothing. Rows
    without an id are kept unless another document has the same shingles.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    signed = written(docs.mapInArrow(_signed(words, folded_hashes(percent)), "doc_id long, n_shingles long, s1 long, s2 long,"
                                                     " signature array<long>"), "signed")
    same = ["n_shingles", "s1", "s2"]
    filled = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = written(filled.groupBy(*same).agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")), "classes")
    clusters = written(_candidate_clusters(classes), "clusters")

    members = classes.join(clusters, classes.doc_id == clusters.node).select("doc_id", "component", "n_shingles")
    links = _verified_links(docs, members, words, percent)
    components = connected_components(links)
    classes = written(classes.drop("signature").join(components, classes.doc_id == components.node, "left").select(
        *same, F.coalesce("component", "doc_id").alias("component_id")), "components")
    return signed.drop("signature").join(classes, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents, all columns kept, that no other document stands for."""
    dropped = written(near_duplicates(docs, words, percent).where("NOT kept AND doc_id IS NOT NULL").select("doc_id"), "dropped")
    return docs.join(dropped.hint("merge"), "doc_id", "left_anti")

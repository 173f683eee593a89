"""Near-duplicate documents by a Chosen Path similarity join of shingle sets.

Documents are sets of word shingles.  Independent trees branch them: at every
node a document follows a few coordinates of its MinHash signature, chosen by
the node, so similar documents keep meeting while others part.  Small nodes are
compared exhaustively.  Two documents at the threshold meet in one tree with a
probability of at least 0.93 at any depth, so ``trees=4`` leaves about one such
pair in 65,000 to chance.

* Documents with equal sets are one class from the start, however many they are.
* Nodes that are still large at the last level hold near copies of one text, a family.
  Each copy is described by its differences from what most of the family have in common.
  Where two copies share no difference, their numbers of differences tell whether they are
  linked, so one copy with few differences links most of the family at once.  Only the
  rest is compared by the differences themselves, in blocks, and exactly.
* In small nodes, signatures propose pairs, and each is confirmed on full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce
from math import erfc, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpath.llm.tables import table
from clickpath.llm.words import distinct, mix, runs, texts_of, word_blocks
from clickpath.sources.store import checkpointed

#: MinHash coordinates of a document; each is kept as 32 bits.
COORDINATES = 64

#: Standard deviations by which signatures may understate a link.
MARGIN = 4

#: Chance that all pairs which tie two groups of a node are no links, at which the first look proposes no more.  What
#: these pairs do not link is compared again in full.
DOUBT = 0.001

#: With how many others a document of a small node is first tried again.
MOST_ALIKE = 2

#: Copies of a family on each side of a comparison, and differences that are looked at together.
BLOCK, TOGETHER = 4096, 1024

#: Bits that mark wanted ids, in maps of ``BITS_TOGETHER``, the size of Spark's bitmaps: 4 MB at most.
BITS, BITS_TOGETHER = 1 << 25, 1 << 15

#: Links in a partition while components are looked for.
LINKS_TOGETHER = 100_000

#: From a node's signatures, set sizes, groups and families: the two sides of pairs to confirm.
Compare = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[list[int], list[int]]]

_SEEDS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def _sets(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    """The set of shingle hashes of every text; shorter texts are one shingle."""
    for _, hashes, splits in word_blocks(texts_of(batch.column(1))):
        for begin, end in zip(splits, splits[1:]):
            yield distinct(runs(hashes[begin:end], min(width, end - begin))) if end > begin else hashes[:0]


def signatures(docs: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """Each document's id as ``doc``, ``n_shingles``, a digest of its set and its MinHash signature.

    The digest and signature are null for a text without words.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signed = [], [], []
            for shingles in _sets(batch, width):
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                if len(shingles):
                    least = np.empty(COORDINATES, np.uint64)
                    for first in range(0, COORDINATES, 16):
                        seeds = _SEEDS[first : first + 16, None]
                        parts = (seeds * (shingles[k : k + 65536] ^ (shingles[k : k + 65536] >> np.uint64(29)))
                                 for k in range(0, len(shingles), 65536))
                        least[first : first + 16] = np.minimum.reduce([part.min(axis=1) for part in parts])
                    signed.append((mix(least) >> np.uint64(32)).astype("<u4").tobytes())
                else:
                    signed.append(None)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                       pa.array(signed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "n_shingles", "digest", "signature"])

    schema = T.StructType([T.StructField("doc", docs.schema[id_col].dataType), T.StructField("n_shingles", T.LongType()),
                           T.StructField("digest", T.BinaryType()), T.StructField("signature", T.BinaryType())])
    return docs.select(id_col, text_col).mapInArrow(sign, schema)


def _branches(node: Column, signature: Column, branches: int) -> Column:
    """The nodes that a document follows from ``node``."""
    def child(k: int) -> Column:
        coordinate = F.pmod(F.xxhash64(node) + k, F.lit(COORDINATES)).cast("int")
        return F.xxhash64(node, coordinate, F.substring(signature, coordinate * 4 + 1, F.lit(4)))

    return F.array(*[child(k) for k in range(branches)])


def _small_nodes(classes: DataFrame, trees: int, branches: int, depth: int, node_size: int) -> tuple[DataFrame, DataFrame]:
    """Branch all trees; return small nodes, and those that stay large, as rows (node, doc) and (node, doc, size)."""
    roots = F.explode(F.flatten(F.array(*[_branches(F.lit(-1 - t), F.col("signature"), branches) for t in range(trees)])))
    level = classes.select("doc", roots.alias("node"))
    found = []
    for step in range(depth):
        sizes = level.groupBy("node").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
        level = checkpointed(level.join(sizes, "node"))
        found.append(level.filter(F.col("size") <= node_size).select("node", "doc"))
        level = level.filter(F.col("size") > node_size)
        if step < depth - 1:
            level = level.join(classes, "doc").select(
                "doc", F.explode(_branches(F.col("node"), F.col("signature"), branches)).alias("node")
            )
    return reduce(DataFrame.unionAll, found), level


def _possible(marks: np.ndarray, sizes: np.ndarray, others: np.ndarray, other_sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of equal coordinates of each two documents, and whether they can be linked.

    Signatures may understate a link by ``MARGIN`` standard deviations.  ``sizes`` has
    the shingles of each document and how many of them others can have too: two
    documents have no more in common than the lesser of these numbers.
    """
    alike = np.zeros((len(marks), len(others)), np.uint8)
    for k in range(COORDINATES):
        alike += marks[:, k, None] == others[None, :, k]
    share = percent / 100
    least = share * COORDINATES - MARGIN * (share * (1 - share) * COORDINATES) ** 0.5
    common = np.minimum(sizes[:, None, 1], other_sizes[None, :, 1])
    fits = 100 * common >= percent * (sizes[:, None, 0] + other_sizes[None, :, 0] - common)
    return alike, fits & (alike >= least)


def _likely_links(percent: int, doubt_left: float) -> Compare:
    """Propose few pairs that link most of a node.

    Pairs are proposed from the most alike down, and only between documents that
    earlier pairs have probably joined not yet: two groups count as joined when, taken
    alone, all pairs that tie them fail with a probability of ``doubt_left`` at most.
    """
    share = percent / 100
    spread = (share * (1 - share) / COORDINATES) ** 0.5
    #: For each number of equal coordinates, the log-probability that the pair is no link.
    doubts = [log(max(0.5 * erfc((n / COORDINATES - share) / spread / 2**0.5), 1e-12)) for n in range(COORDINATES + 1)]
    enough = log(doubt_left)

    def compare(marks: np.ndarray, sizes: np.ndarray, linked: np.ndarray, family: np.ndarray) -> tuple[list[int], list[int]]:
        alike, possible = _possible(marks, sizes, marks, sizes, percent)
        first, second = np.nonzero(np.triu(possible & (family[:, None] != family), 1))
        scores = alike[first, second].astype(int)
        group = np.unique(linked, return_inverse=True)[1]  # numbers below len(marks)
        doubt = np.zeros((len(marks), len(marks)))
        found = []
        for k in np.argsort(-scores, kind="stable"):
            a, b = group[first[k]], group[second[k]]
            if a != b:
                found.append(k)
                doubt[a, b] = doubt[b, a] = doubt[a, b] + doubts[scores[k]]
                while len(near := np.flatnonzero(doubt[a] <= enough)):  # a merger can tie a third group well enough
                    b = near[0]
                    group[group == b] = a
                    doubt[a] += doubt[b]
                    doubt[:, a] = doubt[a]
                    doubt[b] = doubt[:, b] = doubt[a, a] = 0
        return first[found].tolist(), second[found].tolist()

    return compare


def _links_between_groups(percent: int, most: int | None = None) -> Compare:
    """Propose possible pairs of documents of different groups and families: all, or each document's ``most`` alike."""

    def compare(marks: np.ndarray, sizes: np.ndarray, linked: np.ndarray, family: np.ndarray) -> tuple[list[int], list[int]]:
        groups, group, counts = np.unique(linked, return_inverse=True, return_counts=True)
        own = np.flatnonzero(group != counts.argmax())  # those of the largest group meet them all
        alike, possible = _possible(marks[own], sizes[own], marks, sizes, percent)
        possible &= (linked[own][:, None] != linked) & (family[own][:, None] != family)
        if most and len(marks) > most:
            ranks = np.argsort(np.argsort(-(alike * possible).astype(int), axis=1, kind="stable"), axis=1)
            possible &= ranks < most
        first, second = np.nonzero(possible)
        return own[first].tolist(), second.tolist()

    return compare


def _by_node(compare: Callable[[pa.Table], tuple[list[int], list[int]]]):
    """Apply ``compare`` to the rows of each node, which follow each other, and return the documents of its pairs of rows."""

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _with_last(batches):
            whole = pa.Table.from_batches([x for x in (rest, batch) if x is not None]).combine_chunks()
            nodes = whole.column("node").to_numpy()
            cuts = np.flatnonzero(np.diff(nodes)) + 1
            begin, left, right = 0, [], []
            for end in [*cuts.tolist(), *([len(nodes)] if batch is None else [])]:
                if end - begin > 1:
                    a, b = compare(whole.slice(begin, end - begin))
                    left += [begin + k for k in a]
                    right += [begin + k for k in b]
                begin = end
            docs = whole.column("doc").combine_chunks()
            yield pa.RecordBatch.from_arrays(
                [docs.take(pa.array(left, pa.int64())), docs.take(pa.array(right, pa.int64()))], ["a", "b"])
            rest = whole.slice(begin).to_batches()[0] if begin < len(nodes) else None

    return propose


def _proposed(compare: Compare) -> Callable[[pa.Table], tuple[list[int], list[int]]]:
    """``compare`` on the rows of a node."""

    def pairs(rows: pa.Table) -> tuple[list[int], list[int]]:
        marks = np.frombuffer(b"".join(rows.column("signature").to_pylist()), "<u4").reshape(-1, COORDINATES)
        sizes = np.stack([rows.column(c).to_numpy() for c in ("n_shingles", "n_shared")], axis=1)
        return compare(marks, sizes, rows.column("linked").to_numpy(), rows.column("family").to_numpy())

    return pairs


def _with_last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches that have rows, then None if there were any."""
    some = False
    for batch in batches:
        if batch.num_rows:
            some = True
            yield batch
    if some:
        yield None


def _pairs(nodes: DataFrame, classes: DataFrame, compare: Compare) -> DataFrame:
    """Pairs (a, b) to confirm, from rows (node, doc, linked, family); equal ``linked`` or ``family`` needs no more links."""
    kind = classes.schema["doc"].dataType
    return (
        nodes.join(classes, "doc").repartition("node").sortWithinPartitions("node")
        .select("node", "doc", "signature", "n_shingles", "n_shared", "linked", "family")
        .mapInArrow(_by_node(_proposed(compare)), T.StructType([T.StructField(c, kind) for c in "ab"]))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a <> b").distinct()
    )


def _mostly_wanted(docs: DataFrame, wanted: DataFrame, id_col: str) -> DataFrame:
    """Leave out most rows whose id is not in ``wanted``, and no other, without moving ``docs``.

    An id is looked up by its hash in a bitmap, whose size has a bound for any number of ids.
    """
    def place(doc: str) -> Column:
        return F.pmod(F.xxhash64(doc), F.lit(BITS))

    marks = wanted.groupBy(F.floor(place("wanted") / BITS_TOGETHER).alias("map")).agg(
        F.bitmap_construct_agg(F.pmod(place("wanted"), F.lit(BITS_TOGETHER))).alias("bits"))
    bit = F.pmod(place(id_col), F.lit(BITS_TOGETHER)).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_marked = F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1
    return docs.join(F.broadcast(marks), F.floor(place(id_col) / BITS_TOGETHER) == F.col("map")).filter(is_marked).select(docs.columns)


def _shingles(docs: DataFrame, wanted: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """Full shingle sets, as one row (doc, shingles) for each of the ids in ``wanted``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([x.view(np.int64) for x in _sets(batch, width)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc", "shingles"])

    schema = T.StructType([T.StructField("doc", docs.schema[id_col].dataType),
                           T.StructField("shingles", T.ArrayType(T.LongType()))])
    wanted = checkpointed(wanted)
    texts = _mostly_wanted(docs.select(id_col, text_col), wanted, id_col)
    # Spark would move a semi-join in front of the bitmap's join, and with it all texts.
    texts = texts.join(wanted, F.col(id_col) == F.col("wanted")).select(id_col, text_col).dropDuplicates([id_col])
    return checkpointed(texts.mapInArrow(sets, schema))


def _shared(shingles: DataFrame) -> DataFrame:
    """How many shingles of each document another one has too, as rows (doc, n_shared)."""
    each = shingles.select("doc", F.explode("shingles").alias("shingle"))
    once = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.first("doc").alias("doc")).filter("n = 1")
    own = once.groupBy("doc").agg(F.count(F.lit(1)).alias("own"))
    return shingles.join(own, "doc", "left").select("doc", (F.size("shingles") - F.coalesce("own", F.lit(0))).alias("n_shared"))


def _confirmed(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs (a, b) whose full shingle sets are similar enough."""
    common = F.size(F.array_intersect("x.shingles", "y.shingles"))
    return (
        pairs.join(shingles.alias("x"), F.col("a") == F.col("x.doc")).join(shingles.alias("y"), F.col("b") == F.col("y.doc"))
        .filter(100 * common >= percent * (F.size("x.shingles") + F.size("y.shingles") - common))
        .select("a", "b")
    )


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b) as rows (doc, component), component being the least id.

    Alternates two steps until nothing changes: every document's larger
    neighbours, then its smaller ones, are linked to the least neighbour.
    Documents without a link are not returned.

    Links are few beside the texts, so they are kept in partitions of their own number:
    each step shuffles several times, and every partition then leaves files.
    """
    links = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct())
    before, count = None, links.count()
    while True:
        parts = 1 + count // LINKS_TOGETHER
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).coalesce(parts)
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = larger.coalesce(parts).distinct().coalesce(parts)
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        smaller = links.join(least, "a")
        links = checkpointed(
            smaller.select("a", F.col("least").alias("b"))
            .unionAll(smaller.filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
            .coalesce(parts).distinct().coalesce(parts)
        )
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("doc"), F.col("b").alias("component")).unionAll(
                links.select("b", "b").distinct())
        before, count = state, state[0]


def _differences(members: DataFrame, percent: int) -> DataFrame:
    """Describe rows (family, doc, shingles) by how each document differs from its family.

    The family's common set has the shingles that more than half of its documents have.
    Returns family, doc, the ``differences`` from it, ``weight`` (100 for each missing
    shingle and ``percent`` for each added one), ``reach`` (the other way round) and
    ``limit``.  Two documents with ``s`` differences in common are linked just if their
    weights add up to ``limit + (100 + percent) * s`` at most.
    """
    sizes = members.groupBy("family").agg(F.count(F.lit(1)).alias("size"))
    counts = members.select("family", F.explode("shingles").alias("shingle")).groupBy("family", "shingle").count()
    common = counts.join(sizes, "family").filter("2 * count > size").groupBy("family").agg(F.collect_list("shingle").alias("common"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, numbers = [], []
            for own, shared in zip(batch.column("shingles"), batch.column("common")):
                own = own.values.to_numpy()
                shared = np.sort(shared.values.to_numpy()) if shared.is_valid else own[:0]
                both = np.intersect1d(own, shared, assume_unique=True)
                apart = np.setxor1d(own, shared, assume_unique=True)
                missing, added = len(shared) - len(both), len(own) - len(both)
                found.append(apart)
                numbers.append((100 * missing + percent * added, percent * missing + 100 * added, (100 - percent) * len(shared)))
            columns = [batch.column("family"), batch.column("doc"), pa.array(found, pa.list_(pa.int64()))]
            columns += [pa.array(column, pa.int64()) for column in zip(*numbers)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = members.schema["doc"].dataType.simpleString()
    names = ["family", "doc", "differences", "weight", "reach", "limit"]
    rows = members.join(common, "family", "left").select("family", "doc", "shingles", "common")
    return rows.mapInArrow(describe, f"family {kind}, doc {kind}, differences array<long>, weight long, reach long, limit long")


def _family_links(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect what is connected within each family, from rows (family, doc, shingles)."""
    described = checkpointed(_differences(members, percent))
    plainest = described.groupBy("family").agg(F.min(F.struct("weight", "doc")).alias("plainest"), F.max("reach").alias("furthest"))
    described = described.join(plainest, "family")
    near = F.col("weight") + F.col("plainest.weight") <= F.col("limit")
    star = described.filter(near & (F.col("doc") != F.col("plainest.doc"))).select(F.col("doc").alias("a"), F.col("plainest.doc").alias("b"))
    # A document has no more differences in common with another one than that one has.
    seeking = described.filter(~near & (F.col("weight") - F.col("limit") <= F.col("furthest")))
    needs = seeking.groupBy("family").agg(F.count(F.lit(1)).alias("seekers"), F.min(F.col("weight") - F.col("limit")).alias("need"))
    met = described.join(needs, "family").filter("reach >= need")
    blocks = met.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"), F.ceil(F.first("seekers") / BLOCK).alias("sides"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    dealt = lambda n: F.pmod(F.xxhash64("doc"), F.col(n))
    rest = ["doc", "differences", "weight", "reach", "limit"]
    seek = seeking.join(blocks, "family").select("family", dealt("sides").alias("side"), every("blocks").alias("block"), F.lit(True).alias("seeks"), *rest)
    meet = met.join(blocks, "family").select("family", every("sides").alias("side"), dealt("blocks").alias("block"), F.lit(False).alias("seeks"), *rest)
    node = F.xxhash64("family", "side", "block").alias("node")
    kind = members.schema["doc"].dataType
    return star.unionAll(
        seek.unionAll(meet).select(node, "seeks", *rest).repartition("node").sortWithinPartitions("node")
        .mapInArrow(_by_node(lambda rows: _linked_copies(rows, percent)), T.StructType([T.StructField(c, kind) for c in "ab"])))


def _linked_copies(rows: pa.Table, percent: int) -> tuple[list[int], list[int]]:
    """Rows of a block whose documents are linked: as few pairs as connect all linked ones."""
    seeks = rows.column("seeks").to_numpy()
    own, met = np.flatnonzero(seeks), np.flatnonzero(~seeks)
    if not len(own) or not len(met):
        return [], []
    lists = rows.column("differences").combine_chunks()
    values, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy())
    place = np.zeros(len(rows), int)
    place[own], place[met] = np.arange(len(own)), np.arange(len(met))
    sides = [(values[seeks[owner] == side], place[owner[seeks[owner] == side]]) for side in (True, False)]
    known = np.intersect1d(*(np.unique(found) for found, _ in sides), assume_unique=True)
    shared = np.zeros((len(own), len(met)), np.float32)
    for first in range(0, len(known), TOGETHER):
        part = known[first : first + TOGETHER]
        marks = []
        for (found, at), size in zip(sides, shared.shape):
            code = np.minimum(np.searchsorted(part, found), len(part) - 1)
            has = part[code] == found
            marks.append(np.zeros((size, len(part)), np.float32))
            marks[-1][at[has], code[has]] = 1
        shared += marks[0] @ marks[1].T
    weight, limit = rows.column("weight").to_numpy(), rows.column("limit").to_numpy()[0]
    linked = weight[own][:, None] + weight[met] <= limit + (100 + percent) * shared
    left, right = [], []
    new_own, new_met = np.ones(len(own), bool), np.ones(len(met), bool)
    for root in range(len(own)):
        waiting = [root] if new_own[root] else []
        new_own[root] = False
        while waiting:
            at = waiting.pop()
            for other in np.flatnonzero(linked[at] & new_met):
                new_met[other] = False
                more = np.flatnonzero(linked[:, other] & new_own)
                new_own[more] = False
                waiting += more.tolist()
                left += [own[at], *own[more]]
                right += [met[other]] * (len(more) + 1)
    return left, right


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, trees: int = 4, branches: int = 2, depth: int = 4,
    node_size: int = 64, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Returns one row for each row of ``docs``: its id, ``n_shingles``,
    ``component_id`` (the least id that links lead to) and ``kept``, true for
    that document.  A text of fewer than ``width`` words is one shingle; a null
    text or one without words is linked with nothing.  Rows that share an id
    count as one document.  A row without an id is linked with nothing and kept.
    """
    signed = checkpointed(signatures(docs, width, id_col, text_col))
    known = signed.filter("doc IS NOT NULL AND digest IS NOT NULL")
    least = known.groupBy("digest").agg(F.min("doc").alias("class"))
    classes = checkpointed(
        known.join(least, "digest").filter(F.col("doc") == F.col("class")).select("doc", "n_shingles", F.col("n_shingles").alias("n_shared"), "signature").dropDuplicates(["doc"])
    )
    small, large = _small_nodes(classes, trees, branches, depth, node_size)
    # Copies that meet in any large node are one family.
    families = components(large.join(large.groupBy("node").agg(F.min("doc").alias("b")), "node").select(F.col("doc").alias("a"), "b"))
    families = families.withColumnRenamed("component", "family")
    copies = _shingles(docs, families.select(F.col("doc").alias("wanted")), width, id_col, text_col)
    found = components(_family_links(copies.join(families, "doc"), percent))

    def grouped(nodes: DataFrame) -> DataFrame:
        return nodes.join(found, "doc", "left").join(families, "doc", "left").select(
            "node", "doc", F.xxhash64(F.coalesce("component", "doc")).alias("linked"), F.xxhash64(F.coalesce("family", "doc")).alias("family"))

    pairs = checkpointed(_pairs(grouped(small), classes, _likely_links(percent, DOUBT)))
    # The first look leaves out only pairs of documents that it proposed for other pairs, or that are in families.
    proposed = pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
    others = proposed.join(families, "doc", "left_anti").select(F.col("doc").alias("wanted"))
    shingles = copies.unionAll(_shingles(docs, others, width, id_col, text_col))
    links = found.select(F.col("doc").alias("a"), F.col("component").alias("b"))
    found = components(links.unionAll(_confirmed(pairs, shingles, percent)))
    nodes = checkpointed(small.join(shingles.select("doc"), "doc", "left_semi").select("node", "doc"))
    compared = checkpointed(classes.drop("n_shared").join(_shared(shingles), "doc"))
    for most in (MOST_ALIKE, None):  # few pairs link most groups that are still apart; then no possible pair is left out
        untried = checkpointed(_pairs(grouped(nodes), compared, _links_between_groups(percent, most)).join(pairs, ["a", "b"], "left_anti"))
        more = _confirmed(untried, shingles, percent)
        found = components(found.select(F.col("doc").alias("a"), F.col("component").alias("b")).unionAll(more))
        pairs = pairs.unionAll(untried)
    by_set = least.join(found.withColumnRenamed("doc", "class"), "class", "left").select("digest", F.coalesce("component", "class").alias("component"))
    return signed.join(by_set, "digest", "left").select(
        F.col("doc").alias(id_col), "n_shingles",
        F.when(F.col("doc").isNotNull(), F.coalesce("component", "doc")).alias("component_id"),
        F.coalesce(F.col("doc") == F.coalesce("component", "doc"), F.lit(True)).alias("kept"),
    )


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their two-word shingles."""
    return near_duplicates(table(spark, base_dir, "documents"), width=2)

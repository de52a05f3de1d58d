"""Exact n-gram Jaccard join: which documents are linked, directly or through others.

A document's set holds its distinct word n-grams. Two sets link when 100 * |A and B| is at least
`percent` * |A or B|. The result gives each document its set size and the smallest `doc_id` it is
linked with. The work runs in five steps, none of which lists all pairs of a group:

1. Large sets are cut into parts by token hash. If two sets link, at least one of their parts
   reaches the same similarity, as not all parts can lie below the average. So parts are joined in
   place of the sets, and texts of any length are told apart equally well.
2. A part's tokens are hashed into groups. Parts of similar size use the same number of groups, one
   more than the number of tokens by which linked parts can differ, so linked parts agree on at
   least one whole group. Each part is filed under a hash of every group's tokens.
3. Parts filed together are indexed by their counts of tokens in `GROUPS` groups, as points in a
   small R-tree. The sum of coordinate minima bounds the overlap of two boxes or points; pairs of
   boxes below the needed overlap are skipped whole. The surviving pairs connect candidates.
4. The sets of connected candidates are built again and joined by the same tree; surviving pairs
   are verified on the full sets, except those that verified links already connect.
5. Connected components of the verified links give the result.

Files of equal keys are cut over tasks by range. A large group is cut into blocks, and its first block
meets each of the others. In a family of near copies this connects nearly all members, at twice the cost
of reading them. Then only members outside the group's largest component meet the rest, again in blocks.
So a group that holds much of the data takes more tasks, not more memory, and no pair goes unchecked
unless links already connect it.

Defined results: a text with fewer words than an n-gram is one n-gram as a whole; null and blank
texts have no n-grams and link with nothing; rows that share a `doc_id` count as linked; rows
without a `doc_id` take no part in links and have a null component; an empty table gives no rows.
N-grams are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlode.llm.tables import stored
from textlode.llm.words import mix, slices, word_hashes
from textlode.operators.simhash import connected_components

#: Coordinates of a point in the R-tree.
GROUPS = 128
#: Sets from this size on are cut, so that a part holds a quarter of this number of tokens or more.
CUT_SIZE = 1024
FANOUT = 16
#: Largest number of sets that meet in one unit of work, from each of two blocks.
BLOCK = 512
#: Rows up to which the list of candidates is broadcast; a longer one is joined by a shuffle.
BROADCAST_ROWS = 1_000_000


class SizeClasses:
    """Classes of set sizes, each with the number of token groups that linked sets are compared by."""

    def __init__(self, percent: int, largest: int = 1 << 31):
        self.percent = percent
        edges = [1]
        while edges[-1] < largest:
            edges.append(max(edges[-1] + 1, edges[-1] * 3 // 2))
        self.edges = np.array(edges)
        self.groups, self.spare = [], []
        for low, high in pairwise(edges):
            small = high - 1
            differ = (100 - percent) * (small + small * 100 // percent) // (100 + percent)
            groups = differ + 1
            # Groups that a set leaves empty agree with anything; spare ones make up for them.
            while groups < (need := differ + 1 + self._empty(low, groups)):
                groups = need
            self.groups.append(groups)
            self.spare.append(groups - differ - 1)

    @staticmethod
    def _empty(tokens: int, groups: int) -> int:
        """More groups than this are hardly ever empty."""
        mean = groups * (1 - 1 / groups) ** tokens if groups > 1 else 0.0
        return min(int(np.ceil(mean + 3 * mean**0.5)), 2 * tokens)

    def of(self, size: int) -> range:
        """Classes in which a set of this size can meet a linked set: its own and those of smaller partners."""
        first, last = np.searchsorted(self.edges, [-(-size * self.percent // 100), size], "right") - 1
        return range(int(first), int(last) + 1)

    def parts(self, tokens: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """`(label, tokens)` of a set's parts; parts of two sets can be compared if their labels are equal.

        Each level has four times as many parts as the one before. A set is cut for its own level and
        for those of smaller linked sets.
        """
        low, high = (_level(size) for size in (-(-len(tokens) * self.percent // 100), len(tokens)))
        for level in range(low, high + 1):
            part = (mix(tokens, 8) % np.uint64(4**level)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            for start, end in pairwise(_runs(part[order]).tolist()):
                yield level << 32 | int(part[order[start]]), tokens[order[start:end]]

    def keys(self, tokens: np.ndarray, label: int) -> np.ndarray:
        """The keys under which a part is filed."""
        out = []
        spread = mix(tokens, 1)
        for c in self.of(len(tokens)):
            groups = self.groups[c]
            sums = np.zeros(groups, dtype=np.uint64)
            group = (mix(tokens, 2 + c) % np.uint64(groups)).astype(np.int64)
            np.add.at(sums, group, spread)
            filed = np.bincount(group, minlength=groups) > 0
            if groups - filed.sum() > self.spare[c]:
                filed[:] = True
            number = np.flatnonzero(filed).astype(np.uint64)
            out.append(mix(sums[filed] + mix(number, 2 + c) + np.uint64(label), 3))
        return np.concatenate(out)


def _level(size: int) -> int:
    level = 0
    while size >= CUT_SIZE * 4**level:
        level += 1
    return level


def text_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    hashes, starts = word_hashes(pc.ascii_lower(texts))
    for start, end in pairwise(starts.tolist()):
        own = hashes[start:end]
        if len(own) > words:
            grams = sum((own[k : len(own) - words + 1 + k] * np.uint64(2 * 7919**k + 1) for k in range(words)), np.uint64(0))
        else:
            grams = sum((own[k : k + 1] * np.uint64(2 * 7919**k + 1) for k in range(len(own))), np.zeros(min(len(own), 1), np.uint64))
        yield np.unique(mix(grams, len(own) if len(own) < words else words))


def identity(tokens: np.ndarray) -> tuple[int, int]:
    """Two 64-bit numbers that equal sets share."""
    return tuple(int(np.add.reduce(mix(tokens, salt)).astype(np.int64)) for salt in (5, 6)) if len(tokens) else (0, 0)


def group_counts(tokens: np.ndarray) -> np.ndarray:
    return np.bincount((mix(tokens, 4) % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS)


def packed_counts(counts: np.ndarray) -> bytes:
    """One byte for each group if all counts fit, else four; points travel several times."""
    return counts.astype("<u1" if counts.max() < 256 else "<u4").tobytes()


def unpacked_counts(data: pa.Buffer) -> np.ndarray:
    return np.frombuffer(data, dtype="<u1" if len(data) == GROUPS else "<u4")


class CountTree:
    """An R-tree over group counts; only the boxes' upper corners and smallest set sizes matter here."""

    def __init__(self, counts: np.ndarray, percent: int):
        sizes = counts.sum(1)
        self.order = np.lexsort((*(counts[:, :2].T), sizes))
        self.percent = percent
        self.levels = [(counts[self.order], sizes[self.order])]
        while len(self.levels[-1][1]) > FANOUT:
            high, small = self.levels[-1]
            starts = np.arange(0, len(small), FANOUT)
            self.levels.append((np.maximum.reduceat(high, starts), np.minimum.reduceat(small, starts)))

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions of the pairs of points whose bound reaches the needed overlap, highest bound first."""
        top = len(self.levels[-1][1])
        i, j = np.triu_indices(top)
        for depth in range(len(self.levels) - 1, -1, -1):
            high, small = self.levels[depth]
            if depth < len(self.levels) - 1:
                i, j = self._children(i, j, len(small))
            if depth == 0:
                i, j = i[i < j], j[i < j]
            bound = np.concatenate([np.minimum(high[a], high[b]).sum(1) for a, b in self._chunks(i, j)] or [np.zeros(0)])
            near = (100 + self.percent) * bound >= self.percent * (small[i] + small[j])
            i, j, bound = i[near], j[near], bound[near]
        best = np.argsort(-bound / np.maximum(small[i] + small[j], 1), kind="stable")
        return self.order[i[best]], self.order[j[best]], bound[best]

    @staticmethod
    def _chunks(i: np.ndarray, j: np.ndarray, size: int = 1 << 15):
        return ((i[k : k + size], j[k : k + size]) for k in range(0, len(i), size))

    @staticmethod
    def _children(i: np.ndarray, j: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        step = np.arange(FANOUT)
        a = np.broadcast_to((i[:, None] * FANOUT + step)[:, :, None], (len(i), FANOUT, FANOUT)).ravel()
        b = np.broadcast_to((j[:, None] * FANOUT + step)[:, None, :], (len(i), FANOUT, FANOUT)).ravel()
        real = (a <= b) & (b < n)
        return a[real], b[real]


def forest(counts: np.ndarray, percent: int, known: np.ndarray, apart: np.ndarray, linked=None) -> list[tuple[int, int]]:
    """Edges that connect all points joined by surviving pairs, beyond those of equal `known` labels.

    Two points marked `apart` aren't compared. With `linked`, a pair counts only if it holds; pairs
    already connected aren't tried.
    """
    _, first, label = np.unique(known, return_index=True, return_inverse=True)
    if len(first) < 2:
        return []
    parent = first[label].tolist()

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    edges = []
    i, j, _ = CountTree(counts, percent).pairs()
    compared = ~(apart[i] & apart[j])
    for a, b in zip(i[compared].tolist(), j[compared].tolist(), strict=True):
        ra, rb = root(a), root(b)
        if ra != rb and (linked is None or linked(a, b)):
            parent[ra] = rb
            edges.append((a, b))
            if len(edges) == len(first) - 1:
                break
    return edges


def _joined(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    """All of a partition's rows; partitions are a fixed share of memory."""
    held = [b for b in batches if b.num_rows]
    return pa.Table.from_batches(held) if held else None


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Starts of the runs of equal rows in sorted columns, and the end."""
    new = np.zeros(len(columns[0]), dtype=bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.append(np.flatnonzero(new), len(new))


def file_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """`(doc_id, n, a, b, points)`: each document's set; the parts' points once for equal sets of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, seen = SizeClasses(percent), set()
        for batch in batches:
            for cut in slices(batch):
                rows = []
                for doc_id, tokens in zip(cut.column("doc_id").to_pylist(), text_sets(cut.column("text"), words), strict=True):
                    a, b = identity(tokens)
                    points = None
                    if doc_id is not None and len(tokens) > 0 and (a, b) not in seen:
                        seen.add((a, b))
                        points = [
                            (label, packed_counts(group_counts(part)), classes.keys(part, label).view(np.int64))
                            for label, part in classes.parts(tokens)
                        ]
                    rows.append((doc_id, len(tokens), a, b, points))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    names = ["doc_id", "n", "a", "b", "points"]
    point = pa.struct([("label", pa.int64()), ("counts", pa.binary()), ("keys", pa.list_(pa.int64()))])
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(point)]
    schema = "doc_id long, n long, a long, b long, points array<struct<label: long, counts: binary, keys: array<long>>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def shared_files(points: DataFrame) -> DataFrame:
    """`(file, point)`: the points that are filed together, once for keys under which the same ones meet.

    Rows are cut by range of key and point, so that a key with very many points takes several tasks. The
    first and last key of a task may go on in the next one; they keep the key as their name.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (rows := _joined(batches)) is None:
            return
        key, point = (rows.column(c).to_numpy() for c in ("key", "point"))
        order = np.lexsort((point, key))
        one = order[_runs(key[order], point[order])[:-1]]
        key, point = key[one], point[one]
        runs = _runs(key)
        starts, lengths = runs[:-1], np.diff(runs)
        name = np.add.reduceat(mix(point.view(np.uint64), 7), starts).view(np.int64)
        _, first = np.unique(name, return_index=True)
        kept = np.zeros(len(starts), dtype=bool)
        kept[first] = True
        kept &= lengths > 1
        for edge in (0, -1):
            kept[edge], name[edge] = True, key[starts[edge]]
        member = np.repeat(kept, lengths)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(name, lengths)[member]), pa.array(point[member])], ["file", "point"])

    filed = points.select(F.explode("keys").alias("key"), "point")
    return filed.repartitionByRange("key", "point").mapInArrow(run, "file long, point long").distinct()


def first_cells(members: DataFrame, large: DataFrame, group: str, member: str) -> DataFrame:
    """`(member, known, cells)`: a small group meets in one cell; in a `large` one, the first block meets each other block."""
    placed = members.join(large, group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64(member), F.col("blocks")).cast("int")
    numbers = F.when((F.col("blocks") > 1) & (own == 0), F.sequence(F.lit(1), F.greatest(F.col("blocks") - 1, F.lit(1)))).otherwise(F.array(own))
    cells = F.transform(numbers, lambda k: F.struct(F.xxhash64(group, k).alias("cell"), F.lit(False).alias("apart")))
    return placed.select(member, F.lit(None).cast("long").alias("known"), cells.alias("cells"))


def other_cells(members: DataFrame, group: str, member: str) -> DataFrame:
    """`(member, known, cells)`: cells in which members outside their group's largest component meet all others.

    `members` has the component of each one as `known`. Members of the largest component are copied once
    for each block of the others, which are few or none in a family of near copies.
    """
    sizes = members.groupBy(group, "known").agg(F.count("*").alias("n"))
    split = sizes.groupBy(group).agg(F.max(F.struct("n", "known")).alias("core"), F.sum("n").alias("total")).where("total > core.n")
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    split = split.select(group, F.col("core.known").alias("core"), blocks(F.col("core.n")).alias("n_core"), blocks(F.col("total") - F.col("core.n")).alias("n_rest"))
    placed = members.join(stored(split, "jaccard-split"), group)
    core, rest = (F.pmod(F.xxhash64(member), F.col(c)).cast("int") for c in ("n_core", "n_rest"))
    up_to = lambda c: F.sequence(F.lit(0), F.col(c) - 1)

    def cell(kind: str, i, j, apart):
        return F.struct(F.xxhash64(group, F.lit(kind), i, j).alias("cell"), apart.alias("apart"))

    of_core = F.transform(up_to("n_rest"), lambda r: cell("core", r, core, F.lit(False)))
    # The others of one block meet each other in the first of their cells only.
    with_core = F.transform(up_to("n_core"), lambda c: cell("core", rest, c, c > 0))
    with_rest = F.transform(F.filter(up_to("n_rest"), lambda r: r != rest), lambda r: cell("rest", F.least(r, rest), F.greatest(r, rest), F.lit(False)))
    return placed.select(member, "known", F.when(F.col("known") == F.col("core"), of_core).otherwise(F.concat(with_core, with_rest)).alias("cells"))


def connecting_edges(members: DataFrame, nodes: DataFrame, group: str, member: str, compare) -> DataFrame:
    """`(src, dst)`: edges between nodes that connect all linked members of each group.

    `nodes` has the `node` of each member; `compare` turns `(member, known, cells)` into edges.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    large = stored(sizes.where("blocks > 1"), "jaccard-large")
    edges = stored(compare(first_cells(members, large, group, member)).distinct(), "jaccard-edges")
    if large.isEmpty():
        return edges
    components = stored(connected_components(edges), "jaccard-components")
    known = members.join(large, group).join(nodes, member).join(components, "node", "left")
    known = stored(known.select(group, member, F.coalesce("component", "node").alias("known")), "jaccard-known")
    others = stored(compare(other_cells(known, group, member)).distinct(), "jaccard-other-edges")
    return components.select(F.col("node").alias("src"), F.col("component").alias("dst")).unionByName(others)


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by cell, cut between cells; only a cell that isn't complete yet is kept."""
    held = []
    for batch in batches:
        if batch.num_rows:
            cell = batch.column("cell").to_numpy()
            last = int(np.searchsorted(cell, cell[-1]))
            if last or (held and held[-1].column("cell")[0].as_py() != cell[0]):
                yield pa.Table.from_batches([*held, batch.slice(0, last)])
                held = []
            held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def link_cells(rows: DataFrame, node: str, percent: int, verify: bool) -> DataFrame:
    """`(src, dst)`: edges that connect the linked nodes of each cell; `verify` compares the full sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_cells(batches):
            cell, nodes, known = (table.column(c).to_numpy() for c in ("cell", node, "known"))
            apart = table.column("apart").to_numpy()
            data = table.column("tokens" if verify else "counts")
            edges = []
            for start, end in pairwise(_runs(cell).tolist()):
                if end - start > 1:
                    held = (data[k].as_buffer() for k in range(start, end))
                    sets = [np.frombuffer(h, dtype="<u8") if verify else unpacked_counts(h) for h in held]
                    counts = np.array([group_counts(t) for t in sets] if verify else sets, dtype=np.int64)

                    def linked(x: int, y: int, sets=sets) -> bool:
                        both = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                        return 100 * both >= percent * (len(sets[x]) + len(sets[y]) - both)

                    found = forest(counts, percent, known[start:end], apart[start:end], linked if verify else None)
                    edges += [(nodes[start + x], nodes[start + y]) for x, y in found]
            pairs = np.array(edges, dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["src", "dst"])

    data = "tokens" if verify else "counts"
    met = rows.select(node, F.coalesce("known", node).alias("known"), data, F.inline("cells"))
    return met.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "src long, dst long")


def rebuilt_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """`(rep, known, cells, tokens)`: the full sets of the wanted documents `(rep, known, cells)`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cut in slices(batch):
                sets = pa.array([t.astype("<u8").tobytes() for t in text_sets(cut.column("text"), words)], pa.binary())
                yield pa.RecordBatch.from_arrays([*(cut.column(c) for c in kept), sets], [*kept, "tokens"])

    kept = ["rep", "known", "cells"]
    small = F.broadcast(wanted) if wanted.count() <= BROADCAST_ROWS else wanted
    found = docs.select("doc_id", "text").join(small, F.col("doc_id") == F.col("rep")).select(*kept, "text")
    return found.mapInArrow(run, "rep long, known long, cells array<struct<cell: long, apart: boolean>>, tokens binary")


def jaccard_groups(docs: DataFrame, words: int = 3, percent: int = 90) -> DataFrame:
    """`(doc_id, n_shingles, component_id)`, one row for each document."""
    sets = stored(file_sets(docs, words, percent), "jaccard-sets")
    points = sets.select("a", F.explode("points").alias("p")).select("a", F.xxhash64("a", "p.label").alias("point"), "p.counts", "p.keys")
    files = stored(shared_files(points), "jaccard-files")
    counted = points.select("point", "a", "counts").dropDuplicates(["point"])
    nodes = points.select("point", F.col("a").alias("node")).distinct()
    near = connecting_edges(files, nodes, "file", "point", lambda cells: link_cells(cells.join(counted, "point"), "a", percent, verify=False))
    parts = connected_components(near).select(F.col("node").alias("a"), F.col("component").alias("part"))

    # Stored apart from the joins below, so that these can split a set that very many documents share.
    reps = stored(sets.where("n > 0").groupBy("a", "b").agg(F.min("doc_id").alias("rep")), "jaccard-reps")
    wanted = stored(reps.join(parts, "a").where("rep is not null").select("rep", "part").distinct(), "jaccard-wanted")
    nodes = wanted.select("rep", F.col("rep").alias("node")).distinct()
    links = connecting_edges(
        wanted, nodes, "part", "rep", lambda cells: link_cells(rebuilt_sets(docs, stored(cells, "jaccard-cells"), words), "rep", percent, verify=True)
    ).where("src <> dst")

    # Rows that share a document id tie their sets together as well.
    ids = sets.where("n > 0 and doc_id is not null").select("doc_id", "a", "b").join(reps, ["a", "b"])
    repeated = ids.where("doc_id <> rep").join(ids.groupBy("doc_id").count().where("count > 1").select("doc_id"), "doc_id")
    tied = links.unionByName(repeated.select(F.col("doc_id").alias("src"), F.col("rep").alias("dst")).distinct())
    components = connected_components(tied).select(F.col("node").alias("rep"), "component")
    named = stored(reps.join(components, "rep", "left").select("a", "b", F.coalesce("component", "rep").alias("component")), "jaccard-named")
    return sets.join(named, ["a", "b"], "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component"))).otherwise(F.col("doc_id")).alias("component_id"),
    )


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each linked group, the one with the smallest `doc_id` stays.

    All columns are kept. Documents without words or without a `doc_id` stay; of rows that share a
    `doc_id`, one stays.
    """
    groups = stored(jaccard_groups(docs, words, percent), "jaccard-groups")
    copies = groups.where("n_shingles > 0 and doc_id <> component_id").select(F.col("doc_id").alias("copy")).distinct()
    repeated = groups.where("doc_id is not null").groupBy(F.col("doc_id").alias("copy")).count().where("count > 1").select("copy")

    def listed(ids: DataFrame) -> DataFrame:
        return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids

    repeated = listed(stored(repeated, "jaccard-repeated"))
    firsts = docs.join(listed(stored(copies, "jaccard-copies")), F.col("doc_id") == F.col("copy"), "left_anti")
    single = firsts.join(repeated, F.col("doc_id") == F.col("copy"), "left_anti")
    return single.unionByName(firsts.join(repeated, F.col("doc_id") == F.col("copy"), "left_semi").dropDuplicates(["doc_id"]))

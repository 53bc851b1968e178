"""Mine hard negatives for training embeddings, exactly, with an inverted multi-index.

Each vector is cut in two halves, and each half goes to the nearest word of
its own small codebook.  A pair of codewords is a cell.  For a query, every
codeword has an upper bound on the half's inner product: that of the codeword
itself, plus the codeword's radius times the query's length.  A heap visits the
cells by the sum of both bounds, highest first, and the search stops once no
later cell can change the result.

The rows are dealt into blocks of bounded size with an index each.  Packs of
anchors meet every block, and the blocks' best rows are merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempora.kernels.runner import kernel_partitions
from tempora.llm.common import arrow_schema, stored

#: Rows of a block, anchors of a pack, codewords per half, and rows that the codebooks are fitted on.
BLOCK, PACK, CODEWORDS, FITTED = 32768, 256, 16, 4096
#: Rows that are scored together.
TOGETHER = 512
POSITIVES = "anchor_id bigint, vec_id bigint, score bigint"
NEGATIVES = "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"


def fit_codebook(points: np.ndarray, words: int = CODEWORDS, rounds: int = 8) -> np.ndarray:
    """Codewords of half vectors by k-means, starting from evenly spread points."""
    if not len(points):
        return np.zeros((1, points.shape[1]))
    book = points[np.linspace(0, len(points) - 1, min(words, len(points))).astype(int)].astype(float)
    for _ in range(rounds):
        near = nearest(points, book)
        for word in np.unique(near):
            book[word] = points[near == word].mean(axis=0)
    return book


def nearest(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    return ((book**2).sum(axis=1) - 2.0 * points @ book.T).argmin(axis=1)


class MultiIndex:
    """Rows of integer vectors, ordered by the cells of two half-space codebooks."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray]):
        self.half, self.books = books[0].shape[1], books
        codes = [nearest(part, book) for part, book in zip(self._halves(vectors), books)]
        cells = codes[0] * len(books[1]) + codes[1]
        order = np.argsort(cells, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cells[order], np.arange(len(books[0]) * len(books[1]) + 1))
        self.radii = []
        for part, book, code in zip(self._halves(vectors), books, codes):
            radius = np.full(len(book), -np.inf)  # codewords without rows are never visited
            np.maximum.at(radius, code, np.sqrt(((part - book[code]) ** 2).sum(axis=1)))
            self.radii.append(radius)

    def _halves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return x[..., :self.half], x[..., self.half:]

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """(highest possible score, first row, last row) of each cell with rows, by falling score."""
        bounds, orders = [], []
        for part, book, radius in zip(self._halves(query), self.books, self.radii):
            length = np.sqrt((part.astype(float) ** 2).sum())
            bound = np.where(radius >= 0, book @ part + length * np.maximum(radius, 0), -np.inf)
            orders.append(np.argsort(-bound)[:np.isfinite(bound).sum()].tolist())
            bounds.append(bound.tolist())
        (first, second), (order1, order2), starts = bounds, orders, self.starts
        if not order1:
            return
        reached = [0] * len(order1)  # how far each first codeword has gone along the second ones
        heap = [(-first[order1[0]] - second[order2[0]], 0, 0)]
        while heap:
            low, i, j = heapq.heappop(heap)
            cell = order1[i] * len(second) + order2[j]
            if starts[cell] < starts[cell + 1]:
                yield -low, starts[cell], starts[cell + 1]
            reached[i] = j + 1
            if j == 0 and i + 1 < len(order1):
                heapq.heappush(heap, (-first[order1[i + 1]] - second[order2[0]], i + 1, 0))
            if j + 1 < len(order2):
                heapq.heappush(heap, (-first[order1[i]] - second[order2[j + 1]], i, j + 1))

    def search(self, query: np.ndarray, wanted: Callable[[np.ndarray], np.ndarray],
               done: Callable[[np.ndarray, float], bool]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of ``wanted`` rows, best first, until ``done`` (scores so far, highest score still to come).

        ``wanted`` takes row numbers and gives a mask.  Equal scores are ordered by id.
        """
        ids, scores, open_cells, held = [], [], [], 0
        found = np.zeros(0, np.int64)
        for bound, start, stop in self.cells(query):
            if held >= TOGETHER or not held:
                if held:
                    self._score(query, open_cells, wanted, ids, scores)
                    open_cells, held = [], 0
                    found = np.concatenate(scores)
                if done(found, bound + abs(bound) * 1e-9 + 1):  # the margin covers rounding
                    break
            open_cells.append(np.arange(start, stop))
            held += stop - start
        if held:
            self._score(query, open_cells, wanted, ids, scores)
        if not ids:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        all_ids, all_scores = np.concatenate(ids), np.concatenate(scores)
        order = np.lexsort((all_ids, -all_scores))
        return all_ids[order], all_scores[order]

    def _score(self, query, cells, wanted, ids, scores) -> None:
        rows = np.concatenate(cells)
        rows = rows[wanted(rows)]
        ids.append(self.ids[rows])
        scores.append(self.vectors[rows] @ query)


def best_positives(index: MultiIndex, anchor: int, label: int, query: np.ndarray, k: int) -> list[tuple]:
    """The ``k`` rows with the anchor's label that score highest, the anchor aside."""
    def wanted(rows):
        return (index.labels[rows] == label) & (index.ids[rows] != anchor)

    ids, scores = index.search(query, wanted, lambda found, bound: (found > bound).sum() >= k)
    return [(anchor, i, s) for i, s in zip(ids[:k].tolist(), scores[:k].tolist())]


def best_negatives(index: MultiIndex, anchor: int, label: int, query: np.ndarray, k: int,
                   positives: list[dict], easiest: int, hardest: int) -> list[tuple]:
    """For each positive, the ``k`` highest rows of other labels between two shares (in percent) of its score."""
    def within(scores, positive):
        return (easiest * positive <= 100 * scores) & (100 * scores <= hardest * positive)

    def done(found, bound):
        return all(100 * bound < easiest * p["score"] or (within(found, p["score"]) & (found > bound)).sum() >= k
                   for p in positives)

    ids, scores = index.search(query, lambda rows: index.labels[rows] != label, done)
    rows = []
    for p in positives:
        chosen = np.flatnonzero(within(scores, p["score"]))[:k]
        rows += [(anchor, p["vec_id"], p["score"], i, s) for i, s in zip(ids[chosen].tolist(), scores[chosen].tolist())]
    return rows


def _packed(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``, which holds the group's other columns as an Arrow stream."""
    schema = arrow_schema(f"{key} int, packed binary")

    def pack(table: pa.Table) -> pa.Table:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table)
        return pa.table([[table[key][0].as_py()], [sink.getvalue().to_pybytes()]], schema=schema)

    return df.groupBy(key).applyInArrow(pack, f"{key} int, packed binary")


def _unpacked(packed: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(packed.as_buffer()).read_all()


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of equal width; short ones end in zeros."""
    values = column.combine_chunks()
    sizes = np.diff(values.offsets.to_numpy())
    matrix = np.zeros((len(sizes), width), np.int64)
    matrix[np.arange(width) < sizes[:, None]] = values.flatten().to_numpy()
    return matrix


def _in_blocks(anchors: DataFrame, blocks: DataFrame, n_blocks: int, n_packs: int, width: int,
               books: tuple[np.ndarray, np.ndarray], find: Callable[[MultiIndex, dict, np.ndarray], list[tuple]], out: str) -> DataFrame:
    """Run ``find`` for every anchor on every block."""
    schema = arrow_schema(out)

    def search(table: pa.Table) -> pa.Table:
        block = _unpacked(table["rows"][0])
        index = MultiIndex(block["vec_id"].to_numpy(), block["label"].to_numpy(), _matrix(block["vector"], width), books)
        pack = _unpacked(table["packed"][0])
        queries = _matrix(pack["vector"], width)
        rows = [row for anchor, query in zip(pack.drop(["vector"]).to_pylist(), queries) for row in find(index, anchor, query)]
        return pa.table([list(c) for c in zip(*rows)] or [[] for _ in schema], schema=schema)

    tasks = kernel_partitions(blocks)
    packs = _packed(anchors.withColumn("pack", F.pmod(F.xxhash64("vec_id"), F.lit(n_packs)).cast("int")), "pack")
    met = packs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))).repartition(tasks, "block", "pack")
    return (met.join(blocks.withColumnRenamed("packed", "rows"), "block")
            .groupBy("block", "pack").applyInArrow(search, out))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        easiest: int = 80, hardest: int = 100, scale: int = 256) -> DataFrame:
    """The highest-scoring rows of other labels near each anchor's positives.

    ``vectors`` has vec_id, embedding and label.  Components are multiplied by
    ``scale`` and rounded down, so scores (inner products) are whole numbers.
    An anchor's positives are the ``positives`` other rows of its label that
    score highest.  For each, up to ``negatives`` rows of other labels return
    that score between ``easiest`` and ``hardest`` percent of the positive.
    Ties go to the smaller vec_id.  Rows with a null label, vector or
    component, or one that isn't finite, take no part.  Vectors shorter than
    the longest count as filled up with zeros.  Scores must fit 64 bits.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), is_anchor.alias("is_anchor"),
        F.transform(F.when(finite, F.col("embedding")), lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
    ).filter("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    size = rows.agg(F.count("*").alias("rows"), F.count_if("is_anchor").alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    width, n_blocks, n_packs = size["width"] or 0, -(-size["rows"] // BLOCK) or 1, -(-size["anchors"] // PACK) or 1
    sample = rows.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(FITTED).toArrow()
    points = _matrix(sample["vector"], width)
    books = (fit_codebook(points[:, :width // 2]), fit_codebook(points[:, width // 2:]))
    dealt = rows.select("vec_id", "label", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int").alias("block"))
    blocks = stored(_packed(dealt, "block"), "blocks")
    anchors = rows.filter("is_anchor").select("vec_id", "label", "vector")

    def find_positives(index, anchor, query):
        return best_positives(index, anchor["vec_id"], anchor["label"], query, positives)

    def find_negatives(index, anchor, query):
        return best_negatives(index, anchor["vec_id"], anchor["label"], query, negatives, anchor["positives"], easiest, hardest)

    def first(df, keys, n):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
        return df.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)

    near = first(_in_blocks(anchors, blocks, n_blocks, n_packs, width, books, find_positives, POSITIVES), ["anchor_id"], positives)
    by_anchor = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    met = stored(anchors.join(by_anchor, "vec_id"), "anchors")
    hard = _in_blocks(met, blocks, n_blocks, n_packs, width, books, find_negatives, NEGATIVES)
    return first(hard, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

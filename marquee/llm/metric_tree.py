"""Exact search for the vectors with the highest inner products, through a paged M-tree.

Vectors are dealt to the nearest of a few routing vectors and cut into pages there,
by their distance from it. A page stores its centre, a covering radius, its distance from the routing vector and
each entry's distance from the centre. By the triangle inequality these rule
out pages, then entries, without computing their distances: the inner product
of two vectors of known length is high only if they are close.

Queries are compared with all pages in blocks of bounded size, so neither the
vectors nor the queries ever meet in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.storage import Steps, run_folder
from marquee.llm.words import list_items
from marquee.sources.tables import read_table

N_ROUTING = 256  #: routing vectors, a sample of fixed size
PAGE_ROWS = 1024
TASK_ROWS = 16 * PAGE_ROWS  #: vectors per task while pages are built
QUERY_BLOCK = 1 << 15  #: queries sent to all tasks at once
AT_ONCE = 1024  #: queries of a block that a task compares at once
NONE = -(1 << 63)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two integer matrices, exact. The narrower one counts as filled up with zeros."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    largest = width * float(np.abs(a, dtype=float).max(initial=0)) * float(np.abs(b, dtype=float).max(initial=0))
    kind = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
    return a.astype(kind) @ b.astype(kind).T


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors, dtype=float).sum(1))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(np.square(lengths(a))[:, None] + np.square(lengths(b)) - 2.0 * products(a, b), 0))


def packed(vectors: np.ndarray) -> tuple[bytes, str]:
    """Integers in the smallest type that holds them, with that type."""
    kind = next(k for k in ("<i1", "<i2", "<i4", "<i8") if not vectors.size or np.iinfo(k).min <= vectors.min() and vectors.max() <= np.iinfo(k).max)
    return vectors.astype(kind).tobytes(), kind


def unpacked(vectors: bytes, kind: str, width: int, rows: int) -> np.ndarray:
    return np.frombuffer(vectors, kind).reshape(rows, width)


@dataclass
class Page:
    """A leaf of the tree with its entries in order of their distance from the centre."""

    page: int
    routing: int
    from_routing: float
    radius: float
    longest: float
    width: int
    kind: str
    vectors: np.ndarray
    ids: np.ndarray
    from_centre: np.ndarray

    SCHEMA = "routing long, from_routing double, radius double, longest double, width long, kind string, vectors binary, ids binary, from_centre binary"

    @staticmethod
    def build(routing: int, routing_vector: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> dict:
        mean = np.rint(vectors.mean(0)).astype(np.int64)[None]
        centre = vectors[np.argmin(distances(mean, vectors)[0])][None]
        from_centre = distances(centre, vectors)[0]
        order = np.argsort(from_centre, kind="stable")
        from_centre = from_centre[order]
        data, kind = packed(vectors[order])
        return {
            "routing": routing, "from_routing": distances(centre, routing_vector[None])[0, 0], "radius": from_centre[-1], "longest": lengths(vectors).max(),
            "width": vectors.shape[1], "kind": kind, "vectors": data, "ids": ids[order].tobytes(), "from_centre": from_centre.tobytes(),
        }

    @staticmethod
    def read(row: dict) -> Page:
        ids = np.frombuffer(row["ids"], np.int64)
        vectors = unpacked(row["vectors"], row["kind"], row["width"], len(ids))
        return Page(**{**row, "vectors": vectors, "ids": ids, "from_centre": np.frombuffer(row["from_centre"])})


@dataclass
class Queries:
    """Vectors to search for, with the place of their own row and the lowest score that still counts."""

    page: np.ndarray
    slot: np.ndarray
    ids: np.ndarray
    least: np.ndarray
    vectors: np.ndarray

    def __getitem__(self, which: slice) -> Queries:
        return Queries(*[getattr(self, f.name)[which] for f in fields(self)])


def _best(which: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k highest scores of each query, ties to smaller ids."""
    order = np.lexsort([ids, -score, which])
    which, score, ids = which[order], score[order], ids[order]
    top = np.arange(len(which)) - np.searchsorted(which, which) < k
    return which[top], score[top], ids[top]


def search(pages: list[Page], routing: np.ndarray, queries: Queries, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query number, score, id) of each query's best k entries in ``pages`` that reach its least score.

    Every query takes the pages in order of how close they can be, first one, then
    two, four and so on, and leaves out those that can't beat what it has.
    """
    own, least = lengths(queries.vectors), queries.least.copy()
    found = (np.zeros(0, np.int64),) * 3
    from_routing = distances(queries.vectors, routing)
    gaps = np.stack([np.abs(from_routing[:, p.routing] - p.from_routing) - p.radius for p in pages], axis=1)
    turn = np.argsort(np.argsort(gaps, axis=1, kind="stable"), axis=1)
    first, after = 0, 1
    while first < len(pages):
        for number, page in enumerate(pages):
            # Further away than this, no entry of the page can reach the query's least score.
            which = np.flatnonzero((turn[:, number] >= first) & (turn[:, number] < after))
            slack = 1e-6 + 1e-7 * (own[which] + page.longest)
            reach = np.sqrt(np.maximum(own[which] ** 2 + page.longest**2 - 2.0 * np.maximum(least[which], -own[which] * page.longest), 0)) + slack
            near = gaps[which, number] <= reach
            if not near.any():
                continue
            which, reach = which[near], reach[near]
            from_centre = distances(queries.vectors[which], page.vectors[:1])[:, 0]
            near = from_centre - page.radius <= reach
            which, reach, from_centre = which[near], reach[near], from_centre[near]
            if not len(which):
                continue
            low, high = np.searchsorted(page.from_centre, [(from_centre - reach).min(), (from_centre + reach).max()])
            scores = products(queries.vectors[which], page.vectors[low:high])
            hits = scores >= least[which][:, None]
            if hits.sum() > 4 * k * len(which):
                hits &= scores >= np.partition(scores, -k - 1, axis=1)[:, -k - 1 : -k]  # one more than k, as the own row may be among them
            row, entry = np.nonzero(hits)
            score, query = scores[row, entry].astype(np.int64), which[row]
            other = (queries.page[query] != page.page) | (queries.slot[query] != entry + low)
            new = query[other], score[other], page.ids[entry[other] + low]
            found = _best(*[np.concatenate(pair) for pair in zip(found, new, strict=True)], k)
            starts = np.searchsorted(found[0], np.arange(len(least) + 1))
            full = np.flatnonzero(np.diff(starts) == k)
            least[full] = np.maximum(least[full], found[1][starts[full] + k - 1])
        first, after = after, 2 * after + 1
    return found


def _read_vectors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The rows that take part and their components times 64, rounded down."""
    column = batch.column("vector")
    row, items = list_items(column)
    values = np.floor(64 * items.to_numpy(zero_copy_only=False).astype(float)) if len(items) else np.zeros(0)
    counts = np.bincount(row, minlength=len(column))
    squares = np.bincount(row, np.where(np.isfinite(values), np.square(values), np.inf), len(column))
    good = column.is_valid().to_numpy(zero_copy_only=False) & batch.column("vec_id").is_valid().to_numpy(zero_copy_only=False) & (squares < 2.0**62)
    vectors = np.zeros((len(column), counts.max(initial=0)), np.int64)
    usable = good[row]
    vectors[row[usable], (np.arange(len(row)) - (np.cumsum(counts) - counts)[row])[usable]] = values[usable]
    return np.flatnonzero(good), vectors[good]


def _padded(vectors: list[np.ndarray]) -> np.ndarray:
    matrix = np.zeros((len(vectors), max(map(len, vectors), default=0)), np.int64)
    for row, vector in zip(matrix, vectors, strict=True):
        row[: len(vector)] = vector
    return matrix


def _routed(routing: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, vectors = _read_vectors(batch)
            away = distances(vectors, routing)
            nearest = away.argmin(1) if len(rows) else np.zeros(0, np.int64)
            data = pa.array([row.tobytes() for row in vectors], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(rows)), pa.array(nearest, pa.int32()), pa.array(away[np.arange(len(rows)), nearest]), data], ["vec_id", "routing", "away", "vector"])

    return route


def _paged(routing: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def page(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group, ids = batch.column("routing").to_numpy(), batch.column("vec_id").to_numpy()
            vectors = [np.frombuffer(v, np.int64) for v in batch.column("vector").to_pylist()]
            starts = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else []
            pages = []
            for start, end in zip(starts, [*starts[1:], len(group)], strict=True):
                for at in range(start, end, PAGE_ROWS):
                    part = vectors[at : min(at + PAGE_ROWS, end)]
                    matrix = _padded(part)
                    pages.append(Page.build(int(group[at]), routing[group[at]], ids[at : at + len(part)], matrix))
            if pages:
                yield pa.RecordBatch.from_pylist(pages)

    return page


def _pages(batches: Iterable[pa.RecordBatch]) -> list[Page]:
    return [Page.read(row) for batch in batches for row in batch.to_pylist()]


def _drawn(routing: np.ndarray, every: int, k: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The rows that are queries. Their best scores among the task's own pages, often their neighbours, are a first lower bound."""

    def draw(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = _pages(batches)
        for page in pages:
            slot = np.flatnonzero(page.ids % every == 0)
            if not len(slot):
                continue
            queries = Queries(np.full(len(slot), page.page), slot, page.ids[slot], np.full(len(slot), NONE), page.vectors[slot].astype(np.int64))
            which, score, _ = search([page], routing, queries, k)
            starts = np.searchsorted(which, np.arange(len(slot) + 1))
            full = np.flatnonzero(np.diff(starts) == k)
            queries.least[full] = score[starts[full] + k - 1]
            data = [v.tobytes() for v in queries.vectors]
            yield pa.RecordBatch.from_arrays([pa.array(queries.page), pa.array(slot), pa.array(queries.ids), pa.array(queries.least), pa.array(data, pa.binary())], ["page", "slot", "query_id", "least", "vector"])

    return draw


def _searched(routing: np.ndarray, block: object, k: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages, queries = _pages(batches), block.value
        for at in range(0, len(queries.ids) if pages else 0, AT_ONCE):
            some = queries[at : at + AT_ONCE]
            which, score, ids = search(pages, routing, some, k)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (some.page[which], some.slot[which], some.ids[which], ids, score)], ["page", "slot", "query_id", "vec_id", "score"])

    return run


def build_tree(vectors: DataFrame, steps: Steps) -> tuple[DataFrame, np.ndarray]:
    """The pages of all ``vectors`` (vec_id, vector), saved, and the routing vectors."""
    sample = vectors.filter("vec_id IS NOT NULL AND vector IS NOT NULL").orderBy(F.xxhash64("vec_id"), "vec_id").limit(N_ROUTING)
    _, routing = _read_vectors(pa.concat_batches(batches) if (batches := sample.toArrow().to_batches()) else pa.RecordBatch.from_pylist([], sample.limit(0).toArrow().schema))
    if not len(routing):
        routing = np.zeros((1, 1), np.int64)
    routed = steps.saved(vectors.mapInArrow(_routed(routing), "vec_id long, routing int, away double, vector binary"), "routed-vectors")
    tasks = -(-routed.count() // TASK_ROWS) or 1
    ordered = routed.repartitionByRange(tasks, "routing", "away", "vec_id").sortWithinPartitions("routing", "away", "vec_id")
    pages = ordered.mapInArrow(_paged(routing), Page.SCHEMA)
    return steps.saved(pages.select(F.monotonically_increasing_id().alias("page"), "*"), "tree-pages"), routing


def highest_products(vectors: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """For each row whose vec_id is divisible by ``every``: the k other rows with the highest inner products, ties to smaller vec_id.

    ``vectors`` has vec_id and embedding, whose components count as floor(64 * x).
    Returns query_id, rank, vec_id and score. Rows take no part if vec_id, the vector
    or a component is null, if a component isn't finite, or if the vector is so long that scores may not fit 64 bits.
    Shorter vectors count as filled up with zeros. Rows that share a vec_id are rows
    of their own. Equal results that differ only by such a shared id come in any order.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "nearest-vectors")
    items: Column = F.col("embedding").cast("array<double>")
    result = "page long, slot long, query_id long, vec_id long, score long"
    with Steps() as steps:
        pages, routing = build_tree(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), items.alias("vector")), steps)
        queries = steps.saved(pages.mapInArrow(_drawn(routing, every, k), "page long, slot long, query_id long, least long, vector binary"), "queries")
        blocks = -(-queries.count() // QUERY_BLOCK) or 1
        for number in range(blocks):
            rows = queries.filter(F.pmod(F.xxhash64("page", "slot"), F.lit(blocks)) == number).toArrow()
            columns = [rows.column(c).to_numpy() for c in ("page", "slot", "query_id", "least")]
            block = spark.sparkContext.broadcast(Queries(*columns, _padded([np.frombuffer(v, np.int64) for v in rows.column("vector").to_pylist()])))
            found = pages.mapInArrow(_searched(routing, block, k), result)
            best = Window.partitionBy("page", "slot").orderBy(F.desc("score"), "vec_id")
            found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score").write.parquet(f"{folder}/block={number}")
            block.destroy()
    return spark.read.schema("query_id long, rank int, vec_id long, score long").parquet(folder).select("query_id", "rank", "vec_id", "score")


def corpus_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows, by inner product, to every twentieth vector."""
    return highest_products(read_table(spark, data_dir, "embeddings"))

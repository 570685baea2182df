"""t-SNE layouts of factor vectors (van der Maaten and Hinton 2008), kept distributed.

1. Neighbours: each point's K = min(n - 1, 3 * perplexity) nearest points by Euclidean
   distance, ties by lower number. Its Gaussian bandwidth is found so that the entropy of its
   conditional distribution over them equals log(perplexity). A point keeps only its bandwidth
   and the distance of its K-th neighbour.
2. Affinities: p_ij = (p_j|i + p_i|j) / (2n). Both halves follow from the distance of i and j and
   from what the two points kept, so a task finds all affinities of its points by itself,
   and no pairs are shuffled.
3. Optimisation: gradient descent with momentum and gains on KL(P || Q), Student-t output
   kernel, early exaggeration for the first iterations. Points lie in blocks, whose affinities
   (eight bytes each) and positions are files that tasks map into memory. A round is one Spark job: each task moves
   the points of a block a few steps and writes their new positions.
4. Repulsion comes from a lattice over the layout: points give their mass to the nodes around
   them, one Fourier transform turns the masses into forces, and points read these off between
   nodes (after Linderman et al. 2019). The lattice has a fixed spacing, so it grows with the
   layout, and it is renewed in every round. Only its occupied nodes reach the driver; where it
   would exceed ``MOST_NODES`` a side, the spacing widens.

The same steps run for any number of points; only the size of the blocks changes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.encoding import fit_index
from shelfwise.session import new_work_path, shared_dir, ship_package
from shelfwise.sources.factor_file import FactorFile, map_vectors, put_vectors, write_factor_file

SPACING, MOST_NODES, MARGIN = 0.25, 1024, 4
BLOCK_EDGES = 16_000_000
DISTANCES = 8_000_000  # so many, or those of one point, are held at a time
EDGE = np.dtype([("other", np.int32), ("p", np.float32)])
NODES = "piece int, x int, y int, mass double, path string, rows int, reach double"


def default_perplexity(n: int) -> float:
    """int(sqrt(n)); pass a smaller one where a neighbour graph of about 3 * n^1.5 edges is too large."""
    return float(math.isqrt(n))


def _bandwidths(d2: np.ndarray, perplexity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row of squared distances: beta, the least distance, and the sum of exp(-beta * (d2 - least)).

    Newton steps on the entropy, or halving where they leave the range that holds the solution.
    """
    target, least = math.log(perplexity), d2.min(axis=1)
    shifted = d2 - least[:, None]
    mean = shifted.mean(axis=1)
    beta = 1.0 / np.where(mean > 0, mean, 1.0)
    lo, hi = np.zeros(len(d2)), np.full(len(d2), np.inf)
    for _ in range(64):
        w = np.exp(-shifted * beta[:, None])
        total = w.sum(axis=1)
        w *= shifted
        first = w.sum(axis=1) / total
        spread = np.einsum("ij,ij->i", w, shifted) / total - first ** 2
        over = np.log(total) + beta * first - target
        if np.abs(over).max() < 1e-10:
            break
        lo, hi = np.where(over > 0, beta, lo), np.where(over > 0, hi, beta)
        step = beta + np.divide(over, beta * spread, out=np.full(len(d2), np.inf), where=beta * spread > 0)
        halved = np.where(np.isinf(hi), beta * 2.0, (lo + hi) / 2.0)
        beta = np.where((step > lo) & (step < np.minimum(hi, beta * 8.0)), step, halved)
    return beta, least, np.exp(-shifted * beta[:, None]).sum(axis=1)


@dataclass(frozen=True)
class Neighbourhood:
    """Squared distances between numbered points, in whole multiples of ``unit`` so that both ends see the same."""

    points: FactorFile
    unit: float

    def rows(self, first: int, last: int) -> Iterator[tuple[int, np.ndarray]]:
        """Number and squared distances to all points, not yet rounded, of each point from ``first`` to ``last``."""
        n = self.points.size
        step = max(1, DISTANCES // n)
        for start in range(first, last, step):
            own, at, far = self._vectors(start, min(start + step, last)), 0, np.empty((min(step, last - start), n))
            for _, others, squares in self.points.chunks(8192):
                np.add(-2 * own @ others.T, squares, out=far[:, at:at + len(others)])
                at += len(others)
            far += (own ** 2).sum(axis=1)[:, None]
            yield from enumerate(far, start)

    def _vectors(self, first: int, last: int) -> np.ndarray:
        found, at = [], 0
        for _, vectors, _ in self.points.chunks(8192):
            found.append(vectors[max(first - at, 0):max(last - at, 0)])
            at += len(vectors)
        return np.concatenate(found)

    def whole(self, d2: np.ndarray) -> np.ndarray:
        return np.maximum(np.rint(d2 / self.unit), 0.0)

    def nearest(self, i: int, d2: np.ndarray, k: int) -> tuple[np.ndarray, float, int]:
        """Distances of the ``k`` nearest points, the greatest of them, and the last point that has it.

        Every 16th distance tells about how far they reach; if too few are there, all are compared.
        """
        some = d2[::16]
        place = k // 12 + 16
        reach = np.partition(some, place)[place] if place < len(some) else np.inf
        if np.count_nonzero(d2 <= reach) <= k:
            reach = np.partition(d2, k)[k]
        near = np.flatnonzero(d2 <= reach + self.unit)
        near = near[near != i]
        far = self.whole(d2[near])
        limit = np.partition(far, k - 1)[k - 1]
        closer, tied = far[far < limit], near[far == limit]
        return np.append(closer, np.full(k - len(closer), limit)), limit, tied[k - len(closer) - 1]

    def kept(self, first: int, last: int, perplexity: float) -> np.ndarray:
        """What each point keeps: greatest distance and last point of its neighbours, beta, least distance, sum."""
        k, out, held = int(min(self.points.size - 1, 3 * perplexity)), [], []
        for i, d2 in self.rows(first, last):
            held.append(self.nearest(i, d2, k))
            if len(held) * k > DISTANCES // 8 or i == last - 1:
                near, limit, end = zip(*held)
                beta, least, total = _bandwidths(np.stack(near) * self.unit, perplexity)
                out.append(np.stack([limit, end, beta * self.unit, least / self.unit, total], axis=1))
                held = []
        return np.concatenate(out)

    def affinities(self, first: int, last: int, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Affinities of points ``first`` to ``last`` as ``EDGE`` rows, point by point, and how many each has."""
        limit, end, beta, least, total = kept.T.copy()
        reach, edges = (limit + 1) * self.unit, []
        for i, d2 in self.rows(first, last):
            near = np.flatnonzero(d2 <= np.maximum(reach, reach[i]))
            near = near[near != i]
            far = self.whole(d2[near])
            mine = (far < limit[i]) | ((far == limit[i]) & (near <= end[i]))
            theirs = (far < limit[near]) | ((far == limit[near]) & (i <= end[near]))
            p = (mine * np.exp(np.minimum(beta[i] * (least[i] - far), 0.0)) / total[i]
                 + theirs * np.exp(np.minimum(beta[near] * (least[near] - far), 0.0)) / total[near])
            p = (p / (2.0 * len(kept))).astype(np.float32)
            linked = np.flatnonzero(p)
            found = np.empty(len(linked), EDGE)
            found["other"], found["p"] = near[linked], p[linked]
            edges.append(found)
        return np.concatenate(edges), np.array([len(e) for e in edges])


def pca_start(points: DataFrame, scale: float = 1e-4) -> DataFrame:
    """Initial layout: the first two principal components, rescaled to a tiny spread."""
    vectors = points.select("id", array_to_vector("features").alias("v"))
    model = PCA(k=2, inputCol="v", outputCol="pc").fit(vectors)
    projected = model.transform(vectors).select("id", vector_to_array("pc").alias("pc"))
    stats = projected.agg(F.stddev_pop(F.col("pc")[0]).alias("sd"), F.avg(F.col("pc")[0]).alias("m0"),
                          F.avg(F.col("pc")[1]).alias("m1"))
    factor = F.when(F.col("sd") > 0, F.lit(scale) / F.col("sd")).otherwise(F.lit(scale))
    # ``stats`` is a single-row aggregate.
    return projected.join(F.broadcast(stats)).select(
        "id", ((F.col("pc")[0] - F.col("m0")) * factor).alias("y0"), ((F.col("pc")[1] - F.col("m1")) * factor).alias("y1"))


@dataclass
class Field:
    """Repulsive forces on the nodes of a lattice, already divided by the normaliser."""

    spacing: float
    corner: np.ndarray
    forces: np.ndarray

    def at(self, y: np.ndarray) -> np.ndarray:
        node, share = _nodes(y, self.spacing)
        last = np.array(self.forces.shape[1:]) - 1
        at = [np.clip(n - self.corner, 0, last) for n in node]
        return sum(w[:, None] * self.forces[:, a[:, 0], a[:, 1]].T for a, w in zip(at, share))


def _nodes(y: np.ndarray, spacing: float) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The four lattice nodes around each point, and its share in each."""
    low = np.floor(y / spacing).astype(np.int64)
    part = y / spacing - low
    corners = [(a, b) for a in (0, 1) for b in (0, 1)]
    return ([low + corner for corner in corners],
            [np.where(a, part[:, 0], 1 - part[:, 0]) * np.where(b, part[:, 1], 1 - part[:, 1]) for a, b in corners])


def repulsion(x: np.ndarray, y: np.ndarray, mass: np.ndarray, spacing: float) -> Field:
    """Forces of masses on lattice nodes: sums of d / (1 + |d|^2)^2 over all, by the normaliser Z."""
    corner = np.array([x.min() - MARGIN, y.min() - MARGIN])
    shape = (int(x.max() - corner[0]) + MARGIN + 1, int(y.max() - corner[1]) + MARGIN + 1)
    masses = np.zeros(shape)
    np.add.at(masses, (x - corner[0], y - corner[1]), mass)
    double = [2 * n for n in shape]
    d0, d1 = np.meshgrid(*[np.fft.fftfreq(n, 1 / n) * spacing for n in double], indexing="ij")
    close = 1 / (1 + d0 ** 2 + d1 ** 2)
    spread = np.fft.rfft2(masses, double)
    near, f0, f1 = [np.fft.irfft2(spread * np.fft.rfft2(kernel), double)[:shape[0], :shape[1]]
                    for kernel in (close, d0 * close ** 2, d1 * close ** 2)]
    z = max(float((masses * near).sum() - mass.sum()), 1e-12)
    return Field(spacing, corner, np.stack([f0, f1]) / z)


def _moved(number: int, layout: dict[int, tuple[str, int]], edges: tuple[tuple[str, int], tuple[str, int]], block: int, field: Field,
           steps: range, learning_rate: float, exaggeration: float, exaggeration_iterations: int) -> np.ndarray:
    """Positions, speeds and gains of a block after ``steps``; other blocks' points stay where they are meanwhile."""
    state = np.array(map_vectors(*layout[number], 6)[1])
    y, v, g = state[:, :2], state[:, 2:4], state[:, 4:]
    # Positions as complex numbers, so that one look-up finds both coordinates.
    everyone = np.concatenate([map_vectors(*layout[k], 6)[1][:, :2].astype(np.float32) for k in sorted(layout)]).view(np.complex64)[:, 0]
    own = everyone[number * block:number * block + len(y)]
    links = map_vectors(*edges[0], 0)[0].view(EDGE)
    others, p = links["other"], links["p"]
    ends = np.cumsum(map_vectors(*edges[1], 0)[0])
    spans = list(zip([0, *ends[:-1].tolist()], ends.tolist()))
    attraction = np.empty((len(y), 2))
    for step in steps:
        early = step < exaggeration_iterations
        own.real, own.imag = y.T
        for row, (a, b) in enumerate(spans):
            d = own[row] - everyone.take(others[a:b])
            pull = d.real ** 2
            pull += d.imag ** 2
            pull += 1
            np.divide(p[a:b], pull, out=pull)
            attraction[row] = pull @ d.view(np.float32).reshape(-1, 2)
        slope = 4 * ((exaggeration if early else 1.0) * attraction - field.at(y))
        g[:] = np.maximum(np.where(np.sign(slope) == np.sign(v), g * 0.8, g + 0.2), 0.01)
        v[:] = (0.5 if early else 0.8) * v - learning_rate * g * slope
        y += v
    return state


def _summary(number: int, state: np.ndarray, folder: str, spacing: float) -> pd.DataFrame:
    """Writes a block and returns its file, how far it reaches, and its masses on the lattice."""
    node, share = _nodes(state[:, :2], spacing)
    masses = pd.DataFrame(np.concatenate(node), columns=["x", "y"]).assign(mass=np.concatenate(share)).groupby(["x", "y"], as_index=False).sum()
    path = put_vectors(folder, np.arange(len(state)), state)
    own = pd.DataFrame({"piece": [number], "x": 0, "y": 0, "mass": 0.0, "path": path, "rows": len(state), "reach": np.abs(state[:, :2]).max()})
    return pd.concat([own, masses.assign(piece=-1, path=None, rows=0, reach=0.0)])[["piece", "x", "y", "mass", "path", "rows", "reach"]]


def _gathered(rows: DataFrame) -> tuple[dict[int, tuple[str, int]], pd.DataFrame, float]:
    """Files of all blocks, masses of occupied lattice nodes, and the reach of the layout."""
    found = rows.groupBy("piece", "x", "y").agg(F.sum("mass").alias("mass"), F.max("path").alias("path"), F.max("rows").alias("rows"),
                                                F.max("reach").alias("reach")).toArrow().to_pandas().sort_values(["piece", "x", "y"])
    files = found[found.piece >= 0]
    return ({int(r.piece): (r.path, int(r.rows)) for r in files.itertuples()}, found[found.piece < 0], float(files.reach.max()))


def tsne(points: DataFrame, perplexity: float | None = None, learning_rate: float = 50.0, iterations: int = 300,
         exaggeration: float = 12.0, exaggeration_iterations: int = 100, local_steps: int = 4) -> DataFrame:
    """2-D layout of (id, features) points. Output: id, x, y.

    Every task takes a block of points ``local_steps`` steps further in each round. Points of
    one block see each other move; others, and the repulsion, are renewed after each round.
    Fewer than three points all lie at 0.
    """
    spark = points.sparkSession
    shared_dir(spark)
    ship_package(spark)
    points = points.select("id", F.col("features").cast("array<double>").alias("features")).checkpoint(eager=True)
    n = points.count()
    if n < 3:
        return points.select("id", F.lit(0.0).alias("x"), F.lit(0.0).alias("y"))
    perplexity = min(perplexity or default_perplexity(n), (n - 1) / 3.0)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rounds = math.ceil(n * 6 * perplexity / BLOCK_EDGES / tasks)  # blocks that a task has in turn
    block = math.ceil(n / (tasks * rounds))
    blocks, folder = math.ceil(n / block), new_work_path(spark, "tsne")
    places = fit_index(points, "id", "place").checkpoint(eager=True)
    numbered = points.join(places, "id").select(F.col("place").cast("long").alias("id"), "features").checkpoint(eager=True)
    square = F.aggregate(F.transform("features", lambda x: x * x), F.lit(0.0), lambda a, b: a + b)
    widest = numbered.agg(F.max(square)).first()[0]
    near = Neighbourhood(write_factor_file(numbered.select(F.col("id").alias("book_id"), "features", square.alias("bias"))),
                         (widest or 1.0) * 2.0 ** -40)

    def write_kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number in (k for batch in batches for k in batch["id"]):
            kept = near.kept(number * block, min((number + 1) * block, n), perplexity)
            yield pd.DataFrame({"piece": [number], "path": [put_vectors(f"{folder}/kept", np.arange(len(kept)), kept)], "rows": [len(kept)]})

    kept_files = sorted(spark.range(0, blocks, 1, blocks).mapInPandas(write_kept, "piece int, path string, rows int").collect())

    def write_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = np.concatenate([map_vectors(path, rows, 5)[1] for _, path, rows in kept_files])
        for number in (k for batch in batches for k in batch["id"]):
            found, sizes = near.affinities(number * block, min((number + 1) * block, n), kept)
            paths = [put_vectors(f"{folder}/edges", x, np.empty((len(x), 0))) for x in (found.view(np.int64), sizes)]
            yield pd.DataFrame({"piece": [number], "path": [paths[0]], "rows": [len(found)], "sizes": [paths[1]], "points": [len(sizes)]})

    def write_start(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        state = np.zeros((len(rows), 6))
        state[rows["id"] % block, :2] = rows[["y0", "y1"]]
        state[:, 4:] = 1.0
        return _summary(int(key[0]), state, f"{folder}/start", SPACING)

    edges = {r.piece: ((r.path, r.rows), (r.sizes, r.points)) for r in spark.range(0, blocks, 1, blocks).mapInPandas(
        write_edges, "piece int, path string, rows int, sizes string, points int").collect()}
    layout, masses, reach = _gathered(pca_start(numbered).groupBy(F.floor(F.col("id") / block).alias("piece")).applyInPandas(write_start, NODES))
    spacing = SPACING
    for first in range(0, iterations, local_steps):
        steps = range(first, min(first + local_steps, iterations))
        field = spark.sparkContext.broadcast(repulsion(*[masses[c].to_numpy() for c in ("x", "y", "mass")], spacing))
        spacing = max(SPACING, 2 * reach / MOST_NODES)

        def move(batches: Iterator[pd.DataFrame], now=layout, wide=spacing) -> Iterator[pd.DataFrame]:
            for number in (k for batch in batches for k in batch["id"]):
                state = _moved(number, now, edges[number], block, field.value, steps, learning_rate, exaggeration, exaggeration_iterations)
                yield _summary(number, state, f"{folder}/{steps.start}", wide)

        layout, masses, reach = _gathered(spark.range(0, blocks, 1, blocks).mapInPandas(move, NODES))
        field.unpersist()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number in (k for batch in batches for k in batch["id"]):
            y = map_vectors(*layout[number], 6)[1]
            yield pd.DataFrame({"place": number * block + np.arange(len(y)), "x": y[:, 0], "y": y[:, 1]})

    done = spark.range(0, blocks, 1, blocks).mapInPandas(read, "place long, x double, y double")
    return done.join(places, "place").select("id", "x", "y")

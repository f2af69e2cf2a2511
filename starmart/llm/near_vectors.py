"""Links between vectors of one label by cosine, found exactly with cover trees.

On unit vectors a cosine threshold is a distance threshold, so the triangle inequality holds.
A cover tree splits a set of vectors into balls, those into balls of half the radius and so
on.  Two trees are walked together: a pair of balls that lie too far apart is dropped, one
that lies close enough as a whole is counted as linked without looking inside, and any other
pair is opened.  Dense groups therefore cost a few balls, not all their pairs.

Labels of more than ``BLOCK_ROWS`` vectors are first dealt to balls around some of them, the
top level of the tree.  A vector also visits those later balls that a link may lead to by the
distances from the centres, so groups that lie apart never meet.  A ball is dealt over blocks of
at most about ``BLOCK_ROWS`` vectors, and every pair of blocks is walked by a task of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.components import smallest_reachable
from starmart.operators.materialize import materialize

BLOCK_ROWS = 4096
#: Radius of the balls that large labels are dealt to; on unit vectors, a cosine of 0.5.
BALL_RADIUS = 1.0
#: Vectors of a large label that are tried as centres: so many for each block, and at most so many.
#: What no centre covers stays together, so these numbers change the work but not the links.
TRIED_PER_BLOCK, TRIED = 16, 1024
#: Distances closer to a bound than this are decided by the cosine itself.
_MARGIN = 1e-7
#: Distances that are looked at together.
_CELLS = 1 << 20


class CoverTree:
    """Nested balls over unit vectors; ``points`` has the rows so that each ball is a slice."""

    def __init__(self, vectors: np.ndarray):
        self.centre, self.low, self.high, self.radius = [], [], [], []
        self.children: list[np.ndarray | None] = []
        self.rows = np.arange(len(vectors))
        self._ball(vectors, 0, len(vectors))
        todo = [(0, 1.0)]
        while todo:
            ball, size = todo.pop()
            low, high = self.low[ball], self.high[ball]
            if high - low == 1 or self.radius[ball] < _MARGIN:
                continue
            while size >= self.radius[ball]:
                size /= 2
            left, made, start = self.rows[low:high].copy(), [], low
            while len(left):
                owner = self._owners(vectors, left, size)
                order = np.argsort(owner, kind="stable")
                taken = np.bincount(owner + 1)
                self.rows[start:high] = np.concatenate([left[order[taken[0]:]], left[order[:taken[0]]]])
                for points in taken[1:][taken[1:] > 0].tolist():
                    made.append((start, start + points))
                    start += points
                left = self.rows[start:high].copy()
            self.children[ball] = np.array([self._ball(vectors, *span) for span in made])
            todo += [(child, size / 2) for child in self.children[ball]]
        self.points = vectors[self.rows]
        self.centre, self.low, self.high = map(np.array, (self.centre, self.low, self.high))
        self.radius = np.array(self.radius)
        self.divided = np.array([balls is not None for balls in self.children])

    @staticmethod
    def _owners(vectors: np.ndarray, left: np.ndarray, size: float) -> np.ndarray:
        """For each point a centre among the first points that has it within ``size``, or -1.

        A point becomes a centre if no earlier one has it, so each ball's first point is its
        centre, and the first point of all stays the centre of the ball they came from.
        """
        tried = left[:256]
        near = vectors[left] @ vectors[tried].T >= 1 - size * size / 2
        near[np.arange(len(tried)), np.arange(len(tried))] = True
        centres: list[int] = []
        for i in range(len(tried)):
            if not near[i, centres].any():
                centres.append(i)
        near = near[:, centres]
        return np.where(near.any(axis=1), near.argmax(axis=1), -1)

    def _ball(self, vectors: np.ndarray, low: int, high: int) -> int:
        rows = self.rows[low:high]
        self.centre.append(low)
        self.low.append(low)
        self.high.append(high)
        alone = high - low == 1
        self.radius.append(0.0 if alone else float(np.linalg.norm(vectors[rows] - vectors[rows[0]], axis=1).max()))
        self.children.append(None)
        return len(self.centre) - 1

    def open(self, ball: int) -> np.ndarray:
        """The balls inside a ball, or itself if it isn't divided."""
        return np.array([ball]) if self.children[ball] is None else self.children[ball]


class Links:
    """Linked points of two trees: how many each point has, and who is connected."""

    def __init__(self, left: CoverTree, right: CoverTree):
        n, m = len(left.points), len(right.points)
        self.split = n
        self.more = np.zeros(n + m + 2, dtype=np.int64)  # links that start or end at a point, summed up at the end
        self.chain = np.zeros(n + m + 2, dtype=np.int64)  # the same for "connected with the next point"
        self.edges: list[np.ndarray] = []

    def add(self, low_a, high_a, low_b, high_b) -> None:
        """Link all points of the slices ``a`` (left) with all of ``b`` (right); arrays of slices."""
        low_b, high_b = low_b + self.split + 1, high_b + self.split + 1
        for low, high, others in ((low_a, high_a, high_b - low_b), (low_b, high_b, high_a - low_a)):
            np.add.at(self.more, low, others)
            np.add.at(self.more, high, -others)
            np.add.at(self.chain, low, 1)
            np.add.at(self.chain, high - 1, -1)
        self.edges.append(np.stack([low_a, low_b]))

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        total = np.cumsum(self.more)
        return total[: self.split], total[self.split + 1: -1]

    def roots(self) -> np.ndarray:
        """For each point of the left and then the right tree, one point of its connected group."""
        chained = np.flatnonzero(np.cumsum(self.chain) > 0)
        a, b = np.concatenate([*self.edges, np.stack([chained, chained + 1])], axis=1) if self.edges else (chained, chained)
        root = np.arange(len(self.more))
        while True:
            low = np.minimum(root[a], root[b])
            new = root.copy()
            np.minimum.at(new, root[a], low)
            np.minimum.at(new, root[b], low)
            while (jumped := new[new]).tobytes() != new.tobytes():
                new = jumped
            if (new == root).all():
                return np.concatenate([root[: self.split], root[self.split + 1: -1]])
            root = new


def walk(left: CoverTree, right: CoverTree, cosine: float) -> Links:
    """All links between the points of two trees."""
    links, far = Links(left, right), np.sqrt(2 - 2 * cosine)
    todo = [(left.open(0), right.open(0))]
    while todo:
        all_a, b = todo.pop()
        rows = max(1, _CELLS // len(b))
        for i in range(0, len(all_a), rows):
            a = all_a[i:i + rows]
            dots = left.points[left.centre[a]] @ right.points[right.centre[b]].T
            apart = np.sqrt(np.maximum(0, 2 - 2 * dots))
            reach = left.radius[a][:, None] + right.radius[b]
            single = ((left.high - left.low)[a] == 1)[:, None] & ((right.high - right.low)[b] == 1)
            linked = np.where(single, dots >= cosine, apart + reach < far - _MARGIN)
            x, y = np.nonzero(linked)
            if len(x):
                links.add(left.low[a[x]], left.high[a[x]], right.low[b[y]], right.high[b[y]])
            unclear = ~linked & ~single & (apart - reach <= far + _MARGIN)
            # open each divided ball once for all that it has to be compared with
            divided_a, divided_b = left.divided[a], right.divided[b]
            for y in np.flatnonzero(divided_b & unclear.any(axis=0)).tolist():
                todo.append((np.concatenate([left.open(ball) for ball in a[unclear[:, y]]]), right.open(b[y])))
            unclear[:, divided_b] = False
            for x in np.flatnonzero(divided_a & unclear.any(axis=1)).tolist():
                todo.append((left.open(a[x]), b[unclear[x]]))
            unclear[divided_a] = False
            for x, y in np.argwhere(unclear).tolist():
                _compare(links, left, right, a[x], b[y], cosine)
    return links


def _compare(links: Links, left: CoverTree, right: CoverTree, a: int, b: int, cosine: float) -> None:
    """Link the points of two undivided balls one by one."""
    dots = left.points[left.low[a]:left.high[a]] @ right.points[right.low[b]:right.high[b]].T
    x, y = np.nonzero(dots >= cosine)
    if len(x):
        x, y = x + left.low[a], y + right.low[b]
        links.add(x, x + 1, y, y + 1)


def _unit(rows: pd.DataFrame) -> np.ndarray:
    """The embeddings of some rows, scaled to length 1."""
    vectors = np.stack(rows["embedding"].to_numpy()).astype(np.float64) if len(rows) else np.empty((0, 1))
    vectors /= np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _centres(rows: pd.DataFrame) -> pd.DataFrame:
    """Those rows of one label that no earlier centre has in its ball."""
    rows = rows.sort_values("vec_id")
    vectors, centres = _unit(rows), []
    free = np.ones(len(rows), dtype=bool)
    for i in range(len(rows)):
        if free[i]:
            centres.append(i)
            free &= vectors @ vectors[i] < 1 - BALL_RADIUS ** 2 / 2
    return rows.iloc[centres]


def _reach(rows: pd.DataFrame, centres: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """The ball of each vector and the later balls that it visits, because it may have links there.

    A vector belongs to the nearest centre, or to the rest, which is the last ball, if that is
    further off than the radius.  It visits a ball unless the ball's whole reach, or the plane
    halfway between the two centres, is too far away.
    """
    vectors, middle = _unit(rows), _unit(centres.sort_values("vec_id"))
    far, rest = np.sqrt(2 - 2 * cosine) + _MARGIN, len(middle)
    between = np.sqrt(np.maximum(0, 2 - 2 * middle @ middle.T))
    np.fill_diagonal(between, 1)
    home, visits, step = [], [], max(1, _CELLS // rest)
    for i in range(0, len(rows), step):
        apart = np.sqrt(np.maximum(0, 2 - 2 * vectors[i:i + step] @ middle.T))
        nearest, least = apart.argmin(axis=1), apart.min(axis=1)
        inside = least <= BALL_RADIUS
        to_plane = (apart ** 2 - least[:, None] ** 2) / (2 * between[nearest])
        visited = (apart <= BALL_RADIUS + far) & (to_plane <= far) & (np.arange(rest) > nearest[:, None])
        visited = np.column_stack([visited, BALL_RADIUS - least <= far]) & inside[:, None]
        home += np.where(inside, nearest, rest).tolist()
        visits += [np.flatnonzero(balls).tolist() for balls in visited]
    return rows[["label", "size", "vec_id", "embedding"]].assign(home=home, visits=visits)


def _block_links(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links of one pair of blocks: (vec_id, links, anchor), the anchor being the smallest id of its group here."""
    same = rows["low"].iat[0] == rows["high"].iat[0]
    sides = []
    for block in [rows["low"].iat[0], rows["high"].iat[0]][: 1 if same else 2]:
        side = rows[rows["block"] == block]
        sides.append((side["vec_id"].to_numpy(), _unit(side)))
    if not all(len(ids) for ids, _ in sides):
        return pd.DataFrame({"vec_id": [], "links": [], "anchor": []}, dtype="int64")
    trees = [CoverTree(vectors) for _, vectors in sides]
    found = walk(trees[0], trees[-1], cosine)
    ids = np.concatenate([sides[0][0][trees[0].rows], sides[-1][0][trees[-1].rows]])
    left, right = found.counts()
    links = np.concatenate([left, right])
    roots = np.unique(found.roots(), return_inverse=True)[1]
    if same:  # each point met itself, and the right side repeats the left one
        ids, links, roots = ids[: len(left)], left - 1, roots[: len(left)]
    anchors = np.full(roots.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(anchors, roots, ids)
    return pd.DataFrame({"vec_id": ids, "links": links, "anchor": anchors[roots]})[links > 0]


def deal_vectors(vectors: DataFrame, cosine: float, block_rows: int) -> DataFrame:
    """Deal vectors (label, size, vec_id, embedding) to pairs of blocks in which all links can be found.

    Returns a row for each vector and pair of blocks ``low`` and ``high`` of a ``ball``, with the
    vector's own ``block``.  A ball's own vectors are in its first blocks and its visitors in the
    others; visitors only meet its own.
    """
    label = ["label", "size"]
    vectors = vectors.select(*label, "vec_id", "embedding")
    types = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in vectors.schema)
    blocks = vectors.groupBy(*label).agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks"))
    counted = vectors.join(blocks, label)
    small, large = counted.where("blocks = 1"), counted.where("blocks > 1")
    order = F.row_number().over(Window.partitionBy(*label).orderBy(F.xxhash64("vec_id"), "vec_id"))
    centres = (large.withColumn("tried", order).where((F.col("tried") <= TRIED) & (F.col("tried") <= TRIED_PER_BLOCK * F.col("blocks")))
               .drop("tried").groupBy(*label).applyInPandas(_centres, f"{types}, blocks int")
               .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    number = F.xxhash64("vec_id")
    parts = large.withColumn("part", F.pmod(number, F.col("blocks")).cast("int"))
    balls = parts.groupBy(*label, "part").cogroup(centres.groupBy(*label, "part")).applyInPandas(
        lambda rows, around: _reach(rows, around, cosine), f"{types}, home int, visits array<int>")
    placed = materialize(balls.unionAll(small.select(*vectors.columns, F.lit(0), F.array().cast("array<int>"))))
    places = F.concat(F.array(F.struct(F.col("home").alias("ball"), F.lit(False).alias("visitor"))),
                      F.transform("visits", lambda ball: F.struct(ball.alias("ball"), F.lit(True).alias("visitor"))))
    placed = placed.select(*vectors.columns, F.inline(places))
    sizes = placed.groupBy(*label, "ball").agg(*[
        F.ceil(F.count_if(which) / block_rows).cast("int").alias(name) for name, which in (("own", ~F.col("visitor")), ("others", F.col("visitor")))])
    own, others = F.col("own"), F.col("others")
    block = F.when(F.col("visitor"), own + F.pmod(number, F.greatest(others, F.lit(1)))).otherwise(F.pmod(number, F.greatest(own, F.lit(1))))
    met = F.when(F.col("visitor"), own).otherwise(own + others)
    return (placed.join(sizes.where("own > 0"), [*label, "ball"]).withColumn("block", block.cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), met - 1)))
            .select(*vectors.columns, "ball", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))


def link_vectors(vectors: DataFrame, cosine: float = 0.93, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Link vectors (vec_id, embedding, label) of equal labels whose cosine is at least ``cosine``.

    Returns one row for each vec_id: n_links, component_id (the smallest id that links lead
    to) and kept, which is true for one vector of each component.  Null labels, null or zero
    vectors and those with null or non-finite components link with nothing, and neither do
    vectors of different lengths.  Repeated rows of one id count as one vector.
    """
    vectors = vectors.select("vec_id", "embedding", "label").dropDuplicates(["vec_id"])
    size = F.size("embedding")
    usable = vectors.where(
        F.col("label").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
        & F.exists("embedding", lambda x: x != 0)).withColumn("size", size)
    found = materialize(deal_vectors(usable, cosine, block_rows).groupBy("label", "size", "ball", "low", "high").applyInPandas(
        lambda rows: _block_links(rows, cosine), "vec_id bigint, links bigint, anchor bigint"))
    components = smallest_reachable(found.select(F.col("vec_id").alias("a"), F.col("anchor").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    component = F.coalesce("component", "vec_id")
    return (vectors.select("vec_id").join(counts, "vec_id", "left")
            .join(components.withColumnRenamed("id", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    component.alias("component_id"), (component == F.col("vec_id")).alias("kept")))

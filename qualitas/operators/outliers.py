"""Model-based outlier flags, an alternative to hard range caps.

``kmeans_outliers`` clusters the rows' measures with MLlib's distributed
k-means (k-means|| initialisation, seeded) and flags a row when its
distance to the nearest centre is unusually large (above the mean distance
plus ``z`` standard deviations) or when its cluster is tiny (under
``min_share`` of the rows): far-off values such as sentinel codes tend to
pull a centre of their own.  Rows missing any measure are not scored.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qualitas.functions.expressions import nans_to_nulls

# k-means keeps the rows of a partition in memory and reads them in every round.
PARTITION_ROWS = 1_000_000


def kmeans_outliers(df: DataFrame, features: list[str], key: list[str], k: int = 4, z: float = 3.0,
                    min_share: float = 0.01, seed: int = 42, max_iter: int = 20) -> DataFrame:
    """key, cluster, distance to its centre and ``is_outlier`` per row (nulls where a measure is missing)."""
    base = nans_to_nulls(df.select(*key, *features), features)
    complete = base.dropna(subset=features)
    vec = VectorAssembler(inputCols=features, outputCol="_features").transform(complete)
    training, rows = vec.select("_features"), complete.count()
    if rows > PARTITION_ROWS * training.rdd.getNumPartitions():
        training = training.repartition(math.ceil(rows / PARTITION_ROWS))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features", predictionCol="cluster").fit(training)
    centres = model.clusterCenters()
    sizes = model.summary.clusterSizes
    total = float(sum(sizes)) or 1.0
    spark = df.sparkSession
    # k centres of len(features) numbers: a fixed, small table.
    centre_df = spark.createDataFrame(
        [(i, sizes[i] / total < min_share, *[float(x) for x in c]) for i, c in enumerate(centres)],
        "cluster int, _tiny boolean, " + ", ".join(f"_c_{f} double" for f in features))
    scored = model.transform(vec).join(F.broadcast(centre_df), "cluster")
    dist = F.sqrt(sum((F.col(f) - F.col(f"_c_{f}")) ** 2 for f in features))
    scored = scored.select(*key, *features, "cluster", "_tiny", dist.alias("distance"))
    stats = scored.agg(F.avg("distance").alias("_mu"), F.stddev_pop("distance").alias("_sd"))
    flagged = scored.crossJoin(F.broadcast(stats)).select(
        *key, *features, "cluster", "distance",
        (F.col("_tiny") | (F.col("distance") > F.col("_mu") + F.lit(z) * F.coalesce(F.col("_sd"), F.lit(0.0))))
        .alias("is_outlier"))
    missing = base.where(" OR ".join(f"`{f}` IS NULL" for f in features)).select(
        *key, *features, F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("distance"),
        F.lit(None).cast("boolean").alias("is_outlier"))
    return flagged.unionByName(missing)


def grid_density_outliers(df: DataFrame, features: list[str], key: list[str], width: float = 5.0,
                          min_share: float = 0.0005, min_rows: int = 5) -> DataFrame:
    """Flag rows in sparse regions of feature space, with no assumed number of groups.

    Space is cut into cubes of side ``width``.  A row's neighbourhood count
    is the number of rows in its own cube and the cubes touching it (a box
    density estimate, like the core-point test of density clustering).  It
    is computed without pairing rows: rows are counted per occupied cube,
    each occupied cube adds its count to its ``3**d`` neighbours, and the
    sums are joined back to the rows by cube.  A row is an outlier when its
    neighbourhood holds fewer than ``max(min_rows, min_share * rows)``
    rows.  Rows missing any feature are not scored.

    Output: key, features, ``neighbours`` and ``is_outlier``.
    """
    import itertools

    from qualitas.session import cut_lineage

    base = nans_to_nulls(df.select(*key, *features), features)
    complete = base.dropna(subset=features)
    cells = [F.floor(F.col(f) / F.lit(float(width))).alias(f"_c{i}") for i, f in enumerate(features)]
    ccols = [f"_c{i}" for i in range(len(features))]
    counts = complete.select(*cells).groupBy(*ccols).agg(F.count(F.lit(1)).alias("_n"))
    offsets = list(itertools.product((-1, 0, 1), repeat=len(features)))
    spread_items = [F.struct(*[(F.col(c) + F.lit(o)).alias(c) for c, o in zip(ccols, off)], F.col("_n").alias("_n"))
                    for off in offsets]
    density = (counts.select(F.explode(F.array(*spread_items)).alias("s")).select("s.*")
               .groupBy(*ccols).agg(F.sum("_n").alias("neighbours")))
    # Only cubes that hold rows are needed.
    density = density.join(counts.select(*ccols), ccols)
    total = complete.agg(F.count(F.lit(1)).alias("_rows"))
    threshold = F.greatest(F.lit(float(min_rows)), F.lit(float(min_share)) * F.col("_rows"))
    scored = (complete.select(*key, *features, *cells)
              .join(cut_lineage(density), ccols)
              .crossJoin(F.broadcast(total))
              .select(*key, *features, F.col("neighbours").cast("long"),
                      (F.col("neighbours") < threshold).alias("is_outlier")))
    missing = base.where(" OR ".join(f"`{f}` IS NULL" for f in features)).select(
        *key, *features, F.lit(None).cast("long").alias("neighbours"), F.lit(None).cast("boolean").alias("is_outlier"))
    return scored.unionByName(missing)


def isolation_forest_outliers(df: DataFrame, features: list[str], key: list[str], trees: int = 100,
                              sample_size: int = 256, threshold: float = 0.6, seed: int = 42) -> DataFrame:
    """Score rows by how quickly random axis-parallel splits isolate them (isolation forest).

    * Each tree trains on ``sample_size`` rows chosen by a seeded hash: a
      hashed pool of about ``4 * trees * sample_size`` rows is drawn, each
      pooled row is dealt to a few trees, and each tree keeps the rows with
      the smallest hash (a top-k with a partial limit before the shuffle).
    * Trees are grown in parallel, one bounded group per tree
      (``applyInPandas``): a node splits a random non-constant feature at a
      uniform point between its minimum and maximum, down to depth
      ``ceil(log2(sample_size))``.
    * The forest (at most ``trees * 2 * sample_size`` nodes) is broadcast
      and every row is scored in Arrow batches (``mapInPandas``):
      ``score = 2 ** (-mean path length / c(sample_size))``.

    Rows missing any feature are not scored.  Output: key, features,
    ``score`` and ``is_outlier`` (score at or above ``threshold``).
    """
    import math

    import numpy as np
    import pandas as pd

    from qualitas.functions.expressions import seeded_hash

    def average_path(m):
        """Expected path length of an unsuccessful search in a binary search tree of ``m`` points."""
        m = np.asarray(m, dtype=float)
        harmonic = np.log(np.maximum(m - 1, 1)) + 0.5772156649
        return np.where(m > 2, 2 * harmonic - 2 * (m - 1) / np.maximum(m, 1), np.where(m == 2, 1.0, 0.0))

    spark = df.sparkSession
    depth = max(1, math.ceil(math.log2(max(sample_size, 2))))
    base = nans_to_nulls(df.select(*key, *features), features)
    complete = base.dropna(subset=features).select(*key, *[F.col(f).cast("double").alias(f) for f in features])
    n = complete.count()
    fraction = min(1.0, 4.0 * trees * sample_size / max(n, 1))
    cut = int(fraction * (2 ** 62))
    pool = complete.where((seeded_hash(seed, "pool", *key, *features) % F.lit(2 ** 62)) < F.lit(cut))
    # Each pooled row joins enough trees for every tree to see about twice its sample.
    copies = max(1, min(trees, math.ceil(2.0 * trees * sample_size / max(fraction * n, 1.0))))
    picks = pool.select(*key, *features, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("_r"))
    picks = picks.select(*features, F.pmod(seeded_hash(seed, "tree", "_r", *key, *features),
                                           F.lit(trees)).cast("int").alias("tree"),
                         seeded_hash(seed, "rank", "_r", *key, *features).alias("_h"))
    w = Window.partitionBy("tree").orderBy("_h")
    train = picks.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= sample_size).drop("_rk", "_h")

    slots = 2 ** (depth + 1)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng([seed, tree])
        x = pdf[features].to_numpy(dtype=float)
        feat = np.full(slots, -1, dtype=np.int64)
        split = np.zeros(slots)
        size = np.zeros(slots, dtype=np.int64)
        stack = [(1, np.arange(len(x)), 0)]
        while stack:
            node, idx, level = stack.pop()
            size[node] = len(idx)
            if len(idx) <= 1 or level >= depth:
                continue
            lo, hi = x[idx].min(axis=0), x[idx].max(axis=0)
            varying = np.flatnonzero(hi > lo)
            if len(varying) == 0:
                continue
            q = int(rng.choice(varying))
            p = float(rng.uniform(lo[q], hi[q]))
            feat[node], split[node] = q, p
            left = x[idx, q] < p
            stack.append((2 * node, idx[left], level + 1))
            stack.append((2 * node + 1, idx[~left], level + 1))
        return pd.DataFrame({"tree": tree, "node": np.arange(slots), "feat": feat, "split": split, "size": size})

    forest = train.groupBy("tree").applyInPandas(
        grow, "tree int, node long, feat long, split double, size long").toPandas()
    feat = np.full((trees, slots), -1, dtype=np.int64)
    split = np.zeros((trees, slots))
    size = np.zeros((trees, slots))
    for t, g in forest.groupby("tree"):
        feat[t, g["node"].to_numpy()] = g["feat"].to_numpy()
        split[t, g["node"].to_numpy()] = g["split"].to_numpy()
        size[t, g["node"].to_numpy()] = g["size"].to_numpy()
    model = spark.sparkContext.broadcast((feat, split, size))
    norm = float(average_path(min(sample_size, max(n, 2))))
    out_cols = [*key, *features]

    def score(batches):
        feat_b, split_b, size_b = model.value
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=float)
            total = np.zeros(len(pdf))
            rows = np.arange(len(pdf))
            for t in range(feat_b.shape[0]):
                node = np.ones(len(pdf), dtype=np.int64)
                level = np.zeros(len(pdf))
                active = feat_b[t, node] >= 0
                while active.any():
                    q = feat_b[t, node]
                    go_right = x[rows, np.maximum(q, 0)] >= split_b[t, node]
                    node = np.where(active, 2 * node + go_right, node)
                    level = level + active
                    active = feat_b[t, node] >= 0
                total += level + average_path(size_b[t, node])
            s = np.power(2.0, -(total / feat_b.shape[0]) / norm) if norm > 0 else np.zeros(len(pdf))
            yield pdf.assign(score=s, is_outlier=s >= threshold)

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in complete.schema.fields]
                       + ["score double", "is_outlier boolean"])
    scored = complete.mapInPandas(score, schema).select(*out_cols, "score", "is_outlier")
    missing = base.where(" OR ".join(f"`{f}` IS NULL" for f in features)).select(
        *key, *[F.col(f).cast("double").alias(f) for f in features],
        F.lit(None).cast("double").alias("score"), F.lit(None).cast("boolean").alias("is_outlier"))
    return scored.unionByName(missing)

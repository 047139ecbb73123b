"""A Merkle manifest of a dataset: one root digest for all rows, and a short proof for each.

Every row is a leaf.  The leaves of a group (say, a language) are put in
order, and every eight neighbours are hashed into a node, those again into a
node above, until one is left: the group's subroot.  The subroots, in order
of their groups, are hashed into the root in the same way.

The levels are stored as node rows that name their parent and hold the
digests of their siblings.  To check rows, a recursive query climbs from the
leaves to the root, appends the siblings it meets and folds the row's digest
with them.  Leaves of one run of eight have the same path, so they climb in
one row, each with a folded digest of its own.  Near the root all paths meet
in a few nodes, which would make a few join keys hot.  Therefore such a node
is stored once for each lane of 65,536 leaves below it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualitas.llm.columns import numbered
from qualitas.session import cut_lineage

ARITY = 8
# Runs of eight leaves that share a copy of the nodes above them.
LANE_RUNS = 8192
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

_CLIMB_SQL = """
WITH RECURSIVE climb (tree, lane, run, top, level, idx, folded, proof) AS (
  SELECT tree, lane, run, top, 1, run, folded, X'' FROM {starts}
  UNION ALL
  SELECT c.tree, c.lane, c.run, c.top, c.level + 1, n.parent,
         transform(c.folded, h -> unhex(sha2(lower(hex(concat(n.before, h, n.after))), 256))),
         concat(c.proof, n.before, n.after)
  FROM climb c JOIN {nodes} n ON c.tree = n.tree AND c.lane = n.lane AND c.level = n.level AND c.idx = n.idx
)
SELECT tree, run, folded, proof FROM climb WHERE level = top
"""


@dataclass(frozen=True)
class Manifest:
    """``nodes`` (all but the leaves), one row per group in ``groups``, and the ``root`` (one row, or none)."""

    nodes: DataFrame
    groups: DataFrame
    root: DataFrame


def field_text(value: Column) -> Column:
    """One field as it enters a digest: ``-`` for null, else its UTF-8 bytes, a colon and the value."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*fields: Column) -> Column:
    """SHA-256 (lower-case hex) of the fields in order."""
    return F.sha2(F.concat(*[field_text(f) for f in fields]), 256)


def _hash(digests: Column) -> Column:
    """SHA-256 of digests that are given as bytes, one after the other, but enter as hex text."""
    return F.unhex(F.sha2(F.lower(F.hex(digests)), 256))


def _joined(digests: Column) -> Column:
    return F.aggregate(digests, F.lit(b""), lambda all_, d: F.concat(all_, d))


def _others(digests: Column, i: Column) -> tuple[Column, Column]:
    """The digests before and after position ``i`` (from 0)."""
    return _joined(F.slice(digests, 1, i)), _joined(F.slice(digests, i + 2, F.size(digests)))


def place_leaves(rows: DataFrame, group: str = "lang", order: str = "doc_id") -> DataFrame:
    """``rows`` with ``tree`` (a text for the group, null first) and ``position``, gapless from 0 in each group.

    ``leaf`` holds each row's digest (hex).  Rows equal in ``order`` are
    ordered by it, null ids come first.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    return numbered(rows.withColumn("tree", tree), ["tree"], [order, "leaf"], "position")


def _runs(places: DataFrame, *values: str) -> DataFrame:
    """Every eight neighbouring leaves in one row, in order."""
    fields = F.struct("position", *values)
    return (places.groupBy("tree", F.floor(F.col("position") / ARITY).alias("run"))
            .agg(F.sort_array(F.collect_list(fields)).alias("leaves")))


def _levels(nodes: DataFrame, most: int) -> tuple[list[DataFrame], DataFrame]:
    """Hash the nodes of each tree up to a single one.

    Returns the rows of all levels but the last, each with its siblings and
    parent, and the last nodes.
    """
    done, tops, level = [], [], 1
    while most > 1:
        tops.append(nodes.where("nodes = 1").withColumn("height", F.lit(level)))
        families = cut_lineage(nodes.where("nodes > 1").groupBy("tree", F.floor(F.col("idx") / ARITY).alias("parent"), "nodes")
                               .agg(F.sort_array(F.collect_list(F.struct("idx", "hash"))).alias("family")))
        before, after = _others(F.col("family.hash"), F.col("at"))
        done.append(families.select("tree", "parent", "family", F.posexplode("family").alias("at", "node")).select(
            "tree", F.lit(level).alias("level"), F.col("node.idx").alias("idx"), "parent",
            before.alias("before"), after.alias("after")))
        nodes = families.select("tree", F.col("parent").alias("idx"), _hash(_joined(F.col("family.hash"))).alias("hash"),
                                F.ceil(F.col("nodes") / ARITY).alias("nodes"))
        most, level = -(-most // ARITY), level + 1
    tops.append(nodes.withColumn("height", F.lit(level)))
    return done, cut_lineage(reduce(DataFrame.unionByName, tops))


def build_manifest(places: DataFrame) -> Manifest:
    """Hash the leaves that ``place_leaves`` ordered up to one root.

    A lone leaf is its group's subroot itself, and a lone subroot the root.
    Without rows there is no root.
    """
    runs = _runs(places, "leaf")
    sizes = places.groupBy("tree").agg(F.count("position").alias("leaves"))
    sizes = cut_lineage(sizes.withColumn("runs", F.ceil(F.col("leaves") / ARITY)))
    digests = F.transform("leaves", lambda leaf: F.unhex(leaf["leaf"]))
    first = runs.withColumn("digests", digests).join(sizes.select("tree", F.col("runs").alias("nodes"), F.col("leaves").alias("_all")), "tree")
    bottom = first.select("tree", F.col("run").alias("idx"), "nodes", F.when(F.col("_all") == 1, F.col("digests")[0])
                          .otherwise(_hash(_joined(F.col("digests")))).alias("hash"))
    links, tops = _levels(cut_lineage(bottom), sizes.agg(F.max("runs")).first()[0] or 0)

    # The subroots are the leaves of one more tree.
    count = sizes.count()
    ranked = cut_lineage(numbered(tops.select("tree", "hash", "height").withColumn("_one", F.lit(0)), ["_one"], ["tree"], "rank"))
    above, root = _levels(ranked.select(F.lit("").alias("tree"), F.col("rank").alias("idx"), "hash", F.lit(count).alias("nodes")), count)
    groups = ranked.select("tree", "rank", F.col("hash").alias("subroot"), "height",
                           (F.col("height") + len(above)).alias("top")).join(sizes, "tree")

    # A node near the root is copied for every lane that leads to it.
    lanes = groups.withColumn("lane", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("runs") - 1) / LANE_RUNS))))
    copies = []
    for i, rows in enumerate(links):
        width = ARITY ** i
        if width <= LANE_RUNS:
            copies.append(rows.withColumn("lane", F.floor(F.col("idx") * width / LANE_RUNS)))
        else:
            at = lanes.select("tree", "lane", F.floor(F.col("lane") * LANE_RUNS / width).alias("idx"))
            copies.append(rows.join(at, ["tree", "idx"]))
    for i, rows in enumerate(above):
        at = lanes.select("tree", "lane", F.floor(F.col("rank") / ARITY ** i).alias("_at"), (F.col("height") + i).alias("level"))
        joined = rows.drop("tree", "level").join(at, F.col("idx") == F.col("_at"))
        # Inside its own tree, a subroot is the only node of its level.
        copies.append(joined.withColumn("idx", F.lit(0).cast("long") if i == 0 else F.col("idx")))
    columns = ["tree", "lane", "level", "idx", "parent", "before", "after"]
    empty = places.sparkSession.createDataFrame(
        [], "tree string, lane long, level int, idx long, parent long, before binary, after binary")
    nodes = reduce(DataFrame.unionByName, [c.select(columns) for c in copies], empty)
    return Manifest(cut_lineage(nodes), cut_lineage(groups), root.select(F.col("hash").alias("root")))


def check_leaves(manifest: Manifest, places: DataFrame, found: str = "found") -> DataFrame:
    """Climb from every leaf to the root with the digest ``found`` in its place.

    Returns ``tree``, ``position``, ``subroot``, ``root``, ``proof_sha256``
    (digest of the siblings from the leaf up), ``folded_root`` and
    ``verified``.  ``places`` must hold whole runs of eight, as stored.  A
    null ``found`` (a lost row) fails.
    """
    spark = places.sparkSession
    groups = manifest.groups.select("tree", "top", "subroot", F.col("leaves").alias("_all"))
    runs = cut_lineage(_runs(places.withColumn("_found", F.coalesce(found, F.lit(""))), "leaf", "_found"))
    digests = F.col("digests")

    def fold(leaf: Column, i: Column) -> Column:
        before, after = _others(digests, i)
        return F.when(F.col("_all") == 1, F.unhex(leaf["_found"])).otherwise(_hash(F.concat(before, F.unhex(leaf["_found"]), after)))

    starts = (runs.withColumn("digests", F.transform("leaves", lambda leaf: F.unhex(leaf["leaf"]))).join(groups, "tree")
              .select("tree", F.floor(F.col("run") / LANE_RUNS).alias("lane"), "run", "top", F.transform("leaves", fold).alias("folded")))
    # Spark stops recursive queries at a million rows unless told otherwise; the climb ends at the root.
    limit = spark.conf.get(_ROW_LIMIT)
    spark.conf.set(_ROW_LIMIT, "-1")
    try:
        climbed = cut_lineage(spark.sql(_CLIMB_SQL, starts=cut_lineage(starts), nodes=manifest.nodes))
    finally:
        spark.conf.set(_ROW_LIMIT, limit)
    leaves = (runs.join(climbed, ["tree", "run"]).withColumn("digests", F.transform("leaves", lambda leaf: F.unhex(leaf["leaf"])))
              .select("tree", "digests", "proof", "folded", F.posexplode("leaves").alias("at", "place")))
    before, after = _others(digests, F.col("at"))
    return (leaves.join(groups.select("tree", "subroot"), "tree").crossJoin(F.broadcast(manifest.root)).select(
        "tree", F.col("place.position").alias("position"), F.lower(F.hex("subroot")).alias("subroot"),
        F.lower(F.hex("root")).alias("root"),
        F.sha2(F.lower(F.hex(F.concat(before, after, F.col("proof")))), 256).alias("proof_sha256"),
        F.lower(F.hex(F.col("folded")[F.col("at")])).alias("folded_root"),
        (F.col("folded")[F.col("at")] == F.col("root")).alias("verified")))

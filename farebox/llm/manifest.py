"""A Merkle manifest of a table: one digest that vouches for every row.

A row's digest is a leaf.  Within a group of rows (here a language) each run of eight
nodes is hashed into one node, again and again, until a single subroot is left; the
subroots are hashed in the same way into the root.  Every node is kept as a record
from its digest to those of its children, so the proof of a row is found by descent:
from the root, the digits of the row's number in base eight say which child to open,
and the children not opened are what the proof needs.

Requests that still share their digits descend as one, so a level costs as much as it
has nodes, and the root is opened once, not once for each row.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.jobs_support import stored
from farebox.llm.ordering import numbered

FANOUT = 8


def sha256(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts in a row."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*columns: Column) -> Column:
    """Digest of a row's values: ``-`` for NULL, else the value's length in bytes, ``:`` and the value.

    The lengths keep apart rows whose values only join to the same text.
    """
    def written(c: Column) -> Column:
        text = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return sha256(*map(written, columns))


@dataclass(frozen=True)
class Manifest:
    """A stored manifest: its root, its leaves in order, and its records by level.

    ``levels[0]`` holds the nodes right above the leaves; ``top`` has the levels
    above the subroots.  ``subroots`` has tree, digest and height, the number of
    levels below.  The root of an empty table is None.
    """

    root: str | None
    leaves: DataFrame
    levels: list[DataFrame]
    subroots: DataFrame
    top: list[DataFrame]


def levels_above(nodes: DataFrame, label: str) -> list[DataFrame]:
    """Hash runs of nodes into parents until each tree has one node; each level is stored."""
    levels: list[DataFrame] = []
    most = nodes.agg(F.max("places")).first()[0] or 0
    while most > 1:
        in_order = F.array_sort(F.collect_list(F.struct("place", "digest")))
        runs = nodes.where("places > 1").groupBy(
            "tree", F.expr(f"place div {FANOUT}").alias("place"), F.expr(f"(places + {FANOUT - 1}) div {FANOUT}").alias("places")
        ).agg(F.transform(in_order, lambda c: c["digest"]).alias("children"))
        nodes = stored(runs.withColumn("digest", sha256(F.array_join("children", ""))), f"{label}-{len(levels)}")
        levels.append(nodes)
        most = -(-most // FANOUT)
    return levels


def build_manifest(rows: DataFrame, group: str, order: str, leaf: str) -> Manifest:
    """Build the manifest of ``rows``, whose column ``leaf`` holds their digests.

    Each value of ``group`` (NULL is one, and comes first) has a tree, with its rows
    by ascending ``order``; NULL comes first, and equal values go by digest.  Repeated
    rows count each time.  ``leaves`` keeps all columns of ``rows``.
    """
    # A mark before each value keeps NULL apart from an empty one and sorts it first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = numbered(rows.withColumn("tree", tree), "tree", [order, leaf], "manifest-leaves")
    nodes = leaves.select("tree", "place", "places", F.col(leaf).alias("digest"))
    levels = levels_above(nodes, "manifest")
    ends = [df.where("places = 1").select("tree", "digest", F.lit(height).alias("height")) for height, df in enumerate([nodes, *levels])]
    subroots = stored(reduce(DataFrame.union, ends), "manifest-subroots")
    # One row for each group's subroot.
    every = Window.partitionBy(F.lit(0))
    lined_up = subroots.select(F.lit("").alias("tree"), (F.row_number().over(every.orderBy("tree")) - 1).alias("place"), F.count("*").over(every).alias("places"), "digest")
    top = levels_above(lined_up, "manifest-top")
    root = (top[-1] if top else subroots).first()
    return Manifest(root and root["digest"], leaves, levels, subroots, top)


def aside(children: str | Column, chosen: Column) -> Column:
    """The children not chosen: those before and those after, each joined."""
    children = F.col(children) if isinstance(children, str) else children
    return F.struct(
        F.array_join(F.slice(children, F.lit(1), chosen), "").alias("before"),
        F.array_join(F.slice(children, chosen + 2, F.lit(FANOUT)), "").alias("after"),
    )


def opened(requests: DataFrame, level: DataFrame) -> DataFrame:
    """Look up the children of the nodes that requests have reached."""
    records = level.select("digest", "children").dropDuplicates(["digest"])
    return requests.join(records, "digest")


def descended(found: DataFrame) -> DataFrame:
    """Follow every child of opened nodes, adding its siblings to the path from the root."""
    each = found.select("*", F.posexplode("children").alias("digit", "child"))
    path = F.concat("path", F.array(aside("children", F.col("digit"))))
    return each.select("tree", F.col("child").alias("digest"), (F.col("place") * FANOUT + F.col("digit")).alias("place"), path.alias("path"), "subroot")


def proofs(manifest: Manifest) -> DataFrame:
    """Each leaf's columns with its ``subroot`` and ``proof``, the siblings from the leaf to the root.

    ``proof`` has a struct for each level: the digests ``before`` and ``after`` the
    node on the way, joined.
    """
    start = manifest.top[-1] if manifest.top else manifest.subroots
    requests = start.select(F.lit("").alias("tree"), "digest", F.lit(0).cast("long").alias("place"), F.array().cast("array<struct<before:string,after:string>>").alias("path"), F.lit(None).cast("string").alias("subroot"))
    for level in reversed(manifest.top):
        requests = descended(opened(requests, level))
    at_subroots = stored(
        requests.select("digest", "path").join(manifest.subroots, "digest").select("tree", "digest", F.lit(0).cast("long").alias("place"), "path", F.col("digest").alias("subroot"), "height"),
        "manifest-subroot-paths",
    )
    starts = lambda height: at_subroots.where(F.col("height") == height).drop("height")
    last = starts(0).withColumn("children", F.array("digest"))
    requests = None
    for height in range(len(manifest.levels), 0, -1):
        requests = requests.union(starts(height)) if requests else starts(height)
        found = opened(requests, manifest.levels[height - 1])
        if height > 1:
            requests = descended(found)
        else:
            last = last.unionByName(found)
    parents = last.select(F.col("tree").alias("in_tree"), F.col("place").alias("run"), "path", "subroot", "children")
    leaves = manifest.leaves
    joined = leaves.join(parents, (leaves["tree"] == parents["in_tree"]) & (F.expr(f"place div {FANOUT}") == parents["run"]))
    digit = (F.col("place") % FANOUT).cast("int")
    # A tree of one leaf has no siblings below its subroot.
    whole = F.when(F.col("places") > 1, F.concat("path", F.array(aside("children", digit)))).otherwise(F.col("path"))
    kept = [c for c in leaves.columns if c not in ("tree", "place", "places")]
    return joined.select(*kept, "subroot", F.reverse(whole).alias("proof"))


def siblings_digest(proof: str) -> Column:
    """Digest of a proof's siblings, level by level from the leaf, left to right."""
    return sha256(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""))


def folded(leaf: str, proof: str) -> Column:
    """The root that a leaf and its proof lead to; it equals the manifest's unless something changed."""
    return F.aggregate(proof, F.col(leaf), lambda digest, s: sha256(s["before"], digest, s["after"]))

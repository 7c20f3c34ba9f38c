"""Connected identity clusters over token, proxy and member links.

Components are found by alternating two star contractions.  Each node looks up
the least node it is linked with and re-links its other neighbours to it, first
the greater ones, then the lesser ones, until every component is a star around
its least node.  Chains shrink by a factor each time, so the number of rounds
follows the logarithm of the longest chain.  A round is two grouped minimums
(combined map-side) joined back to the links; a node with millions of links is
never gathered in one task.  Links are checkpointed to the shared checkpoint
folder each round, and only whether another one is needed reaches the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.operators.identity import MAP_TOKEN_COLUMN, TOKEN_TYPES, digest
from adtrail.session import require_checkpoint_dir


def identity_links(silver_maps: dict[str, DataFrame], silver_member_proxy: DataFrame) -> DataFrame:
    """Undirected links as (src, dst) node keys, ``kind:value``; NULL ends dropped."""
    def key(kind: str, col: str):
        return F.concat(F.lit(f"{kind}:"), F.col(col))

    parts = [silver_maps[t].where(F.col(MAP_TOKEN_COLUMN[t]).isNotNull()
                                  & F.col("proxy_token").isNotNull())
             .select(key(t, MAP_TOKEN_COLUMN[t]).alias("src"), key("proxy", "proxy_token").alias("dst"))
             for t in TOKEN_TYPES]
    parts.append(silver_member_proxy.where(F.col("proxy_token").isNotNull()
                                           & F.col("member_token").isNotNull())
                 .select(key("proxy", "proxy_token").alias("src"),
                         key("member", "member_token").alias("dst")))
    return reduce(DataFrame.unionByName, parts).distinct()


def _lowest(pairs: DataFrame) -> DataFrame:
    """Each pair (src, dst) with ``low``: the least node among src and all that src is paired with."""
    lowest = pairs.groupBy("src").agg(F.min("dst").alias("_low"))
    return pairs.join(lowest, "src").select("src", "dst", F.least("src", "_low").alias("low"))


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node either is a centre or points to one centre only."""
    ends = F.explode(F.array(F.struct(F.col("src").alias("node"), F.col("dst").alias("centre")),
                             F.struct(F.col("dst").alias("node"), F.col("dst").alias("centre"))))
    return edges.select(ends.alias("_e")).select("_e.*").groupBy("node").agg(
        F.min("centre").alias("_low"), F.max("centre").alias("_high")).where("_low <> _high").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node_key, component_key): the least node key reachable from each node.

    ``links`` has the columns src and dst of one orderable type; rows with a
    NULL end are ignored, and a node linked only with itself is its own
    component.  Runs until only stars are left; a chain of n links takes a number
    of rounds that grows with the logarithm of n.
    """
    require_checkpoint_dir(links.sparkSession)
    links = links.select("src", "dst").where("src IS NOT NULL AND dst IS NOT NULL") \
        .distinct().checkpoint()
    nodes = links.select(F.col("src").alias("node_key")).unionByName(
        links.select(F.col("dst").alias("node_key"))).distinct()
    edges = links.where("src <> dst").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    while not _all_stars(edges):
        # Every node hands its greater neighbours to the least node it knows ...
        both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        edges = _lowest(both).where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        # ... then hands it its lesser neighbours, and itself.
        edges = _lowest(edges).select(F.explode(F.array(
            F.struct(F.col("dst").alias("src"), F.col("low").alias("dst")),
            F.struct("src", F.col("low").alias("dst")))).alias("_e")) \
            .select("_e.*").where("src <> dst").distinct().checkpoint()
    return nodes.join(edges.withColumnRenamed("src", "node_key"), "node_key", "left").select(
        "node_key", F.coalesce("dst", "node_key").alias("component_key"))


def identity_components(silver_maps: dict[str, DataFrame],
                        silver_member_proxy: DataFrame) -> DataFrame:
    """Each linked node with its cluster's least node key and the cluster size.

    Links travel in every round, so clusters are found over 16-byte digests of the nodes.
    """
    require_checkpoint_dir(silver_member_proxy.sparkSession)
    links = identity_links(silver_maps, silver_member_proxy).checkpoint()
    labels = connected_components(links.select(digest(F.col("src")).alias("src"), digest(F.col("dst")).alias("dst")))
    nodes = links.select(F.explode(F.array("src", "dst")).alias("name")).distinct().withColumn("node_key", digest(F.col("name")))
    named = nodes.join(labels, "node_key").select("name", "component_key")
    clusters = named.groupBy("component_key").agg(F.min("name").alias("least"), F.count(F.lit(1)).alias("component_size"))
    return named.join(clusters, "component_key").select(
        F.col("name").alias("node_key"), F.col("least").alias("component_key"), F.col("component_size").cast("long"))

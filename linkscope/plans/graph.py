"""Graph jobs over the link graph of the snapshot's ok pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import seed_items
from ..operators import graph as G
from ..operators.links import link_edges
from ..operators.pages import page_links
from ..operators.seeds import choose_seeds as most_reaching
from ..session import materialised, scratch_dir
from ..sources import snapshot as S
from ..sources.tables import crawl_requests, web_fetches


def _page_links(spark: SparkSession, folder: str) -> DataFrame:
    return page_links(S.ok_pages(web_fetches(spark, folder)))


def _graph(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    links = materialised(_page_links(spark, folder))
    return link_edges(links), links.select("url")


def link_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of every page and link target, 20 rounds, damping 0.85."""
    edges, pages = _graph(spark, folder)
    return G.pagerank(edges, pages, iterations=20, damping=0.85)


def link_components(spark: SparkSession, folder: str) -> DataFrame:
    """Weakly connected component (smallest member url) of every node."""
    edges, pages = _graph(spark, folder)
    return G.connected_components(edges, pages)


def seed_hop_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Link steps from the nearest seed of any crawl request, no depth limit."""
    seeds = crawl_requests(spark, folder).select(F.explode(seed_items("urls")).alias("url"))
    edges, _ = _graph(spark, folder)
    return G.hop_distances(seeds, edges, scratch_dir(spark, "hop-distance"))


def reciprocal_links(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of nodes that link to each other."""
    return G.reciprocal_links(link_edges(_page_links(spark, folder)))


def orphan_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Ok pages that no other ok page links to."""
    return G.orphan_pages(_page_links(spark, folder))


def choose_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """Ten seeds from which a crawl of depth 3 reaches the most pages, each chosen after those before it."""
    return most_reaching(materialised(_page_links(spark, folder)))

"""Exact self-join of documents on the Jaccard similarity of their word shingles.

This is a distributed implementation of the grouped prefix join of Bouros, Ge and Mamoulis (2012):

1. Sort each shingle set by ascending frequency (:mod:`prefixes`) and deduplicate identical sets.
2. Put documents with the same prefix and size in a *group*, and build the prefix index over groups only.
3. Assign each prefix shingle an *anchor*, the smallest ID of any document that has it. The groups whose shingles map
   to an anchor form its *neighbourhood*, so any two groups with a common prefix shingle share a neighbourhood.
4. Split neighbourhoods into bounded *tiles*. Each task takes two tiles, filters their group pairs, expands the
   remaining candidates to member pairs and verifies those (:mod:`tile_join`).

In a large neighbourhood, every member is first compared with the anchor, which acts as a *pivot*. Members close
enough to the pivot that any two are guaranteed to match form a *clique* and skip pairwise comparison, so the cost of
a large cluster of near-duplicates is linear in its size. All other pairs in the neighbourhood are verified per tile.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.cluster import checkpoint, get_shuffle_partitions
from featureworks.llm.components import connected_components
from featureworks.llm.documents import deduplicate_by_id
from featureworks.llm.prefixes import build_prefixes
from featureworks.llm.tile_join import LINKS_SCHEMA, is_similar, join_tile_pair
from featureworks.operators.joins import lookup_join, materialize_with_size

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.75
LARGE_NEIGHBOURHOOD_SIZE = 64
MEMBERS_PER_TILE = 1024
SHINGLES_PER_TILE = 1 << 20


def jaccard_join(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    count_links: bool = True,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` per document.

    Text is tokenized on ASCII whitespace, with A to Z lower-cased. A document's shingle set holds its distinct n-grams
    of ``shingle_words`` words, compared by 64-bit hash; a shorter text is a single shingle. Two documents are linked
    if their Jaccard similarity is at least ``threshold``. ``component_id`` is the smallest ``doc_id`` in the connected
    component, and ``n_links`` is the number of directly linked documents. If ``count_links`` is false, that column is
    omitted and pairs already known to be connected through a third document are not verified.

    A null or blank text has an empty set and no links. Rows are deduplicated by ``doc_id``, keeping the greatest
    text. Rows with a null ``doc_id`` are dropped because links cannot reference them. Other columns are ignored, and
    empty input returns an empty result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and a shingle needs at least one word."
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    valid_docs = docs.select(F.col("doc_id").cast("bigint"), "text").filter(
        F.col("doc_id").isNotNull()
    )
    prefixes = build_prefixes(
        deduplicate_by_id(valid_docs), shingle_words, exact_threshold
    )

    sets = checkpoint(_deduplicate_sets(prefixes.candidates))
    members = checkpoint(_with_pivot_cliques(sets, exact_threshold, count_links))
    tile_pairs = _assign_tile_pairs(members).repartition(
        get_shuffle_partitions(docs.sparkSession), "anchor", "low", "high"
    )
    tile_links = tile_pairs.groupBy("anchor", "low", "high").applyInArrow(
        lambda tiles: join_tile_pair(tiles, exact_threshold), LINKS_SCHEMA
    )
    # A member is emitted once per tile pair. Aggregate before checkpointing to avoid writing many small files.
    partial_links = tile_links.unionByName(_build_clique_links(members))
    links = checkpoint(
        partial_links.groupBy("doc_id", "root").agg(F.sum("n_links").alias("n_links"))
    )

    components = lookup_join(
        prefixes.candidates.select("doc_id", "set_key"),
        materialize_with_size(_compute_components(sets, links)),
        ["set_key"],
    )
    result = prefixes.sizes.join(components, "doc_id", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.zeroifnull("n_links").alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each :func:`jaccard_join` component, with all its columns.

    At most one row is kept per ``doc_id``. Rows with a null ``doc_id`` and texts with no words are all kept.
    """
    components = jaccard_join(docs, threshold, shingle_words, count_links=False)
    duplicate_ids = components.filter(F.col("component_id") != F.col("doc_id")).select(
        F.col("doc_id").alias("dropped_id")
    )
    docs = deduplicate_by_id(docs)
    duplicate_ids = materialize_with_size(duplicate_ids).for_join()
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["dropped_id"], "left_anti"
    )


def _deduplicate_sets(candidates: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, with its smallest ``doc_id`` and its number of ``copies``."""
    first_values = [
        F.first(name).alias(name)
        for name in ("size", "shared", "n_prefix", "group_key")
    ]
    return candidates.groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), *first_values
    )


def _find_group_anchors(sets: DataFrame) -> DataFrame:
    """Return the neighbourhood ``anchors`` of each group that shares a prefix shingle or has multiple members."""
    prefix = F.slice("shared", 1, F.col("n_prefix").cast("int"))
    groups = sets.select("group_key", "doc_id", prefix.alias("prefix")).groupBy(
        "group_key"
    )
    groups = groups.agg(F.min("doc_id"), F.count("*"), F.first("prefix"))
    groups = groups.toDF("group_key", "leader", "n_sets", "prefix")
    prefix_index = checkpoint(groups).select(
        "group_key", "leader", "n_sets", F.explode("prefix").alias("shingle")
    )
    anchors = prefix_index.groupBy("shingle").agg(
        F.min("leader").alias("anchor"), F.sum("n_sets").alias("n_sets")
    )
    anchored_index = lookup_join(
        prefix_index,
        materialize_with_size(anchors.filter("n_sets > 1").drop("n_sets")),
        ["shingle"],
    )
    return (
        anchored_index.filter(F.col("anchor").isNotNull())
        .groupBy("group_key", "n_sets")
        .agg(F.sort_array(F.collect_set("anchor")).alias("anchors"))
        .withColumn("pivot", F.col("anchors")[0])
    )


def _with_pivot_cliques(
    sets: DataFrame, threshold: Fraction, count_links: bool
) -> DataFrame:
    """Return the sets that have neighbours, with their ``anchors``, ``pivot`` and clique flag (``in_circle``)."""
    group_anchors = materialize_with_size(_find_group_anchors(sets))
    hot_pivots = (
        group_anchors.frame.groupBy("pivot")
        .agg(F.sum("n_sets").alias("n_sets"))
        .filter(F.col("n_sets") > LARGE_NEIGHBOURHOOD_SIZE)
    )
    pivots = sets.select("doc_id", "size", "shared").toDF(
        "pivot", "pivot_size", "pivot_shared"
    )
    pivots = materialize_with_size(pivots.join(hot_pivots, "pivot", "left_semi"))
    members = lookup_join(sets, group_anchors, ["group_key"]).filter(
        F.col("pivot").isNotNull()
    )
    members = lookup_join(members, pivots, ["pivot"])

    overlap = F.array_size(F.array_intersect("shared", "pivot_shared")).cast("bigint")
    if count_links:
        # By inclusion-exclusion, two sets overlap by at least the sum of their pivot overlaps minus the pivot's length.
        in_clique = is_similar(
            2 * overlap - F.array_size("pivot_shared"), 2 * F.col("size"), threshold
        )
    else:
        in_clique = is_similar(overlap, F.col("size") + F.col("pivot_size"), threshold)
    members = members.withColumn("in_circle", F.coalesce(in_clique, F.lit(False)))
    return members.drop("set_key", "n_sets", "pivot_size", "pivot_shared")


def _assign_tile_pairs(members: DataFrame) -> DataFrame:
    """Replicate each member to every tile pair (``low``, ``high``) in which it needs to be compared.

    The largest clique of a neighbourhood fills the first (inner) tiles, which are never paired with each other.
    """
    members = members.withColumn("anchor", F.explode("anchors"))
    clique_id = F.when(F.col("in_circle"), F.col("pivot"))
    load = F.greatest(
        F.array_size("shared"), F.lit(SHINGLES_PER_TILE // MEMBERS_PER_TILE)
    )
    clique_loads = members.groupBy("anchor", clique_id.alias("circle")).agg(
        F.sum(load).alias("load")
    )
    largest_clique = F.max(
        F.when(F.col("circle").isNotNull(), F.struct("load", "circle"))
    )
    inner_load = F.zeroifnull(largest_clique["load"])
    tile_layouts = clique_loads.groupBy("anchor").agg(
        largest_clique["circle"].alias("inner_circle"),
        F.ceil(inner_load / SHINGLES_PER_TILE).alias("n_inner"),
        F.ceil((F.sum("load") - inner_load) / SHINGLES_PER_TILE).alias("n_outer"),
    )
    members = lookup_join(
        members, materialize_with_size(tile_layouts), ["anchor"]
    ).filter("n_outer > 0")

    n_inner = F.col("n_inner")
    n_outer = F.col("n_outer")
    doc_hash = F.xxhash64("doc_id")
    is_inner = clique_id == F.col("inner_circle")
    tile = F.when(is_inner, F.pmod(doc_hash, n_inner)).otherwise(
        n_inner + F.pmod(doc_hash, n_outer)
    )
    partner_tiles = F.sequence(
        F.when(is_inner, n_inner).otherwise(0), n_inner + n_outer - 1
    )
    tile_pairs = members.withColumn("tile", tile).withColumn(
        "partner", F.explode(partner_tiles)
    )
    tile_pairs = tile_pairs.withColumns(
        {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
    )
    return tile_pairs.drop("inner_circle", "n_inner", "n_outer", "partner")


def _build_clique_links(members: DataFrame) -> DataFrame:
    """Return the links within each clique, in the same schema as the tile join output."""
    clique_members = members.filter("in_circle").select("doc_id", "copies", "pivot")
    clique_totals = clique_members.groupBy("pivot").agg(
        F.min("doc_id").alias("root"), F.sum("copies").alias("n_docs")
    )
    n_links = (F.col("n_docs") - F.col("copies")).alias("n_links")
    return lookup_join(
        clique_members, materialize_with_size(clique_totals), ["pivot"]
    ).select("doc_id", "root", n_links)


def _compute_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``component_id`` and ``n_links`` for each ``set_key``."""
    duplicate_links = sets.select(
        "doc_id", "set_key", (F.col("copies") - 1).alias("n_links")
    )
    components = connected_components(links.select("doc_id", "root")).withColumnRenamed(
        "node", "doc_id"
    )
    combined = duplicate_links.unionByName(links.drop("root"), allowMissingColumns=True)
    combined = combined.unionByName(components, allowMissingColumns=True)
    result = combined.groupBy("doc_id").agg(
        F.max("set_key").alias("set_key"),
        F.coalesce(F.min("component"), "doc_id").alias("component_id"),
        F.sum("n_links").alias("n_links"),
    )
    return result.drop("doc_id")

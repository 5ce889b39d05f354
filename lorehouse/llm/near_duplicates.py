"""Near-duplicate detection using a chosen-path set similarity join (Christiani, Pagh and Sivertsen, 2018).

Documents with identical shingle sets are collapsed into one set. Sets are routed through several
independent trees, where each node selects a few MinHash tokens and branches on their values, so similar
sets stay together. Small nodes become leaves and are compared exhaustively: signatures select the
candidates, which are then verified exactly. Tasks emit only spanning edges, never all pairs.

Branching does not shrink a cluster of near duplicates. Edges are therefore merged into components after
every pass, nodes with a single component are pruned, and large nodes with few members outside their
largest component are finished by blockwise comparison. No node is ever dropped because of its size.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.llm.components import connected_components
from lorehouse.llm.minhash import LEVELS_PER_PASS, ChosenPath
from lorehouse.llm.steps import (
    make_arrow_udf,
    temp_column_name,
    store,
    materialize_and_count,
    make_text_udf,
    with_struct_fields,
)
from lorehouse.llm.words import text_digest
from lorehouse.operators.joins import join_dimension
from lorehouse.operators.merge import deduplicate
from lorehouse.operators.reshape import union_by_name

# Approximate maximum bytes of text per block. Exact comparison runs on tiles of two blocks.
BLOCK_BYTES = 4 * 2**20

# A large node is compared blockwise if the members outside its largest component fit in this many blocks.
# That replicates its rows no more than further branching would.
MAX_MINORITY_BLOCKS = 3

# Many trees find the same small cluster, so leaves up to this size with the same minimum set id are compared as one.
POOLED_LEAF_SIZE = 64


def find_near_duplicate_groups(
    docs: DataFrame, method: ChosenPath = ChosenPath()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    `component_id` is the smallest `doc_id` in the row's connected component, and rows with that id
    are marked `kept`. Matching ignores ASCII case. Texts without words never match. Duplicate rows
    each get the same result. Rows with a null id are matched like any other, but are kept only if
    every id in their component is null.
    """
    groups = _assign_groups(docs, method)
    component_id = F.col("leader.doc_id")
    is_representative = component_id.eqNullSafe(F.col("doc_id"))
    return groups.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, method: ChosenPath = ChosenPath()
) -> DataFrame:
    """Keep exactly one row of each group of near duplicates, with all its columns.

    The row with the smallest `doc_id` is kept, with nulls last and ties broken by a hash of the text.
    Texts without words are all kept, except that rows with the same id and text are always deduplicated.
    """
    key_col = temp_column_name()
    representatives = (
        _assign_groups(docs, method)
        .select(F.struct("leader.doc_id", "leader.key").alias(key_col))
        .distinct()
    )
    keyed_docs = docs.withColumn(
        key_col, F.struct("doc_id", text_digest("text").alias("key"))
    )
    return (
        deduplicate(keyed_docs, [key_col], ["doc_id"])
        .join(representatives, key_col, "left_semi")
        .drop(key_col)
    )


def _assign_groups(docs: DataFrame, method: ChosenPath) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `leader`, the id and text digest of its group's representative."""
    texts = docs.select(
        "doc_id",
        text_digest("text").alias("key"),
        F.octet_length("text").alias("n_bytes"),
        "text",
    )
    sketches = store(_compute_sketches(texts, method, level=0))
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")
    sets = store(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("set_key")
        .agg(
            F.min(
                F.struct(sort_key.alias("leader"), "key", "n_bytes", "signature")
            ).alias("first")
        )
        .select(F.monotonically_increasing_id().alias("set_id"), "set_key", "first.*")
    )
    components = _find_components(
        sets, texts.select("key", "text").dropDuplicates(["key"]), method
    )
    labelled_sets = _with_component(
        sets.select("set_id", "set_key", "leader"), components
    )
    representatives = labelled_sets.groupBy("component").agg(
        F.min("leader").alias("leader")
    )
    set_representatives = join_dimension(
        labelled_sets.drop("leader"), representatives, "component"
    ).select("set_key", "leader")
    return join_dimension(sketches, set_representatives, "set_key").select(
        "doc_id", "n_shingles", F.coalesce("leader", sort_key).alias("leader")
    )


def _find_components(
    sets: DataFrame, texts: DataFrame, method: ChosenPath
) -> DataFrame:
    """Expand the trees a few levels per pass, and return the connected components of the verified edges."""
    roots = F.sequence(F.lit(1), F.lit(method.trees).cast("bigint"))
    active_sets = sets.select("set_id", "signature", roots.alias("nodes"))
    components = sets.select(
        F.col("set_id").alias("node"), F.col("set_id").alias("root")
    ).limit(0)
    for level in range(0, method.max_depth, LEVELS_PER_PASS):
        members = _members_of_mixed_nodes(active_sets, components, method, level)
        leaves, unfinished = _leaves(
            members,
            method.leaf_size,
            last_pass=level + LEVELS_PER_PASS >= method.max_depth,
        )
        candidates = _assign_candidate_tiles(leaves, sets, method)
        if unfinished is None:
            return connected_components(
                components.union(
                    _verify_candidates(_with_texts(candidates, texts), method)
                )
            )

        texts = store(
            _with_texts(
                union_by_name(
                    [
                        candidates,
                        unfinished.join(sets.select("set_id", "key"), "set_id"),
                    ]
                ),
                texts,
            )
        )
        components = connected_components(
            components.union(_verify_candidates(texts, method))
        )
        active_sets = _compute_sketches(
            texts.filter(F.size("nodes") > 0), method, level + LEVELS_PER_PASS
        )
    return components


def _with_texts(assignments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per set in `assignments`, with its text and arrays of its `tiles` and, if present, `nodes`."""
    list_aggs = [
        F.collect_list(name).alias(f"{name}s")
        for name in ("tile", "node")
        if name in assignments.columns
    ]
    return (
        assignments.groupBy("key")
        .agg(F.min("set_id").alias("set_id"), *list_aggs)
        .join(texts.select("key", "text"), "key")
    )


def _compute_sketches(texts: DataFrame, method: ChosenPath, level: int) -> DataFrame:
    return_type = "set_key binary, n_shingles bigint, signature binary"
    sketch_udf = make_text_udf(
        texts.sparkSession, partial(method.sketch, level=level), return_type
    )
    return with_struct_fields(texts, sketch_udf("text")).drop("text")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = join_dimension(rows, components.toDF("set_id", "component"), "set_id")
    return joined.withColumn("component", F.coalesce("component", "set_id"))


def _members_of_mixed_nodes(
    active_sets: DataFrame, components: DataFrame, method: ChosenPath, level: int
) -> DataFrame:
    """Branch, then return the members of new nodes that span multiple components, with each node's `size`."""
    branch_udf = make_arrow_udf(
        active_sets.sparkSession, partial(method.branch, level=level), "array<bigint>"
    )
    branched = _with_component(
        store(
            active_sets.select(
                "set_id", branch_udf("signature", "nodes").alias("nodes")
            )
        ),
        components,
    )
    members = branched.select("set_id", "component", F.explode("nodes").alias("node"))
    is_mixed = F.min("component") < F.max("component")
    nodes = (
        members.groupBy("node")
        .agg(F.count("*").alias("size"), is_mixed.alias("mixed"))
        .filter("mixed")
    )
    return join_dimension(members, nodes.drop("mixed"), "node", how="inner")


def _leaves(
    members: DataFrame, leaf_size: int, last_pass: bool
) -> tuple[DataFrame, DataFrame | None]:
    """Return the leaf members to compare in this pass, and the members of nodes that branch further (or None)."""
    members, n_oversized = materialize_and_count(members, F.col("size") > leaf_size)
    leaves = members.filter(F.col("size") <= leaf_size).select(
        F.col("node").alias("leaf"), "set_id"
    )
    if not n_oversized:
        return leaves, None

    oversized = members.filter(F.col("size") > leaf_size)
    n_minority = F.sum("count") - F.max("count")
    nodes = oversized.groupBy("node", "component").count().groupBy("node")
    nodes = nodes.agg(
        F.max(F.struct("count", "component"))["component"].alias("main"),
        n_minority.alias("strays"),
    )
    should_branch = (F.col("strays") > MAX_MINORITY_BLOCKS * leaf_size) & F.lit(
        not last_pass
    )
    nodes, n_unfinished = materialize_and_count(nodes, should_branch)
    oversized = join_dimension(oversized, nodes, "node").withColumn(
        "is_stray", F.col("component") != F.col("main")
    )
    finished = oversized.filter(~should_branch)
    unfinished = oversized.filter(should_branch)
    leaves = union_by_name(
        [
            leaves,
            _minority_block_leaves(finished, leaf_size),
            _random_block_leaves(unfinished, leaf_size),
        ]
    )
    return leaves, unfinished.select("node", "set_id") if n_unfinished else None


def _block_pairs(group_col: str, block: Column, other_blocks: Column) -> Column:
    """Return an id for each pairing of `block` with one of `other_blocks`. Both sides of a pair get the same id."""
    return F.transform(
        other_blocks,
        lambda other: F.xxhash64(
            group_col, F.least(block, other), F.greatest(block, other)
        ),
    )


def _minority_block_leaves(members: DataFrame, leaf_size: int) -> DataFrame:
    """Build leaves that pair each block outside a node's largest component with every other block of the node."""
    n_minority_blocks = F.ceil(F.col("strays") / leaf_size)
    n_main_blocks = F.ceil((F.col("size") - F.col("strays")) / leaf_size)
    member_hash = F.xxhash64("node", "set_id")
    block = F.when(F.col("is_stray"), F.pmod(member_hash, n_minority_blocks)).otherwise(
        n_minority_blocks + F.pmod(member_hash, n_main_blocks)
    )
    n_target_blocks = n_minority_blocks + F.when(
        F.col("is_stray"), n_main_blocks
    ).otherwise(0)
    other_blocks = F.array_remove(F.sequence(F.lit(0), n_target_blocks - 1), block)
    return members.select(
        F.explode(_block_pairs("node", block, other_blocks)).alias("leaf"), "set_id"
    )


def _random_block_leaves(members: DataFrame, leaf_size: int) -> DataFrame:
    """Assign each set to two random leaves of its largest node. The overlap connects clusters of any size."""
    largest_nodes = members.groupBy("set_id").agg(
        F.max(F.struct("size", "node")).alias("home")
    )
    replicated = largest_nodes.select(
        "set_id", "home.*", F.explode(F.lit([0, 1])).alias("draw")
    )
    block = F.pmod(
        F.xxhash64("node", "draw", "set_id"), F.ceil(F.col("size") / leaf_size)
    )
    return replicated.select(F.xxhash64("node", "draw", block).alias("leaf"), "set_id")


def _assign_candidate_tiles(
    leaves: DataFrame, sets: DataFrame, method: ChosenPath
) -> DataFrame:
    """Select each leaf's candidates by signature, and return one row per candidate and `tile` for exact comparison."""
    compare_udf = make_arrow_udf(
        sets.sparkSession, method.has_likely_partner, "array<boolean>"
    )
    sets_with_leaves = (
        leaves.groupBy("set_id")
        .agg(F.collect_list("leaf").alias("leaves"))
        .join(sets, "set_id")
    )
    member = F.struct("set_id", "key", "n_bytes", "signature")
    candidates = (
        sets_with_leaves.select(
            F.explode("leaves").alias("leaf"), member.alias("member")
        )
        .groupBy("leaf")
        .agg(F.collect_list("member").alias("members"))
        .withColumn("likely", compare_udf("members.signature"))
        .withColumn("members", F.filter("members", lambda _, i: F.col("likely")[i]))
    )
    pool_id = F.when(
        F.size("members") <= POOLED_LEAF_SIZE, F.array_min("members.set_id")
    ).otherwise(F.col("leaf"))
    pools = (
        candidates.withColumn("pool", pool_id)
        .select("pool", F.inline("members"))
        .groupBy("pool")
        .agg(F.collect_set(F.struct("set_id", "key", "n_bytes")).alias("members"))
    )
    n_bytes = F.aggregate(
        "members.n_bytes", F.lit(0.0), lambda total, size: total + size
    )
    n_blocks = F.ceil(
        F.greatest(
            n_bytes / BLOCK_BYTES, F.size("members") / method.leaf_size, F.lit(2)
        )
    )
    pool_members = pools.withColumn("blocks", n_blocks).select(
        "pool", "blocks", F.inline("members")
    )
    block = F.pmod(F.xxhash64("set_id"), "blocks")
    tiles = _block_pairs(
        "pool", block, F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), block)
    )
    return pool_members.select("set_id", "key", F.explode(tiles).alias("tile"))


def _verify_candidates(texts: DataFrame, method: ChosenPath) -> DataFrame:
    """Compare each tile's shingle sets exactly, and return an edge from each set to its component root in that tile."""
    compare_udf = make_arrow_udf(texts.sparkSession, method.link_exactly, "array<int>")
    compared = (
        texts.select(
            F.explode("tiles").alias("tile"), F.struct("set_id", "text").alias("member")
        )
        .groupBy("tile")
        .agg(F.sort_array(F.collect_list("member")).alias("members"))
        .select(
            F.col("members.set_id").alias("ids"),
            compare_udf("members.text").alias("firsts"),
        )
    )
    roots = F.transform("firsts", lambda root_idx: F.get("ids", root_idx))
    return compared.select(F.inline(F.arrays_zip("ids", roots))).toDF("node", "root")

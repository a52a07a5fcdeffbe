"""Near-duplicate detection using MinHash with tensored banding and exact match verification.

1. Identical texts are deduplicated into one node.
2. All hash tables that start with the same half key share a bucket, so a node is shuffled once per
   half key rather than once per table. Nodes with fewer than two shared half keys cannot collide.
3. Each node is verified against the most central nodes it collides with. This connects a cluster
   of near duplicates, however large, with a number of comparisons linear in its size.
4. Buckets that still contain several groups are searched exhaustively in tiles of bounded size, so
   step 3 only affects cost. Sketches prune most pairs, and only the remainder is materialized.

The false negative rate at the threshold is about one in a million; see `BandingConfig.miss_chance`.
Step 4 takes time proportional to bucket size times the number of nodes outside its largest group.
"""

from dataclasses import replace
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    first,
    flatten,
    inline,
    isnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from moundline.llm.components import connected_components
from moundline.llm.kernels import sanitize_text, with_kernel_columns
from moundline.llm.keys import TEXT_KEY, key_rows_by_text, text_key
from moundline.llm.minhash import BandingConfig, Sketches
from moundline.operators.materialize import Materialized, checkpoint_df, materialize
from moundline.operators.skew import (
    GROUP_ROWS_COLUMN,
    FactJoiner,
    attach,
    null_safe_join,
    with_join_hint,
)

DEFAULT_BANDING = BandingConfig()

_SKETCH_SCHEMA = "n_shingles long, half_keys array<long>"
_HUBS_TRIED = 3
_TILE_BYTES = 4 << 20


def find_near_duplicate_groups(
    docs: DataFrame,
    banding: BandingConfig = DEFAULT_BANDING,
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_bytes: int = _TILE_BYTES,
) -> DataFrame:
    """Return the ID, `n_shingles`, `component_id` and `kept` for every input row.

    `component_id` is the smallest ID in the row's connected component, and `kept` is true if that
    is the row's own ID. Texts that are null or have no words never match. Texts are never
    truncated. Each row is evaluated on its own text, so duplicate rows produce duplicate results.
    Null IDs sort last, and other columns are ignored.
    """
    rows, texts = _group_duplicates(docs, banding, id_col, text_col, tile_bytes)
    groups = materialize(
        texts.select(TEXT_KEY, col("leader.id").alias("leader"), GROUP_ROWS_COLUMN)
    )
    component_id = when(col("n_shingles") > 0, col("leader")).otherwise(col("id"))
    return attach(rows, groups, [TEXT_KEY]).select(
        col("id").alias(id_col),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    banding: BandingConfig = DEFAULT_BANDING,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest ID in each near-duplicate group, unchanged.

    Ties between texts are broken by text key, and duplicate rows are reduced to one. Rows without
    words belong to no group and are all retained.
    """
    rows, texts = _group_duplicates(docs, banding, id_col, text_col, _TILE_BYTES)
    duplicate_ids = (
        rows.groupBy(TEXT_KEY, col("id").alias("first_id")).count().filter("count > 1")
    )
    flags = null_safe_join(
        texts,
        with_join_hint(materialize(duplicate_ids)),
        [TEXT_KEY, "first_id"],
        "left",
    ).select(
        TEXT_KEY,
        (col("n_shingles") == 0).alias("wordless"),
        (col(f"leader.{TEXT_KEY}") == col(TEXT_KEY)).alias("leads"),
        "first_id",
        col("count").isNotNull().alias("tied"),
        GROUP_ROWS_COLUMN,
    )
    needs_tiebreak = col("tied") & col("leads") & ~col("wordless")
    flags = materialize(flags, ties=count_if(needs_tiebreak))
    is_representative = col("leads") & col("row")[id_col].eqNullSafe(col("first_id"))
    retained_df = attach(key_rows_by_text(docs, text_col), flags, [TEXT_KEY])
    retained_df = retained_df.filter(col("wordless") | is_representative)
    if flags.figures["ties"]:
        resolved_df = (
            retained_df.filter(needs_tiebreak)
            .groupBy(TEXT_KEY)
            .agg(min_by("row", "row_hash"))
        )
        retained_df = (
            retained_df.filter(~needs_tiebreak)
            .select("row")
            .union(resolved_df.drop(TEXT_KEY))
        )
    return retained_df.select("row.*")


class _DuplicateGroups(NamedTuple):
    """Rows with their text keys, and distinct texts with their group representative (`leader`)."""

    rows: DataFrame
    texts: DataFrame


def _group_duplicates(
    docs: DataFrame, banding: BandingConfig, id_col: str, text_col: str, tile_bytes: int
) -> _DuplicateGroups:
    source = docs.select(
        col(id_col).alias("id"),
        text_key(col(text_col)),
        sanitize_text(text_col).alias("text"),
    )
    rows = checkpoint_df(
        with_kernel_columns(source, col("text"), banding.sketch, _SKETCH_SCHEMA).drop(
            "text"
        )
    )
    texts = checkpoint_df(_distinct_texts(rows))
    candidates = _with_texts(
        _find_candidates(texts), FactJoiner(source, [TEXT_KEY], texts)
    )

    groups = connected_components(
        _verify_pairs(_generate_hub_pairs(candidates.frame), candidates, banding)
    )
    unresolved = _find_unresolved_nodes(candidates.frame, groups, banding, tile_bytes)
    remaining_edges = _verify_pairs(
        _generate_remaining_pairs(unresolved.frame, banding), unresolved, banding
    )
    groups = connected_components(groups.union(remaining_edges))
    return _DuplicateGroups(
        rows.drop("half_keys"), _with_representatives(texts.drop("half_keys"), groups)
    )


def _distinct_texts(rows: DataFrame) -> DataFrame:
    """Return one node per distinct text, with its smallest ID."""
    sketch_aggs = (first(name).alias(name) for name in ("n_shingles", "half_keys"))
    texts = rows.groupBy(TEXT_KEY).agg(
        F.min("id").alias("first_id"), count("*").alias(GROUP_ROWS_COLUMN), *sketch_aggs
    )
    return texts.select(monotonically_increasing_id().alias("node"), "*")


def _find_candidates(texts: DataFrame) -> DataFrame:
    """Return nodes with at least two `shared` half keys; `central` sums those buckets' sizes."""
    half_keys = texts.select("node", explode("half_keys").alias("half"))
    buckets = half_keys.groupBy("half").agg(count("*").alias(GROUP_ROWS_COLUMN))
    shared_buckets = materialize(
        buckets.withColumn("size", col(GROUP_ROWS_COLUMN)).filter("size > 1")
    )
    candidates = (
        attach(half_keys, shared_buckets, ["half"], "inner")
        .groupBy("node")
        .agg(collect_list("half").alias("shared"), F.sum("size").alias("central"))
        .filter(size("shared") > 1)
    )
    return texts.select("node", TEXT_KEY, "n_shingles").join(
        candidates.hint("shuffle_hash"), "node"
    )


def _with_texts(candidates: DataFrame, source: FactJoiner) -> Materialized:
    joined_df = source.attach(materialize(candidates), "inner").drop("id", TEXT_KEY)
    return materialize(joined_df.dropDuplicates(["node"]))


def _generate_hub_pairs(candidates: DataFrame) -> DataFrame:
    """Pair each node with a few hubs (a bucket's most central node) that share a table key."""
    members = candidates.select("node", "central", explode("shared").alias("half"))
    hubs = members.groupBy("half").agg(
        F.max(struct("central", "node"))["node"].alias("other"),
        count("*").alias(GROUP_ROWS_COLUMN),
    )
    hub_pairs = attach(members, materialize(hubs), ["half"], "inner").filter(
        "node != other"
    )
    shared_key_counts = (
        hub_pairs.repartition("node")
        .groupBy("node", "other")
        .count()
        .filter("count > 1")
    )
    rank = row_number().over(Window.partitionBy("node").orderBy(desc("count"), "other"))
    top_pairs = shared_key_counts.withColumn("rank", rank).filter(
        col("rank") <= _HUBS_TRIED
    )
    return top_pairs.select("node", "other")


def _find_unresolved_nodes(
    candidates: DataFrame, groups: DataFrame, banding: BandingConfig, tile_bytes: int
) -> Materialized:
    """Return nodes in buckets that span several components, with their texts and assigned `tiles`.

    Each bucket is partitioned into a grid of tiles: nodes outside its largest component form the
    rows, and all its nodes form the columns. Among buckets with identical nodes, only the first can
    produce pairs.
    """
    nodes = _with_components(candidates.select("node", "n_shingles", "shared"), groups)
    members = nodes.withColumn("half", explode("shared")).drop("shared")
    component_stats = members.groupBy("half", "component").agg(
        F.sum(col("n_shingles") + 8 * banding.half_keys).alias("bytes"),
        count("*").alias("nodes"),
        bit_xor(xxhash64("node")).alias("roster"),
    )
    grids = component_stats.groupBy("half").agg(
        max_by("component", "bytes").alias("largest"),
        ceil((F.sum("bytes") - F.max("bytes")) / tile_bytes).alias("rows"),
        ceil(F.sum("bytes") / tile_bytes).alias("columns"),
        F.sum("nodes").alias(GROUP_ROWS_COLUMN),
        bit_xor("roster").alias("roster"),
    )
    grouped_grids = grids.filter("rows > 0").groupBy(grids.drop("half").columns)
    distinct_grids = materialize(
        grouped_grids.agg(F.min("half").alias("half")).drop("roster")
    )
    grid_members = FactJoiner(members, ["half"]).attach(distinct_grids, "inner")
    node_tiles = grid_members.groupBy("node", "component").agg(
        flatten(collect_list(_assign_tiles())).alias("tiles")
    )
    return materialize(
        candidates.select("node", "text").join(node_tiles.hint("shuffle_hash"), "node")
    )


def _generate_remaining_pairs(
    unsettled: DataFrame, banding: BandingConfig
) -> DataFrame:
    """Return all cross-component pairs that collide in a hash table and pass the sketch filters."""

    def compute_sketches(texts: pa.Array) -> tuple:
        return *banding.sketch(texts), banding.parities(texts)

    def find_pairs(tile: pa.Table) -> pa.Table:
        return _search_tile(banding, tile)

    sketched_df = with_kernel_columns(
        unsettled, col("text"), compute_sketches, f"{_SKETCH_SCHEMA}, parity binary"
    )
    tiled_df = sketched_df.select("*", inline("tiles")).drop("text", "tiles")
    return tiled_df.groupBy("half", "row", "column").applyInArrow(
        find_pairs, "node long, other long"
    )


def _assign_tiles() -> Column:
    def hash_to_index(count_col: str) -> Column:
        return pmod(xxhash64("node"), col(count_col))

    def all_indices(count_col: str) -> Column:
        return sequence(lit(0), col(count_col) - 1)

    def build_tile(row: Column, column: Column, is_left: bool) -> Column:
        tile_key = "half", row.alias("row"), column.alias("column")
        return struct(
            *tile_key, lit(is_left).alias("left"), is_outside_largest.alias("outside")
        )

    is_outside_largest = col("component") != col("largest")
    right_tiles = transform(
        all_indices("rows"),
        lambda row: build_tile(row, hash_to_index("columns"), False),
    )
    left_tiles = transform(
        all_indices("columns"),
        lambda column: build_tile(hash_to_index("rows"), column, True),
    )
    return when(is_outside_largest, concat(right_tiles, left_tiles)).otherwise(
        right_tiles
    )


def _search_tile(banding: BandingConfig, tile: pa.Table) -> pa.Table:
    half_keys = (
        tile["half_keys"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    col_names = "node", "component", "n_shingles", "parity", "left", "outside"
    nodes, groups, sizes, parities, is_left, is_outside_largest = (
        tile[name].to_numpy() for name in col_names
    )
    sketches = Sketches(groups, sizes, half_keys, parities)
    bucket_key = tile["half"][0].as_py()
    left_rows, right_rows = banding.candidates(
        bucket_key, sketches.take(is_left), sketches.take(~is_left)
    )
    left_nodes = nodes[is_left][left_rows]
    right_nodes = nodes[~is_left][right_rows]
    dedup_mask = (left_nodes > right_nodes) | ~is_outside_largest[~is_left][right_rows]
    return pa.table({"node": left_nodes[dedup_mask], "other": right_nodes[dedup_mask]})


def _verify_pairs(
    pairs: DataFrame, candidates: Materialized, banding: BandingConfig
) -> DataFrame:
    @arrow_udf("boolean")
    def is_near_duplicate(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        texts = (
            side.cast(pa.large_binary()).to_pylist()
            for side in (left_texts, right_texts)
        )
        return pa.array(map(banding.linked, *texts), pa.bool_())

    materialized = materialize(pairs)
    if not materialized.row_count:
        return materialized.frame
    joined_df = materialized.frame
    for join_key in ("node", "other"):
        texts_df = candidates.frame.select(
            col("node").alias(join_key), col("text").alias(f"{join_key}_text")
        )
        joined_df = FactJoiner(joined_df, [join_key], materialized.frame).attach(
            replace(candidates, frame=texts_df), "inner"
        )
    return joined_df.filter(is_near_duplicate("node_text", "other_text")).select(
        "node", "other"
    )


def _with_components(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    joined_df = nodes.join(with_join_hint(materialize(groups)), "node", "left")
    return joined_df.withColumn("component", coalesce("component", "node"))


def _with_representatives(texts: DataFrame, groups: DataFrame) -> DataFrame:
    members = _with_components(texts, groups)
    sort_key = struct(
        isnull("first_id").alias("last"), col("first_id").alias("id"), TEXT_KEY
    )
    representatives = members.groupBy("component").agg(
        F.min(sort_key).alias("leader"), count("*").alias(GROUP_ROWS_COLUMN)
    )
    members = members.withColumnRenamed(GROUP_ROWS_COLUMN, "copies")
    joined_df = attach(
        members,
        materialize(representatives.filter(col(GROUP_ROWS_COLUMN) > 1)),
        ["component"],
    )
    joined_df = joined_df.withColumn("leader", coalesce("leader", sort_key))
    return joined_df.withColumnRenamed("copies", GROUP_ROWS_COLUMN)

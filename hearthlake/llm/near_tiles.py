"""Partition LSH candidates into *tiles*: sets of a few hundred texts that are compared in a single task.

LSH buckets are merged into candidate groups (the `circle` column), so each text is shuffled once or twice rather
than once per band. Most groups fit in one tile. Larger groups are split into chunks, and each chunk is compared
with the group's center, its most central text. This takes linear time and links most of a large near-duplicate
cluster. Unmatched texts (the `stray` column), which are not connected to the center within their chunk, are then
compared with every text in the group that is small enough to match, so no link is lost.

Only this last step can be quadratic in the group size, when many texts fall just below the similarity threshold.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from hearthlake.llm.expressions import explode_range, hash_bucket
from hearthlake.llm.near_links import Similarity
from hearthlake.llm.sieve import with_membership_flag
from hearthlake.llm.texts import map_texts
from hearthlake.operators.joins import join_on_keys
from hearthlake.storage.scratch import materialize_to_parquet

# Approximate upper limits on the number of texts and bytes per chunk.
CHUNK_TEXTS = 256
CHUNK_BYTES = 2 << 20
# Total `load` per chunk. Loads are integers so that their sums are deterministic across task retries.
_CHUNK_CAPACITY = 1 << 20


def build_candidate_groups(
    sketches: DataFrame, texts: DataFrame, chunk_texts: int
) -> DataFrame:
    """Materialize group members as `circle`, `doc_id`, `text` and metadata. A shared bucket is never split.

    A bucket's `leader` is its minimum document id. All buckets with the same leader are assigned to the group of
    the minimum leader of any of their members. This limits groups to two hops, so random collisions cannot chain
    the corpus into one group. `company` is the total size of a member's buckets, highest for the most central text.
    """
    doc_buckets = sketches.select("doc_id", explode("bands").alias("bucket"))
    bucket_stats = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), count("*").alias("company")
    )
    shared_by_doc = join_on_keys(
        doc_buckets, bucket_stats.filter("company > 1"), ["bucket"]
    ).groupBy("doc_id")
    candidates = materialize_to_parquet(
        shared_by_doc.agg(
            collect_set("leader").alias("leaders"), F.sum("company").alias("company")
        ),
        "bands",
    )

    doc_leaders = candidates.selectExpr(
        "doc_id", "company", "array_min(leaders) AS least", "explode(leaders) AS leader"
    )
    leader_groups = doc_leaders.groupBy("leader").agg(F.min("least").alias("circle"))
    assignments = join_on_keys(doc_leaders, leader_groups, ["leader"]).select(
        "doc_id", "circle", "company"
    )
    members = assignments.join(
        with_membership_flag(texts, candidates, "doc_id", "wanted").filter("wanted"),
        "doc_id",
    )

    chunk_fraction = greatest(
        lit(1 / chunk_texts), least(octet_length("text") / CHUNK_BYTES, lit(1.0))
    )
    metadata_cols = {
        "member": xxhash64("circle", "doc_id", "text"),
        "load": ceil(chunk_fraction * _CHUNK_CAPACITY),
    }
    return materialize_to_parquet(
        members.drop("wanted").distinct().withColumns(metadata_cols), "members"
    )


def assign_chunk_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to one chunk (`tile`) of its group, replicating the group's `centre` to all `chunks`."""
    group_stats = members.groupBy("circle").agg(
        _chunk_count(F.sum("load")).alias("chunks"),
        F.max(struct("company", "member")).member.alias("centre"),
    )
    own_chunk = array(hash_bucket(col("chunks"), "member"))
    all_chunks = expr("sequence(0, chunks - 1)")
    chunk = explode(when(expr("member = centre"), all_chunks).otherwise(own_chunk))
    chunked = join_on_keys(members, group_stats, ["circle"]).withColumn("chunk", chunk)
    return chunked.withColumn("tile", xxhash64("circle", "chunk"))


def assign_unmatched_tiles(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign members of large groups to tiles so each unmatched text shares a `tile` with every possible match.

    Unmatched texts (`stray`) form the probe side (`asks`), chunked by maximum match size in descending order.
    All members form the build side (`offered`), chunked by size in ascending order. A tile pairs one chunk from
    each side, and each row only needs to be compared with the first few chunks of the opposite side.
    """
    with_bounds = _with_match_size_bounds(members, similarity)
    sides = with_bounds.selectExpr(
        "*", "stack(2, true, largest_partner, false, n_shingles) AS (asks, level)"
    )
    sides = sides.filter("stray OR NOT asks")
    level_loads = sides.groupBy("circle", "level").agg(
        expr("sum(if(asks, load, 0))").alias("asking"),
        expr("sum(if(asks, 0, load))").alias("offered"),
    )
    group_window = Window.partitionBy("circle")
    level_loads = level_loads.withColumns(
        {
            "asking_so_far": F.sum("asking").over(group_window.orderBy(desc("level"))),
            "offered_so_far": F.sum("offered").over(group_window.orderBy("level")),
        }
    )

    def select_by_side(probe_col: Column | str, build_col: Column | str) -> Column:
        return array(build_col, probe_col)[col("asks").cast("int")]

    with_loads = join_on_keys(
        sides,
        level_loads.filter("asking_so_far > 0 AND offered_so_far > 0"),
        ["circle", "level"],
    )
    position = select_by_side("asking_so_far", "offered_so_far") - hash_bucket(
        select_by_side("asking", "offered"), "member"
    )
    chunked = with_loads.withColumn("chunk", _chunk_count(position) - 1)
    paired = chunked.withColumn(
        "met",
        explode_range(_chunk_count(select_by_side("offered_so_far", "asking_so_far"))),
    )
    return paired.withColumn(
        "tile",
        xxhash64(
            "circle", select_by_side("chunk", "met"), select_by_side("met", "chunk")
        ),
    )


def _chunk_count(load: Column) -> Column:
    return call_function("div", load + (_CHUNK_CAPACITY - 1), lit(_CHUNK_CAPACITY))


def _with_match_size_bounds(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Add `n_shingles` and `largest_partner`, the maximum number of shingles a matching text can have.

    Shingles unique to a member count toward every union but no intersection, so its similarity to
    a set of size s is at most (n_shingles - unique) / (s + unique).
    """
    shingles = map_texts(similarity.shingle_lists, "array<long>")
    member_shingles = members.select(
        "circle", "member", explode(shingles).alias("shingle")
    )
    # Count members per shingle and shingles per member in a single aggregation.
    counts = member_shingles.groupingSets(
        [["circle", "shingle"], ["member"]], "circle", "shingle", "member"
    ).agg(count("*").alias("rows"), F.min("member").alias("holder"))
    sizes = (
        counts.filter("rows = 1 OR shingle IS NULL")
        .groupBy(col("holder").alias("member"))
        .agg(F.max("rows").alias("n_shingles"), count("shingle").alias("unique"))
    )
    max_match_size = floor(
        (col("n_shingles") - col("unique")) / similarity.threshold + 1e-3
    ) - col("unique")
    return materialize_to_parquet(
        members.join(sizes.withColumn("largest_partner", max_match_size), "member"),
        "partner_sizes",
    )

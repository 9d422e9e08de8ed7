"""A bucketed self-join that splits skewed buckets across tasks without materialising row pairs."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch import scratch
from keelwatch.llm.tasks import Columns, arrow_schema, ship_package
from keelwatch.operators.relational import join_lookup


def compare_in_tiles(
    members: DataFrame,
    block_rows: int,
    compare: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` tile by tile to each bucket's members (``bucket``, ``node``, ``clique``).

    Each bucket is hash-partitioned by node into blocks of up to roughly ``block_rows`` rows. Every
    block and pair of blocks forms a tile, where ``block`` is a row's own block and ``other`` is the
    one it is paired with. Members of the same clique need no comparison, so the blocks of a
    bucket's largest clique are paired only with blocks outside that clique.
    """
    ship_package(members.sparkSession)
    output_schema = arrow_schema(schema)
    largest_clique = F.expr(
        "max(if(clique IS NULL, NULL, struct(count, clique))) AS largest"
    )
    sizes = members.groupBy("bucket", "clique").count().groupBy("bucket")
    sizes = sizes.agg(F.sum("count").alias("size"), largest_clique).filter(
        F.col("size") > block_rows
    )
    skewed_buckets = sizes.selectExpr(
        "bucket",
        "largest.clique AS main_clique",
        f"ceil((size - zeroifnull(largest.count)) / {block_rows}) AS rest_blocks",
        f"ceil(largest.count / {block_rows}) AS clique_blocks",
    )
    in_clique = F.col("clique") == F.col("main_clique")
    rest_blocks = F.coalesce("rest_blocks", F.lit(1))
    clique_blocks = F.zeroifnull("clique_blocks")
    node_hash = F.xxhash64("node")
    block = F.when(in_clique, rest_blocks + F.pmod(node_hash, clique_blocks)).otherwise(
        F.pmod(node_hash, rest_blocks)
    )
    num_pairings = F.when(in_clique, rest_blocks).otherwise(rest_blocks + clique_blocks)
    tile_id = F.least("block", "other") * (rest_blocks + clique_blocks) + F.greatest(
        "block", "other"
    )
    return (
        join_lookup(
            members,
            scratch.stage(skewed_buckets, "crowded"),
            ["bucket"],
            "left",
            salt_by="node",
        )
        .withColumn("block", block)
        .withColumn(
            "other",
            F.explode(F.when(num_pairings > 0, F.sequence(F.lit(0), num_pairings - 1))),
        )
        .select(
            *members.drop("clique").columns, "block", "other", tile_id.alias("tile")
        )
        .groupBy("bucket", "tile")
        .applyInArrow(lambda tile: pa.table(compare(tile), output_schema), schema)
    )

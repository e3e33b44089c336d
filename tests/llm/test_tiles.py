"""Test which row pairs are compared when a large group is split into tiles."""

from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallywind.llm.tiles import WITHIN, assign_tiles, count_large_groups
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(("indexed", "most_rows"), [(1, 220), (25, 1200)])
def test_indexed_rows_pair_with_every_row_once_with_bounded_replication(
    spark, indexed, most_rows
):
    df = spark.range(200).selectExpr("id", "7L AS key", f"id < {indexed} AS is_indexed")
    tiled_df = assign_tiles(
        df.join(count_large_groups(df), "key"), F.col("id"), tile_rows=10
    )
    tiles = defaultdict(list)
    for row_id, tile, side in sorted(
        collect_sorted_rows(tiled_df.select("id", "tile", "side"))
    ):
        tiles[tile].append((row_id, side))
    compared_pairs = [
        (a, b)
        for members in tiles.values()
        for (a, side_a), (b, side_b) in combinations(members, 2)
        if side_a == WITHIN or side_a != side_b
    ]
    assert sorted(compared_pairs) == [
        (a, b) for a, b in combinations(range(200), 2) if a < indexed
    ]
    assert sum(map(len, tiles.values())) <= most_rows

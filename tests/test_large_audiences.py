import pyarrow as pa
from pyspark.sql.types import StructType

from helprank.model.pairwise import select_top_k
from helprank.operators.ranking import Ranker
from helprank.operators.tiles import TileSize, Tiling
from helprank.schemas import USER_ID
from tests.compare import collect_sorted_rows
from tests.large_sides import forbid_exhaustive_scoring, make_large_dataset


def test_top_users_are_exact_without_exhaustive_scoring(spark, model, monkeypatch):
    users, requests, scores = make_large_dataset(spark, model, 9000, 60)
    forbid_exhaustive_scoring(monkeypatch)
    pages_df = Ranker(model, item=USER_ID).first_pages(requests, users).drop("score")
    expected = [
        (request_id, *entry)
        for request_id, row in enumerate(scores.T)
        for entry in enumerate(select_top_k(row, 20, 2.0)[0])
    ]
    assert collect_sorted_rows(pages_df) == expected


def test_ordered_items_are_range_partitioned_into_tiles(spark):
    def collect_item_ids(_: pa.Table, items: pa.Table) -> pa.Table:
        return pa.table({"ids": [sorted(items["id"].to_pylist())]})

    tiling = Tiling(spark.range(1), spark.range(300), TileSize(queries=1, items=100))
    tiles = collect_sorted_rows(
        tiling.apply(
            collect_item_ids, StructType.fromDDL("ids array<bigint>"), item_order=["id"]
        )
    )
    assert len(tiles) == 3 and [item_id for (ids,) in tiles for item_id in ids] == list(
        range(300)
    )

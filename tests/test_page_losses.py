from helprank.plans.live_pages import _find_removed_ids
from tests.compare import collect_sorted_rows


def test_find_removed_ids_deduplicates_identical_pages(spark):
    pages_df = spark.range(3000).selectExpr(
        "id AS user_id", "sequence(id % 3 * 100, id % 3 * 100 + 59) AS ids"
    )
    taken_df = spark.createDataFrame(
        [(19,), (50,), (120,), (None,)], "help_request_id long"
    )
    assert collect_sorted_rows(
        _find_removed_ids(pages_df, taken_df).selectExpr("ids[0]", "explode(lost)")
    ) == [(0, 19), (0, 50)]

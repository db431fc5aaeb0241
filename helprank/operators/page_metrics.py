"""Metrics for user rankings and first pages.

Users and requests are passed as `side_features`. Passing precomputed `pages` from `Ranker.top` avoids ranking again.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helprank.defaults import PAGE_SIZE
from helprank.operators.joins import lookup_join
from helprank.operators.ranking import Ranker
from helprank.schemas import REQUEST_ID, USER_ID
from helprank.session import pin


def count_eligible_requests(
    users: DataFrame, requests: DataFrame, ranker: Ranker, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return each user's eligible request count, page count and highest score."""
    return (
        lookup_join(
            users, ranker.counts(ranker.profiles(users), requests), ranker.profile
        )
        .fillna({"eligible_count": 0})
        .selectExpr(
            USER_ID,
            "eligible_count",
            f"(eligible_count + {page_size - 1}) div {page_size} AS page_count",
            "best_score",
        )
    )


def compute_exposure(
    users: DataFrame,
    requests: DataFrame,
    ranker: Ranker,
    pages: DataFrame | None = None,
) -> DataFrame:
    """Compute how many first pages each request appears on, how often it ranks first, and its mean position."""
    profiles = users.groupBy(*ranker.profile).agg(F.count("*").alias("users"))
    exposure = (
        (
            ranker.top(profiles, requests)
            if pages is None
            else ranker.attach(profiles, pages)
        )
        .selectExpr(
            "users", f"posexplode(page.{REQUEST_ID}) AS (position, {REQUEST_ID})"
        )
        .groupBy(REQUEST_ID)
        .agg(
            F.expr("sum(users) AS user_count"),
            F.expr("sum(if(position = 0, users, 0)) AS first_place_count"),
            F.expr("sum(position * users) / sum(users) AS mean_position"),
        )
    )
    return (
        requests.select(REQUEST_ID)
        .join(exposure, REQUEST_ID, "left")
        .fillna({"user_count": 0, "first_place_count": 0})
    )


def compute_retrieval_metrics(
    relevant_pairs: DataFrame,
    users: DataFrame,
    requests: DataFrame,
    ranker: Ranker,
    pages: DataFrame | None = None,
) -> DataFrame:
    """Compute recall and NDCG of each user's first page against `relevant_pairs`, which may contain duplicates.

    Only pairs whose ids appear in `users` and `requests` are evaluated. Users without such a pair are not ranked.
    """
    ground_truth = pin(
        lookup_join(
            relevant_pairs, requests.select(REQUEST_ID), REQUEST_ID, "left_semi"
        ).distinct()
    )
    eval_users = users.join(
        ground_truth.select(USER_ID).distinct(), USER_ID, "left_semi"
    )
    user_pages = (
        ranker.with_pages(eval_users, requests)
        if pages is None
        else ranker.attach(eval_users, pages)
    )
    hit_stats = (
        lookup_join(
            ground_truth,
            user_pages.selectExpr(USER_ID, f"page.{REQUEST_ID} AS shown"),
            USER_ID,
            "inner",
        )
        .withColumn("place", F.expr(f"nullif(array_position(shown, {REQUEST_ID}), 0)"))
        .groupBy(USER_ID)
        .agg(
            F.expr("count(*) AS relevant_count"),
            F.expr("int(count(place)) AS hit_count"),
            F.expr("coalesce(sum(1 / log2(place + 1)), 0) AS gain"),
        )
    )
    ideal_ranks = f"sequence(1, least(relevant_count, {PAGE_SIZE}))"
    ideal_dcg = (
        f"aggregate({ideal_ranks}, 0d, (total, place) -> total + 1 / log2(place + 1))"
    )
    return hit_stats.selectExpr(
        USER_ID,
        "relevant_count",
        "hit_count",
        "hit_count / relevant_count AS recall",
        f"gain / {ideal_dcg} AS ndcg",
    )


def compute_page_churn(old_pages: DataFrame, new_pages: DataFrame) -> DataFrame:
    """Compute the overlap between each user's old and new first page. Both inputs come from `Ranker.with_pages`."""
    old = old_pages.selectExpr(USER_ID, f"page.{REQUEST_ID} AS old")
    new = new_pages.selectExpr(USER_ID, f"page.{REQUEST_ID} AS new")
    return old.join(new, USER_ID).selectExpr(
        USER_ID,
        "size(old) AS old_count",
        "size(new) AS new_count",
        "size(array_intersect(old, new)) AS shared_count",
        "size(filter(old, (id, position) -> id = get(new, position))) AS same_position_count",
    )

"""Rankings and estimates whose cost scales with users plus requests rather than their product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helprank.defaults import PAGE_SIZE, SEED
from helprank.model.wide_deep import WideDeepModel
from helprank.operators.features import with_crosses
from helprank.operators.joins import lookup_join
from helprank.operators.ordered import top_n_per_group, with_position
from helprank.operators.ranking import Ranker, ranking_order
from helprank.schemas import REQUEST_ID, USER_ID
from helprank.session import run_concurrently, pin, spread

NUM_PROBES = 64
PROBE_DEPTH = 2 * PAGE_SIZE
NUM_SAMPLES = 20_000


def compute_wide_pages(
    users: DataFrame, requests: DataFrame, model: WideDeepModel, size: int = PAGE_SIZE
) -> DataFrame:
    """Compute exact first pages using only the model's wide component.

    Requests with the same crossed features rank in the same order for every user, so only the
    top `size` of each such group can appear on any page.
    """
    spec = model.spec
    request_score = model.wide_sum(
        {name: F.col(name) for name in spec.side_columns(REQUEST_ID)}
    )
    scored_requests = requests.withColumn("score", request_score)
    candidates = top_n_per_group(
        scored_requests,
        spec.crossed_columns(REQUEST_ID),
        ranking_order(REQUEST_ID),
        size,
    )
    # The wide component ignores raw numeric features, so users that differ only in those share a page.
    masked_users = users.withColumns(
        {name: F.lit(0.0) for name in spec.numbers if name in users.columns}
    )
    return Ranker(model.wide_only()).first_pages(
        masked_users, candidates.select(*requests.columns), size
    )


def approximate_pages(
    users: DataFrame,
    requests: DataFrame,
    model: WideDeepModel,
    size: int = PAGE_SIZE,
    scouts: int = NUM_PROBES,
    scout_depth: int = PROBE_DEPTH,
    seed: int = SEED,
) -> DataFrame:
    """Compute approximate first pages with exact scores.

    Users are segmented by their crossed features. In each segment, `scouts` random probe users rank all
    requests, and their top `scout_depth` become the candidates that are ranked exactly for every user. A
    request is missed only if no probe ranked it highly, so more probes improve recall.
    """
    ranker = Ranker(model)
    segment_cols = model.spec.crossed_columns(USER_ID)
    users, requests = run_concurrently(
        users.sparkSession, lambda: pin(users), lambda: pin(requests)
    )
    probe_users = top_n_per_group(
        users, segment_cols, [F.xxhash64(F.lit(seed), USER_ID), USER_ID], scouts
    )
    # Disable the threshold so that a probe with no score above it still contributes its top requests.
    probe_pages = Ranker(model, min_score=float("-inf")).top(
        ranker.profiles(probe_users), requests, scout_depth
    )
    candidates = (
        probe_pages.select(*segment_cols, F.inline("page"))
        .drop("score")
        .distinct()
        .join(requests, REQUEST_ID)
    )
    return ranker.first_pages(users, candidates, size, within=segment_cols)


def estimate_score_quantiles(
    users: DataFrame,
    requests: DataFrame,
    model: WideDeepModel,
    group_col: str,
    percentiles: Sequence[int],
    num_samples: int = NUM_SAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Estimate score percentiles over all user-request pairs, grouped by the user column `group_col`.

    Each profile is scored on its share of the group's `num_samples` random requests (at least one) and
    weighted by its user count. By Hoeffding's inequality, an estimate's rank error exceeds e with
    probability below 2 * exp(-2 * num_samples * e^2), which is 2e-7 for e = 0.02 and the default sample size.
    """
    requests = pin(requests)
    request_count = requests.count()
    group_window = Window.partitionBy(group_col)
    profile_cols = model.spec.side_columns(USER_ID)
    samples = (
        users.groupBy(*profile_cols)
        .agg(F.count("*").alias("members"))
        .withColumn("group_size", F.sum("members").over(group_window))
        .transform(spread)
        .withColumn("draws", F.expr(f"ceil(members * {num_samples} / group_size)"))
        .withColumn("draw", F.expr("explode(sequence(1, draws))"))
        .withColumn(
            "position",
            F.pmod(
                F.xxhash64(F.lit(seed), "draw", *profile_cols), F.lit(request_count)
            ),
        )
        .filter(F.lit(request_count > 0))
    )
    pairs = lookup_join(samples, with_position(requests, [REQUEST_ID]), "position")
    return (
        model.score(with_crosses(pairs, model.spec))
        .selectExpr(group_col, "group_size", "members / draws AS weight", "score")
        .withColumn(
            "share",
            F.sum("weight").over(group_window.orderBy("score")) / F.col("group_size"),
        )
        .withColumn("percentile", F.explode(F.lit(list(percentiles))))
        .filter("share >= percentile / 100 - 1e-9")
        .groupBy(group_col, "percentile")
        .agg(
            (F.max("group_size") * request_count).alias("candidate_count"),
            F.min("score").alias("score"),
        )
    )

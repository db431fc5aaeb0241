"""Jobs that serve recommendations from a single release.

These jobs use the current release under `root` and fail if there is none. First-page calls are served from
precomputed pages once `recommend_all_users` or `cold_start_pages` has run for that release.
"""

import json
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helprank.defaults import PAGE_SIZE, RUN_TIME
from helprank.functions.stamps import format_timestamp
from helprank.model.spec import DISTRICTS, GENDERS
from helprank.operators import calls
from helprank.operators.joins import create_literal_df, union_all
from helprank.operators.shortlists import PROBE_DEPTH, NUM_PROBES, approximate_pages
from helprank.schemas import REQUEST_ID, USER_ID
from helprank.session import run_concurrently, pin
from helprank.sources.tables import read_table
from helprank.sources.warehouse import Release, Warehouse

COLD_START_AGES = range(100)

_PROFILE_PAGES = "profile-pages"
_VISITOR_PAGES = "visitor-profile-pages"


def profile_pages(release: Release) -> DataFrame:
    """Return the first page for each distinct user profile in a release, materializing it on first use."""
    ranker = release.ranker
    return release.derive(
        _PROFILE_PAGES,
        lambda: ranker.top(ranker.profiles(release.users), release.open_requests),
    )


def store_first_pages(release: Release) -> DataFrame:
    """Rank the release's open requests for all of its users, and store their first pages."""
    ranker = release.ranker
    return release.derive(
        "first-pages",
        lambda: ranker.page_rows(ranker.attach(release.users, profile_pages(release))),
    )


def answer_from_release(release: Release, page_calls: DataFrame) -> DataFrame:
    """Run `calls.answer_calls` against a release, reusing any precomputed first pages."""
    profile_columns = release.ranker.profile
    page_dfs = [
        pages
        for table in (_PROFILE_PAGES, _VISITOR_PAGES)
        if (pages := release.derived(table)) is not None
    ]
    ids = F.col("page")[REQUEST_ID].alias("page")
    first_pages = (
        union_all(page_dfs)
        .select(*profile_columns, ids)
        .dropDuplicates(profile_columns)
        if page_dfs
        else None
    )
    checkpointed_calls, catalogue = run_concurrently(
        page_calls.sparkSession, lambda: pin(page_calls), lambda: release.catalogue
    )
    return calls.answer_calls(
        checkpointed_calls, catalogue, release.ranker, first_pages
    )


def user_page(
    release: Release, user_id: int, start: int = 0, end: int = PAGE_SIZE
) -> list[str]:
    """Return a page of request IDs for a stored user, or ['-1'] for an unknown user. Bounds use slice semantics."""
    call = create_literal_df(
        release.warehouse.spark,
        call_id=[0],
        user_id=[user_id],
        page_start=[start],
        page_end=[end],
    )
    user = release.users.filter(F.col(USER_ID) == user_id)
    return (
        answer_from_release(
            release, calls.prepare_stored_user_calls(call, user, release.model.spec)
        )
        .first()
        .page
    )


def visitor_page(
    release: Release,
    age: int,
    gender: str,
    district: str,
    start: int = 0,
    end: int = PAGE_SIZE,
) -> list[str] | None:
    """Return a page of request IDs for a visitor with no stored profile, or None if any input is invalid."""
    body = json.dumps({"age": age, "gender": gender, "userDistrict": district})
    call = create_literal_df(
        release.warehouse.spark,
        call_id=[0],
        body=[body],
        page_start=[start],
        page_end=[end],
    )
    return (
        answer_from_release(
            release, calls.prepare_visitor_calls(call, release.model.spec)
        )
        .first()
        .page
    )


def recommend_all_users(spark: SparkSession, root: str) -> DataFrame:
    """Store each user's first page: their top-ranked open requests that meet the score threshold."""
    return store_first_pages(Warehouse(spark, root).current_release())


def approx_recommend_all_users(
    spark: SparkSession,
    root: str,
    scouts: int = NUM_PROBES,
    scout_depth: int = PROBE_DEPTH,
) -> DataFrame:
    """Store approximate first pages when there are too many users and requests to score every pair.

    In each user segment, `scouts` probes are scored against all requests. Their top `scout_depth` results
    form the candidate set for the rest of the segment.
    """
    release = Warehouse(spark, root).current_release()
    build_pages = partial(
        approximate_pages, release.users, release.open_requests, release.model
    )
    return release.derive(
        f"approximate-pages-{scouts}-{scout_depth}",
        lambda: build_pages(PAGE_SIZE, scouts, scout_depth),
    )


def recommend_stored_users(
    spark: SparkSession, source_dir: str, root: str
) -> DataFrame:
    """Return a list of request IDs for each stored-user page call, flagging unknown users."""
    release = Warehouse(spark, root).current_release()
    call_log = calls.deduplicate_calls(read_table(spark, source_dir, "page_calls"))
    return answer_from_release(
        release,
        calls.prepare_stored_user_calls(call_log, release.users, release.model.spec),
    ).drop("call_kind")


def recommend_new_users(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Serve each visitor page call using the age, gender and district in its JSON body."""
    release = Warehouse(spark, root).current_release()
    call_log = calls.deduplicate_calls(read_table(spark, source_dir, "new_user_calls"))
    return answer_from_release(
        release, calls.prepare_visitor_calls(call_log, release.model.spec)
    ).drop("call_kind")


def cold_start_pages(spark: SparkSession, root: str) -> DataFrame:
    """Precompute the first page for each age, gender and district combination, so visitors can be served by lookup."""
    release, visitors = Warehouse(spark, root).current_release(), spark.range(1)
    for name, values in zip(
        calls.VISITOR_INPUTS, (COLD_START_AGES, GENDERS, DISTRICTS)
    ):
        visitors = visitors.withColumn(name, F.explode(F.lit(list(values))))
    ranker, visitors = release.ranker, calls.encode_visitors(
        visitors, release.model.spec
    )
    pages = release.derive(
        _VISITOR_PAGES,
        lambda: ranker.top(ranker.profiles(visitors), release.open_requests),
    )
    ids = F.col("page")[REQUEST_ID].cast("array<string>").alias("page")
    return release.derive(
        "cold-start-pages",
        lambda: ranker.attach(visitors, pages).select(*calls.VISITOR_INPUTS, ids),
    )


def validate_new_user_calls(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Parse visitor JSON bodies into typed profiles and quarantine invalid calls with a rejection reason."""
    warehouse = Warehouse(spark, root)
    timestamp = format_timestamp(run_time)
    call_log = calls.deduplicate_calls(read_table(spark, source_dir, "new_user_calls"))
    validated = warehouse.save(
        "visitor-calls", timestamp, calls.validate_visitor_calls(call_log)
    )
    rejected = validated.filter("status != 'ok'").selectExpr(
        *call_log.columns, "status AS reason"
    )
    warehouse.save("rejected-visitor-calls", timestamp, rejected)
    return validated.select("call_id", "status", *calls.VISITOR_INPUTS)


def split_known_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify callers as stored users or unknown users who must be served as visitors."""
    return calls.summarize_callers(
        read_table(spark, source_dir, "page_calls"),
        read_table(spark, source_dir, "app_users"),
    )

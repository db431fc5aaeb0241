"""Validate page calls and serve them with slices of a ranking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helprank.defaults import PAGE_SIZE
from helprank.functions.visitor_body import visitor_profile
from helprank.model.spec import FeatureSpec
from helprank.operators.features import with_codes
from helprank.operators.joins import lookup_join
from helprank.operators.ranking import ItemCatalog, Ranker
from helprank.operators.slices import BOUND_COLUMNS, slice_rankings, slice_page
from helprank.schemas import USER_ID
from helprank.session import pin

VISITOR_INPUTS = ["age", "gender", "user_district"]

# Sentinel page for a user missing from the snapshot; the app then retries as a visitor.
UNKNOWN_USER_PAGE = ["-1"]

_MISSING_BOUNDS_CONDITION = "page_start IS NULL OR page_end IS NULL"


def deduplicate_calls(calls: DataFrame) -> DataFrame:
    """Return one row per call. A call logged more than once produces identical rows."""
    return calls.distinct()


def summarize_callers(page_calls: DataFrame, users: DataFrame) -> DataFrame:
    """Return each calling user's call count, latest call time and whether they exist in the snapshot."""
    calls = deduplicate_calls(
        page_calls.filter(f"{USER_ID} IS NOT NULL").select(
            "call_id", USER_ID, "called_at"
        )
    )
    callers = calls.groupBy(USER_ID).agg(
        F.count("*").alias("call_count"), F.max("called_at").alias("last_called_at")
    )
    joined = callers.join(users.select("id"), F.col(USER_ID) == F.col("id"), "left")
    return joined.selectExpr(
        USER_ID, "id IS NOT NULL AS is_known", "call_count", "last_called_at"
    )


def validate_visitor_calls(calls: DataFrame) -> DataFrame:
    """Add `status` ('ok' or the first validation error) and the profile columns, which are null for invalid calls."""
    status = (
        F.when(F.expr(_MISSING_BOUNDS_CONDITION), "bad_page")
        .when(F.isnull("visitor"), "bad_body")
        .when(F.isnull("visitor.age"), "bad_age")
        .when(F.isnull("visitor.gender"), "bad_gender")
        .when(F.isnull("visitor.user_district"), "bad_district")
        .otherwise("ok")
    )
    return (
        calls.withColumn("visitor", visitor_profile(F.col("body")))
        .withColumn("status", status)
        .withColumns(
            {
                name: F.expr(f"if(status = 'ok', visitor.{name}, NULL)")
                for name in VISITOR_INPUTS
            }
        )
        .drop("visitor")
    )


def encode_visitors(visitors: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Encode visitors like stored users, treating all inputs outside `VISITOR_INPUTS` as missing."""
    null_inputs = {
        field.name: F.lit(None)
        for field in spec.inputs_of(USER_ID)
        if field.name not in VISITOR_INPUTS
    }
    return with_codes(visitors.withColumns(null_inputs), spec, USER_ID)


def prepare_visitor_calls(calls: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Validate and encode deduplicated visitor calls for `answer_calls`."""
    encoded = encode_visitors(validate_visitor_calls(calls), spec)
    status = "if(status = 'ok', 'ok', 'invalid') AS status"
    return encoded.selectExpr(
        "'new' AS call_kind",
        "call_id",
        status,
        *BOUND_COLUMNS,
        *spec.side_columns(USER_ID),
    )


def prepare_stored_user_calls(
    calls: DataFrame, users: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Validate deduplicated stored-user calls and join the users' `side_features` for `answer_calls`."""
    joined = lookup_join(calls, users.withColumn("is_known", F.lit(True)), USER_ID)
    status = f"""CASE WHEN {USER_ID} IS NULL OR {_MISSING_BOUNDS_CONDITION} THEN 'invalid'
                      WHEN is_known THEN 'ok' ELSE 'unknown_user' END AS status"""
    return joined.selectExpr(
        "'stored' AS call_kind",
        "call_id",
        status,
        *BOUND_COLUMNS,
        *spec.side_columns(USER_ID),
    )


def answer_calls(
    calls: DataFrame,
    requests: DataFrame | ItemCatalog,
    ranker: Ranker,
    first_pages: DataFrame | None = None,
) -> DataFrame:
    """Return each call's `page`: the ranked ids from `page_start` to `page_end`, with Python slice semantics.

    Calls with the same profile and bounds share one page. `first_pages` optionally provides a precomputed `page` of
    ids for some distinct profiles. Calls covered by such a page are served from it, and only the rest are ranked.
    `calls` is read several times, so it should be pinned.
    """
    catalog = ranker.catalogue(requests)
    # Clamp the bounds: no ranking is longer than the catalog, so bounds beyond its size are equivalent.
    limit = catalog.item_count + 1
    calls = calls.withColumns(
        {
            bound: F.expr(f"greatest(-{limit}, least({bound}, {limit}))")
            for bound in BOUND_COLUMNS
        }
    )
    slice_keys = [*ranker.profile, *BOUND_COLUMNS]
    is_empty_slice = (
        "page_end = 0 OR (page_start >= page_end AND (page_start < 0) = (page_end < 0))"
    )
    slices = (
        calls.filter(f"status = 'ok' AND NOT ({is_empty_slice})")
        .select(*slice_keys)
        .distinct()
    )
    if first_pages is None:
        pages = slice_rankings(slices, catalog, ranker)
    else:
        # A first page shorter than PAGE_SIZE contains the entire ranking.
        covered = f"size(page) < {PAGE_SIZE} OR (page_start >= 0 AND page_end BETWEEN 0 AND {PAGE_SIZE})"
        joined = pin(lookup_join(slices, first_pages, ranker.profile))
        is_covered = F.isnotnull("page") & F.expr(covered)
        ranked = slice_rankings(
            joined.filter(~is_covered).drop("page"), catalog, ranker
        )
        pages = (
            joined.filter(is_covered)
            .withColumn("page", slice_page(F.col("page")))
            .unionByName(ranked)
        )
    page = F.when(
        F.col("status") == "ok",
        F.coalesce(F.col("page").cast("array<string>"), F.array()),
    )
    page = page.when(F.col("status") == "unknown_user", F.lit(UNKNOWN_USER_PAGE))
    return lookup_join(calls, pages, slice_keys).select(
        "call_kind", "call_id", "status", page.alias("page")
    )

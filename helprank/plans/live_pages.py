"""Incremental updates to stored first pages as requests are taken or posted between releases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from helprank.defaults import PAGE_SIZE
from helprank.operators.features import build_open_request_features
from helprank.operators.joins import lookup_join
from helprank.operators.ranking import top_k_entries
from helprank.schemas import REQUEST_ID, USER_ID
from helprank.session import pin
from helprank.sources.stored_tables import AppendTable, KeyedTable
from helprank.sources.warehouse import Release

_PAGES_SCHEMA = f"""{USER_ID} bigint, model_version string, previous_ids array<bigint>, is_whole boolean,
             page array<struct<{REQUEST_ID}: bigint, score: double>>"""
_VISIBLE_IDS_EXPR = f"slice(page.{REQUEST_ID}, 1, {PAGE_SIZE})"


class LivePages:
    """The first pages of a release, each stored with a refill buffer of up to `buffer_size` extra entries.

    Each page is a single row, so it is replaced atomically, and only changed pages are written. `is_whole` marks rows
    that contain the user's complete ranking. Updates are idempotent, so they can be retried after a failure.
    """

    def __init__(self, release: Release, buffer_size: int = 2 * PAGE_SIZE):
        folder = release.warehouse.root / "live-pages" / release.label
        self.stored = KeyedTable(
            folder / "pages", StructType.fromDDL(_PAGES_SCHEMA), [USER_ID]
        )
        self._release = release
        self._depth = PAGE_SIZE + buffer_size
        self._taken = AppendTable(
            folder / "taken", StructType().add(REQUEST_ID, "long")
        )
        self._posted = AppendTable(folder / "posted", release.open_requests.schema)

    def load(self) -> None:
        """Write every user's page as of the release, unless the initial load has already been committed."""
        if not self.stored.has_commit(0):
            pages = self._ranked(self._release.users, self._release.open_requests)
            self._store(pages.withColumn("previous_ids", F.expr(_VISIBLE_IDS_EXPR)))

    def remove_taken(self, taken_ids: DataFrame) -> None:
        """Refill pages that display any of `taken_ids`. Only users whose buffer is exhausted are re-ranked.

        Taken IDs are persisted so that later refills cannot reintroduce them.
        """
        self._taken.append(taken_ids.select(REQUEST_ID).distinct())
        all_taken_ids = self._taken.read().distinct()
        stored_pages = self.stored.read()
        stored_pages = stored_pages.withColumn("ids", F.col("page")[REQUEST_ID])
        remaining_entries = F.filter(
            "page", lambda entry: ~F.array_contains("lost", entry[REQUEST_ID])
        )
        affected_pages = lookup_join(
            stored_pages, _find_removed_ids(stored_pages, all_taken_ids), "ids", "inner"
        )
        affected_pages = pin(
            affected_pages.select(
                USER_ID,
                F.expr(_VISIBLE_IDS_EXPR).alias("previous_ids"),
                "is_whole",
                remaining_entries.alias("page"),
            )
        )

        has_enough_entries = F.col("is_whole") | (F.size("page") >= PAGE_SIZE)
        affected_count, exhausted_count = affected_pages.agg(
            F.count("*"), F.count_if(~has_enough_entries)
        ).first()
        pages = affected_pages.filter(has_enough_entries)
        if exhausted_count:
            users = (
                affected_pages.filter(~has_enough_entries)
                .select(USER_ID, "previous_ids")
                .join(self._release.users, USER_ID)
            )
            requests = self._release.open_requests.unionByName(
                self._posted.read()
            ).join(all_taken_ids, REQUEST_ID, "left_anti")
            pages = pages.unionByName(
                self._ranked(users, requests).select(*pages.columns)
            )
        if affected_count:
            self._store(pages)

    def add_posted(self, profiles: DataFrame) -> None:
        """Merge newly posted requests, given as request profiles, into the stored pages by rank.

        Stored pages already contain the top-ranked existing requests, so only the new ones are scored.
        """
        existing_ids = self._release.request_profiles.select("id").union(
            self._posted.read().select(REQUEST_ID)
        )
        new_profiles = profiles.join(
            existing_ids.union(self._taken.read()), "id", "left_anti"
        )
        new_requests = pin(
            build_open_request_features(new_profiles, self._release.model.spec)
        )
        if new_requests.isEmpty():
            return
        candidates = self._ranked(self._release.users, new_requests).selectExpr(
            USER_ID, "page AS challengers"
        )
        deduplicated_candidates = F.filter(
            "challengers",
            lambda entry: ~F.array_contains(f"page.{REQUEST_ID}", entry[REQUEST_ID]),
        )
        # A candidate can already be on the page only if the update is replayed, so skip deduplication otherwise.
        is_replay = F.arrays_overlap(f"page.{REQUEST_ID}", f"challengers.{REQUEST_ID}")
        new_entries = F.when(is_replay, deduplicated_candidates).otherwise(
            F.col("challengers")
        )
        merged_entries = top_k_entries(
            F.concat("page", new_entries), REQUEST_ID, self._depth
        )
        # Truncate partial rankings at the last stored entry: unstored older requests may outrank candidates below it.
        last_stored_position = F.expr(
            f"nullif(array_position(merged.{REQUEST_ID}, try_element_at(page.{REQUEST_ID}, -1)), 0)"
        )
        valid_length = F.coalesce(
            F.when(~F.col("is_whole"), last_stored_position), F.lit(self._depth)
        )
        is_visible_page_unchanged = F.expr(
            f"slice(merged.{REQUEST_ID}, 1, {PAGE_SIZE}) = {_VISIBLE_IDS_EXPR}"
        )
        # The explode stops the optimizer from inlining the merge into the filter below and re-sorting for each reference.
        pages = (
            self.stored.read()
            .join(candidates, USER_ID)
            .withColumn("merged", F.explode_outer(F.array(merged_entries)))
        )
        pages = pages.withColumn("merged", F.slice("merged", 1, valid_length)).filter(
            f"merged.{REQUEST_ID} != page.{REQUEST_ID}"
        )
        self._store(
            pages.select(
                USER_ID,
                F.when(is_visible_page_unchanged, F.col("previous_ids"))
                .otherwise(F.expr(_VISIBLE_IDS_EXPR))
                .alias("previous_ids"),
                (F.col("is_whole") & (F.size("merged") < self._depth)).alias(
                    "is_whole"
                ),
                F.col("merged").alias("page"),
            )
        )
        self._posted.append(new_requests)

    def read(self) -> DataFrame:
        """Return one row per user and position, including the request's position before the page last changed."""
        previous_position_expr = f"int(nullif(array_position(previous_ids, {REQUEST_ID}), 0) - 1) AS previous_position"
        entries = self.stored.read().selectExpr(
            "*", f"posexplode(slice(page, 1, {PAGE_SIZE})) AS (position, entry)"
        )
        return entries.select("*", "entry.*").selectExpr(
            USER_ID, "position", REQUEST_ID, "score", previous_position_expr
        )

    def _ranked(self, users: DataFrame, requests: DataFrame) -> DataFrame:
        pages = self._release.ranker.with_pages(users, requests, self._depth)
        return pages.withColumn("is_whole", F.size("page") < self._depth)

    def _store(self, pages: DataFrame) -> None:
        self.stored.upsert(
            pages.withColumn("model_version", F.lit(self._release.model_version))
        )


def _find_removed_ids(stored_pages: DataFrame, taken_ids: DataFrame) -> DataFrame:
    """Return each distinct `ids` list with a taken request on its visible page, and all of its taken IDs as `lost`.

    Users with identical profiles have identical lists, so the lists are deduplicated before the lookup.
    """
    distinct_lists = pin(
        stored_pages.groupBy("ids").agg(F.min(USER_ID).alias("holder"))
    )
    exploded_ids = distinct_lists.selectExpr(
        "holder", f"posexplode(ids) AS (position, {REQUEST_ID})"
    )
    removals = lookup_join(exploded_ids, taken_ids, REQUEST_ID, "left_semi").groupBy(
        "holder"
    )
    removals = removals.agg(
        F.collect_list(REQUEST_ID).alias("lost"), F.min("position").alias("first_lost")
    )
    return distinct_lists.join(
        removals.filter(F.col("first_lost") < PAGE_SIZE), "holder"
    ).select("ids", "lost")

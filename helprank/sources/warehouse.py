"""Storage for all job outputs under one root directory, with tracking of the current release."""

import json
import uuid
from collections.abc import Callable, Mapping
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helprank.model.wide_deep import WideDeepModel
from helprank.operators.features import (
    build_open_request_features,
    build_request_features,
    build_user_features,
)
from helprank.operators.joins import create_empty_df
from helprank.operators.ranking import ItemCatalog, Ranker
from helprank.operators.release_log import ACCEPTED, ReleaseNames, get_release_decision
from helprank.schemas import (
    REQUEST_PROFILE_SCHEMA,
    TRAINING_SET_SCHEMA,
    USER_PROFILE_SCHEMA,
)
from helprank.session import run_concurrently, get_shared_dir
from helprank.sources.folders import Folder
from helprank.sources.models import ModelStore
from helprank.sources.snapshots import NameConflictError, SnapshotStore

_RUN_CONFIG_FILE = "recipe.json"
_MANIFEST_FILE = "release.json"
_MANIFEST_SCHEMA = "release_no bigint, model_version string, user_snapshot string, request_snapshot string"


class NothingPublished(LookupError):
    """No release has been published under this root."""


class ReleaseRefused(ValueError):
    """The release reuses an artifact name from the current release."""


class Warehouse:
    """Stores snapshots, models, releases and result tables. `root` defaults to a new shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Folder(
            spark, root or f"{get_shared_dir(spark)}/helprank-{uuid.uuid4().hex}"
        )
        self.training_sets = SnapshotStore(self.root / "dataset", TRAINING_SET_SCHEMA)
        self.users = SnapshotStore(self.root / "users", USER_PROFILE_SCHEMA)
        self.requests = SnapshotStore(
            self.root / "help-requests", REQUEST_PROFILE_SCHEMA
        )
        self.models = ModelStore(self.root / "models")
        self._manifests = self.root / "releases"
        self._current: Release | None = None

    def save(self, table: str, name: str, df: DataFrame) -> DataFrame:
        """Save `df` idempotently as snapshot `name` of `table` and read it back. See `SnapshotStore.ensure`."""
        return SnapshotStore(self.root / table, df.schema).ensure(name, df)

    def derive(
        self, table: str, name: str, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        """Read a result, computing and saving it first if it is missing. `name` must fully determine the result."""
        if self.has(table, name):
            return self.read(table, name)
        df = compute()
        return SnapshotStore(self.root / table, df.schema).keep_first(name, df)

    def has(self, table: str, name: str) -> bool:
        return (self.root / table / name).exists()

    def claim(self, version: str, run_config: Mapping) -> None:
        """Reserve a model version for a run config. Raises NameConflictError if it is in use without that config."""
        config_dir = self.root / "recipes" / version
        run_config = json.loads(json.dumps(run_config))
        if version not in self.models:
            with suppress(FileExistsError), config_dir.create() as staging:
                staging.write_json(_RUN_CONFIG_FILE, run_config)
        if (
            not config_dir.exists()
            or config_dir.read_json(_RUN_CONFIG_FILE) != run_config
        ):
            raise NameConflictError(
                f"model version {version} belongs to a run with other settings; choose another time"
            )

    def read(self, table: str, name: str) -> DataFrame:
        """Read a result written by `save`."""
        return self.spark.read.parquet((self.root / table / name).uri)

    def publish(self, names: ReleaseNames) -> "Release":
        """Publish a stored model, user snapshot and request snapshot as the current release by adding a manifest."""
        for name, store in zip(names, (self.models, self.users, self.requests)):
            if name is None or name not in store:
                raise FileNotFoundError(
                    f"cannot publish {name!r}: it is not in {store.folder.uri}"
                )
        release_no, current = self._newest_manifest()
        if (decision := get_release_decision(current, names)) != ACCEPTED:
            raise ReleaseRefused(f"{decision}: {names} cannot replace {current}")
        with (self._manifests / f"{release_no + 1:010d}").create() as staging:
            staging.write_json(
                _MANIFEST_FILE, {"release_no": release_no + 1, **names._asdict()}
            )
        return Release(self, names)

    def publish_once(self, names: ReleaseNames) -> "Release":
        """Publish a release idempotently, skipping it if it has ever been published."""
        return (
            Release(self, names) if self.was_published(names) else self.publish(names)
        )

    def was_published(self, names: ReleaseNames) -> bool:
        return (
            not self.releases()
            .filter(F.array(*ReleaseNames._fields) == F.lit(list(names)))
            .isEmpty()
        )

    def current_release(self) -> "Release":
        """Return the latest release. The manifest is read on every call, but the model is loaded only once."""
        release_no, names = self._newest_manifest()
        if release_no == 0:
            raise NothingPublished(f"no model is published under {self.root.uri}")
        if self._current is None or self._current.names != names:
            self._current = Release(self, names)
        return self._current

    def previous_release(self) -> "Release":
        """Return the release that the current one replaced."""
        release_no, names = self._newest_manifest(skipped=1)
        if release_no == 0:
            raise NothingPublished(
                f"no earlier release is published under {self.root.uri}"
            )
        return Release(self, names)

    def releases(self) -> DataFrame:
        """Return all published releases, numbered from 1."""
        paths = [(self._manifests / name).uri for name in self._manifests.children()]
        if not paths:
            return create_empty_df(self.spark, _MANIFEST_SCHEMA)
        return self.spark.read.schema(_MANIFEST_SCHEMA).json(paths, multiLine=True)

    def _newest_manifest(self, skipped: int = 0) -> tuple[int, ReleaseNames]:
        if len(manifest_dirs := self._manifests.children()) <= skipped:
            return 0, ReleaseNames()
        manifest = (self._manifests / manifest_dirs[-1 - skipped]).read_json(
            _MANIFEST_FILE
        )
        return manifest.pop("release_no"), ReleaseNames(**manifest)


@dataclass(frozen=True)
class Release:
    """An immutable release that remains readable after a newer one is published.

    User and request features are materialized on first use, so later jobs and batches skip text parsing and hashing.
    """

    warehouse: Warehouse
    names: ReleaseNames

    @property
    def model_version(self) -> str:
        return self.names.model_version

    @property
    def label(self) -> str:
        """The directory name for data derived from this release."""
        return "+".join(reversed(self.names))

    @cached_property
    def model(self) -> WideDeepModel:
        return self.warehouse.models.load(self.model_version)

    @cached_property
    def user_profiles(self) -> DataFrame:
        return self.warehouse.users.read(self.names.user_snapshot)

    @cached_property
    def request_profiles(self) -> DataFrame:
        return self.warehouse.requests.read(self.names.request_snapshot)

    @property
    def users(self) -> DataFrame:
        """User features encoded for this release's model, excluding PII columns."""
        return self._candidates[0]

    @property
    def open_requests(self) -> DataFrame:
        return self._candidates[1]

    @cached_property
    def requests(self) -> DataFrame:
        """Features of all requests, open or taken, encoded for this release's model."""
        return self.derive(
            "encoded-requests",
            lambda: build_request_features(self.request_profiles, self.model.spec),
        )

    @cached_property
    def ranker(self) -> Ranker:
        return Ranker(self.model)

    @cached_property
    def catalogue(self) -> ItemCatalog:
        """The catalog of open requests, built once and reused for this release's rankings in this process."""
        return self.ranker.catalogue(self.open_requests)

    def derive(self, table: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return a result that depends only on this release, materializing it with the model version on first use."""
        version = F.lit(self.model_version)
        stored_df = self.warehouse.derive(
            table, self.label, lambda: compute().withColumn("model_version", version)
        )
        return stored_df.drop("model_version")

    def derived(self, table: str) -> DataFrame | None:
        """Return the result that `derive` materialized in `table`, or None if there is none."""
        if not self.warehouse.has(table, self.label):
            return None
        return self.warehouse.read(table, self.label).drop("model_version")

    @cached_property
    def _candidates(self) -> list[DataFrame]:
        spec = self.model.spec
        return run_concurrently(
            self.warehouse.spark,
            lambda: self.derive(
                "encoded-users", lambda: build_user_features(self.user_profiles, spec)
            ),
            lambda: self.derive(
                "encoded-open-requests",
                lambda: build_open_request_features(self.request_profiles, spec),
            ),
        )

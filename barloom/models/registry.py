"""Model registry that tracks the registered versions and the served version for each registry name.

Updates return a new registry DataFrame and leave the input unchanged.
"""

import itertools
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    coalesce,
    col,
    current_timestamp,
    first,
    lit,
    struct,
    when,
)

from barloom.functions.formulas import with_formulas
from barloom.models.trees import TreeModel, load_model
from barloom.schemas import FEATURES, REGISTRY_SCHEMA
from barloom.sources.batch_table import list_completed_ids, write_once
from barloom.sources.files import ManagedFolder, SharedPath
from barloom.sources.tables import exists, create_literal_table

REGISTRY_TABLE = "model_registry"
DEFAULT_REGISTRY = "main"
DEFAULT_VERSION = "legacy"
FIRST_VERSION = "v1.0"
MAX_REGISTRIES = 10_000

# Substrings of Spark errors that indicate a non-Parquet file, a truncated file or a schema mismatch.
_CORRUPTION_MARKERS = (
    "is not a Parquet file",
    "can not read class",
    "ParquetDecodingException",
    "DATA_TYPE_MISMATCH",
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Resolution:
    """The model a registry serves and the version to assign to its next model."""

    model_version: str = DEFAULT_VERSION
    chosen_by: str = "default"
    model_path: str | None = None
    metrics_path: str | None = None
    next_version: str = FIRST_VERSION
    features: Sequence[str] | None = None

    @property
    def feature_order(self) -> Sequence[str]:
        return FEATURES if self.features is None else self.features


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Load the latest complete snapshot at ``path``, or the unversioned table there, into memory.

    The result does not depend on the source files. Corrupt snapshots fall back to earlier ones, and the result
    is empty if the registry is missing or no readable copy exists. Other errors may be transient, so they are
    raised rather than treated as an empty registry.
    """
    folder = SharedPath(spark.sparkContext, path)
    snapshot_paths = [
        [f"{path}/snapshot={snapshot_id}"]
        for snapshot_id in reversed(list_completed_ids(spark, path, "snapshot"))
    ]
    unversioned_paths = (
        folder.glob("*.parquet")
        if folder.glob("snapshot=*")
        else [path] * folder.exists()
    )
    for paths in filter(None, [*snapshot_paths, unversioned_paths]):
        try:
            table = (
                spark.read.schema(REGISTRY_SCHEMA)
                .parquet(*paths)
                .limit(MAX_REGISTRIES + 1)
                .toArrow()
            )
        except (PySparkException, Py4JJavaError) as error:
            if not any(marker in str(error) for marker in _CORRUPTION_MARKERS):
                raise
            log.warning("the registry at %s is damaged, and is passed over", paths[0])
        else:
            if table.num_rows > MAX_REGISTRIES:
                raise ValueError(f"more than {MAX_REGISTRIES} registries")
            return spark.createDataFrame(table, REGISTRY_SCHEMA)
    return create_literal_table(spark, [], REGISTRY_SCHEMA)


def write_registry(registries: DataFrame, output_dir: str) -> DataFrame:
    """Write a new registry snapshot. Earlier snapshots are retained, so an interrupted write loses no data."""
    spark = registries.sparkSession
    path = f"{output_dir}/{REGISTRY_TABLE}"
    snapshot_id = max(list_completed_ids(spark, path, "snapshot"), default=-1) + 1
    write_once(registries.coalesce(1), f"{path}/snapshot={snapshot_id}")
    return read_registry(spark, path)


def new_model_folder(spark: SparkSession, output_dir: str, version: str) -> str:
    """Return ``<output_dir>/models/<version>``, with a numeric suffix if needed to avoid overwriting a saved model."""
    names = (
        version if attempt == 1 else f"{version}-{attempt}"
        for attempt in itertools.count(1)
    )
    unused_path = next(
        path
        for name in names
        if not exists(spark, path := f"{output_dir}/models/{name}")
    )
    return ManagedFolder(spark.sparkContext, unused_path).qualified


def resolve_all(registries: DataFrame) -> DataFrame:
    """Return one row per registry with the ``Resolution`` fields as columns.

    An override takes precedence over the active version. If it is not registered, the default model is served.
    """
    requested_df = with_formulas(
        registries,
        _source="IF(override_version != '', 'override', 'active')",
        _wanted="coalesce(nullif(override_version, ''), nullif(active_version, ''))",
    )
    version_number_sql = (
        r"try_cast(regexp_extract(v.model_version, r'\Av(\d+(?:\.\d+)?)\z') AS double)"
    )
    resolved_df = with_formulas(
        requested_df,
        _entry="try_element_at(filter(versions, v -> v.model_version = _wanted), -1)",
        _highest=f"coalesce(array_max(transform(versions, v -> {version_number_sql})), 0)",
    )
    return resolved_df.selectExpr(
        "registry_name",
        f"coalesce(_entry.model_version, '{DEFAULT_VERSION}') AS model_version",
        "IF(_entry IS NULL, 'default', _source) AS chosen_by",
        "_entry.model_path",
        "_entry.metrics_path",
        "concat('v', format_number(_highest + 1, '0.0')) AS next_version",
        "_entry.features",
    )


def resolve(registries: DataFrame, name: str = DEFAULT_REGISTRY) -> Resolution:
    """Resolve the named registry's served model, or return the defaults if the registry does not exist."""
    row = resolve_all(_filter_by_name(registries, name)).drop("registry_name").first()
    return Resolution(**row.asDict()) if row else Resolution()


def load_served_model(
    registries: DataFrame, trees: DataFrame | None = None, name: str = DEFAULT_REGISTRY
) -> TreeModel:
    """Load the served model from ``trees`` if given, otherwise from the path in its registry entry."""
    resolution = resolve(registries, name)
    spark = registries.sparkSession
    if trees is None:
        if not resolution.model_path or not exists(spark, resolution.model_path):
            raise LookupError(f"no saved trees for model {resolution.model_version}")
        trees = spark.read.parquet(resolution.model_path)
    return load_model(trees, resolution.model_version)


def load_chosen_model(
    spark: SparkSession,
    path: str | None,
    pinned_version: str | None = None,
    trees: DataFrame | None = None,
) -> TreeModel:
    """Load the model served by the registry at ``path``, using ``pinned_version`` as the override if given."""
    if not path:
        raise ValueError("no model registry is named")
    registries = read_registry(spark, path)
    return load_served_model(
        pin_version(registries, pinned_version) if pinned_version else registries, trees
    )


def pin_version(
    registries: DataFrame, version: str | None, name: str = DEFAULT_REGISTRY
) -> DataFrame:
    """Set the named registry's override, or clear it if ``version`` is ``None``."""
    override = when(col("registry_name") == name, lit(version)).otherwise(
        col("override_version")
    )
    return registries.withColumn("override_version", override)


def activate(
    registries: DataFrame, version: str, name: str = DEFAULT_REGISTRY
) -> DataFrame:
    """Activate a registered version. Raise ``LookupError`` if the registry or version does not exist."""
    version_check = (
        _filter_by_name(registries, name)
        .select(array_contains("versions.model_version", version))
        .first()
    )
    if version_check is None:
        raise LookupError(f"there is no registry named {name}")
    if not version_check[0]:
        raise LookupError(f"registry {name} does not list version {version}")
    is_target = col("registry_name") == name
    return registries.withColumn(
        "active_version", when(is_target, version).otherwise(col("active_version"))
    )


def register(
    registries: DataFrame,
    version: str,
    features: Sequence[str],
    model_path: str,
    metrics_path: str,
    name: str = DEFAULT_REGISTRY,
) -> DataFrame:
    """Append a version to the named registry and activate it, creating the registry if needed."""
    entry = struct(
        lit(version).alias("model_version"),
        current_timestamp().alias("created_at"),
        lit(list(features)).alias("features"),
        lit(model_path).alias("model_path"),
        lit(metrics_path).alias("metrics_path"),
    )
    updated_df = _filter_by_name(registries, name).agg(
        lit(name).alias("registry_name"),
        lit(version).alias("active_version"),
        first("override_version").alias("override_version"),
        coalesce(array_append(first("versions"), entry), array(entry)).alias(
            "versions"
        ),
    )
    return registries.where(col("registry_name") != name).unionByName(updated_df)


def _filter_by_name(registries: DataFrame, name: str) -> DataFrame:
    return registries.where(col("registry_name") == name)

"""Numbered, immutable versions of a dataset.

Each write goes to a new folder ``v000001``, ``v000002``, ... and is committed only once its
``_manifest.json`` exists. Readers use the latest committed version, so failed or in-progress writes
are invisible. Data written by earlier runs is never modified or deleted.

Datasets that must be committed atomically reference a shared *run file* in their manifests. This
commit marker is written last, and the manifests take effect only once it exists.
"""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pestle.errors import NotPublishedError
from pestle.sources import csv_files
from pestle.storage import Folder, join_path

MANIFEST_FILE = "_manifest.json"
VERSION_NAME_PATTERN = re.compile(r"v[0-9]+")
WRITE_OPTIONS = {"parquet": {}, "csv": csv_files.WRITE_OPTIONS}
READ_OPTIONS = {"parquet": {}, "csv": csv_files.READ_OPTIONS}


@dataclass(frozen=True)
class Layer:
    """Metadata for one version folder. ``partitions`` lists the partition values it overwrites, or is None for all."""

    name: str
    row_count: int
    partitions: Sequence[str] | None = None


@dataclass(frozen=True)
class Manifest:
    """The layers that make up the current dataset, oldest first.

    ``position`` is the last processed input position: a batch id, load number or run time. ``state`` holds
    any additional JSON-serializable writer state. ``run_file`` is relative to the dataset's location.
    """

    schema: StructType
    layers: Sequence[Layer]
    position: int | None = None
    state: Mapping[str, object] = field(default_factory=dict)
    run_file: str | None = None


class VersionStore:
    """Manages the version folders under one location. Assumes a single writer."""

    def __init__(
        self, spark: SparkSession, location: str, file_format: str = "parquet"
    ):
        self.spark = spark
        self.location = str(location)
        self.file_format = file_format
        self._folder = Folder(spark, location)

    def stage(self, df: DataFrame, partition_by: Sequence[str] = ()) -> Layer:
        """Write ``df`` to a new version folder, preserving row order. Readers do not see it until it is committed."""
        latest_version = max((int(name[1:]) for name in self._names()), default=0)
        name = f"v{latest_version + 1:06d}"
        observation = Observation()
        df.observe(observation, F.count("*").alias("rows")).write.save(
            join_path(self.location, name),
            format=self.file_format,
            partitionBy=list(partition_by) or None,
            **WRITE_OPTIONS[self.file_format],
        )
        return Layer(name, observation.get["rows"])

    def commit(self, manifest: Manifest) -> None:
        """Commit the manifest as the current version. Its last layer must be the one just staged."""
        content = {
            "schema": manifest.schema.jsonValue(),
            "layers": [asdict(layer) for layer in manifest.layers],
            "position": manifest.position,
            "state": manifest.state,
            "run_file": manifest.run_file,
        }
        self._folder.create_text(
            join_path(manifest.layers[-1].name, MANIFEST_FILE), json.dumps(content)
        )

    def current(self) -> Manifest | None:
        """Return the latest committed manifest, or None if nothing has been committed."""
        for name in reversed(self._names()):
            if not self._folder.has(join_path(name, MANIFEST_FILE)):
                continue
            content = json.loads(self._folder.read_text(join_path(name, MANIFEST_FILE)))
            schema, layers = StructType.fromJson(content.pop("schema")), content.pop(
                "layers"
            )
            manifest = Manifest(schema, [Layer(**layer) for layer in layers], **content)
            if manifest.run_file is None or self._folder.has(manifest.run_file):
                return manifest
        return None

    def require_current(self) -> Manifest:
        """Return the latest committed manifest, or raise :class:`NotPublishedError` if there is none."""
        manifest = self.current()
        if manifest is None:
            raise NotPublishedError(f"nothing has been published to {self.location}")
        return manifest

    def read(self, schema: StructType, *layers: Layer) -> DataFrame:
        """Read the given layers into one DataFrame."""
        reader = (
            self.spark.read.format(self.file_format)
            .schema(schema)
            .options(**READ_OPTIONS[self.file_format])
        )
        return reader.load(
            [join_path(self.location, layer.name) for layer in layers]
        ).select(*schema.names)

    def superseded(self) -> list[str]:
        """Return the older version folders that the current manifest does not reference."""
        manifest = self.current()
        if manifest is None:
            return []
        names = self._names()
        active_names = [layer.name for layer in manifest.layers]
        return [
            join_path(self.location, name)
            for name in names[: names.index(active_names[-1])]
            if name not in active_names
        ]

    def _names(self) -> list[str]:
        return sorted(
            filter(VERSION_NAME_PATTERN.fullmatch, self._folder.names()),
            key=lambda name: int(name[1:]),
        )

"""Model registry that stores models by name and version."""

from pyspark.sql import SparkSession

from tipforge.functions.sql_text import sanitize_name
from tipforge.ml.scoring import TipModel
from tipforge.sources.versions import VersionedFolder, generate_unique_name


class ModelRegistry:
    """File-based registry of named models. Earlier versions remain loadable."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def register(self, name: str, model: TipModel, run_id: str | None = None) -> int:
        """Save a model as the next version of ``name`` and return the version number."""
        versions = self._versions(name)
        folder = generate_unique_name()
        model.save(self.spark, f"{versions.root}/{folder}")
        return versions.publish({"name": name, "folder": folder, "run_id": run_id})

    def load(self, name: str, version: int | None = None) -> TipModel:
        """Load the given version of a model, defaulting to the latest."""
        versions = self._versions(name)
        manifest = versions.latest() if version is None else versions.manifest(version)
        if manifest is None:
            raise FileNotFoundError(f"No model is registered as '{name}'.")
        return TipModel.load(self.spark, f"{versions.root}/{manifest['folder']}")

    def _versions(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/{sanitize_name(name)}")

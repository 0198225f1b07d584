"""The page store: features, appearances, predictions and the model.

A store is a folder on any Hadoop-compatible file system::

    <root>/features/<version>/        features rows (measured pages)
    <root>/appearances/<version>/     observed in-link counts
    <root>/predictions/<version>/     truncated model answers, kept apart
    <root>/model/<version>/           fitted models, the latest committed one in use

Each table's current contents are its highest version folder that Spark
committed (it holds ``_SUCCESS``). Replacing a table writes the next version,
so a job may read a table and replace it in the same plan, and readers never
see a half-written replacement. Appends add files to the current version.
Observed counts and predictions are separate tables so that training only
ever learns from observed counts; lookups read both. These tables are cut into
folders by URL (``url_parts``), so that looking up a small batch reads a small
part of them.

A store can also be opened over ``given`` tables. Those are read where they
lie, and appended rows go to the store's own folder beside them, until a
replacement takes the place of both.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from .url_parts import read_parts, rows_of, write_parts

TABLE_SCHEMAS = {
    "features": schemas.FEATURES,
    "appearances": schemas.APPEARANCES,
    "predictions": schemas.APPEARANCES,
    "rejections": schemas.REJECTIONS,
    "evaluations": schemas.EVALUATIONS,
}

#: Tables that lookups search by URL.
BY_URL = ("features", "appearances", "predictions")


class PageStore:
    def __init__(self, spark: SparkSession, root: str, given: dict[str, DataFrame] | None = None, parts: int | None = None):
        self.spark = spark
        self.parts = parts
        self.given = dict(given or {})
        self.root = root.rstrip("/")

    # -- file system --------------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return fs.exists(p)

    def _versions(self, table: str, committed_only: bool = True) -> list[int]:
        fs, p = self._fs_path(f"{self.root}/{table}")
        if not fs.exists(p):
            return []
        versions = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if status.isDirectory() and name.isdigit():
                if not committed_only or fs.exists(status.getPath().suffix("/_SUCCESS")):
                    versions.append(int(name))
        return sorted(versions)

    def _committed_versions(self, table: str) -> list[int]:
        return self._versions(table)

    def _version_path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/{version:08d}"

    def current_path(self, table: str) -> str | None:
        versions = self._committed_versions(table)
        return self._version_path(table, versions[-1]) if versions else None

    # -- tables -------------------------------------------------------------
    def read(self, table: str) -> DataFrame:
        """The table's committed rows; an empty frame before its first write."""
        names = TABLE_SCHEMAS[table].fieldNames()
        given, own = self.given.get(table), self._own(table)
        return own.select(*names) if given is None else given.select(*names).unionByName(own.select(*names))

    def _own(self, table: str) -> DataFrame:
        path = self.current_path(table)
        schema = TABLE_SCHEMAS[table]
        return self.spark.createDataFrame([], schema) if path is None else read_parts(self.spark, path, schema)

    def find(self, table: str, keys: DataFrame) -> DataFrame:
        """The table's committed rows for the URLs of ``keys``, which should be stored and few."""
        names = TABLE_SCHEMAS[table].fieldNames()
        given, own = self.given.get(table), rows_of(self._own(table), keys).select(*names)
        return own if given is None else rows_of(given.select(*names), keys).unionByName(own)

    def replace(self, table: str, df: DataFrame) -> str:
        """Write ``df`` as the table's next version: one commit."""
        path = self._write_next(table, df)
        self.given.pop(table, None)
        return path

    def _write_next(self, table: str, df: DataFrame) -> str:
        """Write a new version.

        The version number passes every existing folder, committed or not,
        so a half-written version left by a stopped job is never reused.
        """
        versions = self._versions(table, committed_only=False)
        nxt = (versions[-1] + 1) if versions else 0
        path = self._version_path(table, nxt)
        self._write(table, df, path)
        return path

    def _write(self, table: str, df: DataFrame, path: str) -> None:
        df = df.select(*TABLE_SCHEMAS[table].fieldNames())
        if table in BY_URL:
            write_parts(df, path, self.parts)
        else:
            df.write.mode("append").parquet(path)

    def append(self, table: str, df: DataFrame) -> None:
        """Add ``df``'s rows to the current version, creating it if needed."""
        path = self.current_path(table)
        if path is None:
            self._write_next(table, df)
            return
        self._write(table, df, path)

    def answers(self) -> DataFrame:
        """Stored in-link counts, observed and predicted: url, appearances."""
        return self.read("appearances").unionByName(self.read("predictions"))

    def find_answers(self, keys: DataFrame) -> DataFrame:
        """Stored in-link counts, observed and predicted, of the URLs of ``keys``."""
        return self.find("appearances", keys).unionByName(self.find("predictions", keys))

    # -- model --------------------------------------------------------------
    @property
    def model_path(self) -> str:
        """The folder holding every saved model version."""
        return f"{self.root}/model"

    def _committed_model(self) -> str | None:
        fs, p = self._fs_path(self.model_path)
        if not fs.exists(p):
            return None
        committed = [
            status.getPath().getName()
            for status in fs.listStatus(p)
            if status.getPath().getName().isdigit() and fs.exists(status.getPath().suffix("/_SUCCESS"))
        ]
        return f"{self.model_path}/{max(committed)}" if committed else None

    def save_model(self, model: PipelineModel) -> str:
        """Save ``model`` as the next model version and return its folder.

        The version is marked committed only after every stage is written,
        so a save stopped half-way is never loaded, and earlier versions stay.
        """
        fs, p = self._fs_path(self.model_path)
        taken = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
        versions = [int(name) for name in taken if name.isdigit()]
        path = f"{self.model_path}/{(max(versions) + 1) if versions else 0:08d}"
        model.write().save(path)
        marker_fs, marker = self._fs_path(f"{path}/_SUCCESS")
        marker_fs.create(marker, False).close()
        return path

    def has_model(self) -> bool:
        return self._committed_model() is not None

    def load_model(self) -> PipelineModel:
        """The most recently committed model."""
        path = self._committed_model()
        if path is None:
            raise FileNotFoundError(f"no committed model under {self.model_path}")
        return PipelineModel.load(path)

    # -- setup --------------------------------------------------------------
    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str,
        features: DataFrame | None = None,
        appearances: DataFrame | None = None,
        parts: int | None = None,
    ) -> "PageStore":
        """A store at ``root`` whose tables start as the given frames, cut into ``parts`` folders by URL."""
        store = cls(spark, root, parts=parts)
        if features is not None:
            store.replace("features", features)
        if appearances is not None:
            store.replace("appearances", appearances)
        return store

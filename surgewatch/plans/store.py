"""Stage storage for resumable runs.

Each stage output is a Parquet folder under the run folder. A stage is written
to a hidden temporary folder and renamed into place only after Spark wrote its
_SUCCESS marker, so a stopped run never leaves a partial stage behind, and a
restarted run can tell finished stages from unfinished ones by their folders.
Renames go through the Hadoop FileSystem API, so the same code works on HDFS
and on the local file system.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMA_FILE = "_schema.json"
RUN_FILE = "_run.json"


class StageStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def done(self, name: str) -> bool:
        return self.exists(f"{self.path(name)}/_SUCCESS")

    def completed(self, names) -> list[str]:
        return [n for n in names if self.done(n)]

    def write(self, name: str, df: DataFrame, partition_by=None) -> DataFrame:
        """Write `df` as stage `name` (atomically) and return it read back."""
        tmp = f"{self.root}/_incomplete/{name}-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        try:
            writer.parquet(tmp)
            self._write_text(f"{tmp}/{SCHEMA_FILE}", df.schema.json())
        except BaseException:
            self._fs.delete(self._Path(tmp), True)  # made by this very call
            raise
        self._fs.mkdirs(self._Path(self.root))
        if not self._fs.rename(self._Path(tmp), self._Path(self.path(name))):
            raise OSError(f"could not move stage {name} into place")
        return self.read(name)

    def commit(self, tmp: str, final: str) -> None:
        """Move a fully written folder into place with one rename."""
        parent = final.rsplit("/", 1)[0]
        self._fs.mkdirs(self._Path(parent))
        if not self._fs.rename(self._Path(tmp), self._Path(final)):
            raise OSError(f"could not commit {final}")

    def read(self, name: str) -> DataFrame:
        """Read a stage with the schema it was written with, so an empty
        stage (no data files) reads back as an empty frame of that schema."""
        path = self.path(name)
        schema_path = f"{path}/{SCHEMA_FILE}"
        if self.exists(schema_path):
            schema = T.StructType.fromJson(json.loads(self._read_text(schema_path)))
            return self.spark.read.schema(schema).parquet(path)
        return self.spark.read.parquet(path)

    def _write_text(self, path: str, text: str) -> None:
        out = self._fs.create(self._Path(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def _read_text(self, path: str) -> str:
        jvm = self.spark.sparkContext._jvm
        stream = self._fs.open(self._Path(path))
        try:
            return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def stage(self, name: str, compute, partition_by=None) -> DataFrame:
        """Read a finished stage back, or compute, write and read it."""
        if self.done(name):
            return self.read(name)
        return self.write(name, compute(), partition_by)

    def text_stage(self, name: str, lines: DataFrame) -> str:
        """Write a single text column as text files, unless that is done
        already, and return their folder."""
        path = self.path(name)
        if not self.done(name):
            tmp = f"{self.root}/_incomplete/{name}-{uuid.uuid4().hex[:12]}"
            lines.write.mode("errorifexists").text(tmp)
            self.commit(tmp, path)
        return path

    def file_states(self, df: DataFrame) -> list[str]:
        """Path, size and modification time of each file that `df` reads, so
        that a file overwritten in place counts as another one."""
        uri = self.spark.sparkContext._jvm.java.net.URI
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        states = []
        for file in sorted(df.inputFiles()):
            path = self._Path(uri(file))
            state = path.getFileSystem(conf).getFileStatus(path)
            states.append(f"{file} {state.getLen()} {state.getModificationTime()}")
        return states

    def start_run(self, inputs: dict) -> None:
        """Begin or resume the run that `inputs` describe. A folder that holds
        stages of any other run is moved aside first."""
        described = json.dumps(inputs, sort_keys=True, default=str)
        manifest = f"{self.root}/{RUN_FILE}"
        if self.exists(self.root):
            if self.exists(manifest) and self._read_text(manifest) == described:
                return
            self.back_up()
        self._fs.mkdirs(self._Path(self.root))
        self._write_text(manifest, described)

    def back_up(self) -> str | None:
        """Move a previous run's folder aside (kept, never deleted)."""
        if not self.exists(self.root):
            return None
        target = f"{self.root}.backup-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:6]}"
        if not self._fs.rename(self._Path(self.root), self._Path(target)):
            raise OSError("could not keep the previous run as a backup")
        return target

"""Tables that change in one step: folders of rows, and a small file that lists those that count.

A table is a folder. Every write puts its rows into a new subfolder of it and then adds a version: a
JSON file with the schema and the list of subfolders that make up the table from now on. Readers take
the newest version, so they see all of a write or nothing of it, whenever it is cut off. Nothing is
changed or deleted afterwards; a version that was read stays readable.

Two writers that build on the same version can't both add the next one: the later one gets
``VersionTaken`` and has to start from the newer version. On HDFS and local disks this is exact. An
object store without a rename that refuses to overwrite needs one writer per table.
"""

from __future__ import annotations

import functools
import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOAD = "_load"
VERSION_FILE = re.compile(r"version_(\d{12})\.json$")


class VersionTaken(RuntimeError):
    """Another writer has added the version that this one was about to add."""


@dataclass(frozen=True)
class Version:
    """What a table consists of: its columns, and folders below its own or, with a full path, elsewhere.

    A version without ``columns`` says that the table is dropped.
    """

    number: int = 0
    columns: str | None = None
    folders: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromJson(json.loads(self.columns))


def _hadoop(spark: SparkSession, path: str):
    """A Hadoop path, and the file system that it lies in."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, as other sessions can find it."""
    hpath, system = _hadoop(spark, path)
    return system.makeQualified(hpath).toString()


def newest(spark: SparkSession, path: str) -> Version:
    """The newest version of the table in ``path``; one with number 0 and no columns if there is none."""
    pattern, system = _hadoop(spark, f"{path}/version_*.json")
    found = [f.getPath() for f in system.globStatus(pattern) or () if VERSION_FILE.search(f.getPath().getName())]
    if not found:
        return Version()
    stream = system.open(max(found, key=lambda p: p.getName()))
    try:
        held = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    return Version(held["number"], held["columns"], tuple(held["folders"]), tuple(held["partition_by"]))


def commit(spark: SparkSession, path: str, version: Version) -> Version:
    """Make ``version``, changed from the one with its number, the next version of the table."""
    version = replace(version, number=version.number + 1)
    jvm = spark.sparkContext._jvm
    target, system = _hadoop(spark, f"{path}/version_{version.number:012d}.json")
    draft, _ = _hadoop(spark, f"{path}/_draft_{uuid.uuid4().hex}")
    stream = system.create(draft)
    stream.write(json.dumps(asdict(version)).encode())
    stream.close()
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        system.getUri(), spark.sparkContext._jsc.hadoopConfiguration()
    )
    plain = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        files.rename(system.makeQualified(draft), system.makeQualified(target), plain)
    except Py4JJavaError as error:
        system.delete(draft, False)
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
            raise VersionTaken(f"version {version.number} of {path}") from error
        raise
    return version


def write_folder(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` into a new folder of the table in ``path``; it counts once a version lists it."""
    folder = f"{LOAD}=load_{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(f"{path}/{folder}")
    return folder


def read_version(spark: SparkSession, path: str, version: Version, folders: Sequence[str] | None = None) -> DataFrame:
    """The rows of a version, or of those of its ``folders`` that are named."""
    folders = version.folders if folders is None else folders
    schema = version.schema
    own = [f"{path}/{f}" for f in folders if f.startswith(LOAD)]
    parts = [spark.read.schema(schema).parquet(f) for f in folders if not f.startswith(LOAD)]
    if own:
        parts.append(spark.read.schema(schema).option("basePath", path).parquet(*own))
    if not parts:
        return spark.createDataFrame([], schema)
    return functools.reduce(DataFrame.union, (p.select(*(f"`{c}`" for c in schema.names)) for p in parts))

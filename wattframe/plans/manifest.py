"""Tables that change in one step: data folders, and numbered entries that say which of them count.

A writer first writes new data folders, which no reader looks at, and then
publishes an entry that names them.  Entries appear whole or not at all, so a
job that stops anywhere leaves the table as it was.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

FOLDER = "_manifest"


class PublishedMeanwhile(RuntimeError):
    """Another writer published an entry first; read the table again and repeat the change."""


def _listed(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{path}/{FOLDER}")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(n for n in names if n.endswith(".json"))


def current_entry(spark: SparkSession, path: str) -> tuple[int, dict]:
    """Number and content of the table's latest entry; 0 and an empty one for a new table."""
    names = _listed(spark, path)
    if not names:
        return 0, {}
    content = spark.read.text(f"{path}/{FOLDER}/{names[-1]}", wholetext=True).first()[0]
    return int(names[-1].removesuffix(".json")), json.loads(content)


def publish(spark: SparkSession, path: str, after: int, content: dict) -> None:
    """Make ``content`` the entry that follows number ``after``."""
    context = spark.sparkContext
    jvm, conf = context._jvm, context._jsc.hadoopConfiguration()
    hadoop_path = jvm.org.apache.hadoop.fs.Path
    target = hadoop_path(f"{path}/{FOLDER}/{after + 1:010d}.json")
    draft = hadoop_path(f"{path}/{FOLDER}/{uuid.uuid4().hex}.draft")
    out = draft.getFileSystem(conf).create(draft, False)
    out.write(bytearray(json.dumps(content).encode()))
    out.close()
    # unlike FileSystem's, this rename never replaces a file
    options = context._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    try:
        files.rename(draft, target, options)
    except Exception as error:
        if f"{after + 1:010d}.json" in _listed(spark, path):
            raise PublishedMeanwhile(f"{target} exists") from error
        raise

"""A Parquet warehouse of versioned tables, and CSV extracts.

Each table is a folder of write generations plus a numbered manifest naming the
live ones. A write adds a generation and then commits the next manifest, so:

* readers always see a complete table (a failed write leaves no manifest),
* a full replace or a rewrite of one version partition is a manifest swap,
* a job may read a table and write it back in the same plan,
* nothing is ever deleted: superseded generations stay until an operator
  removes them explicitly.

Partitioned tables keep ``<column>=<value>/<generation>/`` folders so Spark
discovers the partition column and prunes partitions from filters on it.
Bucketed tables add a hash bucket level, ``<column>=<value>/vbucket=<b>/``,
so a rewrite can replace single buckets of a partition.

A table can also start from an existing Parquet table elsewhere, attached
without copying: the manifest names it as an external entry, later partition
rewrites exclude the rewritten partitions from it, and it is only ever read.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gasledger.tables import (
    BUCKET_COLUMN,
    BUCKETS,
    PARTITION_COLUMNS,
    SCHEMAS,
    SORT_COLUMNS,
    SURROGATE_IDS,
    dependants,
)


def bucket_of(name: str):
    """The bucket expression of a bucketed table (non-negative hash modulo)."""
    column, count = BUCKETS[name]
    return F.pmod(F.col(column), F.lit(count)).cast("int")


class Warehouse:
    """Tables under one root folder (typically below ``spark.checkpoint.dir``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._io = jvm.org.apache.commons.io.IOUtils
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # -- manifest ----------------------------------------------------------
    def _dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs(self, path: str):
        return self._Path(path).getFileSystem(self._conf)

    def _manifest(self, name: str) -> tuple[int, list[dict]]:
        seq, body = self._manifest_body(name)
        return seq, body.get("entries", [])

    def _manifest_body(self, name: str) -> tuple[int, dict]:
        folder = self._dir(name)
        statuses = self._fs(folder).globStatus(self._Path(f"{folder}/_manifest-*.json"))
        if not statuses:
            return 0, {}
        latest = max(str(s.getPath().getName()) for s in statuses)
        seq = int(latest[len("_manifest-") : -len(".json")])
        stream = self._fs(folder).open(self._Path(f"{folder}/{latest}"))
        try:
            text = self._io.toString(stream, "UTF-8")
        finally:
            stream.close()
        return seq, json.loads(text)

    def _commit(self, name: str, seq: int, entries: list[dict], max_id: int | None = None) -> None:
        path = f"{self._dir(name)}/_manifest-{seq + 1:010d}.json"
        doc = {"table": name, "entries": entries}
        if max_id is not None:
            doc["max_id"] = max_id
        body = json.dumps(doc, sort_keys=True).encode("utf-8")
        # Create-if-absent: a concurrent writer that committed first makes this fail.
        out = self._fs(path).create(self._Path(path), False)
        try:
            out.write(bytearray(body))
        finally:
            out.close()

    # -- ids ---------------------------------------------------------------
    @staticmethod
    def _id_column(name: str) -> str | None:
        return SURROGATE_IDS.get(name)

    def max_id(self, name: str) -> int:
        """Largest id of a table, 0 when empty.

        Each commit records it in the manifest (from the rows it writes), so
        only a table attached from elsewhere is ever scanned for it, once.
        """
        _, body = self._manifest_body(name)
        if "max_id" in body:
            return int(body["max_id"])
        column = self._id_column(name)
        value = self.read(name).agg(F.max(column)).first()[0] if column else None
        return int(value) if value is not None else 0

    def _max_of(self, name: str, entries: list[dict]) -> int | None:
        """Largest id among freshly written generation entries."""
        column = self._id_column(name)
        if column is None or not entries:
            return None
        schema = SCHEMAS[name]
        reader = self.spark.read.schema(T.StructType([schema[column]]))
        if PARTITION_COLUMNS.get(name) is not None:
            reader = reader.option("basePath", self._dir(name))
        value = reader.parquet(*[f"{self._dir(name)}/{e['path']}" for e in entries]).agg(F.max(column)).first()[0]
        return int(value) if value is not None else None

    def _next_max(self, name: str, keep_previous: bool, written: list[dict]) -> int | None:
        if self._id_column(name) is None:
            return None
        new = self._max_of(name, written)
        if not keep_previous:
            return new if new is not None else 0
        previous = self.max_id(name)
        return max(previous, new) if new is not None else previous

    # -- reads -------------------------------------------------------------
    def exists(self, name: str) -> bool:
        return bool(self._fs(self._dir(name)).exists(self._Path(self._dir(name))))

    def read(self, name: str, partitions=None, buckets=None) -> DataFrame:
        """The live rows of a table, optionally only some partitions and buckets.

        Partition and bucket selections become partition filters, so Spark
        lists and scans only the matching folders.
        """
        schema = SCHEMAS[name]
        cols = [f.name for f in schema.fields]
        part = PARTITION_COLUMNS.get(name)
        bucketed = name in BUCKETS
        _, entries = self._manifest(name)
        own = [e for e in entries if not e.get("external")]
        parts = []
        if own:
            read_schema = T.StructType(schema.fields + ([T.StructField(BUCKET_COLUMN, T.IntegerType())] if bucketed else []))
            reader = self.spark.read.schema(read_schema)
            if part is not None:
                reader = reader.option("basePath", self._dir(name))
            df = reader.parquet(*[f"{self._dir(name)}/{e['path']}" for e in own])
            if buckets is not None and bucketed:
                df = df.filter(F.col(BUCKET_COLUMN).isin(list(buckets)))
            parts.append(df.select(*cols))
        for e in entries:
            if e.get("external"):
                ext = self.spark.read.schema(schema).parquet(e["path"]).select(*cols)
                if e.get("exclude"):
                    ext = ext.filter(~F.col(part).cast("string").isin(e["exclude"]))
                pairs = e.get("exclude_buckets", [])
                if pairs:
                    # One predicate for all replaced (partition, bucket) pairs.
                    key = F.concat_ws("/", F.col(part).cast("string"), bucket_of(name).cast("string"))
                    ext = ext.filter(~key.isin([f"{v}/{b}" for v, b in pairs]))
                if buckets is not None and bucketed:
                    ext = ext.filter(bucket_of(name).isin(list(buckets)))
                parts.append(ext)
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        if partitions is not None and part is not None:
            out = out.filter(F.col(part).isin(list(partitions)))
        return out

    # -- writes ------------------------------------------------------------
    def _write_generation(self, name: str, df: DataFrame) -> list[dict]:
        schema = SCHEMAS[name]
        conformed = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        gen = f"gen-{uuid.uuid4().hex}"
        part = PARTITION_COLUMNS.get(name)
        if part is None:
            if name in SORT_COLUMNS:
                conformed = conformed.sortWithinPartitions(*SORT_COLUMNS[name])
            conformed.write.parquet(f"{self._dir(name)}/{gen}")
            return [{"path": gen, "partition": None}]
        levels = [part]
        if name in BUCKETS:
            conformed = conformed.withColumn(BUCKET_COLUMN, bucket_of(name))
            levels.append(BUCKET_COLUMN)
        # Rebalance by the folder columns: adaptive execution gathers each
        # folder's rows into few tasks (few files per folder) and splits a
        # folder that is too large for one task.
        conformed = conformed.hint("rebalance", *levels)
        if name in SORT_COLUMNS:
            conformed = conformed.sortWithinPartitions(*SORT_COLUMNS[name])
        staging = f"{self._dir(name)}/_staging/{gen}"
        conformed.write.partitionBy(*levels).parquet(staging)
        fs = self._fs(staging)
        entries = []
        pattern = "/".join(f"{c}=*" for c in levels)
        for status in fs.globStatus(self._Path(f"{staging}/{pattern}")):
            leaf = status.getPath()
            folders = [str(leaf.getName())]
            if len(levels) == 2:
                folders.insert(0, str(leaf.getParent().getName()))
            rel = "/".join(folders)
            target = f"{self._dir(name)}/{rel}"
            fs.mkdirs(self._Path(target))
            if not fs.rename(leaf, self._Path(f"{target}/{gen}")):
                raise OSError(f"could not move {leaf} to {target}/{gen}")
            entry = {"path": f"{rel}/{gen}", "partition": folders[0].split("=", 1)[1]}
            if len(levels) == 2:
                entry["bucket"] = int(folders[1].split("=", 1)[1])
            entries.append(entry)
        return entries

    def import_parquet(self, name: str, path: str) -> None:
        """Start a table as a copy of an existing Parquet table (first generation)."""
        self.replace(name, self.spark.read.schema(SCHEMAS[name]).parquet(path))

    def attach_parquet(self, name: str, path: str) -> None:
        """Start a table from an existing Parquet table without copying it.

        The attached files are only read; writes to the table add generations.
        """
        seq, _ = self._manifest(name)
        self._commit(name, seq, [{"path": path, "partition": None, "external": True, "exclude": []}])

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows, leaving every stored row untouched."""
        seq, entries = self._manifest(name)
        written = self._write_generation(name, df)
        self._commit(name, seq, entries + written, self._next_max(name, True, written))

    def replace(self, name: str, df: DataFrame) -> None:
        """Swap in a new copy of the whole table once it is completely written."""
        seq, _ = self._manifest(name)
        written = self._write_generation(name, df)
        self._commit(name, seq, written, self._next_max(name, False, written))

    def reload_table(self, name: str, df: DataFrame, cascade: bool = False) -> list[str]:
        """Replace a table's contents; its dependants must be empty unless ``cascade``.

        Dependants come from the foreign-key declarations. Without ``cascade``
        the reload refuses, leaving every table as it was, while any dependant
        holds rows; with it, the dependants are emptied after the new table is
        in place. Returns the emptied dependants.
        """
        found = [d for d in dependants(name) if self.exists(d) and not self.read(d).isEmpty()]
        if found and not cascade:
            raise RuntimeError(
                f"{', '.join(found)} hold rows that depend on {name}; reload with cascade=True to empty them as well"
            )
        self.replace(name, df)
        for d in found:
            self.replace(d, self.spark.createDataFrame([], SCHEMAS[d]))
        return found

    def compact(self, name: str) -> None:
        """Rewrite a table's live rows as one new generation (fewer, larger files).

        Useful after many small appends, such as a stream's per-batch writes.
        """
        self.replace(name, self.read(name))

    def superseded_generations(self, name: str) -> list[str]:
        """Generation folders of a table that the latest manifest no longer names.

        Readers of earlier manifests may still use them; an operator removes
        them once no such reader remains. The library itself never deletes.
        """
        _, entries = self._manifest(name)
        live = {f"{self._dir(name)}/{e['path']}".rstrip("/") for e in entries if not e.get("external")}
        fs = self._fs(self._dir(name))
        patterns = [f"{self._dir(name)}/gen-*"]
        part = PARTITION_COLUMNS.get(name)
        if part is not None:
            patterns.append(f"{self._dir(name)}/{part}=*/gen-*")
            if name in BUCKETS:
                patterns.append(f"{self._dir(name)}/{part}=*/{BUCKET_COLUMN}=*/gen-*")
        found = []
        for pattern in patterns:
            for status in fs.globStatus(self._Path(pattern)) or []:
                path = str(status.getPath())
                if not any(path.endswith(l.split(":", 1)[-1]) for l in live):
                    found.append(path)
        return sorted(found)

    def replace_partitions(self, name: str, df: DataFrame, values, buckets=None) -> None:
        """Rewrite only the given partitions (e.g. one report version), or only
        the given buckets of them.

        ``df`` must hold the complete new contents of what is replaced; other
        partitions and buckets keep their files.
        """
        wanted = {str(v) for v in values}
        wanted_buckets = None if buckets is None else {int(b) for b in buckets}
        seq, entries = self._manifest(name)
        kept = []
        for e in entries:
            if e.get("external"):
                if wanted_buckets is None:
                    kept.append({**e, "exclude": sorted(set(e.get("exclude", [])) | wanted)})
                else:
                    pairs = {tuple(x) for x in e.get("exclude_buckets", [])}
                    pairs |= {(v, b) for v in wanted for b in wanted_buckets}
                    kept.append({**e, "exclude_buckets": sorted([list(x) for x in pairs])})
            elif e["partition"] not in wanted:
                kept.append(e)
            elif wanted_buckets is not None and e.get("bucket") not in wanted_buckets:
                kept.append(e)
        # The recorded largest id never decreases here: ids of replaced rows are
        # not handed out again, which keeps every id unique.
        written = self._write_generation(name, df)
        self._commit(name, seq, kept + written, self._next_max(name, True, written))


def export_csv(df: DataFrame, path: str, bom: bool = True, rows: int | None = None) -> bool:
    """Write a spreadsheet-friendly CSV extract; nothing is written for no rows.

    UTF-8 with a byte-order mark before the header, comma separated, fields
    with commas, quotes or line breaks quoted with inner quotes doubled, NULL
    and empty strings as empty fields, white space kept. Returns whether a file
    was written. ``rows``, when the caller already knows the count, saves the
    emptiness check.
    """
    if (rows == 0) if rows is not None else df.isEmpty():
        return False
    out = df.select(*[F.col(c).cast("string") for c in df.columns])
    if bom:
        out = out.withColumnRenamed(out.columns[0], "\ufeff" + out.columns[0])
    (
        out.write.option("header", True)
        .option("escape", '"')
        .option("quote", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    return True


def read_csv_extract(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an extract written by ``export_csv`` back as text columns."""
    schema = ", ".join(f"`_c{i}` string" for i in range(len(columns)))
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return raw.toDF(*columns)

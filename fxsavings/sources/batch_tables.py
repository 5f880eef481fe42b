"""Tables that one job extends batch by batch, all of them at the same moment.

A batch writes its rows into new folders and then one list of every folder in use.
Only the newest list counts.  A stop at any moment therefore leaves either the
tables of the batch before or those of the whole batch, never a part, and a
batch that is repeated adds nothing twice.

Eight folders of one size are merged into one of the next, within the same step:
after thousands of batches a table still has a few dozen folders, and every row was
rewritten only a few times.  What a merge or a newer list replaces is deleted one step
later, so that readers which have just started can finish; a folder that an
earlier run of the job has made is left alone.  One job at a time may write.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MERGED = 8  # folders of one size
_AT_ONCE = 6  # tables written


class BatchTables:
    """Tables under ``path``.

    ``texts`` names those that hold lines of text; the others are parquet.
    ``by`` names a column that every table's folders are partitioned by.
    """

    def __init__(self, spark: SparkSession, path: str, texts: tuple[str, ...] = (), by: str | None = None):
        self.spark, self.path, self.texts, self.by = spark, path.rstrip("/"), texts, by
        self._made: set[str] = set()
        self._replaced: list[str] = []
        self._state = self._newest_list()

    def _newest_list(self) -> dict:
        try:
            lists = [json.loads(r.value) for r in self.spark.read.text(f"{self.path}/lists/*").collect()]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            lists = []
        return max(lists, key=lambda s: s["step"], default={"step": 0, "batch": None, "tables": {}, "notes": {}})

    def holds(self, batch: int) -> bool:
        """Whether ``batch`` or a later one is complete."""
        return self._state["batch"] is not None and batch <= self._state["batch"]

    @property
    def notes(self) -> dict:
        """What the newest step noted beside its rows."""
        return self._state["notes"]

    @property
    def step(self) -> int:
        """How many steps are complete."""
        return self._state["step"]

    def folders(self, name: str) -> list[str]:
        return [f for f, _ in self._state["tables"].get(name, [])]

    def read(self, name: str, schema: T.StructType | str) -> DataFrame:
        """The rows of all complete batches."""
        return self._read(name, self.folders(name), schema)

    def _read(self, name: str, folders: list[str], schema: T.StructType | str | None = None) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)  # known to be empty, so joins with it are left out
        reader = self.spark.read.schema(schema) if schema else self.spark.read.option("mergeSchema", "true")  # later folders may have more columns
        load = reader.text if name in self.texts else reader.parquet
        paths = [f"{self.path}/{f}" for f in folders]
        if self.by:  # each folder is a partitioned table of its own
            return reduce(DataFrame.unionByName, map(load, paths))
        return load(paths) if name in self.texts else load(*paths)

    def _write(self, name: str, rows: DataFrame) -> str:
        folder = f"{name}/step-{self.step + 1}-{uuid.uuid4().hex[:12]}"
        self._made.add(folder)
        writer = rows.write.partitionBy(self.by) if self.by else rows.write
        (writer.text if name in self.texts else writer.parquet)(f"{self.path}/{folder}")
        return folder

    def write(self, rows: dict[str, DataFrame]) -> dict[str, str]:
        """Write rows ahead of :meth:`commit`, which takes the returned folders in place of the rows.

        Until then no table holds them; :meth:`written` reads them.
        """
        with ThreadPoolExecutor(_AT_ONCE) as pool:  # small batches cost little but the start of each write
            return dict(zip(rows, pool.map(self._write, rows, rows.values())))

    def written(self, folder: str, schema: T.StructType | str) -> DataFrame:
        """The rows of one folder that :meth:`write` has made."""
        return self._read(folder.split("/")[0], [folder], schema)

    def commit(self, add: dict[str, DataFrame | str], replace: dict[str, DataFrame | str] | None = None, batch: int | None = None, notes: dict | None = None) -> None:
        """Write a batch: rows to add to some tables, and new contents for others.

        ``batch`` is its number if batches are numbered; ``notes`` take the place
        of the last ones.
        """
        tables = {name: list(folders) for name, folders in self._state["tables"].items()}
        replace = replace or {}
        every = replace | add
        written = {name: folder for name, folder in every.items() if isinstance(folder, str)}
        written |= self.write({name: rows for name, rows in every.items() if name not in written})
        tables |= {name: [(written[name], 0)] for name in replace}
        for name in add:
            own = tables.setdefault(name, [])
            own.append((written[name], 0))
            size = 0
            while len(same := [f for f, s in own if s == size]) >= _MERGED:
                own[:] = [(f, s) for f, s in own if s != size] + [(self._write(name, self._read(name, same)), size + 1)]
                size += 1
        state = {
            "step": self.step + 1,
            "batch": self._state["batch"] if batch is None else batch,
            "tables": tables,
            "notes": self.notes if notes is None else notes,
        }
        listed = f"lists/step-{state['step']}-{uuid.uuid4().hex[:12]}"
        self.spark.createDataFrame([(json.dumps(state),)], "value string").coalesce(1).write.text(f"{self.path}/{listed}")
        in_use = {f for folders in tables.values() for f, _ in folders} | {listed}
        for folder in self._replaced:
            self._delete(folder)
        self._replaced = [f for f in self._made if f not in in_use]
        self._made.add(listed)
        self._state = state

    def _delete(self, folder: str) -> None:
        """Remove a folder that this object has written."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{folder}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        self._made.discard(folder)

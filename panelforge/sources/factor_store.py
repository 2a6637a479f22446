"""The factor store: long-format factor values in Parquet, partitioned by month and factor.

Layout: ``<path>/month=YYYYMM/factor=<name>/part-*.parquet`` holding
``symbol, trade_date[, trade_time], value``.  Readers that name factors and
dates touch only the matching folders (partition pruning on ``month`` and
``factor``).

Writes are upserts: a run replaces stored rows with the same
``(factor, symbol, trade_date[, trade_time])`` and keeps every other row.
Only the ``(month, factor)`` partitions that the run touches are read and
rewritten: old rows of those partitions (found by their months and factors) are
anti-joined with the new keys, the new rows are added, the merged partitions
are staged in a fresh folder, and the store is then overwritten partition by
partition from the stage (dynamic partition overwrite).  A NULL value in a
run replaces an old value.  Re-running the same upsert leaves the store
unchanged.  The store assumes a
single writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.plans.frames import DateLike, as_date, date_range_predicate

DAILY_KEYS = ("symbol", "trade_date")
MINUTE_KEYS = ("symbol", "trade_date", "trade_time")


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created earlier in the same run."""
    p, fs = hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def month_column(date_col: str = "trade_date"):
    return (F.year(date_col) * 100 + F.month(date_col)).cast("int")


class FactorStore:
    """A daily (``frequency="day"``) or minute factor store rooted at ``path``."""

    def __init__(self, spark: SparkSession, path: str, frequency: str = "day"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(MINUTE_KEYS if frequency == "minute" else DAILY_KEYS)
        self.frequency = frequency

    @property
    def schema(self) -> T.StructType:
        fields = [T.StructField("symbol", T.StringType()), T.StructField("trade_date", T.DateType())]
        if "trade_time" in self.keys:
            fields.append(T.StructField("trade_time", T.IntegerType()))
        fields += [T.StructField("factor", T.StringType()), T.StructField("value", T.DoubleType())]
        return T.StructType(fields)

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    @property
    def file_schema(self) -> T.StructType:
        """Stored columns plus the ``month`` and ``factor`` partition columns."""
        fields = [f for f in self.schema.fields if f.name != "factor"]
        fields += [T.StructField("month", T.IntegerType()), T.StructField("factor", T.StringType())]
        return T.StructType(fields)

    def _raw(self) -> DataFrame:
        # A declared schema skips inference, so a store that received no rows reads as empty.
        return self.spark.read.schema(self.file_schema).parquet(self.path)

    def read(
        self, factors: Sequence[str] | None = None, start: DateLike = None, end: DateLike = None
    ) -> DataFrame:
        """Stored rows of the named factors (all when omitted) within ``[start, end]``.

        The factor names and the months of the range become partition
        filters; an unknown factor simply matches no folder.
        """
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        df = self._raw()
        if factors is not None:
            df = df.where(F.col("factor").isin(list(factors)))
        s, e = as_date(start), as_date(end)
        if s is not None:
            df = df.where(F.col("month") >= F.lit(s.year * 100 + s.month))
        if e is not None:
            df = df.where(F.col("month") <= F.lit(e.year * 100 + e.month))
        if s is not None or e is not None:
            df = df.where(date_range_predicate("trade_date", s, e))
        return df.select(*self.keys, "factor", "value")

    def _layout(self, df: DataFrame) -> DataFrame:
        """Rows gathered by store folder and sorted by key for row-group skipping.

        A folder's rows share a task while they are few, which keeps files few.
        Adaptive execution splits a folder that outgrows the advisory partition
        size over several tasks, so no task grows with the number of symbols.
        """
        return self._sorted(df.hint("rebalance", "month", "factor"))

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions("month", "factor", *self.keys)

    def _stage(self, df: DataFrame, label: str) -> str:
        folder = f"{self.path}.{label}-{uuid.uuid4().hex[:12]}"
        self._layout(df).write.mode("errorifexists").partitionBy("month", "factor").parquet(folder)
        return folder

    def upsert(
        self,
        rows: DataFrame,
        replace_range: tuple[DateLike, DateLike] | None = None,
        factors: Sequence[str] = (),
    ) -> None:
        """Merge ``rows`` (keys, ``factor``, ``value``) into the store.

        With ``replace_range=(start, end)``, stored rows of the run's factors
        dated inside the range are dropped even when the run has no row for
        their key, so a recomputed range holds exactly the run's rows.
        ``factors`` names the run's factors, for those it has no row of.

        A new store is written directly.  An existing one is merged: the run's
        rows are first written as a staged table beside the store (the factor
        plan runs once, and its long lineage ends there, so a lost executor
        re-reads staged files instead of recomputing factors), the merged
        partitions are staged, and that stage then replaces the touched
        partitions.  A stopped run leaves rows that a re-run replaces, so
        re-running the same upsert always converges to the same store.  If
        replacing the touched partitions fails, the merge stage is kept (its
        path is added to the error) and :meth:`restore` puts those partitions
        back from it.
        """
        new = rows.select(*self.keys, "factor", F.col("value").cast("double")).withColumn("month", month_column())
        if not self.exists():
            self._layout(new).write.mode("errorifexists").partitionBy("month", "factor").parquet(self.path)
            return
        run_stage = merged_stage = None
        try:
            # Plain files: a folder per month and factor would take longer to make than a small run.
            run_stage = f"{self.path}.run-{uuid.uuid4().hex[:12]}"
            new.write.mode("errorifexists").parquet(run_stage)
            new = self.spark.read.schema(self.file_schema).parquet(run_stage)
            touched, replacing = self._folders(new), new
            if replace_range is not None:
                names = sorted({*factors, *(factor for _, factor in touched)})
                replaced = F.col("factor").isin(names) & date_range_predicate("trade_date", *replace_range)
                touched |= self._folders(self._raw().where(replaced))
            # The lists leave out folders before any is read, the join does what is left of their combinations.
            among = F.col("month").isin([*{m for m, _ in touched}]) & F.col("factor").isin([*{f for _, f in touched}])
            folders = self.spark.createDataFrame([*touched], "month int, factor string")
            old = self._raw().where(among).join(F.broadcast(folders), ["month", "factor"], "left_semi")
            if replace_range is not None:
                # What is left of the stored rows can only meet the run's rows outside the range, if it has any.
                old, replacing = old.where(~replaced), new.where(~replaced)
            kept = old.join(replacing.select(*self.keys, "factor"), [*self.keys, "factor"], "left_anti")
            columns = [*self.keys, "factor", "value", "month"]
            merged = kept.select(*columns).unionByName(new.select(*columns))
            merged_stage = self._stage(merged, "merge")
            emptied = set()
            if replace_range is not None:
                emptied = touched - self._folders(self.spark.read.schema(self.file_schema).parquet(merged_stage))
            try:
                self.restore(merged_stage)
                for month, factor in emptied:  # an overwrite by partition leaves those alone that it has no rows for
                    self._empty(month, factor)
            except Exception as err:
                err.add_note(f"merged partitions kept in {merged_stage}; FactorStore.restore(that path) puts them back")
                merged_stage = None  # kept for restore
                raise
        finally:
            for stage in (run_stage, merged_stage):
                if stage:
                    remove_own_folder(self.spark, stage)

    def _folders(self, rows: DataFrame) -> set[tuple[int, str]]:
        """Month and factor of each store folder that ``rows`` belong to."""
        return {(r.month, r.factor) for r in rows.select("month", "factor").distinct().collect()}

    def _empty(self, month: int, factor: str) -> None:
        """Overwrite one partition with a file without rows."""
        fields = [f for f in self.file_schema.fields if f.name not in ("month", "factor")]
        nothing = self.spark.createDataFrame([], T.StructType(fields))
        nothing.write.mode("overwrite").parquet(f"{self.path}/month={month}/factor={factor}")

    def pending_stages(self) -> list[str]:
        """Merge stages left beside the store by upserts that did not finish, oldest first.

        Each holds the complete merged partitions of its run; :meth:`restore`
        puts them back.  Nothing is removed here.
        """
        p, fs = hadoop_path(self.spark, f"{self.path}.merge-*")
        found = fs.globStatus(p) or []
        ordered = sorted(found, key=lambda status: status.getModificationTime())
        return [status.getPath().toString() for status in ordered]

    def restore(self, stage: str) -> None:
        """Replace the store's partitions that ``stage`` holds by the stage's rows.

        ``stage`` is a folder in the store's layout, such as the merge stage an
        upsert keeps when its last step fails; partitions it does not hold are
        left alone.  The stage itself is not removed.  Its files already have the
        store's layout, so its rows are copied without a shuffle.
        """
        staged = self.spark.read.schema(self.file_schema).parquet(stage)
        (
            self._sorted(staged)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month", "factor")
            .parquet(self.path)
        )

    def rebuild(self, rows: DataFrame) -> None:
        """Replace the whole store by ``rows``: no earlier row, partition or factor survives."""
        new = rows.select(*self.keys, "factor", F.col("value").cast("double")).withColumn("month", month_column())
        (
            self._layout(new)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy("month", "factor")
            .parquet(self.path)
        )

    def coverage(
        self, factors: Sequence[str] | None = None, start: DateLike = None, end: DateLike = None
    ) -> DataFrame:
        """Per stored factor and month: rows, NULL values and distinct symbols.

        Reads only ``symbol`` and ``value`` plus the partition columns; each
        ``(factor, month)`` group holds at most one month of one factor, and
        the counts are combined map-side before the shuffle.
        """
        df = self.read(factors, start, end).withColumn("month", month_column())
        return df.groupBy("factor", "month").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("value").isNull()).alias("null_values"),
            F.count_distinct("symbol").alias("symbols"),
        )

    def factors(self) -> DataFrame:
        """Distinct stored factor names, read from the folder layout."""
        if not self.exists():
            return self.spark.createDataFrame([], "factor string")
        return self._raw().select("factor").distinct()

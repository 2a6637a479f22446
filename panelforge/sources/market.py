"""Raw market feeds and the loaders that turn them into clean panels.

Every raw table is read with a declared schema, its keys are renamed to the
standard ``symbol`` / ``trade_date`` / ``trade_time`` names, and repeated or
corrected deliveries are resolved so that each key appears once.

Daily feeds are deduplicated by a ``groupBy`` on the key with ``max_by`` per column.  Its
buffers are fixed-width, so Spark runs a hash aggregate with a map-side partial
step: a key delivered millions of times collapses inside each map task before
the shuffle, and no single task ever receives every copy of a hot group.
Minute bars are sorted by session instead (:func:`latest_minute_bars`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.functions import normalise_code
from panelforge.session import spread

DAY_BAR_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("TradeDate", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("recv_ts", T.TimestampType()),
    ]
)

MINUTE_BAR_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("TradeDate", T.DateType()),
        T.StructField("TradeTime", T.IntegerType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("recv_ts", T.TimestampType()),
    ]
)

# The fifteen fundamentals carried by the daily-basics feed, in feed order.
BASIC_MEASURES = (
    "turnover_rate",
    "turnover_rate_f",
    "volume_ratio",
    "pe",
    "pe_ttm",
    "pb",
    "ps",
    "ps_ttm",
    "dv_ratio",
    "dv_ttm",
    "total_share",
    "float_share",
    "free_share",
    "total_mv",
    "circ_mv",
)

DAILY_BASIC_SCHEMA = T.StructType(
    [T.StructField("ts_code", T.StringType()), T.StructField("trade_date", T.DateType())]
    + [T.StructField(m, T.DoubleType()) for m in BASIC_MEASURES]
)

INDEX_BAR_SCHEMA = T.StructType(
    [
        T.StructField("index_code", T.StringType()),
        T.StructField("TradeDate", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("pct_chg", T.DoubleType()),
        T.StructField("pre_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("amount", T.DoubleType()),
    ]
)

CALENDAR_SCHEMA = T.StructType(
    [
        T.StructField("exchange", T.StringType()),
        T.StructField("cal_date", T.DateType()),
        T.StructField("is_open", T.BooleanType()),
        T.StructField("pretrade_date", T.DateType()),
    ]
)

STOCK_INFO_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("board", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("list_date", T.DateType()),
        T.StructField("delist_date", T.DateType()),
    ]
)

RAW_SCHEMAS = {
    "stock_day_bar": DAY_BAR_SCHEMA,
    "stock_min_bar": MINUTE_BAR_SCHEMA,
    "stock_daily_basic": DAILY_BASIC_SCHEMA,
    "index_day_bar": INDEX_BAR_SCHEMA,
    "trade_calendar": CALENDAR_SCHEMA,
    "stock_info": STOCK_INFO_SCHEMA,
}

BAR_MEASURES = ("open", "high", "low", "close", "volume", "amount")
DEFAULT_BENCHMARK = "IDX500.XA"


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one raw feed, ``<data_dir>/<table>.parquet``, with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def _receipt_order(raw_code: Column, recv_ts: Column) -> Column:
    """Fixed-width ordering key: later receipt first, then an already-normalised code."""
    is_normal = (raw_code == normalise_code(raw_code)).cast("long")
    return F.unix_micros(recv_ts) * F.lit(2) + is_normal


def with_keys(staged: DataFrame) -> DataFrame:
    """Rows that carry a symbol and a date, the keys every panel is built on.

    The feeds never leave them empty.  Stating it as a filter gives every
    plan over a clean panel the same scan filter, whether or not a later join
    would have inferred one, so branches that read the same panel (session
    bar counts, a second spine over the same fundamentals) share one
    de-duplicating shuffle instead of reading the input again.
    """
    return staged.where(F.col("symbol").isNotNull() & F.col("trade_date").isNotNull())


def _latest_per_key(df: DataFrame, keys: list[str], values: list[str], order: str) -> DataFrame:
    picks = [F.max_by(c, order).alias(c) for c in values]
    return df.groupBy(*keys).agg(*picks)


def clean_daily_bars(raw: DataFrame) -> DataFrame:
    """One bar per ``(symbol, trade_date)``: the latest receipt wins, exact repeats count once.

    Suspended days stay, with their NULL prices and zero volume.  No row is
    invented for a missing day.
    """
    staged = raw.select(
        normalise_code("symbol").alias("symbol"),
        F.col("TradeDate").alias("trade_date"),
        *BAR_MEASURES,
        "recv_ts",
        _receipt_order(F.col("symbol"), F.col("recv_ts")).alias("_order"),
    )
    return _latest_per_key(with_keys(staged), ["symbol", "trade_date"], [*BAR_MEASURES, "recv_ts"], "_order")


def minute_bar_problem(df: DataFrame) -> Column:
    """Why a raw minute bar cannot be used, or NULL when it is valid."""
    return (
        F.when(F.col("volume") < 0, F.lit("negative_volume"))
        .when(F.col("high") < F.col("low"), F.lit("high_below_low"))
        .when(
            F.col("open").isNull() | F.col("high").isNull() | F.col("low").isNull(),
            F.lit("missing_price"),
        )
    )


def quarantined_minute_bars(raw: DataFrame) -> DataFrame:
    """Invalid raw minute bars with the reason they were set aside."""
    return raw.withColumn("reason", minute_bar_problem(raw)).where(F.col("reason").isNotNull())


MINUTE_KEYS = ["symbol", "trade_date", "trade_time"]


def received_minute_bars(raw: DataFrame) -> DataFrame:
    """Valid bars under their standard names, with ``receipt``: of one key, the bar with the greatest counts."""
    staged = raw.where(minute_bar_problem(raw).isNull()).select(
        normalise_code("symbol").alias("symbol"),
        F.col("TradeDate").alias("trade_date"),
        F.col("TradeTime").alias("trade_time"),
        *BAR_MEASURES,
        "recv_ts",
        _receipt_order(F.col("symbol"), F.col("recv_ts")).alias("receipt"),
    )
    return with_keys(staged)


def latest_minute_bars(received: DataFrame, *more: str) -> DataFrame:
    """One bar per key of :func:`received_minute_bars`, with the columns ``more``.

    Nearly every bar is delivered once, so nothing is combined before the
    shuffle: a task would hold a table of all bars in its file split.  Rows go
    to their session's task as they are, and are sorted there, which later
    steps over sessions use as well.  A bar without a receipt has no values.
    """
    latest = Window.partitionBy(*MINUTE_KEYS).orderBy(F.col("receipt").desc())
    placed = spread(received, "symbol", "trade_date").withColumn("_place", F.row_number().over(latest))
    values = [F.when(F.col("receipt").isNotNull(), F.col(c)).alias(c) for c in (*BAR_MEASURES, "recv_ts", *more)]
    return placed.where("_place = 1").select(*MINUTE_KEYS, *values)


def count_sessions(bars: DataFrame) -> DataFrame:
    """Clean bars and the first and last bar time of each session."""
    return bars.groupBy("symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("bars"), F.min("trade_time").alias("first_time"), F.max("trade_time").alias("last_time")
    )


def clean_minute_bars(raw: DataFrame) -> DataFrame:
    """One valid bar per ``(symbol, trade_date, trade_time)``, latest receipt winning.

    Invalid bars (negative volume, high below low, a missing open, high or low)
    never reach the output.  Bars off the continuous grid, such as call-auction
    bars, are kept; NULL volume, amount or close are carried as NULL.
    """
    return latest_minute_bars(received_minute_bars(raw))


def clean_daily_basic(raw: DataFrame) -> DataFrame:
    """One fundamentals row per ``(symbol, trade_date)`` with vendor codes normalised.

    When two distinct rows share a normalised key, the row whose raw code was
    already normalised wins; remaining ties are broken by a hash of the raw code
    so that the choice is deterministic.
    """
    raw_code = F.col("ts_code")
    is_normal = (raw_code == normalise_code(raw_code)).cast("long")
    order = is_normal * F.lit(1 << 62) + F.xxhash64(raw_code).bitwiseAND(F.lit((1 << 62) - 1))
    staged = raw.select(
        normalise_code(raw_code).alias("symbol"),
        "trade_date",
        *BASIC_MEASURES,
        order.alias("_order"),
    )
    return _latest_per_key(with_keys(staged), ["symbol", "trade_date"], list(BASIC_MEASURES), "_order")


def benchmark_series(raw_index: DataFrame, benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    """The benchmark's daily bars, one row per trading day present; nothing is filled."""
    code = normalise_code("index_code")
    values = ["open", "high", "low", "close", "pct_chg", "pre_close", "volume", "amount"]
    staged = raw_index.where(code == F.lit(benchmark.strip().upper())).select(
        F.col("TradeDate").alias("trade_date"),
        *values,
        (F.col("index_code") == code).cast("long").alias("_order"),
    )
    return _latest_per_key(staged, ["trade_date"], values, "_order").select("trade_date", *values)


def clean_stock_info(raw_info: DataFrame) -> DataFrame:
    """Security master keyed by the normalised symbol."""
    return raw_info.withColumn("symbol", normalise_code("symbol"))


# Feeds that can receive late deliveries in a landing folder.
LANDING_TABLES = ("stock_day_bar", "stock_min_bar")


def read_landing(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Files delivered late for one bar feed: every Parquet file under ``<landing_dir>/<table>``.

    Sub-folders (per delivery, per day, ``key=value`` style or not) are read
    recursively without turning their names into columns, so the rows have
    exactly the feed's columns.  A missing folder reads as no rows.
    """
    from panelforge.sources.factor_store import path_exists

    path = f"{landing_dir.rstrip('/')}/{table}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], RAW_SCHEMAS[table])
    return spark.read.schema(RAW_SCHEMAS[table]).option("recursiveFileLookup", "true").parquet(path)


class MarketTables:
    """Lazily cleaned market panels read from one folder of raw feeds.

    Each property builds a DataFrame plan; nothing is computed until an action
    runs.  ``received_until`` restricts the bar feeds to deliveries received
    at or before that instant, which reproduces what the store saw at that
    time; ``received_after`` keeps only the later deliveries.  Files in
    ``landing_dir`` (one folder per bar feed) are read as part of the feeds.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        benchmark: str = DEFAULT_BENCHMARK,
        received_until=None,
        received_after=None,
        landing_dir: str | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.benchmark = benchmark
        self.received_until = received_until
        self.received_after = received_after
        self.landing_dir = landing_dir

    def raw(self, table: str) -> DataFrame:
        df = read_raw(self.spark, self.data_dir, table)
        if self.landing_dir is not None and table in LANDING_TABLES:
            df = df.unionByName(read_landing(self.spark, self.landing_dir, table))
        if "recv_ts" in df.columns:
            if self.received_until is not None:
                df = df.where(F.col("recv_ts") <= F.lit(self.received_until))
            if self.received_after is not None:
                df = df.where(F.col("recv_ts") > F.lit(self.received_after))
        return df

    @property
    def day_bars(self) -> DataFrame:
        return clean_daily_bars(self.raw("stock_day_bar"))

    @property
    def minute_bars(self) -> DataFrame:
        return clean_minute_bars(self.raw("stock_min_bar"))

    @property
    def minute_sessions(self) -> DataFrame:
        """Bar count and first and last bar time of each session with a clean bar."""
        return count_sessions(self.minute_bars)

    @property
    def minute_spans(self) -> DataFrame:
        """Per symbol, ``first_date`` and ``last_date`` of its minute-bar deliveries.

        One aggregate over two columns of the raw feed with map-side partial
        results: no bar is shuffled, only one row per symbol and task.  Raw
        rows include repeats and invalid bars, so the span can only be wider
        than that of the clean bars, never narrower.
        """
        raw = self.raw("stock_min_bar")
        keyed = with_keys(raw.select(normalise_code("symbol").alias("symbol"), F.col("TradeDate").alias("trade_date")))
        return keyed.groupBy("symbol").agg(
            F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date")
        )

    @property
    def daily_basic(self) -> DataFrame:
        return clean_daily_basic(self.raw("stock_daily_basic"))

    @property
    def benchmark_index(self) -> DataFrame:
        return benchmark_series(self.raw("index_day_bar"), self.benchmark)

    @property
    def calendar(self) -> DataFrame:
        return self.raw("trade_calendar")

    @property
    def stock_info(self) -> DataFrame:
        return clean_stock_info(self.raw("stock_info"))

"""Reports over loaded PM wide rows: totals, rankings, anomalies, neighbours, profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.pm_expr import CELL_FAMILY
from feedloom.operators import graph as G
from feedloom.operators import measurements as M
from feedloom.operators.busy_hours import busy_hours, hourly_loads
from feedloom.operators.gaps import gaps
from feedloom.operators.profiles import hourly_profile
from feedloom.operators.reconcile import differences
from feedloom.operators.sleeping import idle_runs
from feedloom.plans import pm_load as P
from feedloom.plans.pm_queries import _prepared, family_table
from feedloom.session import fresh_dir, table_path

CELL_KEY = ["rnc_id", "nodeb_id", "cell_id"]
PAIR_KEY = ["begintime", "rnc_id", "nodeb_id", "cell_id", "dest_rnc", "dest_cellid"]

#: Counter watched by the ranking and anomaly reports.
WATCHED_COUNTER = "C73410001"

#: Relative standard deviation of the distinct-count sketch: 1% error keeps
#: estimates well inside a 5% tolerance.
DISTINCT_RSD = 0.01

#: Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def long_counters(wide: DataFrame, keys: list[str], counters: list[str]) -> DataFrame:
    """Unpivot wide counter columns into ``keys..., counter, value`` rows (non-null values)."""
    cells = F.array(*[F.struct(F.lit(c).alias("counter"), F.col(c).alias("value")) for c in counters])
    return wide.select(*keys, F.inline(cells)).where(F.col("value").isNotNull())


def _hspa(spark: SparkSession, folder: str):
    return family_table(spark, folder, CELL_FAMILY)


def pm_cell_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, HSPA cell and declared counter: total over the day's periods and period count."""
    lookups, hspa = _hspa(spark, folder)
    return cell_daily_totals(hspa, lookups.counters_of(CELL_FAMILY))


def cell_daily_totals(hspa: DataFrame, counters: list[str]) -> DataFrame:
    day = hspa.withColumn("day", F.substring("begintime", 1, 10))
    longf = long_counters(day, ["day", *CELL_KEY], counters)
    return longf.groupBy("day", *CELL_KEY, "counter").agg(
        F.sum("value").alias("total"), F.count("*").alias("periods")
    )


def pm_top_cells(spark: SparkSession, folder: str, counter: str = WATCHED_COUNTER, k: int = 10) -> DataFrame:
    """The ``k`` HSPA cells with the largest daily total of ``counter``, per day.

    Ties go to the smaller cell key. The window is limited per day before its
    shuffle (a group limit), so only ``k`` rows per day and partition move.
    """
    _, hspa = _hspa(spark, folder)
    totals = cell_daily_totals(hspa.select("begintime", *CELL_KEY, counter), [counter])
    order = Window.partitionBy("day").orderBy(F.col("total").desc(), *[F.col(c).asc() for c in CELL_KEY])
    ranked = totals.select("day", *CELL_KEY, "total", F.row_number().over(order).alias("rank"))
    return ranked.where(F.col("rank") <= k).select("day", "rank", *CELL_KEY, "total")


def pm_cell_anomalies(spark: SparkSession, folder: str, counter: str = WATCHED_COUNTER, min_cells: int = 8) -> DataFrame:
    """HSPA cells whose counter lies over three population standard deviations from their RNC's mean in a period."""
    _, hspa = _hspa(spark, folder)
    vals = hspa.select("begintime", *CELL_KEY, F.col(counter).alias("value")).where(F.col("value").isNotNull())
    group = Window.partitionBy("rnc_id", "begintime")
    stats = vals.select(
        "*",
        F.count("*").over(group).alias("n"),
        F.avg("value").over(group).alias("mean"),
        F.stddev_pop("value").over(group).alias("sd"),
    )
    flagged = stats.where(
        (F.col("n") >= min_cells) & (F.col("sd") > 0) & (F.abs(F.col("value") - F.col("mean")) > 3 * F.col("sd"))
    )
    return flagged.select(
        *CELL_KEY, "begintime", "value", "mean", "sd", ((F.col("value") - F.col("mean")) / F.col("sd")).alias("z")
    )


def _umtscell(spark: SparkSession, folder: str):
    return family_table(spark, folder, "UMTSCELL")


def neighbor_relations(umts: DataFrame) -> DataFrame:
    return umts.groupBy("rnc_id", "cell_id", "dest_rnc", "dest_cellid").agg(
        F.countDistinct("begintime").alias("periods"),
        F.countDistinct("source_file").alias("files"),
        F.min("begintime").alias("first_seen"),
        F.max("begintime").alias("last_seen"),
    )


def pm_neighbor_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct neighbour relations with report counts and first and last period."""
    _, umts = _umtscell(spark, folder)
    return neighbor_relations(umts)


def pm_neighbor_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cells grouped into connected clusters through neighbour relations."""
    _, umts = _umtscell(spark, folder)
    rel = neighbor_relations(umts)
    edges = rel.select(
        G.node_id("rnc_id", "cell_id").alias("src"), G.node_id("dest_rnc", "dest_cellid").alias("dst")
    )
    comp = G.connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count("*").alias("size"))
    return comp.join(sizes, "component").select(
        G.node_rnc("node").alias("rnc_id"),
        G.node_cell("node").alias("cell_id"),
        G.node_rnc("component").alias("cluster_rnc"),
        G.node_cell("component").alias("cluster_cell"),
        "size",
    )


def _written_relations(spark: SparkSession, folder: str) -> DataFrame:
    """All neighbour relations, written once so that several steps can read them without parsing files again."""
    path = fresh_dir(spark, "neighbor-relations")
    pm_neighbor_relations(spark, folder).write.parquet(path)
    return spark.read.parquet(path)


def one_way_relations(relations: DataFrame) -> DataFrame:
    """Those of ``relations`` between two cells that have none back, and whether the destination reports any.

    ``relations`` is read three times and should be a written table.
    """
    back = relations.select(
        F.col("dest_rnc").alias("rnc_id"),
        F.col("dest_cellid").alias("cell_id"),
        F.col("rnc_id").alias("dest_rnc"),
        F.col("cell_id").alias("dest_cellid"),
    )
    sources = relations.select(
        F.col("rnc_id").alias("dest_rnc"), F.col("cell_id").alias("dest_cellid"), F.lit(True).alias("reports")
    ).distinct()
    # A cell's relation to itself is its own way back.
    return (
        relations.join(back, back.columns, "left_anti")
        .join(sources, ["dest_rnc", "dest_cellid"], "left")
        .select(
            "rnc_id",
            "cell_id",
            "dest_rnc",
            "dest_cellid",
            F.coalesce("reports", F.lit(False)).alias("dest_reports"),
            "periods",
            "first_seen",
            "last_seen",
        )
    )


def pm_one_way_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbour relations that lead one way only, so that calls can be handed over but not back."""
    return one_way_relations(_written_relations(spark, folder))


def suggested_relations(relations: DataFrame) -> DataFrame:
    """Cells that a cell's neighbours list in ``relations`` but it does not, ranked by how many neighbours do.

    ``relations`` is read three times and should be a written table.
    """
    cell = lambda rnc, cell_id: F.struct(F.col(rnc).alias("rnc"), F.col(cell_id).alias("cell"))
    links = relations.select(cell("rnc_id", "cell_id").alias("src"), cell("dest_rnc", "dest_cellid").alias("dst"))
    links = links.where("src != dst").distinct()
    onward = links.select(F.col("src").alias("via"), F.col("dst").alias("far"))
    shared = (
        links.withColumnRenamed("dst", "via")
        .join(onward, "via")
        .where("src != far")
        .groupBy("src", "far")
        .agg(F.count("*").alias("shared"))
    )
    missing = shared.join(links.withColumnRenamed("dst", "far"), ["src", "far"], "left_anti")
    return missing.select(
        F.col("src.rnc").alias("rnc_id"),
        F.col("src.cell").alias("cell_id"),
        F.col("far.rnc").alias("dest_rnc"),
        F.col("far.cell").alias("dest_cellid"),
        "shared",
        F.rank().over(Window.partitionBy("src").orderBy(F.col("shared").desc())).alias("rank"),
    )


def pm_neighbor_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbour relations that cells may lack: their neighbours list a cell that they do not."""
    return suggested_relations(_written_relations(spark, folder))


def pm_sleeping_cells(
    spark: SparkSession, folder: str, counter: str = WATCHED_COUNTER, at_least: int = 3
) -> DataFrame:
    """HSPA cells that report ``at_least`` periods in a row without any of ``counter``, a sign of a hidden fault."""
    _, hspa = _hspa(spark, folder)
    return idle_runs(hspa.select("begintime", *CELL_KEY, F.col(counter).alias("value")), CELL_KEY, at_least)


def pm_busy_hour(spark: SparkSession, folder: str, counter: str = WATCHED_COUNTER) -> DataFrame:
    """Per day, the hour in which each HSPA cell and its RNC carry most of ``counter``, the load to plan capacity for."""
    _, hspa = _hspa(spark, folder)
    path = fresh_dir(spark, "hourly-loads")
    hourly_loads(hspa.select("begintime", *CELL_KEY, F.col(counter).alias("value")), CELL_KEY).write.parquet(path)
    return busy_hours(spark.read.parquet(path), CELL_KEY, "rnc_id")


def pm_distinct_cells_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct reporting HSPA cells per RNC and day (HyperLogLog++ sketch)."""
    _, hspa = _hspa(spark, folder)
    day = hspa.withColumn("day", F.substring("begintime", 1, 10))
    return day.groupBy("rnc_id", "day").agg(
        F.approx_count_distinct(F.struct("nodeb_id", "cell_id"), DISTINCT_RSD).cast("double").alias("approx_cells")
    )


def pm_counter_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of every declared counter's per-period values."""
    _, lookups, docs = _prepared(spark, folder)
    wide = P.wide_by_family(docs, lookups)
    # One pass over the merged rows: each is spread over the counters of its own family.
    cells = [
        F.when(
            F.col("family") == family,
            F.array(*[F.struct(F.lit(c).alias("counter"), F.col(c).alias("value")) for c in lookups.counters_of(family)]),
        )
        for family in sorted(lookups.schemas)
    ]
    vals = wide.select("family", F.inline(F.coalesce(*cells))).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    agg = vals.groupBy("family", "counter").agg(F.count("*").alias("n"), q.alias("q"))
    return agg.select(
        "family", "counter", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")
    )


def pm_umtscell_duplicate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbour-pair periods loaded from two or more files, and whether their counters agree."""
    lookups, umts = _umtscell(spark, folder)
    counters = lookups.counters_of("UMTSCELL")
    return umts.groupBy(*PAIR_KEY).agg(
        F.count("*").alias("files"),
        F.count_distinct(F.struct(*counters)).alias("variants"),
        F.min("source_file").alias("first_file"),
    ).where(F.col("files") >= 2).select(
        *PAIR_KEY, "files", (F.col("variants") == 1).alias("identical"), "first_file"
    )


def pm_late_data_revisions(spark: SparkSession, folder: str, cutoff: str = "2026-07-01 06:00:00") -> DataFrame:
    """HSPA cell periods that change when files landed after ``cutoff`` are included.

    Both runs come from one parse and one shuffle: per key and counter the last
    value is taken once over all files and once over on-time files only.
    """
    _, lookups, docs = _prepared(spark, folder)
    counters = lookups.counters_of(CELL_FAMILY)
    keyed = M.keyed_objects(M.usable_documents(docs)).where(F.col("family") == CELL_FAMILY)
    on_time = F.col("landed_at") < F.to_timestamp(F.lit(f"{cutoff}+00:00"))
    vals = M.with_exact_values(keyed, lookups.output_counters()).select(
        "begintime",
        *CELL_KEY,
        on_time.alias("on_time"),
        F.struct("source_file", "group_pos", "object_pos").alias("ord"),
        *M.counter_values(lookups.output_counters(), counters),
    )
    aggs = [F.max(F.col("on_time").cast("int")).alias("in_on_time")]
    for c in counters:
        aggs.append(F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("ord"))).alias(f"{c}__full"))
        aggs.append(
            F.max_by(F.col(c), F.when(F.col(c).isNotNull() & F.col("on_time"), F.col("ord"))).alias(f"{c}__on_time")
        )
    both = vals.groupBy("begintime", *CELL_KEY).agg(*aggs)
    changed = sum(
        (~F.col(f"{c}__full").eqNullSafe(F.col(f"{c}__on_time"))).cast("int") for c in counters
    ) if counters else F.lit(0)
    out = both.select(
        "begintime",
        *CELL_KEY,
        F.when(F.col("in_on_time") == 1, F.lit("revised")).otherwise(F.lit("added")).alias("change"),
        changed.cast("int").alias("counters_changed"),
    )
    return out.where((F.col("change") == "added") | (F.col("counters_changed") > 0))


def pm_counter_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-day forecast of each HSPA cell's daily counter totals, from its own history.

    Per cell and counter, a least-squares line through (day number, daily total)
    is extended one day past the last observed day; with a single day of history
    the forecast is that day's total. Forecasts are clipped at zero, as counters
    count events.
    """
    lookups, hspa = _hspa(spark, folder)
    totals = cell_daily_totals(hspa, lookups.counters_of(CELL_FAMILY))
    return forecast_next_day(totals)


def forecast_next_day(totals: DataFrame) -> DataFrame:
    x = F.datediff(F.to_date("day"), F.lit("2000-01-01").cast("date")).cast("double")
    pts = totals.select(*CELL_KEY, "counter", "day", x.alias("x"), F.col("total").alias("y"))
    fit = pts.groupBy(*CELL_KEY, "counter").agg(
        F.count("*").alias("history_days"),
        F.max("day").alias("last_day"),
        F.max_by("y", "x").alias("last_total"),
        F.avg("y").alias("mean_total"),
        F.avg("x").alias("mx"),
        F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("x").alias("vx"),
    )
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx")).otherwise(F.lit(0.0))
    next_x = F.datediff(F.date_add(F.to_date("last_day"), 1), F.lit("2000-01-01").cast("date")).cast("double")
    pred = F.col("mean_total") + slope * (next_x - F.col("mx"))
    return fit.select(
        *CELL_KEY,
        "counter",
        "last_day",
        F.date_format(F.date_add(F.to_date("last_day"), 1), "yyyy-MM-dd").alias("forecast_day"),
        "history_days",
        "last_total",
        "mean_total",
        slope.alias("trend_per_day"),
        F.greatest(pred, F.lit(0.0)).alias("forecast"),
    )


def pm_delivery_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of time for which an RNC delivered no measurements, between its first and its last period."""
    _, _, docs = _prepared(spark, folder, with_schemas=False)
    # Local wall-clock time, in which every day has 24 hours.
    start = F.when(
        F.col("begintime").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"), F.col("begintime").try_cast("timestamp_ntz")
    )
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    covered = M.usable_documents(docs).select("rnc_id", F.timestamp_diff("SECOND", epoch, start).alias("start"), "period_seconds")
    periods = covered.dropna().select("rnc_id", "start", (F.col("start") + F.col("period_seconds")).alias("end"))
    written = lambda seconds: F.date_format(F.timestamp_add("SECOND", F.col(seconds), epoch), "yyyy-MM-dd HH:mm:ss")
    return gaps(periods, "rnc_id").select(
        "rnc_id",
        written("gap_start").alias("gap_start"),
        written("gap_end").alias("gap_end"),
        (F.col("gap_end") - F.col("gap_start")).alias("seconds"),
    )


def pm_cell_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Typical HSPA counter values of each cell per hour of day, and the periods that lie far from them."""
    lookups, hspa = _hspa(spark, folder)
    return hourly_profile(hspa, CELL_KEY, lookups.counters_of(CELL_FAMILY))


def pm_store_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Keys on which the stored wide tables and the PM files disagree."""
    _, lookups, docs = _prepared(spark, folder)
    # Both families come from one parse of the files.
    path = fresh_dir(spark, "reconcile")
    P.wide_by_family(docs, lookups).write.parquet(path)
    wide = spark.read.parquet(path)
    stores = {CELL_FAMILY: "hspa_store", "UMTSCELL": "umtscell_store"}
    found = [
        differences(spark.read.parquet(table_path(folder, store)), P.family_rows(wide, lookups, family), lookups.schemas[family])
        for family, store in stores.items()
    ]
    return reduce(DataFrame.unionByName, found)

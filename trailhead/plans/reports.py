"""Weekly metric report built from configuration.

The report extract is a long table of pre-aggregated weekly metrics per
grain (``site``, ``region``, ``network``) and node.  A configuration names
the dimensions, metrics and label fields; the report is produced as long
rows (section, node, period, metric, value), with a wide pivot for display.
Report periods are the six latest ``(year, week)`` pairs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from trailhead.session import read_table


@dataclass(frozen=True)
class ReportConfig:
    dimensions: tuple[str, ...] = ("week", "year", "grain", "node")
    metrics: tuple[str, ...] = ("avg_metric", "item_count")
    label_fields: tuple[str, ...] = ("facility_type",)
    period_count: int = 6
    top_n: int = 20
    network_grain: str = "network"
    network_node: str = "Overall"
    site_grain: str = "site"
    summary_metric: str = "avg_metric"
    rank_metric: str = "item_count"
    sections: tuple[str, ...] = field(default=("Network Summary", "Top 20 Sites"))


DEFAULT_CONFIG = ReportConfig()


def validate_report_input(df: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per configured column: role, presence, NULLs and, for metrics,
    NaN or infinite values; ``passed`` when every column is present.

    Presence is a schema check; the counts are one aggregation pass.
    """
    roles = ([(c, "dimension") for c in config.dimensions] + [(c, "metric") for c in config.metrics]
             + [(c, "label") for c in config.label_fields])
    present = {c: c in df.columns for c, _ in roles}
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)}
    exprs = []
    for c, role in roles:
        if not present[c]:
            continue
        exprs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        if role == "metric" and c in numeric:
            x = F.col(c).cast("double")
            exprs.append(F.count_if(F.col(c).isNotNull() & (F.isnan(x) | (F.abs(x) == float("inf")))).alias(f"{c}__bad"))
        elif role == "metric":
            exprs.append(F.count_if(F.col(c).isNotNull() & F.col(c).try_cast("double").isNull()).alias(f"{c}__bad"))
    base = df.agg(*exprs) if exprs else df.sparkSession.range(1)
    passed = all(present.values())
    rows = []
    for c, role in roles:
        ok = present[c]
        nulls = F.col(f"{c}__nulls") if ok else F.lit(None)
        bad = F.col(f"{c}__bad") if ok and role == "metric" else F.lit(0 if ok else None)
        rows.append(F.struct(F.lit(c).alias("column_name"), F.lit(role).alias("role"), F.lit(ok).alias("present"),
                             nulls.cast("long").alias("nulls"), bad.cast("long").alias("bad_values"),
                             F.lit(passed).alias("passed")))
    return base.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def report_periods(df: DataFrame, count: int = 6) -> list[tuple[int, int]]:
    """The ``count`` latest distinct (year, week) pairs, oldest first.

    This is a top-k over distinct periods, bounded by ``count`` rows; the
    pairs become the pivot's column list, which Spark needs up front.
    """
    rows = (df.select("year", "week").where(F.col("year").isNotNull() & F.col("week").isNotNull()).distinct()
              .orderBy(F.col("year").desc(), F.col("week").desc()).limit(count).collect())
    return sorted((r["year"], r["week"]) for r in rows)


def _label(week) -> F.Column:
    return F.concat(F.lit("WK"), F.col(week).cast("string")) if isinstance(week, str) else F.lit(f"WK{week}")


def _period_array(periods: list[tuple[int, int]]) -> F.Column:
    rows = [F.struct(F.lit(y).alias("year"), F.lit(w).alias("week")) for y, w in periods]
    return F.array(*rows).cast("array<struct<year:int,week:int>>")


def _periods_frame(df: DataFrame, periods: list[tuple[int, int]]) -> DataFrame:
    return df.sparkSession.range(1).select(F.explode(_period_array(periods)).alias("p")).select("p.year", "p.week")


def _in_periods(periods: list[tuple[int, int]]):
    cond = F.lit(False)
    for y, w in periods:
        cond = cond | ((F.col("year") == y) & (F.col("week") == w))
    return cond


def network_rollup(df: DataFrame, periods: list[tuple[int, int]], config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Network Overall metric summed per report period; 0 for an empty period.

    NaN and NULL are skipped.  Finite values are summed as decimals, so the sum
    does not depend on row order; infinite ones are added as doubles.
    """
    m = F.col(config.summary_metric)
    rows = df.where((F.col("grain") == config.network_grain) & (F.col("node") == config.network_node)
                    & _in_periods(periods))
    infinite = F.abs(m) == float("inf")
    sums = rows.where(~F.isnan(m)).groupBy("year", "week").agg(
        (F.coalesce(F.sum(F.when(~infinite, m.try_cast("decimal(38,10)"))).cast("double"), F.lit(0.0))
         + F.coalesce(F.sum(F.when(infinite, m)), F.lit(0.0))).alias("_v"))
    return (_periods_frame(df, periods).join(sums, ["year", "week"], "left")
            .select("year", "week", _label("week").alias("period_label"),
                    F.coalesce(F.col("_v").cast("double"), F.lit(0.0)).alias("value")))


def site_ranking(df: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sites ranked per week by item count (NULL last, ties by node)."""
    from pyspark.sql import Window
    sites = df.where(F.col("grain") == config.site_grain).distinct()
    w = Window.partitionBy("year", "week").orderBy(F.col(config.rank_metric).desc_nulls_last(), F.col("node").asc())
    ranked = sites.withColumn("site_rank", F.row_number().over(w))
    return ranked.select("year", "week", "node", F.col(config.rank_metric).alias("item_count"), "site_rank",
                         F.when(F.col("site_rank") <= config.top_n, 1).otherwise(0).alias("is_top_20"),
                         "facility_type")


def top_sites_section(df: DataFrame, periods: list[tuple[int, int]], config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The top sites of the latest period with their value in every period.

    The (site x period) grid is the top-N list times the fixed period list,
    built by exploding the period array on each top site (no join).
    """
    top = (site_ranking(df, config)
           .where(_in_periods(periods[-1:]) & (F.col("site_rank") <= config.top_n))
           .select("site_rank", "node",
                   F.concat(F.col("node"), F.lit(" | "), F.coalesce("facility_type", F.lit(""))).alias("label")))
    grid = top.select("*", F.explode(_period_array(periods)).alias("p")).select("site_rank", "node", "label", "p.year", "p.week")
    sums = (df.where((F.col("grain") == config.site_grain) & _in_periods(periods))
              .groupBy(F.col("node").alias("_node"), F.col("year").alias("_year"), F.col("week").alias("_week"))
              .agg(F.sum(config.rank_metric).alias("_v")))
    j = grid.join(sums, (grid["node"] == sums["_node"]) & (grid["year"] == sums["_year"]) & (grid["week"] == sums["_week"]), "left")
    return j.select("site_rank", "node", "label", "year", "week", _label("week").alias("period_label"),
                    F.coalesce("_v", F.lit(0)).cast("long").alias("item_count"))


def share_of_network(top: DataFrame, df: DataFrame, periods: list[tuple[int, int]],
                     config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each top site's item count over the network Overall item count of the period."""
    net = (df.where((F.col("grain") == config.network_grain) & (F.col("node") == config.network_node) & _in_periods(periods))
             .groupBy(F.col("year").alias("_year"), F.col("week").alias("_week"))
             .agg(F.sum(config.rank_metric).cast("long").alias("network")))
    j = top.join(net, (top["year"] == net["_year"]) & (top["week"] == net["_week"]), "left")
    return j.select("node", "year", "week", "item_count", "network",
                    F.when(F.col("network") != 0, F.col("item_count") / F.col("network")).cast("double").alias("share"))


def period_pivot(df: DataFrame, periods: list[tuple[int, int]], config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per (grain, node), one ``WK{week}`` column per report period."""
    labels = [f"WK{w}" for _, w in periods]
    keyed = df.where(_in_periods(periods)).withColumn("_p", F.concat_ws("-", "year", "week"))
    values = [f"{y}-{w}" for y, w in periods]
    wide = keyed.groupBy("grain", "node").pivot("_p", values).agg(F.sum(config.rank_metric))
    return wide.select("grain", "node", *[F.col(v).cast("long").alias(lab) for v, lab in zip(values, labels)])


def report_completeness(df: DataFrame, rollup: DataFrame, top: DataFrame, periods: list[tuple[int, int]],
                        config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sections that have source rows but produced only blank (NULL or 0) values."""
    inp = df.where(_in_periods(periods))
    src = inp.agg(
        F.count_if((F.col("grain") == config.network_grain) & (F.col("node") == config.network_node)).alias("net"),
        F.count_if(F.col("grain") == config.site_grain).alias("site"))

    def section(name: str, values: DataFrame, col: str, src_col: str) -> DataFrame:
        v = values.agg(F.count(F.lit(1)).cast("long").alias("output_values"),
                       F.count_if(F.col(col).isNotNull() & (F.col(col) != 0)).cast("long").alias("filled_values"))
        return v.join(src.select(F.col(src_col).cast("long").alias("source_rows")), how="inner").select(
            F.lit(name).alias("section"), "source_rows", "output_values", "filled_values",
            ((F.col("source_rows") > 0) & (F.col("filled_values") == 0)).alias("warning"))

    return section(config.sections[0], rollup, "value", "net").unionByName(
        section(config.sections[1], top, "item_count", "site"))


@dataclass
class MetricReport:
    rows: DataFrame
    validation: DataFrame
    warnings: DataFrame | None
    display: DataFrame | None
    passed: bool


def build_metric_report(df: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> MetricReport:
    """Validate, then assemble the long report rows; no rows when validation fails or the extract is empty."""
    validation = validate_report_input(df, config)
    passed = bool(validation.select(F.bool_and("passed")).first()[0])
    schema = ("section string, node_key string, label string, year int, week int, period_label string, "
              "metric string, value double")
    periods = report_periods(df, config.period_count) if passed else []
    if not periods:
        return MetricReport(df.sparkSession.createDataFrame([], schema), validation, None, None, passed)
    rollup = network_rollup(df, periods, config)
    top = top_sites_section(df, periods, config)
    share = share_of_network(top, df, periods, config)
    net_rows = rollup.select(F.lit(config.sections[0]).alias("section"), F.lit(config.network_node).alias("node_key"),
                             F.lit(config.network_node).alias("label"), "year", "week", "period_label",
                             F.lit(config.summary_metric).alias("metric"), "value")
    top_rows = top.select(F.lit(config.sections[1]).alias("section"), F.col("node").alias("node_key"), "label",
                          "year", "week", "period_label", F.lit(config.rank_metric).alias("metric"),
                          F.col("item_count").cast("double").alias("value"))
    s = share.select(F.col("node").alias("_n"), F.col("year").alias("_y"), F.col("week").alias("_w"), "share")
    share_rows = top.join(s, (top["node"] == s["_n"]) & (top["year"] == s["_y"]) & (top["week"] == s["_w"])).select(
        F.lit(config.sections[1]).alias("section"), F.col("node").alias("node_key"), "label", "year", "week",
        "period_label", F.lit("share").alias("metric"), F.col("share").alias("value"))
    rows = net_rows.unionByName(top_rows).unionByName(share_rows)
    return MetricReport(rows, validation, report_completeness(df, rollup, top, periods, config),
                        period_pivot(df, periods, config), True)


# --------------------------------------------------------------------------- runs

def _metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "site_metrics")


def run_report_input_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate_report_input(_metrics(spark, base_dir))


def run_network_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _metrics(spark, base_dir)
    return network_rollup(df, report_periods(df))


def run_site_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return site_ranking(_metrics(spark, base_dir)).drop("facility_type")


def run_top_sites_section(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _metrics(spark, base_dir)
    return top_sites_section(df, report_periods(df))


def run_share_of_network(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _metrics(spark, base_dir)
    periods = report_periods(df)
    return share_of_network(top_sites_section(df, periods), df, periods)


def run_period_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _metrics(spark, base_dir)
    return period_pivot(df, report_periods(df))


def run_report_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _metrics(spark, base_dir)
    periods = report_periods(df)
    return report_completeness(df, network_rollup(df, periods), top_sites_section(df, periods), periods)


def run_metric_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_metric_report(_metrics(spark, base_dir)).rows

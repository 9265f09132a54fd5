"""Reports, dashboards, trackers and checks on small tables with results worked out by hand (all rows are made up)."""

from __future__ import annotations

import datetime as dt

from trailhead.plans import audits, reports, shifts, yard_checks

AT = dt.datetime
DAY = dt.date
PERIODS = [(2026, 52), (2027, 1)]
TOP_TWO = reports.ReportConfig(top_n=2)


def _rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def _metrics(spark, rows):
    return spark.createDataFrame(rows, "year int, week int, grain string, node string, facility_type string, "
                                       "avg_metric double, item_count long")


def _weeks(spark):
    return _metrics(spark, [
        (2026, 52, "network", "Overall", None, 1.5, 100), (2026, 52, "network", "Overall", None, 2.5, None),
        (2027, 1, "network", "Overall", None, float("nan"), 200),
        (2026, 52, "site", "A1", "sort", 3.0, 25), (2027, 1, "site", "A1", "sort", 3.0, 50),
        (2027, 1, "site", "B1", None, 3.0, 150), (2027, 1, "site", "C1", "sort", 3.0, None),
        (2027, 1, "site", "D1", "sort", 3.0, 50), (2026, 51, "site", "Z1", "sort", 1.0, 7),
    ])


def test_report_periods_are_the_latest_across_the_turn_of_the_year(spark):
    assert reports.report_periods(_weeks(spark), 2) == PERIODS


def test_network_rollup_skips_nan_and_fills_empty_periods(spark):
    assert _rows(reports.network_rollup(_weeks(spark), PERIODS), "period_label", "value") == {("WK52", 4.0), ("WK1", 0.0)}


def test_sites_rank_by_count_then_name_with_unknown_counts_last(spark):
    ranked = reports.site_ranking(_weeks(spark), TOP_TWO).where("week = 1")
    assert _rows(ranked, "site_rank", "node", "is_top_20") == {(1, "B1", 1), (2, "A1", 1), (3, "D1", 0), (4, "C1", 0)}


def test_top_sites_have_every_period_and_their_share(spark):
    weeks = _weeks(spark)
    top = reports.top_sites_section(weeks, PERIODS, TOP_TWO)
    assert _rows(top, "site_rank", "label", "week", "item_count") == {
        (1, "B1 | ", 52, 0), (1, "B1 | ", 1, 150), (2, "A1 | sort", 52, 25), (2, "A1 | sort", 1, 50)}
    assert _rows(reports.share_of_network(top, weeks, PERIODS), "node", "week", "share") == {
        ("B1", 52, 0.0), ("B1", 1, 0.75), ("A1", 52, 0.25), ("A1", 1, 0.25)}


def test_period_pivot_leaves_missing_weeks_empty(spark):
    assert _rows(reports.period_pivot(_weeks(spark), PERIODS), "node", "WK52", "WK1") == {
        ("Overall", 100, 200), ("A1", 25, 50), ("B1", None, 150), ("C1", None, None), ("D1", None, 50)}


def test_completeness_warns_of_sections_with_sources_but_only_blanks(spark):
    blank = _metrics(spark, [(2027, 1, "network", "Overall", None, float("nan"), 3)])
    found = reports.report_completeness(blank, reports.network_rollup(blank, PERIODS[1:]),
                                        reports.top_sites_section(blank, PERIODS[1:]), PERIODS[1:])
    assert _rows(found, "section", "source_rows", "output_values", "filled_values", "warning") == {
        ("Network Summary", 1, 1, 0, True), ("Top 20 Sites", 0, 0, 0, False)}


def test_report_input_without_a_metric_column_fails(spark):
    found = reports.validate_report_input(_weeks(spark).drop("item_count"))
    assert _rows(found.where("role = 'metric'"), "column_name", "present", "nulls", "bad_values", "passed") == {
        ("avg_metric", True, 0, 1, False), ("item_count", False, None, None, False)}


def _dashboards(spark):
    return spark.createDataFrame([
        (1, "forecast", '[["weeks_from_now", "facility", "forecast_p50"], [0, "A1", "7"], [0, "B1", 9], '
                        '[1, "C1", 99], [0, "D1", null], [0, null, " 8"]]'),
        (2, "delay", '[["site", "late"], ["A1", "5d"], ["B1", ""], ["C1", "3"]]'),   # renamed columns
        (3, "forecast", '[["facility"]]'),                                            # no data
        (5, "capacity", '{"facility": "A1"}'),
    ], "doc_id long, dashboard string, body string")


def test_trends_compare_with_the_day_and_week_before_and_not_across_gaps(spark):
    tracker = spark.createDataFrame(
        [("Cases", "New", DAY(2026, 6, 1), 5), ("Cases", "New", DAY(2026, 6, 2), 8), ("Cases", "New", DAY(2026, 6, 8), 6),
         ("Cases", "EOS", DAY(2026, 6, 1), 90)], "section string, metric string, metric_date date, value long")
    assert _rows(shifts.tracker_trends(tracker).where("metric = 'New'"), "metric_date", "day_change", "week_change") == {
        (DAY(2026, 6, 1), None, None), (DAY(2026, 6, 2), 3, None), (DAY(2026, 6, 8), None, 1)}


def test_queue_snapshot_counts_cases_open_in_the_morning_once(spark):
    spells = spark.createDataFrame([
        (1, 1, "dock", AT(2026, 6, 8, 9), None), (1, 2, "dock", AT(2026, 6, 9, 5), None),   # one case, two spells
        (2, 1, "dock", AT(2026, 6, 8, 9), AT(2026, 6, 9, 6)),                                # closed on the stroke
        (3, 1, "dock", AT(2026, 6, 9, 6), None),                                             # opened on the stroke
        (4, 1, "dock", AT(2026, 6, 9, 7), None), (5, 1, None, AT(2026, 6, 8, 9), None),
    ], "case_id long, spell_no int, queue string, opened_at timestamp_ntz, closed_at timestamp_ntz")
    day = DAY(2026, 6, 9)
    found = shifts.queue_snapshot(spells, shifts.ShiftCalendar(day, day), ["dock", "gate"])
    assert _rows(found, "snapshot_date", "section", "open_count") == {(day, "dock", 2), (day, "gate", 0)}


def test_table_drift_reports_missing_and_outdated_tables(spark, tmp_path):
    for name, day in [("fresh", 9), ("old", 8)]:
        spark.createDataFrame([(AT(2026, 6, day, 23),), (AT(2026, 6, 1),)], "at timestamp_ntz").write.parquet(
            f"{tmp_path}/{name}.parquet")
    found = audits.table_drift(spark, str(tmp_path), "2026-06-10 00:00:00",
                               [("fresh", "at"), ("old", "at"), ("old", None), ("gone", "at")])
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("fresh", True, 2, DAY(2026, 6, 9), True), ("old", True, 2, DAY(2026, 6, 8), False),
        ("old", True, 2, None, True), ("gone", False, None, None, False)], key=str)


def test_key_overlap_lists_days_without_rows(spark):
    positions = spark.createDataFrame([("v1", AT(2026, 6, 1, 1)), ("v1", AT(2026, 6, 1, 9)), ("v2", AT(2026, 6, 1, 2)),
                                       ("v9", AT(2026, 6, 3))], "equipment_visit_id string, updated_timestamp timestamp_ntz")
    events = spark.createDataFrame([("v1", AT(2026, 6, 1, 23)), ("v3", AT(2026, 6, 1, 2))],
                                   "equipment_visit_id string, event_time timestamp_ntz")
    found = yard_checks.key_overlap(positions, events, "2026-06-01", "2026-06-02")
    assert _rows(found, "day", "in_both", "only_new", "only_legacy") == {(DAY(2026, 6, 1), 1, 1, 1), (DAY(2026, 6, 2), 0, 0, 0)}


def test_an_extract_without_rows_gives_an_empty_report(spark):
    empty = _metrics(spark, [])
    built = reports.build_metric_report(empty)
    assert built.passed and built.rows.count() == 0
    assert reports.network_rollup(empty, []).count() == 0
    assert reports.top_sites_section(empty, []).count() == 0

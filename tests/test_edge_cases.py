"""Edge cases of the parsing, windows, pairing, monitor, split and integrity rules."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import ingest, integrity, monitor, readings as rd, reports, series
from sensorlake.plans import jobs
from sensorlake.sources import files

import builders as b

AT = "2026-03-01 10:00:00"


def _lines(spark, raw: list[bytes]):
    return b.log_lines(spark, 1, raw)


def test_grammar_accepts_padded_fields_and_invalid_bytes(spark):
    raw = [b"\t7 , 1,0, 6.5 ,40,1 \t", b"7 , 1,0, 6.\xff5 ,40,1"]
    parsed = ingest.parsed_serial_lines(_lines(spark, raw)).orderBy("line_no").collect()
    assert [(p.counter, p.phosphorus, p.potassium, p.ph, p.humidity, p.pump) for p in parsed] == [(7, 1, 0, 6.5, 40.0, 1)] * 2


@pytest.mark.parametrize(
    "line",
    [b"", b"   ", b"Terminal on COM3", b"##CONTADOR,FOSFORO,POTASSIO,PH,UMIDADE,BOMBA", b"1,2,0,6.5,40,1",
     b"1,0,0,-6.5,40,1", b"1,0,0,.5,40,1", b"1,0,0,5.,40,1", b"1,0,0,1e2,40,1", b"1,0,0,6.5,40",
     b"1,0,0,6.5,40,1,1", b"1,0,0,6,5,40,1", "1,0,0,٦.5,40,1".encode()],
)
def test_grammar_skips_noise_and_malformed_lines(spark, line):
    assert ingest.parsed_serial_lines(_lines(spark, [line])).count() == 0


def test_noise_filter_keeps_junk_and_drops_headers(spark):
    raw = [b"# contador,fosforo,potassio,ph,umidade,bomba", b"###Contador,Fosforo,Potassio,pH,Umidade,Bomba\r",
           b"terminal on COM3", b"\x00\x01 junk"]
    kept = [r.text for r in ingest.serial_noise_filter(ingest.serial_log_scan(_lines(spark, raw))).orderBy("line_no").collect()]
    assert kept == ["terminal on COM3", "\x00\x01 junk"]


def test_scan_strips_unicode_space_and_counts_repeated_rows_once(spark):
    rows = [(1, 1, "  a b　".encode()), (1, 1, "  a b　".encode()), (1, 2, b"\xe2\x82")]
    scanned = ingest.serial_log_scan(b.frame(spark, b.LOG_LINES, rows)).orderBy("line_no").collect()
    assert [(r.line_no, r.text) for r in scanned] == [(1, "a b"), (2, "")]


def test_time_comes_from_position_not_counter(spark):
    raw = [b"9,0,0,7,50,1", b"junk", b"3,0,0,7,50,1", b"", b"3,0,0,7,50,1"]
    files_ = b.log_files(spark, [(1, "x", "serial", 1, 1, 2, None, b.ts("2026-03-01 10:00:00.750"))])
    timed = ingest.serial_timestamps(ingest.parsed_serial_lines(_lines(spark, raw)), files_).orderBy("line_no").collect()
    assert [(t.counter, t.sample_no) for t in timed] == [(9, 0), (3, 1), (3, 2)]
    assert [t.ts for t in timed] == [b.ts("2026-03-01 09:54:00"), b.ts("2026-03-01 09:56:00"), b.ts("2026-03-01 09:58:00")]
    later = ingest.serial_timestamps(ingest.parsed_serial_lines(_lines(spark, raw)), files_, start_now=True)
    assert [t.ts for t in later.orderBy("line_no").collect()][0] == b.ts("2026-03-01 10:00:00")


def test_derived_temperature_clamps_and_keeps_nulls(spark):
    df = spark.createDataFrame([(1, 1, 14.0, 200.0), (1, 2, None, 50.0), (1, 3, 7.2, 45.0)], "file_id long, line_no long, ph double, humidity double")
    got = [r.temperature for r in ingest.derived_temperature(df).orderBy("line_no").collect()]
    assert got == [90.0, None, 23.3]


def test_jitter_does_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(1, i, 7.0, 50.0) for i in range(200)], "file_id long, line_no long, ph double, humidity double")
    one = {r.line_no: r.temperature for r in ingest.derived_temperature_jitter(df.repartition(1), 7).collect()}
    many = {r.line_no: r.temperature for r in ingest.derived_temperature_jitter(df.repartition(7), 7).collect()}
    assert one == many and len(set(one.values())) > 50
    assert all(24.0 - 0.01 <= v <= 26.5 + 0.01 for v in one.values())


def test_wide_cells_coerce_decimal_commas_and_reject_junk(spark):
    cells = ["23,5", "abc", "nan", "1.234,5", " 7.25 ", "-3", "", None, "inf", "--", "NaN"]
    rows = [(1, i, "2026-03-01 10:00:00", c, "1") for i, c in enumerate(cells)]
    got = [r.temperature for r in ingest.wide_samples_coerce(b.wide_samples(spark, rows)).orderBy("row_no").collect()]
    assert got == [23.5, None, None, None, 7.25, -3.0, None, None, None, None, None]


def test_recent_window_includes_lower_bound_and_future_rows(spark):
    s = b.sensors(spark, [(1, 1, "TEMPERATURA", "C", None, None)])
    r = b.readings(spark, [(1, 1, "2026-03-01 07:00:00", 1.0), (2, 1, b.ts("2026-03-01 06:59:59.999999"), 1.0),
                           (3, 1, "2026-03-02 00:00:00", 1.0)])
    got = sorted(x.reading_id for x in reports.recent_readings(r, s, (1,), 180, AT).collect())
    assert got == [1, 3]


def test_hourly_groups_by_hour_but_the_view_by_second(spark):
    s = b.sensors(spark, [(1, 1, "TEMPERATURA", "C", None, None)])
    r = b.readings(spark, [(1, 1, "2026-03-01 10:00:01", 1.0), (2, 1, "2026-03-01 10:30:00", 3.0)])
    a = b.assets(spark)
    assert reports.hourly_asset_mean(r, s, a).count() == 1
    assert reports.asset_summary_view(r, s, a).count() == 2


def _minutes(spark, temp: list[int], aux: list[int]):
    rows = [(i, 1, f"2026-03-01 10:{m:02d}:10", 20.0 + m) for i, m in enumerate(temp)]
    rows += [(100 + i, 2, f"2026-03-01 10:{m:02d}:40", 1.0 + m) for i, m in enumerate(aux)]
    s = b.sensors(spark, [(1, 1, "TEMPERATURA", "C", None, None), (2, 1, "VIBRACAO", "MM_S", None, None)])
    return series.pair_minutes(b.readings(spark, rows), s)


def test_nearest_fallback_and_tie_to_the_earlier_minute(spark):
    pairs = series.pair_series(_minutes(spark, [10, 20, 30], [9, 11, 22, 33]))
    got = sorted((p.minute.minute, p.aux) for p in pairs.collect())
    assert got == [(10, 10.0), (20, 23.0)]


def test_one_exact_pair_disables_the_fallback(spark):
    pairs = series.pair_series(_minutes(spark, [10, 20, 30], [9, 11, 22, 33, 30]))
    assert [(p.minute.minute, p.aux) for p in pairs.collect()] == [(30, 31.0)]


def test_fallback_is_chosen_per_asset(spark):
    minutes = spark.createDataFrame(
        [(1, b.ts("2026-03-01 10:00:00"), 20.0, 1.0), (2, b.ts("2026-03-01 10:00:00"), 21.0, None),
         (2, b.ts("2026-03-01 10:02:00"), None, 2.0)],
        "asset_id long, minute timestamp_ntz, temp double, aux double",
    )
    got = sorted((p.asset_id, p.aux) for p in series.pair_series(minutes, ["asset_id"]).collect())
    assert got == [(1, 1.0), (2, 2.0)]


def test_ties_in_time_go_to_the_higher_reading_id(spark):
    s = b.sensors(spark, [(1, 1, "TEMPERATURA", "C", None, None)])
    r = b.readings(spark, [(i, 1, AT, float(i)) for i in range(1, 13)])
    assert [x.reading_id for x in reports.latest_readings_24h(r, s, AT, 3).collect()] == [12, 11, 10]


def test_only_temperature_on_the_last_day_gives_no_ranking(spark):
    s = b.sensors(spark, [(1, 1, "TEMPERATURA", "C", None, None), (2, 1, "VIBRACAO", "MM_S", None, None)])
    r = b.readings(spark, [(1, 2, "2026-03-01 10:00:00", 5.0), (2, 1, "2026-03-02 10:00:00", 30.0)])
    assert reports.top_assets_by_vibration(reports.last_day_vibration(r, s), b.assets(spark)).count() == 0


def test_kpis_count_minutes_not_readings(spark):
    s = b.sensors(spark, [(1, 1, "TEMPERATURA", "C", None, None)])
    r = b.readings(spark, [(1, 1, "2026-03-01 10:00:05", 20.0), (2, 1, "2026-03-01 10:00:50", 36.0),
                           (3, 1, "2026-03-01 10:01:00", 30.0)])
    k = monitor.window_kpis(series.pair_minutes(r, s)).first()
    assert (k.n_minutes, k.mean_temp, k.n_alerts) == (2, 29.0, 1)


def test_only_aux_readings_and_an_empty_window(spark):
    s = b.sensors(spark, [(1, 1, "TEMPERATURA", "C", None, None), (2, 1, "VIBRACAO", "MM_S", None, None)])
    r = b.readings(spark, [(1, 2, "2026-03-01 10:00:05", 2.0)])
    k = monitor.window_kpis(series.pair_minutes(r, s)).first()
    assert (k.n_minutes, k.mean_temp, k.mean_aux, k.n_alerts) == (1, None, 2.0, 0)
    empty = monitor.window_kpis(series.pair_minutes(r.where("false"), s)).first()
    assert (empty.n_minutes, empty.mean_temp, empty.n_alerts) == (0, None, 0)


def test_nan_and_out_of_domain_values_never_count(spark):
    s = b.sensors(spark, [(1, 1, "TEMPERATURA", "C", None, None)])
    r = b.readings(spark, [(1, 1, AT, float("nan")), (2, 1, AT, 9999.0), (3, 1, AT, None), (4, 1, AT, 30.0),
                           (5, 7, AT, 40.0)])
    assert [x.reading_id for x in rd.loadable_readings(r, s).collect()] == [4]
    assert monitor.alert_minutes(series.pair_minutes(r, s)).first().temperature == 30.0


def test_repeated_batch_appends_twice(spark, tmp_path):
    s = b.sensors(spark, [(1, 1, "TEMPERATURA", "C", None, None)])
    r = b.readings(spark, [(1, 1, AT, 1.0), (2, 1, AT, 1.0), (3, 9, AT, None)])
    target = str(tmp_path / "readings")
    for _ in range(2):
        rejected = jobs.readings_checked_load(spark, r, s, target, f"{target}-rejected")
    assert sorted((x.reading_id, x.rule) for x in rejected.collect()) == [(3, "sensor_fk"), (3, "value_required")]
    assert files.readings_table_scan(spark, target).count() == 4


def test_jobs_raise_on_no_pairs(spark):
    s = b.sensors(spark, [(1, 1, "TEMPERATURA", "C", None, None), (2, 1, "VIBRACAO", "MM_S", None, None)])
    only_temp = b.readings(spark, [(1, 1, AT, 20.0)])
    with pytest.raises(ValueError):
        jobs.forecast_train(spark, only_temp, s, trees=5)
    one_pair = b.readings(spark, [(1, 1, AT, 20.0), (2, 2, AT, 1.0)])
    with pytest.raises(ValueError):
        jobs.forecast_train(spark, one_pair, s, trees=5)


def test_histogram_bins(spark):
    def hist(values):
        m = spark.createDataFrame([(b.ts(f"2026-03-01 10:{i:02d}:00"), v, None) for i, v in enumerate(values)],
                                  "minute timestamp_ntz, temp double, aux double")
        return sorted((h.bin, h.n) for h in monitor.temperature_histogram(m).collect())

    assert hist([5.0, 5.0, 5.0]) == [(1, 3)]
    assert hist([0.0, 10.0]) == [(1, 1), (20, 1)]
    assert hist([]) == []


@pytest.mark.parametrize("n, held", [(9, None), (10, 2), (14, 4), (18, 4), (22, 6)])
def test_split_rounds_half_to_even(spark, n, held):
    rows = [(b.ts(f"2026-03-01 10:{i:02d}:00"), 1.0, 1.0, 2.0) for i in range(n)]
    split = series.chronological_split(spark.createDataFrame(rows, "minute timestamp_ntz, temp double, aux double, temp_next double")).collect()
    if held is None:
        assert all(r.is_train and r.is_eval for r in split)
    else:
        assert sum(r.is_eval for r in split) == held and sum(r.is_train for r in split) == n - held


def test_next_label_ignores_gaps(spark):
    rows = [(b.ts("2026-03-01 10:00:00"), 1.0, 1.0), (b.ts("2026-03-01 10:01:00"), 2.0, 1.0), (b.ts("2026-03-01 11:00:00"), 3.0, 1.0)]
    labelled = series.next_step_label(spark.createDataFrame(rows, "minute timestamp_ntz, temp double, aux double"))
    assert [(r.minute.minute, r.temp_next) for r in labelled.orderBy("minute").collect()] == [(0, 2.0), (1, 3.0)]


def test_anomaly_limits(spark):
    s = b.sensors(spark, [(1, 1, "VIBRACAO", "MM_S", 10.0, None), (2, 1, "TEMPERATURA", "C", 50.0, 20.0)])
    r = b.readings(spark, [(1, 1, AT, 9.99), (2, 1, AT, 10.0), (3, 1, AT, 500.0), (4, 2, AT, 30.0)])
    assert sorted(x.reading_id for x in rd.anomalies(r, s).collect()) == [1, 4]


def test_integrity_rules_find_each_planted_fault_once(spark):
    tables = {
        "plants": b.plants(spark, [(1, "P", None), (2, "", None)]),
        "assets": b.assets(spark, [(1, 1, "A", "BOMBA", None), (2, 1, "x" * 81, "MOTOR", None), (3, 9, "é" * 41, "MOTOR", None)]),
        "sensors": b.sensors(spark, [(1, 1, "TEMPERATURA", "PCT", None, None), (2, 1, "TEMPERATURA", "F", None, None),
                                     (3, 7, "VIBRACAO", "MM_S", None, None)]),
        "readings": b.readings(spark, [(1, 1, AT, -200.0), (2, 1, AT, 1000.0), (3, 1, AT, 999.99), (4, 99, AT, 1.0),
                                       (5, 1, AT, float("nan"))]),
        "maintenance_events": b.events(spark, [(1, 1, b.ts(AT), "FALHA", 0.0, None), (2, 1, b.ts(AT), "REPARO", 6.0, None),
                                               (3, 1, b.ts(AT), "INSPECAO", None, None), (4, 1, b.ts(AT), "REPARO", 2.5, None),
                                               (5, 1, b.ts(AT), "FALHA", 1.0, None), (6, 1, b.ts(AT), "FALHA", 5.0, None)]),
    }
    report = sorted((r.table_name, r.rule, r.row_id) for r in integrity.integrity_report(tables).collect())
    assert report == [
        ("assets", "fk:plant_id", 3),
        ("assets", "length:name", 2),
        ("assets", "length:name", 3),
        ("maintenance_events", "domain:severity", 1),
        ("maintenance_events", "domain:severity", 2),
        ("plants", "required:name", 2),
        ("readings", "domain:value", 1),
        ("readings", "domain:value", 2),
        ("readings", "fk:sensor_id", 4),
        ("readings", "required:value", 5),
        ("sensors", "domain:unit", 2),
        ("sensors", "fk:asset_id", 3),
        ("sensors", "unique:asset_id,sensor_type", 2),
    ]


def test_repeated_primary_keys(spark):
    tables = {
        "plants": b.plants(spark, [(1, "P", None), (1, "Q", None)]),
        "assets": b.assets(spark),
        "sensors": b.sensors(spark, [(1, 1, "TEMPERATURA", "C", None, None)]),
        "readings": b.readings(spark, [(7, 1, AT, 1.0), (7, 1, AT, 1.0), (7, 1, AT, 2.0)]),
        "maintenance_events": b.events(spark),
    }
    got = sorted((r.table_name, r.rule, r.row_id) for r in integrity.check_unique(tables).collect())
    assert got == [("plants", "unique:plant_id", 1), ("readings", "unique:reading_id", 7)]


def test_assign_ids_keeps_explicit_ones(spark):
    df = spark.createDataFrame([(5, "a"), (None, "c"), (None, "b")], "id long, name string")
    got = sorted((r.name, r.id) for r in integrity.assign_ids(df, "id", ["name"], 100).collect())
    assert got == [("a", 5), ("b", 101), ("c", 102)]


def test_wide_timestamps_ignore_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        texts = ["2026-03-08 02:30:00", "2026-02-30 10:00:00", "bad", "2026-03-01 10:00:60", "0000-01-01 00:00:00", "0001-01-01 23:59:59", "2026-03-01 10:00:00\n"]
        rows = [(1, i, text, "1", "1") for i, text in enumerate(texts)]
        got = [r.ts for r in ingest.wide_samples_coerce(b.wide_samples(spark, rows)).orderBy("row_no").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [b.ts("2026-03-08 02:30:00"), None, None, None, None, b.ts("0001-01-01 23:59:59"), None]


def test_assign_ids_numbers_null_and_repeated_order_values(spark):
    rows = [(5, "a"), (None, None), (None, None), (None, "b"), (None, "b")]
    for rows_per_task in (2, 1000):
        got = integrity.assign_ids(spark.createDataFrame(rows, "id long, name string"), "id", ["name"], rows_per_task=rows_per_task).collect()
        assert sorted((r.id, r.name or "") for r in got) == [(5, "a"), (6, ""), (7, ""), (8, "b"), (9, "b")]


def test_means_just_above_the_threshold_alert(spark):
    r = b.readings(spark, [(1, 1, "2026-03-01 10:00:00", 28.0000004), (2, 1, "2026-03-01 10:01:00", 28.0)])
    s = b.sensors(spark, [(1, 1, "TEMPERATURA", "C", None, None)])
    alerts = monitor.alert_minutes(series.fleet_minutes(r, s), ["asset_id"]).collect()
    assert [x.temperature for x in alerts] == [28.0000004]


def test_replacement_characters_of_the_text_stay(spark):
    lines = b.log_lines(spark, 1, ["5\ufffd0 \ue000b".encode(), b"5\xff0", b"\xe2\xef\xbf\xbd1"])
    got = [r.text for r in ingest.serial_log_scan(lines).orderBy("line_no").collect()]
    assert got == ["5\ufffd0 \ue000b", "50", "\ufffd1"]


def test_windows_of_time_end_now_by_default(spark):
    now = datetime.now().replace(microsecond=0)
    r = b.readings(spark, [(1, 1, now - timedelta(minutes=5), 1.0), (2, 1, now - timedelta(days=2), 1.0)])
    s = b.sensors(spark, [(1, 1, "TEMPERATURA", "C", None, None)])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", str(datetime.now().astimezone().strftime("%z")[:3] + ":00"))
    try:
        assert [x.reading_id for x in reports.recent_readings(r, s).collect()] == [1]
        assert [x.reading_id for x in reports.latest_readings_24h(r, s).collect()] == [1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_repeated_readings_point_to_the_first(spark):
    at, nan = "2026-03-01 10:00:00", float("nan")
    rows = [(3, 1, at, 1.0), (2, 1, at, 1.0), (4, 1, at, None), (5, 1, at, None), (6, 1, at, nan), (7, 1, at, nan), (8, 2, at, 1.0)]
    got = {r.reading_id: r.kept_id for r in integrity.repeated_readings(b.readings(spark, rows)).collect()}
    assert got == {2: 2, 3: 2, 4: 4, 5: 4, 6: 6, 7: 6, 8: 8}

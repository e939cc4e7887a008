from carewatch.operators.parse import parse_telemetry
from carewatch.operators.trends import heart_rate_alerts, heart_rate_windows, vital_quantiles
from helpers import reading, telemetry

CASES = [([44, 45], "URGENT"), ([45], "WARNING"), ([49, 50], "WARNING"), ([50], None), ([40, 140], None),
         ([120], None), ([120, 121], "WARNING"), ([130], "WARNING"), ([130, 131], "URGENT")]


def test_boundaries(spark):
    readings = []
    for i, (rates, _) in enumerate(CASES):
        for j, hr in enumerate(rates):
            readings.append(reading(100 + i, 20 * i + j, hr=hr))
    alerts = {r.patient_id: r for r in heart_rate_alerts(heart_rate_windows(
        parse_telemetry(telemetry(spark, readings)))).collect()}
    for i, (_, priority) in enumerate(CASES):
        got = alerts.get(100 + i)
        assert (got.priority if got else None) == priority, CASES[i]
    assert alerts[100].message.endswith("avg bpm 44.5 over 10s window")


def test_window_edges_and_last_reading(spark):
    readings = [reading(1, 9.999, hr=40), reading(1, 10, hr=41, zone="Garden"), reading(1, 19, hr=42, zone="Hall")]
    windows = sorted(heart_rate_windows(parse_telemetry(telemetry(spark, readings))).collect(),
                     key=lambda r: r.window_start)
    assert [w.readings for w in windows] == [1, 2]
    assert windows[1].location_zone == "Hall" and windows[1].last_seq == 3


def test_quantiles_are_actual_values(spark):
    readings = [reading(7, i, hr=hr, spo2=90 + (i % 7)) for i, hr in enumerate(range(60, 160))]
    row = vital_quantiles(parse_telemetry(telemetry(spark, readings))).collect()[0]
    assert row.readings == 100 and row.hr_min == 60 and row.hr_max == 159
    assert abs(row.hr_median - 109) <= 1 and abs(row.hr_p90 - 149) <= 1

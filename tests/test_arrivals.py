from tests.builders import make_df
from wearline.operators import arrivals


def test_python_scan_receives_only_engines_with_possible_out_of_window_readings(
    spark, monkeypatch
):
    cycles_by_engine = {1: [1, 2, 3, 4], 2: [1, 3, 2, 4], 3: [2, 3, 4, 1], 4: [9, 1]}
    readings = [
        {
            "reading_id": 10 * arrival_index + engine_id,
            "engine_id": engine_id,
            "cycle": cycle,
        }
        for engine_id, cycles in cycles_by_engine.items()
        for arrival_index, cycle in enumerate(cycles)
    ]
    original_scan = arrivals._scan

    def scan_candidates_only(batches, window):
        batches = list(batches)
        if any((batch.engine_id < 3).any() for batch in batches):
            raise ValueError("An engine that the JVM had settled reached Python")
        return original_scan(batches, window)

    monkeypatch.setattr(arrivals, "_scan", scan_candidates_only)
    readings_df = make_df(
        spark, "reading_id bigint, engine_id bigint, cycle bigint", readings
    )
    late_rows = arrivals.late_readings(readings_df, window=3).collect()
    assert sorted(late_rows) == [
        (14, 4, 1, 8, False),
        (22, 2, 2, 1, False),
        (33, 3, 1, 3, True),
    ]

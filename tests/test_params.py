"""Run parameters given as text fall back to their defaults when malformed."""

from datetime import date

from formwatch.params import RunParams, incremental_enabled


def test_malformed_lookback_and_score_fall_back():
    as_of = date(2024, 6, 30)
    assert RunParams.from_text(as_of, "0", "-1") == RunParams(as_of, 365, 50)
    assert RunParams.from_text(as_of, "abc", "x") == RunParams(as_of, 365, 50)
    assert RunParams.from_text(as_of, " 90 ", "45") == RunParams(as_of, 90, 45)
    assert RunParams.from_text(as_of, None, None, "staging") == RunParams(as_of, 365, 50, "staging")


def test_cutoff_is_inclusive_start_of_the_window():
    assert RunParams(date(2024, 12, 31), 365).cutoff == date(2024, 1, 1)


def test_environment_settings():
    assert RunParams.for_environment("dev", date(2024, 1, 31)) == RunParams(date(2024, 1, 31), 30, 40, "dev")
    assert RunParams.for_environment("production").lookback_days == 365


def test_only_true_turns_incremental_mode_on():
    assert incremental_enabled("true") and incremental_enabled("TRUE") and incremental_enabled(" True ")
    assert not any(incremental_enabled(v) for v in ["yes", "1", "", None, "false"])


def test_scale_settings_grow_with_the_input_and_stay_bounded():
    from formwatch.session import scale_conf
    small = scale_conf(total_cores=8, input_bytes=6 * 2**20)
    large = scale_conf(total_cores=4000, input_bytes=100 * 2**40)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    assert int(large["spark.sql.shuffle.partitions"]) == 409_600  # one for each 256 MB
    assert large["spark.sql.adaptive.enabled"] == "true"
    assert int(large["spark.sql.files.maxPartitionBytes"]) == 256 * 2**20

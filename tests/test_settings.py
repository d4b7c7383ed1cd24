"""Settings validation and the checkpoint mismatch guard, against plain Python."""

import pytest

from quire.operators.settings import check_settings, settings_mismatch, validate_settings

# made-up submissions covering every rule
ROWS = [
    (1, "t", "file:/src", "file:/dst", None, "profile", "10", 1),
    (2, None, "file:/src", None, None, "profile", "10", 1),
    (3, "   ", "file:/src", None, None, "profile", "10", 1),
    (4, "t", "", None, None, "profile", "10", 1),
    (5, "t", "file:/src", None, None, "Profile", "10", 1),
    (6, "t", "file:/src", None, None, "profile_and_trim ", "10", 1),
    (7, "t", "file:/src", "file:/dst", None, "profile", "ten", 1),
    (8, "t", "file:/src", "file:/dst", None, "profile", "10.0", 1),
    (9, "t", "file:/src", "file:/dst", None, "profile", "", 1),
    (10, "t", "file:/src", "file:/dst", None, "profile", None, 1),
    (11, "t", "file:/src", "file:/dst", None, "profile", "0", 1),
    (12, "t", "file:/src", "file:/dst", None, "profile", "-3", 1),
    (13, "t", "file:/src", "file:/dst", None, "profile_and_trim", " 20 ", 1),
    (14, "t", "file:/src", "file:/dst", None, "profile_and_trim", "+7", 1),
    (15, "t", "file:/src", "file:/dst", None, "profile_and_trim", "\uff13", 1),
    (16, "t", "file:/src", "", None, "profile_and_trim", "10", 1),
    (17, "t", "file:/src/", "file:/src", None, "profile_and_trim", "10", 1),
    (18, "t", "file:/src", "file:/src/copies", None, "profile_and_trim", "10", 1),
    (19, "t", "/x", "/x-copies", None, "profile_and_trim", "10", 1),
    (20, "t", "file:/src", "file:/dst", "/abs", "profile_and_trim", "10", 1),
    (21, "t", "file:/src", "file:/dst", "a/../b", "profile_and_trim", "10", 1),
    (22, "t", "file:/src", "file:/dst", "", "profile_and_trim", "10", 1),
    (23, " t ", "file:/src", "file:/dst", None, "profile", "99", 1),
    (24, "t", "file:/src", "file:/dst", None, "profile_and_trim", "10", None),
    (25, "t", "file:/src", "file:/dst", None, "profile_and_trim", "11", None),
    (26, "t", "file:/src", None, None, "profile", "0010", 2),
    (27, "t", "file:/src", "file:/dst", None, "profile_and_trim", "010", 2),
    (28, "t", "file:/src", "file:/dst", None, "profile_and_trim", "10", 2),
    (29, "\u3000", "file:/src", None, None, "profile", "10", 3),
    (30, "t", "file:/src", "file:/dst", None, "profile_and_trim", "\u0663", 3),
    (31, "t", "file:/src", "file:/dst", None, "profile_and_trim", "\t4\n", 3),
    (32, "t", "file:/src", "file:/dst", None, "profile_and_trim", "-0", 3),
    (33, "t", "file:/src", "file:/dst", None, "profile_and_trim", "99999999999999999999", 4),
    (34, "t", "file:/src", "file:/dst", None, "profile_and_trim", "0099999999999999999999", 4),
]
SCHEMA = ("setting_id long, table_name string, source string, dest string, subfolder string, "
          "mode string, trim_to_pages string, version int")


def python_reason(r):
    try:
        check_settings(r[1], r[2], r[5], r[6], r[3], r[4])
        return None
    except ValueError as e:
        return str(e)


def test_validate_matches_python_rules(spark):
    got = {r.setting_id: (r.valid, r.reason)
           for r in validate_settings(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    for r in ROWS:
        want = python_reason(r)
        assert got[r[0]] == (want is None, want), r


def test_some_expected_reasons(spark):
    got = {r.setting_id: r.reason
           for r in validate_settings(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert got[3] == "missing table_name" and got[6] == "invalid mode"
    assert got[8] == "invalid trim_to_pages" and got[12] == "trim_to_pages below 1"
    assert got[15] is None and got[19] is None and got[17] == "dest inside source"
    assert got[21] == "subfolder outside dest" and got[22] is None


def test_mismatch_guard_against_sequential_replay(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.setting_id: r.accepted for r in settings_mismatch(df).collect()}
    recorded, want = {}, {}
    for r in sorted(ROWS):
        if python_reason(r) is not None:
            continue
        key = (r[1].strip(), r[7])
        n = int(r[6].strip()) if r[5] == "profile_and_trim" else None
        s = (r[5], n)
        if key not in recorded:
            recorded[key] = s
            want[r[0]] = True
        else:
            want[r[0]] = recorded[key] == s
    assert got == want


def test_check_settings_raises_first_rule():
    with pytest.raises(ValueError, match="invalid mode"):
        check_settings("t", "s", "trim")
    assert check_settings("t", "s", "profile_and_trim", " 3 ", "d") == 3

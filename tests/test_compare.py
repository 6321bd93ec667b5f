"""The result comparer used by the reference-SQL tests."""

from tests.compare import Rows


def test_rows_match_within_tolerance_and_catch_differences():
    assert Rows([(1, 0.1 + 0.2, "a"), (2, None, None)]) == Rows([(2, None, None), (1, 0.3, "a")])
    assert not Rows([(1, 0.3, "a")]) == Rows([(1, 0.3000001, "a")])
    assert not Rows([(1, 0.3, "a")]) == Rows([(1, 0.3, "b")])
    assert not Rows([(1, 0.3, "a")]) == Rows([(1, 0.3, "a"), (1, 0.3, "a")])
    assert not Rows([(1, None)]) == Rows([(1, 0.0)])

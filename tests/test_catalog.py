from tillroll.catalog import ANALYSES


def test_every_analysis_is_listed_once():
    assert len(ANALYSES) == 101
    assert all(callable(fn) for fn in ANALYSES.values())

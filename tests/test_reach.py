import pytest
from graphloom.plans import callgraph
from tests.sqlcheck import duck_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_are_within_a_tenth(spark, data_root, folder):
    exact = {r[0]: r[1:] for r in duck_rows(callgraph.CALL_REACH_SQL, f"{data_root}/{folder}")}
    got = {r.id: tuple(r)[1:] for r in callgraph.call_reach(spark, f"{data_root}/{folder}").collect()}
    assert got.keys() == exact.keys()
    for v, sizes in exact.items():
        assert all(abs(a - float(b)) <= 0.1 * float(b) for a, b in zip(got[v], sizes, strict=True)), v

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerspark.operators.spelling import one_error_apart


def distance(a, b):
    """Edit distance by the textbook table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(above + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(*[st.lists(st.text("aAb1é", max_size=4), min_size=1, max_size=40)] * 2)
def test_pairs_equal_all_comparisons(spark, left, right):
    tables = [spark.createDataFrame([(x,) for x in [*ids, None]], f"{name} string") for ids, name in ((left, "a"), (right, "b"))]
    folded = {x: x.replace("a", "A").replace("b", "B") for x in [*left, *right]}
    expected = {(a, b, d) for a in left for b in right if (d := distance(folded[a], folded[b])) <= 1}
    found = [tuple(r) for r in one_error_apart(*tables, "a", "b").collect()]
    assert len(found) == len(set(found)) and set(found) == expected

"""Laws that hold for any input: the volume split reproduces units and value, and results
do not depend on how rows are partitioned or ordered."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bourse.plans import features as feat
from fixtures import AS_OF, H, history_df, orders_df

prices = st.floats(min_value=0.01, max_value=1e6, allow_nan=False, allow_infinity=False)
days = st.lists(st.tuples(prices, prices, st.floats(0, 1), st.integers(1, 10**6)),
                min_size=1, max_size=40)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(days)
def test_volume_split_reproduces_units_and_value(spark, rows):
    data = []
    for i, (a, b, frac, vol) in enumerate(rows):
        lo, hi = min(a, b), max(a, b)
        avg = lo + (hi - lo) * frac
        data.append((34, f"2016-07-{(i % 28) + 1:02d}", lo, hi, avg, vol))
    for r in history_df(spark, data, split=True).collect():
        if r.highPrice == r.lowPrice:
            assert r.highVol is None and r.lowVol is None
            continue
        assert abs(r.lowVol + r.highVol - r.volume) <= 1e-6 * r.volume + 1e-6
        value = r.lowVol * r.lowPrice + r.highVol * r.highPrice
        assert abs(value - r.volume_isk) <= 1e-6 * abs(r.volume_isk) + 1e-6


def test_station_features_do_not_depend_on_partitioning(spark):
    orders, history = orders_df(spark), history_df(spark)
    base = sorted(map(tuple, feat.station_features(orders, history, AS_OF, H).collect()),
                  key=repr)
    for n in (1, 3, 7):
        shuffled = feat.station_features(orders.repartition(n), history.repartition(n),
                                         AS_OF, H)
        assert sorted(map(tuple, shuffled.collect()), key=repr) == base

"""Per-item positions agree with a brute-force ranking, also for a dominant item."""

import random

from bourse.operators.orderbook import positions_within, sorted_order_books


def test_positions_match_brute_force_with_hot_group(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        t = 1 if i % 3 else rng.randint(2, 40)   # item 1 holds two thirds of the rows
        rows.append((t, i % 997, float(rng.randint(1, 50)), rng.random() < 0.5))
    rows += rows[:25]                             # exact copies take consecutive places
    df = spark.createDataFrame(rows, "type_id long, id long, price double, buy boolean")
    df = df.repartition(16)
    got = positions_within(df, "type_id", ["price", "id"]).collect()
    by_item = {}
    for r in rows:
        by_item.setdefault(r[0], []).append(r)
    expected = set()
    for t, items in by_item.items():
        for pos, r in enumerate(sorted(items, key=lambda r: (r[2], r[1], r[3])), start=1):
            expected.add((t, pos, r[1], r[2], r[3]))
    assert len(got) == len(rows)
    assert {(r.type_id, r.position, r.id, r.price, r.buy) for r in got} == expected


def test_sorted_books_positions_are_dense(spark):
    from fixtures import orders_df
    book = sorted_order_books(orders_df(spark)).collect()
    per_item = {}
    for r in book:
        per_item.setdefault(r.type_id, []).append((r.position, r.price))
    for t, pairs in per_item.items():
        pairs.sort()
        assert [p for p, _ in pairs] == list(range(1, len(pairs) + 1))
        assert [x for _, x in pairs] == sorted(x for _, x in pairs)


def test_stored_books_keep_item_and_price_order(spark, tmp_folder):
    import glob

    import pyarrow.parquet as pq

    from bourse.operators.orderbook import store_sorted_books
    from fixtures import orders_df

    table = f"{tmp_folder}/books"
    store_sorted_books(sorted_order_books(orders_df(spark)), table, "books")
    for path in glob.glob(f"{table}/load=books/*.parquet"):
        rows = pq.read_table(path).to_pylist()
        keys = [(r["type_id"], r["position"]) for r in rows]
        assert keys == sorted(keys)

"""Hand-sized market data shared by the tests. All ids, names and prices are made up."""

import datetime as dt

from bourse import schemas

AS_OF = "2016-07-15 12:00:00"
H = 60004588
X = 60004600


def ts(hms: str, day: str = "2016-07-15") -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day} {hms}")


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


# (type_id, date, low, high, avg, volume)
HISTORY = [
    (34, "2016-07-15", 4.0, 6.0, 5.5, 100),
    (34, "2016-07-14", 4.0, 8.0, 5.0, 200),
    (34, "2016-07-08", 5.0, 5.0, 5.0, 300),
    (34, "2016-07-01", 2.0, 4.0, 3.0, 400),
    (34, "2016-06-15", 2.0, 4.0, 3.0, 1000),
    (34, "2016-06-14", 2.0, 4.0, 3.0, 9000),
    (35, "2016-07-14", 10.0, 20.0, 25.0, 10),
    (36, "2016-07-10", 50.0, 50.0, 50.0, 5),
    (37, "2016-06-20", 1.0, 3.0, 2.0, 5000),
]

# (id, type_id, buy, price, location, range, issued)
ORDERS = [
    (1, 34, False, 6.0, H, "region", "11:30:00"),
    (2, 34, False, 6.5, H, "region", "11:45:00"),
    (3, 34, False, 5.8, X, "region", "11:55:00"),
    (4, 34, True, 5.0, H, "station", "10:00:00"),
    (5, 34, True, 5.2, X, "region", "11:00:00"),
    (6, 34, True, 5.4, X, "station", "11:50:00"),
    (7, 35, False, 30.0, H, "region", "09:00:00"),
    (8, 38, True, 0.0, H, "station", "11:59:30"),
    (9, 38, False, 1.0, H, "region", "11:00:00"),
    (10, 39, True, 7.0, X, "station", "08:00:00"),
]


def history_df(spark, rows=HISTORY, split=False):
    from bourse.sources.landed import with_volume_split

    data = [(t, d(day), lo, hi, av, vol, 1, av * vol, ts("00:00:00", day))
            for t, day, lo, hi, av, vol in rows]
    df = spark.createDataFrame(data, schemas.HISTORY)
    return with_volume_split(df) if split else df


def orders_df(spark, rows=ORDERS, recorded="11:56:00"):
    data = [(i, b, p, r, ts(iss), 90, 1, 10, 10, t, f"Item {t}", loc, f"Station {loc}",
             ts(recorded)) for i, t, b, p, loc, r, iss in rows]
    return spark.createDataFrame(data, schemas.ORDERS)

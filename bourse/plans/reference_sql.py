"""Reference SQL for the landed-table entry points, in DuckDB's dialect.

Each constant states in plain SQL what one entry point of :mod:`bourse.plans.catalog`
returns, over views named after the landed tables (``price_days``,
``market_snapshots``, ...). The tests run both and compare the results; the SQL is a
second, independent statement of the rules, not used by the jobs themselves.
"""

from __future__ import annotations

import datetime as dt

from bourse.functions import BROKER_FEE, SALES_TAX
from bourse.plans.catalog import AS_OF, STATION

_AS_OF = dt.datetime.fromisoformat(AS_OF)
_D = _AS_OF.date()


def _day(days_back: int) -> str:
    return f"DATE '{(_D - dt.timedelta(days=days_back)).isoformat()}'"


D0 = _day(0)
AS_OF_TS = f"TIMESTAMP '{_AS_OF.isoformat(sep=' ')}'"
WEEK_CUTOFF_TS = f"TIMESTAMP '{(_AS_OF - dt.timedelta(days=7)).isoformat(sep=' ')}'"
SELL_NET = repr(1 - BROKER_FEE - SALES_TAX)
BUY_COST = repr(1 + BROKER_FEE)


def whole(x: str) -> str:
    """Trimmed text as BIGINT when it is a whole number, else NULL."""
    t = f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"


def decimal(x: str) -> str:
    t = f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


def feed_time(x: str) -> str:
    t = f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    return (f"(CASE WHEN regexp_full_match({t}, "
            f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN TRY_CAST({t} AS TIMESTAMP) END)")


# Typed history rows of files named exactly history_<digits>.json, with the volume split.
HISTORY_CTE = """
h AS (
  SELECT CAST(regexp_extract(file_name, '^history_([0-9]+)\\.json$', 1) AS BIGINT) AS type_id,
         CAST(TRY_CAST("date" AS TIMESTAMP) AS DATE) AS "date",
         lowPrice, highPrice, avgPrice, volume, orderCount,
         avgPrice * volume AS volume_isk,
         date_trunc('minute', file_modified) AS recorded,
         CASE WHEN highPrice <> lowPrice
              THEN volume * (avgPrice - lowPrice) / (highPrice - lowPrice) END AS highVol,
         CASE WHEN highPrice <> lowPrice
              THEN volume * (highPrice - avgPrice) / (highPrice - lowPrice) END AS lowVol
  FROM price_days
  WHERE regexp_full_match(file_name, 'history_[0-9]+\\.json')
)"""

# Usable order rows: files with an unusable row are dropped whole.
ORDERS_CTE = f"""
bad_files AS (
  SELECT DISTINCT file_name, file_modified FROM market_snapshots
  WHERE "type" IS NULL OR {whole('"type".id')} IS NULL
),
o AS (
  SELECT m.id, m.buy, m.price, m."range", TRY_CAST(m.issued AS TIMESTAMP) AS issued,
         m.duration, m.minVolume, m.volume, m.volumeEntered,
         {whole('m."type".id')} AS type_id, m."type".name AS type_name,
         {whole('m.location.id')} AS location_id, m.location.name AS location_name,
         date_trunc('minute', m.file_modified) AS recorded
  FROM market_snapshots m
  WHERE NOT EXISTS (SELECT 1 FROM bad_files b
                    WHERE b.file_name = m.file_name AND b.file_modified = m.file_modified)
)"""

ORDER_COLUMNS = ("id, buy, price, \"range\", issued, duration, minVolume, volume, "
                 "volumeEntered, type_id, type_name, location_id, location_name, recorded")

# Flat orders of every fetched envelope element.
PAGES_CTE = f"""
pe AS (SELECT type_id AS page_type_id, side, fetched_at, unnest(items) AS e FROM book_pages),
pages AS (
  SELECT e.id AS id, e.buy AS buy, e.price AS price, e."range" AS "range",
         TRY_CAST(e.issued AS TIMESTAMP) AS issued, e.duration AS duration,
         e.minVolume AS minVolume, e.volume AS volume, e.volumeEntered AS volumeEntered,
         {whole('e."type".id')} AS type_id, e."type".name AS type_name,
         {whole('e.location.id')} AS location_id, e.location.name AS location_name,
         side, fetched_at, page_type_id
  FROM pe
)"""

# The wallet feed typed, with the batch rejection rule.
FEED_CTE = f"""
fc AS (
  SELECT {whole('transactionID')} AS transactionid,
         {whole('journalTransactionID')} AS journaltransactionid,
         {whole('clientID')} AS clientid, {whole('clientTypeID')} AS clienttypeid,
         {whole('stationID')} AS stationid, {whole('typeID')} AS typeid,
         {whole('quantity')} AS quantity, {decimal('price')} AS price,
         {feed_time('transactionDateTime')} AS transactiondatetime,
         clientName AS clientname, stationName AS stationname, typeName AS typename,
         transactionType AS transactiontype, transactionFor AS transactionfor,
         batch_id, fetched_at,
         (transactionID IS NOT NULL AND {whole('transactionID')} IS NULL)
      OR (journalTransactionID IS NOT NULL AND {whole('journalTransactionID')} IS NULL)
      OR (clientID IS NOT NULL AND {whole('clientID')} IS NULL)
      OR (clientTypeID IS NOT NULL AND {whole('clientTypeID')} IS NULL)
      OR (stationID IS NOT NULL AND {whole('stationID')} IS NULL)
      OR (typeID IS NOT NULL AND {whole('typeID')} IS NULL)
      OR (quantity IS NOT NULL AND {whole('quantity')} IS NULL)
      OR (price IS NOT NULL AND {decimal('price')} IS NULL)
      OR (transactionDateTime IS NOT NULL AND {feed_time('transactionDateTime')} IS NULL)
         AS bad
  FROM wallet_feed
),
feed AS (
  SELECT * FROM fc WHERE batch_id NOT IN (SELECT batch_id FROM fc WHERE bad)
)"""

LEDGER_COLUMNS = ("transactionid, journaltransactionid, clientid, clienttypeid, stationid, "
                  "typeid, quantity, price, transactiondatetime, clientname, stationname, "
                  "typename, transactiontype, transactionfor")


def _station_book(source: str = "o", station: int = STATION) -> str:
    return f"""
sb AS (
  SELECT *, COALESCE(NOT buy AND location_id = {station}, FALSE) AS is_sell,
         COALESCE(buy AND COALESCE(location_id = {station} OR "range" = 'region', FALSE),
                  FALSE) AS is_buy
  FROM {source}
),
ss AS (
  SELECT type_id,
         min(CASE WHEN is_sell THEN price END) AS best_ask,
         max(CASE WHEN is_buy THEN price END) AS best_bid,
         NULLIF(count(CASE WHEN is_sell THEN id END), 0) AS numcompetingsellorders,
         NULLIF(count(CASE WHEN is_buy THEN id END), 0) AS numcompetingbuyorders,
         max(CASE WHEN is_sell THEN issued END) AS last_sell_update,
         max(CASE WHEN is_buy THEN issued END) AS last_buy_update
  FROM sb WHERE is_sell OR is_buy GROUP BY type_id
)"""


def _minutes(ts: str) -> str:
    return f"date_diff('microsecond', {ts}, {AS_OF_TS}) / 60000000.0"


LATEST_CTE = """
latest AS (
  SELECT o.* FROM o
  JOIN (SELECT type_id, max(recorded) AS recorded FROM o GROUP BY type_id) n
    ON o.type_id = n.type_id AND o.recorded = n.recorded
)"""

WEEK_CTE = f"""
wk AS (
  SELECT type_id, avg(volume_isk) AS volumeiskavg1week, avg(volume) AS volumeunitsavg1week
  FROM h WHERE CAST("date" AS TIMESTAMP) >= {WEEK_CUTOFF_TS} GROUP BY type_id
)"""


def _station_features(source: str) -> str:
    return f"""
WITH {HISTORY_CTE}, {ORDERS_CTE}, {LATEST_CTE}, {_station_book(source)}, {WEEK_CTE}
SELECT COALESCE(ss.type_id, wk.type_id) AS type_id,
       ss.best_ask - ss.best_bid AS marginisk,
       CASE WHEN ss.best_bid <> 0 THEN (ss.best_ask - ss.best_bid) / ss.best_bid END
         AS marginpercent,
       wk.volumeiskavg1week, wk.volumeunitsavg1week,
       ss.numcompetingsellorders, ss.numcompetingbuyorders,
       {_minutes('ss.last_sell_update')} AS minutessincesellupdate,
       {_minutes('ss.last_buy_update')} AS minutessincebuyupdate
FROM ss FULL OUTER JOIN wk ON ss.type_id = wk.type_id
"""


STATION_FEATURES_SQL = _station_features("o")
STATION_FEATURES_LATEST_SQL = _station_features("latest")

STATION_SPREADS_SQL = f"""
WITH {ORDERS_CTE}, {_station_book()}
SELECT type_id, best_ask, best_bid, best_ask - best_bid AS marginisk,
       CASE WHEN best_bid <> 0 THEN (best_ask - best_bid) / best_bid END AS marginpercent
FROM ss
"""

COMPETING_ORDER_COUNTS_SQL = f"""
WITH {ORDERS_CTE}, {_station_book()}
SELECT type_id, numcompetingsellorders, numcompetingbuyorders FROM ss
"""

ORDER_BOOK_AGE_SQL = f"""
WITH {ORDERS_CTE}, {_station_book()}
SELECT type_id, last_sell_update, last_buy_update,
       {_minutes('last_sell_update')} AS minutessincesellupdate,
       {_minutes('last_buy_update')} AS minutessincebuyupdate
FROM ss
"""

STATION_MARGINS_AFTER_FEES_SQL = f"""
WITH {ORDERS_CTE}, {_station_book()}
SELECT type_id, best_ask, best_bid,
       CASE WHEN best_bid <> 0 THEN (best_ask - best_bid) / best_bid END AS margin,
       CASE WHEN best_bid <> 0
            THEN (best_ask * {SELL_NET} - best_bid * {BUY_COST}) / best_bid * {BUY_COST}
       END AS margin_actual
FROM ss WHERE best_ask IS NOT NULL AND best_bid IS NOT NULL
"""

LATEST_ORDER_SNAPSHOT_SQL = f"""
WITH {ORDERS_CTE}, {LATEST_CTE}
SELECT {ORDER_COLUMNS} FROM latest
"""

CROSSED_BOOKS_SQL = f"""
WITH {ORDERS_CTE}, {LATEST_CTE}, {_station_book('latest')}
SELECT type_id, best_ask, best_bid, best_ask - best_bid AS marginisk
FROM ss WHERE best_bid >= best_ask
"""

STATION_SPREAD_HISTORY_SQL = f"""
WITH {ORDERS_CTE},
sb AS (
  SELECT *, COALESCE(NOT buy AND location_id = {STATION}, FALSE) AS is_sell,
         COALESCE(buy AND COALESCE(location_id = {STATION} OR "range" = 'region', FALSE),
                  FALSE) AS is_buy
  FROM o
),
q AS (
  SELECT type_id, recorded, min(CASE WHEN is_sell THEN price END) AS best_ask,
         max(CASE WHEN is_buy THEN price END) AS best_bid
  FROM sb WHERE is_sell OR is_buy GROUP BY type_id, recorded
)
SELECT type_id, recorded, best_ask, best_bid, best_ask - best_bid AS marginisk,
       CASE WHEN best_bid <> 0 THEN (best_ask - best_bid) / best_bid END AS marginpercent
FROM q
"""

STATION_ORDER_DEPTH_SQL = f"""
WITH {ORDERS_CTE}, {LATEST_CTE},
sb AS (
  SELECT *, COALESCE(NOT buy AND location_id = {STATION}, FALSE) AS is_sell,
         COALESCE(buy AND COALESCE(location_id = {STATION} OR "range" = 'region', FALSE),
                  FALSE) AS is_buy
  FROM latest
),
book AS (SELECT * FROM sb WHERE is_sell OR is_buy),
q AS (
  SELECT type_id, min(CASE WHEN is_sell THEN price END) AS best_ask,
         max(CASE WHEN is_buy THEN price END) AS best_bid
  FROM book GROUP BY type_id
)
SELECT b.type_id, q.best_ask, q.best_bid,
       sum(CASE WHEN b.is_sell AND b.price <= q.best_ask * {repr(1 + 0.05)} THEN b.volume END)
         AS ask_depth_units,
       sum(CASE WHEN b.is_buy AND b.price >= q.best_bid * {repr(1 - 0.05)} THEN b.volume END)
         AS bid_depth_units,
       count(CASE WHEN b.is_sell AND b.price <= q.best_ask * {repr(1 + 0.05)} THEN 1 END)
         AS ask_orders,
       count(CASE WHEN b.is_buy AND b.price >= q.best_bid * {repr(1 - 0.05)} THEN 1 END)
         AS bid_orders
FROM book b JOIN q ON q.type_id = b.type_id
GROUP BY b.type_id, q.best_ask, q.best_bid
"""

STATION_COMPETITION_SQL = f"""
WITH {ORDERS_CTE}, {LATEST_CTE}
SELECT type_id, location_id,
       count(CASE WHEN NOT buy THEN 1 END) AS sell_orders,
       count(CASE WHEN buy THEN 1 END) AS buy_orders,
       min(CASE WHEN NOT buy THEN price END) AS best_ask,
       max(CASE WHEN buy THEN price END) AS best_bid
FROM latest WHERE type_id IS NOT NULL GROUP BY type_id, location_id
"""

LIQUIDITY_TREND_SQL = f"""
WITH {HISTORY_CTE},
m AS (
  SELECT type_id,
         avg(CASE WHEN "date" >= {_day(7)} THEN volume_isk END) AS volume_isk_short,
         avg(volume_isk) AS volume_isk_long
  FROM h WHERE "date" BETWEEN {_day(30)} AND {D0} GROUP BY type_id
)
SELECT type_id, volume_isk_short, volume_isk_long,
       CASE WHEN volume_isk_long <> 0 THEN volume_isk_short / volume_isk_long END AS trend
FROM m
"""

STALE_ORDER_SHARE_SQL = f"""
WITH {ORDERS_CTE}, {LATEST_CTE},
p AS (
  SELECT type_id, location_id, sum(volume) AS units,
         coalesce(sum(CASE WHEN issued < {AS_OF_TS} - INTERVAL 7 DAY THEN volume END), 0)
           AS stale_units
  FROM latest WHERE type_id IS NOT NULL GROUP BY type_id, location_id
)
SELECT type_id, location_id, units, stale_units,
       CASE WHEN units <> 0 THEN stale_units / units END AS stale_share
FROM p
"""

PARSE_ORDER_FILES_SQL = f"""
WITH {ORDERS_CTE}
SELECT {ORDER_COLUMNS} FROM o
"""

WATCHLIST_ORDER_BOOK_SQL = f"""
WITH {ORDERS_CTE}
SELECT {ORDER_COLUMNS} FROM o WHERE type_id IN (SELECT type_id FROM watch_list)
"""

REJECTED_ORDER_FILES_SQL = f"""
SELECT file_name, file_modified, count(*) AS rows,
       count(CASE WHEN "type" IS NULL OR {whole('"type".id')} IS NULL THEN 1 END) AS bad_rows
FROM market_snapshots GROUP BY file_name, file_modified
HAVING count(CASE WHEN "type" IS NULL OR {whole('"type".id')} IS NULL THEN 1 END) > 0
"""

REPEATED_ORDER_LOADS_SQL = """
SELECT file_name, file_modified, count(*) AS rows, count(DISTINCT id) AS distinct_ids
FROM market_snapshots GROUP BY file_name, file_modified
HAVING count(*) > count(DISTINCT id)
"""

CUSTOM_FEATURE_TABLE_SQL = f"""
WITH {HISTORY_CTE}, {ORDERS_CTE}, {WEEK_CTE},
sb AS (
  SELECT *, COALESCE(NOT buy AND location_id = {STATION}, FALSE) AS is_sell,
         COALESCE(buy AND COALESCE(location_id = {STATION} OR "range" = 'region', FALSE),
                  FALSE) AS is_buy
  FROM o
),
ss AS (
  SELECT type_id,
         min(CASE WHEN is_sell THEN price END) AS best_ask,
         max(CASE WHEN is_buy THEN price END) AS best_bid,
         NULLIF(count(CASE WHEN is_sell THEN id END), 0) AS numcompetingsellorders,
         NULLIF(count(CASE WHEN is_buy THEN id END), 0) AS numcompetingbuyorders,
         max(CASE WHEN is_sell THEN issued END) AS last_sell_update,
         max(CASE WHEN is_buy THEN issued END) AS last_buy_update,
         sum(CASE WHEN is_sell THEN volume END) AS sellunits,
         sum(CASE WHEN is_buy THEN volume END) AS buyunits,
         count(id) AS bookorders
  FROM sb GROUP BY type_id
),
wr AS (
  SELECT type_id, max(highPrice) - min(lowPrice) AS pricerange1week
  FROM h WHERE CAST("date" AS TIMESTAMP) >= {WEEK_CUTOFF_TS} GROUP BY type_id
)
SELECT COALESCE(ss.type_id, wk.type_id) AS type_id,
       ss.best_ask - ss.best_bid AS marginisk,
       CASE WHEN ss.best_bid <> 0 THEN (ss.best_ask - ss.best_bid) / ss.best_bid END
         AS marginpercent,
       wk.volumeiskavg1week, wk.volumeunitsavg1week,
       ss.numcompetingsellorders, ss.numcompetingbuyorders,
       {_minutes('ss.last_sell_update')} AS minutessincesellupdate,
       {_minutes('ss.last_buy_update')} AS minutessincebuyupdate,
       ss.sellunits, ss.buyunits, ss.bookorders, wr.pricerange1week
FROM ss FULL OUTER JOIN wk ON ss.type_id = wk.type_id
LEFT JOIN wr ON wr.type_id = COALESCE(ss.type_id, wk.type_id)
"""

# ------------------------------------------------------------------------- history

PARSE_HISTORY_FILES_SQL = f"""
WITH {HISTORY_CTE}
SELECT type_id, "date", lowPrice, highPrice, avgPrice, volume, orderCount, volume_isk, recorded
FROM h
"""

HISTORY_WITH_VOLUME_SPLIT_SQL = f"""
WITH {HISTORY_CTE}
SELECT type_id, "date", lowPrice, highPrice, avgPrice, volume, orderCount, volume_isk,
       highVol, lowVol
FROM h
"""

VOLUME_AVERAGES_30D_SQL = f"""
WITH {HISTORY_CTE}
SELECT type_id, avg(volume_isk) AS volume_isk, avg(volume) AS volume,
       avg(lowVol) AS lowVol, avg(highVol) AS highVol
FROM h WHERE "date" BETWEEN {_day(30)} AND {D0} GROUP BY type_id
"""


def _n_day_select(horizons=(1, 7, 14, 30)) -> str:
    parts = []
    for n in horizons:
        w = f'"date" >= {_day(n)}'
        for c in ("volume_isk", "volume", "lowVol", "highVol", "avgPrice"):
            parts.append(f"avg(CASE WHEN {w} THEN {c} END) AS {c}_{n}day")
    return ",\n         ".join(parts)


def _n_day_columns(horizons=(1, 7, 14, 30)) -> str:
    parts = []
    for n in horizons:
        parts += [f"volume_isk_{n}day", f"volume_{n}day", f"lowVol_{n}day",
                  f"highVol_{n}day", f"avgPrice_{n}day",
                  f"least(lowVol_{n}day, highVol_{n}day) AS limitVol_{n}day"]
    return ", ".join(parts)


NDAY_CTE = f"""
nd AS (
  SELECT type_id,
         {_n_day_select()}
  FROM h WHERE "date" BETWEEN {_day(30)} AND {D0} GROUP BY type_id
),
avgs AS (SELECT type_id, {_n_day_columns()} FROM nd)"""

N_DAY_AVERAGES_SQL = f"""
WITH {HISTORY_CTE}, {NDAY_CTE}
SELECT * FROM avgs
"""

WEEKLY_VOLUME_AVERAGES_SQL = f"""
WITH {HISTORY_CTE}, {WEEK_CTE}
SELECT * FROM wk
"""

LIQUIDITY_SCREEN_SQL = f"""
WITH {HISTORY_CTE}, {WEEK_CTE}
SELECT wk.type_id, wk.volumeiskavg1week AS volume_isk, n.typeName
FROM wk LEFT JOIN type_names n ON n.typeID = wk.type_id
WHERE wk.volumeiskavg1week > 1e9
"""

TOP_LIQUID_ITEMS_SQL = f"""
WITH {HISTORY_CTE},
m AS (SELECT type_id, avg(volume_isk) AS volume_isk FROM h
      WHERE "date" BETWEEN {_day(14)} AND {D0} GROUP BY type_id),
r AS (SELECT row_number() OVER (ORDER BY volume_isk DESC, type_id) AS rank, type_id, volume_isk
      FROM m WHERE volume_isk IS NOT NULL)
SELECT r.rank, r.type_id, r.volume_isk, n.typeName
FROM r LEFT JOIN type_names n ON n.typeID = r.type_id WHERE r.rank <= 100
"""

REPEATED_HISTORY_DAYS_SQL = f"""
WITH {HISTORY_CTE}
SELECT type_id, "date", count(*) AS copies FROM h GROUP BY type_id, "date" HAVING count(*) > 1
"""

VOLUME_SPLIT_ANOMALIES_SQL = f"""
WITH {HISTORY_CTE}
SELECT type_id, "date", lowPrice, highPrice, avgPrice, volume, lowVol, highVol
FROM h WHERE lowVol < 0 OR highVol < 0
"""

# ----------------------------------------------------------------------- hub job


def _hub_ctes(book: str = "pages") -> str:
    return f"""
ps AS (
  SELECT type_id, location_id, count(*) AS n,
         max(CASE WHEN buy THEN price END) AS max_buy,
         min(CASE WHEN NOT buy THEN price END) AS min_sell,
         count(issued) AS n_active
  FROM {book} WHERE type_id IS NOT NULL GROUP BY type_id, location_id
),
hub AS (
  SELECT type_id, location_id AS hub, n AS hub_orders, min_sell AS hub_min_sell FROM (
    SELECT *, row_number() OVER (PARTITION BY type_id ORDER BY n DESC, location_id) AS rn
    FROM ps WHERE location_id IS NOT NULL) WHERE rn = 1
),
tot AS (
  SELECT type_id, sum(n) AS orders, max(max_buy) AS max_buy, sum(n_active) AS n_active
  FROM ps GROUP BY type_id
),
margins AS (
  SELECT tot.type_id, hub.hub, tot.max_buy, hub.hub_min_sell AS min_sell,
         CASE WHEN tot.max_buy <> 0
              THEN (hub.hub_min_sell - tot.max_buy) / tot.max_buy END AS margin,
         CASE WHEN tot.max_buy <> 0
              THEN (hub.hub_min_sell * {SELL_NET} - tot.max_buy * {BUY_COST}) / tot.max_buy
                   * {BUY_COST} END AS margin_actual,
         CASE WHEN tot.max_buy <> 0
              THEN (hub.hub_min_sell * {SELL_NET} - tot.max_buy * {BUY_COST})
                   / (tot.max_buy * {BUY_COST}) END AS margin_on_cost,
         tot.n_active AS n_active_orders, hub.hub_orders, tot.orders
  FROM tot LEFT JOIN hub ON hub.type_id = tot.type_id
)"""


HUB_VS_STATION_MARGIN_SQL = f"""
WITH {ORDERS_CTE}, {_station_book()}, {PAGES_CTE}, {_hub_ctes()},
st AS (
  SELECT type_id, best_ask AS station_best_ask, best_bid AS station_best_bid,
         CASE WHEN best_bid <> 0
              THEN (best_ask * {SELL_NET} - best_bid * {BUY_COST}) / best_bid * {BUY_COST}
         END AS station_margin_actual
  FROM ss
)
SELECT COALESCE(st.type_id, m.type_id) AS type_id, st.station_best_ask, st.station_best_bid,
       st.station_margin_actual, m.hub, m.min_sell AS hub_min_sell, m.max_buy AS hub_max_buy,
       m.margin_actual AS hub_margin_actual
FROM st FULL OUTER JOIN margins m ON m.type_id = st.type_id
"""

TRADE_HUBS_SQL = f"""
WITH {PAGES_CTE}, {_hub_ctes()}
SELECT type_id, hub, hub_orders, orders FROM margins
"""

HUB_MARGINS_SQL = f"""
WITH {PAGES_CTE}, {_hub_ctes()}
SELECT type_id, hub, max_buy, min_sell, margin, margin_actual FROM margins
"""

HUB_MARGINS_ON_COST_SQL = f"""
WITH {PAGES_CTE}, {_hub_ctes()}
SELECT type_id, hub, max_buy, min_sell, margin, margin_on_cost AS margin_actual FROM margins
"""

HUB_SELL_ORDERS_SQL = f"""
WITH {PAGES_CTE}, {_hub_ctes()}
SELECT p.type_id, p.id, p.price, p.location_id, p.volume
FROM pages p JOIN hub ON hub.type_id = p.type_id AND hub.hub = p.location_id
WHERE NOT p.buy
"""

ACTIVE_ORDER_COUNTS_SQL = f"""
WITH {PAGES_CTE}
SELECT type_id, count(issued) AS n_active_orders FROM pages
WHERE type_id IS NOT NULL GROUP BY type_id
"""

PARSE_ORDER_PAGES_SQL = f"""
WITH {PAGES_CTE}
SELECT id, buy, price, "range", issued, duration, minVolume, volume, volumeEntered, type_id,
       type_name, location_id, location_name, side, fetched_at
FROM pages
"""

ORDER_BOOK_FOR_ITEM_SQL = f"""
WITH {PAGES_CTE}
SELECT row_number() OVER (ORDER BY price NULLS FIRST, id NULLS FIRST, buy NULLS FIRST,
                          location_id NULLS FIRST, volume NULLS FIRST, issued NULLS FIRST)
         AS position,
       id, buy, price, location_id, volume, issued
FROM pages WHERE type_id = 990001
"""

SORTED_ORDER_BOOKS_SQL = f"""
WITH {PAGES_CTE}
SELECT type_id,
       row_number() OVER (PARTITION BY type_id
                          ORDER BY price NULLS FIRST, id NULLS FIRST, buy NULLS FIRST,
                                   location_id NULLS FIRST, volume NULLS FIRST) AS position,
       id, buy, price, location_id, volume
FROM pages
"""

HUB_COLUMNS = ("t.type_id, n.typeName, " + ", ".join(
    f"a.{c}_{h}day" for h in (1, 7, 14, 30)
    for c in ("volume_isk", "volume", "lowVol", "highVol", "avgPrice", "limitVol"))
    + ", m.max_buy, m.min_sell, m.margin, m.margin_actual, m.n_active_orders, "
    "m.margin_actual * a.limitVol_7day * a.avgPrice_7day AS margin_isk_7day")

TOP_CTES = """
r14 AS (SELECT type_id, row_number() OVER (ORDER BY volume_isk_14day DESC, type_id) AS rank14
        FROM avgs WHERE volume_isk_14day IS NOT NULL
        ORDER BY volume_isk_14day DESC, type_id LIMIT 100),
r30 AS (SELECT type_id FROM avgs WHERE volume_isk_30day IS NOT NULL
        ORDER BY volume_isk_30day DESC, type_id LIMIT 100)"""


def _hub_features(book_type: str) -> str:
    """Hub features; ``book_type`` names the order column that keys the book."""
    return f"""
WITH {HISTORY_CTE}, {NDAY_CTE}, {PAGES_CTE}, {TOP_CTES},
book AS (
  SELECT id, buy, price, issued, location_id, {book_type} AS type_id FROM pages
  WHERE page_type_id IN (SELECT type_id FROM r30)
    AND {book_type} IN (SELECT type_id FROM r14)
),
{_hub_ctes('book')}
SELECT {HUB_COLUMNS}
FROM r14 t JOIN avgs a ON a.type_id = t.type_id
LEFT JOIN type_names n ON n.typeID = t.type_id
LEFT JOIN margins m ON m.type_id = t.type_id
"""


HUB_FEATURES_SQL = _hub_features("type_id")
RUN_HUB_FEATURES_SQL = _hub_features("page_type_id")

TOP_EXPECTED_PROFIT_SQL = f"""
WITH f AS ({HUB_FEATURES_SQL}),
r AS (SELECT row_number() OVER (ORDER BY margin_isk_7day DESC, type_id) AS rank, *
      FROM f WHERE margin_isk_7day IS NOT NULL)
SELECT rank, type_id, typeName, margin_actual, limitVol_7day, avgPrice_7day, margin_isk_7day
FROM r WHERE rank <= 10
"""

TOP_ITEMS_WITHOUT_ORDERS_SQL = f"""
WITH {HISTORY_CTE}, {NDAY_CTE}, {PAGES_CTE}, {TOP_CTES},
booked AS (SELECT DISTINCT page_type_id AS type_id FROM pages)
SELECT r14.type_id, r14.rank14, r14.type_id IN (SELECT type_id FROM r30) AS in_top30
FROM r14
WHERE NOT (r14.type_id IN (SELECT type_id FROM r30)
           AND r14.type_id IN (SELECT type_id FROM booked))
"""

LOAD_TOP_ORDER_BOOKS_SQL = f"""
WITH {HISTORY_CTE}, {NDAY_CTE}, {PAGES_CTE}, {TOP_CTES}
SELECT p.buy, p.duration, p.id, p.issued, p.minVolume, p.price, p."range",
       p.page_type_id AS type_id, p.volume, p.volumeEntered, p.location_id AS station_id,
       n.typeName AS type_name
FROM pages p LEFT JOIN type_names n ON n.typeID = p.page_type_id
WHERE p.page_type_id IN (SELECT type_id FROM r30)
"""

# ------------------------------------------------------------ item lists and ledger

ACTIVE_ITEMS_BY_SIZE_SQL = """
SELECT CAST(regexp_extract(path, '^landing/history_([0-9]+)\\.json$', 1) AS BIGINT) AS type_id,
       length AS file_size
FROM landing_files
WHERE regexp_full_match(path, 'landing/history_[0-9]+\\.json') AND length >= 40960
"""

FIRST_ACTIVE_ITEMS_SQL = f"""
SELECT * FROM ({ACTIVE_ITEMS_BY_SIZE_SQL}) ORDER BY type_id LIMIT 100
"""

PENDING_ITEMS_SQL = """
SELECT w.type_id, k.kind
FROM watch_list w CROSS JOIN (VALUES ('history'), ('orders')) k(kind)
WHERE NOT EXISTS (SELECT 1 FROM landing_files f
                  WHERE f.path = 'landing/' || k.kind || '_' || CAST(w.type_id AS VARCHAR)
                                 || '.json')
"""

PARSE_WALLET_FEED_SQL = f"""
WITH {FEED_CTE}
SELECT {LEDGER_COLUMNS}, batch_id FROM feed
"""

REJECTED_FEED_BATCHES_SQL = f"""
WITH {FEED_CTE}
SELECT batch_id, count(*) AS rows, count(CASE WHEN bad THEN 1 END) AS bad_rows
FROM fc GROUP BY batch_id HAVING count(CASE WHEN bad THEN 1 END) > 0
"""

LEDGER_HIGH_WATER_MARK_SQL = """
SELECT CAST(COALESCE(max(transactionid), 0) AS BIGINT) AS high_water_mark FROM wallet_ledger
"""

TRANSACTIONS_ABOVE_MARK_SQL = f"""
WITH {FEED_CTE}
SELECT {LEDGER_COLUMNS} FROM feed
WHERE transactionid > (SELECT COALESCE(max(transactionid), 0) FROM wallet_ledger)
"""

UNSEEN_TRANSACTIONS_SQL = f"""
WITH {FEED_CTE}
SELECT {LEDGER_COLUMNS} FROM feed f
WHERE NOT EXISTS (SELECT 1 FROM wallet_ledger l WHERE l.transactionid = f.transactionid)
"""

LATE_TRANSACTIONS_SQL = f"""
WITH {FEED_CTE}
SELECT {LEDGER_COLUMNS} FROM feed f
WHERE NOT EXISTS (SELECT 1 FROM wallet_ledger l WHERE l.transactionid = f.transactionid)
  AND f.transactionid <= (SELECT COALESCE(max(transactionid), 0) FROM wallet_ledger)
"""

ITEM_TRADE_SUMMARY_SQL = """
WITH once AS (SELECT DISTINCT * FROM wallet_ledger),
p AS (
  SELECT typeid AS type_id,
         sum(CASE WHEN transactiontype = 'buy' THEN quantity END) AS units_bought,
         sum(CASE WHEN transactiontype = 'sell' THEN quantity END) AS units_sold,
         sum(CASE WHEN transactiontype = 'buy' THEN quantity * price END) AS value_bought,
         sum(CASE WHEN transactiontype = 'sell' THEN quantity * price END) AS value_sold
  FROM once GROUP BY typeid
),
m AS (SELECT *, value_bought / units_bought AS mean_buy_price,
             value_sold / units_sold AS mean_sell_price FROM p)
SELECT *, CASE WHEN mean_buy_price <> 0 THEN mean_sell_price / mean_buy_price - 1 END
            AS realised_margin,
       least(units_bought, units_sold) * (mean_sell_price - mean_buy_price) AS matched_profit
FROM m
"""

FIFO_TRADE_PROFIT_SQL = """
WITH once AS (SELECT DISTINCT * FROM wallet_ledger),
t AS (
  SELECT typeid, transactiontype, transactiondatetime, transactionid, quantity, price
  FROM once WHERE transactiontype IN ('buy', 'sell')
),
r AS (
  SELECT *, sum(quantity) OVER (PARTITION BY typeid, transactiontype
                                ORDER BY transactiondatetime, transactionid
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM t
),
m AS (
  SELECT typeid,
         sum(CASE WHEN transactiontype = 'buy' THEN quantity END) AS units_bought,
         sum(CASE WHEN transactiontype = 'sell' THEN quantity END) AS units_sold
  FROM t GROUP BY typeid
),
mm AS (
  SELECT *, CASE WHEN units_bought IS NOT NULL AND units_sold IS NOT NULL
                 THEN least(units_bought, units_sold) ELSE 0 END AS matched_units
  FROM m
),
v AS (
  SELECT r.typeid, r.transactiontype,
         greatest(0, least(r.cum, mm.matched_units) - (r.cum - r.quantity)) * r.price AS share
  FROM r JOIN mm ON mm.typeid = r.typeid
),
s AS (
  SELECT typeid,
         coalesce(sum(CASE WHEN transactiontype = 'buy' THEN share END), 0) AS fifo_cost,
         coalesce(sum(CASE WHEN transactiontype = 'sell' THEN share END), 0) AS fifo_revenue
  FROM v GROUP BY typeid
)
SELECT mm.typeid AS type_id, units_bought, units_sold, matched_units, fifo_cost,
       fifo_revenue, fifo_revenue - fifo_cost AS fifo_profit
FROM mm JOIN s ON s.typeid = mm.typeid
"""

FIRST_TRANSACTION_LOAD_SQL = f"""
WITH {FEED_CTE}
SELECT {LEDGER_COLUMNS} FROM feed
"""

LAND_ORDERS_BY_ITEM_SQL = f"""
WITH {ORDERS_CTE}
SELECT type_id, count(*) AS rows FROM o GROUP BY type_id
"""

EXPORT_LEDGER_CSV_SQL = f"""
SELECT {LEDGER_COLUMNS} FROM wallet_ledger
"""

# Usable order rows with their file; repeated rows once.
FILE_ORDERS_CTE = f"""
bad_files AS (
  SELECT DISTINCT file_name, file_modified FROM market_snapshots
  WHERE "type" IS NULL OR {whole('"type".id')} IS NULL
),
fo AS (
  SELECT DISTINCT m.file_name, m.file_modified, m.id, m.buy, m.price, m."range",
         TRY_CAST(m.issued AS TIMESTAMP) AS issued, m.duration, m.minVolume, m.volume,
         m.volumeEntered, {whole('m."type".id')} AS type_id, m."type".name AS type_name,
         {whole('m.location.id')} AS location_id, m.location.name AS location_name
  FROM market_snapshots m
  WHERE NOT EXISTS (SELECT 1 FROM bad_files b
                    WHERE b.file_name = m.file_name AND b.file_modified = m.file_modified)
)"""

ORDER_VALUES = ("buy, price, \"range\", issued, duration, minVolume, volume, volumeEntered, "
                "type_id, type_name, location_id, location_name")

# Equal rows in successive snapshots differ by as much in the snapshot's number as in their own.
ORDER_VERSIONS_SQL = f"""
WITH {FILE_ORDERS_CTE},
files AS (SELECT file_name, file_modified,
                 row_number() OVER (PARTITION BY file_name ORDER BY file_modified) AS n,
                 lead(file_modified) OVER (PARTITION BY file_name ORDER BY file_modified) AS after
          FROM (SELECT DISTINCT file_name, file_modified FROM fo)),
runs AS (SELECT fo.*, after, n, n - row_number() OVER (
             PARTITION BY file_name, id, {ORDER_VALUES} ORDER BY n) AS run
         FROM fo JOIN files USING (file_name, file_modified))
SELECT file_name, id, min(file_modified) AS valid_from, arg_max(struct_pack(a := after), n).a AS valid_to,
       {ORDER_VALUES}
FROM runs GROUP BY file_name, id, run, {ORDER_VALUES}
"""

ORDER_FILLS_SQL = f"""
WITH {FILE_ORDERS_CTE},
f AS (SELECT *, (SELECT min(e.volume) FROM fo e WHERE e.file_name = fo.file_name AND e.id = fo.id
                 AND e.file_modified < fo.file_modified) - volume AS filled FROM fo)
SELECT type_id, location_id, buy, date_trunc('minute', file_modified) AS recorded,
       CAST(sum(filled) AS BIGINT) AS units, sum(filled * price) AS value,
       count(DISTINCT (file_name, id)) AS orders
FROM f WHERE filled > 0 GROUP BY ALL
"""

# Orders as ranges of units, in the order in which they trade; overlapping ranges are traded.
STATION_ARBITRAGE_SQL = f"""
WITH {FILE_ORDERS_CTE},
book AS (
  SELECT type_id, location_id, buy, volume, CASE WHEN buy THEN price * {1 - SALES_TAX!r} ELSE price END AS p,
         sum(volume) OVER (PARTITION BY type_id, location_id, buy
                           ORDER BY CASE WHEN buy THEN -price ELSE price END, file_name, id) AS upto
  FROM fo WHERE location_id IS NOT NULL AND file_modified =
       (SELECT max(file_modified) FROM fo e WHERE e.file_name = fo.file_name)
),
pairs AS (
  SELECT s.type_id, s.location_id AS from_station, b.location_id AS to_station, s.p AS ask, b.p AS bid,
         least(s.upto, b.upto) - greatest(s.upto - s.volume, b.upto - b.volume) AS n
  FROM book s JOIN book b ON s.type_id = b.type_id AND s.location_id <> b.location_id
   AND NOT s.buy AND b.buy AND b.p > s.p AND s.upto > b.upto - b.volume AND b.upto > s.upto - s.volume
)
SELECT type_id, from_station, to_station, CAST(sum(n) AS BIGINT) AS units, sum(n * ask) AS cost,
       sum(n * (bid - ask)) AS profit
FROM pairs GROUP BY ALL
"""

BACKTEST_EXPECTED_PROFIT_SQL = f"""
WITH {HISTORY_CTE},
dates AS (SELECT DISTINCT "date" AS day FROM h
          WHERE "date" BETWEEN (SELECT min("date") FROM h) + 7 AND (SELECT max("date") FROM h) - 7),
spans AS (
  SELECT day, type_id, "date" > day AS later, avg(lowPrice) AS low, avg(highPrice) AS high,
         avg(avgPrice) AS mean, least(avg(lowVol), avg(highVol)) AS units
  FROM dates JOIN h ON "date" BETWEEN day - 7 AND day + 7 GROUP BY ALL
),
profits AS (
  SELECT day, type_id, later, (high * {SELL_NET} - low * {BUY_COST}) / nullif(low, 0) * {BUY_COST}
                              * units * mean AS profit FROM spans
),
ranked AS (
  SELECT p.day, p.profit AS expected, coalesce(q.profit, 0) AS earned,
         row_number() OVER (PARTITION BY p.day ORDER BY p.profit DESC, p.type_id) <= 10 AS picked
  FROM profits p LEFT JOIN profits q ON q.day = p.day AND q.type_id = p.type_id AND q.later
  WHERE NOT p.later AND p.profit IS NOT NULL
)
SELECT day AS "date", count(*) FILTER (picked) AS picks, avg(expected) FILTER (picked) AS expected,
       avg(earned) FILTER (picked) AS earned, avg(earned) AS earned_all
FROM ranked GROUP BY day
"""

TRADES_CTE = """
trades AS (SELECT DISTINCT * FROM wallet_ledger WHERE transactiontype IN ('buy', 'sell'))"""

OPEN_POSITIONS_SQL = f"""
WITH {ORDERS_CTE}, {LATEST_CTE}, {_station_book('latest')}, {TRADES_CTE},
b AS (SELECT *, sum(quantity) OVER (PARTITION BY typeid ORDER BY transactiondatetime, transactionid) AS upto
      FROM trades WHERE transactiontype = 'buy'),
s AS (SELECT typeid, sum(quantity) AS sold FROM trades WHERE transactiontype = 'sell' GROUP BY typeid),
l AS (SELECT b.typeid, b.price, least(quantity, upto - coalesce(sold, 0)) AS n
      FROM b LEFT JOIN s ON s.typeid = b.typeid),
p AS (SELECT typeid, CAST(sum(n) AS BIGINT) AS units, sum(n * price) AS cost FROM l WHERE n > 0 GROUP BY typeid)
SELECT p.typeid AS type_id, units, cost, best_bid, units * best_bid AS value
FROM p LEFT JOIN ss ON ss.type_id = p.typeid
"""

# Every item on every date, with the units held and the latest price by then.
ACCOUNT_VALUE_SQL = f"""
WITH {HISTORY_CTE}, {TRADES_CTE},
t AS (SELECT *, CAST(transactiondatetime AS DATE) AS day,
             CASE transactiontype WHEN 'buy' THEN 1 ELSE -1 END AS sign FROM trades),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM t),
items AS (SELECT DISTINCT typeid FROM t),
moves AS (SELECT typeid, day, sum(sign * quantity) AS n, arg_max(price, (transactiondatetime, transactionid)) AS paid
          FROM t GROUP BY ALL),
held AS (SELECT typeid, day, paid, sum(n) OVER (PARTITION BY typeid ORDER BY day) AS units FROM moves),
market AS (SELECT type_id, "date" AS day, max(avgPrice) AS price FROM h GROUP BY ALL),
grid AS (SELECT days.day, items.typeid FROM days CROSS JOIN items),
g AS (SELECT grid.*, units, paid FROM grid ASOF JOIN held ON held.typeid = grid.typeid AND held.day <= grid.day),
v AS (SELECT g.day, sum(units * coalesce(price, paid)) AS stock
      FROM g ASOF LEFT JOIN market ON market.type_id = g.typeid AND market.day <= g.day GROUP BY g.day),
c AS (SELECT days.day, sum(-sign * quantity * price) AS cash FROM days JOIN t ON t.day <= days.day GROUP BY ALL)
SELECT c.day AS "date", cash, stock, cash + stock AS total FROM c JOIN v ON v.day = c.day
"""

TRADE_PLAN_SQL = f"""
WITH {HISTORY_CTE}, {NDAY_CTE}, {PAGES_CTE}, {_hub_ctes()},
u AS (SELECT m.type_id, limitVol_7day AS most, max_buy * {BUY_COST} AS cost,
             min_sell * {SELL_NET} - max_buy * {BUY_COST} AS profit
      FROM margins m JOIN avgs ON avgs.type_id = m.type_id WHERE max_buy > 0 AND limitVol_7day > 0),
r AS (SELECT *, 1e9 - coalesce(sum(most * cost) OVER (ORDER BY profit / cost DESC, type_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS room FROM u WHERE profit > 0),
p AS (SELECT *, least(most, room / cost) AS n FROM r WHERE room > 0)
SELECT type_id, typeName, n AS units, n * cost AS cost, n * profit AS profit
FROM p LEFT JOIN type_names ON typeID = type_id
"""

STATION_QUOTES_CTE = f"""
q AS (SELECT type_id, file_modified,
             min(price) FILTER (NOT buy AND location_id = {STATION}) AS ask,
             max(price) FILTER (buy AND (location_id = {STATION} OR "range" = 'region')) AS bid
      FROM fo GROUP BY ALL)"""

TRADE_WINDOWS_SQL = f"""
WITH {FILE_ORDERS_CTE}, {STATION_QUOTES_CTE},
m AS (SELECT *, (ask * {SELL_NET} - bid * {BUY_COST}) / nullif(bid, 0) * {BUY_COST} AS margin,
             row_number() OVER w AS n, lead(file_modified) OVER w AS after
      FROM q WINDOW w AS (PARTITION BY type_id ORDER BY file_modified)),
r AS (SELECT *, n - row_number() OVER (PARTITION BY type_id ORDER BY n) AS run FROM m WHERE margin > 0)
SELECT type_id, min(file_modified) AS opened_at, arg_max_null(after, n) AS closed_at,
       count(*) AS snapshots, max(margin) AS best_margin
FROM r GROUP BY type_id, run
"""

# One snapshot after the other, with the units held carried along.
REPLAY_MARKET_MAKING_SQL = f"""
WITH RECURSIVE {FILE_ORDERS_CTE}, {STATION_QUOTES_CTE},
f AS (SELECT *, greatest(0, coalesce((SELECT min(e.volume) FROM fo e WHERE e.file_name = fo.file_name
                AND e.id = fo.id AND e.file_modified < fo.file_modified) - volume, 0)) AS filled FROM fo),
n AS (SELECT type_id, file_modified,
             coalesce(sum(filled) FILTER (NOT buy AND location_id = {STATION}), 0) AS sells,
             coalesce(sum(filled) FILTER (buy AND (location_id = {STATION} OR "range" = 'region')), 0) AS buys
      FROM f GROUP BY ALL),
s AS (SELECT q.type_id, sells, buys, lag(ask) OVER w AS ask, lag(bid) OVER w AS bid, row_number() OVER w AS i
      FROM q JOIN n ON n.type_id = q.type_id AND n.file_modified = q.file_modified
      WINDOW w AS (PARTITION BY q.type_id ORDER BY q.file_modified)),
steps AS (SELECT *, CASE WHEN bid > 0 AND ask * {SELL_NET} > bid * {BUY_COST} THEN buys ELSE 0 END AS b,
                 CASE WHEN ask IS NOT NULL THEN sells ELSE 0 END AS wish FROM s),
run AS (
  SELECT type_id, i, CAST(0 AS HUGEINT) AS held, CAST(0 AS HUGEINT) AS b, CAST(0 AS HUGEINT) AS sold, ask, bid
  FROM steps WHERE i = 1
  UNION ALL
  SELECT t.type_id, t.i, CAST(r.held + t.b - least(t.wish, r.held) AS HUGEINT), CAST(t.b AS HUGEINT),
         CAST(least(t.wish, r.held) AS HUGEINT), t.ask, t.bid
  FROM run r JOIN steps t ON t.type_id = r.type_id AND t.i = r.i + 1
),
e AS (SELECT type_id, CAST(sum(b) AS BIGINT) AS bought, CAST(sum(sold) AS BIGINT) AS sold,
             coalesce(sum(b * bid * {BUY_COST}) FILTER (b > 0), 0) AS spent,
             coalesce(sum(sold * ask * {SELL_NET}) FILTER (sold > 0), 0) AS earned FROM run GROUP BY type_id)
SELECT type_id, bought, sold, spent, earned, earned - spent + (bought - sold) *
       (SELECT arg_max(bid, file_modified) FROM q WHERE q.type_id = e.type_id AND bid IS NOT NULL) AS profit
FROM e WHERE bought > 0
"""

CO_MOVING_ITEMS_SQL = f"""
WITH {HISTORY_CTE},
d AS (SELECT type_id, "date" AS day, max(avgPrice) AS price FROM h WHERE avgPrice > 0 GROUP BY ALL),
c AS (SELECT b.type_id, b.day, ln(b.price / a.price) AS x
      FROM d a JOIN d b ON a.type_id = b.type_id AND b.day = a.day + 1),
p AS (SELECT a.type_id, b.type_id AS partner_id, corr(a.x, b.x) AS correlation, count(*) AS days
      FROM c a JOIN c b ON a.day = b.day AND a.type_id <> b.type_id GROUP BY ALL
      HAVING count(*) >= 30 AND min(a.x) < max(a.x) AND min(b.x) < max(b.x)),
r AS (SELECT *, row_number() OVER (PARTITION BY type_id ORDER BY round(correlation, 12) DESC, partner_id) AS rank
      FROM p)
SELECT type_id, rank, partner_id, correlation, days FROM r WHERE rank <= 5
"""

# Results each entry point must reproduce, by entry-point name.
REFERENCE_SQL = {
    "open_positions": OPEN_POSITIONS_SQL,
    "account_value": ACCOUNT_VALUE_SQL,
    "trade_plan": TRADE_PLAN_SQL,
    "stream_trade_windows": TRADE_WINDOWS_SQL,
    "replay_market_making": REPLAY_MARKET_MAKING_SQL,
    "co_moving_items": CO_MOVING_ITEMS_SQL,
    "order_versions": ORDER_VERSIONS_SQL,
    "order_fills": ORDER_FILLS_SQL,
    "station_arbitrage": STATION_ARBITRAGE_SQL,
    "backtest_expected_profit": BACKTEST_EXPECTED_PROFIT_SQL,
    "station_features": STATION_FEATURES_SQL,
    "station_feature_table": STATION_FEATURES_SQL,
    "station_features_latest": STATION_FEATURES_LATEST_SQL,
    "station_spreads": STATION_SPREADS_SQL,
    "competing_order_counts": COMPETING_ORDER_COUNTS_SQL,
    "order_book_age": ORDER_BOOK_AGE_SQL,
    "station_margins_after_fees": STATION_MARGINS_AFTER_FEES_SQL,
    "latest_order_snapshot": LATEST_ORDER_SNAPSHOT_SQL,
    "crossed_books": CROSSED_BOOKS_SQL,
    "parse_order_files": PARSE_ORDER_FILES_SQL,
    "station_spread_history": STATION_SPREAD_HISTORY_SQL,
    "station_order_depth": STATION_ORDER_DEPTH_SQL,
    "append_order_snapshots": PARSE_ORDER_FILES_SQL,
    "stream_order_snapshots": PARSE_ORDER_FILES_SQL,
    "watchlist_order_book": WATCHLIST_ORDER_BOOK_SQL,
    "rejected_order_files": REJECTED_ORDER_FILES_SQL,
    "repeated_order_loads": REPEATED_ORDER_LOADS_SQL,
    "custom_feature_table": CUSTOM_FEATURE_TABLE_SQL,
    "parse_history_files": PARSE_HISTORY_FILES_SQL,
    "load_history_table": PARSE_HISTORY_FILES_SQL,
    "history_with_volume_split": HISTORY_WITH_VOLUME_SPLIT_SQL,
    "volume_averages_30d": VOLUME_AVERAGES_30D_SQL,
    "n_day_averages": N_DAY_AVERAGES_SQL,
    "weekly_volume_averages": WEEKLY_VOLUME_AVERAGES_SQL,
    "liquidity_screen": LIQUIDITY_SCREEN_SQL,
    "top_liquid_items": TOP_LIQUID_ITEMS_SQL,
    "repeated_history_days": REPEATED_HISTORY_DAYS_SQL,
    "volume_split_anomalies": VOLUME_SPLIT_ANOMALIES_SQL,
    "trade_hubs": TRADE_HUBS_SQL,
    "hub_margins": HUB_MARGINS_SQL,
    "hub_margins_on_cost": HUB_MARGINS_ON_COST_SQL,
    "hub_sell_orders": HUB_SELL_ORDERS_SQL,
    "active_order_counts": ACTIVE_ORDER_COUNTS_SQL,
    "parse_order_pages": PARSE_ORDER_PAGES_SQL,
    "order_book_for_item": ORDER_BOOK_FOR_ITEM_SQL,
    "sorted_order_books": SORTED_ORDER_BOOKS_SQL,
    "hub_feature_rows": HUB_FEATURES_SQL,
    "hub_feature_table": HUB_FEATURES_SQL,
    "run_hub_features": RUN_HUB_FEATURES_SQL,
    "top_expected_profit": TOP_EXPECTED_PROFIT_SQL,
    "top_items_without_orders": TOP_ITEMS_WITHOUT_ORDERS_SQL,
    "load_top_order_books": LOAD_TOP_ORDER_BOOKS_SQL,
    "active_items_by_size": ACTIVE_ITEMS_BY_SIZE_SQL,
    "first_active_items": FIRST_ACTIVE_ITEMS_SQL,
    "pending_items": PENDING_ITEMS_SQL,
    "parse_wallet_feed": PARSE_WALLET_FEED_SQL,
    "rejected_feed_batches": REJECTED_FEED_BATCHES_SQL,
    "ledger_high_water_mark": LEDGER_HIGH_WATER_MARK_SQL,
    "transactions_above_mark": TRANSACTIONS_ABOVE_MARK_SQL,
    "unseen_transactions": UNSEEN_TRANSACTIONS_SQL,
    "item_trade_summary": ITEM_TRADE_SUMMARY_SQL,
    "fifo_trade_profit": FIFO_TRADE_PROFIT_SQL,
    "hub_vs_station_margin": HUB_VS_STATION_MARGIN_SQL,
    "stale_order_share": STALE_ORDER_SHARE_SQL,
    "station_competition": STATION_COMPETITION_SQL,
    "liquidity_trend": LIQUIDITY_TREND_SQL,
    "late_transactions": LATE_TRANSACTIONS_SQL,
    "first_transaction_load": FIRST_TRANSACTION_LOAD_SQL,
    "land_orders_by_item": LAND_ORDERS_BY_ITEM_SQL,
    "export_ledger_csv": EXPORT_LEDGER_CSV_SQL,
}

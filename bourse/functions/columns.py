"""Column builders shared by every job.

Each function returns a Spark ``Column`` built only from Spark's own expressions, so the
work stays inside whole-stage code generation and needs no Python on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Landed history files are named history_<item id>.json; the id is only in the name.
HISTORY_FILE_PATTERN = r"^history_(\d+)\.json\z"
# Landed order files are named orders_<item id>.json.
ORDER_FILE_PATTERN = r"^orders_(\d+)\.json\z"
# A whole number, optionally signed, as the feed and the payload ids carry them.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+$"
# A plain decimal number: digits with an optional fraction, optionally signed.
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# The wallet feed's time format, YYYY-MM-DD HH:MM:SS.
FEED_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

MICROS_PER_MINUTE = 60_000_000.0


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_name(name: str) -> str:
    """A column name, possibly a nested ``a.b`` path, quoted for a SQL expression."""
    return ".".join(f"`{part}`" for part in name.split("."))


def _built(template: str, compose, *args) -> Column:
    """One SQL expression when every argument is a column name, else composed Columns.

    A single parsed expression costs one call into the JVM instead of one per operator,
    which keeps planning cheap; both forms give the same expression tree.
    """
    if all(isinstance(a, str) for a in args):
        return F.expr(template.format(*[sql_name(a) for a in args]))
    return compose(*[col_of(a) for a in args])


def as_timestamp(value: str | dt.datetime | Column) -> Column:
    """A naive UTC timestamp literal (or column) for an ``as_of`` argument."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def as_date(value: str | dt.date | dt.datetime | Column) -> Column:
    """The calendar date of an ``as_of`` argument."""
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc)
        value = value.date()
    return F.lit(value.isoformat()).cast("date")


_TRIM_SQL = "regexp_replace({0}, '^\\\\s+|\\\\s+$', '')"


def trimmed(c: str | Column) -> Column:
    """Text with leading and trailing whitespace removed."""
    return _built(_TRIM_SQL, lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""), c)


def _parsed(template_type: str, pattern: str):
    escaped = pattern.replace("\\", "\\\\")

    def sql(x: str) -> str:
        t = _TRIM_SQL.format(x)
        return (f"CASE WHEN {t} RLIKE '{escaped}' "
                f"THEN try_cast({t} AS {template_type}) END")

    def compose(x: Column) -> Column:
        t = F.regexp_replace(x, r"^\s+|\s+$", "")
        return F.when(t.rlike(pattern), t.try_cast(template_type))

    return sql, compose


def _parse(kind: str, pattern: str, c: str | Column) -> Column:
    sql, compose = _parsed(kind, pattern)
    if isinstance(c, str):
        return F.expr(sql(sql_name(c)))
    return compose(c)


def whole_number(c: str | Column) -> Column:
    """Text parsed as a long after trimming; NULL when it is not a whole number."""
    return F.expr(whole_number_sql(c)) if isinstance(c, str) else c.try_cast("bigint")


def whole_number_sql(name: str) -> str:
    """SQL text of :func:`whole_number` for a column name."""
    return f"try_cast({sql_name(name)} AS bigint)"


def decimal_number(c: str | Column) -> Column:
    """Text parsed as a double after trimming; NULL when it is not a plain decimal."""
    return _parse("double", DECIMAL_NUMBER_PATTERN, c)


def decimal_number_sql(name: str) -> str:
    return _parsed("double", DECIMAL_NUMBER_PATTERN)[0](sql_name(name))


def feed_time(c: str | Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text parsed as a naive timestamp; NULL when malformed."""
    return _parse("timestamp_ntz", FEED_TIME_PATTERN, c)


def feed_time_sql(name: str) -> str:
    return _parsed("timestamp_ntz", FEED_TIME_PATTERN)[0](sql_name(name))


def fails_parse(text: str | Column, parsed: Column) -> Column:
    """True when a non-NULL text value did not parse."""
    return col_of(text).isNotNull() & parsed.isNull()


def iso_timestamp(c: str | Column) -> Column:
    """ISO text such as ``2026-11-05T16:18:54`` as a naive timestamp; NULL stays NULL."""
    return _built("try_cast({0} AS timestamp_ntz)", lambda x: x.try_cast("timestamp_ntz"), c)


def calendar_date(c: str | Column) -> Column:
    """The calendar date of ISO text such as ``2026-11-05T00:00:00``."""
    return _built("try_cast({0} AS date)", lambda x: x.try_cast("date"), c)


def item_id_from_filename(file_name: str | Column, pattern: str = HISTORY_FILE_PATTERN) -> Column:
    """The item id carried in a landed file name; NULL when the name does not match."""
    def compose(name: Column) -> Column:
        return F.when(name.rlike(pattern), F.regexp_extract(name, pattern, 1).try_cast("long"))

    escaped = pattern.replace("\\", "\\\\")
    return _built(f"CASE WHEN {{0}} RLIKE '{escaped}' "
                  f"THEN try_cast(regexp_extract({{0}}, '{escaped}', 1) AS bigint) END",
                  compose, file_name)


def snapshot_time(modified: str | Column) -> Column:
    """A landed file's snapshot time: its modification time truncated to the minute."""
    naive = col_of(modified).cast("timestamp_ntz")
    # date_trunc would pass through the session's time zone and move times that it skips.
    return naive - F.make_dt_interval(secs=F.extract(F.lit("SECOND"), naive))


def utc_naive(ts: str | Column) -> Column:
    """A session-time-zone timestamp (such as a file's modification time) as a naive
    timestamp holding UTC, whatever the session's time zone."""
    return _built("CAST(to_utc_timestamp({0}, current_timezone()) AS timestamp_ntz)",
                  lambda x: F.to_utc_timestamp(x, F.current_timezone()).cast("timestamp_ntz"),
                  ts)


def traded_value(price: str | Column = "avgPrice", volume: str | Column = "volume") -> Column:
    """``volume_isk``: the day's traded value, mean price times units."""
    return _built("{0} * {1}", lambda p, v: p * v, price, volume)


def high_volume(low="lowPrice", high="highPrice", avg="avgPrice", volume="volume") -> Column:
    """Units traded at the day's high, assuming every unit traded at the low or the high.

    NULL on a flat day (low = high); not clamped, so a mean outside the range gives a
    negative estimate.
    """
    return _built("CASE WHEN {1} != {0} THEN {3} * ({2} - {0}) / ({1} - {0}) END",
                  lambda lo, hi, av, vol: F.when(hi != lo, vol * (av - lo) / (hi - lo)),
                  low, high, avg, volume)


def low_volume(low="lowPrice", high="highPrice", avg="avgPrice", volume="volume") -> Column:
    """Units traded at the day's low; the counterpart of :func:`high_volume`."""
    return _built("CASE WHEN {1} != {0} THEN {3} * ({1} - {2}) / ({1} - {0}) END",
                  lambda lo, hi, av, vol: F.when(hi != lo, vol * (hi - av) / (hi - lo)),
                  low, high, avg, volume)


def limiting_volume(low_mean: str | Column, high_mean: str | Column) -> Column:
    """The smaller of the mean low and mean high volumes, or the one that is not NULL."""
    return _built("least({0}, {1})", F.least, low_mean, high_mean)


def spread(ask: str | Column, bid: str | Column) -> Column:
    """Best ask minus best bid; negative when the book is crossed."""
    return _built("{0} - {1}", lambda a, b: a - b, ask, bid)


def margin_ratio(ask: str | Column, bid: str | Column) -> Column:
    """``(ask - bid) / bid``; NULL when the bid is 0 or a side is missing."""
    return _built("CASE WHEN {1} != 0 THEN ({0} - {1}) / {1} END",
                  lambda a, b: F.when(b != 0, (a - b) / b), ask, bid)


# Broker fee and sales tax the hub job charges, as fractions of the price.
BROKER_FEE = 0.026
SALES_TAX = 0.012


def margin_after_fees(
    ask: str | Column,
    bid: str | Column,
    fee: float = BROKER_FEE,
    tax: float = SALES_TAX,
    on_cost: bool = False,
) -> Column:
    """Margin left after paying the broker fee on both legs and the sales tax on the sale.

    ``net = ask * (1 - fee - tax) - bid * (1 + fee)``. By default the result is
    ``net / bid * (1 + fee)``, the established formula of the hub job; ``on_cost=True``
    gives ``net / (bid * (1 + fee))``, the margin relative to the full buying cost.
    NULL when the bid is 0 or a side is missing.
    """
    sell_net, buy_cost = repr(1 - fee - tax), repr(1 + fee)
    net = f"({{0}} * {sell_net} - {{1}} * {buy_cost})"
    if on_cost:
        template = f"CASE WHEN {{1}} != 0 THEN {net} / ({{1}} * {buy_cost}) END"
    else:
        template = f"CASE WHEN {{1}} != 0 THEN {net} / {{1}} * {buy_cost} END"

    def compose(a: Column, b: Column) -> Column:
        net_c = a * (1 - fee - tax) - b * (1 + fee)
        if on_cost:
            return F.when(b != 0, net_c / (b * (1 + fee)))
        return F.when(b != 0, net_c / b * (1 + fee))

    return _built(template, compose, ask, bid)


def minutes_since(ts: str | Column, as_of) -> Column:
    """Fractional minutes from ``ts`` to ``as_of``; negative when ``ts`` is later."""
    # timestamp_diff would count the clock changes of the session's time zone.
    apart = as_timestamp(as_of).cast("timestamp_ntz") - col_of(ts).cast("timestamp_ntz")
    days, hours, minutes, seconds = (F.extract(F.lit(unit), apart)
                                     for unit in ("DAY", "HOUR", "MINUTE", "SECOND"))
    micros = (((days.cast("long") * 24 + hours) * 60 + minutes) * 60 + seconds) * 1_000_000
    return micros.cast("double") / MICROS_PER_MINUTE


def expected_daily_profit(margin_actual="margin_actual", limit_vol="limitVol_7day",
                          avg_price="avgPrice_7day") -> Column:
    """After-fee margin times the limiting daily volume times the mean price."""
    return col_of(margin_actual) * col_of(limit_vol) * col_of(avg_price)

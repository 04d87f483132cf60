"""Calendar expressions: date parts, weekday flags, hour bands, cyclical hour, pay days
and the public-holiday calendar.

The holiday calendar is a small dimension table built by Spark from rules (fixed dates,
n-th weekday of a month, weekend observance), replacing a holiday library. It has about
fifteen rows per year, so it is broadcast to the series it flags.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fixed-date holidays (month, day): New Year's Day, Lincoln's Birthday, Susan B. Anthony
# Day, Juneteenth, Independence Day, Veterans Day, Christmas Day.
FIXED_HOLIDAYS = [(1, 1), (2, 12), (2, 15), (6, 19), (7, 4), (11, 11), (12, 25)]
# Fixed dates that move to the Friday before when on a Saturday, the Monday after when on a Sunday.
OBSERVED_FIXED = [(1, 1), (6, 19), (7, 4), (11, 11), (12, 25)]

# week_day numbering: Sunday 0 .. Saturday 6.
WEEKEND = {False: (6, 0), True: (5, 6)}
MONDAY = {False: 1, True: 0}
FRIDAY = {False: 5, True: 4}
LONG_WEEKEND_DAYS = {False: (5, 6, 0, 1), True: (4, 5, 6, 0)}


def _nth_weekday(year: Column, month: int, weekday: str, n: int) -> Column:
    """The n-th given weekday of a month (n >= 1)."""
    first = F.make_date(year, F.lit(month), F.lit(1))
    return F.date_add(F.next_day(F.date_sub(first, 1), weekday), 7 * (n - 1))


def _last_weekday(year: Column, month: int, weekday: str) -> Column:
    last = F.last_day(F.make_date(year, F.lit(month), F.lit(1)))
    return F.next_day(F.date_sub(last, 7), weekday)


def holiday_rules(year: Column) -> Column:
    """Array of (holiday_date, observed) structs produced by the rules for one year."""
    rows = [F.struct(F.make_date(year, F.lit(m), F.lit(d)).alias("holiday_date"), F.lit(False).alias("observed"))
            for m, d in FIXED_HOLIDAYS]
    floating = [
        _nth_weekday(year, 1, "Mon", 3),  # Martin Luther King Jr. Day
        _nth_weekday(year, 2, "Mon", 3),  # Washington's Birthday
        _last_weekday(year, 5, "Mon"),  # Memorial Day
        _nth_weekday(year, 9, "Mon", 1),  # Labor Day
        _nth_weekday(year, 10, "Mon", 2),  # Columbus Day
        F.date_add(_nth_weekday(year, 11, "Mon", 1), 1),  # Election Day
        _nth_weekday(year, 11, "Thu", 4),  # Thanksgiving Day
    ]
    rows += [F.struct(d.alias("holiday_date"), F.lit(False).alias("observed")) for d in floating]
    for m, d in OBSERVED_FIXED:
        day = F.make_date(year, F.lit(m), F.lit(d))
        dow = F.dayofweek(day)  # 1 Sunday .. 7 Saturday
        shifted = F.when(dow == 7, F.date_sub(day, 1)).when(dow == 1, F.date_add(day, 1))
        rows.append(F.struct(shifted.alias("holiday_date"), F.lit(True).alias("observed")))
    return F.array(*rows)


def holiday_calendar(years: DataFrame, col: str = "year") -> DataFrame:
    """holiday_date, observed for every holiday inside the given years.

    Rules of the neighbouring years are applied too, so an observed day that falls in a
    requested year because of the next year's New Year's Day is kept. A date reached by
    two rules appears once and is observed only if every rule reaching it is.
    """
    wanted = years.select(F.col(col).cast("int").alias("year")).where(F.col("year").isNotNull()).distinct()
    rule_years = wanted.select(F.explode(F.array(F.col("year") - 1, F.col("year"), F.col("year") + 1)).alias("rule_year")).distinct()
    days = rule_years.select(F.explode(holiday_rules(F.col("rule_year"))).alias("h")).select("h.*")
    days = days.where(F.col("holiday_date").isNotNull())
    days = days.join(F.broadcast(wanted), F.year("holiday_date") == F.col("year"), "left_semi")
    return days.groupBy("holiday_date").agg(F.bool_and("observed").alias("observed"))


def week_day(d: Column) -> Column:
    """Day of week numbered Sunday 0 to Saturday 6."""
    return (F.dayofweek(d) - 1).cast("int")


def flag(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0).cast("int")


def hour_bands(h: Column) -> list[Column]:
    """is_rush_hour (6-9, 16-20), is_business_hour (9-17), is_night_hour (22-23, 0-4); inclusive."""
    return [
        flag(h.between(6, 9) | h.between(16, 20)).alias("is_rush_hour"),
        flag(h.between(9, 17)).alias("is_business_hour"),
        flag(h.between(22, 23) | h.between(0, 4)).alias("is_night_hour"),
    ]


def cyclical_hour(h: Column, period: int = 24) -> list[Column]:
    """Sine and cosine of 2*pi*h/period, rounded to 6 places, without negative zero."""
    angle = F.lit(2 * math.pi) * h / F.lit(period)
    return [
        (F.round(F.sin(angle), 6) + F.lit(0.0)).alias("sin_hour"),
        (F.round(F.cos(angle), 6) + F.lit(0.0)).alias("cos_hour"),
    ]


def payday_flags(d: Column) -> list[Column]:
    """Pay-day flags of a date: days 10, 15 and 25, second-last and last day of the month."""
    last = F.last_day(d)
    return [
        (F.dayofmonth(d) == 10).alias("is_day_10"),
        (F.dayofmonth(d) == 15).alias("is_day_15"),
        (F.dayofmonth(d) == 25).alias("is_day_25"),
        (d == F.date_sub(last, 1)).alias("is_second_last_day"),
        (d == last).alias("is_last_day"),
    ]

"""Bucketings.  The first rule that holds wins; labels are output data and are
kept exactly as the dashboards show them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlake.functions.scalars import col

# Price bands of the yearly price mart (en dash in the middle bands).
PRICE_BANDS = ("Unknown", "<$10", "$10–24.99", "$25–49.99", "$50–99.99", ">= $100")

# Price, performance and volume categories of the product dashboard.
PRICE_CATEGORIES = ("Budget (≤$50)", "Mid-Range ($51-$200)", "Premium ($201-$500)", "Luxury (>$500)")
PERFORMANCE_CATEGORIES = ("Excellent (≥4.5)", "Good (4.0-4.4)", "Average (3.0-3.9)", "Poor (<3.0)")
VOLUME_CATEGORIES = ("High Volume (≥1000)", "Medium Volume (100-999)", "Low Volume (10-99)", "Very Low Volume (<10)")

# Periods of a review year.
TIME_PERIODS = ("Historical (1996-2019)", "Recent (2020-2023)")
COVID_PERIODS = ("Pre-COVID", "During-COVID", "Post-COVID")

# Intensity bands of a signed sentiment score.
INTENSITY_BANDS = ("Strong", "Moderate", "Mild")


def price_band(price: Column | str) -> Column:
    p = col(price)
    return (
        F.when(p.isNull(), PRICE_BANDS[0])
        .when(p < 10, PRICE_BANDS[1])
        .when(p < 25, PRICE_BANDS[2])
        .when(p < 50, PRICE_BANDS[3])
        .when(p < 100, PRICE_BANDS[4])
        .otherwise(PRICE_BANDS[5])
    )


def price_category(price: Column | str) -> Column:
    """Unknown price falls into the last category."""
    p = col(price)
    return (
        F.when(p <= 50, PRICE_CATEGORIES[0])
        .when(p <= 200, PRICE_CATEGORIES[1])
        .when(p <= 500, PRICE_CATEGORIES[2])
        .otherwise(PRICE_CATEGORIES[3])
    )


def performance_category(avg_rating: Column | str) -> Column:
    r = col(avg_rating)
    return (
        F.when(r >= 4.5, PERFORMANCE_CATEGORIES[0])
        .when(r >= 4.0, PERFORMANCE_CATEGORIES[1])
        .when(r >= 3.0, PERFORMANCE_CATEGORIES[2])
        .otherwise(PERFORMANCE_CATEGORIES[3])
    )


def volume_category(n: Column | str) -> Column:
    x = col(n)
    return (
        F.when(x >= 1000, VOLUME_CATEGORIES[0])
        .when(x >= 100, VOLUME_CATEGORIES[1])
        .when(x >= 10, VOLUME_CATEGORIES[2])
        .otherwise(VOLUME_CATEGORIES[3])
    )


def time_period(year: Column | str) -> Column:
    """Years after 2023 also count as recent.  NULL year gives the recent
    label, as the dashboards' ELSE branch does; use ``period`` for NULL."""
    y = col(year)
    return F.when(y < 2020, TIME_PERIODS[0]).otherwise(TIME_PERIODS[1])


def period(year: Column | str) -> Column:
    """``time_period`` that stays NULL without a year."""
    y = col(year)
    return F.when(y.isNotNull(), time_period(y))


def covid_period(year: Column | str) -> Column:
    y = col(year)
    return (
        F.when(y.isin(2020, 2021), COVID_PERIODS[1])
        .when(y < 2020, COVID_PERIODS[0])
        .otherwise(COVID_PERIODS[2])
    )


def intensity_category(score: Column | str) -> Column:
    a = F.abs(col(score))
    return F.when(a >= 0.6, INTENSITY_BANDS[0]).when(a >= 0.3, INTENSITY_BANDS[1]).otherwise(INTENSITY_BANDS[2])


def season(month: Column | str) -> Column:
    m = col(month)
    return (
        F.when(m.isin(12, 1, 2), "Winter")
        .when(m.isin(3, 4, 5), "Spring")
        .when(m.isin(6, 7, 8), "Summer")
        .when(m.isin(9, 10, 11), "Fall")
    )

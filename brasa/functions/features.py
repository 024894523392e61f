"""Calendar, time-of-day and risk expressions of the detection features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brasa.functions.domains import HIGH_RISK_K, MEDIUM_RISK_K, MONTH_FULL, MONTH_SHORT


def month(date: Column) -> Column:
    return F.month(date)


def weekday(date: Column) -> Column:
    """Day of week with Monday 0 and Sunday 6."""
    return F.weekday(date)


def season(mes: Column) -> Column:
    """Southern-hemisphere season of a month; an unknown month falls to spring."""
    return (F.when(mes.isin(12, 1, 2), "Verão")
            .when(mes.isin(3, 4, 5), "Outono")
            .when(mes.isin(6, 7, 8), "Inverno")
            .otherwise("Primavera"))


def hour_from_hhmm(acq_time: Column) -> Column:
    """UTC hour of an HHMM time whose leading zeros were lost (930 is 09:30)."""
    return (acq_time.cast("double") / 100).cast("int")


def day_period(hora: Column) -> Column:
    """Period of the day of an hour; anything outside 6-23 is the small hours."""
    return (F.when((hora >= 6) & (hora < 12), "Manhã")
            .when((hora >= 12) & (hora < 18), "Tarde")
            .when((hora >= 18) & (hora < 24), "Noite")
            .otherwise("Madrugada"))


def risk_by_brightness(brightness: Column) -> Column:
    """Risk level from the brightness temperature; a missing value is low risk."""
    b = F.when(~F.isnan(brightness), brightness)
    return (F.when(b >= HIGH_RISK_K, "Alto")
            .when(b >= MEDIUM_RISK_K, "Médio")
            .otherwise("Baixo"))


def risk_by_cuts(value: Column, cut_low: Column, cut_high: Column) -> Column:
    """Risk level of a measure against a low and a high cut; missing is low risk."""
    return (F.when(value >= cut_high, "Alto")
            .when(value >= cut_low, "Médio")
            .otherwise("Baixo"))


def month_short_name(mes: Column) -> Column:
    return F.try_element_at(F.array(*[F.lit(m) for m in MONTH_SHORT]), mes)


def month_full_name(mes: Column) -> Column:
    return F.try_element_at(F.array(*[F.lit(m) for m in MONTH_FULL]), mes)

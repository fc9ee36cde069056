"""Facts derived from national id numbers, and match keys for identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def birth_date(id_card: Column) -> Column:
    """Birth date from an 18-character id whose first 17 characters are digits, else NULL."""
    well_formed = F.length(id_card) == 18
    digits = id_card.rlike(r"^[0-9]{17}")
    return F.when(well_formed & digits, F.try_to_date(F.substring(id_card, 7, 8), "yyyyMMdd"))


def age_at(id_card: Column, when: Column) -> Column:
    """Completed years at the date of ``when``; a 29 February birthday is reached on 1 March."""
    born = birth_date(id_card)
    day = F.to_date(when)
    before_birthday = (F.month(day) < F.month(born)) | (
        (F.month(day) == F.month(born)) & (F.dayofmonth(day) < F.dayofmonth(born)))
    years = F.year(day) - F.year(born) - F.when(before_birthday, 1).otherwise(0)
    return years.cast("int")


def gender(id_card: Column) -> Column:
    """男 when the second-last character is an odd digit, 女 when even, else NULL."""
    digit = F.substring(id_card, -2, 1)
    return F.when(digit.rlike(r"^[0-9]$"),
                  F.when(digit.cast("int") % 2 == 1, F.lit("男")).otherwise(F.lit("女")))


def md5_hex(col: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 bytes; NULL stays NULL."""
    return F.md5(col.cast("binary"))

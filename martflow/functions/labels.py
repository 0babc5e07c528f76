"""Business labels on user attributes and report rows."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age band labels: under 20, 20 to 30 inclusive, over 30.
AGE_UNDER_20 = "20岁以下"
AGE_20_TO_30 = "20岁-30岁"
AGE_OVER_30 = "30岁以上"

# Gender labels: male for exactly "M", female for anything else.
GENDER_MALE = "男"
GENDER_FEMALE = "女"

# Names of the two real-time total rows: active devices and new devices.
TOTAL_DAU_NAME = "新增日活"
TOTAL_NEW_MID_NAME = "新增设备"

DEFAULT_AS_OF = _dt.date(2025, 3, 15)


def age_years(birthday: Column, as_of: _dt.date | str = DEFAULT_AS_OF) -> Column:
    """Whole days from birthday to `as_of`, divided by 365, rounded down."""
    days = F.datediff(F.lit(as_of).cast("date"), birthday)
    return F.floor(days / 365)


def age_group(birthday: Column, as_of: _dt.date | str = DEFAULT_AS_OF) -> Column:
    """Age band of a birthday; null birthday gives null."""
    age = age_years(birthday, as_of)
    return (
        F.when(birthday.isNull(), F.lit(None).cast("string"))
        .when(age < 20, AGE_UNDER_20)
        .when(age > 30, AGE_OVER_30)
        .otherwise(AGE_20_TO_30)
    )


def gender_label(gender: Column, fallback: str = GENDER_FEMALE) -> Column:
    """Male label when gender is exactly 'M'; `fallback` otherwise, null included."""
    return F.when(F.coalesce(gender == "M", F.lit(False)), GENDER_MALE).otherwise(fallback)


def birthday_date(text: Column) -> Column:
    """A 'yyyy-MM-dd' birthday as a date; malformed or zero dates give null."""
    return F.try_to_date(text, "yyyy-MM-dd")

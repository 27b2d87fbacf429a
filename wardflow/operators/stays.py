"""Bed use and length of stay over cleaned encounters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def length_of_stay_outliers(clean: DataFrame) -> DataFrame:
    """Encounters that stayed far longer than is usual in their department, for utilisation review.

    The limit is the third quartile plus three times the distance between the quartiles. A null
    department is a department of its own. The quartiles are exact: there are few distinct stays,
    so each task hands on their counts alone.
    """
    known = clean.where("length_of_stay_days is not null")
    quartile = [F.expr(f"percentile_disc({p}) within group (order by length_of_stay_days)").cast("int").alias(c)
                for p, c in ((0.25, "q1"), (0.5, "usual_stay"), (0.75, "q3"))]
    usual = known.groupBy(F.col("department").alias("_department")).agg(*quartile).withColumn("stay_limit", F.expr("q3 + 3 * (q3 - q1)"))
    over = F.col("department").eqNullSafe(F.col("_department")) & (F.col("length_of_stay_days") > F.col("stay_limit"))
    return known.join(usual, over).select("source_line", "research_id", "department", "length_of_stay_days", "usual_stay", "stay_limit")


def daily_census(clean: DataFrame) -> DataFrame:
    """Inpatients of each department for every night with any; the day of discharge doesn't count."""
    nights = F.sequence("admit_date", F.date_sub("discharge_date", 1))
    stays = clean.where("discharge_date > admit_date").select("department", F.explode(nights).alias("census_date"))
    return stays.groupBy("department", "census_date").agg(F.count(F.lit(1)).alias("inpatients"))

"""Diagnosis codes: repair of those that the source broke, and which occur together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.text import split_list, strip_ws


def broken_forms(catalog: DataFrame) -> DataFrame:
    """(broken, candidates): every text that a fault can make of a catalog code, with the codes it may stand for.

    Faults write X over a character other than the first, append a digit, or cut a code to 3 characters.
    """
    code, length = F.col("dx_code"), F.length("dx_code")
    crossed = F.transform(F.when(length > 1, F.sequence(F.lit(2), length)),
                          lambda i: F.concat(F.substring(code, 1, i - 1), F.lit("X"), F.substring(code, i + 1, length)))
    longer = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda i: F.concat(code, i.cast("string")))
    cut = F.when(length > 3, F.array(F.substring(code, 1, 3)))
    none = F.array().cast("array<string>")
    forms = F.concat(F.coalesce(crossed, none), longer, F.coalesce(cut, none))
    return (catalog.select(F.explode(forms).alias("broken"), F.struct("dx_code", "description").alias("candidate"))
            .groupBy("broken").agg(F.collect_set("candidate").alias("candidates")))


def repair_diagnosis_codes(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows whose primary code is not in the catalog, with the code it was if only one is possible.

    A description, where there is one, must begin with the candidate's.
    """
    text = F.col("primary_dx_description")
    unknown = (df.where(F.col("primary_dx_code") != "").select("source_line", "primary_dx_code", "primary_dx_description")
               .join(catalog, F.col("primary_dx_code") == F.col("dx_code"), "left_anti"))
    fitting = F.filter("candidates", lambda c: F.coalesce(text == "", F.lit(True)) | text.startswith(c["description"]))
    return (unknown.join(broken_forms(catalog), F.col("primary_dx_code") == F.col("broken"), "left")
            .select("source_line", "primary_dx_code",
                    F.when(F.size(fitting) == 1, F.get(fitting, F.lit(0))["dx_code"]).alias("repaired_dx_code")))


def comorbidity_pairs(kept: DataFrame) -> DataFrame:
    """Pairs of codes found in the same encounter, how often, and how often chance would have it.

    Equal sets of codes are counted first, and only their members are paired.
    """
    codes = F.array_append(split_list("secondary_dx_codes"), strip_ws("primary_dx_code"))
    codes = F.array_sort(F.array_distinct(F.filter(codes, lambda c: c != "")))
    sets = kept.groupBy(codes.alias("codes")).agg(F.count(F.lit(1)).alias("n"))
    total = kept.count()
    single = sets.select(F.explode("codes").alias("code"), "n").groupBy("code").agg(F.sum("n").alias("n"))
    first = sets.select("codes", "n", F.explode("codes").alias("dx_a"))
    pairs = first.select("dx_a", F.explode(F.filter("codes", lambda c: c > F.col("dx_a"))).alias("dx_b"), "n")
    pairs = pairs.groupBy("dx_a", "dx_b").agg(F.sum("n").alias("encounters"))
    pairs = pairs.join(single.toDF("dx_a", "_a"), "dx_a").join(single.toDF("dx_b", "_b"), "dx_b")
    expected = F.col("_a") * F.col("_b") / F.lit(float(total))
    return pairs.select("dx_a", "dx_b", "encounters", expected.alias("expected"), (F.col("encounters") / expected).alias("lift"))

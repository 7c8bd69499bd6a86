"""Employer names that mean the same company, although customers typed them differently.

Names are compared without regard to case and spacing, and may differ by one typing error in ten
characters.  Only names that share a rare run of characters at about the same place are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.components import connected_components
from shelfwise.session import stored

#: An error may stand for this many characters of the longer name.
CHARS_PER_ERROR = 10
_RUN = 4


def plain_form(name: Column) -> Column:
    """``name`` in lower case, with single spaces and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(name), r"\p{IsWhite_Space}+", " "))


def similar_forms(forms: DataFrame) -> DataFrame:
    """``(form, other)``: all pairs of different ``form`` values within the allowed edit distance, each once.

    An error changes at most four of a name's runs of four characters.  So of two names with at most e errors
    between them, the first 4e + 1 runs of each, in one common order, share a run, and errors move it by e
    places at most.  Rare runs come first in that order, which keeps the names that share one few.
    """
    # The longest partner of a name of n characters has 10n / 9, hence at most n / 9 errors.
    size, errors = F.char_length("form"), F.floor(F.char_length("form") / (CHARS_PER_ERROR - 1)).cast("int")
    long = forms.select("form", size.alias("size"), errors.alias("errors")).where("errors > 0").distinct()
    runs = F.transform(F.sequence(F.lit(1), F.col("size") - _RUN + 1), lambda at: F.substring(F.col("form"), at, F.lit(_RUN)))
    runs = stored(long.select("*", F.posexplode(runs).alias("at", "run")), "name_runs")
    names = runs.groupBy("run").agg(F.count("*").alias("names"))
    place = F.row_number().over(Window.partitionBy("form").orderBy("names", "run", "at"))
    first = runs.join(names, "run").withColumn("place", place).where(F.col("place") <= _RUN * F.col("errors") + 1)
    first = stored(first.select("form", "size", "at", "run"), "rare_runs")

    other = first.select("run", *(F.col(c).alias(f"other_{c}") for c in ("form", "size", "at")))
    allowed = F.floor(F.greatest("size", "other_size") / CHARS_PER_ERROR).cast("int")
    near = (F.abs(F.col("size") - F.col("other_size")) <= allowed) & (F.abs(F.col("at") - F.col("other_at")) <= allowed)
    pairs = first.join(other, "run").where((F.col("form") < F.col("other_form")) & near)
    pairs = pairs.select("form", F.col("other_form").alias("other"), allowed.alias("allowed")).distinct()
    return pairs.where(F.levenshtein("form", "other") <= F.col("allowed")).select("form", "other")


def company_name_matches(customs: DataFrame) -> DataFrame:
    """``(company, customers, same_as)``: each employer name, its customers, and the usual name of its company.

    Names belong together if they match directly or through others.  The usual name is the one with most
    customers, and of several the first in code-point order.  Null and blank names have no row.
    """
    names = customs.groupBy("company").agg(F.countDistinct("cust_id").alias("customers"))
    names = stored(names.withColumn("form", plain_form(F.col("company"))).where("form != ''"), "company_names")
    groups = connected_components(similar_forms(names), "form", "other").withColumnRenamed("node", "form")
    names = names.join(groups, "form", "left").withColumn("root", F.coalesce("root", "form"))
    usual = names.groupBy("root").agg(F.min(F.struct(-F.col("customers"), "company")).getField("company").alias("same_as"))
    return names.join(usual, "root").select("company", "customers", "same_as")

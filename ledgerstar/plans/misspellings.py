"""Customer names that are probably one name misspelt.

Two texts are one inserted, deleted or replaced character apart only if they
agree after each lost at most one character. So every name is listed under
itself and under each form with a character deleted, names that share a form
are paired, and the pairs are checked. A form has no more names than there are
places and characters to put one in, so no group grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .identity import name_key


def pairs_one_edit_apart(names: DataFrame, name: str) -> DataFrame:
    """(name_a, name_b), name_a first in code-point order, of all distinct names one edit apart."""
    size = F.length(name)
    shorter = F.transform(F.sequence(F.lit(1), size), lambda k: F.concat(
        F.substring(name, F.lit(1), k - 1), F.substring(name, k + 1, size)))
    forms = names.select(name).distinct().where(size > 0).select(
        F.col(name).alias("name_a"), F.explode(F.array_distinct(F.array_append(shorter, F.col(name)))).alias("form"))
    pairs = forms.join(forms.withColumnRenamed("name_a", "name_b"), "form").where("name_a < name_b")
    return pairs.where(F.levenshtein("name_a", "name_b") == 1).select("name_a", "name_b").distinct()


def misspelt_customer_names(order_lines: DataFrame) -> DataFrame:
    """Pairs of names one edit apart, with the customers of each and the postal codes that both share.

    Names are compared without case and surrounding blanks. Names with an
    initial are left out: another initial is another person.
    """
    lines = order_lines.select(name_key("customer_name").alias("name"), "customer_id", "postal_code").where(
        F.col("name").isNotNull() & (F.trim("name") != "") & ~F.col("name").rlike(r"(^| ).\.?( |$)")).distinct()
    pairs = pairs_one_edit_apart(lines, "name")
    customers = lines.groupBy("name").agg(F.count_distinct("customer_id").alias("n"))
    places = lines.where("postal_code IS NOT NULL").select("name", "postal_code").distinct()
    of = lambda table, side, value: table.select(F.col("name").alias(f"name_{side}"), F.col(value[0]).alias(value[1]))
    shared = (pairs.join(of(places, "a", ("postal_code", "postal_code")), "name_a")
              .join(of(places, "b", ("postal_code", "postal_code")), ["name_b", "postal_code"])
              .groupBy("name_a", "name_b").agg(F.count(F.lit(1)).alias("shared")))
    return (pairs.join(of(customers, "a", ("n", "customers_a")), "name_a")
            .join(of(customers, "b", ("n", "customers_b")), "name_b")
            .join(shared, ["name_a", "name_b"], "left")
            .select("name_a", "name_b", "customers_a", "customers_b",
                    F.coalesce("shared", F.lit(0)).cast("bigint").alias("shared_postal_codes")))

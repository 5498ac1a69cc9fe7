"""Frequent itemset mining (Apriori) for procedures that are billed together.

Each claim is first reduced to its distinct frequent codes, so its cost depends on the number of codes rather
than charges. Claims with the same codes are merged into one weighted basket. Only frequent itemsets are
extended, and candidates are aggregated map-side, so only counts are shuffled.
"""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    collect_set,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    posexplode,
    sort_array,
)

from wardledger.operators.joins import union_by_name
from wardledger.scratch import materialize


def find_procedure_bundles(
    transactions: DataFrame, max_codes: int, min_claims: int, one_claim_in: int
) -> DataFrame:
    """Find sets of two to `max_codes` procedures that frequently occur on the same claim, with exact counts.

    An itemset must appear on at least `min_claims` claims and have a support of at least `1 / one_claim_in`.
    `lift` is the ratio of its observed support to the support expected if its codes were billed independently.
    """
    charges = transactions.where(isnotnull("claim_id") & isnotnull("procedure_code"))
    codes_by_claim = charges.groupBy("claim_id").agg(
        collect_set("procedure_code").alias("codes")
    )
    claims = materialize(codes_by_claim.select("codes"))
    n_claims = max(claims.count(), 1)
    min_count = max(min_claims, math.ceil(n_claims / one_claim_in))

    # The collect is bounded: at most `one_claim_in` times the average number of codes per claim can be frequent.
    code_counts = claims.select(explode("codes").alias("code")).groupBy("code").count()
    supports = {
        code: count / n_claims
        for code, count in code_counts.where(col("count") >= min_count).collect()
    }
    frequent_codes = lit(list(supports)).cast(claims.schema["codes"].dataType)
    support_map = map_from_arrays(
        frequent_codes, lit(list(supports.values())).cast("array<double>")
    )

    baskets = materialize(
        claims.select(
            sort_array(F.filter("codes", lambda code: code.isin(list(supports)))).alias(
                "codes"
            )
        )
        .where(F.size("codes") > 1)
        .groupBy("codes")
        .agg(F.count("*").alias("n_claims"))
    )
    support = col("n_claims") / n_claims
    expected_support = aggregate(
        "codes", lit(1.0), lambda acc, code: acc * support_map[code]
    )
    return union_by_name(_find_frequent_itemsets(baskets, min_count, max_codes)).select(
        array_join(col("codes").cast("array<string>"), ",").alias("codes"),
        F.size("codes").alias("n_codes"),
        "n_claims",
        support.alias("support"),
        (support / expected_support).alias("lift"),
    )


def _find_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_codes: int
) -> Iterator[DataFrame]:
    """Yield the sorted itemsets that appear on at least `min_count` claims, for each size from two to `max_codes`."""
    item_cols = ["code_1"]
    candidates = _extend_itemsets(baskets, "code_1")
    for size in range(2, max_codes + 1):
        item_cols = [*item_cols, f"code_{size}"]
        candidates = _extend_itemsets(candidates, item_cols[-1])
        candidate_counts = candidates.groupBy(*item_cols).agg(
            F.sum("n_claims").alias("n_claims")
        )
        frequent_itemsets = materialize(
            candidate_counts.where(col("n_claims") >= min_count)
        )
        yield frequent_itemsets.select(array(*item_cols).alias("codes"), "n_claims")
        candidates = candidates.join(frequent_itemsets, item_cols, "left_semi")


def _extend_itemsets(candidates: DataFrame, item_col: str) -> DataFrame:
    """Explode each basket's remaining `codes` into `item_col`, keeping only greater codes for further extension."""
    remaining_codes = F.slice("codes", col("position") + 2, F.size("codes"))
    exploded = candidates.select("*", posexplode("codes").alias("position", item_col))
    return exploded.withColumn("codes", remaining_codes).drop("position")

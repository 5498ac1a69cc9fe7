"""Detect providers whose billing deviates from that of their peers.

Peers are the other providers with the same hospital and specialization. For prices, they are all other
providers at that hospital who billed the same procedure. Benchmarks are leave-one-out: a provider is
excluded from their own.

Each deviation is standardized by the sampling variance at the provider's volume plus the between-provider
variance, so neither a few unusual charges nor high volume alone inflates a score.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    isnotnull,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from wardledger.functions.money import is_valid_charge
from wardledger.operators.joins import lookup
from wardledger.operators.star import UNKNOWN_SPECIALIZATION, add_specialization
from wardledger.scratch import materialize, compute_metrics

PEER_GROUP = ("source", "specialization")
MEASURES = ("price", "mix", "denial")

# Median of the chi-squared distribution with one degree of freedom.
_CHI_SQUARED_MEDIAN = 0.4549


def _aggregate_by_provider_procedure(
    transactions: DataFrame, providers: DataFrame
) -> DataFrame:
    """Aggregate transactions by provider and procedure, as the input to all downstream statistics."""
    log_price = when(is_valid_charge() & isnotnull("procedure_code"), log("amount"))
    procedure_totals = (
        transactions.where(isnotnull("provider_id"))
        .groupBy("source", "provider_id", "procedure_code")
        .agg(
            count("*").alias("n_transactions"),
            count("procedure_code").cast("double").alias("n_coded"),
            count("paid_amount").alias("n_settled"),
            count_if(col("paid_amount") == 0).alias("n_denied"),
            count(log_price).cast("double").alias("n_priced"),
            F.sum(log_price).alias("log_sum"),
            F.sum(log_price * log_price).alias("log_squares"),
        )
    )
    return materialize(add_specialization(procedure_totals, providers))


def _aggregate_by_provider(procedure_totals: DataFrame) -> DataFrame:
    """Roll procedure totals up to one row per provider, with the sums needed for peer comparison."""
    n_priced = col("n_priced")
    log_sum = col("log_sum")
    n_coded = col("n_coded")
    price_stats = procedure_totals.groupBy("source", "procedure_code").agg(
        F.sum(n_priced).alias("all_priced"),
        F.sum(log_sum).alias("all_log_sum"),
        try_divide(
            F.sum("log_squares") - try_divide(F.sum(log_sum) ** 2, F.sum(n_priced)),
            F.sum(n_priced) - 1,
        ).alias("log_variance"),
    )
    group_volumes = procedure_totals.groupBy(*PEER_GROUP, "procedure_code").agg(
        F.sum(n_coded).alias("group_coded")
    )
    n_peer_priced = col("all_priced") - n_priced
    excess = log_sum - n_priced * try_divide(
        col("all_log_sum") - log_sum, n_peer_priced
    )
    excess_variance = (
        col("log_variance") * n_priced * (1 + try_divide(n_priced, n_peer_priced))
    )
    return (
        procedure_totals.transform(lookup, price_stats, ["source", "procedure_code"])
        .transform(lookup, group_volumes, [*PEER_GROUP, "procedure_code"])
        .groupBy(*PEER_GROUP, "provider_id")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("n_transactions", "n_coded", "n_settled", "n_denied")
            ],
            F.sum(when(excess.isNotNull(), n_priced)).alias("n_compared"),
            F.sum(excess).alias("excess"),
            F.sum(excess_variance).alias("excess_variance"),
            F.sum(n_coded * n_coded).alias("own_by_own"),
            F.sum(n_coded * col("group_coded")).alias("own_by_group"),
        )
    )


def _add_peer_deviations(provider_totals: DataFrame) -> DataFrame:
    """Add each measure's deviation from the peer benchmark (`_gap`) and its sampling variance (`_noise`)."""
    peer_window = Window.partitionBy(*PEER_GROUP)
    peer_totals = {
        name: F.sum(name).over(peer_window) - col(name)
        for name in ("n_coded", "n_settled", "n_denied")
    }

    # Estimate the squared distance between procedure mixes from the probability that two distinct charges
    # share a code. Unlike comparing observed proportions, this is not biased upward for low-volume providers.
    n, m = col("n_coded"), peer_totals["n_coded"]
    own_by_own = col("own_by_own")
    own_by_group = col("own_by_group")
    peers_by_peers = (
        F.sum(own_by_group).over(peer_window) - 2 * own_by_group + own_by_own
    )
    own_match_prob = try_divide(own_by_own - n, n * (n - 1))
    peer_match_prob = try_divide(peers_by_peers - m, m * (m - 1))
    cross_match_prob = try_divide(own_by_group - own_by_own, n * m)
    group_match_prob = try_divide(F.sum(own_by_group).over(peer_window), (n + m) ** 2)
    # Providers with an unknown specialization have no common procedure mix to use as a baseline.
    has_specialization = col("specialization") != UNKNOWN_SPECIALIZATION

    rate = try_divide("n_denied", "n_settled")
    peer_rate = try_divide(peer_totals["n_denied"], peer_totals["n_settled"])
    return provider_totals.withColumns(
        {
            "price_gap": try_divide("excess", "n_compared"),
            "price_noise": try_divide("excess_variance", col("n_compared") ** 2),
            "mix_gap": when(
                has_specialization,
                own_match_prob + peer_match_prob - 2 * cross_match_prob,
            ),
            "mix_noise": 2
            * group_match_prob
            * (try_divide(lit(1), n - 1) + try_divide(lit(1), m - 1)) ** 2,
            "denial_rate": rate,
            "peer_denial_rate": peer_rate,
            # After the arcsine transform, the variance of a rate depends only on the number of charges.
            "denial_gap": 2 * (asin(sqrt(rate)) - asin(sqrt(peer_rate))),
            "denial_noise": try_divide(lit(1), "n_settled")
            + try_divide(lit(1), peer_totals["n_settled"]),
        }
    )


def _compute_z_scores(deviations: DataFrame) -> dict[str, Column]:
    """Return a z-score expression for each measure, based on sampling plus between-provider variance."""
    gaps, sampling_vars = (
        {name: col(f"{name}_{suffix}") for name in MEASURES}
        for suffix in ("gap", "noise")
    )
    # Use the median so that outliers do not inflate the between-provider variance estimate.
    excess_vars = {
        name: gaps[name] ** 2 / _CHI_SQUARED_MEDIAN - sampling_vars[name]
        for name in MEASURES
    }
    between_vars = compute_metrics(
        deviations,
        **{name: percentile_approx(value, 0.5) for name, value in excess_vars.items()},
    )
    stddevs = {
        name: sqrt(F.abs(sampling_vars[name]) + max(between_vars[name] or 0.0, 1e-12))
        for name in MEASURES
    }
    z_scores = {
        f"{name}_z": coalesce(try_divide(gaps[name], stddevs[name]), lit(0.0))
        for name in MEASURES
    }
    # The mix score is one-sided: only a large distance from the peer mix is anomalous.
    return z_scores | {"mix_z": greatest(z_scores["mix_z"], lit(0.0))}


def score_providers(transactions: DataFrame, providers: DataFrame) -> DataFrame:
    """Return each provider's price, procedure mix and denial z-scores against peers, plus a combined `anomaly_score`.

    `price_ratio` is the geometric mean ratio of the provider's prices to peer prices for the same procedures.
    A measure with no peers to compare against scores 0. `main_reason` names the measure that contributes most.
    """
    deviations = materialize(
        _add_peer_deviations(
            _aggregate_by_provider(
                _aggregate_by_provider_procedure(transactions, providers)
            )
        )
    )
    z_scores = _compute_z_scores(deviations)
    anomaly_score = sqrt(sum(col(name) ** 2 for name in z_scores))
    top_measure = greatest(
        *[
            struct(F.abs(f"{name}_z").alias("size"), lit(name).alias("name"))
            for name in MEASURES
        ]
    )
    return deviations.withColumns(z_scores).select(
        "source",
        "provider_id",
        "specialization",
        "n_transactions",
        exp("price_gap").alias("price_ratio"),
        "denial_rate",
        "peer_denial_rate",
        *z_scores,
        anomaly_score.alias("anomaly_score"),
        when(anomaly_score > 0, top_measure["name"]).alias("main_reason"),
    )

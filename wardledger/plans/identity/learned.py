"""Unsupervised probabilistic record linkage (Fellegi-Sunter).

Each field of a record pair is compared as exact, close or different. The u probabilities (agreement by chance)
are estimated from random pairs, and the m probabilities (agreement among true matches) by expectation
maximization. Pairs stay on the cluster; the model is fitted only on the counts of the few thousand possible
agreement patterns.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    bit_count,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    greatest,
    isnotnull,
    least,
    length,
    levenshtein,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    soundex,
    struct,
    substr,
    when,
    xxhash64,
)

from wardledger.functions.identity import normalize_phone, normalize_ssn
from wardledger.functions.text import empty_to_null
from wardledger.operators.cleaning import normalize_text_columns
from wardledger.operators.graphs import connected_components
from wardledger.operators.joins import lookup, union_by_name
from wardledger.operators.ordering import OrderedGroups
from wardledger.scratch import materialize, materialize_with_metrics
from wardledger.session import SHUFFLE_PARTITIONS

# Comparison fields and the maximum edit distance treated as a typo in each.
MAX_EDITS_BY_FIELD = {
    "first_name": 2,
    "last_name": 2,
    "dob": 1,
    "ssn": 2,
    "phone_number": 1,
    "address": 3,
}
AGREEMENT_LEVELS = ("different", "close", "exact", "missing")
DIFFERENT, CLOSE, EXACT, MISSING = range(len(AGREEMENT_LEVELS))
# A blocking key shared by more records than this is not selective enough to produce candidate pairs on its own.
LARGE_BLOCK_THRESHOLD = 50
# Large blocks are hashed into buckets of about this many records; each pair of buckets is compared in one task.
RECORDS_PER_PART = 1_000

_SUB_BLOCKING_FIELDS = (
    "dob",
    "last_name",
    "first_name",
    "ssn",
    "phone_number",
    "address",
)
_INITIAL_M_PROBABILITIES = np.array([0.1, 0.1, 0.8])
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class MatchModel:
    """Model of the log odds of a match: `prior` plus the weight `evidence[field][agreement]` for each field."""

    prior: float
    evidence: np.ndarray

    def log_odds(self, pattern: Column) -> Column:
        """Return the match log odds for an array of per-field agreement levels."""
        return sum(
            (
                lit(weights.tolist())[pattern[i]]
                for i, weights in enumerate(self.evidence)
            ),
            lit(self.prior),
        )


# Initial model used before fitting: the match probability exceeds 0.5 if most fields are exact or close.
_MAJORITY_VOTE_MODEL = MatchModel(
    -(len(MAX_EDITS_BY_FIELD) + 1) / 2,
    np.tile([0.0, 1.0, 1.0, 0.0], (len(MAX_EDITS_BY_FIELD), 1)),
)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def fit_match_model(
    patterns: np.ndarray, n_candidates: np.ndarray, n_random: np.ndarray, n_pairs: float
) -> MatchModel:
    """Fit the model by EM from the candidate and random pair counts per pattern, out of `n_pairs` possible pairs.

    Missing fields get zero weight.
    """
    one_hot = (patterns[:, :, None] == np.arange(MISSING)).astype(float)

    def estimate_probs(
        weights: np.ndarray, smoothing: np.ndarray | float
    ) -> np.ndarray:
        counts = np.tensordot(weights, one_hot, 1) + smoothing
        return counts / counts.sum(axis=1, keepdims=True)

    u_probs = estimate_probs(n_random, 0.5)
    m_probs = np.broadcast_to(_INITIAL_M_PROBABILITIES, u_probs.shape)
    n_matches = n_candidates.sum() / 10
    for _ in range(_MAX_ITERATIONS):
        prior = np.log((n_matches + 0.5) / (n_pairs - n_matches + 0.5))
        evidence = np.log(m_probs / u_probs)
        expected_matches = n_candidates / (
            1 + np.exp(-prior - np.tensordot(one_hot, evidence, 2))
        )
        prev_m_probs = m_probs
        m_probs = estimate_probs(expected_matches, 3 * _INITIAL_M_PROBABILITIES)
        n_matches = expected_matches.sum()
        if np.allclose(prev_m_probs, m_probs, rtol=0, atol=1e-9):
            break
    return MatchModel(float(prior), np.pad(evidence, ((0, 0), (0, 1))))


def _normalize_for_matching(patients: DataFrame) -> DataFrame:
    text_columns = ("first_name", "last_name", "address")
    return normalize_text_columns(patients, text_columns).select(
        col("unified_patient_id").alias("id"),
        *[empty_to_null(col(name)).alias(name) for name in text_columns],
        col("dob").cast("string"),
        normalize_ssn().alias("ssn"),
        normalize_phone().alias("phone_number"),
    )


def _agreement_level(field: str) -> Column:
    distance = levenshtein(
        col(f"record.{field}"), col(f"other.{field}"), MAX_EDITS_BY_FIELD[field]
    )
    return (
        when(distance == 0, EXACT)
        .when(distance > 0, CLOSE)
        .when(distance < 0, DIFFERENT)
        .otherwise(MISSING)
    )


def _compare_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        least("record.id", "other.id").alias("left_id"),
        greatest("record.id", "other.id").alias("right_id"),
        array(*map(_agreement_level, MAX_EDITS_BY_FIELD)).alias("pattern"),
    )


def _split_exact_duplicates(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the records to use for blocking, and each excluded duplicate `record` with its representative `other`.

    Only the first record in a large group of exact duplicates is used, since the rest would compare identically.
    """
    records = records.select(
        struct("id", *MAX_EDITS_BY_FIELD).alias("record"),
        struct(*MAX_EDITS_BY_FIELD).alias("values"),
    )
    groups = records.groupBy("values").agg(
        F.min("record").alias("other"), count("*").alias("n_copies")
    )
    joined = lookup(
        records,
        materialize(groups.where(col("n_copies") > LARGE_BLOCK_THRESHOLD)),
        ["values"],
        grouped=False,
    )
    is_duplicate = coalesce(col("record.id") != col("other.id"), lit(False))
    return joined.where(~is_duplicate).select("record"), joined.where(
        is_duplicate
    ).select("record", "other")


def _assign_blocks(records: DataFrame) -> DataFrame:
    """Return one row per `record` and `block`, with the block size as `count`. Singleton blocks are dropped.

    Each record gets one block per blocking rule, so a pair is missed only if data errors break every rule.
    """
    first = soundex("first_name")
    last = soundex("last_name")
    rules = [
        ("ssn",),
        ("phone_number",),
        ("address",),
        ("dob", first),
        ("dob", last),
        ("first_name", "last_name"),
    ]
    blocking_keys = [
        when(isnotnull(concat(*rule)), xxhash64(lit(i), *rule))
        for i, rule in enumerate(rules)
    ]
    flattened = records.select("record", "record.*")
    assignments = flattened.select(
        "record", explode(array_compact(array(*blocking_keys))).alias("block")
    )
    return materialize(
        lookup(
            assignments,
            assignments.groupBy("block").count().where("count > 1"),
            ["block"],
            "inner",
        )
    )


def _generate_small_block_pairs(blocks: DataFrame) -> DataFrame:
    """Generate all (`record`, `other`) pairs within blocks of at most `LARGE_BLOCK_THRESHOLD` records.

    Larger blocks, such as those for a shelter's address or a placeholder value, are sub-blocked by adding fields
    to the blocking key until they are small enough.
    """
    fields = [f"record.{name}" for name in _SUB_BLOCKING_FIELDS]
    sub_block_keys = [
        xxhash64("block", lit(n), *fields[:n]) for n in range(1, len(fields) + 1)
    ]
    is_small = col("count") <= LARGE_BLOCK_THRESHOLD

    sub_blocks = blocks.where(~is_small).select(
        "record",
        col("block").alias("crowded"),
        posexplode(array(*sub_block_keys)).alias("n_added", "narrow"),
    )
    coarsest_sub_blocks = (
        lookup(
            sub_blocks,
            sub_blocks.groupBy("narrow").count().where(is_small),
            ["narrow"],
            "left_semi",
        )
        .groupBy("record", "crowded")
        .agg(min_by("narrow", "n_added").alias("block"))
    )
    return (
        union_by_name(
            df.select("record", "block")
            for df in (blocks.where(is_small), coarsest_sub_blocks)
        )
        .groupBy("block")
        .agg(collect_list("record").alias("members"))
        .select("members", posexplode("members").alias("place", "record"))
        .select("record", explode(F.slice("members", 1, col("place"))).alias("other"))
    )


def _bigram_bitmask(text: Column) -> Column:
    """Hash each character bigram to one bit of a 64-bit mask. A single edit clears at most two bits."""
    padded = concat(lit(" "), text, lit(" "))

    def set_bigram_bit(mask: Column, position: Column) -> Column:
        bit_index = pmod(F.hash(substr(padded, position, lit(2))), lit(64))
        return mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )

    return aggregate(
        sequence(lit(1), length(padded) - 1), lit(0).cast("long"), set_bigram_bit
    )


def _log_odds_upper_bound(model: MatchModel, left: str, right: str) -> Column:
    """Compute an upper bound on a pair's log odds from `_bigram_bitmask` values, far cheaper than edit distances."""
    bound = lit(model.prior)
    for (field, max_edits), weights in zip(
        MAX_EDITS_BY_FIELD.items(), model.evidence.tolist()
    ):
        n_cleared_bits = bit_count(
            col(f"{left}_{field}").bitwiseAND(bitwise_not(f"{right}_{field}"))
        )
        bound += (
            when(n_cleared_bits > 2 * max_edits, weights[DIFFERENT])
            .when(n_cleared_bits.isNull(), weights[MISSING])
            .otherwise(max(weights))
        )
    return bound


def _find_large_block_matches(
    blocks: DataFrame, model: MatchModel, min_probability: float
) -> DataFrame:
    """Return all pairs in large blocks that `model` scores at least `min_probability`, with their `pattern`.

    The cost is quadratic in the block size and is distributed across all tasks.
    """
    n_partitions = int(blocks.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    n_buckets = ceil(col("count") / RECORDS_PER_PART)
    bucket = pmod(xxhash64("record.id"), n_buckets)
    join_keys = ["block", "record_part", "other_part"]

    def may_match(left: str, right: str) -> Column:
        return _sigmoid(_log_odds_upper_bound(model, left, right)) >= min_probability

    bitmasks = {
        f"record_{field}": _bigram_bitmask(col(f"record.{field}"))
        for field in MAX_EDITS_BY_FIELD
    }
    members = materialize(
        blocks.where(col("count") > LARGE_BLOCK_THRESHOLD).withColumns(bitmasks)
    )
    # Prune before the join: a pair's upper bound never exceeds that of either record compared with itself.
    members = members.where(may_match("record", "record"))
    left = members.withColumn("record_part", bucket).withColumn(
        "other_part", explode(sequence(bucket, n_buckets - 1))
    )
    right = members.withColumn("other_part", bucket).withColumn(
        "record_part", explode(sequence(lit(0), bucket))
    )
    right = right.select(
        *join_keys,
        *[
            col(name).alias(name.replace("record", "other"))
            for name in ("record", *bitmasks)
        ],
    )
    is_canonical_pair = (col("record_part") < col("other_part")) | (
        col("record.id") < col("other.id")
    )
    # Spark plans by input size rather than pair count, so it would otherwise broadcast or use too few tasks.
    pairs = left.repartition(n_partitions, *join_keys).join(
        right.repartition(n_partitions, *join_keys).hint("merge"), join_keys
    )
    compared = materialize(
        _compare_pairs(pairs.where(is_canonical_pair & may_match("record", "other")))
    )
    return compared.where(_sigmoid(model.log_odds(col("pattern"))) >= min_probability)


def build_training_pairs(
    records: DataFrame, blocks: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Return distinct training pairs with their agreement `pattern`; `is_random` flags randomly sampled pairs."""
    records = records.withColumns(
        {"record": struct("id", *MAX_EDITS_BY_FIELD), "is_random": lit(True)}
    )
    random_pairs = (
        OrderedGroups.of(records, ["is_random"], [xxhash64("id"), "id"])
        .with_previous("id", *MAX_EDITS_BY_FIELD)
        .rows()
    )
    random_pairs = _compare_pairs(
        random_pairs.select("record", col("previous").alias("other")).dropna()
    )
    majority_matches = _find_large_block_matches(blocks, _MAJORITY_VOTE_MODEL, 0.5)
    candidates = union_by_name(
        [
            _compare_pairs(_generate_small_block_pairs(blocks)),
            _compare_pairs(duplicates),
            majority_matches,
        ]
    )
    return (
        union_by_name([random_pairs.withColumn("is_random", lit(True)), candidates])
        .fillna(False, "is_random")
        .distinct()
    )


def fit_model_from_pairs(pairs: DataFrame, n_records: int) -> MatchModel:
    """Fit the model for a dataset of `n_records` from the pattern counts in the output of `build_training_pairs`."""
    pattern_counts = (
        pairs.groupBy("pattern")
        .agg(count_if(~col("is_random")), count_if("is_random"))
        .collect()
    )
    table = np.array(
        sorted([*pattern, *counts] for pattern, *counts in pattern_counts)
    ).reshape(-1, len(MAX_EDITS_BY_FIELD) + 2)
    return fit_match_model(
        table[:, :-2], table[:, -2], table[:, -1], n_records * (n_records - 1) / 2
    )


def score_patient_pairs(patients: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Return candidate pairs of unified patients with per-field agreement levels and a `match_probability`.

    Every within-block pair that reaches `min_probability` is included, regardless of block size. Lower-scoring
    pairs are included if they share a selective blocking key or agree on most fields. In a large group of exact
    duplicates, the first record is the representative and each of the others is paired with it.

    `match_weight` is the same score as base-2 log odds, which can still rank pairs with probabilities near 1.
    """
    records, metrics = materialize_with_metrics(
        _normalize_for_matching(patients), n_records=count("*")
    )
    representatives, duplicates = _split_exact_duplicates(records)
    blocks = _assign_blocks(representatives)
    pairs = materialize(build_training_pairs(records, blocks, duplicates))
    model = fit_model_from_pairs(pairs, metrics.n_records)
    pattern = col("pattern")
    labels = lit(list(AGREEMENT_LEVELS))
    return (
        union_by_name(
            [
                pairs.where(~col("is_random")).drop("is_random"),
                _find_large_block_matches(blocks, model, min_probability),
            ]
        )
        .distinct()
        .withColumn("log_odds", model.log_odds(pattern))
        .select(
            "left_id",
            "right_id",
            *[
                labels[pattern[i]].alias(f"{field}_agreement")
                for i, field in enumerate(MAX_EDITS_BY_FIELD)
            ],
            (col("log_odds") / float(np.log(2))).alias("match_weight"),
            _sigmoid(col("log_odds")).alias("match_probability"),
        )
    )


def add_person_ids(scored_pairs: DataFrame, min_probability: float) -> DataFrame:
    """Cluster pairs scoring at least `min_probability` and set `person_id` to the smallest id in each cluster.

    This also transitively links records that share no block, and all records in a large group of exact duplicates.
    """
    is_match = col("match_probability") >= min_probability
    components = materialize(
        connected_components(
            scored_pairs.where(is_match).select("left_id", "right_id").toDF("a", "b")
        )
    )
    person_ids = components.groupBy("component").agg(F.min("node").alias("person_id"))
    person_index = lookup(components, person_ids, ["component"]).select(
        col("node").alias("left_id"), "person_id"
    )
    return scored_pairs.join(person_index, "left_id", "left").withColumn(
        "person_id", when(is_match, col("person_id"))
    )

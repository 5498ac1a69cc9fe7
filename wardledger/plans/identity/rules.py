"""Finding records of one person by fixed rules."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    isnotnull,
    length,
    lit,
    max_by,
    size,
    when,
)

from wardledger.functions.columns import to_comparable_struct
from wardledger.functions.identity import classify_field, normalize_phone, normalize_ssn
from wardledger.functions.text import empty_to_null, normalize_text
from wardledger.operators.cleaning import clean_phone_numbers, standardize_names
from wardledger.operators.dedup import find_duplicate_candidates
from wardledger.operators.graphs import connected_components
from wardledger.operators.history import PATIENT_DIMENSION
from wardledger.operators.joins import lookup
from wardledger.operators.similarity import find_similar_texts
from wardledger.scratch import materialize


def _normalize_name(column: str) -> Column:
    return empty_to_null(normalize_text(column))


def _build_match_keys() -> Column:
    """One text per rule, null if a part is missing. Two records are linked if they share one."""
    dob = col("dob").cast("string")
    first = _normalize_name("first_name")
    last = _normalize_name("last_name")
    return array(
        concat(lit("ssn "), normalize_ssn()),
        concat(lit("phone "), normalize_phone(), dob),
        # The length says where the first name ends, whatever characters the names hold.
        concat(lit("name "), length(first), lit(" "), dob, first, last),
    )


def _build_match_edges(records: DataFrame) -> DataFrame:
    """Edges that tie each record to one member of every group it is in.

    So a value shared by a million records makes a million edges, not a million squared.
    """
    keyed = records.select("node", explode(_build_match_keys()).alias("link")).where(
        isnotnull("link")
    )
    shared = find_duplicate_candidates(keyed, ["link"])
    hubs = shared.groupBy("link").agg(F.min("node").alias("hub"))
    return lookup(shared, hubs, ["link"], "inner").select("node", "hub").toDF("a", "b")


def build_person_index(patients: DataFrame) -> DataFrame:
    """Each record's `person_id`, the smallest unified id of its person, and that person's records and sources.

    Records are linked by an equal SSN, birth date and phone, or birth date and name, and a person is
    whatever any chain of links ties together.
    """
    records = patients.withColumnRenamed("unified_patient_id", "node")
    members = materialize(connected_components(_build_match_edges(records)))
    grouped = records.select("node", "source").join(members, "node", "left")
    persons = (
        grouped.where(isnotnull("component"))
        .groupBy("component")
        .agg(
            F.min("node").alias("person_id"),
            count("*").alias("n_records"),
            size(collect_set("source")).alias("n_sources"),
        )
    )
    # Unlinked records, the great majority, join under their own id rather than all under null.
    return (
        lookup(
            grouped.withColumn("component", coalesce("component", "node")),
            persons,
            ["component"],
        )
        .select(
            col("node").alias("unified_patient_id"),
            coalesce("person_id", "node").alias("person_id"),
            "n_records",
            "n_sources",
        )
        .fillna(1, ["n_records", "n_sources"])
    )


def build_golden_records(
    patients: DataFrame, index: DataFrame, as_of: date
) -> DataFrame:
    """One cleaned record per `person_id` of an index such as `group_into_persons` gives.

    Each tracked field comes from the most recently edited record in which it is usable, so a placeholder
    never displaces a real value. Between records of one day the greater unified id decides.
    """
    recency = to_comparable_struct(["modified_date", "unified_patient_id"])
    best = {
        name: max_by(name, when(classify_field(name, as_of) == "usable", recency))
        for name in PATIENT_DIMENSION.tracked
    }
    return (
        patients.join(
            index.select("unified_patient_id", "person_id"), "unified_patient_id"
        )
        .groupBy("person_id")
        .agg(
            *[value.alias(name) for name, value in best.items()],
            F.max("modified_date").alias("modified_date"),
            count("*").alias("n_records"),
        )
        .transform(standardize_names)
        .transform(clean_phone_numbers)
    )


def find_fuzzy_name_matches(
    patients_a: DataFrame, patients_b: DataFrame, max_edits: int
) -> DataFrame:
    """Every pair of one patient from each side with the same birth date and names at most `max_edits` apart."""
    full_name = concat(
        _normalize_name("first_name"), lit(" "), _normalize_name("last_name")
    ).alias("text")
    left, right = (
        side.select("patient_id", "dob", full_name).dropna()
        for side in (patients_a, patients_b)
    )
    # A few columns of a compressed register look small enough to broadcast long after they have ceased to be.
    return (
        find_similar_texts(left, right, ["dob"], max_edits)
        .join(
            left.toDF("patient_id_a", "dob", "left_text").hint("merge"),
            ["dob", "left_text"],
        )
        .join(
            right.toDF("patient_id_b", "dob", "right_text").hint("merge"),
            ["dob", "right_text"],
        )
        .select("patient_id_a", "patient_id_b", "dob", "distance")
    )

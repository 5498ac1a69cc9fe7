"""Patient matching jobs that read from an extract directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardledger.plans import EXTRACT_DATE
from wardledger.plans.identity import learned, rules
from wardledger.sources.extracts import get_hospital_sources, read_patients


def master_patient_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve both hospitals' patient records to persons by SSN, birth date, phone number and name."""
    return rules.build_person_index(read_patients(spark, data_dir))


def golden_patient_records(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Build one golden record per person from the latest usable values, so billing statements reach them."""
    patients = read_patients(spark, data_dir)
    return rules.build_golden_records(
        patients, rules.build_person_index(patients), as_of
    )


def similar_patient_pairs(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Find cross-hospital candidate pairs with the same birth date and a fuzzy name match."""
    hospital_a, hospital_b = get_hospital_sources(data_dir)
    return rules.find_fuzzy_name_matches(
        hospital_a.patients(spark), hospital_b.patients(spark), max_edits
    )


def learned_patient_matching(
    spark: SparkSession, data_dir: str, min_probability: float = 0.5
) -> DataFrame:
    """Estimate match probabilities for patient pairs within and across hospitals using an unsupervised model."""
    scored = learned.score_patient_pairs(
        read_patients(spark, data_dir), min_probability
    )
    return learned.add_person_ids(scored, min_probability)

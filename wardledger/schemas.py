"""Declared schemas of the input tables. Every column is nullable, as the cleaning rules expect nulls."""

from collections.abc import Mapping

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DoubleType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def _concat_schemas(*schemas: StructType) -> StructType:
    return StructType([field for schema in schemas for field in schema])


def rename_fields(schema: StructType, name_mapping: Mapping[str, str]) -> StructType:
    """Return a copy of `schema` with fields renamed according to `name_mapping`."""
    return _build_schema(
        **{name_mapping.get(field.name, field.name): field.dataType for field in schema}
    )


PATIENTS = _build_schema(
    patient_id=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    middle_name=TEXT,
    ssn=TEXT,
    phone_number=TEXT,
    gender=TEXT,
    dob=DATE,
    address=TEXT,
    modified_date=DATE,
)

TRANSACTIONS = _build_schema(
    transaction_id=TEXT,
    encounter_id=TEXT,
    patient_id=TEXT,
    provider_id=TEXT,
    dept_id=TEXT,
    visit_date=DATE,
    service_date=DATE,
    paid_date=DATE,
    visit_type=TEXT,
    amount=MONEY,
    amount_type=TEXT,
    paid_amount=MONEY,
    claim_id=TEXT,
    payor_id=TEXT,
    procedure_code=INT,
    icd_code=TEXT,
    line_of_business=TEXT,
    medicaid_id=TEXT,
    medicare_id=TEXT,
    insert_date=DATE,
    modified_date=DATE,
)

TEXT_CODED_TRANSACTIONS = _build_schema(
    **{field.name: field.dataType for field in TRANSACTIONS} | {"procedure_code": TEXT}
)

LANDED_TRANSACTIONS = _concat_schemas(TRANSACTIONS, _build_schema(source=TEXT))

CLEAN_PATIENTS = _concat_schemas(
    PATIENTS,
    _build_schema(source=TEXT, unified_patient_id=TEXT, age=INT, data_quality_flag=INT),
)

PATIENT_HISTORY = _concat_schemas(
    CLEAN_PATIENTS,
    _build_schema(
        effective_date=TIMESTAMP,
        expiry_date=TIMESTAMP,
        is_current=BOOLEAN,
        version=INT,
        patient_sk=LONG,
    ),
)

_FEED_ENVELOPE = _build_schema(update_id=LONG, extracted_at=TIMESTAMP, source=TEXT)
PATIENT_UPDATES = _concat_schemas(_FEED_ENVELOPE, PATIENTS, _build_schema(email=TEXT))
TRANSACTION_UPDATES = _concat_schemas(_FEED_ENVELOPE, TRANSACTIONS)

ENCOUNTERS = _build_schema(
    encounter_id=TEXT,
    patient_id=TEXT,
    encounter_date=DATE,
    encounter_type=TEXT,
    provider_id=TEXT,
    department_id=TEXT,
    procedure_code=INT,
    inserted_date=DATE,
    modified_date=DATE,
    source=TEXT,
)

CLAIM_LINES = _build_schema(file_name=TEXT, line_no=LONG, line_text=TEXT)

CLAIMS = _build_schema(
    claim_id=TEXT,
    patient_id=TEXT,
    encounter_id=TEXT,
    payor_id=TEXT,
    service_date=TEXT,
    claim_date=TEXT,
    paid_date=TEXT,
    claim_amount=MONEY,
    paid_amount=MONEY,
    claim_status=TEXT,
    prior_claim_id=TEXT,
    remark=TEXT,
    file_name=TEXT,
    received_at=TIMESTAMP,
)

PROVIDERS = _build_schema(
    provider_id=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    specialization=TEXT,
    dept_id=TEXT,
    npi=LONG,
    source=TEXT,
)

PROCEDURE_LOOKUP = _build_schema(cpt_code=TEXT, description=TEXT, category=TEXT)

"""Generate a small extract of dirty data for edge-case tests. All people, numbers and files are synthetic.

Values have low cardinality, so ties, duplicates and key collisions are common, and nullable columns are often
null. The data is also skewed: one patient, claim, encounter and date each cover about a third of their table's rows.
"""

import random
from datetime import UTC, date, datetime, timedelta

NAMES = [
    "ann",
    "ANN",
    " Ann\t",
    "anne",
    "o'BRIEN",
    "mary-jane",
    "éLAN",
    "Жук",
    "3rd",
    "",
    "\xa0",
    "bo",
    "bob",
]
PHONES = [
    "(212) 555-0147",
    "001-212-555-0147",
    "212.555.0148x12",
    "555-0147",
    "",
    "2125550199",
]
SSNS = ["000-00-0000", "900-11", *[f"900-11-{n:04}" for n in range(40)], "900110001"]
BIRTH_DATES = [
    date(1900, 1, 1),
    date(1960, 1, 18),
    date(1985, 1, 5),
    date(2007, 1, 6),
    date(2025, 1, 2),
]
AMOUNTS = [
    0.0,
    -0.0,
    -5.0,
    0.005,
    0.015,
    23.0,
    40.0,
    40.0,
    40.0,
    99.99,
    900.0,
    float("nan"),
]
DATES = [
    date(2024, 1, 31) + timedelta(days=n)
    for n in (0, 1, 30, 31, 60, 61, 151, 152, 305, 306, 335, 336)
]
EDGE_CASE_DATES = [
    date(2003, 5, 5),
    date(2022, 12, 31),
    date(2023, 1, 1),
    date(2025, 1, 31),
    date(2042, 2, 2),
]
DATE_STRINGS = [
    "2024-01-31",
    " 2024-03-01 ",
    "03/02/2024",
    "2024-02-01T10:00",
    "2023-02-30",
    "2024-3-1",
    "tbd",
    "",
]
SOURCES = ["hospital_a", "hospital_b"]

CLAIM_FILES = {
    "claims_hospital_a.csv": [
        "",
        "\N{BYTE ORDER MARK}ClaimID,PatientID,ServiceDate,PaidDate,ClaimAmount,Remark",
        'C1,P1,2024-01-31,03/01/2024,10.5,"one, two"',
        'C1,P1,2024-01-31,03/01/2024,10.5,"one, two"',
        'C2, p2 ,tbd,,"","said ""no"""',
        "C3,p1 ",
        " ",
        "",
        "ClaimID,PatientID,ServiceDate,PaidDate,ClaimAmount,Remark",
        ',,2031-01-01,,,"back\\"',
    ],
    "Claims_HOSPITAL_B 2.csv": [
        '"Remark",PatientID,BatchNo,PatientID,Ward No,ClaimID',
        *[f"r{n},P{n % 5},007,ignored,w,C{n % 3}" for n in range(40)],
    ],
    "_hospital_b [50%+é].csv": ["PatientID,ServiceDate", "P3,2024-02-01"],
    "nobody.csv": ["PatientID", "P1"],
    "header_only_hospital_a.csv": ["PatientID,ClaimID"],
    "blank.csv": [""],
    "lower_case.csv": ["patientid,ClaimID", "P1,C1"],
    "surplus.csv": ["PatientID,ClaimID", "P1,C1", "P1,C1,"],
    "cut_off.csv": ["PatientID,Remark", "P1,fine", 'P1,"cut ""off'],
    "LOUD.CSV": ["PatientID", "P1"],
    "old/claims_hospital_a.csv": ["PatientID", "P1"],
    "../outside.csv": ["PatientID", "P1"],
}


class _RecordGenerator(random.Random):
    def pick(self, values, null_rate=0.12):
        return None if self.random() < null_rate else self.choice(values)

    def hot(self, prefix, n_keys, null_rate=0.08):
        return self.pick(
            [f"{prefix}0"] * (n_keys // 2) + [f"{prefix}{n}" for n in range(n_keys)],
            null_rate,
        )

    def patient_id(self, null_rate=0.08):
        base_id = self.hot("P", 45, null_rate)
        return base_id and self.choice(
            [
                base_id,
                base_id,
                base_id,
                base_id.lower(),
                f"{base_id}\xa0",
                f" {base_id}",
            ]
        )

    def day(self):
        return self.pick(DATES[:1] * 8 + DATES + EDGE_CASE_DATES)

    def instant(self, start_date, n_days):
        offset = timedelta(
            days=self.randrange(n_days), hours=self.choice([0, 0, 1, 6, 23.5])
        )
        return datetime.combine(start_date, datetime.min.time(), UTC) + offset

    def patient(self, patient_id):
        return {
            "patient_id": patient_id,
            **{
                name: self.pick(NAMES)
                for name in ("first_name", "last_name", "middle_name")
            },
            "ssn": self.pick(SSNS, 0.4),
            "phone_number": self.pick(PHONES, 0.4),
            "gender": self.pick(["Female", "MALE ", "male", ""]),
            "dob": self.pick(BIRTH_DATES),
            "address": self.pick(["1 Elm St", "1 ELM ST\n", "2 Oak Rd"]),
            "modified_date": self.day(),
        }

    def edited(self, patient):
        """Return a copy of the patient with one field resampled, so no-op updates and reverted changes occur."""
        field = self.choice(
            ["address", "address", "modified_date", "modified_date", "gender", "dob"]
        )
        return {**patient, field: self.patient(None)[field]}

    def transaction(self, transaction_id):
        return {
            "transaction_id": transaction_id,
            "encounter_id": self.hot("E", 90),
            "patient_id": self.patient_id(),
            "provider_id": self.pick(["D1", "D2", "d2", "D3 ", "D4"]),
            "dept_id": self.pick(["U1", "U2"]),
            "visit_type": self.pick(["Inpatient", " inpatient", "Urgent"]),
            "amount": self.pick(AMOUNTS),
            "paid_amount": self.pick(AMOUNTS),
            "claim_id": self.hot("C", 30),
            "payor_id": self.pick(["I1", "I2", "i2"]),
            "procedure_code": self.pick([9, 10, 11, 100, 205, 206, 207]),
            "line_of_business": self.pick(["Plan", ""]),
            **{
                f"{name}_date": self.day()
                for name in ("visit", "service", "paid", "insert", "modified")
            },
        }

    def claim(self):
        return {
            "claim_id": self.hot("C", 40),
            "patient_id": self.patient_id(),
            "encounter_id": self.hot("E", 20),
            "payor_id": self.pick(["I1", "I2"], 0.4),
            **{
                name: self.pick(DATE_STRINGS)
                for name in ("service_date", "claim_date", "paid_date")
            },
            "claim_amount": self.pick([*AMOUNTS, float("inf")]),
            "paid_amount": self.pick(AMOUNTS),
            "claim_status": self.pick(
                ["paid", " PAID", "partial", "Denied", "pending"]
            ),
            "prior_claim_id": self.pick([f"C{n}" for n in range(45)], 0.8),
            "file_name": self.choice(
                [
                    "hospital_a_1.csv",
                    "Hospital_B_1.csv",
                    "hospital_a_2.csv",
                    "other.csv",
                ]
            ),
            "received_at": self.instant(date(2024, 3, 1), 2),
        }


def generate_dirty_tables(seed: int = 0) -> dict[str, list[dict]]:
    gen = _RecordGenerator(seed)
    patients_by_source = {
        source: [gen.patient(f"P{n}") for n in range(36)] for source in SOURCES
    }
    for patients in patients_by_source.values():
        patients += [gen.patient("p1"), gen.patient("P2 "), gen.patient("")]

    def generate_patient_update():
        source = gen.choice(SOURCES)
        patient_id = gen.patient_id(0)
        patient = patients_by_source[source][int(patient_id.strip()[1:]) % 36]
        return {**gen.edited(patient), "source": source, "patient_id": patient_id}

    def generate_scd2_version(patient_sk):
        row = generate_patient_update()
        bounds = [
            gen.pick(
                [
                    gen.instant(day, 1)
                    for day in (DATES[0], DATES[2], DATES[6], DATES[8])
                ]
            )
            for _ in "ab"
        ]
        return {
            **row,
            "patient_sk": patient_sk,
            "unified_patient_id": f"{row['source']}_{row['patient_id']}",
            "effective_date": bounds[0],
            "expiry_date": bounds[1],
            "is_current": gen.pick([True, False]),
            "version": gen.pick([1, 2, 3]),
        }

    def generate_change_feed(rows):
        rows = [
            {
                "update_id": n - 20,
                "extracted_at": gen.instant(date(2025, 1, 1), 5),
                **row,
            }
            for n, row in enumerate(rows)
        ]
        return rows + gen.sample(rows, 25)

    def generate_transactions():
        rows = [gen.transaction(f"T{n}") for n in range(300)]
        duplicates = [
            {
                **gen.choice(rows[:40]),
                "transaction_id": f"t{n}",
                "insert_date": gen.day(),
            }
            for n in range(60)
        ]
        return rows + duplicates

    return {
        "patients_a": patients_by_source["hospital_a"],
        "patients_b": patients_by_source["hospital_b"],
        "patient_history": [generate_scd2_version(3 * n) for n in range(240)],
        "patient_updates": generate_change_feed(
            {
                **generate_patient_update(),
                "email": gen.pick(
                    ["a.b@x.example", "é@x.example\n", "a+b@x.example", "a@x", ""]
                ),
            }
            for _ in range(200)
        ),
        "transactions_a": generate_transactions(),
        "transactions_b": [
            *generate_transactions(),
            {**gen.transaction("huge"), "amount": float("inf"), "paid_amount": 1.0},
        ],
        "transaction_updates": generate_change_feed(
            {
                **gen.transaction(gen.hot("T", 340, 0)),
                "source": gen.choice(SOURCES),
                "provider_id": f"D{n % 7}",
            }
            for n in range(200)
        ),
        "encounters": [
            {
                "source": source,
                "encounter_id": f"E{n}",
                "patient_id": gen.patient_id(),
                "encounter_date": gen.day(),
                "encounter_type": gen.pick(["Inpatient", "INPATIENT ", "Urgent"]),
                "provider_id": gen.pick(
                    ["D1", "D2", "d2", "D4", "D5", f"only-{n % 40}"]
                ),
                "department_id": gen.pick(["U1", "U2"]),
            }
            for source in SOURCES
            for n in [*range(80), *range(100, 130)]
        ],
        "claim_lines": gen.sample(
            lines := [
                {"file_name": name, "line_no": 2 * n + 1, "line_text": text}
                for name, file_lines in CLAIM_FILES.items()
                for n, text in enumerate(file_lines)
            ],
            len(lines),
        ),
        "claims": (claims := [gen.claim() for _ in range(200)])
        + gen.choices(claims[:10], k=40),
        "providers": [
            {
                "source": source,
                "provider_id": provider,
                "specialization": gen.pick(["Eyes", "Eyes", "Unknown"]),
            }
            for source in SOURCES
            for provider in ("D1", "D2", "D3", "D4")
        ],
        "procedure_lookup": [
            {"cpt_code": "\t9\xa0", "description": ' x-ray, "2nd" view\\ '},
            {"cpt_code": "9", "description": "zz second description"},
            {"cpt_code": "010", "description": "leading zero"},
            {"cpt_code": "11", "description": None},
            {"cpt_code": "100", "description": ""},
            {"cpt_code": "205", "description": "two\nlines", "category": "Lung"},
            {"cpt_code": "#g1", "description": "never billed"},
            {},
        ],
    }

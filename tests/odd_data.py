"""Generate a synthetic dataset of edge-case rows, many of them deliberately malformed.

Values are sampled from small pools so that duplicates, ties and nulls occur in every combination.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from claimflow.sources.dataset import TABLE_SCHEMAS, input_path
from tests.builders import LAB_HEADER, make_arrow_table, make_claim, day

PATIENTS = [f"P{i}" for i in range(12)] + ["PAT00000000"]
PROVIDERS = [f"N{i}" for i in range(7)]
DIAGNOSES = {"E11.9": True, "I10": True, "J45.20": True, "K21": False}
FAMILY_NAMES = ["Example", " example ", "Éxample", "Li", "Redact", "Sample"]
SERVICE_DATES = [
    day(start) + dt.timedelta(days)
    for start in ("2024-01-30", "2025-06-01")
    for days in (0, 1, 7, 30, 31)
]
RUN_DATES = [
    day(text)
    for text in ("2023-12-31", "2024-01-01", "2024-03-05", "2025-06-30", "2025-07-01")
]
NEW_RUN_DATES = [
    day(text) for text in ("2026-01-30", "2026-01-31", "2026-02-01", "2026-02-04")
]

EDGE_CASE_IDS = [None, "", " P1", "p1", "～", "\U0001f600"]
REQUESTED_PATIENT_IDS = [
    *EDGE_CASE_IDS,
    "P1",
    "P10",
    "q3 ",
    " ",
    "NOBODY",
    "FILE-3",
    "P9^^",
    "^^",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "0",
    "-5",
    "-0",
    " 7.5 ",
    "+3",
    ".5",
    "5.",
    "1e3",
    "1E-2",
    "1e999",
    "1000000",
    "1000000.01",
]
INVALID_NUMBERS = [
    "NaN",
    "Infinity",
    "1,234.50",
    "1,234",
    "N/A",
    "0x10",
    "5d",
    "5\t",
    "5\n",
    "1_0",
    ".",
]
EDGE_CASE_DATES = [
    None,
    "",
    "2024-02-30",
    "2024-1-5",
    " 2024-01-05",
    "2024-01-05\n",
    "20240105",
    "20241301",
    "1984",
]
EXTREME_DATES = [
    "1582-10-10",
    "1970-01-01",
    "2099-12-31",
    "2024-01-05T00:00:00",
    "0000-01-01",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "0000-00-00T00:00:00",
    "2025-02-30T08:00:00",
    " 2025-03-10T08:00:00 ",
    "2025-03-10 08:00:00",
    "2025-03-10T08:00:00Z",
    "2025-03-10T23:30:00-04:00",
    "2025-03-10T08:00:00.5",
    "2025-03-10",
    "08:00:00",
    "yesterday",
]
MALFORMED_BODIES = [
    None,
    "",
    " \n",
    "null",
    "5",
    '"text"',
    "<html>",
    '[{"id": "C1"}, {"id": "C',
    "[1, 2]",
    "{'id': 'C1'}",
]


class RandomSampler(Random):
    def mostly(
        self,
        typical_values: Sequence,
        edge_cases: Sequence = (None,),
        edge_case_rate: float = 0.15,
    ):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else typical_values
        )

    def several(self, factory: Callable[[], object], max_count: int = 3) -> list:
        return [factory() for _ in range(self.randint(0, max_count))]

    def without_some(self, fields: Mapping, drop_rate: float = 0.05) -> dict:
        return {
            name: value for name, value in fields.items() if self.random() > drop_rate
        }


def generate_tables(seed: int = 0) -> dict[str, list]:
    rng = RandomSampler(seed)
    claims = [_random_claim(rng) for _ in range(900)]
    near_duplicates = [
        row | {column: _random_claim(rng)[column]}
        for row in claims[:200]
        for column in [rng.choice(list(row))]
    ]
    patients = [_random_patient(rng) for _ in range(90)]
    provider_npis = [*PROVIDERS[1:], "N9"]
    return {
        "raw_claims": claims + near_duplicates + claims[:40],
        "claim_files": _random_files(rng, _random_claim_file, 40, NEW_RUN_DATES),
        "fhir_bundles": _random_files(rng, _random_bundle, 50, RUN_DATES),
        "hl7_messages": _random_files(
            rng, _random_message, 500, RUN_DATES + NEW_RUN_DATES
        ),
        "lab_files": _random_files(rng, _random_lab_file, 40, RUN_DATES),
        "fhir_patients": patients + patients[:5],
        "providers": [
            (npi, "Clinic", rng.mostly(["General"]), rng.mostly(["West"]))
            for npi in provider_npis
        ],
        "diagnosis_codes": [
            (code, f"About {code}", is_chronic)
            for code, is_chronic in DIAGNOSES.items()
        ],
        "procedure_codes": [("X1", "Check-up"), ("X2", "Blood sample")],
        "erasure_requests": [
            (i, patient_id, RUN_DATES[i % 4])
            for i, patient_id in enumerate(REQUESTED_PATIENT_IDS)
        ],
    }


def write_folder(data_dir: Path, rows_by_table: Mapping[str, list]) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            input_path(str(data_dir), name),
        )
    return str(data_dir)


def _random_files(
    rng: RandomSampler,
    make_body: Callable[[RandomSampler], str],
    count: int,
    run_dates: Sequence[dt.date],
) -> list[tuple]:
    bodies = [make_body(rng) for _ in range(count)]
    bodies += (
        bodies[:4] + [body[: len(body) // 2] for body in bodies[4:8]] + MALFORMED_BODIES
    )
    rng.shuffle(bodies)
    return [
        (file_id, f"file-{file_id % 9}", rng.choice(run_dates), body)
        for file_id, body in enumerate(bodies)
    ]


def _random_claim(rng: RandomSampler) -> dict:
    diagnosis = rng.mostly(
        list(DIAGNOSES), [None, "", " i10 ", "I10\t", "E119", "UNK", "E11.12345"]
    )
    notes = [None, "REDACTED", "Seen with Ada EXAMPLE", "Check-up\n(born 1980-01-02)"]
    return make_claim(
        rng.mostly([f"C{i}" for i in range(600)], EDGE_CASE_IDS, 0.05),
        patient_id=rng.mostly(PATIENTS + [f"Q{i}" for i in range(12)], EDGE_CASE_IDS),
        status=rng.mostly(
            ["APPROVED", "DENIED", "PENDING", "ADJUSTED", "denied"],
            [None, "", " DENIED ", "VOID"],
        ),
        service_date=rng.mostly(
            [str(date) for date in SERVICE_DATES], EDGE_CASE_DATES + EXTREME_DATES
        ),
        provider_name=rng.mostly(["Clinic"], [None, "CLINIC", ""]),
        provider_npi=rng.mostly(PROVIDERS, [None, ""]),
        diagnosis_code=diagnosis,
        diagnosis_description=rng.mostly([f"About {diagnosis}"], notes),
        procedure_code=rng.mostly(["X1", "X2"], [None, " x1", "MISC"]),
        procedure_description=rng.mostly(["Check-up", "Blood sample"], notes),
        billed_amount=rng.mostly(
            ["100.00", "100", "250.25", "80.50", "9000"],
            EDGE_CASE_NUMBERS + INVALID_NUMBERS,
            0.25,
        ),
        approved_amount=rng.mostly(
            ["0", "80.00", "75.25"], EDGE_CASE_NUMBERS + INVALID_NUMBERS
        ),
        insurance_plan=rng.mostly(["Basic", "Plus"], [None, "BASIC"]),
        patient_name=rng.mostly([None], ["Ada Example"]),
        _source=rng.mostly(["FHIR_R4"], [None, "PORTAL"]),
        _ingested_at=rng.mostly(
            [f"2025-03-{date}T08:00:00.000001" for date in (10, 11, 12)],
            EDGE_CASE_TIMESTAMPS,
            0.3,
        ),
        ingest_date=rng.choice(RUN_DATES),
    )


def _random_claim_file(rng: RandomSampler) -> str:
    def make_record() -> dict:
        fields = {
            name: value
            for name, value in _random_claim(rng).items()
            if name not in ("ingest_date", "resourcetype")
        }
        schema_drift = {
            "billed_amount": rng.choice([100, 250.25, 1e-2, True]),
            "provider_npi": rng.choice([17, False, ["N1"], {"value": "N1"}]),
            "prior_auth_id": rng.choice(["A1", "A2", None]),
            "copay_amount": rng.choice([5, 7.5, " 2 ", "none"]),
            "Status": "DENIED",
            "site": {"id": "inner", "rooms": [1, 2]},
        }
        return rng.without_some(fields | {"resourceType": "Claim"}) | rng.without_some(
            schema_drift, 0.8
        )

    records = rng.several(make_record, 12)
    return json.dumps(
        rng.mostly([records + records[:1]], [make_record(), {}]),
        indent=rng.choice([None, 2]),
    )


def _random_bundle(rng: RandomSampler) -> str:
    def make_concept() -> dict:
        return {
            "coding": rng.several(
                lambda: rng.without_some({"code": rng.choice("ABC"), "display": "Text"})
            )
        }

    def make_item() -> dict:
        diagnosis_refs = rng.several(lambda: rng.randint(1, 4))
        return rng.without_some(
            {
                "productOrService": make_concept(),
                "net": {"value": 5.5},
                "diagnosisSequence": diagnosis_refs,
            }
        )

    def make_resource() -> dict:
        fields = {
            "resourceType": rng.choice(
                ["Claim", "Claim", "Patient", "Organization", "claim"]
            ),
            "id": rng.choice(PATIENTS),
            "status": "active",
            "patient": {
                "reference": rng.mostly(
                    ["urn:1", "urn:2", "Patient/P1"], [None, "Patient/", "patient/P1"]
                )
            },
            "billablePeriod": {
                "start": rng.mostly(
                    ["2024-01-30", "2024-01-30T23:30:00-04:00"], EDGE_CASE_DATES
                )
            },
            "provider": {"identifier": {"value": "N1"}, "display": "Clinic"},
            "total": {"value": rng.choice([10, 12.5, -1, None])},
            "insurance": rng.several(
                lambda: {
                    "focal": rng.choice([True, False, None]),
                    "coverage": {"display": rng.choice("ABC")},
                }
            ),
            "diagnosis": rng.several(
                lambda: {
                    "sequence": rng.randint(1, 3),
                    "diagnosisCodeableConcept": make_concept(),
                }
            ),
            "item": rng.several(make_item),
        }
        return rng.without_some(fields)

    def make_entry() -> dict | None:
        return rng.mostly(
            [
                rng.without_some(
                    {"fullUrl": f"urn:{rng.randint(1, 3)}", "resource": make_resource()}
                )
            ]
        )

    bundle = {
        "resourceType": rng.mostly(["Bundle"], ["Claim"]),
        "entry": rng.several(make_entry, 9),
    }
    return json.dumps(rng.without_some(bundle))


def _random_message(rng: RandomSampler) -> str:
    def make_timestamp() -> str:
        valid_timestamps = [
            f"{date:%Y%m%d}{time}"
            for date in SERVICE_DATES
            for time in ("000000", "235959")
        ]
        return rng.mostly(
            valid_timestamps,
            [
                "",
                "20240230080000",
                "202401300800",
                "20240130240000",
                "20240130080000+0100",
            ],
        )

    event = rng.mostly(
        ["ADT^A01", "ADT^A03"], ["ADT^A08", "ADT", "", "ADT^A01^ADT_A01", "ADT^a01"]
    )
    facility = rng.mostly(PROVIDERS[:3], ["", "N1^Main", "N1~N2"])
    control_id = rng.mostly([str(i) for i in range(900)], [""])
    patient_id = rng.mostly(PATIENTS[-4:], ["", "^^^REG", "P1~P2", " P1", *PATIENTS])
    name = rng.mostly(
        ["Example^Ada"],
        ["", "Li", r"A\T\B^C\F\\S\\R\D", r"\E\T\^\X\ ", "EXAMPLE ^Eve~Other^Eva"],
        0.5,
    )
    birth_date = rng.mostly(["19800102"], ["", "1980", "19800230", "19810102"])
    segments = [
        f"EVN|A01|{make_timestamp()}",
        f"PID|1||{patient_id}^^^REG||{name}||{birth_date}|{rng.choice('FMU')}|||Sampletown^^West^^ZZ",
        f"PV1|1|I|{rng.mostly(['ICU^7^B', 'CAR'], ['', '^7'])}|E||D1^Test^Tom",
        *rng.several(
            lambda: f"DG1|1||{rng.choice(['I10^About I10', ' i10 ^Other', 'K21', 'Z99^New', ''])}|"
        ),
    ]
    segments = [segment for segment in segments if rng.random() > 0.05]
    unexpected_segments = [
        "",
        " ",
        "PID",
        "DG1",
        "MSH",
        "PIDX|1||P5",
        "pid|1||P5",
        "ZWB|1|",
        "PID|2||P6||||||||||555|x",
        "MSH|^|B",
    ]
    if rng.random() < 0.3:
        segments.insert(rng.randint(0, len(segments)), rng.choice(unexpected_segments))
    header = rng.mostly(
        [
            rf"MSH|^~\&|WARD|{facility}|DESK|MAIN|{make_timestamp()}||{event}|{control_id}|P|2.5"
        ],
        ["MSH|"],
        0.02,
    )
    return rng.choice(["\n", "\r", "\r\n"]).join([header, *segments])


def _random_lab_file(rng: RandomSampler) -> str:
    def make_line() -> str:
        numbers = [text for text in EDGE_CASE_NUMBERS if text] + ["<0.05", "NaN", '"5"']
        timestamps = [
            f"{date}T{time}"
            for date in SERVICE_DATES
            for time in ("00:00:00", "23:59:59")
        ]
        fields = [
            rng.mostly([f"L{i}" for i in range(120)], ["", '""', '"L1"', " "]),
            rng.mostly(PATIENTS[:8], [""]),
            rng.mostly(["T1"], [" t1 ", "", " "]),
            rng.mostly(["1", "5", "9"], numbers),
            "mg/dL",
            rng.mostly(["2"], numbers),
            rng.mostly(["8"], [""]),
            rng.mostly(
                timestamps,
                [
                    "",
                    "2024-01-30 08:00:00",
                    "2024-02-30T08:00:00",
                    "2024-01-30T08:00:00.5",
                ],
            ),
            rng.mostly(
                [""],
                [
                    '"a, b"',
                    '"say ""hi"""',
                    '""""',
                    'a"b',
                    '"open',
                    '"a"b',
                    '"two\nlines"',
                    "a\\",
                ],
                0.4,
            ),
        ]
        return ",".join(rng.mostly([fields], [fields[:-1], [*fields, ""], []]))

    return rng.choice(["\n", "\r\n"]).join(
        [LAB_HEADER, *rng.several(make_line, 20)]
    ) + rng.choice(["", "\n"])


def _random_patient(rng: RandomSampler) -> dict:
    def make_entries(factory: Callable[[], dict]) -> list | None:
        return rng.mostly(
            [[factory()], [factory(), factory()]], [None, [], [None, factory()]]
        )

    def make_name() -> dict:
        return {
            "family": rng.mostly(FAMILY_NAMES),
            "given": rng.mostly([["Ada"]], [None, [], [" "]]),
        }

    def make_contact() -> dict:
        value = rng.mostly(["555-01", "(555) 01", "55502", "55503"], [None, "", "none"])
        return {
            "system": rng.mostly(["phone"], [None, "email", "Phone"], 0.3),
            "value": value,
        }

    return {
        "id": rng.mostly(PATIENTS[1:] + [f"R{i}" for i in range(25)], EDGE_CASE_IDS),
        "resourcetype": rng.mostly(["Patient"]),
        "name": make_entries(make_name),
        "gender": rng.mostly(["male", "female"], [None, "MALE", "unknown"]),
        "birthdate": rng.mostly(
            ["1980-01-02", "2007-12-31", "1960-01-01"], EDGE_CASE_DATES + EXTREME_DATES
        ),
        "address": make_entries(
            lambda: {
                "city": "SAMPLETOWN ",
                "state": rng.mostly(["West", "East"]),
                "country": "ZZ",
            }
        ),
        "telecom": make_entries(make_contact),
        "run_date": rng.choice(RUN_DATES[:2]),
    }

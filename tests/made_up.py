"""Test data builders. All patients, encounters, hospitals and malformed lines are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wardbook.functions.medications import DRUG_COLUMNS
from wardbook.sources import schemas

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

HEADER = ",".join(
    {
        "a1cresult": "A1Cresult",
        "diabetesmed": "diabetesMed",
        "med_change": "change",
    }.get(column)
    or (column.replace("_", "-") if column in DRUG_COLUMNS else column)
    for column in schemas.ENCOUNTER_SCHEMA
)
START = datetime(2023, 2, 20)


def make_encounter(
    encounter_id: int | None, patient_nbr: int | None = 1, **overrides
) -> dict:
    """Build a raw encounter row whose defaults pass all data quality checks, then apply ``overrides``."""
    return {
        **{
            column: 1 if dtype == "int" else None
            for column, dtype in schemas.ENCOUNTER_SCHEMA.items()
        },
        **dict.fromkeys(DRUG_COLUMNS, "No"),
        "encounter_id": encounter_id,
        "patient_nbr": patient_nbr,
        "race": "Asian",
        "gender": "Female",
        "age": "[60-70)",
        "diag_1": "428",
        "med_change": "No",
        "diabetesmed": "No",
        "readmitted": "NO",
        **overrides,
    }


def make_upsert_message(
    message_id: int, encounter_id: int | None, patient_nbr: int | None = 1, **overrides
) -> dict:
    """Build an upsert message sent ``message_id`` hours after ``START``, then apply ``overrides``."""
    envelope = {
        "message_id": message_id,
        "sent_at": START + timedelta(hours=message_id),
        "change_type": "upsert",
        "hospital_id": 1,
        "admitted_at": START - timedelta(days=3),
        "discharged_at": START,
    }
    return {**envelope, **make_encounter(encounter_id, patient_nbr), **overrides}


def make_delete_message(message_id: int, encounter_id: int | None, **overrides) -> dict:
    null_payload = dict.fromkeys(
        [*schemas.ENCOUNTER_SCHEMA, "admitted_at", "discharged_at"]
    )
    return {
        **make_upsert_message(message_id, None),
        **null_payload,
        "encounter_id": encounter_id,
        "change_type": "delete",
        **overrides,
    }


def csv_line(row: dict, **fields: str) -> str:
    """Serialize a raw row as a CSV line. Values in ``fields`` override the row and are written verbatim."""

    def format_field(value) -> str:
        if value is None:
            return "?"
        return (
            '"' + value.replace('"', '""') + '"'
            if "," in str(value) or '"' in str(value)
            else str(value)
        )

    return ",".join(
        fields.get(column, format_field(row[column]))
        for column in schemas.ENCOUNTER_SCHEMA
    )


def write_lines(path: Path, *lines: str) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    columns = [
        (column, _ARROW_TYPES[dtype])
        for column, dtype in schemas.TABLE_SCHEMAS[table_name].items()
    ]
    return pa.Table.from_pylist(rows, pa.schema(columns))


def create_df(
    spark: SparkSession, rows: list[dict], table_name: str = "diabetic_data"
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows),
        schemas.to_ddl(schemas.TABLE_SCHEMAS[table_name]),
    )


def write_data_dir(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all source tables to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for table_name in schemas.TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


_CODES = (
    "428",
    "428",
    "250.83",
    "250",
    " 414 ",
    "486",
    "786.5",
    "577",
    "820",
    "715",
    "599",
    "162",
    "008",
    "V57",
    "E884",
    "v10",
    "25O.1",
    "",
    "428,250",
    "1234567890",
    "250.\n",
    "４２８",
    "é",
    "😀",
    "～",
    None,
    None,
)
_LINKED_CODES = [f"{root}.{subcode}" for root in (300, 640) for subcode in range(9)]


def _generate_messy_encounter(rng: random.Random) -> dict:
    choice = rng.choice
    row = make_encounter(
        choice(
            [
                None,
                7,
                7,
                -5,
                2**62,
                *(rng.randrange(10**10) for _ in range(25)),
                rng.randrange(40),
            ]
        ),
        choice(
            [
                None,
                99,
                99,
                99,
                99,
                0,
                -10,
                rng.randrange(30),
                rng.randrange(300),
                rng.randrange(10**10),
            ]
        ),
        race=choice(
            ["Asian", "Asian", "Caucasian", "None", "none", "", None, "😀", "～"]
        ),
        gender=choice(["Female", "Female", "Male", "None", " Male", None]),
        age=choice(
            [
                "[0-10)",
                "[20-30)",
                "[30-40)",
                "[60-70)",
                "[60-70)",
                "[90-100)",
                "[100-110)",
                None,
            ]
        ),
        weight=choice([None, None, None, "None", "[75-100)"]),
        payer_code=choice([None, "None", "MC", "NA"]),
        medical_specialty=choice(
            [None, "None", "Cardiology", 'Ear, "Nose"', "x" * 3000]
        ),
        max_glu_serum=choice([None, "None", ">200"]),
        a1cresult=choice([None, None, "None", "", "Norm", ">8", ">8"]),
        med_change=choice(["Ch", "No", "ch", None]),
        diabetesmed=choice(["Yes", "No", None]),
        readmitted=choice(["<30", "<30", ">30", "NO", "NO", "no", "", None]),
        discharge_disposition_id=choice([1, 1, 3, 11, 20, 77, None]),
        **{f"diag_{position}": choice(_CODES) for position in (1, 2, 3)},
    )
    for column, dtype in schemas.ENCOUNTER_SCHEMA.items():
        if dtype == "int" and column != "discharge_disposition_id":
            row[column] = choice([None, -1, 0, 0, 1, 1, 2, 3, 7, 8, 99])
    for column in rng.sample(DRUG_COLUMNS[:3] + DRUG_COLUMNS[-6:], 2):
        row[column] = choice(["Steady", "Up", "Down", "No", "up", None])
    if row["encounter_id"] != 7 and rng.random() < 0.15:
        code_index = rng.randrange(len(_LINKED_CODES) - 1)
        row.update(
            diag_1=_LINKED_CODES[code_index],
            diag_2=None,
            diag_3=_LINKED_CODES[code_index + (code_index != 8)],
        )
    return row


def _generate_messy_feed(rng: random.Random, encounters: list[dict]) -> list[dict]:
    def generate_timestamp() -> datetime | None:
        jitter_us = rng.choice([0, 0, 0, 1, -1])
        timestamp = START + timedelta(
            days=5 * rng.randrange(90), hours=2, microseconds=jitter_us
        )
        return rng.choice([None, *[timestamp] * 12])

    encounter_ids = [row["encounter_id"] for row in encounters[:150]] + list(
        range(1_000, 1_250)
    )
    feed = []
    for message_id in rng.sample(range(10_000), 900):
        envelope = {
            "sent_at": generate_timestamp() or START,
            "hospital_id": rng.choice([1, 1, 2, 3, 4, 77, None]),
        }
        if rng.random() < 0.12:
            feed.append(
                make_delete_message(message_id, rng.choice(encounter_ids), **envelope)
            )
            continue
        admitted_at = generate_timestamp()
        discharged_at = (
            admitted_at + timedelta(days=rng.choice([0, 5, 10, -5]))
            if admitted_at
            else generate_timestamp()
        )
        feed.append(
            {
                **_generate_messy_encounter(rng),
                **envelope,
                "message_id": message_id,
                "encounter_id": rng.choice(encounter_ids),
                "change_type": rng.choice(["upsert", "upsert", "upsert", "Delete"]),
                "admitted_at": admitted_at,
                "discharged_at": rng.choice([None, *[discharged_at] * 12]),
            }
        )
    feed += rng.sample(feed, 90)
    rng.shuffle(feed)
    return feed


def _generate_messy_extract(rng: random.Random, encounters: list[dict]) -> list[dict]:
    def generate_line() -> str:
        valid_line = csv_line(
            rng.choice([rng.choice(encounters), _generate_messy_encounter(rng)])
        ).replace("\n", "")
        field_override = {
            rng.choice(list(schemas.ENCOUNTER_SCHEMA)): rng.choice(
                [
                    '"7"',
                    " +7 ",
                    "7.0",
                    "NA",
                    '"NULL"',
                    "",
                    '""',
                    " ",
                    '"a,""b"""',
                    'a"b',
                    '"open',
                    '"shut"x',
                    "2147483648",
                    "-2147483648",
                    "9223372036854775808",
                    "٧",
                    "7\t",
                    "0000000000000000000007",
                ]
            )
        }
        return rng.choice(
            [
                *[valid_line] * 6,
                *[csv_line(make_encounter(rng.randrange(50)), **field_override)] * 6,
                valid_line[: rng.randrange(len(valid_line))],
                valid_line + ",",
                valid_line + "\r",
                HEADER,
                "",
                "   ",
                "\t",
                "end of file",
            ]
        )

    line_counts = {"a.csv": 300, "b +ü%41.csv": 60, "_c.csv": 25, "header only.csv": 1}
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "line_text": HEADER if line_no == 1 else generate_line(),
        }
        for file_name, line_count in line_counts.items()
        for line_no in range(1, line_count + 1)
        if line_no != 20
    ]


def _generate_messy_payments(rng: random.Random, feed: list[dict]) -> list[dict]:
    amounts = [None, 0, 5, 700, 700, -900, 2**40]
    payments = [
        {
            "payment_id": n,
            "encounter_id": rng.choice(feed)["encounter_id"],
            "amount_cents": rng.choice(amounts),
        }
        for n in range(900)
    ]
    return payments + rng.sample(payments, 90)


CODE_LIST_LINES = (
    "1,before any header",
    "admission_source_id,description",
    "1,withdrawn",
    "admission_type_id,description",
    "1,Emergency",
    "  2, Urgent\t",
    "1,Emergency again",
    "3,NULL",
    ",",
    "",
    "x,no code",
    "7",
    "Admission_Source_Id,Description",
    " discharge_disposition_id,description\r",
    '1,"Home, self care"',
    "+011 ,Died",
    "2147483648,too big",
    "55,never used",
    "admission_source_id,description",
    "-1,Negative",
)


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all source tables from low-cardinality values so that ties, duplicates and boundary cases are common."""
    rng = random.Random(seed)
    encounters = [_generate_messy_encounter(rng) for _ in range(900)]
    encounters += rng.sample(encounters, 60)
    encounters += [
        {**row, "insulin": "Down", "race": None} for row in rng.sample(encounters, 25)
    ]
    encounters += [
        {**row, "weight": row["payer_code"], "payer_code": row["weight"]}
        for row in rng.sample(encounters, 25)
    ]
    rng.shuffle(encounters)
    feed = _generate_messy_feed(rng, encounters)
    return {
        "diabetic_data": encounters,
        "encounter_feed": feed,
        "encounter_csv": _generate_messy_extract(rng, encounters),
        "ids_mapping": [
            {"line_no": 2 * n + 1, "line_text": text}
            for n, text in enumerate(CODE_LIST_LINES)
        ],
        "hospitals": [
            {
                "hospital_id": hospital_id,
                "hospital_name": f"Hôpital {hospital_id}",
                "peer_group": peer_group,
            }
            for hospital_id, peer_group in enumerate(
                ["rural", "rural", None, None, "teaching"], 1
            )
        ],
        "stay_payments": _generate_messy_payments(rng, feed),
    }

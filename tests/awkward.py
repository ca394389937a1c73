"""Generate a small data directory with as many edge cases as the schema allows.

All values are synthetic, and the malformed text and JSON are intentional.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from claimloom import schema
from claimloom.schema import AUDIT_LOG, DELIVERED_TABLES, PAYERS, TABLES

ARROW_TYPES = {
    schema.TEXT: pa.string(),
    schema.MONEY: pa.decimal128(10, 2),
    schema.SMALLINT: pa.int16(),
    schema.BIGINT: pa.int64(),
    schema.BOOLEAN: pa.bool_(),
    schema.DATE: pa.date32(),
    schema.TIMESTAMP: pa.timestamp("us"),
}

DIRTY_VALUES = [
    None,
    "",
    "NA",
    "null",
    "#N/A N/A",
    " ",
    " NA",
    "?",
    "x" * 101,
    "😀😀",
    'a,"b"\r\n\\',
]
DIRTY_NUMBERS = [
    *(
        "-1",
        "0",
        "-0.004",
        "0.005",
        "60.7",
        "+9e1",
        ".5",
        "30.",
        "1.2E+03",
        "121",
        "32767.9",
    ),
    *(
        "32768",
        "-32769",
        "99999999.994",
        "99999999.995",
        "-4e15",
        "1e400",
        "1,5",
        "$3",
        "inf",
    ),
    *("12d", "٣٠", "1e", ".", "0x1e"),
]
DIRTY_DATES = ["2023-02-29", "2024-02-29", "0000-01-01", "0001-01-01", "9999-12-31"]
DIRTY_DATES += ["2024-1-5", "2024"]
STATUSES = [*schema.CLAIM_STATUSES, *["Approved"] * 4, "Denied", "denied"]
PADDING = [" ", "\t", "\n", "\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}", " " * 12]


def write_folder(folder, rows_by_table):
    """Write a data directory from lists of dicts keyed by table name. Omitted tables are empty."""
    columns_by_table = {
        table.name: [(field.name, ARROW_TYPES[field.type]) for field in table.fields]
        for table in TABLES.values()
        if table is not PAYERS
    }
    for table in DELIVERED_TABLES:
        text_columns = [(name, pa.string()) for name in table.file_columns]
        columns_by_table[table.raw_name] = [(schema.ROW_NO, pa.int64()), *text_columns]
    for name, columns in columns_by_table.items():
        arrow_table = pa.Table.from_pylist(
            rows_by_table.get(name, []), pa.schema(columns)
        )
        pq.write_table(arrow_table, f"{folder}/{name}.parquet")
    return str(folder)


def generate_edge_case_rows(seed):
    """Generate rows for every table. The delivery contains both existing and new keys."""
    generator = _RowGenerator(seed)
    rows_by_table = {}
    for table in DELIVERED_TABLES:
        make_row, row_count = (
            getattr(generator, table.name),
            _RowGenerator.SIZES[table.name],
        )
        rows_by_table[table.name] = [make_row(index) for index in range(row_count)]
        # Duplicates in the four dimensions fan out in the wide view, so only facts get a hot key.
        sample_index = generator.hot if table.sort_by else generator.randrange
        incoming_rows = [
            make_row(0),
            *(make_row(sample_index(row_count * 3 // 2)) for _ in range(row_count * 2)),
        ]
        rows_by_table[table.raw_name] = generator.as_file(
            incoming_rows + incoming_rows[:3], table
        )
    rows_by_table[AUDIT_LOG.name] = generator.audit_log(rows_by_table["claims"])
    return rows_by_table


class _RowGenerator(random.Random):
    SIZES = {
        "payers": 6,
        "drugs": 14,
        "prescribers": 40,
        "patients": 130,
        "claims": 900,
        "dispensing_events": 900,
    }

    def hot(self, upper_bound):
        """Return a skewed random integer below ``upper_bound``, forced to 0 a third of the time."""
        return 0 if self.random() < 1 / 3 else self.randrange(upper_bound)

    def parent(self, prefix, table_name):
        return f"{prefix}{self.hot(self.SIZES[table_name] + 2)}"

    def maybe(self, value):
        return None if self.random() < 0.15 else value

    def day(self):
        return date(2024, 11, 30) - timedelta(days=15 * self.hot(50) + self.hot(2))

    def moment(self):
        offset = timedelta(days=self.randint(-9, 4), microseconds=self.hot(2))
        return self.maybe(datetime(2024, 11, 15) + offset)

    def money(self):
        return Decimal(
            self.choice([0, 0, 1, 10000, 10000, -250, self.randrange(10**7)])
        ).scaleb(-2)

    def payers(self, index):
        return {
            "payer_id": f"Y{index}",
            "payer_name": self.choice(["North", "South", "Öst"]),
            "payer_type": self.choice(schema.PAYER_TYPES),
        }

    def drugs(self, index):
        return {
            "drug_id": f"D{index}",
            "brand_name": self.choice(
                ["Kelvorra", "Nivaquel", "alpha", "Ａ", "😀", f"B{index}"]
            ),
            "generic_name": "generic",
            "therapy_area": self.choice(
                ["Autoimmune", "Solid Tumors", "autoimmune", ""]
            ),
            "manufacturer": "maker",
            "avg_monthly_cost_usd": self.money() + 1,
            "formulary_tier": self.maybe(self.randint(0, 5)),
            "requires_prior_auth": self.maybe(self.random() < 0.5),
            "is_cold_chain": index == 0 or self.maybe(self.random() < 0.5),
            "created_at": self.moment(),
        }

    def prescribers(self, index):
        return {
            "prescriber_id": f"R{index}",
            "npi": str(self.randrange(150)).zfill(self.choice([1, 10])),
            "specialty": self.choice(["Skin", "Blood"]),
            "state": self.choice(["AA", "bb"]),
            "is_active": self.maybe(self.random() < 0.5),
        }

    def patients(self, index):
        return {
            "patient_id": f"P{index}",
            "gender": self.maybe(self.choice(schema.GENDERS)),
            "age": self.maybe(self.randint(0, 125)),
            "state": self.choice(["AA", "AA", "bb", "é", "", "  ", "\t"]),
            "insurance_type": self.choice(schema.INSURANCE_TYPES),
            "enrollment_date": self.day(),
            "is_active": self.maybe(self.random() < 0.5),
            "created_at": self.moment(),
        }

    def claims(self, index):
        return {
            "claim_id": f"C{index}",
            "patient_id": self.parent("P", "patients"),
            "drug_id": self.parent("D", "drugs"),
            "prescriber_id": self.parent("R", "prescribers"),
            "payer_id": self.parent("Y", "payers"),
            "service_date": self.day(),
            "claim_status": self.choice(STATUSES),
            "billed_amount_usd": self.money(),
            "paid_amount_usd": self.money(),
            "patient_copay_usd": self.money(),
            "diagnosis_code": self.maybe(self.choice(["", "X1", "250.1", "true"])),
            "denial_reason": self.maybe(self.choice(["Limit", "limit", "Ａ", "😀"])),
            "days_supply": self.maybe(self.choice([30, 30, 60, 90, 45, -30])),
            "quantity_dispensed": self.maybe(self.choice([1, 2, 2, 30, 0, -32768])),
            "created_at": self.moment(),
            "updated_at": self.moment(),
        }

    def dispensing_events(self, index):
        dispense_date = self.day()
        return {
            "dispense_id": f"E{index}",
            "claim_id": f"C{self.choice([self.hot(60), self.hot(950)])}",
            "dispense_date": dispense_date,
            "ship_date": self.maybe(
                dispense_date + timedelta(days=self.randint(-1, 5))
            ),
            "delivery_date": self.maybe(
                dispense_date + timedelta(days=self.randint(3, 12))
            ),
            "delivery_method": self.choice(
                ["Mail", "Mail", "mail", "", f"Rare {self.hot(90)}"]
            ),
            "refill_number": self.maybe(self.randint(-1, 9)),
            "days_to_ship": self.maybe(self.randint(-1, 5)),
            "days_to_deliver": self.maybe(self.choice([*range(12), 32767, -32768])),
            "pharmacist_notes": self.maybe(
                self.choice(["ok", ' "two"\nlines, \\ ', "# 冷蔵"])
            ),
            "created_at": self.moment(),
        }

    def as_file(self, rows, table):
        """Convert rows to shuffled, dirty string records with non-contiguous row numbers."""
        records = [
            {schema.ROW_NO: 3 * index - 7}
            | {
                field.name: self.dirty(row[field.name], field)
                for field in table.file_fields
            }
            for index, row in enumerate(rows)
        ]
        records += [
            record | {schema.ROW_NO: record[schema.ROW_NO] + 1}
            for record in records[:4]
        ]
        self.shuffle(records)
        return records

    def dirty(self, value, field):
        text = None if value is None else str(value)
        random_draw = self.random()
        if random_draw < 0.03:
            return self.choice(DIRTY_VALUES)
        if random_draw < 0.05 and text:
            return self.choice(["", *PADDING]) + text + self.choice(PADDING)
        if random_draw < 0.12 and field.type != schema.TEXT:
            return self.choice(DIRTY_NUMBERS if field.is_number else DIRTY_DATES)
        return text

    def audit_log(self, claims):
        """Generate a mostly consistent change log with missing entries and malformed row images."""
        entries, latest_by_claim = [], {}
        for log_id in range(-50, 2000, 3):
            index = self.choice([self.hot(200), self.randrange(890, 930)])
            action = self.choice([*schema.AUDIT_ACTIONS, "UPDATE", "UPDATE", "update"])
            stored_row = claims[index] if index < len(claims) else self.claims(index)
            new_row = (
                None
                if action == "DELETE"
                else self.choice([stored_row, stored_row, self.claims(index)])
            )
            old_row = (
                latest_by_claim.get(index)
                if self.random() < 0.8
                else self.claims(index)
            )
            latest_by_claim[index] = new_row
            entries.append(
                {
                    "log_id": log_id,
                    "table_name": "claims" if self.random() < 0.95 else "Claims",
                    "record_id": f"C{index}",
                    "action": action,
                    "changed_by": self.maybe("someone"),
                    "changed_at": self.moment(),
                    "old_values": self.image(old_row),
                    "new_values": self.image(new_row),
                }
            )
        self.shuffle(entries)
        return entries

    def image(self, claim):
        if claim is None:
            return None
        items = list(claim.items())
        self.shuffle(items)
        if self.random() < 0.15:
            name, _ = items.pop()
            mistyped_values = [
                7,
                30.5,
                30.0,
                1e12,
                True,
                "12",
                "2023-02-29",
                [1],
                {"a": "b"},
            ]
            items += [(name, self.choice(mistyped_values))] * self.randint(0, 1)
        text = json.dumps(
            dict(items),
            indent=self.choice([None, 1]),
            default=lambda value: (
                float(value) if isinstance(value, Decimal) else value.isoformat()
            ),
        )
        malformed_images = [
            "",
            "null",
            "5",
            f"[{text}]",
            text[:-9],
            f"{text} x",
            text.replace('"', "'"),
        ]
        return self.choice(malformed_images) if self.random() < 0.06 else text

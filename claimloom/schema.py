"""Warehouse table definitions: columns, types, constraints and defaults.

Parquet does not enforce these definitions. Reader schemas and the checks in
:mod:`claimloom.validation` are both generated from them.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

TEXT = "string"
MONEY = "decimal(10,2)"
SMALLINT = "smallint"
BIGINT = "bigint"
BOOLEAN = "boolean"
DATE = "date"
TIMESTAMP = "timestamp_ntz"

# Column that preserves the record order of a source file.
ROW_NO = "row_no"

# Allowed values for the categorical columns.
CLAIM_STATUSES = ("Approved", "Denied", "Pending", "Reversed")
SUPPLY_DAYS = (30, 60, 90)
GENDERS = ("M", "F", "Other")
INSURANCE_TYPES = ("Commercial", "Medicare", "Medicaid")
PAYER_TYPES = ("Commercial", "Government", "Managed Medicaid")
AUDIT_ACTIONS = ("INSERT", "UPDATE", "DELETE")


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    Attributes:
        rule: SQL predicate that must not be false. As with a SQL ``CHECK``, a null result passes.
        parent: Name of the table that this column references as a foreign key.
        default: Value used when an insert omits the column. Timestamps default to the load time.
        strict: Whether an unparseable value in this date column fails a regular load.
    """

    name: str
    type: str = TEXT
    max_length: int | None = None
    required: bool = False
    unique: bool = False
    rule: str | None = None
    parent: str | None = None
    default: int | bool | None = None
    strict: bool = False

    @property
    def is_number(self) -> bool:
        return self.type in (MONEY, SMALLINT)


@dataclass(frozen=True)
class Table:
    """A warehouse table definition. The first field is the primary key.

    Attributes:
        raw_name: Name of the corresponding raw (uncleaned) table.
        file_columns: Columns required in the source file.
        sort_by: Sort columns within each file, which enable data skipping during scans.
        audited: Whether every change is recorded in the audit log.
    """

    name: str
    fields: tuple[Field, ...]
    raw_name: str | None = None
    file_columns: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    audited: bool = False

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def data_columns(self) -> list[str]:
        """All columns except the warehouse-managed timestamps."""
        return [field.name for field in self.fields if field.type != TIMESTAMP]

    @property
    def file_fields(self) -> list[Field]:
        return [self.field(name) for name in self.file_columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def raw_ddl(self) -> str:
        """The DDL schema of the raw table: ``row_no`` plus the source file's columns as strings."""
        return ", ".join(
            [f"{ROW_NO} {BIGINT}", *(f"{name} {TEXT}" for name in self.file_columns)]
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


def _build_in_predicate(column: str, values: Iterable[str | int]) -> str:
    return f"{column} IN ({', '.join(map(repr, values))})"


PAYERS = Table(
    "payers",
    (
        Field("payer_id", TEXT, 10, required=True),
        Field("payer_name", TEXT, 100, required=True),
        Field(
            "payer_type",
            TEXT,
            30,
            required=True,
            rule=_build_in_predicate("payer_type", PAYER_TYPES),
        ),
    ),
    raw_name="raw_payers",
    file_columns=("payer_id", "payer_name", "payer_type"),
)

DRUGS = Table(
    "drugs",
    (
        Field("drug_id", TEXT, 10, required=True),
        Field("brand_name", TEXT, 100, required=True),
        Field("generic_name", TEXT, 100, required=True),
        Field("therapy_area", TEXT, 60, required=True),
        Field("manufacturer", TEXT, 100, required=True),
        Field(
            "avg_monthly_cost_usd",
            MONEY,
            required=True,
            rule="avg_monthly_cost_usd > 0",
        ),
        Field(
            "formulary_tier", SMALLINT, default=4, rule="formulary_tier BETWEEN 1 AND 5"
        ),
        Field("requires_prior_auth", BOOLEAN, default=True),
        Field("is_cold_chain", BOOLEAN, default=False),
        Field("created_at", TIMESTAMP),
    ),
    raw_name="raw_drugs",
    file_columns=(
        "drug_id",
        "brand_name",
        "generic_name",
        "therapy_area",
        "manufacturer",
        "avg_monthly_cost_usd",
    ),
)

PRESCRIBERS = Table(
    "prescribers",
    (
        Field("prescriber_id", TEXT, 10, required=True),
        Field("npi", TEXT, 10, required=True, unique=True),
        Field("specialty", TEXT, 80, required=True),
        Field("state", TEXT, 2, required=True),
        Field("is_active", BOOLEAN, default=True),
    ),
    raw_name="raw_prescribers",
    file_columns=("prescriber_id", "specialty", "state", "npi"),
)

PATIENTS = Table(
    "patients",
    (
        Field("patient_id", TEXT, 10, required=True),
        Field("gender", TEXT, 6, rule=_build_in_predicate("gender", GENDERS)),
        Field("age", SMALLINT, rule="age BETWEEN 0 AND 120"),
        Field("state", TEXT, 2, required=True),
        Field(
            "insurance_type",
            TEXT,
            20,
            required=True,
            rule=_build_in_predicate("insurance_type", INSURANCE_TYPES),
        ),
        Field("enrollment_date", DATE, required=True, strict=True),
        Field("is_active", BOOLEAN, default=True),
        Field("created_at", TIMESTAMP),
    ),
    raw_name="raw_patients",
    file_columns=(
        "patient_id",
        "gender",
        "age",
        "state",
        "insurance_type",
        "enrollment_date",
    ),
)

_CLAIM_FIELDS = (
    Field("claim_id", TEXT, 12, required=True),
    Field("patient_id", TEXT, 10, required=True, parent="patients"),
    Field("drug_id", TEXT, 10, required=True, parent="drugs"),
    Field("prescriber_id", TEXT, 10, required=True, parent="prescribers"),
    Field("payer_id", TEXT, 10, required=True, parent="payers"),
    Field("service_date", DATE, required=True, strict=True),
    Field(
        "claim_status",
        TEXT,
        20,
        required=True,
        rule=_build_in_predicate("claim_status", CLAIM_STATUSES),
    ),
    Field("billed_amount_usd", MONEY, required=True, rule="billed_amount_usd >= 0"),
    Field(
        "paid_amount_usd", MONEY, required=True, default=0, rule="paid_amount_usd >= 0"
    ),
    Field(
        "patient_copay_usd",
        MONEY,
        required=True,
        default=0,
        rule="patient_copay_usd >= 0",
    ),
    Field("diagnosis_code", TEXT, 10),
    Field(
        "denial_reason",
        TEXT,
        100,
        rule="claim_status <> 'Denied' OR denial_reason IS NOT NULL",
    ),
    Field(
        "days_supply", SMALLINT, rule=_build_in_predicate("days_supply", SUPPLY_DAYS)
    ),
    Field("quantity_dispensed", SMALLINT, rule="quantity_dispensed > 0"),
)

CLAIMS = Table(
    "claims",
    (*_CLAIM_FIELDS, Field("created_at", TIMESTAMP), Field("updated_at", TIMESTAMP)),
    raw_name="raw_claims",
    file_columns=tuple(field.name for field in _CLAIM_FIELDS),
    sort_by=("service_date",),
    audited=True,
)

DISPENSING_EVENTS = Table(
    "dispensing_events",
    (
        Field("dispense_id", TEXT, 12, required=True),
        Field("claim_id", TEXT, 12, required=True, parent="claims"),
        Field("dispense_date", DATE, required=True),
        Field("ship_date", DATE, rule="ship_date >= dispense_date"),
        Field("delivery_date", DATE, rule="delivery_date >= ship_date"),
        Field("delivery_method", TEXT, 40, required=True),
        Field("refill_number", SMALLINT, default=0, rule="refill_number >= 0"),
        Field("days_to_ship", SMALLINT),
        Field("days_to_deliver", SMALLINT),
        Field("pharmacist_notes", TEXT),
        Field("created_at", TIMESTAMP),
    ),
    raw_name="raw_dispensing",
    file_columns=(
        "dispense_id",
        "claim_id",
        "dispense_date",
        "ship_date",
        "delivery_date",
        "delivery_method",
        "pharmacist_notes",
        "refill_number",
        "days_to_ship",
        "days_to_deliver",
    ),
    sort_by=("dispense_date",),
)

AUDIT_LOG = Table(
    "audit_log",
    (
        Field("log_id", BIGINT, required=True),
        Field("table_name", TEXT, 50, required=True),
        Field("record_id", TEXT, 20, required=True),
        Field(
            "action",
            TEXT,
            10,
            required=True,
            rule=_build_in_predicate("action", AUDIT_ACTIONS),
        ),
        Field("changed_by", TEXT, 50),
        Field("changed_at", TIMESTAMP),
        Field("old_values", TEXT),
        Field("new_values", TEXT),
    ),
)

# Tables loaded from source files, in foreign key dependency order (parents first).
DELIVERED_TABLES = (PAYERS, DRUGS, PRESCRIBERS, PATIENTS, CLAIMS, DISPENSING_EVENTS)

TABLES = {table.name: table for table in (*DELIVERED_TABLES, AUDIT_LOG)}

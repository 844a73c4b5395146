"""Declared schemas of the seven source tables and the relationships between them.

The source system declares every table with a key, fixed text widths, NOT NULL
columns and one column default. Spark enforces none of these, so they are kept
here as plain data: the loaders use the types, and the audits in
``fieldcheck.operators.quality`` check the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Literal values that the reports and checks compare against, exactly and case-sensitively.
COMPLIANT = "Compliant"
OVERDUE = "Overdue"
FAIL = "Fail"
PASS = "Pass"
PASS_WITH_DEFICIENCY = "Pass with Deficiency"
KNOWN_RESULTS = (PASS, PASS_WITH_DEFICIENCY, FAIL)

# Inspection cycle: an item falls due this many calendar days after its last inspection.
DEFAULT_CYCLE_DAYS = 365
# Date the stored equipment status was fixed at; the default reporting date.
DEFAULT_AS_OF = "2026-06-30"


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = True
    width: int | None = None  # declared maximum length of a text column


@dataclass(frozen=True)
class Table:
    name: str  # lower-case table name, also the Parquet file stem
    columns: tuple[Column, ...]

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def struct(self) -> T.StructType:
        return T.StructType(
            [
                T.StructField(
                    c.name,
                    c.dtype,
                    True,
                    {"maxLength": c.width} if c.width is not None else {},
                )
                for c in self.columns
            ]
        )

    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.dtype.simpleString()}" for c in self.columns)


_L, _I, _S, _D, _TS = T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.TimestampType()

TECHNICIANS = Table(
    "technicians",
    (
        Column("TechnicianID", _L),
        Column("FullName", _S, width=100),
        Column("Region", _S, width=50),
        Column("CertificationLevel", _S, width=30),
        Column("HireDate", _D),
    ),
)

CUSTOMERS = Table(
    "customers",
    (
        Column("CustomerID", _L),
        Column("CustomerName", _S, width=150),
        Column("Industry", _S, width=50),
        Column("Region", _S, width=50),
        Column("ContractType", _S, width=30),
    ),
)

SITES = Table(
    "sites",
    (
        Column("SiteID", _L),
        Column("CustomerID", _L),
        Column("SiteName", _S, width=200),
        Column("Province", _S, width=50),
    ),
)

EQUIPMENT = Table(
    "equipment",
    (
        Column("EquipmentID", _L),
        Column("SiteID", _L),
        Column("EquipmentType", _S, width=50),
        Column("InstallDate", _D),
        Column("LastInspectionDate", _D, required=False),
        Column("NextDueDate", _D),
        Column("Status", _S, width=20),
    ),
)

INSPECTIONS = Table(
    "inspections",
    (
        Column("InspectionID", _L),
        Column("EquipmentID", _L),
        Column("TechnicianID", _L),
        Column("InspectionDate", _D),
        Column("Result", _S, width=30),
        Column("DeficienciesFound", _I),
        Column("Notes", _S, required=False, width=500),
        Column("LoggedAt", _TS, required=False),
    ),
)

INCIDENTS = Table(
    "incidents",
    (
        Column("IncidentID", _L),
        Column("SiteID", _L),
        Column("IncidentDate", _D),
        Column("IncidentType", _S, width=50),
        Column("Severity", _S, width=20),
        Column("RootCause", _S, required=False, width=300),
        Column("LoggedAt", _TS, required=False),
    ),
)

TRAINING_SESSIONS = Table(
    "training_sessions",
    (
        Column("SessionID", _L),
        Column("CustomerID", _L),
        Column("TrainingType", _S, width=50),
        Column("SessionDate", _D),
        Column("AttendeeCount", _I),
        Column("PassRate", T.DecimalType(4, 3)),
    ),
)

TABLES: dict[str, Table] = {
    t.name: t
    for t in (
        TECHNICIANS,
        CUSTOMERS,
        SITES,
        EQUIPMENT,
        INSPECTIONS,
        INCIDENTS,
        TRAINING_SESSIONS,
    )
}

# Column defaults applied when a feed omits the column entirely.
DEFAULTS: dict[str, dict[str, object]] = {"inspections": {"DeficienciesFound": 0}}


@dataclass(frozen=True)
class Relationship:
    child: str
    column: str  # referencing column; the parent key has the same name
    parent: str


# The six one-to-many edges of the snowflake. None is enforced in the data.
RELATIONSHIPS: tuple[Relationship, ...] = (
    Relationship("sites", "CustomerID", "customers"),
    Relationship("equipment", "SiteID", "sites"),
    Relationship("inspections", "EquipmentID", "equipment"),
    Relationship("inspections", "TechnicianID", "technicians"),
    Relationship("incidents", "SiteID", "sites"),
    Relationship("training_sessions", "CustomerID", "customers"),
)

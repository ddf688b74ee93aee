"""Explicit schemas for every table and file the library reads. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
FLOAT = FloatType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()

# The accident number, which is the join key of the four record tables, and its column name in raw accident rows.
KEY = "num_acc"
RAW_ACCIDENT_KEY = "accident_id"


def schema_of(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Fields of the four published record files after the accident number, in file order.
_ACCIDENT_FIELDS = dict(
    jour=INT,
    mois=INT,
    an=INT,
    hrmn=TEXT,
    lum=INT,
    dep=TEXT,
    com=TEXT,
    agg=INT,
    inter=INT,
    atm=INT,
    col=INT,
    adr=TEXT,
    lat=TEXT,
    lon=TEXT,
)
_ROAD_FIELDS = dict(
    catr=INT,
    voie=TEXT,
    v1=INT,
    v2=TEXT,
    circ=INT,
    nbv=INT,
    vosp=INT,
    prof=INT,
    pr=TEXT,
    pr1=TEXT,
    plan=INT,
    lartpc=INT,
    larrout=INT,
    surf=INT,
    infra=INT,
    situ=INT,
    vma=INT,
)
_VEHICLE_FIELDS = dict(
    id_vehicule=TEXT,
    num_veh=TEXT,
    senc=INT,
    catv=INT,
    obs=INT,
    obsm=INT,
    choc=INT,
    manv=INT,
    motor=INT,
    occutc=INT,
)
_PERSON_FIELDS = dict(
    id_usager=TEXT,
    id_vehicule=TEXT,
    num_veh=TEXT,
    place=INT,
    catu=INT,
    grav=INT,
    sexe=INT,
    an_nais=INT,
    trajet=INT,
    secu1=INT,
    secu2=INT,
    secu3=INT,
    locp=INT,
    actp=INT,
    etatp=INT,
)

# Fields of a stream row: one person with denormalized accident attributes.
_FEED_FIELDS = dict(
    num_acc=LONG, dep=TEXT, atm=INT, date_accident=DATE, heure=INT, grav=INT
)

RECORDS = {
    "accidents": schema_of(num_acc=LONG, **_ACCIDENT_FIELDS),
    "roads": schema_of(num_acc=LONG, **_ROAD_FIELDS),
    "vehicles": schema_of(num_acc=LONG, **_VEHICLE_FIELDS),
    "persons": schema_of(num_acc=LONG, **_PERSON_FIELDS),
}
KINDS = tuple(RECORDS)

SILVER = RECORDS | {
    "accidents": schema_of(
        num_acc=LONG,
        **(_ACCIDENT_FIELDS | dict(lat=FLOAT, lon=FLOAT)),
        heure=INT,
        date_accident=DATE
    ),
}

FEED_ROW = schema_of(**_FEED_FIELDS)

INPUT_TABLES = RECORDS | {
    "accidents": schema_of(accident_id=LONG, **_ACCIDENT_FIELDS),
    "delivery_lines": schema_of(
        delivery_id=LONG, kind=TEXT, line_no=LONG, line_text=TEXT
    ),
    "accident_revisions": schema_of(
        revision_id=LONG,
        issued_at=TIME,
        withdrawn=BOOLEAN,
        accident_id=LONG,
        **_ACCIDENT_FIELDS
    ),
    "person_feed": schema_of(report_id=LONG, received_at=TIME, **_FEED_FIELDS),
    "outcome_notices": schema_of(
        notice_id=LONG, report_id=LONG, received_at=TIME, grav=INT
    ),
    "departments": schema_of(
        dep=TEXT, dep_name=TEXT, region_code=TEXT, population=LONG
    ),
    "code_labels": schema_of(field_name=TEXT, code=INT, code_label=TEXT),
}

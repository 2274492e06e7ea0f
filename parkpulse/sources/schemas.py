"""Schema definitions and validation for the four fact and eight dimension tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

KEY = LongType()
DAY = DateType()
COUNT = IntegerType()
TEXT = StringType()
MONEY = DecimalType(18, 2)
INSTANT = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


FACTS = {
    "fact_membership": _build_schema(
        sk_ticket=KEY,
        sk_location=KEY,
        sk_product=KEY,
        sk_booking=KEY,
        sk_bookingcreatedbyemployee=KEY,
        sk_household=KEY,
        sk_jumpercustomer=KEY,
        sk_purchasingcustomer=KEY,
        sk_date_join=DAY,
        sk_date_last_checkin=DAY,
        sk_date_upgrade=DAY,
        sk_date_last_refund=DAY,
        sk_date_cancel=DAY,
        sk_date_termination=DAY,
        sk_date_recurr_last_pay=DAY,
        sk_date_recurr_next_pay=DAY,
        bookingitemid=KEY,
        conv_type=TEXT,
        status_last=TEXT,
        status_pos=TEXT,
        cancel_reason=TEXT,
        customer_jumper=TEXT,
        customer_purchase=TEXT,
        status_proj=TEXT,
        status_active=COUNT,
        checkin_count=COUNT,
        pay_initial=MONEY,
        recurr_avg_dues=MONEY,
        recurr_pay_count=COUNT,
        refund_count=COUNT,
        cancel_days=COUNT,
        loaded_at=INSTANT,
    ),
    "fact_revenue": _build_schema(
        transactionlineid=KEY,
        sk_location=KEY,
        sk_date_record=DAY,
        sk_booking=KEY,
        sk_product=KEY,
        sk_transactionpaymentlabel=KEY,
        potentials=COUNT,
        ticketquantity=COUNT,
        membership_revenue=MONEY,
        loaded_at=INSTANT,
    ),
    "fact_pass_event": _build_schema(
        sk_ticket=KEY, sk_location=KEY, sk_date=DAY, sk_eventtype=KEY, loaded_at=INSTANT
    ),
    "fact_survey_response": _build_schema(
        sk_survey=KEY,
        sk_surveyqa=KEY,
        sk_location=KEY,
        sk_date_survey=DAY,
        responsenumeric=TEXT,
        responsetext=TEXT,
        loaded_at=INSTANT,
    ),
}

# The first column of each dimension is its primary key.
DIMENSIONS = {
    "dim_location": _build_schema(
        sk_location=KEY,
        sk_location_active=KEY,
        country=TEXT,
        locationname=TEXT,
        region=TEXT,
        district=TEXT,
    ),
    "dim_product": _build_schema(
        sk_product=KEY, productname=TEXT, parentproductname=TEXT, holygrailgroup=TEXT
    ),
    "dim_pass_event": _build_schema(sk_eventtype=KEY, eventtype=TEXT),
    "dim_payment_label": _build_schema(
        sk_transactionpaymentlabel=KEY, transactionlocation=TEXT
    ),
    "dim_survey_qa": _build_schema(
        sk_surveyqa=KEY, questionprompt=TEXT, numericcode=TEXT
    ),
    "dim_booking": _build_schema(sk_booking=KEY, bookinglocationstandardized=TEXT),
    "dim_customer": _build_schema(
        sk_customer=KEY, birthdate=DAY, dwiscurrentflag=COUNT
    ),
    "dim_survey": _build_schema(sk_survey=KEY, membershipflag=TEXT),
}

SCHEMAS = FACTS | DIMENSIONS

# Not required by the month-end report. A job that references a missing one fails at planning time.
OPTIONAL_COLUMNS = frozenset(
    {
        "loaded_at",
        "transactionlineid",
        "responsetext",
        "locationname",
        "region",
        "district",
    }
)


class SchemaError(ValueError):
    """Raised when a warehouse table is missing a required column or has a mismatched type."""


def _safe_cast_sql(field: StructField, source_type: DataType) -> str | None:
    """Return SQL that casts ``source_type`` to the type of ``field``, or None if unsafe."""
    if source_type == field.dataType:
        return field.name
    if (source_type, field.dataType) == (COUNT, KEY):
        return f"CAST({field.name} AS BIGINT) AS {field.name}"
    if (source_type, field.dataType) == (TimestampNTZType(), INSTANT):
        micros = f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {field.name})"
        return f"timestamp_micros({micros}) AS {field.name}"
    return None


def conform_to_schema(table: str, df: DataFrame) -> DataFrame:
    """Select the declared columns of ``df``, or raise :class:`SchemaError` listing all mismatches.

    Two lossless type differences are accepted and cast: 32-bit keys and timezone-naive UTC
    timestamps.
    """
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    select_exprs, errors = [], []
    for field in SCHEMAS[table]:
        source_type = source_types.get(field.name)
        if source_type is None:
            if field.name not in OPTIONAL_COLUMNS:
                errors.append(f"{field.name} is missing")
        elif expr := _safe_cast_sql(field, source_type):
            select_exprs.append(expr)
        else:
            expected = field.dataType.simpleString()
            errors.append(
                f"{field.name} is {source_type.simpleString()}, not {expected}"
            )
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df.selectExpr(*select_exprs)

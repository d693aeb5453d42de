"""Input schemas. Codes are always strings to preserve leading zeros."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE, TIMESTAMP = DateType(), TimestampNTZType()


def schema(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


CUSTOMS_LINES = schema(
    reporter=TEXT,
    month_id=INT,
    trade_flow_name=TEXT,
    country_id=TEXT,
    country_name=TEXT,
    product_id=TEXT,
    trade_value=DOUBLE,
    region_code=TEXT,
    landed_at=TIMESTAMP,
)

EXTRACT_ROWS = schema(
    reporter=TEXT,
    type_code=TEXT,
    freq_code=TEXT,
    ref_period_id=INT,
    ref_year=INT,
    period_id=INT,
    flow_desc=TEXT,
    partner_iso=TEXT,
    partner_desc=TEXT,
    cmd_code=TEXT,
    cmd_desc=TEXT,
    qty=DOUBLE,
    primary_value=DOUBLE,
    landed_at=TIMESTAMP,
)

EXTRACT_LINES = schema(
    file_name=TEXT, line_no=BIGINT, raw_line=BinaryType(), landed_at=TIMESTAMP
)

PREPARED_TRADE = schema(
    feed=TEXT,
    reporter=TEXT,
    month_id=INT,
    trade_flow_name=TEXT,
    country_id=TEXT,
    country_name=TEXT,
    product_id_hs4=TEXT,
    trade_value=DOUBLE,
    quantity=DOUBLE,
    nb_product=BIGINT,
    product_name_hs4=TEXT,
)

# Core panel columns; any number of exogenous columns may follow.
TRADE_PANEL = schema(
    row_no=BIGINT,
    reporter=TEXT,
    product_id_hs4=TEXT,
    country_id=TEXT,
    trade_flow_name=TEXT,
    month_id=INT,
    trade_value=DOUBLE,
)

FORECASTS = schema(
    reporter=TEXT,
    product_id_hs4=TEXT,
    country_id=TEXT,
    trade_flow_name=TEXT,
    y_pred=DOUBLE,
)

SUBMISSION_ROWS = schema(
    row_no=BIGINT,
    entry_name=TEXT,
    country1=TEXT,
    country2=TEXT,
    product_code=TEXT,
    trade_flow=TEXT,
    value_text=TEXT,
)

PUBLISHED_ACTUALS = schema(
    row_no=BIGINT,
    country1=TEXT,
    country2=TEXT,
    product_code=TEXT,
    trade_flow=TEXT,
    trade_value=DOUBLE,
    landed_at=TIMESTAMP,
)

HS4_NAMES = schema(row_no=BIGINT, product_id_hs4=TEXT, product_name_hs4=TEXT)

FX_PAYLOADS = schema(
    request_date=DATE,
    base_currency=TEXT,
    http_status=INT,
    payload=TEXT,
    landed_at=TIMESTAMP,
)

COMMODITY_CATALOG = schema(
    series_code=TEXT, series_name=TEXT, column_key=TEXT, group_name=TEXT
)

COMMODITY_OBS = schema(row_no=BIGINT, series_code=TEXT, obs_date=DATE, price=DOUBLE)

INDICATORS_LONG = schema(
    row_no=BIGINT,
    iso3=TEXT,
    period_id=INT,
    indicator_name=TEXT,
    price_type=TEXT,
    s_adjustment=TEXT,
    obs_value=DOUBLE,
)

# Identifier columns of the wide exchange-rate index table; one column per month follows.
REER_WIDE = schema(row_no=BIGINT, country_id=TEXT, indicator_name=TEXT)

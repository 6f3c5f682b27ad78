"""The declared schemas of the twelve source tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
# Spark's result type for the sum of a MONEY column.
MONEY_TOTAL = DecimalType(28, 2)
TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()

# Trailing daily averages over 7 and 28 days, and the same measures for the previous window.
RATES = ("t7d", "t28d", "t7d_prev", "t28d_prev")

# Products with daily usage columns, and the subset that also has 28-day sums.
PRODUCTS = ("database", "gateway", "warehouse")
ACTIVATION_PRODUCTS = ("database", "gateway")
PRODUCT_MEASURES = tuple(
    f"{product}_{measure}"
    for product in PRODUCTS
    for measure in ("ytd", *RATES, "t28d_sum", "t28d_sum_prev")
    if product in ACTIVATION_PRODUCTS or "_sum" not in measure
)

FEATURES = ("assistant", "dashboard")
FEATURE_USERS = ("users_t7d", "users_t28d")
FEATURE_SPEND = (
    "spend_t1d",
    "spend_t7d",
    "spend_t28d",
    "spend_t7d_lag28",
    "spend_t28d_lag28",
)


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_SCOPE_COLUMNS = dict.fromkeys(
    ("business_unit", "region_1", "region_2", "region_3"), TEXT
)

SCHEMAS = {
    "sellers": _build_schema(
        user_id=LONG,
        email=TEXT,
        name=TEXT,
        staff_kind=TEXT,
        level=INT,
        is_account_exec=FLAG,
        is_active=FLAG,
        is_valid_sales_user=FLAG,
        manager_id=LONG,
        **{
            f"lead_{rank}_{field}": TEXT
            for field in ("name", "email")
            for rank in (1, 2, 3)
        },
        chain=TEXT,
        **_SCOPE_COLUMNS,
        snapshot_date=DATE,
    ),
    "accounts": _build_schema(
        account_id=LONG,
        account_name=TEXT,
        parent_account=TEXT,
        owner_id=LONG,
        owner_name=TEXT,
        architect=TEXT,
        architect_chain=TEXT,
        size_band=TEXT,
        annualized_usage=MONEY,
        is_interim=FLAG,
        territory=_build_schema(name=TEXT, **_SCOPE_COLUMNS),
        chain=TEXT,
        **_SCOPE_COLUMNS,
        snapshot_date=DATE,
    ),
    "deals": _build_schema(
        deal_id=LONG,
        deal_name=TEXT,
        account_id=LONG,
        account_name=TEXT,
        parent_account=TEXT,
        owner_id=LONG,
        owner_name=TEXT,
        architect=TEXT,
        monthly_amount=MONEY,
        monthly_weighted=MONEY,
        quarterly_amount=MONEY,
        quarterly_weighted=MONEY,
        onboarding_date=DATE,
        live_date=DATE,
        confirming_date=DATE,
        actual_live_date=DATE,
        live_quarter=TEXT,
        live_fiscal_year=INT,
        stage=INT,
        stage_name=TEXT,
        health=TEXT,
        eval_path=TEXT,
        is_incremental=FLAG,
        is_migration=FLAG,
        has_services_project=FLAG,
        days_in_stage=INT,
        days_validating=INT,
        days_scoping=INT,
        days_evaluating=INT,
        days_confirming=INT,
        days_onboarding=INT,
        days_live=INT,
        days_evaluating_all_time=INT,
        days_live_all_time=INT,
        blocker_count=INT,
        specialist=TEXT,
        partner=TEXT,
        size_band=TEXT,
        cloud=TEXT,
        migration_source=TEXT,
        product=TEXT,
        description=TEXT,
        notes=TEXT,
        documents=ArrayType(_build_schema(type=TEXT, link=TEXT)),
        chain=TEXT,
        **_SCOPE_COLUMNS,
    ),
    "deal_changes": _build_schema(
        deal_id=LONG,
        period=TEXT,
        change_type=TEXT,
        stage_prior=INT,
        stage_latest=INT,
        live_date_prior=DATE,
        live_date_latest=DATE,
        amount_prior=MONEY,
        amount_latest=MONEY,
        live_quarter=TEXT,
    ),
    "blockers": _build_schema(
        blocker_id=LONG,
        blocker_name=TEXT,
        deal_id=LONG,
        deal_name=TEXT,
        account_name=TEXT,
        owner_name=TEXT,
        category=TEXT,
        blocker_type=TEXT,
        comment=TEXT,
        issue_id=TEXT,
        issue_title=TEXT,
        ideas=ArrayType(
            _build_schema(reference=TEXT, name=TEXT, status=TEXT, link=TEXT)
        ),
        chain=TEXT,
        **_SCOPE_COLUMNS,
        snapshot_date=DATE,
    ),
    "approvals": _build_schema(
        request_id=LONG,
        deal_id=LONG,
        request_name=TEXT,
        request_type=TEXT,
        owner_name=TEXT,
        status=TEXT,
        **_SCOPE_COLUMNS,
    ),
    "quotas": _build_schema(
        grain=TEXT,
        user_id=LONG,
        email=TEXT,
        name=TEXT,
        account_id=LONG,
        target_type=TEXT,
        fiscal_year=INT,
        fiscal_quarter=INT,
        quarter_label=TEXT,
        target=MONEY,
        **_SCOPE_COLUMNS,
        snapshot_date=DATE,
    ),
    "submissions": _build_schema(
        grain=TEXT,
        user_id=LONG,
        email=TEXT,
        account_id=LONG,
        month_start=DATE,
        quarter_end=DATE,
        own_call=MONEY,
        call_with_actuals=MONEY,
        directs=MONEY,
        weighted=MONEY,
        model=MONEY,
        organic_baseline=MONEY,
        model_out_of_plan=MONEY,
        plan_adjustment=MONEY,
        open_in_plan=MONEY,
        **_SCOPE_COLUMNS,
        snapshot_date=DATE,
    ),
    "model_forecasts": _build_schema(
        account_id=LONG,
        date_grain=TEXT,
        quarter_end=DATE,
        month_end=DATE,
        forecast=MONEY,
        chain=TEXT,
        **_SCOPE_COLUMNS,
        snapshot_date=DATE,
    ),
    "usage_daily": _build_schema(
        account_id=LONG,
        parent_account=TEXT,
        usage_date=DATE,
        fiscal_year=INT,
        quarter_label=TEXT,
        amount=MONEY,
        t7d=MONEY,
        t28d=MONEY,
        **dict.fromkeys(PRODUCT_MEASURES, MONEY),
        chain=TEXT,
        **_SCOPE_COLUMNS,
        loaded_at=TimestampNTZType(),
    ),
    "usage_quarterly": _build_schema(
        account_id=LONG,
        account_name=TEXT,
        parent_account=TEXT,
        owner_id=LONG,
        quarter_start=DATE,
        actuals=MONEY,
        **dict.fromkeys(RATES, MONEY),
        planned_usage=MONEY,
        database_amount=MONEY,
        gateway_amount=MONEY,
        warehouse_amount=MONEY,
        catalog_amount=MONEY,
        product_deals=ArrayType(
            _build_schema(product=TEXT, weighted=MONEY, deal_count=LONG)
        ),
        chain=TEXT,
        **_SCOPE_COLUMNS,
    ),
    "feature_daily": _build_schema(
        account_name=TEXT,
        usage_date=DATE,
        **{
            f"{feature}_{measure}": LONG if measure in FEATURE_USERS else MONEY
            for feature in FEATURES
            for measure in (*FEATURE_USERS, *FEATURE_SPEND)
        },
    ),
}

# Required columns for each table, without which a row can't be identified.
NON_NULL_COLUMNS = {
    "sellers": ("user_id", "snapshot_date", "staff_kind"),
    "accounts": ("account_id", "snapshot_date"),
    "deals": ("deal_id",),
    "deal_changes": ("deal_id", "period"),
    "blockers": ("blocker_id", "snapshot_date"),
    "approvals": ("request_id",),
    "quotas": ("grain",),
    "submissions": ("grain", "snapshot_date"),
    "model_forecasts": ("account_id", "snapshot_date"),
    "usage_daily": ("account_id", "usage_date", "loaded_at"),
    "usage_quarterly": ("account_id", "quarter_start"),
    "feature_daily": ("usage_date",),
}


def check_schema(
    table: str, actual_schema: StructType, file_uri: str | None = None
) -> None:
    """Raise :class:`SchemaError` listing all declared columns that are missing or mistyped.

    Extra columns, column order and nullability are ignored, and names are case-insensitive.
    """
    actual_types = {
        field.name.lower(): field.dataType.simpleString().lower()
        for field in actual_schema
    }
    errors = []
    for field in SCHEMAS[table]:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        location = f" in {file_uri}" if file_uri else ""
        raise SchemaError(f"source table {table}: {'; '.join(errors)}{location}")

"""Explicit schemas for all inputs, which avoid an extra Spark pass for schema inference."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from tablewright.functions.columns import quoted


@dataclass(frozen=True)
class TableSchema:
    """The name and typed columns of an input table."""

    name: str
    columns: Mapping[str, str]
    aliases: Mapping[str, str] = field(default_factory=dict)
    """Mapping from alternative source headers to declared column names."""
    multiline: bool = True
    """Whether CSV values may contain line breaks. If not, large files are split across tasks."""

    @property
    def ddl(self) -> str:
        """The columns as a Spark DDL schema string."""
        return ", ".join(
            f"{quoted(name)} {dtype}" for name, dtype in self.columns.items()
        )

    def only(self, *names: str) -> "TableSchema":
        """Return a copy of the schema with only the given columns."""
        return replace(self, columns={name: self.columns[name] for name in names})

    def with_columns(self, **columns: str) -> "TableSchema":
        """Return a copy of the schema with columns added or their types overridden."""
        return replace(self, columns={**self.columns, **columns})

    def as_text(self) -> "TableSchema":
        """Return a copy of the schema with every column typed as string."""
        return self.with_columns(**dict.fromkeys(self.columns, "string"))


SERVER_LOGS = TableSchema(
    "server_logs",
    {
        "request_ts": "timestamp_ntz",
        "endpoint": "string",
        "http_method": "string",
        "status_code": "bigint",
        "response_time_ms": "bigint",
        "user_id": "string",
        "ip_address": "string",
    },
    aliases={"timestamp": "request_ts", "method": "http_method"},
    multiline=False,
)

SHOP_ORDERS = TableSchema(
    "shop_orders",
    {
        "order_id": "bigint",
        "customer_id": "string",
        "customer_name": "string",
        "product": "string",
        "category": "string",
        "quantity": "bigint",
        "unit_price": "double",
        "order_date": "string",
        "country": "string",
        "sales_amount": "bigint",
    },
    aliases={"sales": "sales_amount"},
)

USER_PROFILES = TableSchema(
    "user_profiles", {"user_id": "string", "email": "string", "age": "double"}
)

USER_HEALTH = TableSchema(
    "user_health",
    {
        "user_id": "string",
        "log_date": "string",
        "average_heart_rate": "double",
        "average_glucose": "double",
        "sleep_hours": "string",
        "activity_level": "bigint",
    },
    aliases={"date": "log_date"},
)

SUPPLEMENT_USAGE = TableSchema(
    "supplement_usage",
    {
        "user_id": "string",
        "log_date": "string",
        "supplement_name": "string",
        "dosage": "double",
        "dosage_unit": "string",
        "is_placebo": "boolean",
        "experiment_id": "bigint",
    },
    aliases={"date": "log_date"},
)

AUDIOBOOKS = TableSchema(
    "audiobooks",
    {
        "row_id": "bigint",
        "title": "string",
        "author": "string",
        "narrator": "string",
        "duration": "string",
        "releasedate": "string",
        "book_language": "string",
        "stars": "string",
        "price": "string",
    },
    aliases={"name": "title", "time": "duration", "language": "book_language"},
)

SELLER_LISTINGS = replace(
    AUDIOBOOKS.only("row_id", "title", "author", "narrator", "duration", "price"),
    name="seller_listings",
)

GROCERY_SALES = TableSchema(
    "grocery_sales",
    {
        "row_index": "bigint",
        "store_id": "bigint",
        "week_date": "string",
        "weekly_sales": "double",
    },
    aliases={"index": "row_index", "date": "week_date"},
    multiline=False,
)

STORE_EXTRAS = TableSchema(
    "store_extras",
    {
        "row_index": "bigint",
        "is_holiday": "bigint",
        "temperature": "double",
        "fuel_price": "double",
        "markdown1": "double",
        "markdown2": "double",
        "markdown3": "double",
        "markdown4": "double",
        "cpi": "double",
        "unemployment": "double",
        "dept": "bigint",
        "store_size": "bigint",
        "store_type": "string",
    },
    aliases={
        "index": "row_index",
        "isholiday": "is_holiday",
        "size": "store_size",
        "type": "store_type",
    },
    multiline=False,
)

BANK_MARKETING = TableSchema(
    "bank_marketing",
    {
        "row_id": "bigint",
        "client_id": "bigint",
        "age": "bigint",
        "job": "string",
        "marital": "string",
        "education": "string",
        "credit_default": "string",
        "mortgage": "string",
        "contact_month": "string",
        "contact_day": "bigint",
        "contact_duration": "bigint",
        "number_contacts": "bigint",
        "previous_campaign_contacts": "bigint",
        "previous_outcome": "string",
        "cons_price_idx": "double",
        "euribor_three_months": "double",
        "campaign_outcome": "string",
    },
    aliases={"month": "contact_month", "day": "contact_day"},
)

EMPLOYEES = TableSchema(
    "employees",
    {
        "employee_id": "bigint",
        "employee_name": "string",
        "department_id": "bigint",
        "manager_id": "bigint",
        "hire_date": "date",
    },
)

SALARIES = TableSchema(
    "salaries",
    {"employee_id": "bigint", "salary": "bigint", "effective_date": "date"},
    multiline=False,
)

DEPARTMENTS = TableSchema(
    "departments",
    {"department_id": "bigint", "department_name": "string"},
    aliases={"n_nationkey": "department_id", "n_name": "department_name"},
)

EXPERIMENTS = TableSchema(
    "experiments",
    {"experiment_id": "bigint", "experiment_name": "string"},
    aliases={
        "name": "experiment_name",
        "r_regionkey": "experiment_id",
        "r_name": "experiment_name",
    },
)

# In a data directory, departments and experiments are stored in these two shared lookup tables.
NATION = TableSchema("nation", {"n_nationkey": "bigint", "n_name": "string"})
REGION = TableSchema("region", {"r_regionkey": "bigint", "r_name": "string"})

LANDED_RECORDS = TableSchema(
    "landed_records",
    {
        "record_id": "bigint",
        "feed": "string",
        "file_name": "string",
        "landed_at": "timestamp_ntz",
        "body": "string",
    },
)

# Schemas of the two CSV feeds. Column order must match the field order of the landed records.
ELECTRICITY_SALES = TableSchema(
    "electricity_sales",
    {
        "period": "string",
        "stateid": "string",
        "stateDescription": "string",
        "sectorid": "string",
        "sectorName": "string",
        "price": "double",
        "price-units": "string",
    },
)

SMARTPHONES = TableSchema(
    "smartphones",
    {
        "brand_name": "string",
        "model": "string",
        "price": "double",
        "avg_rating": "double",
        "processor_speed": "double",
        "battery_capacity": "double",
        "ram_capacity": "double",
        "screen_size": "double",
        "os": "string",
    },
)

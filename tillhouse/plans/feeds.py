"""Feed schemas and validation rules. Jobs use these definitions and never branch on a feed's name."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from tillhouse.operators.rules import Rule

# Currencies quoted by the exchange rate feed.
CURRENCIES = ("AED", "EUR", "GBP", "INR", "JPY")
PRICE_TYPE = "decimal(10,2)"


@dataclass(frozen=True)
class Field:
    """Definition of a silver column.

    The value comes from the raw column `source`, which defaults to `name`, or from the SQL expression `parse` over
    the flattened raw columns. A `data_type` of None keeps the source type. `date_patterns` lists additional accepted
    date formats.
    """

    name: str
    data_type: str | None = "string"
    source: str | None = None
    parse: str | None = None
    date_patterns: tuple[str, ...] = ()

    @property
    def delivered_name(self) -> str:
        return self.source or self.name


@dataclass(frozen=True)
class Feed:
    """Specification for transforming raw records into silver rows.

    Without `fields`, every raw column is flattened and kept. Records are deduplicated on `keys`, keeping the latest
    by `newest_by`, if set, and breaking ties by earliest arrival. `json_objects` maps each column that holds a JSON
    object as a string to the keys to extract from it.
    """

    name: str
    fields: tuple[Field, ...] = ()
    keys: tuple[str, ...] = ()
    newest_by: str | None = None
    required: tuple[str, ...] = ()
    rules: tuple[Rule, ...] = ()
    json_objects: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def delivered_columns(self) -> list[str]:
        """The top-level columns expected in the raw data."""
        parents = {
            f"{parent}_{key}": parent
            for parent, keys in self.json_objects.items()
            for key in keys
        }
        names = (column.delivered_name for column in self.fields)
        return list(dict.fromkeys(parents.get(name, name) for name in names))

    @property
    def has_own_date_patterns(self) -> bool:
        """Whether the feed may define custom date formats. The retail feeds share one fixed format."""
        return self.name not in RETAIL_FEEDS

    def with_rules(self, *rules: Rule) -> "Feed":
        return replace(self, rules=rules)


ORDERS = Feed(
    "orders",
    fields=(
        Field("order_id", "bigint"),
        Field("customer_id", "int"),
        Field("product_id", "int"),
        Field("order_date", "date"),
        Field("quantity", "int"),
        Field("unit_price", PRICE_TYPE),
        Field("store_code"),
    ),
    keys=("order_id",),
    required=("order_id", "customer_id", "product_id", "order_date"),
    rules=(
        Rule("quantity", "greater_than", "0"),
        Rule("unit_price", "greater_than", "0"),
    ),
)

PRODUCTS = Feed(
    "products",
    fields=(
        Field("product_id", "int"),
        Field("product_name"),
        Field("category"),
        Field("sub_category"),
        Field("brand"),
        Field("cost_price", PRICE_TYPE),
    ),
    keys=("product_id",),
    required=("category", "sub_category", "brand"),
    rules=(Rule("cost_price", "greater_than", "0"),),
)

CUSTOMERS = Feed(
    "customers",
    fields=(
        Field("customer_id", "int"),
        Field("first_name"),
        Field("last_name"),
        Field("email"),
        Field("phone"),
        Field("city"),
        Field("state"),
        Field("last_updated", "timestamp"),
    ),
    keys=("customer_id",),
    newest_by="last_updated",
    required=("city", "state"),
    rules=(Rule("email", "not_null", "Y"),),
)

EXCHANGE_RATES = Feed(
    "exchange_rates",
    fields=(
        Field("base_currency", None, source="base"),
        Field("rate_date", None, source="date"),
        *(
            Field(f"rates_{code.lower()}", None, source=f"rates_{code}")
            for code in CURRENCIES
        ),
    ),
    keys=("base_currency", "rate_date"),
    json_objects={"rates": CURRENCIES},
)

RETAIL_FEEDS = {
    feed.name: feed for feed in (ORDERS, PRODUCTS, CUSTOMERS, EXCHANGE_RATES)
}
# The three feeds that the fact table is built from.
SALES_FEEDS = (ORDERS, PRODUCTS, CUSTOMERS)

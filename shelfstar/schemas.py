"""Entity specifications: keys, business columns and their Spark types.

The three retail entities are presets.  Every operator takes its keys and
column lists from an :class:`Entity`, so another entity is another preset.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

# What landing adds to the columns of a CSV file.
LANDING_LINEAGE = ("object_id", "record_no", "source_uri", "loaded_at")


@dataclass(frozen=True)
class Entity:
    name: str
    keys: tuple[str, ...]
    columns: tuple[tuple[str, str], ...]
    staging_table: str
    target_table: str
    added: tuple[str, ...] = ()  # columns adopted later, which decide last between staged rows of a key

    def with_column(self, name: str, type_name: str) -> Entity:
        """The same entity with one more column."""
        return replace(self, columns=(*self.columns, (name, type_name)), added=(*self.added, name))

    @property
    def business_columns(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def attribute_columns(self) -> list[str]:
        return [c for c, _ in self.columns if c not in self.keys]

    @property
    def staged_columns(self) -> list[str]:
        return self.business_columns + ["source_system", "source_loaded_at"]

    def type_of(self, column: str) -> str:
        return dict(self.columns)[column]

    def business_ddl(self) -> str:
        return ", ".join(f"{c} {t}" for c, t in self.columns)


def entity_of_table(name: str, keys: tuple[str, ...], landing: DataFrame) -> Entity:
    """An entity with the columns and types of its landing table, loaded into ``dim_<name>``."""
    columns = tuple((c, t) for c, t in landing.dtypes if c not in LANDING_LINEAGE)
    return Entity(name, keys, columns, staging_table=f"stg_{name}", target_table=f"dim_{name}")


MONEY = "decimal(18,2)"

PRODUCTS = Entity(
    name="products",
    keys=("product_id",),
    columns=(
        ("product_id", "bigint"),
        ("product_name", "string"),
        ("category", "string"),
        ("brand", "string"),
        ("price", MONEY),
        ("stock_quantity", "int"),
        ("sku", "string"),
    ),
    staging_table="stg_products",
    target_table="dim_products",
)

USERS = Entity(
    name="users",
    keys=("user_id",),
    columns=(
        ("user_id", "bigint"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("email", "string"),
        ("phone", "string"),
        ("age", "int"),
        ("gender", "string"),
        ("city", "string"),
        ("state", "string"),
        ("postal_code", "string"),
        ("country", "string"),
    ),
    staging_table="stg_users",
    target_table="dim_users",
)

SALES = Entity(
    name="sales",
    keys=("sale_id", "product_id"),
    columns=(
        ("sale_id", "bigint"),
        ("sale_date", "date"),
        ("store_id", "bigint"),
        ("product_id", "bigint"),
        ("customer_id", "bigint"),
        ("quantity", "int"),
        ("unit_price", MONEY),
        ("total_amount", MONEY),
    ),
    staging_table="stg_sales",
    target_table="fact_sales",
)

ENTITIES = {e.name: e for e in (PRODUCTS, USERS, SALES)}

DIMENSION_COLUMNS = {
    "products": PRODUCTS.business_columns + ["source_system", "updated_at"],
    "users": USERS.business_columns + ["source_system", "updated_at"],
}
FACT_COLUMNS = SALES.business_columns + ["source_system"]

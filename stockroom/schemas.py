"""Declared schemas of the landed point-of-sale records and the entity table.

Every landed table starts with the record ``id`` and four landing columns
(``run_id``, ``page``, ``pos``, ``fetched_at``); the rest is the record's
document, with every leaf kept as the text the API sent.  Landed data is
always read with these schemas, never inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

LANDING_COLUMNS = ("id", "run_id", "page", "pos", "fetched_at")
ARRIVAL_ORDER = ("run_id", "page", "pos")

_LANDING_DDL = "id STRING, run_id BIGINT, page INT, pos INT, fetched_at TIMESTAMP"

_CUSTOMER_STRUCT = (
    "STRUCT<id: STRING, customer_code: STRING, first_name: STRING, last_name: STRING, "
    "company_name: STRING, phone: STRING, mobile: STRING, fax: STRING, email: STRING, "
    "physical_address1: STRING, physical_address2: STRING, physical_suburb: STRING, "
    "physical_city: STRING, physical_postcode: STRING, physical_state: STRING, "
    "physical_country_id: STRING, postal_address1: STRING, postal_address2: STRING, "
    "postal_suburb: STRING, postal_city: STRING, postal_postcode: STRING, postal_state: STRING, "
    "postal_country_id: STRING, enable_loyalty: STRING, loyalty_balance: STRING, "
    "updated_at: STRING, deleted_at: STRING, balance: STRING, year_to_date: STRING, "
    "date_of_birth: STRING, sex: STRING, "
    "contact: STRUCT<company_name: STRING, phone: STRING, email: STRING>>"
)

_SALE_DOC = (
    "register_id STRING, market_id STRING, customer_id STRING, customer_name STRING, "
    "sale_date STRING, created_at STRING, updated_at STRING, total_price STRING, "
    "total_cost STRING, total_tax STRING, tax_name STRING, note STRING, status STRING, "
    "short_code STRING, invoice_number STRING, return_for STRING, "
    "totals STRUCT<total_price: STRING, total_tax: STRING, total_payment: STRING, "
    "total_to_pay: STRING>, "
    f"customer {_CUSTOMER_STRUCT}, "
    "register_sale_payments ARRAY<STRUCT<id: STRING, payment_type_id: STRING, name: STRING, "
    "label: STRING, amount: STRING, payment_date: STRING>>, "
    "register_sale_products ARRAY<STRUCT<id: STRING, product_id: STRING, register_id: STRING, "
    "sequence: STRING, quantity: STRING, price: STRING, cost: STRING, price_set: STRING, "
    "discount: STRING, loyalty_value: STRING, tax: STRING, tax_id: STRING, tax_name: STRING, "
    "tax_rate: STRING, tax_total: STRING, price_total: STRING, "
    "display_retail_price_tax_inclusive: STRING, status: STRING>>"
)

_PRODUCT_DOC = (
    "source_id STRING, handle STRING, name STRING, date STRING, type STRING, sku STRING, "
    "active STRING, supplier_name STRING, supplier_code STRING, brand_name STRING, tags STRING, "
    "variant_option_one_name STRING, variant_option_one_value STRING, price STRING, tax STRING, "
    "tax_rate STRING, inventory ARRAY<STRUCT<outlet_id: STRING, outlet_name: STRING, "
    "count: STRING, reorder_point: STRING, restock_level: STRING>>"
)

_MOVEMENT_DOC = (
    "name STRING, type STRING, outlet_id STRING, source_outlet_id STRING, supplier_id STRING, "
    "consignment_date STRING, due_at STRING, created_at STRING, received_at STRING, "
    "status STRING, products ARRAY<STRUCT<product_id: STRING, name: STRING, count: STRING, "
    "received: STRING, cost: STRING>>"
)

_CUSTOMER_DOC = (
    "customer_code STRING, customer_group_id STRING, first_name STRING, last_name STRING, "
    "company_name STRING, email STRING, phone STRING, mobile STRING, physical_address1 STRING, "
    "physical_city STRING, physical_postcode STRING, physical_state STRING, "
    "enable_loyalty STRING, balance STRING, date_of_birth STRING, sex STRING, note STRING, "
    "created_at STRING, updated_at STRING, deleted_at STRING"
)

_CONSIGNMENT_DOC = (
    "name STRING, type STRING, status STRING, outlet_id STRING, source_outlet_id STRING, "
    "supplier_id STRING, reference STRING, consignment_date STRING, due_at STRING, "
    "received_at STRING"
)

_OUTLET_DOC = (
    "name STRING, time_zone STRING, physical_address1 STRING, physical_address2 STRING, "
    "physical_suburb STRING, physical_city STRING, physical_postcode STRING, "
    "physical_state STRING, physical_country_id STRING, email STRING"
)

_REGISTER_DOC = (
    "name STRING, outlet_id STRING, invoice_prefix STRING, invoice_suffix STRING, "
    "register_close_time STRING"
)

_SUPPLIER_DOC = (
    "name STRING, description STRING, company_name STRING, source STRING, "
    "contact STRUCT<first_name: STRING, email: STRING>"
)


@dataclass(frozen=True)
class Entity:
    """One landed entity: where it lands, how its pages wrap it, how it loads.

    ``load_mode`` is one of
    ``upsert``         every run applied in order, last arrival replaces the record;
    ``replace_first``  latest run only, first arrival of a repeated id kept;
    ``replace_last``   latest run only, table emptied then upserted (last arrival kept);
    ``snapshot``       ``replace_first`` plus the run's fetch time on every row.
    """

    table: str
    envelope_key: str
    load_mode: str
    page_cap: int
    document_ddl: str

    @property
    def directory(self) -> str:
        """The extractor's name for the entity's folder and files."""
        return "supplier" if self.envelope_key == "suppliers" else self.envelope_key

    @property
    def ddl(self) -> str:
        return f"{_LANDING_DDL}, {self.document_ddl}"

    @property
    def document_columns(self) -> list[str]:
        from pyspark.sql.types import _parse_datatype_string

        return [f.name for f in _parse_datatype_string(self.document_ddl).fields]


# Envelope keys and page caps of the extractor, per landed table.
SALES = Entity("raw_register_sales", "register_sales", "upsert", 50, _SALE_DOC)
OUTLETS = Entity("raw_outlets", "outlets", "upsert", 1, _OUTLET_DOC)
REGISTERS = Entity("raw_registers", "registers", "upsert", 1, _REGISTER_DOC)
SUPPLIERS = Entity("raw_suppliers", "suppliers", "replace_last", 5, _SUPPLIER_DOC)
PRODUCTS = Entity("raw_products", "products", "snapshot", 25, _PRODUCT_DOC)
STOCK_MOVEMENTS = Entity(
    "raw_stock_movements", "stock_movements", "replace_first", 90, _MOVEMENT_DOC
)
CUSTOMERS = Entity("raw_customers", "customers", "replace_first", 420, _CUSTOMER_DOC)
CONSIGNMENTS = Entity(
    "raw_consignments", "consignment", "replace_first", 420, _CONSIGNMENT_DOC
)

ENTITIES: dict[str, Entity] = {
    e.table: e
    for e in (
        SALES,
        PRODUCTS,
        STOCK_MOVEMENTS,
        SUPPLIERS,
        OUTLETS,
        REGISTERS,
        CUSTOMERS,
        CONSIGNMENTS,
    )
}

MAX_ID_LENGTH = 100

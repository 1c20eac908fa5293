"""Business rules of the sales pipeline, passed to the builders as parameters."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Constants the warehouse and the ledger apply to sales.

    ``online_register``/``web_register``: online sales rung up at the first
    register are booked to the web register.  ``bulk_product`` is sold in
    ``bulk_divisor``-ths of a stock unit.  ``online_suffix`` marks a web
    payment label (case-sensitive).  ``walk_in_customer`` is the shared
    anonymous customer that customer analytics leave out.
    """

    online_register: str = "e5fc99d9-13da-2fff-8000-9a944655ff13"
    web_register: str = "80de8597-c6ea-2fff-8000-71e52358c1e2"
    bulk_product: str = "c457b643-97a2-5fff-8000-60c0eb0a5980"
    bulk_divisor: int = 640
    online_suffix: str = "Online"
    walk_in_customer: str = "66ae4a2c-ba22-6fff-8000-e7bd734e4145"
    lookback_hours: int = 120


DEFAULT_RULES = Rules()

# Ledger statuses: resets set the balance, the others add to it.
RECEIVED = "RECEIVED"
SALE = "SALE"
STOCKTAKE_COMPLETE = "STOCKTAKE_COMPLETE"
ATS = "ATS"
RESET_STATUSES = (ATS, STOCKTAKE_COMPLETE)
OUTLET_TRANSFER = "OUTLET"
SUPPLIER = "SUPPLIER"

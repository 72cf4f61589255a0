"""Conformed truck and site dimensions shared by the maintenance and transport fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from haulyard.fleet.history import VERSION_COLUMNS
from haulyard.operators.ordered import with_row_number
from haulyard.sources.warehouse import Table

DIM_TRUCK = Table(
    "dim_truck", "gold", "Every version of every truck, as the register has it"
)
DIM_SITE_CONFORMED = Table(
    "dim_site_conformed", "gold", "Registered sites, for all domains"
)


def dim_truck(register: DataFrame) -> DataFrame:
    """Build the truck dimension from the register as is; the history audit reports any issues."""
    return register.select(*VERSION_COLUMNS)


def dim_site_conformed(sites: DataFrame) -> DataFrame:
    """Build the site dimension, assigning surrogate keys in `site_id` order."""
    return with_row_number(sites, ["site_id"], "site_sk")

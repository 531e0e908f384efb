"""Exact decimal revenue and margin expressions for sales line items."""

from pyspark.sql import Column
from pyspark.sql.functions import col

AMOUNT_TYPE = "decimal(38,4)"


def revenue() -> Column:
    return (col("qte_vente") * col("prix_vente")).cast(AMOUNT_TYPE)


def margin() -> Column:
    return (col("qte_vente") * (col("prix_vente") - col("prix_achat"))).cast(
        AMOUNT_TYPE
    )

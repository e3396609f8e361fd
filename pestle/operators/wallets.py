"""Wallet and transaction helpers. Only the exact transaction types 'credit' and 'debit' affect a balance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_credit() -> Column:
    """Check whether a transaction adds points to the wallet."""
    return F.col("transaction_type") == "credit"


def is_debit() -> Column:
    """Check whether a transaction deducts points from the wallet."""
    return F.col("transaction_type") == "debit"


def get_user_wallets(users: DataFrame, *user_columns: str) -> DataFrame:
    """Return ``user_id``, the given columns and the flattened wallet fields for each user who has a wallet."""
    return users.filter(F.col("wallet").isNotNull()).select(
        "user_id", *user_columns, "wallet.*"
    )

"""Weighted authorship measures over the fact table.

A fact row is one (publication, author, country) with weight 1/k, so sums of ``weight`` count authorships and
``count(*)`` does not. The domain class ``is_institutional_domain`` is three-valued: 1, 0 and NULL (unknown). NULL
is a class of its own and is never coalesced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_email() -> Column:
    return F.col("email_id").isNotNull()


def is_first() -> Column:
    return F.col("is_first_author") == 1


def is_last() -> Column:
    return F.col("is_last_author") == 1


def is_reprint() -> Column:
    return F.col("is_reprint_author") == 1


def reprint_with_email() -> Column:
    """Reprint (corresponding) authorship carrying an e-mail address: the base of the domain shares."""
    return is_reprint() & has_email()


def institutional() -> Column:
    return F.col("is_institutional_domain") == 1


def noninstitutional() -> Column:
    return F.col("is_institutional_domain") == 0


def unknown_domain() -> Column:
    return F.col("is_institutional_domain").isNull()


DOMAIN_CLASSES = (("institutional", institutional), ("noninstitutional", noninstitutional),
                  ("unknown", unknown_domain))

# Relative tolerance of the weight conservation checks (total weight against author rows).
WEIGHT_TOLERANCE = 1e-6

# Decimals kept when ranking on fractional sums, so that summation order never changes a top-k cut.
RANK_DECIMALS = 6


def wsum(cond: Column | None = None) -> Column:
    """Sum of weight over the rows meeting ``cond`` (0.0 for a group without such rows)."""
    if cond is None:
        return F.sum("weight")
    return F.sum(F.when(cond, F.col("weight")).otherwise(F.lit(0.0)))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.try_divide(num.cast("double"), den.cast("double"))


def rank_value(c: str | Column) -> Column:
    return F.round(F.col(c) if isinstance(c, str) else c, RANK_DECIMALS)


def domain_share_sums(prefix: str = "t", base: Column | None = None) -> list[Column]:
    """Sums behind the three domain shares: all ``base`` rows (default: reprint with e-mail) and each class."""
    base = reprint_with_email() if base is None else base
    cols = [wsum(base).alias(f"{prefix}_all")]
    cols += [wsum(base & cond()).alias(f"{prefix}_{name}") for name, cond in DOMAIN_CLASSES]
    return cols


SHARE_NAMES = tuple(f"perc_reprint_authorships_with_email_{name}_domain" for name, _ in DOMAIN_CLASSES)


def domain_shares(prefix: str = "t") -> list[Column]:
    """The three domain shares from ``domain_share_sums``; NULL when the group has no reprint e-mail weight."""
    return [ratio(f"{prefix}_{name}", f"{prefix}_all").alias(out)
            for (name, _), out in zip(DOMAIN_CLASSES, SHARE_NAMES)]

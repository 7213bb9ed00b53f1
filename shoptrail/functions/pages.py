"""Classify URL paths by page type and funnel stage."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# URL paths of the purchase funnel.
HOME = "/home"
PRODUCT_PREFIX = "/product"
CART = "/cart"
PAYMENT = "/payment"
CONFIRMATION = "/confirmation"

STAGES = ("home", "product", "cart", "payment", "confirmation", "other")


def fold_case(column: str) -> Column:
    """Lowercase ASCII letters only. Pure ASCII strings use the much faster ``lower``."""
    return F.expr(
        f"if(octet_length({column}) = length({column}), lower({column}), "
        f"translate({column}, '{ascii_uppercase}', '{ascii_lowercase}'))"
    )


def is_page(page: str, path_col: str = "page_url_path") -> Column:
    """Check whether the path equals ``page``, ignoring the path's case."""
    return fold_case(path_col) == page


def is_product(path_col: str = "page_url_path") -> Column:
    """Check whether the path is the product prefix plus at least one character, ignoring case."""
    return fold_case(path_col).startswith(PRODUCT_PREFIX) & (
        F.length(path_col) > len(PRODUCT_PREFIX)
    )


def is_checkout(path_col: str = "page_url_path") -> Column:
    """Check whether the path is the cart, payment or confirmation page, ignoring case."""
    return fold_case(path_col).isin(CART, PAYMENT, CONFIRMATION)


def is_conversion_page(path_col: str = "page_url_path") -> Column:
    """Check whether the page marks a session as converted. Case-sensitive, unlike other checks."""
    return F.col(path_col) == CONFIRMATION


def page_type(path_col: str = "page_url_path") -> Column:
    """Return ``product`` for product pages, else the lowercased path minus its first character."""
    return F.when(is_product(path_col), "product").otherwise(
        F.substr(fold_case(path_col), F.lit(2))
    )


def stage(path_col: str = "page_url_path") -> Column:
    """Return the page's funnel stage, one of ``STAGES``."""
    is_funnel_page = is_product(path_col) | fold_case(path_col).isin(
        HOME, CART, PAYMENT, CONFIRMATION
    )
    return F.when(is_funnel_page, page_type(path_col)).otherwise("other")

"""Business rules for cleaning and deriving order line fields."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    get,
    length,
    lit,
    lpad,
    split,
    substring_index,
    try_divide,
    try_element_at,
    when,
)

# Two-digit years at or above this value are parsed as 19xx.
CENTURY_PIVOT = 69
# Prefix for rebuilt order IDs.
ORDER_ID_PREFIX = "CA"
POSTAL_CODE_WIDTH = 5
# Ship mode inferred from the number of days to ship.
SHIP_MODE_BY_DAYS = {0: "Same Day", 7: "Standard Class"}
# State abbreviations exactly as they appear in the source exports.
STATE_NAMES = {
    "CA": "California",
    "NY": "New York",
    "TX": "Texas",
    "NJ": "New Jersey",
    "WA\\": "Washington",
}

_DAY_MONTH_YEAR_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}\z"
# Unicode whitespace characters.
_WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _split_part(text: Column, separator: str, position: int) -> Column:
    return get(split(text, separator), position)


def _map_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is missing."""
    return try_element_at(
        create_map(*(lit(part) for entry in mapping.items() for part in entry)), key
    )


def parse_export_date(text: Column, century_pivot: int = CENTURY_PIVOT) -> Column:
    """Parse a d/m/yy date, returning null for other formats and invalid dates."""
    # Unlike split, substring_index operates on bytes and avoids compiling a regex per row.
    day = substring_index(text, "/", 1)
    year = substring_index(text, "/", -1)
    month = substring_index(substring_index(text, "/", 2), "/", -1)
    century = when(year >= f"{century_pivot:02d}", "19").otherwise("20")
    iso_text = concat_ws("-", concat(century, year), month, day)
    return when(text.rlike(_DAY_MONTH_YEAR_PATTERN), iso_text.try_cast("date"))


def is_invalid_order_id(order_id: Column, order_year: Column) -> Column:
    """Check whether the year in a ``prefix-year-serial`` ID differs from ``order_year`` (null-safe comparison)."""
    return ~_split_part(order_id, "-", 1).eqNullSafe(order_year.cast("string"))


def repair_order_id(order_id: Column, order_year: Column) -> Column:
    """Keep an ID whose year matches; otherwise rebuild it from its serial number, or return null if it has none."""
    rebuilt_id = concat(
        lit(f"{ORDER_ID_PREFIX}-"),
        order_year.cast("string"),
        lit("-"),
        _split_part(order_id, "-", 2),
    )
    return when(is_invalid_order_id(order_id, order_year), rebuilt_id).otherwise(
        order_id
    )


def infer_ship_mode(days_to_ship: Column) -> Column:
    return _map_lookup(days_to_ship, SHIP_MODE_BY_DAYS)


def padded_postal_code(postal_code: Column, width: int = POSTAL_CODE_WIDTH) -> Column:
    """Cast the postal code to string and left-pad it with zeros, without truncating longer codes."""
    text = postal_code.cast("string")
    return when(length(text) < width, lpad(text, width, "0")).otherwise(text)


def standard_state(state: Column, names: Mapping[str, str] = STATE_NAMES) -> Column:
    """Trim whitespace and expand known state abbreviations."""
    trimmed = btrim(state, lit(_WHITESPACE))
    return coalesce(_map_lookup(trimmed, names), trimmed)


def original_price(sales_price: Column, discount: Column) -> Column:
    """Return the unit price before discount, or null for a 100% discount."""
    return try_divide(sales_price, 1 - discount)


def line_amounts() -> dict[str, Column]:
    """Derive the original price and line totals from unit price, unit profit, discount and quantity."""
    price = col("sales_price")
    quantity = col("quantity")
    list_price = original_price(price, col("discount"))
    return {
        "original_price": list_price,
        "total_sales": quantity * price,
        "total_profit": quantity * col("profit"),
        "total_discount": quantity * (list_price - price),
    }


def profit_margin() -> Column:
    """Return profit divided by sales, or 0 when sales are zero (free items), negative (returns) or null."""
    return when(
        col("total_sales") > 0, col("total_profit") / col("total_sales")
    ).otherwise(0.0)


def is_profitable(profit_col: str = "total_profit") -> Column:
    """Return 1 if profit is positive and 0 otherwise, including when it is null."""
    return when(col(profit_col) > 0, 1).otherwise(0)

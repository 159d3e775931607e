"""Business constants of the shop: tax, menu categories, keywords and prices.

These values decide results, so they are kept together and in plain text. Every
operator that needs one takes it as a parameter defaulting to the value here.
"""

from __future__ import annotations

from decimal import Decimal

# Sales tax rate, applied once per order or report and rounded half-up to cents.
TAX_RATE = Decimal("0.0825")

# The four menu categories, in the order the kiosk shows them.
CATEGORIES = ("Milk Tea", "Fruit Tea", "Slush", "Specialty")

# Menu categories from the lower-cased, trimmed item name; the first matching rule
# wins. An "equals" rule matches the whole name, a "contains" rule any substring;
# a name matching no rule falls into DEFAULT_CATEGORY.
CATEGORY_RULES = (
    ("equals", ("creme brulee milk tea",), "Specialty"),
    ("contains", ("slush",), "Slush"),
    ("contains", ("green tea", "black tea", "oolong tea", "fruit tea", "passionfruit", "lychee"),
     "Fruit Tea"),
    ("contains", ("milk tea", "latte"), "Milk Tea"),
)
DEFAULT_CATEGORY = "Specialty"

# The customer pages' older rule order: milk tea first, no override, no "fruit tea".
CLIENT_CATEGORY_RULES = (
    ("contains", ("milk tea", "latte"), "Milk Tea"),
    ("contains", ("green tea", "black tea", "oolong tea", "passionfruit", "lychee"), "Fruit Tea"),
    ("contains", ("slush",), "Slush"),
)

# Ingredient names that are packaging, left out of the customer's ingredient list
# (exact spelling).
PACKAGING = ("Cups", "Lids", "Straws")

# Keyword guesses behind the kiosk's dietary filters (lower-case substrings). They
# are not allergen advice.
MILK_KEYWORDS = ("milk",)
CAFFEINE_KEYWORDS = ("black tea", "green tea", "oolong tea", "matcha powder", "coffee")
NUT_KEYWORDS = ("nuts", "almond", "peanut", "cashew", "hazelnut", "walnut", "pecan", "pistachio")
DIETS = ("dairy_free", "caffeine_free", "nut_free")

# Kiosk price changes by drink size; any other size, or none, changes nothing.
SIZE_PRICES = {"Small": Decimal("-1.10"), "Medium": Decimal("0.00"), "Large": Decimal("1.10")}

# Kiosk topping prices (exact spelling); an unknown topping costs nothing.
TOPPING_PRICES = {
    "Cheese Foam": Decimal("1.00"),
    "Ice Cream": Decimal("1.00"),
    "Crystal Boba": Decimal("0.85"),
    "Egg Pudding": Decimal("0.85"),
    "Boba": Decimal("0.75"),
    "Jelly": Decimal("0.75"),
    "Lychee Popping": Decimal("0.75"),
    "Mango Popping": Decimal("0.75"),
    "Strawberry Popping": Decimal("0.75"),
    "Aloe Vera": Decimal("0.75"),
    "Red Bean": Decimal("0.75"),
    "Grass Jelly": Decimal("0.75"),
}

# Payment methods, after trimming and upper-casing, that count as card; "CASH" is
# cash and everything else is other.
CARD_METHODS = ("CARD", "CREDIT", "DEBIT")
CASH_METHOD = "CASH"

# Order sources a header may carry.
ORDER_SOURCES = ("cashier", "kiosk")

# Signature on a closed day when none is stored or given.
DEFAULT_SIGNATURE = "Manager"

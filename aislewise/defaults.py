"""Business defaults: mining thresholds, the promotion calendar, a grocery taxonomy and a floor plan."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

VISIT_KEYS = ("member_id", "purchase_date")
MEMBER_KEYS = ("member_id",)


@dataclass(frozen=True)
class BasketModel:
    """Grouping keys that define a basket, and the support and confidence thresholds for association rules."""

    name: str
    keys: tuple[str, ...]
    min_support: float
    min_confidence: float

    def __post_init__(self) -> None:
        if not 0 < self.min_support <= 1:
            raise ValueError(
                f"min_support must be above 0 and at most 1, got {self.min_support}"
            )
        if not 0 <= self.min_confidence <= 1:
            raise ValueError(
                f"min_confidence must be between 0 and 1, got {self.min_confidence}"
            )


# Default thresholds for per-visit baskets and per-member baskets (full purchase history).
VISIT_MODEL = BasketModel("visit", VISIT_KEYS, min_support=0.003, min_confidence=0.05)
MEMBER_MODEL = BasketModel("member", MEMBER_KEYS, min_support=0.01, min_confidence=0.3)

# Date formats that an import accepts by default.
EXPORT_DATE_FORMATS = ("yyyy-MM-dd", "dd-MM-yyyy", "yyyy/MM/dd")

# Feature hashing dimension for item name tokens, and the default number of recommendations per request.
NUM_HASH_FEATURES = 100
NUM_RECOMMENDATIONS = 2

# Recommenders are trained on purchases before this date and evaluated on the rest.
HOLDOUT_START = date(2025, 7, 1)
# The demand forecast is trained on purchases before this date and evaluated on the month it starts.
FORECAST_START = date(2025, 12, 1)

SUNDAY, MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY = range(1, 8)


@dataclass(frozen=True)
class Promotion:
    """A promotion label for dates that match all given conditions. Conditions set to ``None`` are ignored."""

    label: str
    day: int | None = None
    month: int | None = None
    weekdays: tuple[int, ...] | None = None


# Default promotion calendar, in priority order. The labels do not match the days exactly: the weekend
# discount runs on Friday and Saturday, and the Tuesday special on Monday.
PROMOTIONS = (
    Promotion("1st Day Special: 5% Off", day=1),
    Promotion("15% Christmas Discount", month=12),
    Promotion("Black Friday Deal: 30% Off", month=11),
    Promotion("Weekend Discount: 20%", weekdays=(FRIDAY, SATURDAY)),
    Promotion("Tuesday Special: 5% Off", weekdays=(MONDAY,)),
)
NO_PROMOTION = "No Special Discount"

# Default grocery taxonomy: exact item names per category, in priority order.
GROCERY_TAXONOMY = {
    "Fruits": (
        "tropical fruit",
        "pip fruit",
        "citrus fruit",
        "berries",
        "grapes",
        "fruit/vegetable juice",
    ),
    "Vegetables": (
        "other vegetables",
        "root vegetables",
        "packaged fruit/vegetables",
        "frozen vegetables",
        "potato products",
        "pickled vegetables",
        "specialty vegetables",
    ),
    "Dairy": (
        "whole milk",
        "butter",
        "yogurt",
        "curd cheese",
        "cream cheese",
        "hard cheese",
        "processed cheese",
        "sliced cheese",
        "spread cheese",
        "butter milk",
        "UHT-milk",
        "specialty cheese",
        "soft cheese",
    ),
    "Beverages": (
        "sparkling wine",
        "misc. beverages",
        "bottled water",
        "coffee",
        "bottled beer",
        "beverages",
        "white wine",
        "red/blush wine",
        "soda",
        "liquor",
        "liquor (appetizer)",
        "wine",
        "rum",
        "prosecco",
        "tea",
        "cocoa drinks",
        "instant coffee",
    ),
    "Meat": (
        "beef",
        "chicken",
        "pork",
        "hamburger meat",
        "frankfurter",
        "sausage",
        "fish",
        "turkey",
        "bacon",
        "organic sausage",
        "meat",
        "liver loaf",
    ),
    "Snacks": (
        "chips",
        "popcorn",
        "chocolate",
        "specialty bar",
        "chocolate marshmallow",
        "cookies",
        "sweet spreads",
        "salty snack",
        "candy",
        "snack products",
        "tidbits",
    ),
    "Bakery": (
        "bread",
        "rolls/buns",
        "brown bread",
        "pastry",
        "semi-finished bread",
        "long life bakery product",
        "waffles",
        "cakes",
    ),
    "Household": (
        "detergent",
        "cleaner",
        "dish cleaner",
        "abrasive cleaner",
        "bathroom cleaner",
        "house keeping products",
        "shopping bags",
        "toilet cleaner",
        "kitchen towels",
    ),
    "Personal Care": (
        "dental care",
        "skin care",
        "male cosmetics",
        "female sanitary products",
        "baby cosmetics",
        "cosmetics",
    ),
    "Canned": (
        "canned beer",
        "canned fish",
        "canned vegetables",
        "canned fruit",
        "canned food",
    ),
    "Frozen": (
        "frozen potato products",
        "frozen meals",
        "frozen fish",
        "frozen fruits",
        "frozen chicken",
        "frozen vegetables",
        "frozen dessert",
    ),
}
OTHER_CATEGORY = "Other"

# Default floor plan: the items placed in each section.
FLOOR_PLAN = {
    "Central Aisle": ("bread", "milk", "eggs", "butter"),
    "Near Checkout": ("chips", "chocolate", "soda"),
    "Essentials Section": ("bread", "butter", "milk", "jam", "cheese"),
    "Beverages Section": ("coffee", "tea", "bottled water"),
    "Frozen Section": ("frozen meals", "ice cream", "frozen vegetables"),
    "Snacks Section": ("cookies", "chips", "chocolate"),
    "Low Priority Corner": ("toilet cleaner", "detergent"),
}

"""Defaults of the price pipeline, in one place."""

# Premium flag: an unrounded price strictly above this is premium.
PREMIUM_THRESHOLD = 100.0

# Event-time summaries.
HOURLY_WINDOW = "1 hour"
DAILY_WINDOW = "1 day"
WATERMARK_DELAY = "5 seconds"

# Dashboard: the newest rows of price_history it reads.
RECENT_LIMIT = 1000

# Canonical platform names: the first rule whose lower-cased fragment occurs
# in the lower-cased raw platform text wins; otherwise the trimmed,
# upper-cased text is used.
PLATFORM_RULES = (("amazon", "AMAZON"), ("ebay", "EBAY"))

# Prices must round (to cents) below this bound to be kept.
PRICE_UPPER_BOUND = 1e8

# Message keys of the two feeds.
PRICE_KEY_PREFIX = "CP-"
BEHAVIOR_KEY_PREFIX = "UB-"

# Table column limits of the relational target tables (characters).
USERS_LIMITS = {"username": 50, "password": 255, "email": 100}
PRODUCTS_LIMITS = {"product_id": 255, "product_name": 255, "category": 100}
COMPETITORS_LIMITS = {"competitor_name": 255, "competitor_url": 255}
HISTORY_LIMITS = {"product_id": 255, "url": 255, "currency": 3}

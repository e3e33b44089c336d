"""Accepted categorical values and valid ranges for cleaned business data."""

SIGNUP_CHANNELS = ("organic", "paid_search", "referral", "partner", "direct")
PLANS = ("free", "basic", "pro", "enterprise")
EVENT_TYPES = (
    "login",
    "view_dashboard",
    "export_report",
    "create_alert",
    "billing_view",
)
ASSET_TYPES = ("turbine", "met_station", "edge_gateway")
REGIONS = ("north_sea", "irish_sea", "channel", "atlantic")
STATUSES = ("up", "down")
SEVERITIES = ("low", "medium", "high")
CAUSES = ("maintenance", "network", "hardware", "weather")

# Event types that indicate a user is getting value from the product.
KEY_ACTIONS = ("create_alert", "export_report")

# Placeholder strings that clients send when the event type is missing.
EVENT_TYPE_PLACEHOLDERS = ("", "none", "nan", "null")

# Wind speeds (m/s) outside this inclusive range are sensor sentinel values or faults.
PLAUSIBLE_WIND_MS = (0.0, 75.0)

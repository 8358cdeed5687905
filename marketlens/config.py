"""Names, messages and defaults shared by the operators.

The wording of messages and reasons, the record kinds, their required keys and
the rule thresholds are part of the system's external contract: producers,
dashboards and subscribers match on them.
"""

from __future__ import annotations

# Record kinds carried in the ``data_type`` key; a tick has no such key.
TICK = "tick"
ORDER_BOOK = "order_book"
NEWS_SENTIMENT = "news_sentiment"
MARKET_DATA = "market_data"
ECONOMIC_INDICATOR = "economic_indicator"
KNOWN_DATA_TYPES = (ORDER_BOOK, NEWS_SENTIMENT, MARKET_DATA, ECONOMIC_INDICATOR)

# Required keys per record kind, in checking order.
REQUIRED_BY_TYPE = {
    ORDER_BOOK: ("order_type", "price", "quantity"),
    NEWS_SENTIMENT: ("sentiment_score", "sentiment_magnitude"),
    MARKET_DATA: ("market_cap", "pe_ratio"),
    ECONOMIC_INDICATOR: ("indicator_name", "value"),
}
REQUIRED_TICK_FIELDS = ("opening_price", "closing_price", "high", "low", "volume")

# Intake rejection messages.
MSG_NOT_OBJECT = "Invalid data: not a JSON object"
MSG_MISSING_TIMESTAMP = "Invalid data: missing timestamp"
MSG_BAD_SYMBOL = "Invalid data: missing or invalid stock_symbol"
MSG_UNKNOWN_TYPE = "Invalid data: unknown data_type"
MSG_MISSING_PREFIX = "Invalid data: missing "
MSG_MISSING_KEY_OR_VALUE = "Invalid data: missing key or value"

# The wide decoded record: all seventeen members used by the five kinds.
STRING_FIELDS = ("data_type", "stock_symbol", "order_type", "indicator_name")
LONG_FIELDS = ("volume", "quantity")
DOUBLE_FIELDS = (
    "timestamp", "opening_price", "closing_price", "high", "low", "price",
    "sentiment_score", "sentiment_magnitude", "market_cap", "pe_ratio", "value",
)
DECODED_FIELDS = (
    ("data_type", "string"), ("stock_symbol", "string"), ("timestamp", "double"),
    ("opening_price", "double"), ("closing_price", "double"), ("high", "double"),
    ("low", "double"), ("volume", "bigint"), ("order_type", "string"), ("price", "double"),
    ("quantity", "bigint"), ("sentiment_score", "double"), ("sentiment_magnitude", "double"),
    ("market_cap", "double"), ("pe_ratio", "double"), ("indicator_name", "string"),
    ("value", "double"),
)

# Indicator defaults.
WINDOW = "5 minutes"
EMA_PERIOD = 14

# Signal actions and rule reasons.
BUY, SELL, HOLD = "BUY", "SELL", "HOLD"
REASON_NEGATIVE_SENTIMENT = "Negative Sentiment"
REASON_POSITIVE_SENTIMENT = "Positive Sentiment"
REASON_OVERBOUGHT = "Overbought (RSI > 70)"
REASON_OVERSOLD = "Oversold (RSI < 30)"
REASON_ABOVE_EMA = "Price 5% above EMA"
REASON_BELOW_EMA = "Price 5% below EMA"
REASON_NO_SIGNAL = "No signal"

# Rule thresholds (all comparisons strict).
RSI_HIGH = 70.0
RSI_LOW = 30.0
EMA_UPPER = 1.05
EMA_LOWER = 0.95
SENTIMENT_THRESHOLD = 0.5

# Signal fields required before a signal reaches the ledger, in checking order.
SIGNAL_FIELDS = ("stock", "action", "reason", "timestamp")

# Fields an indicator request must carry, in checking order.
REQUEST_FIELDS = (
    "stock_symbol", "opening_price", "closing_price", "high", "low", "volume",
    "timestamp", "moving_avg", "ema", "rsi",
)

# Event-time bounds: instants from year 1 up to (not including) year 10000.
MIN_EPOCH_SECONDS = -62135596800.0
MAX_EPOCH_SECONDS = 253402300800.0

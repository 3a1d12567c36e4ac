"""Column functions: native Spark expressions, no Python evaluation."""

from starloom.functions.text import (
    blank_to_unknown,
    full_name,
    play_hash,
    split_category,
    subscription_label,
    text_to_number,
)
from starloom.functions.time import (
    calendar_parts,
    day_name,
    day_number,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    epoch_ms_to_text,
    is_weekday,
    parse_utc_text,
    time_key,
    weekday_flag,
)

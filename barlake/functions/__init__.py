"""Column builders shared by the operators (pure ``Column -> Column`` helpers)."""

from barlake.functions.numeric import is_number, same_value, to_whole_number
from barlake.functions.dates import calendar_date, parse_day_bound, utc_instant, valid_day_text
from barlake.functions.labels import money_label, percent_label, trend_label

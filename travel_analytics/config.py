"""Constants that fix the semantics of the jobs.

These are the defaults of the original single-route tracker; every operator
takes them as parameters so other deployments can change them.
"""

# Columns a raw observation log must carry (after name normalisation).
REQUIRED_LOG_COLUMNS = ("date", "day", "departure", "jam_score", "travel_time")

# Free-flow minutes used for scoring when a route has no baseline of its own.
DEFAULT_BASELINE_MIN = 9.0

# Number of departure slots probed per day; a day is complete with exactly this many rows.
EXPECTED_SLOTS_PER_DAY = 5

# Quantile cut points of the three congestion bands (low <= q33 < medium <= q66 < high).
CONGESTION_CUTS = (0.33, 0.66)

# Tukey fence factor for travel-time outliers.
FENCE_FACTOR = 1.5

# Rows in the trailing mean of the daily trend.
ROLLING_ROWS = 7

# Dashboard list lengths.
WORST_DAYS_PER_ROUTE = 8
LATEST_RECORDS_PER_ROUTE = 12
WORST_DAYS_NETWORK = 50
MOST_CONGESTED_ROUTES = 20

# Slot whose arrival triggers the morning digest, and how many rows it holds.
DIGEST_TRIGGER_SLOT = "08:40"
DIGEST_ROWS = 2

# The standard morning slots of the original route, in order.
STANDARD_SLOTS = ("08:30", "08:40", "08:50", "09:00", "09:10")

# Weekday names, Monday first.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday")

# Time zone of the original route.
DEFAULT_TZ = "America/New_York"

# Scale used for exact (fixed-point) means of values that can have a fraction.
EXACT_DECIMAL = "decimal(38,12)"

# Doubles from here on have no fraction, so they are added as they are.
WHOLE_DOUBLES = float(2 ** 53)

# Cut points and fences are snapped to this many decimals before comparing.
THRESHOLD_DECIMALS = 9

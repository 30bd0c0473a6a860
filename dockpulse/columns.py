"""Column names shared across the library."""

# Station ids are not unique across cities, so stations need a composite key.
STATION_KEY = ["city_name", "station_id"]
CITY_HOUR_KEY = ["city_name", "timestamp"]

WEATHER_COLUMNS = ["temperature", "wind_speed", "precipitation", "cloudiness"]
CALENDAR_COLUMNS = ["hour_of_day", "day_of_week", "is_weekend"]
FEATURE_COLUMNS = [*WEATHER_COLUMNS, *CALENDAR_COLUMNS]

# Hourly statistics; the names match the header of the history files.
MEAN_UTILISATION = "average_docking_station_utilisation"
MAX_UTILISATION = "max_docking_station_utilisation"
MIN_UTILISATION = "min_docking_station_utilisation"
STD_DEV_UTILISATION = "std_dev_docking_station_utilisation"
UTILISATION_COLUMNS = [
    MEAN_UTILISATION,
    MAX_UTILISATION,
    MIN_UTILISATION,
    STD_DEV_UTILISATION,
]

HISTORY_NUMERIC_COLUMNS = [*WEATHER_COLUMNS, *UTILISATION_COLUMNS]
HISTORY_COLUMNS = ["timestamp", "city_name", *HISTORY_NUMERIC_COLUMNS]

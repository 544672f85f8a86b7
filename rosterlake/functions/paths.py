"""Path naming conventions for the landing zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    left,
    length,
    lit,
    regexp_replace,
    regexp_substr,
    substring_index,
)

from rosterlake.functions.lenient import lenient_timestamp

# Only objects with this prefix and suffix are loaded (case-sensitive).
LANDING_PREFIX = "landing/players/"
LANDING_SUFFIX = ".csv"

# Each extract directory is named with this prefix followed by the extraction timestamp.
EXTRACT_DIR_PREFIX = "dwh_player_"
PATH_TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"


def format_path_timestamp(clock: datetime) -> str:
    """Format a timestamp as a filename-safe string that sorts chronologically."""
    return clock.strftime(PATH_TIMESTAMP_FORMAT)


def get_extract_dir_name(clock: datetime) -> str:
    """Return the output directory name for the extract run at ``clock``."""
    return EXTRACT_DIR_PREFIX + format_path_timestamp(clock)


def is_loadable(path: Column) -> Column:
    """Check whether a path is eligible for ingestion."""
    return path.startswith(LANDING_PREFIX) & path.endswith(LANDING_SUFFIX)


def parent_folder(path: Column | str) -> Column:
    """Return the part of a path before its last slash, or an empty string if it has no slash."""
    return left(path, length(path) - length(substring_index(path, "/", -1)) - 1)


def parse_extract_dir_name(path: Column | str) -> Column:
    """Return the first extract directory name in a path, or null if there is none."""
    return regexp_substr(path, lit(EXTRACT_DIR_PREFIX + r"\d{8}_\d{6}"))


def extraction_time(path: Column | str) -> Column:
    """Parse the timestamp from a path's extract directory name, returning null if it is missing or invalid."""
    pattern = EXTRACT_DIR_PREFIX + r"(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)"
    return lenient_timestamp(
        regexp_replace(parse_extract_dir_name(path), pattern, "$1-$2-$3 $4:$5:$6")
    )

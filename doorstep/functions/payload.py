"""Extract the JSON payload from a listing page's data script."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The assignment at the start of the data script. When it is used as a regex, the unescaped dot
# matches any character.
DATA_ASSIGNMENT = "window.classified="

# Unicode whitespace and the four ASCII separator control characters.
_WHITE_SPACE = r"[ \t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}]"


def extract_script_payload(script: Column) -> Column:
    """Strip whitespace, the assignment and the last character from a script.

    Whitespace is also removed inside JSON strings, and the last character is dropped even if it
    is not a semicolon. All stored records were extracted this way, so new ones must be too for
    deduplication to work.
    """
    compact = F.regexp_replace(script, _WHITE_SPACE, "")
    without_assignment = F.regexp_replace(compact, DATA_ASSIGNMENT, "")
    return F.regexp_extract(without_assignment, "(?s)(.*).", 1)


def data_script_index(scripts: Column) -> Column:
    """Return the zero-based index of the first script starting with the assignment, or -1."""
    prefix_pattern = "^" + "".join(
        f"{_WHITE_SPACE}*+[{char}]" for char in DATA_ASSIGNMENT
    )
    matches = F.transform(scripts, lambda script: script.rlike(prefix_pattern))
    return (F.coalesce(F.array_position(matches, True), F.lit(0)) - 1).cast("int")

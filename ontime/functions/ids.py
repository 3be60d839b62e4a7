"""Human-readable ids such as ``APT007``: a prefix and a zero-padded number."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, regexp_extract, repeat


def extract_id_number(identifier: Column | str) -> Column:
    """Return the first digit sequence in an id as a number, or null if there is none."""
    return regexp_extract(identifier, "[0-9]+", 0).try_cast("long")


@dataclass(frozen=True)
class IdFormat:
    """The name and value format of a table's id column."""

    column: str
    prefix: str
    width: int = 3

    def __post_init__(self):
        if any(character.isdigit() for character in self.prefix):
            raise ValueError(
                f"id prefix {self.prefix!r} holds a digit, which would be read as the number"
            )

    def spell(self, number: Column) -> Column:
        """Format a number as an id, zero-padded to ``width`` digits and never truncated."""
        digits = number.cast("string")
        padding = repeat(lit("0"), self.width - length(digits))
        return concat(lit(self.prefix), padding, digits)


AIRPORT_IDS = IdFormat("apt_id", "APT")
ROUTE_IDS = IdFormat("arl_id", "ARL")
FLIGHT_IDS = IdFormat("flight_id", "FLT_")

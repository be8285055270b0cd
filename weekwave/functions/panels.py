"""Map country codes to chart series, and series to panels."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, translate, when


@dataclass(frozen=True)
class PanelLayout:
    """``featured`` maps short codes to series with a dedicated panel; all other series use ``shared_panel``."""

    featured: Mapping[str, str]
    shared_panel: str

    def series_of(self, country: Column) -> Column:
        """Look up the featured series for a code case-insensitively, falling back to the original code."""
        # Case-fold only the letters in featured codes: the first upper() in a JVM takes seconds to load its case tables.
        upper_chars = "".join(
            sorted(
                {
                    char
                    for char in "".join(self.featured).upper()
                    if len(char.lower()) == 1
                }
            )
        )
        normalized_code = translate(
            country, "".join(map(str.lower, upper_chars)), upper_chars
        )
        lookup = create_map(
            *(
                lit(part)
                for code, name in self.featured.items()
                for part in (code.upper(), name)
            )
        )
        return coalesce(lookup.cast("map<string,string>")[normalized_code], country)

    def panel_of(self, series: Column) -> Column:
        """Return the dedicated panel for a featured series, or the shared panel otherwise."""
        return when(series.isin(sorted(set(self.featured.values()))), series).otherwise(
            self.shared_panel
        )


# The EU aggregate, Poland, France and Germany get a panel each; "reszta" is Polish for "the rest".
DEFAULT_LAYOUT = PanelLayout(
    featured={"EU": "EU", "EU27_2020": "EU", "PL": "PL", "FR": "FR", "DE": "DE"},
    shared_panel="reszta",
)

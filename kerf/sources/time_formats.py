"""Per-site timestamp formats, either configured or detected from the data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerf.functions.clock import parse_event_time

ISO = "yyyy-MM-dd"
# Detectable non-ISO date formats, in order of preference. Each has the same length as ISO.
OTHER_FORMATS = ("MM/dd/yyyy", "dd/MM/yyyy", "yyyy/MM/dd")


@dataclass(frozen=True)
class TimeFormats:
    """Parsing configuration for the DATE_TIME column.

    Attributes:
        by_site: Spark datetime patterns by site ID, for sites with a known format.
        default: The pattern for all other sites, if known.
        detect: Whether files with no configured pattern use the date format that parses the most
            timestamps in the file. If false, those files must use ISO.
    """

    by_site: Mapping[int, str] = field(default_factory=dict)
    default: str | None = None
    detect: bool = False

    @classmethod
    def of(cls, time_format: TimeFormats | str | None) -> TimeFormats:
        """Coerce a value to `TimeFormats`. A string pattern applies to all sites; None means ISO."""
        return time_format if isinstance(time_format, cls) else cls(default=time_format)

    def declared(self) -> Column:
        """Return the pattern configured for each row's site, or null if there is none."""
        patterns = [
            F.when(site_filter, pattern)
            for pattern, site_filter in self._sites_by_pattern()
        ]
        return F.coalesce(*patterns, F.lit(self.default).cast("string"))

    def is_detected(self) -> Column:
        """Return whether format detection applies to each row's file."""
        return F.lit(self.detect) & F.isnull(self.declared())

    def parse(self, text: Column) -> Column:
        """Parse a timestamp with the configured pattern (ISO by default), returning null on failure."""
        timestamp = parse_event_time(text, self.default)
        for pattern, site_filter in self._sites_by_pattern():
            timestamp = F.when(site_filter, parse_event_time(text, pattern)).otherwise(
                timestamp
            )
        return timestamp

    def _sites_by_pattern(self) -> list[tuple[str, Column]]:
        return [
            (
                pattern,
                F.col("site_id").isin(
                    [site for site, fmt in self.by_site.items() if fmt == pattern]
                ),
            )
            for pattern in sorted(set(self.by_site.values()))
        ]


ISO_ONLY = TimeFormats()
AUTO_DETECT = TimeFormats(detect=True)


def parse_other_formats(text: Column) -> Column:
    """Return one candidate timestamp per format in `OTHER_FORMATS`, with null where parsing fails."""
    return F.array(*(_parse_with_format(text, fmt) for fmt in OTHER_FORMATS))


def select_parsed_time(candidates: Column, date_format: Column) -> Column:
    """Select the candidate from `parse_other_formats` that corresponds to `date_format`."""
    return F.coalesce(
        *(
            F.when(date_format == fmt, candidates[i])
            for i, fmt in enumerate(OTHER_FORMATS)
        )
    )


def best_date_format(matches_iso: Column, candidates: Column) -> Column:
    """Aggregate to the date format matching the most rows (the first on a tie), or null if none match."""
    match_counts = {ISO: F.count_if(matches_iso)}
    match_counts |= {fmt: F.count(candidates[i]) for i, fmt in enumerate(OTHER_FORMATS)}
    max_count = F.greatest(F.lit(1), *match_counts.values())
    return F.coalesce(
        *(F.when(count == max_count, fmt) for fmt, count in match_counts.items())
    )


def _parse_with_format(text: Column, date_format: str) -> Column:
    separators = (
        F.substring(text, i + 1, 1) for i, char in enumerate(date_format) if char == "/"
    )
    date_parts = (
        F.substring(text, date_format.index(part) + 1, len(part))
        for part in ISO.split("-")
    )
    iso_text = F.concat(
        F.concat_ws("-", *date_parts), F.substr(text, F.lit(len(ISO) + 1))
    )
    return F.when(F.concat(*separators) == "//", parse_event_time(iso_text))

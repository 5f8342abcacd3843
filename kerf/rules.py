"""Thresholds and conventions for classifying machine activity as cutting."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Analysis settings. Thresholds are inclusive: a value equal to a threshold counts as moving.

    Attributes:
        max_gap_s: Maximum gap between consecutive events of a moving head, in seconds.
        max_axis_speed: Maximum plausible speed along one axis, in mm/s. Anything faster is treated
            as a manual coordinate reset.
        min_run_s: Minimum duration, in seconds, for a move to count as cutting rather than positioning.
        reversal_lag: Lag, in segments, used to detect reversals; 2 skips the stop between two passes.
        excluded_users: Service accounts, whose events do not count as production.
        no_program: Sentinel value the controller logs when no program is loaded.
        label_strip: Substrings removed from program names for display, applied in order.
        bed_limit_mm: Maximum plausible distance from the origin along either axis.
    """

    max_gap_s: float = 3
    max_axis_speed: float = 50
    min_run_s: float = 10
    reversal_lag: int = 2
    excluded_users: tuple[str, ...] = ("ADMIN", "Pc-Corte-1")
    no_program: str = "No File Loaded."
    label_strip: tuple[str, ...] = (" (ala 2.5)", ".tap")
    bed_limit_mm: float = 4500

    def __post_init__(self) -> None:
        for name in (
            "max_gap_s",
            "max_axis_speed",
            "min_run_s",
            "reversal_lag",
            "bed_limit_mm",
        ):
            if not getattr(self, name) > 0:
                raise ValueError(
                    f"{name} must be positive, got {getattr(self, name)!r}"
                )


DEFAULT_RULES = Rules()

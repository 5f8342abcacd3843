"""Machine activity analytics for CNC cutting machines, on Apache Spark."""

from kerf.operators.timeline import Timeline
from kerf.rules import DEFAULT_RULES, Rules
from kerf.session import build_session
from kerf.sources.inputs import Inputs

__all__ = ["DEFAULT_RULES", "Inputs", "Rules", "Timeline", "build_session"]

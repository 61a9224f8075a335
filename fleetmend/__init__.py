"""Use Spark to predict whether an aircraft will have an unscheduled interruption within a week."""

from fleetmend.inputs import Inputs
from fleetmend.label_rule import LabelRule

__all__ = ["Inputs", "LabelRule"]
__version__ = "0.1.0"

"""Generic relational operators that Spark lacks, built from DataFrame calls.

They take column names and know nothing about experiments.
"""

from armlog.operators.asof import SplitPlan, asof_join, plan_hot_key_split
from armlog.operators.attribution import keep_last

__all__ = ["SplitPlan", "asof_join", "keep_last", "plan_hot_key_split"]

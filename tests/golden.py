"""A hand-built experiment log whose expected results were derived by hand.

All rows are made up for the tests.  Each row pins one rule: strict time
comparisons, ties, NULL learners and times, shared rewards, NULL-valued
rewards and contexts, unknown policies, unrequested experiments.
"""

from __future__ import annotations

import io
from datetime import datetime

import pandas as pd

from armlog.model import NAMED_SCHEMA, OBSERVATIONS_SCHEMA, REQUEST_LINES_SCHEMA, ExperimentLog

GOLDEN_LOG = """id,experiment_id,learner_id,variable_id,policy_id,version_id,value,text,timestamp
1,1,1,20,,,1.0,Init Context,2024-01-01 00:00:00
2,1,1,3,1,1,,A,2024-01-01 01:00:00
3,1,1,3,1,2,,B,2024-01-01 02:00:00
4,1,1,20,,,2.0,,2024-01-01 03:00:00
5,1,1,10,1,2,5.0,,2024-01-01 04:00:00
6,1,1,10,1,2,4.0,,2024-01-01 05:00:00
7,1,1,21,,,9.0,,2024-01-01 04:00:00
8,1,1,3,2,1,,A,2024-01-01 05:00:00
9,1,2,3,1,1,,A,2024-01-01 02:00:00
10,1,2,3,99,2,,B,2024-01-01 01:00:00
11,1,2,10,,,,,2024-01-01 05:00:00
12,1,2,4,,,0.7,,2024-01-01 00:00:00
13,1,2,11,1,1,1.0,,2024-01-01 00:30:00
14,1,3,20,,,0.0,Init Context,2024-01-01 00:00:00
15,1,3,21,,,3.0,,2024-01-01 00:10:00
16,1,3,21,,,,,2024-01-01 00:20:00
17,1,3,3,2,1,,A,2024-01-01 01:00:00
18,1,3,10,2,1,3.0,,2024-01-01 01:30:00
19,1,3,22,,,8.0,,2024-01-01 09:00:00
20,1,,3,1,1,,A,2024-01-01 01:00:00
21,1,,10,1,1,1.0,,2024-01-01 02:00:00
22,1,1,3,1,1,,A,
23,2,1,3,1,1,,X,2024-01-01 01:00:00
24,2,1,11,1,1,1.0,,2024-01-01 07:00:00
25,3,1,3,1,1,,Y,2024-01-01 01:00:00
26,4,4,20,1,1,6.0,,2024-01-01 00:00:00
"""

EXPERIMENTS = [(1, "exp_a"), (2, "exp_b"), (3, "exp_c"), (4, "exp_d")]
POLICIES = [(1, "uniform"), (2, "thompson")]
VARIABLES = [(3, "version"), (4, "coef_draw"), (10, "rating"), (11, "clicked"), (20, "mood"), (21, "energy"), (22, "unused")]
REQUESTED = ["exp_a", "exp_b", "exp_c", "exp_missing"]


def log_rows(text: str = GOLDEN_LOG) -> list[tuple]:
    df = pd.read_csv(io.StringIO(text), keep_default_na=False, dtype=str)
    rows = []
    for rec in df.to_dict("records"):
        def num(k, cast=int):
            v = rec[k]
            return None if v == "" else cast(float(v)) if cast is int else cast(v)

        ts = rec["timestamp"]
        rows.append(
            (
                int(rec["id"]),
                num("experiment_id"),
                num("learner_id"),
                num("variable_id"),
                num("policy_id"),
                num("version_id"),
                num("value", float),
                rec["text"] or None,
                datetime.fromisoformat(ts) if ts else None,
            )
        )
    return rows


def make_log(spark, rows=None, experiments=None, variables=None, policies=None, requested=None) -> ExperimentLog:
    rows = log_rows() if rows is None else rows
    return ExperimentLog(
        observations=spark.createDataFrame(rows, OBSERVATIONS_SCHEMA),
        experiments=spark.createDataFrame(experiments or EXPERIMENTS, NAMED_SCHEMA),
        variables=spark.createDataFrame(variables or VARIABLES, NAMED_SCHEMA),
        policies=spark.createDataFrame(policies or POLICIES, NAMED_SCHEMA),
        request_lines=spark.createDataFrame([(x,) for x in (requested or REQUESTED)], REQUEST_LINES_SCHEMA),
    )


def t(hhmm: str) -> datetime:
    h, m = hhmm.split(":")
    return datetime(2024, 1, 1, int(h), int(m))

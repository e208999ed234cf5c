"""Panel jobs against their reference SQL on the sf0.01 tables and on the
small table copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from panelfx.plans import panel_jobs as J
from panelfx.plans import panel_sql as S
from tests.compare import assert_same, duck

CASES = [
    ("panel_validation_report", S.PANEL_VALIDATION_REPORT),
    ("unit_balance_check", S.UNIT_BALANCE_CHECK),
    ("treatment_mask_cells", S.TREATMENT_MASK_CELLS),
    ("outcome_wide_matrix", S.OUTCOME_WIDE_MATRIX),
    ("panel_shape_summary", S.PANEL_SHAPE_SUMMARY),
    ("unit_attribute_table", S.UNIT_ATTRIBUTE_TABLE),
    ("category_vocabulary", S.CATEGORY_VOCABULARY),
    ("one_hot_unit_indicators", S.ONE_HOT_UNIT_INDICATORS),
    ("covariate_scaler_fit", S.COVARIATE_SCALER_FIT),
    ("scaled_unit_covariates", S.SCALED_UNIT_COVARIATES),
    ("period_outcome_stats", S.PERIOD_OUTCOME_STATS),
    ("standardized_outcomes", S.STANDARDIZED_OUTCOMES),
    ("masked_loss_of_baseline", S.MASKED_LOSS_OF_BASELINE),
    ("baseline_effects_table", S.BASELINE_EFFECTS_TABLE),
    ("baseline_att_overall", S.BASELINE_ATT_OVERALL),
    ("baseline_att_by_event_time", S.BASELINE_ATT_BY_EVENT_TIME),
    ("baseline_att_by_region", S.BASELINE_ATT_BY_REGION),
    ("baseline_att_by_sector", S.BASELINE_ATT_BY_SECTOR),
    ("baseline_att_by_digital_split", S.BASELINE_ATT_BY_DIGITAL_SPLIT),
    ("baseline_unit_effect_labels", S.BASELINE_UNIT_EFFECT_LABELS),
    ("baseline_att_grouping_sets", S.BASELINE_ATT_GROUPING_SETS),
    ("baseline_att_summary", S.BASELINE_ATT_SUMMARY),
    ("outcome_trends_by_cohort", S.OUTCOME_TRENDS_BY_COHORT),
    ("treated_unit_paths", S.TREATED_UNIT_PATHS),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_panel_job_matches_sql(spark, data_root, name, sql, scale):
    folder = os.path.join(data_root, scale)
    got = getattr(J, name)(spark, folder)
    assert_same(got, duck(folder, sql))

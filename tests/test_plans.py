import os
import re

from littoral.operators import indices, scenes, store


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_spatial_joins_are_equi_joins(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    for df in (scenes.scene_match_job(spark, root), store.observations_in_area_job(spark, root)):
        plan = plan_of(df)
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_block_indices_stay_in_the_jvm(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    for job in (indices.index_ndvi_job, indices.index_ndwi_mcfeeters_job, indices.index_evi_job):
        plan = plan_of(job(spark, root))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
